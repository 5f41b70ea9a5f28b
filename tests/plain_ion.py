"""A simple, unoptimized Ion parser used as the reference for testing the Spark decoder."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WHITESPACE = re.compile(r"(?:[ \t\r\n\f\v]|/\*.*?\*/|//.*)*")
IDENTIFIER = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")
BARE_TOKEN = re.compile(r"[A-Za-z0-9_$.+-]+")
BLOB = re.compile(r"\{\{[A-Za-z0-9+/= \t]*\}\}")
NUMBER = re.compile(r"-?(0|[1-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?([dDeE][+-]?[0-9]+)?")
RADIX = re.compile(r"-?0([xX][0-9a-fA-F](_?[0-9a-fA-F])*|[bB][01](_?[01])*)")
DATE = re.compile(r"[0-9]{4}(T|-[0-9]{2}T|-[0-9]{2}-[0-9]{2}T?)")
TYPES = "null bool int float decimal timestamp string symbol blob clob struct list sexp".split()
KEYWORDS = {"true": "bool", "false": "bool", "null": "null", "nan": "number"}
ESCAPES = dict(zip("0abtnvfr\"'?/\\", "\0\a\b\t\n\v\f\r\"'?/\\", strict=True))
HEX_DIGITS = {"x": 2, "u": 4, "U": 8}


class IonSyntaxError(Exception):
    pass


class IonTypeError(Exception):
    pass


class IonReader:
    """Recursive descent parser that reads Ion values as (type, content) tuples."""

    def __init__(self, text):
        self.text, self.at = text, 0

    def sees(self, token):
        self.at = WHITESPACE.match(self.text, self.at).end()
        return self.text.startswith(token, self.at)

    def takes(self, token):
        matched = self.sees(token)
        self.at += len(token) * matched
        return matched

    def matches(self, pattern):
        self.sees("")
        match = pattern.match(self.text, self.at)
        self.at = match.end() if match else self.at
        return match and match[0]

    def quoted(self, quote):
        characters = []
        while (character := self.text[self.at : self.at + 1]) != quote:
            self.at += 1
            if character in ("", "\n"):
                raise IonSyntaxError
            if character == "\\":
                escape_char = self.text[self.at : self.at + 1]
                digits = self.text[
                    self.at + 1 : self.at + 1 + HEX_DIGITS.get(escape_char, 0)
                ]
                self.at += 1 + len(digits)
                if escape_char in ESCAPES:
                    character = ESCAPES[escape_char]
                elif (
                    re.fullmatch("[0-9a-fA-F]+", digits) and int(digits, 16) <= 0x10FFFF
                ):
                    character = chr(int(digits, 16))
                else:
                    raise IonSyntaxError
            characters.append(character)
        self.at += 1
        try:
            return (
                "".join(characters)
                .encode("utf-16-be", "surrogatepass")
                .decode("utf-16-be")
            )
        except UnicodeDecodeError:
            raise IonSyntaxError from None

    def symbol(self):
        if self.takes("'"):
            return self.quoted("'")
        token = self.matches(IDENTIFIER)
        return None if token in KEYWORDS else token

    def value(self):
        start = self.at
        if self.symbol() is not None and self.takes("::"):
            return self.value()
        self.at = start
        if self.matches(BLOB):
            return "blob", None
        if self.takes("{"):
            return "struct", dict(self.elements(self.field, "}"))
        if self.takes("["):
            return "list", self.elements(self.value, "]")
        if self.takes('"'):
            return "string", self.quoted('"')
        if self.takes("'"):
            return "other", self.quoted("'")
        return self.bare(self.matches(BARE_TOKEN) or "")

    def bare(self, token):
        if token in KEYWORDS or token in ("+inf", "-inf"):
            return KEYWORDS.get(token, "number"), None
        if token in [f"null.{name}" for name in TYPES]:
            return "null", None
        if NUMBER.fullmatch(token):
            return "number", token.lower().replace("d", "e")
        if RADIX.fullmatch(token):
            return "number", int(token, 0)
        if IDENTIFIER.fullmatch(token) or DATE.fullmatch(token):
            return "other", token
        raise IonSyntaxError

    def field(self):
        name = self.quoted('"') if self.takes('"') else self.symbol()
        if name is None or not self.takes(":"):
            raise IonSyntaxError
        return name, self.value()

    def elements(self, parse_element, closing_token):
        parsed = []
        while not self.takes(closing_token):
            parsed.append(parse_element())
            if not (self.takes(",") or self.sees(closing_token)):
                raise IonSyntaxError
        return parsed


def parse(line):
    """Return the fields of `line`, or None if it is not exactly one valid struct."""
    reader = IonReader(re.sub(r"\A[ \t]*\$ion_1_0(?![A-Za-z0-9_$:])", "", line))
    try:
        ion_type, fields = reader.value()
    except IonSyntaxError:
        return None
    reader.sees("")
    return fields if ion_type == "struct" and reader.at == len(reader.text) else None


def cast_value(value, target_type):
    ion_type, content = value
    if ion_type == "null":
        return None
    if isinstance(target_type, dict) and ion_type == "struct":
        return {
            name: cast_value(content.get(name, ("null", None)), dtype)
            for name, dtype in target_type.items()
        }
    if target_type == "string" and ion_type == "string":
        return content
    if (
        isinstance(target_type, dict)
        or target_type == "string"
        or ion_type != "number"
        or content is None
    ):
        raise IonTypeError
    unit, limit = {
        "bigint": ("1", 2**63),
        "decimal(10,0)": ("1", 10**10),
        "decimal(10,2)": ("0.01", 10**8),
    }[target_type]
    try:
        number = Decimal(content).quantize(Decimal(unit), ROUND_HALF_UP)
    except InvalidOperation:
        raise IonTypeError from None
    if abs(number) >= limit:
        raise IonTypeError
    return int(number) if target_type == "bigint" else number


def decode(line, schema):
    """Decode a non-blank line into (error reason, envelope). Exactly one of the two is None."""
    ((envelope_name, envelope_schema),) = schema.items()
    fields = parse(line)
    if fields is None:
        return "syntax", None
    if fields.get(envelope_name, ("null",))[0] != "struct":
        return "envelope", None
    try:
        return None, cast_value(fields[envelope_name], envelope_schema)
    except IonTypeError:
        return "type", None
