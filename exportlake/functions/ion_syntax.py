"""Java regular expressions for the tokens of Ion text.

Every quantifier is possessive, so matching takes linear time and constant stack space on lines of
any length. Triple-quoted long strings and nested s-expressions do not occur in exports and are
not supported; a line that contains them is treated as a syntax error.
"""

_HEX = "[0-9a-fA-F]"
_BMP_CODE_POINT = f"(?![dD][89a-fA-F]){_HEX}{{4}}"
_ESCAPE = (
    rf"""\\(?:["\\/'?0abtnvfr]|x{_HEX}{{2}}|(?:u|U0000){_BMP_CODE_POINT}"""
    rf"|u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}|U00(?:0[1-9a-fA-F]|10){_HEX}{{4}})"
)
_DIGITS = r"\d(?:_?\d)*+"
_SPACE = r"(?:\s++|/\*(?:[^*]++|\*(?!/))*+\*/|//[^\n]*+)*+"

# Maps Ion's single-character escapes to their control characters.
ESCAPES = {
    "0": "\0",
    "a": "\a",
    "b": "\b",
    "t": "\t",
    "n": "\n",
    "v": "\v",
    "f": "\f",
    "r": "\r",
}

BLANK_LINE = r"\A[ \t]*+\z"
# A line is truncated if it neither ends with a closing brace nor has a comment that could follow one.
POSSIBLE_END = r"\}\s*+\z|/[/*]"
VERSION_MARKER = "$ion_1_0"
IDENTIFIER = r"[A-Za-z_$][\w$]*+"
STRING_CONTENT = rf'[^"\\\n]*+(?:{_ESCAPE}[^"\\\n]*+)*+'
NULL = r"null(?:\.(?:null|bool|int|float|decimal|timestamp|string|symbol|blob|clob|struct|list|sexp))?+"
NUMBER = rf"-?+(?!0[\d_]){_DIGITS}(?:\.(?:{_DIGITS})?+)?+(?:[dDeE][+-]?+\d++)?+"
RADIX_INTEGER = rf"-?+0(?:[xX]{_HEX}(?:_?{_HEX})*+|[bB][01](?:_?[01])*+)"
BLOB = r"\{\{[A-Za-z0-9+/=\s]*+\}\}"

_STRING = f'"{STRING_CONTENT}"'
_SYMBOL = rf"(?:(?!(?:null|true|false|nan)(?![\w$])){IDENTIFIER}|'(?:[^'\\\n]++|{_ESCAPE})*+')"
_TIMESTAMP = (
    r"\d{4}(?:T|-\d\dT|-\d\d-\d\d(?:T(?:\d\d:[\d:.]++(?:Z|[+-]\d\d:\d\d))?+)?+)"
)
_SCALAR = (
    rf"{_STRING}|{_SYMBOL}|{BLOB}|\{{\{{\s*+{_STRING}\s*+\}}\}}|\((?:[^()\"]++|{_STRING})*+\)"
    rf"|{_TIMESTAMP}|{RADIX_INTEGER}|{NUMBER}|{NULL}|true|false|nan|[+-]inf"
)
_FIELD_NAME = rf"(?:{_SYMBOL}|{_STRING})\s*+:(?!:)"
_ANNOTATIONS = rf"(?:(?:{_SYMBOL}\s*+::{_SPACE})++(?![,\]}}]|{_FIELD_NAME}))?+"
_TRAILING_COMMA = rf"(?:(?<![\[{{,:]){_SPACE},(?={_SPACE}[\]}}]))?+"

# Group 1 captures a field name with its colon, a scalar or a punctuation mark, and is empty for
# invalid input. Syntax with no JSON equivalent is matched outside the group: the version marker,
# comments, annotations and trailing commas.
TOKEN = (
    rf"(?:\A\s*+\{VERSION_MARKER}(?![\w$:]))?+{_SPACE}{_ANNOTATIONS}"
    rf"({_FIELD_NAME}|{_SCALAR}|[\[\]{{}},]){_TRAILING_COMMA}{_SPACE}|(?s:.++)"
)

# A run of plain text or one escape; adjacent UTF-16 escapes match together to preserve surrogate pairs.
STRING_SEGMENT = r"[^\\]++|(?:\\u.{4})++|\\U.{8}|\\x..|\\."

# The compact format that exporters write: no whitespace, and exponents of at most one digit.
COMPACT_START = rf"\A(?:\{VERSION_MARKER} )?+"
COMPACT_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d*+)?+(?:[dDeE][+-]?+\d)?+"
COMPACT_NAME = rf"""(?:(?!(?:null|true|false|nan):){IDENTIFIER}|"\w++"|'\w++')"""


def compact_value_pattern(depth: int) -> str:
    """Build a pattern for a compact value with at most `depth` levels of nested lists and structs."""
    scalar = rf"{_STRING}|{COMPACT_NUMBER}|true|false|{NULL}|{BLOB}"
    if depth == 0:
        return f"(?:{scalar})"
    inner = compact_value_pattern(depth - 1)
    annotation = rf"(?:(?=[^\"]){COMPACT_NAME}::)?+"
    return (
        rf"(?:{scalar}|{annotation}\[(?:{inner}(?:,|(?=\])))*+\]"
        rf"|\{{(?:{COMPACT_NAME}:{inner}(?:,|(?=\}})))*+\}})"
    )
