"""Decode Ion text lines into typed columns using only built-in functions.

A line is first parsed into its *raw values*: an array with the source text of every declared field,
in `_iter_field_types` order. A struct is represented as `{`, a string as an opening quote followed
by its unescaped content, and a missing or null field as empty or null. Building the typed record
and validating its types are then cheap expressions over that array.

Nearly all lines are compact and shallow, and take a fast path: one regular expression generated
from the schema validates the line and captures its raw values in a single pass. Other lines fall
back to a token-by-token conversion to JSON, whose parser validates nesting of any depth.

The expressions are SQL text, so the same decoder serves DataFrames, streams and catalog views.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

from exportlake.functions import ion_syntax as syntax
from exportlake.functions.sql_text import quote_identifier, let, quoted
from exportlake.tables import RecordSchema

_JSON_OPTIONS = "map('allowUnquotedControlChars', 'true')"
_QUOTES = quoted("'\"")
_UNDECLARED_VALUE = syntax.compact_value_pattern(depth=2)


def decoded(line: str, schema: RecordSchema) -> str:
    """Build a SQL generator that emits one row with two columns: the line's `reason` and its typed envelope.

    `reason` is the rejection reason (`syntax`, `envelope` or `type`), or null for a valid line.
    Filters cannot be pushed down through a generator, so the line is decoded exactly once.
    """
    ((name, envelope_schema),) = schema.items()
    envelope = _cast_to_declared_type(
        envelope_schema, (f"spelled[{position}]" for position in count())
    )
    row = f"named_struct('reason', {_get_rejection_reason('spelled', schema)}, {quoted(name)}, {envelope})"
    return f"inline(transform(array({_spellings(line, schema)}), spelled -> {row}))"


def reason(line: str, schema: RecordSchema) -> str:
    """Return only the rejection `reason` that `decoded` would produce."""
    return let(
        "spelled", _spellings(line, schema), _get_rejection_reason("spelled", schema)
    )


def members(line: str, envelope_name: str) -> str:
    """Extract every top-level field of the line's envelope as (name, raw value), declared or not.

    For duplicate names, the last field is kept. The result is null if the line has no such envelope.
    """
    prefix_pattern = (
        rf"{syntax.COMPACT_START}\{{{_compact_name_pattern(envelope_name)}:\{{"
    )
    member_pattern = rf"({syntax.COMPACT_NAME}):({_UNDECLARED_VALUE})(?:,|(?=\}}))"
    line_pattern = rf"{prefix_pattern}(?:{member_pattern})*+\}}\}}\z"
    next_member_pattern = quoted(rf"(?:{prefix_pattern}|\G){member_pattern}")
    fast_path = f"""zip_with(
        regexp_extract_all({line}, {next_member_pattern}, 1), regexp_extract_all({line}, {next_member_pattern}, 2),
        (name, spelling) -> named_struct('key', btrim(name, {_QUOTES}), 'value', spelling))"""
    envelope_json = f"{_from_json(_ion_to_json(line), [envelope_name])}.{quote_identifier(envelope_name)}"
    fallback = f"map_entries(from_json({envelope_json}, 'map<string,string>', {_JSON_OPTIONS}))"
    deduplicated = """if(size(array_distinct(found.key)) = size(found), found, filter(found,
        (member, i) -> NOT array_contains(slice(found.key, i + 2, size(found)), member.key)))"""
    entries = f"if({line} RLIKE {quoted(line_pattern)}, {fast_path}, {fallback})"
    return let("found", entries, deduplicated)


def extract_struct_text(line: str, envelope_name: str, name: str) -> str:
    """Extract the source text of the struct `name` from the envelope. The line must be valid and contain it.

    Nothing is decoded, so every field keeps its original type and representation, declared or not.
    """
    is_field_name = "endswith(token, ':')"
    field_name = _parse_field_name("token")
    initial_state = "named_struct('next', 1, 'depth', 0, 'enveloped', false, 'wanted', false, 'head', 1, 'tail', 0)"
    next_state = f"""named_struct(
        'next', scan.next + 1,
        'depth', scan.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
        'enveloped', if(scan.depth = 1 AND {is_field_name}, {field_name} <=> {quoted(envelope_name)}, scan.enveloped),
        'wanted', if(scan.depth <= 2 AND {is_field_name},
            scan.depth = 2 AND scan.enveloped AND {field_name} <=> {quoted(name)}, scan.wanted),
        'head', if(scan.wanted AND scan.depth = 2 AND token = '{{', scan.next, scan.head),
        'tail', if(scan.wanted AND scan.depth = 3 AND token = '}}', scan.next, scan.tail))"""
    raw_tokens, tokens = (
        f"regexp_extract_all({line}, {quoted(syntax.TOKEN)}, {group})"
        for group in (0, 1)
    )
    text = f"array_join(slice({raw_tokens}, scan.head, scan.tail - scan.head + 1), '')"
    return f"aggregate({tokens}, {initial_state}, (scan, token) -> {next_state}, scan -> {text})"


def infer_ion_type(raw_value: str) -> str:
    """Infer the Ion type of a raw value: null, bool, number, string, list, struct, blob or other."""
    number_pattern = f"{syntax.RADIX_INTEGER}|{syntax.NUMBER}|nan|[+-]inf"
    return f"""CASE WHEN startswith({raw_value}, '"') THEN 'string'
                    WHEN {raw_value} IS NULL OR {_matches_pattern(raw_value, syntax.NULL)} THEN 'null'
                    WHEN {raw_value} IN ('true', 'false') THEN 'bool'
                    WHEN {_matches_pattern(raw_value, number_pattern)} THEN 'number'
                    WHEN {_matches_pattern(raw_value, syntax.BLOB)} THEN 'blob'
                    WHEN endswith({raw_value}, ']') THEN 'list'
                    WHEN {raw_value} RLIKE '^[{{](?![{{])' THEN 'struct'
                    ELSE 'other' END"""


def _spellings(line: str, schema: RecordSchema) -> str:
    """Extract the raw values of the declared fields, or null if `line` is not a single Ion struct."""
    # A failed match can leave stale captures, so an extra group confirms that the end was reached.
    pattern = rf"{syntax.COMPACT_START}\{{{_compact_members_pattern(schema, count(1))}(\}})\z|(?s:.++)"
    field_count = len(list(_iter_field_types(schema)))
    replacement = "\n".join(f"${position + 1}" for position in range(field_count + 1))
    fast_path = f"split(regexp_replace({line}, {quoted(pattern)}, {quoted(replacement)}), '\\n')"
    fallback = let(
        "root",
        _ion_to_json(line),
        f"if(root IS NULL, NULL, {_extract_json_fields('root', schema)})",
    )
    escaped = let(
        "compact",
        fast_path,
        f"if(get(compact, {field_count}) = '}}', compact, {fallback})",
    )
    unescaped = f"transform(escaped, spelling -> {_unescape('spelling')})"
    return let(
        "escaped", escaped, f"if(contains({line}, '\\\\'), {unescaped}, escaped)"
    )


def _iter_field_types(schema: RecordSchema) -> Iterator[str | RecordSchema]:
    """Yield the declared type of every field in pre-order (each struct before its members)."""
    for field_type in schema.values():
        yield field_type
        if isinstance(field_type, dict):
            yield from _iter_field_types(field_type)


def _compact_name_pattern(*names: str) -> str:
    alternatives = "|".join(map(re.escape, names))
    return f"""(?:{alternatives}|"(?:{alternatives})"|'(?:{alternatives})')"""


def _compact_members_pattern(schema: RecordSchema, group_numbers: Iterator[int]) -> str:
    """Build a pattern for a struct's members, with one capturing group per `_iter_field_types` entry.

    A group keeps its last capture, which matches the rule for duplicate names. A duplicate struct
    would mix the captures of both occurrences, so a negative lookahead rejects it.
    """
    alternatives = []
    for name, field_type in schema.items():
        group = next(group_numbers)
        if isinstance(field_type, dict):
            value_pattern = rf"(?!\{group})(\{{){_compact_members_pattern(field_type, group_numbers)}\}}"
        elif field_type == "string":
            value_pattern = rf'("{syntax.STRING_CONTENT}|(?=n))(?:"|{syntax.NULL})'
        else:
            value_pattern = (
                rf"({syntax.COMPACT_NUMBER}(?!n)|(?=null))(?:{syntax.NULL})?+"
            )
        alternatives.append(f"{_compact_name_pattern(name)}:{value_pattern}")
    if not any(isinstance(field_type, dict) for field_type in schema.values()):
        alternatives.append(
            f"(?!{_compact_name_pattern(*schema)}:){syntax.COMPACT_NAME}:{_UNDECLARED_VALUE}"
        )
    return rf"(?:(?:{'|'.join(alternatives)})(?:,|(?=\}})))*+"


def _ion_to_json(line: str) -> str:
    """Convert the line to a JSON object whose scalars are strings holding their raw Ion values.

    The result is null unless the line is exactly one struct. The JSON parser ignores trailing content,
    so the line is wrapped in an array, followed by a sentinel that no converted token can equal.
    """
    json_token = f"""CASE
        WHEN token = '' THEN '?'
        WHEN token IN ('{{', '}}', '[', ']', ',') THEN token
        WHEN endswith(token, ':') THEN {_quote_json_string(_parse_field_name("token"))} || ':'
        WHEN startswith(token, '"') THEN {_quote_json_string("left(token, length(token) - 1)")}
        WHEN {_matches_pattern("token", syntax.NULL)} THEN 'null'
        ELSE {_quote_json_string(_normalize_number("token"))} END"""
    tokens = f"regexp_extract_all({line}, {quoted(syntax.TOKEN)}, 1)"
    json_text = f"'[' || array_join(transform({tokens}, token -> {json_token}), '') || ',\"?\"]'"
    is_single_object = f"size(parsed) = 2 AND get(parsed, 1) = '?' AND {_is_json_object('get(parsed, 0)')}"
    parsed = f"from_json({json_text}, 'array<string>', {_JSON_OPTIONS})"
    root = let("parsed", parsed, f"if({is_single_object}, parsed[0], NULL)")
    return f"if({line} RLIKE {quoted(syntax.POSSIBLE_END)}, {root}, NULL)"


def _parse_field_name(token: str) -> str:
    delimiter_pattern = quoted(r"""\A['"]|['"]?\s*:\z""")
    return let(
        "name", f"regexp_replace({token}, {delimiter_pattern}, '')", _unescape("name")
    )


def _extract_json_fields(json: str, schema: RecordSchema) -> str:
    """Extract the raw values of the fields in `schema` from a JSON object produced by `_ion_to_json`."""
    arrays = []
    for name, field_type in schema.items():
        member = f"object.{quote_identifier(name)}"
        if isinstance(field_type, dict):
            arrays.append(f"array(if({_is_json_object(member)}, '{{', {member}))")
            arrays.append(_extract_json_fields(member, field_type))
        else:
            arrays.append(f"array({member})")
    return let("object", _from_json(json, list(schema)), f"concat({', '.join(arrays)})")


def _from_json(json: str, names: list[str]) -> str:
    schema = ", ".join(f"{quote_identifier(name)} string" for name in names)
    return f"from_json({json}, {quoted(schema)}, {_JSON_OPTIONS})"


def _quote_json_string(text: str) -> str:
    return rf"""'"' || replace(replace({text}, '\\', '\\\\'), '"', '\\"') || '"'"""


def _is_json_object(text: str) -> str:
    return f"left({text}, 2) IN ('{{\"', '{{}}')"


def _matches_pattern(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {quoted(anchored_pattern)}"


def _normalize_number(token: str) -> str:
    """Normalize numeric literals that a cast would reject or be slow on; leave other tokens unchanged."""
    zero_or_underflow = r"-?[0._]++[dDeE].*|[^dDeE]++[dDeE]-0*+\d{6,}"
    digits = f"regexp_replace({token}, '^-?0.0*(?=.)|_', '')"
    radix = f"if({token} ILIKE '%x%', 16, 2)"
    return f"""CASE
        WHEN {_matches_pattern(token, syntax.NUMBER)} THEN if({_matches_pattern(token, zero_or_underflow)}, '0', replace({token}, '_'))
        WHEN {_matches_pattern(token, syntax.RADIX_INTEGER)} AND length({digits}) * log2({radix}) <= 64
            THEN if(startswith({token}, '-'), '-', '') || conv({digits}, {radix}, 10)
        ELSE {token} END"""


def _unescape(text: str) -> str:
    control_char_cases = " ".join(
        f"WHEN '{letter}' THEN char({ord(control_char)})"
        for letter, control_char in syntax.ESCAPES.items()
    )
    decoded_segment = rf"""CASE
        WHEN NOT startswith(piece, '\\') THEN piece
        WHEN length(piece) = 2 THEN CASE right(piece, 1) {control_char_cases} ELSE right(piece, 1) END
        WHEN startswith(piece, '\\x') THEN decode(unhex(right(piece, 2)), 'ISO-8859-1')
        WHEN startswith(piece, '\\u') THEN decode(unhex(replace(piece, '\\u')), 'UTF-16BE')
        WHEN startswith(piece, '\\U0000') THEN decode(unhex(right(piece, 4)), 'UTF-16BE')
        ELSE decode(unhex(right(piece, 8)), 'UTF-32') END"""
    segments = f"regexp_extract_all({text}, {quoted(syntax.STRING_SEGMENT)}, 0)"
    unescaped = f"array_join(transform({segments}, piece -> {decoded_segment}), '')"
    return rf"if(contains({text}, '\\'), {unescaped}, {text})"


def _cast_to_declared_type(
    field_type: str | RecordSchema, raw_values: Iterator[str]
) -> str:
    raw_value = next(raw_values)
    if isinstance(field_type, dict):
        fields = (
            f"{quoted(name)}, {_cast_to_declared_type(child, raw_values)}"
            for name, child in field_type.items()
        )
        return f"if({raw_value} = '{{', named_struct({', '.join(fields)}), NULL)"
    if field_type == "string":
        return f"""if(startswith({raw_value}, '"'), substr({raw_value}, 2), NULL)"""
    return _parse_number(raw_value, field_type)


def _parse_number(raw_value: str, sql_type: str) -> str:
    """Cast a raw value to `sql_type`, rounding half away from zero; null if it is non-numeric or overflows."""
    number = f"replace(lower(nullif({raw_value}, '')), 'd', 'e')"
    if sql_type.endswith("int"):
        number = f"try_cast({number} AS decimal(19,0))"
    return f"try_cast({number} AS {sql_type})"


def _get_rejection_reason(raw_values: str, schema: RecordSchema) -> str:
    any_type_mismatch = " OR ".join(
        _has_type_mismatch(f"{raw_values}[{position}]", field_type)
        for position, field_type in enumerate(_iter_field_types(schema))
    )
    return f"""CASE WHEN {raw_values} IS NULL THEN 'syntax'
                    WHEN {raw_values}[0] IS DISTINCT FROM '{{' THEN 'envelope'
                    WHEN {any_type_mismatch} THEN 'type' END"""


def _has_type_mismatch(raw_value: str, field_type: str | RecordSchema) -> str:
    if isinstance(field_type, dict):
        return f"{raw_value} NOT IN ('', '{{')"
    if field_type == "string":
        return f"""({raw_value} != '' AND NOT startswith({raw_value}, '"'))"""
    return f"({raw_value} != '' AND {_parse_number(raw_value, field_type)} IS NULL)"
