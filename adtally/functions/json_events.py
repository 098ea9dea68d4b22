"""Column expressions that decode, validate and encode JSON event messages.

All of them are Spark built-ins, so they run inside whole-stage code generation and never
leave the JVM. The rules they implement:

- A message is one JSON object; text after the closing brace is ignored. Single quotes, non-numeric
  numbers (NaN), truncated text, top-level arrays or scalars, empty and null values are malformed,
  and so is a value that is not valid UTF-8.
- Member names must be among the six event fields, exact case.
- An id may be a string, a number or a boolean; numbers and booleans keep their JSON text as
  written. Arrays and objects are rejected. A repeated member: the last one wins.
- The JSON literal ``null`` (optionally padded with white space) is neither valid nor invalid:
  the stream skips it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally import model

CORRUPT = "_corrupt"
NON_SCALAR = "_non_scalar"

# Strict JSON reading: no single quotes and no NaN/Infinity tokens; anything that does not parse
# lands in the corrupt-record column instead of failing the job.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Fast path: every id read as text. Used when every member value in the message is a string.
STRING_SCHEMA = ", ".join(f"{f} string" for f in model.EVENT_FIELDS) + f", {CORRUPT} string"
# Exact path: every id read as a variant so that its JSON type (string, number, array, ...) stays
# visible. Used only for the few messages that hold a non-string member value.
VARIANT_SCHEMA = ", ".join(f"{f} variant" for f in model.EVENT_FIELDS) + f", {CORRUPT} string"

_WS = r"[ \t\r\n]*"


def message_text(value: Column) -> Column:
    """The message value read as text (binary values are cast, invalid UTF-8 stays visible)."""
    return value.cast("string")


def is_literal_null(text: Column) -> Column:
    """True for the JSON literal null with optional white space around it."""
    return F.coalesce(text.rlike(rf"^{_WS}null{_WS}$"), F.lit(False))


def is_valid_utf8(text: Column) -> Column:
    return F.call_function("is_valid_utf8", text)


def parse_event_strings(text: Column) -> Column:
    """Parse the text into a struct of six string ids plus the corrupt-record marker."""
    return F.from_json(text, STRING_SCHEMA, JSON_READ_OPTIONS)


def parse_event_variants(text: Column) -> Column:
    """Parse the text into a struct of six variant ids plus the corrupt-record marker."""
    return F.from_json(text, VARIANT_SCHEMA, JSON_READ_OPTIONS)


def only_string_values(text: Column) -> Column:
    """True when no member value can be a number, boolean, null, array or object.

    Every ':' that is followed by something other than a quote is a non-string value (or a
    colon inside a string, which merely sends the message down the exact path).
    """
    return ~text.rlike(rf':{_WS}[^" \t\r\n]') & ~text.rlike(rf':{_WS}$')


def object_member_names(text: Column) -> Column:
    """Top-level member names of a JSON object, repeats included; null when not an object."""
    return F.json_object_keys(text)


# The leading flat JSON object; a brace inside a string doesn't end it.
FIRST_OBJECT = r'''^[^{]*\{(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\}'''


def json_type(variant: Column) -> Column:
    """The JSON type of a variant id: STRING, BOOLEAN, VOID (JSON null), ARRAY<..>, a number type."""
    return F.schema_of_variant(variant)


def is_non_scalar(type_name: Column) -> Column:
    return type_name.startswith("ARRAY") | type_name.startswith("OBJECT")


def _written_name(field: str) -> str:
    """A pattern for a member name whose letters may be written as escapes (``\\u0074`` for t)."""
    return '"' + "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in field) + '"'


def id_text(variant: Column, type_name: Column, text: Column, field: str) -> Column:
    """The id as text. Strings are unescaped; numbers keep the digits as written in the message.

    Spark normalises numbers when it parses them (``1.50`` becomes ``1.5``), so for a numeric id
    the last ``"field": number`` token of the message's first object is used instead.
    """
    as_string = F.variant_get(variant, "$", "string")
    text = F.regexp_extract(text, FIRST_OBJECT, 0)
    number_token = F.try_element_at(
        F.regexp_extract_all(
            text, F.lit(rf"{_written_name(field)}{_WS}:{_WS}(-?[0-9][0-9.eE+\-]*)"), F.lit(1)
        ),
        F.lit(-1),
    )
    is_number = ~type_name.isin("STRING", "BOOLEAN", "VOID") & ~is_non_scalar(type_name)
    return (
        F.when(type_name.isNull() | (type_name == "VOID"), F.lit(None).cast("string"))
        .when(is_number, F.coalesce(number_token, as_string))
        .otherwise(as_string)
    )


def exact_ids(variants: Column, text: Column) -> Column:
    """A struct of the six ids as text, and whether any of them is an array or object."""
    types = {f: json_type(variants[f]) for f in model.EVENT_FIELDS}
    ids = [id_text(variants[f], types[f], text, f).alias(f) for f in model.EVENT_FIELDS]
    non_scalar = F.array_contains(F.array(*[F.coalesce(is_non_scalar(t), F.lit(False)) for t in types.values()]), True)
    return F.struct(*ids, non_scalar.alias(NON_SCALAR))


# Uppercase hex escapes that the JSON writer emits for control characters; encoded events use
# lower-case hex (\u001f), the form a JavaScript producer writes.
_UPPER_HEX_CONTROL_ESCAPES = ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F")


def _lower_hex_escapes(json_text: Column) -> Column:
    fixed = json_text
    for code in _UPPER_HEX_CONTROL_ESCAPES:
        # Only a backslash preceded by an even number of backslashes starts an escape.
        fixed = F.regexp_replace(
            fixed, rf"(?<!\\)((?:\\\\)*)\\u{code}", F.lit(r"$1\\u" + code.lower())
        )
    return F.when(F.instr(json_text, "\\u00") > 0, fixed).otherwise(json_text)


def encode_event(*ids: Column) -> Column:
    """Compact JSON of the six ids in event order; null ids are left out, every id is a string.

    Only quote, backslash and control characters are escaped; other characters are written as
    they are, in UTF-8.
    """
    cols = ids or tuple(F.col(f) for f in model.EVENT_FIELDS)
    struct = F.struct(*[c.cast("string").alias(f) for c, f in zip(cols, model.EVENT_FIELDS)])
    return _lower_hex_escapes(F.to_json(struct, {"ignoreNullFields": "true"}))
