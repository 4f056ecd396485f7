"""Strict, lossless reading of JSON text with built-in functions.

Reading fields as strings with ``from_json`` loses three things that validation needs. It cannot tell
``0`` from ``"0"`` or ``[]`` from ``"[]"``, it respells numbers (``1.50`` becomes ``1.5``), and it
ignores whatever follows the first value.

So text is *tagged* first, in one regex pass that leaves an ordinary record unchanged. Numbers and
booleans become strings that start with ``#``; a real string gets a ``#`` only if it starts with ``#``,
``[`` or ``{``. What ``from_json`` then returns, a *tagged value*, is unambiguous:

    JSON      tagged value        JSON      tagged value
    1.50      #1.50               "1.50"    1.50
    true      #true               "#true"   ##true
    []        []                  "[]"      #[]
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repeated groups are possessive, which keeps Java's regex engine from recursing on long texts.
_WHITESPACE = r"[ \t\r\n]*"
_STRING_BODY = r'[^"\\]*(?:\\.[^"\\]*)*+'
_PUNCTUATION_OR_NULL = r"[ \t\r\n{}\[\]:,nul]*"
_ZERO = r"-?0(?:\.0+)?(?:[eE][+-]?\d+)?"
# NaN and Infinity are not JSON, but common encoders write them, and one must not cost a whole file.
_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|NaN|-?Infinity"
_AMBIGUOUS_START = r"[#\[{]|\\u00(?:23|[57][bB])"

# The parser's limits on depth and on digits can be lifted, but not its limit of 50,000 characters on a key.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen"), str(2**31 - 1)
)
_MAX_KEY_CHARS = 25_000
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}
_CORRUPT_RECORD_OPTIONS = {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": "malformed"}


def _build_skip_pattern(string_start: str) -> str:
    """Pattern that captures all up to the next literal or the next string with the given start."""
    other_string = rf'"(?!{string_start}){_STRING_BODY}"'
    return rf"\G((?>{_PUNCTUATION_OR_NULL})(?:{other_string}{_PUNCTUATION_OR_NULL})*+)"


def tag(text: Column) -> Column:
    """Tag JSON text. Well-formed text stays well-formed, and malformed text stays malformed."""
    token = rf'(?:"({_STRING_BODY})"|({_LITERAL})(?!\s*+:))'
    return F.regexp_replace(
        text, _build_skip_pattern(_AMBIGUOUS_START) + token, '$1"#$2$3"'
    )


def untag(tagged: Column) -> Column:
    """Undo :func:`tag`."""
    token = rf'(?:"#({_LITERAL})"|(")#({_STRING_BODY}"))'
    return F.regexp_replace(tagged, _build_skip_pattern("#") + token, "$1$2$3$4")


def truncate_keys(text: Column) -> Column:
    """Cut keys that are too long for the parser. Well-formed text stays well-formed, and malformed text stays so."""
    char = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
    passed = rf'[^"]*+(?:"(?:{char}{{0,{_MAX_KEY_CHARS}}}+"|{_STRING_BODY}"(?!\s*+:))[^"]*+)*+'
    shortened = F.regexp_replace(
        text, rf'\G({passed}"{char}{{{_MAX_KEY_CHARS}}}+){char}++"', '$1"'
    )
    return F.when(F.octet_length(text) > _MAX_KEY_CHARS, shortened).otherwise(text)


def is_well_formed(balanced: Column) -> Column:
    """Whether text whose first bracket is closed by its last is JSON. The parser skims it and builds no values."""

    def skims(text: Column) -> Column:
        wrapped = F.concat(F.lit('{"skipped":'), text, F.lit(',"#":true}'))
        return F.from_json(
            wrapped,
            "`#` boolean",
            {**_STRICT_OPTIONS, "allowNonNumericNumbers": "true"},
        )["#"]

    return F.coalesce(skims(balanced), skims(truncate_keys(balanced)), F.lit(False))


def needs_no_tag(value: Column) -> Column:
    """Whether a value that was read from untagged text is surely what tagged text would have given."""
    # Digits and the minus sign sort before the colon, which rules out most values without a pattern.
    is_numeric = (
        (value < ":") & ~value.contains(":") & value.rlike(r"^-?[\d.]+(?:E-?\d+)?\z")
    )
    is_word = value.isin("true", "false", '"Infinity"', '"-Infinity"')
    return value.isNull() | ~(is_numeric | is_word | F.ascii(value).isin(*b"#[{"))


def parse_with_schema(text: Column, schema: str) -> Column:
    """An object's text read with a declared schema. The values count only if :func:`fits_schema` holds.

    A marker goes in front of the last brace, where it is found only if that brace closes the first value.
    """
    could_hold_marker = text.contains('"#"') | text.contains(r"\u0023")
    unclosed = F.substr(text.cast("binary"), F.lit(1), F.octet_length(text) - 1).cast(
        "string"
    )
    marked = F.when(
        text.endswith("}") & ~could_hold_marker, F.concat(unclosed, F.lit(',"#":true}'))
    )
    return F.from_json(
        marked, f"{schema}, `#` boolean, malformed string", _CORRUPT_RECORD_OPTIONS
    )


def matches_schema(parsed: Column) -> Column:
    """Whether :func:`parse_typed` found exactly one well-formed object, with the declared nesting."""
    return parsed["#"] & parsed["malformed"].isNull()


def parse_object(tagged: Column, keys: tuple[str, ...]) -> Column:
    """Struct of the tagged values of ``keys``; null unless the whole text is one well-formed object.

    The text is parsed with a marker behind it, which comes second only if the text is exactly one value. Tagged
    text cannot imitate the marker, because its own ``"#end"`` has become ``"##end"``.
    """
    fields = ", ".join(f"`{key}`: string" for key in (*keys, "#end"))
    parsed = F.from_json(
        F.concat(F.lit('{"#values":['), tagged, F.lit(',{"#end":"#end"}]}')),
        f"`#values` array<struct<{fields}>>, malformed string",
        _CORRUPT_RECORD_OPTIONS,
    )

    def value_if_whole(result: Column) -> Column:
        values = result["#values"]
        return F.when(
            result["malformed"].isNull() & (F.get(values, 1)["#end"] == "#end"),
            F.get(values, 0),
        )

    return evaluate_once(parsed, value_if_whole)


def evaluate_once(costly: Column, derive: Callable[[Column], Column]) -> Column:
    """``derive(costly)``, with ``costly`` evaluated once however often ``derive`` mentions it."""
    return F.transform(F.array(costly), derive)[0]


def extract_fields(value: Column, keys: tuple[str, ...]) -> Column:
    """Struct of the tagged values of ``keys`` within a tagged value; null if that is no object."""
    schema = ", ".join(f"`{key}` string" for key in keys)
    return F.from_json(F.when(is_object(value), value), schema, _STRICT_OPTIONS)


def extract_nested_fields(value: Column, key: str, keys: tuple[str, ...]) -> Column:
    """Like :func:`members` for the object under ``key``, whose other values are skipped however deep they are."""
    fields = ", ".join(f"`{inner}`: string" for inner in keys)
    return F.from_json(value, f"`{key}` struct<{fields}>", _STRICT_OPTIONS)[key]


def object_keys(value: Column) -> Column:
    """The distinct, decoded keys of a tagged value. It has none unless it is an object."""
    keys = F.transform(F.array_distinct(F.json_object_keys(value)), _drop_tag)
    return F.when(is_object(value), keys).otherwise(F.array())


def is_object(value: Column) -> Column:
    return value.startswith("{")


def json_type(value: Column) -> Column:
    """'null', 'object', 'array', 'boolean', 'number' or 'string' for a tagged value."""
    return (
        F.when(value.isNull(), "null")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("#true", "#false"), "boolean")
        .when(value.startswith("#") & value.rlike(r"^#[^#\[{]"), "number")
        .otherwise("string")
    )


def to_text(value: Column) -> Column:
    """A tagged value as column text: a string decoded, anything else as its JSON."""
    return F.when(is_object(value) | value.startswith("["), untag(value)).otherwise(
        _drop_tag(value)
    )


def raw_json_type(text: Column) -> Column:
    """Like :func:`json_type`, for untagged JSON text without outer spaces."""
    types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    by_first_char = F.create_map(
        *[F.lit(part) for entry in types.items() for part in entry]
    )
    return F.coalesce(
        F.try_element_at(by_first_char, F.substring(text, 1, 1)), F.lit("number")
    )


def parse_integer(value: Column) -> Column:
    """A tagged value as a decimal if it was a JSON integer of at most 38 digits, else null."""
    is_integer = value.startswith("#") & value.rlike(r"^#-?\d{1,38}\z")
    return F.when(is_integer, _drop_tag(value).try_cast("decimal(38,0)"))


def is_falsy(value: Column) -> Column:
    """Whether a tagged value says nothing: absent, null, false, "", zero, NaN, [] or {}."""
    is_zero = value.startswith("#") & value.rlike(rf"^#{_ZERO}\z")
    return value.isNull() | value.isin("", "#false", "#NaN", "[]", "{}") | is_zero


def is_falsy_document(text: Column) -> Column:
    """Whether untagged text is well-formed JSON that says nothing: null, false, "", zero, [] or {}."""
    return text.rlike(
        rf'^{_WHITESPACE}(?:null|false|""|{_ZERO}|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}){_WHITESPACE}\z'
    )


def _drop_tag(value: Column) -> Column:
    return F.when(value.startswith("#"), F.substr(value, F.lit(2))).otherwise(value)
