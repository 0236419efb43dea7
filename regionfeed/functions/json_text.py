"""Strict JSON parsing that preserves each value's original text and never fails a job.

Spark's parsers reformat numbers and do not distinguish the string ``"7"`` from the number ``7``.
Where that matters, the input is *tagged* first: strings get a marker prefix, and numbers other than
short integers become marked strings. When parsed as a string, a tagged value retains its JSON type
and original text. Each marker is the sentinel character U+FDD0 followed by a letter. A sentinel
already in the input, raw or escaped, gets a reserved letter appended, so untagging is lossless.

Spark's parsers also ignore anything after the first value. Each input is therefore parsed inside a
wrapper object whose last key must be reached. That key is another marker, which cannot occur in
tagged input or in input without U+FDD0, so the input cannot close the wrapper early undetected.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from regionfeed.functions.times import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL = "\ufdd0"
_STRING_MARK, _NUMBER_MARK, _NUMBER_END, _OWN_MARK, _SEAL = (
    _SENTINEL + letter for letter in "sneoz"
)
_ANY_TAG_PATTERN = (
    f'{_STRING_MARK}|"?{_NUMBER_MARK}|{_NUMBER_END}"?|(?={_OWN_MARK})(.).'
)
# An escape sequence only applies when preceded by an even number of backslashes.
_SENTINEL_PATTERN = rf"(?<!\\)(?:\\\\)*+\\u(?i:fdd0)|{_SENTINEL}"

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,17})(?![0-9.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
# Both patterns are anchored to the end of the previous match, so they never start inside a string.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+)"({_STRING_TAIL_PATTERN})'
)
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_TAIL_PATTERN}|{_SHORT_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
_LOSSY_NUMBER_HINT_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]{19}|-?[0-9]++[.eE])"
_SENTINEL_HINTS = (_SENTINEL, "\\ufd", "\\ufD", "\\uFd", "\\uFD")

# Schema for a JSON object with arbitrary keys. Its values stay tagged.
JSON_OBJECT_TYPE = MapType(StringType(), StringType())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def tag_json(text: Column | str) -> Column:
    """Tag the values in the JSON ``text``. The result is valid JSON if and only if the input is."""
    escaped = F.regexp_replace(as_column(text), _SENTINEL_PATTERN, f"$0{_OWN_MARK[1]}")
    strings_tagged = F.regexp_replace(
        escaped, _NEXT_STRING_VALUE_PATTERN, f'$1"{_STRING_MARK}$2'
    )
    return F.regexp_replace(
        strings_tagged, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2{_NUMBER_END}"'
    )


def tag_json_if_needed(text: Column) -> Column:
    """Tag ``text`` only if parsing could be lossy. For callers that simply untag every value."""
    return F.when(_can_skip_tagging(text), text).otherwise(tag_json(text))


def untag_json(value: Column) -> Column:
    """Convert a tagged value to text: the content of a string, or compact JSON for other types."""
    return F.when(
        value.contains(_SENTINEL), F.regexp_replace(value, _ANY_TAG_PATTERN, "$1")
    ).otherwise(value)


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARK), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_integer(value: Column) -> Column:
    """Check whether a tagged value is a JSON number without a fraction or an exponent."""
    return value.rlike(rf"\A(?:{_NUMBER_MARK})?-?[0-9]+(?:{_NUMBER_END})?\z")


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse tagged ``text`` as exactly one JSON value, returning null on any ``schema`` mismatch.

    Keys must match exactly. Duplicate keys use the last value, and unknown keys are ignored.
    """
    # Maps and arrays keep every entry, so any extra content injected by the input is detectable.
    wrapper_schema = StructType().add(_SEAL, MapType(StringType(), ArrayType(schema)))
    wrapped = F.concat(
        F.lit(f'{{"{_SEAL}":{{"value":['), text, F.lit(f'],"{_SEAL}":[]}}}}')
    )

    def unwrap(parsed: Column) -> Column:
        payload = parsed[_SEAL]
        is_wrapper_valid = (
            (F.size(payload) == 2)
            & payload[_SEAL].isNotNull()
            & parsed.corrupt.isNull()
        )
        return F.when(
            is_wrapper_valid & (F.size(payload["value"]) == 1), payload["value"][0]
        )

    return let(
        F.from_json(
            wrapped, wrapper_schema.add("corrupt", StringType()), _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def parse_json_map(text: Column) -> Column:
    """Parse a tagged object into a map of each key to its last tagged value; null for non-objects."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = F.reverse(F.map_keys(entries))
        values = F.reverse(F.map_values(entries))

        def build_entry(key: Column) -> Column:
            return F.struct(untag_json(key), values[F.array_position(keys, key) - 1])

        return F.map_from_entries(
            F.transform(F.array_distinct(F.map_keys(entries)), build_entry)
        )

    return let(parse_json_strict(text, JSON_OBJECT_TYPE), deduplicate_keys)


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse ``text`` as exactly one JSON object matching ``schema``, or return null.

    The schema may contain strings, longs, and at most one array of objects (structs or
    ``JSON_OBJECT_TYPE``). A non-string value in a string field becomes its original JSON text,
    without whitespace. A long field accepts null or an integer, clamped to the long range; any
    other value makes the result null. The array field is null if its value is not an array, and
    non-object elements become null.

    Most inputs match the schema and contain nothing Spark would reformat, so they are parsed once.
    The rest fall back to tagging, with the array split into one JSON string per element.
    """
    text = as_column(text)
    array_fields = [field for field in schema if isinstance(field.dataType, ArrayType)]

    def build_raw_schema(array_field_type: DataType) -> StructType:
        raw_schema = StructType()
        for field in schema:
            raw_schema.add(
                field.name, array_field_type if field in array_fields else StringType()
            )
        return raw_schema

    def nullify_array_field(parsed: Column) -> Column:
        return parsed.withField(
            array_fields[0].name, F.lit(None).cast(ArrayType(StringType()))
        )

    def parse_tagged(tagged: Column) -> Column:
        raw_struct = parse_json_strict(
            tagged, build_raw_schema(ArrayType(StringType()))
        )
        if array_fields:
            string_struct = parse_json_strict(tagged, build_raw_schema(StringType()))
            raw_struct = F.coalesce(raw_struct, let(string_struct, nullify_array_field))
        return let(raw_struct, lambda parsed: _decode_value(parsed, schema))

    slow_path = let(tag_json(text), parse_tagged)
    if any(field.dataType.elementType == JSON_OBJECT_TYPE for field in array_fields):
        return slow_path
    use_fast_path = (
        _can_skip_tagging(text)
        if "string" in schema.simpleString()
        else _has_no_sentinel(text)
    )
    return F.coalesce(F.when(use_fast_path, parse_json_strict(text, schema)), slow_path)


def _has_no_sentinel(text: Column) -> Column:
    return ~reduce(Column.__or__, map(text.contains, _SENTINEL_HINTS))


def _can_skip_tagging(text: Column) -> Column:
    return _has_no_sentinel(text) & ~text.rlike(_LOSSY_NUMBER_HINT_PATTERN)


def _decode_value(value: Column, data_type: DataType) -> Column:
    """Recursively untag a value and parse its array elements according to ``data_type``."""
    if isinstance(data_type, StructType):
        is_valid = value.isNotNull()
        for field in data_type:
            if isinstance(field.dataType, LongType):
                is_valid &= value[field.name].isNull() | is_integer(value[field.name])
        fields = (
            _decode_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(is_valid, F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda text: _decode_element(text, data_type.elementType)
        )
    if isinstance(data_type, LongType):
        clamped = F.when(untag_json(value).startswith("-"), -(2**63)).when(
            value.isNotNull(), 2**63 - 1
        )
        return F.coalesce(untag_json(value).try_cast("long"), clamped)
    return untag_json(value)


def _decode_element(text: Column, data_type: DataType) -> Column:
    if data_type == JSON_OBJECT_TYPE:
        return parse_json_map(text)
    parsed = F.when(text.startswith("{"), parse_json_strict(text, data_type))
    return let(parsed, lambda element: _decode_value(element, data_type))


def escape_json(document: Column) -> Column:
    """Escape compact JSON text for embedding in a JSON string, without adding the outer quotes."""
    backslashes_escaped = F.replace(document, F.lit("\\"), F.lit("\\\\"))
    return F.replace(backslashes_escaped, F.lit('"'), F.lit('\\"'))


def unescape_json(text: Column) -> Column:
    """Reverse the escaping applied by :func:`escape_json`."""
    # JSON text has no raw control characters, so one is a safe placeholder for escaped backslashes.
    placeholder = F.lit("\x01")
    quotes_unescaped = F.replace(
        F.replace(text, F.lit("\\\\"), placeholder), F.lit('\\"'), F.lit('"')
    )
    return F.replace(quotes_unescaped, placeholder, F.lit("\\"))
