"""JSON serialization of timelines and trees.

A snapshot line is double-encoded: ``{"json_data": "<text>"}``, where the text is the JSON
object ``{"primary_region": ..., "secondary_region": ..., "data": [<messages>]}``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from regionfeed.functions.json_text import (
    let,
    parse_object,
    parse_json_strict,
    tag_json,
    get_json_type,
    unescape_json,
)
from regionfeed.functions.messages import with_json_keys
from regionfeed.functions.times import as_column
from regionfeed.schema import MESSAGE_FIELDS, REGION_PAIR, json_record, string_schema

OMIT_NULLS = {"ignoreNullFields": "true"}
KEEP_NULLS = {"ignoreNullFields": "false"}

_FAIL_FAST = {"mode": "FAILFAST"}
_WRAPPER_SCHEMA = string_schema(["json_data"])


@dataclass(frozen=True)
class LineFormat:
    """The prefix, suffix and escaping of a line, for code that processes it in fragments."""

    wrapped: bool = True

    @property
    def opening(self) -> str:
        return '{"json_data":"' if self.wrapped else ""

    @property
    def closing(self) -> str:
        return ']}"}' if self.wrapped else "]}"

    def spell(self, json_text: str) -> str:
        """Escape an inner JSON fragment for use in a line. It must not contain backslashes."""
        return json_text.replace('"', '\\"') if self.wrapped else json_text

    def unspell(self, text: Column) -> Column:
        """Unescape a line fragment to recover the inner JSON text."""
        return unescape_json(text) if self.wrapped else text


def encode_timeline(messages: Column | str = "messages") -> Column:
    """Serialize the row's region pair and messages as compact JSON, omitting null fields."""
    return F.to_json(
        F.struct(*REGION_PAIR, with_json_keys(messages).alias("data")), OMIT_NULLS
    )


def encode_message(json_options: Mapping[str, str]) -> Column:
    """Serialize the row's message as compact JSON, using ``OMIT_NULLS`` or ``KEEP_NULLS``."""
    return F.to_json(
        F.struct(*(F.col(name).alias(name.upper()) for name in MESSAGE_FIELDS)),
        json_options,
    )


def wrap_line(json_data: Column) -> Column:
    return F.to_json(F.struct(json_data.alias("json_data")), OMIT_NULLS)


def decode_timeline(
    line: Column | str, fields: Sequence[str] = MESSAGE_FIELDS
) -> Column:
    """Parse a snapshot line from any source into ``(primary_region, secondary_region, messages)``.

    Returns null unless both layers are JSON objects and ``json_data`` is a string. ``messages``
    is null if ``data`` is not an array, and contains null for each element that is not an object.
    """
    line = as_column(line)
    # The parser also coerces objects to strings. Check the type only if the prefix is nonstandard.
    json_data_type = get_json_type(
        parse_json_strict(tag_json(line), _WRAPPER_SCHEMA)["json_data"]
    )
    is_string = F.when(line.startswith(LineFormat().opening), True).otherwise(
        json_data_type == "string"
    )
    json_data = F.when(is_string, parse_object(line, _WRAPPER_SCHEMA)["json_data"])
    json_schema, table_schema = _timeline_schemas(fields)
    return let(
        json_data, lambda inner_json: parse_object(inner_json, json_schema)
    ).cast(table_schema)


def decode_compact_line(
    text: Column, line_format: LineFormat, fields: Sequence[str] = MESSAGE_FIELDS
) -> Column:
    """Parse a compact line. Faster than :func:`decode_timeline`, but fails on malformed input."""
    prefix_len = len(line_format.opening)
    suffix_len = len(line_format.closing) - len("]}")
    inner_json = F.substr(
        text, F.lit(prefix_len + 1), F.length(text) - prefix_len - suffix_len
    )
    json_schema, table_schema = _timeline_schemas(fields)
    return F.from_json(line_format.unspell(inner_json), json_schema, _FAIL_FAST).cast(
        table_schema
    )


def decode_compact_messages(
    text: Column, line_format: LineFormat, fields: Sequence[str] = MESSAGE_FIELDS
) -> Column:
    """Parse the comma-separated messages in a compact line fragment into an array."""
    json_array = F.concat(F.lit("["), line_format.unspell(text), F.lit("]"))
    parsed = F.from_json(json_array, ArrayType(json_record(fields)), _FAIL_FAST)
    return parsed.cast(ArrayType(string_schema(fields)))


def rows_to_json(timelines: DataFrame) -> DataFrame:
    """Add each timeline's JSON text, ``json_data``, and its snapshot line, ``wrapped_line``."""
    encoded = timelines.withColumn("json_data", encode_timeline())
    return encoded.withColumn("wrapped_line", wrap_line(F.col("json_data")))


def tree_to_json(tree: DataFrame) -> DataFrame:
    """Replace ``children`` with ``tree_json``: ``{primary: {secondary: [messages]}}``.

    Null fields are written out, and a null region becomes the key ``null``.
    """

    def to_map_key(region: Column) -> Column:
        return F.coalesce(region, F.lit("null"))

    child_entries = F.transform(
        "children",
        lambda child: F.struct(
            to_map_key(child["secondary_region"]), with_json_keys(child["messages"])
        ),
    )
    document = F.create_map(
        to_map_key(F.col("primary_region")), F.map_from_entries(child_entries)
    )
    return tree.withColumn("tree_json", F.to_json(document, KEEP_NULLS)).drop(
        "children"
    )


def _timeline_schemas(fields: Sequence[str]) -> tuple[StructType, StructType]:
    """Return the JSON schema and the table schema of a timeline with these message fields."""
    return (
        string_schema(REGION_PAIR).add("data", ArrayType(json_record(fields))),
        string_schema(REGION_PAIR).add("messages", ArrayType(string_schema(fields))),
    )
