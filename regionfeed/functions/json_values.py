"""Cast tagged JSON values to Spark types without coercing between JSON types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from regionfeed.functions.json_text import (
    is_integer,
    let,
    parse_json_map,
    parse_json_strict,
    get_json_type,
    untag_json,
)
from regionfeed.schema import string_schema

_STRING_ARRAY_TYPE = ArrayType(StringType())


def cast_tagged_value(value: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``. The result is valid only if :func:`is_castable` is true."""
    if isinstance(data_type, ArrayType):
        elements = parse_json_strict(value, _STRING_ARRAY_TYPE)
        return F.transform(
            elements, lambda item: cast_tagged_value(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = parse_json_map(value)
        return F.transform_values(
            entries, lambda _, item: cast_tagged_value(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):

        def cast_fields(parsed: Column) -> Column:
            fields = (
                cast_tagged_value(parsed[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return F.when(parsed.isNotNull(), F.struct(*fields))

        return let(
            parse_json_strict(value, string_schema(data_type.names)), cast_fields
        )
    return untag_json(value).try_cast(data_type)


def is_castable(value: Column, data_type: DataType, nullable: bool = True) -> Column:
    """Check whether a tagged value can be cast to ``data_type``.

    Strings accept any value. Integral types accept in-range integers, other numeric types accept any
    in-range number, and dates and timestamps accept parseable strings. All other types require the
    matching JSON type.
    """
    return F.when(value.isNull(), nullable).otherwise(
        _is_non_null_castable(value, data_type)
    )


def _is_non_null_castable(value: Column, data_type: DataType) -> Column:
    json_type = get_json_type(value)
    if isinstance(data_type, StringType):
        return F.lit(True)
    if isinstance(data_type, ArrayType):
        return (json_type == "array") & F.forall(
            parse_json_strict(value, _STRING_ARRAY_TYPE),
            lambda item: is_castable(
                item, data_type.elementType, data_type.containsNull
            ),
        )
    if isinstance(data_type, MapType):
        return (json_type == "object") & F.forall(
            F.map_values(parse_json_map(value)),
            lambda item: is_castable(
                item, data_type.valueType, data_type.valueContainsNull
            ),
        )
    if isinstance(data_type, StructType):

        def all_fields_castable(parsed: Column) -> Column:
            checks = (
                is_castable(parsed[f.name], f.dataType, f.nullable) for f in data_type
            )
            return ~F.array_contains(F.array(*checks), False)

        return (json_type == "object") & let(
            parse_json_strict(value, string_schema(data_type.names)),
            all_fields_castable,
        )
    cast_succeeds = cast_tagged_value(value, data_type).isNotNull()
    if isinstance(data_type, IntegralType):
        return is_integer(value) & cast_succeeds
    if isinstance(data_type, NumericType):
        return (json_type == "number") & cast_succeeds
    if isinstance(data_type, BooleanType):
        return json_type == "boolean"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return (json_type == "string") & cast_succeeds
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
