"""Parse landed records against a schema and validate alerts before publishing."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from regionfeed.functions.json_text import (
    let,
    parse_json_strict,
    tag_json,
    tag_json_if_needed,
)
from regionfeed.functions.json_values import is_castable, cast_tagged_value
from regionfeed.functions.times import parse_time
from regionfeed.operators.relational import with_column_evaluated_once
from regionfeed.schema import ALERT_FIELDS, JSON_ALERT, RECIPIENTS_COLUMN, string_schema

LOADED = "loaded"


def parse_typed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``raw_line``, adding its ``outcome`` and a ``record`` struct (null unless loaded).

    JSON objects are mapped to ``schema`` by exact field name, and JSON arrays by position. Field
    names are lowercased in the record. Non-nullable fields are required, and values are never
    coerced between JSON types. The outcome is the first match among blank, malformed,
    wrong_length, missing_required, wrong_type and loaded.
    """

    def to_value_array(json_object: Column) -> Column:
        return F.when(
            json_object.isNotNull(),
            F.array(*(json_object[name] for name in schema.names)),
        )

    line = F.col("raw_line")
    all_strings = all(isinstance(field.dataType, StringType) for field in schema)
    tagged = tag_json_if_needed(line) if all_strings else tag_json(line)
    object_values = let(
        parse_json_strict(tagged, string_schema(schema.names)), to_value_array
    )
    array_values = parse_json_strict(tagged, ArrayType(StringType()))
    parsed = with_column_evaluated_once(
        lines,
        "_values",
        F.when(_is_json_array(line), array_values).otherwise(object_values),
    )

    values = [(F.get("_values", index), field) for index, field in enumerate(schema)]
    missing_required = [value.isNull() for value, field in values if not field.nullable]
    type_mismatches = [~is_castable(value, field.dataType) for value, field in values]
    outcome = (
        F.when(_is_blank(line), "blank")
        .when(F.col("_values").isNull(), "malformed")
        .when(F.size("_values") != len(schema), "wrong_length")
        .when(reduce(Column.__or__, missing_required, F.lit(False)), "missing_required")
        .when(reduce(Column.__or__, type_mismatches), "wrong_type")
        .otherwise(LOADED)
    )
    fields = (
        cast_tagged_value(value, f.dataType).alias(f.name.lower())
        for value, f in values
    )
    record = F.when(F.col("outcome") == LOADED, F.struct(*fields))
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("record", record)
        .drop("_values")
    )


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding the alert fields and an ``outcome``.

    A JSON ``object`` is mapped by uppercase field name, and an ``array`` of six values by
    position. All six fields are null for ``blank`` and ``malformed`` lines.
    """
    outcome = (
        F.when(F.col("outcome") == "blank", "blank")
        .when(F.col("outcome") != LOADED, "malformed")
        .when(_is_json_array(F.col("raw_line")), "array")
        .otherwise("object")
    )
    fields = {name: F.col("record")[name] for name in ALERT_FIELDS}
    parsed = parse_typed_lines(lines, JSON_ALERT)
    return parsed.withColumns({"outcome": outcome, **fields}).drop("record")


def require_alert_fields(alerts: DataFrame) -> None:
    """Raise ``ValueError`` unless all six alert fields are present as string columns."""
    dtypes = dict(alerts.dtypes)
    invalid_fields = [
        f"{name} ({dtypes.get(name, 'missing')})"
        for name in ALERT_FIELDS
        if dtypes.get(name) != "string"
    ]
    if invalid_fields:
        raise ValueError(f"Alert fields must be strings: {', '.join(invalid_fields)}")


def with_validation_results(landed: DataFrame) -> DataFrame:
    """Validate each record, adding its failed checks as ``problems`` and an ``accepted`` flag.

    Records are rejected for an invalid timestamp, which would break a snapshot, or for having no
    recipients, which would silently drop them from it. Other problems are only flagged.
    """
    require_alert_fields(landed)
    created_at = parse_time("crt_dt")
    no_recipient = F.coalesce(F.btrim(RECIPIENTS_COLUMN, F.lit(" ,")), F.lit("")) == ""
    # Match a recipient that is empty, starts with a space, or has nothing after its first space.
    has_empty_key = F.trim(RECIPIENTS_COLUMN).rlike(r"(?:\A|,)(?:[^ ,]+ )?(?:[ ,]|\z)")
    checks = {
        "bad_time": created_at.isNull(),
        "no_recipient": no_recipient,
        "empty_region_key": ~no_recipient & has_empty_key,
        "no_sn": F.coalesce(F.col("sn"), F.lit("")) == "",
        "no_text": _is_blank(F.col("msg_cn")),
        "future_time": created_at > F.col("landed_at"),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    accepted = ~(checks["bad_time"] | checks["no_recipient"])
    return landed.withColumns({"problems": problems, "accepted": accepted})


def _is_json_array(line: Column) -> Column:
    return line.rlike(r"\A\s*\[")


def _is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")
