"""Test data builders and helpers for inspecting results."""

import json
import sys
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionfeed.schema import (
    ALERT_FIELDS,
    API_PAGES_SCHEMA,
    LANDED_ALERTS_SCHEMA,
    MESSAGE_FIELDS,
    TABLE_SCHEMAS,
)

# Pickle the test package by value so fake feeds and stores reach the Python workers with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BASE_URL = "https://alerts.example"
DAY = "20250901"
NOON = datetime(2025, 9, 1, 12)
_record_ids = count(1)


def at(seconds: float) -> str:
    """Return the creation timestamp string for ``seconds`` after noon on ``DAY``."""
    return f"{NOON + timedelta(seconds=seconds):%Y/%m/%d %H:%M:%S}"


def message(
    sn, crt_dt=at(0), msg_cn="text", emrg_step_nm="안내", dst_se_nm="호우"
) -> dict:
    return dict(zip(MESSAGE_FIELDS, (sn, crt_dt, msg_cn, emrg_step_nm, dst_se_nm)))


def alert(sn, crt_dt=at(0), to="A B", **overrides) -> dict:
    """Build a landed alert record. Each call gets a higher ``record_id``, so it sorts later."""
    record_id = next(_record_ids)
    metadata = {
        "record_id": record_id,
        "start_date": DAY,
        "landed_at": NOON + timedelta(hours=1),
    }
    return {**metadata, **message(sn, crt_dt), "rcptn_rgn_nm": to, **overrides}


def make_payload(alerts, total=None) -> str:
    body = [{name.upper(): record[name] for name in ALERT_FIELDS} for record in alerts]
    return json.dumps(
        {"totalCount": len(body) if total is None else total, "body": body}
    )


def make_page(payload, fetch_id=1, page_no=1, **overrides) -> dict:
    defaults = {"feed_id": 1, "start_date": DAY, "fetched_at": NOON, "status": 200}
    return {
        **defaults,
        "fetch_id": fetch_id,
        "page_no": page_no,
        "payload": payload,
        **overrides,
    }


def create_arrow_table(schema: StructType, records) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(spark, schema: StructType | str, records):
    """Create a DataFrame from dicts, or from tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def create_landed_alerts_df(spark, *alerts):
    return create_df(spark, LANDED_ALERTS_SCHEMA, alerts)


def create_api_pages_df(spark, *pages):
    return create_df(spark, API_PAGES_SCHEMA, pages)


def append_parquet_file(data_dir: Path, table: str, records) -> None:
    """Append the records to a table as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[table], records), table_dir / file_name
    )


def freeze(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(freeze(item) for item in value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, independent of the DataFrame's order."""
    selected_df = df.select(*columns) if columns else df
    return sorted((freeze(row) for row in selected_df.toArrow().to_pylist()), key=repr)


def collect_column(df, name: str, order_by: str | None = None) -> list:
    return df.orderBy(order_by or name).select(name).toArrow()[0].to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        relation = connection.sql(statement)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    columns, expected_rows = run_sql(data_dir, statement)
    assert df.columns == columns
    expected = Counter(map(freeze, expected_rows))
    actual = Counter(collect_sorted_rows(df))
    assert (list(expected - actual)[:3], list(actual - expected)[:3]) == ([], [])


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = spark.conf.getAll
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            (
                spark.conf.set(key, original_conf[key])
                if key in original_conf
                else spark.conf.unset(key)
            )


@contextmanager
def shuffles(spark):
    """Yield a list that is filled on exit with each new stage's shuffle write record count."""
    context = spark.sparkContext._jsc.sc()
    record_counts = []

    def get_shuffle_records_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        recent_stages = (
            stages_desc.apply(n) for n in range(min(stages_desc.size(), 300))
        )
        return {stage.stageId(): stage.shuffleWriteRecords() for stage in recent_stages}

    last_stage_id = max(get_shuffle_records_by_stage(), default=-1)
    yield record_counts
    record_counts += [
        n
        for stage_id, n in get_shuffle_records_by_stage().items()
        if stage_id > last_stage_id
    ]
