"""Helpers for generating test text and small document tables. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_df

_SYLLABLES = "ka lo mi ne su ta ri po an el ür ñe".split()
# Texts that every operator must handle: null, empty, blank, non-ASCII and very long.
EDGE_CASE_TEXTS = [None, "", " \t\n", "é 가나다 😀\u00a0x\x00y", "long text, " * 30_000]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def create_documents_df(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame from a dict keyed by ID or a list of texts or pairs."""
    if isinstance(texts, dict):
        texts = list(texts.items())
    rows = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def add_text_columns(df, *column_names: str):
    """Add string columns whose names collide with output columns or require quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "a.b"))
    )


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table(data_dir, "documents")}
