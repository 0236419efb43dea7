"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All but the last return the ``documents`` schema. Null and
empty texts, duplicate rows and empty tables are handled as documented by the operators. Every
stage reads texts without truncation, breaks ties by the smaller id, and ignores extra columns of
any name. If there are no labels, or the benchmark is empty, the corresponding stage drops no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionfeed.llm.contamination import find_contamination
from regionfeed.llm.near_duplicates import drop_near_duplicates
from regionfeed.llm.packing import assemble_sequences, pack_with_ids
from regionfeed.llm.personal_data import redact_personal_data
from regionfeed.llm.quality import score_quality
from regionfeed.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    load,
    train_quality_model,
    token_pieces,
)
from regionfeed.scratch import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents."""
    scored = score_quality(_nest_source_row(docs), train_quality_model(spark, sf_dir))
    return scored.filter(F.col("score") >= MIN_QUALITY).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    flagged = find_contamination(
        _nest_source_row(docs), load(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars`` for modified texts."""
    masked = redact_personal_data(_nest_source_row(docs))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_unchanged = F.col("text").eqNullSafe(F.col("document.text"))
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.char_length("text")
        )
        document = document.withField("n_chars", n_chars)
    return masked.select(document.alias("document")).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, sequence and offset within it."""
    return pack_with_ids(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each."""
    with scratch_scope(spark) as persist_result:
        return persist_result(
            STAGES[-1][1](spark, _clean_documents(spark, sf_dir), sf_dir)
        )


def write_training_data(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the cleaned ``documents`` and their token ``sequences`` as new tables in ``output``."""
    with scratch_scope(spark):
        docs = _clean_documents(spark, sf_dir)
        docs.write.parquet(f"{output}/documents.parquet")
        sequences = assemble_sequences(pack_into_sequences(spark, docs, sf_dir))
        sequences.write.parquet(f"{output}/sequences.parquet")


def _clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, to avoid collisions with operator columns."""
    return docs.select("text", F.struct("*").alias("document"))
