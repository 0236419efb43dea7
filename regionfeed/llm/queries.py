"""Queries that run each corpus operator with production settings on the full tables in a directory.

Every query takes ``(spark, data_dir)``. Where an operator's output is large, such as token ids,
the query returns checksums instead.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionfeed.llm.attention import AttentionModel
from regionfeed.llm.contamination import find_contamination
from regionfeed.llm.language_model import encode_texts, fit_language_model, score_texts
from regionfeed.llm.lexical_search import build_lexical_index, rank_documents
from regionfeed.llm.near_duplicates import group_near_duplicates
from regionfeed.llm.neighbours import build_index, search
from regionfeed.llm.packing import tokenize_into_pieces, pack_pieces
from regionfeed.llm.personal_data import BASE_KINDS, find_personal_data
from regionfeed.llm.quality import fit_quality_model, score_quality
from regionfeed.llm.sharding import assign_shards
from regionfeed.llm.substrings import remove_repeated_passages
from regionfeed.llm.texts import text_or_empty
from regionfeed.llm.token_counts import count_tokens
from regionfeed.llm.tokens import resolve_tokenizer_path
from regionfeed.llm.url_filter import ALLOW, BLOCK, classify_urls
from regionfeed.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from regionfeed.scratch import materialize, new_scratch_path, scratch_scope

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.7
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, excluding itself, of each vector whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    with scratch_scope(spark) as persist_result:
        queries = embeddings.filter(F.col("vec_id") % 20 == 0)
        return persist_result(search(build_index(embeddings), queries, k=20))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens with a cold cache, flagging those over the sequence length."""
    documents = load(spark, data_dir, "documents")
    with scratch_scope(spark) as persist_result:
        counts = count_tokens(
            documents,
            resolve_tokenizer_path(TOKENIZER),
            new_scratch_path(spark, "cache"),
        )
        over_limit = F.col("n_tokens") > SEQUENCE_TOKENS
        return persist_result(
            counts.select(
                "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
            )
        )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    has_repeats = (F.col("n_removed_words") > 0).alias("has_repeats")
    return cleaned.select("doc_id", "text", "n_removed_words", has_repeats, "spans")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's sequence and offset."""
    pieces = token_pieces(load(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split ``docs`` with production settings, adding a CRC-32 of each piece's ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored = score_quality(
        load(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel | None:
    """Train a classifier on ``labels.quality``, holding out 25% of the labels for evaluation."""
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    train_labels = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_quality_model(load(spark, data_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return group_near_duplicates(load(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark text and summarize the matching items."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(documents, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict with the rule or terms that determined it."""
    classified = classify_urls(load(spark, data_dir, "pages"), URL_RULES)
    terms = F.array_join(F.concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates.

    Null and empty texts are treated as duplicates of each other.
    """
    text = text_or_empty()
    doc_stats = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    with scratch_scope(spark) as persist_result:
        keys = F.col("size"), F.col("text_key"), F.col("doc_id")
        return persist_result(
            assign_shards(materialize(doc_stats), N_SHARDS, *keys).select(
                "doc_id",
                "size",
                "text_crc32",
                F.lit("bytes").alias("law"),
                "shard",
                "slot",
                F.lit(None).cast("int").alias("grown_shard"),
            )
        )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    with scratch_scope(spark) as persist_result:
        index = build_lexical_index(load(spark, data_dir, "documents"))
        return persist_result(
            rank_documents(index, load(spark, data_dir, "benchmark"), k=50)
        )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 90% of the corpus.

    ``base_score`` is the unigram baseline, and ``held_out`` marks the remaining 10%.
    """
    documents = load(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    with scratch_scope(spark) as persist_result:
        train_texts = encode_texts(documents.filter(~held_out))
        model = fit_language_model(train_texts)
        scores = score_texts(
            train_texts.union(encode_texts(documents.filter(held_out))), model
        )
        return persist_result(
            scores.select(
                "doc_id",
                held_out.alias("held_out"),
                "n_tokens",
                "n_known",
                F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                F.col("unigram_score").alias("base_score"),
                "score",
            )
        )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector and whiten it using the top 16 principal components of the distinct vectors.

    Quantization rounds down to a grid. ``deviation`` is the squared distance from the mean of the
    ``n`` distinct vectors, multiplied by ``n`` squared. It is exact, or null on 64-bit overflow.
    An element too large to quantize is treated as non-finite.
    """
    embeddings = load(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    quantized = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.try_add(F.floor(GRID_STEPS * x), F.lit(GRID_ORIGIN)),
    )
    points = embeddings.select("vec_id", quantized.alias("embedding"))
    with scratch_scope(spark):
        distinct_points = materialize(points.select("embedding").distinct())
        whitening = fit_whitening(distinct_points, n_components=16)
        error = identity_error(
            materialize(whiten(distinct_points, whitening).select("whitened"))
        )

    n = F.lit(whitening.moments.n).cast("long")
    sums = _to_array_literal(whitening.moments.sums).try_cast("array<long>")
    scaled_diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, d: F.try_add(acc, F.try_multiply(d, d)),
    )
    whitened = whiten(points, whitening).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    # posexplode_outer avoids the optimizer's inferred non-empty filter, which would run whitening twice.
    exploded = whitened.select(
        "*", F.posexplode_outer("whitened").alias("place", "value")
    )
    return exploded.filter(F.col("place").isNotNull()).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(_to_array_literal(whitening.explained), "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _to_array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<double>")
