"""Count tokens using a cache keyed by content hash and tokenizer version.

Texts are hashed and joined to the cached counts. Cache misses are deduplicated by digest, tokenized
and appended to the cache. The cache has one directory per tokenizer version, with one subdirectory
per run. Each run is committed atomically, so interrupted and concurrent runs are safe. When the
cache is warm, a Bloom filter of the misses keeps the other texts out of the shuffle.
"""

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionfeed.llm.texts import apply_text_udf, text_or_empty
from regionfeed.llm.tokens import TOKEN_ID_BYTES, SharedTokenizer
from regionfeed.operators.relational import empty_dataframe
from regionfeed.scratch import materialize, materialize_and_count, scratch_scope
from regionfeed.storage import Storage

_CACHE_SCHEMA = "digest binary, n_tokens long"
_BLOOM_FILTER_WORDS = 1 << 21


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each row of ``docs_df``.

    Text is normalised before hashing and tokenizing: null becomes the empty string, which has no
    tokens, and then ``normalise`` is applied if given. ``n_bytes`` is the UTF-8 size of the
    original text. Texts are not truncated. Duplicate rows and rows with null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    spark = docs_df.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    cache = Storage(spark, cache_dir).child(tokenizer.version)
    content = normalise(text_or_empty()) if normalise else text_or_empty()
    keyed_df = docs_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.xxhash64("doc_id").alias("row_key"),
        content.alias("content"),
    )
    with scratch_scope(spark) as persist_result:
        keys_df = materialize(keyed_df.drop("content"))
        # Pick one row per digest so that heavily duplicated texts do not skew the text join.
        digests_df = keys_df.groupBy("digest").agg(F.min("row_key").alias("row_key"))
        is_miss = F.col("n_tokens").isNull()
        lookup_df, n_misses = materialize_and_count(
            digests_df.join(_read_cached_counts(cache), "digest", "left"), is_miss
        )
        counts_df = lookup_df.filter(~is_miss).select("digest", "n_tokens", F.lit(True))
        if n_misses:
            missing_keys_df = lookup_df.filter(is_miss)
            candidates_df = (
                _perhaps_among(keyed_df, missing_keys_df) if cache.list() else keyed_df
            )
            misses_df = candidates_df.join(
                missing_keys_df, ["digest", "row_key"], "semi"
            )
            new_counts_df = _append_to_cache(
                cache, _count_uncached_tokens(misses_df, tokenizer)
            )
            counts_df = counts_df.union(
                new_counts_df.select("digest", "n_tokens", F.lit(False))
            )
        joined_df = keys_df.join(
            counts_df.toDF("digest", "n_tokens", "was_cached"), "digest"
        )
        return persist_result(
            joined_df.select("doc_id", "n_bytes", "n_tokens", "was_cached")
        )


def _read_cached_counts(cache: Storage) -> DataFrame:
    run_paths = [cache.path(name) for name in cache.list()]
    if not run_paths:
        return empty_dataframe(cache.spark, StructType.fromDDL(_CACHE_SCHEMA))
    cached_df = cache.reader().schema(_CACHE_SCHEMA).parquet(*run_paths)
    # Deduplicate, because concurrent runs may have written the same digest.
    return cached_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _perhaps_among(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``row_key`` passes a Bloom filter of ``keys_df``, without shuffling them.

    The filter is a broadcast table of at most ``_BLOOM_FILTER_WORDS`` 64-bit words. Each key sets
    three bits in a single word.
    """
    word_index = F.pmod(F.shiftright("row_key", 18), F.lit(_BLOOM_FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(row_key >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "semi")


def _count_uncached_tokens(
    misses_df: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_tokens": pc.binary_length(tokenizer.encode(texts)).to_numpy()
            // TOKEN_ID_BYTES
        }

    n_tokens = apply_text_udf(count_batch, "n_tokens long", F.col("content"))[
        "n_tokens"
    ]
    return misses_df.select("digest", n_tokens.alias("n_tokens")).distinct()


def _append_to_cache(cache: Storage, counts: DataFrame) -> DataFrame:
    run_dir = f"run-{uuid.uuid4().hex}"
    with cache.staging() as staging_dir:
        cache.writer(counts).parquet(cache.path(f"{staging_dir}/counts"))
        cache.move(f"{staging_dir}/counts", run_dir)
    return cache.reader().schema(_CACHE_SCHEMA).parquet(cache.path(run_dir))
