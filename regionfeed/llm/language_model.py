"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Every word is counted in a table that grows with the corpus. Most words are too rare to estimate
per-state emissions, so emissions are tied: a state emits a suffix class (an ``ending``), which
emits one of its words in proportion to their counts. Short, common words are their own suffix.

Texts are encoded once, into shards with a local vocabulary. In each EM iteration, tasks run the
forward-backward algorithm on their shards and Spark sums the expected counts. Only vocabularies
are joined to the word table, so a word is shuffled once per shard regardless of its frequency.
"""

import math
import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.hidden_markov import END, HiddenMarkov
from regionfeed.llm.texts import (
    Words,
    iter_single_row_batches,
    mix64,
    binary_to_numpy,
    to_single_row_batch,
    pack_strings,
    iter_text_slices,
    text_or_empty,
    unpack_strings,
)
from regionfeed.scratch import materialize, scratch_scope

SUFFIX_BYTES = 4
N_SYMBOLS = 1 << 15
# Sticky states with near-identical initial emissions learn to separate passages in few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.99
_INITIAL_EMISSION_CONCENTRATION = 5.0
_SHARD_SCHEMA = """shard long, doc_ids array<long>, lengths array<long>,
    words array<string>, endings array<int>, counts array<int>, tokens binary"""
_SHARD_BYTES = 4 << 20
_TOKEN, _SLOT, _COUNT = "<u4", "<i4", "<i8"
_PACKED_COUNTS_SCHEMA = "shard long, slots binary, counts binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """An HMM over suffixes (``chain``) and a ``(word, ending, n)`` count table (``words``).

    ``ending_tokens`` and ``ending_words`` hold the token and distinct word counts per suffix.
    End-of-text is also a token, the only word with suffix ``END``. ``smoothing`` is added to
    every count.
    """

    chain: HiddenMarkov
    words: DataFrame
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    smoothing: float

    @property
    def n_tokens(self) -> int:
        return int(self.ending_tokens.sum())


def encode_texts(docs: DataFrame) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into shards materialized in the caller's scratch scope.

    The result is the input to fitting and scoring. Texts are split on ASCII whitespace, lowercased
    (A-Z only) and followed by an end-of-text token. A null or empty text has only that token, and
    a very long text gets its own shard. Duplicate rows and null ids are preserved. Other columns
    are ignored. The union of two results is a valid encoding of both inputs.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SHARD_BYTES):
                words = Words.of(batch["text"][row_slice])
                yield to_single_row_batch(
                    shard=secrets.randbits(63),
                    doc_ids=batch["doc_id"][row_slice],
                    lengths=words.counts,
                    words=words.vocabulary.cast(pa.string()),
                    endings=hash_suffixes(words.vocabulary),
                    counts=np.bincount(words.ids).astype(np.int32),
                    tokens=words.ids.astype(_TOKEN).tobytes(),
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return materialize(texts.mapInArrow(encode_partition, _SHARD_SCHEMA))


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last ``SUFFIX_BYTES`` bytes of each word to an HMM symbol other than ``END``."""
    data, offsets = unpack_strings(words)
    byte_values = np.frombuffer(data, np.uint8)
    keys = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, SUFFIX_BYTES + 1):
        positions = offsets[1:] - offset_from_end
        keys = keys << 8 | byte_values[positions.clip(0)] * (positions >= offsets[:-1])
    return (mix64(keys) % (N_SYMBOLS - 1) + 1).astype(np.int32)


def fit_language_model(
    encoded: DataFrame,
    n_states: int = 8,
    n_iterations: int = 4,
    smoothing: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Train on all of ``encoded``, with one scan per iteration, and materialize the word table.

    Texts are not truncated or deduplicated. With empty input, all suffixes are equally likely.
    """
    shard_words = encoded.select(F.inline(F.arrays_zip("words", "endings", "counts")))
    grouped_words = shard_words.toDF("word", "ending", "n").groupBy("word", "ending")
    word_counts = materialize(grouped_words.agg(F.sum("n").alias("n")))
    totals = word_counts.groupBy("ending").agg(F.sum("n"), F.count("*")).toArrow()
    token_counts, vocab_sizes = np.zeros((2, N_SYMBOLS), np.int64)
    token_counts[totals[0]], vocab_sizes[totals[0]] = totals[1], totals[2]
    token_counts[END] = encoded.agg(F.sum(F.size("lengths"))).first()[0] or 0
    vocab_sizes[END] = token_counts[END] > 0

    rng = np.random.default_rng(seed)
    state_weights = rng.dirichlet(
        np.full(n_states, _INITIAL_EMISSION_CONCENTRATION), N_SYMBOLS
    )
    self_transitions = (
        np.diag(np.arange(n_states) > 0)
        * smoothing
        * n_states
        / (1 - _INITIAL_SELF_TRANSITION_PROB)
    )
    hmm = reestimate(
        HiddenMarkov(self_transitions, token_counts[:, None] * state_weights),
        vocab_sizes,
        smoothing,
    )
    for _ in range(n_iterations):
        hmm = reestimate(expected_counts(encoded, hmm), vocab_sizes, smoothing)
    return LanguageModel(hmm, word_counts, token_counts, vocab_sizes, smoothing)


def expected_counts(encoded: DataFrame, hmm: HiddenMarkov) -> HiddenMarkov:
    """Run the E-step. Each task emits one row per state and one per observed symbol."""
    broadcast_hmm = encoded.sparkSession.sparkContext.broadcast(hmm)
    n_states = len(hmm.transitions)
    state_cols = [f"state_{i}" for i in range(n_states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_states + N_SYMBOLS, n_states))
        for shard in iter_single_row_batches(batches):
            counts = broadcast_hmm.value.expected_counts(
                _expand_to_tokens(shard, _list_column_to_numpy(shard, "endings"), END)
            )
            total += np.vstack([counts.transitions, counts.emissions])
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["row", *state_cols]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in state_cols)])
    partial_counts = encoded.select("lengths", "endings", "tokens").mapInArrow(
        count_partition, schema
    )
    rows, *sums = partial_counts.groupBy("row").sum(*state_cols).toArrow().columns
    broadcast_hmm.destroy()
    total = np.zeros((n_states + N_SYMBOLS, n_states))
    total[rows] = np.column_stack(sums)
    return HiddenMarkov(total[:n_states], total[n_states:])


def reestimate(
    counts: HiddenMarkov, vocab_sizes: np.ndarray, smoothing: float
) -> HiddenMarkov:
    """Run the M-step, splitting the smoothing of each word and one unknown word across states."""
    transitions = counts.transitions + smoothing
    emissions = counts.emissions + smoothing * (vocab_sizes[:, None] + 1) / (
        len(transitions) - 1
    )
    emissions[END], emissions[:, 0] = 0, 0
    emissions[END, 0] = 1
    return HiddenMarkov(
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def score_texts(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` per text.

    ``score`` is the exact log10 probability of the full text under the model, which treats all
    out-of-vocabulary words with the same suffix as one word. ``unigram_score`` is the log10
    probability under the smoothed word counts alone. Both are always finite. Empty input returns
    no rows.
    """
    spark = encoded.sparkSession
    smoothing = model.smoothing
    n_texts = int(model.ending_tokens[END])
    log_total = math.log10(model.n_tokens + smoothing * (model.ending_words.sum() + 1))
    log_totals = np.log10(model.ending_tokens + smoothing * (model.ending_words + 1))
    broadcast_model = spark.sparkContext.broadcast((model.chain, log_totals))

    def score_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        hmm, log_suffix_totals = broadcast_model.value
        suffixes = _list_column_to_numpy(shard, "endings")
        n_tokens = _list_column_to_numpy(shard, "lengths") + 1
        known_words = shard["known"].flatten()
        counts = np.zeros(len(suffixes), np.int64)
        vocab_indices = np.frombuffer(
            unpack_strings(known_words.field("slots"))[0], _SLOT
        )
        counts[vocab_indices] = np.frombuffer(
            unpack_strings(known_words.field("counts"))[0], _COUNT
        )
        log_counts = np.log10(counts + smoothing)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(n_tokens) - n_tokens)

        log_p_unigram = (
            _expand_to_tokens(shard, log_counts, math.log10(n_texts + smoothing))
            - log_total
        )
        log_p_word_given_suffix = _expand_to_tokens(
            shard, log_counts - log_suffix_totals[suffixes], 0
        )
        log_p_suffix = hmm.log10_chances(_expand_to_tokens(shard, suffixes, END))
        return pa.record_batch(
            {
                "doc_id": shard["doc_ids"].flatten(),
                "n_tokens": n_tokens,
                "n_known": sum_per_text(
                    _expand_to_tokens(shard, np.sign(counts), n_texts > 0)
                ),
                "unigram_score": sum_per_text(log_p_unigram),
                "score": sum_per_text(log_p_suffix + log_p_word_given_suffix),
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(score_shard, iter_single_row_batches(batches))

    with scratch_scope(spark) as materialize_result:
        shard_words = encoded.select(
            "shard", F.posexplode("words").alias("slot", "word")
        )
        word_counts = shard_words.join(
            model.words.select("word", "n").hint("shuffle_hash"), "word"
        )
        packed_counts = word_counts.drop("word").mapInArrow(
            _pack_shard_counts, _PACKED_COUNTS_SCHEMA
        )
        known_col = F.collect_list(F.struct("slots", "counts")).alias("known")
        counts_by_shard = materialize(
            packed_counts.repartition("shard").groupBy("shard").agg(known_col)
        )
        shards = encoded.drop("words", "counts").join(counts_by_shard, "shard", "left")
        scores = materialize_result(shards.mapInArrow(score_partition, _SCORE_SCHEMA))
    broadcast_model.destroy()
    return scores


def _pack_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's word counts into one row per shard for the shuffle back to the shards."""
    for batch in batches:
        batch = batch.sort_by("shard")
        shard_ids, starts = np.unique(batch["shard"], return_index=True)
        vocab_indices, counts = (
            pack_strings(values, np.append(starts, len(batch)) * values.itemsize).cast(
                pa.binary()
            )
            for values in (batch["slot"].to_numpy(), batch["n"].to_numpy())
        )
        yield pa.record_batch(
            {"shard": shard_ids, "slots": vocab_indices, "counts": counts}
        )


def _list_column_to_numpy(shard: pa.RecordBatch, name: str) -> np.ndarray:
    return shard[name].flatten().to_numpy()


def _expand_to_tokens(
    shard: pa.RecordBatch, word_values: np.ndarray, end_value
) -> np.ndarray:
    """Map per-word values onto the shard's tokens, inserting ``end_value`` after each text."""
    token_values = word_values[binary_to_numpy(shard["tokens"], _TOKEN)]
    return np.insert(
        token_values, np.cumsum(_list_column_to_numpy(shard, "lengths")), end_value
    )
