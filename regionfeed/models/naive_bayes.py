"""Naive Bayes on binary word-presence features, with all counts stored in tables.

Labels may be free text, so both the label set and the vocabulary are unbounded. Each text is joined
to the counts of its words and scored only against labels it shares a word with, plus the two most
frequent labels. Log probabilities are summed in fixed point, so equal texts get equal results.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionfeed.functions.text import hash_columns
from regionfeed.limits import WEIGHED_PAIRS
from regionfeed.operators.ordering import get_shuffle_partitions
from regionfeed.operators.relational import broadcast_if_small
from regionfeed.scratch import materialize
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage

_SMOOTHING = 0.1
# Co-occurring words violate the independence assumption, which makes naive Bayes overconfident.
# Temperature scaling of the log-odds preserves their order and keeps scores from saturating.
_TEMPERATURE = 4.0
_LOG_PROB_SCALE = 1e9
_COMMON_LABELS = 2


@dataclass(frozen=True)
class WordClassifier:
    """Predicts a string ``label`` from the array column ``words``.

    ``counts`` holds the example count ``n`` per label and word; ``labels`` holds per-label totals.
    """

    counts: DataFrame
    labels: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, storage: Storage) -> "WordClassifier":
        """Aggregate the training data into ``counts`` and ``labels`` tables under ``storage``."""
        features_df = materialize(
            train_df.select("label", F.array_distinct("words").alias("words"))
        )
        exploded_df = features_df.select("label", F.explode("words").alias("word"))
        counts_df = exploded_df.groupBy("word", "label").agg(F.count("*").alias("n"))
        labels_df = features_df.groupBy("label").agg(
            F.count("*").alias("n_examples"), F.sum(F.size("words")).alias("n_words")
        )
        Table(storage.child("counts")).replace(counts_df)
        Table(storage.child("labels")).replace(labels_df)
        return cls.load(storage)

    @classmethod
    def load(cls, storage: Storage) -> "WordClassifier":
        return cls(
            Table(storage.child("counts")).read(), Table(storage.child("labels")).read()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``words`` with the most likely label, ``predicted``, and its ``confidence``.

        Both are null if the training set was empty.
        """
        keyed_df = materialize(df.withColumn("_text", hash_columns("words")))
        texts_df = keyed_df.select("_text", F.array_distinct("words").alias("words"))
        # Materialize, or Spark may reuse this shuffle for scoring and coalesce it into a few tasks.
        texts_df = materialize(texts_df.dropDuplicates(["_text"]))
        log_prob = F.col("evidence")
        text_window = Window.partitionBy("_text")
        odds = F.exp(
            (log_prob - F.max(log_prob).over(text_window))
            / _LOG_PROB_SCALE
            / _TEMPERATURE
        )
        scored_df = self._evidence(texts_df).withColumn("odds", odds)
        predictions_df = scored_df.groupBy("_text").agg(
            F.max(F.struct(log_prob, "label"))["label"].alias("predicted"),
            (1 / F.sum(F.col("odds").cast("decimal(28,18)")).cast("double")).alias(
                "confidence"
            ),
        )
        return (
            keyed_df.drop("words").join(predictions_df, "_text", "left").drop("_text")
        )

    def _evidence(self, texts_df: DataFrame) -> DataFrame:
        """Compute the unnormalised joint log probability of each text and candidate label."""
        vocab_df = self.counts.groupBy("word").count()
        n_known_words, max_labels = vocab_df.agg(F.count("*"), F.max("count")).first()
        vocab_size = n_known_words + 1
        partitioning = (self._n_tasks(texts_df, max_labels or 0), "_text")
        # Every text gets an empty sentinel word that joins to the most frequent labels at zero gain.
        top_labels_df = self.labels.orderBy(F.desc("n_examples"), "label").limit(
            _COMMON_LABELS
        )
        gains_df = self.counts.select(
            "word", "label", _fixed_point_log(1 + F.col("n") / _SMOOTHING).alias("gain")
        )
        gains_df = gains_df.union(top_labels_df.select(F.lit(""), "label", F.lit(0)))
        exploded_df = texts_df.repartition(*partitioning).select(
            "_text",
            F.size("words").alias("length"),
            F.explode(F.array_append("words", "")).alias("word"),
        )
        # A broadcast join preserves the partitioning, in which case Spark skips this shuffle.
        matched_df = exploded_df.join(broadcast_if_small(gains_df), "word").repartition(
            *partitioning
        )
        summed_df = matched_df.groupBy("_text", "length", "label").agg(
            F.sum("gain").alias("gain")
        )
        unseen_log_prob = _fixed_point_log(
            _SMOOTHING / (F.col("n_words") + _SMOOTHING * vocab_size)
        )
        log_prob = (
            _fixed_point_log(F.col("n_examples"))
            + F.col("length") * unseen_log_prob
            + F.col("gain")
        )
        joined_df = summed_df.join(broadcast_if_small(self.labels), "label")
        return joined_df.select(
            "_text", "label", log_prob.alias("evidence")
        ).repartition(*partitioning)

    def _n_tasks(self, texts_df: DataFrame, max_labels: int) -> int:
        """Return the partition count for text-label pairs, given at most ``max_labels`` per word.

        Each text fans out to one row per label, which Spark cannot infer from the shuffle size.
        """
        max_candidates = F.size("words").cast("long") * max_labels + _COMMON_LABELS
        n_pairs = (
            texts_df.agg(
                F.sum(F.least(max_candidates, F.lit(self.labels.count())))
            ).first()[0]
            or 0
        )
        n_partitions = math.ceil(n_pairs / WEIGHED_PAIRS.of(texts_df.sparkSession))
        return max(n_partitions, get_shuffle_partitions(texts_df))


def _fixed_point_log(value: Column) -> Column:
    return (F.log(value) * _LOG_PROB_SCALE).cast("long")
