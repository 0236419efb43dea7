"""Predict an alert's category and urgency from its text using naive Bayes."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.functions.messages import is_urgent, level_rank
from regionfeed.functions.text import nfc, words
from regionfeed.functions.times import date_key_to_seconds
from regionfeed.models.naive_bayes import WordClassifier
from regionfeed.operators.alerts import get_current_alerts
from regionfeed.scratch import in_scratch_scope, materialize
from regionfeed.sinks.table import Table
from regionfeed.storage import Storage


def predict_categories(classifier: WordClassifier, df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` from ``msg_cn``; null without training data."""
    predictions_df = classifier.predict(_with_text_features(df))
    return predictions_df.withColumnRenamed("predicted", "predicted_category")


def score_urgency(classifier: WordClassifier, df: DataFrame) -> DataFrame:
    """Add an urgency ``score`` between 0 and 1, based on ``msg_cn`` and ``dst_se_nm``.

    The score is 0.5 unless the classifier was trained on both urgent and non-urgent alerts.
    """
    if classifier.labels.count() < 2:
        return df.withColumn("score", F.lit(0.5))
    confidence = F.col("confidence")
    score = F.when(F.col("predicted") == "true", confidence).otherwise(1 - confidence)
    return classifier.predict(_with_urgency_features(df)).select(
        *df.columns, score.alias("score")
    )


@in_scratch_scope
def classify_categories(
    landed_df: DataFrame, cutoff_date: str, storage: Storage
) -> DataFrame:
    """Train on labelled alerts created before ``cutoff_date``, and classify all others.

    Saves the classifier as ``model`` and writes its accuracy on the held-out labelled alerts to
    the ``quality`` table.
    """
    alerts_df = _prepare_text_alerts(
        landed_df, F.nullif(F.trim("dst_se_nm"), F.lit("")), cutoff_date
    )
    train_df = _with_text_features(alerts_df.filter("is_example"))
    classifier = WordClassifier.fit(train_df, storage.child("model"))
    predictions_df = predict_categories(
        classifier, alerts_df.filter(~F.col("is_example"))
    )
    result_df = materialize(
        predictions_df.select("sn", "label", "predicted_category", "confidence")
    )

    is_correct = (F.col("label") == F.col("predicted_category")).cast("double")
    metrics_df = result_df.agg(
        F.count("label").alias("n_held_out"), F.avg(is_correct).alias("accuracy")
    )
    Table(storage.child("quality")).replace(metrics_df)
    return result_df


@in_scratch_scope
def rank_by_urgency(
    landed_df: DataFrame, cutoff_date: str, storage: Storage
) -> DataFrame:
    """Train on alerts with a known level created before ``cutoff_date``, and score all others.

    Saves the classifier as ``model`` and writes its ROC AUC on the held-out alerts with a known
    level to the ``quality`` table.
    """
    alerts_df = _prepare_text_alerts(
        landed_df,
        F.when(level_rank().isNotNull(), is_urgent().cast("string")),
        cutoff_date,
    )
    train_df = _with_urgency_features(alerts_df.filter("is_example"))
    classifier = WordClassifier.fit(train_df, storage.child("model"))
    scored_df = score_urgency(classifier, alerts_df.filter(~F.col("is_example")))
    result_df = materialize(
        scored_df.select(
            "sn", F.col("label").cast("boolean").alias("is_urgent"), "score"
        )
    )

    held_out_df = result_df.dropna(subset=["is_urgent"]).withColumn(
        "label", F.col("is_urgent").cast("double")
    )
    counts_df = held_out_df.agg(
        F.count("*").alias("n_held_out"), F.count_if("is_urgent").alias("n_urgent")
    )
    n_held_out, n_urgent = counts_df.first()
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(held_out_df)
        if 0 < n_urgent < n_held_out
        else None
    )
    Table(storage.child("quality")).replace(
        counts_df.withColumn("area_under_roc", F.lit(roc_auc).cast("double"))
    )
    return result_df


def _prepare_text_alerts(
    landed_df: DataFrame, label: Column, cutoff_date: str
) -> DataFrame:
    alerts_df = get_current_alerts(
        landed_df.withColumn("label", label), "msg_cn", "dst_se_nm", "label"
    )
    is_train = (F.col("seconds") < date_key_to_seconds(F.lit(cutoff_date))) & F.col(
        "label"
    ).isNotNull()
    return materialize(
        alerts_df.filter(F.col("msg_cn").isNotNull()).withColumn("is_example", is_train)
    )


def _with_text_features(df: DataFrame) -> DataFrame:
    return df.withColumn("words", words(nfc("msg_cn")))


def _with_urgency_features(df: DataFrame) -> DataFrame:
    category_token = F.concat(
        F.lit("category:"), F.coalesce(F.trim("dst_se_nm"), F.lit(""))
    )
    return df.withColumn("words", F.array_append(words(nfc("msg_cn")), category_token))
