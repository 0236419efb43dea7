"""Tests for sketch error bounds and model quality on held-out alerts."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionfeed.analytics.sketches import (
    build_daily_region_sketches,
    estimate_region_counts,
    find_frequent_terms,
)
from regionfeed.functions.times import parse_time
from regionfeed.limits import BROADCAST_BYTES
from regionfeed.models.forecast import forecast_volumes
from regionfeed.models.hazards import cluster_districts
from regionfeed.models.naive_bayes import WordClassifier
from regionfeed.models.text import (
    classify_categories,
    predict_categories,
    rank_by_urgency,
)
from regionfeed.queries import reports
from regionfeed.queries.definitions import prepend_views
from regionfeed.schema import DISTRICTS_SCHEMA
from regionfeed.sinks.table import Table
from regionfeed.sources.tables import load_table
from tests.support import (
    alert,
    create_df,
    create_landed_alerts_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

CUTOFF = "20251001"
FIRST_FORECAST_DAY = date(2025, 10, 18)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_dir):
    return load_table(spark, sample_dir, "alerts")


def query_exact_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, prepend_views(statement))[1]


def read_report(storage, name: str):
    return Table(storage.child(name)).read()


def test_region_counts_are_within_five_percent(spark, data_dir):
    serial_numbers = defaultdict(set)
    statement = "SELECT primary_region, start_date, sn FROM landed_deliveries WHERE sn IS NOT NULL"
    for region, start_date, sn in query_exact_rows(data_dir, statement):
        day = datetime.strptime(start_date, "%Y%m%d")
        for period in ("all", f"{day - timedelta(day.weekday()):%Y%m%d}"):
            serial_numbers[region, period].add(sn)
    estimates = {
        (region, period): n
        for region, period, n in collect_sorted_rows(
            reports.approx_region_alert_counts(spark, data_dir)
        )
    }
    assert estimates.keys() == serial_numbers.keys()
    assert all(
        abs(estimates[key] - len(sns)) <= max(2, 0.05 * len(sns))
        for key, sns in serial_numbers.items()
    )


def test_sketches_have_bounded_size_and_merge_across_days(spark):
    alerts_df = spark.range(600_000).select(
        (F.col("id") % 400_000).cast("string").alias("sn"),
        F.concat(F.lit("2025090"), F.col("id") % 7 + 1).alias("start_date"),
        F.lit("A B,A C").alias("rcptn_rgn_nm"),
    )
    sketches_df = build_daily_region_sketches(alerts_df)
    assert (
        max(size for (size,) in collect_sorted_rows(sketches_df, F.length("sketch")))
        < 2**14 + 100
    )
    assert [
        n
        for (n,) in collect_sorted_rows(
            estimate_region_counts(sketches_df), "approx_alerts"
        )
    ] == pytest.approx([400_000] * 2, rel=0.05)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for level, created_at, landed_at in query_exact_rows(
        data_dir, "SELECT emrg_step_nm, created_at, first_landed_at FROM current_alerts"
    ):
        delays[level].append(floor((landed_at - created_at).total_seconds()))
    estimates = collect_sorted_rows(reports.approx_landing_delay(spark, data_dir))
    assert {row[0] for row in estimates} == delays.keys()
    for level, n_alerts, *quantiles, max_delay in estimates:
        assert (n_alerts, max_delay) == (len(delays[level]), max(delays[level]))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in delays[level]
            assert (
                sum(delay < estimate for delay in delays[level])
                <= (probability + 0.005) * n_alerts
            )
            assert (
                sum(delay <= estimate for delay in delays[level])
                >= (probability - 0.005) * n_alerts
            )


def assert_frequent_terms(estimates_df, texts) -> None:
    exact_counts = defaultdict(Counter)
    for category, text in texts:
        exact_counts[category].update(
            re.findall(r"[^ \t\r\n]+", unicodedata.normalize("NFC", text or ""))
        )
    estimates = {
        (category, term): (count, total)
        for category, term, count, total in collect_sorted_rows(estimates_df)
    }
    totals = {category: terms.total() for category, terms in exact_counts.items()}
    for category, terms in exact_counts.items():
        frequent_terms = [
            term for term, n in terms.items() if n >= 0.01 * totals[category]
        ]
        assert all((category, term) in estimates for term in frequent_terms)
    for (category, term), (count, total) in estimates.items():
        assert total == totals[category]
        assert exact_counts[category][term] >= 0.008 * total
        assert abs(count - exact_counts[category][term]) <= 0.002 * total


def test_finds_all_frequent_terms(spark, data_dir):
    texts = query_exact_rows(data_dir, "SELECT dst_se_nm, msg_cn FROM current_alerts")
    assert_frequent_terms(reports.approx_frequent_terms(spark, data_dir), texts)


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    texts = [
        " ".join(
            [f"rare-{n}-{i}" for i in range(982)]
            + ["often"] * 10
            + ["less"] * 7
            + ["once"]
        )
        for n in range(100)
    ]
    alerts_df = create_landed_alerts_df(
        spark, *(alert(str(n), msg_cn=text) for n, text in enumerate(texts))
    )
    assert_frequent_terms(
        find_frequent_terms(alerts_df), [("호우", text) for text in texts]
    )


def overwrite_after_cutoff(alerts_df, column: str, value: str):
    """Set ``column`` to ``value`` for all alerts created on or after the cutoff."""
    is_holdout = parse_time("crt_dt") >= F.lit("2025-10-01").cast("timestamp_ntz")
    return alerts_df.withColumn(
        column, F.when(is_holdout, value).otherwise(F.col(column))
    )


def test_category_classifier_trains_only_on_alerts_before_cutoff(
    spark, sample, storage
):
    predictions_df = classify_categories(sample, CUTOFF, storage)
    labelled_rows = collect_sorted_rows(
        predictions_df.dropna(), "label", "predicted_category"
    )
    accuracy = np.mean([label == prediction for label, prediction in labelled_rows])
    assert accuracy >= 0.75
    assert collect_sorted_rows(read_report(storage, "quality")) == [
        (len(labelled_rows), pytest.approx(accuracy))
    ]
    assert predictions_df.filter(~F.col("confidence").between(0, 1)).isEmpty()

    relabelled_df = classify_categories(
        overwrite_after_cutoff(sample, "dst_se_nm", "other"),
        CUTOFF,
        storage.child("again"),
    )
    assert collect_sorted_rows(relabelled_df.drop("label")) == collect_sorted_rows(
        predictions_df.drop("label")
    )

    loaded_model = WordClassifier.load(storage.child("model"))
    text_df = create_df(
        spark,
        "msg_cn string",
        [(unicodedata.normalize("NFD", "태풍이 다가와 비바람이 거세지고"),)],
    )
    assert collect_sorted_rows(
        predict_categories(loaded_model, text_df), "predicted_category"
    ) == [("태풍",)]


def test_urgent_alerts_score_higher_than_non_urgent_alerts(sample, storage):
    scored_df = rank_by_urgency(sample, CUTOFF, storage)
    urgent_scores, non_urgent_scores = (
        np.ravel(
            collect_sorted_rows(scored_df.filter(F.col("is_urgent") == flag), "score")
        )
        for flag in (True, False)
    )
    auc = np.mean((np.sign(urgent_scores[:, None] - non_urgent_scores) + 1) / 2)
    assert auc >= 0.8
    assert collect_sorted_rows(read_report(storage, "quality"), "area_under_roc") == [
        (pytest.approx(auc, abs=0.005),)
    ]

    relabelled_df = rank_by_urgency(
        overwrite_after_cutoff(sample, "emrg_step_nm", "위급"),
        CUTOFF,
        storage.child("again"),
    )
    assert collect_sorted_rows(relabelled_df, "sn", "score") == collect_sorted_rows(
        scored_df, "sn", "score"
    )


def test_models_handle_empty_or_single_class_training_data(spark, storage):
    holdout_alerts = [
        alert("2", "2025/10/5 0:0:0", msg_cn=""),
        alert("3", "2025/10/5 0:0:0", msg_cn=None),
    ]
    assert collect_sorted_rows(
        classify_categories(
            create_landed_alerts_df(spark, *holdout_alerts), CUTOFF, storage.child("a")
        )
    ) == [("2", "호우", None, None)]
    single_class_df = create_landed_alerts_df(
        spark, alert("1", dst_se_nm=" 산불 "), *holdout_alerts
    )
    assert collect_sorted_rows(
        classify_categories(single_class_df, CUTOFF, storage.child("b"))
    ) == [("2", "호우", "산불", 1.0)]
    assert collect_sorted_rows(
        rank_by_urgency(single_class_df, CUTOFF, storage.child("c"))
    ) == [("2", False, 0.5)]


def test_forecast_beats_trailing_mean_baseline_without_data_leakage(
    spark, sample_dir, sample, storage
):
    districts_df = load_table(spark, sample_dir, "districts")
    forecast_df = forecast_volumes(sample, districts_df, FIRST_FORECAST_DAY, storage)
    counts = Counter(
        (r, d)
        for r, d, _ in query_exact_rows(
            sample_dir,
            "SELECT DISTINCT primary_region, created_at::DATE, sn FROM alert_pairs",
        )
    )
    results = collect_sorted_rows(forecast_df)
    assert len(results) == 17 * 14
    for region, day, actual, baseline, predicted in results:
        trailing_total = sum(
            counts[region, FIRST_FORECAST_DAY - timedelta(lag)] for lag in range(1, 29)
        )
        assert (actual, baseline) == (
            counts[region, day],
            pytest.approx(trailing_total / 28),
        ) and predicted >= 0
    mean_abs_errors = [
        np.mean([abs(row[column] - row[2]) for row in results]) for column in (4, 3)
    ]
    assert mean_abs_errors[0] < mean_abs_errors[1]
    assert collect_sorted_rows(read_report(storage, "errors")) == [
        pytest.approx(tuple(mean_abs_errors))
    ]

    is_holdout = parse_time("crt_dt") >= F.lit(FIRST_FORECAST_DAY).cast("timestamp_ntz")
    masked_df = sample.withColumn(
        "rcptn_rgn_nm", F.when(is_holdout, "nowhere").otherwise(F.col("rcptn_rgn_nm"))
    )
    assert collect_sorted_rows(
        forecast_volumes(masked_df, districts_df, FIRST_FORECAST_DAY, storage).drop(
            "actual"
        )
    ) == collect_sorted_rows(forecast_df.drop("actual"))


def test_hazard_clusters_are_compact_and_converged(spark, data_dir, storage):
    statement = """
        SELECT district_id, dst_se_nm
        FROM alert_pairs JOIN districts USING (primary_region, secondary_region)
        WHERE dst_se_nm IS NOT NULL
    """
    counts = Counter(query_exact_rows(data_dir, statement))
    categories = sorted({category for _, category in counts})
    alerts_df, districts_df = (
        load_table(spark, data_dir, name) for name in ("alerts", "districts")
    )
    clustered_df = cluster_districts(alerts_df, districts_df, storage)
    district_ids, n_alerts, cluster_ids, distances = map(
        np.array, zip(*collect_sorted_rows(clustered_df))
    )

    assert set(district_ids) == {district for district, _ in counts}
    shares = (
        np.array(
            [
                [counts[district, category] for category in categories]
                for district in district_ids
            ]
        )
        / n_alerts[:, None]
    )
    assert shares.sum(axis=1) == pytest.approx(1)
    centroids = {
        cluster: shares[cluster_ids == cluster].mean(axis=0)
        for cluster in set(cluster_ids)
    }
    assert len(centroids) == 5 and all(
        cluster == district_ids[cluster_ids == cluster].min() for cluster in centroids
    )
    assert distances == pytest.approx(
        np.linalg.norm(shares - [centroids[cluster] for cluster in cluster_ids], axis=1)
    )
    assert all(
        (distances <= np.linalg.norm(shares - centroid, axis=1) + 0.01).all()
        for centroid in centroids.values()
    )
    assert (distances**2).sum() <= 0.65 * ((shares - shares.mean(axis=0)) ** 2).sum()
    for cluster, category, share in collect_sorted_rows(
        read_report(storage, "cluster_profiles")
    ):
        assert share == pytest.approx(centroids[cluster][categories.index(category)])


def test_cluster_count_does_not_exceed_distinct_profiles(spark, storage):
    districts_df = create_df(
        spark, DISTRICTS_SCHEMA, [(n, "A", f"B{n}", None) for n in range(4)]
    )
    alerts_df = create_landed_alerts_df(
        spark, alert("1", to="A B0,A B2"), alert("2", to="A B1", dst_se_nm="산불")
    )
    assert collect_sorted_rows(cluster_districts(alerts_df, districts_df, storage)) == [
        (0, 1, 0, 0.0),
        (1, 1, 1, 0.0),
        (2, 1, 0, 0.0),
    ]
    assert (
        collect_sorted_rows(
            cluster_districts(create_landed_alerts_df(spark), districts_df, storage)
        )
        == []
    )


def make_synthetic_word(number: int) -> str:
    """Map a number to a unique alphabetic token."""
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def test_clustering_separates_profiles_differing_only_in_rare_categories(
    spark, storage
):
    districts_df = create_df(
        spark, DISTRICTS_SCHEMA, [(n, "A", str(n), 1) for n in range(6)]
    )
    all_regions = ",".join(f"A {n}" for n in range(6))
    alerts = [alert(str(n), to=all_regions, dst_se_nm=str(n)) for n in range(6, 950)]
    alerts += [alert(str(n), to=f"A {n}", dst_se_nm=str(n)) for n in range(6)]
    assignments = collect_sorted_rows(
        cluster_districts(
            create_landed_alerts_df(spark, *alerts), districts_df, storage
        )
    )
    assert len({cluster for _, _, cluster, _ in assignments}) == 5
    assert sorted(row[-1] for row in assignments) == pytest.approx(
        [0] * 4 + [0.5**0.5 / 945] * 2
    )


def test_classifier_handles_high_cardinality_labels_without_broadcast(spark, storage):
    training_alerts = [
        alert(str(n), msg_cn=f"rain {make_synthetic_word(n)}", dst_se_nm=str(n))
        for n in range(5000)
    ]
    holdout_alerts = [
        alert(f"later-{n}", "2025/10/5 0:0:0", msg_cn=make_synthetic_word(n))
        for n in (17, 4242)
    ]
    with settings(spark, {BROADCAST_BYTES.setting: "0"}):
        predictions_df = classify_categories(
            create_landed_alerts_df(spark, *training_alerts, *holdout_alerts),
            CUTOFF,
            storage,
        )
    assert collect_sorted_rows(predictions_df, "predicted_category") == [
        ("17",),
        ("4242",),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_scored_text_label_pairs_are_bounded_per_partition(
    spark, storage, monkeypatch, broadcast_bytes
):
    examples = [(f"label {n}", ["shared", f"word {n}"]) for n in range(20)]
    model = WordClassifier.fit(
        create_df(spark, "label string, words array<string>", examples), storage
    )
    texts = [(n, ["shared", f"word {n % 20}", f"new {n}"]) for n in range(600)]
    original_evidence = WordClassifier._evidence
    partition_sizes = []

    def spy_evidence(classifier, texts_df):
        evidence_df = original_evidence(classifier, texts_df)
        partition_sizes.extend(
            size
            for _, size in collect_sorted_rows(
                evidence_df.groupBy(F.spark_partition_id()).count()
            )
        )
        return evidence_df

    monkeypatch.setattr(WordClassifier, "_evidence", spy_evidence)
    limits = {
        "spark.regionfeed.weighedPairs": "1000",
        BROADCAST_BYTES.setting: broadcast_bytes,
    }
    with settings(spark, limits):
        predictions_df = model.predict(
            create_df(spark, "id long, words array<string>", texts)
        )
        assert set(collect_sorted_rows(predictions_df, "id", "predicted")) == {
            (n, f"label {n % 20}") for n in range(600)
        }
    assert sum(partition_sizes) == 600 * 20 and max(partition_sizes) < 1500
