"""Tests anomaly scores against a reference isolation forest, and labels against thresholds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from tests.support import bag, raw_sales, make_sale
from tillroll.operators import isolation_forest
from tillroll.profiling import anomalies, queries
from tillroll.sources.raw import SALES_COLUMNS, read_raw
from tillroll.sources.tables import Table
from tillroll.streaming.queries import stream_anomaly_scoring


def reference_isolation_forest_scores(
    training: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Score points with the published recursive algorithm, using an independent RNG."""
    rng = np.random.default_rng(1)
    sample_size = min(256, len(training))

    def average_path_length(n: int) -> float:
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def compute_path_lengths(
        sample: np.ndarray, node_points: np.ndarray, depth: int
    ) -> np.ndarray:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            return np.full(
                len(node_points), depth + average_path_length(len(sample)), float
            )
        feature = rng.choice(splittable_features)
        split_value = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        lengths = np.empty(len(node_points))
        for compare in (np.less_equal, np.greater):
            mask = compare(node_points[:, feature], split_value)
            lengths[mask] = compute_path_lengths(
                sample[compare(sample[:, feature], split_value)],
                node_points[mask],
                depth + 1,
            )
        return lengths

    path_lengths = [
        compute_path_lengths(
            rng.choice(training, sample_size, replace=False), points, 0
        )
        for _ in range(100)
    ]
    return 2 ** (-np.mean(path_lengths, axis=0) / average_path_length(sample_size))


def features(rows: list[Row]) -> np.ndarray:
    return np.array([[row.quantity_sold, row.price_per_unit] for row in rows], float)


def get_anomaly_scores(rows: list[Row]) -> np.ndarray:
    return np.array([row.anomaly_score for row in rows])


def assert_labelled_above(rows: list[Row], threshold: float) -> None:
    expected = np.where(get_anomaly_scores(rows) > threshold, -1, 1)
    assert [row.anomaly_label for row in rows] == list(expected)


@pytest.fixture(scope="module")
def scored(spark, small_dir) -> list[Row]:
    return queries.anomaly_detection(spark, small_dir).collect()


def test_scores_match_reference_forest(scored):
    reference_scores = reference_isolation_forest_scores(
        features(scored), features(scored)
    )
    assert np.abs(get_anomaly_scores(scored) - reference_scores).mean() <= 0.03
    flagged_reference_scores = reference_scores[
        [row.anomaly_label == -1 for row in scored]
    ]
    assert (
        flagged_reference_scores >= np.quantile(reference_scores, 0.95)
    ).mean() >= 0.9


def test_preserves_row_count_and_flags_top_one_percent(spark, small_dir, scored):
    assert len(scored) == read_raw(spark, small_dir, "raw_sales").count()
    assert_labelled_above(scored, np.quantile(get_anomaly_scores(scored), 0.99))


def test_aggregated_points_expand_to_scored_rows(spark, small_dir, scored):
    points = queries.anomaly_points(spark, small_dir).collect()
    expanded = [
        (*point[:2], *point[3:]) for point in points for _ in range(point.row_count)
    ]
    assert sorted(expanded) == sorted(row[1:] for row in scored)


def test_scores_are_independent_of_partitioning_and_sharding(
    spark, strained, awkward_dir, monkeypatch
):
    expected = bag(anomalies.score_sales(read_raw(spark, awkward_dir, "raw_sales")))
    monkeypatch.setattr(isolation_forest, "POINTS_PER_SHARD", 5)
    repartitioned_df = read_raw(strained, awkward_dir, "raw_sales").repartition(5)
    assert bag(anomalies.score_sales(repartitioned_df)) == expected


def test_training_sample_is_representative_of_large_input(spark):
    df = spark.range(300_000).selectExpr(
        "cast(if(id % 3 = 0, 1, 1 + pmod(hash(id), 9)) as string) quantity_sold",
        "cast(if(id % 3 = 0, 10, int(exp(pmod(hash(id, 1), 700) / 100))) as string) price_per_unit",
    )
    points = anomalies.score_points(df).collect()
    counts = [point.row_count for point in points]
    reference_scores = reference_isolation_forest_scores(
        np.repeat(features(points), counts, 0), features(points)
    )
    assert (
        np.average(
            np.abs(get_anomaly_scores(points) - reference_scores), weights=counts
        )
        <= 0.03
    )


def test_injected_anomaly_is_written_with_all_columns(spark, tmp_path):
    normal_sales = [
        make_sale(f"T{n}", price_per_unit=str(10 + n % 7)) for n in range(400)
    ]
    outlier = make_sale(
        "ODD", quantity_sold="900", price_per_unit="1500", store_id="S7"
    )
    raw_sales(spark, *normal_sales, outlier).write.parquet(
        f"{tmp_path}/raw_sales.parquet"
    )
    queries.anomaly_detection(spark, str(tmp_path), folder=str(tmp_path))
    (flagged,) = Table(spark, f"{tmp_path}/anomalies").read().collect()
    assert (flagged.transaction_id, flagged.store_id) == ("ODD", "S7")
    assert set(SALES_COLUMNS) <= set(flagged.asDict())


def test_single_row_scores_one_half(spark):
    (row,) = anomalies.score_sales(
        raw_sales(spark, make_sale(quantity_sold=None))
    ).collect()
    assert (row.quantity_sold, row.anomaly_score, row.anomaly_label) == (0, 0.5, 1)


def test_each_category_has_its_own_forest_and_threshold(spark, small_dir):
    rows_by_category = defaultdict(list)
    for row in queries.anomaly_by_category(spark, small_dir).collect():
        rows_by_category[row.product_category].append(row)
    assert None in rows_by_category
    for rows in rows_by_category.values():
        assert_labelled_above(rows, np.quantile(get_anomaly_scores(rows), 0.99))
        if len(rows) >= 256:
            reference_scores = reference_isolation_forest_scores(
                features(rows), features(rows)
            )
            assert np.abs(get_anomaly_scores(rows) - reference_scores).mean() <= 0.04


def test_stream_uses_forest_trained_on_historical_sales(spark, small_dir, scored):
    streamed = stream_anomaly_scoring(spark, small_dir)
    key_columns = ["batch_no", "transaction_id"]
    assert bag(streamed, *key_columns) == bag(
        read_raw(spark, small_dir, "sales_increments"), *key_columns
    )

    rows = streamed.collect()
    (threshold,) = {row.threshold for row in rows}
    assert threshold == pytest.approx(np.quantile(get_anomaly_scores(scored), 0.99))
    assert_labelled_above(rows, threshold)
    score_by_point = dict(zip(map(tuple, features(scored)), get_anomaly_scores(scored)))
    for point, score in zip(map(tuple, features(rows)), get_anomaly_scores(rows)):
        assert score_by_point.setdefault(point, score) == score
    reference_scores = reference_isolation_forest_scores(
        features(scored), features(rows)
    )
    assert np.abs(get_anomaly_scores(rows) - reference_scores).mean() <= 0.03
