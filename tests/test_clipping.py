"""Tests price bands against naive per-product sigma clipping in exact rational arithmetic."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction
from unittest.mock import Mock

from pyspark.sql import DataFrame

from tests.support import assert_same_rows, raw_sales, make_sale
from tillroll.models.inputs import InputTables
from tillroll.models.staging import stage_sales
from tillroll.operators import clipping
from tillroll.reports.pricing import compute_normal_price_bands
from tillroll.reports.queries import price_outlier_clipping


def compute_bands_naive(sales: DataFrame) -> list[tuple]:
    prices = defaultdict(list)
    for row in sales.filter("product_id <> '' and price_per_unit > 0").collect():
        prices[row.product_id].append(row.price_per_unit)
    bands = []
    for product_id, retained in prices.items():
        iterations = 0
        while len(retained) > 1:
            exact_prices = list(map(Fraction, retained))
            mean, variance = statistics.mean(exact_prices), statistics.variance(
                exact_prices
            )
            inliers = [
                price
                for price in retained
                if (Fraction(price) - mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        outlier_count = len(prices[product_id]) - len(retained)
        mean = float(statistics.mean(retained))
        bands.append(
            (
                product_id,
                iterations,
                len(retained),
                outlier_count,
                mean,
                min(retained),
                max(retained),
            )
        )
    return bands


def test_edge_cases_in_single_task_and_distributed_execution(any_session):
    rng = random.Random(3)
    normal_prices = [f"{rng.gauss(50, 2):.2f}" for _ in range(150)]
    prices = {
        "several passes": [*normal_prices, "90", "900", "90000"],
        "exactly three deviations out": ["10"] * 17 + ["7", "13"],
        "exactly three out after a pass": ["10"] * 17 + ["7", "13", "500"],
        "huge": [f"9999999999999{n:03}.01" for n in range(20)] + ["1"],
        "lone": ["5", "0", "-1", None],
        "constant": ["0.10"] * 30,
        "": ["1"],
        None: ["1"],
    }
    rows = [
        make_sale(product_id=name, price_per_unit=p)
        for name, values in prices.items()
        for p in values
    ]
    sales = stage_sales(raw_sales(any_session, *rows))
    assert_same_rows(
        compute_normal_price_bands(sales).collect(), compute_bands_naive(sales)
    )


def test_only_products_with_outliers_are_processed_in_python(
    spark, small_dir, monkeypatch
):
    clip_spy = Mock(side_effect=clipping._clip_in_tasks)
    monkeypatch.setattr(clipping, "_clip_in_tasks", clip_spy)
    bands = price_outlier_clipping(spark, small_dir).collect()
    clipped_ids = {row.product_id for row in bands if row.rounds}
    assert (
        clipped_ids
        and {row.product_id for row in clip_spy.call_args.args[0].collect()}
        == clipped_ids
    )


def test_sample_tables(spark, small_dir):
    expected = compute_bands_naive(InputTables(spark, small_dir).sales())
    assert_same_rows(price_outlier_clipping(spark, small_dir).collect(), expected)
