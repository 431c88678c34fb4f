"""Tests for forecast holdout accuracy against a rolling-mean baseline, and for data leakage."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import bag, product, raw_products, raw_sales, make_sale
from tillroll.models.inputs import SEASON_START, InputTables
from tillroll.models.staging import clean_products, stage_sales
from tillroll.reports.forecast import forecast_demand
from tillroll.reports.queries import category_demand_forecast


@pytest.mark.parametrize(
    ("tables", "factor"), [("small_dir", 1.25), ("medium_dir", 0.9)]
)
def test_holdout_error_is_within_factor_of_rolling_mean_baseline(
    spark, request, tables, factor
):
    rows = category_demand_forecast(spark, request.getfixturevalue(tables)).collect()

    def sum_squared_errors(column: str) -> float:
        return sum((row[column] - row.actual_transactions) ** 2 for row in rows)

    max_error = factor * sum_squared_errors("baseline_transactions")
    assert 0 < sum_squared_errors("predicted_transactions") <= max_error


def test_sales_outside_training_window_do_not_affect_predictions(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    train_end = date(2024, 4, 16)
    train_sales = inputs.sales().filter(
        F.col("transaction_date").between(SEASON_START, train_end)
    )
    all_sales_forecast, train_only_forecast = [
        forecast_demand(sales, inputs.products(), SEASON_START, train_end)
        for sales in (inputs.sales(), train_sales)
    ]
    predictions = bag(all_sales_forecast.drop("actual_transactions"))
    assert predictions == bag(train_only_forecast.drop("actual_transactions"))
    assert predictions and all(0 <= row[-1] < math.inf for row in predictions)


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    monday = date(2024, 1, 1)
    days = [monday + timedelta(days=n) for n in range(35)]
    rows = [
        make_sale(transaction_date=f"{day:%m/%d/%y}")
        for day in days
        for _ in range(day.weekday())
    ]
    sales = stage_sales(raw_sales(spark, *rows))
    products = raw_products(spark, product())
    forecast = forecast_demand(
        sales, clean_products(products), monday, days[27], 7
    ).collect()
    assert sorted(row.forecast_date for row in forecast) == days[28:]
    for row in forecast:
        assert row.actual_transactions == row.forecast_date.weekday()
        assert row.baseline_transactions == 3
        assert row.predicted_transactions == pytest.approx(row.actual_transactions)
