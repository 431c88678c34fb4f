"""Anomaly detection on sales quantity and price using isolation forests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.functions.parsing import parse_price, parse_quantity
from tillroll.models.dimensions import with_category
from tillroll.operators.isolation_forest import IsolationForest
from tillroll.operators.joins import fits_broadcast, lookup_join, partial_broadcast_join
from tillroll.operators.quantiles import interpolated_quantile
from tillroll.sources.scratch import materialize

FEATURES = ["quantity_sold", "price_per_unit"]
FOREST = IsolationForest(FEATURES)

# The fraction of sales to flag, and the labels for outliers and inliers.
CONTAMINATION = 0.01
ANOMALOUS, NORMAL = -1, 1

_GLOBAL_GROUP_COLUMN = "chain"


def with_features(raw_sales_df: DataFrame) -> DataFrame:
    """Parse quantity and price as numbers, replacing missing or unparseable values with 0."""
    return raw_sales_df.withColumns(
        {
            "quantity_sold": coalesce_zero(parse_quantity(F.col("quantity_sold"))),
            "price_per_unit": coalesce_zero(parse_price(F.col("price_per_unit"))),
        }
    )


def score_points(
    raw_sales_df: DataFrame,
    forest: IsolationForest = FOREST,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Return each distinct (quantity, price) pair with its row count, score and label for plotting."""
    return _score_and_label_points(
        _with_global_group(raw_sales_df), _GLOBAL_GROUP_COLUMN, forest, contamination
    ).drop(_GLOBAL_GROUP_COLUMN)


def score_sales(
    raw_sales_df: DataFrame,
    forest: IsolationForest = FOREST,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score and label every sale with a model trained on all sales, keeping all input columns.

    The sales rows are never shuffled. Scores are joined in if the distinct points are small enough
    to broadcast; otherwise the model is evaluated on each row.
    """
    model_df, points_df = _train_and_score_points(raw_sales_df, forest, contamination)
    score_lookup_df = points_df.select(*FEATURES, "anomaly_score")
    if not fits_broadcast(score_lookup_df):
        return apply_model(raw_sales_df, model_df).drop("threshold")
    scored_df = with_features(raw_sales_df).join(
        F.broadcast(score_lookup_df), FEATURES, "left"
    )
    return _label_with_model(
        scored_df.select(*raw_sales_df.columns, "anomaly_score"), model_df
    ).drop("threshold")


def score_sales_by_category(
    raw_sales_df: DataFrame,
    products_df: DataFrame,
    forest: IsolationForest = FOREST,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score and label every sale using a separate model for each product category."""
    group_col = "product_category"
    features_df = with_features(raw_sales_df).withColumn(
        "product_id", F.trim("product_id")
    )
    # Materialize so the sales are parsed and categorised once for both training and scoring.
    sales_df = materialize(with_category(features_df, products_df))
    points_df = _score_and_label_points(
        sales_df, group_col, forest, contamination
    ).drop("row_count")
    return partial_broadcast_join(
        sales_df, points_df, [group_col, *FEATURES], nulls_match=True
    )


def filter_anomalies(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(F.col("anomaly_label") == ANOMALOUS)


def train_model(
    raw_sales_df: DataFrame,
    forest: IsolationForest = FOREST,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Train the global forest and return it with its ``threshold`` as a single row to persist.

    The result is empty if there are no sales.
    """
    return _train_and_score_points(raw_sales_df, forest, contamination)[0]


def apply_model(raw_sales_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Score and label batch or streaming sales with a model from ``train_model``."""
    scored_df = with_features(raw_sales_df).withColumn(
        "anomaly_score", FOREST.scorer(model_df)
    )
    return _label_with_model(scored_df, model_df)


def _train_and_score_points(
    raw_sales_df: DataFrame, forest: IsolationForest, contamination: float
) -> tuple[DataFrame, DataFrame]:
    points_df = forest.points(_with_global_group(raw_sales_df), _GLOBAL_GROUP_COLUMN)
    forest_df = materialize(forest.fit(points_df, _GLOBAL_GROUP_COLUMN))
    scored_df = materialize(forest.score(points_df, forest_df, _GLOBAL_GROUP_COLUMN))
    model_df = forest_df.join(
        _compute_thresholds(scored_df, _GLOBAL_GROUP_COLUMN, contamination),
        _GLOBAL_GROUP_COLUMN,
    ).drop(_GLOBAL_GROUP_COLUMN, "shards")
    return model_df, scored_df


def _label_with_model(scored_df: DataFrame, model_df: DataFrame) -> DataFrame:
    threshold = F.lit(model_df.agg(F.max("threshold")).first()[0]).cast("double")
    return scored_df.withColumn("threshold", threshold).withColumn(
        "anomaly_label", _anomaly_label()
    )


def _with_global_group(raw_sales_df: DataFrame) -> DataFrame:
    return with_features(raw_sales_df).withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True))


def _score_and_label_points(
    sales_df: DataFrame, group_col: str, forest: IsolationForest, contamination: float
) -> DataFrame:
    points_df = forest.points(sales_df, group_col)
    scored_df = materialize(
        forest.score(points_df, forest.fit(points_df, group_col), group_col)
    )
    thresholds_df = materialize(
        _compute_thresholds(scored_df, group_col, contamination)
    )
    joined_df = lookup_join(scored_df, thresholds_df, group_col, nulls_match=True)
    return joined_df.withColumn("anomaly_label", _anomaly_label()).drop("threshold")


def _compute_thresholds(
    scored_df: DataFrame, group_col: str, contamination: float
) -> DataFrame:
    quantiles_df = interpolated_quantile(
        scored_df, [group_col], "anomaly_score", 1 - contamination, FEATURES
    )
    return quantiles_df.withColumnRenamed("quantile", "threshold")


def _anomaly_label() -> Column:
    exceeds_threshold = F.col("anomaly_score") > F.col("threshold")
    return F.when(exceeds_threshold, ANOMALOUS).when(~exceeds_threshold, NORMAL)
