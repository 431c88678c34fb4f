"""Per-group isolation forests (Liu, Ting and Zhou, 2008).

The input is *points*: a group's distinct feature vectors, each weighted by its ``row_count``.
Spark samples a bounded training pool from every group, one task builds that group's trees from its
pool, and points are scored in bounded shards, each cogrouped with a copy of its forest. Each forest
is a DataFrame row, so any number can be fitted, stored and applied without collecting to the driver.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tillroll.operators.joins import lookup_join
from tillroll.operators.sampling import uniform
from tillroll.settings import shuffle_partitions
from tillroll.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_SHARD = 10_000
# Approximate size of a group's training pool, as a multiple of the total rows its trees sample.
_POOL_FACTOR = 4
# Points traverse all trees in batches of this size, which keeps the arrays in the CPU cache.
_SCORING_BATCH_SIZE = 256

# Trees are stored as full binary trees in level order across the forest, starting with all roots.
_TREE_COLUMNS = ["split_features", "split_values", "leaf_depths"]
_TREE_SCHEMA = (
    "split_features array<int>, split_values array<double>, leaf_depths array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """Feature columns and hyperparameters for fitting and scoring isolation forests."""

    features: Sequence[str]
    trees: int = 100
    rows_per_tree: int = 256
    seed: int = 42

    def points(self, rows: DataFrame, group_col: str) -> DataFrame:
        """Return each group's distinct feature vectors with ``row_count`` and ``group_rows``."""
        point_counts = rows.groupBy(group_col, *self.features).agg(
            F.count("*").alias("row_count")
        )
        points = materialize(point_counts)
        group_sizes = points.groupBy(group_col).agg(
            F.sum("row_count").alias("group_rows"),
            F.ceil(F.count("*") / POINTS_PER_SHARD).alias("shards"),
        )
        return lookup_join(
            points, materialize(group_sizes), group_col, nulls_match=True
        )

    def fit(self, points: DataFrame, group_col: str) -> DataFrame:
        """Fit one forest per group. The result is independent of partitioning and row order."""
        # Stochastic rounding of the expected counts gives every row the same sampling probability.
        pool_size = self.trees * self.rows_per_tree * _POOL_FACTOR
        expected_count = F.col("row_count") * F.least(
            F.lit(1.0), pool_size / F.col("group_rows")
        )
        sample_count = F.floor(expected_count + uniform(self.seed, *self.features))
        pool = points.select(
            group_col, "shards", sample_count.alias("drawn"), self._vector()
        )
        num_trees = self.trees
        rows_per_tree = self.rows_per_tree
        seed = self.seed

        def fit_group(group_pool: pa.Table) -> pa.Table:
            samples = np.repeat(
                _to_matrix(group_pool["vector"]), group_pool["drawn"].to_numpy(), axis=0
            )
            tree_arrays = _build_trees(
                samples[np.lexsort(samples.T)], num_trees, rows_per_tree, seed
            )
            forest = group_pool.select([group_col, "shards"]).slice(0, 1)
            for name, values in zip(_TREE_COLUMNS, tree_arrays):
                forest = forest.append_column(name, pa.array([values]))
            return forest

        schema = f"{pool.select(group_col, 'shards').schema.toNullable().toDDL()}, {_TREE_SCHEMA}"
        return _repartition_and_group(pool.filter("drawn > 0"), group_col).applyInArrow(
            fit_group, schema
        )

    def score(self, points: DataFrame, forests: DataFrame, group_col: str) -> DataFrame:
        """Compute the ``anomaly_score`` of each point that the forests were fitted on."""
        output_cols = [group_col, *self.features, "row_count"]
        shard = F.pmod(F.xxhash64(*self.features), F.col("shards"))
        sharded_points = points.select(
            *output_cols, self._vector(), shard.alias("shard")
        )
        replicated_forests = forests.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )

        def score_shard(shard_points: pa.Table, forest: pa.Table) -> pa.Table:
            scores = _compute_anomaly_scores(
                _to_matrix(shard_points["vector"]), *_extract_tree_arrays(forest)
            )
            return shard_points.select(output_cols).append_column(
                "anomaly_score", pa.array(scores)
            )

        left, right = [
            _repartition_and_group(df, group_col, "shard")
            for df in (sharded_points, replicated_forests)
        ]
        schema = f"{points.select(*output_cols).schema.toNullable().toDDL()}, anomaly_score double"
        return left.cogroup(right).applyInArrow(score_shard, schema)

    def scorer(self, forest: DataFrame) -> Column:
        """Return a column that scores rows against a single forest, or null if ``forest`` is empty.

        The forest is serialized in the UDF closure, so no shuffle is needed. Its size is fixed by
        the hyperparameters, at about 0.5 MB.
        """
        forest_table = forest.select(*_TREE_COLUMNS).limit(2).toArrow()
        if forest_table.num_rows > 1:
            raise ValueError("expected a single forest")
        if forest_table.num_rows == 0:
            return F.lit(None).cast("double")
        tree_arrays = _extract_tree_arrays(forest_table)

        @F.arrow_udf("double")
        def anomaly_score(vectors: pa.Array) -> pa.Array:
            unique_vectors, inverse_indices = np.unique(
                _to_matrix(vectors), axis=0, return_inverse=True
            )
            return pa.array(
                _compute_anomaly_scores(unique_vectors, *tree_arrays)[
                    inverse_indices.ravel()
                ]
            )

        return anomaly_score(self._vector())

    def _vector(self) -> Column:
        return F.array(*[F.col(name).cast("double") for name in self.features]).alias(
            "vector"
        )


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE doesn't coalesce small but CPU-heavy partitions."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def _extract_tree_arrays(forest: pa.Table) -> list[np.ndarray]:
    return [forest[name][0].values.to_numpy() for name in _TREE_COLUMNS]


def _expected_depth(rows: np.ndarray | int) -> np.ndarray:
    """Return the average path length needed to isolate one sample out of ``rows``."""
    n = np.maximum(rows, 3)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(rows > 2, estimate, np.maximum(rows - 1, 0))


def _build_trees(
    pool: np.ndarray, num_trees: int, rows_per_tree: int, seed: int
) -> list[np.ndarray]:
    """Build all trees at once, level by level. Unsplittable nodes send samples to the left child."""
    rng = np.random.default_rng(seed)
    sample_size = min(rows_per_tree, len(pool))
    samples = pool[
        np.concatenate(
            [rng.choice(len(pool), sample_size, False) for _ in range(num_trees)]
        )
    ]
    node = np.repeat(np.arange(num_trees), sample_size)
    depth = np.zeros(num_trees)
    split_features, split_values = [], []
    for _ in range(max(sample_size - 1, 1).bit_length()):
        shape = (len(depth), samples.shape[1])
        low = np.full(shape, samples.max())
        high = np.full(shape, samples.min())
        np.minimum.at(low, node, samples)
        np.maximum.at(high, node, samples)
        is_splittable = high > low
        feature = np.argmax(rng.random(shape) * is_splittable, axis=1)
        candidates = np.where(
            is_splittable, low + rng.random(shape) * (high - low), np.inf
        )
        threshold = candidates[np.arange(len(depth)), feature]
        node = 2 * node + (
            samples[np.arange(len(samples)), feature[node]] > threshold[node]
        )
        depth = np.repeat(depth + is_splittable.any(axis=1), 2)
        split_features.append(feature.astype(np.int32))
        split_values.append(threshold)
    depth += _expected_depth(np.bincount(node, minlength=len(depth)))
    normalized_depth = (
        depth / _expected_depth(sample_size) if sample_size > 1 else np.ones(len(depth))
    )
    return [
        np.concatenate(split_features),
        np.concatenate(split_values),
        normalized_depth,
    ]


def _compute_anomaly_scores(
    points: np.ndarray,
    split_features: np.ndarray,
    split_values: np.ndarray,
    leaf_depths: np.ndarray,
) -> np.ndarray:
    """Return ``2 ** -d`` for each point, where ``d`` is its mean normalized path length."""
    num_trees = len(leaf_depths) - len(split_values)
    mean_depths = np.empty(len(points))
    for start in range(0, len(points), _SCORING_BATCH_SIZE):
        batch = points[start : start + _SCORING_BATCH_SIZE]
        row_offsets = np.arange(0, batch.size, batch.shape[1])[:, None]
        node = np.tile(np.arange(num_trees), (len(batch), 1))
        while node[0, 0] < len(split_values):
            feature_values = batch.take(row_offsets + split_features.take(node))
            node = 2 * node + num_trees + (feature_values > split_values.take(node))
        depths = leaf_depths.take(node - len(split_values))
        mean_depths[start : start + len(batch)] = depths.mean(axis=1)
    return np.exp2(-mean_depths)
