"""Connected components by iterative graph contraction.

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its leader,
and edges are remapped to the leaders (Łącki, Mirrokni and Włodarczyk, 2018). The graph shrinks by
a constant factor each time, so even a long chain converges in O(log n) iterations.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges (``a``, ``b``) with a representative node of its ``component``."""
    edges = materialize(edges.select("a", "b"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders, star_edges = _choose_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(star_edges, "a", leaders), "b", leaders
        ).filter("a <> b")
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = materialize(_replace_with_leaders(leaders, "leader", components))
    return components.withColumnRenamed("leader", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each node's leader and the connectivity-preserving star edges used to choose it."""
    hashed_edges = edges.select(
        "a", "b", *[F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"]
    )
    star_edges = materialize(hashed_edges.mapInArrow(_contract_to_stars, edges.schema))
    neighbours = star_edges.select(F.explode(F.array("a", "b")).alias("node"), "b")
    min_hash_node = F.min(F.struct(F.xxhash64(F.lit(seed), "b"), "b"))["b"]
    return (
        materialize(neighbours.groupBy("node").agg(min_hash_node.alias("leader"))),
        star_edges,
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined_df = lookup_join(df, leaders.toDF(column, "_leader"), column)
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch before the shuffle, linking each node to its lowest-hash root."""
    for batch in batches:
        parents = {}
        for a, b, hash_a, hash_b in zip(
            *[column.to_pylist() for column in batch.columns]
        ):
            low_root, high_root = sorted(
                (_find_root(parents, (hash_a, a)), _find_root(parents, (hash_b, b)))
            )
            parents[high_root] = low_root
        endpoints = [
            [node_id for _, node_id in parents],
            [_find_root(parents, node)[1] for node in parents],
        ]
        yield pa.record_batch(endpoints, schema=batch.select(["a", "b"]).schema)


def _find_root(parents: dict, node: tuple) -> tuple:
    while parents.setdefault(node, node) != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
