"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the full output
of the previous stage and is materialized before the next one starts. All stages but the last
preserve the input columns, whatever their names. Empty input always produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, mixing, quality, queries, sharding, simhash
from tillroll.session import get_cluster_session
from tillroll.sources.raw import read_raw
from tillroll.sources.scratch import materialize, enable_shuffle_cleanup


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The prediction depends only on the full text (null is treated as empty), so duplicate rows are
    either all kept or all dropped.
    """
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to exactly one row per SimHash group, keeping the smallest id (nulls last).

    Texts are hashed in full. Null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Empty texts are kept."""
    return decontamination.decontaminate(docs, read_raw(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each row at most three times.

    Weights 1, 2, 3 are assigned round-robin in source name order (nulls last). The output has about
    as many words as ``docs``. Texts without words are dropped.
    """
    return mixing.mix(
        docs, mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    )


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a shard and a slot along the space-filling curve.

    Nulls sort last. Adds ``size``, ``curve``, ``shard``, ``run`` and ``slot``, overwriting any
    existing columns with those names.
    """
    return sharding.assign_shards(
        docs, queries.SHARD_DIMENSIONS, queries.SHARDS, queries.SHARD_BALANCE
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = read_raw(spark, sf_dir, "documents")
    with enable_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the shards and their manifest")
    args = parser.parse_args()
    spark = get_cluster_session()
    corpus = sharding.ShardedCorpus(spark, args.output)
    sharded_df = run(spark, args.tables).repartition("run")
    corpus.write(sharded_df, queries.SHARD_DIMENSIONS)


if __name__ == "__main__":
    main()
