"""Corpus queries with production settings. Each takes a Spark session and a data directory."""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    mixing,
    pii,
    quality,
    repeats,
    simhash,
    url_filter,
)
from tillroll.llm.attention import AttentionModel
from tillroll.llm.digest_index import DigestIndex
from tillroll.llm.documents import word_count
from tillroll.llm.sharding import ShardedCorpus, assign_shards
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule
from tillroll.operators.joins import lookup_join
from tillroll.sources.raw import read_raw
from tillroll.sources.scratch import materialize, create_scratch_folder

SURROGATE_SECRET_CONF = "spark.tillroll.surrogateSecret"

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_BYTES = 200
SHARDS, SHARD_BALANCE = 8, "bytes"
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with their positions.

    The key is read from ``spark.tillroll.surrogateSecret``. If unset, it falls back to a digest of
    all texts, so reruns are deterministic and deriving the key requires the original corpus.
    """
    docs = _read_texts(spark, data_dir)
    key = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        hash_sums = [
            F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(38,0)"))
            for salt in (0, 1)
        ]
        key = str(tuple(docs.agg(*hash_sums).first()))
    pseudonymized_df = pii.replace_pii(docs, key.encode())
    return pseudonymized_df.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different numbers and names."""
    benchmark = read_raw(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_texts(spark, data_dir), benchmark
    ).drop("text")


def systematic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_raw(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    plan = mixing.plan_mix(
        doc_sizes,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        F.col("size"),
    )
    sampled_word_count = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "copies",
        "source",
    )


def attention_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored_df = quality.score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    prediction = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", prediction
    )


def url_likelihood_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching URL rule, falling back to the character models."""
    pages = read_raw(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = _read_texts(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing repeated substrings of at least 200 bytes."""
    cleaned_df = repeats.remove_repeats(_read_texts(spark, data_dir), REPEAT_BYTES)
    num_removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        num_removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as eight size-balanced shards and read back each document's assignment."""
    docs = read_raw(spark, data_dir, "documents").select(
        "doc_id", "text", *SHARD_DIMENSIONS
    )
    corpus = ShardedCorpus(spark, create_scratch_folder(spark, "shards"))
    corpus.write(
        assign_shards(docs, SHARD_DIMENSIONS, SHARDS, SHARD_BALANCE), SHARD_DIMENSIONS
    )
    return corpus.read().select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit(SHARD_BALANCE).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def digest_index_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after exact deduplication by text.

    The corpus is added to a new index in two batches, lower ids first, so the second batch is
    deduplicated against the digests stored by the first.
    """
    docs = _read_texts(spark, data_dir)
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_first_batch = F.coalesce(
        F.col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2, F.lit(False)
    )
    with closing(DigestIndex(spark, create_scratch_folder(spark, "digests"))) as index:
        first_results = index.add(docs.filter(is_first_batch))
        second_results = index.add(docs.filter(~is_first_batch))
    dedup_results = materialize(first_results.union(second_results))
    duplicate_counts = materialize(
        dedup_results.groupBy("digest").count().filter("count > 1")
    )
    return lookup_join(dedup_results, duplicate_counts, "digest").select(
        "doc_id",
        "keep_id",
        F.coalesce("count", F.lit(1)).alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out third."""
    labels = read_raw(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality_model(_read_texts(spark, data_dir), labels)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "documents").select("doc_id", "text")
