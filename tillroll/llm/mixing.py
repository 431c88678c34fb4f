"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, the running total of expected copy counts assigns each document an interval. All
intervals are shifted by one random offset, and a document is sampled once per integer in its
interval, so its copy count is the expected count rounded up or down. Documents are ordered by size,
which keeps each source's output within one document's size of its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, sum_or_zero
from tillroll.llm import documents
from tillroll.operators.joins import join_on_keys, lookup_join
from tillroll.operators.ordering import GroupOrder
from tillroll.sources.scratch import materialize

# Expected copy counts are fixed-point (units of 2 ** -24), so sums don't depend on partitioning.
_FRACTION_BITS = 24
_ONE_COPY = 1 << _FRACTION_BITS
# Fixed per-row processing cost, in words, on top of the row's text.
_ROW_OVERHEAD = 200


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``copies`` to each document.

    ``weights_df`` maps each ``source`` to a ``weight``. The mix targets ``share`` times the total
    ``size`` of all documents, where size defaults to word count. Each target is capped at
    ``max_repeats`` times the source size; the excess is redistributed by weight to the other
    sources, up to their caps.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weight rows are summed. Null and blank texts have size 0 and no copies; long texts are
    not truncated. Size ties are broken by a seeded hash of the id, so results are deterministic,
    except that documents with the same source, size and id may swap copy counts. Duplicate rows are
    treated as separate documents. Empty input returns an empty result. Input columns with the same
    names as the output columns are overwritten.
    """
    sampled_df = _sample_copy_counts(
        docs_df, weights_df, size, share, max_repeats, seed
    )
    return documents.unpack_rows(sampled_df, "size", "source_size", "target", "copies")


def mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs_df`` unchanged, once per copy assigned by ``plan_mix``."""
    sampled_df = _sample_copy_counts(
        docs_df, weights_df, size, share, max_repeats, seed
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return documents.unpack_rows(
        sampled_df.select(documents.ROW_STRUCT, exploded_copies)
    )


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources_df = materialize(
        docs_df.select("source").distinct().withColumn("one", F.lit(1))
    )
    order = GroupOrder(sources_df, [], "one", ["source"])
    weight_idx = ((F.col("place_so_far") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_idx).alias(
        "weight"
    )
    return order.with_running_totals(sources_df, {"place": F.col("one")}).select(
        "source", weight
    )


def compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` size."""
    weight = F.col("weight").cast("double")
    valid_weights_df = weights_df.filter((weight > 0) & ~F.isnan(weight))
    source_weights_df = valid_weights_df.groupBy("source").agg(
        F.sum(weight).alias("weight")
    )
    sources_df = materialize(
        join_on_keys(
            sizes_df, source_weights_df, ["source"], "left", nulls_match=True
        ).fillna(0.0, ["weight"])
    )
    capacity = F.col("source_size").cast("double") * max_repeats

    # Increase the target size per unit of weight until no additional source reaches its cap.
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (capacity <= weight * scale)
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            sum_or_zero("source_size"),
            F.count_if(is_capped),
            sum_or_zero(capacity, is_capped),
            sum_or_zero(weight, ~is_capped),
        ).first()
        if num_capped <= prev_num_capped or uncapped_weight == 0:
            break
        scale = max(scale, (total_size * share - capped_size) / uncapped_weight)
        prev_num_capped = num_capped
    return sources_df.select(
        "source", "source_size", F.least(capacity, weight * scale).alias("target")
    )


def _sample_copy_counts(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column | None,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    size = (
        documents.word_count()
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    packed_df = materialize(
        docs_df.select(
            documents.pack_row(),
            "source",
            size.alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sizes_df = packed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = compute_source_targets(sizes_df, weights_df, share, max_repeats)
    sampling_rate = F.rint(F.try_divide("target", "source_size") * _ONE_COPY).cast(
        "long"
    )
    expected_df = lookup_join(
        packed_df, targets_df, "source", nulls_match=True
    ).withColumn("expected", coalesce_zero(F.when(F.col("size") > 0, sampling_rate)))

    order = GroupOrder(
        expected_df,
        ["source"],
        "size",
        ["lot", "serial"],
        load=F.col("size") + _ROW_OVERHEAD,
    )
    cumulative_df = order.with_running_totals(
        expected_df, {"expected": F.col("expected")}
    )
    end = F.col("expected_so_far") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.lit(_ONE_COPY)
    )
    start = end - F.col("expected")
    num_copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(start, _FRACTION_BITS)
    return cumulative_df.withColumn("copies", num_copies.cast("int"))
