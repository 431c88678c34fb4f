"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Items and documents are normalized to templates (``templates``), and their token windows are matched
with a hash join. A bounded-size bitmap filters out most document windows before the join. Matched
windows with the same relative offset form an *alignment*, which pairs each item slot with a
document slot. An alignment counts only if its slot substitutions are consistent: a question with
different names and amounts still matches, but one whose names swap roles halfway does not.

A window that is mostly slots would match any numeric table, so it is extended until it contains
enough literal words, which lets it match copies with different values. Its words are also matched
*verbatim*, which handles copies or items with too few literals. Every word of an item can count.

A shared instruction may prefix thousands of items and appear in a third of all documents. Documents
are therefore first grouped by *signature* (the ``trace_*`` columns): the benchmark windows they
contain, with their relative positions and values. The result depends only on the signature, so just
one representative document per signature is joined with the items.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.llm import documents
from tillroll.llm.characters import (
    CharClass,
    lengths_to_offsets,
    hash_spans,
    expand_spans,
)
from tillroll.llm.documents import ROW_KEY
from tillroll.llm.hash_filter import build_filter
from tillroll.llm.templates import FIRST_SLOT, NAME, Lexicon, Template, tokenize
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

_LEXICON_BITS = 26
# The window filter uses 2 ** 10 bits per window, for a false positive rate of about 0.1%.
_SPARE_BITS = 10

_SIGNATURE_COLUMNS = ["trace_high", "trace_low"]
_ITEM_COLUMNS = ["item_id", "item_hash", "item_words"]
_WINDOW_KEY = ["window", "verbatim"]
_WINDOW_SCHEMA = "window long, verbatim boolean, place int, values array<long>"
_ITEM_WINDOW_SCHEMA = (
    f"{_WINDOW_SCHEMA}, kinds array<int>, words array<int>, first_words array<int>, "
    "item_words int, item_tokens int"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a document contains a benchmark item."""

    # Window size in tokens. Shorter items only match verbatim.
    window: int = 8
    # A window with fewer literal words than this is too generic to match without its slot values.
    min_literals: int = 4
    # A match needs at least this many words, or at least this fraction of the item's words.
    min_words: int = 13
    min_coverage: float = 0.6
    # Minimum fraction of an alignment's slots that are consistent with a single value substitution.
    min_consistency: float = 0.8


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best match's columns (null if there is no match).

    ``benchmark`` has ``item_id`` and ``text``. The match columns are ``item_id``, ``coverage`` and
    ``reparameterised``; the best match has the highest coverage, with ties broken by lowest id.

    Null and empty texts on either side match nothing, and long texts are searched in full. Ids may
    be null. Duplicate items count once, and every copy of a duplicate document is flagged. An empty
    benchmark flags nothing, and empty input returns no rows. Result columns replace input columns
    of the same name.
    """
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    )
    signatures, matches = find_benchmark_matches(docs, benchmark, criteria)
    match_summary = matches.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.count("*").alias("items"), best_match.alias("best")
    )
    return documents.unpack_rows(
        documents.join_on_row_key(
            docs, _map_signatures_to_documents(signatures, match_summary)
        ),
        contaminated=F.col("items").isNotNull(),
        n_items=coalesce_zero("items"),
        **{
            name: F.col("best")[name]
            for name in ("item_id", "coverage", "reparameterised")
        },
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contamination`` does not flag, unchanged."""
    signatures, matches = find_benchmark_matches(docs, benchmark, criteria)
    contaminated_keys = _map_signatures_to_documents(
        signatures, matches.select(*_SIGNATURE_COLUMNS).distinct()
    )
    return documents.unpack_rows(
        documents.join_on_row_key(docs, contaminated_keys, "anti")
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> tuple[DataFrame, DataFrame]:
    """Return each document key's signature, if any, and the matched items and metrics per signature."""
    spark = docs.sparkSession
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item_hash"), "text"
    ).distinct()
    lexicon = documents.broadcast_model(spark, _build_lexicon(benchmark))
    item_windows = materialize(_build_item_windows(items, lexicon, criteria))
    signatures, signature_windows = _compute_signatures(
        _build_document_windows(docs, lexicon, item_windows, criteria)
    )
    window_matches = lookup_join(signature_windows, item_windows, _WINDOW_KEY, "inner")

    def get_word_positions(token: Column) -> Column:
        return F.sequence(token["first_word"], token["first_word"] + token["words"] - 1)

    matched_word_count = F.size(
        F.array_distinct(F.flatten(F.transform("tokens", get_word_positions)))
    )
    # A copy with different values also has verbatim spans, so only template matches indicate a change.
    is_reparameterised = F.coalesce(
        F.min(F.when(~F.col("verbatim"), F.col("changed"))), F.lit(False)
    )
    meets_threshold = (F.col("words") >= criteria.min_words) | (
        F.col("coverage") >= criteria.min_coverage
    )
    return signatures, (
        _filter_consistent_alignments(_build_alignments(window_matches), criteria)
        .select(
            *_SIGNATURE_COLUMNS,
            *_ITEM_COLUMNS,
            "verbatim",
            "changed",
            F.inline("tokens"),
        )
        .groupBy(*_SIGNATURE_COLUMNS, *_ITEM_COLUMNS)
        .agg(
            F.collect_set(F.struct("first_word", "words")).alias("tokens"),
            is_reparameterised.alias("reparameterised"),
        )
        .withColumn("words", matched_word_count)
        .withColumn("coverage", F.col("words") / F.col("item_words"))
        .filter(meets_threshold)
        .select(*_SIGNATURE_COLUMNS, "item_id", "words", "coverage", "reparameterised")
    )


def _compute_signatures(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each document's 128-bit signature and the windows of one representative per signature."""
    min_position = F.min("place").over(Window.partitionBy(*ROW_KEY, "verbatim"))
    relative_windows = materialize(
        windows.distinct().withColumn("place", F.col("place") - min_position)
    )
    signature_aggs = [
        F.bit_xor(F.xxhash64(F.lit(name), *_WINDOW_KEY, "place", "values")).alias(name)
        for name in _SIGNATURE_COLUMNS
    ]
    signatures = materialize(relative_windows.groupBy(*ROW_KEY).agg(*signature_aggs))
    min_keys = signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min(F.struct(*ROW_KEY)).alias("first")
    )
    representatives = materialize(min_keys.select(*_SIGNATURE_COLUMNS, "first.*"))
    return signatures, lookup_join(
        relative_windows, representatives, ROW_KEY, "inner", nulls_match=True
    ).drop(*ROW_KEY)


def _map_signatures_to_documents(
    signatures: DataFrame, results: DataFrame
) -> DataFrame:
    """Join per-signature results back to their document keys and materialize the output."""
    return materialize(
        lookup_join(signatures, materialize(results), _SIGNATURE_COLUMNS, "inner").drop(
            *_SIGNATURE_COLUMNS
        )
    )


def _build_lexicon(benchmark: DataFrame) -> Lexicon:
    def extract_words(texts: list[bytes]) -> dict:
        hashes, initial_classes, offsets = tokenize(texts)
        return {
            "owner": np.repeat(np.arange(len(texts)), np.diff(offsets)),
            "word": hashes.view(np.int64),
            "ordinary": initial_classes != CharClass.UPPER,
        }

    words = materialize(
        documents.flat_map_texts(
            benchmark.select("text"), extract_words, "word long, ordinary boolean"
        )
    )
    return Lexicon(
        known=build_filter(words, "word", _LEXICON_BITS),
        ordinary=build_filter(words.filter("ordinary"), "word", _LEXICON_BITS),
    )


def _build_item_windows(
    items: DataFrame, lexicon: Broadcast, criteria: MatchCriteria
) -> DataFrame:
    def build_columns(template: Template, windows: list[tuple], verbatim: bool) -> dict:
        token_counts = np.diff(template.bounds)
        word_offsets = lengths_to_offsets(template.words)
        first_words = word_offsets[:-1] - np.repeat(
            word_offsets[template.bounds[:-1]], token_counts
        )
        token_columns = {
            "kinds": template.kinds,
            "words": template.words,
            "first_words": first_words,
        }
        columns = _build_window_columns(template, windows, verbatim, **token_columns)
        word_counts = np.diff(word_offsets[template.bounds])
        text_indices = columns["owner"]
        return columns | {
            "item_words": word_counts[text_indices],
            "item_tokens": token_counts[text_indices],
        }

    def extract_windows(texts: list[bytes]) -> dict:
        words = tokenize(texts)
        template = lexicon.value.template(words)
        verbatim_template = Template.verbatim(words)
        return _concat_batches(
            build_columns(
                template,
                list(_iter_template_windows(template, criteria)),
                verbatim=False,
            ),
            build_columns(
                verbatim_template,
                list(_iter_verbatim_windows(template, verbatim_template, criteria)),
                verbatim=True,
            ),
        )

    item_windows = documents.flat_map_texts(items, extract_windows, _ITEM_WINDOW_SCHEMA)
    return item_windows.withColumnsRenamed(
        {"place": "item_place", "values": "item_values"}
    )


def _iter_template_windows(
    template: Template, criteria: MatchCriteria
) -> Iterator[tuple]:
    """Yield the starts, lengths and hashes of item windows that match regardless of slot values."""
    ((length, hashes),) = template.windows([criteria.window])
    literal_counts = _count_literals(template.kinds, length)
    starts = np.flatnonzero(literal_counts >= criteria.min_literals)
    yield starts, np.full(len(starts), length), hashes[starts]

    # Windows at either end of a run of slots are extended across it, covering the interior windows.
    sparse_starts = np.flatnonzero(literal_counts < criteria.min_literals)
    at_boundary = np.isin(sparse_starts, template.bounds) | np.isin(
        sparse_starts + length, template.bounds
    )
    yield from _extend_windows(
        template,
        sparse_starts[(literal_counts[sparse_starts] > 0) | at_boundary],
        criteria,
    )


def _iter_verbatim_windows(
    template: Template, verbatim_template: Template, criteria: MatchCriteria
) -> Iterator[tuple]:
    """Yield the items' word windows that have too few tokens or literals to match as templates."""
    word_counts = np.diff(verbatim_template.bounds)
    window_lengths = np.repeat(np.minimum(word_counts, criteria.window), word_counts)
    word_to_token = np.repeat(np.arange(len(template.words)), template.words)
    for length, hashes in verbatim_template.windows(range(1, criteria.window + 1)):
        starts = np.flatnonzero(window_lengths[: len(hashes)] == length)
        too_few_tokens = (
            word_to_token[starts + length - 1] - word_to_token[starts] + 1
            < criteria.window
        )
        too_few_literals = (
            _count_literals(template.kinds[word_to_token], length)[starts]
            < criteria.min_literals
        )
        starts = starts[too_few_tokens | too_few_literals]
        yield starts, np.full(len(starts), length), hashes[starts]


def _count_literals(kinds: np.ndarray, length: int) -> np.ndarray:
    """Count the literal words in each sliding window of ``length`` tokens."""
    prefix_sums = lengths_to_offsets(kinds < FIRST_SLOT)
    return prefix_sums[length:] - prefix_sums[:-length]


def _extend_windows(
    template: Template, sparse_starts: np.ndarray, criteria: MatchCriteria
) -> Iterator[tuple]:
    """Extend the windows at ``sparse_starts`` to ``min_literals`` literals: forwards, then backwards."""
    literal_positions = np.flatnonzero(template.kinds < FIRST_SLOT)
    symbols = template.symbols()
    last_literal = (
        np.searchsorted(literal_positions, sparse_starts) + criteria.min_literals - 1
    )
    first_literal = (
        np.searchsorted(literal_positions, sparse_starts + criteria.window)
        - criteria.min_literals
    )
    can_extend_right = last_literal < len(literal_positions)
    can_extend_left = first_literal >= 0
    for starts, ends in (
        (
            sparse_starts[can_extend_right],
            literal_positions[last_literal[can_extend_right]] + 1,
        ),
        (
            literal_positions[first_literal[can_extend_left]],
            sparse_starts[can_extend_left] + criteria.window,
        ),
    ):
        yield starts, ends - starts, hash_spans(symbols, starts, ends)


def _build_document_windows(
    docs: DataFrame,
    lexicon: Broadcast,
    item_windows: DataFrame,
    criteria: MatchCriteria,
) -> DataFrame:
    num_windows, template_lengths, verbatim_lengths = item_windows.agg(
        F.count("*"),
        F.collect_set(F.when(~F.col("verbatim"), F.size("kinds"))),
        F.collect_set(F.when(F.col("verbatim"), F.size("kinds"))),
    ).first()
    hash_bits = num_windows.bit_length() + _SPARE_BITS
    window_filter = documents.broadcast_model(
        docs.sparkSession, build_filter(item_windows, "window", hash_bits)
    )

    def find_candidates(template: Template, lengths: list[int]) -> list[tuple]:
        candidates = []
        for length, hashes in template.windows(lengths):
            starts = np.flatnonzero(window_filter.value.holds(hashes))
            candidates.append((starts, np.full(len(starts), length), hashes[starts]))
        return candidates

    def extract_windows(texts: list[bytes]) -> dict:
        words = tokenize(texts)
        template = lexicon.value.template(words)
        verbatim_template = Template.verbatim(words)
        candidates = find_candidates(template, [criteria.window])
        too_few_literals = (
            _count_literals(template.kinds, criteria.window) < criteria.min_literals
        )
        for starts, lengths, hashes in _extend_windows(
            template, np.flatnonzero(too_few_literals), criteria
        ):
            is_candidate = np.isin(
                lengths, template_lengths
            ) & window_filter.value.holds(hashes)
            candidates.append(
                (starts[is_candidate], lengths[is_candidate], hashes[is_candidate])
            )
        return _concat_batches(
            _build_window_columns(template, candidates, verbatim=False),
            _build_window_columns(
                verbatim_template,
                find_candidates(verbatim_template, verbatim_lengths),
                verbatim=True,
            ),
        )

    candidate_windows = documents.flat_map_texts(
        documents.select_with_row_key(docs, "text"), extract_windows, _WINDOW_SCHEMA
    )
    return lookup_join(
        candidate_windows,
        item_windows.select(*_WINDOW_KEY).distinct(),
        _WINDOW_KEY,
        "semi",
    )


def _build_window_columns(
    template: Template,
    windows: list[tuple],
    verbatim: bool,
    **token_columns: np.ndarray,
) -> dict:
    """Build columns from window starts, lengths and hashes, dropping windows that cross a text boundary."""
    empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    starts, lengths, hashes = map(np.concatenate, zip(empty, *windows))
    text_indices = np.searchsorted(template.bounds, starts, "right") - 1
    in_bounds = starts + lengths <= template.bounds[text_indices + 1]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    text_indices = text_indices[in_bounds]
    token_indices = expand_spans(starts, lengths)
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    list_columns = token_columns | {"values": template.values.view(np.int64)}
    return {
        "owner": text_indices,
        "window": hashes[in_bounds].view(np.int64),
        "verbatim": np.full(len(starts), verbatim),
        "place": starts - template.bounds[text_indices],
        **{
            name: pa.ListArray.from_arrays(offsets, values[token_indices])
            for name, values in list_columns.items()
        },
    }


def _concat_batches(*batches: dict) -> dict:
    return {
        name: pa.concat_arrays([pa.array(batch[name]) for batch in batches])
        for name in batches[0]
    }


def _build_alignments(window_matches: DataFrame) -> DataFrame:
    """Collect the sorted, distinct item tokens matched at each shift, with item and document values."""

    def build_token(kind: Column, index: Column) -> Column:
        return F.struct(
            (F.col("item_place") + index).alias("place"),
            kind.alias("kind"),
            F.col("words")[index].alias("words"),
            F.col("first_words")[index].alias("first_word"),
            F.col("item_values")[index].alias("old"),
            F.col("values")[index].alias("new"),
        )

    shift = (F.col("place") - F.col("item_place")).alias("shift")
    group_keys = [*_SIGNATURE_COLUMNS, *_ITEM_COLUMNS, "verbatim", "item_tokens"]
    return (
        window_matches.select(
            *group_keys,
            shift,
            F.explode(F.transform("kinds", build_token)).alias("token"),
        )
        .groupBy(*group_keys, "shift")
        .agg(F.sort_array(F.collect_set("token")).alias("tokens"))
    )


def _filter_consistent_alignments(
    alignments: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Keep alignments with consistent slot substitutions and flag whether any value ``changed``.

    A slot conflicts if the first slot with the same item value maps it to a different document
    value, or if another name maps to the same replacement. Slots at either end of the item are
    ignored because they may have merged with adjacent words in the document.
    """

    def has_conflict(slot: Column) -> Column:
        def collides_with(other: Column) -> Column:
            return (other["new"] == slot["new"]) & (other["old"] != slot["old"])

        first_occurrence = F.get(
            "slots", F.array_position("slots.old", slot["old"]).cast("int") - 1
        )
        return (first_occurrence["new"] != slot["new"]) | (
            (slot["kind"] == NAME) & F.exists("slots", collides_with)
        )

    def has_changed_value(slots: Column | str) -> Column:
        return F.exists(slots, lambda slot: slot["old"] != slot["new"])

    interior_tokens = F.filter(
        "tokens", lambda token: token["place"].between(1, F.col("item_tokens") - 2)
    )
    consistency = 1 - coalesce_zero(
        F.try_divide(F.size(F.filter("slots", has_conflict)), F.size("slots"))
    )
    return (
        alignments.withColumn(
            "slots",
            F.filter(interior_tokens, lambda token: token["kind"] >= FIRST_SLOT),
        )
        .filter(consistency >= criteria.min_consistency)
        .withColumn("changed", has_changed_value(interior_tokens))
    )
