"""Split texts into overlapping pieces so that identical byte windows get the same shuffle key.

A window's *anchor* is its minimizer (Roberts et al., 2004): the smallest hash among its substrings
of one third the window length. It depends only on the window's contents. Adjacent windows usually
share an anchor, and a *piece* is the text covered by such a run of windows.
"""

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

from tillroll.llm.characters import (
    chained,
    differs_from_previous,
    mix64,
    lengths_to_offsets,
    expand_spans,
)

PIECE_SCHEMA = "start int, length int, anchor long, digest long, anchors int"

# Windows per segment. Long texts are processed in segments to bound memory use.
_STRETCH = 1 << 18
_POSITION_BITS = 32


def split_into_pieces(
    texts: list[bytes], window: int, hot_anchors: np.ndarray
) -> dict[str, np.ndarray]:
    """Split texts into pieces that together contain every window exactly once.

    ``digest`` is a hash of the piece's bytes, and ``anchors`` counts the positions at which its
    windows selected the anchor; a piece can contain internal duplicates only if this is at least 2.
    A window whose anchor is in ``hot_anchors`` becomes its own piece, keyed by a full-window hash.
    """
    segment_records = [
        (text_idx, start, text[start : start + _STRETCH + window - 1])
        for text_idx, text in enumerate(texts)
        for start in range(0, len(text) - window + 1, _STRETCH)
    ]
    if not segment_records:
        column_names = ["owner", "start", "length", "anchor", "digest", "anchors"]
        return dict.fromkeys(column_names, np.empty(0, np.int64))
    text_indices, segment_starts, segments = zip(*segment_records)
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    batch_bounds = [
        *np.flatnonzero(differs_from_previous(offsets[:-1] // _STRETCH)),
        len(segments),
    ]
    batches = []
    for batch_start, batch_end in zip(batch_bounds, batch_bounds[1:]):
        batch = _split_segments(segments[batch_start:batch_end], window, hot_anchors)
        batch["start"] += np.array(segment_starts[batch_start:batch_end])[
            batch["owner"]
        ]
        batch["owner"] = np.array(text_indices[batch_start:batch_end])[batch["owner"]]
        batches.append(batch)
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def _split_segments(
    segments: tuple[bytes, ...], window: int, hot_anchors: np.ndarray
) -> dict[str, np.ndarray]:
    data = b"".join(segments)
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    anchor_bytes = max(window // 3, 1)
    num_candidates = window - anchor_bytes + 1

    hashes = _hash_substrings(data, anchor_bytes)
    packed = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchor_positions = _sliding_window_reduce(
        np.minimum, packed, 1, num_candidates
    ).astype(np.uint32)

    # Find runs of windows with the same anchor position, dropping those that span two segments.
    is_run_start = differs_from_previous(anchor_positions)
    is_run_start[offsets[1:-1]] = is_run_start[offsets[1:-1] - window + 1] = True
    start = np.flatnonzero(is_run_start)
    window_counts = np.diff(start, append=len(anchor_positions))
    in_segment = start + window <= offsets[np.searchsorted(offsets, start, "right")]
    start = start[in_segment]
    window_counts = window_counts[in_segment]
    anchor = hashes[anchor_positions[start]].view(np.int64)

    # Periodic text yields the same anchor repeatedly; merge such runs, up to a maximum length.
    is_run_start = differs_from_previous(anchor) | differs_from_previous(
        start - lengths_to_offsets(window_counts)[:-1]
    )
    is_run_start |= differs_from_previous(
        (start - np.maximum.accumulate(np.where(is_run_start, start, 0)))
        // num_candidates
    )
    run_starts = np.flatnonzero(is_run_start)
    anchor_counts = np.diff(run_starts, append=len(start))
    start = start[run_starts]
    anchor = anchor[run_starts]
    window_counts = np.add.reduceat(window_counts, run_starts)

    if len(hot_anchors):
        is_hot = (
            hot_anchors.take(np.searchsorted(hot_anchors, anchor), mode="clip")
            == anchor
        )
        hot_starts = expand_spans(start[is_hot], window_counts[is_hot])
        ones = np.ones(len(hot_starts), np.int64)
        start = np.concatenate([start[~is_hot], hot_starts])
        anchor = np.concatenate(
            [anchor[~is_hot], _compute_digests(data, hot_starts, window, seed=1)]
        )
        window_counts = np.concatenate([window_counts[~is_hot], ones])
        anchor_counts = np.concatenate([anchor_counts[~is_hot], ones])

    segment_idx = np.searchsorted(offsets, start, "right") - 1
    length = window_counts + window - 1
    return {
        "owner": segment_idx,
        "start": start - offsets[segment_idx],
        "length": length,
        "anchor": anchor,
        "digest": _compute_digests(data, start, length, seed=0),
        "anchors": anchor_counts,
    }


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position."""
    word_bytes = min(length, 8)
    words = np.ndarray(len(data) - word_bytes + 1, "<u8", data + bytes(8), strides=(1,))
    return _sliding_window_reduce(
        chained, mix64(words & ((1 << 8 * word_bytes) - 1)), word_bytes, length
    )


def _sliding_window_reduce(
    combine: Callable, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _compute_digests(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int, seed: int
) -> np.ndarray:
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    digests = [xxh3_64_intdigest(data[start:end], seed) for start, end in spans]
    return np.array(digests, np.uint64).view(np.int64)
