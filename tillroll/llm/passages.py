"""Split texts into passages and encode each passage as a fixed-length feature vector."""

import numpy as np

from tillroll.llm.characters import (
    CHAR_CLASS_TABLE,
    CharClass,
    chained,
    differs_from_previous,
    to_code_points,
    mix64,
    lengths_to_offsets,
    find_runs,
    hash_spans,
)

PASSAGE_WORDS = 64

# Inclusive upper bounds of the word length bins. One extra bin holds all longer words.
_WORD_LENGTHS = np.array([1, 2, 3, 4, 6, 8, 12, 20])
_WORD_BUCKETS = 32
_NUM_MEASURES = 4
NUM_FEATURES = len(CharClass) + len(_WORD_LENGTHS) + 1 + _WORD_BUCKETS + _NUM_MEASURES


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words; a text
    without words yields one passage. The features are histograms of character classes, word lengths
    and hashed words, the passage length, and three repetition rates: consecutive duplicate words,
    duplicate words within the passage, and duplicate word trigrams within the whole text.
    """
    code_points, text_offsets = to_code_points(
        [raw.decode(errors="replace") for raw in texts]
    )
    char_classes = CHAR_CLASS_TABLE.take(code_points, mode="clip")
    starts, ends = find_runs(char_classes > CharClass.LINE_END)
    word_hashes = hash_spans(code_points, starts, ends)

    word_offsets = np.searchsorted(starts, text_offsets)
    word_counts = np.diff(word_offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(passage_counts)
    num_passages = passage_offsets[-1]

    text_ids = np.repeat(np.arange(len(texts)), passage_counts)
    idx_in_text = np.arange(num_passages) - passage_offsets[text_ids]
    first_word_idx = (
        word_offsets[text_ids]
        + idx_in_text * word_counts[text_ids] // passage_counts[text_ids]
    )
    passage_lengths = np.diff(first_word_idx, append=len(word_hashes))
    word_passage_ids = np.repeat(np.arange(num_passages), passage_lengths)
    first_char_idx = np.where(
        idx_in_text == 0, text_offsets[text_ids], np.append(starts, 0)[first_word_idx]
    )

    def build_histogram(
        bins: np.ndarray, num_bins: int, lengths: np.ndarray
    ) -> np.ndarray:
        flat_bins = np.repeat(np.arange(num_passages) * num_bins, lengths) + bins
        counts = np.bincount(flat_bins, minlength=num_passages * num_bins).reshape(
            num_passages, num_bins
        )
        return np.sqrt(counts / np.maximum(lengths, 1)[:, None])

    def compute_rate(passage_ids: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, minlength=num_passages) / np.maximum(
            passage_lengths, 1
        )

    text_word_hashes = word_hashes + mix64(text_ids.astype(np.uint64))[word_passage_ids]
    passage_word_hashes = (
        word_hashes + mix64(np.arange(num_passages, dtype=np.uint64))[word_passage_ids]
    )
    trigrams = chained(
        chained(text_word_hashes[:-2], text_word_hashes[1:-1]), text_word_hashes[2:]
    )
    length_bins = np.searchsorted(_WORD_LENGTHS, np.arange(_WORD_LENGTHS[-1] + 2))
    features = [
        build_histogram(
            char_classes,
            len(CharClass),
            np.diff(first_char_idx, append=len(code_points)),
        ),
        build_histogram(
            length_bins.take(ends - starts, mode="clip"),
            len(_WORD_LENGTHS) + 1,
            passage_lengths,
        ),
        build_histogram(
            (word_hashes % _WORD_BUCKETS).astype(np.int64),
            _WORD_BUCKETS,
            passage_lengths,
        ),
        passage_lengths / PASSAGE_WORDS,
        compute_rate(word_passage_ids[~differs_from_previous(text_word_hashes)]),
        compute_rate(
            _find_repeated_hash_passages(passage_word_hashes, word_passage_ids)
        ),
        compute_rate(_find_repeated_hash_passages(trigrams, word_passage_ids[2:])),
    ]
    return np.column_stack(features).astype(np.float32), passage_counts


def _find_repeated_hash_passages(
    hashes: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Return the passage id for every occurrence of a hash after its first.

    The hash and passage id are packed into a single integer sort key.
    """
    passage_bits = int(passage_ids.max(initial=0)).bit_length()
    packed = np.sort(
        (hashes >> passage_bits << passage_bits) | passage_ids.astype(np.uint64)
    )
    return (
        packed[~differs_from_previous(packed >> passage_bits)]
        & ((1 << passage_bits) - 1)
    ).astype(np.int64)
