"""Array views of texts for use inside tasks: code points, character classes, runs and hashes."""

import unicodedata
from collections.abc import Iterator, Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa

# Small enough that the arrays made from one chunk stay near the processor's cache.
_CHUNK_BYTES = 256 * 1024
_BYTES_PER_ROW = 64
_SPAN_BATCH_SIZE = 1 << 13

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


class CharClass(IntEnum):
    """What sort of character a code point is."""

    SPACE = 0
    LINE_END = 1
    LOWER = 2
    UPPER = 3
    CASELESS = 4
    IDEOGRAPH = 5
    DIGIT = 6
    STOP = 7
    PAUSE = 8
    EXCLAMATION = 9
    QUOTE = 10
    PUNCTUATION = 11
    OPERATOR = 12
    SYMBOL = 13
    OTHER = 14


_CLASS_BY_CHARACTERS = {
    "\n\r": CharClass.LINE_END,
    ".。": CharClass.STOP,
    ",;:、，": CharClass.PAUSE,
    "!?¡¿！？": CharClass.EXCLAMATION,
    "\"'()[]{}«»‘’“”„": CharClass.QUOTE,
}
# Unicode general categories, or their first letters.
_CLASS_BY_CATEGORY = {
    "Ll": CharClass.LOWER,
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "Nd": CharClass.DIGIT,
    "Sm": CharClass.OPERATOR,
    "L": CharClass.CASELESS,
    "M": CharClass.CASELESS,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
}
# Kana and Han, which are written without spaces.
_IDEOGRAPHS = range(0x3040, 0xA000)


def _build_class_table() -> np.ndarray:
    table = np.empty(0x10000, np.uint8)
    for point in range(len(table)):
        category = unicodedata.category(chr(point))
        if chr(point).isspace():
            table[point] = CharClass.SPACE
        elif category == "Lo" and point in _IDEOGRAPHS:
            table[point] = CharClass.IDEOGRAPH
        else:
            table[point] = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
                category[0], CharClass.OTHER
            )
    for characters, kind in _CLASS_BY_CHARACTERS.items():
        table[list(map(ord, characters))] = kind
    return table


# The class of each code point of the basic plane. The last entry stands for all higher ones.
CHAR_CLASS_TABLE = _build_class_table()


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts as bytes, a few at a time, with the place of the first. Null reads as empty."""
    chunk, first, size = [], 0, 0
    for place, raw in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        chunk.append(raw)
        size += len(raw) + _BYTES_PER_ROW
        if size >= _CHUNK_BYTES:
            yield first, chunk
            chunk, first, size = [], place + 1, 0
    if chunk:
        yield first, chunk


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by a space, and their ``offsets`` in it."""
    joined = " ".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each of some consecutive spans starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position in the spans, one span after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values scrambled one to one."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def chained(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """A hash of two hashes that depends on their order."""
    result = earlier >> 29
    result ^= earlier
    result *= _MIX_A
    result += later
    return result


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of some successive spans, from the prefix sums of a polynomial."""
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), _SPAN_BATCH_SIZE):
        some = slice(first, first + _SPAN_BATCH_SIZE)
        opening = starts[some] - starts[first]
        closing = ends[some] - starts[first]
        size = int(closing[-1])
        powers = np.full(size + 1, _GOLDEN, np.uint64).cumprod()
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(powers[:-1] * symbols[starts[first] :][:size], out=sums[1:])
        back_to_first_power = powers[size - opening] * pow(_GOLDEN, -size, 2**64)
        hashes[some] = mix64((sums[closing] - sums[opening]) * back_to_first_power)
    return hashes
