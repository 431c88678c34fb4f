"""Column-wise construction of the Burrows-Wheeler transform (BWT) of a string collection.

Each pass inserts one more suffix of every string, from the last column to the first (Bauer, Cox and
Rosone, 2013), and updates the longest common prefix (LCP) of adjacent rows (Cox, Garofalo, Rosone
and Sciortino, 2016). A pass scans the previous pass's spill buffer once, sequentially, and writes
the next one, so only one block of rows has to be in memory.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem

from tillroll.llm.characters import lengths_to_offsets

_BLOCK_ROWS = 1 << 17
_SYMBOLS = 256
_ALL_SYMBOLS = np.arange(_SYMBOLS, dtype=np.uint8)
# Sentinel LCP for a missing neighbour; it becomes 0 when the suffix is extended by one symbol.
_NO_ROW = -1


class SuffixBlock(NamedTuple):
    """A block of consecutive rows of the sorted suffixes."""

    symbol: (
        np.ndarray
    )  # BWT symbol: the byte preceding the suffix, or 0 for a whole string.
    common: np.ndarray  # LCP length with the previous row, capped at a maximum.
    suffix: (
        np.ndarray
    )  # Offset in the concatenated strings, with one separator after each.


class SpillBuffer:
    """A sequential buffer of suffix blocks that spills to a file.

    The first ``buffer_bytes`` stay in memory, and the rest spills to a new file in ``folder``.
    """

    def __init__(self, folder: str, buffer_bytes: int):
        self._folder = folder
        self._room = buffer_bytes
        self._held: list[SuffixBlock] = []
        self._filed: list[list[tuple[np.dtype, int]]] = []
        self._output = None

    def append(self, rows: SuffixBlock) -> None:
        self._room -= sum(column.nbytes for column in rows)
        if self._room >= 0:
            self._held.append(rows)
            return
        if self._output is None:
            spill_uri = f"{self._folder}/{uuid.uuid4().hex}".replace(
                "s3a://", "s3://", 1
            )
            self._files, self._path = FileSystem.from_uri(quote(spill_uri, safe=":/@"))
            self._output = self._files.open_output_stream(self._path)
        for column in rows:
            self._output.write(column)
        self._filed.append([(column.dtype, column.nbytes) for column in rows])

    def __iter__(self) -> Iterator[SuffixBlock]:
        yield from self._held
        if self._output is not None:
            self._output.close()
            with self._files.open_input_stream(self._path) as stream:
                for layout in self._filed:
                    yield SuffixBlock(
                        *[
                            np.frombuffer(stream.read(nbytes), dtype)
                            for dtype, nbytes in layout
                        ]
                    )

    def close(self) -> None:
        """Release the in-memory blocks and delete the spill file, if any."""
        self._held.clear()
        if self._output is not None:
            self._output.close()
            self._files.delete_file(self._path)
            self._output = None


def iter_sorted_suffixes(
    strings: Sequence[bytes],
    max_lcp: int,
    folder: str,
    buffer_bytes: int,
    shortest: int = 0,
) -> Iterator[SuffixBlock]:
    """Yield blocks of sorted suffixes, empty ones first, with LCP values capped at ``max_lcp``.

    An LCP never extends past the end of a string. Suffixes of fewer than ``shortest`` bytes are
    omitted: each of the final passes drops one more suffix length that later passes do not need.
    """
    lengths = np.array([len(string) for string in strings], np.int64)
    max_length = int(lengths.max(initial=-1))
    num_strings = len(strings)
    if max_length < shortest:
        return
    data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    starts = lengths_to_offsets(lengths + 1)[:-1]
    # During construction, a suffix is encoded as ``string_id + suffix_length * num_strings``.
    string_ids = np.arange(
        num_strings, dtype=np.min_scalar_type((max_length + 2) * num_strings)
    )

    buffer = SpillBuffer(folder, buffer_bytes)
    buffer.append(
        SuffixBlock(data[:0], np.empty(0, np.min_scalar_type(max_lcp)), string_ids[:0])
    )
    empty = np.empty(0, np.int64)
    pending = _Insertions(empty, string_ids[:0], empty, empty)
    try:
        for column in range(max_length, -1, -1):
            with closing(buffer) as previous_buffer:
                buffer = SpillBuffer(folder, buffer_bytes)
                if column >= shortest:
                    source, pending = previous_buffer, _add_empty_suffixes(
                        pending, string_ids[lengths == column]
                    )
                else:
                    source = _drop_suffixes_below(
                        previous_buffer, (shortest - column) * num_strings, max_lcp
                    )
                symbols = data.take(starts + column - 1, mode="wrap")[
                    pending.suffix % num_strings
                ]
                pending = _insert_column(
                    source, buffer, pending, symbols, max_lcp
                ).insertions(pending.suffix + num_strings)
        ends = starts + lengths
        for block in buffer:
            suffix_length, string_id = np.divmod(
                block.suffix.astype(np.int64), num_strings
            )
            yield block._replace(suffix=ends[string_id] - suffix_length)
    finally:
        buffer.close()


class _Insertions(NamedTuple):
    """Sorted suffixes to insert, each with its target row and its LCP with both neighbours."""

    row: np.ndarray
    suffix: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _add_empty_suffixes(pending: _Insertions, ends: np.ndarray) -> _Insertions:
    """Add empty suffixes for strings ending in this column. ``pending`` row indices exclude empty suffixes."""
    num_active = len(pending.row)
    zeros = np.zeros(len(ends), np.int64)
    empty_suffixes = _Insertions(num_active + np.arange(len(ends)), ends, zeros, zeros)
    shifted = pending._replace(row=pending.row + num_active + len(ends))
    return _Insertions(*map(np.concatenate, zip(empty_suffixes, shifted)))


def _drop_suffixes_below(
    blocks: Iterable[SuffixBlock], min_suffix_id: int, max_lcp: int
) -> Iterator[SuffixBlock]:
    """Drop suffixes with ids below ``min_suffix_id``. Their LCP values cap that of the next row."""
    carry_lcp = max_lcp
    for block in blocks:
        keep_mask = block.suffix >= min_suffix_id
        filtered = SuffixBlock(*[column[keep_mask] for column in block])
        dropped_rows = np.flatnonzero(~keep_mask)
        lcp = np.append(filtered.common, block.common.dtype.type(max_lcp))
        lcp[0] = min(lcp[0], carry_lcp)
        np.minimum.at(
            lcp, dropped_rows - np.arange(len(dropped_rows)), block.common[dropped_rows]
        )
        carry_lcp = lcp[-1]
        yield filtered._replace(common=lcp[:-1])


def _insert_column(
    source: Iterable[SuffixBlock],
    target: SpillBuffer,
    pending: _Insertions,
    symbols: np.ndarray,
    max_lcp: int,
) -> "_Extension":
    """Merge ``pending`` into the sorted rows and compute the positions of the suffixes one symbol longer."""
    # Insert each new row into the block of the next existing row, whose LCP it changes.
    next_existing_row = pending.row - np.arange(len(pending.row))
    extension = _Extension(symbols, max_lcp)
    rows_read = insert_start = 0
    blocks = iter(source)
    block = next(blocks)
    while block is not None:
        next_block = next(blocks, None)
        first_row = rows_read + insert_start
        rows_read = rows_read + len(block.symbol)
        insert_end = (
            len(pending.row)
            if next_block is None
            else np.searchsorted(next_existing_row, rows_read)
        )
        insert_slice = slice(insert_start, insert_end)
        positions = pending.row[insert_slice] - first_row
        new_rows = SuffixBlock(
            symbols[insert_slice],
            pending.above[insert_slice],
            pending.suffix[insert_slice],
        )
        merged = _merge_block(block, positions, new_rows, pending.below[insert_slice])
        for start, end in _split_evenly(len(merged.symbol)):
            sub_block = SuffixBlock(*[column[start:end] for column in merged])
            lo, hi = np.searchsorted(positions, [start, end])
            extension.scan(sub_block, positions[lo:hi] - start, insert_start + lo)
            target.append(sub_block)
        block, insert_start = next_block, insert_end
    return extension


def _merge_block(
    block: SuffixBlock, at: np.ndarray, new_rows: SuffixBlock, next_lcp: np.ndarray
) -> SuffixBlock:
    size = len(block.symbol) + len(at)
    is_existing = np.ones(size, bool)
    is_existing[at] = False
    merged = SuffixBlock(*[np.empty(size, column.dtype) for column in block])
    for column, existing_values, new_values in zip(merged, block, new_rows):
        column[is_existing] = existing_values
        column[at] = new_values
    has_next = at + 1 < size
    merged.common[at[has_next] + 1] = next_lcp[has_next]
    return merged


def _split_evenly(size: int) -> list[tuple[int, int]]:
    num_blocks = -(-size // _BLOCK_ROWS)
    return [
        (size * i // num_blocks, size * (i + 1) // num_blocks)
        for i in range(num_blocks)
    ]


class _Extension:
    """Scans blocks in order to find each new suffix's row once its symbol is prepended (LF mapping).

    The extended suffix sorts after all rows with a smaller symbol and all earlier rows with the same
    symbol. Its LCP on each side is one plus the minimum LCP up to the nearest row with that symbol.
    """

    def __init__(self, symbols: np.ndarray, max_lcp: int):
        self._symbols = symbols.astype(np.intp)
        self._cap = max_lcp
        self._rank = np.zeros(len(symbols), np.int64)
        self._above = np.full(len(symbols), _NO_ROW)
        self._below = np.full(len(symbols), _NO_ROW)
        # Per-symbol state: the occurrence count so far, the minimum LCP since the last occurrence,
        # and the index of the new suffix at that occurrence, if any.
        self._seen = np.zeros(_SYMBOLS, np.int64)
        self._lowest_since = np.full(_SYMBOLS, _NO_ROW)
        self._waiting = np.full(_SYMBOLS, -1)

    def scan(self, block: SuffixBlock, at: np.ndarray, insert_offset: int) -> None:
        """Process the next block, whose rows ``at`` hold the new suffixes starting at ``insert_offset``."""
        size = len(block.symbol)
        lcp = np.append(block.common, block.common.dtype.type(self._cap))
        # Equal symbols occur in runs, so sort runs instead of rows. Each new row is its own run.
        is_boundary = np.ones(size + 1, bool)
        np.not_equal(block.symbol[1:], block.symbol[:-1], out=is_boundary[1:-1])
        is_boundary[at] = is_boundary[at + 1] = True
        run_starts = np.flatnonzero(is_boundary)
        run_symbols = block.symbol.take(run_starts[:-1])
        run_order = run_symbols.argsort(kind="stable")
        symbol_offsets = np.append(
            run_symbols.searchsorted(_ALL_SYMBOLS, sorter=run_order), len(run_symbols)
        )
        row_offsets = lengths_to_offsets(np.diff(run_starts).take(run_order))
        counts = np.diff(row_offsets[symbol_offsets])
        present = np.flatnonzero(counts)

        def range_min_lcp(
            left_exclusive: np.ndarray | int, right_inclusive: np.ndarray | int
        ) -> np.ndarray:
            # Pass the ranges in reverse order so that reduceat does not scan the gaps between them.
            ranges = np.empty(
                (np.broadcast(left_exclusive, right_inclusive).size, 2), np.intp
            )
            ranges[::-1, 0], ranges[::-1, 1] = left_exclusive + 1, right_inclusive + 1
            return np.minimum.reduceat(lcp, ranges.ravel())[-2::-2]

        def get_first_rows(run_ranks: np.ndarray) -> np.ndarray:
            return run_starts[run_order[run_ranks]]

        def get_last_rows(run_ranks: np.ndarray) -> np.ndarray:
            return run_starts[run_order[run_ranks] + 1] - 1

        carry_lcp = self._lowest_since.copy()
        carry_lcp[present] = np.minimum(
            carry_lcp[present],
            range_min_lcp(-1, get_first_rows(symbol_offsets[present])),
        )
        pending_symbols = present[self._waiting[present] >= 0]
        self._below[self._waiting[pending_symbols]] = carry_lcp[pending_symbols]

        new_indices = insert_offset + np.arange(len(at))
        symbols = self._symbols[new_indices]
        is_new = np.zeros(len(run_symbols), bool)
        is_new[run_starts.searchsorted(at)] = True
        run_ranks = np.empty(len(at), np.intp)
        run_ranks[block.symbol[at].argsort(kind="stable")] = np.flatnonzero(
            is_new.take(run_order)
        )
        has_previous = run_ranks > symbol_offsets[symbols]
        has_next = run_ranks + 1 < symbol_offsets[symbols + 1]
        self._rank[new_indices] = (
            self._seen[symbols]
            + row_offsets[run_ranks]
            - row_offsets[symbol_offsets[symbols]]
        )
        self._above[new_indices] = carry_lcp[symbols]
        self._above[new_indices[has_previous]] = range_min_lcp(
            get_last_rows(run_ranks[has_previous] - 1), at[has_previous]
        )
        self._below[new_indices[has_next]] = range_min_lcp(
            at[has_next], get_first_rows(run_ranks[has_next] + 1)
        )

        self._seen += counts
        self._lowest_since = np.minimum(self._lowest_since, lcp.min())
        self._lowest_since[present] = range_min_lcp(
            get_last_rows(symbol_offsets[present + 1] - 1), size - 1
        )
        self._waiting[present] = -1
        self._waiting[symbols[~has_next]] = new_indices[~has_next]

    def insertions(self, suffixes: np.ndarray) -> _Insertions:
        """Return the next pass's insertions for ``suffixes``, with rows relative to the first non-empty suffix."""
        rows = lengths_to_offsets(self._seen)[self._symbols] + self._rank
        previous_lcp, next_lcp = (
            np.minimum(lcp + 1, self._cap) for lcp in (self._above, self._below)
        )
        order = np.argsort(self._symbols.astype(np.uint8), kind="stable")
        return _Insertions(
            rows[order], suffixes[order], previous_lcp[order], next_lcp[order]
        )
