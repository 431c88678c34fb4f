"""Test the column-wise Burrows-Wheeler transform (BWT) against a naive suffix sort."""

import os
import random

import numpy as np
import pytest

from tillroll.llm import bwt


def build_bwt_naive(strings: list[bytes], max_lcp: int) -> list[tuple[int, int, int]]:
    suffixes, offset = [], 0
    for string in strings:
        for start in range(len(string) + 1):
            prev_byte = string[start - 1] if start else 0
            suffixes.append((string[start:], -len(string), offset + start, prev_byte))
        offset += len(string) + 1
    suffixes.sort()
    prev_suffixes = [b"", *[suffix for suffix, *_ in suffixes]]
    return [
        (
            prev_byte,
            min(len(os.path.commonprefix([suffix, prev_suffix])), max_lcp),
            position,
        )
        for (suffix, _, position, prev_byte), prev_suffix in zip(
            suffixes, prev_suffixes
        )
    ]


def build_bwt_by_columns(
    strings: list[bytes], max_lcp: int, folder: str, buffer_bytes: int
) -> list[tuple]:
    blocks = bwt.iter_sorted_suffixes(strings, max_lcp, folder, buffer_bytes)
    return [row for block in blocks for row in zip(*map(np.ndarray.tolist, block))]


@pytest.mark.parametrize("block_rows", [4, 32, 1 << 17])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xff", bytes(range(256))])
def test_bwt_and_lcp_match_naive_implementation(
    monkeypatch, tmp_path, alphabet, block_rows
):
    monkeypatch.setattr(bwt, "_BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    for max_lcp in (1, 5, 255, 300):
        strings = [bytes(rng.choices(alphabet, k=rng.randrange(20))) for _ in range(9)]
        strings += [strings[0], b""]
        assert build_bwt_by_columns(
            strings, max_lcp, str(tmp_path), 1 << 20
        ) == build_bwt_naive(strings, max_lcp)


@pytest.mark.parametrize("buffer_bytes", [0, 40])
def test_spills_to_disk_when_buffer_is_exceeded(monkeypatch, tmp_path, buffer_bytes):
    monkeypatch.setattr(bwt, "_BLOCK_ROWS", 8)
    strings = [b"banana", b"bandana", b"cabana", b"ananas"]
    blocks = bwt.iter_sorted_suffixes(strings, 9, tmp_path.as_uri(), buffer_bytes)
    next(blocks)
    assert len(list(tmp_path.iterdir())) == 1
    blocks.close()
    assert build_bwt_by_columns(
        strings, 9, tmp_path.as_uri(), buffer_bytes
    ) == build_bwt_naive(strings, 9)
    assert list(tmp_path.iterdir()) == []


def test_empty_input(tmp_path):
    assert build_bwt_by_columns([], 9, str(tmp_path), 0) == []


@pytest.mark.parametrize("block_rows", [4, 32, 1 << 17])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xff"])
def test_skips_suffixes_below_min_length(monkeypatch, tmp_path, alphabet, block_rows):
    monkeypatch.setattr(bwt, "_BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    for min_length in (1, 3, 12, 25):
        strings = [bytes(rng.choices(alphabet, k=rng.randrange(20))) for _ in range(9)]
        suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        expected, prev_suffix = [], b""
        for prev_byte, _, position in build_bwt_naive(strings, 7):
            if len(suffixes[position]) >= min_length:
                lcp = len(os.path.commonprefix([suffixes[position], prev_suffix]))
                expected.append((prev_byte, min(lcp, 7), position))
                prev_suffix = suffixes[position]
        blocks = bwt.iter_sorted_suffixes(
            strings, 7, str(tmp_path), 1 << 20, min_length
        )
        assert [
            row for block in blocks for row in zip(*map(np.ndarray.tolist, block))
        ] == expected
