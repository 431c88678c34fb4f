"""Tests repeated span removal against a naive implementation that counts every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    colliding_columns_preserved,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    generate_text,
)
from tillroll.llm import pieces, repeats
from tillroll.llm.queries import repeated_span_removal
from tillroll.sources.raw import read_raw


def remove_repeats_naive(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        raw[i : i + window] for raw in encoded for i in range(len(raw) - window + 1)
    )
    results = []
    for raw in encoded:
        removed_mask = np.zeros(len(raw), bool)
        for i in range(len(raw) - window + 1):
            if counts[raw[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(raw, np.uint8)[~removed_mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), retained))
    return results


def assert_matches_naive(docs, window: int, **size_options: int) -> list:
    rows = repeats.remove_repeats(docs, window, **size_options).collect()
    assert len(rows) == docs.count()
    actual = [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]
    assert actual == remove_repeats_naive([row.text for row in rows], window)
    return rows


def test_window_boundary_cases(spark):
    noise = "".join(random.Random(1).choices("abcdefgh", k=2000))
    texts = [
        f"1{noise[:200]}2",
        f"3{noise[:200]}4",
        f"5{noise[300:499]}6",
        f"7{noise[300:499]}8",
        noise[600:700],
        noise[700:800],
        noise[600:800],
        f"{noise[900:1150]} twice {noise[900:1150]}",
        "z" * 200,
        "y" * 201,
        "é" + "abc" * 900 + "ü",
        f"é{noise[1300:1600]}ä",
        f"Ʃ{noise[1300:1600]}ö",
    ]
    rows = assert_matches_naive(make_docs_from_texts(spark, texts), 200)
    assert {row.doc_id for row in rows if not row.removed} == {2, 3, 4, 5, 6, 8}


def test_edge_case_rows(strained):
    assert colliding_columns_preserved(
        assert_matches_naive(
            make_edge_case_docs(strained, generate_text("shared", 70)), 200
        )
    )


def test_skew_handling_is_exact_for_frequent_lines_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SAMPLED_SHARE", 0.6)
    line = generate_text("line", 4)
    passage = generate_text("passage", 12)
    texts = [
        f"{generate_text(n, 6)} {line} {generate_text(-n, 6)} {passage} {n}"
        for n in range(1, 120)
    ]
    docs = make_docs_from_texts(spark, [*texts, *[texts[0][:-20]] * 80])
    assert_matches_naive(docs, 40, shard_bytes=3000, buffer_bytes=0)


def test_empty_table(spark):
    assert_matches_naive(make_docs(spark, []), 200)


@pytest.mark.parametrize("window", [1, 2, 7, 30])
def test_pieces_cover_each_window_once_and_equal_windows_share_an_anchor(
    monkeypatch, window
):
    monkeypatch.setattr(pieces, "_STRETCH", 64)
    rng = random.Random(window)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, window, 300, window - 1, 90)
    ]
    texts += [texts[2][17:], b"ab" * 100]
    baseline = pieces.split_into_pieces(texts, window, np.empty(0, np.int64))
    for split in (
        baseline,
        pieces.split_into_pieces(texts, window, np.unique(baseline["anchor"])[::2]),
    ):
        anchors, positions = {}, []
        for text_index, start, length, anchor in zip(*list(split.values())[:4]):
            for i in range(start, start + length - window + 1):
                positions.append((text_index, i))
                assert (
                    anchors.setdefault(texts[text_index][i : i + window], anchor)
                    == anchor
                )
        expected = [
            (n, i)
            for n, text in enumerate(texts)
            for i in range(len(text) - window + 1)
        ]
        assert sorted(positions) == expected


def test_sample_tables(spark, small_dir):
    docs = read_raw(spark, small_dir, "documents").collect()
    expected = []
    for doc, (spans, retained) in zip(
        docs, remove_repeats_naive([doc.text for doc in docs], 200)
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected.append((doc.doc_id, size, size - len(retained), len(spans), digest))
    assert sorted(
        map(tuple, repeated_span_removal(spark, small_dir).collect())
    ) == sorted(expected)
