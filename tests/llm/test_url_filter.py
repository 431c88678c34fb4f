"""Tests for URL filtering: rules take precedence, with character Markov models as the fallback."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    colliding_columns_preserved,
    make_docs_from_texts,
    generate_text,
    add_colliding_columns,
)
from tillroll.llm.markov import ESCAPE_COUNTS, fit_markov
from tillroll.llm.queries import URL_RULES, url_likelihood_filter
from tillroll.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    filter_urls,
    fit_url_model,
)

RULE_MATCH_CASES = {
    "HTTP://WWW.Example.NET/en/A?x=/y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "https://example.net/EN/#/en/": ("example.net", "/EN/", "net/", BLOCK),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "https://example.net?/en/": ("example.net", "", None, None),
    "https://planet/": ("planet", "/", None, None),
    "https://example.net:80/": ("example.net:80", "/", None, None),
    "a://É.org/fr/b://c\nd": ("É.org", "/fr/b://c\nd", "org/fr/", ALLOW),
    "example.com/de/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate synthetic labelled URLs with 10% label noise."""
    rng, rows = random.Random(seed), []
    for index in range(count):
        is_spam = rng.random() < 0.3
        topic = rng.choice(
            ["casino", "free-bets", "pills"] if is_spam else ["news", "wiki"]
        )
        url = f"https://{generate_text((seed, index), 1)}-{topic}.example/{rng.randrange(999)}"
        rows.append((url, BLOCK if is_spam != (rng.random() < 0.1) else ALLOW))
    return rows


def test_rule_matching(spark):
    pages = spark.createDataFrame([(url,) for url in RULE_MATCH_CASES], "url string")
    assert {
        row[0]: tuple(row[1:]) for row in apply_rules(pages, URL_RULES).collect()
    } == RULE_MATCH_CASES


def test_likelihood_matches_witten_bell_reference(spark):
    texts = ["abab", "abc", "b", ""] * 2
    ngram_counts = Counter(
        f"$${text}$"[end - length : end]
        for text in texts
        for end in range(3, len(text) + 4)
        for length in (1, 2, 3)
    )

    def probability(ngram: str) -> float:
        backoff = probability(ngram[1:]) if len(ngram) > 1 else 1 / 257
        next_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        escape = ESCAPE_COUNTS * len(next_counts)
        return (
            (ngram_counts[ngram] + escape * backoff) / (sum(next_counts) + escape)
            if next_counts
            else backoff
        )

    model = fit_markov(make_docs_from_texts(spark, texts), order=2, max_grams=1000)
    for text in ("abc", "bax", ""):
        log_probs = [
            math.log(probability(f"$${text}$"[i : i + 3])) for i in range(len(text) + 1)
        ]
        assert model.mean_log_probability([text.encode()])[0] == pytest.approx(
            np.mean(log_probs)
        )


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(spark):
    model = fit_markov(
        make_docs_from_texts(spark, [generate_text(n, 20) for n in range(50)]),
        order=3,
        max_grams=200,
    )
    assert 100 < len(model.grams) <= 200
    for context in model.contexts[-5:]:
        assert model.probabilities(
            (context << 9) + np.arange(1, 258)
        ).sum() == pytest.approx(1)


def test_join_fallback_for_large_models_matches_broadcast_scoring(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    labelled = session.createDataFrame(
        generate_labelled_urls(1, 300), "url string, verdict string"
    )
    urls = [
        *RULE_MATCH_CASES,
        *RULE_MATCH_CASES,
        *[url for url, _ in generate_labelled_urls(2, 50)],
    ]
    pages = add_colliding_columns(
        session.createDataFrame(list(enumerate(urls)), "key long, url string")
    )
    broadcast, joined = (
        sorted(filter_urls(pages, URL_RULES, model).collect())
        for model in (fit_url_model(labelled), fit_url_model(labelled, max_grams=50))
    )
    for name in ("log_ratio", "block_probability"):
        assert [row[name] for row in joined] == pytest.approx(
            [row[name] for row in broadcast]
        )
    assert [row.verdict for row in joined] == [row.verdict for row in broadcast]
    assert joined[0].__fields__ == broadcast[
        0
    ].__fields__ and colliding_columns_preserved(joined)


def test_held_out_accuracy_and_calibration(spark):
    labelled = spark.createDataFrame(
        generate_labelled_urls(1, 6000), "url string, verdict string"
    )
    model = fit_url_model(labelled)
    held_out = spark.createDataFrame(
        generate_labelled_urls(2, 1000), "url string, truth string"
    )
    rows = filter_urls(held_out, [], model).collect()
    assert np.mean([row.verdict == row.truth for row in rows]) > 0.8
    block_rate = np.mean([row.truth == BLOCK for row in rows])
    assert np.mean([row.block_probability for row in rows]) == pytest.approx(
        block_rate, abs=0.04
    )


def test_edge_case_rows(strained):
    urls = [
        *RULE_MATCH_CASES,
        *RULE_MATCH_CASES,
        f"https://example.org/fr/{'é' * 200_000}",
    ]
    pages = strained.createDataFrame(
        [(url, "old") for url in urls], "url string, verdict string"
    )
    rows = filter_urls(add_colliding_columns(pages), URL_RULES).collect()
    assert len(rows) == len(urls) and colliding_columns_preserved(rows)
    assert len({(row.url, row.verdict) for row in rows}) == len(set(urls))
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in rows
    )


def test_defaults_to_allow_without_training_examples(spark):
    pages = spark.createDataFrame([("https://example.com/",)], "url string")
    (row,) = filter_urls(pages, URL_RULES).collect()
    assert (row.verdict, row.block_probability) == (ALLOW, 0.5)
    assert filter_urls(pages.limit(0), URL_RULES).collect() == []


def test_models_agree_with_rules_on_sample_tables(spark, medium_dir):
    rule_matches = (
        url_likelihood_filter(spark, medium_dir).filter("rule IS NOT NULL").collect()
    )
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == BLOCK)
                for row in rule_matches
            ]
        )
        > 0.9
    )
