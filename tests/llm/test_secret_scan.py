"""Tests that the forest classifier separates secrets from false positives on held-out data.

All credentials here are synthetic test values, hard-coded or from a seeded random generator.
"""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_docs_from_texts, make_edge_case_docs, generate_text
from tillroll.llm import secret_scan

WORDS = "account manager service factory default network timeout handler".split()
LINES_SCHEMA = "doc_id long, path string, text string, is_secret boolean"


def generate_labelled_lines(seed: int, count: int) -> list[tuple]:
    """Generate lines where only the value, its context or the path distinguishes the labels."""
    rng, lines = random.Random(seed), []
    for doc_id in range(count):
        api_key = "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        digest = rng.randbytes(20).hex()
        identifier = "".join(word.title() for word in rng.sample(WORDS, 4))
        path, line, is_secret = rng.choice(
            [
                ("app/settings.py", f'api_key = "{api_key}"', True),
                ("tests/fixtures.py", f'api_key = "{api_key}"', False),
                ("app/settings.py", f'api_key = "{identifier}"', False),
                ("app/settings.py", f"token: {digest}", True),
                ("app/settings.py", f"commit: {digest}", False),
            ]
        )
        lines.append(
            (
                doc_id,
                path,
                f"{generate_text(api_key, 5)} {line} {generate_text(digest, 5)}",
                is_secret,
            )
        )
    return lines


@pytest.fixture(scope="module")
def reviewed(spark):
    lines = spark.createDataFrame(generate_labelled_lines(1, 600), LINES_SCHEMA)
    return secret_scan.find_candidates(lines).join(
        lines.select("doc_id", "is_secret"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(reviewed):
    return secret_scan.fit_secret_model(reviewed, WORDS)


def test_finds_candidate_values_and_spans(spark):
    text = f"é db://me:hunter2!x@host pin=1234 key='c2VjcmV0cw==' {'k' * 19} {'j' * 20}.{'w' * 9}."
    docs = make_docs_from_texts(spark, [text]).withColumn("path", F.lit("notes"))
    candidates = secret_scan.find_candidates(docs).collect()
    assert [row.value for row in candidates] == [
        "hunter2!x",
        "c2VjcmV0cw==",
        f"{'j' * 20}.{'w' * 9}",
    ]
    assert all(text[row.start : row.end] == row.value for row in candidates)


def test_finds_values_in_quotes_headers_commands_and_markup(spark):
    cases = {
        "password = 'p@ss(w0rd);x9'": "p@ss(w0rd);x9",
        'pwd: "longenough@tail"': "longenough@tail",
        "'token' => 'abcD3fgh1jk'": "abcD3fgh1jk",
        "Authorization: Bearer aB3dE5gH7jK9": "aB3dE5gH7jK9",
        "login --password hunter2xyz": "hunter2xyz",
        "<Password>s3cr3tValue</Password>": "s3cr3tValue",
        'url = "db://me:hunter2!x@host"': "hunter2!x",
        'link = "user=me;pwd=hunter2xyz"': "hunter2xyz",
    }
    docs = make_docs_from_texts(spark, cases).withColumn("path", F.lit("notes"))
    candidates = secret_scan.find_candidates(docs).select("doc_id", "value").collect()
    assert sorted(candidates) == list(enumerate(cases.values()))


def test_held_out_accuracy(spark, model):
    lines = generate_labelled_lines(2, 400)
    findings = secret_scan.scan_secrets(
        spark.createDataFrame(lines, LINES_SCHEMA), model
    ).collect()
    assert len(findings) == len(lines)
    assert sum(row.is_secret == lines[row.doc_id][3] for row in findings) >= 0.97 * len(
        lines
    )


def test_edge_case_rows_and_empty_table(spark, model):
    docs = make_edge_case_docs(spark, f"token: {random.Random(3).randbytes(20).hex()}")
    docs = docs.withColumn("path", F.col("lang"))
    findings = secret_scan.scan_secrets(docs, model).collect()
    assert sorted(row.doc_id or 0 for row in findings if row.is_secret) == [0, 4, 5, 5]
    assert secret_scan.scan_secrets(docs.limit(0), model).collect() == []


def test_training_requires_labels(reviewed):
    with pytest.raises(ValueError, match="no labelled findings"):
        secret_scan.fit_secret_model(reviewed.withColumn("is_secret", F.lit(None)), [])


def test_dictionary_contains_most_frequent_words(spark):
    docs = make_docs_from_texts(
        spark, ["a pear, a plum and a pear.", None, "no fig, an apple or a plum here"]
    )
    assert secret_scan.get_frequent_words(docs, 3) == ["pear", "plum", "apple"]
