"""Detect credentials with a high-recall regex and a random forest that filters false positives.

Most long tokens and assigned values are words, identifiers, checksums or placeholders. The forest
is trained on reviewed findings to distinguish these from secrets. Its features are a candidate's
length, character class transitions, dictionary coverage, path and surrounding words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.llm import documents
from tillroll.llm.bounds import count_cutoff, hash_sample
from tillroll.sources.scratch import materialize

FINDING_COLUMNS = ["value", "before", "after", "path"]

# Matches the prefix of a value in code, a request header, a command line or XML.
_PREFIX_PATTERN = (
    r"(?:=>|[=:]|(?:Bearer|--password|--token) |<(?i:password|secret|token)>)[ \t]{0,8}"
)
# Quoted values may contain punctuation, except ":" or "=", which may introduce a nested value.
_QUOTED_VALUE_PATTERN = r""""([^\s":=]{8,}=*)"|'([^\s':=]{8,}=*)'"""
_UNQUOTED_VALUE_PATTERN = r"""["']?([^\s"'`,;:=@()<>\[\]{}]{8,}=*)"""
_LONG_TOKEN_PATTERN = r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9+/_-]{8,})*)"
_CANDIDATE_PATTERN = f"{_PREFIX_PATTERN}(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})|{_LONG_TOKEN_PATTERN}"
_CONTEXT_CHARACTERS = 60
_WORDS_BEFORE, _WORDS_AFTER = 3, 2

_CHARACTER_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "other": "[^a-zA-Z0-9]",
}
# Keywords that indicate a credential or a benign token, respectively.
_SECRET_KEYWORDS = """
    secret token password passwd pwd key credential auth bearer private access api
""".split()
_BENIGN_KEYWORDS = """
    commit sha hash checksum digest etag uuid request revision example sample dummy test your here
    change placeholder
""".split()


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: PipelineModel
    dictionary: Sequence[str]


def get_frequent_words(docs: DataFrame, max_words: int = 20_000) -> list[str]:
    """Build a corpus-specific dictionary of the most frequent words with at least four letters."""
    words = F.regexp_extract_all("text", F.lit("(?<= )[a-z]{4,16}(?=[ ,.])"), 0)
    word_counts = materialize(
        docs.select(F.explode(words).alias("word")).groupBy("word").count()
    )
    top_words = word_counts.filter(
        F.col("count") >= count_cutoff(word_counts, "count", max_words)
    )
    return [
        row.word
        for row in top_words.orderBy(F.desc("count"), "word").limit(max_words).collect()
    ]


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 10_000,
    num_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train a model on at most ``max_findings`` reviewed findings, sampled by a seeded hash.

    ``findings`` has the ``FINDING_COLUMNS`` returned by ``find_candidates``, plus ``is_secret``.
    Rows with a null value or label are ignored, and other nulls are treated as empty. Raises
    ``ValueError`` if no rows remain. If only one class is present, every candidate gets that label.
    """
    labelled_df = findings.select(
        *FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
    )
    valid_df = labelled_df.dropna(subset=["value", "label"])
    sample = hash_sample(
        materialize(valid_df), max_findings, seed, *FINDING_COLUMNS, "label"
    )
    features_df = materialize(_with_features(sample, dictionary))
    if features_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    hash_dims = {"neighbours": 64, "path_words": 32}
    numeric_columns = [
        name
        for name in features_df.columns
        if name not in [*FINDING_COLUMNS, "label", *hash_dims]
    ]
    stages = [
        *[
            HashingTF(inputCol=name, outputCol=f"{name}_bag", numFeatures=dim)
            for name, dim in hash_dims.items()
        ],
        VectorAssembler(
            inputCols=[*numeric_columns, *[f"{name}_bag" for name in hash_dims]],
            outputCol="features",
        ),
        RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=10,
            featureSubsetStrategy="0.2",
            maxMemoryInMB=64,
            seed=seed,
        ),
    ]
    return SecretModel(Pipeline(stages=stages).fit(features_df.coalesce(1)), dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return every candidate from ``find_candidates`` with ``probability`` and ``is_secret``.

    ``is_secret`` is true when the probability is at least ``threshold``. Null and empty texts have
    no candidates, and long texts are searched without truncation. A null path is treated as empty,
    and null ids are preserved. Duplicate rows produce duplicate findings. Empty input returns an
    empty result. Other columns are ignored.
    """
    scored_df = model.forest.transform(
        _with_features(find_candidates(docs), model.dictionary)
    )
    probability = coalesce_zero(F.get(vector_to_array(F.col("probability")), 1))
    return scored_df.select(
        "doc_id", "start", "end", *FINDING_COLUMNS, probability.alias("probability")
    ).withColumn("is_secret", F.col("probability") >= threshold)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate secret, with its span and context.

    ``docs`` must have ``doc_id``, ``path`` and ``text``. ``start`` and ``end`` are zero-based
    character offsets. ``before`` and ``after`` hold the surrounding text.
    """
    columns = ["owner", "start", "end", "value", "before", "after"]

    def extract_batch(texts: list[bytes]) -> dict:
        candidates = list(_extract_candidates(texts))
        return {
            name: [row[index] for row in candidates]
            for index, name in enumerate(columns)
        }

    schema = "start int, end int, value string, before string, after string"
    return documents.flat_map_texts(
        docs.select("doc_id", "path", "text"), extract_batch, schema
    )


def _extract_candidates(texts: list[bytes]) -> Iterator[tuple]:
    # Prefilter with Arrow: its regex is much faster than Python's, but can't list all matches.
    has_match = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _CANDIDATE_PATTERN
    )
    for text_index in pc.indices_nonzero(has_match).to_pylist():
        text = texts[text_index].decode(errors="replace")
        for match in re.finditer(_CANDIDATE_PATTERN, text):
            start, end = match.span(match.lastindex)
            before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            yield text_index, start, end, text[start:end], before, text[
                end : end + _CONTEXT_CHARACTERS
            ]


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    def tokenize(column: str) -> Column:
        spaced_text = F.regexp_replace(
            F.coalesce(column, F.lit("")), "(?<=[a-z])(?=[A-Z])", " "
        )
        return F.regexp_extract_all(F.lower(spaced_text), F.lit(r"\p{L}+"), 0)

    def compute_match_ratio(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / F.greatest(
            F.length("value"), F.lit(1)
        )

    def score_proximity(keywords: list[str]) -> Column:
        """Return 1 for a keyword just before the candidate, less if further away, 0 if absent."""
        is_keyword = F.transform("neighbours", lambda word: word.isin(keywords))
        return coalesce_zero(F.try_divide(F.lit(1), F.array_position(is_keyword, True)))

    transitions = {
        f"{first}_to_{second}": compute_match_ratio(
            f"{_CHARACTER_CLASSES[first]}(?={_CHARACTER_CLASSES[second]})"
        )
        for first, second in product(_CHARACTER_CLASSES, repeat=2)
    }
    context_words = F.concat(
        F.slice(F.reverse(tokenize("before")), 1, _WORDS_BEFORE),
        F.slice(tokenize("after"), 1, _WORDS_AFTER),
    )
    return findings.withColumn("neighbours", context_words).withColumns(
        {
            "length": F.length("value"),
            **transitions,
            "same_again": compute_match_ratio(r"(.)(?=\1)"),
            "dictionary_coverage": _dictionary_coverage(findings, dictionary),
            "path_words": tokenize("path"),
            "secret_cue": score_proximity(_SECRET_KEYWORDS),
            "harmless_cue": score_proximity(_BENIGN_KEYWORDS),
        }
    )


def _dictionary_coverage(findings: DataFrame, dictionary: Sequence[str]) -> Column:
    """Return the fraction of a value's characters covered by dictionary words, ignoring case."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in [*dictionary, *_SECRET_KEYWORDS, *_BENIGN_KEYWORDS]:
        automaton.add_word(word.lower())
    automaton.make_automaton()
    broadcast_automaton = documents.broadcast_model(findings.sparkSession, automaton)

    def compute_coverage(raw: bytes) -> float:
        value = raw.decode(errors="replace").lower()
        covered = {
            end - offset
            for end, length in broadcast_automaton.value.iter(value)
            for offset in range(length)
        }
        return len(covered) / max(len(value), 1)

    coverage_udf = documents.make_text_udf(
        findings.sparkSession,
        lambda values: [compute_coverage(raw) for raw in values],
        "double",
    )
    return coverage_udf("value")
