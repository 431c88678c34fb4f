"""Pseudonymize a corpus by replacing PII with surrogates derived from a secret key.

Every mention of an entity gets the same surrogate. Surrogates are unique per entity and never match
a real entity in the corpus. Collisions are retried in rounds over the distinct entities. Tasks can
compute first-attempt surrogates locally, so only the few overrides are joined back to the
documents.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm import documents
from tillroll.llm.characters import iter_text_chunks
from tillroll.llm.documents import ROW_STRUCT, ROW_KEY
from tillroll.llm.entities import Mention, find_mentions
from tillroll.llm.names import FEMALE_NAME, GIVEN_NAME, MALE_NAME
from tillroll.llm.surrogates import apply_original_format, generate_surrogate
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

_ENTITY_KEY = ["kind", "value"]
_MAX_ATTEMPTS = 200
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def replace_pii(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and record their spans in an ``entities`` column.

    Each span has a ``kind`` and ``start`` and ``end`` character offsets into the new text. Keep
    ``key`` secret. The same key produces the same surrogates across corpora, except on collisions.
    Raw entities are written to the scratch directory, so it needs the same protection as the corpus.

    Texts without PII, including null and empty ones, are unchanged, and long texts are scanned in
    full. Ids may be null. Duplicate rows are kept and rewritten identically. Empty input returns an
    empty result. An existing ``entities`` column is overwritten.
    """
    if not key:
        raise ValueError("surrogates need a key")
    entities_df = materialize(find_entities(docs_df))
    overrides_df = materialize(
        _find_surrogate_overrides(assign_surrogates(entities_df, key))
    )
    doc_overrides_df = materialize(
        lookup_join(entities_df, overrides_df, _ENTITY_KEY, "inner")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct(*_ENTITY_KEY, "surrogate")).alias("exceptions"))
    )
    result_type = DataType.fromDDL(f"text binary, entities {_SPANS_TYPE}")
    arrow_type = to_arrow_type(result_type)

    def rewrite(texts: pa.Array, overrides: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for chunk_offset, chunk in iter_text_chunks(texts):
            for text_idx, text, mentions in find_mentions(chunk):
                entries = overrides[chunk_offset + text_idx].as_py() or []
                surrogates = {
                    (entry["kind"], entry["value"]): entry["surrogate"]
                    for entry in entries
                }
                results[chunk_offset + text_idx] = _replace_mentions(
                    text, mentions, key, surrogates
                )
        return pa.array(results, arrow_type)

    original_text = F.col(ROW_STRUCT)["text"]
    rewrite_udf = F.arrow_udf(rewrite, result_type).asNondeterministic()
    joined_df = documents.join_on_row_key(docs_df, doc_overrides_df)
    return documents.unpack_rows(
        joined_df.withColumn("new", rewrite_udf(original_text, "exceptions")),
        text=F.coalesce(F.col("new.text").cast("string"), original_text),
        entities=F.coalesce("new.entities", F.array().cast(_SPANS_TYPE)),
    )


def find_entities(docs_df: DataFrame) -> DataFrame:
    """Return one row per document and entity, with the document key, ``kind`` and ``value``."""

    def extract_entities(texts: list[bytes]) -> dict:
        rows = [
            (text_idx, *entity)
            for text_idx, _, mentions in find_mentions(texts)
            for entity in sorted(
                {(mention.kind, mention.value) for mention in mentions}
            )
        ]
        return {
            name: [row[i] for row in rows]
            for i, name in enumerate(["owner", *_ENTITY_KEY])
        }

    texts_df = documents.select_with_row_key(docs_df, "text")
    return documents.flat_map_texts(
        texts_df, extract_entities, "kind string, value string"
    )


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and ``value``, recording the ``attempt``.

    If several entities generate the same unused surrogate in one round, it goes to the first by
    kind and value.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending_df = materialize(entities_df.select(*_ENTITY_KEY).distinct())
    reserved_df = pending_df.select(F.col("value").alias("surrogate"))
    assigned_df = None
    for attempt in range(_MAX_ATTEMPTS):
        candidate = generate_candidates.asNondeterministic()(
            *_ENTITY_KEY, F.lit(attempt)
        )
        accepted_df = materialize(
            pending_df.withColumn("surrogate", candidate)
            .join(reserved_df, "surrogate", "anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct(*_ENTITY_KEY)).alias("entity"))
            .select("entity.*", "surrogate", F.lit(attempt).alias("attempt"))
        )
        assigned_df = (
            accepted_df if assigned_df is None else assigned_df.union(accepted_df)
        )
        reserved_df = reserved_df.union(accepted_df.select("surrogate"))
        pending_df = materialize(pending_df.join(accepted_df, _ENTITY_KEY, "anti"))
        if pending_df.isEmpty():
            return assigned_df
    raise RuntimeError(
        "there are more entities of one kind than its format has free values"
    )


def _find_surrogate_overrides(assigned_df: DataFrame) -> DataFrame:
    """Return the entities whose ``surrogate`` does not come from their own first attempt.

    A given name with unknown gender in one text ("Dr Kim Lee") inherits its surrogate from other
    texts ("Ms Kim Lee"), provided they agree on the gender.
    """
    is_ungendered = F.col("kind") == GIVEN_NAME
    is_retried = F.col("attempt") > 0
    is_gendered = F.col("kind").isin(FEMALE_NAME, MALE_NAME)
    # Window partitions stay small: a value has at most one row per kind.
    gendered_surrogates = F.collect_list(F.when(is_gendered, F.col("surrogate")))
    inherited_surrogate = F.when(
        is_ungendered & (F.size("gendered") == 1), F.get("gendered", 0)
    )
    return (
        assigned_df.where(is_ungendered | is_gendered | is_retried)
        .withColumn("gendered", gendered_surrogates.over(Window.partitionBy("value")))
        .where(is_retried | inherited_surrogate.isNotNull())
        .select(
            *_ENTITY_KEY,
            F.coalesce(inherited_surrogate, "surrogate").alias("surrogate"),
        )
    )


def _replace_mentions(
    text: str, mentions: list[Mention], key: bytes, surrogates: dict
) -> dict:
    parts, spans, prev_end, output_len = [], [], 0, 0
    for start, end, kind, value in mentions:
        if (kind, value) not in surrogates:
            surrogates[kind, value] = generate_surrogate(key, kind, value, attempt=0)
        replacement = apply_original_format(
            text[start:end], kind, value, surrogates[kind, value]
        )
        parts += [text[prev_end:start], replacement]
        output_len += start - prev_end + len(replacement)
        spans.append(
            {"kind": kind, "start": output_len - len(replacement), "end": output_len}
        )
        prev_end = end
    rewritten = "".join([*parts, text[prev_end:]])
    return {"text": rewritten.encode(errors="surrogateescape"), "entities": spans}
