"""Shared helpers for reading documents and joining operator results back to them.

A document is a row with ``doc_id`` and ``text``. Ids may be null or duplicated, so per-document
results are keyed by id and text hash; rows with the same key share the same results. Null text is
treated as empty. Input columns are packed into one struct to avoid name collisions with
intermediate columns, and a result column replaces an input column of the same name.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillroll.llm.characters import iter_text_chunks
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

ROW_KEY = ["doc_id", "text_hash"]
ROW_STRUCT = "_row"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``ROW_KEY``, followed by ``columns``."""
    return docs.select("doc_id", F.xxhash64(text()).alias("text_hash"), *columns)


def pack_row() -> Column:
    """Pack all columns into the ``ROW_STRUCT`` struct."""
    return F.struct("*").alias(ROW_STRUCT)


def unpack_rows(rows: DataFrame, *names: str, **expressions: Column) -> DataFrame:
    """Unpack ``ROW_STRUCT`` and add the result columns with ``withColumns`` semantics."""
    result_names = {name.lower(): name for name in [*names, *expressions]}
    input_columns = [
        result_names.pop(name.lower(), F.col(ROW_STRUCT)[name].alias(name))
        for name in rows.schema[ROW_STRUCT].dataType.names
    ]
    # Compute results before unpacking so that input columns cannot shadow the columns they reference.
    with_results = rows.select(
        ROW_STRUCT,
        *names,
        *[column.alias(name) for name, column in expressions.items()]
    )
    return with_results.select(*input_columns, *result_names.values())


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the packed documents to materialized ``results``, which has one row per ``ROW_KEY``."""
    return lookup_join(
        select_with_row_key(docs, pack_row()), results, ROW_KEY, how, nulls_match=True
    )


def filter_and_deduplicate(
    docs: DataFrame, decisions: DataFrame, keep_column: str
) -> DataFrame:
    """Return one row of ``docs`` for each ``ROW_KEY`` that ``decisions`` flags in ``keep_column``.

    ``decisions`` has one row per row of ``docs``. Among rows with the same key, the one whose JSON
    representation sorts first is kept. Only keys with rows to remove are joined to the texts.
    """
    key_counts = decisions.groupBy(*ROW_KEY).agg(
        F.max(keep_column).alias(keep_column), F.count("*").alias("rows")
    )
    affected_keys = materialize(
        key_counts.where(~F.col(keep_column) | (F.col("rows") > 1))
    )
    retained_rows = join_on_row_key(docs, affected_keys.select(*ROW_KEY), "anti")
    duplicate_keys = affected_keys.where(keep_column).select(*ROW_KEY)
    if not duplicate_keys.isEmpty():
        duplicate_rows = join_on_row_key(docs, duplicate_keys, "semi")
        retained_rows = retained_rows.union(
            duplicate_rows.groupBy(*ROW_KEY).agg(
                F.min_by(ROW_STRUCT, F.to_json(ROW_STRUCT))
            )
        )
    return unpack_rows(retained_rows)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, which executors may not have."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[list[bytes]], Sequence], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``batch_fn``, which returns one value per UTF-8 text in a batch."""
    limit_arrow_batches(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        result_chunks = [
            pa.array(batch_fn(chunk), arrow_type)
            for _, chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(result_chunks, arrow_type).combine_chunks()

    # Mark as nondeterministic so that filtering on the result does not make Spark evaluate it twice.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()


def flat_map_texts(
    rows: DataFrame,
    batch_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    result_ddl: str,
) -> DataFrame:
    """Map each ``text`` to zero or more rows, passing through the other columns of its input row.

    ``batch_fn`` takes a batch of UTF-8 texts and returns the columns of ``result_ddl`` by name,
    plus ``owner``: the index within the batch of the text that produced each output row.
    """
    limit_arrow_batches(rows.sparkSession)
    passthrough_columns = [name for name in rows.columns if name != "text"]
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType(
        [*rows.select(*passthrough_columns).schema, *result_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_index, texts in iter_text_chunks(batch["text"]):
                columns = batch_fn(texts)
                text_indices = pa.array(columns["owner"], pa.int64())
                values = {
                    name: batch[name].slice(start_index).take(text_indices)
                    for name in passthrough_columns
                }
                values |= {name: columns[name] for name in result_schema.names}
                yield pa.RecordBatch.from_pydict(values, arrow_schema)

    return rows.mapInArrow(process_batches, output_schema)
