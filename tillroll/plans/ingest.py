"""Entry point for ingesting CSV exports into each dataset's landing table."""

import logging
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import chain
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.sources.landing import (
    DATASETS,
    LandingTable,
    MalformedExportError,
    UnknownDatasetError,
)

BATCH, REALTIME = "batch", "realtime"

_log = logging.getLogger(__name__)


class UnknownModeError(ValueError):
    """Raised when the ingestion mode is neither batch nor realtime."""


class IngestRequest(NamedTuple):
    request_id: int
    dataset_name: str
    source: str
    mode: str | None = None


class IngestResult(NamedTuple):
    """The result of an ingestion request.

    ``status`` is ``loaded``, ``failed``, ``unknown_dataset`` or ``bad_mode``.
    ``cause`` holds the exception for a failed request.
    """

    request_id: int
    target_table: str | None
    status: str
    rows_loaded: int
    table_rows: int | None
    cause: Exception | None = None


def ingest(
    spark: SparkSession,
    warehouse: str,
    dataset_name: str,
    source: str,
    mode: str | None = BATCH,
) -> int:
    """Ingest the CSV export at ``source`` and return the number of rows written.

    Batch mode, the default, overwrites the dataset's table. Realtime mode appends new or modified
    files. A rejected or failed call raises and leaves the table unchanged.
    """
    if mode not in (BATCH, REALTIME, None):
        raise UnknownModeError(f"{mode!r} is neither {BATCH} nor {REALTIME}")
    table = LandingTable(spark, warehouse, dataset_name)
    return table.append(source) if mode == REALTIME else table.load(source)


def ingest_all(
    spark: SparkSession, warehouse: str, requests: Iterable[IngestRequest]
) -> list[IngestResult]:
    """Process requests in ``request_id`` order, continuing past rejected or failed ones.

    Order only matters within a dataset, so different datasets are ingested concurrently.
    """
    queues = defaultdict(list)
    for request in sorted(requests, key=lambda request: request.request_id):
        queues[request.dataset_name].append(request)

    def process_queue(queue: list[IngestRequest]) -> list[IngestResult]:
        return [_process_request(spark, warehouse, request) for request in queue]

    queue_results = run_concurrently(
        spark, *[partial(process_queue, queue) for queue in queues.values()]
    )
    return sorted(chain(*queue_results), key=lambda result: result.request_id)


def raise_job_failures(results: Iterable[IngestResult]) -> None:
    """Raise if any request failed, ignoring malformed exports as they are source data errors."""
    failures = [
        result
        for result in results
        if result.cause is not None
        and not isinstance(result.cause, MalformedExportError)
    ]
    if failures:
        message = (
            f"requests {[result.request_id for result in failures]} were not landed"
        )
        raise ExceptionGroup(message, [result.cause for result in failures])


def _process_request(
    spark: SparkSession, warehouse: str, request: IngestRequest
) -> IngestResult:
    status, rows_loaded, cause = "loaded", 0, None
    try:
        rows_loaded = ingest(
            spark, warehouse, request.dataset_name, request.source, request.mode
        )
    except (UnknownModeError, UnknownDatasetError) as exc:
        status = "bad_mode" if isinstance(exc, UnknownModeError) else "unknown_dataset"
        _log.warning("request %s was refused: %s", request.request_id, exc)
    except (MalformedExportError, PySparkException, Py4JJavaError) as exc:
        status, cause = "failed", exc
        _log.error("request %s failed: %s", request.request_id, exc)

    if request.dataset_name not in DATASETS:
        return IngestResult(request.request_id, None, status, rows_loaded, None)
    table = LandingTable(spark, warehouse, request.dataset_name)
    table_rows = table.raw().count()
    return IngestResult(
        request.request_id, table.dataset.table, status, rows_loaded, table_rows, cause
    )
