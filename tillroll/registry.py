"""Registry of queries by name. A query is a public function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.audits import queries as audits
from tillroll.models import queries as models
from tillroll.plans import queries as plans
from tillroll.profiling import queries as profiling
from tillroll.reports import queries as reports
from tillroll.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, models, streaming, profiling, audits, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
