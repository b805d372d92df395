"""Registry of snapshot queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postmart.queries import (
    estimates,
    images,
    ingest,
    marts,
    quality,
    reports,
    streams,
    weekly,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (weekly, ingest, marts, images, reports, quality, streams, estimates)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
