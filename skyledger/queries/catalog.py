"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    analysis,
    ingest,
    learning,
    monitoring,
    panels,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query_func
    for module in (ingest, upkeep, panels, monitoring, analysis, streams, learning)
    for name, query_func in vars(module).items()
    if getattr(query_func, "is_query", False)
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    """Run a query by name, passing ``now`` if the query accepts it."""
    query_func = QUERIES[name]
    accepts_now = "now" in inspect.signature(query_func).parameters
    return (
        query_func(spark, data_dir, now=now)
        if accepts_now
        else query_func(spark, data_dir)
    )
