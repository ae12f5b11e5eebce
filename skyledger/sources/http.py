"""Send one GET request per row from the executors."""

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an endpoint and returns the status code and body, or raises if there is no response.
Transport = Callable[[str], tuple[int, str]]

_ATTEMPT_FIELDS = dict(
    attempt=schemas.INT,
    requested_at=schemas.TIMESTAMP,
    status=schemas.INT,
    elapsed_ms=schemas.INT,
    error=schemas.TEXT,
    body=schemas.TEXT,
)


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends GET requests to the API at ``base_url``."""

    base_url: str
    timeout_seconds: float = 30.0

    def __call__(self, endpoint: str) -> tuple[int, str]:
        url = self.base_url.rstrip("/") + urllib.parse.quote(endpoint, safe="/?&=,")
        try:
            response = urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, retry and rate limit settings for API requests.

    At most ``tasks * threads`` requests are in flight. A request that gets no response, a 429 or a
    5xx is tried up to ``attempts`` times, with a backoff that doubles from ``backoff_seconds``.
    """

    tasks: int = 8
    threads: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    calls_per_second: float = float("inf")


def fetch(
    requests_df: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    """Fetch each row's ``endpoint`` and return one row per attempt. Failures are isolated per row.

    Every evaluation of the result calls the API again, so write it to storage before using it.
    """
    schema = schemas.extend_schema(requests_df.schema, **_ATTEMPT_FIELDS)
    fetch_partition = partial(
        _fetch_batches, transport, policy, to_arrow_schema(schema)
    )
    return requests_df.repartition(policy.tasks).mapInArrow(fetch_partition, schema)


def _fetch_batches(
    transport: Transport,
    policy: FetchPolicy,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(policy.threads) as pool:
        for batch in batches:
            results = pool.map(
                partial(_fetch_with_retries, transport, policy), batch.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [row for rows in results for row in rows], schema
            )


def _fetch_with_retries(
    transport: Transport, policy: FetchPolicy, request: dict
) -> list[dict]:
    min_interval_seconds = policy.tasks * policy.threads / policy.calls_per_second
    rows = []
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 2))
        row = request | {
            "attempt": attempt,
            "requested_at": datetime.now(UTC),
            "status": None,
        }
        start_time = time.monotonic()
        try:
            row["status"], row["body"] = transport(request["endpoint"])
        except Exception as error:
            row["error"] = f"{type(error).__name__}: {error}"
        elapsed = time.monotonic() - start_time
        rows.append(row | {"elapsed_ms": int(elapsed * 1000)})
        if elapsed < min_interval_seconds:
            time.sleep(min_interval_seconds - elapsed)
        if row["status"] is not None and row["status"] != 429 and row["status"] < 500:
            break
    return rows
