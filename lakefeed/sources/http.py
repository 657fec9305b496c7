"""Fetching a REST catalogue on the executors, and landing what it answers.

``fetch`` sends one GET per input row from inside ``mapInArrow``: the rows are spread over
``parallelism`` tasks, each keeps ``in_flight`` requests open while it walks its Arrow batches, and every
attempt comes back as a row (status, body as received, error, time, duration). 429, 5xx and
network errors are retried up to ``max_attempts``, with exponential backoff or after the time that the server asks for;
a request that waits holds up no other. Nothing passes through
the driver.

Fetching is not repeatable, so responses are written once (``land``) and every later step reads the
landed table: Spark may recompute a plan, and a recomputed fetch would send its requests again.
Task retries can still repeat a request; delivery is at least once, and ``response_id`` (a hash of
run, harvest call, url and attempt) lets readers count a response once.

A *transport* is a picklable object whose ``open()`` returns a function from URL to
``(status, body, error)``, with the seconds to wait before a retry as an optional fourth; ``RequestsTransport`` uses ``requests`` when it is installed, and tests
pass in-process transports so no socket is opened. When the endpoint has a ``context``, a function that
adds a column of that name to the requests, the transport's function gets each row's value as well.
"""

from __future__ import annotations

import sys
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field, replace
from email.utils import parsedate_to_datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeed.functions.urls import detail_url, listing_url

# Executors need not have this package installed: the fetch function travels with its helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Get = Callable[[str], tuple]

ATTEMPT_FIELDS = [
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
]


@dataclass(frozen=True)
class RequestsTransport:
    """HTTP GET with ``requests``: one session per task, a timeout, redirects followed."""

    timeout_s: float = 30.0
    headers: tuple = (("Accept", "application/json"),)

    def open(self) -> Get:
        import requests

        session = requests.Session()
        session.headers.update(dict(self.headers))

        def get(url: str) -> tuple:
            try:
                resp = session.get(url, timeout=self.timeout_s)
            except requests.RequestException as exc:
                return None, None, f"{type(exc).__name__}: {exc}"
            error = None if resp.status_code < 400 else f"HTTPError: {resp.status_code} {resp.reason}"
            return resp.status_code, resp.text, error, retry_after(resp.headers.get("Retry-After"))

        return get


def retry_after(value: str | None) -> float:
    """Seconds that a ``Retry-After`` header asks to wait, given as seconds or as a date; 0 if it is neither."""
    try:
        return max(0.0, float(value))
    except (TypeError, ValueError):
        pass
    try:
        return max(0.0, parsedate_to_datetime(value).timestamp() - time.time())
    except (TypeError, ValueError):
        return 0.0


@dataclass(frozen=True)
class Endpoint:
    """Where and how to fetch: base URL, transport, concurrency and retry policy.

    At most ``parallelism * in_flight`` requests are open at once: so many tasks, and so many requests in each.
    Before a retry a request waits for ``backoff_s``, doubled each time, or as long as the server asks, up to
    ``max_wait_s``."""

    base_url: str
    transport: object = field(default_factory=RequestsTransport)
    parallelism: int = 4
    in_flight: int = 2
    max_attempts: int = 4
    backoff_s: float = 0.5
    max_wait_s: float = 120.0
    context: Callable[[DataFrame], DataFrame] | None = None

    def retryable(self, status: int | None) -> bool:
        return status is None or status == 429 or status >= 500


def _attempts(endpoint: Endpoint, get: Get, url: str | None) -> list[tuple]:
    """All attempts for one URL: (attempt, status, body, error, received_at, elapsed_ms)."""
    if url is None:
        return []
    out = []
    for attempt in range(1, endpoint.max_attempts + 1):
        start = time.time()
        status, body, error, *asked = get(url)
        done = time.time()
        out.append((attempt, status, body, error, done, int((done - start) * 1000)))
        if not endpoint.retryable(status) or attempt == endpoint.max_attempts:
            break
        time.sleep(min(max(endpoint.backoff_s * 2 ** (attempt - 1), *asked, 0.0), endpoint.max_wait_s))
    return out


# A task hands over its answers once their bodies hold this many characters.
BATCH_CHARS = 4_000_000


def _fetch_batches(endpoint: Endpoint, url_column: str, in_schema: T.StructType) -> Callable:
    kept = [n for n in in_schema.fieldNames() if n != "context"]
    types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC"), pa.int32()]

    def answers(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        at, *columns = zip(*rows) if rows else [()] * (1 + len(types))
        columns[4] = [int(t * 1_000_000) for t in columns[4]]
        asked = batch.select(kept).take(pa.array(at, pa.int64()))
        return pa.RecordBatch.from_arrays(
            asked.columns + [pa.array(c, t) for c, t in zip(columns, types)], names=kept + [f.name for f in ATTEMPT_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = threading.local()  # each thread has a session of its own

        def ask(url: str | None, context: tuple) -> list[tuple]:
            if not hasattr(own, "get"):
                own.get = endpoint.transport.open()
            return _attempts(endpoint, partial(own.get, context=context[0]) if context else own.get, url)

        with ThreadPoolExecutor(endpoint.in_flight) as pool:
            for batch in batches:
                rows, held, open_requests = [], 0, {}
                todo = iter(enumerate(batch.column(url_column).to_pylist()))
                while True:
                    for i, url in islice(todo, endpoint.in_flight - len(open_requests)):
                        context = (batch.column("context")[i].as_py(),) if "context" in in_schema.fieldNames() else ()
                        open_requests[pool.submit(ask, url, context)] = i
                    if not open_requests:
                        break
                    for done in wait(open_requests, return_when=FIRST_COMPLETED).done:
                        i, found = open_requests.pop(done), done.result()
                        rows += [(i, *attempt) for attempt in found]
                        held += sum(len(attempt[2] or "") for attempt in found)
                    if held > BATCH_CHARS:
                        yield answers(batch, rows)
                        rows, held = [], 0
                yield answers(batch, rows)
                # Workers outlive their tasks, so what is no longer used is given back.
                del batch, rows
                pa.default_memory_pool().release_unused()

    return run


def fetch(requests_df: DataFrame, endpoint: Endpoint, url_column: str = "request_url") -> DataFrame:
    """One output row per attempt of every request row: its columns plus ``attempt, status, body,
    error, received_at, elapsed_ms``. Rows with a null URL are not requested and give nothing."""
    if endpoint.context:
        requests_df, endpoint = endpoint.context(requests_df), replace(endpoint, context=None)
    in_schema = requests_df.schema
    out_schema = T.StructType([f for f in in_schema.fields if f.name != "context"] + ATTEMPT_FIELDS)
    spread = requests_df.repartition(endpoint.parallelism)
    return spread.mapInArrow(_fetch_batches(endpoint, url_column, in_schema), out_schema)


def _response_id(run_id: int, *cols: str):
    """A 63-bit id per attempt: hash of the run, a token of this harvest call (a restarted run
    requests again under a new token), the URL and the attempt number. A task that Spark retries
    recomputes the same ids, so a repeated request lands as a copy, never as a new response."""
    token = uuid.uuid4().hex
    return F.abs(F.xxhash64(F.lit(run_id), F.lit(token), *[F.col(c) for c in cols]))


def harvest_pages(page_plan: DataFrame, endpoint: Endpoint, run_id: int) -> DataFrame:
    """Request every planned page (``req_offset, req_limit``): rows shaped like landed page responses."""
    planned = page_plan.select(
        F.col("req_offset").cast("int"), F.col("req_limit").cast("int"),
        listing_url(endpoint.base_url, F.col("req_limit"), F.col("req_offset")).alias("request_url"))
    fetched = fetch(planned, endpoint)
    return fetched.select(
        _response_id(run_id, "request_url", "attempt").alias("response_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "req_offset", "req_limit", "request_url", "attempt", "status", "body", "error",
        "received_at", "elapsed_ms")


def harvest_details(keys: DataFrame, endpoint: Endpoint, run_id: int, key: str = "name") -> DataFrame:
    """Request each distinct key once: rows shaped like landed detail responses. Null and empty
    keys are not requested."""
    distinct = keys.select(F.col(key).alias("req_key")).distinct()
    requests_df = distinct.select("req_key", detail_url(F.col("req_key"), endpoint.base_url).alias("request_url"))
    fetched = fetch(requests_df, endpoint)
    return fetched.select(
        _response_id(run_id, "request_url", "attempt").alias("response_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "req_key", "request_url", "attempt", "status", "body", "error", "received_at", "elapsed_ms")


def land(responses: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Append fetched responses to a landed table once, and return the landed rows to read from."""
    responses.write.format(fmt).mode("append").save(path)
    return responses.sparkSession.read.format(fmt).load(path)
