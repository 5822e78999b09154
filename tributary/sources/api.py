"""Parallel fetch of profile responses from an HTTP API.

The requests are a DataFrame (one row per request id); each Spark task opens
one client, runs a bounded number of requests at a time, retries throttled
or failed calls with backoff, and lands ``(request_id, status, body,
fetched_at, error)``.  Concurrency is bounded by partitions times
``threads``.  The client is injected, so the same code runs against the live
API, a recorded one, or a test double; the default is a plain ``urllib`` GET.
"""

import datetime
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, functions as F

FETCH_SCHEMA = "request_id long, status int, body string, fetched_at timestamp, error string"

# A client maps one request row (a dict) to (HTTP status, body text).
Client = Callable[[dict], tuple]
ClientFactory = Callable[[], Client]

RETRY_STATUS = (429, 500, 502, 503, 504)


def url_client(url: str, timeout: float = 10.0) -> ClientFactory:
    """Factory of a client that GETs ``url`` (``{request_id}`` may appear in it)."""

    def make() -> Client:
        import urllib.error
        import urllib.request

        def get(request: dict) -> tuple:
            try:
                with urllib.request.urlopen(url.format(**request), timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", errors="replace")

        return get

    return make


def _fetch_one(get: Client, request: dict, retries: int, backoff: float) -> dict:
    status, body, error = None, None, None
    for attempt in range(retries + 1):
        try:
            status, body = get(request)
            error = None
            if status not in RETRY_STATUS:
                break
        except Exception as exc:  # timeouts and connection errors are data here
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    fetched = datetime.datetime.now(datetime.timezone.utc)
    return {"request_id": request["request_id"], "status": status, "body": body,
            "fetched_at": fetched, "error": error}


def fetch_responses(requests: DataFrame, client: ClientFactory, threads: int = 8,
                    retries: int = 2, backoff: float = 0.5) -> DataFrame:
    """Fetch one response per request row and return the landed responses.

    Land the result (``write.parquet``) before transforming it: the remote
    API is not replayable, so a recomputation would fetch other data."""

    def run(batches):
        get = client()
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                rows = pdf.to_dict("records")
                out = list(pool.map(lambda r: _fetch_one(get, r, retries, backoff), rows))
                yield pd.DataFrame(out, columns=["request_id", "status", "body", "fetched_at", "error"]).astype(
                    {"status": "Int32"})

    return requests.mapInPandas(run, FETCH_SCHEMA)


def final_answers(tries: DataFrame) -> DataFrame:
    """What each request comes to when failed tries are repeated: of recorded
    ``tries(request_id, attempt, status, body)`` the first that did not time out
    and was not throttled or failed by the server, or the last if none was.

    One row per request with ``attempts``, the tries made until then.  Later
    tries of a request that was answered count for nothing."""
    again = F.col("status").isNull() | F.col("status").isin(*RETRY_STATUS)
    order = F.struct(again, F.when(again, -F.col("attempt")).otherwise(F.col("attempt")))
    return (tries.groupBy("request_id").agg(F.min_by(F.struct("status", "body", "attempt"), order).alias("answer"))
            .select("request_id", "answer.status", "answer.body", F.col("answer.attempt").alias("attempts")))
