"""Executor-side HTTP client for downloading remote provider references.

This module is pickled by value for executors, so it must not import anything else from this package.
"""

import gzip
import string
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from http.client import HTTPException
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

RESPONSE_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)
TIMED_RESPONSE_SCHEMA = pa.schema(
    [
        ("document", pa.int64()),
        *RESPONSE_SCHEMA,
        ("finish_ms", pa.int64()),
        ("timed_out", pa.bool_()),
    ]
)

HttpGetter = Callable[[str, float], tuple[int | None, str | None]]


def http_get(location: str, timeout_s: float) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request. URLs come from untrusted documents, so only HTTP(S) is allowed."""
    if not location.lower().startswith(("http://", "https://")):
        return None, None
    deadline = time.monotonic() + timeout_s
    status = None
    chunks = []
    try:
        url = urllib.parse.quote(location, safe=string.punctuation)
        request = urllib.request.Request(url, headers={"Accept-Encoding": "gzip"})
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            status = response.status
            while chunk := response.read1(1 << 20):
                if time.monotonic() > deadline:
                    return status, None
                chunks.append(chunk)
            body = b"".join(chunks)
            if response.headers.get("Content-Encoding") == "gzip":
                body = gzip.decompress(body)
            return status, body.decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError, EOFError, zlib.error):
        return status, None


def fetch_batches(
    batches: Iterator[pa.RecordBatch],
    get: HttpGetter,
    n_threads: int,
    timeout_s: float,
    deadline: float,
) -> Iterator[pa.RecordBatch]:
    """Fetch each location once, ``n_threads`` at a time. Exceeding ``deadline`` (a Unix timestamp) fails the task."""
    locations = (
        location
        for batch in batches
        for location in batch.column("location").to_pylist()
    )
    for responses in _fetch_concurrently(
        locations, get, n_threads, timeout_s, deadline
    ):
        yield pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA)


def fetch_documents(
    batches: Iterator[pa.RecordBatch],
    get: HttpGetter,
    n_threads: int,
    timeout_s: float,
    deadline_s: float,
) -> Iterator[pa.RecordBatch]:
    """Fetch ``(document, location)`` rows one document at a time, allowing ``deadline_s`` seconds per document.

    Each document ends with a timing summary row whose location is null.
    """
    requests = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )
    for document, document_requests in groupby(requests, itemgetter(0)):
        start_time, timed_out = time.time(), False
        try:
            for responses in _fetch_concurrently(
                map(itemgetter(1), document_requests),
                get,
                n_threads,
                timeout_s,
                start_time + deadline_s,
            ):
                yield pa.RecordBatch.from_pylist(
                    [response | {"document": document} for response in responses],
                    TIMED_RESPONSE_SCHEMA,
                )
        except TimeoutError:
            timed_out = True
        summary_row = {
            "document": document,
            "finish_ms": round(1000 * (time.time() - start_time)),
            "timed_out": timed_out,
        }
        yield pa.RecordBatch.from_pylist([summary_row], TIMED_RESPONSE_SCHEMA)


def _fetch_concurrently(
    locations: Iterator[str],
    get: HttpGetter,
    n_threads: int,
    timeout_s: float,
    deadline: float,
) -> Iterator[list[dict]]:
    def fetch_location(location: str) -> dict:
        start_time = time.monotonic()
        status, body = get(location, timeout_s)
        elapsed_ms = round(1000 * (time.monotonic() - start_time))
        return {
            "location": location,
            "http_status": status,
            "elapsed_ms": elapsed_ms,
            "body": body,
        }

    pool, running = ThreadPoolExecutor(n_threads), set()
    try:
        while time.time() < deadline:
            running |= {
                pool.submit(fetch_location, location)
                for location in islice(locations, n_threads - len(running))
            }
            if not running:
                return
            done, running = wait(running, deadline - time.time(), FIRST_COMPLETED)
            yield [future.result() for future in done]
        raise TimeoutError("fetching remote provider references ran past its deadline")
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
