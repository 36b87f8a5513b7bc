"""Transports that map a DataFrame of URLs to a DataFrame of responses."""

import http.client
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import SplitResult, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cataloom.operators.documents import latest_for_urls

RESPONSE_SCHEMA = "url string, status int, body string, error string, elapsed_ms int"

_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "url": "string",
        "status": "int32",
        "body": "string",
        "error": "string",
        "elapsed_ms": "int32",
    }
)
_HEADERS = {"Accept": "application/json", "User-Agent": "cataloom"}
_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10
# Bodies can be large, so a task buffers responses for at most this many URLs per thread.
_URLS_PER_THREAD = 16


class Transport(Protocol):
    """Returns one `RESPONSE_SCHEMA` row per distinct `url`. A failed URL never fails the job."""

    def __call__(self, urls: DataFrame, max_parallel: int) -> DataFrame:
        """Fetch `urls` with at most `max_parallel` concurrent requests across the cluster."""


def http_get(url: str, timeout: float = 30) -> tuple[int, str]:
    """GET `url` and return the status and body. Links are untrusted, so only HTTP(S) is allowed."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not an http or https url")
    request = urllib.request.Request(url, headers=_HEADERS)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, _decode_body(response)


class HttpClient:
    """Like `http_get`, but reuses one keep-alive connection per thread until the origin changes."""

    def __init__(self, timeout: float = 30) -> None:
        self._timeout = timeout
        self._direct_schemes = {"http", "https"} - set(urllib.request.getproxies())
        self._by_thread: dict[
            int, tuple[tuple[str, str], http.client.HTTPConnection]
        ] = {}

    def get(self, url: str) -> tuple[int, str]:
        """GET `url`, following redirects, and return the status and body."""
        for _ in range(_MAX_REDIRECTS):
            parts = urlsplit(url)
            if parts.scheme not in self._direct_schemes:
                return http_get(url, self._timeout)
            try:
                status, location, body = self._exchange(parts)
            except ConnectionError:
                # Retry once, since a server may close an idle connection at any time.
                status, location, body = self._exchange(parts)
            if status not in _REDIRECTS or not location:
                return status, body
            url = urljoin(url, location)
        raise http.client.HTTPException("too many redirects")

    def close(self) -> None:
        """Close all connections."""
        for _, connection in self._by_thread.values():
            connection.close()

    def _exchange(self, url: SplitResult) -> tuple[int, str | None, str]:
        origin, connection = self._by_thread.get(threading.get_ident(), (None, None))
        if origin != url[:2]:
            if connection:
                connection.close()
            is_https = url.scheme == "https"
            connection_cls = (
                http.client.HTTPSConnection if is_https else http.client.HTTPConnection
            )
            connection = connection_cls(url.netloc, timeout=self._timeout)
            self._by_thread[threading.get_ident()] = url[:2], connection
        try:
            target = (url.path or "/") + (url.query and f"?{url.query}")
            connection.request("GET", target, headers=_HEADERS)
            response = connection.getresponse()
            return (
                response.status,
                response.headers.get("Location"),
                _decode_body(response),
            )
        except Exception:
            connection.close()
            raise


@dataclass(frozen=True)
class HttpTransport:
    """Fetches URLs on the executors, using a thread pool in each task.

    Attributes:
        get: fetches one URL; override it to add credentials or retries. Exceptions are recorded in
            that URL's `error` column. Defaults to one `HttpClient` per task.
        threads_per_task: the maximum number of concurrent requests per task.
    """

    get: Callable[[str], tuple[int, str | None]] | None = None
    threads_per_task: int = 8

    def __call__(self, urls: DataFrame, max_parallel: int) -> DataFrame:
        get = self.get
        n_threads = min(self.threads_per_task, max_parallel)

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunk_size = n_threads * _URLS_PER_THREAD
            with closing(HttpClient()) as client, ThreadPoolExecutor(n_threads) as pool:
                for batch in batches:
                    for start in range(0, len(batch), chunk_size):
                        chunk = batch["url"][start : start + chunk_size].to_pylist()
                        rows = pool.map(
                            lambda url: _fetch_response(get or client.get, url), chunk
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(rows), _ARROW_RESPONSE_SCHEMA
                        )

        # Sorting groups URLs by host so that connections are reused.
        partitioned = urls.select("url").repartition(max_parallel // n_threads, "url")
        return partitioned.sortWithinPartitions("url").mapInArrow(
            fetch, RESPONSE_SCHEMA
        )


@dataclass(frozen=True)
class ReplayTransport:
    """Returns the latest logged response for each URL, to replay a crawl offline.

    This is a join and sends no requests, so `max_parallel` is ignored.
    """

    responses: DataFrame

    def __call__(self, urls: DataFrame, max_parallel: int) -> DataFrame:
        error = when(col("response_id").isNull(), "no response").otherwise(col("error"))
        joined = urls.join(
            latest_for_urls(urls, self.responses).hint("merge"), "url", "left"
        )
        return joined.select(
            "url", "status", "body", error.alias("error"), "elapsed_ms"
        )


def _fetch_response(get: Callable[[str], tuple[int, str | None]], url: str) -> dict:
    start = time.monotonic()
    try:
        status, body = get(url)
        result = {"status": status, "body": body}
    except Exception as error:
        result = {"error": f"{type(error).__name__}: {error}"}
    return {
        "url": url,
        "elapsed_ms": round(1000 * (time.monotonic() - start)),
        **result,
    }


def _decode_body(response: http.client.HTTPResponse) -> str:
    return response.read().decode(
        response.headers.get_content_charset() or "utf-8", "replace"
    )
