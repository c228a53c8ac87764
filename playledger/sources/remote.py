"""Calls to remote services from inside tasks: fetching documents, and asking a service about each row.

A service is given as a ``connect`` function. Each task calls it once and sends all its requests through the client
that it returns. The clients here send one request at a time, so the number of tasks is the number in flight.
"""

import http.client
import urllib.parse
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playledger.schemas import struct_of

TIMEOUT_SECONDS = 30
CHUNK_BYTES = 2**24
CHUNK_ROWS = 500

_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10
_MAX_OPEN_CONNECTIONS = 16

Fetch = Callable[[dict[str, Any]], tuple[int, str | None]]

# A client answers a batch of requests in order, giving the exception in place of the reply to a call that failed.
Client = Callable[[Sequence[str]], Sequence[str | Exception | None]]
Service = Callable[[], Client]


@dataclass(frozen=True)
class Transport:
    """How documents are fetched.

    ``connect`` returns a function from a request, as a dict of its columns, to the HTTP status and body; it raises if
    there is no answer. ``prepare`` may add columns to the requests that only the transport needs.
    """

    connect: Callable[[], Fetch]
    prepare: Callable[[DataFrame], DataFrame] | None = None


class _ConnectionPool:
    """One task's connections, one per host, which stay open from request to request."""

    def __init__(self, timeout: float):
        self._timeout, self._open = timeout, {}

    def exchange(
        self, method: str, url: str, body: bytes | None = None
    ) -> tuple[int, str]:
        """The status and body of the answer. A GET follows redirects."""
        for _ in range(_MAX_REDIRECTS + 1):
            response, content = self._send(method, urllib.parse.urlsplit(url), body)
            if (
                method != "GET"
                or response.status not in _REDIRECTS
                or "Location" not in response.headers
            ):
                break
            url = urllib.parse.urljoin(url, response.headers["Location"])
        return response.status, content.decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )

    def _send(
        self, method: str, url: urllib.parse.SplitResult, body: bytes | None
    ) -> tuple[Any, bytes]:
        kinds = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }
        if url.scheme not in kinds:
            raise ValueError("not a web address")
        reused = self._open.pop(url[:2], None)
        connection = reused or kinds[url.scheme](url.netloc, timeout=self._timeout)
        try:
            target = urllib.parse.urlunsplit(("", "", url.path or "/", url.query, ""))
            connection.request(
                method,
                target,
                body,
                {} if body is None else {"Content-Type": "application/json"},
            )
            response = connection.getresponse()
            content = response.read()
        except Exception as failure:
            connection.close()
            # A server may close an idle connection at any time, which is no fault of this request.
            if reused and isinstance(failure, ConnectionError):
                return self._send(method, url, body)
            raise
        self._open[url[:2]] = connection
        if len(self._open) > _MAX_OPEN_CONNECTIONS:
            self._open.pop(next(iter(self._open))).close()
        return response, content


def http_transport(
    parameters: Mapping[str, str] | None = None, timeout: float = TIMEOUT_SECONDS
) -> Transport:
    """GET each request's ``url``. ``parameters``, such as an API key, are added on the way and never stored."""
    extra = urllib.parse.urlencode(parameters or {})

    def fetch(connections: _ConnectionPool, request: dict[str, Any]) -> tuple[int, str]:
        parts = urllib.parse.urlsplit(request["url"])
        return connections.exchange(
            "GET",
            parts._replace(query="&".join(filter(None, [parts.query, extra]))).geturl(),
        )

    return Transport(lambda: partial(fetch, _ConnectionPool(timeout)))


def recorded_transport(recordings: DataFrame, key: Sequence[str]) -> Transport:
    """Replay ``recordings``, one ``http_status`` and ``body`` per ``key``. A join takes each to its request's task."""
    answers = recordings.select(
        *key, col("http_status").alias("_status"), col("body").alias("_body")
    )

    def replay(request: dict[str, Any]) -> tuple[int, str | None]:
        if request["_status"] is None and request["_body"] is None:
            raise ConnectionError("no answer was recorded")
        return request["_status"], request["_body"]

    return Transport(
        lambda: replay, lambda requests: requests.join(answers, list(key), "left")
    )


def http_service(url: str, timeout: float = TIMEOUT_SECONDS) -> Service:
    """POST each request to ``url`` as JSON."""

    def post(connections: _ConnectionPool, request: str) -> str:
        status, body = connections.exchange("POST", url, request.encode())
        if status >= 300:
            raise ConnectionError(f"HTTP status {status}")
        return body

    return lambda: sequential_client(partial(post, _ConnectionPool(timeout)))


def _try_call(call: Callable[[Any], Any], argument: Any) -> Any:
    try:
        return call(argument)
    except Exception as failure:
        return failure


def sequential_client(
    call: Callable[[Any], Any],
) -> Callable[[Sequence[Any]], list[Any]]:
    """A client made of a function that answers a single request or raises."""
    return lambda requests: [_try_call(call, request) for request in requests]


def _encode_response(text: Any) -> bytes | None:
    """An answer as UTF-8. Anything but valid text or None fails its own call here, and not a whole batch later."""
    if isinstance(text, Exception):
        raise text
    if not isinstance(text, str | None):
        raise TypeError(f"the answer is {type(text).__name__}, not text")
    return None if text is None else text.encode()


def _encode_error(failure: Exception) -> bytes:
    """What went wrong, as UTF-8. Nothing else of a failure may be kept.

    Its traceback leads to the frames that hold the whole batch. If one of them holds the failure in turn, that batch
    stays in memory until a full garbage collection, which comes so seldom that a task piles up most of its input.
    """
    failure.__traceback__ = None
    return f"{type(failure).__name__}: {failure}".encode(errors="replace")


def _extend_schema(schema: StructType, ddl: str) -> StructType:
    return StructType([*schema, *struct_of(ddl)])


def _fetch_one(
    fetch: Fetch, request: dict[str, Any]
) -> tuple[int | None, bytes | None, bytes | None]:
    """The status, body and error of one request."""
    try:
        status, body = fetch(request)
        return pa.scalar(status, pa.int32()).as_py(), _encode_response(body), None
    except Exception as failure:
        return None, None, _encode_error(failure)


def _fetch_in_chunks(fetch: Fetch, requests: pa.RecordBatch) -> Iterator[list[tuple]]:
    """The outcomes in order, handed on every ``PORTION_ROWS`` and whenever their bodies reach ``PORTION_BYTES``."""
    for first in range(0, len(requests), CHUNK_ROWS):
        outcomes, size = [], 0
        for request in requests.slice(first, CHUNK_ROWS).to_pylist():
            outcomes.append(outcome := _fetch_one(fetch, request))
            size += len(outcome[1] or b"")
            if size >= CHUNK_BYTES:
                yield outcomes
                outcomes, size = [], 0
        if outcomes:
            yield outcomes


def fetch_documents(
    requests: DataFrame, transport: Transport, max_parallel: int | None = None
) -> DataFrame:
    """Each request with its ``http_status`` and ``body``, or with the ``error`` that it met. Nothing is retried.

    At most ``max_parallel`` requests run at once; by default one per core. Every action on the result fetches anew.
    """
    kept = requests.columns
    connect = transport.connect

    def fetch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = connect()
        for batch in batches:
            done = 0
            for outcomes in _fetch_in_chunks(fetch, batch):
                statuses, bodies, errors = zip(*outcomes)
                answers = [
                    pa.array(statuses, pa.int32()),
                    pa.array(bodies, pa.string()),
                    pa.array(errors, pa.string()),
                ]
                asked = batch.slice(done, len(outcomes)).select(kept)
                yield pa.record_batch(
                    [*asked.columns, *answers],
                    names=[*kept, "http_status", "body", "error"],
                )
                done += len(outcomes)

    prepared = transport.prepare(requests) if transport.prepare else requests
    dealt = prepared.repartition(
        max_parallel or requests.sparkSession.sparkContext.defaultParallelism, *kept
    )
    return dealt.mapInArrow(
        fetch_all,
        _extend_schema(requests.schema, "http_status INT, body STRING, error STRING"),
    )


def _validate_response(reply: Any) -> tuple[bytes | None, bytes | None]:
    """The reply and the failure of one call."""
    try:
        return _encode_response(reply), None
    except Exception as failure:
        return None, _encode_error(failure)


def _call_with_bisection(
    client: Client, requests: Sequence[str]
) -> list[tuple[bytes | None, bytes | None]]:
    """One outcome per request. If the client raises or miscounts, each half is asked again until the fault is found."""
    try:
        outcomes = (
            [_validate_response(reply) for reply in client(requests)]
            if requests
            else []
        )
        if len(outcomes) != len(requests):
            raise ValueError(f"{len(outcomes)} replies to {len(requests)} requests")
    except Exception as failure:
        half = len(requests) // 2
        return (
            _call_with_bisection(client, requests[:half])
            + _call_with_bisection(client, requests[half:])
            if half
            else [(None, _encode_error(failure))]
        )
    return outcomes


def call_service(rows: DataFrame, service: Service) -> DataFrame:
    """Send each row's ``request`` text, unless it is null, and add the ``reply`` or the ``failure`` of the call.

    Requests that shared a batch with one that made the client raise are sent again.
    """

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = service()
        for batch in batches:
            requests = batch["request"].to_pylist()
            answers = iter(
                _call_with_bisection(
                    client, [text for text in requests if text is not None]
                )
            )
            outcomes = [
                (None, None) if text is None else next(answers) for text in requests
            ]
            replies = pa.array([reply for reply, _ in outcomes], pa.string())
            failures = pa.array([failure for _, failure in outcomes], pa.string())
            yield batch.append_column("reply", replies).append_column(
                "failure", failures
            )

    return rows.mapInArrow(
        call_all, _extend_schema(rows.schema, "reply STRING, failure STRING")
    )
