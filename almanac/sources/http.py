"""Call a web service from Spark tasks, once per row of a request table, with retries.

Credentials are serialized in the task closure, so they never appear in columns, query plans or logs.
"""

from __future__ import annotations

import http.client
import json
import logging
import math
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from email.utils import mktime_tz, parsedate_tz
from typing import Any, Protocol
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.schemas import LOCAL_ZONE, to_ddl
from almanac.sources.charsets import decode_body

cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR_MIN = 500

# Response bodies can be large, so each task emits an output batch after this many requests.
REQUESTS_PER_BATCH = 256

CALL_COLUMNS = {
    "attempt": ("int", pa.int32()),
    "status": ("int", pa.int32()),
    "error": ("string", pa.string()),
    "content_type": ("string", pa.string()),
    "body": ("string", pa.string()),
    "log_id": ("bigint", pa.int64()),
    "received_at": ("timestamp_ntz", pa.timestamp("us")),
}


@dataclass(frozen=True)
class CallPolicy:
    """Retry, timeout and rate limit settings for a service.

    ``calls_per_second`` caps the total rate across all tasks, including retries, regardless of cluster size. Each task
    also pauses after every request and honors ``Retry-After``. Calls are retried after a network failure, a rate limit
    response or a server error. With ``only_timeouts``, only timeouts are retried.
    """

    max_calls: int = 3
    backoff_base: float = 1.5
    timeout_seconds: float = 30.0
    pause_seconds: float = 0.2
    connections: int | None = None
    calls_per_second: float | None = 5.0
    only_timeouts: bool = False

    def __post_init__(self) -> None:
        if self.max_calls < 1:
            raise ValueError("max_calls must be at least 1")
        if self.calls_per_second is not None and self.calls_per_second <= 0:
            raise ValueError("calls_per_second must be positive")

    def unthrottled(self) -> CallPolicy:
        """Return a copy without connection or rate limits, for replays that don't call a live service."""
        return replace(self, connections=None, calls_per_second=None)

    def tasks(self, cores: int) -> int:
        """Return ``connections`` if set, else enough tasks to sustain the rate if all calls time out, up to ``cores``."""
        needed = (
            math.ceil(self.calls_per_second * self.timeout_seconds)
            if self.calls_per_second
            else cores
        )
        return self.connections or min(cores, needed)

    def repeats_after(self, response: HttpResponse) -> bool:
        return (
            response.error == "timeout" if self.only_timeouts else response.is_transient
        )

    def backoff(self, attempt: int) -> float:
        """Return the exponential backoff delay, in seconds, after the given failed attempt."""
        return self.backoff_base ** (attempt - 1)


@dataclass(frozen=True)
class Endpoint:
    """A service URL, with the headers and query parameters sent on every call.

    The URL may contain placeholders for columns of the request row, as in ``https://host/forecast/{feed}``.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class HttpRequest:
    """A single GET request. ``request`` is the source row and ``attempt`` starts at 1."""

    endpoint: Endpoint
    parameters: Mapping[str, str]
    timeout_seconds: float
    attempt: int
    request: Mapping[str, Any] = field(repr=False)

    @property
    def url(self) -> str:
        """The full URL, which may contain API keys."""
        base_url = re.sub(
            r"\{(\w+)\}",
            lambda match: urllib.parse.quote(str(self.request[match[1]]), ""),
            self.endpoint.url,
        )
        query = urllib.parse.urlencode({**self.endpoint.parameters, **self.parameters})
        return (
            f"{base_url}{'&' if '?' in base_url else '?'}{query}" if query else base_url
        )


@dataclass(frozen=True)
class HttpResponse:
    """The result of a call. Network failures have no status; only recorded responses have an ID and a timestamp."""

    status: int | None
    body: str | None = None
    content_type: str | None = None
    error: str | None = None
    log_id: int | None = None
    received_at: datetime | None = None
    retry_after: float = 0.0

    @property
    def is_transient(self) -> bool:
        """Whether this is a retryable error: a network failure, a rate limit response or a server error."""
        return (
            self.status is None
            or self.status == HTTP_TOO_MANY_REQUESTS
            or self.status >= HTTP_SERVER_ERROR_MIN
        )

    @property
    def is_json_object(self) -> bool:
        """Whether the status is 200 and the body is a single valid JSON object."""
        try:
            # int() rejects NaN and Infinity, which aren't valid JSON.
            return self.status == HTTP_OK and isinstance(
                json.loads(self.body or "", parse_constant=int), dict
            )
        except (ValueError, RecursionError):
            return False

    def with_bytes(self, data: bytes) -> HttpResponse:
        """Return a copy with ``data`` decoded as the body. If decoding fails, the body is None and ``error`` is set."""
        body = decode_body(data, self.content_type)
        return replace(
            self, body=body, error="undecodable" if body is None else self.error
        )


class Client(Protocol):
    """Interface for sending requests. Implementations are pickled and sent to the executors."""

    def send(self, http_request: HttpRequest) -> HttpResponse | None:
        """Return the response, or None if this client can't make the call, which stops further attempts."""

    def wait(self, seconds: float) -> None:
        """Sleep between calls."""

    def now(self) -> float:
        """Return the current time in seconds, from a clock shared by all tasks."""


class SharedBackoff:
    """``Retry-After`` deadlines shared by all tasks through an initially empty ``folder``.

    Each deadline is stored as the name of an empty file, so concurrent writers can't conflict and retried tasks see
    it too. If the folder is unset or unreachable, a task falls back to the deadlines it already knows.
    """

    def __init__(self, folder: str | None = None):
        self._latest, self._files = 0.0, None
        if folder:
            with self._if_reachable():
                uri = re.sub("^s3a:", "s3:", urllib.parse.quote(folder, ":/@"))
                self._files, self._folder = FileSystem.from_uri(uri)

    def add(self, deadline: float) -> None:
        if deadline > self.latest():
            self._latest = deadline
            if self._files:
                with self._if_reachable():
                    self._files.open_output_stream(f"{self._folder}/{deadline}").close()

    def latest(self) -> float:
        if self._files:
            with self._if_reachable():
                markers = self._files.get_file_info(FileSelector(self._folder))
                self._latest = max(
                    [self._latest, *(float(marker.base_name) for marker in markers)]
                )
        return self._latest

    @staticmethod
    @contextmanager
    def _if_reachable() -> Iterator[None]:
        """Log and suppress file system errors. Failing the task would repeat all its calls and add load on the service."""
        try:
            yield
        except (OSError, pa.ArrowException) as exc:
            log.warning("Can't share Retry-After with the other tasks: %s", exc)


class TaskRateLimiter:
    """Limits one task to its share of a global call rate by assigning time slots (ticks) to tasks round-robin.

    No two calls use the same tick, and tasks don't need to coordinate. A task that is retried after executor loss
    gets the same ticks. Ticks before the latest ``backoff`` deadline are skipped.
    """

    def __init__(
        self,
        client: Client,
        calls_per_second: float | None,
        task_id: int,
        num_tasks: int,
        backoff: SharedBackoff,
    ):
        self._client = client
        self._rate = calls_per_second
        self._task = task_id
        self._tasks = num_tasks
        self._holds, self._last_tick = backoff, -1

    def wait_for_turn(self) -> None:
        """Wait for this task's next tick. The backoff is checked after waiting, since another task may extend it."""
        backoff_until = 0.0
        while self._rate:
            now = self._client.now()
            earliest_tick = max(
                math.ceil(max(now, backoff_until) * self._rate), self._last_tick + 1
            )
            self._last_tick = earliest_tick + (self._task - earliest_tick) % self._tasks
            self._client.wait(max(self._last_tick / self._rate - now, 0))
            if (backoff_until := self._holds.latest()) <= self._last_tick / self._rate:
                return

    def hold_all(self, seconds: float) -> None:
        """Pause calls from all tasks for ``seconds``."""
        if seconds:
            self._holds.add(self._client.now() + seconds)


def parse_retry_after(retry_after: str | None, now: float) -> float:
    """Parse a ``Retry-After`` header (seconds or a date) into a delay in seconds. Return 0 if missing or invalid."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    return (
        max(mktime_tz(parsed_date) - now, 0.0)
        if (parsed_date := parsedate_tz(text))
        else 0.0
    )


class HttpClient:
    """Sends requests to the live service."""

    def send(self, http_request: HttpRequest) -> HttpResponse:
        request = urllib.request.Request(http_request.url)
        for name, value in http_request.endpoint.headers.items():
            request.add_unredirected_header(name, value)
        try:
            try:
                response = urllib.request.urlopen(
                    request, timeout=http_request.timeout_seconds
                )
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                delay = parse_retry_after(
                    response.headers.get("Retry-After"), self.now()
                )
                result = HttpResponse(
                    response.status,
                    content_type=response.headers.get("Content-Type"),
                    retry_after=delay,
                )
                return result.with_bytes(response.read())
        except (OSError, http.client.HTTPException) as exc:
            # The exception message may include the URL and its API keys, so only record the error type.
            timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
            return HttpResponse(None, error="timeout" if timed_out else "connection")

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)

    def now(self) -> float:
        return time.time()


class ReplayClient:
    """Replays responses from the request row's ``recorded`` column, an array of :class:`HttpResponse`-shaped structs.

    A recorded body may be text or raw bytes.
    """

    def send(self, http_request: HttpRequest) -> HttpResponse | None:
        recorded = http_request.request["recorded"] or []
        if http_request.attempt > len(recorded):
            return None
        response = HttpResponse(**recorded[http_request.attempt - 1])
        return (
            response.with_bytes(response.body)
            if isinstance(response.body, bytes)
            else response
        )

    def wait(self, seconds: float) -> None:
        """Do nothing, since replays don't need throttling."""

    def now(self) -> float:
        return 0.0


def format_bearer_token(token: str) -> str:
    """Return the ``Authorization`` header value for ``token``, adding the ``Bearer`` prefix if it is missing."""
    scheme, _, credentials = token.strip().partition(" ")
    return (
        token.strip()
        if credentials and scheme.lower() == "bearer"
        else f"Bearer {token.strip()}"
    )


def call_service(
    requests: DataFrame,
    endpoint: Endpoint,
    client: Client,
    policy: CallPolicy = CallPolicy(),
    zone: str = LOCAL_ZONE,
    series: Sequence[str] = (),
    order: Sequence[str] = (),
    hold_folder: str | None = None,
) -> DataFrame:
    """Send each request and return one row per attempt, with the request's columns plus ``CALL_COLUMNS``.

    Query parameters come from the ``parameters`` map column; null values are omitted. Every action on the
    result repeats the calls, so write it to storage before using it.

    Requests with the same values in the ``series`` columns are sent in ``order``. Once one fails to return a JSON
    object, the rest of its series is skipped. If the policy has a rate limit and ``hold_folder`` is the URI of an
    empty shared folder, a ``Retry-After`` header pauses all tasks, not just the one that received it.
    """
    passthrough_cols = {
        name: dtype
        for name, dtype in requests.dtypes
        if name not in ("parameters", "recorded")
    }
    num_tasks = policy.tasks(requests.sparkSession.sparkContext.defaultParallelism)

    def send_with_retries(
        request: dict[str, Any], limiter: TaskRateLimiter
    ) -> Iterator[HttpResponse]:
        params = {
            name: value for name, value in request["parameters"] if value is not None
        }
        for attempt in range(1, policy.max_calls + 1):
            limiter.wait_for_turn()
            if (
                response := client.send(
                    HttpRequest(
                        endpoint, params, policy.timeout_seconds, attempt, request
                    )
                )
            ) is None:
                return
            limiter.hold_all(response.retry_after)
            yield replace(
                response,
                received_at=response.received_at
                or datetime.now(ZoneInfo(zone)).replace(tzinfo=None),
            )
            should_retry = attempt < policy.max_calls and policy.repeats_after(response)
            client.wait(
                max(
                    policy.backoff(attempt) if should_retry else policy.pause_seconds,
                    response.retry_after,
                )
            )
            if not should_retry:
                return

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_id = TaskContext.get().partitionId()
        failed_key = None
        limiter = TaskRateLimiter(
            client,
            policy.calls_per_second,
            task_id,
            num_tasks,
            SharedBackoff(hold_folder),
        )
        for batch in batches:
            for offset in range(0, batch.num_rows, REQUESTS_PER_BATCH):
                chunk, calls = batch.slice(offset, REQUESTS_PER_BATCH), []
                for row_idx, request in enumerate(chunk.to_pylist()):
                    series_key = [request[name] for name in series]
                    responses = (
                        []
                        if series_key == failed_key
                        else list(send_with_retries(request, limiter))
                    )
                    calls += [
                        (row_idx, {**vars(response), "attempt": n})
                        for n, response in enumerate(responses, start=1)
                    ]
                    if series and not (responses and responses[-1].is_json_object):
                        failed_key = series_key
                result = chunk.select(list(passthrough_cols)).take(
                    pa.array([row_idx for row_idx, _ in calls], pa.int32())
                )
                for name, (_, arrow_type) in CALL_COLUMNS.items():
                    result = result.append_column(
                        name, pa.array([call[name] for _, call in calls], arrow_type)
                    )
                yield result

    schema = to_ddl(
        {
            **passthrough_cols,
            **{name: spark_type for name, (spark_type, _) in CALL_COLUMNS.items()},
        }
    )
    partitioned_df = requests.repartition(
        num_tasks, F.xxhash64(*series or passthrough_cols)
    )
    return (
        partitioned_df.sortWithinPartitions(*series, *order)
        if series
        else partitioned_df
    ).mapInArrow(process_partition, schema)
