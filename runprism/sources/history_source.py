"""Spark data source for a history server's application list, with filter pushdown.

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(HistorySource)
    attempts = spark.read.format("history_server").load(address="http://history:18080")
    attempts.where("status = 'COMPLETED' AND start_time >= '2026-03-01'").show()

Returns one row per attempt, with the application's `status` and full JSON `document`. Filters on `status`,
`start_time` and `end_time` are pushed down as query parameters. Each partition covers one start-time range. The
endpoint has no offset pagination, so a range that fills a page is recursively split in half.

Options: `address`, `user`, `password`, `timeout` in seconds, `tasks`, `page_length`, and `limit` to read only the
latest applications. Spark retains pushed filters on a loaded DataFrame, so load a new one for each query.
"""

import json
import time
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from runprism.sources.http_client import NO_RESPONSE, HttpClient, parse_json_array
from runprism.sources.responses import API_ROOT
from runprism.workers import iter_record_batches, pickle_module_by_value

ATTEMPT_SCHEMA = pa.schema(
    dict.fromkeys(["app_id", "app_name", "status", "attempt_id"], pa.string())
    | dict.fromkeys(["start_time", "end_time"], pa.timestamp("us", "UTC"))
    | {"document": pa.string()}
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ONE_MILLISECOND = timedelta(milliseconds=1)
_FULL_TIME_RANGE_MS = (
    0,
    (datetime(3000, 1, 1, tzinfo=UTC) - _EPOCH) // _ONE_MILLISECOND,
)
_LOWER_BOUND_FILTERS = (source.EqualTo, source.GreaterThan, source.GreaterThanOrEqual)
_UPPER_BOUND_FILTERS = (source.EqualTo, source.LessThan, source.LessThanOrEqual)


def _format_timestamp(epoch_ms: int) -> str:
    return (
        (_EPOCH + epoch_ms * _ONE_MILLISECOND)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "GMT")
    )


def _get_epoch_micros(attempt: dict, field: str) -> int | None:
    """Return `field` in epoch microseconds, or None if missing or invalid, such as a running attempt's end time of -1."""
    epoch_ms = attempt.get(field)
    return (
        1000 * epoch_ms
        if isinstance(epoch_ms, int)
        and _FULL_TIME_RANGE_MS[0] <= epoch_ms <= _FULL_TIME_RANGE_MS[1]
        else None
    )


def _iter_attempts_in_range(
    document: dict, min_start_ms: int, max_start_ms: int
) -> Iterator[dict]:
    """Yield attempts that started in the inclusive range or have no start time. Other partitions read the rest."""
    attempts = [
        attempt
        for attempt in document.get("attempts") or []
        if isinstance(attempt, dict)
    ] or [{}]
    for attempt in attempts:
        start_micros = _get_epoch_micros(attempt, "startTimeEpoch")
        if start_micros is None or min_start_ms <= start_micros // 1000 <= max_start_ms:
            yield {
                "app_id": document.get("id"),
                "app_name": document.get("name"),
                "status": (
                    "RUNNING" if attempts[0].get("completed") is False else "COMPLETED"
                ),
                "attempt_id": attempt.get("attemptId") or "",
                "start_time": start_micros,
                "end_time": _get_epoch_micros(attempt, "endTimeEpoch"),
                "document": json.dumps(document),
            }


class HistoryReader(source.DataSourceReader):
    def __init__(self, client: HttpClient, options: Mapping[str, str]):
        self._client = client
        self._tasks = int(options.get("tasks", 16))
        self._page_length = int(options.get("page_length", 10_000))
        self._limit = options.get("limit")
        self._status = None
        self._bounds = {
            "start_time": _FULL_TIME_RANGE_MS,
            "end_time": _FULL_TIME_RANGE_MS,
        }

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Push down supported filters. Spark reapplies all, as the server returns every attempt of a matching application."""
        for predicate in filters:
            if not isinstance(predicate, _LOWER_BOUND_FILTERS + _UPPER_BOUND_FILTERS):
                continue
            column = ".".join(predicate.attribute)
            if (
                column == "status"
                and isinstance(predicate, source.EqualTo)
                and predicate.value in ("COMPLETED", "RUNNING")
            ):
                self._status = predicate.value.lower()
            elif column in self._bounds:
                (low, high), epoch_ms = (
                    self._bounds[column],
                    (predicate.value - _EPOCH) // _ONE_MILLISECOND,
                )
                self._bounds[column] = (
                    (
                        max(low, epoch_ms)
                        if isinstance(predicate, _LOWER_BOUND_FILTERS)
                        else low
                    ),
                    (
                        min(high, epoch_ms)
                        if isinstance(predicate, _UPPER_BOUND_FILTERS)
                        else high
                    ),
                )
        return filters

    def partitions(self) -> list[source.InputPartition]:
        """Split start times up to now into equal ranges. Without a lower bound, ranges double in size going back in time."""
        min_start_ms, max_start_ms = self._bounds["start_time"]
        latest_ms = min(max_start_ms, time.time_ns() // 10**6)
        split_indices = () if self._limit else range(1, self._tasks)
        lookbacks_ms = (
            (
                (latest_ms - min_start_ms) * i // self._tasks
                if min_start_ms
                else latest_ms >> i
            )
            for i in split_indices
        )
        starts = sorted(
            {
                min_start_ms,
                *(
                    latest_ms - lookback_ms
                    for lookback_ms in lookbacks_ms
                    if lookback_ms > 0
                ),
            }
        )
        return [
            source.InputPartition((start, next_start - 1))
            for start, next_start in pairwise([*starts, max_start_ms + 1])
        ]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        return iter_record_batches(
            self._listed(*partition.value), ATTEMPT_SCHEMA, "document"
        )

    def _listed(self, min_start_ms: int, max_start_ms: int) -> Iterator[dict]:
        can_split = min_start_ms < max_start_ms and not self._limit
        documents = self._page(
            min_start_ms, max_start_ms, self._page_length if can_split else self._limit
        )
        if can_split and len(documents) >= self._page_length:
            del documents
            yield from self._listed(min_start_ms, (min_start_ms + max_start_ms) // 2)
            yield from self._listed(
                (min_start_ms + max_start_ms) // 2 + 1, max_start_ms
            )
        else:
            yield from (
                row
                for doc in documents
                if isinstance(doc, dict)
                for row in _iter_attempts_in_range(doc, min_start_ms, max_start_ms)
            )

    def _page(
        self, min_start_ms: int, max_start_ms: int, limit: int | str | None
    ) -> list:
        end_bounds = zip(
            ("minEndDate", "maxEndDate"),
            self._bounds["end_time"],
            _FULL_TIME_RANGE_MS,
            strict=True,
        )
        bounds = {"minDate": min_start_ms, "maxDate": max_start_ms} | {
            name: ms for name, ms, default in end_bounds if ms != default
        }
        params = {
            "status": self._status,
            **{name: _format_timestamp(ms) for name, ms in bounds.items()},
            "limit": limit,
        }
        page = self._client.get(
            API_ROOT,
            urlencode(
                {name: value for name, value in params.items() if value}, safe=":"
            ),
        )
        if (documents := parse_json_array(page)) is None:
            reasons = {NO_RESPONSE: "no answer", 200: "not a JSON array"}
            reason = reasons.get(page["http_status"], f"HTTP {page['http_status']}")
            raise ConnectionError(
                f"{self._client.address} did not list its applications: {reason}"
            )
        return documents


class HistorySource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "history_server"

    @classmethod
    def with_client(cls, client: HttpClient) -> type["HistorySource"]:
        """Return a subclass bound to a configured client, so credentials need not be passed as options."""
        return type(cls.__name__, (cls,), {"client": lambda _: client})

    def client(self) -> HttpClient:
        credentials = (
            (self.options["user"], self.options.get("password", ""))
            if "user" in self.options
            else None
        )
        return HttpClient(
            self.options["address"],
            credentials,
            float(self.options.get("timeout", HttpClient.timeout)),
        )

    def schema(self) -> StructType:
        return from_arrow_schema(ATTEMPT_SCHEMA)

    def reader(self, schema: StructType) -> HistoryReader:
        return HistoryReader(self.client(), self.options)


pickle_module_by_value(__name__)
