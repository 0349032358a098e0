"""Extraction backends: a live history server, or a replay of recorded responses.

Both take a DataFrame of requests and return a DataFrame of responses with the `api_responses` schema.
"""

import re
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from runprism.analysis.applications import (
    APPLICATION_STATUSES,
    TimeLike,
    to_epoch_ms,
    search,
)
from runprism.functions.columns import let, named_exprs, with_columns
from runprism.functions.json_shapes import parse
from runprism.operators.filters import validate_choice
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import first_rows
from runprism.session import derive_session
from runprism.sources import responses
from runprism.sources.api_shapes import ENDPOINTS
from runprism.sources.history_source import HistorySource
from runprism.sources.http_client import NO_RESPONSE, RESPONSE_SCHEMA, HttpClient
from runprism.store.folders import materialize
from runprism.telemetry import Telemetry

OFFSET_EXPR = "try_cast(regexp_extract(url_query, 'offset=([0-9]+)') AS bigint)"
PAGE_QUERY_EXPR = "replace(query_template, '{offset}', string(offset))"


@dataclass(frozen=True)
class ApplicationFilter:
    """Criteria for listing applications, as in `applications.search`. `limit` keeps only the latest N."""

    status: str | None = None
    min_start: TimeLike | None = None
    max_start: TimeLike | None = None
    min_end: TimeLike | None = None
    max_end: TimeLike | None = None
    limit: int | None = None

    @property
    def bounds(self) -> tuple[TimeLike | None, ...]:
        return self.min_start, self.max_start, self.min_end, self.max_end

    def of_attempts(self) -> str:
        """Build a SQL predicate on `HistorySource` rows from the status and time bounds."""
        comparisons = zip(
            ("start_time >=", "start_time <=", "end_time >=", "end_time <="),
            self.bounds,
            strict=True,
        )
        predicates = [
            f"{prefix} timestamp_millis({to_epoch_ms(bound)})"
            for prefix, bound in comparisons
            if bound is not None
        ]
        if status := validate_choice(self.status, APPLICATION_STATUSES, "status"):
            predicates.append(f"status = '{status}'")
        return " AND ".join(["app_id IS NOT NULL", *predicates])


ALL_APPLICATIONS = ApplicationFilter()


class Server(Protocol):
    def app_ids(self) -> DataFrame:
        """Return the `app_id` of every application on the server."""

    def applications(
        self, app_filter: ApplicationFilter = ALL_APPLICATIONS
    ) -> DataFrame:
        """Return one row per application matching the filter, with its `attempts`."""

    def get(self, requests_df: DataFrame) -> DataFrame:
        """Fetch one response for each `url_path`."""

    def get_pages(self, requests_df: DataFrame, page_length: int) -> DataFrame:
        """Fetch the pages of each (url_path, query_template), at least up to the first partial or failed page.

        The `expected` column estimates the total number of documents across those pages.
        """


@dataclass(frozen=True)
class LiveServer:
    """Sends requests from executors, limiting concurrency to `connections` to avoid overloading the server."""

    spark: SparkSession
    client: HttpClient
    connections: int = 16
    pages_per_task: int = 50
    applications_per_page: int = 10_000

    def app_ids(self) -> DataFrame:
        return self.applications().select("app_id")

    def applications(
        self, app_filter: ApplicationFilter = ALL_APPLICATIONS
    ) -> DataFrame:
        """List applications with filter pushdown. Raise if a page fails, since the list would be incomplete."""
        session = derive_session(
            self.spark, {"spark.sql.python.filterPushdown.enabled": "true"}
        )
        session.dataSource.register(HistorySource.with_client(self.client))
        options = {
            "tasks": self.connections,
            "page_length": self.applications_per_page,
            "limit": app_filter.limit,
        }
        attempts_df = session.read.format(HistorySource.name()).load(
            **{k: v for k, v in options.items() if v is not None}
        )
        document_schema = ENDPOINTS["applications"].document
        apps_df = first_rows(
            attempts_df.where(app_filter.of_attempts()), ["app_id"], "document DESC"
        ).selectExpr(
            "app_id",
            f"inline(array({let('parsed', parse('document', document_schema), document_schema.read('parsed'))}))",
        )
        try:
            return materialize(apps_df.drop("id"))
        except (PythonException, Py4JJavaError) as error:
            if error_match := re.search(
                "^ConnectionError: (.*)", str(error), re.MULTILINE
            ):
                raise ConnectionError(error_match[1]) from error
            raise

    def get(self, requests_df: DataFrame) -> DataFrame:
        repartitioned_df = requests_df.select("url_path").repartition(
            self.connections, "url_path"
        )
        return repartitioned_df.mapInArrow(
            self.client.get_all, from_arrow_schema(RESPONSE_SCHEMA)
        )

    def get_pages(self, requests_df: DataFrame, page_length: int) -> DataFrame:
        """Split large listings into offset ranges and paginate them in parallel. The last range is unbounded."""
        range_size = page_length * self.pages_per_task
        last_start_expr = f"greatest(expected - 1, 0L) DIV {range_size} * {range_size}"
        start_offsets_df = requests_df.selectExpr(
            "*", f"explode(sequence(0L, {last_start_expr}, {range_size}L)) AS start"
        )
        offset_ranges_df = start_offsets_df.select(
            "url_path",
            "query_template",
            "start",
            *named_exprs(
                stop=f"IF(start < {last_start_expr}, start + {range_size}, NULL)"
            ),
        )
        return offset_ranges_df.repartition(
            self.connections, "url_path", "start"
        ).mapInArrow(
            partial(self.client.get_pages, page_length=page_length),
            from_arrow_schema(RESPONSE_SCHEMA),
        )


class RecordedServer:
    """Replays each request's latest valid response, falling back to its latest failure and then to `NO_RESPONSE`."""

    def __init__(self, responses_df: DataFrame):
        order_by = f"problem IS NOT NULL, {responses.NEWEST_FIRST}"
        validated_df = responses.validate_responses(responses_df)
        self._recording = materialize(
            first_rows(validated_df, ["url_path", "url_query"], order_by)
        )

    def app_ids(self) -> DataFrame:
        return self._recording.select("app_id").dropna().distinct()

    def applications(
        self, app_filter: ApplicationFilter = ALL_APPLICATIONS
    ) -> DataFrame:
        """Return applications whose detail response was recorded and matches the filter."""
        app_responses_df = self._recording.where(
            "endpoint = 'applications' AND url_query IS NULL AND problem IS NULL"
        )
        details_df = responses.parse_documents(app_responses_df, "applications").where(
            "place = 0"
        )
        apps_df = (
            app_responses_df.select("app_id")
            .dropna()
            .join(details_df, "app_id", "left")
        )
        matches_df = search(
            Telemetry.of(applications=apps_df), app_filter.status, *app_filter.bounds
        )
        filtered_df = apps_df.join(matches_df, "app_id", "left_semi").select(
            "app_id", "app_name", "attempts"
        )
        if app_filter.limit is None:
            return filtered_df
        start_time = expr("get(array_compact(attempts), 0).start_time_epoch")
        return filtered_df.orderBy(start_time.desc(), "app_id").limit(app_filter.limit)

    def get(self, requests_df: DataFrame) -> DataFrame:
        responses_df = requests_df.select("url_path").join(
            self._recording.where("url_query IS NULL"), "url_path", "left"
        )
        return responses_df.fillna({"http_status": NO_RESPONSE}).select(
            *RESPONSE_SCHEMA.names
        )

    def get_pages(self, requests_df: DataFrame, page_length: int) -> DataFrame:
        pages_df = with_columns(
            skew_safe_join(self._recording, requests_df, ["url_path"]),
            offset=OFFSET_EXPR,
        )
        requested_pages_df = pages_df.where(
            f"pmod(offset, {page_length:d}) = 0 AND url_query = {PAGE_QUERY_EXPR}"
        )
        return requested_pages_df.select(*RESPONSE_SCHEMA.names)
