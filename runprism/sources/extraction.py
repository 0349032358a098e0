"""Bulk extraction of every application's latest attempt from the monitoring API.

Requests are sent in three phases, each built from the previous phase's responses: applications, their
unpaginated resources, and the paginated SQL executions and tasks. Each phase is materialized before use,
so downstream steps never resend its requests, even if an executor is lost.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from runprism.functions.columns import (
    literal,
    literals,
    named_exprs,
    sum_or_zero,
    with_columns,
)
from runprism.operators.joins import skew_safe_join
from runprism.sources import responses, snapshots
from runprism.sources.http_client import NO_RESPONSE, RESPONSE_SCHEMA
from runprism.sources.servers import OFFSET_EXPR, PAGE_QUERY_EXPR, Server
from runprism.store.folders import materialize
from runprism.tables import RUN_KEY, STAGE_KEY

PAGE_LENGTH = 20

CORE_RESOURCES = ("jobs", "stages", "allexecutors")
OTHER_RESOURCES = ("environment", "storage/rdd", "allmiscellaneousprocess")

_SQL_QUERY = "details=true&planDescription=true&offset={{offset}}&length={length}"
_TASK_QUERY = "offset={{offset}}&length={length}&sortBy=ID"

_COUNTED_RESOURCES = {
    "job_count": "jobs",
    "stage_count": "stages",
    "executor_count": "allexecutors",
    "sql_count": "sql",
    "task_count": "taskList",
}


def _url_path_expr(*segments: str) -> str:
    return f"concat_ws('/', {literal(responses.API_ROOT)}, app_id, nullif(attempt_id, ''), {', '.join(segments)})"


def _with_document_counts(raw_responses: DataFrame) -> DataFrame:
    """Validate the responses and add each one's document count as `documents`."""
    count_expr = "coalesce(IF(problem IS NULL, json_array_length(body), 0), 0)"
    return with_columns(
        responses.validate_responses(raw_responses), documents=count_expr
    )


def _build_unpaged_requests(
    app_responses: DataFrame, resources: Sequence[str]
) -> DataFrame:
    """Build unpaginated requests for each application's latest attempt. The attempt ID is null if the lookup failed."""
    app_details = responses.parse_documents(
        app_responses.filter("problem IS NULL"), "applications"
    ).filter("place = 0")
    return (
        app_responses.select("app_id")
        .join(app_details, "app_id", "left")
        .selectExpr(
            "app_id",
            "get(array_compact(attempts), 0).attempt_id AS attempt_id",
            f"explode(array({literals(dict.fromkeys(resources))})) AS name",
        )
        .select(*named_exprs(url_path=_url_path_expr("name")))
    )


def _build_paged_requests(resource_responses: DataFrame, page_length: int) -> DataFrame:
    """Build paginated requests for each run's SQL executions and for the tasks of each stage attempt that ran."""
    stages = (
        responses.parse_documents(
            resource_responses.filter("problem IS NULL"), "stages"
        )
        .filter("(status IN ('SKIPPED', 'PENDING')) IS NOT TRUE")
        .groupBy(*STAGE_KEY)
        .agg(*named_exprs(expected="coalesce(max(num_tasks), 0L)"))
    )
    task_requests = stages.select(
        *named_exprs(
            url_path=_url_path_expr(
                "'stages'", "string(stage_id)", "string(stage_attempt_id)", "'taskList'"
            ),
            query_template=literal(_TASK_QUERY.format(length=page_length)),
            expected="expected",
        )
    )
    runs = resource_responses.select(*RUN_KEY).distinct()
    return task_requests.union(
        runs.selectExpr(
            _url_path_expr("'sql'"),
            literal(_SQL_QUERY.format(length=page_length)),
            "0L",
        )
    )


def _filter_contiguous_pages(
    paged_requests: DataFrame, pages: DataFrame, page_length: int
) -> DataFrame:
    """Return the pages that sequential pagination from offset 0 would fetch, using joins instead of a loop.

    The expected pages are page 0 and the page after each full page. Pagination for a URL stops at
    the first of these that is partial, failed or missing.
    """
    page_key = ["url_path", "offset"]
    pages_with_offset = with_columns(pages, offset=OFFSET_EXPR)
    full_pages = pages_with_offset.filter(f"documents >= {page_length}").select(
        *page_key
    )
    expected_pages = with_columns(full_pages, offset=f"offset + {page_length}").union(
        paged_requests.selectExpr("url_path", "0L")
    )
    last_offsets = materialize(
        expected_pages.join(full_pages, page_key, "left_anti")
        .groupBy("url_path")
        .agg(*named_exprs(offset="min(offset)"))
    )
    contiguous_pages = skew_safe_join(
        pages_with_offset,
        last_offsets.withColumnRenamed("offset", "last_offset"),
        ["url_path"],
    ).filter("offset <= last_offset")
    missing_pages = (
        last_offsets.join(pages_with_offset, page_key, "left_anti")
        .join(paged_requests, "url_path")
        .select(
            "url_path",
            *named_exprs(
                url_query=PAGE_QUERY_EXPR,
                http_status=str(NO_RESPONSE),
                body="string(NULL)",
            ),
        )
    )
    return contiguous_pages.select(*pages.columns).unionByName(
        _with_document_counts(missing_pages), allowMissingColumns=True
    )


class ExtractionResult(NamedTuple):
    """Valid responses, failed responses and a per-application extraction summary."""

    good: DataFrame
    failed: DataFrame
    summary: DataFrame


def fetch_applications(
    server: Server,
    app_ids: DataFrame,
    page_length: int = PAGE_LENGTH,
    also: Sequence[str] = (),
) -> ExtractionResult:
    """Fetch data for the distinct `app_ids`, plus any OTHER_RESOURCES in `also`. A failed request does not abort the rest."""
    app_requests = app_ids.select(
        *named_exprs(url_path=f"concat({literal(responses.API_ROOT)}, '/', app_id)")
    )
    app_responses = responses.stored(_with_document_counts(server.get(app_requests)))
    resource_responses = responses.stored(
        _with_document_counts(
            server.get(_build_unpaged_requests(app_responses, [*CORE_RESOURCES, *also]))
        )
    )
    paged_requests = materialize(_build_paged_requests(resource_responses, page_length))
    pages = responses.stored(
        _with_document_counts(server.get_pages(paged_requests, page_length))
    )

    all_responses = app_responses.unionByName(resource_responses).unionByName(
        _filter_contiguous_pages(paged_requests, pages, page_length)
    )
    failed_responses = all_responses.filter("problem IS NOT NULL").select(
        *RESPONSE_SCHEMA.names, *RUN_KEY, "problem"
    )
    count_exprs = {
        count_col: sum_or_zero(
            f"IF(substring_index(resource, '/', -1) = '{resource}', documents, 0)"
        )
        for count_col, resource in _COUNTED_RESOURCES.items()
    }
    summary_exprs = named_exprs(
        attempt_id="max(attempt_id)", **count_exprs, failed_requests="count(problem)"
    )
    return ExtractionResult(
        all_responses.filter("problem IS NULL"),
        failed_responses,
        all_responses.groupBy("app_id").agg(*summary_exprs),
    )


def extract(
    server: Server,
    output: str,
    app_ids: DataFrame | None = None,
    page_length: int = PAGE_LENGTH,
    also: Sequence[str] = (),
) -> DataFrame:
    """Write typed tables and the failed requests to `output`, and return a per-application extraction summary."""
    requested_ids = (
        server.app_ids() if app_ids is None else app_ids.select("app_id").distinct()
    )
    valid_responses, failed_responses, summary = fetch_applications(
        server, requested_ids, page_length, also
    )
    snapshots.write_tables(valid_responses, failed_responses, output)
    return summary
