"""Extract the main text of web pages, choosing the content container by majority vote per host.

Scoring a single page is unreliable, as when comments outweigh a short post. Pages on a host share templates, so
each page votes for its best container's tag-and-class path, and the winning paths are used for all of them.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    struct,
    unhex,
)

from runprism.llm.batches import split_batches, text_slices
from runprism.llm.frames import settle, unique_column_name, expand_struct
from runprism.llm.html_layout import Container, PageLayout

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_VOTE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "digest": pa.binary(),
        "path": pa.string(),
        "is_best": pa.bool_(),
    }
)


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _page_digest() -> Column:
    """Hash the extraction inputs (host and HTML) into a page key, as ids may be null or duplicated. Null without a host."""
    return unhex(sha2(concat(_extract_host(), lit("/"), "html"), 256))


def _rank_candidates(page: PageLayout) -> dict[str, Container]:
    """Return the top-scoring container with prose for each path, best first. Ties go to the outer or earlier one."""
    best_by_path: dict[str, Container] = {}
    for container in sorted(page.containers, key=lambda candidate: -candidate.score):
        if container.prose and container.may_be_article:
            best_by_path.setdefault(container.path, container)
    return best_by_path


def _generate_vote_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        votes = [
            {
                "host": page["host"],
                "digest": page["digest"],
                "path": path,
                "is_best": rank == 0,
            }
            for page in batch.to_pylist()
            for rank, path in enumerate(_rank_candidates(PageLayout(page["html"])))
        ]
        yield pa.RecordBatch.from_pylist(votes, _VOTE_SCHEMA)


def _build_path_votes(pages: DataFrame) -> DataFrame:
    """Return one row per candidate path for each page that has a host."""
    keyed_pages = pages.select(
        _extract_host().alias("host"), _page_digest().alias("digest"), "html"
    )
    valid_pages = keyed_pages.filter("host IS NOT NULL AND html IS NOT NULL")
    return valid_pages.mapInArrow(
        _generate_vote_batches,
        "host string, digest binary, path string, is_best boolean",
    )


def _select_majority_paths(votes: DataFrame) -> DataFrame:
    counts = votes.groupBy("host", "path").agg(
        count_if("is_best").alias("votes"), count("*").alias("pages")
    )
    return counts.filter("votes >= 2 AND 2 * votes > pages").selectExpr(
        "host", "path", "votes / (pages + 2) AS share"
    )


def learn_content_paths(pages: DataFrame) -> DataFrame:
    """Return each (`host`, `path`) that ranks first on a majority of the pages containing it, and on at least two.

    `share` is the fraction of those pages, smoothed down for small samples. Each template on a host has its own path.
    """
    return _select_majority_paths(_build_path_votes(pages))


def _find_path_overrides(votes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the best learned `path` on each page, keyed by `digest`, unless it is already the page's top candidate."""
    candidates = votes.join(paths.select("host", "path", "share"), ["host", "path"])
    best_paths = candidates.groupBy("digest").agg(
        expr("min(struct(-share, path, is_best)) AS winner")
    )
    return best_paths.filter("NOT winner.is_best").select("digest", "winner.path")


def _main_text(html: str | None, winner: str | None) -> str:
    page = PageLayout(html or "")
    candidates = _rank_candidates(page)
    for path in (winner, *candidates):
        if path in candidates:
            return page.text_of(candidates[path])
    return ""


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add a `text` column with the article from the full `html`, one block per line, with character references decoded.

    `paths` is the output of `learn_content_paths` for an earlier crawl; by default it is learned from `pages`. Each
    page uses its host's matching path with the highest share, with ties broken by path name. A page with no
    matching path, or no host in its `url`, falls back to its own best container. Null html and pages without
    an article give empty text. Duplicate rows each vote and are each returned; empty input gives empty output.
    """

    @arrow_udf("string")
    def main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, override_paths in batches:
            for rows in text_slices(htmls):
                yield pa.array(
                    map(
                        _main_text,
                        htmls[rows].to_pylist(),
                        override_paths[rows].to_pylist(),
                    ),
                    pa.string(),
                )

    votes = _build_path_votes(pages)
    if paths is None:
        votes = settle(votes)
        paths = settle(_select_majority_paths(votes))
    digest_col = unique_column_name(pages, "digest")
    path_col = unique_column_name(pages, "winner")
    overrides = settle(_find_path_overrides(votes, paths)).toDF(digest_col, path_col)
    joined = pages.withColumn(digest_col, _page_digest()).join(
        overrides, digest_col, "left"
    )
    return expand_struct(
        joined, struct(main_text("html", path_col).alias("text"))
    ).drop(digest_col, path_col)
