"""Check that corpus reports match their SQL definitions, on regular data and on data with nulls."""

import duckdb
import pytest

from runprism import sql_definitions
from runprism.llm import queries
from runprism.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows

DEFINITIONS = {
    "deduplicate_lines": queries.deduplicate_lines,
    "nearest_embeddings": queries.nearest_embeddings,
    "quality_counts": queries.quality_verdicts,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "deduplicate_passages": queries.deduplicate_passages,
    "benchmark_contamination": queries.benchmark_contamination,
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_report_matches_sql_definition(spark, data_dir, name, data):
    dataset_dir = data_dir / data
    if data == "odd" and not dataset_dir.is_dir():
        pytest.skip("the test data has no copy with nulls")
    with duckdb.connect() as db:
        for table in SCHEMAS:
            db.execute(f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'")
        expected = db.sql(sql_definitions.build_statement(name)).to_arrow_table()
    assert_same_rows(
        DEFINITIONS[name](spark, str(dataset_dir)).drop("kept", "reasons"), expected
    )
