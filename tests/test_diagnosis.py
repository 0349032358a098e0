import re

import pytest
from runprism.jobs import JOBS
from runprism.rules import queries
from runprism.rules.catalog import all_rules
from runprism.sinks.exports import read_export
from tests.builders import rows
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("diagnosis"))


@pytest.fixture(scope="module")
def problems(spark, sample, output):
    return queries.diagnose_runs(spark, sample, output)


def test_catalog_contains_every_rule():
    assert {rule.name for rule in all_rules()} == {
        name for name in JOBS if name.startswith("rule_")
    }


def test_diagnosis_is_independent_of_other_runs(spark, sample, problems):
    app_id = problems.first().app_id
    assert_same_rows(
        queries.diagnose_runs(spark, sample, app_id=app_id),
        problems.filter(problems.app_id == app_id),
    )
