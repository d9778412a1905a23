"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casepipe import schemas
from casepipe.catalog import JOBS
from casepipe.definitions import load_sql_definition
from tests.support import assert_matches_definition, rows

JOBS_WITH_SQL_DEFINITION = [
    name for name, job in JOBS.items() if load_sql_definition(job)
]
DATA_FIXTURES = ["sample_data", "awkward_data", "empty_data"]


@pytest.fixture(scope="module", params=JOBS_WITH_SQL_DEFINITION)
def comparisons(request, spark):
    """Compare a job with its SQL definition on all datasets concurrently, since one run leaves most cores idle."""
    job = JOBS[request.param]
    data_dirs = {name: request.getfixturevalue(name) for name in DATA_FIXTURES}
    with ThreadPoolExecutor(len(DATA_FIXTURES)) as pool:
        return {
            name: pool.submit(assert_matches_definition, spark, job, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_job_matches_sql_definition(comparisons, data):
    comparisons[data].result()


def test_landing_scan_describes_every_column_of_empty_tables(spark, empty_data):
    input_schemas = {"cases": schemas.CASES, "population": schemas.POPULATION}
    expected = [
        (name, f.name, 0, f.dataType.simpleString(), "string")
        for name in input_schemas
        for f in input_schemas[name]
    ]
    assert rows(JOBS["csv_landing_scan"](spark, empty_data)) == sorted(expected)
