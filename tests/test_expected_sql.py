"""Every job whose result is stated in SQL returns the same rows as DuckDB
running that SQL over the same tables."""

import os

import pytest

from storelens.plans import catalog, events, expected_sql, expected_sql_names, export, ingest, sales, tallies
from tests.helpers import diff_rows, duckdb_rows

JOBS = {}
for module in (sales, catalog, tallies, ingest, export, events):
    for name in expected_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_sql_statement_has_a_job():
    assert set(JOBS) == set(expected_sql_names())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = JOBS[name](spark, folder)
    cols, want = duckdb_rows(folder, expected_sql(name))
    assert df.columns == cols
    problems = diff_rows([tuple(r) for r in df.collect()], want)
    assert not problems, problems
