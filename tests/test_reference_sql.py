"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tickertape.plans import catalog
from tickertape.reference_sql import reference_queries
from tickertape.testing import compare_rows, duckdb_over

CASES = sorted(reference_queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    return duckdb_over(tables_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, tables_dir, duck, name):
    ours = getattr(catalog, name)(spark, tables_dir)
    result = duck.sql(reference_queries()[name])
    assert [c.lower() for c in ours.columns] == [c.lower() for c in result.columns]
    problems = compare_rows([tuple(r) for r in ours.collect()], result.fetchall())
    assert not problems, problems
