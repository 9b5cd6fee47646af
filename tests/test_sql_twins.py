"""Each query with a SQL twin returns the same rows as DuckDB on that SQL."""

import pytest

from carelake import queries as q
from carelake import streaming
from carelake.oracle import oracle_queries
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    import os
    path = os.path.join(data_dir, request.param)
    if request.param == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, source, name):
    path, con = source
    fn = getattr(q, name, None) or getattr(streaming, name)
    got = rows_of_spark(fn(spark, path))
    want = rows_of_sql(con, oracle_queries()[name])
    problems = diff(got, want)
    assert not problems, "\n".join(problems)
