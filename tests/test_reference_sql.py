"""Every job with reference SQL returns the same rows as that SQL run in DuckDB.

Run over the sf0.01 feeds and over the small copy with extra NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from supplylens.plans.sql import oracle_queries
from tests.conftest import data_dir
from tests.support import differences, duckdb_rows, normalized_rows, run_job

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, folder, name):
    source = data_dir(folder)
    columns, expected_rows = duckdb_rows(source, oracle_queries()[name])
    result = run_job(spark, name, source)
    assert result.columns == columns
    expected, actual = normalized_rows(expected_rows), normalized_rows(result.collect())
    assert actual == expected, differences(expected, actual)
