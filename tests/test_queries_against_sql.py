"""Test each query against its DuckDB reference SQL, where one exists."""

import pytest

from curbcast.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("datasets", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("query", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(result, folders, query, datasets):
    assert_same_rows(
        result(query, datasets), run_sql(get_reference_sql(query), folders[datasets])
    )
