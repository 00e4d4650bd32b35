"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

import sys

import pytest

from cabcarbon.operators import quantiles
from cabcarbon.plans.catalog import QUERIES
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "tripless_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_query_matches_reference_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(
        QUERIES[name](spark, source_dir), run_sql(SQL_BY_QUERY[name], source_dir)
    )


@pytest.mark.parametrize(
    "name", ["raw_trip_profile", "co2_concentration", "route_detour_co2"]
)
def test_query_matches_reference_sql_above_sort_threshold(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_TO_SORT", 0)
    assert_same_rows(
        QUERIES[name](spark, small_dir), run_sql(SQL_BY_QUERY[name], small_dir)
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_BY_QUERY[name]])
def test_query_without_sql_keeps_column_types_on_empty_input(
    spark, awkward_dir, tripless_dir, name
):
    with_trips = QUERIES[name](spark, awkward_dir).toArrow()
    without_trips = QUERIES[name](spark, tripless_dir).toArrow()
    assert with_trips.num_rows > 0
    assert without_trips.num_rows == (2 if name == "approx_raw_profile" else 0)
    assert without_trips.schema.types == with_trips.schema.types
