"""Source-file lineage columns, which need no per-row path parsing for a single delivery."""

import pytest

from cabcarbon.sources.landing import LINEAGE_COLUMNS, LandingFolder
from tests.builders import trip, write_records
from tests.comparing import last_plan, collect_rows


@pytest.mark.parametrize(
    "name", ["a.parquet", "a b+%41.parquet", "a.parquet/part-0.parquet"]
)
def test_single_delivery_lineage_avoids_per_row_path_parsing(spark, tmp_path, name):
    landing = LandingFolder(spark, str(tmp_path))
    write_records(tmp_path / "yellow/2020" / name, "yellow", [trip()])
    (lineage,) = collect_rows(landing.raw_trips(), *LINEAGE_COLUMNS)
    assert "substring_index" not in last_plan(spark)

    write_records(tmp_path / "yellow/2021" / name, "yellow", [trip()])
    assert collect_rows(
        landing.raw_trips().filter("folder_year = 2020"), *LINEAGE_COLUMNS
    ) == [lineage]
