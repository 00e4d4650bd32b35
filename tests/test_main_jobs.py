"""Tests for the four pipeline stage jobs: stored output, run summaries and restart behaviour."""

from datetime import date

import pytest

from cabcarbon.jobs.clean import run_cleaning, run_quarantine
from cabcarbon.jobs.enrich import run_enrichment, run_staging
from cabcarbon.jobs.load import get_edition_statuses, load_factor_editions, run_load
from cabcarbon.jobs.report import summarize_report_sources, run_reports
from cabcarbon.jobs.stages import STAGES, reconcile_stages, run_stages
from cabcarbon.sources.landing import LandingFolder
from cabcarbon.sources.stage import StageNotReadyError
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import FleetMonth, MonthlyTable
from tests.builders import InMemorySource, trip
from tests.comparing import data_files, collect_rows

TRIPS = [
    trip("2020-01-05 10:00"),
    trip("2020-01-05 10:00", payment_type=2),
    trip("2020-02-05 11:00", miles=5.0),
    trip("2020-02-05 11:00", miles=0.0),
    trip("2003-01-01 00:00"),
    trip("2020-02-05 11:00", cab_color="green"),
]
EXPECTED_RECONCILIATION = [
    ("green", 2, 1, 1, 1, 1, True, 2.0),
    ("yellow", 2, 5, 3, 2, 2, True, 6.0),
]


@pytest.fixture
def source(spark):
    return InMemorySource(spark, TRIPS)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_each_stage_returns_a_run_summary(source, store, tmp_path):
    load_result = run_load(source, store)
    assert load_result.lookup_rows == 2
    assert [(row.n_rows, row.med_miles) for row in load_result.profile] == [
        (1, 10.0),
        (4, 7.5),
    ]

    clean_result = run_cleaning(store)
    assert (clean_result.raw_rows["yellow"], clean_result.clean_rows["yellow"]) == (
        5,
        3,
    )
    assert clean_result.passed == {"yellow": True, "green": True}

    enrich_result = run_enrichment(store)
    assert enrich_result.source_rows[FleetMonth("yellow", date(2020, 2, 1))] == 1
    assert (
        enrich_result.clean_rows["yellow"],
        enrich_result.enriched_rows["yellow"],
    ) == (3, 2)

    report_result = run_reports(store)
    assert len(report_result.extremes) == 16
    assert sorted(report_result.written) == sorted(
        path.stem for path in tmp_path.glob("reports/*.csv")
    )
    assert (tmp_path / "reports" / "buckets_hour_of_day.csv").read_text().split() == [
        "taxi_type,bucket,avg_co2,trips",
        "YELLOW,10,4.0,1",
        "YELLOW,11,2.0,1",
        "GREEN,11,2.0,1",
    ]
    assert (
        tmp_path / "reports" / "yearly_totals_co2_by_year.csv"
    ).read_text().split() == [
        "taxi_type,year,total_co2_kg",
        "YELLOW,2020,6.0",
        "GREEN,2020,2.0",
    ]
    assert (
        len((tmp_path / "reports" / "monthly_co2_series.csv").read_text().split())
        == 241
    )


def test_restart_skips_finished_stages(source, store, tmp_path):
    assert run_stages(source, store, until="clean") == ["load", "clean"]
    files_before = data_files(tmp_path)
    assert run_stages(source, store) == ["enrich", "report"]
    assert files_before < data_files(tmp_path)
    assert run_stages(source, store) == []
    assert collect_rows(reconcile_stages(store)) == EXPECTED_RECONCILIATION

    assert run_stages(source, store, refresh=True) == list(STAGES)
    assert collect_rows(reconcile_stages(store)) == EXPECTED_RECONCILIATION


def test_restart_reruns_partially_written_and_downstream_stages(
    source, store, monkeypatch
):
    run_stages(source, store)

    def write_partially_and_fail(table, df, original_replace=MonthlyTable.replace):
        original_replace(table, df.limit(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "replace", write_partially_and_fail)
        run_cleaning(store)
    with pytest.raises(StageNotReadyError):
        run_enrichment(store)
    assert run_stages(source, store) == ["clean", "enrich", "report"]
    assert collect_rows(reconcile_stages(store)) == EXPECTED_RECONCILIATION


def test_load_with_missing_lookup_leaves_store_unchanged(
    spark, source, store, tmp_path
):
    run_load(source, store)
    with pytest.raises(FileNotFoundError):
        run_load(LandingFolder(spark, str(tmp_path / "nowhere")), store)
    assert store.raw.read().count() == len(TRIPS)


def test_duplicate_lookup_key_fans_out_trips_and_logs_warning(spark, store, caplog):
    source = InMemorySource(
        spark, TRIPS, [("yellow_taxi", 400.0), ("YELLOW_TAXI", None)]
    )
    run_stages(source, store, until="clean")
    assert run_enrichment(store).enriched_rows == {"yellow": 4, "green": 1}
    assert "the lookup repeats their type" in caplog.text
    assert all(check.passed and check.checked_rows < 3 for check in run_staging(store))


def test_staging_checks_fail_without_emission_factors(spark, store):
    run_stages(InMemorySource(spark, TRIPS, []), store, until="clean")
    failed_columns = {
        check.column_name for check in run_staging(store) if not check.passed
    }
    assert failed_columns == {"trip_co2_kgs"}


def test_accepted_and_quarantined_counts_sum_to_raw_count(source, store, tmp_path):
    store.raw.replace(source.raw_trips())
    run_quarantine(store)
    assert store.accepted.read().count() + store.quarantine.read().count() == len(TRIPS)
    assert sorted(
        path.name for path in tmp_path.glob("quarantined_trips/reason=*")
    ) == [
        "reason=duplicate",
        "reason=no_distance",
        "reason=outside_period",
    ]


def test_reports_use_latest_available_stage_per_fleet(source, store, tmp_path, caplog):
    assert collect_rows(summarize_report_sources(store))[0] == (
        "GREEN",
        "none",
        0,
        0,
        None,
    )
    assert run_reports(store).written == []

    run_stages(source, store, until="enrich")
    yellow_only = store.enriched.read().filter("cab_color = 'yellow'").toArrow()
    store.enriched.replace(store.spark.createDataFrame(yellow_only), fleets=["yellow"])
    assert collect_rows(summarize_report_sources(store)) == [
        ("GREEN", "clean", 1, 0, None),
        ("YELLOW", "enriched", 2, 2, 6.0),
    ]
    assert "have no CO2 yet" in caplog.text
    run_reports(store)
    assert "GREEN" not in (tmp_path / "reports" / "largest_co2_trip.csv").read_text()


def test_invalid_factor_rejects_only_its_own_edition(store, tmp_path):
    def load_editions(csv_by_day):
        for day, csv_text in csv_by_day.items():
            (tmp_path / f"{day}.csv").write_text(csv_text)
        paths = {date(2020, 1, day): str(tmp_path / f"{day}.csv") for day in csv_by_day}
        statuses_df = get_edition_statuses(store, load_factor_editions(paths, store))
        return [
            (edition_date.day, *rest)
            for edition_date, *rest in collect_rows(statuses_df)
        ]

    header = "vehicle_type,co2_grams_per_mile\n"
    reordered_csv = "co2_grams_per_mile,vehicle_type\n7,bus\n"
    assert load_editions(
        {1: f"{header}cab,1\ncab,1\n", 2: f"{header}cab,2\nvan,2 g\n", 3: reordered_csv}
    ) == [
        (1, "accepted", "cab", 1.0),
        (1, "accepted", "cab", 1.0),
        (2, "rejected", None, None),
        (3, "accepted", "bus", 7.0),
    ]
    assert load_editions({1: f"{header}cab,9\n", 3: header}) == [
        (1, "accepted", "cab", 9.0)
    ]
