"""Test that incremental jobs match a full rebuild and leave unaffected data untouched."""

import re
from datetime import date

import pytest

from cabcarbon.jobs.clean import run_cleaning
from cabcarbon.jobs.compact import compact, count_data_files
from cabcarbon.jobs.enrich import enrich_unfinished_months, reconcile_months
from cabcarbon.jobs.load import get_edition_statuses, load_factor_editions
from cabcarbon.jobs.merge import merge_delivery
from cabcarbon.jobs.reissue import apply_reissues, compare_totals
from cabcarbon.jobs.restate import restate_emissions
from cabcarbon.jobs.stages import refresh_store
from cabcarbon.operators.cleaning import clean
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.reports import monthly_totals, reportable
from cabcarbon.schemas import EDITION_LINE_SCHEMA
from cabcarbon.session import session_setting
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.stage import StageNotReadyError
from cabcarbon.sources.store import Store
from cabcarbon.sources.tables import MonthlyTable, RecordTable
from tests.builders import (
    InMemorySource,
    make_frame,
    lookup_frame,
    raw_frame,
    reissued_frame,
    trip,
)
from tests.comparing import (
    assert_same_rows,
    collect_column,
    data_files,
    collect_rows,
    measure_shuffles,
)

CROSS_FILE_DUPLICATE = trip("2020-01-05")
ORIGINAL_TRIPS = [
    CROSS_FILE_DUPLICATE,
    CROSS_FILE_DUPLICATE | {"file_id": 2},
    trip("2020-02-05"),
    trip("2020-03-05", miles=1.0),
    trip("2020-03-06", file_id=2),
    trip("2020-06-05", file_id=2),
    trip("2020-02-05", cab_color="green"),
]
CORRECTED_TRIPS = [
    trip("2020-03-05", miles=2.0, revision=2),
    trip("2020-04-05", revision=2),
]
REISSUED_TRIPS = [trip("2020-06-09", revision=1), *CORRECTED_TRIPS]
TRIPS_AFTER_REISSUE = (
    [row for row in ORIGINAL_TRIPS if row["file_id"] == 2]
    + ORIGINAL_TRIPS[-1:]
    + CORRECTED_TRIPS
)


@pytest.fixture
def cleaned(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.factors.replace(lookup_frame(spark))
    store.raw.replace(raw_frame(spark, ORIGINAL_TRIPS))
    store.clean.replace(clean(store.raw.read()))
    return store


@pytest.fixture
def store(cleaned):
    cleaned.enriched.replace(enrich(cleaned.clean.read(), cleaned.factors.read()))
    cleaned.monthly_totals.replace(monthly_totals(reportable(cleaned.enriched.read())))
    return cleaned


def rebuild_enriched_trips(spark, trips, *lookup_args):
    return enrich(clean(raw_frame(spark, trips)), lookup_frame(spark, *lookup_args))


def die(*_):
    raise InterruptedError


def get_file_partitions(paths):
    return {
        re.search(r"cab_color=(\w+).*2020-(\d\d)-01", path).groups() for path in paths
    }


def test_resume_overwrites_only_the_partially_written_month(spark, cleaned):
    assert len(enrich_unfinished_months(cleaned, before=date(2020, 3, 1))) == 3
    completed_files = data_files(cleaned.enriched.table.path)
    cleaned.enriched.table.append(rebuild_enriched_trips(spark, [trip("2020-03-06")]))
    assert not cleaned.enriched.stage.is_finished()

    assert {month.month_start.month for month in enrich_unfinished_months(cleaned)} == {
        3,
        6,
    }
    assert_same_rows(
        cleaned.enriched.read(), rebuild_enriched_trips(spark, ORIGINAL_TRIPS)
    )
    assert completed_files < data_files(cleaned.enriched.table.path)
    assert collect_column(reconcile_months(cleaned), "written_by_run") == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert enrich_unfinished_months(cleaned) == set()


def test_empty_run_increments_run_number(cleaned):
    assert enrich_unfinished_months(cleaned, before=date(2020, 1, 1)) == set()
    enrich_unfinished_months(cleaned)
    assert collect_column(reconcile_months(cleaned), "written_by_run") == [2] * 5


def test_resume_rebuilds_all_months_when_factors_change(spark, cleaned):
    enrich_unfinished_months(cleaned, before=date(2020, 3, 1))
    cleaned.factors.replace(lookup_frame(spark, [("yellow_taxi", 1.0)]))
    enrich_unfinished_months(cleaned)
    assert_same_rows(
        cleaned.enriched.read(),
        rebuild_enriched_trips(spark, ORIGINAL_TRIPS, [("yellow_taxi", 1.0)]),
    )


def test_merge_inserts_late_trips_and_skips_duplicates(spark, cleaned):
    incoming_trips = [
        CROSS_FILE_DUPLICATE,
        trip("2020-01-06", route=(None, None)),
        trip("2003-01-01"),
    ]
    delivery_df = raw_frame(spark, [row | {"file_id": 3} for row in incoming_trips])
    files_before = data_files(cleaned.clean.table.path)
    for delivery_number in (2, 3):
        merge_delivery(cleaned, delivery_df, delivery_number)
    expected_df = clean(raw_frame(spark, ORIGINAL_TRIPS + incoming_trips))
    assert_same_rows(cleaned.clean.read(), expected_df)
    assert collect_column(cleaned.clean.table.read(), "first_delivery") == [
        None
    ] * 6 + [2, 2]
    assert files_before < data_files(cleaned.clean.table.path)

    run_cleaning(cleaned)
    assert_same_rows(cleaned.clean.read(), expected_df)


def test_retrying_interrupted_merge_keeps_enriched_trips_current(
    spark, store, monkeypatch
):
    incoming_trips = [
        row | {"file_id": 3}
        for row in (CROSS_FILE_DUPLICATE, trip(), trip("2003-01-01"))
    ]
    files_before = data_files(store.enriched.table.path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RecordTable, "replace_partitions", die)
        merge_delivery(store, raw_frame(spark, incoming_trips), 2)

    merge_delivery(store, raw_frame(spark, incoming_trips), 2)
    assert store.enriched.stage.is_current() and files_before < data_files(
        store.enriched.table.path
    )
    assert_same_rows(
        store.enriched.read(),
        rebuild_enriched_trips(spark, ORIGINAL_TRIPS + incoming_trips),
    )


def test_interrupted_update_cannot_resume_after_factors_change(spark, store):
    with pytest.raises(InterruptedError), store.enriched.stage.updating("reissue"):
        die()
    store.factors.replace(lookup_frame(spark, [("yellow_taxi", 1.0)]))
    with pytest.raises(StageNotReadyError), store.enriched.stage.updating("reissue"):
        pass


def test_late_trips_in_large_delivery_are_deduplicated_on_full_key(spark, cleaned):
    july_trips = [trip("2020-07-05", seconds=seconds) for seconds in range(40)]
    late_trips = [
        CROSS_FILE_DUPLICATE,
        CROSS_FILE_DUPLICATE | {"total_amount": None},
        trip("2020-03-06", miles=3.0),
    ]
    merge_delivery(
        cleaned,
        raw_frame(spark, [row | {"file_id": 3} for row in july_trips + late_trips]),
        2,
    )
    assert_same_rows(
        cleaned.clean.read(),
        clean(raw_frame(spark, ORIGINAL_TRIPS + july_trips + late_trips)),
    )


def test_reissues_rewrite_only_affected_partitions(spark, store):
    files_before = data_files(store.enriched.table.path)
    old_totals_df = store.monthly_totals.read()
    apply_reissues(store, reissued_frame(spark, REISSUED_TRIPS))

    assert_same_rows(
        store.enriched.read(), rebuild_enriched_trips(spark, TRIPS_AFTER_REISSUE)
    )
    assert_same_rows(store.clean.read(), clean(store.current_raw()))
    unchanged_files = files_before & data_files(store.enriched.table.path)
    assert get_file_partitions(unchanged_files) == {("yellow", "06"), ("green", "02")}
    changes_df = compare_totals(old_totals_df, store.monthly_totals.read()).filter(
        "taxi_type = 'YELLOW'"
    )
    assert [
        kind for _, kind in collect_rows(changes_df, "month_start", "change_kind")
    ] == [
        "unchanged",
        "deleted",
        "updated",
        "inserted",
        "unchanged",
    ]
    assert store.monthly_totals.stage.is_current()

    files_after = data_files(store.path)
    assert apply_reissues(store, reissued_frame(spark, REISSUED_TRIPS)) == set()
    assert data_files(store.path) == files_after


def test_later_revision_supersedes_earlier_revision(spark, store):
    apply_reissues(store, reissued_frame(spark, REISSUED_TRIPS[:1]))
    apply_reissues(store, reissued_frame(spark, CORRECTED_TRIPS))
    assert apply_reissues(store, reissued_frame(spark, REISSUED_TRIPS[:1])) == set()
    assert_same_rows(
        store.enriched.read(), rebuild_enriched_trips(spark, TRIPS_AFTER_REISSUE)
    )


def test_redelivery_of_superseded_file_is_ignored(spark, store):
    apply_reissues(store, reissued_frame(spark, REISSUED_TRIPS))
    merge_delivery(store, raw_frame(spark, ORIGINAL_TRIPS), 2)
    for trips_df in (store.clean.read(), clean(store.current_raw())):
        assert_same_rows(trips_df, clean(raw_frame(spark, TRIPS_AFTER_REISSUE)))


def test_interrupted_reissue_completes_on_retry(spark, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", die)
        apply_reissues(store, reissued_frame(spark, REISSUED_TRIPS))
    assert not store.enriched.stage.is_finished()

    apply_reissues(store, reissued_frame(spark, REISSUED_TRIPS))
    expected_df = rebuild_enriched_trips(spark, TRIPS_AFTER_REISSUE)
    assert_same_rows(store.enriched.read(), expected_df)
    expected_totals_df = monthly_totals(reportable(expected_df)).drop("trips")
    assert_same_rows(store.monthly_totals.read(), expected_totals_df)


def test_restatement_rewrites_only_fleets_with_changed_factors(spark, store):
    edition_lines = [
        (date(2019, 1, 1), 1, "green_taxi", 1.0),
        (date(2021, 1, 1), 1, "yellow_taxi", 2.0),
        (date(2021, 1, 1), 2, "Yellow_Taxi", 100.0),
        (date(2021, 1, 1), 3, "yellow_taxi", None),
        (date(2021, 1, 1), 4, "GREEN_TAXI", 200.0),
        (date(2021, 1, 1), 5, "van", 500.0),
    ]
    files_before = data_files(store.enriched.table.path)
    assert collect_rows(
        restate_emissions(store, make_frame(spark, edition_lines, EDITION_LINE_SCHEMA))
    ) == [
        ("GREEN", 2020, 1, 2.0, 2.0),
        ("YELLOW", 2020, 5, 16.4, 4.1),
    ]
    assert get_file_partitions(
        files_before & data_files(store.enriched.table.path)
    ) == {("green", "02")}
    factor_rows = collect_rows(store.factors.read())
    assert factor_rows == [("GREEN_TAXI", 200), ("Yellow_Taxi", 100), ("van", 500)]
    assert store.enriched.stage.is_current()


def test_accepted_edition_is_rejected_after_invalid_reload(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    edition_date = date(2021, 1, 1)
    path = tmp_path / "factors.csv"
    for factor, expected in [
        ("1", ("accepted", "van", 1.0)),
        ("lots", ("rejected", None, None)),
    ]:
        path.write_text(f"vehicle_type,co2_grams_per_mile\nvan,{factor}\n")
        rejected_editions = load_factor_editions({edition_date: str(path)}, store)
        assert collect_rows(get_edition_statuses(store, rejected_editions)) == [
            (edition_date, *expected)
        ]


def test_full_refresh_keeps_only_current_source_data(spark, store):
    merge_delivery(store, raw_frame(spark, [trip("2020-07-05", file_id=3)]), 2)
    source_trips = [
        CROSS_FILE_DUPLICATE,
        CROSS_FILE_DUPLICATE,
        trip(None),
        trip("2003-01-01"),
    ]
    assert collect_rows(refresh_store(InMemorySource(spark, source_trips), store)) == [
        ("green", date(2020, 2, 1), 1, 0, 0, 0, 0.0),
        ("yellow", None, 0, 1, 0, 0, 0.0),
        ("yellow", date(2003, 1, 1), 0, 1, 1, 0, 0.0),
        ("yellow", date(2020, 1, 1), 1, 2, 1, 1, 4.0),
        ("yellow", date(2020, 2, 1), 1, 0, 0, 0, 0.0),
        ("yellow", date(2020, 3, 1), 2, 0, 0, 0, 0.0),
        ("yellow", date(2020, 6, 1), 1, 0, 0, 0, 0.0),
        ("yellow", date(2020, 7, 1), 1, 0, 0, 0, 0.0),
    ]
    assert get_file_partitions(data_files(store.enriched.table.path)) == {
        ("yellow", "01")
    }


@pytest.fixture
def scattered(spark, store):
    """Fragment the March partition into six files holding seven rows, mostly duplicates."""
    for _ in range(5):
        store.enriched.table.append(
            rebuild_enriched_trips(spark, [trip("2020-03-07", route=(None, None))])
        )
    return store.enriched


def test_compaction_rewrites_only_fragmented_partitions_into_fewest_files(
    store, scattered
):
    expected_rows = scattered.read().toArrow()
    files_before = data_files(scattered.table.path)
    assert compact(scattered, max_file_rows=3) == {("yellow", date(2020, 3, 1))}
    assert_same_rows(scattered.read(), expected_rows)
    assert collect_column(count_data_files(scattered.table), "files") == [1, 1, 1, 1, 3]
    assert get_file_partitions(files_before - data_files(scattered.table.path)) == {
        ("yellow", "03")
    }
    assert store.monthly_totals.stage.is_current()

    files_after = data_files(scattered.table.path)
    assert (
        compact(scattered, max_file_rows=3) == set()
        and data_files(scattered.table.path) == files_after
    )


def test_compaction_interrupted_during_overwrite_loses_no_rows(scattered, monkeypatch):
    def truncate_partition_and_fail(table, *_):
        table.empty_partition("yellow", 2020, date(2020, 3, 1))
        die()

    expected_rows = scattered.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "replace_partitions", truncate_partition_and_fail)
        compact(scattered)
    assert not scattered.stage.is_finished()
    compact(scattered)
    assert_same_rows(scattered.read(), expected_rows)
    assert collect_column(count_data_files(scattered.table), "files") == [1] * 5


def test_compaction_scales_tasks_beyond_session_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    dataset = Store(spark, str(tmp_path)).clean
    with dataset.stage.rebuilding():
        for day in (10, 20):
            trips = [trip(f"2020-{month:02}-{day}") for month in range(1, 13)]
            dataset.table.append(raw_frame(spark, trips))
    monkeypatch.setattr("cabcarbon.sizing.TASK_BYTES", 4096)
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        compact(dataset)
    task_ids = [
        re.search(r"part-(\d+)", path)[1] for path in dataset.read().inputFiles()
    ]
    assert (dataset.read().count(), len(task_ids)) == (24, 12)
    assert len(set(task_ids)) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("tasks_per_wave", [1, 128])
def test_compaction_packs_files_without_shuffling_trips(
    spark, tmp_path, monkeypatch, tasks_per_wave
):
    monkeypatch.setattr(
        "cabcarbon.jobs.compact.TASKS_PER_WAVE", tasks_per_wave, raising=False
    )
    dataset = Store(spark, str(tmp_path)).clean
    months = [1] * 10 + [2] * 700 + [3] * 200 + [4]
    with dataset.stage.rebuilding():
        for day in (10, 15, 20):
            dataset.table.append(
                raw_frame(spark, [trip(f"2020-0{month}-{day}") for month in months])
            )
    expected_rows = dataset.read().toArrow()
    shuffle_stages = measure_shuffles(
        spark, lambda: compact(dataset, max_file_rows=300)
    )
    assert sum(stage.rows for stage in shuffle_stages) < len(expected_rows) / 10
    assert_same_rows(dataset.read(), expected_rows)
    assert [
        file_count for *_, file_count in collect_rows(count_data_files(dataset.table))
    ] == [1, 7, 2, 1]
    assert compact(dataset, max_file_rows=300) == set()


def test_compaction_recovers_from_unpartitioned_staging_copy(spark, scattered):
    table = scattered.table
    expected_rows = scattered.read().toArrow()
    table.read().write.parquet(f"{table.path}/_compacting/rows")
    with pytest.raises(InterruptedError), scattered.stage.rearranging():
        table.empty_partition("yellow", 2020, date(2020, 3, 1))
        die()
    assert compact(scattered) == set()
    assert_same_rows(scattered.read(), expected_rows)
