"""Load job: ingest raw trip records and emission factors into the store."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabcarbon.jobs.findings import log_rows
from cabcarbon.operators import checks
from cabcarbon.operators.factors import parse_factors, rejected_editions
from cabcarbon.operators.frames import empty_frame, stack, values_frame
from cabcarbon.operators.reissues import ORIGINAL_REVISION
from cabcarbon.schemas import FACTOR_SCHEMA
from cabcarbon.session import cached, parallel_map, materialize, run_concurrently
from cabcarbon.sources.factor_csv import read_factor_lines
from cabcarbon.sources.store import Store

log = logging.getLogger(__name__)


class TripSource(Protocol):
    """Input to the load job: a ``SourceFolder`` of tables or a ``LandingFolder`` of files."""

    def raw_trips(self) -> DataFrame: ...

    def factors(self) -> DataFrame: ...


@dataclass(frozen=True)
class LoadSummary:
    lookup_rows: int
    profile: list[Row]


def load_raw_trips(
    source: TripSource, store: Store, keep_reissues: bool = False
) -> None:
    """Overwrite the raw table with the source records, without filtering or shuffling.

    Records added by merges, streams and reissues are also removed, so the next cleaning run sees
    only the source. With ``keep_reissues``, corrected files continue to supersede their originals.
    """
    records = source.raw_trips()
    later_files = store.later_files
    with store.raw.stage.rebuilding():
        store.raw.table.replace(records)
        if keep_reissues and later_files.stage.exists():
            later_files.replace(
                materialize(
                    later_files.read().filter(F.col("revision") > ORIGINAL_REVISION)
                )
            )
        elif later_files.stage.exists():
            later_files.replace(empty_frame(store.spark, later_files.table.schema))


def run_load(
    source: TripSource, store: Store, keep_reissues: bool = False
) -> LoadSummary:
    """Overwrite the factor lookup and raw trips, then profile the loaded data.

    A missing lookup or timestamp column is detected before the store is modified.
    """
    factors = source.factors()
    load_raw_trips(source, store, keep_reissues)

    def load_lookup() -> int:
        store.factors.replace(factors)
        return store.factors.read().count()

    def profile_raw_trips() -> list[Row]:
        return log_rows(
            log, "Raw trips", checks.profile(store.raw.read(), store.settings)
        )

    summary = LoadSummary(
        *run_concurrently(store.spark, load_lookup, profile_raw_trips)
    )
    log.info("Loaded %d emission factors", summary.lookup_rows)
    return summary


def load_factor_editions(files: Mapping[date, str], store: Store) -> list[date]:
    """Load dated emission factor CSV files, overwriting any edition with the same date.

    A file with a non-numeric factor is rejected entirely, while the other files still load. Any
    stored edition with that date is deleted, so a date is never both accepted and rejected.

    Returns:
        The edition dates of the rejected files.
    """
    if not files:
        return []

    def read_edition(edition_date: date) -> DataFrame:
        lines = read_factor_lines(store.spark, files[edition_date])
        return lines.withColumn("edition_date", F.lit(edition_date))

    def collect_dates(lines: DataFrame) -> set[date]:
        return {
            row.edition_date
            for row in lines.select("edition_date").distinct().collect()
        }

    with cached(stack(parallel_map(store.spark, read_edition, files))) as lines:
        rejected_dates = sorted(collect_dates(rejected_editions(lines)))
        accepted = lines.filter(~F.col("edition_date").isin(rejected_dates))
        store.editions.replace_partitions(parse_factors(accepted))
        for edition_date in (files.keys() - collect_dates(accepted)) & collect_dates(
            store.editions.read()
        ):
            store.editions.empty_partition(edition_date)
    for edition_date in rejected_dates:
        log.warning("Refused %s: one of its factors is no number", files[edition_date])
    return rejected_dates


def get_edition_statuses(store: Store, rejected_dates: Sequence[date]) -> DataFrame:
    """Return the stored rows marked ``accepted``, plus a ``rejected`` row per rejected edition."""
    rejected = values_frame(store.spark, "edition_date", rejected_dates, "date")
    dfs_by_status = {"accepted": store.editions.read(), "rejected": rejected}
    editions = stack(
        df.withColumn("status", F.lit(status)) for status, df in dfs_by_status.items()
    )
    return editions.select("edition_date", "status", *FACTOR_SCHEMA)
