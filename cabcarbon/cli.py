"""The command line: every job, stream and query, with its input and output locations."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, CleaningLimits, Fleet, Period, Settings
from cabcarbon.jobs.clean import run_cleaning, run_quarantine
from cabcarbon.jobs.compact import MAX_FILE_ROWS, compact
from cabcarbon.jobs.enrich import enrich_unfinished_months, run_enrichment, run_staging
from cabcarbon.jobs.findings import log_rows
from cabcarbon.jobs.load import load_factor_editions, run_load
from cabcarbon.jobs.merge import merge_delivery
from cabcarbon.jobs.reissue import apply_reissues
from cabcarbon.jobs.report import run_reports
from cabcarbon.jobs.restate import restate_emissions
from cabcarbon.jobs.stages import STAGES, reconcile_stages, run_stages
from cabcarbon.operators.normalize import MissingColumnError
from cabcarbon.plans.catalog import QUERIES
from cabcarbon.session import build_session
from cabcarbon.sources.factor_csv import BadFactorError, read_factors
from cabcarbon.sources.keyed_table import KeyedTable
from cabcarbon.sources.landing import LandingFolder
from cabcarbon.sources.source_folder import SourceFolder
from cabcarbon.sources.stage import StageNotReadyError
from cabcarbon.sources.store import Store
from cabcarbon.streaming import ingest, monitors, totals, zones
from cabcarbon.streaming.feed import TripFeed

log = logging.getLogger(__name__)

RAW_STREAMS = {
    "load": ingest.load_arriving_trips,
    "file-checks": monitors.track_file_quality,
}
CO2_STREAMS = {
    "enrich": ingest.enrich_arriving_trips,
    "monthly-totals": totals.track_monthly_totals,
    "bucket-means": totals.track_bucket_means,
    "largest-trips": monitors.track_largest_trips,
    "hotspots": zones.track_hotspots,
    "spells": zones.track_spells,
}


class Commands:
    """One method per command. A method returns False if the data failed a check."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.settings = Settings(
            fleets=tuple(options.fleet or DEFAULTS.fleets),
            period=Period(*options.years),
            limits=CleaningLimits(options.max_miles, options.max_seconds),
            default_grams_per_mile=options.default_factor,
            store_dir=getattr(options, "store", None),
        )

    @property
    def store(self) -> Store:
        return Store(self.spark, self.options.store, self.settings)

    @property
    def source(self) -> SourceFolder | LandingFolder:
        if self.options.landing:
            return LandingFolder(self.spark, self.options.landing, self.settings)
        return SourceFolder(self.spark, self.options.source, self.settings)

    def run(self) -> bool:
        """Run the stages from load to report, skipping those that are up to date."""
        run_stages(self.source, self.store, self.options.until, self.options.refresh)
        if self.options.until != STAGES[-1]:
            return True
        fleets = log_rows(log, "Reconciled", reconcile_stages(self.store))
        return all(fleet.checks_passed for fleet in fleets)

    def load(self) -> None:
        """Replace the stored factor lookup and raw trips, merged and streamed ones included."""
        run_load(self.source, self.store, self.options.keep_reissues)

    def clean(self) -> bool:
        """Replace the stored clean trips and check them."""
        return all(run_cleaning(self.store).passed.values())

    def enrich(self) -> None:
        """Replace the stored enriched trips."""
        run_enrichment(self.store)

    def report(self) -> None:
        """Write the CSV reports."""
        run_reports(self.store)

    def staging(self) -> bool:
        """Replace the staging trips, which use mean factors, and check them for nulls."""
        return all(check.passed for check in run_staging(self.store))

    def quarantine(self) -> None:
        """Store the rejected raw records by reason, and the accepted trips apart."""
        run_quarantine(self.store)

    def resume(self) -> None:
        """Enrich only the months that are not completely stored."""
        enrich_unfinished_months(self.store, self.options.before)

    def merge(self) -> None:
        """Add a delivery's new trips to the stored clean trips."""
        merge_delivery(self.store, self.source.raw_trips(), self.options.delivery)

    def reissue(self) -> None:
        """Put corrected files in place of their originals and rebuild the months they touch."""
        if self.options.landing:
            revision = F.lit(self.options.revision).cast("bigint")
            apply_reissues(
                self.store, self.source.raw_trips().withColumn("revision", revision)
            )
        else:
            apply_reissues(self.store, self.source.reissued_trips())

    def editions(self) -> bool:
        """Store dated factor CSV files, refusing those with a factor that is no number."""
        return not load_factor_editions(dict(self.options.files), self.store)

    def restate(self) -> None:
        """Restate the stored trips with the latest stored factor edition."""
        log_rows(
            log, "Restated", restate_emissions(self.store, self.store.editions.read())
        )

    def compact(self) -> None:
        """Put each month of the clean and enriched trips into the fewest files."""
        store = self.store
        for trips in (store.clean, store.enriched):
            if trips.stage.exists():
                compact(trips, self.options.max_file_rows)

    def stream(self) -> None:
        """Keep a table current while trip files land."""
        options = self.options
        feed = TripFeed(
            self.spark,
            options.feed,
            self.settings,
            options.files_per_batch,
            options.poll_every,
        )
        if options.job in RAW_STREAMS:
            RAW_STREAMS[options.job](feed, options.store)
        else:
            lookup = (
                read_factors(self.spark, options.factors) if options.factors else None
            )
            CO2_STREAMS[options.job](feed, lookup, options.store)

    def query(self) -> None:
        """Run a ready-made query, and show its first rows or write all of them."""
        self._deliver(
            QUERIES[self.options.name](self.spark, self.options.source, self.settings)
        )

    def show(self) -> None:
        """Show or write the current rows of a table that is updated by key, such as a stream's."""
        self._deliver(KeyedTable.open(self.spark, self.options.table).read())

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)


def _fleet(text: str) -> Fleet:
    return Fleet(*text.split(":"))


def _edition(text: str) -> tuple[date, str]:
    day, path = text.split("=", 1)
    return date.fromisoformat(day), path


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("settings").add_argument
    years = [DEFAULTS.period.first_year, DEFAULTS.period.last_year]
    add(
        "--fleet",
        type=_fleet,
        action="append",
        metavar="NAME:PREFIX",
        help="such as yellow:tpep",
    )
    add("--years", type=int, nargs=2, default=years, metavar=("FIRST", "LAST"))
    add("--max-miles", type=float, default=DEFAULTS.limits.max_miles)
    add("--max-seconds", type=int, default=DEFAULTS.limits.max_seconds)
    add(
        "--default-factor",
        type=float,
        default=DEFAULTS.default_grams_per_mile,
        metavar="GRAMS",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabcarbon", description="The CO2 of taxi trips."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    settings = _build_settings_parser()

    def command(action: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, parents=[settings]
        )
        added.set_defaults(action=action)
        return added

    def job(action: Callable, reads_source: bool = False) -> Callable:
        added = command(action)
        added.add_argument(
            "--store", required=True, help="the folder of the stage tables"
        )
        if reads_source:
            either = added.add_mutually_exclusive_group(required=True)
            either.add_argument("--source", help="a folder of source tables")
            either.add_argument(
                "--landing", help="a folder of <fleet>/<year>/*.parquet files"
            )
        return added.add_argument

    add = job(Commands.run, reads_source=True)
    add("--until", choices=STAGES, default=STAGES[-1], help="the last stage to run")
    add(
        "--refresh", action="store_true", help="also run the stages that are up to date"
    )
    job(Commands.load, reads_source=True)(
        "--keep-reissues",
        action="store_true",
        help="let corrected files outlive the load",
    )
    for name in ("clean", "enrich", "report", "staging", "quarantine", "restate"):
        job(getattr(Commands, name))
    job(Commands.resume)(
        "--before", type=date.fromisoformat, help="leave later months undone"
    )
    job(Commands.merge, reads_source=True)(
        "--delivery", type=int, required=True, metavar="NUMBER"
    )
    job(Commands.reissue, reads_source=True)(
        "--revision",
        type=int,
        default=1,
        help="the revision of the files under --landing",
    )
    job(Commands.editions)("files", type=_edition, nargs="+", metavar="DATE=CSV")
    job(Commands.compact)("--max-file-rows", type=int, default=MAX_FILE_ROWS)

    add = command(Commands.stream).add_argument
    add("job", choices=[*RAW_STREAMS, *CO2_STREAMS])
    add(
        "--feed",
        required=True,
        help="the folder in which <fleet>/<year>/*.parquet files land",
    )
    add("--store", "--output", required=True, help="the folder of the stage tables")
    add("--factors", help="a factor lookup as a CSV file, in place of the store's")
    add("--files-per-batch", type=int, default=TripFeed.files_per_batch)
    add("--poll-every", metavar="INTERVAL", help="keep running, such as '5 minutes'")

    add = command(Commands.query).add_argument
    add("name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s")
    add("--source", required=True, help="a folder of source tables")
    add("--store", help="read the stages that are current in this store")
    add("--output", help="a new folder to write the result to as Parquet")

    add = command(Commands.show).add_argument
    add("table", help="the folder of the table, such as <store>/monthly_totals")
    add("--output", help="a new folder to write the rows to as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. The exit status is 1 if data failed a check, and 2 if input is unusable."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabcarbon").setLevel(logging.INFO)
    try:
        passed = options.action(Commands(spark or build_session(), options))
    except (
        BadFactorError,
        FileNotFoundError,
        MissingColumnError,
        StageNotReadyError,
    ) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 2
    return 1 if passed is False else 0
