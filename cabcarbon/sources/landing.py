"""Readers for monthly trip files in the landing zone: ``<fleet>/<year>/<name>.parquet``.

Column order, names and types have drifted over the years. Spark cannot read a column as an
integer from one file and as a double from the next, so files are grouped by the schema of the
relevant columns in their Parquet footers, and each group is scanned separately.

A large month may be a directory of part files under the same name. The parts share a schema, so
only one footer is read per delivery, regardless of its size.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, Fleet, Settings
from cabcarbon.operators.frames import empty_frame, stack
from cabcarbon.operators.normalize import (
    normalize_trips,
    require_trip_times,
    source_columns,
)
from cabcarbon.schemas import LOADED_TRIP_SCHEMA
from cabcarbon.session import parallel_map
from cabcarbon.sources.factor_csv import read_factors
from cabcarbon.sources.filesystem import FileSystem, escape_glob

log = logging.getLogger(__name__)

FACTORS_FILE = "vehicle_emissions.csv"
FOOTER_READERS = 16
LINEAGE_COLUMNS = ["file_id", "file_name", "folder_year"]


class Delivery(NamedTuple):
    """Input paths for a published file: the file, its directory of parts, or a subset of parts.

    ``name`` is ``<fleet>/<year>/<name>.parquet``; ``sample`` is the file used to infer the schema.
    """

    name: str
    paths: Sequence[str]
    sample: str


class Layout(NamedTuple):
    """Grouping key for deliveries that can be read in a single scan."""

    columns: frozenset[str]
    is_folder: bool


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory with every fleet's monthly files and the emission factor lookup CSV."""

    spark: SparkSession
    path: str
    settings: Settings = DEFAULTS

    def raw_trips(self) -> DataFrame:
        """Read raw trips from the configured period's year directories via ``read_deliveries``."""
        deliveries = [
            delivery
            for fleet in self.settings.fleets
            for delivery in self._deliveries(fleet)
        ]
        return read_deliveries(
            self.spark, deliveries, self.settings, require_times=True
        )

    def factors(self) -> DataFrame:
        return read_factors(self.spark, f"{self.path}/{FACTORS_FILE}")

    def _deliveries(self, fleet: Fleet) -> list[Delivery]:
        fs = FileSystem(self.spark, self.path)
        years = ",".join(map(str, self.settings.period.years))
        glob_args = f"{self.path}/{fleet.name}", f"{{{years}}}/*.parquet"
        samples = {path: path for path in fs.files(*glob_args)}
        for directory in fs.folders(*glob_args):
            if part_file := fs.first_file(directory, "[^_.]*"):
                samples[directory] = part_file
        if not samples:
            log.warning("No files for the %s fleet under %s", fleet.name, self.path)
        return [
            Delivery("/".join(path.split("/")[-3:]), [path], samples[path])
            for path in samples
        ]


def read_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    settings: Settings = DEFAULTS,
    require_times: bool = False,
    own_file_ids: bool = False,
) -> DataFrame:
    """Read deliveries as raw trips, with ``file_id``, ``file_name`` and ``folder_year``.

    Args:
        require_times: Fail if the pickup or dropoff column is missing from all of a fleet's files.
        own_file_ids: Preserve existing ``file_id`` values in the source records.
    """
    scans = [empty_frame(spark, LOADED_TRIP_SCHEMA)]
    for fleet in settings.fleets:
        selected_columns = [
            *source_columns(fleet).values(),
            *["file_id"] * own_file_ids,
        ]
        fleet_deliveries = [
            delivery
            for delivery in deliveries
            if delivery.name.startswith(f"{fleet.name}/")
        ]
        layout_dfs = _scan_by_layout(spark, fleet_deliveries, set(selected_columns))
        if layout_dfs and require_times:
            require_trip_times(
                [name for df in layout_dfs for name in df.columns], fleet
            )
        scans += [normalize_trips(df, fleet, LINEAGE_COLUMNS) for df in layout_dfs]
    return stack(scans)


def file_id(delivery_name: Column) -> Column:
    """Hash a file's fleet, year and name, so a corrected file gets the same ID as the original."""
    return F.xxhash64(delivery_name)


def _scan_by_layout(
    spark: SparkSession, deliveries: Sequence[Delivery], selected_columns: set[str]
) -> list[DataFrame]:
    if not deliveries:
        return []
    samples = [delivery.sample for delivery in deliveries]
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        footers = pool.map(FileSystem(spark, samples[0]).parquet_columns, samples)
    paths_by_layout = defaultdict(list)
    names_by_layout = defaultdict(set)
    for (name, paths, sample), columns in zip(deliveries, footers):
        declarations = frozenset(
            text for text in columns if selected_columns & set(text.lower().split())
        )
        layout = Layout(declarations, is_folder=not sample.endswith(name))
        paths_by_layout[layout] += paths
        names_by_layout[layout].add(name)

    def read_layout(layout: Layout) -> DataFrame:
        df = spark.read.parquet(*map(escape_glob, paths_by_layout[layout]))
        first_name, *other_names = names_by_layout[layout]
        name = _delivery_name(layout.is_folder) if other_names else F.lit(first_name)
        source_id_columns = (
            {"file_id"} & selected_columns & {column.lower() for column in df.columns}
        )
        # Avoid split_part, which would compile a regex for every row.
        year = F.substring_index(F.substring_index(name, "/", 2), "/", -1).cast("int")
        lineage_exprs = [
            F.coalesce(*source_id_columns, file_id(name)),
            F.substring_index(name, "/", -1),
            year,
        ]
        return df.withColumns(dict(zip(LINEAGE_COLUMNS, lineage_exprs)))

    return parallel_map(spark, read_layout, paths_by_layout)


def _delivery_name(is_folder: bool) -> Column:
    """Extract the delivery name from the file path. Runs per row, so URL-decodes only if needed."""
    encoded = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -3 - is_folder), "/", 3
    )
    # A plus sign is literal in a path, but url_decode would turn it into a space.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
