"""Streaming source for trip files in a landing directory, with a micro-batch runner."""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.sources.filesystem import FileSystem, escape_glob
from cabcarbon.sources.landing import Delivery, read_deliveries

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class TripFeed:
    """A stream of files from a ``LandingFolder``, selected by the same rules as a batch load.

    Streaming records directly would require a fixed schema, but column types vary between files.
    The feed streams paths instead, and each micro-batch reads files by layout into the raw schema.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        poll_every: Trigger interval, such as ``"5 minutes"``. If set, jobs run until stopped.
            Otherwise, a job processes the available files and returns.
        own_file_ids: Preserve any existing ``file_id``, such as those in an exported table.
    """

    spark: SparkSession
    path: str
    settings: Settings = DEFAULTS
    files_per_batch: int = 1000
    poll_every: str | None = None
    own_file_ids: bool = False

    @cached_property
    def name(self) -> str:
        """A hash of the source path that namespaces this feed's checkpoints and batches."""
        return hashlib.sha256(self._root.encode()).hexdigest()[:12]

    @cached_property
    def _root(self) -> str:
        return FileSystem(self.spark, self.path).full_name(self.path)

    def raw_trips(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return read_deliveries(
            self.spark, deliveries, self.settings, own_file_ids=self.own_file_ids
        )

    def progress_in(self, table_path: str) -> str:
        """Return the checkpoint location, nested in the table so that an overwrite resets it."""
        return f"{table_path}/_feeds/{self.name}"

    def run(
        self, batch_handler: Callable[[list[Delivery], int], None], table_path: str
    ) -> None:
        """Call the handler with each micro-batch's files and batch ID. Retries reuse the ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if deliveries := self._deliveries(path for (path,) in batch_df.collect()):
                batch_handler(deliveries, batch_id)

        FileSystem(self.spark, self.path).make_folder(self.path)
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest file.
        paths_df = (
            reader.option("maxFileAge", "36500d")
            .load(escape_glob(self.path))
            .select("path")
        )
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = paths_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=self.progress_in(table_path))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        log.info("The stream into %s has caught up", table_path)

    def _deliveries(self, paths: Iterable[str]) -> list[Delivery]:
        fleets = "|".join(map(re.escape, self.settings.fleet_names))
        years = "|".join(map(str, self.settings.period.years))
        pattern = rf"{re.escape(self._root)}/((?:{fleets})/(?:{years})/[^/]*\.parquet)(?:/[^/]+)?"
        files_by_delivery = defaultdict(list)
        for path in sorted(paths):
            if match := re.fullmatch(pattern, path):
                files_by_delivery[match[1]].append(path)
        return [
            Delivery(name, files, files[0]) for name, files in files_by_delivery.items()
        ]
