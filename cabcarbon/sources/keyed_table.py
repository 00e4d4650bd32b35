"""Upserts on plain Parquet, for aggregates updated by late-arriving and corrected trips."""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators.frames import empty_frame
from cabcarbon.schemas import Schema, to_ddl
from cabcarbon.sources.filesystem import FileSystem, escape_glob
from cabcarbon.sources.tables import Table

# After this many changes to a partition, the next upsert compacts it to bound read amplification.
MAX_CHANGES_TO_MERGE = 16

_CHANGE_SCHEMA: Schema = {"deleted": "boolean", "change_no": "bigint"}
_WRITTEN, _WHOLE = "_SUCCESS", "_WHOLE"
_METADATA_FILE = "_table.json"


class KeyedTable:
    """A merge-on-read table that supports inserts, updates and deletes by key.

    Parquet files are immutable, and overwriting a table with data derived from it loses the table
    if the job fails midway. Each numbered change therefore writes its rows to its own directory,
    and readers take the latest row per key. Retrying a change overwrites only that directory.

    To partition a large table, set ``section`` to a key column of plain strings. Each partition
    has its own directories and is read and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        max_changes_to_merge: int = MAX_CHANGES_TO_MERGE,
        section: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.section = section
        self._max_changes_to_merge = max_changes_to_merge
        self._storage = FileSystem(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using the schema and keys in its metadata file."""
        metadata_json = FileSystem(spark, path).read_text(f"{path}/{_METADATA_FILE}")
        return cls(spark, path, **json.loads(metadata_json))

    def next_change_no(self) -> int:
        return max(self._written(), default=-1) + 1

    def read(
        self, before: int | None = None, sections: Collection[str] | None = None
    ) -> DataFrame:
        """Return the latest row per key, excluding deleted keys.

        Args:
            before: Read only changes with a lower number than this. Defaults to all changes.
            sections: Partition values to read. Defaults to all partitions.
        """
        dirs_by_partition = self._folders_to_merge(before)
        partition_dirs = [
            dirs_by_partition[name]
            for name in dirs_by_partition
            if sections is None or name in sections
        ]
        history = self._history(partition_dirs)
        latest_df = (
            self._latest(history)
            if any(len(dirs) > 1 for dirs in partition_dirs)
            else history
        )
        return latest_df.filter(~F.col("deleted")).select(*self.schema)

    def empty(self) -> None:
        """Truncate the table, removing all rows and change history."""
        Table(
            self.spark, self.path, self.schema | _CHANGE_SCHEMA, ["change_no"]
        ).empty()

    def replace(self, df: DataFrame) -> None:
        """Truncate the table and write ``df`` as change 0."""
        self.empty()
        self.upsert(df, 0)

    def upsert(self, df: DataFrame, change_no: int) -> None:
        """Upsert one row per key. A row with ``deleted`` set to true is a tombstone for its key."""
        deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        change_df = df.select(*self.schema, deleted.eqNullSafe(True).alias("deleted"))
        prior_dirs = self._folders_to_merge(before=change_no)
        partitions_to_compact = [
            name
            for name in prior_dirs
            if len(prior_dirs[name]) >= self._max_changes_to_merge
        ]
        if partitions_to_compact:
            existing_df = self.read(change_no, partitions_to_compact).selectExpr(
                "*", "false", "0 AS change_no"
            )
            change_df = self._latest(
                change_df.withColumn("change_no", F.lit(1)).union(existing_df)
            )

        if not prior_dirs:
            metadata = {
                "schema": self.schema,
                "keys": self.keys,
                "section": self.section,
            }
            self._storage.write_note(f"{self.path}/{_METADATA_FILE}", metadata)
        writer = change_df.write
        if self.section:
            writer = change_df.hint("rebalance", self.section).write.partitionBy(
                self.section
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/change_no={change_no}", mode="overwrite")
        # A compacted change keeps its own tombstones, so reads are correct even without the marker.
        for name in partitions_to_compact:
            self._storage.write_text(
                f"{self.path}/{self._place(change_no, name)}/{_WHOLE}", ""
            )

    def _place(self, change_no: int | str, section: str) -> str:
        return f"change_no={change_no}" + (
            f"/{self.section}={section}" if self.section else ""
        )

    def _parse_place(self, directory: str) -> tuple[int, str]:
        *_, parent_value, leaf_value = (
            segment.rpartition("=")[2] for segment in directory.split("/")
        )
        return (
            (int(parent_value), leaf_value) if self.section else (int(leaf_value), "")
        )

    def _written(self) -> set[int]:
        markers = self._storage.files(self.path, f"change_no=*/{_WRITTEN}")
        return {int(path.split("/")[-2].removeprefix("change_no=")) for path in markers}

    def _folders_to_merge(self, before: int | None) -> dict[str, list[str]]:
        """Return each partition's committed directories, starting at its latest compaction."""
        pattern = self._place("*", "*")
        committed = self._written()
        compaction_markers = set(self._storage.files(self.path, f"{pattern}/{_WHOLE}"))
        dirs_by_partition = defaultdict(list)
        for directory in sorted(
            self._storage.folders(self.path, pattern), key=self._parse_place
        ):
            change_no, partition = self._parse_place(directory)
            if change_no in committed and (before is None or change_no < before):
                if f"{directory}/{_WHOLE}" in compaction_markers:
                    dirs_by_partition[partition].clear()
                dirs_by_partition[partition].append(directory)
        return dirs_by_partition

    def _history(self, sections: Sequence[list[str]]) -> DataFrame:
        if not sections:
            return empty_frame(self.spark, self.schema | _CHANGE_SCHEMA)
        reader = self.spark.read.schema(to_ddl(self.schema | _CHANGE_SCHEMA)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *[escape_glob(directory) for dirs in sections for directory in dirs]
        )

    def _latest(self, history: DataFrame) -> DataFrame:
        value_columns = [
            name for name in [*self.schema, "deleted"] if name not in self.keys
        ]
        agg_exprs = [F.max_by(name, "change_no").alias(name) for name in value_columns]
        return history.groupBy(*self.keys).agg(*agg_exprs)
