"""Reports stored as single, sorted CSV files with a header, for manual review and spreadsheets."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.schemas import Schema
from cabcarbon.sources.factor_csv import read_csv_lines
from cabcarbon.sources.filesystem import FileSystem

log = logging.getLogger(__name__)


def write_report(
    report: DataFrame, order_by: Sequence[Column | str], report_dir: str, name: str
) -> bool:
    """Overwrite ``<report_dir>/<name>.csv`` unless the report is empty. Return True if written.

    A single task writes the file, so use this only for small aggregates by fleet and period.
    """
    fs = FileSystem(report.sparkSession, report_dir)
    string_columns = [F.col(column).cast("string") for column in report.columns]
    sorted_df = (
        report.repartition(1).sortWithinPartitions(*order_by).select(*string_columns)
    )
    with fs.staging_folder(report_dir) as staging_dir:
        sorted_df.write.csv(
            f"{staging_dir}/{name}", header=True, escape='"', compression="none"
        )
        text = "".join(map(fs.read_text, fs.files(staging_dir, f"{name}/part-*")))
    if len(text.splitlines()) <= 1:
        log.warning("The report %s is empty and was not written", name)
        return False
    fs.write_text(f"{report_dir}/{name}.csv", text)
    return True


def read_report(
    spark: SparkSession, report_dir: str, name: str, schema: Schema
) -> DataFrame:
    """Read a report, cast it to ``schema`` and add ``line_no``. Missing columns are null."""
    raw_df = read_csv_lines(spark, f"{report_dir}/{name}.csv")
    typed_columns = [
        (F.col(column) if column in raw_df.columns else F.lit(None))
        .cast(dtype)
        .alias(column)
        for column, dtype in schema.items()
    ]
    return raw_df.select("line_no", *typed_columns)
