"""Readers for emission factor CSV files. Columns are resolved by header name, in any order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.operators.factors import GRAMS, is_invalid_factor, parse_factors
from cabcarbon.operators.normalize import require_columns
from cabcarbon.schemas import FACTOR_SCHEMA
from cabcarbon.sources.filesystem import FileSystem, escape_glob


class BadFactorError(ValueError):
    """Raised when a lookup table contains a non-numeric emission factor."""


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one small CSV file as string columns, adding a 1-based ``line_no`` to each data row.

    No schema is passed to the reader because it would bind columns by position instead of name.
    """
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    raw_df = spark.read.csv(escape_glob(path), header=True, multiLine=True, escape='"')
    # Spark never splits a file in multiLine mode, so the IDs increase in line order.
    indexed_df = raw_df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_position": F.monotonically_increasing_id(),
        }
    )
    line_no = F.row_number().over(Window.partitionBy("_file").orderBy("_position"))
    return indexed_df.withColumn("line_no", line_no).drop("_file", "_position")


def read_factor_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no``, ``vehicle_type`` and the unvalidated factor string for each row."""
    raw_df = read_csv_lines(spark, path)
    require_columns(raw_df.columns, FACTOR_SCHEMA, path)
    return raw_df.select("line_no", *FACTOR_SCHEMA)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed lookup table from CSV, rejecting the file if any factor is non-numeric."""
    raw_df = read_factor_lines(spark, path)
    invalid_row = raw_df.filter(is_invalid_factor(F.col(GRAMS))).first()
    if invalid_row:
        raise BadFactorError(
            f"{path}, data line {invalid_row.line_no}: {invalid_row[GRAMS]!r} is no number"
        )
    return parse_factors(raw_df).select(*FACTOR_SCHEMA)
