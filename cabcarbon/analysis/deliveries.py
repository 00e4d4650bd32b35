"""Data quality audits of source files: duplicates, misdated records, schema drift and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, CleaningLimits, Settings
from cabcarbon.functions.numeric import sum_where
from cabcarbon.functions.trips import is_pickup_in_period, pickup_day
from cabcarbon.operators.cleaning import is_invalid, is_valid
from cabcarbon.operators.frames import explode_days, fleet_frame
from cabcarbon.operators.joins import join_lookup
from cabcarbon.operators.reissues import FILE_KEY
from cabcarbon.schemas import TRIP_KEY


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return each duplicated trip with its number of records, source files and payment types.

    Records are pre-aggregated by file and payment type to avoid skew when a stuck meter sends the
    same trip many times. Distinct counts are then computed only for duplicated trips.
    """
    record_count = F.sum("count").over(Window.partitionBy(*TRIP_KEY))
    return (
        raw.groupBy(*TRIP_KEY, "file_id", "payment_type")
        .count()
        .withColumn("copies", record_count)
        .filter(F.col("copies") > 1)
        .groupBy(*TRIP_KEY, "copies")
        .agg(
            F.count_distinct("file_id").alias("source_files"),
            F.min("file_id").alias("lowest_file_id"),
            F.count_distinct("payment_type").alias("payment_types"),
        )
    )


def audit_files(
    raw: DataFrame, trip_files: DataFrame, limits: CleaningLimits = DEFAULTS.limits
) -> DataFrame:
    """Count misdated, invalid and resent records for every file in ``trip_files`` or ``raw``.

    A record counts as resent if an earlier-arriving file contains the same trip. Files missing
    from ``trip_files`` are treated as arriving last.
    """
    counts_by_trip_and_file = raw.groupBy(*TRIP_KEY, "file_id").count()
    arrivals = trip_files.select(*FILE_KEY, "file_month", "arrived_at")
    arrival_window = Window.partitionBy(*TRIP_KEY).orderBy(
        F.asc_nulls_last("arrived_at"), "file_id"
    )
    conditions = {
        "n_rows": F.lit(True),
        "null_pickups": F.isnull("pickup_datetime"),
        "late_rows": pickup_day() < F.col("file_month"),
        "early_rows": pickup_day() > F.last_day("file_month"),
        "invalid_rows": is_invalid(limits),
        "resent_rows": F.col("arrival_no") > 1,
    }
    counts = (
        join_lookup(counts_by_trip_and_file, arrivals, FILE_KEY, "left")
        .withColumn("arrival_no", F.row_number().over(arrival_window))
        .groupBy(*FILE_KEY)
        .agg(
            *[
                sum_where(condition, F.col("count")).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    manifest = trip_files.select(*FILE_KEY, "file_name", "file_month")
    return manifest.join(counts, FILE_KEY, "full").fillna(0, list(conditions))


def find_column_variants(raw: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Summarize schema drift per fleet: where each column's casing and type vary or it is missing.

    Files are grouped by schema first, so columns are matched once per schema rather than per file.
    """
    coverage_aggs = [
        F.sum("n_files").alias("n_files"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    ]
    month = F.col("file_month")
    file_schemas = (
        trip_files.join(
            raw.groupBy(*FILE_KEY).agg(F.count("*").alias("n_rows")), FILE_KEY, "left"
        )
        .withColumns({"n_files": F.lit(1), "first_month": month, "last_month": month})
        .groupBy("cab_color", "file_columns")
        .agg(*coverage_aggs)
    )
    known_columns = (
        trip_files.select("cab_color", F.inline("file_columns"))
        .groupBy("cab_color")
        .agg(F.collect_set(F.lower("column_name")).alias("known"))
    )
    matches = F.filter(
        "file_columns", lambda c: F.lower(c.column_name) == F.col("source_column")
    )
    variant = F.get(matches, 0)
    return (
        file_schemas.join(known_columns, "cab_color")
        .withColumn("source_column", F.explode("known"))
        .withColumns(
            {"spelled_as": variant.column_name, "stored_type": variant.column_type}
        )
        .groupBy("cab_color", "source_column", "spelled_as", "stored_type")
        .agg(*coverage_aggs)
    )


def find_coverage_gaps(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find each fleet's runs of consecutive days without valid trips, with their raw row counts.

    One valid record covers a day, so there is no need to deduplicate or shuffle individual trips.
    """
    daily_counts = (
        raw.filter(is_pickup_in_period(settings.period))
        .groupBy("cab_color", pickup_day())
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid(settings.limits)).alias("valid"),
        )
    )
    calendar = fleet_frame(raw.sparkSession, settings).select(
        "*", explode_days(settings.period)
    )
    # Gaps and islands: the date minus its row number is constant across consecutive empty days.
    row_number = F.row_number().over(
        Window.partitionBy("cab_color").orderBy("pickup_day")
    )
    return (
        calendar.join(F.broadcast(daily_counts), ["cab_color", "pickup_day"], "left")
        .filter(F.zeroifnull("valid") == 0)
        .withColumn("run", F.date_sub("pickup_day", row_number))
        .groupBy("cab_color", "run")
        .agg(
            F.min("pickup_day").alias("first_day"),
            F.max("pickup_day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.zeroifnull(F.sum("raw_rows")).alias("raw_rows"),
        )
        .drop("run")
    )
