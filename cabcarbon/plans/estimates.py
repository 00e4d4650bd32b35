"""Approximate queries based on sketches, samples and models."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analysis import sketches
from cabcarbon.analysis.sampling import draw_stratified_sample
from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.models.calendar_effects import calendar_effects
from cabcarbon.models.distance import estimate_distances
from cabcarbon.models.duration import predict_durations
from cabcarbon.models.empty_running import empty_running_by_month
from cabcarbon.models.forecast import forecast_year
from cabcarbon.models.suspects import score_trips
from cabcarbon.models.zone_clusters import cluster_profiles, hourly_profiles
from cabcarbon.plans.trip_data import TripData


def approx_raw_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the raw records in a single pass, using approximate medians."""
    return sketches.compute_approximate_profile(
        TripData(spark, source_dir, settings).raw(), settings
    )


def approx_co2_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate yearly and overall percentiles of CO2 per trip from stored monthly sketches."""
    data = TripData(spark, source_dir, settings)
    sketch_table = data.store.co2_sketches
    if not sketch_table.stage.is_current():
        sketch_table.replace(sketches.build_monthly_co2_sketches(data.reportable()))
    return sketches.estimate_co2_quantiles(sketch_table.read())


def approx_distinct_routes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each fleet's distinct routes by month, year and overall from monthly sketches."""
    data = TripData(spark, source_dir, settings)
    sketch_table = data.store.route_sketches
    if not sketch_table.stage.is_current():
        sketch_table.replace(
            sketches.build_monthly_route_sketches(data.clean_in_period())
        )
    return sketches.estimate_distinct_routes(sketch_table.read(), settings.period)


def approx_busiest_routes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate trip counts for routes with roughly 0.3% or more of a fleet's trips."""
    return sketches.estimate_frequent_routes(
        TripData(spark, source_dir, settings).clean_in_period()
    )


def stratified_trip_sample(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a reproducible 1% sample stratified by fleet and month, with sampling weights."""
    return draw_stratified_sample(
        TripData(spark, source_dir, settings).clean_in_period()
    )


def estimate_missing_distance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute mileage from fare, times and zones for trips rejected for an invalid distance."""
    return estimate_distances(TripData(spark, source_dir, settings).raw(), settings)


def predict_trip_duration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict trip durations for the final year as a baseline for recorded speeds."""
    return predict_durations(
        TripData(spark, source_dir, settings).clean_in_period(), settings
    )


def score_suspect_trips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each clean trip an anomaly score and estimate the resulting CO2 error."""
    data = TripData(spark, source_dir, settings)
    return score_trips(data.clean_in_period(), data.factors(), settings)


def forecast_monthly_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the monthly CO2 forecast per fleet and zone against the final year's actuals."""
    trips = TripData(spark, source_dir, settings).reportable()
    return forecast_year(trips, settings.period.last_year)


def calendar_effects_on_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate hour, weekday, month and year effects on trip CO2, controlling for the others."""
    return calendar_effects(TripData(spark, source_dir, settings).reportable())


def cluster_zones_by_hourly_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group pickup zones into four clusters by their hourly emissions profile."""
    return cluster_profiles(
        hourly_profiles(TripData(spark, source_dir, settings).reportable())
    )


def empty_running_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate shifts and the CO2 from empty running between fares, per fleet and month."""
    data = TripData(spark, source_dir, settings)
    trips = data.clean_in_period()
    zones = data.source.zones()
    return empty_running_by_month(trips, zones, data.factors(), settings)
