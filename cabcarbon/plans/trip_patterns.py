"""Queries that break down trip CO2 by location, occupancy and distance."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analysis import distributions, geography
from cabcarbon.analysis.pooling import summarize_poolable_by_month
from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.plans.trip_data import STAGES_SQL, TRIP_KEY_SQL, TripData


def co2_by_pickup_zone(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each fleet's pickup zones by total trip CO2."""
    data = TripData(spark, source_dir, settings)
    return geography.rank_pickup_zones(data.reportable(), data.source.zones())


CO2_BY_PICKUP_ZONE_SQL = f"""{STAGES_SQL}
SELECT *, total_co2_kg / nullif(sum(total_co2_kg) OVER (PARTITION BY taxi_type), 0) AS co2_share,
    row_number() OVER (
        PARTITION BY taxi_type ORDER BY round(total_co2_kg, 6) DESC, pu_location_id NULLS LAST
    )::INTEGER AS zone_rank
FROM (
    SELECT taxi_type, pu_location_id, borough, zone_name, count(*) AS trips,
        sum(trip_co2_kgs) AS total_co2_kg
    FROM trips LEFT JOIN taxi_zones ON location_id = pu_location_id GROUP BY ALL
)"""


def borough_co2_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up CO2 by pickup and dropoff borough, with origin, fleet and citywide totals."""
    data = TripData(spark, source_dir, settings)
    return geography.rollup_by_borough(data.reportable(), data.source.zones())


BOROUGH_CO2_ROLLUP_SQL = f"""{STAGES_SQL},
placed AS (
    SELECT trips.*, coalesce(origin.borough, '(unknown)') AS pu_borough,
        coalesce(target.borough, '(unknown)') AS do_borough
    FROM trips
    LEFT JOIN taxi_zones origin ON origin.location_id = pu_location_id
    LEFT JOIN taxi_zones target ON target.location_id = do_location_id
)
SELECT ['pair', 'origin', 'fleet', 'all']
        [1 + bit_count(grouping(taxi_type, pu_borough, do_borough))] AS grain,
    taxi_type, pu_borough, do_borough, count(*) AS trips, sum(trip_distance) AS total_miles,
    sum(trip_co2_kgs) AS total_co2_kg
FROM placed GROUP BY ROLLUP (taxi_type, pu_borough, do_borough) HAVING count(*) > 0"""


def top_routes_by_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten routes by total CO2 for each fleet and year."""
    return geography.get_top_routes(TripData(spark, source_dir, settings).reportable())


TOP_ROUTES_BY_CO2_SQL = f"""{STAGES_SQL},
routes AS (
    SELECT taxi_type, pickup_year, pu_location_id, do_location_id, count(*) AS trips,
        sum(trip_co2_kgs) AS total_co2_kg
    FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL
)
SELECT taxi_type, pickup_year,
    row_number() OVER (
        PARTITION BY taxi_type, pickup_year
        ORDER BY round(total_co2_kg, 6) DESC, pu_location_id, do_location_id
    )::INTEGER AS route_rank,
    pu_location_id, do_location_id, trips, total_co2_kg
FROM routes QUALIFY route_rank <= 10"""


def route_detour_co2(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trips longer than twice their route's median distance, with their excess CO2."""
    return geography.find_detours(TripData(spark, source_dir, settings).reportable())


ROUTE_DETOUR_CO2_SQL = f"""{STAGES_SQL}
SELECT {TRIP_KEY_SQL}, trip_co2_kgs, usual_miles,
    trip_co2_kgs * (1 - usual_miles / trip_distance) AS excess_co2_kg
FROM trips JOIN (
    SELECT pu_location_id, do_location_id, median(trip_distance) AS usual_miles
    FROM trips GROUP BY ALL HAVING count(*) >= 5
) USING (pu_location_id, do_location_id)
WHERE round(trip_distance / usual_miles, 6) > 2"""


def poolable_trips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and CO2 of trips that could have shared a cab, per fleet and month."""
    return summarize_poolable_by_month(
        TripData(spark, source_dir, settings).reportable()
    )


POOLABLE_TRIPS_SQL = f"""{STAGES_SQL},
judged AS (
    SELECT *, EXISTS (
        FROM trips b
        WHERE b.pu_location_id = a.pu_location_id AND b.do_location_id = a.do_location_id
            AND abs(epoch_us(b.pickup_datetime) - epoch_us(a.pickup_datetime)) <= 300000000
            AND least(a.passenger_count, b.passenger_count) >= 1
            AND a.passenger_count + b.passenger_count <= 4
            AND (a.cab_color, a.pickup_datetime, a.dropoff_datetime, a.trip_distance)
                <> (b.cab_color, b.pickup_datetime, b.dropoff_datetime, b.trip_distance)
    ) AS poolable
    FROM trips a
)
SELECT taxi_type, month_start, count(*) AS trips, count(*) FILTER (poolable) AS poolable_trips,
    coalesce(sum(trip_co2_kgs) FILTER (poolable), 0) AS poolable_co2_kg
FROM judged GROUP BY ALL"""


def co2_by_occupancy(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute CO2 per passenger mile and the single-passenger CO2 share, per fleet and year."""
    return distributions.compute_occupancy_metrics(
        TripData(spark, source_dir, settings).reportable()
    )


CO2_BY_OCCUPANCY_SQL = f"""{STAGES_SQL}
SELECT taxi_type, pickup_year, count(*) AS trips,
    sum(passenger_count * trip_distance) AS passenger_miles,
    passenger_miles / sum(trip_distance) AS mean_occupancy,
    1000 * sum(trip_co2_kgs) / passenger_miles AS grams_per_passenger_mile,
    sum(if(passenger_count = 1, trip_co2_kgs, 0)) / nullif(sum(trip_co2_kgs), 0) AS solo_co2_share
FROM trips WHERE passenger_count BETWEEN 1 AND 8 GROUP BY taxi_type, pickup_year"""


def co2_by_distance_band(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each fleet's CO2 by trip distance band."""
    trips = TripData(spark, source_dir, settings).reportable()
    return distributions.aggregate_by_distance_band(trips, settings)


CO2_BY_DISTANCE_BAND_SQL = f"""{STAGES_SQL},
bands AS (
    SELECT fleets.taxi_type, from_miles, to_miles, count(trip_co2_kgs) AS trips,
        coalesce(sum(trip_co2_kgs), 0) AS total_co2_kg
    FROM fleets
    CROSS JOIN (VALUES (0, 1), (1, 2), (2, 5), (5, 10), (10, 20), (20, 50), (50, 100))
        edges(from_miles, to_miles)
    LEFT JOIN trips ON trips.taxi_type = fleets.taxi_type
        AND trip_distance > from_miles AND trip_distance <= to_miles
    GROUP BY ALL
)
SELECT *, sum(total_co2_kg) OVER (PARTITION BY taxi_type ORDER BY from_miles)
    / nullif(sum(total_co2_kg) OVER (PARTITION BY taxi_type), 0) AS cumulative_co2_share
FROM bands"""


def co2_concentration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact CO2 share of each fleet's highest-emitting 1 to 100 percent of trips."""
    return distributions.compute_co2_concentration(
        TripData(spark, source_dir, settings).reportable()
    )


CO2_CONCENTRATION_SQL = f"""{STAGES_SQL},
ranked AS (
    SELECT taxi_type, row_number() OVER heavier AS trips, trip_co2_kgs AS cutoff_co2_kg,
        sum(trip_co2_kgs) OVER heavier AS total_co2_kg
    FROM trips
    WINDOW heavier AS (PARTITION BY taxi_type ORDER BY trip_co2_kgs DESC ROWS UNBOUNDED PRECEDING)
),
wanted AS (
    SELECT taxi_type, range::INTEGER AS top_percent, (n * range + 99) // 100 AS trips, fleet_co2
    FROM (SELECT taxi_type, count(*) AS n, sum(trip_co2_kgs) AS fleet_co2 FROM trips GROUP BY ALL),
        range(1, 101)
)
SELECT taxi_type, top_percent, trips, cutoff_co2_kg, total_co2_kg,
    total_co2_kg / nullif(fleet_co2, 0) AS co2_share
FROM wanted JOIN ranked USING (taxi_type, trips)"""
