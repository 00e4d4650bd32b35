"""Estimate CO2 from empty running (deadheading) between fares, which metered miles exclude.

Records have no vehicle ID, so trips are chained by matching supply to demand in three rounds. First,
each fare is matched to the most recently available cab in its own zone. Unmatched cabs and fares
are then matched the same way at their borough's hub (its busiest zone), and finally at the city's
hub. Arrival times are adjusted for the drive to and from the hub, so a matched cab can always reach
its pickup in time.

Each trip has at most one successor and one predecessor, and a chain approximates a driver's shift.
Chains never cross a shift boundary. Travel to and from the garage is excluded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.analysis.geography import compute_median_route_miles
from cabcarbon.config import DEFAULTS, Settings
from cabcarbon.functions.clock import (
    elapsed_seconds,
    epoch_seconds,
    month_start,
    slot_index,
)
from cabcarbon.functions.emissions import co2_kg
from cabcarbon.functions.numeric import safe_divide
from cabcarbon.functions.trips import pickup_month, taxi_type
from cabcarbon.models.shift_pairs import (
    TRIP_COLUMNS,
    NUM_BUCKETS,
    MATCHING_ROUNDS,
    SHIFT_KEY,
    pair_within_shifts,
)
from cabcarbon.operators.factors import GRAMS, total_factors
from cabcarbon.operators.frames import stack
from cabcarbon.operators.joins import join_lookup
from cabcarbon.session import materialize, snapshot
from cabcarbon.sizing import bounded_tasks

POOL = ["cab_color", "shift", "hub"]
MOMENT = ["second", "is_fare", "lot"]
MONTH = ["cab_color", "month_start"]

# Above this many trips, a fleet's shift is matched across tasks, costing several shuffles per round.
MAX_SHIFT_TRIPS = 500_000


@dataclass(frozen=True)
class ChainingRules:
    """Modelling assumptions for trip chaining.

    Attributes:
        max_idle_seconds: Maximum time a cab waits for a fare, excluding travel to the pickup.
        shift_hours: Length of a shift.
        handover_hour: Hour of the day of one of the shift boundaries.
        cruising_mph: Mean speed of a cab searching for a fare, including stops.
        transit_mph: Speed of a cab driving to another zone, which limits the fares it can reach.
    """

    max_idle_seconds: int = 3600
    shift_hours: int = 12
    handover_hour: int = 5
    cruising_mph: float = 4.0
    transit_mph: float = 25.0

    def shift_of(self, seconds: Column) -> Column:
        """Return the shift index for a time given in epoch seconds."""
        return slot_index(seconds - self.handover_hour * 3600, self.shift_hours * 3600)


def chain_trips(
    clean_trips: DataFrame, zones: DataFrame, rules: ChainingRules = ChainingRules()
) -> DataFrame:
    """Return one row per empty leg, with its ``before`` and ``after`` trips, wait time and miles.

    Leg distance is the shorter of the median route distance and the distance via the hub, but at
    least the distance cruised while waiting. The input is scanned several times.
    """
    route_miles = materialize(
        compute_median_route_miles(clean_trips, 1).toDF(
            "origin", "target", "usual_miles"
        )
    )
    hubs = materialize(distances_to_hubs(clean_trips, zones, route_miles))
    shift = rules.shift_of(epoch_seconds(F.col("pickup_datetime"))).alias("shift")
    trips = clean_trips.filter("dropoff_datetime > pickup_datetime").select(
        "cab_color", shift, *TRIP_COLUMNS
    )
    shift_counts = materialize(trips.groupBy(*SHIFT_KEY).count())
    total_rows, max_shift_rows = (
        shift_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    pairs = []
    if max_shift_rows > MAX_SHIFT_TRIPS:
        large_shifts = shift_counts.filter(F.col("count") > MAX_SHIFT_TRIPS).select(
            *SHIFT_KEY
        )
        pairs.append(
            _pair_large_shifts(
                join_lookup(trips, large_shifts, SHIFT_KEY, "left_semi"), hubs, rules
            )
        )
        trips = join_lookup(trips, large_shifts, SHIFT_KEY, "left_anti")
    pairs.append(
        pair_within_shifts(
            trips, total_rows, hubs, rules.max_idle_seconds, rules.transit_mph
        )
    )

    legs = stack(pairs).selectExpr(
        "*", "before.do_location_id AS origin", "after.pu_location_id AS target"
    )
    wait_seconds = elapsed_seconds(
        F.col("before.dropoff_datetime"), F.col("after.pickup_datetime")
    )
    miles = F.greatest(
        F.least("usual_miles", "miles_by_hub"), wait_seconds / 3600 * rules.cruising_mph
    )
    return join_lookup(legs, route_miles, ["origin", "target"], "left").select(
        "cab_color",
        "before",
        "after",
        wait_seconds.alias("wait_seconds"),
        miles.alias("empty_miles"),
    )


def distances_to_hubs(
    clean_trips: DataFrame, zones: DataFrame, route_miles: DataFrame
) -> DataFrame:
    """Return the ``hub`` and typical distance to it (``hub_miles``) per ``round`` and ``zone``.

    A zone with no trips to or from the hub becomes its own hub. Unknown locations are excluded.
    """
    pickup_counts = clean_trips.groupBy(F.col("pu_location_id").alias("zone")).count()
    known_zones = zones.filter(F.isnotnull("service_zone")).withColumnRenamed(
        "location_id", "zone"
    )

    def get_busiest_zone(*partition_cols: Column | str) -> Column:
        return F.first("zone").over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("count"), "zone")
        )

    zone = F.col("zone")
    hub_exprs = [
        zone,
        get_busiest_zone("borough", F.when(F.isnull("borough"), zone)),
        get_busiest_zone(zone.isNull()),
    ]
    zone_hubs = known_zones.join(pickup_counts, "zone", "left").select(
        zone.alias("place"),
        *[hub.alias(name) for name, hub in zip(MATCHING_ROUNDS, hub_exprs)],
    )
    both_directions = stack(
        [
            route_miles.toDF("zone", "hub", "miles"),
            route_miles.toDF("hub", "zone", "miles"),
        ]
    )
    distances = (
        both_directions.filter("zone != hub")
        .groupBy("zone", "hub")
        .agg(F.avg("miles").alias("miles"))
    )
    return (
        zone_hubs.unpivot("place", list(MATCHING_ROUNDS), "round", "hub")
        .withColumnRenamed("place", "zone")
        .join(distances, ["zone", "hub"], "left")
        .selectExpr(
            "round",
            "zone",
            "if(miles IS NULL, zone, hub) AS hub",
            "zeroifnull(miles) AS hub_miles",
        )
    )


def _pair_large_shifts(
    trips: DataFrame, hubs: DataFrame, rules: ChainingRules
) -> DataFrame:
    """Compute the same pairs as ``pair_within_shifts`` without needing a shift to fit in one task."""
    unmatched = trips.select(
        "cab_color",
        F.struct(*TRIP_COLUMNS).alias("trip"),
        F.explode(F.lit([False, True])).alias("is_fare"),
    )
    pairs = []
    for round_name in MATCHING_ROUNDS:
        round_result = snapshot(
            _match_lifo(
                _hub_arrivals(
                    unmatched, hubs.filter(F.col("round") == round_name), rules
                ),
                rules,
            )
        )
        pairs.append(round_result.filter("is_fare AND partner IS NOT NULL"))
        unmatched = round_result.filter("partner IS NULL").select(*unmatched.columns)
    return stack(pairs).selectExpr(
        "cab_color",
        "partner.trip AS before",
        "trip AS after",
        "partner.hub_miles + hub_miles AS miles_by_hub",
    )


def _hub_arrivals(
    unmatched: DataFrame, hubs: DataFrame, rules: ChainingRules
) -> DataFrame:
    """Compute the hub time (``second``): earliest arrival for cabs, latest departure for fares."""
    trip, is_fare = F.col("trip"), F.col("is_fare")
    zone = F.when(is_fare, trip.pu_location_id).otherwise(trip.do_location_id)
    pickup_epoch = epoch_seconds(trip.pickup_datetime)
    dropoff_epoch = epoch_seconds(trip.dropoff_datetime)
    drive_seconds = F.ceil(F.col("hub_miles") * 3600 / rules.transit_mph)
    return join_lookup(unmatched.withColumn("zone", zone), hubs, ["zone"]).select(
        *unmatched.columns,
        "hub",
        "hub_miles",
        rules.shift_of(pickup_epoch).alias("shift"),
        F.when(is_fare, pickup_epoch - drive_seconds)
        .otherwise(dropoff_epoch + 1 + drive_seconds)
        .alias("second"),
        F.pmod(F.xxhash64(trip), F.lit(NUM_BUCKETS)).alias("lot"),
    )


def _match_lifo(arrivals: DataFrame, rules: ChainingRules) -> DataFrame:
    """Match each fare to the most recently arrived free cab, setting ``partner`` on both rows.

    LIFO matching is equivalent to bracket matching: partners are adjacent at the same stack depth.
    Depths come from counts pre-aggregated by ``MOMENT``, so no task has to sort all rows of a hot
    key, and each depth holds at most one cab and one fare per second. A cab that exceeds the idle
    limit for one fare also exceeds it for later ones, so dropping those pairs afterwards does not
    affect other matches.
    """
    is_fare = F.col("is_fare")
    delta = F.when(is_fare, -1).otherwise(1)
    depth_changes = arrivals.groupBy(*POOL, *MOMENT).agg(F.sum(delta).alias("change"))
    running_depth = F.sum("change").over(Window.partitionBy(*POOL).orderBy(*MOMENT))
    start_depths = depth_changes.select(
        *POOL, *MOMENT, (running_depth - F.col("change")).alias("start")
    )
    row_num = F.row_number().over(Window.partitionBy(*POOL, *MOMENT).orderBy("trip"))
    depth = F.col("start") + delta * row_num + is_fare.cast("int")
    with_depth = arrivals.join(start_depths, [*POOL, *MOMENT]).withColumn(
        "depth", depth
    )

    depth_window = Window.partitionBy(*POOL, "depth").orderBy("second", "is_fare")
    event = F.struct("trip", "second", "hub_miles")
    neighbour = F.when(is_fare, F.lag(event).over(depth_window)).otherwise(
        F.lead(event).over(depth_window)
    )
    within_idle_limit = (
        F.abs(F.col("second") - F.col("neighbour.second")) <= rules.max_idle_seconds
    )
    return with_depth.withColumn("neighbour", neighbour).select(
        "cab_color",
        "trip",
        "is_fare",
        "hub_miles",
        F.when(within_idle_limit, F.col("neighbour")).alias("partner"),
    )


def empty_running_by_month(
    clean_trips: DataFrame,
    zones: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
    rules: ChainingRules = ChainingRules(),
) -> DataFrame:
    """Aggregate trips, shifts started, empty legs, and paid and empty miles and CO2 by fleet and month.

    Each leg is attributed to the month of the pickup that follows it.
    """
    with bounded_tasks(clean_trips):
        trips = snapshot(clean_trips.select("cab_color", *TRIP_COLUMNS))
        legs = chain_trips(trips, zones, rules)
    paid_totals = trips.groupBy("cab_color", pickup_month()).agg(
        F.count("*").alias("trips"), F.sum("trip_distance").alias("paid_miles")
    )
    empty_totals = (
        legs.withColumn("month_start", month_start(F.col("after.pickup_datetime")))
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("empty_legs"), F.sum("empty_miles").alias("empty_miles")
        )
    )
    monthly_totals = paid_totals.join(F.broadcast(empty_totals), MONTH, "left")
    paid_miles = F.col("paid_miles")
    empty_miles = F.col("empty_miles")
    return (
        monthly_totals.fillna(0, ["empty_legs", "empty_miles"])
        .join(F.broadcast(total_factors(lookup, settings)), "cab_color")
        .select(
            taxi_type(),
            "month_start",
            "trips",
            (F.col("trips") - F.col("empty_legs")).alias("shifts"),
            "empty_legs",
            paid_miles,
            empty_miles,
            co2_kg(paid_miles, F.col(GRAMS)).alias("paid_co2_kg"),
            co2_kg(empty_miles, F.col(GRAMS)).alias("empty_co2_kg"),
            safe_divide(empty_miles, paid_miles + empty_miles).alias("empty_share"),
        )
    )
