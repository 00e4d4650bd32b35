"""Ride pooling potential: trips on the same route, minutes apart, that could have shared a cab.

Matching pairs are never enumerated, since a hot key such as a stadium exit would produce billions.
Rides are instead bucketed into slots as wide as the maximum wait. A party has a match if and only
if a ride that fits the remaining seats is in the same slot, or the last such ride in the previous
slot or the first in the next slot is within the maximum wait. No sorting is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.clock import MICROS_PER_SECOND, epoch_micros, slot_index
from cabcarbon.functions.numeric import sum_where
from cabcarbon.functions.trips import ROUTE_KEY, has_route, pickup_month
from cabcarbon.session import snapshot
from cabcarbon.sizing import bounded_tasks

MONTH = ["taxi_type", "month_start"]
SLOT = [*ROUTE_KEY, "slot"]
STEPS = [-1, 0, 1]


def summarize_poolable_by_month(
    trips: DataFrame, wait_seconds: int = 300, seats: int = 4
) -> DataFrame:
    """Summarize total trips, poolable trips and poolable CO2 per fleet and month.

    Two trips from any fleet are poolable if they share both zones, start at most ``wait_seconds``
    apart, each have a passenger and together fit in ``seats``. Rows with the same fleet, timestamps
    and distance are one ride billed or recorded twice, and are not matched with each other.
    """
    with bounded_tasks(trips, fan_out=len(STEPS)):
        return snapshot(_compute_monthly_totals(trips, wait_seconds, seats))


def _compute_monthly_totals(
    trips: DataFrame, wait_seconds: int, seats: int
) -> DataFrame:
    wait_micros = wait_seconds * MICROS_PER_SECOND
    party_sizes = range(1, seats)
    pickup_micros = F.col("at")
    # With both join inputs materialized, adaptive execution can split skewed slots across tasks.
    rides = snapshot(
        _aggregate_rides(trips, seats).withColumn(
            "slot", slot_index(pickup_micros, wait_micros)
        )
    )
    candidates = snapshot(_aggregate_partner_candidates(rides, seats))

    def has_partner(party: int) -> Column:
        return (
            (F.col(f"beside_{party}") > _can_share_seats(party, seats).cast("int"))
            | (pickup_micros - F.col(f"before_{party}") <= wait_micros)
            | (F.col(f"after_{party}") - pickup_micros <= wait_micros)
        )

    def sum_poolable(measure: str) -> Column:
        return sum(
            sum_where(F.col(f"pools_{n}"), F.col(f"{measure}_{n}")) for n in party_sizes
        )

    return (
        rides.join(candidates, SLOT, "left")
        .withColumns({f"pools_{party}": has_partner(party) for party in party_sizes})
        .groupBy(*MONTH)
        .agg(
            F.sum("trips").alias("trips"),
            sum_poolable("trips").alias("poolable_trips"),
            sum_poolable("co2").alias("poolable_co2_kg"),
        )
    )


def _can_share_seats(party: int, seats: int) -> Column:
    return F.col("smallest_party") <= seats - party


def _aggregate_partner_candidates(rides: DataFrame, seats: int) -> DataFrame:
    """Aggregate compatible rides in and next to each slot by party size, skipping isolated rides."""
    offset = F.col("step")
    pickup_micros = F.col("at")
    candidate_aggs = []
    for party in range(1, seats):
        fits = _can_share_seats(party, seats)
        candidate_aggs += [
            F.count_if(fits & (offset == 0)).alias(f"beside_{party}"),
            F.max(F.when(fits & (offset == 1), pickup_micros)).alias(f"before_{party}"),
            F.min(F.when(fits & (offset == -1), pickup_micros)).alias(f"after_{party}"),
        ]
    return (
        rides.filter(pickup_micros.isNotNull())
        .withColumn("step", F.explode(F.lit(STEPS)))
        .groupBy(*ROUTE_KEY, (F.col("slot") + offset).alias("slot"))
        .agg(
            (F.bool_or(offset == 0) & (F.count("*") > 1)).alias("has_company"),
            *candidate_aggs,
        )
        .filter("has_company")
    )


def _aggregate_rides(trips: DataFrame, seats: int) -> DataFrame:
    """Return one row per ride with its pickup time (``at``), and trip counts and CO2 by party size.

    Ineligible trips get a null route and timestamps, so they collapse to one row per fleet and month.
    """
    party_sizes = range(1, seats)
    party = F.col("party")
    is_eligible = has_route() & F.col("passenger_count").isin(*party_sizes)
    ride_key = {
        **{
            name: F.col(name)
            for name in [*ROUTE_KEY, "dropoff_datetime", "trip_distance"]
        },
        "at": epoch_micros(F.col("pickup_datetime")),
    }
    masked_columns = ride_key | {"party": F.col("passenger_count")}
    aggs = {
        "trips": F.count("*"),
        **{f"trips_{n}": F.count_if(party == n) for n in party_sizes},
        **{
            f"co2_{n}": sum_where(party == n, F.col("trip_co2_kgs"))
            for n in party_sizes
        },
    }
    return (
        trips.withColumn("month_start", pickup_month())
        .withColumns(
            {name: F.when(is_eligible, value) for name, value in masked_columns.items()}
        )
        .groupBy(*MONTH, *ride_key)
        .agg(
            F.min(party).alias("smallest_party"),
            *[aggs[name].alias(name) for name in aggs],
        )
    )
