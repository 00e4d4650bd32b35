"""Deterministic stratified sampling with the same fraction for every fleet and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.trips import pickup_month
from cabcarbon.schemas import TRIP_KEY

STRATUM_KEY = ["cab_color", "month_start"]

# Hashes are grouped into 4,096 bins by their leading bits.
BIN_BITS = 12


def draw_stratified_sample(
    clean_trips: DataFrame, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in_n`` trips per fleet and month, rounded up, with sample weights.

    The trips with the lowest key hashes are selected, so the sample does not depend on row order.
    Sorting a whole month would run in a single task. Instead, per-bin counts locate the cutoff
    bin, and only the bins up to and including it are ranked.
    """
    hashed_trips = clean_trips.select(
        *TRIP_KEY, pickup_month(), F.xxhash64(F.lit(seed), *TRIP_KEY).alias("lot")
    ).withColumn("bin", F.shiftright("lot", 64 - BIN_BITS))

    stratum_window = Window.partitionBy(*STRATUM_KEY)
    n_trips = F.col("stratum_trips")
    n_sampled = F.col("drawn")
    n_remaining = F.col("left_to_draw")
    n_preceding = F.sum("count").over(stratum_window.orderBy("bin")) - F.col("count")
    cutoffs = (
        hashed_trips.groupBy(*STRATUM_KEY, "bin")
        .count()
        .withColumn("stratum_trips", F.sum("count").over(stratum_window))
        .withColumn(
            "drawn", F.call_function("div", n_trips + (one_in_n - 1), F.lit(one_in_n))
        )
        .withColumn("left_to_draw", n_sampled - n_preceding)
        .filter(n_remaining.between(1, F.col("count")))
        .select(
            *STRATUM_KEY,
            n_trips,
            n_sampled,
            n_remaining,
            F.col("bin").alias("last_bin")
        )
    )

    rank = F.row_number().over(
        Window.partitionBy(*STRATUM_KEY, "bin").orderBy("lot", *TRIP_KEY)
    )
    return (
        hashed_trips.join(F.broadcast(cutoffs), STRATUM_KEY)
        .filter("bin <= last_bin")
        .withColumn("place", rank)
        .filter("bin < last_bin OR place <= left_to_draw")
        .select(
            *TRIP_KEY,
            "month_start",
            n_trips,
            (n_trips / n_sampled).alias("sample_weight")
        )
    )
