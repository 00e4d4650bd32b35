"""Estimate the separate effects of hour, weekday, month and year on CO2 per trip.

Raw bucket means confound these effects: if night trips become rarer over the years, the yearly mean
shifts even though the trips themselves are unchanged. A ridge regression with one effect per bucket
controls for the other three dimensions.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cabcarbon.functions.emissions import trip_co2_aggs
from cabcarbon.functions.trips import pickup_year
from cabcarbon.session import register_pickle_by_value

register_pickle_by_value(__name__)

DIMENSIONS = ["hour_of_day", "day_of_week", "month_of_year", "pickup_year"]
EFFECTS_SCHEMA = (
    "taxi_type string, dimension string, bucket int, trips bigint, avg_co2 double, "
    "adjusted_co2 double"
)


def calendar_effects(trips: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return the raw and adjusted (intercept plus bucket effect) mean CO2 per fleet and bucket.

    The fit minimizes the squared errors of all trips plus ``penalty`` times the squared effects.
    Trips in the same four buckets share a prediction, so their count and total are sufficient
    statistics. That is at most 2,016 rows per fleet and year, regardless of the number of trips.
    """
    by_cell = trips.withColumn("pickup_year", pickup_year()).groupBy(
        "taxi_type", *DIMENSIONS
    )
    by_fleet = by_cell.agg(*trip_co2_aggs()).groupBy("taxi_type")
    return by_fleet.applyInPandas(
        lambda cells: _fit_fleet(cells, penalty), EFFECTS_SCHEMA
    )


def _fit_fleet(cells: pd.DataFrame, penalty: float) -> pd.DataFrame:
    cells = cells.sort_values(DIMENSIONS)
    buckets = [(name, value) for name in DIMENSIONS for value in np.unique(cells[name])]
    indicators = [cells[name].to_numpy() == value for name, value in buckets]
    design = np.column_stack([np.ones(len(cells)), *indicators])
    gram_matrix = design.T @ (design * cells.trips.to_numpy()[:, None])
    trip_counts = gram_matrix[0]
    co2_totals = design.T @ cells.total_co2_kg.to_numpy()

    # Each dimension's effects sum to zero at the optimum. Enforcing this leaves the solution as is,
    # but keeps the system well conditioned when billions of trips make the penalty negligible.
    dims = np.array([name for name, _ in buckets])
    lhs = gram_matrix.copy()
    lhs[1:, 1:] += penalty * np.eye(len(buckets)) + trip_counts[0] * (
        dims[:, None] == dims
    )
    coefficients = np.linalg.solve(lhs, co2_totals)

    return pd.DataFrame(buckets, columns=["dimension", "bucket"]).assign(
        taxi_type=cells.taxi_type.iloc[0],
        trips=trip_counts[1:].astype("int64"),
        avg_co2=co2_totals[1:] / trip_counts[1:],
        adjusted_co2=coefficients[0] + coefficients[1:],
    )
