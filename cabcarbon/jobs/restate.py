"""Restatement job: recompute stored CO2 when a new edition of the emission factors is published."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.emissions import trip_co2_aggs
from cabcarbon.functions.trips import taxi_type
from cabcarbon.jobs.enrich import clean_in_period
from cabcarbon.operators.enrichment import enrich
from cabcarbon.operators.factors import (
    fleets_with_changed_factors,
    upsert_latest_edition,
)
from cabcarbon.session import materialize
from cabcarbon.sources.store import Store

log = logging.getLogger(__name__)


def restate_emissions(store: Store, editions: DataFrame) -> DataFrame:
    """Upsert the latest accepted edition into the factor lookup and recompute trip emissions.

    Only fleets whose factors changed are rewritten. The lookup is written last, so a rerun after
    an interruption selects the same fleets.

    Returns:
        The restated trip count and the old and new CO2 totals for each fleet and year.
    """
    settings = store.settings
    old_lookup = store.factors.read()
    new_lookup = materialize(upsert_latest_edition(old_lookup, editions))
    changed_fleets = fleets_with_changed_factors(old_lookup, new_lookup, settings)
    fleet_names = sorted(row.cab_color for row in changed_fleets.collect())
    old_totals = materialize(_compute_yearly_co2(store, "old_co2_kg").drop("trips"))

    with store.enriched.stage.updating("restatement"):
        if fleet_names:
            trips = clean_in_period(store).filter(F.col("cab_color").isin(fleet_names))
            store.enriched.table.replace_partitions(enrich(trips, new_lookup, settings))
        store.factors.replace(new_lookup)
    log.info("Restated fleets: %s", ", ".join(fleet_names) or "none")

    comparison = _compute_yearly_co2(store, "new_co2_kg").join(
        old_totals, ["taxi_type", "pickup_year"]
    )
    return comparison.select(
        "taxi_type", "pickup_year", "trips", "old_co2_kg", "new_co2_kg"
    )


def _compute_yearly_co2(store: Store, co2_column: str) -> DataFrame:
    trips_by_year = store.enriched.table.read().groupBy(taxi_type(), "pickup_year")
    return trips_by_year.agg(*trip_co2_aggs()).withColumnRenamed(
        "total_co2_kg", co2_column
    )
