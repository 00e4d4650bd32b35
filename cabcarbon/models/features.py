"""Feature terms and the train/test split shared by the trip models."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabcarbon.config import Settings
from cabcarbon.functions.clock import day_of_week
from cabcarbon.models.additive import Term

log = logging.getLogger(__name__)

# Recorded durations between one minute and three hours are treated as valid.
VALID_SECONDS_RANGE = (60, 10_800)


def is_held_out(settings: Settings) -> Column:
    """Flag trips in the period's last year, which is held out from training for evaluation."""
    return F.year("pickup_datetime") == settings.period.last_year


def fleet_term(settings: Settings) -> Term:
    fleet_index = F.array_position(F.lit(settings.fleet_names), F.col("cab_color")) - 1
    return Term.categories(fleet_index, len(settings.fleets))


def traffic_terms() -> list[Term]:
    """Return categorical terms for the pickup hour and day of week."""
    pickup = F.col("pickup_datetime")
    return [
        Term.categories(F.hour(pickup), 24),
        Term.categories(day_of_week(pickup), 7),
    ]


def year_term(settings: Settings) -> Term:
    """Return a smooth yearly trend term that extrapolates to a year without data."""
    start_year = settings.period.first_year
    end_year = settings.period.last_year + 1
    return Term(
        F.year("pickup_datetime"), start_year, end_year, end_year - start_year + 1
    )


def report_errors(
    held_out: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> Row:
    """Log and return the mean absolute error of the model and of a baseline."""
    errors = held_out.agg(
        F.count("*").alias("trips"),
        F.avg(F.abs(F.col(prediction_col) - F.col(label_col))).alias("model_error"),
        F.avg(F.abs(baseline - F.col(label_col))).alias("baseline_error"),
    ).first()
    log.info(
        "%s on %d held-out trips: mean absolute error %s, baseline %s",
        prediction_col,
        *errors,
    )
    return errors
