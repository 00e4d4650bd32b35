"""Carbon accounting for taxi fleets on Apache Spark."""

from cabcarbon.config import DEFAULTS, CleaningLimits, Fleet, Period, Settings

__all__ = ["DEFAULTS", "CleaningLimits", "Fleet", "Period", "Settings"]
