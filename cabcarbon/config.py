"""Pipeline configuration: fleets, reporting period, cleaning limits and storage location."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Fleet:
    """A taxi fleet and the prefix of the timestamp columns in its source files."""

    name: str
    time_prefix: str

    def __post_init__(self) -> None:
        if not (
            self.name.isascii() and self.name.isidentifier() and self.name.islower()
        ):
            raise ValueError(
                f"A fleet's name must be one lower-case word, not {self.name!r}"
            )

    @property
    def pickup_column(self) -> str:
        return f"{self.time_prefix}_pickup_datetime"

    @property
    def dropoff_column(self) -> str:
        return f"{self.time_prefix}_dropoff_datetime"

    @property
    def vehicle_type(self) -> str:
        """The fleet's key in the emission factor lookup."""
        return f"{self.name}_taxi"


@dataclass(frozen=True)
class Period:
    """The reporting period, as an inclusive range of calendar years."""

    first_year: int = 2015
    last_year: int = 2024

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"The period {self.first_year} to {self.last_year} is empty"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def end(self) -> date:
        """The first day after the period."""
        return date(self.last_year + 1, 1, 1)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)


@dataclass(frozen=True)
class CleaningLimits:
    """The maximum distance and duration of a valid trip."""

    max_miles: float = 100
    max_seconds: int = 86_400


@dataclass(frozen=True)
class Settings:
    """The parameters shared by all jobs and queries.

    Attributes:
        fleets: The fleets to process, in report order.
        period: Trips picked up outside this period are cleaned, but neither enriched nor reported.
        limits: The upper limits of the cleaning rules.
        default_grams_per_mile: The fallback emission factor for fleets with no usable lookup entry.
        store_dir: The directory where stage tables persist between runs. Queries reuse its
            up-to-date stages. If unset, a query that writes data uses a new scratch directory.
    """

    fleets: tuple[Fleet, ...] = (Fleet("yellow", "tpep"), Fleet("green", "lpep"))
    period: Period = Period()
    limits: CleaningLimits = CleaningLimits()
    default_grams_per_mile: float = 300.0
    store_dir: str | None = None

    @property
    def fleet_names(self) -> list[str]:
        return [fleet.name for fleet in self.fleets]


DEFAULTS = Settings()
