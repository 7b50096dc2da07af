"""Job configuration for the city, licence regime and study period."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class City:
    """The city under study and its identifiers in the source datasets."""

    name: str = "Barcelona"
    # Municipality code in the national tourist-dwelling statistics.
    municipality: str = "08019"
    # Bounding box in degrees (inclusive).
    longitudes: tuple[float, float] = (2.0, 2.3)
    latitudes: tuple[float, float] = (41.3, 41.5)
    # IDs of the two rent statistics in the city's data portal.
    monthly_rent_stat: str = "b37xv8wcjh"
    rent_per_m2_stat: str = "5ibudgqbrb"
    # Regex for a tourist-dwelling licence; the capture group is the licence number.
    licence_pattern: str = "HUTB-?([0-9]+)"


@dataclass(frozen=True)
class Rules:
    """Thresholds for classifying listings, hosts and areas."""

    # Upper bound on issued licence numbers.
    highest_licence: int = 79_999
    # Lets with a minimum stay of at least this many nights are seasonal and need no tourist licence.
    seasonal_nights: int = 31
    # Published coordinates are obfuscated, so listings this close may be in the same building.
    same_site_m: float = 350.0
    # Listings further apart than this cannot be in the same building.
    far_apart_m: float = 1_000.0
    large_host_listings: int = 10
    # Minimum listing count per area; shares in smaller areas are too noisy to compare.
    sizeable_area_listings: int = 30


@dataclass(frozen=True)
class Dates:
    """Reference dates that the analyses use for each source."""

    first_snapshot: date = date(2025, 9, 14)
    last_snapshot: date = date(2026, 6, 24)
    # Scorecards use the snapshot and registry edition that correspond to `rent_quarter`.
    scorecard_snapshot: date = date(2026, 3, 21)
    scorecard_edition: date = date(2025, 12, 31)
    # Rent growth is compared before and after the quarter in which the rent cap took effect.
    rent_start_quarter: date = date(2022, 1, 1)
    rent_cap_quarter: date = date(2024, 1, 1)
    rent_quarter: date = date(2026, 1, 1)
    dwellings_base_period: date = date(2020, 8, 1)
    dwellings_period: date = date(2025, 11, 1)
    index_base_quarter: date = date(2020, 7, 1)
    # First and last day of the date dimension.
    calendar_start: date = date(2014, 1, 1)
    calendar_end: date = date(2027, 12, 31)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run."""

    city: City = City()
    rules: Rules = Rules()
    dates: Dates = Dates()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse TOML, overriding the defaults with its `[city]`, `[rules]` and `[dates]` tables."""
        sections = {"city": City, "rules": Rules, "dates": Dates}
        overrides = {}
        for name, values in tomllib.loads(text).items():
            if name not in sections:
                raise ValueError(f"unknown settings section [{name}]")
            kwargs = {
                key: tuple(v) if isinstance(v, list) else v for key, v in values.items()
            }
            overrides[name] = sections[name](**kwargs)
        return cls(**overrides)


DEFAULTS = Settings()
