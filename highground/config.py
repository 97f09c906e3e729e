"""Risk model constants. Plans use them as defaults, which callers can override."""

from __future__ import annotations

from dataclasses import asdict, dataclass

WGS84 = 4326
NATIONAL_GRID = 27700


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins defined by ascending ``edges``."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    edge_in_lower_band: bool = True
    missing: str | None = "unknown"

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("Bands need ascending edges and one more label than edges")


@dataclass(frozen=True)
class Weights:
    """The weight of each factor in the climate score, listed in summation order."""

    flood: float = 0.25
    erosion: float = 0.20
    migration: float = 0.20
    price: float = 0.20
    heat: float = 0.15

    def __post_init__(self) -> None:
        total = sum(asdict(self).values())
        if not abs(total - 1.0) <= 1e-9:
            raise ValueError(f"Weights must sum to 1, not {total}")

    def without(self, factor: str) -> Weights:
        """Return a copy with ``factor`` set to zero and the other weights renormalised to sum to 1."""
        remaining = asdict(self) | {factor: 0.0}
        total = sum(remaining.values())
        return Weights(**{name: weight / total for name, weight in remaining.items()})


@dataclass(frozen=True)
class GrowthPeriods:
    """The two inclusive year ranges whose median prices are compared."""

    baseline: tuple[int, int] = (2017, 2019)
    recent: tuple[int, int] = (2022, 2024)

    def __post_init__(self) -> None:
        if self.baseline[1] >= self.recent[0]:
            raise ValueError(
                "The baseline period must end before the recent one starts"
            )


@dataclass(frozen=True)
class HeatScenario:
    """The inclusive period, on a 360-day calendar, over which hot days are counted."""

    first_day: tuple[int, int, int] = (2040, 1, 1)
    last_day: tuple[int, int, int] = (2060, 11, 30)
    threshold_celsius: float = 30.0
    years: int = 20


WEIGHTS = Weights()
GROWTH_PERIODS = GrowthPeriods()
HEAT_SCENARIO = HeatScenario()

# Detached, semi-detached, terraced, flat, other.
PROPERTY_TYPES = ("D", "S", "T", "F", "O")

# Hazard labels in descending severity, and each label's penalty as a fraction of the factor score.
NO_RISK = "none"
HIGH_FLOOD_RISK = "FZ3"
FLOOD_ZONES = ("FZ3", "FZ2")
FLOOD_PENALTIES = {"FZ3": 1.0, "FZ2": 0.5}
EROSION_ORDER = ("critical", "high", "medium", "low", "unknown", "none")
LEGACY_EROSION_ORDER = ("high", "medium", "low", "unknown", "critical", "none")
EROSION_PENALTIES = {"critical": 1.0, "high": 0.75, "medium": 0.5, "low": 0.25}
SEVERE_EROSION = ("critical", "high")
NEUTRAL_HEAT_SCORE = 0.5

# Band edges in metres eroded, hot days per year, percent net migration, score points and years of age.
EROSION_BANDS = Bands((0, 0.5, 2, 10), ("none", "low", "medium", "high", "critical"))
HEAT_BANDS = Bands((1, 5, 15, 30), ("negligible", "low", "moderate", "high", "extreme"))
MIGRATION_BANDS = Bands(
    (-5, -1, 1, 5),
    ("strong_decline", "mild_decline", "stable", "mild_growth", "strong_growth"),
)
SCORE_BANDS = Bands(
    (30, 45, 60, 75),
    (
        "E — High Risk",
        "D — At Risk",
        "C — Average",
        "B — Attractive",
        "A — Very Attractive",
    ),
    edge_in_lower_band=False,
    missing=None,
)
AGE_BANDS = Bands(
    (0, 18, 30, 65),
    ("unknown", "0-17", "18-29", "30-64", "65+"),
    edge_in_lower_band=False,
)

# Bounding boxes as (west, south, east, north) in degrees: the valid extent of postcode
# coordinates, and the overlapping regional tiles in which the flood map is delivered.
COUNTRY_BBOX = (-9.0, 49.0, 3.0, 61.0)
REGION_BBOXES = {
    "north_east": (-2.5, 54.2, 0.1, 55.9),
    "north_west": (-3.7, 53.2, -1.8, 54.9),
    "yorkshire": (-2.7, 53.2, -0.5, 54.6),
    "east_midlands": (-2.0, 52.1, 0.8, 53.5),
    "west_midlands": (-3.3, 51.8, -1.0, 53.2),
    "east_england": (-0.6, 51.4, 1.9, 53.1),
    "london": (-0.6, 51.2, 0.4, 51.8),
    "south_east": (-1.8, 50.7, 1.5, 51.8),
    "south_west": (-5.8, 49.8, -1.5, 51.8),
}

# Longitude and latitude of the north pole of the climate model's rotated grid.
ROTATED_POLE = (177.5, 37.5)
