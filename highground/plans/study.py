"""Composes the plans into a lazily evaluated pipeline that runs directly on the raw inputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from highground import config
from highground.operators.containment import PolygonIndex, index_polygons
from highground.operators.joins import union_all
from highground.plans import heat, layers, migration, postcodes, prices, sales, scores
from highground.runtime import (
    run_concurrently,
    materialise,
    materialise_with_metrics,
    shared_property,
)
from highground.sources.inputs import Inputs

log = logging.getLogger(__name__)

FLOOD = "flood_zone"
EROSION = "erosion_risk"
AREA = "area_code"


@dataclass
class Study:
    """Cached intermediate DataFrames for one set of inputs and settings, each built at most once.

    Assigning to a cached property, such as ``sales``, overrides the input to downstream steps.
    """

    inputs: Inputs
    weights: config.Weights = config.WEIGHTS
    periods: config.GrowthPeriods = config.GROWTH_PERIODS
    scenario: config.HeatScenario = config.HEAT_SCENARIO
    _shared_columns: tuple[str, ...] = field(default=(), init=False)

    @classmethod
    def of(cls, spark: SparkSession, input_dir: str) -> Study:
        return cls(Inputs(spark, input_dir))

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @shared_property
    def sales(self) -> DataFrame:
        return self._cleaned

    @shared_property
    def _cleaned(self) -> DataFrame:
        return sales.clean(self.inputs.price_paid)

    def sharing_sales(self, *columns: str) -> Study:
        """Mark :attr:`trades` for reuse across plans, retaining ``columns`` as well as postcode, year and price."""
        required_columns = tuple(
            dict.fromkeys(
                ("postcode", "year", "price", *self._shared_columns, *columns)
            )
        )
        if required_columns != self._shared_columns:
            self._shared_columns = required_columns
            vars(self).pop("trades", None)
        return self

    @shared_property
    def trades(self) -> DataFrame:
        """The sales, or after :meth:`sharing_sales` a materialised projection so that cleaning runs only once."""
        if self._shared_columns and self.sales is vars(self).get("_cleaned"):
            return materialise(self.sales.select(*self._shared_columns))
        return self.sales

    @shared_property
    def points(self) -> DataFrame:
        """Geocoded postcodes that have at least one sale, with their ``x`` and ``y`` coordinates."""
        geocoded = postcodes.geocode_postcodes(
            self.inputs.postcode_directory, self.trades
        )
        return materialise(geocoded.select("postcode", "x", "y"))

    @shared_property
    def flood_layer(self) -> DataFrame:
        return layers.flood_layer(self.inputs.flood_features)

    @shared_property
    def erosion_layer(self) -> DataFrame:
        return layers.erosion_layer(self.inputs.encoded_erosion_zones)

    @shared_property
    def boundaries(self) -> DataFrame:
        return materialise(self.inputs.area_boundaries)

    def index(self, *labels: str) -> PolygonIndex:
        """Build one spatial index over the layers for the given labels: ``FLOOD``, ``EROSION`` or ``AREA``."""
        layer_attrs = {
            FLOOD: "flood_layer",
            EROSION: "erosion_layer",
            AREA: "boundaries",
        }
        return index_polygons(
            union_all(
                getattr(self, layer_attrs[label]).select(label, "geometry")
                for label in labels
            )
        )

    def points_and_index(
        self, layer: DataFrame, *columns: str
    ) -> tuple[DataFrame, PolygonIndex]:
        """Return the postcode points and a spatial index of ``layer`` that includes the given columns."""
        layer = layer.select(*columns, "geometry")
        points, index = run_concurrently(
            self.spark, lambda: self.points, lambda: index_polygons(layer)
        )
        return points, index

    def labelled(self, *labels: str) -> DataFrame:
        """Add the given label columns to the postcode points with a point-in-polygon join."""
        points, index = run_concurrently(
            self.spark, lambda: self.points, lambda: self.index(*labels)
        )
        return postcodes.label(points, index)

    @shared_property
    def hazards(self) -> DataFrame:
        """Postcode points with their flood zone and erosion band."""
        return materialise(self.labelled(FLOOD, EROSION))

    @shared_property
    def growth(self) -> DataFrame:
        return materialise(prices.district_growth(self.trades, self.periods))

    @shared_property
    def net_flows(self) -> DataFrame:
        return migration.net_flows(self.inputs.migration_flows)

    @shared_property
    def area_migration(self) -> DataFrame:
        lookup = migration.build_area_lookup(self.boundaries, self.net_flows)
        lookup, metrics = materialise_with_metrics(
            lookup, unmatched="count_if(NOT matched)"
        )
        if metrics["unmatched"]:
            log.warning(
                "%d areas have no migration flows and count as 0", metrics["unmatched"]
            )
        return lookup

    @shared_property
    def daily_means(self) -> DataFrame:
        return heat.daily_means(
            heat.filter_to_period(self.inputs.climate_readings, self.scenario)
        )

    @shared_property
    def cell_centres(self) -> DataFrame:
        return heat.cell_centres(self.inputs.climate_cells, self.inputs.climate_axes)

    @shared_property
    def heat_grid(self) -> DataFrame:
        """Climate grid cells that have coordinates and readings, with their heat days per year."""
        grid = self.cell_centres.join(
            heat.heat_days(self.daily_means, self.scenario), "cell_id"
        )
        return materialise(grid.select("cell_id", "heat_days_per_year", "x", "y"))

    @shared_property
    def postcode_heat(self) -> DataFrame:
        points, grid = run_concurrently(
            self.spark, lambda: self.points, lambda: self.heat_grid
        )
        return heat.with_heat_risk(points, grid)

    @shared_property
    def signals(self) -> DataFrame:
        """Postcode points with their hazard labels, area code and the area's migration rate."""
        labelled_points, area_migration = run_concurrently(
            self.spark,
            lambda: self.labelled(FLOOD, EROSION, AREA),
            lambda: self.area_migration,
        )
        return migration.with_migration(labelled_points, area_migration)

    @shared_property
    def postcode_scores(self) -> DataFrame:
        """The :attr:`signals` with all factor scores and the climate score."""
        self.sharing_sales()
        signals, growth = run_concurrently(
            self.spark, lambda: self.signals, lambda: self.growth
        )
        return scores.score_postcodes(
            materialise(prices.with_price_growth(signals, growth)), self.weights
        )

    @shared_property
    def area_scores(self) -> DataFrame:
        areas = scores.score_areas(self.postcode_scores, self.boundaries)
        return areas.select(*scores.AREA_COLUMNS)
