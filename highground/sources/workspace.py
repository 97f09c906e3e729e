"""The workspace directory where jobs write their outputs and read those of upstream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from highground.runtime import scratch_path
from highground.sources import files, geoparquet

# The names under which the datasets are stored and published.
CLEAN_SALES = "land_registry_clean.parquet"
SALES_AUDIT = "validation_log_land_registry.csv"
FLOOD_LAYER = "flood_zones.parquet"
EROSION_LAYER = "coastal_erosion.parquet"
POSTCODE_FLOOD = "postcodes_flood_risk.parquet"
POSTCODE_EROSION = "postcodes_coastal_risk.parquet"
POSTCODE_HEAT = "postcodes_heat_risk.parquet"
POSTCODE_MIGRATION = "postcodes_migration.parquet"
POSTCODE_SCORES = "postcode_scores.parquet"
AREA_SCORES = "la_scores.parquet"
AREA_GEOJSON = "la_scores.geojson"
SALES_CHANGES = "sales_changes"
SALES_PROFILE = "sales_profile.parquet"
FLOOD_OUTLINES = "flood_outlines.parquet"
SCORE_TILES = "score_tiles.parquet"
COVERAGE_SKETCHES = "coverage_sketches.parquet"
PRICE_MODEL = "price_model"


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared scratch directory."""
        return cls(spark, scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        return files.is_complete(self.spark, self.path(name))

    def _complete(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or unfinished; run its job first"
            )
        return self.path(name)

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a dataset without its WKB geometry column. Point datasets keep ``x`` and ``y``."""
        return self.spark.read.load(self._complete(name), "parquet", schema).drop(
            "geometry"
        )

    def polygons(self, name: str) -> DataFrame:
        return geoparquet.read_geoparquet(self.spark, self._complete(name)).drop("epsg")

    def _read_back(self, name: str, df: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def save_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a plain Parquet dataset and read it back."""
        writer = df.write.options(**files.FULL_OVERWRITE_OPTIONS)
        writer.parquet(self.path(name), "overwrite", partition_by, compression="snappy")
        return self._read_back(name, df)

    def save_points(self, name: str, points: DataFrame) -> DataFrame:
        """Overwrite a GeoParquet dataset of national grid points and read it back."""
        geoparquet.write_points(points, self.path(name))
        return self._read_back(name, points)

    def save_polygons(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a GeoParquet dataset of national grid polygons and read it back."""
        geoparquet.write_polygons(df, self.path(name))
        return self.polygons(name)
