"""Hot-day metrics from an ensemble of daily temperature projections on a 360-day calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import HEAT_BANDS, HEAT_SCENARIO, Bands, HeatScenario
from highground.functions.labels import band
from highground.functions.projection import (
    unrotate_coordinates,
    with_grid_coordinates,
    wrap_longitude,
)
from highground.operators.fitting import fit_linear_trends
from highground.operators.joins import lookup_join
from highground.operators.nearest import join_nearest
from highground.runtime import materialise, repartition_series

CELL_DAY_KEYS = ("cell_id", "cal_year", "cal_month", "cal_day")

_ZERO_CELSIUS_IN_KELVIN = 273.15
_MAX_CELSIUS_MEAN = 200


def is_hot_day_sql(scenario: HeatScenario) -> str:
    """Return a SQL predicate for a hot day. The tolerance stops a converted 303.15 K from exceeding 30 C."""
    return f"mean_celsius - {scenario.threshold_celsius}D > 1e-9"


def filter_to_period(
    readings: DataFrame, scenario: HeatScenario = HEAT_SCENARIO
) -> DataFrame:
    """Filter readings to the scenario period, using predicates that push down to the Parquet scan."""

    def date_bound_sql(op: str, year: int, month: int, day: int) -> str:
        within_year = (
            f"cal_month {op} {month} OR cal_month = {month} AND cal_day {op}= {day}"
        )
        return f"(cal_year {op} {year} OR cal_year = {year} AND ({within_year}))"

    return readings.filter(
        f"{date_bound_sql('>', *scenario.first_day)} AND {date_bound_sql('<', *scenario.last_day)}"
    )


def compute_file_subtotals(readings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``total`` and ``count`` by file and ``keys``, flagging Kelvin units in ``says_kelvin``."""
    return readings.groupBy(*keys, "source_file").agg(
        F.expr("sum(nanvl(tas, NULL)) AS total"),
        F.expr("count(nanvl(tas, NULL)) AS count"),
        F.expr("any(contains(units, 'K')) AS says_kelvin"),
    )


def infer_celsius_offsets(subtotals: DataFrame) -> DataFrame:
    """Infer the offset to subtract from each file's values to get Celsius, from :func:`compute_file_subtotals`."""
    is_kelvin = (
        f"any(says_kelvin) OR try_divide(sum(total), sum(count)) > {_MAX_CELSIUS_MEAN}"
    )
    offset = F.expr(f"if({is_kelvin}, {_ZERO_CELSIUS_IN_KELVIN}D, 0D) AS offset")
    return subtotals.groupBy("source_file").agg(offset)


def compute_celsius_means(
    subtotals: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``reading_count`` and ``mean_celsius`` by ``keys`` from per-file subtotals in mixed units."""
    return (
        lookup_join(subtotals, offsets, ["source_file"])
        .groupBy(*keys)
        .agg(
            F.expr("sum(count) AS reading_count"),
            F.expr(
                "try_divide(sum(total - offset * count), sum(count)) AS mean_celsius"
            ),
        )
    )


def daily_means(readings: DataFrame, keys: Sequence[str] = CELL_DAY_KEYS) -> DataFrame:
    """Compute the ensemble mean for each cell and day in a single scan. Units are inferred per file."""
    subtotals = materialise(
        compute_file_subtotals(repartition_series(readings, keys), *keys)
    )
    return compute_celsius_means(
        repartition_series(subtotals, keys),
        materialise(infer_celsius_offsets(subtotals)),
        keys,
    )


def heat_days(means: DataFrame, scenario: HeatScenario = HEAT_SCENARIO) -> DataFrame:
    """Count hot days, in total and per year, for each cell with at least one non-null daily mean."""
    return (
        means.filter("mean_celsius IS NOT NULL")
        .groupBy("cell_id")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr(f"count_if({is_hot_day_sql(scenario)}) AS hot_days"),
        )
        .selectExpr("*", f"hot_days / {scenario.years} AS heat_days_per_year")
    )


def count_hot_days_by_decade(
    means: DataFrame, scenario: HeatScenario = HEAT_SCENARIO
) -> DataFrame:
    """Count hot days by cell and decade, and average them over the years that have data."""
    return (
        means.filter("mean_celsius IS NOT NULL")
        .groupBy("cell_id", F.expr("cal_year - pmod(cal_year, 10) AS decade"))
        .agg(
            F.expr("count(DISTINCT cal_year) AS year_count"),
            F.expr(f"count_if({is_hot_day_sql(scenario)}) AS hot_days"),
        )
        .selectExpr("*", "hot_days / year_count AS heat_days_per_year")
        .withColumn("heat_risk", band("heat_days_per_year", HEAT_BANDS))
    )


def compute_ensemble_spread(
    readings: DataFrame, scenario: HeatScenario = HEAT_SCENARIO
) -> DataFrame:
    """Compute each cell's minimum, median and maximum hot days per year across ensemble members.

    The period length bounds the number of distinct hot-day counts, and therefore the median's memory use.
    """
    member_hot_days = (
        daily_means(readings, (*CELL_DAY_KEYS, "ensemble_member"))
        .filter("mean_celsius IS NOT NULL")
        .groupBy("cell_id", "ensemble_member")
        .agg(F.expr(f"count_if({is_hot_day_sql(scenario)}) AS hot_days"))
    )
    agg_exprs = [
        f"{stat}(hot_days) / {scenario.years} AS {stat}_days"
        for stat in ("min", "median", "max")
    ]
    return member_hot_days.groupBy("cell_id").agg(
        F.expr("count(*) AS member_count"), *map(F.expr, agg_exprs)
    )


def find_heatwaves(
    means: DataFrame, scenario: HeatScenario = HEAT_SCENARIO, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive hot days. Each window partition has at most one row per day of the period."""
    return (
        means.filter(
            f"{is_hot_day_sql(scenario)} AND cal_month BETWEEN 1 AND 12 AND cal_day BETWEEN 1 AND 30"
        )
        .selectExpr("*", "cal_year * 360 + (cal_month - 1) * 30 + cal_day - 1 AS day")
        .selectExpr(
            "*", "day - row_number() OVER (PARTITION BY cell_id ORDER BY day) AS spell"
        )
        .groupBy("cell_id", "spell")
        .agg(
            F.expr("int(min(day) DIV 360) AS start_year"),
            F.expr("int(min(day) % 360 DIV 30 + 1) AS start_month"),
            F.expr("min(day) % 30 + 1 AS start_day"),
            F.expr("count(*) AS day_count"),
            F.expr("max(mean_celsius) AS peak_celsius"),
        )
        .filter(f"day_count >= {min_days}")
        .drop("spell")
    )


def fit_warming_trend(means: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a linear trend to each cell's mean summer (June to August) temperatures."""
    summer_means = (
        means.filter("cal_month BETWEEN 6 AND 8 AND mean_celsius IS NOT NULL")
        .groupBy("cell_id", "cal_year")
        .agg(F.expr("avg(mean_celsius) AS summer"))
    )
    return (
        fit_linear_trends(summer_means, ["cell_id"], "cal_year - 2050", "summer")
        .filter(f"points >= {min_years}")
        .selectExpr(
            "cell_id",
            "points AS year_count",
            "10 * slope AS warming_per_decade",
            "intercept AS fitted_2050",
            "rmse",
        )
    )


def join_cell_axes(cells: DataFrame, axes: DataFrame) -> DataFrame:
    """Add the name and degrees of each cell's ``x`` and ``y`` grid axes, dropping unmatched cells."""

    def select_axis(prefix: str, name_substring: str) -> DataFrame:
        return (
            axes.filter(f"contains(lower(axis_name), '{name_substring}')")
            .selectExpr(
                "*", "rank() OVER (PARTITION BY grid_name ORDER BY axis_name) AS choice"
            )
            .filter("choice = 1")
            .selectExpr(
                "grid_name",
                f"axis_index AS {prefix}_index",
                f"axis_name AS {prefix}_name",
                f"axis_degrees AS {prefix}_degrees",
            )
        )

    return cells.join(select_axis("x", "lon"), ["grid_name", "x_index"]).join(
        select_axis("y", "lat"), ["grid_name", "y_index"]
    )


def cell_centres(cells: DataFrame, axes: DataFrame) -> DataFrame:
    """Compute the unrotated position and national grid ``x`` and ``y`` of each cell from :func:`join_cell_axes`."""
    is_rotated = F.expr("contains(lower(x_name), 'grid')")
    true_lon, true_lat = unrotate_coordinates("x_degrees", "y_degrees")
    return with_grid_coordinates(
        join_cell_axes(cells, axes).select(
            "cell_id",
            is_rotated.alias("rotated"),
            wrap_longitude(
                F.when(is_rotated, true_lon).otherwise(F.col("x_degrees"))
            ).alias("lon"),
            F.when(is_rotated, true_lat).otherwise(F.col("y_degrees")).alias("lat"),
        )
    )


def summarise_grid_coverage(postcode_cells: DataFrame) -> DataFrame:
    """Summarise the postcode count and distances for each cell assigned by :func:`with_heat_risk`."""
    return (
        postcode_cells.filter("cell_id IS NOT NULL")
        .groupBy("cell_id", "heat_days_per_year")
        .agg(
            F.expr("count(*) AS postcode_count"),
            F.expr("avg(distance) AS mean_distance_m"),
            F.expr("max(distance) AS max_distance_m"),
        )
    )


def with_heat_risk(
    points: DataFrame, grid: DataFrame, bands: Bands = HEAT_BANDS
) -> DataFrame:
    """Add the nearest cell of ``grid``, its ``distance``, hot days per year and ``heat_risk``."""
    nearest = join_nearest(points, grid, "cell_id").drop("rank")
    return nearest.withColumn("heat_risk", band("heat_days_per_year", bands))
