"""Single-pass approximate aggregations over cleaned sales, using fixed-size mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import GROWTH_PERIODS, GrowthPeriods
from highground.functions.labels import sql_list
from highground.plans import prices

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# Each theta sketch retains 2 ** 14 hashes, for a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14

# With this many counters, the error in a town's count is below 0.04 percent of all sales.
_MAX_TOWNS_TRACKED = 10_000

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    quantiles_sql = f"percentile_approx(double(price), array({sql_list(_QUANTILES.values())}), {_PERCENTILE_ACCURACY})"
    return (
        sales.filter("property_type IS NOT NULL")
        .groupBy("year", "property_type")
        .agg(F.expr("count(*) AS sale_count"), F.expr(f"{quantiles_sql} AS found"))
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_district_growth(
    sales: DataFrame, periods: GrowthPeriods = GROWTH_PERIODS
) -> DataFrame:
    medians = (
        prices.filter_to_periods(sales.filter("price > 0"), periods)
        .groupBy("postcode_district", "recent")
        .agg(
            F.expr("count(*) AS count"),
            F.expr(
                f"percentile_approx(double(price), 0.5D, {_PERCENTILE_ACCURACY}) AS median"
            ),
        )
    )
    return prices.compute_period_growth(medians)


def find_frequent_towns(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every town with at least ``min_share`` of the sales with an ID. Towns just below may be included."""
    threshold = 0.9 * min_share
    top_k_sql = (
        f"approx_top_k(town_city, {math.ceil(1.25 / min_share)}, {_MAX_TOWNS_TRACKED})"
    )
    return (
        sales.filter("transaction_id IS NOT NULL")
        .selectExpr("stack(1, town_city) AS town_city")
        .filter("town_city IS NOT NULL")
        .selectExpr(f"{top_k_sql} AS leaders", "count(*) AS total_count")
        .selectExpr("inline(leaders) AS (town_city, estimated_count)", "total_count")
        .filter(f"estimated_count >= {threshold}D * total_count")
    )


def coverage_sketches(sales: DataFrame) -> DataFrame:
    """Compute each year's sale count and theta sketches of its distinct postcodes and homes."""
    return (
        prices.normalise_address(sales)
        .groupBy("year")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(
                f"theta_sketch_agg(xxhash64(postcode), {_HLL_PRECISION_BITS}) AS postcodes"
            ),
            F.expr(
                f"theta_sketch_agg({prices.HOME_HASH}, {_HLL_PRECISION_BITS}) AS homes"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct postcodes and homes from one or more sketches per year.

    The cumulative union uses an unpartitioned window, but over only one row per calendar year.
    """
    sketch_cols = ("postcodes", "homes")
    union_sql = {c: f"theta_union_agg({c}, {_HLL_PRECISION_BITS})" for c in sketch_cols}
    return (
        sketches.groupBy("year")
        .agg(
            F.expr("sum(sale_count) AS sale_count"),
            *(F.expr(f"{union_sql[c]} AS {c}") for c in sketch_cols),
        )
        .selectExpr(
            "year",
            "sale_count",
            *(f"theta_sketch_estimate({c}) AS {c}" for c in sketch_cols),
            *(
                f"theta_sketch_estimate({union_sql[c]} OVER (ORDER BY year)) AS {c}_to_date"
                for c in sketch_cols
            ),
        )
    )
