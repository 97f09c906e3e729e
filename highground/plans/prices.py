"""Price levels and trends computed from cleaned sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import GROWTH_PERIODS, GrowthPeriods
from highground.functions import text
from highground.functions.numbers import round_half_even
from highground.kernels.forest import find_component_roots
from highground.operators import quantiles
from highground.operators.fitting import fit_linear_trends
from highground.operators.joins import lookup_join
from highground.operators.quantiles import exact_median
from highground.runtime import create_local_table, materialise

ADDRESS_COLUMNS = ("postcode", "paon", "saon", "street")
HAS_ADDRESS = "postcode != '' AND paon != ''"
HOME_HASH = f"if({HAS_ADDRESS}, xxhash64({', '.join(ADDRESS_COLUMNS)}), NULL)"


def with_district(df: DataFrame) -> DataFrame:
    return df.withColumn("postcode_district", text.postcode_district("postcode"))


def filter_with_district(sales: DataFrame) -> DataFrame:
    """Add ``postcode_district`` and drop the sales where it is null."""
    district = F.stack(F.lit(1), text.postcode_district("postcode")).alias(
        "postcode_district"
    )
    return sales.select("*", district).filter("postcode_district IS NOT NULL")


def filter_to_periods(sales: DataFrame, periods: GrowthPeriods) -> DataFrame:
    """Keep sales that have a district and fall in the baseline or recent period, adding a ``recent`` flag."""
    in_baseline, in_recent = (
        f"year BETWEEN {start} AND {end}"
        for start, end in (periods.baseline, periods.recent)
    )
    return filter_with_district(
        sales.filter(f"{in_baseline} OR {in_recent}")
    ).selectExpr("*", f"{in_recent} AS recent")


def compute_period_growth(medians: DataFrame) -> DataFrame:
    """Pivot ``count`` and ``median`` by period and compute growth for districts with both periods."""
    pivot_exprs = [
        F.expr(f"max(if({condition}, {metric}, NULL)) AS {period}_{metric}")
        for metric in ("count", "median")
        for period, condition in (("baseline", "NOT recent"), ("recent", "recent"))
    ]
    growth = F.expr("(recent_median - baseline_median) / baseline_median * 100")
    return (
        medians.groupBy("postcode_district")
        .agg(*pivot_exprs)
        .filter("baseline_median != 0 AND recent_median IS NOT NULL")
        .withColumn("price_growth_pct", round_half_even(growth, 2))
    )


def district_growth(
    sales: DataFrame, periods: GrowthPeriods = GROWTH_PERIODS
) -> DataFrame:
    """Compute the percentage change in each district's median price between the two periods."""
    medians = exact_median(
        filter_to_periods(sales, periods), ["postcode_district", "recent"], "price"
    )
    return compute_period_growth(medians).drop("baseline_count", "recent_count")


def with_price_growth(postcodes: DataFrame, growth: DataFrame) -> DataFrame:
    """Add each postcode's district and price growth. Missing growth is filled with the median across
    districts and flagged as ``imputed``.

    The district pattern allows at most 77,220 values, which bounds the broadcast size and the median's memory use.
    """
    growth_rates = growth.select("postcode_district", "price_growth_pct")
    median_growth = growth_rates.selectExpr("median(price_growth_pct)").scalar()
    return (
        with_district(postcodes)
        .join(F.broadcast(growth_rates), "postcode_district", "left")
        .withColumns(
            {
                "imputed": F.isnull("price_growth_pct"),
                "price_growth_pct": F.coalesce("price_growth_pct", median_growth),
            }
        )
    )


def normalise_address(sales: DataFrame) -> DataFrame:
    """Normalise the address columns that, together with the postcode, identify a home."""
    blank = F.lit("")
    return sales.withColumns(
        {
            name: F.coalesce(text.normalise_code(name), blank)
            for name in ADDRESS_COLUMNS[1:]
        }
    )


def get_latest_home_values(sales: DataFrame) -> DataFrame:
    """Return each home's latest sale price as ``value``, breaking timestamp ties by highest price."""
    latest_price = F.expr("max(struct(date_of_transfer, price)).price AS value")
    return (
        normalise_address(sales)
        .filter(HAS_ADDRESS)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(latest_price)
    )


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same home.

    Same-day sales are deduplicated to the highest price, so a window partition has at most one row per day.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(ADDRESS_COLUMNS)} ORDER BY sale_date)"
    return (
        normalise_address(sales)
        .filter(HAS_ADDRESS)
        .groupBy(*ADDRESS_COLUMNS, F.expr("date(date_of_transfer) AS sale_date"))
        .agg(F.expr("max(price) AS price"))
        .selectExpr(
            "*",
            f"lag(sale_date) {over_clause} AS previous_date",
            f"lag(price) {over_clause} AS previous_price",
        )
        .filter("previous_date IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(sale_date, previous_date) AS days_held",
            "try_divide(price, previous_price) AS price_ratio",
        )
    )


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Fit a yearly price index to the log price ratios by least squares (Bailey, Muth and Nourse, 1963).

    The index is 100 in the first year, and null for years not connected to it through sale pairs. The
    fit needs only a count and a sum for each pair of years.
    """
    year_pair_stats = (
        pairs.filter(
            "price > 0 AND previous_price > 0 AND year(previous_date) < year(sale_date)"
        )
        .groupBy(F.year("previous_date"), F.year("sale_date"))
        .agg(F.expr("count(*)"), F.expr("sum(ln(price_ratio))"))
        .toArrow()
    )
    purchase_years, sale_years, counts, log_ratio_sums = (
        column.to_numpy() for column in year_pair_stats.columns
    )
    years, component_roots = find_component_roots(purchase_years, sale_years)
    pair_indices = np.searchsorted(years, purchase_years), np.searchsorted(
        years, sale_years
    )
    adjacency, log_ratios = np.zeros((2, len(years), len(years)))
    adjacency[pair_indices], log_ratios[pair_indices] = counts, log_ratio_sums
    adjacency += adjacency.T
    pair_counts = adjacency.sum(axis=0)

    is_connected = component_roots == component_roots[:1]
    free_indices = np.flatnonzero(is_connected)[1:]
    gram = np.diag(pair_counts) - adjacency
    moments = log_ratios.sum(axis=0) - log_ratios.sum(axis=1)
    log_index = np.zeros(len(years))
    log_index[free_indices] = np.linalg.solve(
        gram[np.ix_(free_indices, free_indices)], moments[free_indices]
    )
    price_index = np.where(is_connected, 100 * np.exp(log_index), None)
    rows = zip(years.tolist(), map(int, pair_counts), price_index, strict=True)
    return create_local_table(
        pairs.sparkSession, rows, "year int, pair_count bigint, price_index double"
    )


def rolling_medians(sales: DataFrame, months: int = 12) -> DataFrame:
    """Compute each district's exact median price over the trailing ``months``, for every month with a sale."""
    with_month = filter_with_district(sales).selectExpr(
        "*", "year * 12 + month - 1 AS month_no"
    )
    return quantiles.rolling_medians(
        with_month, ["postcode_district"], "month_no", "price", months
    ).selectExpr(
        "postcode_district",
        "int(month_no DIV 12) AS year",
        "month_no % 12 + 1 AS month",
        "step_count AS month_count",
        "count AS rolling_count",
        "median AS rolling_median",
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the median for their district and year."""
    sales = filter_with_district(sales)
    keys = ["postcode_district", "year"]
    sales = sales.select(*keys, "transaction_id", "postcode", "price")
    group_medians = exact_median(sales, keys, "price", "group_median", "group_count")
    side_sql = f"""CASE WHEN price > {factor} * group_median THEN 'high'
                    WHEN {factor} * price < group_median THEN 'low' END AS side"""
    return (
        lookup_join(
            sales,
            materialise(group_medians.filter(f"group_count >= {min_sales}")),
            keys,
        )
        .selectExpr(
            "transaction_id",
            "postcode",
            "year",
            "price",
            "group_median",
            "group_count",
            side_sql,
        )
        .filter("side IS NOT NULL")
    )


def forecast_district_prices(
    sales: DataFrame, years_back: int = 10, min_years: int = 3
) -> DataFrame:
    """Fit an exponential trend to each district's yearly median prices and forecast one year ahead."""
    (latest_year,) = sales.selectExpr("coalesce(max(year), 0)").first()
    recent_sales = filter_with_district(
        sales.filter(f"year >= {latest_year - years_back} AND price > 0")
    )
    medians = exact_median(recent_sales, ["postcode_district", "year"], "price")
    return (
        fit_linear_trends(
            medians, ["postcode_district"], f"year - {latest_year + 1}", "ln(median)"
        )
        .filter(f"points >= {min_years}")
        .selectExpr(
            "postcode_district",
            "points AS year_count",
            "exp(slope) AS yearly_factor",
            f"{latest_year + 1} AS forecast_year",
            "exp(intercept) AS forecast_price",
        )
    )
