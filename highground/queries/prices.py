"""Queries on price levels, trends and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.jobs import valuation
from highground.plans import prices, sketches
from highground.plans.study import Study
from highground.sources.workspace import Workspace


def district_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each postcode district's median price growth from 2017-2019 to 2022-2024."""
    return prices.district_growth(Study.of(spark, folder).sales)


def postcode_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Join each postcode with sales to its district's price growth, imputing the national median if missing."""
    study = Study.of(spark, folder).sharing_sales()
    postcode_growth = prices.with_price_growth(
        study.trades.select("postcode").distinct(), study.growth
    )
    return postcode_growth.select(
        "postcode", "postcode_district", "price_growth_pct", "imputed"
    )


def repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each resale with the home's previous sale, adding the days elapsed and the price ratio."""
    return prices.repeat_sales(Study.of(spark, folder).sales)


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a yearly repeat-sales price index, which is unaffected by changes in the housing mix."""
    return prices.repeat_sales_index(repeat_sales(spark, folder))


def rolling_district_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each district's exact trailing 12-month median price for every month with a sale."""
    return prices.rolling_medians(Study.of(spark, folder).sales)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely data entry errors: prices over five times, or under a fifth of, the district-year median."""
    return prices.find_price_outliers(
        Study.of(spark, folder).sharing_sales("transaction_id").trades
    )


def district_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's recent annual growth factor and its forecast median price for next year."""
    return prices.forecast_district_prices(
        Study.of(spark, folder).sharing_sales().trades
    )


def sale_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest year's sale prices with a model trained on all earlier years."""
    return valuation.train_and_test(Study.of(spark, folder), Workspace.temporary(spark))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quantiles for each year and property type."""
    return sketches.estimate_price_quantiles(Study.of(spark, folder).sales)


def approx_district_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate district price growth from approximate medians to avoid shuffling individual prices."""
    return sketches.estimate_district_growth(Study.of(spark, folder).sales)
