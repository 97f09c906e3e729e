"""Hazard exposure of postcodes, sales and property value, and its effect on prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground import config
from highground.config import NO_RISK
from highground.functions.labels import sql_list
from highground.operators.fitting import fit_fixed_effects
from highground.operators.joins import lookup_join
from highground.operators.quantiles import exact_median
from highground.operators.ranking import with_rank
from highground.plans import prices
from highground.plans.postcodes import AT_HIGH_FLOOD_RISK, FLOOD_EXPOSED
from highground.runtime import create_local_table

SEVERE_RISK = f"{AT_HIGH_FLOOD_RISK} OR erosion_risk IN {config.SEVERE_EROSION}"

# Dummy variables for the price regression. The baseline is a detached resale outside the flood zones.
PRICE_TERMS = {
    "fz3": "flood_zone = 'FZ3'",
    "fz2": "flood_zone = 'FZ2'",
    "type_s": "property_type = 'S'",
    "type_t": "property_type = 'T'",
    "type_f": "property_type = 'F'",
    "type_o": "property_type = 'O'",
    "new_build": "old_new = 'Y'",
}

_AT_EROSION_RISK = f"erosion_risk IN ({sql_list(config.EROSION_PENALTIES)})"
_FLOOD_EXPOSED_OR_NO_RISK = f"({FLOOD_EXPOSED} OR flood_zone = '{NO_RISK}')"


def with_indicators(df: DataFrame, terms: dict[str, str]) -> DataFrame:
    """Add an indicator column for each term: 1 where its condition is true, otherwise 0."""
    return df.selectExpr(
        "*",
        *(f"if({condition}, 1D, 0D) AS {name}" for name, condition in terms.items()),
    )


def summarise_exposure_by_area(
    labelled_postcodes: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Count each area's postcodes by flood zone and rank the areas by the number exposed."""
    counts = labelled_postcodes.groupBy("area_code").agg(
        F.expr("count(*) AS postcode_count"),
        F.expr("count_if(flood_zone = 'FZ3') AS fz3_count"),
        F.expr("count_if(flood_zone = 'FZ2') AS fz2_count"),
    )
    areas = (
        boundaries.select("area_code", "area_name")
        .join(counts, "area_code", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(100 * (fz3_count + fz2_count), postcode_count) AS exposed_pct",
        )
    )
    return with_rank(
        areas, [F.expr("fz3_count + fz2_count").desc(), "area_code"], "exposure_rank"
    )


def compute_value_at_risk(sales: DataFrame, labelled_postcodes: DataFrame) -> DataFrame:
    """Count homes and sum their latest sale prices by area and hazard category."""
    hazard_sql = f"""CASE WHEN {FLOOD_EXPOSED} THEN if({_AT_EROSION_RISK}, 'both', 'flood')
                      ELSE if({_AT_EROSION_RISK}, 'erosion', 'neither') END AS hazard"""
    return (
        prices.get_latest_home_values(sales)
        .groupBy("postcode")
        .agg(F.expr("count(*) AS homes"), F.expr("sum(value) AS value"))
        .join(labelled_postcodes.filter("area_code IS NOT NULL"), "postcode")
        .groupBy("area_code", F.expr(hazard_sql))
        .agg(F.expr("sum(homes) AS home_count"), F.expr("sum(value) AS total_value"))
    )


def compute_flood_price_gap(
    sales: DataFrame, labelled_postcodes: DataFrame
) -> DataFrame:
    """Compare median prices inside and outside the flood zones for each area and year."""
    postcode_lookup = labelled_postcodes.filter(
        f"area_code IS NOT NULL AND {_FLOOD_EXPOSED_OR_NO_RISK}"
    ).selectExpr("postcode", "area_code", f"{FLOOD_EXPOSED} AS exposed")
    enriched_sales = lookup_join(
        sales.select("postcode", "year", "price"), postcode_lookup, ["postcode"]
    )
    return (
        exact_median(enriched_sales, ["area_code", "year", "exposed"], "price")
        .groupBy("area_code", "year")
        .agg(
            F.expr("sum(if(exposed, count, 0)) AS exposed_count"),
            F.expr("sum(if(exposed, 0, count)) AS dry_count"),
            F.expr("max(if(exposed, median, NULL)) AS exposed_median"),
            F.expr("max(if(exposed, NULL, median)) AS dry_median"),
        )
        .selectExpr("*", "try_divide(exposed_median, dry_median) AS price_ratio")
    )


def build_hazard_cube(sales: DataFrame, labelled_postcodes: DataFrame) -> DataFrame:
    """Count postcodes and sales for each combination of hazard labels, marking subtotals as ``(all)``."""
    hazard_cols = ["flood_zone", "erosion_risk", "heat_risk"]
    return (
        labelled_postcodes.join(sales.groupBy("postcode").count(), "postcode")
        .groupBy(hazard_cols)
        .agg(F.expr("count(*) AS postcodes"), F.expr("sum(count) AS sales"))
        .cube(hazard_cols)
        .agg(
            F.expr("sum(postcodes) AS postcode_count"),
            F.expr("sum(sales) AS sale_count"),
        )
        .fillna("(all)", hazard_cols)
    )


def estimate_price_effects(
    sales: DataFrame, labelled_postcodes: DataFrame
) -> DataFrame:
    """Regress log price on :data:`PRICE_TERMS` with district-by-year fixed effects."""
    valid_sales = sales.filter(
        f"price > 0 AND property_type IN {config.PROPERTY_TYPES}"
    ).selectExpr(
        "postcode", "year", "property_type", "old_new", "ln(price) AS log_price"
    )
    postcode_lookup = prices.filter_with_district(
        labelled_postcodes.filter(_FLOOD_EXPOSED_OR_NO_RISK).select(
            "postcode", "flood_zone"
        )
    )
    observations = with_indicators(
        lookup_join(valid_sales, postcode_lookup, ["postcode"]), PRICE_TERMS
    )
    fit = fit_fixed_effects(
        observations, ["postcode_district", "year"], list(PRICE_TERMS), "log_price"
    )
    return create_local_table(
        sales.sparkSession,
        [
            (term, fit.coefficients[term], int(fit.term_totals[term]), fit.row_count)
            for term in PRICE_TERMS
        ],
        "term string, coefficient double, term_count bigint, sale_count bigint",
    )
