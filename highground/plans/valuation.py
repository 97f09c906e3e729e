"""Hedonic sale price model: log price = yearly price level + property features + location effects.

Feature coefficients are fitted by least squares with district and year fixed effects. The residuals,
net of the yearly level, are then fitted hierarchically: by district (with a linear trend), by postcode
and by home. Each effect is shrunk towards zero when it has few sales. The effects are stored as
DataFrames because they grow with the number of homes, so they are never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.config import SEVERE_EROSION
from highground.operators.fitting import fit_fixed_effects
from highground.operators.joins import lookup_join
from highground.operators.quantiles import exact_median
from highground.plans import prices
from highground.plans.exposure import PRICE_TERMS, with_indicators
from highground.runtime import run_concurrently, create_local_table, materialise

_TERMS = PRICE_TERMS | {
    "leasehold": "duration = 'L'",
    "severe_erosion": f"erosion_risk IN {SEVERE_EROSION}",
    "mild_erosion": "erosion_risk IN ('low', 'medium')",
}
_LEVEL = "level"

# Shrinkage prior per location key, coarsest first, as a pseudo-count of sales with zero residual.
_PRIOR_SALES = {"postcode_district": 0.3, "postcode": 4.0, "home": 1.0}

# Ridge penalty on the slope for location keys with a trend, in squared years from the mean sale date.
_PRIOR_SPREAD = {"postcode_district": 1000.0}

# Clip log-price residuals to this distance from the yearly median to limit the impact of data entry errors.
_RESIDUAL_LIMIT = 1.5
_HALF_LIFE_YEARS = 8
_TREND_YEARS = 5


def build_examples(sales: DataFrame, labelled_postcodes: DataFrame) -> DataFrame:
    """Return the sales with a positive price, with all the input columns the model needs."""
    columns = ("transaction_id", "postcode", "date_of_transfer", "price", "year")
    sales = prices.normalise_address(sales.filter("price > 0")).selectExpr(
        *columns, "property_type", "old_new", "duration", f"{prices.HOME_HASH} AS home"
    )
    hazards = labelled_postcodes.select("postcode", "flood_zone", "erosion_risk")
    return lookup_join(sales, hazards, ["postcode"], "left")


def _encode_features(df: DataFrame) -> DataFrame:
    return with_indicators(prices.with_district(df), _TERMS)


def _linear_predictor_sql(coefficients: dict[str, float]) -> str:
    return " + ".join(f"{term} * {coefficients[term]}D" for term in _TERMS)


def _extrapolate_level(levels: dict[int, float], year: int) -> float:
    """Linearly extrapolate recent price levels to ``year``. If only one level is known, return it."""
    years = sorted(levels)[-_TREND_YEARS:]
    trend = np.polyfit(
        np.array(years) - year, [levels[y] for y in years], min(len(years) - 1, 1)
    )
    return float(trend[-1])


def _fit_location_effects(residuals: DataFrame) -> dict[str, DataFrame]:
    """Fit each location's ``effect`` at time 0 from the residual ``r``, time ``t`` and weight ``w`` columns."""
    products = {
        "w": "w",
        "wr": "w * r",
        "wt": "w * t",
        "wtt": "w * t * t",
        "wtr": "w * t * r",
    }
    sums = residuals.groupBy(*_PRIOR_SALES).agg(
        *(F.expr(f"sum({p}) AS {name}") for name, p in products.items())
    )
    sums = materialise(sums.filter("w > 0"))
    effects = {}
    for key, prior in _PRIOR_SALES.items():
        denominator = f"sum(wtt) - sum(wt) * sum(wt) / sum(w) + double('{_PRIOR_SPREAD.get(key, 'inf')}')"
        slope = f"(sum(wtr) - sum(wt) * sum(wr) / sum(w)) / ({denominator})"
        effect = f"sum(wr) / (sum(w) + {prior}D) - {slope} * sum(wt) / sum(w)"
        fits = sums.groupBy(key).agg(
            F.expr(f"{effect} AS effect"), F.expr(f"{slope} AS slope")
        )
        fits = materialise(fits.filter(f"{key} IS NOT NULL"))
        effects[key] = fits.drop("slope")
        sums = lookup_join(sums, fits, [key], "left").selectExpr(
            "* EXCEPT (wr, wtr, effect, slope)",
            "wr - coalesce(effect * w + slope * wt, 0) AS wr",
            "wtr - coalesce(effect * wt + slope * wtt, 0) AS wtr",
        )
    return effects


@dataclass(frozen=True)
class PriceModel:
    coefficients: dict[str, float]
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, target_year: int) -> PriceModel:
        """Fit a model of prices in ``target_year``. Requires at least one row from :func:`build_examples`."""
        df = _encode_features(train_df).selectExpr("*", "ln(price) AS log_price")
        fit = fit_fixed_effects(
            df, ["postcode_district", "year"], list(_TERMS), "log_price"
        )
        coefficients = {term: value or 0.0 for term, value in fit.coefficients.items()}

        df = df.selectExpr(
            "*", f"log_price - ({_linear_predictor_sql(coefficients)}) AS plain"
        )
        # Rounding leaves about 11,000 distinct values in the bucket that one task has to sort.
        medians = exact_median(df, ["year"], "exp(round(plain, 6))")
        levels = dict(medians.selectExpr("year", "ln(median)").collect())
        level_sql = f"CASE year {' '.join(f'WHEN {y} THEN {v}D' for y, v in levels.items())} END"
        residuals = df.selectExpr(
            *_PRIOR_SALES,
            f"greatest(-{_RESIDUAL_LIMIT}D, least({_RESIDUAL_LIMIT}D, plain - {level_sql})) AS r",
            f"year - {target_year} AS t",
            f"pow(0.5, ({target_year} - year) / {_HALF_LIFE_YEARS}) AS w",
        )
        return cls(
            coefficients | {_LEVEL: _extrapolate_level(levels, target_year)},
            _fit_location_effects(residuals),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_price`` column. Locations not seen in training get an effect of zero."""
        baseline_sql = (
            f"{self.coefficients[_LEVEL]}D + {_linear_predictor_sql(self.coefficients)}"
        )
        estimates = _encode_features(df).selectExpr(
            *df.columns, "postcode_district", f"{baseline_sql} AS estimate"
        )
        for key, effects in self.effects.items():
            estimates = lookup_join(estimates, effects, [key], "left").selectExpr(
                "* EXCEPT (estimate, effect)",
                "estimate + coalesce(effect, 0) AS estimate",
            )
        return estimates.selectExpr(*df.columns, "exp(estimate) AS predicted_price")

    def save(self, spark: SparkSession, folder: str) -> None:
        terms = create_local_table(
            spark, self.coefficients.items(), "term string, coefficient double"
        )
        tables = self.effects | {"terms": terms.coalesce(1)}

        def make_writer(name: str):
            return lambda: tables[name].write.parquet(f"{folder}/{name}", "overwrite")

        run_concurrently(spark, *map(make_writer, tables))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PriceModel:
        effects = {key: spark.read.parquet(f"{folder}/{key}") for key in _PRIOR_SALES}
        return cls(dict(spark.read.parquet(f"{folder}/terms").collect()), effects)
