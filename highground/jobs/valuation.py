"""The job that trains the price model and evaluates it on the latest year."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from highground.operators.quantiles import exact_median
from highground.plans import valuation
from highground.plans.prices import ADDRESS_COLUMNS
from highground.plans.study import Study
from highground.plans.valuation import PriceModel
from highground.runtime import run_concurrently, materialise_with_metrics
from highground.sources import workspace as datasets
from highground.sources.workspace import Workspace

log = logging.getLogger(__name__)

_SALE_COLUMNS = ("transaction_id", "postcode", "date_of_transfer", "price")


def train_and_test(study: Study, workspace: Workspace) -> DataFrame:
    """Train and save a model on all but the latest year, then reload it to predict that year's prices."""
    study.sharing_sales(
        *_SALE_COLUMNS, *ADDRESS_COLUMNS, "property_type", "old_new", "duration"
    )
    examples_df, year_range = materialise_with_metrics(
        valuation.build_examples(study.trades, study.hazards),
        first="min(year)",
        last="max(year)",
    )
    if year_range["first"] == year_range["last"]:
        log.warning("There are no sales before the latest year to learn from")
        return examples_df.selectExpr(*_SALE_COLUMNS, "0D AS predicted_price").filter(
            "false"
        )

    train_df = examples_df.filter(f"year < {year_range['last']}")
    test_df = examples_df.filter(f"year = {year_range['last']}")
    (last_train_year,) = train_df.selectExpr("max(year)").first()
    model_path = workspace.path(datasets.PRICE_MODEL)
    baseline, _ = run_concurrently(
        study.spark,
        exact_median(
            train_df.filter(f"year = {last_train_year}"), ["year"], "price"
        ).first,
        lambda: PriceModel.fit(train_df, year_range["last"]).save(
            study.spark, model_path
        ),
    )
    predictions_df, error_metrics = materialise_with_metrics(
        PriceModel.load(study.spark, model_path)
        .predict(test_df)
        .select(*_SALE_COLUMNS, "predicted_price"),
        model="avg(abs(ln(predicted_price / price)))",
        baseline=f"avg(abs(ln({baseline['median']}D / price)))",
    )
    log.info(
        "Mean absolute log error: model %(model).4f, last median %(baseline).4f",
        error_metrics,
    )
    return predictions_df
