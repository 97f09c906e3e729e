"""Tests of the physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from highground.operators.quantiles import exact_median
from highground.plans import heat, migration, prices, sales
from highground.plans.study import AREA, EROSION, FLOOD, Study
from highground.queries.exposure import flood_price_gap
from highground.queries.heat import ensemble_spread, postcode_heat_risk
from highground.queries.prices import price_outliers
from highground.queries.scores import area_scores


@pytest.fixture
def study(spark, tables):
    return Study.of(spark, tables)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scans(monkeypatch, plan):
    """Return a function that counts a DataFrame's scans per input table, including intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda df: Counter(
        re.findall(r"^Location: .*/(\w+)\.parquet\]", plan(df), re.MULTILINE)
    )


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_cleaning_is_single_pruned_scan_without_python_udfs(study, plan):
    plan_text = plan(study.sales.select("postcode"))
    assert "EqualTo(ppd_category,A)" in plan_text
    assert count_shuffles(plan_text) == 0
    assert not re.search("Python|town_city", plan_text)


def test_scenario_period_filter_is_pushed_down(study, plan):
    assert re.search(
        r"PushedFilters: .*cal_year",
        plan(heat.filter_to_period(study.inputs.climate_readings)),
    )


def test_grid_coordinate_filter_does_not_inline_conversion(study, plan):
    centres_df = study.cell_centres
    assert plan(centres_df.filter("x + y > 0")).count("SQRT") == plan(centres_df).count(
        "SQRT"
    )


def test_net_flows_uses_one_shuffle(study, plan):
    assert count_shuffles(plan(migration.net_flows(study.inputs.migration_flows))) == 1


def test_medians_do_not_buffer_groups_in_memory(study, plan):
    for df in (
        exact_median(study.sales, ["year"], "price"),
        prices.district_growth(study.sales),
    ):
        assert not re.search("percentile|collect_list|SinglePartition", plan(df))


@pytest.mark.usefixtures("no_broadcast")
def test_large_spatial_joins_are_salted_equi_joins(study, plan):
    plan_text = plan(study.labelled(FLOOD, EROSION, AREA))
    assert re.search(
        r"hashpartitioning\(level#\d+, cell_x#\d+L, cell_y#\d+L, _left_lane", plan_text
    )
    assert not re.search("NestedLoop|Cartesian|Python", plan_text)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("query", "inputs"),
    [
        (postcode_heat_risk, ["climate_readings", "price_paid"]),
        (ensemble_spread, ["climate_readings"]),
        (
            area_scores,
            ["price_paid", "area_boundaries", "flood_features", "erosion_zones"],
        ),
        (price_outliers, ["price_paid"]),
        (flood_price_gap, ["price_paid"]),
    ],
)
def test_large_inputs_are_scanned_once(spark, tables, scans, query, inputs):
    scan_counts = scans(query(spark, tables))
    assert [scan_counts[name] for name in inputs] == [1] * len(inputs)


def test_profile_scans_sales_twice(study, scans):
    assert scans(sales.profile_sales(study.sales)) == {"price_paid": 2}
