"""End-to-end tests of the jobs, from source files to the data lake, against hand-computed values."""

from __future__ import annotations

import json
import logging
import re
import shutil
from pathlib import Path

import pytest

from highground import cli
from highground.config import Weights
from highground.jobs.monthly import monthly_refresh
from highground.jobs.publish import publish
from highground.jobs.refresh import OPTIONAL_STAGES, STAGES, refresh
from highground.plans import reports
from highground.plans.study import Study
from highground.sources import workspace as datasets
from highground.sources.inputs import InputError, Inputs
from highground.sources.workspace import Workspace
from tests import formats, village
from tests.village import make_sale_line


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    return village.write(tmp_path_factory.mktemp("inputs"))


@pytest.fixture(scope="module")
def finished(spark, paths, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("workspace")))
    refresh(Study(Inputs(spark, paths=paths)), workspace)
    return workspace


@pytest.fixture
def workspace(spark, finished, tmp_path):
    """Return a copy of the fully refreshed workspace that a test can safely modify."""
    return Workspace(spark, str(shutil.copytree(finished.root, tmp_path / "workspace")))


def collect_column(workspace: Workspace, dataset: str, column: str) -> list:
    return [
        row[column] for row in workspace.table(dataset).orderBy("postcode").collect()
    ]


def test_postcode_signals_and_scores(finished):
    expected = {
        (datasets.POSTCODE_FLOOD, "flood_zone"): ["FZ3", "FZ2", "none", "none", "none"],
        (datasets.POSTCODE_EROSION, "erosion_risk"): [
            "none",
            "none",
            "critical",
            "low",
            "none",
        ],
        (datasets.POSTCODE_EROSION, "legacy_risk"): [
            "none",
            "none",
            "low",
            "low",
            "none",
        ],
        (datasets.POSTCODE_HEAT, "heat_days_per_year"): [0, 0, 0.05, 0.05, 0.05],
        (datasets.POSTCODE_MIGRATION, "net_migration_rate"): [-25, -25, 25, 25, None],
        (datasets.POSTCODE_SCORES, "price_growth_pct"): [50, 50, -10, 20, 20],
        (datasets.POSTCODE_SCORES, "climate_score"): [47.5, 60, 52.5, 76.4, 71.4],
    }
    assert {key: collect_column(finished, *key) for key in expected} == expected


def test_area_scores_are_exported_to_geojson(finished):
    features = json.loads(Path(finished.path(datasets.AREA_GEOJSON)).read_text())[
        "features"
    ]
    assert sorted(tuple(feature["properties"].values()) for feature in features) == [
        ("A", "Área A", 53.75, 0.25, 1, 0, 1, 2, "C — Average"),
        ("B", "Área B", 64.45, 1, 0.38, 1, 0.22, 2, "B — Attractive"),
        ("C", "Área C", *[None] * 7),
    ]
    assert features[0]["geometry"]["coordinates"][0][0] == pytest.approx(
        [-2, 52.6], abs=0.1
    )
    breakdown_df = reports.build_factor_breakdown(
        finished.table(datasets.AREA_SCORES), ["A", "C"]
    )
    assert [row.pct for row in sorted(breakdown_df.collect())] == [
        25,
        100,
        0,
        100,
        50,
        50,
        50,
        50,
    ]


def test_validation_log_counts_raw_rows(spark, finished):
    audit_df = spark.read.csv(finished.path(datasets.SALES_AUDIT), header=True)
    assert audit_df.collect() == [("all.csv", "1", "10", "1", "1", "0", "1", "0")]


EXPECTED_REPORTS = {
    "clean_sales": [
        "Skipped 1 malformed lines",
        "1 files, such as all.csv, lack 1 prices and 1 postcodes",
        "10 7 3 30.0 2017-06-01 2024-06-01 5 2",
    ],
    "flood_layer": ["Saved 5 flood features, of which 0 are empty"],
    "erosion_layer": [
        "min 0.3, max 11.0",
        "1 unknown",
        "low 2 50.0 critical 1 25.0 unknown 1 25.0",
    ],
    "postcode_flood_risk": ["none 3 60.0 FZ2 1 20.0 FZ3 1 20.0"],
    "postcode_heat_risk": ["max 0.05; farthest cell", "negligible 5 100.0"],
    "postcode_migration": [
        "total_moves 3 80.0",
        "1 areas have no migration flows",
        "B 20.0 top 1 A -20.0 top 2 A -20.0 bottom 1",
        "strong_decline 2 40.0 strong_growth 2 40.0 unknown 1 20.0",
    ],
    "postcode_scores": [
        "neutral placeholder",
        "[52.5, 60.0, 71.4]",
        "median_pct 2 20.0",
        "AA1 50.0 BB1 -10.0",
    ],
    "area_scores": [
        "top 01 B Área B 64.45",
        "bottom 01 A Área A 53.75",
        "B — Attractive 1 50.0",
    ],
    "sales_profile": ["|-- price: long", "ROAD", "(only the first 3 rows are shown)"],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_each_stage_logs_its_metrics(spark, paths, workspace, caplog, name):
    (stage,) = (stage for stage in STAGES + OPTIONAL_STAGES if stage.name == name)
    with caplog.at_level(logging.INFO, "highground"):
        stage.run(Study(Inputs(spark, paths=paths)), workspace)
    log_text = re.sub(r"\s+", " ", caplog.text)
    for expected in EXPECTED_REPORTS[name]:
        assert expected in log_text


def test_refresh_reruns_only_stale_or_corrupt_stages(spark, paths, workspace):
    def refresh_and_list_rerun_stages(**settings):
        summary_df = refresh(Study(Inputs(spark, paths=paths), **settings), workspace)
        return [row.stage for row in summary_df.collect() if not row.reused]

    assert refresh_and_list_rerun_stages() == []
    next(Path(workspace.path(datasets.POSTCODE_HEAT)).glob("*.parquet")).write_bytes(
        b""
    )
    assert refresh_and_list_rerun_stages(weights=Weights(1, 0, 0, 0, 0)) == [
        "postcode_heat_risk",
        "postcode_scores",
        "area_scores",
    ]
    assert collect_column(workspace, datasets.POSTCODE_SCORES, "climate_score") == [
        0,
        50,
        100,
        100,
        100,
    ]


def test_refresh_fails_on_invalid_inputs_before_writing(spark, paths, tmp_path):
    unlabelled_geojson = formats.make_feature_collection(
        [formats.make_feature([[[(0, 0)]]], zone="FZ3")]
    )
    invalid_paths = {
        "flood_features": formats.write_files(
            tmp_path / "flood", {"a.geojson": unlabelled_geojson}
        ),
        "migration_flows": str(tmp_path / "absent.parquet"),
    }
    with pytest.raises(
        InputError, match="no column flood_zone.*migration_flows is missing"
    ):
        refresh(
            Study(Inputs(spark, paths=paths | invalid_paths)),
            Workspace(spark, str(tmp_path / "out")),
        )
    assert not (tmp_path / "out").exists()


def test_publish_overwrites_datasets_and_skips_missing_ones(
    spark, finished, tmp_path, caplog
):
    layers = {
        "silver": (datasets.CLEAN_SALES, "absent.parquet"),
        "gold": (datasets.AREA_SCORES, datasets.AREA_GEOJSON),
    }
    for _ in range(2):
        manifest = (
            publish(finished, str(tmp_path), layers)
            .select("status", "row_count")
            .collect()
        )
        assert manifest == [
            ("published", 7),
            ("skipped", None),
            ("published", 3),
            ("published", 3),
        ]
    assert "absent.parquet" in caplog.text
    published_df = Workspace(spark, str(tmp_path / "gold")).polygons(
        datasets.AREA_SCORES
    )
    assert sorted(published_df.collect()) == sorted(
        finished.polygons(datasets.AREA_SCORES).collect()
    )


def test_monthly_refresh_adds_and_removes_postcodes_as_sales_change(
    spark, paths, workspace, tmp_path
):
    lines = [
        make_sale_line("2", 1, 2019, "", "D"),
        make_sale_line("12", 90, 2025, "DD1 1"),
    ]
    updates_dir = formats.write_files(
        tmp_path / "changes", {"2025-03.csv": "\n".join(lines)}
    )
    study = Study(Inputs(spark, paths=paths | {"price_paid_updates": updates_dir}))
    first_run = sorted(monthly_refresh(study, workspace).collect())
    assert [(row.old_postcodes, row.new_postcodes) for row in first_run] == [
        (2, 1),
        (2, 2),
        (None, 1),
    ]
    assert collect_column(workspace, datasets.POSTCODE_FLOOD, "flood_zone") == [
        "FZ3",
        "none",
        "none",
        "none",
        "FZ3",
    ]
    assert collect_column(workspace, datasets.POSTCODE_HEAT, "heat_days_per_year") == [
        0,
        0.05,
        0.05,
        0.05,
        0.05,
    ]

    second_run = sorted(monthly_refresh(study, workspace).collect())
    assert [
        (row.new_score, row.score_change, row.band_changed) for row in second_run
    ] == [(row.new_score, 0, False) for row in first_run]


def test_cli_runs_jobs_on_stored_results(workspace, tables, capsys):
    cli.main(["map_tiles", "--workspace", workspace.root])
    coarsest_tiles_df = workspace.spark.read.parquet(
        f"{workspace.path(datasets.SCORE_TILES)}/tile_size=64000"
    )
    assert coarsest_tiles_df.select(
        "postcode_count", "exposed_count", "max_score"
    ).collect() == [(5, 2, 76.4)]

    cli.main(
        [
            "query",
            "migration.net_migration",
            "--inputs",
            tables,
            "--workspace",
            workspace.root,
        ]
    )
    assert "net_rank" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError, match="run its job first"):
        cli.main(["postcode_scores", "--workspace", f"{workspace.root}/empty"])
