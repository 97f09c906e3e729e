"""Pipeline stages from raw inputs to area scores, and a runner that can resume an interrupted run.

A completed stage writes a manifest inside its output dataset to record the dataset's dependencies.
Overwriting the dataset deletes the manifest, and any change to inputs, settings or upstream stages
invalidates it, so a stage's output is reused only if rerunning the stage would give the same result.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from highground.jobs import layers, postcodes, sales, scores, valuation
from highground.jobs.publish import publish
from highground.jobs.sales_table import SalesTable
from highground.plans.scores import join_layers
from highground.plans.study import Study
from highground.runtime import run_concurrently, create_local_table, scratch_scope
from highground.sources import files
from highground.sources.workspace import (
    AREA_GEOJSON,
    AREA_SCORES,
    CLEAN_SALES,
    COVERAGE_SKETCHES,
    EROSION_LAYER,
    FLOOD_LAYER,
    FLOOD_OUTLINES,
    POSTCODE_EROSION,
    POSTCODE_FLOOD,
    POSTCODE_HEAT,
    POSTCODE_MIGRATION,
    POSTCODE_SCORES,
    PRICE_MODEL,
    SALES_AUDIT,
    SALES_PROFILE,
    SCORE_TILES,
    Workspace,
)

log = logging.getLogger(__name__)

_RECEIPT = "_RECEIPT"


@dataclass(frozen=True)
class Stage:
    """A job, the datasets that it ``writes`` (primary output first), and its dependencies."""

    name: str
    job: Callable[[Study, Workspace], DataFrame]
    writes: tuple[str, ...]
    inputs: tuple[str, ...] = ()
    reads: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()

    def run(self, study: Study, workspace: Workspace) -> DataFrame:
        return self.job(
            load_study_from_workspace(study, workspace, self.reads), workspace
        )


STAGES = (
    Stage(
        "clean_sales", sales.ingest, (CLEAN_SALES, SALES_AUDIT), inputs=("price_paid",)
    ),
    Stage(
        "flood_layer",
        layers.store_flood_layer,
        (FLOOD_LAYER,),
        inputs=("flood_features",),
    ),
    Stage(
        "postcode_flood_risk",
        postcodes.store_flood_risk,
        (POSTCODE_FLOOD,),
        inputs=("postcode_directory",),
        reads=(CLEAN_SALES, FLOOD_LAYER),
    ),
    Stage(
        "erosion_layer",
        layers.store_erosion_layer,
        (EROSION_LAYER,),
        inputs=("erosion_zones",),
    ),
    Stage(
        "postcode_erosion_risk",
        postcodes.store_erosion_risk,
        (POSTCODE_EROSION,),
        reads=(POSTCODE_FLOOD, EROSION_LAYER),
    ),
    Stage(
        "postcode_heat_risk",
        postcodes.store_heat_risk,
        (POSTCODE_HEAT,),
        inputs=("climate_readings", "climate_cells", "climate_axes"),
        reads=(POSTCODE_FLOOD,),
        settings=("scenario",),
    ),
    Stage(
        "postcode_migration",
        postcodes.store_migration,
        (POSTCODE_MIGRATION,),
        inputs=("area_boundaries", "migration_flows"),
        reads=(POSTCODE_FLOOD,),
    ),
    Stage(
        "postcode_scores",
        scores.store_postcode_scores,
        (POSTCODE_SCORES,),
        reads=(CLEAN_SALES, POSTCODE_FLOOD, POSTCODE_EROSION, POSTCODE_MIGRATION),
        settings=("weights", "periods"),
    ),
    Stage(
        "area_scores",
        scores.store_area_scores,
        (AREA_SCORES, AREA_GEOJSON),
        inputs=("area_boundaries",),
        reads=(POSTCODE_SCORES, POSTCODE_MIGRATION),
    ),
)

# Jobs that run on demand rather than in every refresh.
OPTIONAL_STAGES = (
    Stage("sales_files", sales.ingest_files, (CLEAN_SALES, SALES_AUDIT)),
    Stage("sales_profile", sales.profile, (SALES_PROFILE,), reads=(CLEAN_SALES,)),
    Stage(
        "key_coverage", sales.store_coverage, (COVERAGE_SKETCHES,), reads=(CLEAN_SALES,)
    ),
    Stage("flood_pages", layers.assemble_flood_layer, (FLOOD_LAYER,)),
    Stage(
        "flood_outlines",
        layers.store_flood_outlines,
        (FLOOD_OUTLINES,),
        reads=(FLOOD_LAYER,),
    ),
    Stage(
        "map_tiles",
        scores.store_map_tiles,
        (SCORE_TILES,),
        reads=(POSTCODE_SCORES, POSTCODE_FLOOD),
    ),
    Stage(
        "price_model",
        valuation.train_and_test,
        (PRICE_MODEL,),
        reads=(CLEAN_SALES, POSTCODE_FLOOD, POSTCODE_EROSION),
    ),
)


def load_study_from_workspace(
    study: Study, workspace: Workspace, dataset_names: Sequence[str]
) -> Study:
    """Return a new study that reads the named datasets from the workspace instead of computing them."""
    study = replace(study)
    read_table = workspace.table
    if CLEAN_SALES in dataset_names:
        study.sales = SalesTable(workspace).read()
    if FLOOD_LAYER in dataset_names:
        study.flood_layer = workspace.polygons(FLOOD_LAYER)
    if EROSION_LAYER in dataset_names:
        study.erosion_layer = workspace.polygons(EROSION_LAYER)
    signal_dfs = [
        read_table(name) for name in postcodes.SIGNAL_TABLES if name in dataset_names
    ]
    if signal_dfs:
        study.points = signal_dfs[0].select("postcode", "x", "y")
    if {POSTCODE_FLOOD, POSTCODE_EROSION} <= set(dataset_names):
        study.hazards = join_layers(*signal_dfs)
    if set(postcodes.SIGNAL_TABLES) <= set(dataset_names):
        study.signals = study.hazards
    if POSTCODE_SCORES in dataset_names:
        scores_df = read_table(POSTCODE_SCORES).drop("net_migration_rate")
        study.postcode_scores = join_layers(*signal_dfs, scores_df)
    return study


def _read_valid_manifest(workspace: Workspace, dataset: str) -> dict | None:
    """Return the dataset's manifest, or None if it is missing, corrupt or no longer matches the dataset's size."""
    spark = workspace.spark
    directory = workspace.path(dataset)
    if not files.exists(spark, f"{directory}/{_RECEIPT}"):
        return None
    content = files.read_bytes(spark, f"{directory}/{_RECEIPT}")
    try:
        manifest = json.loads(content)
    except ValueError:
        return None
    return (
        manifest
        if files.size_in_bytes(spark, directory) == manifest["bytes"] + len(content)
        else None
    )


def _get_stage_dependencies(stage: Stage, study: Study, workspace: Workspace) -> dict:
    """Return the input versions, settings and upstream run IDs that the stage's output depends on."""
    dependencies = {
        name: files.version(study.spark, study.inputs.path(name))
        for name in stage.inputs
    }
    dependencies |= {name: repr(getattr(study, name)) for name in stage.settings}
    for dataset in stage.reads:
        dependencies[dataset] = (
            _read_valid_manifest(workspace, dataset) or {"run": uuid.uuid4().hex}
        )["run"]
    if CLEAN_SALES in stage.reads:
        dependencies["merges"] = SalesTable(workspace).merges()
    return dependencies


def _run_or_reuse(stage: Stage, study: Study, workspace: Workspace) -> tuple[int, bool]:
    """Run the stage unless it is up to date, and return its row count and whether its output was reused."""
    dependencies = _get_stage_dependencies(stage, study, workspace)
    manifest = _read_valid_manifest(workspace, stage.writes[0])
    if (
        manifest
        and manifest["basis"] == dependencies
        and all(map(workspace.has, stage.writes))
    ):
        log.info("Reusing %s", stage.name)
        return manifest["rows"], True
    with scratch_scope(study.spark):
        row_count = stage.run(study, workspace).count()
    directory = workspace.path(stage.writes[0])
    size_bytes = files.size_in_bytes(study.spark, directory)
    manifest = {
        "run": uuid.uuid4().hex,
        "basis": dependencies,
        "rows": row_count,
        "bytes": size_bytes,
    }
    files.write_bytes(
        study.spark, f"{directory}/{_RECEIPT}", json.dumps(manifest).encode()
    )
    return row_count, False


def refresh(
    study: Study,
    workspace: Workspace,
    lake: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Bring the stages up to date, publish to ``lake`` if one is given, and return a per-stage summary.

    Independent stages run concurrently.
    """
    study.inputs.check({name for stage in STAGES for name in stage.inputs})
    stage_names = [stage.name for stage in STAGES]
    stages = STAGES[: stage_names.index(stop_after or stage_names[-1]) + 1]
    results: dict[Stage, tuple[int, bool]] = {}
    while pending_stages := [stage for stage in stages if stage not in results]:
        pending_outputs = {
            dataset for stage in pending_stages for dataset in stage.writes
        }
        ready_stages = [
            stage for stage in pending_stages if pending_outputs.isdisjoint(stage.reads)
        ]
        tasks = (
            partial(_run_or_reuse, stage, study, workspace) for stage in ready_stages
        )
        results |= zip(ready_stages, run_concurrently(study.spark, *tasks), strict=True)
    if lake is not None:
        publish(workspace, lake)
    return create_local_table(
        study.spark,
        [
            (stage_no, stage.name, *results[stage])
            for stage_no, stage in enumerate(stages, 1)
        ],
        "stage_no int, stage string, row_count bigint, reused boolean",
    )
