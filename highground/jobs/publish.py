"""Publish workspace datasets to the layers of a data lake."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from highground.jobs.sales_table import SalesTable
from highground.runtime import run_concurrently, create_local_table
from highground.sources import files, geojson, geoparquet
from highground.sources import workspace as datasets
from highground.sources.workspace import Workspace

log = logging.getLogger(__name__)

LAYERS = {
    "silver": (
        datasets.CLEAN_SALES,
        datasets.FLOOD_LAYER,
        datasets.EROSION_LAYER,
        datasets.POSTCODE_FLOOD,
        datasets.POSTCODE_EROSION,
        datasets.POSTCODE_MIGRATION,
        datasets.POSTCODE_SCORES,
    ),
    "gold": (datasets.AREA_SCORES, datasets.AREA_GEOJSON),
}

_MANIFEST = (
    "layer string, dataset string, status string, row_count bigint, size_bytes bigint"
)


def _copy_parquet(spark: SparkSession, source: str, target: str) -> None:
    df = spark.read.parquet(source)
    if geo_metadata := geoparquet.read_geo_metadata(df):
        geoparquet.write_with_geo_metadata(df, target, geo_metadata)
    else:
        df.write.parquet(target, "overwrite")


def _copy(workspace: Workspace, layer: Workspace, dataset: str) -> DataFrame:
    """Copy a dataset to the lake layer, overwriting any existing version, and return the copy as a DataFrame."""
    spark = workspace.spark
    source = workspace.path(dataset)
    target = layer.path(dataset)
    if dataset == datasets.CLEAN_SALES:
        return layer.save_table(
            dataset, SalesTable(workspace).read().drop("updated_by"), "year"
        )
    if dataset.endswith(".geojson"):
        files.concatenate(spark, [source], target)
        return geojson.read_geojson(spark, target)
    _copy_parquet(spark, source, target)
    return layer.table(dataset)


def _publish_dataset(
    workspace: Workspace, lake: str, layer_name: str, dataset: str
) -> tuple:
    if not workspace.has(dataset):
        log.warning(
            "Skipped %s, which is missing or unfinished", workspace.path(dataset)
        )
        return layer_name, dataset, "skipped", None, None
    layer = Workspace(workspace.spark, f"{lake.rstrip('/')}/{layer_name}")
    if files.qualify_path(layer.spark, layer.root) == files.qualify_path(
        layer.spark, workspace.root
    ):
        raise ValueError(
            f"{layer.root} cannot be both the workspace and a layer of the lake"
        )
    row_count = _copy(workspace, layer, dataset).count()
    return (
        layer_name,
        dataset,
        "published",
        row_count,
        files.size_in_bytes(layer.spark, layer.path(dataset)),
    )


def publish(
    workspace: Workspace, lake: str, layers: Mapping[str, Sequence[str]] = LAYERS
) -> DataFrame:
    """Overwrite ``lake/layer/dataset`` for each fully written dataset and return a manifest."""
    tasks = [
        partial(_publish_dataset, workspace, lake, layer, dataset)
        for layer, dataset_names in layers.items()
        for dataset in dataset_names
    ]
    manifest = run_concurrently(workspace.spark, *tasks)
    sizes = [size for *_, size in manifest if size is not None]
    log.info(
        "Published %d datasets of %d bytes in all to %s", len(sizes), sum(sizes), lake
    )
    return create_local_table(workspace.spark, manifest, _MANIFEST)
