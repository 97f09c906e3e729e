"""Streaming jobs for flood features, migration flows and temperatures.

Each job stores its table and checkpoint in the given folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.config import FLOOD_ZONES, HEAT_SCENARIO, NO_RISK, HeatScenario
from highground.functions.labels import first_label
from highground.operators.containment import (
    PolygonIndex,
    index_polygons,
    filter_candidate_points,
    aggregate_containing_polygons,
)
from highground.plans import heat, layers, migration
from highground.runtime import (
    run_concurrently,
    materialise,
    materialise_with_metrics,
    repartition_series,
)
from highground.sources import geojson
from highground.sources.batches import BatchLog, UpsertTable
from highground.streaming.job import (
    StreamJob,
    create_batch_writer,
    upsert_aggregate,
    table_path,
)

_CELL_YEAR_KEYS = ["cell_id", "cal_year"]

# Stored rows are partitioned spatially so that a batch reads only nearby partitions. Map tiles of this size
# in metres, and ranges of adjacent climate cells, are mapped by modulo to a fixed number of partitions.
_TILE_METRES, _TILES_A_SIDE = 2**17, 16
_CELL_BUCKET_SQL = "int(pmod(cell_id DIV 64, 64)) AS bucket"


def net_migration(flows: DataFrame, folder: str) -> StreamJob:
    """Maintain the flows, net migration and trend for each area."""
    return upsert_aggregate(
        migration.with_migration_trend(migration.net_flows(flows)),
        ["area_code"],
        folder,
    )


def _tile_id_sql(x: str, y: str) -> str:
    column, row = (
        f"pmod(floor({axis} / {_TILE_METRES}), {_TILES_A_SIDE})" for axis in (x, y)
    )
    return f"int({column} * {_TILES_A_SIDE} + {row})"


def _build_tile_filter(index: PolygonIndex) -> Column:
    """Build a partition filter for the ``tile`` values that may overlap the indexed polygons."""
    cell_tile_sql = (
        f"array({_tile_id_sql(f'cell_x * {index.width}', f'cell_y * {index.width}')})"
    )
    tiles_sql = f"explode(if({index.width} > {_TILE_METRES}, sequence(0, {_TILES_A_SIDE**2 - 1}), {cell_tile_sql}))"
    return F.col("tile").isin(
        [tile for (tile,) in index.pieces.selectExpr(tiles_sql).distinct().collect()]
    )


def flood_risk(features: DataFrame, folder: str, points: DataFrame) -> StreamJob:
    """Maintain the most severe flood zone and the flood feature count for each of the ``points``.

    Each batch indexes only its own features, tests only the postcodes in their grid cells, and upserts
    only the postcodes that they contain.
    """
    points_log = BatchLog(
        features.sparkSession, f"{folder}/points", partition_by="tile"
    )
    points_log.append(
        0, points.selectExpr("postcode", "x", "y", f"{_tile_id_sql('x', 'y')} AS tile")
    )
    points = points_log.read(0).drop("batch")
    table = UpsertTable(
        features.sparkSession, table_path(folder), ["postcode"], partition_by="tile"
    )
    if not table.has(0):
        table.upsert(
            points.selectExpr(
                "postcode", "tile", f"'{NO_RISK}' AS flood_zone", "0L AS feature_count"
            ),
            0,
        )
    worst_zone = first_label("flood_zone", FLOOD_ZONES)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = geojson.parse_geometry(
            batch_df.filter("flood_zone IS NOT NULL"), "geom_json"
        )
        index = index_polygons(
            layers.flood_layer(labelled_df).select(
                "feature_id", "flood_zone", "geometry"
            )
        )
        tile_filter = _build_tile_filter(index)
        aggregations = {
            "flood_zone": worst_zone,
            "feature_count": F.count_distinct("feature_id"),
        }
        matches_df = aggregate_containing_polygons(
            materialise(filter_candidate_points(points.filter(tile_filter), index)),
            index,
            aggregations,
        )
        matches_df = materialise(
            matches_df.filter("feature_count > 0").select(
                "postcode", "tile", *aggregations
            )
        )
        merged_df = (
            matches_df.union(
                table.read(batch_id, tile_filter, matching=matches_df).filter(
                    "feature_count > 0"
                )
            )
            .groupBy("postcode", "tile")
            .agg(
                worst_zone.alias("flood_zone"),
                F.expr("sum(feature_count) AS feature_count"),
            )
        )
        table.upsert(merged_df, batch_id + 1)

    return StreamJob(
        create_batch_writer(features, folder, upsert_batch),
        lambda: table.read().drop("tile"),
    )


def _merge_subtotals(totals: DataFrame) -> DataFrame:
    """Merge the subtotals of several batches into one row per key, with the latest batch ID."""
    agg_funcs = {
        "total": F.sum,
        "count": F.sum,
        "says_kelvin": F.bool_or,
        "batch": F.max,
    }
    group_keys = [name for name in totals.columns if name not in agg_funcs]
    return totals.groupBy(group_keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _merge_daily_subtotals(days: DataFrame) -> DataFrame:
    return _merge_subtotals(repartition_series(days, heat.CELL_DAY_KEYS))


def _compute_offsets_and_revisions(file_totals: BatchLog, batch_id: int) -> DataFrame:
    """Return each file's Celsius ``offset`` and a ``revised`` flag for whether this batch changed it."""
    previous_offsets_df = heat.infer_celsius_offsets(
        file_totals.read(max(batch_id - 1, 0))
    ).toDF("source_file", "earlier")
    return (
        heat.infer_celsius_offsets(file_totals.read(batch_id))
        .join(previous_offsets_df, "source_file", "left")
        .selectExpr("source_file", "offset", "offset != earlier AS revised")
    )


def _select_affected_days(
    days: DataFrame, incoming_df: DataFrame, revised_files_df: DataFrame | None
) -> DataFrame:
    """Return all daily subtotals for the (cell, year) keys in the incoming batch or a revised file.

    Filtering on the buckets and ID range of those cells lets the scan prune other regions.
    """
    affected_keys_df = incoming_df.select(*_CELL_YEAR_KEYS, "bucket")
    if revised_files_df is not None:
        affected_keys_df = affected_keys_df.union(
            days.join(revised_files_df, "source_file", "semi").select(
                affected_keys_df.columns
            )
        )
    affected_keys_df, metrics = materialise_with_metrics(
        affected_keys_df.distinct(),
        buckets="collect_set(bucket)",
        first="min(cell_id)",
        last="max(cell_id)",
    )
    cell_filter = F.col("bucket").isin(metrics["buckets"]) & F.col("cell_id").between(
        metrics["first"], metrics["last"]
    )
    # Use an inner join: Spark would push a semi join below the shuffle and sort the days in a few large tasks.
    return repartition_series(days.filter(cell_filter), _CELL_YEAR_KEYS).join(
        affected_keys_df.drop("bucket"), _CELL_YEAR_KEYS
    )


def heat_days(
    readings: DataFrame, folder: str, scenario: HeatScenario = HEAT_SCENARIO
) -> StreamJob:
    """Maintain the day and hot-day counts per cell and year as more ensemble members arrive.

    A late row can change the temperature unit inferred for its file, so daily subtotals are stored
    per file in their original units, and the years affected by a batch are recomputed from them.
    """
    spark = readings.sparkSession
    table = UpsertTable(spark, table_path(folder), _CELL_YEAR_KEYS)
    day_totals = BatchLog(
        spark,
        f"{folder}/days",
        _merge_daily_subtotals,
        partition_by="bucket",
        sort_by=_CELL_YEAR_KEYS,
    )
    file_totals = BatchLog(spark, f"{folder}/files", _merge_subtotals)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        subtotals_df = heat.compute_file_subtotals(
            repartition_series(batch_df, heat.CELL_DAY_KEYS), *heat.CELL_DAY_KEYS
        )
        incoming_df = materialise(subtotals_df.selectExpr("*", _CELL_BUCKET_SQL))
        per_file_df = _merge_subtotals(
            incoming_df.drop(*heat.CELL_DAY_KEYS, "bucket").withColumn(
                "batch", F.lit(batch_id)
            )
        )
        run_concurrently(
            spark,
            lambda: day_totals.append(batch_id, incoming_df.filter("count > 0")),
            lambda: file_totals.append(batch_id, per_file_df),
        )
        offsets_df, metrics = materialise_with_metrics(
            _compute_offsets_and_revisions(file_totals, batch_id),
            revised="count_if(revised)",
        )
        revised_files_df = offsets_df.filter("revised") if metrics["revised"] else None
        yearly_counts_df = (
            heat.compute_celsius_means(
                _select_affected_days(
                    day_totals.read(batch_id), incoming_df, revised_files_df
                ),
                offsets_df,
                heat.CELL_DAY_KEYS,
            )
            .groupBy(_CELL_YEAR_KEYS)
            .agg(
                F.expr("count(*) AS day_count"),
                F.expr(f"count_if({heat.is_hot_day_sql(scenario)}) AS hot_days"),
            )
        )
        table.upsert(yearly_counts_df, batch_id)

    return StreamJob(
        create_batch_writer(
            heat.filter_to_period(readings, scenario), folder, upsert_batch
        ),
        table.read,
    )
