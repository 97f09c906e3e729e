"""Command-line interface: ``python -m highground <command>``."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from highground.config import WEIGHTS, Weights
from highground.functions.roles import ROLES
from highground.jobs import monthly, publish, refresh
from highground.plans.scores import join_layers
from highground.plans.study import Study
from highground.runtime import session_builder
from highground.sources import workspace as datasets
from highground.sources.inputs import SCHEMAS, Inputs
from highground.sources.workspace import Workspace
from highground.streaming import sales, signals
from highground.streaming.job import StreamJob

Command = Callable[[argparse.Namespace, Study, Workspace], DataFrame]

_MAX_DISPLAY_ROWS = 100


def _start_risk_alerts(raw: DataFrame, folder: str, workspace: Workspace) -> StreamJob:
    hazards = join_layers(
        *map(workspace.table, (datasets.POSTCODE_FLOOD, datasets.POSTCODE_EROSION))
    )
    return sales.risk_alerts(raw, folder, hazards)


def _start_flood_risk(
    features: DataFrame, folder: str, workspace: Workspace
) -> StreamJob:
    points = workspace.table(datasets.POSTCODE_FLOOD).select("postcode", "x", "y")
    return signals.flood_risk(features, folder, points)


# Streaming job name -> (job factory, input source, whether the job reads workspace tables).
_STREAMS = {
    "sales_ingest": (sales.ingest, "price_paid", False),
    "monthly_district_sales": (sales.monthly_district_sales, "price_paid", False),
    "transaction_states": (sales.transaction_states, "price_paid_updates", False),
    "risk_alerts": (_start_risk_alerts, "price_paid", True),
    "flood_risk": (_start_flood_risk, "flood_features", True),
    "net_migration": (signals.net_migration, "migration_flows", False),
    "heat_days": (signals.heat_days, "climate_readings", False),
}


def _make_job_command(job: Callable[[Study, Workspace], DataFrame]) -> Command:
    return lambda options, study, workspace: job(study, workspace)


def _run_refresh(
    options: argparse.Namespace, study: Study, workspace: Workspace
) -> DataFrame:
    return refresh.refresh(study, workspace, options.lake, options.stop_after)


def _run_publish(
    options: argparse.Namespace, study: Study, workspace: Workspace
) -> DataFrame:
    return publish.publish(workspace, options.lake)


def _run_stream(
    options: argparse.Namespace, study: Study, workspace: Workspace
) -> DataFrame:
    create_job, source, reads_workspace = _STREAMS[options.name]
    job_args = (study.inputs.stream(source), workspace.path(f"streams/{options.name}"))
    job = create_job(*job_args, workspace) if reads_workspace else create_job(*job_args)
    job.catch_up()
    return job.read()


def _run_query(
    options: argparse.Namespace, study: Study, workspace: Workspace
) -> DataFrame:
    module, _, name = options.name.partition(".")
    query = getattr(importlib.import_module(f"highground.queries.{module}"), name)
    return workspace.save_table(
        f"queries/{name}.parquet", query(study.spark, options.inputs)
    )


def _make_key_value_parser(
    allowed_keys: Collection[str],
) -> Callable[[str], tuple[str, str]]:
    def parse(text: str) -> tuple[str, str]:
        key, _, value = text.partition("=")
        if key not in allowed_keys or not value:
            raise argparse.ArgumentTypeError(
                f"expected one of {', '.join(allowed_keys)}, then = and a value"
            )
        return key, value

    return parse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "highground", description="Score places by their climate risk."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, handler: Command
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary.splitlines()[0])
        subparser.add_argument(
            "--workspace", required=True, help="folder of the stored results"
        )
        subparser.add_argument(
            "--inputs", help="folder of the input tables, each named NAME.parquet"
        )
        subparser.add_argument(
            "--input",
            action="append",
            type=_make_key_value_parser(SCHEMAS),
            default=[],
            metavar="NAME=PATH",
            help="read one input from elsewhere, as Parquet or as published; may be repeated",
        )
        subparser.add_argument(
            "--field",
            action="append",
            type=_make_key_value_parser(ROLES),
            default=[],
            metavar="ROLE=NAME",
            help=f"name the input field that has a role: {', '.join(ROLES)}; may be repeated",
        )
        subparser.add_argument(
            "--published",
            type=datetime.fromisoformat,
            help="release date of change files with none in their path",
        )
        subparser.add_argument(
            "--weights",
            nargs=5,
            type=float,
            metavar=("FLOOD", "EROSION", "MIGRATION", "PRICE", "HEAT"),
            help="shares of the five factors, which must sum to 1",
        )
        subparser.set_defaults(run=handler)
        return subparser

    for stage in (*refresh.STAGES, *refresh.OPTIONAL_STAGES):
        add_command(stage.name, stage.job.__doc__, _make_job_command(stage.run))

    refresh_parser = add_command("refresh", refresh.refresh.__doc__, _run_refresh)
    refresh_parser.add_argument("--lake", help="root of the data lake to publish to")
    refresh_parser.add_argument(
        "--stop-after", choices=[stage.name for stage in refresh.STAGES]
    )

    add_command(
        "monthly",
        monthly.monthly_refresh.__doc__,
        _make_job_command(monthly.monthly_refresh),
    )

    publish_parser = add_command("publish", publish.publish.__doc__, _run_publish)
    publish_parser.add_argument("--lake", required=True, help="root of the data lake")

    stream_parser = add_command(
        "stream",
        "Let a streaming job catch up with the files in its input folder.",
        _run_stream,
    )
    stream_parser.add_argument("name", choices=_STREAMS)

    query_parser = add_command(
        "query",
        "Store the result of a ready-made query on the input tables.",
        _run_query,
    )
    query_parser.add_argument(
        "name",
        help="module and function in highground.queries, as in prices.repeat_sales",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    weights = Weights(*options.weights) if options.weights else WEIGHTS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("highground").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    inputs = Inputs(
        spark,
        options.inputs,
        dict(options.input),
        dict(options.field),
        options.published,
    )
    study = Study(inputs, weights)
    options.run(options, study, Workspace(spark, options.workspace)).drop(
        "geometry"
    ).show(_MAX_DISPLAY_ROWS)
