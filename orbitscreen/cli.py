"""The command line. Every command prints its result, if it has one, as one JSON object per line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, to_json

from orbitscreen.jobs.backfill import backfill
from orbitscreen.jobs.dashboard import (
    ALL_PANELS,
    Dashboard,
    publish_dashboard,
    publish_panels,
)
from orbitscreen.jobs.gold import count_catalog_objects
from orbitscreen.jobs.models import load_model, score_conjunctions, train_model
from orbitscreen.jobs.monitoring import health, monitored
from orbitscreen.jobs.nightly import Downloads, run_nights
from orbitscreen.jobs.radar import ingest_radar
from orbitscreen.jobs.silver import snapshot_globe, transform_positions
from orbitscreen.operators.collision_model import build_encounter_features
from orbitscreen.plans.registry import named_queries
from orbitscreen.runtime import build_session, materialize
from orbitscreen.sources import tables
from orbitscreen.sources.catalog import crawl
from orbitscreen.sources.inputs import (
    INPUT_SCHEMAS,
    read_bronze,
    read_input,
    read_positions,
)
from orbitscreen.sources.landing import read_downloads
from orbitscreen.sources.warehouse import Warehouse
from orbitscreen.streaming.watch import JOBS, watch_landing

_DATA_HELP = "folder of input tables or landed files"
_INSTANT_HELP = "an instant such as 2026-01-11T18:30, in UTC unless it names an offset"


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    with _get_monitoring_context(spark, options):
        report = options.run(spark, options)
    if report is not None:
        # Reports have a few rows per night, or are top-k lists.
        for (line,) in report.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)


def _get_monitoring_context(
    spark: SparkSession, options: argparse.Namespace
) -> AbstractContextManager[None]:
    """Commands that write to a warehouse leave their monitoring points in it."""
    if "root" not in options or options.run in (_show, _health):
        return nullcontext()
    component = (
        f"{options.command}-{options.job}" if "job" in options else options.command
    )
    return monitored(Warehouse(spark, options.root), component)


def _nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run whole nights from the three feeds to the alert."""
    warehouse = Warehouse(spark, options.root)
    downloads = Downloads.read(spark, options.data, options.dates)
    report = run_nights(
        warehouse,
        downloads,
        options.dates,
        options.advice_limit,
        load_model(options.model),
    )
    return report.orderBy("run_date")


def _positions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Position the stored bronze records of some nights again."""
    warehouse = Warehouse(spark, options.root)
    transform_positions(warehouse, options.dates, instant=options.at)
    return warehouse.read(tables.POSITION_REPORT, options.dates).orderBy("run_date")


def _globe(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Place every object of a night over the Earth at any instant."""
    warehouse = Warehouse(spark, options.root)
    dates = [options.date]
    if options.data:
        bronze = read_bronze(spark, options.data)
    else:
        # Stored records don't say when they landed, so the greatest lines, which have the newest epoch, are taken.
        bronze = warehouse.read(tables.BRONZE_SATELLITES, dates).withColumn(
            "landed_at", lit(options.at)
        )
    snapshot_globe(warehouse, bronze, dates, options.at)
    return (
        warehouse.read(tables.GLOBE, dates)
        .groupBy("run_date")
        .agg(expr("count(*) AS positioned"))
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild positions and the gold layer for a range of nights."""
    warehouse = Warehouse(spark, options.root)
    archive = (
        read_bronze(spark, options.data)
        if options.data
        else warehouse.read(tables.BRONZE_SATELLITES)
    )
    return backfill(
        warehouse, archive, options.first, options.last, options.name
    ).orderBy("run_date")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on files as they land."""
    watch_landing(
        spark,
        options.landing,
        options.root,
        options.checkpoint,
        options.every,
        options.job,
        options.files_per_batch,
    )


def _radar(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Match radar observations to the stored positions, and screen the objects that are new."""
    warehouse = Warehouse(spark, options.root)
    observations = spark.read.schema(INPUT_SCHEMAS["radar_observations"]).parquet(
        options.observations
    )
    positions = warehouse.read(tables.SILVER_POSITIONS, options.dates)
    return ingest_radar(warehouse, observations, positions, options.dates).orderBy(
        "run_date"
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the collision model on past encounters and save it."""
    examples = materialize(
        build_encounter_features(read_input(spark, options.data, "past_encounters"))
    )
    if train_model(examples, options.model) is None:
        raise ValueError(
            "No model was saved: training needs both confirmed and dismissed encounters"
        )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the conjunctions of the stored positions with a saved collision model."""
    warehouse = Warehouse(spark, options.root)
    score_conjunctions(
        warehouse,
        warehouse.read(tables.SILVER_POSITIONS, options.dates),
        options.model,
        options.dates,
    )
    nights = warehouse.read(tables.COLLISION_SCORES, options.dates).groupBy("run_date")
    return nights.agg(
        expr("count(*) AS scored"), expr("max(pc) AS highest_pc")
    ).orderBy("run_date")


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the whole dashboard of some nights as panel items."""
    warehouse = Warehouse(spark, options.root)
    if options.data:
        neo_files = read_downloads(spark, options.data, "neo_files", options.dates)
        publish_dashboard(
            warehouse, read_positions(spark, options.data), neo_files, options.dates
        )
    else:
        publish_panels(warehouse, options.dates)
    items = warehouse.read(tables.PANEL_ITEMS, options.dates).groupBy(
        "run_date", "panel"
    )
    return items.agg(expr("count(*) AS items")).orderBy("run_date", "panel")


def _crawl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register all stored tables in the catalog, and print what those of objects hold."""
    return count_catalog_objects(spark, crawl(spark, options.root)).orderBy(
        "table_name", "run_date"
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Print a panel of the dashboard."""
    panel = getattr(
        Dashboard(Warehouse(spark, options.root), options.date), options.panel
    )()
    return panel.orderBy(panel.columns[0])


def _health(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Print each command's daily runs, failures and mean duration."""
    return health(Warehouse(spark, options.root)).orderBy("day", "component")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query and write its result as Parquet."""
    named_queries()[options.name](spark, options.data).write.parquet(options.output)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orbitscreen", description="Screen orbiting objects for close approaches."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run, needs_root: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if needs_root:
            added.add_argument(
                "--root", required=True, help="storage root of the warehouse"
            )
        return added

    nightly = command(_nightly)
    nightly.add_argument("--data", required=True, help=_DATA_HELP)
    nightly.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="default: all with a catalogue file",
    )
    nightly.add_argument(
        "--model",
        help="folder of a saved model that gives each recommendation its probability",
    )
    nightly.add_argument(
        "--advice-limit",
        type=int,
        help="nearest critical pairs to advise a night; default: all",
    )

    positions = command(_positions)
    positions.add_argument("--dates", nargs="+", type=date.fromisoformat, required=True)
    positions.add_argument(
        "--at", type=_instant, help=f"{_INSTANT_HELP}; default: each night's midnight"
    )

    globe = command(_globe)
    globe.add_argument("--date", type=date.fromisoformat, required=True)
    globe.add_argument("--at", type=_instant, required=True, help=_INSTANT_HELP)
    globe.add_argument(
        "--data",
        help="folder with a bronze_satellites table; default: the stored bronze layer",
    )

    rebuild = command(_backfill)
    rebuild.add_argument(
        "--data",
        help="folder with a bronze_satellites table; default: the stored bronze layer",
    )
    rebuild.add_argument("--first", type=date.fromisoformat, default=date.min)
    rebuild.add_argument("--last", type=date.fromisoformat, default=date.max)
    rebuild.add_argument(
        "--name", default="backfill", help="a restart with the same name resumes"
    )

    stream = command(_stream)
    stream.add_argument("--job", choices=JOBS, default="nights", help="default: nights")
    stream.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )

    radar = command(_radar)
    radar.add_argument(
        "--observations",
        required=True,
        help="Parquet files with the columns of radar_observations",
    )
    radar.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="default: all with an observation",
    )

    train = command(_train, needs_root=False)
    train.add_argument(
        "--data", required=True, help="folder with a past_encounters table"
    )
    train.add_argument("--model", required=True, help="a folder that doesn't exist yet")

    score = command(_score)
    score.add_argument("--model", required=True, help="folder of a saved model")
    score.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="default: all with stored positions",
    )

    publish = command(_publish)
    publish.add_argument("--dates", nargs="+", type=date.fromisoformat, required=True)
    publish.add_argument(
        "--data",
        help="folder of positions and asteroid downloads; default: use the stored tables",
    )

    command(_crawl)

    show = command(_show)
    show.add_argument("panel", choices=ALL_PANELS)
    show.add_argument(
        "--date",
        type=date.fromisoformat,
        help="default: the newest night with a conjunction",
    )

    command(_health)

    query = command(_query, needs_root=False)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("--data", required=True, help=_DATA_HELP)
    query.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )
    return parser
