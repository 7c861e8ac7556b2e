"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from curbcast.models.settings import CANDIDATES, PRODUCTION
from curbcast.models.tuning import DEPTHWISE_SPACE, LEAFWISE_SPACE
from curbcast.operators.dashboard import Dashboard
from curbcast.operators.ingest import from_raw_rows, month_files
from curbcast.plans import (
    dimensions,
    exploration,
    exports,
    feature_store,
    forecasting,
    ingestion,
    restatement,
)
from curbcast.plans.experiments import Experiment
from curbcast.queries.catalog import QUERIES
from curbcast.session import build_session
from curbcast.sources.landing import list_files, read_landing
from curbcast.sources.warehouse import Warehouse
from curbcast.streaming.trips import stream_landing, stream_landing_counts

_SPACES = {"leafwise": LEAFWISE_SPACE, "depthwise": DEPTHWISE_SPACE}
_STREAM_RUNNERS = {"raw": stream_landing, "counts": stream_landing_counts}


def load_zones(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Overwrite the zone dimension table from a CSV file."""
    return dimensions.load_zones(warehouse, args.csv)


def load_holidays(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Overwrite the holidays table from a CSV file."""
    return dimensions.load_holidays(warehouse, args.csv)


def due_files(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List each feed's monthly files as loaded, staged or missing."""
    staged_files = list_files(warehouse.spark, args.landing)
    return month_files(
        staged_files, ingestion.load_history(warehouse), args.run_date, args.lag_months
    )


def load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load new trip files into the raw table and list their keys, flagging new keys and spelling changes."""
    return ingestion.load_landing(warehouse, args.landing)


def refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load new trip files and refresh every layer through the training view."""
    ingestion.load_landing(warehouse, args.landing)
    return feature_store.refresh_feature_store(warehouse, rebuild=args.rebuild)


def repair(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Deduplicate the raw table, keeping one copy of the latest version of each file."""
    return ingestion.repair_raw_trips(
        warehouse, read_landing(warehouse.spark, args.landing)
    )


def quarantine(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Quarantine staged rows that are rejected during curation."""
    return ingestion.quarantine_rejects(
        warehouse, from_raw_rows(read_landing(warehouse.spark, args.landing))
    )


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream trip files into the raw table or into live hourly counts."""
    _STREAM_RUNNERS[args.into](warehouse, args.landing, args.every).awaitTermination()


def _resolve_export_path(warehouse: Warehouse, args: Namespace) -> str:
    return args.export_path or warehouse.path("exports/panel")


def export_panel(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export the hourly panel as headerless CSV, overwriting the previous export."""
    return exports.export_panel(
        feature_store.stored_panel(warehouse), _resolve_export_path(warehouse, args)
    )


def restate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Remove superseded and double-loaded trips from every layer and re-export the panel."""
    return restatement.restate_demand(warehouse, _resolve_export_path(warehouse, args))


def explore(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run decomposition and statistical tests on each zone's time series."""
    return exploration.explore_series(warehouse, feature_store.stored_panel(warehouse))


def _build_experiment(warehouse: Warehouse, cutoff: datetime) -> Experiment:
    return Experiment(
        warehouse,
        feature_store.stored_panel(warehouse),
        warehouse.holidays.read(),
        cutoff,
    )


def select_model(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Evaluate the candidate models on the test period starting at the cutoff."""
    return _build_experiment(warehouse, args.cut).select_model(CANDIDATES)


def tune(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Tune hyperparameters with random search."""
    return _build_experiment(warehouse, args.cut).tune(_SPACES[args.family], args.draws)


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train the production model on the training view, save it and log its artifacts."""
    forecasting.train_model(warehouse)


def retrain(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Maintain one model per forecast origin and evaluate each on the following week."""
    return forecasting.retrain_weekly(warehouse, args.origins)


def forecast(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Overwrite the forecast table with predictions from the saved model."""
    return forecasting.run_forecast(warehouse, args.horizon, args.zones)


def dashboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build the trend, map, top-zone and borough datasets from the stored forecast."""
    forecast_dashboard = Dashboard.of(warehouse.forecast.read(), warehouse.zones.read())
    return forecast_dashboard.select(
        args.zone_names, args.boroughs, args.start, args.end
    ).datasets()


def run(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Refresh, train, forecast and serve, skipping steps that are up to date."""
    ingestion.load_landing(warehouse, args.landing)
    return forecasting.run_product(
        warehouse, None, None, warehouse.zones.read(), PRODUCTION
    ).rows()


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL against the warehouse tables (named <layer>_<table>) and the training_data view."""
    warehouse.register_views()
    feature_store.training_view(warehouse)
    return warehouse.spark.sql(args.statement)


def query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of datasets."""
    return QUERIES[args.name](warehouse.spark, args.datasets)


_ARGUMENTS = {
    "csv": {"help": "CSV file with a header line"},
    "landing": {"help": "folder of monthly Parquet trip files"},
    "cut": {"type": datetime.fromisoformat, "help": "first hour of the test period"},
    "origins": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "first hours of the weeks to score",
    },
    "statement": {},
    "family": {"choices": _SPACES},
    "into": {"choices": _STREAM_RUNNERS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "datasets": {"help": "folder with one <dataset>.parquet per input"},
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--lag-months": {
        "type": int,
        "default": 2,
        "help": "how long feeds take to publish (default: %(default)s)",
    },
    "--rebuild": {"action": "store_true", "help": "compute all layers above raw anew"},
    "--export-path": {
        "help": "folder of the CSV export (default: exports/panel in the warehouse)"
    },
    "--every": {"help": "keep polling at this interval, such as '5 minutes'"},
    "--draws": {
        "type": int,
        "default": 15,
        "help": "number of candidates (default: %(default)s)",
    },
    "--horizon": {
        "type": int,
        "default": 168,
        "help": "hours ahead (default: %(default)s)",
    },
    "--zones": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "zone ids (default: all)",
    },
    "--zone-names": {"nargs": "+", "default": ()},
    "--boroughs": {"nargs": "+", "default": ()},
    "--start": {"type": date.fromisoformat, "help": "first day"},
    "--end": {"type": date.fromisoformat, "help": "last day, included in full"},
}

_COMMANDS = {
    load_zones: ["csv"],
    load_holidays: ["csv"],
    due_files: ["landing", "--run-date", "--lag-months"],
    load: ["landing"],
    refresh: ["landing", "--rebuild"],
    repair: ["landing"],
    quarantine: ["landing"],
    stream: ["landing", "into", "--every"],
    export_panel: ["--export-path"],
    restate: ["--export-path"],
    explore: [],
    select_model: ["cut"],
    tune: ["cut", "family", "--draws"],
    train: [],
    retrain: ["origins"],
    forecast: ["--horizon", "--zones"],
    dashboard: ["--zone-names", "--boroughs", "--start", "--end"],
    run: ["landing"],
    sql: ["statement"],
    query: ["name", "datasets"],
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="curbcast", description="Zone-by-hour cab demand on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, warehouse=None)
        if job is not query:
            subparser.add_argument("warehouse", help="root folder of the tables")
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    spark = build_session()
    result = args.job(
        (
            Warehouse(spark, args.warehouse)
            if args.warehouse
            else Warehouse.scratch(spark)
        ),
        args,
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)
