"""Command-line interface. Each job and query is a subcommand with options generated from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from zonesense.cluster.session import start_session
from zonesense.columns import ZoneColumns
from zonesense.geometry.grid import Grid
from zonesense.period import Period
from zonesense.plans import incremental, ingest, mapping, stages, updating, workflow
from zonesense.queries.catalog import all_queries
from zonesense.sources.tables import write_csv, write_parquet
from zonesense.streaming import jobs as streams
from zonesense.streaming.landing import Landing

JOBS = (
    workflow.run_all_stages,
    stages.prepare_calls,
    stages.usage_features,
    stages.mobility_features,
    stages.social_features,
    stages.tower_features,
    stages.zone_features,
    stages.zone_indices,
    stages.prepare_model_data,
    stages.estimate_zones,
    stages.estimate_intervals,
    stages.score_zones,
    updating.estimate_period,
    workflow.backfill_tower_features,
    ingest.ingest_zone_shapefile,
    ingest.ingest_tower_csv,
    ingest.check_records,
    mapping.grid_towers,
    mapping.voronoi_cells,
    mapping.overlay_areas,
    mapping.zone_features_from_coordinates,
    mapping.repair_zone_topology,
    incremental.load_call_delivery,
    incremental.upsert_subscriber_features,
    incremental.merge_tower_features,
    streams.stream_first_deliveries,
    streams.stream_prepare_calls,
    streams.stream_usage_features,
    streams.stream_home_towers,
    streams.stream_social_features,
    streams.stream_zone_features,
    streams.stream_tower_traffic,
)

# Parameters of these types are expanded into one option per field.
_OPTION_GROUPS = (Grid, Landing, ZoneColumns, updating.PeriodInputs, workflow.Inputs)
_WRITERS = {"parquet": write_parquet, "csv": write_csv}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session(f"zonesense {args.function.__name__}")
    result = args.function(spark, **_build_kwargs(args.function, args))
    if args.command == "query" and args.output:
        _WRITERS[args.format](result, args.output)
    elif args.command in ("query", "run_all_stages"):
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zonesense")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in JOBS:
        _add_command(subparsers, job)
    query_parser = subparsers.add_parser(
        "query", help="Answer a ready-made question about a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="query")
    for function in all_queries().values():
        subparser = _add_command(query_subparsers, function)
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument("--format", choices=_WRITERS, default="parquet")
    return parser


def _add_command(subparsers: Any, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    parser.set_defaults(function=function)
    _add_options(parser, function)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, param_type, default in _iter_parameters(function):
        if param_type in _OPTION_GROUPS:
            _add_options(parser, param_type)
            continue
        # Always require the period: a default would silently filter out all calls in data from other dates.
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty or param_type is Period
            else {"default": default}
        )
        if get_origin(param_type) is Sequence:
            kwargs["nargs"] = "+"
        value_type = (get_args(param_type) or [param_type])[0]
        type_overrides = {
            Period: {"type": _period, "metavar": "START:END"},
            bool: {"action": "store_true"},
        }
        kwargs |= type_overrides.get(value_type, {"type": value_type})
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _build_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, args))
            if param_type in _OPTION_GROUPS
            else getattr(args, name)
        )
        for name, param_type, _ in _iter_parameters(function)
    }


def _iter_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name != "spark":
            yield name, hints[name], parameter.default


def _period(text: str) -> Period:
    start, _, end = text.partition(":")
    try:
        return Period(start, end)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
