"""Command-line interface for running batch loads, streaming jobs and queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import queries
from tallyhouse.errors import MissingState, WarehouseError
from tallyhouse.jobs import (
    activity,
    build,
    dimensions,
    facts,
    graph,
    metrics,
    nightly,
    players,
    reports,
    request_log,
)
from tallyhouse.jobs.advance import advance, reached
from tallyhouse.jobs.audit import audit
from tallyhouse.plans.players import FIRST_SEASON
from tallyhouse.queries.activity import REPORT_DAY
from tallyhouse.queries.players import REPORT_SEASON
from tallyhouse.session import create_cluster_session, create_local_session
from tallyhouse.sources.inputs import (
    ALL_INPUTS,
    BYTES_PER_BATCH,
    GAME_DETAILS,
    GAMES,
    METRIC_UPDATES,
    PLAYER_SEASONS,
    STAGED_EDGES,
    TEAMS,
    WEB_EVENTS,
    Input,
)
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming import box_scores as box_score_streams
from tallyhouse.streaming import players as player_streams
from tallyhouse.streaming import requests as request_streams

Query = Callable[[SparkSession, str], DataFrame]

_OPTION_TYPES = {
    **dict.fromkeys(("season", "late_season"), int),
    **dict.fromkeys(("day", "first_day"), date.fromisoformat),
}
_REPORT_DEFAULTS = {"season": REPORT_SEASON, "day": REPORT_DAY}


@dataclass(frozen=True)
class Job:
    """A job definition. ``function`` takes the warehouse, inputs and options, in that order."""

    function: Callable
    inputs: Sequence[Input] = ()
    options: Sequence[str] = ()


LOADS = {
    "players": Job(players.load_season, [PLAYER_SEASONS], ["season"]),
    "players-catch-up": Job(players.catch_up, [PLAYER_SEASONS], ["season"]),
    "players-bootstrap": Job(players.bootstrap, [PLAYER_SEASONS], ["season"]),
    "players-backfill": Job(players.backfill, [PLAYER_SEASONS], ["season"]),
    "players-widen": Job(players.widen),
    "scd": Job(dimensions.load_states, [], ["season"]),
    "scd-repair": Job(
        dimensions.repair_states, [PLAYER_SEASONS], ["late_season", "season"]
    ),
    "attributes": Job(dimensions.merge_attributes, [PLAYER_SEASONS], ["season"]),
    "attributes-backfill": Job(
        dimensions.backfill_attributes, [PLAYER_SEASONS], ["season"]
    ),
    "facts": Job(facts.load, [GAME_DETAILS, GAMES]),
    "facts-season": Job(facts.load_season, [GAME_DETAILS, GAMES], ["season"]),
    "graph": Job(graph.load, [GAMES, TEAMS, GAME_DETAILS]),
    "team-edges": Job(graph.load_plays_on_edges, [GAME_DETAILS, GAMES]),
    "pair-edges": Job(graph.load_pair_edges_through, [GAME_DETAILS, GAMES], ["season"]),
    "pair-edges-season": Job(
        graph.merge_pair_season, [GAME_DETAILS, GAMES], ["season"]
    ),
    "staged-edges": Job(graph.import_edges, [STAGED_EDGES], ["batch"]),
    "log": Job(request_log.load, [WEB_EVENTS]),
    "log-days": Job(request_log.load_days, [WEB_EVENTS], ["first_day", "day"]),
    "log-arrivals": Job(request_log.add_arrivals, [WEB_EVENTS], ["day"]),
    "nightly-start": Job(nightly.start, [WEB_EVENTS], ["day"]),
    "nightly": Job(nightly.run, [WEB_EVENTS], ["day"]),
    "activity": Job(activity.load_day, [WEB_EVENTS], ["day"]),
    "activity-logged": Job(activity.load_logged_day, [], ["day"]),
    "activity-catch-up": Job(activity.catch_up, [WEB_EVENTS], ["day"]),
    "activity-bootstrap": Job(activity.bootstrap, [WEB_EVENTS], ["day"]),
    "activity-backfill": Job(activity.backfill, [WEB_EVENTS]),
    "activity-late": Job(activity.restate, [WEB_EVENTS]),
    "activity-sketches": Job(activity.load_sketches, [WEB_EVENTS]),
    "metrics": Job(metrics.load_day, [WEB_EVENTS], ["day"]),
    "metrics-logged": Job(metrics.load_logged_day, [], ["day"]),
    "metrics-catch-up": Job(metrics.catch_up, [WEB_EVENTS], ["day"]),
    "metrics-bootstrap": Job(metrics.bootstrap, [WEB_EVENTS], ["day"]),
    "metrics-backfill": Job(metrics.backfill, [WEB_EVENTS]),
    "metrics-punctual": Job(metrics.load_punctual_hits, [WEB_EVENTS]),
    "metrics-late": Job(metrics.add_late_hits, [WEB_EVENTS], ["day"]),
    "metrics-batch": Job(metrics.upsert_batch, [METRIC_UPDATES], ["batch"]),
}

STREAMS = {
    "daily-hits": Job(request_streams.daily_hits, [WEB_EVENTS]),
    "user-datelists": Job(request_streams.user_datelists, [WEB_EVENTS]),
    "hit-arrays": Job(request_streams.hit_arrays, [WEB_EVENTS]),
    "daily-active-users": Job(request_streams.daily_active_users, [WEB_EVENTS]),
    "distinct-requests": Job(request_streams.distinct_requests, [WEB_EVENTS]),
    "facts": Job(box_score_streams.fact_table, [GAME_DETAILS, GAMES]),
    "player-vertices": Job(box_score_streams.player_vertices, [GAME_DETAILS]),
    "scd": Job(player_streams.state_dimension, [PLAYER_SEASONS], ["season"]),
}


def get_query_catalog() -> dict[str, Query]:
    """Return the public query functions in :mod:`tallyhouse.queries`, keyed by name."""
    catalog = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            catalog |= {
                name: function
                for name, function in functions
                if function.__module__ == module.name and not name.startswith("_")
            }
    return catalog


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    full_build_parser = subparsers.add_parser(
        "build", help="build all seven tables, resuming after a stop"
    )
    _add_options(full_build_parser, "input", "warehouse", "season", "day").set_defaults(
        command=_build
    )
    _add_first_season_option(full_build_parser)
    advance_parser = subparsers.add_parser(
        "advance", help=_get_docstring_summary(advance)
    )
    _add_options(advance_parser, "input", "warehouse").set_defaults(command=_advance)
    for option in ("season", "day"):
        advance_parser.add_argument(
            f"--{option}", type=_OPTION_TYPES[option], help="if it is a new one"
        )
    advance_parser.add_argument(
        "--name", help="tells deliveries apart; by default their rows do"
    )
    audit_parser = subparsers.add_parser("audit", help=_get_docstring_summary(audit))
    _add_options(audit_parser, "warehouse", "output").set_defaults(command=_audit)
    reports_parser = subparsers.add_parser(
        "reports", help=_get_docstring_summary(_publish_reports)
    )
    _add_options(reports_parser, "input", "warehouse", "output", "season", "day")
    reports_parser.set_defaults(command=_publish_reports)

    for name, jobs, handler in (("load", LOADS, _load), ("stream", STREAMS, _stream)):
        group_parser = subparsers.add_parser(name, help=_get_docstring_summary(handler))
        job_subparsers = group_parser.add_subparsers(required=True, metavar="JOB")
        for job_name, job in jobs.items():
            path_options = ["input", "warehouse"] if job.inputs else ["warehouse"]
            subparser = job_subparsers.add_parser(
                job_name, help=_get_docstring_summary(job.function)
            )
            _add_options(subparser, *path_options, *job.options).set_defaults(
                command=handler, job=job
            )
            if "first_season" in inspect.signature(job.function).parameters:
                _add_first_season_option(subparser)
            if handler is _load:
                subparser.add_argument(
                    "--buckets", type=int, help="bucket each snapshot"
                )
            else:
                subparser.add_argument(
                    "--every", help='keep running at this interval, as "1 minute"'
                )
                subparser.add_argument(
                    "--batch-bytes", type=int, default=BYTES_PER_BATCH
                )

    query_parser = subparsers.add_parser("query", help=_get_docstring_summary(_query))
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_query_catalog().items():
        subparser = query_subparsers.add_parser(
            name, help=_get_docstring_summary(function)
        )
        is_report = name in reports.REPORTS
        if is_report and reports.REPORTS[name] != "teams":
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--input")
        else:
            source_group = _add_options(subparser, "input")
        if is_report:
            source_group.add_argument("--warehouse", help="read its stored tables")
        if (option := reports.REPORTS.get(name)) in _REPORT_DEFAULTS:
            option_type = _OPTION_TYPES[option]
            default = _REPORT_DEFAULTS[option]
            subparser.add_argument(f"--{option}", type=option_type, default=default)
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.set_defaults(command=_query, query=function, warehouse=None)

    table_parser = _add_options(
        subparsers.add_parser("table", help=_get_docstring_summary(_table)), "warehouse"
    )
    table_parser.add_argument("name")
    table_parser.add_argument(
        "--partition", help="read only this snapshot or other partition"
    )
    table_parser.add_argument(
        "--key", nargs="+", help="in the partition, only these players or users"
    )
    action_group = table_parser.add_mutually_exclusive_group()
    action_group.add_argument("--output", help="new folder for the rows, as Parquet")
    action_group.add_argument(
        "--compact", action="store_true", help="merge the files of many appends"
    )
    action_group.add_argument(
        "--unused", action="store_true", help="list the folders that can expire"
    )
    table_parser.set_defaults(command=_table)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, *names: str
) -> argparse.ArgumentParser:
    for name in names:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(flag, type=_OPTION_TYPES.get(name, str), required=True)
    return parser


def _add_first_season_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--first-season", type=int, default=FIRST_SEASON, help="start of careers"
    )


def _select_options(options: argparse.Namespace, *names: str) -> dict[str, Any]:
    return {name: getattr(options, name) for name in names if name in options}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    period_options = _select_options(options, "season", "day", "first_season")
    build.build(spark, options.input, options.warehouse, **period_options).show()


def _advance(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    input_batch = build.Delivery.read(spark, options.input)
    advance(warehouse, input_batch, **_select_options(options, "season", "day", "name"))
    build.control_totals(warehouse, *reached(warehouse)).show()


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    audit_df = audit(
        Warehouse(spark, options.warehouse), Warehouse(spark, options.output)
    )
    audit_df.groupBy("check_name", "is_match").count().orderBy(
        "check_name", "is_match"
    ).show()


def _publish_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the standard reports from warehouse tables. Only teams are read from the input."""
    _get_stored_reports(spark, options).publish(Warehouse(spark, options.output))


def _get_stored_reports(
    spark: SparkSession, options: argparse.Namespace
) -> reports.StoredReports:
    report_kwargs = _select_options(options, "season", "day")
    if options.input:
        TEAMS.check(spark, options.input)
        report_kwargs["teams"] = TEAMS.read(spark, options.input)
    return reports.StoredReports(Warehouse(spark, options.warehouse), **report_kwargs)


def _validate_available_sources(
    spark: SparkSession, sources: Sequence[Input], input_dir: str
) -> None:
    for source in sources:
        if source.has_files(spark, input_dir):
            source.check(spark, input_dir)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a batch load."""
    for source in options.job.inputs:
        source.check(spark, options.input)
    inputs = [source.read(spark, options.input) for source in options.job.inputs]
    _call_job(Warehouse(spark, options.warehouse, options.buckets), inputs, options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    sources = options.job.inputs
    _validate_available_sources(spark, sources, options.input)
    streams = [
        source.stream(spark, options.input, options.batch_bytes) for source in sources
    ]
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = _call_job(Warehouse(spark, options.warehouse), streams, options)
    writer.trigger(**trigger).start().awaitTermination()


def _call_job(
    warehouse: Warehouse, inputs: list[DataFrame], options: argparse.Namespace
) -> Any:
    job_args = [getattr(options, name) for name in options.job.options]
    return options.job.function(
        warehouse, *inputs, *job_args, **_select_options(options, "first_season")
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and show or save its result."""
    if options.warehouse:
        df = _get_stored_reports(spark, options).compute(options.query.__name__)
    else:
        _validate_available_sources(spark, ALL_INPUTS, options.input)
        df = options.query(
            spark, options.input, **_select_options(options, "season", "day")
        )
    _show_or_write(df, options.output)


def _table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show, export or maintain a warehouse table."""
    table = Warehouse(spark, options.warehouse).stored_table(options.name)
    if options.compact:
        table.compact()
    elif options.unused:
        print(*table.unused_folders(), sep="\n")
    elif options.partition is None and options.key is None:
        _show_or_write(table.read(), options.output)
    else:
        partitions = {str(value): value for value in table.partitions()}
        if str(options.partition) not in partitions:
            raise MissingState(
                f"name one of the partitions of {options.name}: {', '.join(partitions)}"
            )
        partition = partitions[str(options.partition)]
        keys = options.key
        df = (
            reports.lookup_by_keys(table, partition, *keys)
            if keys
            else table.snapshot(partition)
        )
        _show_or_write(df, options.output)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show()
    else:
        df.write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = build_parser().parse_args(argv)
    spark = (
        create_local_session(options.local)
        if options.local
        else create_cluster_session()
    )
    try:
        options.command(spark, options)
    except WarehouseError as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0
