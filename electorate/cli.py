"""Find, describe and track the accounts of a wiki that may vote."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from electorate.jobs.archive import republish
from electorate.jobs.daily import run_daily, run_daily_from_database
from electorate.jobs.extraction import Extraction
from electorate.plans.catalog import QUERIES
from electorate.policy import DEFAULT_POLICY, Days, Months, Policy
from electorate.session import build_session
from electorate.sinks.outputs import publish_table
from electorate.sources.database import Database
from electorate.sources.extract import EditLog, IncompleteExtractError
from electorate.sources.feeds import stream_table
from electorate.sources.schemas import SchemaMismatchError
from electorate.streaming import (
    activity,
    authors,
    cohort,
    ingest,
    milestones,
    namespaces,
    series,
)

_log = logging.getLogger(__name__)

_STREAM_JOBS = (
    "cohort",
    "daily-totals",
    "milestones",
    "ingest",
    "series",
    "namespaces",
    "authors",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("electorate").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (
        IncompleteExtractError,
        SchemaMismatchError,
        FileExistsError,
        FileNotFoundError,
    ) as exc:
        raise SystemExit(str(exc)) from exc


def _run_daily(args: argparse.Namespace) -> None:
    """Publish the snapshot, report, statistics, series point and year chart of one run."""
    run_daily(
        build_session(),
        args.input,
        args.output,
        _resolve_as_of(args),
        _build_policy(args),
    )


def _run_daily_from_database(args: argparse.Namespace) -> None:
    """Copy the live database into a new extract inside INPUT, and publish a run from it."""
    extraction = _build_extraction(args, args.input)
    run_daily_from_database(
        extraction, args.output, _resolve_as_of(args), _build_policy(args), args.series
    )


def _run_republish(args: argparse.Namespace) -> None:
    """Publish the report, statistics and year chart of past runs again, from their dumps."""
    republish(args.dumps, EditLog.read(build_session(), args.input), args.output)


def _list_queries(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a ready-made query and write its result to OUTPUT/results/NAME."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    options = {"output_dir": args.output} if "output_dir" in query_params else {}
    options |= {
        name: value for name in ("as_of", "dumps") if (value := getattr(args, name))
    }
    if {"output_dir", "as_of"} <= query_params.keys() and not args.as_of:
        raise SystemExit(
            f"{args.name} stores what it finds for an instant, so it needs --as-of"
        )
    if _get_policy_overrides(args):
        default = (
            query_params["policy"].default
            if "policy" in query_params
            else DEFAULT_POLICY
        )
        options["policy"] = _build_policy(args, default)
    if unsupported := options.keys() - query_params.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    result = query(build_session(), args.input, **options)
    publish_table(result, f"{args.output}/results", args.name).show(truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    """Process the files that have arrived since the job last ran with this OUTPUT."""
    spark = build_session()
    log = EditLog.read(spark, args.input)
    output_dir = args.output
    policy = _build_policy(args)

    def read_stream(table: str) -> DataFrame:
        return stream_table(spark, f"{args.arrivals}/{table}", table)

    def require_timestamp(option: str) -> datetime:
        if (value := getattr(args, option)) is None:
            raise SystemExit(f"The {args.job} job needs --{option.replace('_', '-')}")
        return value

    match args.job:
        case "cohort":
            cohort.update_cohort(
                read_stream("revisions"),
                log,
                output_dir,
                require_timestamp("as_of"),
                policy,
            )
        case "daily-totals":
            as_of = require_timestamp("as_of")
            activity.update_daily_totals(
                read_stream("revisions"), log, output_dir, as_of, policy
            )
        case "milestones":
            milestones.update_milestones(
                read_stream("revisions"), log, output_dir, policy
            )
        case "ingest":
            ingest.ingest_feed(read_stream("revision_feed"), output_dir)
        case "series":
            run_range = require_timestamp("first_run"), require_timestamp("as_of")
            series.update_series(
                read_stream("revision_feed"), log, output_dir, *run_range, policy
            )
        case "namespaces":
            feeds = read_stream("revision_feed"), read_stream("page_feed")
            namespaces.update_namespaces(*feeds, log.wiki_pages, output_dir, policy)
        case "authors":
            authors.attribute_revision_stream(
                *map(read_stream, ("revisions", "actors", "accounts")), output_dir
            )


def _run_extract(args: argparse.Namespace) -> None:
    """Copy the five source tables from a database into a new folder. Run it again to resume."""
    _build_extraction(args, args.output).run().show(truncate=False)


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    as_of = args.as_of or datetime.now(UTC).replace(microsecond=0)
    _log.info("To restart this run, pass --as-of %s", as_of.isoformat())
    return as_of


def _build_extraction(args: argparse.Namespace, extract_dir: str) -> Extraction:
    options = json.loads(args.options.read_text()) if args.options else {}
    database = Database(args.url, options, args.connections)
    return Extraction(build_session(), database, extract_dir, dict(args.source))


def _build_policy(args: argparse.Namespace, default: Policy = DEFAULT_POLICY) -> Policy:
    try:
        return replace(default, **_get_policy_overrides(args))
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc


def _get_policy_overrides(args: argparse.Namespace) -> dict[str, object]:
    policy_args = {field.name: getattr(args, field.name) for field in fields(Policy)}
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in policy_args.items()
        if value is not None
    }


def _parse_duration(text: str) -> Days | Months:
    if not re.fullmatch(r"[0-9]+[dm]", text):
        raise argparse.ArgumentTypeError(
            "expected days or calendar months, such as 365d or 12m"
        )
    return (Days if text.endswith("d") else Months)(int(text[:-1]))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="electorate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_run_arguments(add_command("daily", _run_daily))
    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--dumps", help="a dump or a folder of dumps, for the queries on dumps"
    )
    _add_run_arguments(query_parser)

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--arrivals", required=True, help="holds a folder per arriving table"
    )
    stream_parser.add_argument(
        "--first-run", type=datetime.fromisoformat, help="first point of a series"
    )
    _add_run_arguments(stream_parser)

    extract_parser = add_command("extract", _run_extract)
    _add_database_arguments(extract_parser)
    extract_parser.add_argument("output", help="folder of the extract")

    daily_db_parser = add_command("daily-from-database", _run_daily_from_database)
    _add_database_arguments(daily_db_parser)
    daily_db_parser.add_argument(
        "--series", help="folder with the series_lines that the first run continues"
    )
    _add_run_arguments(daily_db_parser)

    republish_parser = add_command("republish", _run_republish)
    republish_parser.add_argument("dumps", help="a dump or a folder of dumps")
    republish_parser.add_argument("input", help="folder of the extract")
    republish_parser.add_argument("output", help="folder of the outputs")
    return parser


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("url", help="JDBC URL of the database")
    parser.add_argument(
        "--options", type=Path, help="JSON file of JDBC options and credentials"
    )
    parser.add_argument("--connections", type=int, default=Database.connections)
    parser.add_argument(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME_IN_DATABASE"),
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="folder of the extract")
    parser.add_argument("output", help="folder of the outputs")
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run instant, UTC if naive"
    )
    policy_group = parser.add_argument_group("voting rule")
    policy_group.add_argument("--min-total-edits", type=int)
    policy_group.add_argument("--min-recent-edits", type=int)
    policy_group.add_argument(
        "--recent-window", type=_parse_duration, help="such as 365d or 12m"
    )
    policy_group.add_argument(
        "--tenure", type=_parse_duration, help="such as 60d or 2m"
    )
    policy_group.add_argument("--namespaces", type=int, nargs="+")
    policy_group.add_argument("--excluded-groups", nargs="*")
