"""Command-line interface. The process exits with an error if a read or write fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from roadledger import catalog
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans.curation import Corrections
from roadledger.plans.network_upkeep import marker_table, network_table
from roadledger.plans.publication import Publication, refresh_year
from roadledger.plans.refresh import occurrence_table
from roadledger.session import build_session
from roadledger.sinks.outputs import DatabaseTarget, FolderTarget
from roadledger.sources.database import Database, land_facts
from roadledger.sources.tables import FACTS, SOURCES, Tables

# Publication inputs that a maintenance job can supply, mapped to (job name, table factory).
_MAINTAINED_TABLES = {
    "occurrences": ("merge_revisions", occurrence_table),
    "markers": ("upsert_km_markers", marker_table),
    "segments": ("apply_network_editions", network_table),
}


def _build_periods(options: argparse.Namespace) -> Periods:
    return Periods.since(options.first_year, options.as_of)


def _build_corrections(options: argparse.Namespace) -> Corrections:
    return Corrections(**dict.fromkeys(options.correct, True))


def _load_database_config(settings_file: str) -> Database:
    return Database(**json.loads(Path(settings_file).read_text(encoding="utf-8")))


def _load_input_tables(options: argparse.Namespace) -> Tables:
    """Load the source tables, overriding them with any maintained tables given in ``options``."""
    spark, overrides = build_session(), {}
    for name, (job, open_table) in _MAINTAINED_TABLES.items():
        if folder := getattr(options, name):
            if not (table := open_table(spark, folder)).version():
                raise SystemExit(f"{job} has stored no table in {folder}")
            overrides[name] = table.read()
    return Tables(spark, options.source, **overrides)


def _extract(options: argparse.Namespace) -> None:
    """Copy the four fact tables of the covered years from a database into a source folder."""
    table_names = {fact: getattr(options, fact) for fact in FACTS}
    land_facts(
        build_session(),
        options.database,
        table_names,
        options.source,
        _build_periods(options),
        options.slices,
    )


def _publish(options: argparse.Namespace) -> None:
    """Curate all years and publish the open data, the dashboard table and the point table."""
    spark = build_session()
    spatial_target = options.spatial_database and DatabaseTarget(
        spark, options.spatial_database, options.spatial_table
    )
    publication = Publication(
        _load_input_tables(options),
        options.output,
        _build_periods(options),
        corrections=_build_corrections(options),
        spatial=spatial_target,
        years_per_write=options.years_per_write,
    )
    print("published:", *publication.run(options.resume))
    if options.measure:
        publication.summary().orderBy("output_name").show(100, truncate=False)


def _refresh_year(options: argparse.Namespace) -> None:
    """Curate one year and replace only its open data."""
    tables = _load_input_tables(options)
    df = refresh_year(
        tables, options.output, options.year, options.as_of, _build_corrections(options)
    )
    print(f"{options.year}: {df.count()} rows published")


def _run(options: argparse.Namespace) -> None:
    """Run one query, and show or save its result."""
    query = catalog.QUERIES[options.query]
    query_params = inspect.signature(query).parameters
    if options.output and "output" not in query_params:
        raise SystemExit(
            f"{options.query} keeps no tables; use --save to store its result"
        )
    kwargs = {"periods": _build_periods(options), "output": options.output}
    for name in ("deliveries", "administrator"):
        if value := getattr(options, name):
            if name not in query_params:
                raise SystemExit(f"{options.query} takes no --{name}")
            kwargs[name] = value
    spark = build_session()
    result = query(
        spark, options.source, **{k: v for k, v in kwargs.items() if k in query_params}
    )
    if options.save:
        FolderTarget(spark, options.save, options.query).replace(result)
    else:
        result.show(options.rows, truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for topic, queries in catalog.TOPICS.items():
        print(f"{topic}:")
        for name, query in queries.items():
            print(f"  {name:<33}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="last day; default today",
    )
    period_parser = argparse.ArgumentParser(add_help=False, parents=[date_parser])
    period_parser.add_argument(
        "--first-year", type=int, default=DEFAULT_PERIODS.years[0]
    )
    publication_parser = argparse.ArgumentParser(add_help=False)
    publication_parser.add_argument("source", help="folder of source tables")
    publication_parser.add_argument("output", help="folder of published outputs")
    publication_parser.add_argument(
        "--correct",
        action="append",
        default=[],
        choices=[field.name for field in fields(Corrections)],
        help="switch on an optional correction; may be repeated",
    )
    for name, (job, _) in _MAINTAINED_TABLES.items():
        help_text = f"take the {name} from this --output folder of {job}"
        publication_parser.add_argument(f"--{name}", metavar="FOLDER", help=help_text)

    parser = argparse.ArgumentParser(
        prog="roadledger", description="Highway accident data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    extract = add_command("extract", _extract, period_parser)
    extract.add_argument(
        "database", type=_load_database_config, help="JSON file with url and properties"
    )
    extract.add_argument("source", help="folder to land the tables in")
    extract.add_argument(
        "--slices", type=int, default=12, help="queries per table and year"
    )
    for fact in FACTS:
        extract.add_argument(
            f"--{fact}", default=SOURCES[fact].stored_name, metavar="TABLE"
        )

    publish = add_command("publish", _publish, publication_parser, period_parser)
    publish.add_argument(
        "--resume", action="store_true", help="finish a run that stopped"
    )
    publish.add_argument(
        "--years-per-write",
        type=int,
        help="default: all; with fewer, --resume repeats less",
    )
    publish.add_argument(
        "--measure", action="store_true", help="read back and count the outputs"
    )
    publish.add_argument(
        "--spatial-database",
        type=_load_database_config,
        help="JSON file; without it points go to the folder",
    )
    publish.add_argument("--spatial-table", default="accident_points")

    add_command(
        "refresh-year", _refresh_year, publication_parser, date_parser
    ).add_argument("year", type=int)

    run = add_command("run", _run, period_parser)
    run.add_argument(
        "query", choices=catalog.QUERIES, metavar="query", help="see the list command"
    )
    run.add_argument("source", help="folder of source tables")
    run.add_argument(
        "--output", help="folder for the tables that the query keeps between runs"
    )
    run.add_argument(
        "--deliveries", help="folder of delivered CSV or xlsx files to load"
    )
    run.add_argument(
        "--administrator", help="whose roads make up the concession network"
    )
    run.add_argument(
        "--save", help="folder to store the result in, under the query's name"
    )
    run.add_argument(
        "--rows", type=int, default=40, help="rows to show when not saving"
    )

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadledger").setLevel(logging.INFO)
    options.action(options)
