"""Command-line interface: ``python -m tickbook --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbook import catalog
from tickbook.analytics import population
from tickbook.models import match_outcomes, ranks, round_wins, styles
from tickbook.plans import (
    csv_load,
    extract,
    match_tables,
    publish,
    reporting,
    sync,
    upsert,
)
from tickbook.session import build_session
from tickbook.sinks.tables import write_table
from tickbook.streaming import ingest, monitors, statistics

# Each job takes a SparkSession and directory paths, writes its output, and returns a summary DataFrame.
JOBS = (
    sync.recording_sync,
    extract.extract_event_tables,
    extract.compact_event_tables,
    extract.export_match_csv,
    match_tables.build_match_tables,
    csv_load.load_csv_folders,
    match_tables.csv_match_tables,
    upsert.match_upsert,
    reporting.analyze_matches,
    reporting.analyze_csv_folders,
    reporting.logs_to_reports,
    reporting.kda_report_delivery,
    publish.publish_prefixed_tables,
    publish.publish_roster_csv,
    population.publish_name_history,
    population.publish_active_players,
    ingest.incremental_ingest,
    monitors.stream_fetch_queue,
    monitors.stream_ingest_volume,
    monitors.stream_decode_backlog,
    statistics.stream_scoreboard,
    statistics.stream_career_damage,
    statistics.stream_match_score,
    statistics.stream_player_directory,
    round_wins.round_win_model,
    round_wins.player_win_impact,
    match_outcomes.match_outcome_model,
    ranks.rank_estimate,
    styles.player_style_clusters,
)


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory and optionally write the result as a table."""
    result_df = catalog.discover_queries()[name](spark, data_dir)
    return write_table(result_df, output_dir, name) if output_dir else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickbook", description="Match telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master; not needed under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print, or 0",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(job: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        return subparser

    query_parser = add_command(query)
    query_parser.add_argument(
        "name",
        choices=list(catalog.discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output_dir", nargs="?")
    for job in JOBS:
        subparser = add_command(job)
        for parameter in inspect.signature(job).parameters:
            if parameter.endswith("_dir"):
                subparser.add_argument(parameter)
            elif parameter == "dates":
                subparser.add_argument(
                    "--dates",
                    metavar="TABLE",
                    help="a Parquet table of match_id and match_date",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    args = vars(_build_parser().parse_args(argv))
    job, master, num_rows = (args.pop(name) for name in ("job", "master", "show"))
    spark = build_session(master)
    if args.get("dates"):
        args["dates"] = spark.read.parquet(args["dates"])
    result_df = job(spark, **args)
    if num_rows:
        result_df.show(num_rows, truncate=60)
