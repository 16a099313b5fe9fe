"""The command line: run the lake's stages, a maintenance job, a stream or a query."""

import argparse
import difflib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartilha.catalog import QUERIES
from cartilha.functions.times import run_day
from cartilha.history.merging import merge_runs
from cartilha.history.refresh import refresh_from_bronze
from cartilha.history.runs import Snapshots
from cartilha.history.versions import write_history
from cartilha.plans.assessment import Assessment
from cartilha.plans.compaction import compact_event_files
from cartilha.plans.extracts import STATE_TARGETS, STUDENTS
from cartilha.plans.full_run import STAGES, run_events_by_id, run_lake
from cartilha.plans.integration import run_integration
from cartilha.plans.repair import run_repair
from cartilha.plans.silver import run_silver_events
from cartilha.plans.validation import run_quarantine
from cartilha.session import build_session
from cartilha.sources import storage
from cartilha.sources.events import EVENTS
from cartilha.sources.lake import Lake, MissingTableError
from cartilha.sources.tables import (
    CATALOG_PREFIX,
    JDBC_PREFIX,
    MissingColumnError,
    stream_table,
)
from cartilha.streaming import alerts, landing, refining, summaries


@dataclass(frozen=True)
class JobContext:
    """Builds job inputs from a Spark session and the parsed CLI arguments."""

    spark: SparkSession
    arguments: argparse.Namespace

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.arguments.lake)

    @property
    def folder(self) -> str:
        if not self.arguments.sources:
            raise SystemExit("This needs --sources.")
        return self.arguments.sources

    @property
    def location(self) -> str:
        database = self.arguments.database
        if not database:
            return self.folder
        return (
            database
            if database.startswith(JDBC_PREFIX)
            else f"{CATALOG_PREFIX}{database}"
        )

    @property
    def data(self) -> Assessment:
        return Assessment.open(self.spark, self.location)

    @property
    def sink(self) -> tuple[Lake, str | None]:
        """The lake and trigger interval, which every streaming job takes as its last arguments."""
        return self.lake, self.arguments.interval

    def stream(self, table: str = EVENTS) -> DataFrame:
        return stream_table(
            self.spark, self.folder, table, self.arguments.files_per_batch
        )


JOBS: dict[str, Callable[[JobContext], object]] = {
    "silver-events": lambda on: run_silver_events(on.lake),
    "events-by-id": lambda on: run_events_by_id(on.lake, on.stream()),
    "integrate-students": lambda on: run_integration(on.lake, on.data.sources),
    "repair-orphans": lambda on: run_repair(on.lake, on.data.sources),
    "quarantine": lambda on: run_quarantine(on.lake),
    "compact-events": lambda on: compact_event_files(on.lake)
    .groupBy("status")
    .count()
    .show(),
    "refresh-indicator": lambda on: refresh_from_bronze(on.lake),
    "student-history": lambda on: write_history(
        on.lake, Snapshots.from_lake(on.lake, STUDENTS)
    ),
    "merge-runs": lambda on: merge_runs(on.lake, on.data.sources["alunos_cargas"]),
}

STREAMS: dict[str, Callable[[JobContext], StreamingQuery | None]] = {
    "land": lambda on: landing.land_events(on.stream(), *on.sink),
    "land-by-id": lambda on: landing.land_events_by_id(on.stream(), *on.sink),
    "clean": lambda on: refining.clean_landed_events(*on.sink),
    "drop-repeats": lambda on: refining.deduplicate_within_horizon(
        on.stream(), *on.sink
    ),
    "validate": lambda on: refining.validate_deliveries(
        on.stream(), on.data.states(), *on.sink
    ),
    "enrich": lambda on: refining.enrich_deliveries(
        on.stream(), on.data.states(), on.data.normalized(STATE_TARGETS), *on.sink
    ),
    "current-state": lambda on: summaries.current_state(on.stream()).start(*on.sink),
    "daily-summary": lambda on: summaries.daily_state_summary(on.stream()).start(
        *on.sink
    ),
    "rolling-rate": lambda on: summaries.rolling_state_rate(on.stream()).start(
        *on.sink
    ),
    "arrival-monitor": lambda on: summaries.arrival_monitor(on.stream()).start(
        *on.sink
    ),
    "municipal-indicator": lambda on: summaries.build_municipal_indicator_summary(
        on.stream("alunos"), on.data.sources
    ).start(*on.sink),
    "below-target-alerts": lambda on: alerts.alert_below_target(on.stream(), *on.sink),
    "silences": lambda on: alerts.detect_silences(on.stream(), *on.sink),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the CLI arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.sources and not storage.exists(spark, args.sources):
        raise SystemExit(f"There is no folder {args.sources}.")
    try:
        args.handler(JobContext(spark, args))
    except (MissingTableError, MissingColumnError) as error:
        raise SystemExit(str(error)) from error


def _handle_run(on: JobContext) -> None:
    stages = on.arguments.stage or STAGES
    source_dir = on.arguments.sources
    sources = on.data.sources if "bronze" in stages else None
    has_events = source_dir and storage.exists(
        on.spark, f"{source_dir}/{EVENTS}.parquet"
    )
    events_df = on.stream() if has_events else None
    volumes_df = run_lake(on.lake, sources, events_df, on.arguments.day, stages)
    volumes_df.orderBy("layer", "dataset").show(truncate=False)


def _handle_job(on: JobContext) -> None:
    if (summary := JOBS[on.arguments.name](on)) is not None:
        print(summary)


def _handle_stream(on: JobContext) -> None:
    if streaming_query := STREAMS[on.arguments.name](on):
        streaming_query.awaitTermination()
        print("The stream has caught up.")
    else:
        print("No events have landed yet.")


def _handle_query(on: JobContext) -> None:
    query = QUERIES[on.arguments.name]
    if on.arguments.lake and "lake" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{on.arguments.name} reads only source tables; leave out --lake."
        )
    result_df = query(
        on.spark, on.location, **({"lake": on.lake} if on.arguments.lake else {})
    )
    if on.arguments.output:
        result_df.write.parquet(on.arguments.output)
    else:
        result_df.show(truncate=40)


def _validate_query_name(name: str) -> str:
    if name not in QUERIES:
        matches = ", ".join(difflib.get_close_matches(name, QUERIES, cutoff=0))
        raise argparse.ArgumentTypeError(
            f"there is no query {name}; the nearest are {matches}"
        )
    return name


def _build_parser() -> argparse.ArgumentParser:
    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument(
        "--lake", required=True, help="the lake's root folder or URI"
    )
    lake_options.add_argument(
        "--sources", help="folder of the Parquet source tables and streams"
    )
    lake_options.add_argument(
        "--database", help="catalog database or JDBC URL of the sources"
    )
    lake_options.add_argument(
        "--files-per-batch", type=int, help="most files in a stream's batch"
    )

    parser = argparse.ArgumentParser(prog="cartilha", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", parents=[lake_options], help="fill the lake, Bronze to Gold"
    )
    run.add_argument(
        "--day", type=run_day, help="the snapshot's day; by default today in UTC"
    )
    run.add_argument(
        "--stage", choices=STAGES, action="append", help="only this; may be repeated"
    )
    run.set_defaults(handler=_handle_run)

    job = commands.add_parser(
        "job", parents=[lake_options], help="run a maintenance job"
    )
    job.add_argument("name", choices=JOBS)
    job.set_defaults(handler=_handle_job)

    stream = commands.add_parser(
        "stream", parents=[lake_options], help="start or resume a stream"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )
    stream.set_defaults(handler=_handle_stream)

    query = commands.add_parser(
        "query", help="run one of the queries that 'list' shows"
    )
    query.add_argument("name", type=_validate_query_name)
    source_group = query.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sources", help="folder of the Parquet source tables")
    source_group.add_argument(
        "--database", help="their catalog database or JDBC URL; not for streams"
    )
    query.add_argument(
        "--lake", help="read cleaned entities from this lake and don't derive them"
    )
    query.add_argument("--output", help="write the result to this new Parquet folder")
    query.set_defaults(handler=_handle_query)

    commands.add_parser("list", help="name and describe the queries")
    return parser
