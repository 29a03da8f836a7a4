"""Monitor a fleet of GPU inference servers: run the ingest, a streaming job or any query."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import policy, queries
from fleetgauge.jobs.backfill import Backfill
from fleetgauge.jobs.database_sync import ServingDatabase
from fleetgauge.operators import records
from fleetgauge.session import build_session
from fleetgauge.sources import catalog, database, landing
from fleetgauge.sources.tables import Table
from fleetgauge.streaming.dedupe import DedupeReadings
from fleetgauge.streaming.event_time import EventWindows, NodeSessions
from fleetgauge.streaming.ingest import FileIngest, Monitor
from fleetgauge.streaming.job import StreamJob
from fleetgauge.streaming.load import LoadAgainstPlan, OverloadEvictions, SlidingLoad
from fleetgauge.streaming.nodes import (
    AlertTransitions,
    FirstSeenNodes,
    LatestState,
    SilenceAlerts,
)
from fleetgauge.streaming.recovery import TelemetryIngest
from fleetgauge.streaming.triggers import DatabaseMonitor, TriggerBatches

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "file-ingest": FileIngest,
    "trigger-batches": TriggerBatches,
    "telemetry-ingest": TelemetryIngest,
    "dedupe": DedupeReadings,
    "event-windows": EventWindows,
    "sessions": NodeSessions,
    "sliding-load": SlidingLoad,
    "load-vs-plan": LoadAgainstPlan,
    "overload-evictions": OverloadEvictions,
    "latest-state": LatestState,
    "alert-transitions": AlertTransitions,
    "silence-alerts": SilenceAlerts,
    "first-seen": FirstSeenNodes,
}

# Readers for the static tables that some jobs compare the stream with.
_SIDE_INPUT_READERS = {
    LoadAgainstPlan: catalog.inventory,
    FirstSeenNodes: catalog.history,
}

# Layout for Parquet input that already has the telemetry schema and needs no parsing.
_PARSED_LAYOUT = "telemetry"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, fail=subparser.error)
        return subparser

    monitor = add_command("monitor", _monitor)
    _add_directory_args(monitor, landing.LAYOUTS)
    _add_trigger_args(monitor)
    monitor.add_argument(
        "--data", help="data folder whose history a new output starts from"
    )
    monitor.add_argument(
        "--refresh-every",
        type=_positive,
        default=policy.BATCHES_PER_REFRESH,
        help="non-empty micro-batches between two summaries (default: %(default)s)",
    )
    monitor.add_argument(
        "--database",
        action="store_true",
        help=f"keep history and summary in the database that {database.URL_SETTING} names",
    )

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=STREAM_JOBS, metavar="job", help="one of %(choices)s"
    )
    _add_directory_args(stream, [*landing.LAYOUTS, _PARSED_LAYOUT])
    _add_trigger_args(stream)
    stream.add_argument("--data", help="data folder, for load-vs-plan and first-seen")

    result = add_command("result", _result)
    result.add_argument(
        "job", choices=STREAM_JOBS, metavar="job", help="as for 'stream'"
    )
    result.add_argument("--output", required=True, help="folder with the job's tables")
    result.add_argument("--data", help="data folder, for load-vs-plan and first-seen")
    _add_output_args(result)

    _add_directory_args(add_command("backfill", _backfill), landing.LAYOUTS)

    run = add_command("run", _run)
    run.add_argument("query", help="see 'list'")
    run.add_argument(
        "parameters", nargs="*", metavar="name=value", help="see 'describe'"
    )
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument("--output", help="folder for the tables that the query maintains")
    _add_output_args(run)

    table = add_command("table", _table)
    table.add_argument("path", help="for example <output>/quarantine")
    table.add_argument(
        "--superseded",
        action="store_true",
        help="only list the folders that are no longer in use",
    )
    _add_output_args(table)

    add_command("list", _list)
    add_command("describe", _describe).add_argument("query", help="see 'list'")
    return parser


def _add_directory_args(
    parser: argparse.ArgumentParser, layouts: Sequence[str]
) -> None:
    parser.add_argument("--input", required=True, help="folder in which the files land")
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--layout",
        choices=layouts,
        default="json",
        help="of the input (default: %(default)s)",
    )


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", help="default: the folder 'checkpoint' in the output"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the input is worked off"
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=policy.BATCH_SECONDS,
        help="seconds between triggers (default: %(default)s)",
    )
    parser.add_argument(
        "--files-per-trigger",
        type=_positive,
        default=policy.FILES_PER_TRIGGER,
        help="the most files that one trigger takes (default: %(default)s)",
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--save", help="new folder for all the rows")
    parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet", help="to save"
    )
    parser.add_argument(
        "--show", type=_positive, default=20, help="rows to print if not saving"
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number above 0")
    return int(text)


def _monitor(options: argparse.Namespace) -> None:
    """Stream landed files into the history, and keep the node summary fresh."""
    spark = build_session()
    if options.database:
        if not (db := database.from_settings(spark)):
            options.fail(f"--database needs the setting {database.URL_SETTING}")
        serving_db = ServingDatabase(db)
        job = DatabaseMonitor(spark, options.output, serving_db, options.refresh_every)
        import_history = serving_db.import_history
    else:
        job = Monitor(spark, options.output, options.refresh_every)
        import_history = job.history.start_from
    if options.data:
        import_history(catalog.history(spark, options.data))
    _run_job(spark, job, options)


def _stream(options: argparse.Namespace) -> None:
    """Run one of the other streaming jobs."""
    if (
        options.layout == _PARSED_LAYOUT
        and STREAM_JOBS[options.job].input_table != "telemetry"
    ):
        options.fail(f"{options.job} reads landed files, not parsed telemetry")
    job = _create_job(options)
    _run_job(job.spark, job, options)


def _result(options: argparse.Namespace) -> None:
    """Print or export what a streaming job has produced so far."""
    _save_or_show(_create_job(options).result(), options)


def _backfill(options: argparse.Namespace) -> None:
    """Load the files that have landed into typed tables, in one batch run."""
    spark = build_session()
    files_df = landing.read_files(spark, options.input, options.layout)
    backfill = Backfill(spark, options.output)
    backfill.load(files_df)
    backfill.recover(files_df)


def _run(options: argparse.Namespace) -> None:
    """Run a query on a data folder."""
    query = _resolve_query(options)
    defaults = _get_default_params(query)
    raw_params = dict(param.partition("=")[::2] for param in options.parameters)
    if options.output:
        raw_params["output"] = options.output
    if unknown_params := raw_params.keys() - defaults.keys():
        options.fail(f"{options.query} takes no {', '.join(sorted(unknown_params))}")
    try:
        params = {
            name: value if defaults[name] is None else type(defaults[name])(value)
            for name, value in raw_params.items()
        }
    except ValueError as error:
        options.fail(str(error))
    _save_or_show(query(build_session(), options.data, **params), options)


def _table(options: argparse.Namespace) -> None:
    """Print or export a table that a job maintains."""
    if not (table := Table.published_at(build_session(), options.path)):
        options.fail(f"No table has been published at {options.path}")
    if options.superseded:
        for directory in table.superseded_folders():
            print(directory)
    else:
        _save_or_show(table.read(), options)


def _list(_: argparse.Namespace) -> None:
    """List the queries by subject."""
    sections = []
    for module, members in groupby(
        queries.get_available_queries().values(), inspect.getmodule
    ):
        lines = [
            f"  {query.__name__:31}{inspect.getdoc(query).splitlines()[0]}"
            for query in members
        ]
        sections.append("\n".join([inspect.getdoc(module), *lines]))
    print("\n\n".join(sections))


def _describe(options: argparse.Namespace) -> None:
    """Explain one query and name its parameters."""
    query = _resolve_query(options)
    params = [
        f" {name}={value}"
        for name, value in _get_default_params(query).items()
        if value is not None
    ]
    print(f"{options.query}{''.join(params)}\n\n{inspect.getdoc(query)}")


def _create_job(options: argparse.Namespace) -> StreamJob:
    job_cls = STREAM_JOBS[options.job]
    if job_cls in _SIDE_INPUT_READERS and not options.data:
        options.fail(f"{options.job} needs --data")
    spark = build_session()
    side_inputs = (
        [_SIDE_INPUT_READERS[job_cls](spark, options.data)]
        if job_cls in _SIDE_INPUT_READERS
        else []
    )
    return job_cls(spark, options.output, *side_inputs)


def _resolve_query(options: argparse.Namespace) -> Callable[..., DataFrame]:
    available_queries = queries.get_available_queries()
    if options.query not in available_queries:
        options.fail(f"There is no query {options.query!r}; see 'fleetgauge list'")
    return available_queries[options.query]


def _get_default_params(query: Callable[..., DataFrame]) -> dict[str, object]:
    params = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.save(options.save, options.format)
    else:
        df.orderBy(df.columns).show(options.show, truncate=False)


def _run_job(spark: SparkSession, job: StreamJob, options: argparse.Namespace) -> None:
    if options.layout == _PARSED_LAYOUT:
        stream_df = landing.stream_telemetry(
            spark, options.input, options.files_per_trigger
        )
    else:
        stream_df = landing.stream_files(
            spark, options.input, options.layout, options.files_per_trigger
        )
        if job.input_table == "telemetry":
            stream_df = landing.to_telemetry(records.parse_files(stream_df))
    with _stop_on_signals(job):
        job.run(
            stream_df, options.checkpoint, None if options.once else options.interval
        )
    if isinstance(job, FileIngest):
        job.intake.merge_files(
            landing.empty_files(spark, options.input, options.layout)
        )


@contextmanager
def _stop_on_signals(job: StreamJob) -> Iterator[None]:
    """Stop the job gracefully on SIGINT or SIGTERM, so that its results are published."""
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: job.request_stop())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
