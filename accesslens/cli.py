"""Command-line interface: `python -m accesslens COMMAND ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from accesslens import catalog, metrics, schemas
from accesslens.operators.charts import bar_series, pie_shares
from accesslens.operators.parsing import parse_records
from accesslens.operators.ranking import report
from accesslens.plans.logs.ingest import import_log_files
from accesslens.plans.store.dashboard import select_totals
from accesslens.plans.store.export import export_store
from accesslens.session import build_session
from accesslens.sources import filesystem
from accesslens.sources.pace import TriggerConfig
from accesslens.sources.requests import archived_requests
from accesslens.sources.stores import metric_store
from accesslens.sources.topics import open_topics
from accesslens.streaming.alerts import ErrorAlerts
from accesslens.streaming.analyser import start_analyser
from accesslens.streaming.bootstrap import BootstrappedTotals
from accesslens.streaming.consumer import Consumer
from accesslens.streaming.deduplication import DeduplicatedStatusCounts
from accesslens.streaming.error_rates import WindowedErrorRates
from accesslens.streaming.first_seen import FirstSeenErrors
from accesslens.streaming.heavy_hitters import HeavyHitters
from accesslens.streaming.hourly_top import HourlyTopErrors
from accesslens.streaming.idle_timeout import CountsWithTimeout
from accesslens.streaming.monitor import run_monitor, start_live_metrics
from accesslens.streaming.publisher import publish_logs
from accesslens.streaming.retries import RetryRecovery
from accesslens.streaming.runner import run_with_restarts

_FILES_HELP = "a log file, a folder of logs or a glob"
_TOPICS_HELP = "a folder, or kafka://host:port"
_VIEWS = {
    "tables": (report, ["topic", "metric", "place"]),
    "pies": (pie_shares, ["topic", "metric", "metric_key"]),
    "bars": (bar_series, ["topic", "bar_no"]),
}
_STREAMING_JOBS = {
    "alerts": ErrorAlerts,
    "bootstrapped": BootstrappedTotals,
    "deduplicated": DeduplicatedStatusCounts,
    "error-rates": WindowedErrorRates,
    "first-seen": FirstSeenErrors,
    "heavy-hitters": HeavyHitters,
    "hourly-top": HourlyTopErrors,
    "idle-timeout": CountsWithTimeout,
    "retries": RetryRecovery,
}
_JOBS_REQUIRING_HISTORY = ("bootstrapped", "first-seen")


def _build_trigger_config(args: argparse.Namespace) -> TriggerConfig:
    interval_ms = None if args.drain else args.interval_ms
    return TriggerConfig(interval_ms, args.files_per_batch, args.records_per_batch)


def _require_existing_folder(spark: SparkSession, folder: str) -> str:
    if not filesystem.is_folder(spark, folder):
        raise FileNotFoundError(f"There is no store at {folder}")
    return folder


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load log files into the raw stream."""
    publish_logs(args.files, open_topics(spark, args.target), args.topic)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate the raw stream into messages with cumulative totals."""
    source = open_topics(spark, args.source)
    target = open_topics(spark, args.target)
    run_with_restarts(
        start_analyser,
        source,
        args.pattern,
        target,
        args.topic,
        args.state,
        _build_trigger_config(args),
    )


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert metric messages into a store."""
    consumer = Consumer(spark, args.store)
    if args.documents:
        consumer.seed(
            spark.read.schema(schemas.STORED_DOCUMENTS).parquet(args.documents)
        )
    messages = open_topics(spark, args.source).stream_messages(
        args.pattern, _build_trigger_config(args)
    )
    run_with_restarts(consumer.start, messages, _build_trigger_config(args))


def _monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish, analyse, consume and report until all logs are processed."""
    return run_monitor(spark, args.files, args.folder).orderBy("metric", "place")


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a store as log files arrive, using a single streaming query."""
    run_with_restarts(
        start_live_metrics,
        spark,
        args.files,
        args.store,
        _build_trigger_config(args),
        args.topic,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the report tables or the chart data of a store."""
    build_view, sort_cols = _VIEWS[args.view]
    store = metric_store(spark, _require_existing_folder(spark, args.store))
    totals = select_totals(store.current(), args.metric, args.topic)
    return build_view(totals.drop("seq"), within=["topic"]).orderBy(sort_cols)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a store's documents and lost writes to a data folder for the store jobs."""
    store = metric_store(spark, _require_existing_folder(spark, args.store))
    return export_store(store.current(), args.data_dir, args.k).orderBy(
        "topic", "metric"
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming error-monitoring job on the raw stream."""
    records = open_topics(spark, args.source).stream_records(
        args.pattern, _build_trigger_config(args)
    )
    inputs = [parse_records(records)]
    if args.watcher in _JOBS_REQUIRING_HISTORY:
        if not args.history:
            raise ValueError(f"{args.watcher} needs --history")
        inputs.insert(0, archived_requests(spark, args.history))
    run_with_restarts(
        _STREAMING_JOBS[args.watcher](spark, args.folder).start,
        *inputs,
        _build_trigger_config(args),
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the current results of a streaming error-monitoring job."""
    return _STREAMING_JOBS[args.watcher](
        spark, _require_existing_folder(spark, args.folder)
    ).result()


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import log files into a data folder's log_lines table for the batch jobs."""
    import_log_files(spark, args.files, args.data_dir)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on the tables of a data folder."""
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    return args.job(spark, args.data_dir, **options)


def _get_job_options(job: catalog.Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _add_command(
    subparsers,
    name: str,
    handler: Callable,
    *parents: argparse.ArgumentParser,
    **positionals: str,
) -> argparse.ArgumentParser:
    """Add a subcommand with required string arguments, using the handler's docstring as help."""
    summary = inspect.getdoc(handler).splitlines()[0]
    parser = subparsers.add_parser(
        name, help=summary, description=summary, parents=parents
    )
    parser.set_defaults(handler=handler)
    for argument, description in positionals.items():
        parser.add_argument(argument, help=description)
    return parser


def _add_stream_commands(subparsers) -> None:
    trigger_parser = argparse.ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )
    trigger_parser.add_argument(
        "--files-per-batch",
        type=_parse_positive_int,
        default=TriggerConfig.files_per_batch,
    )
    trigger_parser.add_argument(
        "--records-per-batch", type=_parse_positive_int, help="limit for a broker"
    )
    interval_kwargs = {
        "type": _parse_positive_int,
        "help": "start a batch this often, until stopped",
    }

    _add_command(
        subparsers,
        "publish",
        _publish,
        files=_FILES_HELP,
        target=_TOPICS_HELP,
        topic="raw topic",
    )

    analyse = _add_command(
        subparsers, "analyse", _analyse, trigger_parser, source=_TOPICS_HELP
    )
    analyse.add_argument(
        "pattern", help="regular expression for the topics, ignoring case"
    )
    analyse.add_argument("target", help=_TOPICS_HELP)
    analyse.add_argument("topic", help="result topic")
    analyse.add_argument("state", help="folder for the running totals")
    analyse.add_argument("interval_ms", **interval_kwargs)

    consume = _add_command(
        subparsers, "consume", _consume, trigger_parser, source=_TOPICS_HELP
    )
    consume.add_argument("store", help="folder of the store")
    consume.add_argument("--pattern", help="topics to read; all of a folder by default")
    consume.add_argument(
        "--documents", help="table of stored documents to start a new store from"
    )
    consume.add_argument("--interval-ms", **interval_kwargs)

    live = _add_command(
        subparsers, "live", _live, trigger_parser, files="a folder of logs or a glob"
    )
    live.add_argument("store", help="folder of the store")
    live.add_argument("interval_ms", **interval_kwargs)
    live.add_argument(
        "--topic", default=metrics.RESULT_TOPIC, help="name to store totals under"
    )

    watch = _add_command(subparsers, "watch", _watch, trigger_parser)
    watch.add_argument("watcher", choices=_STREAMING_JOBS)
    watch.add_argument("source", help=_TOPICS_HELP)
    watch.add_argument("folder", help="folder for the job's tables and checkpoint")
    watch.add_argument("--pattern", default=metrics.RAW_TOPIC, help="topics to read")
    watch.add_argument("--history", help="data folder that holds request_archive")
    watch.add_argument("--interval-ms", **interval_kwargs)


def _add_batch_commands(subparsers) -> None:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )
    output_parser.add_argument(
        "--rows", type=_parse_positive_int, default=100, help="rows to print otherwise"
    )

    _add_command(
        subparsers,
        "monitor",
        _monitor,
        output_parser,
        files=_FILES_HELP,
        folder="working folder",
    )

    reports = _add_command(
        subparsers, "report", _report, output_parser, store="folder of the store"
    )
    reports.add_argument("--view", choices=_VIEWS, default="tables")
    reports.add_argument("--metric", choices=metrics.ALL_METRICS)
    reports.add_argument("--topic")

    export = _add_command(
        subparsers, "export", _export, output_parser, store="folder of the store"
    )
    export.add_argument("data_dir", help="folder for the new tables")
    export.add_argument(
        "--k", type=_parse_positive_int, help="cut ranked metrics to this many keys"
    )

    show = _add_command(subparsers, "show", _show, output_parser)
    show.add_argument("watcher", choices=_STREAMING_JOBS)
    show.add_argument("folder", help="the folder that was given to watch")

    _add_command(
        subparsers,
        "import",
        _import,
        files=_FILES_HELP,
        data_dir="folder of the tables",
    )

    job_subparsers = _add_command(subparsers, "run", _run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in catalog.jobs().items():
        parser = _add_command(
            job_subparsers, name, job, output_parser, data_dir="folder of the tables"
        )
        parser.set_defaults(handler=_run, job=job)
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            arg_type = str if option.default is None else type(option.default)
            parser.add_argument(flag, type=arg_type, default=option.default)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Missing arguments are rejected before Spark starts."""
    parser = argparse.ArgumentParser(
        "accesslens", description="Analytics for access logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_stream_commands(subparsers)
    _add_batch_commands(subparsers)
    return parser


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("accesslens").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(), args)
        if result is not None:
            _save_or_show(result, args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"accesslens: {error}") from error
