"""Run a job from the command line. Durations are in seconds. Timestamps are ISO 8601 and default to UTC."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.signals import RsiBounds
from tickframe.model.linear import LinearAutoencoder
from tickframe.model.recurrent import RecurrentAutoencoder
from tickframe.model.splits import TimeSplit
from tickframe.model.store import ModelStore
from tickframe.model.training import Learner
from tickframe.model.windows import WindowSettings
from tickframe.operators.composite import VolumeWeightedPrice
from tickframe.operators.gap_fill import FillPolicy
from tickframe.operators.metrics import MetricSettings
from tickframe.operators.points import filter_finite_points
from tickframe.plans import daily, history, replay
from tickframe.plans.alerts import AlertPipeline
from tickframe.plans.archive import start_archives
from tickframe.plans.instruments import (
    InstrumentSettings,
    append_instrument_metrics,
    start_instrument_metrics,
)
from tickframe.plans.live_examples import span_files, start_live_examples
from tickframe.plans.live_metrics import start_live_metrics
from tickframe.plans.live_scores import start_live_scores
from tickframe.plans.live_sequences import start_live_sequences
from tickframe.plans.retrain import TrainingSettings, retrain
from tickframe.session import build_session
from tickframe.sources import schemas
from tickframe.sources.metric_tables import DailyTable, NestedTable
from tickframe.sources.tables import read_point_records, stream_files
from tickframe.streaming.points import PointFeed, Quarantine, start_validation
from tickframe.streaming.run import StreamRun, await_all
from tickframe.streaming.sinks import FolderSink
from tickframe.streaming.ticks import TickFeed, start_gap_fill
from tickframe.streaming.windows import MetricFeed


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


OPTIONS = {
    "input": {"required": True, "help": "file or folder to read"},
    "output": {"required": True, "help": "folder to write to"},
    "checkpoint": {"required": True, "help": "folder that keeps the job's progress"},
    "interval": {
        "type": seconds,
        "help": "keep running at this pace; by default stop once caught up",
    },
    "final": {
        "action": "store_true",
        "help": "the input is complete: close the last windows too",
    },
    "disorder": {
        "type": seconds,
        "help": "close windows this far behind the input; needed with --interval",
    },
    "files-per-batch": {
        "type": int,
        "help": "read at most this many files per micro-batch",
    },
    "horizon": {
        "type": seconds,
        "help": "forget a message's id this long after reading it; by default never",
    },
    "bar-length": {"type": seconds, "default": "1"},
    "lookback": {"type": seconds, "default": "300"},
    "fill-limit": {"type": seconds, "default": "60"},
    "fill-with": {"choices": ["previous", "zero"], "default": "previous"},
    "fill-until": {
        "type": datetime.fromisoformat,
        "help": "fill every gap up to this time, whatever its length",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "pass nothing on up to this time",
    },
    "quarantine": {
        "type": Quarantine,
        "help": "write invalid records here; by default they are skipped",
    },
    "strict": {"action": "store_true", "help": "fail on an invalid record"},
    "partial": {"action": "store_true", "help": "keep sequences that lack bars"},
    "tumbling": {"action": "store_true", "help": "make spans that don't overlap"},
    "series-per-part": {
        "type": int,
        "help": "split examples or snapshots into parts of about this many series",
    },
    "price-and-quantity": {
        "nargs": 2,
        "default": ["Price", "QTY"],
        "help": "the properties to weigh prices by",
    },
    "span": {
        "type": seconds,
        "required": True,
        "help": "length of an example or a sequence",
    },
    "stop": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "fill gaps up to this time",
    },
    "time": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "all input before it has arrived",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "end of the evaluation period; by default the present",
    },
    "date": {
        "type": date.fromisoformat,
        "help": "UTC date to build; by default every date that is missing",
    },
    "symbols": {"nargs": "+", "help": "by default all"},
    "shards": {"type": int, "default": 5, "help": "files per hour"},
    "models": {
        "type": ModelStore,
        "required": True,
        "help": "folder of model versions",
    },
    "bootstrap": {
        "type": ModelStore,
        "help": "models to install if none has been saved",
    },
    "learner": {"choices": ["linear", "recurrent"], "default": "linear"},
    "steps": {
        "type": int,
        "default": RecurrentAutoencoder.steps,
        "help": "training steps of the recurrent learner",
    },
    "every": {
        "type": seconds,
        "default": "7200",
        "help": "time between retraining runs",
    },
    "window-length": {"type": int, "default": 30, "help": "steps per model window"},
    "rsi-bounds": {"type": float, "nargs": 2, "default": [30, 70]},
    "rsi-decimals": {"type": int, "help": "compare the RSI at this precision"},
    "table": {"type": NestedTable, "help": "append nested bars here"},
    "files": {"type": span_files, "help": "write each span's example here"},
    "messages": {
        "type": FolderSink,
        "help": "publish one JSON message per example here",
    },
    "mappings": {"nargs": "+", "required": True, "metavar": "LABEL::INPUT::TABLE"},
}
STREAM_OPTIONS = ("checkpoint", "interval", "final", "disorder", "files-per-batch")
POINT_OPTIONS = ("input", "quarantine", "strict")
METRIC_OPTIONS = ("bar-length", "lookback", "fill-limit", "fill-with")
WINDOW_OPTIONS = ("models", "bar-length", "window-length", "rsi-bounds", "rsi-decimals")


def _run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval, args.final, args.disorder)


def _build_metric_settings(args: Namespace) -> MetricSettings:
    fill_policy = FillPolicy(limit=args.fill_limit, carry=args.fill_with == "previous")
    return MetricSettings(args.bar_length, args.lookback, fill_policy)


def _build_window_settings(args: Namespace) -> WindowSettings:
    bounds = RsiBounds(*args.rsi_bounds, args.rsi_decimals)
    return WindowSettings(args.window_length, bounds=bounds, step=args.bar_length)


def _build_learner(args: Namespace) -> Learner:
    return (
        RecurrentAutoencoder(steps=args.steps)
        if args.learner == "recurrent"
        else LinearAutoencoder()
    )


def _build_instrument_settings(args: Namespace) -> InstrumentSettings:
    return InstrumentSettings(
        _build_metric_settings(args),
        args.price_and_quantity,
        [VolumeWeightedPrice(*args.price_and_quantity)],
    )


def _build_rate_limit_options(args: Namespace) -> dict[str, str]:
    return (
        {"maxFilesPerTrigger": str(args.files_per_batch)}
        if args.files_per_batch
        else {}
    )


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(
        spark, args.input, schemas.MESSAGES, **_build_rate_limit_options(args)
    )


def _build_point_feed(spark: SparkSession, args: Namespace) -> PointFeed:
    records = stream_files(
        spark, args.input, schemas.POINT_RECORDS, **_build_rate_limit_options(args)
    )
    return PointFeed(records, args.quarantine, args.strict)


def live_fill(spark: SparkSession, args: Namespace) -> None:
    """Gap-fill a stream of tick messages."""
    fill_policy = FillPolicy(
        None if args.fill_until else args.fill_limit,
        args.fill_until,
        args.fill_with == "previous",
    )
    feed = TickFeed(_read_message_stream(spark, args))
    sink = FolderSink(args.output)
    await_all(
        start_gap_fill(feed, args.bar_length, fill_policy, sink, _run(args), args.start)
    )


def live_sequences(spark: SparkSession, args: Namespace) -> None:
    """Build metric sequences and market-wide snapshots from a stream of tick messages."""
    feed = TickFeed(_read_message_stream(spark, args))
    options = {"partial": args.partial, "overlapping": not args.tumbling}
    sinks = FolderSink(f"{args.output}/sequences"), FolderSink(
        f"{args.output}/snapshots"
    )
    await_all(
        start_live_sequences(
            feed, *sinks, _run(args), args.span, _build_metric_settings(args), **options
        )
    )


def live_validation(spark: SparkSession, args: Namespace) -> None:
    """Validate a stream of point records, writing the valid ones and optionally quarantining the rest."""
    await_all(
        start_validation(
            _build_point_feed(spark, args), FolderSink(args.output), _run(args)
        )
    )
    if args.quarantine:
        args.quarantine.counts(spark).show()


def live_instruments(spark: SparkSession, args: Namespace) -> None:
    """Compute per-series indicators and per-instrument volume-weighted prices from a stream of point records."""
    await_all(
        start_instrument_metrics(
            _build_point_feed(spark, args),
            _build_instrument_settings(args),
            FolderSink(args.output),
            _run(args),
        )
    )


def live_metrics(spark: SparkSession, args: Namespace) -> None:
    """Compute metrics from a stream of tick messages and publish them as metric messages."""
    feed = TickFeed(_read_message_stream(spark, args))
    await_all(
        start_live_metrics(
            feed, FolderSink(args.output), _run(args), _build_metric_settings(args)
        )
    )


def live_scores(spark: SparkSession, args: Namespace) -> None:
    """Compute anomaly scores from a stream of metric messages."""
    feed = MetricFeed(_read_message_stream(spark, args), args.symbols)
    sink = FolderSink(args.output)
    await_all(
        start_live_scores(
            feed,
            args.models,
            sink,
            _run(args),
            _build_window_settings(args),
            args.bootstrap,
        )
    )


def live_examples(spark: SparkSession, args: Namespace) -> None:
    """Build a metrics table, example files and example messages from a stream of point records."""
    feed = _build_point_feed(spark, args)
    outputs = args.table, args.files, args.messages, args.series_per_part
    await_all(
        start_live_examples(
            feed, _build_metric_settings(args), args.span, _run(args), *outputs
        )
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write message streams to archive tables."""
    await_all(
        *start_archives(
            spark,
            args.mappings,
            _run(args),
            horizon=args.horizon,
            **_build_rate_limit_options(args),
        )
    )


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Compute metrics and anomaly scores from a stream of tick messages and write three archive tables."""
    pipeline = AlertPipeline(
        args.output,
        args.models,
        _build_metric_settings(args),
        _build_window_settings(args),
        bootstrap=args.bootstrap,
    )
    await_all(*pipeline.start(_read_message_stream(spark, args), _run(args)))


def heartbeat(spark: SparkSession, args: Namespace) -> None:
    """Advance event time for a streaming job whose source is idle."""
    StreamRun(args.checkpoint).send_heartbeat(spark, args.time)


def retrain_models(spark: SparkSession, args: Namespace) -> None:
    """Retrain the models on a metrics table and publish a new version."""
    split = TimeSplit(args.now or datetime.now(timezone.utc))
    settings = TrainingSettings(
        split, _build_window_settings(args), args.symbols, learner=_build_learner(args)
    )
    result = retrain(spark.read.parquet(args.input), args.models, settings)
    print(f"Published version {result.version}; its report is in {result.folder}")


def replay_retraining(spark: SparkSession, args: Namespace) -> None:
    """Replay scheduled retraining over a metrics table, producing each run's models and a score for every window."""
    schedule = replay.Schedule(
        args.every,
        windows=_build_window_settings(args),
        symbols=args.symbols,
        learner=_build_learner(args),
    )
    replay.replay_retraining(spark.read.parquet(args.input), args.models, schedule)
    print(f"The scores and the report of each run are in {args.models.path}/replay")


def instrument_metrics(spark: SparkSession, args: Namespace) -> None:
    """Compute per-series indicators and per-instrument volume-weighted prices from a table of point records."""
    append_instrument_metrics(
        read_point_records(spark, args.input),
        args.output,
        _build_instrument_settings(args),
    )


def daily_metrics(spark: SparkSession, args: Namespace) -> None:
    """Build a metrics table from a table of ticks, one date at a time."""
    ticks = filter_finite_points(spark.read.parquet(args.input))
    table = DailyTable(args.output)
    if args.date:
        daily.build_day(ticks, args.date, table, _build_metric_settings(args))
    else:
        daily.backfill(ticks, table, _build_metric_settings(args))


def backfill_quotes(spark: SparkSession, args: Namespace) -> None:
    """Backfill a metrics table, snapshots and dead-letter records from CSV quote history."""
    options = {
        "tickers": args.symbols,
        "table": args.table,
        "series_per_row": args.series_per_part,
    }
    history.backfill_quotes(
        spark,
        args.input,
        args.output,
        args.bar_length,
        args.lookback,
        args.stop,
        **options,
    )


def bootstrap_examples(spark: SparkSession, args: Namespace) -> None:
    """Build a metrics table and hourly example files from a table of point records."""
    records = read_point_records(spark, args.input)
    durations = args.bar_length, args.lookback, args.span
    history.bootstrap_examples(
        records, args.output, *durations, args.stop, args.shards, args.table
    )


JOBS = {
    live_metrics: ("input", "output", *STREAM_OPTIONS, *METRIC_OPTIONS),
    live_scores: (
        "input",
        "output",
        *STREAM_OPTIONS,
        *WINDOW_OPTIONS,
        "symbols",
        "bootstrap",
    ),
    live_fill: (
        "input",
        "output",
        *STREAM_OPTIONS,
        "bar-length",
        "fill-limit",
        "fill-until",
        "fill-with",
        "start",
    ),
    live_sequences: (
        "input",
        "output",
        *STREAM_OPTIONS,
        *METRIC_OPTIONS,
        "span",
        "partial",
        "tumbling",
    ),
    live_validation: (*POINT_OPTIONS, "output", *STREAM_OPTIONS),
    live_instruments: (
        *POINT_OPTIONS,
        "output",
        *STREAM_OPTIONS,
        *METRIC_OPTIONS,
        "price-and-quantity",
    ),
    live_examples: (
        *POINT_OPTIONS,
        *STREAM_OPTIONS,
        *METRIC_OPTIONS,
        "span",
        "table",
        "files",
        "messages",
        "series-per-part",
    ),
    archive: ("mappings", *STREAM_OPTIONS),
    alerts: (
        "input",
        "output",
        *STREAM_OPTIONS,
        *METRIC_OPTIONS,
        *WINDOW_OPTIONS,
        "bootstrap",
    ),
    heartbeat: ("checkpoint", "time"),
    retrain_models: ("input", *WINDOW_OPTIONS, "symbols", "now", "learner", "steps"),
    replay_retraining: (
        "input",
        *WINDOW_OPTIONS,
        "symbols",
        "every",
        "learner",
        "steps",
    ),
    instrument_metrics: ("input", "output", *METRIC_OPTIONS, "price-and-quantity"),
    daily_metrics: ("input", "output", *METRIC_OPTIONS, "date"),
    backfill_quotes: (
        "input",
        "output",
        "bar-length",
        "lookback",
        "stop",
        "symbols",
        "table",
        "series-per-part",
    ),
    bootstrap_examples: (
        "input",
        "output",
        "bar-length",
        "lookback",
        "span",
        "stop",
        "shards",
        "table",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="tickframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in dict.fromkeys(options):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    args.job(spark or build_session(f"tickframe {args.job.__name__}"), args)
