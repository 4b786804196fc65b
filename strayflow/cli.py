"""Command-line interface: ``python -m strayflow <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from strayflow import layout
from strayflow.jobs import export
from strayflow.jobs.models import (
    bootstrap_model,
    learn_from_history,
    learn_normal_traffic,
    load_statistics,
    compute_model_statistics,
)
from strayflow.jobs.release import retrain_and_release
from strayflow.jobs.verdicts import classify_lines, compact_archive
from strayflow.model import ClusterModel, Decay
from strayflow.operators.routing import subscribe
from strayflow.plans.catalog import all_queries
from strayflow.session import build_session
from strayflow.sinks.batches import DetectorOutput, FailOnMalformed, Sink
from strayflow.sinks.objects import ChunkedExport
from strayflow.sinks.pubsub import ChannelPublisher, RedisServer
from strayflow.sinks.text import DEFAULT_CHUNK_LINES
from strayflow.sources.brokers import DEFAULT_TOPIC, Broker, open_broker
from strayflow.sources.files import read_lines
from strayflow.sources.model_choice import newest_model
from strayflow.sources.models import attach_statistics, read_model
from strayflow.sources.training import TrainingFolder
from strayflow.storage.model_store import ModelStore, ModelVersion
from strayflow.storage.statistics_file import read_statistics_lines
from strayflow.storage.tables import read_table, replace_table
from strayflow.streaming import monitors
from strayflow.streaming.adaptive import Feedback, start_adaptive_detector
from strayflow.streaming.application import DEFAULT_CLUSTERS, Application
from strayflow.streaming.detector import start_detector
from strayflow.streaming.running import AVAILABLE_NOW, DEFAULT_TRIGGER
from strayflow.streaming.trainer import Training, start_trainer


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the trainer and detector concurrently; with an available-now trigger, train first and then classify."""
    decay = _resolve_decay(args, default=float(args.write_back))
    application = Application(
        _create_broker(args).stream(spark, args.topics),
        TrainingFolder(spark, args.training_folder).stream(),
        args.output,
        _with_statistics_file(
            spark, ClusterModel.random(args.k, layout.DIMENSIONS, args.seed), args
        ),
        Training(decay, measure_first=args.write_back),
        args.multiplier,
        _create_publishers(spark, args),
        Feedback(decay, decay) if args.write_back else None,
    )
    if args.trigger == AVAILABLE_NOW:
        application.catch_up()
    else:
        with application.running(args.trigger) as jobs:
            jobs.wait()


def train(spark: SparkSession, args: Namespace) -> None:
    """Update the stored model from each batch of vector files. An empty store is initialized with random centroids."""
    store = ModelStore(spark, args.store)
    store.start_from(
        ModelVersion(0, ClusterModel.random(args.k, args.dimensions, args.seed))
    )
    lines = TrainingFolder(spark, args.training_folder).stream()
    start_trainer(
        lines, store, args.output, Training(_resolve_decay(args)), args.trigger
    ).awaitTermination()


def detect(spark: SparkSession, args: Namespace) -> None:
    """Classify streaming messages with the latest stored model, publish every verdict and archive each batch."""
    output = DetectorOutput(spark, args.output)
    start_detector(
        _create_broker(args).stream(spark, args.topics),
        newest_model(ModelStore(spark, args.store), args.pin),
        [
            *([FailOnMalformed()] if args.strict else []),
            output,
            *_create_publishers(spark, args),
        ],
        output.checkpoint,
        args.multiplier,
        trigger=args.trigger,
    ).awaitTermination()


def adapt(spark: SparkSession, args: Namespace) -> None:
    """Like detect, but also update the stored centroids and thresholds from every batch."""
    output = DetectorOutput(spark, args.output)
    store = ModelStore(spark, args.store)
    if args.start_from and store.latest() is None:
        store.commit(
            _build_model_from_centers(spark, args.start_from, layout.DIMENSIONS, args)
        )
    start_adaptive_detector(
        _create_broker(args).stream(spark, args.topics),
        store,
        [output, *_create_publishers(spark, args)],
        output.checkpoint,
        Feedback(
            _resolve_decay(args, default=1.0),
            _resolve_decay(args, default=1.0),
            args.withhold_anomalies,
            args.revive,
        ),
        args.multiplier,
        trigger=args.trigger,
    ).awaitTermination()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream a detector's verdicts and maintain the selected monitoring table under monitors/ in its output."""
    state_options = {"horizon": args.horizon, "state_partitions": args.state_partitions}
    start_monitor = {
        "windows": partial(monitors.start_channel_windows, **state_options),
        "rate-alerts": partial(monitors.start_rate_alerts, **state_options),
        "alerts": monitors.start_alerts,
        "bursts": partial(monitors.start_bursts, **state_options),
        "status": partial(
            monitors.start_channel_status, state_partitions=args.state_partitions
        ),
    }[args.kind]
    verdicts = DetectorOutput(spark, args.output).verdicts.stream()
    start_monitor(
        verdicts, f"{args.output}/monitors/{args.kind}", trigger=args.trigger
    ).result().show(args.rows)


def feed(spark: SparkSession, args: Namespace) -> None:
    """Stream a detector's verdicts to subscribers through the feed/ table in its output."""
    monitors.start_subscriber_feed(
        DetectorOutput(spark, args.output).verdicts.stream(),
        lambda: read_table(spark, args.subscriptions),
        f"{args.output}/feed",
        args.trigger,
    ).query.awaitTermination()


def import_model(spark: SparkSession, args: Namespace) -> None:
    """Commit a centroid table to a model store, with statistics loaded from a file or computed from historical data."""
    ModelStore(spark, args.store).commit(
        _build_model_from_centers(spark, args.centers, args.dimensions, args)
    )


def learn(spark: SparkSession, args: Namespace) -> None:
    """Train a model from scratch on historical data and commit it to a model store."""
    job = (
        partial(learn_normal_traffic, min_size=args.min_size)
        if args.normal_only
        else learn_from_history
    )
    job(
        read_table(spark, args.history),
        ModelStore(spark, args.store),
        args.k,
        args.seed,
    )


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Refit the given centroids on historical data, and write a model store and a statistics file."""
    history = read_table(spark, args.history)
    initial_model = read_model(read_table(spark, args.centers))
    bootstrap_model(history, initial_model, args.iterations, args.output)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Refit the latest model on normal historical traffic; commit it only if it does better on labelled records."""
    store = ModelStore(spark, args.store)
    history = read_table(spark, args.history)
    lines = read_lines(spark, args.records)
    report = retrain_and_release(
        store, history, lines, args.output, args.iterations, args.multiplier
    )
    report.groupBy("model", "deployed").sum("false_alarms", "missed").show()


def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify record files with the latest stored model and write a verdict table."""
    model = ModelStore(spark, args.store).require_latest().model
    classify_lines(
        read_lines(spark, args.records),
        model,
        args.output,
        args.multiplier,
        args.strict,
    )


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Write historical data to the training folder as vector files. Quarantine incomplete rows in the output."""
    training_folder = TrainingFolder(spark, args.training_folder)
    export.deliver_training_set(
        read_table(spark, args.history), training_folder, args.output
    )


def augment(spark: SparkSession, args: Namespace) -> None:
    """Export perturbed copies of record files and print the chunk directory."""
    lines = read_lines(spark, args.records)
    print(
        export.export_augmented(
            lines, args.output, args.factor, args.seed, args.chunk_lines
        ).chunks
    )


def upload(spark: SparkSession, args: Namespace) -> None:
    """Upload record files to an object store as numbered chunks, or resume an interrupted upload."""
    target = ChunkedExport(args.bucket, args.name)
    lines = read_lines(spark, args.records)
    if args.copies is None:
        export.upload_records(lines, target, args.output, args.chunk_lines)
    else:
        export.upload_augmented(
            lines, target, args.output, args.copies, args.seed, args.chunk_lines
        )


def send(spark: SparkSession, args: Namespace) -> None:
    """Send record files to a topic: either every line once, or a random sample with replacement."""
    lines = read_lines(spark, args.records)
    if args.draws is None:
        export.send_records(lines, _create_broker(args), args.topic)
    else:
        export.send_resampled_records(
            lines,
            _create_broker(args),
            args.topic,
            args.draws,
            args.producers,
            args.seed,
        )


def show(spark: SparkSession, args: Namespace) -> None:
    """Show a detector's verdicts, optionally filtered by protocol, service or both."""
    verdicts = DetectorOutput(spark, args.output).verdicts.read()
    subscribe(verdicts, args.protocol, args.service).show(args.rows, truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a detector's small archive files into a single table under compact/ in its output."""
    compact_archive(
        DetectorOutput(spark, args.output).archive.read(),
        "batch_id",
        f"{args.output}/compact",
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory, and show the result or save it as a table."""
    result = all_queries()[args.name](spark, args.data)
    if args.save:
        replace_table(result, args.save)
    else:
        result.show(args.rows)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_OPTIONS = {
    "--broker": dict(
        required=True, help="kafka://host:port[,host:port...], or a folder of messages"
    ),
    "--broker-option": dict(
        action="append", default=[], metavar="KEY=VALUE", help="for the Kafka connector"
    ),
    "--topics": dict(default=DEFAULT_TOPIC, help="comma-separated topics to read"),
    "--topic": dict(default=DEFAULT_TOPIC, help="topic to write"),
    "--redis": dict(help="also publish verdicts to this redis:// or rediss:// URL"),
    "--redis-password-file": dict(help="local file that holds the Redis password"),
    "--trigger": dict(
        default=DEFAULT_TRIGGER, help=f"interval between batches, or {AVAILABLE_NOW}"
    ),
    "--output": dict(required=True, help="folder for the job's outputs and checkpoint"),
    "--store": dict(required=True, help="folder of model versions"),
    "--training-folder": dict(
        required=True, help="folder that is watched for vector files"
    ),
    "--history": dict(required=True, help="Parquet table of typed connections"),
    "--records": dict(required=True, help="headerless text files of records"),
    "--centers": dict(
        required=True, help="Parquet table of cluster_id, center and weight"
    ),
    "--start-from": dict(
        metavar="CENTERS", help="give an empty store this table of centres"
    ),
    "--statistics": dict(help="headerless id,mean,stddev file"),
    "--measure-on": dict(
        metavar="HISTORY", help="take the statistics from this table of connections"
    ),
    "--pin": dict(type=int, help="always use this model version"),
    "--multiplier": dict(
        type=float, default=0.0, help="a threshold is mean + multiplier * stddev"
    ),
    "--k": dict(type=int, default=DEFAULT_CLUSTERS, help="number of clusters"),
    "--dimensions": dict(
        type=int, default=layout.DIMENSIONS, help="length of the vectors"
    ),
    "--iterations": dict(type=int, default=5, help="k-means iterations"),
    "--decay": dict(
        type=float,
        help="share of the old weight that survives a batch: 0, or 1 with write-back",
    ),
    "--half-life": dict(
        type=float,
        help="instead of --decay, halve the old weight per this many vectors",
    ),
    "--seed": dict(type=int, default=42, help="seed of all random draws"),
    "--strict": dict(
        action="store_true",
        help="fail on a malformed record instead of quarantining it",
    ),
    "--normal-only": dict(
        action="store_true",
        help="learn the rows labelled normal, on standardised features",
    ),
    "--withhold-anomalies": dict(
        action="store_true", help="do not let anomalies move the centres"
    ),
    "--revive": dict(
        action="store_true", help="replace dying clusters by splitting the heaviest"
    ),
    "--write-back": dict(
        action="store_true",
        help="let judged records update the model that is being trained",
    ),
    "--min-size": dict(
        type=float,
        default=0.1,
        help="with --normal-only, least cluster size as part of an even share",
    ),
    "--state-partitions": dict(
        type=int,
        help="partitions of a new monitor's state, fixed for its checkpoint's life",
    ),
    "--bucket": dict(
        required=True, help="existing bucket, such as s3a://name, or a shared folder"
    ),
    "--name": dict(default="records", help="name of the export within the bucket"),
    "--copies": dict(
        type=int, help="upload this many perturbed copies of each record instead"
    ),
    "--factor": dict(type=int, required=True, help="copies per record"),
    "--chunk-lines": dict(
        type=int, default=DEFAULT_CHUNK_LINES, help="most lines per file"
    ),
    "--draws": dict(type=int, help="send this many lines, drawn with replacement"),
    "--producers": dict(
        type=int, default=1, help="number of keys that draws are sent under"
    ),
    "--kind": dict(
        required=True, choices=["windows", "rate-alerts", "alerts", "bursts", "status"]
    ),
    "--horizon-hours": dict(
        dest="horizon",
        type=_hours,
        help="forget late and redelivered messages after this long",
    ),
    "--subscriptions": dict(
        required=True, help="Parquet table of subscriptions, read anew for every batch"
    ),
    "--protocol": dict(help="such as udp"),
    "--service": dict(help="such as http"),
    "--rows": dict(type=int, default=20, help="rows to show"),
    "--data": dict(required=True, help="folder of the standard tables"),
    "--save": dict(help="table to write the result to"),
}
_STREAMING_OPTIONS = "--broker --broker-option --topics --output --multiplier --redis --redis-password-file --trigger"
_COMMANDS = {
    run: f"{_STREAMING_OPTIONS} --training-folder --k --seed --decay --half-life --statistics --write-back",
    train: "--training-folder --store --output --k --dimensions --seed --decay --half-life --trigger",
    detect: f"{_STREAMING_OPTIONS} --store --pin --strict",
    adapt: f"{_STREAMING_OPTIONS} --store --start-from --statistics --measure-on --decay --half-life --withhold-anomalies --revive",
    monitor: "--output --kind --horizon-hours --state-partitions --trigger --rows",
    feed: "--output --subscriptions --trigger",
    import_model: "--centers --dimensions --statistics --measure-on --store",
    learn: "--history --store --k --seed --normal-only --min-size",
    bootstrap: "--history --centers --iterations --output",
    retrain: "--store --history --records --iterations --multiplier --output",
    classify: "--records --store --output --multiplier --strict",
    deliver: "--history --training-folder --output",
    augment: "--records --output --factor --seed --chunk-lines",
    upload: "--records --bucket --name --copies --seed --chunk-lines --output",
    send: "--records --broker --broker-option --topic --draws --producers --seed",
    show: "--output --protocol --service --rows",
    compact: "--output",
    query: "--data --save --rows",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="strayflow",
        description="Find network connections that stray from their cluster.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    command_parsers = {}
    for command, options in _COMMANDS.items():
        summary = inspect.getdoc(command)
        command_parsers[command] = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in options.split():
            command_parsers[command].add_argument(option, **_OPTIONS[option])
        command_parsers[command].set_defaults(command=command)
    for command in (adapt, retrain):
        command_parsers[command].set_defaults(multiplier=2.0)
    command_parsers[query].add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("strayflow").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _create_broker(args: Namespace) -> Broker:
    options = dict(option.split("=", 1) for option in args.broker_option)
    return open_broker(
        args.broker, options, f"{args.output}/topics" if "output" in args else None
    )


def _create_publishers(spark: SparkSession, args: Namespace) -> list[Sink]:
    if not args.redis:
        return []
    password = args.redis_password_file and Path(
        args.redis_password_file
    ).read_text().rstrip("\r\n")
    return [
        ChannelPublisher(
            spark, f"{args.output}/receipts", RedisServer(args.redis, password)
        )
    ]


def _resolve_decay(args: Namespace, default: float = 0.0) -> Decay:
    """Resolve the decay from the CLI options. Write-back defaults to 1; at 0, one batch would erase prior training."""
    if args.half_life is not None:
        return Decay.half_life(args.half_life)
    return Decay(default if args.decay is None else args.decay)


def _build_model_from_centers(
    spark: SparkSession, centers_path: str, dimensions: int, args: Namespace
) -> ClusterModel:
    model = _with_statistics_file(
        spark, read_model(read_table(spark, centers_path), dimensions), args
    )
    return (
        compute_model_statistics(model, read_table(spark, args.measure_on))
        if args.measure_on
        else model
    )


def _with_statistics_file(
    spark: SparkSession, model: ClusterModel, args: Namespace
) -> ClusterModel:
    if not args.statistics:
        return model
    return attach_statistics(
        model, load_statistics(read_statistics_lines(spark, args.statistics))
    )
