"""Train a sentiment model, classify tables and streams with it, and manage the results."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.sentiment import NeutralBand
from moodwire.jobs import maintenance, recovery, trainer
from moodwire.operators import dashboard
from moodwire.operators.features import Featurizer
from moodwire.operators.scoring import Classifier
from moodwire.plans.catalog import discover_plans
from moodwire.session import build_session
from moodwire.sources import models, streams, tables
from moodwire.sources.results import ResultStore
from moodwire.streaming.feed import FeedMonitor
from moodwire.streaming.monitor import (
    DeduplicatingMonitor,
    RelayMonitor,
    SentimentMonitor,
    WallClockMonitor,
)

SHOWN_ROWS = 50

# Maps each monitor kind to its class and the name of its input schema.
MONITORS = {
    "standard": (SentimentMonitor, "posts"),
    "wall-clock": (WallClockMonitor, "posts"),
    "count-once": (DeduplicatingMonitor, "posts"),
    "relayed": (RelayMonitor, "relayed_posts"),
    "raw-feed": (FeedMonitor, "feed_lines"),
}


def _build_featurizer(spark: SparkSession, args: argparse.Namespace) -> Featurizer:
    if args.stop_words is None:
        return Featurizer(tables.english_stop_words())
    return Featurizer(tables.stop_word_list(spark.read.text(args.stop_words)))


def _build_neutral_band(args: argparse.Namespace) -> NeutralBand:
    return NeutralBand(args.negative_threshold, args.positive_threshold)


def _load_classifier(spark: SparkSession, args: argparse.Namespace) -> Classifier:
    return Classifier(models.load_model(spark, args.model), _build_neutral_band(args))


def _read(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(tables.SCHEMAS[schema_name]).parquet(path)


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> ResultStore:
    store = ResultStore(spark, args.store)
    if store.version == 0:
        raise FileNotFoundError(f"there is no result store at {args.store}")
    return store


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=80)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on labelled CSV files, save it and report its quality."""
    settings = trainer.TrainerSettings(
        args.iterations, args.output_folder, args.model_name
    )
    _show(
        trainer.train_from_files(
            spark,
            args.training_files,
            args.test_files,
            _build_featurizer(spark, args),
            settings,
        )
    )


def import_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a saved MLlib linear SVM into a model folder."""
    model = models.import_mllib_model(
        spark, args.mllib_model, args.model_name, _build_featurizer(spark, args)
    )
    models.save_model(model, args.output_folder)


def classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score and label a Parquet table of texts and write the result to a new table."""
    texts = spark.read.parquet(args.texts)
    texts = texts.withColumn("content", texts[args.text_column])
    _load_classifier(spark, args).classify_table(texts, args.keep).write.parquet(
        args.output
    )


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify files as they arrive in a folder and keep a result store up to date."""
    job_class, schema_name = MONITORS[args.kind]
    job = job_class(
        spark,
        args.store,
        _load_classifier(spark, args),
        args.grace_batches,
        args.log_changes,
    )
    job.follow(f"{args.kind} {args.format} {args.inbox.rstrip('/')}")
    if args.take_over:
        recovery.take_over(job.store, recovery.read_backup(spark, args.take_over))
    inbox = streams.Inbox(
        spark,
        args.inbox,
        tables.SCHEMAS[schema_name],
        args.format,
        args.max_bytes_per_trigger,
    )
    if args.until is None:
        job.start(inbox).awaitTermination()
    else:
        job.drain(inbox, streams.END_OF_FEED if args.until == "end-of-feed" else None)


def show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the four dashboard panels of a result store."""
    store = _open_existing_store(spark, args)
    panels = dashboard.build_panels(
        store.read("posts"),
        store.read("totals"),
        store.read("timeline"),
        args.time_zone,
    )
    _show(panels.orderBy("panel", "place", "sentiment"))


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store's timeline and totals with counts computed from archived posts."""
    posts = _read(spark, args.posts, "posts")
    maintenance.rebuild_timeline(
        ResultStore(spark, args.store), posts, _load_classifier(spark, args)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct the hourly counts of archived posts that were classified by an older model."""
    posts = _read(spark, args.posts, "posts")
    old_model = models.load_model(spark, args.old_model)
    classifier = _load_classifier(spark, args)
    transitions = maintenance.count_sentiment_transitions(posts, old_model, classifier)
    maintenance.backfill(
        _open_existing_store(spark, args), transitions, classifier.model.name
    )


def relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new thresholds to the stored posts."""
    relabelled = maintenance.relabel_posts(
        _open_existing_store(spark, args), _build_neutral_band(args)
    )
    _show(relabelled.groupBy("old_sentiment", "new_sentiment", "is_removed").count())


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge count updates from other monitors into a store, applying each exactly once."""
    maintenance.apply_updates(
        ResultStore(spark, args.store), _read(spark, args.updates, "count_updates")
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Back up a result store to a single new JSON file."""
    recovery.export_store(_open_existing_store(spark, args), args.backup)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store's results from a JSON backup."""
    recovery.import_backup(ResultStore(spark, args.store), args.backup)


def reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate a store's posts, totals and timeline."""
    _open_existing_store(spark, args).reset()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder."""
    result = discover_plans()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodwire", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    band_options = argparse.ArgumentParser(add_help=False)
    band_options.add_argument(
        "--negative-threshold",
        required=True,
        type=float,
        help="lower scores are negative",
    )
    band_options.add_argument(
        "--positive-threshold",
        required=True,
        type=float,
        help="higher scores are positive",
    )
    model_options = argparse.ArgumentParser(add_help=False, parents=[band_options])
    model_options.add_argument(
        "--model", required=True, help="a model folder written by 'train'"
    )
    new_model_options = argparse.ArgumentParser(add_help=False)
    new_model_options.add_argument("--output-folder", required=True)
    new_model_options.add_argument("--model-name", required=True)
    new_model_options.add_argument(
        "--stop-words",
        help="a text file with one word per line (default: Spark's English list)",
    )
    store_options = argparse.ArgumentParser(add_help=False)
    store_options.add_argument(
        "--store", required=True, help="the folder of the result store"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    train_parser = add_command("train", train, new_model_options)
    train_parser.add_argument(
        "--training-files",
        required=True,
        nargs="+",
        help="headed CSV files, plain or gzipped",
    )
    train_parser.add_argument("--test-files", required=True, nargs="+")
    train_parser.add_argument("--iterations", required=True, type=int)
    add_command("import-model", import_model, new_model_options).add_argument(
        "--mllib-model", required=True
    )

    classify_parser = add_command("classify", classify, model_options)
    classify_parser.add_argument("--texts", required=True)
    classify_parser.add_argument("--text-column", default="text")
    classify_parser.add_argument(
        "--keep", required=True, nargs="+", help="the columns to copy to the output"
    )
    classify_parser.add_argument("--output", required=True)

    monitor_parser = add_command("monitor", monitor, model_options, store_options)
    monitor_parser.add_argument(
        "--inbox", required=True, help="the folder that the feed's receiver writes to"
    )
    monitor_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json"]
    )
    monitor_parser.add_argument("--kind", default="standard", choices=MONITORS)
    monitor_parser.add_argument(
        "--max-bytes-per-trigger",
        type=int,
        help="limits the intake while a backlog lasts",
    )
    monitor_parser.add_argument(
        "--grace-batches",
        type=int,
        default=0,
        help="how long to wait for slower receivers",
    )
    monitor_parser.add_argument(
        "--log-changes",
        action="store_true",
        help="also log what a dashboard has to redraw",
    )
    monitor_parser.add_argument(
        "--take-over", metavar="BACKUP", help="start a new store from this JSON backup"
    )
    monitor_parser.add_argument(
        "--until",
        choices=["caught-up", "end-of-feed"],
        help="stop when the inbox is worked off; 'end-of-feed' also completes the last batch (default: never stop)",
    )

    add_command("dashboard", show_dashboard, store_options).add_argument(
        "--time-zone", default="UTC"
    )
    add_command("rebuild", rebuild, model_options, store_options).add_argument(
        "--posts", required=True
    )
    backfill_parser = add_command("backfill", backfill, model_options, store_options)
    backfill_parser.add_argument(
        "--posts", required=True, help="the archive, in whole hours"
    )
    backfill_parser.add_argument("--old-model", required=True)
    add_command("relabel", relabel, band_options, store_options)
    add_command("merge", merge, store_options).add_argument("--updates", required=True)
    add_command("export", export, store_options).add_argument("--backup", required=True)
    add_command("restore", restore, store_options).add_argument(
        "--backup", required=True
    )
    add_command("reset", reset, store_options)

    query_parser = add_command("query", query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {plan.__doc__}" for name, plan in discover_plans().items()
    )
    query_parser.add_argument("name", choices=discover_plans(), metavar="name")
    query_parser.add_argument("--data-dir", required=True)
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet table instead of printing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"moodwire: {error}\n")
