"""Build length-of-stay features, train networks on them and score stays, on Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame

from stayspark.catalog import JOBS, get_job_description
from stayspark.extraction_sql import build_extraction_sql
from stayspark.learning.model import Model
from stayspark.learning.runs import read_histories
from stayspark.operators.cleaning import DEFAULT_CLEANING_RULES
from stayspark.operators.run_logs import mark_best_epoch
from stayspark.operators.splits import DEFAULT_SPLIT
from stayspark.plans.inputs import PREDICTION_COL
from stayspark.session import build_session
from stayspark.sources.storage import SharedPath
from stayspark.workflow import FULL_TRAINING, FeatureSource, train_stay_length


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid input exits with an error message instead of a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list_jobs(options: argparse.Namespace) -> None:
    for name in JOBS:
        print(f"{name:28}{get_job_description(name)}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {
        name: getattr(options, name) for name in _JOB_OPTIONS if name in options
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        flags = ", ".join(sorted(_JOB_OPTIONS[name][0] for name in unsupported))
        raise ValueError(f"The job {options.job} does not take {flags}")
    _write_or_show(
        job(build_session(options.master), options.tables_dir, **job_kwargs), options
    )


def _train(options: argparse.Namespace) -> None:
    stage_defaults = (
        FeatureSource(),
        DEFAULT_CLEANING_RULES,
        DEFAULT_SPLIT,
        FULL_TRAINING,
    )
    settings = [_apply_overrides(defaults, options) for defaults in stage_defaults]
    spark = build_session(options.master)
    _, result = train_stay_length(spark, *settings, options.runs_dir, options.run_id)
    print(
        f"Best epoch {result.best.epoch}, with a validation RMSE of {result.best.val_rmse:.2f}"
    )
    print(f"Model saved at {result.run.model_path}")


def _run_scoring(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    model = Model.load(SharedPath(spark, options.model))
    df = _apply_overrides(FeatureSource(), options).load(spark, rescanned=False)
    _write_or_show(df.withColumn(PREDICTION_COL, model.prediction(df)), options)


def _show_history(options: argparse.Namespace) -> None:
    runs_path = SharedPath(build_session(options.master), options.runs_dir)
    epochs = mark_best_epoch(read_histories(runs_path))
    selected_epochs = epochs.filter("is_best") if "best" in options else epochs
    _write_or_show(selected_epochs.orderBy("run_id", "epoch"), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if "output" in options:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _apply_overrides(defaults, options: argparse.Namespace):
    """Return a copy of a settings dataclass with fields overridden by matching CLI options."""
    names = (field.name for field in fields(defaults) if field.name in options)
    return replace(defaults, **{name: getattr(options, name) for name in names})


_JOB_OPTIONS = {
    "output_dir": ("--state", "where the job keeps its models, tables or stream state"),
    "cache_path": ("--cache", "where the feature table is cached"),
    "model_name": ("--model-name", "the row of the table saved_models to use"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayspark", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs, "list the ready-made jobs")
    add_command(
        "sql",
        lambda _: print(build_extraction_sql()),
        "print the standard extraction, to edit it",
    )

    run = add_command("run", _run_job, "run a ready-made job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--tables", dest="tables_dir", required=True, help="a folder of tables"
    )
    for name, (flag, help_text) in _JOB_OPTIONS.items():
        run.add_argument(flag, dest=name, help=help_text)

    train = add_command("train", _train, "extract, clean, split and train")
    _add_source_options(train)
    _add_training_options(train)

    score = add_command("score", _run_scoring, "predict with a trained model")
    score.add_argument(
        "--model", required=True, help="a model file that training has saved"
    )
    _add_source_options(score)

    history = add_command(
        "history", _show_history, "show the losses of all runs in a folder"
    )
    history.add_argument(
        "--runs", dest="runs_dir", required=True, help="the folder for all runs"
    )
    history.add_argument(
        "--best", action="store_true", help="only the best epoch of each run"
    )

    for subparser in (run, score, history):
        subparser.add_argument(
            "--output", help="a new Parquet folder; else some rows are shown"
        )
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("where the features come from").add_argument
    add("--tables", dest="tables_dir", help="a folder with the seven hospital tables")
    add(
        "--database",
        help="a database of Spark's catalog that has them, in place of a folder",
    )
    add(
        "--sql",
        type=_read_text_file,
        metavar="FILE",
        help="a query in place of the standard features",
    )
    add(
        "--cache",
        dest="cache_path",
        help="a saved frame to use, or the place to save it",
    )
    add("--refresh", action="store_true", help="compute the frame even if it is cached")


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--runs", dest="runs_dir", required=True, help="the folder for all runs"
    )
    parser.add_argument(
        "--run-id", default=None, help="a name for the run, or a run to resume"
    )

    add = parser.add_argument_group("cleaning and splitting").add_argument
    add("--key", type=_optional_type(str), help="a column without repeats, or 'none'")
    add("--label", help="the column to predict")
    add(
        "--max-label",
        type=_optional_type(float),
        help="drop rows with a larger label, or 'none'",
    )
    add("--numeric-fill", choices=("median", "mean"))
    add("--val-size", type=float, help="the share of validation rows")
    add("--strata", type=int, help="label quantiles to split within; 1 for none")
    add(
        "--seed",
        type=int,
        help="for the split, the first weights, shuffling and dropout",
    )

    add = parser.add_argument_group("network and training").add_argument
    add("--hidden", type=int, nargs="*", metavar="WIDTH")
    add("--dropout", type=float)
    add("--loss", help="mse, huber or mae")
    add("--learning-rate", type=float)
    add("--weight-decay", type=float)
    add("--batch-size", type=int)
    add("--epochs", type=int)
    add("--patience", type=int, help="stop after so many epochs without improvement")
    add("--shard-rows", type=int, help="the training rows of each parallel shard")
    add(
        "--shards",
        type=int,
        help="a fixed number of shards; 1 gives plain sequential training",
    )
    add(
        "--batches-per-merge",
        type=int,
        help="the most batches that a shard takes by itself",
    )


def _optional_type(converter):
    return lambda text: None if text.lower() == "none" else converter(text)


def _read_text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
