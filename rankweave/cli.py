"""Command-line interface to ``factorize`` rating files, ``evaluate`` exports or ``run`` queries."""

import argparse
import ast
import importlib
import inspect
import pkgutil
import secrets
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from rankweave import plans
from rankweave.errors import (
    BadInputError,
    DivergedError,
    NotConvergedError,
    ResumeError,
)
from rankweave.jobs.factorize import evaluate_export, factorize_files
from rankweave.session import build_session
from rankweave.sources.rating_files import READERS, read_ratings
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import Scratch
from rankweave.training.config import PER_UPDATE, SCHEDULES, TrainingConfig
from rankweave.training.resumable import load_saved_config

JOB_FAILURES = (
    AnalysisException,
    BadInputError,
    DivergedError,
    NotConvergedError,
    ResumeError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 2 on invalid arguments and status 1 on job failure."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except JOB_FAILURES as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except ValueError as error:
        parser.error(str(error))


def available_queries() -> dict[str, Callable]:
    """Return the query functions in :mod:`rankweave.plans`, keyed by name."""
    helper_modules = {"inputs", "training_sql"}
    module_names = {
        info.name for info in pkgutil.iter_modules(plans.__path__)
    } - helper_modules
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}")
        for name in sorted(module_names)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _factorize(options: argparse.Namespace) -> None:
    config = TrainingConfig(
        options.rank,
        options.blocks,
        options.epochs,
        options.beta,
        options.reg_lambda,
        options.schedule,
        options.nonnegative,
        _resolve_seed(options),
        options.shuffled,
    )
    spark = build_session()
    factorize_files(
        spark,
        config,
        options.input,
        options.w_path,
        options.h_path,
        reader=options.reader,
        strict=options.strict,
        ingest_path=options.ingest_path,
        loss_path=options.loss_path,
        final_loss_only=options.final_loss_only,
        start_paths=options.start,
        single_file=options.single_file,
        run_path=options.run_path,
    )
    print(f"seed: {config.seed}")
    for name, path in (("W", options.w_path), ("H", options.h_path)):
        if not options.single_file:
            path = VersionedFolder(spark, path).current().location("matrix")
        print(f"{name}: {path}")


def _resolve_seed(options: argparse.Namespace) -> int:
    """Return the explicit seed, falling back to the saved run's seed and then to a random one."""
    if options.seed is not None:
        return options.seed
    saved_config = options.run_path and load_saved_config(
        build_session(), options.run_path
    )
    return saved_config.seed if saved_config else secrets.randbits(31)


def _evaluate(options: argparse.Namespace) -> None:
    with Scratch(build_session()) as scratch:
        parsed = read_ratings(scratch.spark, options.input, options.reader, scratch)
        metrics = evaluate_export(
            parsed.ratings, options.w_path, options.h_path
        ).first()
    for name, value in metrics.asDict().items():
        print(f"{name}: {value}")


def _run(options: argparse.Namespace) -> None:
    query = available_queries()[options.query]
    settings = dict(options.settings)
    query(build_session(), options.data_dir, **settings).show(
        options.rows, truncate=False
    )


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(available_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _add_path_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "input", help="CSV ratings, or a folder with one file per item"
    )
    command.add_argument("w_path", help="the user factors W, one line per user")
    command.add_argument("h_path", help="the item factors H, one line per factor")
    command.add_argument(
        "--reader", choices=READERS, help="default: csv if the name has a dot"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rankweave", description="Factorize rating matrices."
    )
    subparsers = parser.add_subparsers(required=True)

    factorize = subparsers.add_parser(
        "factorize", help="train on rating files and export W and H"
    )
    factorize.set_defaults(command=_factorize)
    factorize.add_argument("rank", type=int, help="factors per user and item")
    factorize.add_argument(
        "blocks", type=int, help="blocks per side of the training grid"
    )
    factorize.add_argument("epochs", type=int, help="passes over the ratings")
    factorize.add_argument(
        "beta", type=float, help="decay exponent of the learning rate"
    )
    factorize.add_argument("reg_lambda", type=float, help="regularization coefficient")
    _add_path_arguments(factorize)
    factorize.add_argument("--schedule", choices=SCHEDULES, default=PER_UPDATE)
    factorize.add_argument(
        "--seed", type=int, help="of the random start; default: a new one"
    )
    factorize.add_argument(
        "--shuffled", action="store_true", help="visit ratings in random order"
    )
    factorize.add_argument(
        "--nonnegative", action="store_true", help="keep weights at 0 or above"
    )
    factorize.add_argument(
        "--strict", action="store_true", help="fail on a bad line or file"
    )
    factorize.add_argument(
        "--single-file", action="store_true", help="write two plain CSV files"
    )
    factorize.add_argument(
        "--loss-path", help="log the loss after every epoch in this folder"
    )
    factorize.add_argument(
        "--final-loss-only", action="store_true", help="log just the last loss"
    )
    factorize.add_argument(
        "--start", nargs=2, metavar=("W", "H"), help="continue from an export"
    )
    factorize.add_argument(
        "--ingest-path", help="for parsed ratings and the quarantine"
    )
    factorize.add_argument(
        "--run-path", help="save every epoch here, and resume from it"
    )

    evaluate = subparsers.add_parser(
        "evaluate", help="measure the error of W and H files"
    )
    evaluate.set_defaults(command=_evaluate)
    _add_path_arguments(evaluate)

    run = subparsers.add_parser("run", help="run a query on a folder of tables")
    run.set_defaults(command=_run)
    run.add_argument("query", choices=sorted(available_queries()), metavar="query")
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument(
        "settings", nargs="*", type=_setting, help="such as out_dir=PATH or rank=16"
    )
    run.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser
