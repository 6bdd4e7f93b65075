"""Command-line interface for running jobs on text files and predefined queries on a directory of Parquet tables."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tastemate import jobs
from tastemate.constants import (
    BASELINE_MAE,
    DEFAULT_TOP_N,
    MEMORY_BUDGET_BYTES,
    COLD_START_KS,
    SWEEP_KS,
    WIDE_K,
)
from tastemate.plans.catalog import QUERIES
from tastemate.session import get_session
from tastemate.sources.intake import BatchValidationError, BatchValidator
from tastemate.sources.text import TAB, read_lines, read_manifest

# Map each input path flag to its (dataset name, help text).
_TRAIN_TEST_ARGS = {
    "train": ("train", "rating files to train on"),
    "test": ("test", "rating files to predict"),
}
_RATINGS_ARGS = {"data": ("ratings", "rating files")}
_RATINGS_AND_PROFILE_ARGS = _RATINGS_ARGS | {
    "personal": ("profile", "the sheet: movie,title,rating (0 = unseen)")
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "baseline_mae": {"type": float, "help": "the error to beat"},
    "budget_bytes": {"type": int, "help": "memory for the neighbour table"},
    "k": {"type": int, "help": "neighbourhood size"},
    "ks": {"type": int, "nargs": "+", "help": "neighbourhood sizes"},
    "movies": {"type": int, "help": "the highest movie id; other lines are set aside"},
    "n": {"type": int, "help": "length of a list"},
    "output": {
        "metavar": "FOLDER",
        "required": True,
        "help": "a new folder for the table",
    },
    "separator": {"help": "regular expression between the fields"},
    "users": {"type": int, "help": "the highest user id; other lines are set aside"},
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_job_command(
    subparsers: Any,
    name: str,
    job: Callable,
    input_args: dict[str, tuple[str, str]],
    **defaults: Any,
) -> None:
    parser = subparsers.add_parser(
        name, help=_get_doc_summary(job), description=_get_doc_summary(job)
    )
    for flag, (_, help_text) in input_args.items():
        parser.add_argument(f"--{flag}", required=True, metavar="PATH", help=help_text)
        parser.add_argument(
            f"--{flag}-lines",
            type=int,
            metavar="N",
            help="the lines that these must have in all",
        )
    for option, default in defaults.items():
        parser.add_argument(
            f"--{option.replace('_', '-')}", default=default, **_OPTIONS[option]
        )
    parser.add_argument("--json", metavar="FILE", help="write the report here")
    parser.add_argument(
        "--manifest",
        metavar="CSV",
        help="file_name,expected_lines; names relative to its folder",
    )
    parser.add_argument(
        "--other-deliveries",
        nargs="+",
        default=(),
        metavar="PREFIX",
        help="listed for other jobs",
    )
    parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="where each run adds its bad lines and wrong counts",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop on a bad line or a wrong line count"
    )

    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        manifest_dir = args.manifest and (args.manifest.rpartition("/")[0] or ".")
        line_count_args = {
            name: getattr(args, f"{flag}_lines")
            for flag, (name, _) in input_args.items()
        }
        expected_counts = {
            name: n_lines
            for name, n_lines in line_count_args.items()
            if n_lines is not None
        }
        input_dfs = [
            read_lines(
                spark,
                getattr(args, flag),
                manifest_dir,
                may_be_missing=bool(args.manifest) or name in expected_counts,
            )
            for flag, (name, _) in input_args.items()
        ]
        manifest = args.manifest and read_manifest(spark, args.manifest)
        validator = BatchValidator(
            manifest,
            args.strict,
            args.quarantine,
            args.other_deliveries,
            expected_counts,
        )
        result_df = job(
            *input_dfs,
            args.json,
            intake=validator,
            **{option: getattr(args, option) for option in defaults},
        )
        result_df.orderBy(*result_df.columns[:2]).show(50, truncate=False)

    parser.set_defaults(run=run)


def _add_set_check_command(subparsers: Any) -> None:
    parser = subparsers.add_parser(
        "check-sets", help=_get_doc_summary(jobs.check_data_sets)
    )
    for flag, help_text in {
        "ratings": "a set of rating files",
        "sheet": "a personal sheet",
    }.items():
        metavars = ("NAME", "PATH", "LINES")
        parser.add_argument(
            f"--{flag}",
            nargs=3,
            action="append",
            default=[],
            metavar=metavars,
            help=help_text,
        )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on a missing set, a wrong count or a bad line",
    )

    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        expected_counts = {
            name: int(n_lines) for name, _, n_lines in args.ratings + args.sheet
        }
        rating_dfs, profile_dfs = (
            {
                name: read_lines(spark, path, may_be_missing=True)
                for name, path, _ in dataset_specs
            }
            for dataset_specs in (args.ratings, args.sheet)
        )
        jobs.check_data_sets(
            spark,
            rating_dfs,
            profile_dfs,
            BatchValidator(strict=args.strict, expected_lines=expected_counts),
        ).show()

    parser.set_defaults(run=run)


def _parse_keyword_arg(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.tables, **dict(args.option))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastemate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_set_check_command(subparsers)
    _add_job_command(
        subparsers, "load", jobs.load_ratings, _RATINGS_ARGS, separator=TAB, output=None
    )
    _add_job_command(
        subparsers,
        "similarity-report",
        jobs.similarity_report,
        _TRAIN_TEST_ARGS,
        baseline_mae=BASELINE_MAE,
    )
    sweep_defaults = {
        "ks": SWEEP_KS,
        "baseline_mae": BASELINE_MAE,
        "budget_bytes": MEMORY_BUDGET_BYTES,
    }
    _add_job_command(
        subparsers,
        "knn-sweep",
        jobs.neighbourhood_sweep,
        _TRAIN_TEST_ARGS,
        **sweep_defaults,
    )
    knn_defaults = {"k": WIDE_K, "separator": TAB, "users": None, "movies": None}
    _add_job_command(
        subparsers,
        "knn-error",
        jobs.neighbourhood_error,
        _TRAIN_TEST_ARGS,
        **knn_defaults,
    )
    _add_job_command(
        subparsers,
        "recommend",
        jobs.personal_recommendations,
        _RATINGS_AND_PROFILE_ARGS,
        ks=COLD_START_KS,
        n=DEFAULT_TOP_N,
    )
    subparsers.add_parser("list", help="Name the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    query_parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds ratings.parquet and the others",
    )
    query_parser.add_argument(
        "--option",
        type=_parse_keyword_arg,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    query_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its start",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {_get_doc_summary(query)}")
        return 0
    try:
        args.run(get_session(f"tastemate {args.command}"), args)
    except BatchValidationError as exc:
        print(f"Stopped: {exc}", file=sys.stderr)
        return 1
    return 0
