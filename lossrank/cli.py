"""Command-line interface for the batch jobs: ``python -m lossrank {inspect,rank,score,refresh}``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lossrank.config import LAYOUT, OPTIONS, LoanLayout, RunOptions
from lossrank.plans.production import refresh_and_rank, score_csv_files, score_loans
from lossrank.plans.ranking import rank_csv_files, rank_loans, with_row_ids
from lossrank.profiling.report import inspect_loans
from lossrank.runtime import build_session
from lossrank.sources.csv_loans import read_csv_loans
from lossrank.sources.headers import with_standard_names
from lossrank.sources.tables import latest_version
from lossrank.sources.worklist_files import worklist_path


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.row_limit is not None and not arguments.csv:
        parser.error("--row-limit applies to --csv only")
    spark = SparkSession.getActiveSession() or build_session()
    arguments.run(spark, arguments)


def _run_inspect(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for row in inspect_loans(_read_loans(spark, arguments), arguments.layout).collect():
        print(*row, sep="\t")


def _run_rank(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = RunOptions(
        arguments.test_share, arguments.k, arguments.snapshot, arguments.calibrate
    )
    settings = (arguments.out_dir, arguments.model_dir, options, arguments.layout)
    if arguments.table:
        run = rank_loans(spark.read.parquet(arguments.table), *settings)
    else:
        run = rank_csv_files(
            spark, arguments.csv, *settings, **_read_options(arguments)
        )
    print(json.dumps(asdict(run.report), default=str, indent=2))


def _run_score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.table:
        scores = score_loans(
            spark.read.parquet(arguments.table), arguments.model_dir, arguments.out_dir
        )
    else:
        scores = score_csv_files(
            spark,
            arguments.csv,
            arguments.model_dir,
            arguments.out_dir,
            **_read_options(arguments),
        )
    scores_path = latest_version(spark, f"{arguments.out_dir}/scores")
    print(f"Scored {scores.count()} loans into {scores_path}")


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    loans = with_row_ids(_read_loans(spark, arguments), arguments.layout)
    updates = with_standard_names(
        spark.read.parquet(arguments.updates), arguments.layout, also=loans.columns
    )
    run = refresh_and_rank(
        loans,
        updates,
        arguments.out_dir,
        arguments.model_dir,
        arguments.k,
        arguments.layout,
    )
    output_path = latest_version(spark, worklist_path(arguments.out_dir, arguments.k))
    print(
        f"Trained on {run.n_train} loans and ranked {run.n_open} open ones into {output_path}"
    )


def _read_loans(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.table:
        loans = spark.read.parquet(arguments.table)
    else:
        loans = read_csv_loans(
            spark, arguments.csv, arguments.layout, **_read_options(arguments)
        ).loans
    return with_standard_names(loans, arguments.layout)


def _read_options(arguments: argparse.Namespace) -> dict:
    return {
        name: getattr(arguments, name)
        for name in ("row_limit", "encoding", "single_line")
    }


def layout_file(path: str) -> LoanLayout:
    return LoanLayout.from_json(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    source_group = input_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help="headed CSV file, folder or glob")
    source_group.add_argument("--table", help="Parquet table")
    input_parser.add_argument(
        "--row-limit", type=int, help="read only this many CSV records"
    )
    input_parser.add_argument(
        "--encoding", default="UTF-8", choices=["UTF-8", "ISO-8859-1"]
    )
    input_parser.add_argument(
        "--single-line", action="store_true", help="a line end always ends a CSV record"
    )
    loans_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    loans_parser.add_argument(
        "--layout",
        type=layout_file,
        default=LAYOUT,
        help="JSON file with column names and statuses",
    )

    dirs_parser = argparse.ArgumentParser(add_help=False)
    dirs_parser.add_argument("--out-dir", default="outputs")
    dirs_parser.add_argument("--model-dir", default="models")
    capacity_parser = argparse.ArgumentParser(add_help=False)
    capacity_parser.add_argument(
        "--k", type=int, default=OPTIONS.k, help="accounts that can be contacted"
    )

    parser = argparse.ArgumentParser(
        prog="lossrank", description="Rank loan accounts by expected loss."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "inspect", parents=[loans_parser], help="profile a loan table"
    ).set_defaults(run=_run_inspect)
    subparsers.add_parser(
        "score",
        parents=[input_parser, dirs_parser],
        help="score loans with a saved model",
    ).set_defaults(run=_run_score)

    rank_parser = subparsers.add_parser(
        "rank",
        parents=[loans_parser, dirs_parser, capacity_parser],
        help="train, evaluate and export a worklist",
    )
    rank_parser.add_argument(
        "--test-share",
        type=float,
        default=OPTIONS.test_share,
        help="share of loans to hold out",
    )
    rank_parser.add_argument(
        "--snapshot",
        action="store_true",
        help="also use the current delinquency fields",
    )
    rank_parser.add_argument(
        "--calibrate", action="store_true", help="calibrate the default probabilities"
    )
    rank_parser.set_defaults(run=_run_rank)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[loans_parser, dirs_parser, capacity_parser],
        help="apply the feed and rank open loans",
    )
    refresh_parser.add_argument(
        "--updates", required=True, help="Parquet table of the servicing feed"
    )
    refresh_parser.set_defaults(run=_run_refresh)
    return parser
