"""The command line: list the jobs, run one of them, or run a study from a JSON file."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tradeloom.config import Study
from tradeloom.jobs import (
    collection,
    ingestion,
    maintenance,
    measures,
    models,
    networks,
    panels,
    quality,
    reports,
    streams,
    studies,
)
from tradeloom.pipelines.downloads import run_download_study
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.study import run_study
from tradeloom.session import build_session
from tradeloom.sinks.datasets import save
from tradeloom.sources.downloads import read_downloads

JOB_MODULES = (
    studies,
    collection,
    ingestion,
    panels,
    reports,
    maintenance,
    quality,
    measures,
    networks,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    common_parser.add_argument(
        "--output", required=True, help="the folder to save datasets in"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_read_setting,
        help="a Spark setting as key=value",
    )

    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show what each job does").set_defaults(
        run=_list_jobs
    )

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job and save its result"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="the format of the result",
    )
    job_parser.set_defaults(run=_run_job)

    study_parser = subparsers.add_parser(
        "study", parents=[common_parser], help="run a whole study"
    )
    study_parser.add_argument(
        "config",
        type=_read_study,
        help="a JSON file with the fields of tradeloom.Study",
    )
    study_parser.add_argument(
        "--downloads",
        help="take the trade from the JSON and CSV files below this folder",
    )
    study_parser.add_argument(
        "--split-csv",
        action="store_true",
        help="split large CSV files; no cell may hold a line break",
    )
    study_parser.set_defaults(run=_run_study)
    return parser


def _read_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


def _read_study(path: str) -> Study:
    try:
        return Study.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(settings=dict(options.conf))
    job = discover_jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark,
        options.data,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    dataset = save(
        result_df, f"{options.output}/results/{options.name}", options.format
    )
    print(f"{dataset.rows:>15,} rows in {dataset.path}")


def _run_study(options: argparse.Namespace) -> None:
    spark = build_session(settings=dict(options.conf))
    downloads = read_downloads(spark, options.downloads) if options.downloads else {}
    data = DataFolder(spark, options.data, split_csv=options.split_csv, **downloads)
    outputs = (run_download_study if downloads else run_study)(
        data, options.config, options.output
    )
    datasets = [
        outputs.indicators,
        outputs.yearly_trade,
        outputs.merged_trade,
        outputs.panel,
    ]
    for dataset in (*datasets, *outputs.report.values()):
        if dataset:
            print(f"{dataset.rows:>15,} rows in {dataset.path}")
