"""Run a job from the command line: ``python -m casetide JOB --data FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from casetide.jobs import all_jobs
from casetide.models.forecaster import random_forest
from casetide.plans.training import build_tuned_forest
from casetide.session import create_local_session
from casetide.sources.inputs import RAW_NAMES, SCHEMAS

_FOLDER_OPTIONS = {
    "output_dir": "where the job writes its stages, tables and reports",
    "model_dir": "a saved model to use instead of training one",
    "panel_dir": "a written panel to use instead of building one",
}
_FOREST_OPTIONS = {
    "trees": "the number of trees",
    "max_depth": "the greatest depth of a tree",
    "min_leaf_rows": "the fewest rows in a leaf",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casetide").setLevel(logging.INFO)

    if args.local:
        spark = create_local_session(args.local)
    else:
        spark = SparkSession.builder.appName(f"casetide {args.job}").getOrCreate()
    result_df = all_jobs()[args.job](spark, **_build_job_arguments(spark, vars(args)))
    if args.result:
        result_df.write.parquet(args.result)
        result_df = spark.read.parquet(args.result)
    result_df.show(truncate=False)


def _build_job_arguments(spark: SparkSession, options: dict) -> dict:
    provided = {name: value for name, value in options.items() if value is not None}
    kwargs = {
        name: provided[name]
        for name in provided.keys() & {*_FOLDER_OPTIONS, "data", "measures"}
    }
    if "input" in provided:
        kwargs["data"] = dict(provided["input"])
    forest_params = {name: provided[name] for name in provided.keys() & _FOREST_OPTIONS}
    if "settings" in provided:
        kwargs["forest"] = build_tuned_forest(
            spark, provided["settings"], **forest_params
        )
    elif forest_params:
        kwargs["forest"] = random_forest(**forest_params)
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casetide", description="Run one forecasting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(subparser, inspect.signature(job).parameters)
        subparser.add_argument(
            "--result", metavar="FOLDER", help="a new folder for the result"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    if "data" in parameters:
        input_group = parser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--data", metavar="FOLDER", help="the folder that holds all inputs"
        )
        input_group.add_argument(
            "--input",
            action="append",
            type=_parse_named_input,
            metavar="NAME=PATH",
            help="the place of one input; repeat for each",
        )
    for name, help_text in _FOLDER_OPTIONS.items():
        if name in parameters:
            required = parameters[name].default is inspect.Parameter.empty
            parser.add_argument(
                _to_cli_flag(name), metavar="FOLDER", help=help_text, required=required
            )
    if "measures" in parameters:
        parser.add_argument(
            "--measures", nargs="+", metavar="NAME", help="the weather to use"
        )
    if "forest" in parameters:
        parser.add_argument(
            "--settings", metavar="FILE", help="the choice saved by tune_forest"
        )
        for name, help_text in _FOREST_OPTIONS.items():
            parser.add_argument(
                _to_cli_flag(name), type=int, metavar="N", help=help_text
            )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_named_input(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    valid_names = sorted(SCHEMAS.keys() | RAW_NAMES.keys())
    if name not in valid_names or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(valid_names)}"
        )
    return name, path
