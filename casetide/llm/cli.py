"""Run a corpus job: ``python -m casetide.llm JOB --data FOLDER --result FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casetide.llm import queries
from casetide.session import create_local_session

_JOBS = (
    queries.line_dedup,
    queries.quality_scores,
    queries.main_texts,
    queries.source_mix,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.training_shards,
    queries.toxicity_scores,
    queries.benchmark_overlap,
)
_PATH_OPTIONS = {
    "index_dir": "the line index to make or to add to",
    "output_dir": "a new folder for the shards",
    "vocabulary": "a tiktoken rank file",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, cores, result_dir = (options.pop(name) for name in ("job", "local", "result"))
    if cores:
        spark = create_local_session(cores)
    else:
        spark = SparkSession.builder.appName(f"casetide {job.__name__}").getOrCreate()
    job(spark, **options).write.parquet(result_dir)
    spark.read.parquet(result_dir).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casetide.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--result", required=True, metavar="FOLDER", help="a new folder"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for name, help_text in _PATH_OPTIONS.items():
            if name in inspect.signature(job).parameters:
                subparser.add_argument(
                    "--" + name.replace("_", "-"), metavar="PATH", help=help_text
                )
    return parser
