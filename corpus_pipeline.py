"""Convert raw documents to shards of token IDs: filter, deduplicate, decontaminate, mix, write.

Each stage takes the session, the previous stage's output, and the folder containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of
their names. Null IDs and sources are treated as ordinary values, null text is treated as empty,
text is never truncated, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm.corpus import in_fold, read_repartitioned, read_table, exclude_rows
from casetide.llm.decontamination import find_contamination
from casetide.llm.execution import frugal_writes
from casetide.llm.mixing import plan_mix, assign_schedules_round_robin, apply_mix_plan
from casetide.llm.quality import compute_document_statistics, fit_quality_model
from casetide.llm.queries import CURRICULUM, QUALITY_HOLDOUT, QUALITY_THRESHOLD
from casetide.llm.simhash import drop_near_duplicates
from casetide.llm.token_shards import file_order_key, write_token_shards
from casetide.llm.tokenization import Vocabulary
from casetide.runtime import resolve_output_folder, scratch_scope
from casetide.sources.filesystem import Journal

CURRICULUM_PHASES = 16


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Duplicate rows are kept or dropped together.

    If no document has a training label, the input is returned unfiltered.
    """
    statistics = compute_document_statistics(docs)
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    model = fit_quality_model(statistics, labels)
    if not model.training_rows:
        return docs
    return exclude_rows(
        docs, model.score(statistics).filter(F.col("score") < QUALITY_THRESHOLD)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are kept or dropped together."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_rows(docs, contamination.filter(F.col("n_hit") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the curriculum, in training order. Documents with no words are dropped."""
    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, CURRICULUM), whole_documents=True
    )
    return apply_mix_plan(docs, plan).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row's tokens to shards, and return the shard index with a ``folder`` column.

    Sequences are shuffled only within each phase of the stored order, to preserve the curriculum.
    """
    folder = resolve_output_folder(spark, output_dir, "token_shards")
    shard_index = write_token_shards(
        docs,
        folder,
        Vocabulary.load(),
        phases=CURRICULUM_PHASES,
        part=file_order_key(docs),
    )
    return shard_index.withColumn("folder", F.lit(folder))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet for the next stage to read.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    journal = Journal(spark, f"{folder}/journal")
    if journal.latest.get("input", sf_dir) != sf_dir:
        raise ValueError(f"{folder} holds a run on {journal.latest['input']}")
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in journal.latest:
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            options = (
                {"output_dir": f"{folder}/{attempt_id}-shards"}
                if stage is write_tokens
                else {}
            )
            with scratch_scope(), frugal_writes(spark):
                stage(spark, docs, sf_dir, **options).write.parquet(
                    f"{folder}/{attempt_id}"
                )
            journal.append(journal.latest | {"input": sf_dir, name: attempt_id})
        docs = spark.read.parquet(f"{folder}/{journal.latest[name]}")
    return docs
