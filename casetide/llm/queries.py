"""Run the operators with production settings on the Parquet tables in the ``data`` folder.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm.corpus import in_fold, read_repartitioned, read_table, repeat_rows
from casetide.llm.decontamination import find_contamination
from casetide.llm.html_extraction import extract_main_text
from casetide.llm.language_model import score_documents
from casetide.llm.line_dedup import LineIndex
from casetide.llm.mixing import plan_mix, assign_schedules_round_robin
from casetide.llm.quality import compute_document_statistics, fit_quality_model
from casetide.llm.simhash import find_near_duplicate_groups
from casetide.llm.token_shards import file_order_key, write_token_shards
from casetide.llm.tokenization import Vocabulary
from casetide.llm.toxicity import fit_toxicity_model
from casetide.runtime import resolve_output_folder

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# Each model's holdout split, as (fold index, number of folds).
QUALITY_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)
LANGUAGE_HOLDOUT = (1, 5)

# Weights at the start and the end of training; their means are 5, 2 and 1.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def line_dedup(
    spark: SparkSession, data: str, index_dir: str | None = None
) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and the cleaned text's hash."""
    documents = read_repartitioned(spark, data, "documents")
    index = LineIndex(spark, resolve_output_folder(spark, index_dir, "line_index"))
    index.insert(documents)
    return index.strip(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 75% of the labels."""
    held_out = in_fold(*QUALITY_HOLDOUT)
    statistics = compute_document_statistics(
        read_repartitioned(spark, data, "documents")
    )
    model = fit_quality_model(
        statistics, read_table(spark, data, "labels").filter(~held_out)
    )
    return _apply_threshold(model.score(statistics), held_out, QUALITY_THRESHOLD)


def main_texts(spark: SparkSession, data: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted = extract_main_text(read_repartitioned(spark, data, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's sampled word count and training positions, in order of first use."""
    schedules = assign_schedules_round_robin(
        read_table(spark, data, "documents"), CURRICULUM
    )
    plan = plan_mix(read_repartitioned(spark, data, "documents"), schedules)
    return (
        repeat_rows(plan, "repeats")
        .withColumn("positions", F.col("copies.position"))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
        .orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models.

    The models are trained on 80% of the documents.
    """
    documents = read_repartitioned(spark, data, "documents")
    return score_documents(documents, ~in_fold(*LANGUAGE_HOLDOUT)).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_repartitioned(spark, data, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def training_shards(
    spark: SparkSession,
    data: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled shards of token ids, and return the shard index."""
    documents = read_table(spark, data, "documents")
    folder = resolve_output_folder(spark, output_dir, "token_shards")
    return write_token_shards(
        documents, folder, Vocabulary.load(vocabulary), part=file_order_key(documents)
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 80% of the labels."""
    held_out = in_fold(*TOXICITY_HOLDOUT)
    documents = read_repartitioned(spark, data, "documents")
    model = fit_toxicity_model(
        documents, read_table(spark, data, "labels").filter(~held_out)
    )
    return _apply_threshold(model.score(documents), held_out, TOXICITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    contamination = find_contamination(
        read_repartitioned(spark, data, "documents"),
        read_table(spark, data, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _apply_threshold(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
