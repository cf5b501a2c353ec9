"""Mix sources to target weights following a curriculum, using only Spark SQL.

A source's schedule lists its weights at evenly spaced points of training progress, from 0 to 1,
with linear interpolation in between. The schedule's integral determines the source's share of the
words, and its cumulative integral gives how many are consumed by each point. Inverting it gives
each document's position in training, and sorting by position interleaves the sources.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.llm.corpus import ROW_KEY, WORD_PATTERN, select_keyed_texts, row_struct
from casetide.llm.execution import broadcast_if_small, store
from casetide.operators.joins import null_safe_join
from casetide.operators.ordering import add_running_total

_PLAN_KEY = (*ROW_KEY, "source")
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Compute each source's running total in 2 ** 10 hash buckets, so that no task holds a whole source.
_RANGE_BITS = 10


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in code point order, nulls last."""
    sources = documents.select(_source_column()).distinct()
    sources = sources.withColumns(
        {"nameless": F.col("source").isNull(), "one": F.lit(1)}
    )
    numbered = add_running_total(sources, (), ["nameless", "source"], "one")
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((F.col("running") - 1) % len(schedules)).cast("int")
    return numbered.select("source", schedule_array[schedule_index].alias("schedule"))


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    whole_documents: bool = False,
    seed: int = 42,
) -> DataFrame:
    """Plan how many words to sample from each document, and at which training positions.

    ``schedules`` holds a ``schedule`` of weights per ``source``. ``budget`` times the total word
    count is allocated to sources by mean weight. Each is capped at ``max_epochs`` times its size,
    and the excess is redistributed. A source's documents are sampled in an order determined by
    ``seed``, epoch after epoch, until its target is met. The last one is truncated to fit, or with
    ``whole_documents`` is rounded to all or nothing.

    The result has one row per distinct ``doc_id``, ``text_hash`` and ``source``: ``repeats`` (the
    number of input rows; duplicates all count and are treated alike), ``size`` (words),
    ``source_size``, ``target``, ``taken`` (words per row, over all epochs) and ``copies``
    (``epoch``, ``words``, ``position``).

    Null ids and sources are valid keys. Texts of any length are counted in full. Null and empty
    texts have size 0 and are never sampled, nor are sources without a schedule. Negative and null
    weights count as 0. Ties are broken by id and text, so the result is deterministic. Empty input
    gives empty output.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    keyed_texts = select_keyed_texts(documents, _source_column())
    distinct_docs = store(
        keyed_texts.groupBy(*_PLAN_KEY, size).agg(F.count("*").alias("repeats"))
    )
    sort_hash = F.xxhash64(F.lit(seed), *ROW_KEY)
    words = F.col("size") * F.col("repeats")
    distinct_docs = distinct_docs.withColumn(
        "stretch", F.shiftright(sort_hash, 64 - _RANGE_BITS)
    )
    buckets = store(
        distinct_docs.groupBy("source", "stretch").agg(F.sum(words).alias("words"))
    )
    sources = _with_source_targets(buckets, schedules, budget, max_epochs)

    offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("words")
    bucket_offsets = buckets.select("source", "stretch", offset.alias("start"))
    bucket_window = Window.partitionBy("source", "stretch").orderBy(sort_hash, *ROW_KEY)
    with_offsets = null_safe_join(
        distinct_docs.withColumn("ahead", F.sum(words).over(bucket_window) - words),
        null_safe_join(bucket_offsets, sources, ["source"], "inner"),
        ["source", "stretch"],
        "inner",
    )
    copies = F.transform(
        F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0))),
        lambda epoch: _epoch_allocation(epoch, whole_documents),
    )
    sampled_words = F.aggregate(
        "copies", F.lit(0).cast("bigint"), lambda acc, x: acc + x.words
    )
    return with_offsets.withColumn("copies", F.array_compact(copies)).select(
        *_PLAN_KEY,
        "repeats",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies"
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per planned copy, with ``epoch`` and ``text``, range-sorted by ``position``.

    The ``row`` struct holds the original document. Ties in position are broken by id and text.
    """
    copies = store(plan.filter(F.col("taken") > 0).select(*_PLAN_KEY, "size", "copies"))
    row_bytes = (
        96 + F.coalesce(F.octet_length("source"), F.lit(0)) + 40 * F.size("copies")
    )
    keyed_rows = select_keyed_texts(
        documents, _source_column(), row_struct(documents)
    ).drop("text")
    text = F.col("row.text")
    truncated = F.array_join(
        F.slice(F.split(text, _WORD_END), 1, F.col("words").cast("int")), ""
    )
    return (
        null_safe_join(
            keyed_rows, broadcast_if_small(copies, row_bytes), _PLAN_KEY, "inner"
        )
        .select(*ROW_KEY, "row", "size", F.inline("copies"))
        .orderBy("position", *ROW_KEY)
        .select(
            "doc_id",
            "position",
            "epoch",
            F.when(F.col("words") < F.col("size"), truncated)
            .otherwise(text)
            .alias("text"),
            "row",
        )
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _with_source_targets(
    buckets: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, target, schedule knots and cumulative integral at each knot."""
    clamped = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    constant = F.array_repeat(F.coalesce(F.get(clamped, 0), F.lit(0.0)), 2)
    knots = F.col("knots")
    integrals = F.aggregate(
        F.sequence(F.lit(1), F.size(knots) - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(acc, acc[i - 1] + (knots[i - 1] + knots[i]) / 2),
    )
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    deduped_schedules = schedules.groupBy(_source_column()).agg(
        F.max("schedule").alias("schedule")
    )
    sources = store(
        null_safe_join(sizes, deduped_schedules, ["source"], "left")
        .withColumn(
            "knots", F.when(F.size("schedule") > 1, clamped).otherwise(constant)
        )
        .select("source", "source_size", knots, integrals.alias("integrals"))
    )
    weight = F.element_at("integrals", -1) / (F.size(knots) - 1)
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(words_per_weight * weight, cap))
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _epoch_allocation(epoch: Column, whole_documents: bool) -> Column:
    """Return a document's allocation in ``epoch``, or null if no words are sampled."""
    size = F.col("size")
    repeats = F.col("repeats")
    target = F.col("target")
    consumed = epoch * F.col("source_size") + F.col("start") + F.col("ahead")
    remaining_per_row = (target - consumed) / repeats
    words = F.least(size, F.floor(remaining_per_row + 0.5))
    if whole_documents:
        words = F.when(remaining_per_row >= size / 2, size)
    position = _invert_schedule((consumed + words * repeats / 2) / target)
    fields = (epoch.alias("epoch"), words.alias("words"), position.alias("position"))
    return F.when(words > 0, F.struct(*fields))


def _invert_schedule(fraction: Column) -> Column:
    """Return the training position at which ``fraction`` of a source's target is consumed."""
    knots = F.col("knots")
    integrals = F.col("integrals")
    target_area = F.least(fraction, F.lit(1.0)) * F.element_at(integrals, -1)
    segment = F.size(F.filter(integrals, lambda integral: integral < target_area)) - 1
    remainder = target_area - integrals[segment]
    w0 = knots[segment]
    w1 = knots[segment + 1]
    # Solve w0 * x + (w1 - w0) * x * x / 2 = remainder, in a form that is stable when w0 == w1.
    root = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * remainder, F.lit(0.0)))
    return (segment + 2 * remainder / (w0 + root)) / (F.size(knots) - 1)
