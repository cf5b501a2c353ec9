"""Read a folder of raw CSV files as chunks (see ``casetide.sources.pieces``).

Small files are each read by a single task, with no shuffle. Large files are scanned in parallel,
and their lines are grouped into chunks that end on record boundaries.
"""

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from casetide.functions.delimited import (
    closes_quotes,
    ends_inside_quotes,
    extract_header,
    strip_bom,
)
from casetide.runtime import (
    run_in_parallel,
    materialize,
    get_shared_folder,
    create_small_dataframe,
)
from casetide.sources import filesystem
from casetide.sources.pieces import split_into_chunks

CSV_GLOB = "*.[cC][sS][vV]"
WHOLE_FILE_BYTES = 32 * 1024 * 1024
PIECE_LINES = 20_000


def select_file_contents(scan: DataFrame) -> DataFrame:
    """Select the file name, modification time and UTF-8 content from a ``binaryFile`` scan."""
    content = F.make_valid_utf8(F.col("content").cast("string"))
    return scan.select(*_file_metadata_columns(), content.alias("content"))


def read_folder(
    spark: SparkSession,
    folder: str,
    *,
    quoted: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    piece_lines: int = PIECE_LINES,
) -> DataFrame:
    """Read the CSV files in ``folder`` as chunks.

    ``received_at`` is the file's modification time. Set ``quoted`` if double-quoted fields may
    contain line breaks, so that large files are not split inside a field.
    """
    read = partial(_read_visible, spark, quoted, whole_file_bytes, piece_lines)
    if not (hidden_files := list_hidden_files(spark, folder)):
        return read([folder])
    staging_dir = filesystem.ScratchFolder(spark, get_shared_folder(spark)).path

    def stage_hidden_file(name: str) -> None:
        mtime = filesystem.get_modification_time(spark, f"{folder}/{name}")
        filesystem.copy_file(spark, f"{folder}/{name}", f"{staging_dir}/{mtime}@{name}")

    run_in_parallel(spark, [partial(stage_hidden_file, name) for name in hidden_files])
    mtime, name = (F.split("file_name", "@", 2)[part] for part in (0, 1))
    metadata = {
        "file_name": name,
        "received_at": _to_utc(F.timestamp_millis(mtime.cast("long"))),
    }
    return read([folder]).unionByName(read([staging_dir]).withColumns(metadata))


def read_files(
    spark: SparkSession, paths: list[str], *, quoted: bool = False
) -> DataFrame:
    """Read the CSV files at ``paths`` as chunks. Paths are treated as literals, not globs."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return _read_visible(spark, quoted, WHOLE_FILE_BYTES, PIECE_LINES, escaped_paths)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List CSV files prefixed with ``_`` or ``.``, which Spark can only read as renamed copies."""
    hidden_files = filesystem.names(spark, folder, "[_.]*")
    return [name for name in hidden_files if name.lower().endswith(".csv")]


def _read_visible(
    spark: SparkSession,
    quoted: bool,
    whole_file_bytes: int,
    piece_lines: int,
    paths: list[str],
) -> DataFrame:
    scan = (
        spark.read.format("binaryFile").option("pathGlobFilter", CSV_GLOB).load(paths)
    )
    is_large = F.col("length") > whole_file_bytes
    small_files = select_file_contents(scan.filter(~is_large))
    chunks = split_into_chunks(
        small_files.unionByName(_find_zero_byte_files(scan), allowMissingColumns=True),
        quoted,
    )
    if scan.filter(is_large).isEmpty():
        return chunks
    large_file_lines = spark.read.text(
        paths, pathGlobFilter=CSV_GLOB, lineSep="\n"
    ).filter(F.col("_metadata.file_size") > whole_file_bytes)
    return chunks.unionByName(
        _group_lines_into_chunks(large_file_lines, quoted, piece_lines)
    )


def _file_metadata_columns() -> list[Column]:
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return [
        F.url_decode(encoded_name).alias("file_name"),
        _to_utc(F.col("_metadata.file_modification_time")).alias("received_at"),
    ]


def _to_utc(timestamp: Column) -> Column:
    return F.to_utc_timestamp(timestamp, F.current_timezone()).cast("timestamp_ntz")


def _find_zero_byte_files(scan: DataFrame) -> DataFrame:
    """Find zero-byte files so that reports include them. Spark lists but never opens them."""
    names = ([unquote(path.rpartition("/")[2])] for path in scan.inputFiles())
    listed_files = create_small_dataframe(scan.sparkSession, names, "file_name string")
    empty_files = listed_files.join(
        scan.select(*_file_metadata_columns()), "file_name", "left_anti"
    )
    return empty_files.withColumn("content", F.lit(""))


def _group_lines_into_chunks(
    scan: DataFrame, quoted: bool, piece_lines: int
) -> DataFrame:
    # Materialize because a rescan could produce different splits if the executor count changes.
    lines = materialize(
        scan.select(
            *_file_metadata_columns(),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("slot"),
            F.make_valid_utf8("value").alias("line"),
        )
    ).withColumn("run", F.call_function("div", F.col("slot"), F.lit(piece_lines)))
    runs = materialize(_assign_runs_to_chunks(_compute_run_quote_states(lines, quoted)))

    continues_record = F.col("slot") <= F.col("spills_until")
    chunk = F.when(continues_record, F.col("earlier_piece")).otherwise(
        F.col("own_piece")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "slot", "line")))
    chunks = (
        lines.join(runs, ["file_name", "split", "run"])
        .withColumns({name: chunk[name] for name in ("lines_before", "continued")})
        .groupBy("file_name", "received_at", "lines_before", "continued")
        .agg(
            F.concat(F.array_join(sorted_lines["line"], "\n"), F.lit("\n")).alias(
                "text"
            )
        )
    )
    continued = F.col("continued")
    header = extract_header(F.col("text"), quoted).alias("header")
    headers = chunks.filter(~continued).select("file_name", header)
    # Replicate the header per chunk to avoid the skew of joining on file_name alone.
    headers = runs.select("file_name", "own_piece.lines_before").join(
        headers, "file_name"
    )
    return chunks.join(headers, ["file_name", "lines_before"]).select(
        "file_name",
        "received_at",
        F.concat_ws("", F.when(continued, F.col("header")), "text").alias("content"),
        (F.col("lines_before") - continued.cast("int")).alias("line_offset"),
        continued,
    )


def _compute_run_quote_states(lines: DataFrame, quoted: bool) -> DataFrame:
    """Compute the final quote state of each run of consecutive lines, for both initial states.

    ``from_outside`` and ``from_inside`` assume that the run starts outside and inside quotes,
    respectively. In each, ``inside`` is whether the run ends inside quotes, and ``first_end`` is
    the line ID (``slot``) of the first record boundary found.
    """
    line, line_id = F.col("line"), F.col("slot")
    has_quote = F.lit(quoted) & line.contains('"')
    transitions = F.struct(
        line_id,
        ends_inside_quotes(strip_bom(line), starts_inside=False).alias("as_first_line"),
        ends_inside_quotes(line, starts_inside=False).alias("from_outside"),
        ends_inside_quotes(line, starts_inside=True).alias("from_inside"),
    )
    runs = lines.groupBy("file_name", "split", "run").agg(
        F.count("*").alias("lines"),
        F.min(line_id).alias("first_slot"),
        F.max(line_id).alias("last_slot"),
        F.bool_or(~strip_bom(line).isin("", "\r")).alias("has_text"),
        F.bool_or(has_quote & closes_quotes(line)).alias("closes"),
        F.sort_array(F.collect_list(F.when(has_quote, transitions))).alias("effects"),
    )

    def apply_transition(state: Column, transition: Column) -> Column:
        inside = (
            F.when(state.inside, transition.from_inside)
            .when(transition.slot == F.col("file_start"), transition.as_first_line)
            .otherwise(transition.from_outside)
        )
        first_end = F.coalesce(state.first_end, F.when(~inside, transition.slot))
        return F.struct(inside.alias("inside"), first_end.alias("first_end"))

    def get_final_state(inside: bool) -> Column:
        start = F.struct(
            F.lit(inside).alias("inside"), F.lit(None).cast("long").alias("first_end")
        )
        return F.aggregate("effects", start, apply_transition)

    file_start = F.when(F.row_number().over(_file_window()) == 1, F.col("first_slot"))
    # Only each file's first run needs the window result, so keep the arrays out of its shuffle.
    file_starts = runs.select(
        "file_name", "split", "run", file_start.alias("file_start")
    )
    return (
        runs.join(file_starts, ["file_name", "split", "run"])
        .withColumns(
            {
                "from_outside": get_final_state(False),
                "from_inside": get_final_state(True),
            }
        )
        .drop("effects")
    )


def _assign_runs_to_chunks(runs: DataFrame) -> DataFrame:
    """Determine the chunk that each run starts and which of its lines belong to the previous one.

    A run whose final quote state is the same for both initial states resets the state; any other
    run preserves or flips it. As in small files, a quote that is never closed is literal text.
    """
    preceding = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    remaining = Window.partitionBy("file_name").orderBy(F.desc("split"), F.desc("run"))
    opens = F.col("from_outside.inside")
    stays_open = F.col("from_inside.inside")
    flipped = F.col("flipped")
    reset = F.last(
        F.when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(preceding)
    starts_inside = (F.coalesce(reset, F.lit(False)) != flipped) & F.bool_or(
        "closes"
    ).over(remaining)
    current_chunk = F.struct(
        F.coalesce(F.sum("lines").over(preceding), F.lit(0)).alias("lines_before"),
        F.coalesce(F.bool_or("has_text").over(preceding), F.lit(False)).alias(
            "continued"
        ),
    )
    first_end = F.coalesce("from_inside.first_end", "last_slot")
    starts_record = ~F.col("spills_until").eqNullSafe(F.col("last_slot"))
    previous_chunk = F.last(F.when(starts_record, F.col("own_piece")), ignorenulls=True)
    return (
        runs.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(preceding) % 2 == 1
        )
        .withColumns(
            {
                "own_piece": current_chunk,
                "spills_until": F.when(starts_inside, first_end),
                "is_last": F.lead("run").over(_file_window()).isNull(),
            }
        )
        .withColumn("earlier_piece", previous_chunk.over(preceding))
        .filter(F.col("has_text") | F.col("own_piece.continued") | F.col("is_last"))
        .select(
            "file_name", "split", "run", "own_piece", "earlier_piece", "spills_until"
        )
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("split", "run")
