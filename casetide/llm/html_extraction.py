"""Extract the main text of web pages using per-host wrapper induction.

The distinct DOM shapes of a host's pages are merged into one pattern. Each page is aligned with
that pattern, and Spark counts the occurrences of each text at each node. The wrapper is induced
from these statistics. Only merged shapes, node totals and constant texts are grouped by host, never
the pages themselves.
"""

import json
import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.corpus import sanitize_text
from casetide.llm.dom import Label, Shape, parse
from casetide.llm.execution import broadcast_if_small, map_batches, map_slices, store
from casetide.llm.tree_matching import merge_all_shapes
from casetide.llm.wrapper import (
    ANY_TEXT,
    CONSTANT_TEXT_THRESHOLD,
    Outline,
    NodeTextStats,
    Wrapper,
)

_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SHAPE_SCHEMA = "host string, shape string"
_TEXT_STATS_SCHEMA = (
    "host string, node int, text_hash bigint, pages bigint, elements bigint, chars bigint, "
    "least_page bigint, greatest_page bigint"
)

# Hash buckets per merge stage. Merging in stages avoids sending all of a host's shapes to one task.
_MERGE_GROUP_COUNTS = (1024, 32)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Map each (``page_id``, ``url``, ``html``) row to ``page_id``, ``url`` and main ``text``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace is collapsed, and blocks are joined with
    spaces in document order.

    Pages are never truncated; null or empty HTML gives empty text. If a page is the only one on its
    host, or its URL is null or has no host, extraction uses only that page's tree. Main content is
    retained even if all pages are duplicates. Null ids are preserved, duplicate rows get identical
    text, and empty input gives empty output. Shapes are merged in a deterministic order, so results
    are reproducible.
    """
    url = F.col("url").cast("string")
    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        sanitize_text("html").alias("html"),
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1)).alias(
            "host"
        ),
    )
    pages_with_host = input_df.filter(F.col("host") != "").select("host", "html")
    outlines = store(_build_host_outlines(pages_with_host))
    host_stats = _aggregate_host_stats(
        pages_with_host.join(_prepare_host_join(outlines, "outline"), "host")
    )
    wrappers = store(
        map_slices(
            host_stats.join(outlines, "host"),
            _induce_wrappers,
            "host string, wrapper binary",
            "outline",
        )
    )
    return map_slices(
        input_df.join(_prepare_host_join(wrappers, "wrapper"), "host", "left"),
        _extract_text_batch,
        "page_id bigint, url string, text string",
        column="html",
    )


def _prepare_host_join(df: DataFrame, column: str) -> DataFrame:
    """Broadcast ``df`` if it fits; otherwise rely on a shuffle join that splits skewed hosts."""
    return broadcast_if_small(df, 64 + F.octet_length("host") + F.octet_length(column))


def _build_host_outlines(pages: DataFrame) -> DataFrame:
    shapes = map_slices(pages, _parse_shapes, _SHAPE_SCHEMA, column="html")
    shapes_agg = F.sort_array(F.collect_set("shape")).alias("shapes")
    for num_buckets in _MERGE_GROUP_COUNTS:
        grouped = shapes.groupBy(
            "host", F.pmod(F.xxhash64("shape"), F.lit(num_buckets))
        ).agg(shapes_agg)
        shapes = map_batches(
            grouped.select("host", "shapes"),
            partial(map, _merge_shape_groups),
            _SHAPE_SCHEMA,
        )
    host_shapes = shapes.groupBy("host").agg(shapes_agg)
    return map_batches(
        host_shapes, partial(map, _build_outline_batch), "host string, outline binary"
    )


def _aggregate_host_stats(pages: DataFrame) -> DataFrame:
    """Aggregate ``tallies`` per host: node totals and stats for texts on most of a node's pages."""
    is_total = F.col("text_hash") == ANY_TEXT
    text_stats = store(
        map_slices(pages, _compute_text_stats, _TEXT_STATS_SCHEMA, column="html")
        .groupBy("host", "node", "text_hash")
        .agg(
            *(F.sum(name).alias(name) for name in ("pages", "elements", "chars")),
            F.min("least_page").alias("least_page"),
            F.max("greatest_page").alias("greatest_page"),
        )
        .filter(is_total | (F.col("least_page") != F.col("greatest_page")))
    )
    node_totals = text_stats.filter(is_total).select(
        "host", "node", F.col("pages").alias("node_pages")
    )
    return (
        text_stats.join(
            broadcast_if_small(node_totals, 64 + F.octet_length("host")),
            ["host", "node"],
        )
        .filter(F.col("pages") >= CONSTANT_TEXT_THRESHOLD * F.col("node_pages"))
        .groupBy("host")
        .agg(F.collect_list(F.struct(*NodeTextStats._fields)).alias("tallies"))
    )


def _parse_shapes(pages: pa.RecordBatch) -> dict[str, list]:
    host_shapes = {
        (page["host"], parse(page["html"]).shape) for page in pages.to_pylist()
    }
    hosts, shapes = zip(*host_shapes)
    return {"host": list(hosts), "shape": [json.dumps(shape) for shape in shapes]}


def _merge_shape_groups(groups: pa.RecordBatch) -> dict[str, object]:
    merged = [
        json.dumps(merge_all_shapes(_deserialize_shapes(shapes)))
        for shapes in groups["shapes"]
    ]
    return {"host": groups["host"], "shape": merged}


def _build_outline_batch(hosts: pa.RecordBatch) -> dict[str, object]:
    outlines = [
        pickle.dumps(Outline.of_shapes(_deserialize_shapes(shapes)))
        for shapes in hosts["shapes"]
    ]
    return {"host": hosts["host"], "outline": outlines}


def _deserialize_shapes(serialized_shapes: pa.ListScalar) -> Iterator[Shape]:
    def build_shape(label: list, children: list) -> Shape:
        return Shape(Label(*label), tuple(build_shape(*child) for child in children))

    return (
        build_shape(*json.loads(shape_json)) for shape_json in serialized_shapes.as_py()
    )


@lru_cache(maxsize=256)
def _unpickle(content: bytes) -> Outline | Wrapper:
    return pickle.loads(content)


def _compute_text_stats(pages: pa.RecordBatch) -> dict[str, list]:
    html_by_host = defaultdict(list)
    for page in pages.to_pylist():
        html_by_host[page["host"], page["outline"]].append(page["html"])
    rows = [
        (host, *stats)
        for (host, outline), html_docs in html_by_host.items()
        for stats in _unpickle(outline).tally(map(parse, html_docs))
    ]
    return dict(zip(("host", *NodeTextStats._fields), map(list, zip(*rows))))


def _induce_wrappers(hosts: pa.RecordBatch) -> dict[str, object]:
    wrappers = [
        Wrapper.induce(
            _unpickle(host["outline"]).pattern,
            [NodeTextStats(**stats) for stats in host["tallies"]],
        )
        for host in hosts.to_pylist()
    ]
    return {
        "host": hosts["host"],
        "wrapper": [pickle.dumps(wrapper) for wrapper in wrappers],
    }


def _extract_text_batch(pages: pa.RecordBatch) -> dict[str, object]:
    default_wrapper = Wrapper(Outline.of([]).pattern)
    texts = [
        (_unpickle(wrapper) if wrapper else default_wrapper).extract(parse(html))
        for html, wrapper in zip(
            pages["html"].to_pylist(), pages["wrapper"].to_pylist()
        )
    ]
    return {"page_id": pages["page_id"], "url": pages["url"], "text": texts}
