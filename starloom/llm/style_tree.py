"""Extract the main text of web pages using a style tree per site (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged into one tree. Its nodes are scored by how much their content
and presentation vary across pages, and low-variation branches, which make up the site's template,
are removed from each page. Elements marked up as menus, adverts or comments get zero importance;
this handles cases that entropy cannot detect, such as single-page sites.

The tree is a table with one row per node, built by aggregation, so no single task holds a large host.
Pages with the same nodes share a *layout*, and content nodes are selected once per layout.
Only hashes and counts are shuffled, plus page text if there are too many layouts to broadcast.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.corpus import repartition_if_small
from starloom.llm.dom import PageParser, signed_hash
from starloom.llm.importance import Branch, select_content_nodes
from starloom.llm.words import text_slices
from starloom.operators.joins import skew_join
from starloom.session import stage

_NODE_TYPE = pa.struct(
    {
        "path": pa.int64(),
        "parent": pa.int32(),
        "style": pa.string(),
        "role": pa.string(),
    }
)
# Each row is either a layout with its nodes or a node feature: a text block, or the child styles (chars = 0).
_OCCURRENCE_SCHEMA = pa.schema(
    {"layout": pa.int64(), "nodes": pa.list_(_NODE_TYPE)}
    | dict.fromkeys(("path", "feature", "pages", "chars", "linked"), pa.int64())
)
_HOST = r"^\s*(?:[a-z0-9+.-]*:?//)?(?:[^/@]*@)?([^/:?#]*)"
_NUMBER = re.compile("[0-9]+")
_MAX_TEMPLATE_LINE_LENGTH = 120


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    The article's blocks are joined by newlines, with character references decoded and whitespace
    collapsed; ``<br>`` ends a block. A branch is pruned if its importance is below ``threshold`` times
    the article's, but the article's plain paragraphs are kept even if other pages repeat them.

    Null pages and pages without an article produce empty text. Pages whose URL is null or has no host
    are treated as one site. Ids are passed through unchanged, and duplicate rows get the same text.
    """
    site = regexp_extract(lower("url"), _HOST, 1).alias("site")
    pages = (
        repartition_if_small(pages)
        .select("page_id", "url", site, "html")
        .fillna("", ["site", "html"])
    )
    occurrences = stage(
        pages.select("site", "html").mapInArrow(
            _count_node_features, from_arrow_schema(_OCCURRENCE_SCHEMA)
        )
    )
    node_masks = stage(_select_nodes_per_layout(occurrences, threshold))

    dtypes = dict(pages.dtypes)
    schema = f"page_id {dtypes['page_id']}, url string, layout bigint, nodes array<int>, texts array<string>"
    page_blocks = skew_join(
        pages.mapInArrow(_extract_blocks, schema),
        node_masks,
        "layout",
        costly_left=True,
    )
    content_blocks = F.filter("texts", lambda _, pos: col("keep")[col("nodes")[pos]])
    return page_blocks.select(
        "page_id", "url", array_join(content_blocks, "\n").alias("text")
    )


def _build_site_trees(occurrences: DataFrame) -> DataFrame:
    """Return one row per node of every site, with the aggregates described in :class:`Branch`."""
    features = occurrences.where("path IS NOT NULL").groupBy("path", "feature")
    features = features.agg(
        *[F.sum(name).alias(name) for name in ("pages", "chars", "linked")]
    )
    style_page_count = when(col("chars") == 0, col("pages")).otherwise(0)
    return features.groupBy("path").agg(
        F.sum(style_page_count).alias("pages"),
        F.sum(style_page_count * log("pages")).alias("style_repeats"),
        F.sum(col("pages") - style_page_count).alias("blocks"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
        F.sum(col("chars") * log("pages")).alias("text_repeats"),
    )


def _select_nodes_per_layout(occurrences: DataFrame, threshold: float) -> DataFrame:
    """Return ``(layout, keep)``, where ``keep`` is a boolean mask over the layout's nodes."""
    trees = stage(_build_site_trees(occurrences))
    layouts = (
        occurrences.where("layout IS NOT NULL")
        .select("layout", "nodes")
        .dropDuplicates(["layout"])
    )
    nodes = (
        layouts.select("layout", posexplode("nodes").alias("number", "node"))
        .select("*", "node.*")
        .drop("node")
    )
    nodes = skew_join(nodes, trees, "path").drop("path")
    branch = struct(*nodes.drop("layout", "number").columns).alias("branch")
    sorted_branches = sort_array(collect_list(struct("number", branch)))
    layout_branches = nodes.groupBy("layout").agg(
        sorted_branches["branch"].alias("all")
    )
    return layout_branches.mapInArrow(
        partial(_select_nodes_in_batches, threshold),
        "layout bigint, keep array<boolean>",
    )


def _select_nodes_in_batches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = [
            select_content_nodes([Branch(**node) for node in nodes.as_py()], threshold)
            for nodes in batch["all"]
        ]
        yield pa.record_batch(
            [batch["layout"], pa.array(masks, pa.list_(pa.bool_()))],
            names=["layout", "keep"],
        )


def _parse_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[PageParser]]]:
    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            rows, tag_cache = batch[row_slice], {}
            sources = zip(
                rows["site"].to_pylist(), rows["html"].to_pylist(), strict=True
            )
            yield rows, [PageParser(site, html, tag_cache) for site, html in sources]


def _layout_hash(page: PageParser) -> int:
    return signed_hash(str([node.path for node in page.nodes]))


def _count_node_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the DOMs of each batch of pages into counts per node and feature."""
    for _, pages in _parse_pages(batches):
        totals = defaultdict(lambda: [0, 0, 0])
        for page in pages:
            for key, (chars, link_chars) in _extract_features(page).items():
                total = totals[key]
                total[:] = total[0] + 1, total[1] + chars, total[2] + link_chars
        layouts = {_layout_hash(page): page.nodes for page in pages}
        rows = [(None, None, *key, *total) for key, total in totals.items()]
        rows += [
            (layout, nodes, None, None, None, None, None)
            for layout, nodes in layouts.items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_OCCURRENCE_SCHEMA))
        )


def _extract_features(page: PageParser) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the total and link character counts for each ``(path, feature)`` in a page."""
    child_styles = [["<"] for _ in page.nodes]
    for node in page.nodes[1:]:
        child_styles[node.parent].append(node.style)
    features = {
        (node.path, signed_hash("\n".join(child_styles[i]))): (0, 0)
        for i, node in enumerate(page.nodes)
    }
    for node_idx, text, link_chars in page.blocks:
        node = page.nodes[node_idx]
        # Normalise numbers in short lines, since template text often differs across pages only by a date or count.
        maybe_template = len(
            text
        ) <= _MAX_TEMPLATE_LINE_LENGTH and not node.style.startswith("td")
        features[
            node.path, signed_hash(_NUMBER.sub("0", text) if maybe_template else text)
        ] = (len(text), link_chars)
    return features


def _extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, pages in _parse_pages(batches):
        yield pa.record_batch(
            {
                "page_id": rows["page_id"],
                "url": rows["url"],
                "layout": pa.array(map(_layout_hash, pages), pa.int64()),
                "nodes": pa.array(
                    [[block.node for block in page.blocks] for page in pages],
                    pa.list_(pa.int32()),
                ),
                "texts": pa.array(
                    [[block.text for block in page.blocks] for page in pages],
                    pa.list_(pa.string()),
                ),
            }
        )
