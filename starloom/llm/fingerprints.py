"""Merkle trees over the paragraphs and sections of documents.

A leaf is the SHA-256 of a paragraph (a line), a section hashes its leaves, and the root hashes the
sections. Equal roots mean equal texts. When roots differ, only the sections that differ need to be
inspected to locate the edit.

Sections use content-defined chunking: a section ends at a blank line or after a paragraph whose hash
meets the boundary condition. Inserting a paragraph therefore affects only its own section.

Trees are column expressions composed of built-in functions. They need no shuffle and take linear time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    first,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from starloom.llm.expressions import bind

# A paragraph hash below this value ends a section, giving an average of eight paragraphs per section.
_SECTION_END = "2"
_SENTENCE = "[^.!?。]+"


def merkle_tree(text: Column) -> Column:
    """Return ``struct(root, sections)``. Null text is treated as empty, and empty text yields one empty paragraph.

    A section is ``struct(hash, first, paragraphs)``, where ``first`` is the zero-based index of its first
    paragraph. A paragraph is ``struct(hash, n_chars, sentences)``. The 64-bit hashes in ``sentences`` are
    used to measure how much of an edited paragraph is unchanged.
    """

    def build_leaf(line: Column) -> Column:
        sentences = transform(
            regexp_extract_all(line, lit(_SENTENCE), 0),
            lambda sentence: xxhash64(sentence),
        )
        return struct(
            _hash("paragraph", line).alias("hash"),
            length(line).alias("n_chars"),
            sentences.alias("sentences"),
        )

    leaves = transform(split(coalesce(text, lit("")), "\n"), build_leaf)
    return bind(
        bind(leaves, _build_sections),
        lambda sections: struct(
            _parent_hash("document", sections).alias("root"), sections.alias("sections")
        ),
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, tree)`` for every row of ``docs(doc_id, text)``. Store it to diff against later versions."""
    return docs.select("doc_id", merkle_tree(col("text")).alias("tree"))


def likeness(tree: Column, other_tree: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct hashes: 1 only for identical texts, 0 for no overlap."""
    return bind(
        array(bind(tree, _all_hashes), bind(other_tree, _all_hashes)),
        lambda pair: 2
        * size(array_intersect(pair[0], pair[1]))
        / (size(pair[0]) + size(pair[1])),
    )


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two outputs of :func:`fingerprint` and return ``(doc_id, change, paragraph, n_chars)``.

    ``change`` is ``removed`` for a paragraph of the old text and ``added`` for one of the new text;
    ``paragraph`` is its index in that version. An edited paragraph produces one row of each kind, and a
    moved paragraph produces none. A document present in only one input is removed or added in full.
    Null ids are ignored, duplicate rows count once, and different texts with the same id are combined.

    The comparison runs top-down: matching roots, then matching sections, are pruned before being exploded.
    """
    trees = old_df.withColumn("change", lit("removed")).select(
        "doc_id", "change", "tree"
    )
    trees = trees.union(
        new_df.withColumn("change", lit("added")).select(*trees.columns)
    ).filter("doc_id IS NOT NULL")
    changed = (
        trees.groupBy("doc_id", col("tree.root").alias("root"))
        .agg(
            F.min("change").alias("change"),
            F.max("change").alias("other"),
            first("tree.sections").alias("all"),
        )
        .filter("change = other")
    )
    sections = _find_unmatched_nodes(
        changed.select("doc_id", "change", inline("all")), "first"
    )
    leaves = sections.select(
        "doc_id", "change", "first", posexplode("paragraphs").alias("place", "leaf")
    )
    paragraphs = leaves.selectExpr(
        "doc_id", "change", "first + place AS paragraph", "leaf.hash", "leaf.n_chars"
    )
    return _find_unmatched_nodes(paragraphs, "paragraph").drop("hash")


def _hash(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its tree level, so a paragraph cannot collide with a section or a root."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, array_join(children["hash"], ""))


def _build_sections(leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = element_at(leaves, position)
        return (
            (leaf["hash"] < _SECTION_END)
            | (leaf["n_chars"] == 0)
            | (position == size(leaves))
        )

    def build_section(start: Column, end: Column) -> Column:
        chunk = F.slice(leaves, start + 1, end - start)
        return struct(
            _parent_hash("section", chunk).alias("hash"),
            start.alias("first"),
            chunk.alias("paragraphs"),
        )

    return bind(
        F.filter(sequence(lit(1), size(leaves)), is_section_end),
        lambda ends: transform(
            ends, lambda end, i: build_section(coalesce(get(ends, i - 1), lit(0)), end)
        ),
    )


def _all_hashes(tree: Column) -> Column:
    leaves = flatten(tree["sections"]["paragraphs"])
    node_hashes = concat(array(tree["root"]), tree["sections"]["hash"], leaves["hash"])
    return array_union(
        transform(node_hashes, lambda digest: xxhash64(digest)),
        flatten(leaves["sentences"]),
    )


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Match nodes by hash across a document's two versions, one-to-one and in order, and return the unmatched ones."""
    hash_window = Window.partitionBy("doc_id", "hash")
    num_matches = least(
        *[
            count_if(col("change") == change).over(hash_window)
            for change in ("removed", "added")
        ]
    )
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash", "change").orderBy(order_col)
    )
    ranked = nodes.withColumn("pairs", num_matches).withColumn("occurrence", occurrence)
    return ranked.filter("occurrence > pairs").select(*nodes.columns)
