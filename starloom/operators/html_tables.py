"""Extract HTML tables from web pages.

Real pages are not well-formed XML, so Spark's XPath functions cannot parse them. This is the only
per-row step that runs in Python; downstream steps process the resulting arrays in the JVM.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

_ATTRIBUTES = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
# Matches, in order: a comment, a script or style, a tag, a tag truncated at end of input, or a declaration.
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(/?)>
      | [a-z].*
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
# The HTML elements that have neither content nor an end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

ParsedTable = tuple[list[str], list[list[str] | None]]


def extract_tables(
    pages: DataFrame, css_class: str, wide_rows: bool = True
) -> DataFrame:
    """Replace each page's ``html`` with the ``headers`` and ``rows`` of its first table matching ``css_class``.

    Both are null if no table matches. Other columns pass through.

    If ``wide_rows`` is false, rows with more cells than headers are null. When a page omits its end
    tags, every row contains all subsequent rows, and materializing them could take gigabytes.
    """
    passthrough_schema = pages.drop("html").schema
    string_array = ArrayType(StringType())
    schema = (
        StructType(list(passthrough_schema))
        .add("headers", string_array)
        .add("rows", ArrayType(string_array))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [
                find_table(html.as_py() or "", css_class, wide_rows) or (None, None)
                for html in batch["html"]
            ]
            headers = pa.array([table[0] for table in tables], pa.list_(pa.string()))
            rows = pa.array(
                [table[1] for table in tables], pa.list_(pa.list_(pa.string()))
            )
            yield batch.drop_columns("html").append_column(
                "headers", headers
            ).append_column("rows", rows)

    return pages.mapInArrow(parse_batches, schema)


def find_table(html: str, css_class: str, wide_rows: bool = True) -> ParsedTable | None:
    """Return the headers and rows of cell text from the first table matching ``css_class``.

    Malformed HTML is not repaired: an element stays open until it or an ancestor is closed, or the page ends.
    Headers, rows and cells are collected at any depth, so nested tables and unclosed cells also appear in
    their enclosing elements. Rows without data cells are skipped, as are comments, scripts and styles.
    """
    tag_stack: list[str] = []
    open_counts: Counter[str] = Counter()
    text_nodes: list[str] = []
    headers, cells, rows = [], [], []
    # Headers and cells are index ranges into ``text_nodes``; rows are index ranges into ``cells``.
    collectors = {
        "th": (headers, text_nodes),
        "td": (cells, text_nodes),
        "tr": (rows, cells),
    }
    open_ranges: list[tuple[int, list, list]] = []
    table_depth = 0

    for _, closing, tag, attributes, self_closing, text in _tokenize_html(html):
        tag = tag and tag.lower()
        if tag and not closing and tag not in _VOID_ELEMENTS:
            tag_stack.append(tag)
            open_counts[tag] += 1
            if table_depth and tag in collectors:
                tag_ranges, items = collectors[tag]
                tag_ranges.append([len(items), None])
                open_ranges.append((len(tag_stack), tag_ranges[-1], items))
            elif (
                tag == "table"
                and not table_depth
                and css_class in _parse_classes(attributes)
            ):
                table_depth = len(tag_stack)
        if (closing or self_closing) and open_counts[tag]:
            closed_tag = None
            while closed_tag != tag:
                open_counts[closed_tag := tag_stack.pop()] -= 1
            while open_ranges and open_ranges[-1][0] > len(tag_stack):
                _, bounds, items = open_ranges.pop()
                bounds[1] = len(items)
            if len(tag_stack) < table_depth:
                break
        if text and open_ranges:
            text_nodes.append(decode_references(text))
    if not table_depth:
        return None

    def extract_text(ranges: list[list]) -> list[str]:
        return ["".join(text_nodes[start:end]).strip() for start, end in ranges]

    non_empty_rows = filter(None, (range(len(cells))[start:end] for start, end in rows))
    output_rows = (
        row if wide_rows or len(row) <= len(headers) else None for row in non_empty_rows
    )
    return extract_text(headers), [
        row and extract_text(cells[row.start : row.stop]) for row in output_rows
    ]


def decode_references(text: str) -> str:
    """Decode HTML character references. Invalid code points become U+FFFD."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(text: str) -> dict[str, str]:
    """Return a tag's decoded attributes, keyed by lowercase name. Duplicate attributes keep their first value."""
    return {
        name.lower(): decode_references("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _parse_classes(attributes: str) -> list[str]:
    return parse_attributes(attributes).get("class", "").split()


def _tokenize_html(html: str) -> Iterator[tuple[str | None, ...]]:
    """Yield the capture groups of each markup match, followed by the text up to the next match."""
    parts = _MARKUP.split(html)[1:]
    stride = _MARKUP.groups + 1
    return zip(*(parts[offset::stride] for offset in range(stride)), strict=True)
