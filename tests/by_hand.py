"""Simple, unoptimized reference implementations of the scraping and JSON rules, using standard library parsers."""

import json
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from html.parser import HTMLParser

from tests import datasets

INVALID = object()


@dataclass
class Element:
    name: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(self, name: str):
        for child in self.children:
            if isinstance(child, Element):
                if child.name == name:
                    yield child
                yield from child.descendants(name)

    def text(self) -> str:
        if self.name in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.name == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


@cache
def grid(html: str | None, css_class: str = "cats"):
    """Return the headers and rows of the first table with ``css_class``, or None if there is no such table."""
    builder = TreeBuilder()
    # The appended HTML comment also closes any unterminated comment in the page.
    builder.feed((html or "") + "<!-- -->")
    for table in builder.path[0].descendants("table"):
        if css_class in (table.attributes.get("class") or "").split():
            rows = [
                [cell.text().strip() for cell in row.descendants("td")]
                for row in table.descendants("tr")
            ]
            return [header.text().strip() for header in table.descendants("th")], [
                row for row in rows if row
            ]
    return None


def parse_population_rows(html: str | None) -> list[tuple[int, str, str | None]]:
    headers, rows = grid(html) or ([], [])
    return [
        (n, *[*cells, None][:2])
        for n, cells in enumerate(rows)
        if 2 <= len(headers) >= len(cells)
    ]


def parse_source_pages(source_dir: str) -> list[dict]:
    """Return the valid table rows from every page, each merged with its page's columns."""
    return [
        page | {"row_index": index, "country": country, "populations": populations}
        for page in datasets.read(source_dir, "html_pages")
        for index, country, populations in parse_population_rows(page["html"])
    ]


def load_json(text: str):
    """Parse strict JSON with numbers as decimals, returning ``INVALID`` if parsing fails."""

    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return INVALID


def json_type(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Decimal: "number",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "invalid")


def rounded_json_field(text: str | None, name: str, unit: Decimal) -> Decimal | None:
    """Return a top-level numeric field of a JSON object, rounded half up to the precision of ``unit``."""
    number = _get_typed_field(load_json(text or ""), name, Decimal)
    return (
        None
        if number is None
        else number.quantize(unit, ROUND_HALF_UP, Context(prec=2_000)) + 0
    )


def parse_geocode_response(body: str | None) -> tuple:
    """Parse a response body into its status, result count, country code, latitude and longitude."""
    if body is None:
        return "no_body", None, None, None, None
    document = load_json(body)
    if document is INVALID:
        return "invalid_json", None, None, None, None
    results = _get_typed_field(document, "results", list)
    if not results:
        return "no_result", None if results is None else 0, None, None, None
    components = _get_typed_field(results[0], "components", dict)
    geometry = _get_typed_field(results[0], "geometry", dict)
    if components is None or geometry is None:
        return "incomplete", len(results), None, None, None
    coordinates = [_get_typed_field(geometry, name, Decimal) for name in ("lat", "lng")]
    country_code = _get_typed_field(components, "country_code", str) or ""
    return (
        "ok",
        len(results),
        country_code,
        *[None if number is None else float(number) for number in coordinates],
    )


def latest_geocodes(source_dir: str) -> dict[str, tuple]:
    """Map each place name to the country code and coordinates from its latest valid response."""
    responses = sorted(
        datasets.read(source_dir, "geocode_responses"),
        key=lambda row: row["response_id"],
    )
    results = [(row["query"], parse_geocode_response(row["body"])) for row in responses]
    return {name: result[2:] for name, result in results if result[0] == "ok"}


def bounded_edit_distance(limit: int, a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, or an upper bound if it exceeds ``limit``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and limit):
        return len(a) + len(b)
    return 1 + min(
        bounded_edit_distance(limit - 1, *rest)
        for rest in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def _get_typed_field(value, name: str, expected_type: type):
    field_value = value.get(name) if isinstance(value, dict) else None
    return field_value if isinstance(field_value, expected_type) else None
