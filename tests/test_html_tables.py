"""Tests for extracting a table from an HTML page. All pages are synthetic, and most are deliberately malformed."""

import time
import timeit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.operators.html_tables import find_table
from tests import by_hand

FRAGMENTS = [
    *"<table> </table> <tr> </tr> <TR> <td> </td> </TD> <td/> <th> </th> <div> </div> <b> </b> <br> </br>".split(),
    '<table class="a cats">',
    "<table data-class=cats class='bobcats'>",
    '<img alt="a > b">',
    "<a href=/x/>",
    "<!-- <td>x</td> -->",
    "<script>'</table><td>'</script>",
    "<!DOCTYPE html>",
    *["x", " y ", "1 < 2", "&amp;", "&nbsp;", "&#xF1;", "&lt;td&gt;", "\u2003"],
]


@pytest.mark.parametrize(
    ("inside", "headers", "rows"),
    [
        (
            "<tr><th> A </th></tr><tr></tr><tr><td>&nbsp;<b>A</b>B </td></tr>",
            ["A"],
            [["AB"]],
        ),
        ("<tr><td></td><td> </td></tr>", [], [["", ""]]),
        ("<tr><td>a<td>b</tr><tr><td>c", [], [["ab", "b"], ["c"]]),
        (
            "<tr><td>a<table><tr><th>h</th><td>b</td></tr></table></td></tr>",
            ["h"],
            [["ahb", "b"], ["b"]],
        ),
        ("<tr><td>a</span>b</td></tr></div><tr><td>outside</td></tr>", [], [["ab"]]),
        ("<tr><td>a<style>td{}</style>b<!-- <td>cut off", [], [["ab"]]),
        ("<tr><td>a</td></tr></table><table class=cats><tr><td>second", [], [["a"]]),
        ('<tr><td>a<![odd]><td class="cut', [], [["a"]]),
    ],
)
def test_parses_malformed_html(inside, headers, rows):
    assert find_table(f'<div><table class="wide\tcats">{inside}', "cats") == (
        headers,
        rows,
    )


@pytest.mark.parametrize(
    "html",
    [
        "",
        '<table class="Cats">',
        '<table class="bobcats" id="cats" data-class="cats">',
        "<table title='class=\"cats\"'>",
        '<div class="cats"><table>',
        '<!-- <table class="cats"> -->',
        "<SCRIPT><table class=cats>",
    ],
)
def test_returns_none_when_no_table_matches_class(html):
    assert find_table(html, "cats") is None


def test_excluding_wide_rows_bounds_output_for_large_unclosed_table():
    html = "<table class=cats><tr><th>A</th><th>B</th></tr>" + "<tr><td>a<td>b" * 5_000
    assert find_table(html, "cats", wide_rows=False) == (
        ["A", "B"],
        [None] * 4_999 + [["ab", "b"]],
    )


def test_unterminated_tag_consumes_rest_of_page():
    assert find_table(
        "<table class=cats><tr><td>a" + '<a title=">" ' * 100_000, "cats"
    ) == ([], [["a"]])


def test_oversized_character_reference_does_not_break_adjacent_entities():
    cell = f"&amp;&#{'9' * 5_000};&#{'0' * 5_000}241;"
    assert find_table(f"<table class=cats><tr><td>{cell}</td><td>b", "cats")[1] == [
        ["&\ufffdñ", "b"]
    ]


@pytest.mark.parametrize("piece", ["<b></i>", "<tr><td><td></i>"])
def test_parses_unclosed_and_unmatched_tags_in_linear_time(piece):
    def measure_parse_time(size: int) -> float:
        html = "<table class=cats>" + piece * (size // len(piece))
        return min(
            timeit.repeat(
                lambda: find_table(html, "cats", wide_rows=False),
                timer=time.process_time,
                number=1,
            )
        )

    assert measure_parse_time(400_000) < 30 * measure_parse_time(40_000)


@settings(max_examples=3_000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=4),
    st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40),
)
def test_tag_soup_parsing_matches_reference_tree_builder(before, after):
    html = "".join([*before, "<table class=cats><tr>", *after])
    assert find_table(html, "cats") == by_hand.grid(html)
