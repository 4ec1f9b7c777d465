"""Tests for classifying the texts in a candidate group without pairwise comparison."""

import pytest

from starloom.llm.cores import CORE, FRINGE, LONER, CoreSearch
from tests.compare import assert_same_rows
from tests.llm.texts import make_dataframe


def words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


@pytest.mark.parametrize(
    ("every_pair", "at_threshold"), [(True, FRINGE), (False, CORE)]
)
def test_text_is_isolated_only_if_it_cannot_match_in_any_group(
    spark, every_pair, at_threshold
):
    template = words("form", 84)
    other_template = words("other", 84)
    # Each case is (group ID, text, whether it contributes to the pivot, expected classification).
    cases = [
        (1, template, True, CORE),
        (1, f"{template} {words('a', 20)}", False, at_threshold),
        (1, f"{template} {words('b', 21)}", False, LONER),
        (1, f"{template} {words('c', 60)}", False, FRINGE),
        (2, f"{template} {words('c', 61)}", False, FRINGE),
        (2, other_template, True, CORE),
        (1, f"{other_template} postscript", False, FRINGE),
    ]
    rows = [
        (group_id, node, 1, text, votes)
        for node, (group_id, text, votes, _) in enumerate(cases)
    ]
    groups_df = make_dataframe(
        spark,
        rows,
        "home bigint, node bigint, copies bigint, text string, votes boolean",
    )
    classified_df = CoreSearch(ngram=5, threshold=0.8, every_pair=every_pair).standings(
        groups_df
    )
    assert_same_rows(
        classified_df.select("node", "standing"),
        [(node, row[-1]) for node, row in enumerate(cases)],
    )
