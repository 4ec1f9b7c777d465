"""Tests for the license scan against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from functools import cache

import pytest

from starloom.llm.jobs import license_report
from starloom.llm.license_templates import FULL_TEXTS, TEMPLATES
from starloom.llm.licenses import scan_licenses
from tests import datasets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose

pytestmark = pytest.mark.usefixtures("no_python_tasks")


@cache
def bigrams(text: str) -> frozenset:
    words = re.findall(
        r"([^\W\d_]+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?",
        text.lower().replace("licenc", "licens"),
    )
    return frozenset(zip(words, words[1:], strict=False))


def reference_scan(text: str, threshold: float) -> list[tuple[str, float]]:
    segments = re.split(r"\n|(?<=[.!?])\s+", text)
    passages = set()
    known_bigrams = frozenset().union(
        *[bigrams(template) for _, template in TEMPLATES]
    ) & bigrams(text)
    for first in range(len(segments)):
        for last in range(first, len(segments)):
            passage = bigrams("\n".join(segments[first : last + 1]))
            # Even a template with all known bigrams would score below the threshold for this passage and longer ones.
            if 2 * len(known_bigrams) < threshold * len(passage):
                break
            passages.add(passage)
    templates = [(name, bigrams(template)) for name, template in TEMPLATES]
    matches = []
    for passage in passages:
        scored = [
            (
                -2 * len(passage & template) / (len(passage) + len(template)),
                name,
                template,
            )
            for name, template in templates
        ]
        neg_dice, name, template = min(scored, key=lambda match: match[:2])
        if -neg_dice >= threshold:
            matches.append((neg_dice, name, template, passage & template))
    best_scores = {}
    for neg_dice, name, _, shared in sorted(matches, key=lambda match: match[:2]):
        if not any(
            other_neg_dice < neg_dice and other_name != name and shared <= template
            for other_neg_dice, other_name, template, _ in matches
        ):
            best_scores.setdefault(name, -neg_dice)
    return list(best_scores.items())


def scan(spark, texts, **options) -> list[list[tuple[str, float]]]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **options).select(
        "doc_id", "licenses"
    )
    return [
        [(match["license"], match["dice"]) for match in matches]
        for _, matches in sorted(collect_rows(scanned_df))
    ]


def test_distinguishes_each_embedded_template_from_similar_licenses(spark):
    texts = [f"{prose(1)}\n\n{text}\n\n{prose(2)}" for _, text in TEMPLATES]
    assert [matches[0] for matches in scan(spark, texts)] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize(
    ("width", "joint"), [(10_000, "\n"), (10_000, " "), (72, "\n"), (40, "\n")]
)
def test_detects_full_licenses_in_long_texts_without_blank_lines(spark, width, joint):
    filler = joint.join(f"{prose(line)}." for line in range(60))
    wrapped_texts = {
        name: joint.join(
            textwrap.fill(part, width, break_long_words=False)
            for part in text.split("\n\n")
        )
        for name, text in FULL_TEXTS.items()
    }
    docs = documents(
        spark,
        enumerate(
            joint.join([filler, text, filler]) for text in wrapped_texts.values()
        ),
    )
    actual = [
        [tuple(match) for match in row.licenses]
        for row in sorted(scan_licenses(docs).collect())
    ]
    assert actual == [[(name, 1.0, text)] for name, text in wrapped_texts.items()]


def test_detects_both_similar_licenses_in_one_document(spark):
    pairs = [
        ("GPL-3.0", "GPL-2.0"),
        ("AGPL-3.0", "GPL-3.0"),
        ("BSD-3-Clause", "BSD-2-Clause"),
    ]
    # Deliberately alter the second license in each pair so that it scores lower than the first.
    texts = [
        f"{FULL_TEXTS[a]}\n{prose(1)}\n{FULL_TEXTS[b].replace('PURPOSE', 'AIM')}"
        for a, b in pairs
    ]
    actual = scan(spark, [textwrap.fill(text, 40) for text in texts])
    assert [tuple(name for name, _ in matches) for matches in actual] == pairs


def test_matches_passage_spanning_many_repeated_lines(spark):
    text = (
        "other words\n"
        + "one two three\n"
        + "free\n" * 20_000
        + "four five six\n"
        + "other words"
    )
    assert scan(
        spark, [text], templates=[("a", "one two three free free four five six")]
    ) == [[("a", 1.0)]]


def test_ignores_line_wrapping_comment_markers_case_and_spelling_variants(spark):
    header = "\n#\n".join(
        textwrap.indent(textwrap.fill(part, 50), "# ")
        for part in FULL_TEXTS["MIT"].split("\n\n")
    )
    cases = {
        f"{header}\n\nprint(1)": ["MIT"],
        f"{prose(1)}. RELEASED under the mit\nLicence! {prose(2)}": ["MIT"],
        "Licensed under the GNU General Public License version 3.0": ["GPL-3.0"],
        "All rights reserved.\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Her driving license was released under the name of MIT. All the rights are reserved": [],
    }
    assert [[name for name, _ in matches] for matches in scan(spark, cases)] == list(
        cases.values()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(4)

    def corrupt_text(text: str) -> str:
        # Deliberately corrupt the text so that scores fall on both sides of the threshold.
        words = text.split(" ")
        sampled_words = [
            word
            for word in words[: rng.randint(len(words) // 2, len(words) + 3)]
            if rng.random() < 0.95
        ]
        return f"{prose(1)}\n\n{' '.join(sampled_words)} {prose(rng.random(), rng.randint(0, len(words) // 2))}"

    texts = [
        corrupt_text(text) for _, text in [*TEMPLATES, *list(FULL_TEXTS.items()) * 4]
    ]
    expected = [reference_scan(text, threshold) for text in texts]
    assert scan(spark, texts, threshold=threshold) == expected
    assert 0 < sum(map(bool, expected)) < len(texts)


def test_custom_template_tie_breaking_and_validation(spark):
    assert scan(
        spark,
        ["free for all"],
        templates=[("b", "free for all"), ("a", "Free for all.")],
    ) == [[("a", 1.0)]]
    with pytest.raises(ValueError, match="fewer than two words"):
        scan(spark, ["free"], templates=[("a", "free")])


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    append_notice_expr = "text || if(doc_id = 9, '\\nAll rights reserved', '') AS text"
    docs = make_edge_case_documents(spark).selectExpr(
        "* EXCEPT (text)", append_notice_expr
    )
    expected = [
        (row[0], ["LicenseRef-All-Rights-Reserved"] * (row[0] == 9))
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(scan_licenses(docs).select("doc_id", "licenses.license"), expected)
    assert scan(spark, []) == []


def test_matches_reference_scan_on_sample_data(spark, data_dir):
    docs = datasets.read(f"{data_dir}/sf0.001", "documents")
    expected = [
        (doc["doc_id"], [name for name, _ in reference_scan(doc["text"], 0.8)])
        for doc in docs
    ]
    assert_same_rows(
        license_report(spark, f"{data_dir}/sf0.001").select("doc_id", "all_licenses"),
        expected,
    )
    assert any(names for _, names in expected)
