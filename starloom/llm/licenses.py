"""Licence detection using the Dice coefficient of word bigrams between passages and templates.

A passage with ``p`` distinct bigrams can only reach a Dice coefficient of ``t`` against a template with
``n`` if both ``p`` and their overlap lie between ``n * t / (2 - t)`` and ``n * (2 - t) / t``. These bounds
allow two lossless pruning steps: an overlap filter selects each document's candidate templates
(usually none), and a size filter then selects the candidates to compare with each passage.

A passage is any sequence of consecutive segments (lines or sentences). A single pass covers them all:
distinct bigrams are kept in a move-to-front list, so those of any passage ending at the current segment
form a prefix of the list. Prefixes beyond the size bounds are not needed, so the cost is linear in the
text length, even for repetitive text.

The scan is a single column expression of built-in functions, without a shuffle.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    btrim,
    coalesce,
    concat,
    element_at,
    exists,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.corpus import repartition_if_small
from starloom.llm.expressions import bind
from starloom.llm.license_templates import TEMPLATES

# A version number is one token with any trailing ".0" dropped, so "3" matches "3.0" but "2" does not match "2.1".
_WORD = r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"
# The end of a line or sentence. The match is zero-width, so concatenating the segments restores the text.
_SEGMENT_BOUNDARY = r"(?<=\n|[.!?]\s)"
_TEMPLATE_TYPE = "array<struct<number: int, license: string, bigrams: array<string>, fewest: int, most: int>>"
# The last word and its segment index, recent bigrams with the segment where each last started, and the best matches.
_SCAN_STATE_TYPE = """struct<word: string, piece: int, recent: array<struct<bigram: string, first: int>>,
    best: array<struct<rank: double, license: string, first: int, brevity: int, templates: array<int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``licenses``, an array of ``struct(license, dice, passage)``, replacing any column with that name.

    ``templates`` holds (identifier, text) pairs, each with at least two words of text. A passage is any
    sequence of consecutive lines or sentences in ``text``, and matches only its closest template. A match is
    dropped if another licence matches the document with a higher score and its template contains all of
    the match's shared bigrams. This prevents part of a licence from also being reported as a related licence.

    Each licence is listed once with its best passage, ordered by descending Dice coefficient and then by
    identifier. The array is empty if the text is null or contains no licence.
    """
    if not (0 < threshold <= 1 and templates):
        raise ValueError("A scan needs templates, and a threshold in (0, 1].")
    prepared = _prepare_templates(docs.sparkSession, templates, threshold)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    all_templates = from_json(lit(json.dumps(prepared)), _TEMPLATE_TYPE)
    text = coalesce("text", lit(""))

    def select_candidates(doc_bigrams: Column) -> Column:
        return F.filter(
            all_templates,
            lambda t: (size(doc_bigrams) >= t["fewest"])
            & (_count_shared_bigrams(doc_bigrams, t) >= t["fewest"]),
        )

    def find_matches(candidates: Column) -> Column:
        matches = bind(
            split(text, _SEGMENT_BOUNDARY),
            lambda segments: _format_matches(
                segments, _scan_segments(segments, candidates, threshold)
            ),
        )
        return when(size(candidates) > 0, matches).otherwise(array())

    doc_bigrams = array_distinct(
        F.filter(_bigrams(text), lambda bigram: bigram.isin(vocabulary))
    )
    return repartition_if_small(docs).withColumn(
        "licenses", bind(bind(doc_bigrams, select_candidates), find_matches)
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> list[dict]:
    """Normalise the templates with the same expression as the documents, and compute their size bounds."""
    texts = from_json(lit(json.dumps([text for _, text in templates])), "array<string>")
    bigrams_expr = transform(texts, lambda text: array_distinct(_bigrams(text)))
    (template_bigrams,) = spark.sql("SELECT 1").select(bigrams_expr).first()
    ratio, prepared = threshold / (2 - threshold), []
    for (name, _), bigrams in zip(templates, template_bigrams, strict=True):
        if not bigrams:
            raise ValueError(f"A template of {name} has fewer than two words.")
        bounds = {
            "fewest": math.ceil(len(bigrams) * ratio - 1e-9),
            "most": math.floor(len(bigrams) / ratio + 1e-9),
        }
        prepared.append(
            {"number": len(prepared), "license": name, "bigrams": bigrams} | bounds
        )
    return prepared


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, dropping punctuation and normalising "licence" to "license"."""
    return regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(_WORD), 1
    )


def _bigrams_from_words(words: Column) -> Column:
    return transform(
        F.slice(words, 2, size(words)),
        lambda word, index: concat(words[index], lit(" "), word),
    )


def _bigrams(text: Column) -> Column:
    return bind(_tokenize(text), _bigrams_from_words)


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return size(array_intersect(bigrams, template["bigrams"]))


def _scan_segments(segments: Column, candidates: Column, threshold: float) -> Column:
    """Scan all passages in ``segments`` and return the best match per ``templates`` list, highest score first."""
    # Keep one bigram beyond the largest size bound to distinguish oversized passages from those at the limit.
    capacity = array_max(candidates["most"]) + 1

    def build_state(
        last_word: Column, segment_index: Column, recent: Column, best_matches: Column
    ) -> Column:
        return struct(
            last_word.alias("word"),
            segment_index.alias("piece"),
            recent.alias("recent"),
            best_matches.alias("best"),
        )

    def process_segment(state: Column, segment: Column) -> Column:
        def update_state(recent: Column) -> Column:
            matches = _matches_ending_at(
                segment["place"], recent, candidates, threshold
            )
            best_matches = _best_match_by("templates", concat(state["best"], matches))
            return build_state(
                element_at(segment["words"], -1), segment["place"], recent, best_matches
            )

        return when(
            size(segment["words"]) > 0,
            bind(_update_recent_bigrams(state, segment, capacity), update_state),
        ).otherwise(state)

    indexed_segments = transform(
        segments,
        lambda segment, index: struct(
            _tokenize(segment).alias("words"), index.alias("place")
        ),
    )
    return aggregate(
        indexed_segments,
        build_state(lit(None), lit(0), array(), array()).cast(_SCAN_STATE_TYPE),
        process_segment,
    )["best"]


def _update_recent_bigrams(state: Column, segment: Column, capacity: Column) -> Column:
    """Move the bigram spanning the segment's start, then the segment's own bigrams, to the front of the recent list."""

    def move_to_front(bigrams: Column, start_index: Column, recent: Column) -> Column:
        def prepend(new_bigrams: Column) -> Column:
            entries = transform(
                new_bigrams,
                lambda bigram: struct(
                    bigram.alias("bigram"), start_index.alias("first")
                ),
            )
            return concat(
                entries,
                F.filter(
                    recent, lambda entry: ~array_contains(new_bigrams, entry["bigram"])
                ),
            )

        return bind(bigrams, prepend)

    boundary_bigram = array_compact(
        array(concat(state["word"], lit(" "), segment["words"][0]))
    )
    segment_bigrams = F.slice(
        array_distinct(_bigrams_from_words(segment["words"])), 1, capacity
    )
    return F.slice(
        move_to_front(
            segment_bigrams,
            segment["place"],
            move_to_front(boundary_bigram, state["piece"], state["recent"]),
        ),
        1,
        capacity,
    )


def _matches_ending_at(
    end_index: Column, recent: Column, candidates: Column, threshold: float
) -> Column:
    """Return the matches for passages whose last segment is at ``end_index``."""

    def has_min_overlap(template: Column) -> Column:
        return (
            _count_shared_bigrams(
                F.slice(recent, 1, template["most"])["bigram"], template
            )
            >= template["fewest"]
        )

    def find_matches(viable_templates: Column) -> Column:
        def match_prefix(entry: Column, index: Column) -> Column:
            at_segment_boundary = ~entry["first"].eqNullSafe(
                get(recent, index + 1)["first"]
            )
            bigrams = F.slice(recent, 1, index + 1)["bigram"]
            return when(
                at_segment_boundary,
                _find_closest_template(
                    bigrams,
                    entry["first"],
                    end_index,
                    viable_templates,
                    candidates,
                    threshold,
                ),
            )

        return when(
            size(viable_templates) > 0, array_compact(transform(recent, match_prefix))
        ).otherwise(array())

    return bind(F.filter(candidates, has_min_overlap), find_matches)


def _find_closest_template(
    passage_bigrams: Column,
    start_index: Column,
    end_index: Column,
    viable_templates: Column,
    candidates: Column,
    threshold: float,
) -> Column:
    """Return ``struct(rank, license, first, brevity, templates)`` for the best match in ``viable_templates``, or null.

    ``rank`` is the negated Dice coefficient and ``brevity`` the negated segment count, so that the
    highest-scoring, longest passage sorts first. ``templates`` holds the matched template's index, followed
    by the indices of ``candidates`` for other licences that contain all the shared bigrams.
    """

    def match_passage(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            dice = (
                2
                * _count_shared_bigrams(bigrams, template)
                / (size(bigrams) + size(template["bigrams"]))
            )
            return struct(
                (-dice).alias("rank"),
                template["license"].alias("license"),
                template.alias("template"),
            )

        def build_match(best: Column) -> Column:
            def find_superset_templates(shared_bigrams: Column) -> Column:
                other_templates = F.filter(
                    candidates, lambda template: template["license"] != best["license"]
                )
                return F.filter(
                    other_templates,
                    lambda template: _count_shared_bigrams(shared_bigrams, template)
                    == size(shared_bigrams),
                )["number"]

            best_template = best["template"]
            templates = array_prepend(
                bind(
                    array_intersect(bigrams, best_template["bigrams"]),
                    find_superset_templates,
                ),
                best_template["number"],
            )
            fields = {
                "rank": best["rank"],
                "license": best["license"],
                "first": start_index,
                "brevity": start_index - end_index - 1,
            }
            match = struct(
                *[value.alias(name) for name, value in fields.items()],
                templates.alias("templates"),
            )
            return when(-best["rank"] >= threshold, match)

        size_filtered = F.filter(
            viable_templates,
            lambda template: size(bigrams).between(
                template["fewest"], template["most"]
            ),
        )
        return bind(array_min(transform(size_filtered, score_template)), build_match)

    return bind(passage_bigrams, match_passage)


def _best_match_by(field: str, matches: Column) -> Column:
    def deduplicate(sorted_matches: Column) -> Column:
        def get_first_match(key: Column) -> Column:
            return element_at(
                sorted_matches, array_position(sorted_matches[field], key).cast("int")
            )

        return transform(array_distinct(sorted_matches[field]), get_first_match)

    return bind(sort_array(matches), deduplicate)


def _format_matches(segments: Column, matches: Column) -> Column:
    def format_match(match: Column) -> Column:
        passage_segments = F.slice(segments, match["first"] + 1, -match["brevity"])
        passage = btrim(array_join(passage_segments, ""), lit(" \t\r\n")).alias(
            "passage"
        )
        return struct(
            match["license"].alias("license"), (-match["rank"]).alias("dice"), passage
        )

    def is_not_subsumed(match: Column) -> Column:
        better_matches = F.filter(
            matches,
            lambda other: (other.rank < match.rank) & (other.license != match.license),
        )
        return ~exists(
            better_matches,
            lambda other: array_contains(match["templates"], other["templates"][0]),
        )

    return transform(
        _best_match_by("license", F.filter(matches, is_not_subsumed)), format_match
    )
