"""Detect credentials, and distinguish live ones from examples by their prevalence across the corpus.

Regex rules extract candidates. Their values are hashed, and the distinct repositories and owners are
counted for each hash. A value found under many unrelated owners is assumed to be copied from
documentation; a random-looking value with a single owner is probably live.

Only built-in Spark functions are used. Only offsets and hashes of candidates are shuffled or
stored, never their values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from starloom.llm.corpus import document_key, keyed_rows, repartition_if_small
from starloom.llm.expressions import bind
from starloom.operators.joins import skew_join
from starloom.session import stage


@dataclass(frozen=True)
class Rule:
    """A detection rule. A match is a candidate if capture group ``value`` has at least ``shortest`` characters.

    Candidates from a ``sure`` rule are always reported. ``declared`` means that the surrounding syntax
    identifies the value as a credential, even if the value is weak.
    """

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1
    sure: bool = False
    declared: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        shortest=6,
        sure=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", sure=True),
    Rule("hex", r"[0-9a-f]{24,}", sure=True),
    Rule("login", r"://[^\s:/@]{1,64}:([^\s:/@]{6,256})@", value=1, declared=True),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{1,40}-----",
        value=1,
        declared=True,
    ),
    Rule("opaque", r"[A-Za-z0-9+_-]{24,}={0,2}"),
)
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx|123456|abcdef"


@dataclass(frozen=True)
class SecretScanner:
    """Scans ``text`` for secrets. ``repository`` and ``owner`` name the columns that identify a document's origin.

    A candidate's verdict is the first of these that applies:

    - ``example``: the value occurs in at least ``example_repositories`` repositories and under at least
      ``example_owners`` owners;
    - ``weak``: the value looks like a word or a placeholder;
    - ``shared``: the value occurs under more than one owner;
    - ``live``.

    A null repository or owner counts as one distinct value, and duplicate rows are counted once. Null
    text has no findings. Offsets are zero-based code point positions with an exclusive end.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, findings)`` for every row, with findings sorted by start offset, then by ``RULES`` order.

        Each finding is ``struct(kind, start, end, verdict, value_sha256, repositories, owners)``. Each rule
        yields its leftmost non-overlapping matches. A match of a rule that is not ``sure`` is reported only
        if it is live or shared, or weak but ``declared``, and no earlier finding covers it.
        """
        fields = (
            "kind",
            "start",
            "end",
            "verdict",
            "value_sha256",
            "repositories",
            "owners",
        )
        sorted_findings = sort_array(
            collect_list(struct("start", "rule", struct(*fields).alias("finding")))
        )
        doc_findings = stage(
            self._judged(docs)
            .groupBy("key")
            .agg(sorted_findings["finding"].alias("findings"))
        )
        joined = docs.select(document_key()).join(doc_findings, "key", "left")
        return joined.select(
            "key.doc_id", coalesce("findings", array()).alias("findings")
        )

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace the value of every non-example finding with ``mask``, preserving all rows and columns."""
        preceding_window = (
            Window.partitionBy("key")
            .orderBy("value_start", "rule")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        secrets = self._judged(docs).filter("verdict != 'example'")
        secrets = secrets.withColumn(
            "covered", coalesce(F.max("value_end").over(preceding_window), lit(0))
        )
        gap = when(
            col("value_start") >= col("covered"), struct("covered", "value_start")
        )
        gaps = sort_array(collect_list(gap)).alias("gaps")
        unmasked_spans = secrets.groupBy("key").agg(
            gaps, F.max("value_end").alias("rest")
        )

        # Slice bytes by offset, because slicing a string rescans it from the start on every call.
        def apply_mask(utf8: Column) -> Column:
            parts = transform(
                "gaps",
                lambda gap: substr(
                    utf8, gap.covered + 1, gap.value_start - gap.covered
                ),
            )
            return array_join(
                array_append(parts, substr(utf8, col("rest") + 1)).cast(
                    "array<string>"
                ),
                mask,
            )

        redacted_text = when(col("gaps").isNull(), col("row.text")).otherwise(
            bind(encode("row.text", "UTF-8"), apply_mask)
        )
        joined = keyed_rows(docs).join(stage(unmasked_spans), "key", "left")
        return joined.select(
            col("row").withField("text", redacted_text).alias("row")
        ).select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        """Return the reportable findings with their verdicts, deduplicated per document key."""
        keyed_docs = docs.select(
            document_key(),
            "text",
            docs[self.repository].alias("repository"),
            docs[self.owner].alias("owner"),
        )
        candidates = stage(_find_candidates(repartition_if_small(keyed_docs)))
        # Each level is pre-aggregated before its shuffle, so a value found in every repository does not cause skew.
        repos_by_owner = (
            candidates.select("value_sha256", "owner", "repository")
            .distinct()
            .groupBy("value_sha256", "owner")
        )
        prevalence = (
            repos_by_owner.count()
            .groupBy("value_sha256")
            .agg(F.sum("count"), count("*"))
        )
        with_counts = skew_join(
            candidates.drop("owner", "repository"),
            stage(prevalence.toDF("value_sha256", "repositories", "owners")),
            "value_sha256",
        )
        is_example = (col("repositories") >= self.example_repositories) & (
            col("owners") >= self.example_owners
        )
        verdict = (
            when(is_example, "example")
            .when(~col("random"), "weak")
            .when(col("owners") > 1, "shared")
        )
        is_declared = col("kind").isin([rule.kind for rule in RULES if rule.declared])
        is_reportable = col("sure") | (
            (col("verdict") != "example") & (col("random") | is_declared)
        )
        classified = with_counts.withColumn(
            "verdict", verdict.otherwise("live")
        ).filter(is_reportable)
        preceding_window = (
            Window.partitionBy("key")
            .orderBy("start", "rule")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # A finding does not cover matches that precede its value, such as a token used as a login's username.
        is_contained = col("end") <= F.max("end").over(preceding_window)
        is_covered = is_contained & (
            col("value_end") > F.max("value_start").over(preceding_window)
        )
        return (
            classified.distinct()
            .withColumn("covered", is_covered)
            .filter("sure OR covered IS NOT TRUE")
            .drop("covered")
        )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return a row per match, repository and owner, with code point offsets and the value's hash and byte offsets."""
    key_columns = ["key", "repository", "owner"]
    matches = docs.select(
        *key_columns,
        inline(concat(*[_extract_rule_matches(i) for i in range(len(RULES))])),
    )
    # Spark's regex extraction returns no offsets, so derive them from a running sum of match and gap lengths.
    running_window = Window.partitionBy(*key_columns, "rule").orderBy("place")
    end_offsets = {
        "end": F.sum(col("gap") + col("length")),
        "end_byte": F.sum("bytes_with_gap"),
    }
    with_offsets = matches.distinct().withColumns(
        {
            name: total.over(running_window).cast("int")
            for name, total in end_offsets.items()
        }
    )
    return with_offsets.filter("long_enough").select(
        *key_columns,
        *("rule", "kind", "sure", "value_sha256", "random", "end"),
        expr("end - length").alias("start"),
        expr("end_byte - bytes_after_value - value_bytes").alias("value_start"),
        expr("end_byte - bytes_after_value").alias("value_end"),
    )


def _extract_rule_matches(rule_idx: int) -> Column:
    """Return a struct for each match of one rule in ``text``, including the length of the preceding gap."""
    rule = RULES[rule_idx]

    def build_match_struct(match: Column, pos: Column, gap: Column) -> Column:
        return bind(
            regexp_extract(match, rule.pattern, rule.value),
            lambda value: struct(
                lit(rule_idx).alias("rule"),
                lit(rule.kind).alias("kind"),
                lit(rule.sure).alias("sure"),
                pos.alias("place"),
                length(gap).alias("gap"),
                length(match).alias("length"),
                (octet_length(gap) + octet_length(match)).alias("bytes_with_gap"),
                octet_length(value).alias("value_bytes"),
                octet_length(
                    call_function("substring_index", match, value, lit(-1))
                ).alias("bytes_after_value"),
                (length(value) >= rule.shortest).alias("long_enough"),
                sha2(value, 256).alias("value_sha256"),
                _looks_random(value).alias("random"),
            ),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split("text", rule.pattern))
        return bind(
            gaps,
            lambda gaps: transform(
                matches, lambda match, pos: build_match_struct(match, pos, gaps[pos])
            ),
        )

    return bind(
        coalesce(regexp_extract_all("text", lit(rule.pattern), 0), array()),
        build_match_array,
    )


def _looks_random(value: Column) -> Column:
    """Check whether a value looks randomly generated rather than like a word or placeholder.

    Generated values contain digits and switch often between uppercase letters, lowercase letters and digits.
    """
    num_runs = regexp_count(value, lit("[A-Z][a-z]+|[a-z]+|[A-Z]+|[0-9]+"))
    return (
        value.rlike("[0-9]")
        & (num_runs * 4 >= length(value))
        & ~value.rlike(_PLACEHOLDER)
    )
