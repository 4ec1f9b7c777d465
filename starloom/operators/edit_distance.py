"""An exact string similarity join for small Levenshtein distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    md5,
    overlay,
    sequence,
    unhex,
    xxhash64,
)

from starloom.operators.joins import skew_join
from starloom.session import repartition_if_small, stage


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(left, right, distance)`` for all pairs within ``max_distance``, given two columns of distinct strings.

    Uses the symmetric delete algorithm: strings within ``max_distance`` edits become equal after at most
    that many code points are deleted from each. Joining on the hashes of these deletion variants finds
    every pair while comparing only near matches. A string of ``n`` code points has about
    ``n ** max_distance`` variants, so this is intended for distances of one or two.
    """
    if max_distance < 0:
        raise ValueError("The distance must not be negative.")
    sides = {"left": left.toDF("left"), "right": right.toDF("right")}
    texts = {
        side: stage(df.withColumn(f"{side}_id", unhex(md5(side))))
        for side, df in sides.items()
    }
    # Skip strings too long to match anything on the other side, as their variants are expensive to generate.
    max_length = (
        min(df.agg(F.max(length(side))).first()[0] or 0 for side, df in texts.items())
        + max_distance
    )
    keys = [
        _deletion_variants(df.filter(length(side) <= max_length), side, max_distance)
        for side, df in texts.items()
    ]

    pairs = (
        skew_join(*map(stage, keys), "shortened", right_repeats=True)
        .drop("shortened")
        .distinct()
    )
    for side, df in texts.items():
        pairs = skew_join(pairs, df, f"{side}_id", costly_left=True)
    distance = levenshtein("left", "right", max_distance).alias("distance")
    return pairs.select("left", "right", distance).filter("distance >= 0")


def _deletion_variants(texts: DataFrame, side: str, max_deletions: int) -> DataFrame:
    """Return the distinct hashes of each string's variants with up to ``max_deletions`` code points removed.

    Deletions run left to right so each set of positions is generated once. Deleting past the end is a no-op.
    """
    variants = repartition_if_small(texts).select(
        f"{side}_id", col(side).alias("text"), lit(1).alias("at")
    )
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "at", explode(sequence("at", length("text") + 1))
        )
        variants = variants.withColumn("text", overlay("text", lit(""), "at", lit(1)))
    return variants.select(f"{side}_id", xxhash64("text").alias("shortened")).distinct()
