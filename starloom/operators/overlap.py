"""An exact set-overlap join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.operators.joins import skew_join
from starloom.session import stage, shuffle_partition_count

SETS_PER_BLOCK = 256


def find_overlapping_sets(
    memberships: DataFrame,
    set_col: str,
    member_col: str,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``(set_a, set_b, shared, size_a, size_b)`` for set pairs sharing two or more members, ``set_a < set_b``.

    ``memberships`` must contain distinct, non-null (set, member) pairs.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each set's prefix excludes its most frequent
    member, the one in the most sets. Sets that share two members still share a prefix member, so no
    pair is missed, while a member of nearly every set, such as a bot, generates no candidates.
    Excluded members add at most one to a pair's overlap, which a final lookup accounts for.
    """
    sets = stage(
        memberships.select(col(set_col).alias("set"), col(member_col).alias("member"))
    )
    with_degree = stage(
        skew_join(
            sets, sets.groupBy("member").agg(count("*").alias("degree")), "member"
        )
    )
    set_stats = stage(
        with_degree.groupBy("set").agg(
            count("*").alias("size"), F.max(struct("degree", "member")).alias("busiest")
        )
    )
    excluded_members = set_stats.select("set", col("busiest.member").alias("held_back"))
    prefixes = skew_join(
        with_degree.filter("degree > 1"), excluded_members, "set"
    ).filter("member != held_back")

    candidates = _generate_candidate_pairs(
        prefixes.select("set", "member", "degree"), block_size
    )
    pairs = candidates.groupBy("set_a", "set_b").agg(count("*").alias("meetings"))
    for side in "ab":
        side_stats = set_stats.toDF(f"set_{side}", f"size_{side}", f"busiest_{side}")
        pairs = skew_join(pairs, side_stats, f"set_{side}", costly_left=True)
    # Each excluded member is the most frequent in its set, so only the less frequent of the two can be in both.
    probe = when(
        col("busiest_a") <= col("busiest_b"),
        struct(col("set_b").alias("set"), "busiest_a.member"),
    ).otherwise(struct(col("set_a").alias("set"), "busiest_b.member"))
    probes = pairs.withColumn("probe", probe).select(
        "set_a", "set_b", "meetings", "size_a", "size_b", "probe.*"
    )
    probed = skew_join(
        probes,
        sets.withColumn("also_shared", lit(1)),
        ["set", "member"],
        "left",
        costly_left=True,
    )
    overlap = col("meetings") + coalesce("also_shared", lit(0))
    return probed.select(
        "set_a", "set_b", overlap.alias("shared"), "size_a", "size_b"
    ).filter("shared > 1")


def _generate_candidate_pairs(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Return one ``(set_a, set_b)`` row for each prefix member the two sets share.

    A member's sets are hashed into blocks of about ``block_size``, and each pair of blocks is compared
    independently. Blocks are joined by index, so no step collects all of a hot member's sets in one task.
    """
    num_partitions = shuffle_partition_count(prefixes.sparkSession)
    with_block_count = prefixes.withColumn("blocks", ceil(col("degree") / block_size))
    grouped = with_block_count.groupBy(
        "member", pmod(xxhash64("set"), "blocks").alias("block"), "blocks"
    )
    blocks = stage(grouped.agg(collect_list("set").alias("sets")))
    paired_block_id = explode(sequence("block_x", col("blocks") - 1))
    block_pairs = (
        blocks.toDF("member", "block_x", "blocks", "sets_x")
        .repartition(num_partitions, "member", "block_x")
        .withColumn("block_y", paired_block_id)
        .join(
            blocks.drop("blocks").toDF("member", "block_y", "sets_y"),
            ["member", "block_y"],
        )
        .repartition(num_partitions, "member", "block_x", "block_y")
    )
    return (
        block_pairs.select(
            (col("block_x") < col("block_y")).alias("apart"),
            explode("sets_x").alias("x"),
            "sets_y",
        )
        .select("apart", "x", explode("sets_y").alias("y"))
        .filter("apart OR x < y")
        .select(least("x", "y").alias("set_a"), greatest("x", "y").alias("set_b"))
    )
