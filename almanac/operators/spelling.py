"""An exact edit-distance join that avoids a cross join.

If a known string is split into ``max_edits + 1`` segments, every string within ``max_edits`` of it contains
at least one segment unchanged, at nearly the same offset (Li et al., "Pass-Join", 2011). Strings are therefore
compared only within buckets that share a segment, and the number of keys per string is independent of its length.

A very frequent segment, such as a common prefix, would create a skewed bucket with quadratic cost. Those strings
are joined on their deletion variants instead: two strings within ``k`` edits become equal after at most ``k``
deletions from each, and only similar strings do. Each bucket uses whichever strategy is cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.frames import repartition_across_cores
from almanac.operators.lookup import skew_safe_join
from almanac.scratch import materialize

# Cost of generating and shuffling one deletion variant, measured in direct comparisons.
VARIANT_COST = 1

# Buckets with more comparisons than this are salted to spread the work across tasks.
COMPARISONS_PER_LANE = 50_000


def find_fuzzy_matches(
    unknown: DataFrame, known: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return all pairs within ``max_edits`` insertions, deletions and substitutions of code points.

    Each input must have a single column of distinct, non-null strings. The result has the columns ``unknown``,
    ``known`` and ``distance``.
    """
    segments = _pieces(unknown, max_edits, is_known=False).unionByName(
        _pieces(known, max_edits, is_known=True)
    )
    shared_segments = materialize(
        skew_safe_join(
            segments, _shared_bucket_stats(segments, max_edits), ["bucket"], "inner"
        )
    )
    skewed_texts = (
        shared_segments.where("is_crowded").select("is_known", "text").distinct()
    )
    join_keys = _salt_buckets(shared_segments.where("NOT is_crowded")).unionByName(
        _deletion_variants(skewed_texts, max_edits)
    )

    unknown_keys = repartition_across_cores(
        join_keys.where("NOT is_known").selectExpr("bucket", "text AS unknown"),
        "bucket",
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by variants, so it might broadcast.
    known_keys = (
        join_keys.where("is_known").selectExpr("bucket", "text AS known").hint("merge")
    )
    candidate_pairs = unknown_keys.join(known_keys, "bucket")
    distance = F.levenshtein("unknown", "known", max_edits).alias("distance")
    return (
        candidate_pairs.select("unknown", "known", distance)
        .where("distance >= 0")
        .distinct()
    )


def _shared_bucket_stats(segments: DataFrame, max_edits: int) -> DataFrame:
    """For each bucket present on both sides, count ``comparisons`` and flag whether deletion variants are cheaper."""
    variants_per_text = (
        f"pow(max(length(text)) + 1, {max_edits}) / factorial({max_edits})"
    )
    return (
        segments.groupBy("bucket")
        .agg(
            F.expr(
                "double(count_if(is_known)) * count_if(NOT is_known) AS comparisons"
            ),
            F.expr(f"count(*) * {variants_per_text} AS variants"),
        )
        .where("comparisons > 0")
        .selectExpr(
            "bucket",
            "comparisons",
            f"comparisons > variants * {VARIANT_COST} AS is_crowded",
        )
    )


def _salt_buckets(segments: DataFrame) -> DataFrame:
    """Salt the buckets: each unknown string gets one salt value, and known strings are replicated to all of them."""
    num_salts = f"ceil(comparisons / {COMPARISONS_PER_LANE})"
    salt_values = f"if(is_known, sequence(0, {num_salts} - 1), array(pmod(xxhash64(text), {num_salts})))"
    salted = segments.selectExpr("*", f"explode({salt_values}) AS lane")
    return salted.selectExpr("is_known", "text", "xxhash64(bucket, lane) AS bucket")


def _pieces(texts: DataFrame, max_edits: int, is_known: bool) -> DataFrame:
    """Bucket known strings by each of their segments, and unknown strings by each segment they might contain.

    An unknown string may be ``growth`` characters longer than its match, with the segment offset by ``shift``.
    That requires ``|shift|`` edits before the segment and ``|growth - shift|`` after it.
    """
    num_segments = max_edits + 1
    offsets = range(1) if is_known else range(-max_edits, max_edits + 1)
    alignments = ", ".join(
        f"struct({segment} AS piece, {length_diff} AS growth, {shift} AS shift)"
        for segment in range(num_segments)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) + abs(length_diff - shift) <= max_edits
    )
    segment_bounds = (
        texts.toDF("text")
        .selectExpr("text", "length(text) AS own_size", f"inline(array({alignments}))")
        .selectExpr("*", "bigint(own_size) - growth AS size")
        .selectExpr(
            "*",
            f"size * piece div {num_segments} + shift AS head",
            f"size * (piece + 1) div {num_segments} + shift AS tail",
        )
        .where("size >= 0 AND head >= 0 AND tail <= own_size")
    )
    bucket_expr = "xxhash64(size, piece, substring(text, int(head + 1), int(tail - head))) AS bucket"
    return segment_bounds.selectExpr(f"{is_known} AS is_known", "text", bucket_expr)


def _deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Bucket strings by every variant obtained by deleting up to ``max_edits`` characters.

    Characters are deleted from right to left so each set of positions is generated once; position 0 means no deletion.
    """
    variants = repartition_across_cores(texts, "text").selectExpr(
        "*", "text AS variant", "length(text) + 1 AS place"
    )
    for _ in range(max_edits):
        variants = variants.withColumn(
            "place", F.expr("explode(sequence(0, greatest(place - 1, 0)))")
        ).withColumn(
            "variant", F.expr("if(place = 0, variant, overlay(variant, '', place, 1))")
        )
    return variants.selectExpr(
        "is_known", "text", "xxhash64(variant) AS bucket"
    ).distinct()
