"""An exact edit-distance join that uses signature-based blocking to limit comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    substring,
    when,
    xxhash64,
)

from watchglass.functions.arrays import prevent_inlining
from watchglass.operators.skew import compute_salt_count, salted_join
from watchglass.scratch import materialize
from watchglass.session import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
# The number of deletion variants is quadratic in name length. Longer names use segment signatures
# instead: 15 to 45 per probe regardless of length, and about eight times as many per target.
LONG_NAME_LENGTH = 8
# Approximate segment length, chosen so that a signature stays selective with two segments removed.
SEGMENT_LENGTH = 3
MIN_SEGMENTS = 6
MAX_SEGMENTS = 10


def fuzzy_join_names(
    probes: DataFrame, probe_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Return all row pairs whose non-empty names are at most two edits apart, with their ``distance``.

    Matching names become equal after deleting at most two characters from each. Also, all but two
    segments of one appear unchanged in the other, in order and shifted by at most two positions. Short
    probes are matched using the first property and long ones using the second, so no pair is missed.
    Probes generate fewer signatures, so pass the larger table as ``probes``.
    """
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    probes = materialize(probes.where(col(probe_col) != ""))
    targets = targets.where(col(target_col) != "")
    probe_sigs = _generate_signatures(
        probes.repartition(num_partitions, probe_col), probe_col, slack=0
    )
    target_sigs = _generate_signatures(
        targets.repartition(num_partitions, target_col),
        target_col,
        slack=MAX_EDIT_DISTANCE,
    )
    # Force a sort-merge join, because Spark underestimates exploded rows and might broadcast them.
    # Names with a common prefix share signatures, so salt the hot ones.
    candidates = salted_join(
        probe_sigs.hint("merge"),
        target_sigs,
        ["signature"],
        compute_salt_count(probe_sigs, ["signature"]),
    ).drop("signature")
    # Compute the distance in the join stage, so that only true matches are shuffled again.
    scored = candidates.withColumn(
        "distance",
        prevent_inlining(levenshtein(probe_col, target_col, MAX_EDIT_DISTANCE)),
    )
    return scored.where(col("distance") >= 0).distinct()


def _generate_signatures(rows: DataFrame, name_col: str, slack: int) -> DataFrame:
    """Generate signatures for matching a name to probes whose length is within ``slack`` of its own."""
    length = F.length(name_col)
    variants = _generate_deletion_variants(
        rows.where(length <= LONG_NAME_LENGTH + slack), name_col
    )
    return variants.unionByName(
        _generate_segment_signatures(
            rows.where(length > LONG_NAME_LENGTH - slack), name_col, slack
        )
    )


def _generate_deletion_variants(rows: DataFrame, name_col: str) -> DataFrame:
    # Deleting at the position just past the end leaves the name unchanged.
    def explode_positions(start: Column, text_col: str) -> Column:
        return explode(sequence(start, F.length(text_col) + 1))

    return (
        rows.withColumn("first", explode_positions(lit(1), name_col))
        .withColumn("shorter", overlay(name_col, lit(""), "first", 1))
        .withColumn("second", explode_positions(col("first"), "shorter"))
        .select(
            *rows.columns,
            xxhash64(overlay("shorter", lit(""), "second", 1)).alias("signature"),
        )
    )


def _generate_segment_signatures(
    rows: DataFrame, name_col: str, slack: int
) -> DataFrame:
    """For each pair of probe segments, hash the parts of the name before, between and after them."""
    first, second, length_diff, shift = map(col, ("first", "second", "growth", "shift"))
    probe_length = col("probe_length")
    segments = col("segments")

    def get_offset(segment: Column) -> Column:
        return floor(segment * probe_length / segments).cast("int")

    segment_count = least(
        greatest(ceil(probe_length / SEGMENT_LENGTH), lit(MIN_SEGMENTS)),
        lit(MAX_SEGMENTS),
    )
    # Removing a segment and its neighbour covers two edits in it, so non-adjacent segments need only one edit each.
    max_shift = min(slack, 1)
    shifts = sequence(
        greatest(length_diff - max_shift, lit(-max_shift)),
        least(length_diff + max_shift, lit(max_shift)),
    )
    prefix = left(name_col, get_offset(first))
    middle = substring(
        name_col,
        get_offset(first + 1) + shift + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = right(name_col, probe_length - get_offset(second + 1))
    return (
        rows.withColumn("growth", explode(sequence(lit(-slack), lit(slack))))
        .withColumn("probe_length", F.length(name_col) - length_diff)
        .where(probe_length > LONG_NAME_LENGTH)
        .withColumn("segments", segment_count.cast("int"))
        .withColumn("first", explode(sequence(lit(0), segments - 2)))
        .withColumn("second", explode(sequence(first + 1, segments - 1)))
        .withColumn(
            "shift", explode(when(second > first + 1, shifts).otherwise(array(lit(0))))
        )
        .select(
            *rows.columns,
            xxhash64(probe_length, first, second, prefix, middle, suffix).alias(
                "signature"
            ),
        )
    )
