"""An exact edit distance self-join that avoids comparing all pairs of strings in a group.

If a string is split into three segments, two edits leave at least one intact and close to its original position
(Li et al., "PASS-JOIN", 2011). Segments therefore serve as blocking keys: strings are compared only if they share
one. Very common segments, as in names that all end in "Theater", are replaced by more selective keys: the variants
obtained by deleting up to two characters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.operators.joins import lookup

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1

# Possible segment alignments, as (how much shorter the other string is, its segment index, position shift).
_INDEX_SEGMENTS = [(0, segment, 0) for segment in range(_SEGMENTS)]
_PROBE_SEGMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_similar_pairs(
    df: DataFrame, group_keys: Sequence[str], hot_key_threshold: int = 64
) -> DataFrame:
    """Find all pairs of rows with equal ``group_keys`` values whose ``text`` is at most two edits apart.

    Rows are identified by ``label``. Returns ``group_keys``, the labels as ``a`` < ``b``, and ``distance``.
    """
    df = df.select(*group_keys, "label", "text")
    index = _with_segment_keys(df, group_keys, _INDEX_SEGMENTS)
    probes = _with_segment_keys(df, group_keys, _PROBE_SEGMENTS)
    # Deletion variants produce about length^2 / 2 keys per string, so they only pay off for blocks larger than that.
    block_sizes = index.groupBy("key").agg(
        F.count("*").alias("n"), F.max(F.length("text")).alias("length")
    )
    hot_keys = block_sizes.filter(
        f"n > {hot_key_threshold} + pow(length, 2) / 2"
    ).select("key")
    if not hot_keys.isEmpty():
        index = _refine_hot_keys(index, hot_keys, group_keys)
        probes = _refine_hot_keys(probes, hot_keys, group_keys)
    renamed_index = index.withColumnsRenamed(
        {"label": "other_label", "text": "other_text"}
    )
    return (
        lookup(
            probes,
            renamed_index,
            [*group_keys, "key"],
            "inner",
            F.expr("label != other_label"),
        )
        .selectExpr(
            *group_keys,
            "least(label, other_label) AS a",
            "greatest(label, other_label) AS b",
            f"levenshtein(text, other_text, {MAX_EDITS}) AS distance",
        )
        .filter("distance >= 0")
        .distinct()
    )


def _with_segment_keys(
    df: DataFrame, group_keys: Sequence[str], alignments: Sequence[tuple[int, int, int]]
) -> DataFrame:
    stack_args = ", ".join(
        f"{length_diff}, {segment}, {shift}"
        for length_diff, segment, shift in alignments
    )
    start = f"length * segment DIV {_SEGMENTS}"
    end = f"length * (segment + 1) DIV {_SEGMENTS}"
    segment_text = F.expr(f"substring(text, {start} + shift + 1, {end} - {start})")
    return (
        df.selectExpr(
            "*", f"stack({len(alignments)}, {stack_args}) AS (shorter, segment, shift)"
        )
        .withColumn("length", F.expr("length(text) - shorter"))
        .filter("length >= 0")
        .select(
            *df.columns,
            F.xxhash64(*group_keys, "length", "segment", segment_text).alias("key"),
        )
    )


def _refine_hot_keys(
    keyed_df: DataFrame, hot_keys: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Replace a string's ``hot_keys`` with one key per variant obtained by deleting up to two characters."""
    hot_rows = lookup(keyed_df, hot_keys, ["key"], "semi").drop("key").distinct()
    variants = hot_rows.selectExpr("*", "text AS rest", "1 AS place")
    for _ in range(MAX_EDITS):
        # The position one past the end of the string represents no deletion.
        positions = variants.withColumn(
            "place", F.expr("explode(sequence(place, length(rest) + 1))")
        )
        variants = positions.withColumn("rest", F.expr("overlay(rest, '', place, 1)"))
    deletion_keys = variants.select(
        *hot_rows.columns, F.xxhash64(*group_keys, "rest").alias("key")
    )
    return lookup(keyed_df, hot_keys, ["key"], "anti").unionByName(deletion_keys)
