"""Fuzzy join on edit distance without comparing all pairs of strings.

If a string is split into `k + 1` segments, `k` edits leave at least one unchanged and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). An equi-join on segments therefore generates candidate pairs
with no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    when,
)

_JOIN_KEYS = ["_length", "_piece", "_content"]


def _extract_segment(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract from `text_col` the range of segment `_piece` in a string of length `_length`, offset by `shift`."""
    start, end = (
        floor((col("_piece") + step) * col("_length") / num_segments).cast("int")
        for step in (0, 1)
    )
    return when(
        start + shift >= 0, substr(text_col, start + shift + 1, end - start)
    ).alias("_content")


def _probes(max_edits: int) -> Column:
    """Enumerate the possible shifts of an unchanged segment, given at most `max_edits` edits before and after it."""
    offsets = range(-max_edits, max_edits + 1)
    return array(
        *(
            struct(
                lit(length_diff).alias("_growth"),
                lit(segment).alias("_piece"),
                lit(shift).alias("_shift"),
            )
            for length_diff in offsets
            for segment in range(max_edits + 1)
            for shift in offsets
            if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
        )
    )


def find_fuzzy_matches(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_edits: int
) -> DataFrame:
    """Return distinct pairs of left and right strings at most `max_edits` apart, with their Levenshtein `distance`."""
    num_segments = max_edits + 1
    index_df = right.select(
        right_col,
        length(right_col).alias("_length"),
        explode(lit(list(range(num_segments)))).alias("_piece"),
    ).select("*", _extract_segment(right_col, num_segments, lit(0)))
    probe_df = (
        left.select(left_col, inline(_probes(max_edits)))
        .withColumn("_length", length(left_col) - col("_growth"))
        .select("*", _extract_segment(left_col, num_segments, col("_shift")))
    )
    return (
        probe_df.join(index_df, _JOIN_KEYS)
        .select(left_col, right_col, levenshtein(left_col, right_col).alias("distance"))
        .filter(col("distance") <= max_edits)
        .distinct()
    )
