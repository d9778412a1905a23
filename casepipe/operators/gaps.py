"""Find gaps in an integer sequence without sorting the individual values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
)

from casepipe.functions.bitmaps import (
    WORD_BITS,
    bits_below,
    has_bit,
    highest_set_bit,
    bit_mask,
)
from casepipe.operators.key_order import MIN_SLICE_ROWS, SkewSafeWindow
from casepipe.sources.workspace import materialize


def find_missing_ranges(
    df: DataFrame, value_col: str, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Return the gaps between values of `value_col` as inclusive ranges from `first_missing` to `last_missing`.

    Each task packs its values into 64-bit bitmaps, so a dense sequence shrinks 64-fold before the shuffle. Gaps
    within a bitmap are found with bitwise operations; only gaps between bitmaps require sorting.
    """
    value = col(value_col).cast("long")
    base = col("base")
    word = col("word")
    offset = col("place")
    bitmaps = materialize(
        df.filter(value.isNotNull())
        .groupBy(value.bitwiseAND(-WORD_BITS).alias("base"))
        .agg(bit_or(bit_mask(value)).alias("word"))
        .withColumn("sequence", lit(0))
    )
    run_starts = (
        SkewSafeWindow(bitmaps, "sequence", ["base"], min_slice_rows)
        .with_neighbours(bitmaps, base + highest_set_bit(word))
        .withColumn("place", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter(has_bit(word, offset) & ~has_bit(shiftleft(word, 1), offset))
    )
    prev_value = coalesce(base + highest_set_bit(bits_below(word, offset)), "previous")
    run_start = base + offset
    return run_starts.filter(prev_value + 1 < run_start).select(
        (prev_value + 1).alias("first_missing"), (run_start - 1).alias("last_missing")
    )
