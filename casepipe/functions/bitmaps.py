"""Integer sets stored as 64-bit bitmap words. A value's bit position in its word is the value modulo 64."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bitwise_not, call_function, length, lit, when

WORD_BITS = 64


def _bit_position(value: Column) -> Column:
    return value.bitwiseAND(WORD_BITS - 1).cast("int")


def _shift_left(bits: int, value: Column) -> Column:
    return call_function("shiftleft", lit(bits).cast("long"), _bit_position(value))


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for `value` set. Aggregate masks with `bit_or` to build a bitmap."""
    return _shift_left(1, value)


def has_bit(word: Column, value: Column) -> Column:
    """Return whether the bit for `value` is set in `word`."""
    return bit_get(word, _bit_position(value)) == 1


def bits_below(word: Column, value: Column) -> Column:
    """Keep only the bits of `word` below the bit position of `value`."""
    return word.bitwiseAND(bitwise_not(_shift_left(-1, value)))


def highest_set_bit(word: Column) -> Column:
    """Return the position of the highest set bit, or null if no bits are set."""
    return when(word != 0, length(F.bin(word)) - 1)
