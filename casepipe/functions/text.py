"""Normalization helpers for matching manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, translate, trim, upper

# Uppercase Spanish letters with diacritics and their ASCII equivalents.
ACCENTED_LETTERS = "ÁÉÍÓÚÜÑ"
PLAIN_LETTERS = "AEIOUUN"


def normalize_category(text: Column | str) -> Column:
    """Trim and uppercase a categorical value."""
    return upper(trim(text))


def name_key(name: Column | str) -> Column:
    """Build a join key from a place name by trimming, uppercasing and removing Spanish diacritics."""
    return translate(normalize_category(name), ACCENTED_LETTERS, PLAIN_LETTERS)


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC so that decomposed and precomposed accented letters compare equal.

    Spark has no built-in for this, so it runs as a pandas UDF. Apply it to distinct values, not to every case row.
    """
    return pandas_udf(
        lambda values: values.astype("string").str.normalize("NFC"), "string"
    )(text)
