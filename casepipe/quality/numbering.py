"""Detect gaps in the source's case ID sequence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract

from casepipe.operators.gaps import find_missing_ranges


def find_case_number_gaps(cases: DataFrame) -> DataFrame:
    """Return each range of missing case IDs between two existing IDs, with its length as `missing_numbers`.

    The source assigns IDs sequentially. An isolated missing ID is a case deleted at the source, while a long gap
    suggests that a page is missing from the download.
    """
    gaps = find_missing_ranges(cases, "id_de_caso")
    return gaps.withColumn(
        "missing_numbers", try_subtract(col("last_missing") + 1, "first_missing")
    )
