"""Schema checks to run on downloaded files before landing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_and,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    when,
)

from casepipe.functions.csv_text import (
    is_decimal,
    parse_iso_timestamp,
    without_byte_order_mark,
)
from casepipe.functions.measures import total
from casepipe.operators.lookup import LookupJoin
from casepipe.schemas import CASE_COLUMNS
from casepipe.sources.downloads import (
    column_names,
    parse_data_records,
    parse_file_headers,
)
from casepipe.sources.workspace import materialize

# Bit flags for the types that inference tries, narrowest first, before falling back to string.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Compare each file's header with the case schema, and count records whose field count differs from the header."""
    field_counts = (
        parse_data_records(records)
        .groupBy("file_id", array_size("fields").alias("width"))
        .count()
    )
    actual = col("names")
    expected = lit(list(CASE_COLUMNS))
    matches_header = col("width").eqNullSafe(array_size(actual))
    per_file = (
        parse_file_headers(records)
        .select("file_id", column_names().alias("names"))
        .join(field_counts, "file_id", "full")
        .groupBy("file_id", "names")
        .agg(
            total("count").alias("data_records"),
            total(when(~matches_header, col("count"))).alias("malformed"),
        )
    )
    status = (
        when(actual.isNull(), "no_header")
        .when(actual == expected, "same")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("changed")
    )
    return per_file.select(
        "file_id",
        status.alias("status"),
        _join_sorted_names(array_except(expected, actual)).alias("missing_columns"),
        _join_sorted_names(array_except(actual, expected)).alias("new_columns"),
        "data_records",
        when(actual.isNotNull(), col("malformed")).alias("malformed_records"),
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def _compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types that can represent the field's value."""

    def bitmask(*type_names: str) -> int:
        return sum(_TYPE_BITS[name] for name in type_names)

    integer_value = when(~field.contains("."), field.try_cast("bigint"))
    numeric_mask = (
        when(
            integer_value.between(-(2**31), 2**31 - 1),
            bitmask("int", "bigint", "double"),
        )
        .when(integer_value.isNotNull(), bitmask("bigint", "double"))
        .otherwise(bitmask("double"))
    )
    has_text_prefix = F.ascii(field) > ord("9")
    return (
        when(has_text_prefix, 0)
        .when(is_decimal(field), numeric_mask)
        .when(parse_iso_timestamp(field).isNotNull(), bitmask("timestamp"))
        .otherwise(0)
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that can represent all values, per file and column.

    If a column's type differs between files, a reader that relies on schema inference would get a different schema
    depending on the download. Repeated headers and records with the wrong field count are skipped.
    """
    headers = materialize(parse_file_headers(records).filter(isnotnull("header")))
    header_lookup = headers.select(
        "file_id", "header_text", array_size("header").alias("width")
    )
    column_stats = (
        LookupJoin(parse_data_records(records), header_lookup, "file_id")
        .inner()
        .filter(without_byte_order_mark(col("record_text")) != col("header_text"))
        .select(
            "file_id",
            posexplode(when(array_size("fields") == col("width"), col("fields"))),
        )
        .filter(col("col") != "")
        .groupBy("file_id", "pos")
        .agg(
            count("*").alias("filled"),
            bit_and(_compatible_type_mask(col("col"))).alias("fits"),
        )
    )
    compatible_types = (
        when(col("fits").bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return (
        headers.select("file_id", posexplode("header").alias("pos", "column_name"))
        .join(column_stats, ["file_id", "pos"], "left")
        .select(
            "file_id",
            (col("pos") + 1).alias("position"),
            "column_name",
            coalesce("filled", lit(0)).alias("filled"),
            coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        )
    )
