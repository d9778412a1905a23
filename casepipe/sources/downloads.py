"""Read downloaded CSV files as a table of records: `file_id`, `record_no` (0 is the header) and `record_text`."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    left,
    length,
    lower,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from casepipe.functions.csv_text import (
    can_close_record,
    can_lie_inside_record,
    can_open_record,
    split_record,
    unescape,
    without_byte_order_mark,
)
from casepipe.operators.ranking import top_per_key
from casepipe.sources import record_cutting

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


class CsvDownloads:
    """A reader for the CSV files at a path. Unlike Spark's multi-line reader, it splits large files across tasks.

    Record boundaries depend only on quoting, never on record length; see `record_cutting`. An initial scan builds a
    small summary of each input split, from which every task gets the parser state at its split's boundaries. The
    text is not copied, and only records that span splits are shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        # This defaults to the number of live cores, so losing an executor would shift the split boundaries.
        if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
            spark.conf.set(
                _MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
            )
        line = col("value")
        self._lines = spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("start"),
            (~can_lie_inside_record(line)).alias("stops"),
            can_open_record(line).alias("opens"),
            can_close_record(line).alias("closes"),
            line.alias("text"),
        )
        split_summaries_df = self._lines.drop("text").mapInArrow(
            record_cutting.outline, record_cutting.OUTLINE
        )
        self._placements = record_cutting.place(split_summaries_df.collect())

    def records(self) -> DataFrame:
        """Return all records with their `file_path`. `record_no` is the line number a record starts on."""
        return self._records_in(self._lines)

    def headers(self) -> DataFrame:
        """Return the first record of each file."""
        placements = self._placements.items()
        max_split_start = max(
            (
                start
                for (_, start), placement in placements
                if placement.file_id in (placement.first_line, placement.continues)
            ),
            default=0,
        )
        return self._records_in(
            self._lines.filter(col("start") <= max_split_start)
        ).filter("record_no = 0")

    def _records_in(self, lines_df: DataFrame) -> DataFrame:
        segments_df = lines_df.mapInArrow(
            partial(record_cutting.cut, self._placements), record_cutting.PIECES
        )
        records_df = segments_df.filter("NOT is_part").select(
            "file_path", "file_id", "line_id", "text"
        )
        if any(placement.is_continued for placement in self._placements.values()):
            sorted_fragments = sort_array(collect_list(struct("line_id", "text")))
            grouped_fragments = segments_df.filter("is_part").groupBy(
                "file_path", "file_id", "record_id"
            )
            records_df = records_df.union(
                grouped_fragments.agg(
                    F.min("line_id"), array_join(sorted_fragments["text"], "\n")
                ).drop("record_id")
            )
        text = col("text")
        return records_df.select(
            col("line_id").alias("record_id"),
            "file_id",
            (col("line_id") - col("file_id")).alias("record_no"),
            when(text.endswith("\r"), left(text, length(text) - 1))
            .otherwise(text)
            .alias("record_text"),
            "file_path",
        )


def parse_file_headers(records_df: DataFrame) -> DataFrame:
    """Return one row per file with a header: its `header_text` and parsed `header` (null if quoting is malformed)."""
    headers_df = top_per_key(
        records_df.filter(col("record_no") == 0),
        ["file_id"],
        [col("record_id")],
        1,
        "_place",
    )
    return headers_df.select(
        "file_id", without_byte_order_mark(col("record_text")).alias("header_text")
    ).withColumn("header", transform(split_record(col("header_text")), unescape))


def column_names() -> Column:
    """Trim and lowercase the `header` fields from `parse_file_headers` for matching against a schema."""
    return transform("header", lambda name: lower(trim(name)))


def parse_data_records(records_df: DataFrame) -> DataFrame:
    """Return the non-header records with their parsed `fields` (null if quoting is malformed)."""
    return records_df.filter(col("record_no") != 0).withColumn(
        "fields", split_record(col("record_text"))
    )
