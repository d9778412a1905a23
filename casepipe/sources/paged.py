"""Download CSV data from a paginated HTTP API.

Executors fetch the pages in parallel, so no single machine has to hold or transfer the whole download.
"""

import csv
import io
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casepipe.sources.workspace import materialized

log = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]


class IncompleteDownloadError(OSError):
    """Raised when the API responses do not form a complete table."""


@dataclass(frozen=True)
class PagedSource:
    """An API whose `url` returns UTF-8 CSV with a header and up to `{limit}` rows starting at `{offset}`.

    The URL must request a stable sort order. It may contain a token, so it is excluded from the repr. The API may
    return fewer rows than requested. Past the last row, it must return only the header or an empty body.
    """

    url: str = field(repr=False)
    page_rows: int = 50_000
    connections: int = 8
    timeout_seconds: int = 120

    def __post_init__(self) -> None:
        if "{offset}" not in self.url:
            raise ValueError(
                "the URL must say where a page starts, with the placeholder {offset}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each response's `offset`, `rows` count, `header` and `text`. Task retries handle failed requests."""
        connections_df = spark.range(0, self.connections, 1, self.connections)
        return connections_df.mapInArrow(
            self._fetcher(), "offset long, rows long, header string, text string"
        )

    def _fetcher(self) -> Callable[[Batches], Batches]:
        """Build the `mapInArrow` function that fetches the pages.

        Connection `n` of `c` fetches pages `n`, `n + c` and so on, requesting the remainder of any partial page.
        """
        url, timeout = self.url, self.timeout_seconds
        page_size = self.page_rows
        stride = self.page_rows * self.connections

        def fetch_page(offset: int, limit: int) -> dict:
            with urlopen(
                url.replace("{offset}", str(offset)).replace("{limit}", str(limit)),
                timeout=timeout,
            ) as body:
                text = body.read().decode("utf-8").rstrip("\r\n")
            csv.field_size_limit(max(csv.field_size_limit(), len(text)))
            records = csv.reader(
                io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=True
            )
            header = ",".join(next(records, []))
            row_count = sum(1 for _ in records)
            if row_count > limit:
                raise OSError(
                    f"the service gives {row_count} rows at the offset {offset}, where {limit} were asked for"
                )
            return {"offset": offset, "rows": row_count, "header": header, "text": text}

        def iter_responses(connection_id: int) -> Iterator[dict]:
            previous_text = None
            for start in count(connection_id * page_size, stride):
                offset = start
                while offset < start + page_size:
                    yield (response := fetch_page(offset, start + page_size - offset))
                    if not response["rows"]:
                        return
                    if response["text"] == previous_text:
                        raise OSError(
                            f"the service repeats an earlier page at the offset {offset}"
                        )
                    offset = offset + response["rows"]
                    previous_text = response["text"]

        def fetch_partition(batches: Batches) -> Batches:
            for connection_id in (
                value for batch in batches for value in batch["id"].to_pylist()
            ):
                yield from (
                    pa.RecordBatch.from_pylist([response])
                    for response in iter_responses(connection_id)
                )

        return fetch_partition


def download(spark: SparkSession, source: PagedSource, downloads_dir: str) -> int:
    """Overwrite `downloads_dir` with one file per non-empty response and return the file count.

    The previous download is kept if the new one is incomplete.
    """
    with materialized(source.read(spark)) as responses_df:
        pages_df = responses_df.filter("rows > 0")
        page_count, row_count, end_offset = pages_df.agg(
            F.count("*"), F.sum("rows"), F.max(col("offset") + col("rows"))
        ).first()
        if not page_count:
            raise IncompleteDownloadError("the service gave no rows")
        if responses_df.filter("header != ''").select("header").distinct().count() > 1:
            raise IncompleteDownloadError(
                "an answer does not start with the table's header, and may be an error"
            )
        if row_count != end_offset:
            raise IncompleteDownloadError(
                f"the service left out {end_offset - row_count} of its first {end_offset} rows"
            )
        pages_df.select("text").write.mode("overwrite").option(
            "maxRecordsPerFile", 1
        ).text(downloads_dir)
    log.info(
        "downloaded %d rows in %d pages to %s", row_count, page_count, downloads_dir
    )
    return page_count
