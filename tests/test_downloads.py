"""Tests for CSV downloads: parallel reads, trusted table loads and validation against the previous download."""

import csv
import io
import logging
import random

import pytest
from casepipe.plans.vetting import DownloadStore
from casepipe.schemas import columns
from casepipe.sources.downloads import CsvDownloads
from casepipe.sources.paged import PagedSource, download
from tests.brute_force import split_csv_records
from tests.support import cases, rows, settings
from tests.test_sources import EDGE_CASE_TEXTS


def split_size_settings(spark, split_bytes):
    arrow_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    return settings(
        spark, arrow_batch_conf | {"spark.sql.files.maxPartitionBytes": split_bytes}
    )


def collect_record_texts(records_df):
    return [text for _, text in rows(records_df, "record_id", "record_text")]


def test_detects_record_boundaries_across_input_splits(spark, tmp_path):
    rng = random.Random(2)
    expected = {}
    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        records = []
        for _ in range(300):
            buffer = io.StringIO()
            csv.writer(buffer).writerow(
                rng.choices([*EDGE_CASE_TEXTS, "\n\n", "x\n", "plain"], k=3)
            )
            records.append(buffer.getvalue().removesuffix("\r\n"))
        expected[name] = records
        (tmp_path / name).write_bytes(
            "".join(record + line_ending for record in records).encode()
        )

    with split_size_settings(spark, 700):
        downloads = CsvDownloads(spark, str(tmp_path))
        actual = rows(
            downloads.records(), "file_path", "record_no", "record_text", "record_id"
        )
        assert collect_record_texts(downloads.headers()) == [
            records[0] for records in expected.values()
        ]

    assert {
        name: [text for path, _, text, _ in actual if path.endswith(name)]
        for name in expected
    } == expected
    assert len({record_id for *_, record_id in actual}) == len(actual)


@pytest.mark.parametrize("split_bytes", [331, 2**20])
def test_record_boundaries_match_sequential_reader_with_malformed_quotes(
    spark, tmp_path, split_bytes
):
    # Synthetic malformed CSV for this test.
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        '",',
        "a",
        "\n",
        "\n",
        '\n"\n',
        "\nplain" * 9,
    ]
    text = "".join(random.Random(split_bytes).choices(fragments, k=2_000)) + "\n"
    (tmp_path / "a.csv").write_text(text)
    with split_size_settings(spark, split_bytes):
        assert collect_record_texts(
            CsvDownloads(spark, str(tmp_path)).records()
        ) == split_csv_records(text)


def test_unterminated_quote_does_not_affect_subsequent_records(spark, tmp_path):
    # Synthetic corrupt records for this test.
    valid_records = [f"{number},a" for number in range(100)]
    records = [
        "id,note",
        '1,"cut off',
        *valid_records,
        '3,"two\nlines"',
        '4,str"ay',
        '5,"ends in a break\n"',
        '7,"cut',
        *valid_records,
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    with split_size_settings(spark, 200):
        assert (
            collect_record_texts(CsvDownloads(spark, str(tmp_path)).records())
            == records
        )


def create_file_backed_source(source_dir, responses):
    """Create a source with two rows per page and two connections that serves responses from files named by offset."""
    source_dir.mkdir()
    for offset, text in responses.items():
        (source_dir / f"from-{offset}").write_bytes(text.encode())
    return PagedSource(
        source_dir.as_uri() + "/from-{offset}", page_rows=2, connections=2
    )


def test_every_page_is_downloaded_once_and_unchanged(spark, tmp_path):
    pages = {
        0: 'id,note\n1,"dos\r\nlíneas"\n2,\n',
        2: "id,note\n3,\n4,\n",
        4: "id,note\n5,\n",
    }
    source = create_file_backed_source(
        tmp_path / "service", pages | {5: "id,note\r\n", 6: ""}
    )
    assert download(spark, source, str(tmp_path / "downloads")) == 3
    assert sorted(
        path.read_bytes().decode() for path in tmp_path.glob("downloads/part-*")
    ) == list(pages.values())


def test_rejects_source_url_without_offset_placeholder():
    with pytest.raises(ValueError, match="offset"):
        PagedSource("file:///cases.csv")


def test_validation_allows_new_rows_and_at_most_ten_percent_data_loss(spark, tmp_path):
    def create_cases_with_sexes(*sexes):
        return cases(
            spark, *({"fecha_reporte_web": "2020-03-01", "sexo": sex} for sex in sexes)
        )

    store = DownloadStore(spark, str(tmp_path))
    store.store(create_cases_with_sexes(*"F" * 10))
    assert store.offer(create_cases_with_sexes(*"F" * 9, "f", "M")).is_accepted
    assert not store.offer(
        create_cases_with_sexes(*"F" * 7, "", None, "f", "M")
    ).is_accepted

    assert rows(store.read(), "sexo") == [("F",)] * 9 + [("M",), ("f",)]
    assert spark.read.parquet(f"{store.quarantine_dir}/cases").count() == 11
    assert rows(spark.read.parquet(f"{store.quarantine_dir}/failed_checks")) == [
        ("2020-03", "sexo", 11, 11, 2, True)
    ]
