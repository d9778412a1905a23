import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casepipe.llm import bpe, jobs, term_sums
from casepipe.llm.batches import slice_batches
from casepipe.llm.merges import MergeTable
from casepipe.llm.token_counts import count_tokens
from casepipe.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, sha256_hex
from tests.support import executed_plan, sort_rows, rows

TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0 ́aZéÉßÿΣİ你😀'.,!1<",
    " ",
    "  ",
    "aaa",
    "'s",
    "'ll",
    "<|endoftext|>",
]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 15))
    for seed in range(5_000)
]


@pytest.fixture(scope="module", params=[jobs.BYTE_VOCABULARY, jobs.WORD_VOCABULARY])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


def tokenize_with_reference_library(path, records):
    """Return (doc_id, text, token IDs, decoded text) for each record using Hugging Face tokenizers."""
    tokenizer = Tokenizer.from_file(path)
    texts = ((doc_id, text or "") for doc_id, text in records)
    encoded = (
        (doc_id, text, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    )
    return [
        (doc_id, text, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, text, ids in encoded
    ]


def test_encoding_matches_reference_tokenizer_on_fuzzed_unicode(path, vocabulary):
    code_points = (
        code_point
        for code_point in range(0, 0x30000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    unicode_sample = "".join(
        chr(code_point) + " a"[code_point % 2] for code_point in code_points
    )
    texts = [
        *FUZZ_TEXTS,
        unicode_sample,
        " ".join(map(chr, range(0x250))),
        "<|startoftext|> <|ENDOFTEXT|>",
    ]
    expected = [
        ids for _, _, ids, _ in tokenize_with_reference_library(path, enumerate(texts))
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_round_trip_matches_reference_tokenizer_without_shuffle(
    spark, path, vocabulary
):
    expected = tokenize_with_reference_library(path, EDGE_CASE_ROWS)
    encoded_df = bpe.encode(create_corpus_df(spark, EDGE_CASE_ROWS), vocabulary)
    assert rows(encoded_df) == sort_rows(
        (doc_id, ids) for doc_id, _, ids, _ in expected
    )
    assert rows(bpe.decode(encoded_df, vocabulary)) == sort_rows(
        (doc_id, text) for doc_id, _, _, text in expected
    )
    assert "Exchange" not in executed_plan(encoded_df)


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark, path, vocabulary):
    ids = [40, 127, 999_999, 41]
    encoded_df = spark.createDataFrame(
        [(1, [None, *ids]), (2, None)], "doc_id long, ids array<int>"
    )
    assert rows(bpe.decode(encoded_df, vocabulary)) == [
        (1, Tokenizer.from_file(path).decode(ids)),
        (2, ""),
    ]


@pytest.mark.parametrize("frequent_bytes", [0, 500])
def test_token_counts_match_encoded_lengths(
    spark, monkeypatch, path, vocabulary, frequent_bytes
):
    monkeypatch.setattr(term_sums, "FREQUENT_TERM_BYTES", frequent_bytes)
    records = [*EDGE_CASE_ROWS, *enumerate(FUZZ_TEXTS[:300])]
    expected = sort_rows(
        (doc_id, len(text.encode()), len(ids))
        for doc_id, text, ids, _ in tokenize_with_reference_library(path, records)
    )
    assert rows(count_tokens(create_corpus_df(spark, records), vocabulary)) == expected


def test_jobs_match_reference_tokenizer_on_sample_data(spark, small_data, small_texts):
    byte_vocab_rows = tokenize_with_reference_library(
        resolve_tokenizer_path(jobs.BYTE_VOCABULARY), small_texts
    )
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids, _ in byte_vocab_rows
    ]
    assert rows(jobs.document_token_counts(spark, small_data)) == sorted(counts)
    word_vocab_rows = tokenize_with_reference_library(
        resolve_tokenizer_path(jobs.WORD_VOCABULARY), small_texts
    )
    digests = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, _, ids, text in word_vocab_rows
    ]
    assert rows(jobs.bpe_round_trip(spark, small_data)) == sorted(digests)


def test_rejects_unsupported_vocabulary(tmp_path, path):
    (tmp_path / "a.json").write_text(
        json.dumps(
            json.loads(Path(path).read_bytes()) | {"normalizer": {"type": "NFKD"}}
        )
    )
    with pytest.raises(ValueError, match="NFKD"):
        Vocabulary(str(tmp_path / "a.json"))
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))


def test_slice_batches_yields_each_text_once_without_splitting():
    texts = ["", "a" * 500, *["abc"] * 100, ""]
    chunks = [
        chunk.to_pylist()
        for _, chunk in slice_batches(iter([pa.record_batch({"text": texts})]), 100)
    ]
    assert sum(chunks, []) == texts
    assert max(len("".join(chunk)) for chunk in chunks[1:]) <= 100
