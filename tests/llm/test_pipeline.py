import inspect

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casepipe.llm import jobs
from casepipe.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from casepipe.llm.vocabulary import resolve_tokenizer_path
from casepipe.operators import lookup
from tests.llm.support import create_corpus_df, random_words, sha256_hex
from tests.support import create_arrow_table, sort_rows, rows

JOBS = [
    job
    for job in vars(jobs).values()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__
]


def create_data_dir(data_dir, rows_by_table):
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES):
        pq.write_table(
            create_arrow_table(table.schema, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_LIMIT_BYTES, 100])
def test_each_stage_removes_only_its_target_content(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    clean_texts = {
        doc_id: " ".join(random_words(doc_id, 80, 500)) for doc_id in range(150)
    }
    question = "which of these four rivers is the longest one"
    texts = {
        doc_id: text + "\nAll rights reserved." * (doc_id % 2)
        for doc_id, text in clean_texts.items()
    }
    toxic_texts = {
        200 + i: " ".join([*random_words(200 + i, 80, 500), "nitwit"])
        for i in range(50)
    }
    special_cases = {
        300: clean_texts[0],
        301: f"Copied: {clean_texts[1]}",
        302: f"Quiz: {question}?",
        303: None,
        304: "",
        None: "No id.",
    }
    records = [*(texts | toxic_texts | special_cases).items(), *[(3, texts[3])] * 30]
    rows_by_table = {
        DOCUMENTS: [{"doc_id": doc_id, "text": text} for doc_id, text in records],
        LABELS: [
            {"doc_id": doc_id, "toxic": int(doc_id in toxic_texts)}
            for doc_id in range(240)
        ],
        BENCHMARK: [{"item_id": 1, "text": question}],
    }
    result_df = corpus_pipeline.run(
        spark, create_data_dir(tmp_path, rows_by_table), str(tmp_path / "out")
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [186, 186, 153, 152]
    assert all(df.schema == DOCUMENTS.schema for df in stage_dfs)
    expected_texts = clean_texts | {303: "", None: "No id."}
    assert rows(stage_dfs[-1], "doc_id", "n_chars") == sort_rows(
        (doc_id, len(text)) for doc_id, text in expected_texts.items()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(corpus_pipeline.VOCABULARY))
    encoded = (
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_texts.items()
    )
    assert rows(result_df, "doc_id", "ids") == sort_rows(encoded)


def test_tokenize_stage_round_trip_matches_reference_tokenizer(spark, tmp_path):
    records = [(1, "Plain words."), (2, "Ünïcödé 你好 😀"), (3, ""), (4, None)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(corpus_pipeline.VOCABULARY))
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in records]
    expected = [
        (doc_id, ids, len(ids), sha256_hex(tokenizer.decode(ids, False)))
        for doc_id, ids in encoded
    ]
    assert (
        rows(
            corpus_pipeline.tokenize(
                spark, create_corpus_df(spark, records), str(tmp_path)
            )
        )
        == expected
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_produces_empty_output(spark, tmp_path, job):
    assert job(spark, create_data_dir(tmp_path, {})).collect() == []
