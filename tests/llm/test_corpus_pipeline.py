"""End-to-end tests that the corpus pipeline output reflects every stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import generate_prose
from tideline.llm import bpe

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys([*corpora.CLASHING_COLUMNS, "kept", "size"], pa.string())
)


def run_pipeline(spark, input_dir, docs):
    rows = [
        dict(zip(DOCUMENTS.names, (*doc, None, *["mine"] * len(DOCUMENTS))))
        for doc in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS), input_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [1, 6], "quality": [1, 0]}), input_dir / "labels.parquet"
    )
    return corpus_pipeline.run(spark, str(input_dir))


def test_edge_case_documents_end_to_end(spark, tmp_path, vocabulary):
    # The token is a fake credential.
    text_with_secret = f'{generate_prose(2, 97)} token = "0123456789abcdef0123"'
    original = generate_prose(1, 100)
    null_id_text = generate_prose(3, 100)
    docs = [
        *[(1, original, "b")] * 2,
        (2, original + " More.", "b"),
        (3, text_with_secret, None),
        (None, null_id_text, "b"),
        (4, None, "c"),
        (5, "Too short.", "c"),
        (6, " | ".join(generate_prose(4, 100).split()), "c"),
        *((doc_id, generate_prose(doc_id, 100), "a") for doc_id in (7, 8, 9)),
    ]
    rows = bpe.decode(run_pipeline(spark, tmp_path, docs), vocabulary).collect()
    actual = [(row.doc_id, row.decoded.decode()) for row in rows if row.source != "a"]
    redacted = f'{generate_prose(2, 97)} token = "[REDACTED]"'
    expected = [(1, original), (None, null_id_text), *[(3, redacted)] * 3]
    assert corpora.to_multiset(actual) == corpora.to_multiset(expected)
    assert [row.source for row in rows].count("a") == 1
    assert all(row.n_chars == len(row.decoded.decode()) for row in rows)
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert all(row.kept == row.size == "mine" for row in rows)
    corpora.assert_clashing_columns_survive(rows)


def test_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).collect() == []
