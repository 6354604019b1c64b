import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from snaptide.llm.datasets import load, resolve_tokenizer_path
from snaptide.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import junk
from tests.support import create_arrow_table, assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(30, 1000, words_per_line=30)
FOOTER = generate_text(36, 1001)

CLEAN_DOCS = {doc_id: generate_text(100, doc_id) for doc_id in range(60)} | {
    60: generate_text(150_000, 60),
    None: generate_text(90, 61),
}
CLEAN_DOCS |= {
    70: f"{generate_text(100, 70)}\n{FOOTER}",
    80: generate_text(300, 80, words_per_line=300),
}
TRIMMED_DOCS = {71: generate_text(100, 71)}
# Documents that each of the four cleaning stages must drop, in stage order.
BAD_DOCS_BY_STAGE = [
    {100 + seed: junk(seed) for seed in range(15)} | {120: None, 121: ""},
    {200: CLEAN_DOCS[5]},
    {300: f"{CLEAN_DOCS[80]} And more.", 301: CLEAN_DOCS[80]},
    {400: f"{generate_text(100, 400)} {ITEM} {generate_text(20, 401)}"},
]


def write_corpus(output_dir, docs):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in docs
    ]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), output_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id long, text string", [(1, ITEM)]),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    bad_rows = [row for bad_docs in BAD_DOCS_BY_STAGE for row in bad_docs.items()]
    return write_corpus(
        tmp_path,
        [
            *CLEAN_DOCS.items(),
            (1, CLEAN_DOCS[1]),
            (71, f"{TRIMMED_DOCS[71]}\n{FOOTER}"),
            *bad_rows,
        ],
    )


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, corpus_dir):
    result_columns = (
        "accepted",
        "quality_score",
        "removed_lines",
        "kept",
        "contaminated",
    )
    docs = with_conflicting_columns(
        load(spark, corpus_dir, "documents"), *result_columns
    )
    for (_, stage), bad_docs in zip(corpus_pipeline.STAGES, BAD_DOCS_BY_STAGE):
        filtered_docs = materialize(stage(spark, docs, corpus_dir))
        assert filtered_docs.dtypes == docs.dtypes
        assert {
            row.doc_id
            for row in docs.select("doc_id")
            .subtract(filtered_docs.select("doc_id"))
            .collect()
        } == set(bad_docs)
        docs = filtered_docs
    tokenized_row = corpus_pipeline.tokenize(spark, docs, corpus_dir).first()
    assert all(
        tokenized_row[name] == name for name in (*CONFLICTING_COLUMNS, *result_columns)
    )


def test_pipeline_tokenizes_cleaned_documents(spark, corpus_dir):
    reference_tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path())
    expected = []
    for doc_id, text in (CLEAN_DOCS | TRIMMED_DOCS).items():
        token_ids = reference_tokenizer.encode(text, add_bos=True, add_eos=True)
        expected.append(
            (doc_id, text, None, "web", len(text), token_ids, len(token_ids), True)
        )
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
