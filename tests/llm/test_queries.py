import inspect
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from snaptide.llm import queries, statements
from snaptide.llm.contamination import find_contamination
from snaptide.llm.datasets import load, resolve_tokenizer_path
from snaptide.llm.licenses import scan_licenses
from snaptide.llm.lines import remove_repeated_lines
from snaptide.llm.near_duplicates import group_near_duplicates
from snaptide.llm.pieces import encode
from snaptide.llm.quality import score_quality, train_quality_model
from snaptide.llm.repeats import remove_repeats
from snaptide.llm.shards import assign_shards, build_shard_directory
from snaptide.llm.token_counts import count_tokens
from tests.llm import test_lines, test_repeats
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import assert_same_rows, run_in_parallel, to_tuples

TABLES = ("documents", "embeddings", "benchmark")

# Operators keyed by one of the output columns they add.
OPERATORS = {
    "removed_spans": remove_repeats,
    "token_ids": lambda docs: encode(docs, resolve_tokenizer_path()),
    "shard": lambda docs: assign_shards(docs, build_shard_directory(docs)),
    "n_words": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "licenses": scan_licenses,
    "quality_score": lambda docs: score_quality(docs, train_quality_model(docs)),
    "n_tokens": lambda docs: count_tokens(docs, resolve_tokenizer_path()),
    "component_id": group_near_duplicates,
    "removed_lines": remove_repeated_lines,
}


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return to_tuples(load(spark, str(data_dir), "documents").select("doc_id", "text"))


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "benchmark_contamination",
        "near_duplicate_groups",
        "repeated_lines",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = getattr(queries, name)(spark, str(data_dir))
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.execute(getattr(statements, name.upper()))
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result, expected.fetchall())


def test_repeated_substrings_matches_brute_force(spark, data_dir, rows):
    byte_sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            byte_sizes[doc_id],
            byte_sizes[doc_id] - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, _, removed_spans, kept_bytes in test_repeats.remove_repeats_brute_force(
            rows, 200, keep_first=False
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, str(data_dir)), expected)


def test_repeated_lines_matches_brute_force(spark, data_dir, rows):
    result = (
        queries.repeated_lines(spark, str(data_dir)).select("doc_id", "text").dropna()
    )
    assert_same_rows(
        result,
        test_lines.deduplicate_lines_brute_force(
            [row for row in rows if row[1] is not None], 3
        ),
    )


def test_token_queries_match_sentencepiece(spark, data_dir, rows):
    reference_tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path())
    expected_digests = []
    expected_counts = []
    for doc_id, text in rows:
        token_ids = reference_tokenizer.encode(text or "", add_bos=True, add_eos=True)
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            reference_tokenizer.decode(token_ids).encode(),
        )
        expected_digests.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append(
            (
                doc_id,
                len((text or "").encode()),
                len(token_ids) - 2,
                len(token_ids) - 2 > 4096,
            )
        )
    assert_same_rows(queries.piece_round_trip(spark, str(data_dir)), expected_digests)
    assert_same_rows(queries.token_counts(spark, str(data_dir)), expected_counts)


def test_empty_tables_return_no_rows(spark, data_dir, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(data_dir / f"{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    query_functions = dict(
        inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
    )

    def check_query(name):
        assert query_functions[name](spark, str(tmp_path)).collect() == []

    run_in_parallel(check_query, query_functions)


def test_extra_columns_pass_through_and_output_columns_are_overwritten(spark):
    def check_operator(output_column):
        docs = with_conflicting_columns(
            documents(spark, [(1, "a few words"), (2, None)]), output_column.upper()
        )
        result = OPERATORS[output_column](docs)
        assert [name for name in result.columns if name.lower() == output_column] == [
            output_column
        ]
        result_rows = result.collect()
        assert len(result_rows) == 2
        assert all(
            row[name] == name and row[output_column] != output_column.upper()
            for row in result_rows
            for name in CONFLICTING_COLUMNS
        )

    run_in_parallel(check_operator, OPERATORS)
