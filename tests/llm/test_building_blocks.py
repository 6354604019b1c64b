import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptide.llm import spans
from snaptide.llm.batches import chunk_by_size, sizes_to_offsets
from snaptide.llm.documents import broadcast_if_small
from snaptide.llm.hashing import (
    WHITE_SPACE,
    make_translation_table,
    hash_kgrams,
    split_words,
    winnow,
)
from tests.support import evaluate_column_function


@settings(deadline=None)
@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_chunk_by_size_fills_chunks_up_to_limit(sizes, limit):
    ranges = list(chunk_by_size(sizes, limit))
    assert [index for start, stop in ranges for index in range(start, stop)] == list(
        range(len(sizes))
    )
    for start, stop in ranges:
        assert sum(sizes[start:stop]) <= limit or stop == start + 1
        assert stop == len(sizes) or sum(sizes[start : stop + 1]) > limit


@settings(deadline=None)
@given(st.lists(st.text("aAbé\0 \n", max_size=40), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_words(
        pa.array(["skipped", *texts])[1:], make_translation_table(WHITE_SPACE)
    )
    expected = [text.encode().lower().split() for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert [
        actual.data[start:end] for start, end in zip(actual.starts, actual.ends)
    ] == all_words
    assert list(np.diff(actual.offsets)) == list(map(len, expected))
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.sampled_from([0, 1, 7, 30, 33_000]), min_size=1, max_size=4),
    st.integers(1, 7),
    st.integers(0, 9),
)
def test_winnow_selects_leftmost_min_hash_per_window(lengths, k, extra_length):
    offsets = sizes_to_offsets(lengths)
    window = k + extra_length
    values = np.random.default_rng(k).integers(0, 3, offsets[-1], np.uint8)
    runs = winnow(values, offsets, k, window)
    for doc_index, length in enumerate(lengths):
        doc_mask = runs.owner == doc_index
        if length < window:
            assert not doc_mask.any()
            continue
        kgram_hashes = hash_kgrams(
            values[offsets[doc_index] : offsets[doc_index + 1]], k
        )
        argmins = np.lib.stride_tricks.sliding_window_view(
            kgram_hashes, extra_length + 1
        ).argmin(axis=1)
        assert np.array_equal(
            np.repeat(runs.anchor[doc_mask], (runs.end - runs.start)[doc_mask]),
            argmins + np.arange(len(argmins)),
        )
        assert len(set(runs.anchor[doc_mask])) == doc_mask.sum()


def test_merges_nested_adjacent_and_duplicate_spans(spark):
    input_spans = [(9, 10), (0, 8), (2, 3), (4, 5), (10, 12), (20, 21), (20, 21)]
    result = evaluate_column_function(
        spark, spans.merged, [input_spans, []], spans.SPANS_SCHEMA
    )
    assert [[tuple(span.values()) for span in row] for row in result] == [
        [(0, 8), (9, 12), (20, 21)],
        [],
    ]


def test_broadcasts_only_within_row_limit(spark, capsys):
    for max_rows, expect_broadcast in ((10, True), (9, False)):
        broadcast_if_small(spark.range(10), max_rows).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast
