import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptide.llm.repeats import longest_previous_factors, remove_repeats
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, to_tuples


def remove_repeats_brute_force(rows, length, keep_first):
    encoded_rows = sorted(
        (doc_id, (text or "").encode(), text) for doc_id, text in rows
    )
    window_counts = Counter(
        data[start : start + length]
        for _, data, _ in encoded_rows
        for start in range(len(data) - length + 1)
    )
    seen = set()
    for doc_id, data, text in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window_counts[window] > 1:
                if window in seen or not keep_first:
                    removal_mask[start : start + length] = b"\1" * length
                seen.add(window)
        runs = [
            (is_removed, list(offsets))
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
        ]
        kept_segments = [
            data[offsets[0] : offsets[-1] + 1]
            for is_removed, offsets in runs
            if not is_removed
        ]
        removed_spans = [
            {"start": offsets[0], "end": offsets[-1] + 1}
            for is_removed, offsets in runs
            if is_removed
        ]
        yield doc_id, text and "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        ), removed_spans, b"".join(kept_segments)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5), min_size=1
    ),
    st.integers(1, 5),
)
def test_longest_previous_factors(rows, min_length):
    factors, sources = longest_previous_factors(np.array(rows, np.uint8), min_length)
    for i, row in enumerate(rows):
        longest = max(
            (
                len(os.path.commonprefix([row, previous_row]))
                for previous_row in rows[:i]
            ),
            default=0,
        )
        assert factors[i] == (longest if longest >= min_length else 0)
        assert not factors[i] or (
            sources[i] < i and rows[sources[i]][:longest] == row[:longest]
        )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(
    ("length", "max_bucket"),
    [(7, 256), (40, 2)],
    ids=["whole buckets", "split buckets"],
)
def test_substring_deduplication_matches_brute_force(
    spark, keep_first, length, max_bucket
):
    rng = random.Random(length)
    passages = [
        "".join(rng.choices("abéè€\0😀", k=rng.randint(1, 60))) for _ in range(25)
    ]
    texts = [
        "".join(rng.choice(passages)[rng.randint(0, 9) :] for _ in range(4))
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "x" * length,
        "y" * (length + 1),
        "z" * 300,
        "pq" * 90,
        texts[0],
        "é" + "k" * length + "é",
    ]
    texts += [
        "©" + "k" * length + "è",
        "0123456789"[: length // 2],
        "abcdefghij"[: length // 2],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = remove_repeats(
        documents(spark, rows).repartition(3), length, keep_first, max_bucket
    )
    assert_same_rows(result, remove_repeats_brute_force(rows, length, keep_first))


def test_handles_long_texts_and_passage_shared_by_most_documents(spark):
    passage = generate_text(60, 1)
    long_text = generate_text(120_000, 2)
    rows = [
        (doc_id, f"{generate_text(9, doc_id)} {passage} {generate_text(9, -doc_id)}")
        for doc_id in range(10, 400)
    ]
    rows += [
        (1, long_text + passage + long_text[1000:1300]),
        (2, long_text[-199:]),
        (3, long_text[70_000:70_200]),
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows)),
        remove_repeats_brute_force(rows, 200, True),
    )


@pytest.mark.parametrize(("keep_first", "left"), [(True, "one two three"), (False, "")])
def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark, keep_first, left):
    rows = [
        (1, "one two three"),
        (1, "one two three"),
        (1, "something else"),
        (None, "something else"),
        (None, None),
    ]
    result = remove_repeats(documents(spark, rows), 8, keep_first)
    assert Counter(to_tuples(result.select("doc_id", "text"))) == Counter(
        [(1, left), (1, left), *rows[2:]]
    )


def test_collapses_long_single_character_run_with_one_anchor_per_window(spark):
    result = remove_repeats(documents(spark, [(1, f"<{'a' * 1_500_000}>")]))
    assert to_tuples(result.select("text")) == [("<a>",)]
