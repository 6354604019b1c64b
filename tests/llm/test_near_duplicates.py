import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from snaptide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    signatures,
)
from snaptide.llm.prefixes import parities, find_candidate_pairs
from snaptide.workspace import CheckpointScope
from tests.llm.corpus import documents, generate_text, words
from tests.support import assert_same_rows, create_df


def find_near_duplicates_brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        overlap = len(left_set & right_set)
        if (
            overlap
            and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap)
            and components[left_id] != components[right_id]
        ):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(words=4), SimilarityConfig(words=5)]
)
def test_groups_match_brute_force_near_similarity_threshold(spark, similarity):
    rng, texts = random.Random(similarity.words), []
    for seed in range(8):
        variants = [words(rng.choice([30, 120, 400]), seed)]
        for _ in range(35):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(0, len(variants[0]) // 30), rng
                )
            )
        texts += map(" ".join, variants)
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    expected = find_near_duplicates_brute_force(rows, similarity.words)
    assert 8 < sum(is_kept for *_, is_kept in expected) < len(rows) * 0.7
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), similarity).drop("text"), expected
    )


def test_handles_exact_threshold_short_and_long_texts_and_large_group(spark):
    rng = random.Random(1)
    long_text = generate_text(150_000, 1)
    base_words = words(200, 2)
    numeric_words = [str(i) for i in range(200)]
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        long_text,
        long_text[500:],
    ]
    texts += [
        " ".join(numeric_words[:103]),
        " ".join(numeric_words[:83]),
        " ".join(numeric_words[97:]),
        " ".join(numeric_words[118:]),
    ]
    texts += [" ".join(apply_random_edits(base_words, i % 2, rng)) for i in range(500)]
    rows = list(enumerate(texts))
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(4)).drop("text"),
        find_near_duplicates_brute_force(rows, 4),
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    expected = [(1, "a", 1, 1, True)] * 2 + [
        (2, "a", 1, 1, False),
        (2, "b", 1, 1, False),
        (3, "b", 1, 1, False),
    ]
    expected += [(None, "a", 1, None, True), (None, None, 0, None, True)]
    docs = documents(spark, [row[:2] for row in expected])
    assert_same_rows(group_near_duplicates(docs), expected)
    assert_same_rows(drop_near_duplicates(docs), [(1, "a"), (None, "a"), (None, None)])


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    def make_texts(offset):
        return pa.array(
            " ".join(f"{pair}-{word}" for word in range(offset, offset + size))
            for pair in range(100)
        )

    (_, left), (_, right) = (
        signatures(make_texts(offset), SimilarityConfig(words=1))
        for offset in (0, size // 4)
    )
    match_rates = (
        (np.frombuffer(b"".join(left), "<u2") == np.frombuffer(b"".join(right), "<u2"))
        .reshape(100, -1)
        .mean(1)
    )
    assert match_rates.mean() == pytest.approx(0.6, abs=0.02)
    assert match_rates.std() < 0.05


def test_candidate_pairs_include_all_similar_pairs_across_groups(spark):
    rng = random.Random(1)
    sets = [
        {
            *rng.sample(range(60), rng.randint(45, 60)),
            *rng.sample(range(60, 300), rng.randint(0, 12)),
        }
        for _ in range(300)
    ]
    rows = [
        (n, n % 40, list(elements), parities(np.array(list(elements))).tolist())
        for n, elements in enumerate(sets)
    ]
    expected = {
        frozenset((left_id, right_id))
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(sets), 2
        )
        if (left_id - right_id) % 40
        and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    }
    with CheckpointScope() as checkpoints:
        sets_df = create_df(
            spark,
            "member int, group int, elements array<long>, parities array<long>",
            rows,
        )
        assert (
            set(
                map(frozenset, find_candidate_pairs(sets_df, 80, checkpoints).collect())
            )
            == expected
            != set()
        )
