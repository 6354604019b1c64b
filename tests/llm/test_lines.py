import random

import pytest

from snaptide.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows


def deduplicate_lines_brute_force(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )


@pytest.mark.parametrize("size", [1, 3])
def test_line_deduplication_matches_brute_force(spark, size):
    rng = random.Random(size)
    lines = ["a", " a\r", "A", "b", "ab", "é", "c", "d", "e", "", " \t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(300)]
    texts += [
        "same\n" * 9,
        generate_text(200_000, 1, words_per_line=2)
        + "\n"
        + generate_text(50, 1, words_per_line=2),
    ]
    rows = list(zip(rng.sample(range(-400, 400), len(texts)), texts))
    result = remove_repeated_lines(documents(spark, rows).repartition(3), size)
    assert_same_rows(
        result.drop("removed_lines"), deduplicate_lines_brute_force(rows, size)
    )


def test_handles_nulls_duplicate_ids_and_fully_removed_documents(spark):
    unchanged = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (3, "x\ny\nz"),
        (4, None),
        (5, ""),
        (6, "a\nb"),
    ]
    docs = documents(spark, [*unchanged, (2, "a\n\nb\nc\n"), (3, "own\na\nb\nc")])
    changed = [(2, "", [{"start": 0, "end": 4}]), (3, "own", [{"start": 1, "end": 4}])]
    assert_same_rows(
        remove_repeated_lines(docs), [*((*row, []) for row in unchanged), *changed]
    )
    assert_same_rows(drop_repeated_lines(docs), [*unchanged, (3, "own")])
