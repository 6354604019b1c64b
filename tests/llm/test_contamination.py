import random
import re
from itertools import groupby
from unittest import mock

import pytest

from snaptide.llm import contamination
from snaptide.llm.contamination import drop_contaminated, find_contamination
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def find_contamination_brute_force(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = split_words(text), set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        hit_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, text, len(words), hit_spans, sorted(
            matched_item_ids - {None}
        ), bool(hit_positions)


@pytest.mark.parametrize(
    "table_bits", [64, 1 << 28], ids=["full bit table", "sparse bit table"]
)
def test_contamination_matches_brute_force(spark, table_bits):
    rng = random.Random(table_bits)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "É1"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, random_text(n_words))
        for item_id, n_words in enumerate([5, 6, 7, 8, 9, 10, 11, 40, 40, 300])
    ]
    items += [
        (20, None),
        (21, " ?"),
        (22, "Rare"),
        (22, "rare!"),
        (None, "no owner"),
        (23, "b " * 30),
        items[3],
    ]
    rows = [(doc_id, random_text(rng.randint(0, 200))) for doc_id in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (None, "so RARE"),
        (None, "no  owner"),
        (7, "b " * 9),
        *[(8, "b " * 10)] * 2,
    ]
    expected = list(find_contamination_brute_force(rows, items, 10))
    docs = documents(spark, rows)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    with mock.patch.object(contamination, "_MAX_TABLE_BITS", table_bits):
        assert_same_rows(find_contamination(docs, benchmark), expected)
        assert_same_rows(
            drop_contaminated(docs, benchmark),
            [row[:2] for row in expected if not row[-1]],
        )


def test_detects_ten_word_overlap_at_end_of_long_text_and_ignores_nine_word_overlap(
    spark,
):
    item_text = generate_text(40, 1)
    rows = [
        (1, f"{generate_text(250_000, 2)} {' '.join(item_text.split()[5:15])}"),
        (2, " ".join(item_text.split()[5:14])),
    ]
    result = find_contamination(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, [(7, item_text)])
    )
    assert_same_rows(
        result.select("doc_id", "hit_spans"),
        [(1, [{"start": 250_000, "end": 250_010}]), (2, [])],
    )


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        documents(spark, [(1, "two words")]), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_same_rows(result, [(1, "two words", 2, [], [], False)])
