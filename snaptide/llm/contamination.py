"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are both fingerprinted by the minimum k-gram hash of each window of words. Identical
windows have the same fingerprint, so joining on fingerprints has no false negatives. Each candidate match is
expanded to its surrounding windows, which are verified by comparing their words with the item's.

A bounded-size bitmap of the benchmark's fingerprints prefilters the corpus, so very little of it is
shuffled. A benchmark that saturates the bitmap increases the shuffle size but does not change the results.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
)

from snaptide.llm import spans
from snaptide.llm.batches import add_batch_columns, build_struct_lists
from snaptide.llm.documents import (
    DOC_KEY,
    join_findings,
    broadcast_if_small,
    select_keyed_text,
    anti_join_docs,
)
from snaptide.llm.hashing import WindowRuns, make_translation_table, split_words, winnow
from snaptide.operators.common.groups import join_summary, null_safe_join
from snaptide.workspace import CheckpointScope, materialize

WINDOW_WORDS = 10

# A word is a run of ASCII letters, digits and non-ASCII characters.
_FOLDING = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_TABLE_BITS_PER_FINGERPRINT = 1024
_MAX_TABLE_BITS = 1 << 28
_WINNOWED = "n_words long, runs array<struct<length: int, fingerprint: long, start: int, passage: binary>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, the matched word ranges ``hit_spans``, the matching ``item_ids``, and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word matches if it is part of an occurrence of
    ``window`` consecutive words from an item, or of the whole item if that is shorter. Matching is case-insensitive
    for A-Z, and non-alphanumeric ASCII characters only act as word separators.

    Null and empty texts have no words, in either input. Items with a null id still match but are omitted from
    ``item_ids``, which is deduplicated and sorted. Documents are checked independently, so their ids and any
    duplicates don't affect the results.
    """
    with CheckpointScope() as checkpoints:
        scanned_docs, hits = _scan(docs, benchmark, window, checkpoints)
        word_counts = scanned_docs.select(*DOC_KEY, "n_words").distinct()
        findings = materialize(null_safe_join(word_counts, hits, DOC_KEY, "left"))
    return join_findings(
        docs,
        findings,
        n_words=col("n_words"),
        hit_spans=spans.spans_or_empty("spans"),
        item_ids=coalesce("item_ids", array()),
        contaminated=col("spans").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    with CheckpointScope() as checkpoints:
        _, hits = _scan(docs, benchmark, window, checkpoints)
        return anti_join_docs(
            docs, broadcast_if_small(materialize(hits.select(*DOC_KEY)))
        )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, checkpoints: CheckpointScope
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every document, and ``spans`` and ``item_ids`` for the contaminated ones."""
    winnow_items = partial(_winnow_texts, lengths=range(1, window + 1), table=None)
    items = add_batch_columns(
        benchmark.select("item_id", "text"), winnow_items, _WINNOWED, keep_text=False
    )
    item_runs = checkpoints.write(items.select("item_id", inline("runs")))
    lengths, num_runs = item_runs.agg(collect_set("length"), count("*")).first()

    winnow_docs = partial(
        _winnow_texts,
        lengths=lengths or [window],
        table=_build_fingerprint_bitmap(item_runs, num_runs),
    )
    scanned_docs = checkpoints.write(
        add_batch_columns(
            select_keyed_text(docs), winnow_docs, _WINNOWED, keep_text=False
        )
    )
    join_keys = ["length", "fingerprint"]
    candidates = join_summary(
        scanned_docs.select(*DOC_KEY, inline("runs")),
        item_runs.select(join_keys).distinct(),
        join_keys,
        "semi",
    )

    matches = join_summary(
        _explode_windows(candidates),
        _explode_windows(item_runs).select("words", "item_id").distinct(),
        ["words"],
    )
    hits = matches.groupBy(*DOC_KEY).agg(
        collect_set(spans.span(col("start"), col("start") + col("length"))).alias(
            "spans"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned_docs, hits.withColumn("spans", spans.merged(col("spans")))


def _build_fingerprint_bitmap(runs: DataFrame, num_runs: int) -> np.ndarray:
    """Build a bitmap of at most 32 MiB, setting the bit at each fingerprint modulo the number of bits."""
    bitmap = np.zeros(
        min(_MAX_TABLE_BITS, (num_runs + 1) * _TABLE_BITS_PER_FINGERPRINT) // 64,
        np.int64,
    )
    bit_index = col("fingerprint") % (64 * len(bitmap))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_blocks = (
        runs.groupBy(shiftright(bit_index, 6).alias("place"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap


def _winnow_texts(
    texts: pa.Array, lengths: Sequence[int], table: np.ndarray | None
) -> list:
    """Return each text's word count and its window runs, including the passage that each run covers.

    For documents, keep the runs of all ``lengths`` whose fingerprint is set in the bitmap ``table``. For benchmark
    items (``table`` is None), keep the runs of the longest window length that fits the item.
    """
    words = split_words(texts, _FOLDING)
    word_counts = np.diff(words.offsets)
    runs_by_length = []
    for length in lengths:
        runs = winnow(
            words.hashes, words.offsets, k=length - length // 3, window=length
        )
        if table is None:
            keep_mask = np.minimum(word_counts[runs.owner], max(lengths)) == length
        else:
            block_indices, bit_offsets = np.divmod(
                runs.fingerprint % (64 * len(table)), 64
            )
            keep_mask = (table[block_indices] >> bit_offsets & 1) == 1
        runs_by_length.append(
            [np.full(keep_mask.sum(), length), *(column[keep_mask] for column in runs)]
        )

    length, *columns = np.hstack(runs_by_length)
    runs = WindowRuns(*columns)
    first_word = words.offsets[runs.owner]
    byte_ranges = zip(
        words.starts[first_word + runs.start],
        words.ends[first_word + runs.end + length - 2],
    )
    passages = pa.array(
        [b" ".join(words.data[start:end].split()) for start, end in byte_ranges],
        pa.binary(),
    )
    fields = {
        "length": length,
        "fingerprint": runs.fingerprint,
        "start": runs.start,
        "passage": passages,
    }
    return [word_counts, build_struct_lists(runs.owner, len(texts), **fields)]


def _explode_windows(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per window, with that window's ``start`` and ``words``."""
    runs = runs.withColumn("passage", split(col("passage").cast("string"), " "))
    windows = runs.withColumn(
        "shift", explode(sequence(lit(0), size("passage") - col("length")))
    )
    words = array_join(F.slice("passage", col("shift") + 1, col("length")), " ")
    return windows.withColumns({"words": words, "start": col("start") + col("shift")})
