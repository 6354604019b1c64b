"""Exact substring deduplication using suffix arrays and longest previous factors.

A single corpus-wide suffix array would shuffle every byte many times. Only suffixes with the same first
``min_length`` bytes (their *window*) need to be colocated, so the array is built in buckets:

1. Winnowing assigns each window an anchor that depends only on its content and determines its bucket.
2. Consecutive windows with the same anchor are shuffled together as a *segment*, and only if their bucket
   contains another segment. Identical segments are deduplicated, keeping their first position and count.
3. Each task sorts the suffixes in its buckets. The previous and next smaller positions in that order
   give each suffix its longest earlier match (Crochemore and Ilie, "Computing Longest Previous Factor
   in Linear Time and Applications", 2008).

Hashes are used only for partitioning. Duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from snaptide.functions.reuse import let
from snaptide.llm import spans
from snaptide.llm.batches import (
    add_batch_columns,
    chunk_by_size,
    flatten_binary,
    build_struct_lists,
    local_indices,
)
from snaptide.llm.documents import (
    DOC_KEY,
    join_findings,
    broadcast_if_small,
    select_keyed_text_with_id,
    text_or_empty,
)
from snaptide.llm.hashing import winnow
from snaptide.operators.common.groups import join_summary
from snaptide.workspace import CheckpointScope, materialize

MIN_LENGTH = 200
MAX_BUCKET_SEGMENTS = 256

_BYTES_PER_SORT = 1 << 21
_BLOCK_WINDOWS = 1 << 14
_BLOCK_KEY = [*DOC_KEY, "offset"]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    max_bucket: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    If ``keep_first`` is false, the first occurrence is removed too. Matches never cross document boundaries,
    may overlap, and are computed on the original input. Buckets with more than ``max_bucket`` segments are split.

    Adds ``removed_spans`` (the maximal removed byte ranges) and ``kept_bytes`` (the remaining bytes). ``text``
    retains only the characters with all their bytes intact. Null, empty and short texts and rows without an id
    are unchanged. Rows with the same id and text are duplicates that tie for first occurrence, so with
    ``keep_first`` they all retain it.
    """
    repeats = broadcast_if_small(find_repeats(docs, min_length, keep_first, max_bucket))
    removed_spans = spans.spans_or_empty("spans")
    return join_findings(
        docs,
        repeats,
        text=when(col("spans").isNull(), col("text")).otherwise(
            _remove_spans(removed_spans, whole_characters=True)
        ),
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(removed_spans, whole_characters=False).cast("binary"),
    )


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    max_bucket: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return the byte ``spans`` that ``remove_repeats`` would remove, omitting documents that have none."""
    blocks = _split_into_blocks(select_keyed_text_with_id(docs), min_length)
    with CheckpointScope() as checkpoints:
        runs = checkpoints.write(
            add_batch_columns(
                blocks,
                partial(_compute_anchor_runs, length=min_length),
                "runs array<struct<bucket: long, anchor: int, start: int, end: int>>",
                keep_text=False,
            )
        )
        candidates = checkpoints.write(
            _find_candidate_runs(runs, max_bucket), replacing=runs
        )
        segments = checkpoints.write(
            _deduplicate_segments(
                _extract_segments(blocks.join(candidates, _BLOCK_KEY), min_length)
            )
        )
        buckets = (
            _split_skewed_buckets(segments, min_length, max_bucket, checkpoints)
            .repartition("bucket")
            .groupBy("bucket")
            .agg(
                collect_list(struct(*DOC_KEY, "start", "copies", "bytes")).alias(
                    "segments"
                ),
                F.sum(F.length("bytes") - (min_length - 1)).alias("windows"),
            )
        )
        retained_runs = buckets.mapInArrow(
            partial(_search_buckets, length=min_length, keep_first=keep_first),
            "doc_id long, version long, start int, end int",
        )
        return materialize(
            _compute_duplicate_spans(candidates, retained_runs, min_length)
        )


def longest_previous_factors(
    suffixes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's longest common prefix length with any earlier row, and the index of that row.

    Matches shorter than ``min_length`` are reported as length 0.
    """
    n_suffixes, suffix_length = suffixes.shape
    suffix_array = np.argsort(suffixes.view(f"S{suffix_length}").ravel(), kind="stable")
    sorted_suffixes = suffixes[suffix_array]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffix_length)

    prev_matches = _match_previous_smaller(suffix_array, lcp, min_length)
    next_matches = _match_previous_smaller(suffix_array[::-1], lcp[::-1], min_length)[
        :, ::-1
    ]
    factors = np.empty((2, n_suffixes), np.int64)
    factors[:, suffix_array] = np.where(
        prev_matches[0] >= next_matches[0], prev_matches, next_matches
    )
    return factors[0], factors[1]


def _match_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """For each rank, return the common prefix length with the previous smaller position, and that position."""
    pointers = np.arange(len(positions)) - 1
    lengths = np.r_[0, lcp]
    active = np.flatnonzero(lengths >= min_length)
    while (active := active[positions[pointers[active]] > positions[active]]).size:
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
        active = active[lengths[active] >= min_length]
    return np.stack([np.where(lengths >= min_length, lengths, 0), positions[pointers]])


def _split_into_blocks(docs: DataFrame, length: int) -> DataFrame:
    """Split each text into overlapping byte blocks to bound row size and spread long texts across tasks."""

    def build_blocks(data: Column) -> Column:
        def build_block(offset: Column) -> Column:
            content = substring(data, offset + 1, _BLOCK_WINDOWS + length - 1)
            return struct(offset.alias("offset"), content.alias("text"))

        return transform(
            sequence(lit(0), F.length(data) - length, lit(_BLOCK_WINDOWS)), build_block
        )

    eligible_docs = docs.filter(octet_length("text") >= length)
    return eligible_docs.select(
        *DOC_KEY, inline(let(col("text").cast("binary"), build_blocks))
    )


def _compute_anchor_runs(texts: pa.Array, length: int) -> list[pa.Array]:
    runs = winnow(*flatten_binary(texts), k=max(1, length // 5), window=length)
    return [
        build_struct_lists(
            runs.owner,
            len(texts),
            bucket=runs.fingerprint,
            anchor=runs.anchor,
            start=runs.start,
            end=runs.end,
        )
    ]


def _find_candidate_runs(runs: DataFrame, max_bucket: int) -> DataFrame:
    """Return each block's runs that share a bucket with another run and so may contain duplicates.

    Windows within a run are always distinct, because each contains the anchor at a different offset.
    """
    runs = runs.select(*_BLOCK_KEY, inline("runs"))
    shared_buckets = runs.groupBy("bucket").count().filter(col("count") > 1)
    absolute_positions = (
        (col("offset") + col(name)).alias(name) for name in ("anchor", "start", "end")
    )
    run = struct(
        "bucket", (col("count") > max_bucket).alias("crowded"), *absolute_positions
    )
    return (
        join_summary(runs, shared_buckets, ["bucket"])
        .groupBy(*_BLOCK_KEY)
        .agg(collect_set(run).alias("runs"))
    )


def _extract_segments(blocks: DataFrame, length: int) -> DataFrame:
    def build_segment(data: Column, run: Column) -> Column:
        content = substring(
            data, run.start - col("offset") + 1, run.end - run.start + (length - 1)
        )
        return run.dropFields("end").withField("bytes", content)

    segments = let(
        col("text").cast("binary"),
        lambda data: transform("runs", lambda run: build_segment(data, run)),
    )
    return blocks.select(*DOC_KEY, lit(1).alias("copies"), inline(segments))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Collapse identical segments into one row with the earliest position and the total number of copies."""
    first_occurrence = F.min(struct(*DOC_KEY, "start", "anchor")).alias("first")
    grouped = segments.groupBy("bucket", "crowded", "bytes").agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    return grouped.select("bucket", "crowded", "bytes", "copies", "first.*")


def _split_skewed_buckets(
    segments: DataFrame, length: int, max_bucket: int, checkpoints: CheckpointScope
) -> DataFrame:
    """Rebucket the windows of skewed buckets: first as short runs, then individually where skew remains."""
    is_skewed = col("crowded")
    subsegments = checkpoints.write(
        _split_segments(segments.filter(is_skewed), length, width=max(1, length // 12))
    ).drop("crowded")
    skew_flags = subsegments.groupBy("bucket").agg(
        (count("*") > max_bucket).alias("crowded")
    )
    subsegments = join_summary(subsegments, skew_flags, ["bucket"])
    single_windows = _split_segments(subsegments.filter(is_skewed), length, width=1)
    return (
        segments.unionByName(subsegments).filter(~is_skewed).unionByName(single_windows)
    )


def _split_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments every ``width`` windows from the anchor, and rebucket each part by the bytes its windows share."""
    start, anchor = col("start"), col("anchor")
    last_window = start + F.length("bytes") - length
    cells = sequence(
        floor((anchor - last_window) / width), floor((anchor - start) / width)
    )
    cell_last = (anchor - col("cell") * width).cast("int")
    first = greatest(start, cell_last - (width - 1))
    last = least(last_window, cell_last)
    subsegments = segments.withColumn("cell", explode(cells)).withColumns(
        {
            "bucket": xxhash64(
                "cell", substring("bytes", cell_last - start + 1, length - width + 1)
            ),
            "bytes": substring("bytes", first - start + 1, last - first + length),
            "start": first,
        }
    )
    return _deduplicate_segments(subsegments)


def _search_buckets(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_by_size(
            batch["windows"].to_numpy() * length, _BYTES_PER_SORT
        ):
            yield _find_windows_to_keep(
                pc.list_flatten(batch["segments"][start:stop]), length, keep_first
            )


def _find_windows_to_keep(
    segments: pa.StructArray, length: int, keep_first: bool
) -> pa.RecordBatch:
    """The runs of window starts that turn out to be no copy, among the segments of whole buckets."""
    segments = pa.RecordBatch.from_struct_array(segments).sort_by(
        [(key, "ascending") for key in (*DOC_KEY, "start")]
    )
    data, offsets = flatten_binary(segments["bytes"])
    window_counts = np.diff(offsets) - (length - 1)
    segment_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    local_offsets = local_indices(window_counts)
    factors, sources = longest_previous_factors(
        sliding_window_view(data, length)[offsets[segment_indices] + local_offsets],
        length,
    )

    keep = factors < length
    if not keep_first:
        keep[sources[~keep]] = False
        keep &= segments["copies"].to_numpy()[segment_indices] == 1
    continues_run = keep & np.roll(keep, 1) & (local_offsets > 0)
    is_run_start = keep & ~continues_run
    is_run_end = keep & ~np.roll(continues_run, -1)
    positions = (segments["start"].to_numpy()[segment_indices] + local_offsets).astype(
        np.int32
    )
    doc_keys = {
        key: segments[key].take(segment_indices[is_run_start]) for key in DOC_KEY
    }
    return pa.record_batch(
        {**doc_keys, "start": positions[is_run_start], "end": positions[is_run_end] + 1}
    )


def _compute_duplicate_spans(
    candidates: DataFrame, retained_runs: DataFrame, length: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that were not retained.

    Boundaries that occur an even number of times cancel out. The rest alternate between span starts and ends.
    """
    runs = candidates.select(*DOC_KEY, inline(spans.merged(col("runs")))).unionByName(
        retained_runs
    )
    boundaries = runs.select(*DOC_KEY, explode(array("start", "end")).alias("edge"))
    boundaries = (
        boundaries.groupBy(*DOC_KEY, "edge").count().filter(col("count") % 2 == 1)
    )
    doc_boundaries = boundaries.groupBy(*DOC_KEY).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    starts = F.filter("edges", lambda _, i: i % 2 == 0)
    ends = F.filter("edges", lambda _, i: i % 2 == 1)
    byte_spans = zip_with(
        starts, ends, lambda start, end: spans.span(start, end + (length - 1))
    )
    return doc_boundaries.select(*DOC_KEY, spans.merged(byte_spans).alias("spans"))


def _remove_spans(removed_spans: Column, whole_characters: bool) -> Column:
    """Return the text outside ``removed_spans``. The result may be invalid UTF-8 unless ``whole_characters`` is set."""

    def align_offset(data: Column, offset: Column, direction: int) -> Column:
        nearby_offsets = array(
            *(offset + direction * distance for distance in range(4))
        )
        char_boundaries = F.filter(
            nearby_offsets,
            lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
        )
        return coalesce(get(char_boundaries, 0), offset) if whole_characters else offset

    def concat_remaining_text(data: Column) -> Column:
        gaps = transform(
            spans.gaps(removed_spans, F.length(data)),
            lambda gap: spans.span(
                align_offset(data, gap.start, 1), align_offset(data, gap.end, -1)
            ),
        )
        substrings = transform(
            gaps,
            lambda gap: substring(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return array_join(substrings, "")

    return let(text_or_empty().cast("binary"), concat_remaining_text)
