"""Vectorized 64-bit hashing of the words, k-grams and windows in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snaptide.llm.batches import flatten_binary, sizes_to_offsets, local_indices

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 16
_MAX_POSITIONS = 1 << _POSITION_BITS


class WordBatch(NamedTuple):
    """The words in a batch of texts. The words of text i have indices in [``offsets[i]``, ``offsets[i + 1]``)."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a fingerprint.

    In the text at index ``owner``, windows starting in [``start``, ``end``) have their minimum k-gram hash at ``anchor``.
    """

    owner: np.ndarray
    fingerprint: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def make_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    """Build a translation table for ``split_words`` that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def split_words(texts: pa.Array, table: bytes) -> WordBatch:
    """Translate each byte with ``table``, split the texts on spaces, and hash the resulting words."""
    raw_bytes, text_offsets = flatten_binary(texts)
    # A leading space separates each text from the previous one. Trailing spaces pad the last 8-byte read.
    data = (
        np.insert(raw_bytes, text_offsets[:-1], SPACE).tobytes().translate(table)
        + b" " * 8
    )
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]

    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * local_indices(chunk_counts)
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_values = uint64_view[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(chunk_values + remaining_bytes * _HASH_BASE),
        sizes_to_offsets(chunk_counts)[:-1],
    )
    return WordBatch(
        data,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
    )


def hash_kgrams(values: np.ndarray, k: int) -> np.ndarray:
    """Compute a rolling hash of every ``k`` consecutive values in O(log k) passes."""
    if len(values) < k:
        return np.zeros(0, np.uint64)
    hashes, length = values.astype(np.uint64), 1
    for bit in bin(k)[3:]:
        hashes = hashes[:-length] * pow(_HASH_BASE, length, 1 << 64) + hashes[length:]
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_BASE + values[length:]
            length += 1
    return mix64(hashes)


def winnow(values: np.ndarray, offsets: np.ndarray, k: int, window: int) -> WindowRuns:
    """Select the minimum ``k``-gram hash in every ``window`` consecutive values of each text, the leftmost on ties.

    Selection depends only on a window's content, so identical windows have the same fingerprint at the same relative
    position (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Returned positions are relative to the text's start.
    """
    if not 1 <= k <= window <= _MAX_POSITIONS // 2:
        raise ValueError(
            f"A window must hold its k-gram and at most {_MAX_POSITIONS // 2} values."
        )
    num_windows = len(values) - window + 1
    chunk_size = _MAX_POSITIONS // 2
    if num_windows < 1:
        return WindowRuns(*np.zeros((5, 0), np.int64))

    runs = []
    for chunk_start in range(0, num_windows, chunk_size):
        keys = (
            hash_kgrams(values[chunk_start : chunk_start + chunk_size + window - 1], k)
            >> _POSITION_BITS
            << _POSITION_BITS
        )
        min_keys = _sliding_minimum(
            keys | np.arange(len(keys), dtype=np.uint64), window - k + 1
        )
        run_starts = np.flatnonzero(np.r_[True, min_keys[1:] != min_keys[:-1]])
        fingerprints, positions = np.divmod(min_keys[run_starts], _MAX_POSITIONS)
        runs.append(
            [
                fingerprints.view(np.int64),
                positions.view(np.int64) + chunk_start,
                run_starts + chunk_start,
            ]
        )
    runs = np.hstack(runs)
    fingerprint, anchor, start = runs[:, np.diff(runs[1], prepend=-1) != 0]

    text_index = np.searchsorted(offsets, anchor, "right") - 1
    text_start = offsets[text_index]
    end = np.minimum(
        np.r_[start[1:], num_windows], offsets[text_index + 1] - window + 1
    )
    start = np.maximum(start, text_start)
    return WindowRuns(
        *(
            column[start < end]
            for column in (
                text_index,
                fingerprint,
                anchor - text_start,
                start - text_start,
                end - text_start,
            )
        )
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values
