"""Inputs to the quality classifier: heuristic labeling function votes and hashed features.

All signals are language-agnostic. Non-ASCII bytes are treated as caseless letters.
"""

import string
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snaptide.llm.batches import local_indices
from snaptide.llm.hashing import (
    WHITE_SPACE,
    make_translation_table,
    hash_kgrams,
    mix64,
    split_words,
)

LOWER, UPPER, WIDE, DIGIT, STOP, MARK, SYMBOL = (1 << bit for bit in range(7))
LETTER = LOWER | UPPER | WIDE
GOOD, ABSTAIN, BAD = 1, 0, -1

# Character class of each byte. STOP is clause-ending punctuation; MARK is other punctuation common in prose.
_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
_BYTE_CLASSES[128:] = WIDE
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = LOWER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = UPPER
_BYTE_CLASSES[list(string.digits.encode())] = DIGIT
_BYTE_CLASSES[list(b".,;:?")] = STOP
_BYTE_CLASSES[list(b"'\"()-")] = MARK
_BYTE_CLASSES[ord(" ")] = 0

_TRANSLATION_TABLE = make_translation_table(WHITE_SPACE, lower_case=False)
_PHRASE_WORDS = 4
_LONG_WORD_LENGTH = 8


class WordStats:
    """Word-level statistics for a batch of texts. ``n_words`` and ``mean`` are per text; the rest are per word."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, _TRANSLATION_TABLE)
        byte_classes = np.frombuffer(
            words.data.translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        self.n_words = np.diff(words.offsets)
        self._offsets = words.offsets
        self.owner = np.repeat(np.arange(len(texts), dtype=np.uint64), self.n_words)
        self.place = local_indices(self.n_words)
        self.hash = words.hashes
        self.length = words.ends - words.starts
        self.kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.last_kind = byte_classes[words.ends - 1]
        self.is_echo = (self.hash == np.roll(self.hash, 1)) & (self.place > 0)

    def has(self, class_mask: int) -> np.ndarray:
        """Return whether each word contains a byte of any class in ``class_mask``."""
        return self.kinds & class_mask != 0

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text. For boolean values, this is the fraction that are true."""
        return np.diff(np.r_[0, np.cumsum(values)][self._offsets]) / np.maximum(
            self.n_words, 1
        )

    @cached_property
    def is_repeat(self) -> np.ndarray:
        """Whether each word occurs earlier in the same text."""
        return self._seen_before(self.hash)

    @cached_property
    def ends_repeated_phrase(self) -> np.ndarray:
        """Whether each word ends an n-gram that occurs earlier in the same text."""
        ngram_hashes = self.hash.copy()
        ngram_hashes[_PHRASE_WORDS - 1 :] = hash_kgrams(self.hash, _PHRASE_WORDS)
        return self._seen_before(
            np.where(
                self.place < _PHRASE_WORDS - 1, self.place.view(np.uint64), ngram_hashes
            )
        )

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        index_bits = len(hashes).bit_length()
        sorted_keys = np.sort(
            mix64(mix64(hashes) + self.owner) << index_bits
            | np.arange(len(hashes), dtype=np.uint64)
        )
        seen = np.zeros(len(hashes), bool)
        seen[
            sorted_keys[1:][(sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0]
            & ((1 << index_bits) - 1)
        ] = True
        return seen


class LabelingFunction(NamedTuple):
    """A heuristic that votes when ``measure`` reaches the ``good`` or ``bad`` threshold. Abstains below ``min_words``."""

    name: str
    measure: Callable[[WordStats], np.ndarray]
    good: float
    bad: float
    min_words: int = 5


# Several of these detect each common type of low-quality text (menus, keyword stuffing, all caps, symbol noise, repetition).
LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", lambda words: words.mean(words.has(SYMBOL)), good=0.1, bad=0.25
    ),
    LabelingFunction(
        "symbol_endings",
        lambda words: words.mean(words.last_kind == SYMBOL),
        good=0.1,
        bad=0.2,
    ),
    LabelingFunction(
        "letterless_words",
        lambda words: words.mean(~words.has(LETTER)),
        good=0.2,
        bad=0.3,
        min_words=15,
    ),
    LabelingFunction(
        "capitals",
        lambda words: words.mean(words.kinds & (UPPER | LOWER) == UPPER),
        good=0.3,
        bad=0.5,
    ),
    LabelingFunction(
        "plain_words",
        lambda words: words.mean(words.has(LOWER | WIDE) & ~words.has(DIGIT | SYMBOL)),
        0.75,
        0.65,
    ),
    LabelingFunction(
        "short_words",
        lambda words: words.mean(words.has(LETTER) & (words.length <= 4)),
        0.15,
        0.05,
        20,
    ),
    LabelingFunction(
        "echoes", lambda words: words.mean(words.is_echo), good=0.15, bad=0.3
    ),
    LabelingFunction(
        "repeated_phrases",
        lambda words: words.mean(words.ends_repeated_phrase),
        good=0.3,
        bad=0.4,
    ),
    LabelingFunction(
        "vocabulary",
        lambda words: words.mean(~words.is_repeat) * np.sqrt(words.n_words),
        3.0,
        2.5,
        20,
    ),
)


def votes(texts: pa.Array, labellers: Sequence[LabelingFunction]) -> np.ndarray:
    """Return a matrix of ``GOOD``, ``BAD`` or ``ABSTAIN``, with a row per text and a column per labeling function."""
    words = WordStats(texts)
    vote_matrix = np.full((len(texts), len(labellers)), ABSTAIN, np.int8)
    for column, labeling_fn in zip(vote_matrix.T, labellers):
        normalized_score = (labeling_fn.measure(words) - labeling_fn.good) / (
            labeling_fn.bad - labeling_fn.good
        )
        has_min_words = words.n_words >= labeling_fn.min_words
        column[has_min_words & (normalized_score <= 0)] = GOOD
        column[has_min_words & (normalized_score >= 1)] = BAD
    return vote_matrix


def features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as (document indices, slots, values), sorted by document and slot.

    Words, word shapes and shape bigrams are hashed into 2 ** ``hash_bits`` slots. A shape encodes a word's
    character classes, its length and whether it repeats the previous word. Each value is the square root of
    the slot's count divided by the text's word count.
    """
    words = WordStats(texts)
    shapes = (
        words.kinds.astype(np.uint64) << 9
        | words.last_kind.astype(np.uint64) << 1
        | words.is_echo
    )
    prev_shapes = np.where(words.place > 0, np.roll(shapes, 1), shapes)
    lengths = np.minimum(words.length, _LONG_WORD_LENGTH).astype(np.uint64)
    feature_hashes = (
        words.hash,
        mix64(shapes),
        mix64(shapes | lengths << 16),
        mix64(shapes | prev_shapes << 32),
    )
    keys, counts = np.unique(
        [
            words.owner << hash_bits | hashes >> (64 - hash_bits)
            for hashes in feature_hashes
        ],
        return_counts=True,
    )
    doc_indices = (keys >> hash_bits).view(np.int64)
    return (
        doc_indices,
        (keys & ((1 << hash_bits) - 1)).astype(np.int32),
        np.sqrt(counts / words.n_words[doc_indices]),
    )
