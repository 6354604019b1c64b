"""Token counting with the tokenizer's native library. Python workers return only counts, not the tokens."""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from snaptide.llm.batches import (
    BATCH_BYTES,
    add_batch_columns,
    chunk_by_size,
    sizes_to_offsets,
)
from snaptide.llm.pieces import SPACE_MARKER, read_model, find_unsupported_features

CONTEXT_LIMIT = 4096
CHUNK_CHARACTERS = 256

# Matches a single space between two alphanumeric characters. Word-based pre-tokenizers end a token before it.
_WORD_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


class _TokenCounter(NamedTuple):
    """A token counting function and its chunking rule: prepend ``prefix``, then split before any ``boundary`` match."""

    lengths: Callable[[list[str]], list[int]]
    boundary: re.Pattern | None = None
    prefix: str = ""


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = CONTEXT_LIMIT,
    batch_bytes: int = BATCH_BYTES,
    part_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens`` exceeds ``limit``).

    A ``.json`` file is loaded with the tokenizers library and any other file with sentencepiece. No BOS, EOS or
    padding tokens are added and nothing is truncated. Texts are split into chunks of about ``part_characters``
    and encoded in batches of ``batch_bytes``. Splits happen only where they cannot change the count, so text with
    no safe boundary is encoded whole, as is all text if the tokenizer applies normalisation.

    Null and empty texts have zero bytes and zero tokens. Invalid UTF-8 is decoded as U+FFFD. Rows are processed
    independently, so ids, ties and duplicates do not affect the result. No shuffle is required.
    """
    count_fn = partial(
        _count_batch,
        load=(
            _load_json_counter
            if tokenizer_path.endswith(".json")
            else _load_sentencepiece_counter
        ),
        model=read_model(docs.sparkSession, tokenizer_path),
        batch_bytes=batch_bytes,
        part_characters=part_characters,
    )
    with_counts = add_batch_columns(
        docs,
        count_fn,
        "n_bytes long, n_tokens long",
        keep_text=False,
        batch_bytes=batch_bytes,
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def _count_batch(
    texts: pa.Array,
    load: Callable[[bytes], _TokenCounter],
    model: bytes,
    batch_bytes: int,
    part_characters: int,
) -> list:
    counter = load(model)
    chunks_per_text = [
        list(
            _split_into_chunks(text.decode(errors="replace"), counter, part_characters)
        )
        for text in texts.to_pylist()
    ]
    chunks = [chunk for text_chunks in chunks_per_text for chunk in text_chunks]
    token_counts = np.zeros(len(chunks), np.int64)
    for start, stop in chunk_by_size(
        [len(chunk.encode()) for chunk in chunks], batch_bytes
    ):
        token_counts[start:stop] = counter.lengths(chunks[start:stop])
    return [
        pc.binary_length(texts),
        np.add.reduceat(
            token_counts, sizes_to_offsets(list(map(len, chunks_per_text)))[:-1]
        ),
    ]


def _split_into_chunks(
    text: str, counter: _TokenCounter, chunk_size: int
) -> Iterator[str]:
    text, start = text and counter.prefix + text, 0
    while counter.boundary and (
        match := counter.boundary.search(text, start + chunk_size)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


@lru_cache(1)
def _load_sentencepiece_counter(model: bytes) -> _TokenCounter:
    """Build a token counter from a SentencePiece model.

    Merges cannot cross a boundary that no vocabulary piece spans, so it is safe to split before a character that
    never merges, or at the start of a word if no piece spans words.
    """
    model_proto = ModelProto.FromString(model)
    boundary = None
    prefix = ""
    if not find_unsupported_features(model_proto):
        pieces = [
            entry.piece for entry in model_proto.pieces if entry.type == entry.NORMAL
        ]
        mergeable_chars = "".join(
            sorted(
                {character for piece in pieces if len(piece) > 1 for character in piece}
            )
        )
        has_multiword_pieces = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        word_start_pattern = "" if has_multiword_pieces else f"|(?<![ {SPACE_MARKER}]) "
        boundary = re.compile(f"[^ {re.escape(mergeable_chars)}]{word_start_pattern}")
        # Add the dummy prefix once per text; sentencepiece would otherwise prepend it to every chunk.
        prefix, model_proto.normalizer_spec.add_dummy_prefix = (
            " " * model_proto.normalizer_spec.add_dummy_prefix,
            False,
        )
    processor = SentencePieceProcessor(model_proto=model_proto.SerializeToString())
    return _TokenCounter(
        lambda chunks: list(map(len, processor.encode(chunks, num_threads=1))),
        boundary,
        prefix,
    )


@lru_cache(1)
def _load_json_counter(model: bytes) -> _TokenCounter:
    tokenizer = Tokenizer.from_buffer(model)
    config = json.loads(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_word_based = pre_tokenizer.get("type") in (
        "ByteLevel",
        "Whitespace",
        "WhitespaceSplit",
        "BertPreTokenizer",
    )
    added_tokens_span_spaces = any(
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    )
    can_split = (
        is_word_based
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
        and not added_tokens_span_spaces
    )
    return _TokenCounter(
        lambda chunks: list(
            map(len, tokenizer.encode_batch_fast(chunks, add_special_tokens=False))
        ),
        _WORD_BOUNDARY if can_split else None,
    )
