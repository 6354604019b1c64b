"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own text.
Each prefix therefore has a unique last token: among the pieces that an Aho-Corasick automaton matches at that
position, the one compatible with the last token of the preceding text. Ids are then recovered by backtracking.

A token cannot span two characters that are never adjacent in any piece. Splitting a batch at these boundaries
gives short, independent segments whose prefix tables are filled together with vectorized operations.
"""

import os
import re
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from snaptide.llm.batches import add_batch_columns, sizes_to_offsets, distribute_package

SPACE_MARKER = "▁"

_PIECE_TYPE = ModelProto.SentencePiece
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Surrogates never occur in valid text, so they are safe sentinels for the BOS and EOS tokens.
_BEGIN, _END = "\ud800", "\ud801"
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_PAIR_CACHE_SIZE = 2_097_143
_MIN_VECTORIZED_SEGMENTS = 16


def encode(
    docs: DataFrame, model_path: str, packed: bool = False, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document and add ``token_ids``, including BOS and EOS, and the token count ``n_tokens``.

    ``token_ids`` is an array or, if ``packed``, little-endian uint32 bytes as stored in training files.
    ``with_decoded`` also adds ``decoded_text``, the result of applying ``decode`` to the ids.

    Null and empty texts produce only the BOS and EOS ids. Invalid UTF-8 bytes are read as U+FFFD. Rows are
    processed independently without a shuffle, so ids, ties and duplicates have no effect.
    """
    model = _read_supported_model(docs.sparkSession, model_path)
    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded_text string" * with_decoded
    )
    return add_batch_columns(
        docs,
        partial(_encode_batch, model=model, packed=packed, with_decoded=with_decoded),
        schema,
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``token_ids`` array into ``decoded_text``. A null array gives null, and null ids are skipped."""
    model = _read_supported_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _load_tokenizer(model).decode(ids)

    distribute_package(df.sparkSession)
    return df.withColumn("decoded_text", decode_ids(array_compact("token_ids")))


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer model file from local disk, falling back to any file system that Spark can access."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def find_unsupported_features(model: ModelProto) -> list[str]:
    """Return the requirements that the model fails to meet. Only plain BPE on unnormalized text is supported."""
    spec = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "be of merge type": spec.model_type == TrainerSpec.BPE,
        "fall back to bytes": spec.byte_fallback,
        "have begin and end ids": spec.bos_id >= 0 and spec.eos_id >= 0,
        "not map characters": not normalizer.precompiled_charsmap
        + model.denormalizer_spec.precompiled_charsmap,
        "keep and mark every space": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "put spaces before words": not spec.treat_whitespace_as_suffix,
        "have learned pieces only": all(
            entry.type not in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for entry in model.pieces
        ),
    }
    return [requirement for requirement, is_met in requirements.items() if not is_met]


class _AhoCorasickAutomaton:
    """An Aho-Corasick automaton stored as a transition table for vectorized matching. The start state is 0.

    ``longest`` maps each state to the longest piece ending there. ``shorter`` maps each piece to its longest
    proper suffix that is also a piece.
    """

    def __init__(self, piece_to_id: dict[str, int], size: int) -> None:
        alphabet = {
            char: None for piece in piece_to_id if len(piece) > 1 for char in piece
        }
        self.column = np.zeros(0x110000, np.uint16)
        self.column[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        prefixes = {
            piece[:length]
            for piece in piece_to_id
            if piece[0] in alphabet
            for length in range(1, len(piece) + 1)
        }
        states = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        parent, depth = np.array(
            [(states[prefix[:-1]], len(prefix)) for prefix in states]
        ).T
        edge_label = self.column[[ord(prefix[-1:] or _END) for prefix in states]]

        self.next = np.zeros(
            (len(states), len(alphabet) + 1), np.min_scalar_type(len(states))
        )
        self.longest = np.array([piece_to_id.get(prefix, -1) for prefix in states])
        self.shorter = np.zeros(size, np.int64)
        failure_link = np.zeros(len(states), np.int64)
        for length in range(1, depth.max() + 1):
            level = np.flatnonzero(depth == length)
            failure_link[level] = self.next[parent[level], edge_label[level]]
            self.next[parent[level], edge_label[level]] = level
            self.next[level] = self.next[failure_link[level]]
            exact_match = self.longest[level]
            suffix_match = self.longest[failure_link[level]]
            self.shorter[exact_match[exact_match >= 0]] = suffix_match[exact_match >= 0]
            self.longest[level] = np.where(exact_match >= 0, exact_match, suffix_match)

        self.are_neighbours = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self.are_neighbours[edge_label[parent[depth > 1]], edge_label[depth > 1]] = True


class PrefixTableTokenizer:
    """A BPE tokenizer with a fixed-size pair compatibility cache. Pieces store ``SPACE_MARKER`` as a plain space."""

    def __init__(self, model: ModelProto) -> None:
        spec = model.trainer_spec
        normal_pieces = {}
        surfaces = []
        self._pieces = [
            entry.piece.replace(SPACE_MARKER, " ") for entry in model.pieces
        ]
        self._byte_ids = np.zeros(256, np.int64)
        for piece_id, (piece, entry) in enumerate(zip(self._pieces, model.pieces)):
            if entry.type == _PIECE_TYPE.NORMAL:
                normal_pieces[piece] = piece_id
                surfaces.append(piece.encode())
            elif entry.type == _PIECE_TYPE.BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            else:
                surfaces.append(
                    spec.unk_surface.encode()
                    if entry.type == _PIECE_TYPE.UNKNOWN
                    else b""
                )

        self._scores = {
            piece: model.pieces[piece_id].score
            for piece, piece_id in normal_pieces.items()
        }
        self._lengths = np.array(
            [len(piece) if piece in normal_pieces else 1 for piece in self._pieces]
        )
        self._unknown = spec.unk_id
        self._end = spec.eos_id
        self._prefix = " " * model.normalizer_spec.add_dummy_prefix
        self._single = np.full(0x110000, spec.unk_id, np.int32)
        for piece, piece_id in (
            normal_pieces | {_BEGIN: spec.bos_id, _END: spec.eos_id}
        ).items():
            if len(piece) == 1:
                self._single[ord(piece)] = piece_id

        # Decoding table: every id's surface form, followed by the forms used at the start of a text (no dummy prefix).
        initial_surfaces = list(surfaces)
        for piece, piece_id in normal_pieces.items():
            initial_surfaces[piece_id] = piece.removeprefix(self._prefix).encode()
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])

        self._automaton = _AhoCorasickAutomaton(normal_pieces, len(self._pieces))
        self._merges = lru_cache(None)(self._replay_merges)
        self._tested = np.full(_PAIR_CACHE_SIZE, -1)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        joined = "".join(
            f"{_BEGIN}{text and self._prefix}{text}{_END}" for text in texts
        ).replace(SPACE_MARKER, " ")
        code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        char_ids = self._automaton.column[code_points]
        starts = np.flatnonzero(
            ~self._automaton.are_neighbours[np.roll(char_ids, 1), char_ids]
        )
        ends = np.append(starts[1:], len(code_points))
        last_tokens = self._last_tokens(code_points, char_ids, starts, ends)

        is_token_end = np.zeros(len(code_points), bool)
        pos = ends - 1
        while pos.size:
            is_token_end[pos] = True
            pos = pos - self._lengths[last_tokens[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        ids = self._spell_unknown(
            last_tokens[is_token_end], code_points[last_tokens == self._unknown]
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(ids == self._end) + 1), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids to text, stripping the dummy prefix. Each invalid UTF-8 byte becomes U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        is_control = self._is_silent[flat_ids]
        content_positions = np.append(np.flatnonzero(~is_control), len(flat_ids))
        is_initial = np.zeros(len(flat_ids) + 1, bool)
        is_initial[content_positions[np.searchsorted(content_positions, offsets)]] = (
            True
        )
        surfaces = self._surfaces.take(
            flat_ids + is_initial[:-1] * len(self._is_silent)
        )

        # Split at control tokens so that bytes on either side cannot combine into one character.
        split_points = np.union1d(offsets, np.flatnonzero(is_control))
        segments = list(
            map(
                _decode_utf8,
                pc.binary_join(
                    pa.ListArray.from_arrays(split_points, surfaces), b""
                ).to_pylist(),
            )
        )
        texts = [
            "".join(segments[start:stop])
            for start, stop in pairwise(np.searchsorted(split_points, offsets))
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _last_tokens(
        self,
        code_points: np.ndarray,
        char_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """For each position, return the last token in the encoding of its segment up to that position.

        The unknown token is the sentinel for the start of a segment. The few longest segments are finished in a
        scalar loop.
        """
        automaton = self._automaton
        last_tokens = self._single[code_points]
        states = automaton.next[0, char_ids[starts]]
        offset = 1
        while len(starts) >= _MIN_VECTORIZED_SEGMENTS:
            active = np.flatnonzero(starts + offset < ends)
            starts, ends, pos = starts[active], ends[active], starts[active] + offset
            states = automaton.next[states[active], char_ids[pos]]
            tokens = automaton.longest[states]
            while pos.size:
                last_tokens[pos], lengths = tokens, self._lengths[tokens]
                prev = np.where(
                    lengths > offset, self._unknown, last_tokens[pos - lengths]
                )
                incompatible = np.flatnonzero(~self._are_compatible(prev, tokens))
                pos = pos[incompatible]
                tokens = automaton.shorter[tokens[incompatible]]
            offset += 1

        is_compatible = lru_cache(1 << 16)(self._test_pair)
        for start, end, state in zip(starts, ends, states):
            for pos in range(start + offset, end):
                state = automaton.next[state, char_ids[pos]]
                token = automaton.longest[state]
                while True:
                    prev = pos - self._lengths[token]
                    if is_compatible(
                        last_tokens[prev] if prev >= start else self._unknown, token
                    ):
                        break
                    token = automaton.shorter[token]
                last_tokens[pos] = token
        return last_tokens

    def _spell_unknown(
        self, tokens: np.ndarray, unknown_code_points: np.ndarray
    ) -> np.ndarray:
        """Apply byte fallback: replace each unknown token with the tokens for its character's UTF-8 bytes."""
        repeats = np.ones(len(tokens), np.int64)
        repeats[tokens == self._unknown] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, unknown_code_points, "right"
        )
        ids = np.repeat(tokens, repeats)
        ids[ids == self._unknown] = self._byte_ids[
            list(unknown_code_points.tobytes().decode("utf-32-le").encode())
        ]
        return ids

    def _are_compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Apply ``_test_pair`` to arrays of pairs. Each cache slot stores its most recent pair key and the result."""
        pair_keys = right_ids * len(self._pieces) + left_ids
        entries = self._tested[pair_keys % _PAIR_CACHE_SIZE]
        if (cache_misses := np.flatnonzero(entries >> 1 != pair_keys)).size:
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_right_ids, new_left_ids = np.divmod(new_keys, len(self._pieces))
            new_entries = new_keys << 1 | list(
                map(self._test_pair, new_left_ids.tolist(), new_right_ids.tolist())
            )
            self._tested[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _test_pair(self, left_id: int, right_id: int) -> bool:
        """Check that BPE on the concatenated pieces yields these two tokens, with no merge across their boundary."""
        left = self._pieces[left_id]
        right = self._pieces[right_id]
        right_merges = self._merges(right)
        if right_merges[-1][1] != right:
            return False
        if left_id == self._unknown:
            return True
        left_merges = self._merges(left)
        left_step = 0
        right_step = 0
        while True:
            left_score, _, tail = left_merges[left_step]
            right_score, head, _ = right_merges[right_step]
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _replay_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on the piece's characters and return (next merge score, first symbol, last symbol) for each step.

        The highest-scoring pair merges first, and ties go to the leftmost pair.
        """
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return steps
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def _read_supported_model(spark: SparkSession, path: str) -> bytes:
    model = read_model(spark, path)
    if unmet_requirements := find_unsupported_features(ModelProto.FromString(model)):
        raise ValueError(f"The model must {' and '.join(unmet_requirements)}.")
    return model


@lru_cache(1)
def _load_tokenizer(model: bytes) -> PrefixTableTokenizer:
    return PrefixTableTokenizer(ModelProto.FromString(model))


def _encode_batch(
    texts: pa.Array, model: bytes, packed: bool, with_decoded: bool
) -> list:
    tokenizer = _load_tokenizer(model)
    ids = tokenizer.encode(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )
    packed_ids = (row_ids.values.to_numpy().astype("<u4").tobytes() for row_ids in ids)
    decoded = [tokenizer.decode(ids)] if with_decoded else []
    return [list(packed_ids) if packed else ids, pc.list_value_length(ids), *decoded]
