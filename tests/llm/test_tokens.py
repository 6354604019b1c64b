import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from snaptide.llm import token_counts
from snaptide.llm.datasets import SENTENCEPIECE_MODEL, resolve_tokenizer_path
from snaptide.llm.pieces import PrefixTableTokenizer, decode, encode
from snaptide.llm.token_counts import count_tokens
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, create_df, to_tuples

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  a  b ",
        "▁a ▁ b▁",
        "a\0b",
        "<s> x </s><unk><0x41>",
        "a <|endoftext|> b",
        "x;\r\n \r\ty",
    ),
    *(
        "日本語のテキスト 😀🦩 \U0010ffff",
        "é ﬁ it's 12 345",
        " " * 70 + "a" + " " * 33,
        "=" * 3000,
        "ab" * 5000,
    ),
    generate_text(60_000, 1),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (3, "shared id"),
    (3, "shared id"),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer():
    return PrefixTableTokenizer(
        ModelProto.FromString(Path(resolve_tokenizer_path()).read_bytes())
    )


def assert_encoding_matches(reference_tokenizer, tokenizer, texts):
    assert tokenizer.encode(texts).to_pylist() == reference_tokenizer.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(st.text() | st.text("aeinst =-*\r\n▁é", max_size=80), min_size=1))
def test_encoding_matches_sentencepiece(tokenizer, library, texts):
    assert_encoding_matches(library, tokenizer, texts)


def test_encoding_matches_sentencepiece_for_every_piece_in_random_context(
    tokenizer, library
):
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    rng = random.Random(1)
    assert_encoding_matches(
        library,
        tokenizer,
        [rng.choice(pieces) + piece + rng.choice(pieces) for piece in pieces],
    )


@pytest.mark.parametrize("seed", range(5))
def test_handles_tied_and_unordered_scores_and_cross_word_pieces(seed):
    rng = random.Random(seed)
    model = ModelProto.FromString(Path(resolve_tokenizer_path()).read_bytes())
    del model.pieces[259:]
    for piece in sorted(
        {*"ab▁", *("".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(80))}
    ):
        model.pieces.add(piece=piece, score=-rng.randint(1, 6))
    prefix_tokenizer = PrefixTableTokenizer(model)
    reference_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [
        "".join(rng.choices("aaabbb  c", k=rng.randint(1, 30))) for _ in range(500)
    ]
    assert_encoding_matches(
        reference_tokenizer,
        prefix_tokenizer,
        [*texts, "".join(rng.choices("ab ", k=2000))],
    )


@settings(deadline=None, max_examples=300)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 31_999) | st.integers(0, 275), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_matches_sentencepiece(tokenizer, library, lists):
    assert tokenizer.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(library.decode, lists)
    )


def test_encodes_and_decodes_edge_case_rows(spark, library):
    ids_per_row = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, token_ids, len(token_ids), library.decode(token_ids))
        for row, token_ids in zip(EDGE_CASE_ROWS, ids_per_row)
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        encode(docs, resolve_tokenizer_path(), with_decoded=True), expected
    )
    assert_same_rows(
        decode(
            encode(docs, f"file://{resolve_tokenizer_path()}"), resolve_tokenizer_path()
        ),
        expected,
    )


def test_handles_null_token_ids_and_invalid_utf8(spark, library):
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([272, None],), ([],)]
    )
    assert to_tuples(
        decode(token_ids_df, resolve_tokenizer_path()).select("decoded_text")
    ) == [(None,), ("the",), ("",)]
    # Deliberately malformed: 0xff is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert (
        encode(invalid_utf8_df, resolve_tokenizer_path(), with_decoded=True)
        .first()
        .decoded_text
        == "a�b"
    )
    assert count_tokens(
        invalid_utf8_df, resolve_tokenizer_path()
    ).first().n_tokens == len(library.encode("a�b"))


def test_rejects_non_bpe_models(spark, tmp_path):
    model = ModelProto.FromString(Path(resolve_tokenizer_path()).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="merge type"):
        encode(documents(spark, []), str(tmp_path / "other.model"))


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, library, name):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (100, "".join(rng.choices("ast1é'▁._    \n", k=200))) for _ in range(300)
    ]
    if name == SENTENCEPIECE_MODEL:
        counts = [len(library.encode(text or "")) for _, text in rows]
    else:
        reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        counts = [
            len(reference_tokenizer.encode(text or "", add_special_tokens=False))
            for _, text in rows
        ]
    result = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        counts[-1],
        batch_bytes=4096,
        part_characters=1,
    )
    expected = [
        (doc_id, len((text or "").encode()), n, n > counts[-1])
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert_same_rows(result, expected)


def test_splits_text_without_spaces_into_short_chunks():
    counter = token_counts._load_sentencepiece_counter(
        Path(resolve_tokenizer_path()).read_bytes()
    )
    assert (
        max(
            map(
                len,
                token_counts._split_into_chunks(
                    "日本語の文。" * 1000 + "word\n" * 1000, counter, 100
                ),
            )
        )
        < 110
    )
