import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskladder.functions.frames import create_local_df
from riskladder.llm import bpe
from tests.llm.helpers import make_partitioned_df, sort_rows, odd_corpus

EDGE_CASE_TEXTS = [
    "it's we'll I'M 12345 ½ ²",
    "日本語のテキスト 🙂🙂 ",
    "<|endoftext|>",
    "a  b   \n\n c \r\n",
    "x\x1c\x1d y\x85\xa0\u2003\u2028\u200b\ufeff z",
    "z" * 30_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def make_tiktoken_encoder(vocabulary, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def whole_word_encoder(vocabulary):
    return make_tiktoken_encoder(vocabulary, r"[\s\S]+")


@pytest.mark.parametrize(
    "rows, block_bytes",
    [
        (odd_corpus() + list(enumerate(EDGE_CASE_TEXTS, 1000)), bpe.BLOCK_BYTES),
        (odd_corpus(1), 2000),
        ([(1, None), (2, "")], 2000),
        ([], 2000),
    ],
    ids=["odd", "small blocks", "no words", "empty"],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, rows, block_bytes):
    encoder = make_tiktoken_encoder(vocabulary, bpe.SPLIT_PATTERN)
    encoded_df = bpe.encode(make_partitioned_df(spark, rows), vocabulary, block_bytes)
    actual = bpe.decode(
        encoded_df.selectExpr("doc_id", "ids AS tokens", "ids"), vocabulary
    ).collect()
    expected = [
        (doc_id, encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


@settings(deadline=None)
@given(word=st.text("aeinst é", min_size=1, max_size=40) | st.text(min_size=1))
def test_merges_match_tiktoken(vocabulary, whole_word_encoder, word):
    assert bpe.merge_word(
        word.encode(), vocabulary.ranks
    ) == whole_word_encoder.encode_ordinary(word)


def test_decode_skips_null_and_unknown_token_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    tokens_df = create_local_df(
        spark,
        [(None,), ([],), ([None, token_id, -1, 10**6, token_id],)],
        "ids array<int>",
    )
    assert sort_rows(bpe.decode(tokens_df, vocabulary).collect()) == [
        (b"",),
        (b"",),
        (b"aa",),
    ]


def test_vocabulary_rejects_missing_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
