"""Byte-level BPE tokenizer that encodes each distinct word in a corpus only once.

Encoding has three steps:

1. Split texts into pre-tokens (called words here) and dictionary-encode them per block. Each block stores its
   distinct words and a ``layout`` column with the dictionary index of the word at each position.
2. Shuffle the words by hash, so all requests for the same word land in one bucket and it is encoded once.
3. Join the token ids back to their blocks and reassemble them in the original word order.

Deduplicating per block limits skew: even a word that makes up a third of the corpus is requested only once per
block. Requests and responses are packed and compressed for the shuffle, and layouts are not reshuffled. Decoding
maps ids to token bytes with a lookup table. Its size is bounded by the vocabulary, so it is broadcast and applied
per batch, without a shuffle.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from riskladder.errors import require
from riskladder.functions.arrow import to_ragged_lists
from riskladder.llm.batches import (
    lengths_to_offsets,
    byte_view,
    pack_binary,
    ranges,
    find_run_offsets,
    iter_text_blocks,
)
from riskladder.llm.corpus import text_or_empty
from riskladder.llm.staging import materialize_bucketed
from riskladder.session import ship_package, get_shuffle_partitions

# Pre-tokenization regex for the published rank files: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY = 1 << 20

BLOCK_BYTES = 8 << 20
TEXT_BYTES_PER_BUCKET = 16 << 20
_STEP_BYTES = 1 << 20
_WORDS_PER_STEP = 1 << 18

_BLOCK_SCHEMA = (
    "block string, doc_ids array<long>, n_words array<int>, layout binary, routes binary, "
    "requests array<struct<bucket: int, lengths: binary, words: binary>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE vocabulary mapping tokens to merge ranks, which also serve as token ids."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        require(
            all(0 <= rank < MAX_VOCABULARY for rank in self.ranks.values()),
            "a rank is out of range",
        )
        require(
            all(bytes([byte]) in self.ranks for byte in range(256)),
            "every byte must be a token",
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line.

        Defaults to the multilingual rank file in ``TOKENIZER_DIR``.
        """
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS
        )
        entries = map(bytes.split, filter(None, ranks_path.read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def table(self) -> pa.Array:
        """Return a lookup table of token bytes, indexed by token id."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 1)],
            pa.large_binary(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and token ``ids`` without special tokens.

    Null or empty text produces no ids, and invalid UTF-8 is read as the Unicode replacement character. Letter and
    digit classification follows the Unicode version of the installed ``regex`` package.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    n_bytes = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = max(get_shuffle_partitions(spark), n_bytes // TEXT_BYTES_PER_BUCKET)
    pretokenized_df = texts_df.mapInArrow(
        partial(_pretokenize_batches, vocabulary.pattern, n_buckets, block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks_df = materialize_bucketed(pretokenized_df, "block")
    broadcast_ranks = spark.sparkContext.broadcast(vocabulary.ranks)

    def encode_bucket(requests: pa.Table) -> pa.Table:
        return _encode_bucket(broadcast_ranks, requests)

    responses_df = (
        blocks_df.selectExpr("block AS sender", "inline(requests)")
        .repartition(get_shuffle_partitions(spark), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            encode_bucket, "sender string, bucket int, lengths binary, ids binary"
        )
    )
    layouts = blocks_df.drop("requests").groupBy("block")
    return layouts.cogroup(responses_df.groupBy("sender")).applyInArrow(
        _reassemble_documents, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, replacing the ``ids`` column with ``decoded``.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
    """
    ship_package(encoded_df.sparkSession)
    broadcast_table = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.table())

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, broadcast_table.value)

    return encoded_df.withColumn("decoded", decode_ids("ids")).drop("ids")


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by merging adjacent pairs, lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : token_ends[end]])) is not None:
            heappush(merge_heap, (rank, start, end, token_ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_ends) if end]


def _pretokenize_batches(
    pattern: str, n_buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split_words = regex.compile(pattern).findall
    doc_ids = []
    n_words = []
    chunks = []
    buffered_bytes = 0
    for batch in iter_text_blocks(batches, min(_STEP_BYTES, block_bytes)):
        words = pa.array(
            map(split_words, batch["text"].to_pylist()), pa.list_(pa.string())
        )
        doc_ids += batch["doc_id"].to_pylist()
        n_words += words.value_lengths().to_pylist()
        chunks.append(words.flatten().dictionary_encode())
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(doc_ids, n_words, chunks, n_buckets)
            doc_ids = []
            n_words = []
            chunks = []
            buffered_bytes = 0
    if doc_ids:
        yield _build_block(doc_ids, n_words, chunks, n_buckets)


def _build_block(
    doc_ids: list, n_words: list[int], chunks: list[pa.DictionaryArray], n_buckets: int
) -> pa.RecordBatch:
    """Build a single-row batch for a block, indexing words by descending frequency so the layout compresses well."""
    dict_array = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    word_indices = dict_array.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    words = dict_array.dictionary.cast(pa.binary()).take(frequency_order)
    bucket_ids = (
        np.fromiter(map(xxh32_intdigest, words.to_pylist()), np.uint32) % n_buckets
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    data, offsets = byte_view(words.take(bucket_order))
    requests = [
        (
            bucket_ids[bucket_order[start]],
            _compress_ints(np.diff(offsets[start : end + 1])),
            zstandard.compress(data[offsets[start] : offsets[end]]),
        )
        for start, end in pairwise(find_run_offsets(bucket_ids[bucket_order]))
    ]
    request_type = pa.struct(
        {"bucket": pa.int32(), "lengths": pa.binary(), "words": pa.binary()}
    )
    return pa.record_batch(
        {
            "block": [uuid4().hex],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "n_words": pa.array([n_words], pa.list_(pa.int32())),
            "layout": [
                _compress_ints(
                    np.argsort(frequency_order).astype(np.int32)[word_indices]
                )
            ],
            "routes": [_compress_ints(bucket_ids)],
            "requests": pa.array([requests], pa.list_(request_type)),
        }
    )


def _encode_bucket(ranks: Broadcast, requests: pa.Table) -> pa.Table:
    """Encode the distinct words in one bucket and return the token ids for each block's requested words."""
    lengths = [_decompress_ints(blob) for blob in requests["lengths"].to_pylist()]
    data = b"".join(map(zstandard.decompress, requests["words"].to_pylist()))
    words = pack_binary(
        np.frombuffer(data, np.uint8), lengths_to_offsets(np.concatenate(lengths))
    ).dictionary_encode()
    ids = pa.array(
        map(partial(merge_word, ranks=ranks.value), words.dictionary.to_pylist()),
        pa.list_(pa.int32()),
    )
    responses = [
        ids.take(words.indices[start:end])
        for start, end in pairwise(lengths_to_offsets(list(map(len, lengths))))
    ]
    return pa.table(
        {
            "sender": requests["sender"],
            "bucket": requests["bucket"],
            "lengths": [
                _compress_ints(response.value_lengths().to_numpy())
                for response in responses
            ],
            "ids": [
                _compress_ints(response.flatten().to_numpy()) for response in responses
            ],
        }
    )


def _reassemble_documents(block: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("bucket")
    lengths, ids = (
        np.concatenate(
            [np.empty(0, np.int32), *map(_decompress_ints, answers[name].to_pylist())]
        )
        for name in ("lengths", "ids")
    )
    response_indices = np.argsort(
        np.argsort(_decompress_ints(block["routes"][0].as_py()), kind="stable")
    )
    starts = lengths_to_offsets(lengths)[response_indices]
    lengths = lengths[response_indices]
    layout = _decompress_ints(block["layout"][0].as_py())
    doc_offsets = lengths_to_offsets(pc.list_flatten(block["n_words"]).to_numpy())
    encoded_chunks = []
    for start, end in pairwise(find_run_offsets(doc_offsets[:-1] // _WORDS_PER_STEP)):
        word_indices = layout[doc_offsets[start] : doc_offsets[end]]
        n_tokens = np.diff(
            lengths_to_offsets(lengths[word_indices])[
                doc_offsets[start : end + 1] - doc_offsets[start]
            ]
        )
        encoded_chunks.append(
            to_ragged_lists(
                ids[ranges(starts[word_indices], lengths[word_indices])], n_tokens
            )
        )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "ids": pa.chunked_array(encoded_chunks),
        }
    )


def _decode_token_ids(id_lists: pa.Array, table: pa.Array) -> pa.Array:
    """Look up each id in the token table and concatenate the bytes for each list."""
    ids = id_lists.flatten()
    list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    decoded_chunks = [pa.array([], pa.binary())]
    for start, end in pairwise(find_run_offsets(list_offsets[:-1] // _WORDS_PER_STEP)):
        chunk = ids[list_offsets[start] : list_offsets[end]].fill_null(-1).to_numpy()
        data, offsets = byte_view(
            table.take(
                pa.array(chunk, mask=(chunk < 0) | (chunk >= len(table)))
            ).fill_null(b"")
        )
        decoded_chunks.append(
            pack_binary(
                data, offsets[list_offsets[start : end + 1] - list_offsets[start]]
            )
        )
    return pa.concat_arrays(decoded_chunks)


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers. The high-order bytes are mostly zero, so they compress well."""
    return zstandard.compress(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(blob: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view("<i4").ravel()
