"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

1. Explode the texts into words. Each block of documents is dictionary-encoded: it stores its
   distinct words and a word index for every position.
2. Hash-partition the distinct words. Even a word that makes up a third of the corpus is shuffled
   only once per block and encoded only once overall.
3. Join the token ids back to the blocks and reassemble them in position order.

Decoding looks the ids up in a broadcast table of token bytes and needs no shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tideline.functions.columns import column
from tideline.llm import arrays
from tideline.llm.blocks import Blocks
from tideline.llm.frames import limit_arrow_batch_size, shuffle_partitions
from tideline.llm.vocabulary import Vocabulary

WORDS_PER_BUCKET = 200_000
_WORDS_PER_BATCH = 1 << 17
# Words are shuffled as one value per block and bucket. This terminator never occurs in UTF-8.
_WORD_END = b"\xff"
_IDS_END = -1

_BLOCK_SCHEMA = "words binary, size long, positions binary, words_per_text binary"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Replace ``text_col`` with token ids in ``ids_col``, overwriting any column of that name.

    Returns one row per input row, regardless of its id. Null or empty text has no tokens. Strings
    that look like special tokens are treated as ordinary text, and invalid UTF-8 becomes U+FFFD.
    """
    explode = partial(_explode_words, split=vocabulary.splitter())
    blocks = Blocks.store(
        docs,
        {"text": column(text_col).cast("binary")},
        [text_col, ids_col],
        explode,
        _BLOCK_SCHEMA,
    )
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_buckets = max(blocks.total_size() // WORDS_PER_BUCKET, 4 * num_partitions)
    words_df = blocks.map(
        "words",
        partial(_partition_words, buckets=num_buckets),
        "bucket long, words binary",
    )
    words_df = words_df.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    encode_partition = partial(_encode_distinct, vocabulary=vocabulary)
    encoded_df = words_df.mapInArrow(
        encode_partition, "bucket long, block long, ids binary"
    )
    result_schema = f"`{ids_col}` array<int>"
    return blocks.restore(
        encoded_df,
        partial(_reassemble_token_ids, buckets=num_buckets, name=ids_col),
        result_schema,
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace the binary column ``output_col`` with each row's concatenated token bytes.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    limit_arrow_batch_size(df.sparkSession)
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    @arrow_udf("binary")
    def join_tokens(id_lists: pa.Array) -> pa.Array:
        return join_token_bytes(id_lists, broadcast_tokens.value)

    return df.withColumn(output_col, join_tokens(column(ids_col)))


def join_token_bytes(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    """Look up each id in a table indexed by token id and concatenate the bytes for each list."""
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_table)))
    bounds = arrays.lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = arrays.to_lists(
        token_table.take(pc.if_else(in_vocabulary, ids, None)), bounds
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)


def _explode_words(inputs: pa.Table, split: Callable[[str], list[str]]) -> dict:
    texts = (
        text.as_py().decode(errors="replace") for text in inputs["text"].fill_null(b"")
    )
    words_by_text = [pa.array(split(text), pa.string()) for text in texts]
    exploded = pa.concat_arrays(words_by_text).dictionary_encode()
    words = exploded.dictionary.cast(pa.binary())
    positions = exploded.indices.to_numpy()
    # Giving frequent words small indices and storing them by byte plane halves the compressed size.
    by_frequency = np.argsort(-np.bincount(positions), kind="stable")
    positions = np.argsort(by_frequency).astype("<u4")[positions]
    return {
        "words": _compress_words(words.take(by_frequency).to_pylist()),
        "size": len(words),
        "positions": zstandard.compress(
            positions.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        ),
        "words_per_text": np.array(
            [len(text_words) for text_words in words_by_text], "<u4"
        ).tobytes(),
    }


def _compress_words(words: list[bytes]) -> bytes:
    return zstandard.compress(_WORD_END.join([*words, b""]))


def _words_by_bucket(
    packed: bytes, buckets: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's words with terminators, their order by bucket, and the sorted bucket ids."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    bounds = np.concatenate([[0], np.flatnonzero(data == ord(_WORD_END)) + 1])
    hashes = arrays.span_hashes(data, bounds[:-1], bounds[1:])
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    return arrays.to_binary(data, bounds), order, bucket_ids[order]


def _partition_words(packed: bytes, buckets: int) -> dict:
    words, order, bucket_ids = _words_by_bucket(packed, buckets)
    data, word_bounds = arrays.from_binary(words.take(order))
    runs = arrays.equal_run_bounds(bucket_ids)
    compressor = zstandard.ZstdCompressor()
    payloads = arrays.slices(data, word_bounds[runs[:-1]], word_bounds[runs[1:]])
    return {
        "bucket": bucket_ids[runs[:-1]],
        "words": [compressor.compress(p) for p in payloads],
    }


def _encode_distinct(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode the words in rows sorted by bucket, caching only the current bucket's words."""

    @cache
    def encode_word(word: bytes) -> bytes:
        return array("i", [*vocabulary.encode_word(word), _IDS_END]).tobytes()

    compressor = zstandard.ZstdCompressor()
    decompressor = zstandard.ZstdDecompressor()
    current_bucket = None
    for batch in batches:
        payloads = []
        for bucket, packed in zip(
            batch["bucket"].to_pylist(), batch["words"].to_pylist()
        ):
            if bucket != current_bucket:
                encode_word.cache_clear()
                current_bucket = bucket
            words = decompressor.decompress(packed).split(_WORD_END)[:-1]
            payloads.append(compressor.compress(b"".join(map(encode_word, words))))
        yield batch.select(["bucket", "block"]).append_column(
            "ids", pa.array(payloads, pa.binary())
        )


def _reassemble_token_ids(
    block: dict, answers: pa.Table, buckets: int, name: str
) -> Iterator[dict]:
    packed = answers.sort_by("bucket")["ids"].to_pylist()
    payloads = map(zstandard.ZstdDecompressor().decompress, packed)
    delimited_ids = np.frombuffer(b"".join(payloads), np.int32)
    starts, ends = arrays.true_runs(delimited_ids != _IDS_END)
    ids_in_bucket_order = arrays.to_lists(
        delimited_ids[delimited_ids != _IDS_END],
        arrays.lengths_to_bounds(ends - starts),
    )
    ids_by_word = ids_in_bucket_order.take(
        np.argsort(_words_by_bucket(block["words"], buckets)[1])
    )

    byte_planes = np.frombuffer(
        zstandard.decompress(block["positions"]), np.uint8
    ).reshape(4, -1)
    positions = byte_planes.T.ravel().view("<u4")
    words_per_text = np.frombuffer(block["words_per_text"], "<u4")
    bounds = arrays.lengths_to_bounds(words_per_text)
    for start, end in arrays.chunk_ranges(words_per_text + 1, _WORDS_PER_BATCH):
        ids_by_position = ids_by_word.take(positions[bounds[start] : bounds[end]])
        text_bounds = ids_by_position.offsets.to_numpy()[
            bounds[start : end + 1] - bounds[start]
        ]
        yield {name: arrays.to_lists(ids_by_position.values, text_bounds)}
