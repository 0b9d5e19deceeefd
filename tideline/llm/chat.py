"""Encode conversations as token ids with a loss mask, and decode them again.

A turn is ``<turn>`` role ``<text>`` text ``</turn>``. The three markers have reserved ids above the
vocabulary. Roles and texts are encoded separately and the marker ids are inserted between them, so
no token crosses a loss mask boundary and no text can inject a marker. Marker strings inside a text
are also escaped, which keeps the rendered text unambiguous too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
)

from tideline.llm import arrays
from tideline.llm.bpe import join_token_bytes
from tideline.llm.frames import limit_arrow_batch_size, with_struct_fields
from tideline.llm.vocabulary import Vocabulary

# Start of turn, end of role and end of turn. Their ids follow the vocabulary's in this order.
MARKERS = ("<turn>", "<text>", "</turn>")

_ESCAPE_PATTERN = re.compile(
    "|".join([r"\\", *(f"{m[0]}(?={re.escape(m[1:])})" for m in MARKERS)])
)
_WORD_CACHE_SIZE = 1 << 18
_FORMATTED_SCHEMA = "input_ids array<int>, loss_mask array<boolean>, formatted string"
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"


def escape(text: str) -> str:
    """Escape backslashes and markers with a backslash: ``<turn>`` becomes ``<\\turn>``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with loss on ``trained_roles`` texts and, optionally, their closing marker."""

    vocabulary: Vocabulary
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing_marker: bool = False
    turns_per_row: int = 1024

    def format(self, turns: DataFrame) -> DataFrame:
        """Encode ``(conv_id, turn, role, text)`` as ``(conv_id, part, input_ids, loss_mask, formatted)``.

        Turns are ordered by number (nulls last), then by role and text, and duplicates are kept.
        A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation,
        and other columns are ignored. A conversation numbered within ``[0, turns_per_row)`` yields
        one row. Longer ones are encoded in parallel as multiple rows, to be read in ``part`` order.
        """
        limit_arrow_batch_size(turns.sparkSession)
        vocabulary = self.vocabulary
        mask_options = (self.trained_roles, self.train_on_closing_marker)

        @arrow_udf(_FORMATTED_SCHEMA)
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _segment_encoder(vocabulary)
            token_table = _token_table(vocabulary)
            return (
                _encode_conversations(conversations, encode, token_table, *mask_options)
                for conversations in batches
            )

        encoded_df = self._gather(turns).select(
            "conv_id", "part", encode_batches("turns").alias("row")
        )
        return encoded_df.select("conv_id", "part", "row.*")

    def read_back(self, df: DataFrame) -> DataFrame:
        """Add ``turns`` decoded from ``input_ids`` and ``loss_text`` selected by ``loss_mask``."""
        limit_arrow_batch_size(df.sparkSession)
        broadcast_tokens = df.sparkSession.sparkContext.broadcast(
            _token_table(self.vocabulary)
        )

        @arrow_udf(_PARSED_SCHEMA)
        def parse(ids: pa.Array, masks: pa.Array) -> pa.Array:
            return _decode_conversations(ids, masks, broadcast_tokens.value)

        return with_struct_fields(
            df, parse("input_ids", "loss_mask"), ["turns", "loss_text"]
        )

    def _gather(self, turns: DataFrame) -> DataFrame:
        turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
        max_turns = self.turns_per_row
        message_cols = [
            coalesce(name, lit("")).alias(name) for name in ("role", "text")
        ]
        turn_range = floor(turn / max_turns).alias("range")
        turns = turns.select("conv_id", turn.alias("turn"), *message_cols, turn_range)
        window = Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text")
        turns = turns.withColumn(
            "overflow", floor((row_number().over(window) - 1) / max_turns)
        )
        sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
            "turns"
        )
        parts_df = turns.groupBy("conv_id", "range", "overflow").agg(sorted_turns)
        return parts_df.select(
            "conv_id", struct("range", "overflow").alias("part"), "turns"
        )


def _token_table(vocabulary: Vocabulary) -> pa.Array:
    return pa.concat_arrays([vocabulary.token_table(), pa.array(MARKERS, pa.binary())])


def _segment_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    split = vocabulary.splitter()

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: str) -> list[int]:
        return vocabulary.encode_word(word.encode())

    return lambda segment: list(
        chain.from_iterable(map(encode_word, split(escape(segment))))
    )


def _encode_conversations(
    conversations: pa.Array,
    encode: Callable[[str], list[int]],
    token_table: pa.Array,
    trained_roles: tuple[str, ...],
    train_on_closing_marker: bool,
) -> pa.Array:
    turn_start, role_end, turn_end = range(
        len(token_table) - len(MARKERS), len(token_table)
    )
    turns = conversations.flatten().to_pylist()
    encoded_turns = [
        [turn_start, *encode(t["role"]), role_end, *encode(t["text"]), turn_end]
        for t in turns
    ]
    ids = np.fromiter(chain.from_iterable(encoded_turns), np.int32)
    turn_bounds = arrays.lengths_to_bounds([len(turn) for turn in encoded_turns])
    bounds = turn_bounds[
        arrays.lengths_to_bounds(conversations.value_lengths().to_numpy())
    ]

    is_trained = np.array([turn["role"] in trained_roles for turn in turns], np.int8)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[np.flatnonzero(ids == role_end) + 1] += is_trained
    mask_deltas[np.flatnonzero(ids == turn_end) + train_on_closing_marker] -= is_trained
    loss_mask = arrays.to_lists(np.cumsum(mask_deltas[:-1]) > 0, bounds)

    id_lists = arrays.to_lists(ids, bounds)
    rendered = join_token_bytes(id_lists, token_table).cast(pa.string())
    names = ["input_ids", "loss_mask", "formatted"]
    return pa.StructArray.from_arrays([id_lists, loss_mask, rendered], names)


def _decode_conversations(
    id_lists: pa.Array, masks: pa.Array, token_table: pa.Array
) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    bounds = arrays.lengths_to_bounds(id_lists.value_lengths().to_numpy())
    first_marker_id = len(token_table) - len(MARKERS)
    turn_starts, role_ends, turn_ends = (
        np.flatnonzero(ids == first_marker_id + n) for n in range(3)
    )

    def decode_segments(positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        segments = arrays.to_lists(ids[positions], arrays.lengths_to_bounds(lengths))
        joined = join_token_bytes(segments, token_table)
        return pa.array(
            [unescape(text.decode()) for text in joined.to_pylist()], pa.string()
        )

    def decode_between(left: np.ndarray, right: np.ndarray) -> pa.Array:
        return decode_segments(
            arrays.concat_ranges(left + 1, right - left - 1), right - left - 1
        )

    fields = [
        decode_between(turn_starts, role_ends),
        decode_between(role_ends, turn_ends),
    ]
    turns = pa.StructArray.from_arrays(fields, ["role", "text"])
    turns = arrays.to_lists(turns, np.searchsorted(turn_starts, bounds))
    is_loss_token = masks.flatten().to_numpy(zero_copy_only=False) & (
        ids < first_marker_id
    )
    loss_text = decode_segments(is_loss_token, arrays.counts(is_loss_token, bounds))
    return pa.StructArray.from_arrays([turns, loss_text], ["turns", "loss_text"])
