"""Text batches stored as flat byte and word arrays for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm import arrays

NEWLINE, SPACE = 10, 32
# Texts are processed in chunks of this size so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD = 16


class TextBatch:
    """Newline-terminated UTF-8 texts concatenated in ``data``. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray | list):
        if isinstance(column, list):
            column = pa.array(column, pa.binary())
        self.column = column.cast(pa.binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(self.column, b"", b"\n")
        self.data, self.bounds = arrays.from_binary(terminated)
        self.starts, self.ends = self.bounds[:-1], self.bounds[1:] - 1

    def __len__(self) -> int:
        return len(self.starts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def any_of(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of a small set of ASCII characters."""
        mask = np.zeros(len(self.data), bool)
        for character in characters:
            mask |= self.data == character
        return mask

    def blanks(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return self.between("\t", "\r") | (self.data == SPACE)

    def continuations(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def line_bounds(self) -> np.ndarray:
        """Return the line boundary offsets in ``data``. Each line includes its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.data == NEWLINE) + 1])


class Words:
    """Words delimited by ASCII whitespace. ``bounds`` holds the word offsets of each text."""

    def __init__(self, texts: TextBatch):
        self.texts = texts
        self.starts, self.ends = arrays.true_runs(~texts.blanks())
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.text = arrays.parent_indices(self.bounds)
        self.hashes = arrays.span_hashes(texts.data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the window of ``size`` words starting at each word.

        Returns the hashes and a mask of the windows that fit entirely within one text.
        """
        count = max(len(self) - size + 1, 0)
        hashes = np.zeros(len(self), np.uint64)
        is_complete = np.zeros(len(self), bool)
        for offset in range(size):
            hashes *= arrays.GOLDEN_GAMMA
            hashes[:count] += self.hashes[offset : offset + count]
        is_complete[:count] = self.text[:count] == self.text[size - 1 :]
        return arrays.mix64(hashes), is_complete

    def spaced(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and boundary offsets of the selected words, each followed by a space."""
        starts = self.starts[selection]
        lengths = (self.ends - self.starts + 1)[selection]
        data = self.texts.data[arrays.concat_ranges(starts, lengths)]
        bounds = arrays.lengths_to_bounds(lengths)
        data[bounds[1:] - 1] = SPACE
        return data, bounds


def text_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each text's byte length plus per-row overhead, so empty texts have a nonzero size."""
    return pc.binary_length(column).fill_null(0).to_numpy() + _ROW_OVERHEAD


def iter_text_chunks(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, TextBatch]]:
    """Yield ``(first row index, batch)`` for each chunk of a column. Texts are never split."""
    for start, end in arrays.chunk_ranges(text_sizes(column), CHUNK_BYTES):
        yield start, TextBatch(column[start:end])
