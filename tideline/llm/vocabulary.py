"""Byte-level BPE vocabulary and rank-based word encoding."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used to train the default vocabulary.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode letters and digits that ``regex`` 2026.9 recognizes but tiktoken 0.14 treats as unassigned.
_RECENT_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4"
    "\ua7dd\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959"
    "\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The vocabulary is sent to every executor, so its size is capped.
MAX_VOCABULARY_BYTES = 64 << 20


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = DEFAULT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(map(len, self.ranks)) + 8 * self.size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a vocabulary may take {MAX_VOCABULARY_BYTES} bytes at most"
            )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = DEFAULT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return max(self.ranks.values()) + 1

    def token_table(self) -> pa.Array:
        """Return an array of token bytes indexed by id, with null for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array([tokens.get(rank) for rank in range(self.size)], pa.binary())

    def splitter(self) -> Callable[[str], list[str]]:
        """Return a pre-tokenizer that splits text into words.

        Recently assigned Unicode letters and digits are treated as symbols to match tiktoken.
        """
        word_re = regex.compile(self.pattern)
        recent_char_re = re.compile(f"[{_RECENT_CHARACTERS}]")
        # Prefilter with a single range, which is much faster than the full character class.
        prefilter_re = re.compile(f"[{_RECENT_CHARACTERS[0]}-{_RECENT_CHARACTERS[-1]}]")

        def split(text: str) -> list[str]:
            if text.isascii() or not (
                prefilter_re.search(text) and recent_char_re.search(text)
            ):
                return word_re.findall(text)
            matches = word_re.finditer(
                recent_char_re.sub("\N{REPLACEMENT CHARACTER}", text)
            )
            return [text[match.start() : match.end()] for match in matches]

        return split

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair.

        Ties go to the leftmost pair. A heap keeps the runtime near linear, even for
        multi-megabyte words.
        """
        get_rank, size = self.ranks.get, len(word)
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        # Parts are indexed by start offset. An end of 0 marks a part merged into its left neighbour.
        part_ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = part_ends[start]
            if not middle or part_ends[middle] != end:
                continue
            part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
            left, right = prev_starts[start], part_ends[end]
            if start and (rank := get_rank(word[left:end])) is not None:
                heapq.heappush(merge_heap, (rank, left, end))
            if right and (rank := get_rank(word[start:right])) is not None:
                heapq.heappush(merge_heap, (rank, start, right))
        return [get_rank(word[start:end]) for start, end in enumerate(part_ends) if end]
