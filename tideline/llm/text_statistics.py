"""Per-line text statistics shared by the quality rules and the classifier."""

from __future__ import annotations

import numpy as np

from tideline.llm import arrays
from tideline.llm.texts import TextBatch, Words

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?"
_REPEAT_WINDOW = 3


class Lines:
    """Statistics for the non-blank lines in a batch of texts.

    ``bounds`` holds the line offsets of each text, and ``word_bounds`` the word offsets of each
    line. ``counts`` holds these per-line metrics:

    - ``words`` and ``characters``: the number of words and of code points in those words;
    - ``symbols``, ``capitals``, ``digits`` and ``stops``: character counts by class;
    - ``capitalised``: the number of words that start with an uppercase letter;
    - ``repeated``: the number of words in a trigram that occurs more than once in the same text;
    - ``duplicate``: 1 if the line duplicates an earlier line of the same text.
    """

    def __init__(self, texts: TextBatch):
        self.words = words = Words(texts)
        line_bounds = texts.line_bounds()
        nonblank_lines = np.flatnonzero(
            np.diff(np.searchsorted(words.starts, line_bounds))
        )
        starts = line_bounds[nonblank_lines]
        ends = line_bounds[nonblank_lines + 1] - 1
        byte_bounds = np.append(starts, len(texts.data))
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.word_bounds = np.searchsorted(words.starts, byte_bounds)

        is_upper = texts.between("A", "Z")
        line_hashes = arrays.span_hashes(texts.data, starts, ends)
        is_duplicate = np.ones(len(starts), np.int64)
        _, first_indices = np.unique(
            _text_scoped_keys(line_hashes, arrays.parent_indices(self.bounds)),
            return_index=True,
        )
        is_duplicate[first_indices] = 0
        word_bytes = arrays.segment_sums(words.ends - words.starts, self.word_bounds)
        self.counts = {
            "words": np.diff(self.word_bounds),
            "characters": word_bytes
            - arrays.counts(texts.continuations(), byte_bounds),
            "symbols": arrays.counts(texts.any_of(SYMBOLS), byte_bounds),
            "capitals": arrays.counts(is_upper, byte_bounds),
            "digits": arrays.counts(texts.between("0", "9"), byte_bounds),
            "stops": arrays.counts(texts.any_of(SENTENCE_ENDS), byte_bounds),
            "capitalised": arrays.counts(is_upper[words.starts], self.word_bounds),
            "repeated": arrays.counts(_repeated_word_mask(words), self.word_bounds),
            "duplicate": is_duplicate,
        }

    def totals(self) -> dict[str, np.ndarray]:
        """Sum the per-line counts for each text."""
        return {
            name: arrays.segment_sums(values, self.bounds)
            for name, values in self.counts.items()
        }


def _text_scoped_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index so that keys match only within the same text."""
    return hashes + text_indices.astype(np.uint64) * arrays.GOLDEN_GAMMA


def _repeated_word_mask(words: Words) -> np.ndarray:
    hashes, is_complete = words.windows(_REPEAT_WINDOW)
    keys = _text_scoped_keys(hashes, words.text)
    order = np.flatnonzero(is_complete)[np.argsort(keys[is_complete])]
    same_as_next = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = np.concatenate([order[same_as_next], order[same_as_next + 1]])
    return arrays.spans_to_mask(starts, starts + _REPEAT_WINDOW, len(words))
