"""Token features for the secret tagger: token shape, surrounding context and file type."""

from __future__ import annotations

import numpy as np

from tideline.llm import arrays
from tideline.llm.texts import TextBatch

# Cue words that precede credentials, cue words that precede benign values, and vendor key
# prefixes. All are matched case-insensitively on their first eight letters.
SECRET_CUES = (
    "password passwd pwd pass secret token key apikey credential auth bearer basic"
).split()
BENIGN_CUES = "commit sha checksum id uuid version http https www redacted".split()
VENDOR_PREFIXES = "ghp gho glpat sk xoxb xoxp hf npm live".split()

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_FOREIGN = 16
_MAX_CUE_DISTANCE = 5
_FIRST_CUE = 128


def _byte_class(value: int) -> int:
    character = chr(value)
    if not character.isascii():
        return _LOWER | _FOREIGN
    if character.isalpha():
        return (_LOWER if character.islower() else _UPPER) + _NOT_HEX * (
            character.lower() > "f"
        )
    return _DIGIT * character.isdigit()


_BYTE_CLASSES = np.array([_byte_class(value) for value in range(256)], np.uint8)
_LENGTH_CLASSES = np.searchsorted(
    [2, 4, 7, 10, 14, 20, 32], np.arange(33), side="right"
)
_CUES = np.array(SECRET_CUES + BENIGN_CUES + VENDOR_PREFIXES, "S8").view("<u8")


class Tokens:
    """Text tokenised into alphanumeric runs and single symbols. Each line is one CRF sequence."""

    def __init__(self, texts: TextBatch):
        self.texts = texts
        self._classes = _BYTE_CLASSES.take(texts.data)
        is_delimiter = self._classes == 0
        self.starts, self.ends = arrays.true_runs(
            ~texts.blanks(), is_delimiter | np.roll(is_delimiter, 1)
        )
        self.chains = np.searchsorted(self.starts, texts.line_bounds())

    def __len__(self) -> int:
        return len(self.starts)

    def features(self) -> list[np.ndarray]:
        """Return one array per feature template. A *span* is a token run that could be one key."""
        lengths = self.ends - self.starts
        positions = arrays.concat_ranges(0, np.diff(self.chains))
        classes = np.bitwise_or.reduceat(self._classes, self.starts)
        transitions = self._switches()
        word_ids = self._word_numbers(classes, lengths)
        is_adjacent = self.starts == np.roll(self.ends, 1)
        shape = _shape_features(classes, lengths, transitions)
        lexical = 4 * word_ids + 2 * is_adjacent + np.roll(is_adjacent, -1)

        is_key_part = (classes != 0) | np.isin(word_ids, list(b"+/_.-"), kind="table")
        is_span_start = ~(is_adjacent & is_key_part & np.roll(is_key_part, 1))
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        bounds = np.append(span_starts, len(self))
        span_classes = np.bitwise_or.reduceat(classes, span_starts)
        span_lengths = arrays.segment_sums(lengths, bounds)
        span_shape = _shape_features(
            span_classes, span_lengths, arrays.segment_sums(transitions, bounds)
        )
        coarse_shape = ((span_classes & 7).astype(np.int64) * 8 + span_shape % 8)[
            span_ids
        ]
        context = _cue_context_features(word_ids, positions, span_starts)[span_ids]

        def lag(values: np.ndarray, offset: int) -> np.ndarray:
            return np.roll(values, offset) * (positions >= offset)

        has_next = np.roll(positions, -1) > 0
        return [
            shape,
            lag(shape, 1),
            np.roll(shape, -1) * has_next,
            lexical,
            lag(lexical, 1),
            lag(lexical, 2),
            lag(lexical, 3),
            np.roll(lexical, -1) * has_next,
            span_shape[span_ids],
            2 * word_ids[span_starts][span_ids] + is_span_start,
            2 * context + is_span_start,
            64 * (context // 8) + coarse_shape,
            64 * self._file_kinds(word_ids, classes) + coarse_shape,
        ]

    def _switches(self) -> np.ndarray:
        """Count the transitions between lowercase, uppercase and digits in each token."""
        classes = self._classes & 7
        transitions = np.flatnonzero(
            (classes[1:] != classes[:-1]) & (classes[1:] * classes[:-1] != 0)
        )
        return np.bincount(
            np.searchsorted(self.ends, transitions, "right"), minlength=len(self)
        )

    def _word_numbers(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Map tokens to ids: the byte value for punctuation, a higher id for cue words, else 0."""
        lowercased = arrays.sliding_integers(self.texts.data | np.uint8(0x20))
        keys = arrays.leading_bytes(lowercased, self.starts, lengths)
        order = np.argsort(_CUES)
        cue_indices = order.take(np.searchsorted(_CUES[order], keys), mode="clip")
        cue_ids = (_FIRST_CUE + cue_indices) * (_CUES[cue_indices] == keys)
        return np.where(classes == 0, self.texts.data[self.starts], cue_ids)

    def _file_kinds(self, word_ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the binned density of assignments and numbers in each token's document."""
        bounds = np.searchsorted(self.starts, self.texts.bounds)
        token_counts = np.diff(bounds)
        assignment_bins, number_bins = (
            np.searchsorted(
                [0.005, 0.03, 0.1], arrays.counts(mask, bounds) / (token_counts + 10)
            )
            for mask in (_is_assignment(word_ids), classes & _DIGIT != 0)
        )
        return np.repeat(4 * assignment_bins + number_bins, token_counts)


def _is_assignment(word_ids: np.ndarray) -> np.ndarray:
    return (word_ids == ord("=")) | (word_ids == ord(":"))


def _shape_features(
    classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    transition_bins = (transitions > 1) * (
        1 + (transitions > 3) + (5 * transitions > 2 * lengths)
    )
    return (
        32 * classes.astype(np.int64)
        + 8 * transition_bins
        + _LENGTH_CLASSES.take(lengths, mode="clip")
    )


def _cue_context_features(
    word_ids: np.ndarray, positions: np.ndarray, span_starts: np.ndarray
) -> np.ndarray:
    """Encode each span's preceding cue: its type, whether it is assigned to, and its distance."""
    first_benign_id = _FIRST_CUE + len(SECRET_CUES)
    cues = np.flatnonzero(
        (word_ids >= _FIRST_CUE) & (word_ids < first_benign_id + len(BENIGN_CUES))
    )
    assigned = _is_assignment(word_ids.take(cues + 1, mode="clip"))
    assigned_after_quote = _is_assignment(word_ids.take(cues + 2, mode="clip"))
    contexts = np.zeros(len(word_ids), np.int64)
    for distance in range(_MAX_CUE_DISTANCE, 0, -1):
        cue_type = (
            2 * (word_ids[cues] >= first_benign_id)
            + (assigned | assigned_after_quote & (distance > 2))
            + 1
        )
        same_line = (
            positions.take(cues + distance, mode="clip") == positions[cues] + distance
        )
        contexts[cues[same_line] + distance] = 8 * cue_type[same_line] + distance
    return contexts[span_starts]
