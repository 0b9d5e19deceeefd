"""Filter documents by word count, repetition ratio and content ratio.

A conditional random field (CRF) labels each line as content or boilerplate. Labels depend on
adjacent lines, so a one-word line is content inside prose and boilerplate inside a menu. Documents
are evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tideline.llm import arrays
from tideline.llm.crf import ChainModel, fit_chain_model
from tideline.llm.frames import apply_text_udf, with_text_columns
from tideline.llm.labels import deterministic_limit, sample_labelled_texts
from tideline.llm.page_examples import Page, generate_training_pages
from tideline.llm.text_statistics import SENTENCE_ENDS, SYMBOLS, Lines
from tideline.llm.texts import TextBatch, Words

BOILERPLATE, CONTENT = range(2)
# Words typical of menus and notices, matched case-insensitively on their first eight letters.
BOILERPLATE_WORDS = (
    "home contact login menu privacy terms cookies subscribe share sitemap copyright javascript "
    "click newsletter comments"
).split()

_RATIO_BIN_EDGES = [0.02, 0.1, 0.2, 0.35, 0.6, 0.9]
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """A line classifier and the quality thresholds that a document must meet."""

    line_model: ChainModel
    least_words: int = 50
    most_repeated_share: float = 0.5
    least_content_share: float = 0.5

    def judge(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the following quality columns, preserving the row count.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
        - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
        - ``n_repeat_words``: words in trigrams that occur more than once in the text.
        - ``base_failed``: the text has too few words or too many repeated words.
        - ``line_is_content``: the label of each line that contains a word.
        - ``content_share``: the fraction of ``word_chars`` in content lines.
        - ``kept``: ``base_failed`` is false and ``content_share`` meets the threshold.

        Null or empty text has all counts set to 0 and is not kept.
        """
        return with_text_columns(
            docs,
            partial(_evaluate_rules, **vars(self)),
            _QUALITY_RESULT_SCHEMA,
            text_col,
        )

    def filter(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that pass the quality rules, unchanged."""
        result = apply_text_udf(
            docs.sparkSession,
            partial(_evaluate_rules, **vars(self)),
            _QUALITY_RESULT_SCHEMA,
            text_col,
        )
        return docs.where(result["kept"])


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 1500,
    max_doc_bytes: int = 8_000,
) -> ChainModel:
    """Train the line classifier on documents ``(doc_id, text)`` with 0/1 ``quality`` labels.

    Samples at most ``sample_size`` documents of up to ``max_doc_bytes`` bytes each. If the sample
    is empty, the model is trained on synthetic pages only.
    """
    short_docs = docs.where(octet_length("text") <= max_doc_bytes)
    sample = deterministic_limit(
        sample_labelled_texts(short_docs, labels, sample_size), sample_size
    ).collect()
    return fit_on_pages(
        generate_training_pages([(row.text, row.quality == 1) for row in sample])
    )


def fit_on_pages(pages: list[Page]) -> ChainModel:
    """Train the line classifier on pages. Every line must have a label and at least one word."""
    lines = Lines(TextBatch(["\n".join(line for line, _ in page) for page in pages]))
    labels = np.array(
        [
            CONTENT if is_content else BOILERPLATE
            for page in pages
            for _, is_content in page
        ]
    )
    return fit_chain_model(
        _extract_line_features(lines), labels, lines.bounds, n_labels=2
    )


def _evaluate_rules(
    texts: TextBatch,
    line_model: ChainModel,
    least_words: int,
    most_repeated_share: float,
    least_content_share: float,
) -> dict:
    lines = Lines(texts)
    totals = lines.totals()
    is_content = (
        line_model.decode(_extract_line_features(lines), lines.bounds) == CONTENT
    )
    content_chars = arrays.segment_sums(
        lines.counts["characters"] * is_content, lines.bounds
    )
    content_share = content_chars / np.maximum(totals["characters"], 1)
    too_repetitive = totals["repeated"] > most_repeated_share * totals["words"]
    base_failed = (totals["words"] < least_words) | too_repetitive
    return {
        "n_words": totals["words"],
        "word_chars": totals["characters"],
        "n_symbols": totals["symbols"],
        "n_dup_lines": totals["duplicate"],
        "n_repeat_words": totals["repeated"],
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= least_content_share),
        "content_share": content_share,
        "line_is_content": arrays.to_lists(is_content, lines.bounds),
    }


def _extract_line_features(lines: Lines) -> list[np.ndarray]:
    counts, words = lines.counts, lines.words
    length_bin = np.searchsorted([1, 2, 4, 8, 24], counts["words"])

    def bin_ratio(numerator: np.ndarray, denominator_key: str) -> np.ndarray:
        return np.searchsorted(_RATIO_BIN_EDGES, numerator / counts[denominator_key])

    noise_features = [
        bin_ratio(counts["symbols"], "words"),
        bin_ratio(counts["capitals"], "characters"),
        bin_ratio(counts["digits"], "characters"),
        bin_ratio(counts["repeated"], "words"),
        bin_ratio(arrays.counts(_is_boilerplate(words), lines.word_bounds), "words"),
    ]
    style_features = [
        bin_ratio(counts["stops"], "words"),
        bin_ratio(counts["capitalised"], "words"),
    ]
    last_byte = words.texts.data[words.ends[lines.word_bounds[1:] - 1] - 1]
    ending_type = np.isin(last_byte, list(SENTENCE_ENDS)) + 2 * np.isin(
        last_byte, list(SYMBOLS)
    )
    line_index = arrays.concat_ranges(0, np.diff(lines.bounds))
    # Cross the features with line length, since the significance of a ratio depends on it.
    return [
        *(
            8 * length_bin + value
            for value in (*noise_features, np.max(noise_features, axis=0), ending_type)
        ),
        *(2 * value + (length_bin > 3) for value in style_features),
        4 * counts["duplicate"]
        + 2 * (line_index == 0)
        + (np.roll(line_index, -1) == 0),
    ]


def _is_boilerplate(words: Words) -> np.ndarray:
    lowercased = arrays.sliding_integers(words.texts.data | np.uint8(0x20))
    keys = arrays.leading_bytes(lowercased, words.starts, words.ends - words.starts)
    return np.isin(keys, np.array(BOILERPLATE_WORDS, "S8").view("<u8"))
