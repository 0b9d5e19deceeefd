"""Detect and redact credentials using regex rules and a conditional random field (CRF).

The rules cover formats that must never be missed. The CRF assigns each token a BIO (begin, inside,
outside) tag, extending coverage to vendor API keys, short passwords, bearer tokens and credentials
in URLs. Both process documents independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, when

from tideline.functions.columns import column
from tideline.llm import arrays
from tideline.llm.crf import ChainModel, fit_chain_model
from tideline.llm.frames import bounded_sample, apply_text_udf, with_text_columns
from tideline.llm.secret_examples import LabeledText, generate_synthetic_files
from tideline.llm.secret_features import Tokens
from tideline.llm.texts import TextBatch

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED = "tagged"


class _Rule(NamedTuple):
    """A regex pattern, the capture group holding the secret, and the secret's minimum length."""

    pattern: str
    group: int
    least: int


RULES = {
    "assign": _Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    "access": _Rule("AKIA[A-Z0-9]+", group=0, least=18),
    "hex": _Rule("[0-9a-f]{16,}", group=0, least=16),
}


class _Finding(NamedTuple):
    """A secret's byte offsets in a text batch. The full match starts ``lead`` bytes earlier."""

    start: int
    end: int
    kind: str
    lead: int = 0


def scan_secrets(
    docs: DataFrame,
    tagger: ChainModel,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``, a list of ``(kind, start, end)`` in code points, end exclusive.

    ``kind`` is a key of ``RULES``, or ``tagged`` for secrets found only by the tagger. A span
    covers the secret value. With ``whole_matches`` it covers the full regex match, so an assignment
    includes its name. Spans are sorted by start, then by kind, and spans of different kinds may
    overlap. The row count is preserved; null text has no secrets.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    list_secrets = partial(_list_secrets, tagger=tagger, whole_matches=whole_matches)
    return with_text_columns(docs, list_secrets, schema, text_col)


def redact_secrets(
    docs: DataFrame,
    tagger: ChainModel,
    text_col: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each merged secret span with ``placeholder``, preserving other text and nulls."""
    redact = partial(_redact, tagger=tagger, placeholder=placeholder.encode())
    redacted = apply_text_udf(docs.sparkSession, redact, "text binary", text_col)[
        "text"
    ].cast("string")
    return docs.withColumn(text_col, when(column(text_col).isNotNull(), redacted))


def fit_secret_tagger(
    docs: DataFrame,
    text_col: str = "text",
    sample_size: int = 200,
    max_doc_bytes: int = 20_000,
) -> ChainModel:
    """Train a tagger on synthetic secrets injected into text from the corpus.

    Samples at most ``sample_size`` documents of up to ``max_doc_bytes`` bytes each. If the corpus
    is empty, the tagger is trained on synthetic data only.
    """
    short_docs = docs.select(column(text_col)).where(
        octet_length(column(text_col)) <= max_doc_bytes
    )
    sample = bounded_sample(short_docs, sample_size).collect()
    lines = [line for (body,) in sample for line in body.split("\n")]
    patterns = [re.compile(rule.pattern) for rule in RULES.values()]
    clean_lines = [
        line for line in lines if not any(pattern.search(line) for pattern in patterns)
    ]
    return fit_on_labeled_texts(generate_synthetic_files(clean_lines))


def fit_on_labeled_texts(examples: list[LabeledText]) -> ChainModel:
    """Train a tagger on texts with labelled secret spans."""
    texts = TextBatch([text for text, _ in examples])
    spans = [
        offset + span
        for offset, (_, text_spans) in zip(texts.starts, examples)
        for span in text_spans
    ]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    tokens = Tokens(texts)
    labels = INSIDE * arrays.spans_to_mask(starts, ends, len(texts.data))[tokens.starts]
    labels[np.isin(tokens.starts, starts)] = BEGIN
    return fit_chain_model(tokens.features(), labels, tokens.chains, n_labels=3)


def _find_rule_matches(texts: TextBatch) -> Iterator[_Finding]:
    for kind, rule in RULES.items():
        pattern = re.compile(rule.pattern.encode())
        for row in np.flatnonzero(pc.match_substring_regex(texts.column, rule.pattern)):
            for match in pattern.finditer(
                texts.data, texts.starts[row], texts.ends[row]
            ):
                start, end = match.span(rule.group)
                if end - start >= rule.least:
                    yield _Finding(start, end, kind, lead=start - match.start())


def _find_tagged_secrets(texts: TextBatch, tagger: ChainModel) -> Iterator[_Finding]:
    tokens = Tokens(texts)
    if len(tokens):
        labels = tagger.decode(tokens.features(), tokens.chains)
        for start, end in zip(*arrays.true_runs(labels != OUTSIDE, labels == BEGIN)):
            yield _Finding(int(tokens.starts[start]), int(tokens.ends[end - 1]), TAGGED)


def _find_secrets(
    texts: TextBatch, tagger: ChainModel, whole_matches: bool = False
) -> list[_Finding]:
    matches = list(_find_rule_matches(texts))
    match_mask = arrays.spans_to_mask(*_finding_offsets(matches), len(texts.data))
    tagger_only = [
        span
        for span in _find_tagged_secrets(texts, tagger)
        if not match_mask[span.start : span.end].all()
    ]
    if whole_matches:
        matches = [
            _Finding(span.start - span.lead, span.end, span.kind) for span in matches
        ]
    return sorted(matches + tagger_only, key=lambda span: span.start)


def _finding_offsets(findings: list[_Finding]) -> np.ndarray:
    """Return the start and end offsets as a ``(2, n)`` array."""
    return (
        np.array([(span.start, span.end) for span in findings], np.int64)
        .reshape(-1, 2)
        .T
    )


def _list_secrets(texts: TextBatch, tagger: ChainModel, whole_matches: bool) -> dict:
    findings = _find_secrets(texts, tagger, whole_matches)
    continuations = np.flatnonzero(texts.continuations())
    starts, ends = _finding_offsets(findings)
    doc_starts = texts.starts[texts.text_at(starts)]
    char_base, char_starts, char_ends = (
        pos - np.searchsorted(continuations, pos) for pos in (doc_starts, starts, ends)
    )
    kinds = pa.array([span.kind for span in findings], pa.string())
    fields = [kinds, char_starts - char_base, char_ends - char_base]
    spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
    return {"secrets": arrays.to_lists(spans, np.searchsorted(starts, texts.bounds))}


def _redact(texts: TextBatch, tagger: ChainModel, placeholder: bytes) -> dict:
    starts, ends = arrays.merge_spans(*_finding_offsets(_find_secrets(texts, tagger)))
    clean_starts = np.sort(np.concatenate([texts.starts, ends]))
    clean_parts = arrays.slices(
        texts.data, clean_starts, np.sort(np.concatenate([starts, texts.ends]))
    )
    bounds = np.searchsorted(clean_starts, texts.bounds).tolist()
    return {
        "text": [
            placeholder.join(clean_parts[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
    }
