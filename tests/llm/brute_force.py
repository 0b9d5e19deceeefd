"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def merge_windows(starts: list[int], size: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be in ascending order."""
    spans = []
    for start in starts:
        span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
        spans.append((span_start, start + size))
    return spans


def remove_spans(items, spans: list[tuple[int, int]]) -> list:
    removed_positions = {
        position for start, end in spans for position in range(start, end)
    }
    return [
        item for position, item in enumerate(items) if position not in removed_positions
    ]


def without_repeated_bytes(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list]]:
    """Remove repeated byte windows and return each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for data in encoded for window in sliding_windows(data, length)
    )
    results = []
    for data in encoded:
        starts = [
            i
            for i, window in enumerate(sliding_windows(data, length))
            if window_counts[window] > 1
        ]
        spans = merge_windows(starts, length)
        results.append((bytes(remove_spans(data, spans)), spans))
    return results


def remove_duplicate_passages(docs: list[tuple], size: int) -> list[tuple[str, list]]:
    """Return the deduplicated text and removed word spans for each ``(doc_id, text)``."""
    min_doc_ids = {}
    for doc_id, text in docs:
        if doc_id is not None:
            for window in sliding_windows(tuple(split_words(text)), size):
                min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in docs:
        words = tuple(split_words(text))
        windows = [] if doc_id is None else sliding_windows(words, size)
        spans = merge_windows(
            [i for i, window in enumerate(windows) if min_doc_ids[window] < doc_id],
            size,
        )
        results.append((" ".join(remove_spans(words, spans)), spans))
    return results


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = tuple(split_words(text))
    return Counter(sliding_windows(words, size) or [words])


def weighted_jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def near_duplicate_classes(
    docs: list[tuple], threshold: float = 0.8
) -> list[int | None]:
    """Label each ``(doc_id, text)`` with the smallest id in its near-duplicate connected component."""
    bags, labels = [count_shingles(text) for _, text in docs], list(range(len(docs)))
    sizes = [bag.total() for bag in bags]
    for a, b in itertools.combinations(range(len(docs)), 2):
        if (
            labels[a] != labels[b]
            and min(sizes[a], sizes[b]) / max(sizes[a], sizes[b]) >= threshold
        ):
            if weighted_jaccard(bags[a], bags[b]) >= threshold:
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    min_doc_ids = {}
    for label, (doc_id, _) in zip(labels, docs):
        if doc_id is not None:
            min_doc_ids[label] = min(min_doc_ids.get(label, doc_id), doc_id)
    return [min_doc_ids.get(label) for label in labels]


def base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    starts = [
        i
        for i, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        sum(end - start for start, end in merge_windows(starts, 3)),
    )


def find_secrets_by_pattern(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret regex match, ordered by start, then rule order."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
