"""Brute-force reference implementations that share no code with the operators under test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int) -> frozenset[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_near_duplicate_clusters(
    texts: dict[int, str | None], width: int, percent: int = 80
) -> dict[int, tuple[int, int]]:
    """Map each id to its shingle count and the smallest id in its connected component.

    Computes the Jaccard similarity of every pair whose set sizes are close enough to meet the threshold.
    """
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    neighbours = defaultdict(set)
    ids_by_size = sorted(
        (doc_id for doc_id in shingles if shingles[doc_id]),
        key=lambda doc_id: len(shingles[doc_id]),
    )
    for i, left in enumerate(ids_by_size):
        for right in ids_by_size[i + 1 :]:
            if 100 * len(shingles[left]) < percent * len(shingles[right]):
                break
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= percent * (
                len(shingles[left]) + len(shingles[right]) - overlap
            ):
                neighbours[left].add(right)
                neighbours[right].add(left)
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbours[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def remove_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return each text's remaining bytes and removed spans, found by counting every window of ``length`` bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[i : i + length])
        for text in encoded
        for i in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        results.append(
            (remaining, [match.span() for match in re.finditer(b"x+", removal_mask)])
        )
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )
