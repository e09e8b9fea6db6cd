"""Brute-force Python reference implementations of the exact operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.corpus import words_of


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each greedy match of a secret pattern that meets the rule's minimum length."""
    assign_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_regex, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def statistics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    counts = Counter(windows(words, 8))
    repeated_positions = {
        i + j
        for i, ngram in enumerate(windows(words, 8))
        if counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None) -> int:
    """Return the SimHash fingerprint of a text as an unsigned 64-bit integer."""
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = windows(words, 4) or [words] * bool(words)
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    members_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if members_by_node[left] is not members_by_node[right]:
            members_by_node.update(
                dict.fromkeys(
                    merged := members_by_node[left] | members_by_node[right], merged
                )
            )
    return {node: min(members) for node, members in members_by_node.items()}


def simhash_groups(rows: Sequence[tuple], max_distance: int = 4) -> Counter:
    """Group near-duplicates and return a Counter of (doc id, unsigned fingerprint, component id) rows."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    nodes = sorted({fingerprint for _, fingerprint in fingerprints})
    edges = [
        (left, right)
        for left, right in combinations(nodes, 2)
        if (left ^ right).bit_count() <= max_distance
    ]
    roots = components(nodes, edges)
    component_ids = {}
    for doc_id, fingerprint in sorted(
        pair for pair in fingerprints if pair[0] is not None
    ):
        component_ids.setdefault(roots[fingerprint], doc_id)
    return Counter(
        (doc_id, fingerprint, component_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in fingerprints
    )


def remove_duplicate_substrings(rows: Sequence[tuple], width: int = 50) -> Counter:
    """Remove word n-grams that also occur in a document with a smaller id.

    Return a Counter of (doc id, word count, removed word count, remaining text) rows.
    """
    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in rows]
    min_doc_ids, result = {}, Counter()
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for ngram in windows(words, width):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, words in tokenized_docs:
        ngrams = windows(words, width) if doc_id is not None else []
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for j in range(width)
        }
        result[
            doc_id,
            len(words),
            len(removed),
            " ".join(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return result


def neighbours(
    vectors: dict[int, Sequence[float]], query_ids: Sequence[int], k: int = 5
) -> dict[tuple, tuple]:
    """Map (query id, rank) to (vector id, cosine similarity) for the `k` nearest neighbours of each query."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    top_k = {}
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id], float)
        cosines = (
            (matrix * query_vector).sum(axis=1)
            / np.sqrt((matrix**2).sum(axis=1))
            / np.linalg.norm(query_vector)
        )
        top_rows = [
            row for row in np.lexsort((ids, -cosines))[: k + 1] if ids[row] != query_id
        ][:k]
        top_k.update(
            {
                (query_id, rank): (ids[row], cosines[row])
                for rank, row in enumerate(top_rows, 1)
            }
        )
    return top_k


def compute_source_targets(
    sizes: dict, weights: dict, budget: float, epochs: int
) -> dict:
    """Allocate the budget by weight, capping each source at `epochs` times its size and redistributing the excess."""
    capped = {}
    while uncapped := [src for src in sizes if src not in capped]:
        scale = (budget - sum(capped.values())) / (
            sum(weights[src] for src in uncapped) or 1
        )
        newly_capped = {
            src: epochs * sizes[src]
            for src in uncapped
            if scale * weights[src] > epochs * sizes[src]
        }
        if not newly_capped:
            return capped | {src: scale * weights[src] for src in uncapped}
        capped |= newly_capped
    return capped
