"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def base_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def near_copies(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) per (doc_id, text) row. Skips only disjoint pairs."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    neighbors = defaultdict(set)
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)

    def find_component_id(start: int) -> int | None:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        return min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )

    return [
        (doc_id, len(shingle_sets[i]), find_component_id(i), len(neighbors[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[tuple, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        runs = [
            list(run)
            for removed, run in groupby(
                range(len(data)), removal_mask.tolist().__getitem__
            )
            if removed
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        results.append((tuple((run[0], run[-1] + 1) for run in runs), remaining_bytes))
    return results
