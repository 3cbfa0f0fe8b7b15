"""Brute-force reference implementations of the operators, shared by several tests."""

import re
from collections import Counter
from collections.abc import Mapping
from itertools import combinations

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def scan_full_text(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def cluster_by_brute_force(
    bags: Mapping[int, Mapping], threshold: float
) -> dict[int, int]:
    """Map each id to its connected component's smallest id, linking pairs with weighted Jaccard >= ``threshold``."""
    cluster_ids = {doc_id: doc_id for doc_id in bags}
    for a, b in combinations(bags, 2):
        intersection = sum(
            min(bags[a][element], bags[b][element])
            for element in bags[a].keys() & bags[b].keys()
        )
        union = sum(bags[a].values()) + sum(bags[b].values()) - intersection
        if cluster_ids[a] != cluster_ids[b] and (
            not union or intersection / union >= threshold
        ):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return cluster_ids
