"""Plain Python reference implementations of the corpus operators, written for clarity and without indexing."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations

import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def smallest_reachable(values: dict, is_linked: Callable) -> dict:
    """Map each key to the smallest key in its connected component, with edges defined by ``is_linked``."""
    components = {key: {key} for key in values}
    for a, b in combinations(values, 2):
        if components[a] is not components[b] and is_linked(values[a], values[b]):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {key: min(members) for key, members in components.items()}


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def contamination(
    docs: Sequence[tuple], benchmark: Sequence[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return each document's benchmark n-gram overlap as ``doc_id, n_words, n_hit, items, contaminated``."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        item_words = words(text)
        for start in range(
            max(1, len(item_words) - ngram_size + 1) if item_words else 0
        ):
            item_ids_by_ngram[tuple(item_words[start : start + ngram_size])].add(
                item_id
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        doc_words, hit_positions, matched_ids = words(text), set(), set()
        for length in ngram_lengths:
            for start in range(len(doc_words) - length + 1):
                if (
                    ngram := tuple(doc_words[start : start + length])
                ) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        sorted_ids = sorted(
            str(matched_id) for matched_id in matched_ids if matched_id is not None
        )
        results.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
            )
        )
    return results


def find_secrets_by_pattern(
    text: str | None, whole_assignments: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_assignments else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def min_bin_count(
    sizes: Sequence[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of bins needed to pack the items, using exhaustive search."""
    if not sizes:
        return len(loads)
    size, *remaining_sizes = sizes
    candidates = {
        tuple(sorted((*loads[:bin_idx], load + size, *loads[bin_idx + 1 :])))
        for bin_idx, load in enumerate((*loads, 0))
        if load + size <= capacity
    }
    return min(
        min_bin_count(remaining_sizes, capacity, candidate) for candidate in candidates
    )
