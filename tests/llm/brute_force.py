"""Brute-force reference implementations used to verify the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations
from urllib.parse import unquote

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
    products = np.array([vectors[vec_id] for vec_id in ids], float) * vectors[query_id]
    scores = np.cumsum(products, axis=1)[:, -1]
    return [
        (int(ids[row]), float(scores[row])) for row in np.lexsort((ids, -scores))[:k]
    ]


def extract_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", lowercase_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component ID."""
    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            intersection_sizes[pair] += count
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for (a, b), count in intersection_sizes.items():
        if 100 * count >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - count):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    return {
        doc_id: (len(shingle_sets[doc_id]), find_root(doc_id))
        for doc_id in shingle_sets
    }


def measure_contamination(
    texts: list[str | None], items: list[tuple]
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, matched word count and matched benchmark item IDs."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - 12, bool(words))):
            items_by_ngram[tuple(words[i : i + 13])].add(item_id)
    ngram_lengths = set(map(len, items_by_ngram))
    results = []
    for words in map(split_words, texts):
        matched_positions, matched_items = set(), set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in items_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_items |= items_by_ngram[ngram]
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(map(str, matched_items - {None})),
            )
        )
    return results


def find_repeated_word_positions(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, set[int]]:
    """Return each document's word positions within a ``length``-gram from an earlier document."""
    seen_hashes, repeated_positions = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        ngram_hashes = [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]
        starts = [
            i for i, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen_hashes
        ]
        repeated_positions[doc_id] = {
            position for start in starts for position in range(start, start + length)
        }
        seen_hashes.update(ngram_hashes)
    return repeated_positions


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_values = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            16 <= len(luhn_values) <= 19
            and sum(n // 10 + n % 10 for n in luhn_values) % 10 == 0
        )

    def is_valid_ip(value: str) -> bool:
        return all(float(octet) <= 255 for octet in value.split("."))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", is_valid_ip),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def count_best_fit_decreasing_bins(sizes: list[int], capacity: int) -> int:
    """Return the number of bins used by best-fit decreasing bin packing."""
    bins_by_free_space = np.zeros(capacity + 1, int)
    for size in sorted(sizes, reverse=True):
        fit_offsets = np.flatnonzero(bins_by_free_space[size:])
        free_space = size + fit_offsets[0] if len(fit_offsets) else capacity
        bins_by_free_space[free_space] -= bool(len(fit_offsets))
        bins_by_free_space[free_space - size] += 1
    return int(bins_by_free_space.sum())


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimizing (bin count, last bin load) for every subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        predecessors = (
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
                for (n_bins, load), size in predecessors
            )
        )
    return best[-1][0]


def compute_optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    """Minimize the largest shard size by dynamic programming over all contiguous splits."""
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    best, ends = prefix_sums, range(len(prefix_sums))
    for _ in range(n_shards - 1):
        splits = (
            np.maximum(best[: end + 1], prefix_sums[end] - prefix_sums[: end + 1])
            for end in ends
        )
        best = np.array([max_sizes.min() for max_sizes in splits])
    return int(best[-1])


def rank_by_bm25(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Score every item-document pair and return each top k as ``(item_id, rank, doc_id, score)``."""

    def extract_terms(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercase_ascii(text)
        )

    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    n_documents = sum(bool(counts) for _, counts in doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def compute_score(terms: set[str], counts: Counter) -> int:
        length_norm = 20 * (50 + 50 * counts.total() * n_documents // max(n_terms, 1))
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in terms & counts.keys()
        )

    results = []
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-compute_score(terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(results, key=repr)


def tokenize(text: str | None) -> list[str | None]:
    """Split text into words and append None as the end-of-text marker."""
    return [*re.findall(r"[^ \t-\r]+", lowercase_ascii(text)), None]


def compute_log10_likelihood(
    transitions: np.ndarray, emissions: list[np.ndarray]
) -> float:
    """Run the log-space forward algorithm from state 0, given per-token emission probabilities."""
    with np.errstate(divide="ignore"):
        log_alpha, log_transitions = np.log(np.eye(len(transitions))[0]), np.log(
            transitions
        )
        for emission_probs in emissions:
            log_alpha = np.logaddexp.reduce(
                log_alpha[:, None] + log_transitions
            ) + np.log(emission_probs)
    return float(np.logaddexp.reduce(log_alpha) / math.log(10))


def classify_url(url: str | None, rules: dict[str, str], vocabulary) -> tuple:
    """Check every rule and term, and return (host, path, rule, verdict, terms, soft weight)."""
    host_and_path = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host = lowercase_ascii(host_and_path.split("/")[0])
    path = host_and_path[len(host) :]
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.split('/')[0]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    words = set(re.findall(r"[^\W\d_]+", unquote(url or "").lower()))
    strict_terms = sorted(words & set(vocabulary.strict))
    soft_terms = sorted(words & set(vocabulary.soft))
    weight = sum(vocabulary.soft[term] for term in soft_terms)
    term_verdict = (
        "block"
        if strict_terms or (len(soft_terms) > 1 and weight >= vocabulary.threshold)
        else "allow"
    )
    return (
        host,
        path,
        rule,
        rules.get(rule, term_verdict),
        ",".join(strict_terms + soft_terms),
        weight,
    )
