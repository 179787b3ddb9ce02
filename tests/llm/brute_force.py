"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(tokens, size):
    """Return the set of n-grams of length ``size``. A shorter, non-empty sequence counts as a single n-gram."""
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def mask_to_spans(mask):
    spans, position = [], 0
    for is_set, run in groupby(mask):
        length = len(list(run))
        if is_set:
            spans.append((position, position + length))
        position += length
    return spans


def find_repeated_spans(texts, min_bytes):
    """Return each text's repeated spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_bytes]
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                mask[start : start + min_bytes] = b"\1" * min_bytes
        results.append(
            (
                mask_to_spans(mask),
                bytes(
                    byte
                    for byte, is_repeated in zip(data, mask, strict=True)
                    if not is_repeated
                ),
            )
        )
    return results


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids


def similar_groups(docs, shingle_size, threshold):
    """Return ``{doc_id: (n_shingles, component_id)}`` using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: set(map(hash, windows(spaced_words(text), shingle_size)))
        for doc_id, text in docs
    }
    min_similarity = Fraction(str(threshold))

    def is_similar(a, b):
        overlap = len(a & b)
        return (
            overlap and Fraction(overlap, len(a) + len(b) - overlap) >= min_similarity
        )

    component_ids = find_connected_components(
        shingles,
        [
            (a, b)
            for a in shingles
            for b in shingles
            if a < b and is_similar(shingles[a], shingles[b])
        ],
    )
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def contamination(texts, benchmark_items, ngram_size):
    """Return each text's word count, contaminated spans and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in windows(alphanumeric_words(text), ngram_size):
            ngram_index[ngram].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for words in map(alphanumeric_words, texts):
        mask, matched_ids = [False] * len(words), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    mask[start : start + length] = [True] * length
                    matched_ids |= ids
        results.append((len(words), mask_to_spans(mask), sorted(matched_ids - {None})))
    return results
