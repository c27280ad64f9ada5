"""Naive Python reference implementations of the operators, written for clarity over speed."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import regex
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def ngrams(tokens, width):
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return [" ".join(tokens[start : start + width]) for start in starts]


def text_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    shingles = ngrams(tokens, 8)
    shingle_counts = Counter(shingles)
    repeated_positions = {
        start + k
        for start, shingle in enumerate(shingles)
        if shingle_counts[shingle] > 1
        for k in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def simhash(text):
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest()
        for shingle in ngrams(lower_words(text), 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints, max_distance):
    """Map each id to the smallest id in its connected component.

    ``fingerprints`` maps ids to unsigned fingerprints.
    """
    ids = np.array(sorted(fingerprints))
    values = np.array([fingerprints[node] for node in ids], np.uint64)
    components = {}
    for root in ids.tolist():
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                is_neighbor = (
                    np.bitwise_count(values ^ np.uint64(fingerprints[node]))
                    <= max_distance
                )
                stack += [
                    neighbor
                    for neighbor in ids[is_neighbor].tolist()
                    if neighbor not in components
                ]
    return components


def count_phrases(text: bytes, sample: bytes):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def unigram_scorer(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1

    def score(text):
        frequencies = [counts[token] for token in [*lower_words(text), None]]
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((n + 1) / denominator) for n in frequencies),
        )

    return score


def contained_items(docs, items, width=5, min_percent=80):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_all_shingles(tokens):
        return {
            shingle
            for length in range(1, width + 1)
            for shingle in ngrams(tokens, length)
        }

    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := set(ngrams(tokenize(text), width)))
    ]
    return {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, build_all_shingles(tokenize(text))) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if 100 * len(item_shingles & doc_shingles) >= min_percent * len(item_shingles)
    }


def jump(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard
