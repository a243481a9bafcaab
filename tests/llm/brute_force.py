"""Unoptimized, pure-Python reference implementations of the operators."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

_SPACED_WORD = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def runs(positions):
    """Merge consecutive integers into maximal half-open (start, stop) ranges."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(members) for _, members in grouped)
    ]


@cache
def _tokenizer(path):
    return Tokenizer.from_file(path)


def token_ids(path, text):
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def contamination(documents, benchmark_items, ngram_size=10):
    """Find n-gram overlap with benchmark items and yield (doc_id, n_words, spans, item_ids) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := re.findall(_PLAIN_WORD, lower_ascii(text)):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in documents:
        words, matched_positions, matched_item_ids = (
            re.findall(_PLAIN_WORD, lower_ascii(text)),
            set(),
            set(),
        )
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), runs(matched_positions), sorted(
            str(item_id) for item_id in matched_item_ids - {None}
        )


def backoff_scores(documents, training_documents=None, order=3, backoff=0.4):
    """Yield (doc_id, n_words, n_backed_off, n_unknown, log10_score) per document under an n-gram backoff model."""

    def tokenize(text):
        return re.findall(_PLAIN_WORD, (text or "").lower())

    def count_ngrams(text):
        words = tokenize(text)
        return Counter(
            [()] * len(words)
            + [ngram for n in range(1, order + 1) for ngram in ngrams(words, n)]
        )

    corpus_counts = Counter()
    for _, text in documents if training_documents is None else training_documents:
        corpus_counts.update(count_ngrams(text))
    for doc_id, text in documents:
        held_out_counts, words = count_ngrams(
            text if training_documents is None else ""
        ), tokenize(text)
        score = n_backed_off = n_unknown = 0
        for stop in range(1, len(words) + 1):
            ngram, factor = tuple(words[max(stop - order, 0) : stop]), 1
            while ngram and corpus_counts[ngram] == held_out_counts[ngram]:
                ngram, factor = ngram[1:], factor * backoff
            ngram_count = corpus_counts[ngram] - held_out_counts[ngram] if ngram else 1
            score += math.log10(
                factor
                * ngram_count
                / max(corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
            )
            n_backed_off += factor < 1
            n_unknown += not ngram
        yield doc_id, len(words), n_backed_off, n_unknown, score


def quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    text = text or ""
    words = re.findall(_SPACED_WORD, text)
    lines = [line for line in text.split("\n") if re.search(_SPACED_WORD, line)]
    counts = Counter(ngrams(words, 5))
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams(words, 5))
        if counts[ngram] > 1
        for k in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def find_repeated_spans(documents, window_bytes=200):
    """Remove duplicate byte spans and yield (doc_id, n_bytes, spans, kept) per document."""
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        text[start : start + window_bytes]
        for text in texts
        for start in range(len(text) - window_bytes + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        starts = [
            start
            for start in range(len(text) - window_bytes + 1)
            if counts[text[start : start + window_bytes]] > 1
        ]
        removed = {
            offset
            for first, stop in runs(starts)
            for offset in range(first, stop + window_bytes - 1)
        }
        yield doc_id, len(text), runs(removed), bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicates(documents, threshold_percent):
    """Cluster documents by Jaccard similarity and yield (doc_id, n_shingles, component_id) for each."""
    word_lists = [re.findall(_SPACED_WORD, lower_ascii(text)) for _, text in documents]
    shingle_sets = [
        set(map(" ".join, ngrams(words, min(5, len(words))))) if words else set()
        for words in word_lists
    ]

    def is_near_duplicate(left, right):
        if not left or 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        n_shared = len(left & right)
        return 100 * n_shared >= threshold_percent * (len(left) + len(right) - n_shared)

    indices = range(len(shingle_sets))
    components = connected_components(
        indices,
        [
            (a, b)
            for a, b in combinations(indices, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    for i, (doc_id, _) in enumerate(documents):
        yield doc_id, len(shingle_sets[i]), min(
            {documents[member][0] for member in components[i]} - {None}, default=None
        )
