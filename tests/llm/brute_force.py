"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens, width):
    return (
        [
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        ]
        if tokens
        else []
    )


def near_duplicates(texts, width, threshold_percent):
    """Map each text ID to its distinct shingle count and the smallest ID in its near-duplicate cluster."""
    shingle_sets = {
        key: set(windows(words((text or "").translate(_ASCII_LOWERCASE_TABLE)), width))
        for key, text in texts.items()
    }
    ids_by_shingle = defaultdict(list)
    for key, shingles in shingle_sets.items():
        for shingle in shingles:
            ids_by_shingle[shingle].append(key)
    clusters = {key: {key} for key in texts}
    for left, right in {
        pair
        for keys in set(map(tuple, ids_by_shingle.values()))
        for pair in combinations(keys, 2)
    }:
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if 100 * n_shared >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {key: (len(shingle_sets[key]), min(clusters[key])) for key in texts}


def contamination(texts, items, width=10):
    """Map each text ID to its word count, contaminated word count and sorted matching benchmark item IDs."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(tokenize(text), width):
            item_ids_by_ngram[ngram].add(item_id)
    results = {}
    for key, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results[key] = (
            len(tokens),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def compute_text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def remove_repeated_spans(texts, width):
    """For each text, return the byte spans covered by repeated windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + width])
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        covered = [False] * len(data)
        for start in range(len(data) - width + 1):
            if counts[hash(data[start : start + width])] > 1:
                covered[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        remainder = bytes(
            byte for byte, is_covered in zip(data, covered) if not is_covered
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remainder))
    return results


def find_shared_passages(texts, width):
    """For each text, return the number of words in n-grams shared with another text, and their merged byte spans."""
    texts = [text or "" for text in texts]
    hashes_by_text = [
        [hash(ngram) for ngram in windows(words(text), width) if len(ngram) == width]
        for text in texts
    ]
    doc_freq = Counter(
        ngram_hash for hashes in hashes_by_text for ngram_hash in set(hashes)
    )
    results = []
    for text, hashes in zip(texts, hashes_by_text):
        covered = {
            start + i
            for start, ngram_hash in enumerate(hashes)
            if doc_freq[ngram_hash] > 1
            for i in range(width)
        }
        word_spans = [word.span() for word in re.finditer(rb"\S+", text.encode())]
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(word_spans)), covered.__contains__)
            if is_covered
        ]
        results.append(
            (
                len(covered),
                [(word_spans[run[0]][0], word_spans[run[-1]][1]) for run in runs],
            )
        )
    return results


def find_maximal_repeats(texts, min_length):
    """Return the length and positions of each repeat that cannot be extended either way without losing an occurrence."""
    occurrences_by_substring = defaultdict(list)
    for key, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                left_context = text[start - 1] if start else key
                right_context = text[end] if end < len(text) else key
                occurrences_by_substring[text[start:end]].append(
                    ((key, start), left_context, right_context)
                )
    repeats = []
    for substring, occurrences in occurrences_by_substring.items():
        positions, left_contexts, right_contexts = map(set, zip(*occurrences))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            repeats.append((len(substring), sorted(positions)))
    return sorted(repeats)
