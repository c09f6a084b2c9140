"""Brute-force reference implementations of the corpus operators, written for clarity, not speed."""

import math
import re
import string
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def ngrams(items: list, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assign_pattern = keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in string.digits]

    def passes_luhn(digits: list[int]) -> bool:
        weighted = (n * (1 + i % 2) for i, n in enumerate(reversed(digits)))
        return sum(n - 9 if n > 9 else n for n in weighted) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(get_digits(v)) <= 19 and passes_luhn(get_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_base_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = ngrams(tokens, 5)
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def compute_unigram_scores(
    train_texts: list, texts: list
) -> list[tuple[int, int, float]]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total() + len(counts) + 1
    text_freqs = (
        [counts[token] for token in [*tokenize_lowercase(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((n + 1) / total) for n in freqs),
        )
        for freqs in text_freqs
    ]


def remove_repeated_spans(
    texts: list, min_length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove duplicate byte spans and return each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        dup_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                dup_mask[i : i + min_length] = b"x" * min_length
        remaining = bytes(
            byte for byte, is_dup in zip(data, dup_mask, strict=True) if not is_dup
        )
        results.append(
            (remaining, [run.span() for run in re.finditer(b"x+", dup_mask)])
        )
    return results


def shared_passages(texts: list, n_words: int) -> list[list[tuple[int, int]]]:
    """Return the word spans that each text shares with at least one other text."""
    windows_by_text = [ngrams(tokenize_lowercase(text), n_words) for text in texts]
    doc_freq = Counter(window for windows in windows_by_text for window in set(windows))
    results = []
    for windows in windows_by_text:
        shared_mask = bytearray(len(windows) + n_words)
        for i, window in enumerate(windows):
            if doc_freq[window] > 1:
                shared_mask[i : i + n_words] = b"x" * n_words
        results.append([run.span() for run in re.finditer(b"x+", shared_mask)])
    return results


def shingle_set(text: str | None, n_words: int) -> set[tuple]:
    tokens = tokenize_lowercase(text)
    return set(ngrams(tokens, min(n_words, len(tokens)))) if tokens else set()


def near_duplicate_labels(
    texts: list, n_words: int, threshold_pct: int = 80
) -> list[int]:
    """Label each text with the lowest index in its connected component of near-duplicates."""
    shingle_sets = [shingle_set(text, n_words) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(left) + len(right) - n_shared
        ):
            low, high = sorted((labels[i], labels[j]))
            if low < high:
                labels = [low if label == high else label for label in labels]
    return labels


def best_window_similarities(
    texts: list, items: list, n_words: int = 3
) -> list[list[float]]:
    """Return the maximum weighted Jaccard similarity over item-sized windows, per text and item."""

    def get_shingles(text: str | None) -> list[tuple]:
        return ngrams(re.findall(r"[^\W_]+", (text or "").lower()), n_words)

    item_bags = [Counter(get_shingles(item)) for item in items]
    doc_freq = Counter(shingle for bag in item_bags for shingle in bag)

    def sum_weights(bag: Counter) -> int:
        idf = {s: (len(items) // max(doc_freq[s], 1)).bit_length() for s in bag}
        return sum(count * min(idf[shingle], 15) for shingle, count in bag.items())

    def get_max_similarity(shingles: list, bag: Counter) -> float:
        padded = shingles + [None] * bag.total()
        windows = (
            [Counter(padded[i : i + bag.total()]) for i in range(len(shingles))]
            if bag
            else []
        )
        return max(
            (
                sum_weights(window & bag) / sum_weights(window | bag)
                for window in windows
            ),
            default=0,
        )

    return [
        [get_max_similarity(get_shingles(text), bag) for bag in item_bags]
        for text in texts
    ]
