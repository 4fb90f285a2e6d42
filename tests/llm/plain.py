"""Unoptimised pure-Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter

import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def make_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_overlap(docs: list[tuple], benchmark_items: list[tuple]) -> list[tuple]:
    """Return each document's id, word count, matched word count, sorted matching item ids and contamination flag."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        if words := split_normalized_words(text):
            for item_ngram in make_ngrams(words, min(13, len(words))):
                ngram_index.setdefault(item_ngram, set()).add(item_id)
    results = []
    for doc_id, text in docs:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for n in set(map(len, ngram_index)):
            for start, ngram in enumerate(make_ngrams(words, n)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + n))
                    matched_ids |= ngram_index[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return results


def compute_base_signals(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag failed base checks."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(trigrams := make_ngrams(words, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def simhash(text: str | None) -> int:
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = make_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def simhash_groups(docs: list[tuple], max_distance: int = 2) -> list[tuple]:
    """Return each document's id, its fingerprint and the minimum id in its connected component."""
    fingerprints = [simhash(text) for _, text in docs]
    groups = []
    for fp in set(fingerprints):
        connected = [
            group
            for group in groups
            if any((fp ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {fp}.union(*connected)
        ]
    min_id_by_fp = {}
    for group in groups:
        doc_ids = [
            doc_id
            for (doc_id, _), fp in zip(docs, fingerprints)
            if fp in group and doc_id is not None
        ]
        min_id_by_fp |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fp, min_id_by_fp[fp]) for (doc_id, _), fp in zip(docs, fingerprints)
    ]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _is_luhn_valid(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def spans(text: str | None, patterns: dict) -> list[tuple]:
    """Return ``(kind, start, end)`` for each valid match, sorted by start offset and then by pattern order."""
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def summarize_spans(text: str | None, patterns: dict) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of all spans."""
    matched_spans = spans(text, patterns)
    counts = Counter(kind for kind, _, _ in matched_spans)
    return *(counts[kind] for kind in patterns), sha256(
        ",".join(":".join(map(str, span)) for span in matched_spans)
    )
