"""Brute-force reference implementations of the operators, used as test oracles."""

import itertools
import math
import re
import string
from collections import Counter
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def expected_duplicate_groups(
    texts: dict[int, str | None], threshold: str
) -> set[tuple]:
    """Return (id, shingle count, component id, kept flag) per document by comparing all pairs."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    min_similarity = Fraction(threshold)
    for a, b in itertools.combinations(shingle_sets, 2):
        if groups[a] is not groups[b] and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if overlap >= min_similarity * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return {
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i])) for i in texts
    }


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return the total, known and training token counts and smoothed log10 probability per text."""
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    mass = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*words(text), None]] for text in texts
    ]
    return [
        (
            len(cs),
            sum(map(bool, cs)),
            counts.total(),
            sum(math.log10((c + 0.1) / mass) for c in cs),
        )
        for cs in counts_per_text
    ]


def best_window_similarity(item: str, text: str) -> float:
    """Return the maximum word-trigram Jaccard similarity over item-length windows of the text."""

    def trigrams(tokens: list[str]) -> set[tuple]:
        return set(zip(tokens, tokens[1:], tokens[2:]))

    item_trigrams = trigrams(words(item))
    length = len(words(item))
    tokens = words(text)
    windows = (
        trigrams(tokens[max(0, end - length) : end])
        for end in range(len(tokens) + length)
    )
    return max(
        len(item_trigrams & window) / len(item_trigrams | window) for window in windows
    )


def passes_luhn(digits: str) -> bool:
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def find_regex_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find email, IP address, card number and phone number spans using unoptimized regexes."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def url_verdict(url: str | None, rules: list[tuple], default: str = "allow") -> tuple:
    """Return the URL's host, path, best matching rule and verdict by checking every rule."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(_LOWER)
    matching_rules = [
        (
            len(rule_host + rule_path),
            rule_host.count("."),
            verdict,
            rule_host + rule_path,
        )
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict
