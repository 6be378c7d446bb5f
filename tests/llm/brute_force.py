"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import zlib
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import xxhash

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def remove_duplicate_windows(
    rows: list[tuple[int | None, str | None]], window_size: int
) -> list[list[str]]:
    """Return each row's words after removing windows that also occur in a row with a smaller ID."""
    min_doc_ids = {}
    tokenized = [split_words(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in tokenized
    ]
    for (doc_id, _), doc_windows in zip(rows, windows, strict=True):
        if doc_id is not None:
            min_doc_ids.update(
                {w: min(doc_id, min_doc_ids.get(w, doc_id)) for w in doc_windows}
            )
    deduplicated = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows, strict=True):
        starts = [
            i
            for i, w in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[w] < doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + window_size)}
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed]
        )
    return deduplicated


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c in "0123456789"]
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def classify_url(url: str | None, rules) -> tuple[str, str, str | None, str]:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def compute_mixture_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = {
            source: 3 * sizes[source]
            for source in weights
            if shares[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }
