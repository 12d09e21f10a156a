"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter

from xxhash import xxh64_intdigest

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[start : start + 4] for start in range(max(1, len(tokens) - 3))]
        if tokens
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def hamming_groups(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(set(component))
    return components


def deduplicate_substrings(
    ordered_texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for tokens in map(words, ordered_texts):
        duplicate_indices = set()
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            if ngram in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated.append(
            [
                token
                for index, token in enumerate(tokens)
                if index not in duplicate_indices
            ]
        )
    return deduplicated


def contained_items(
    documents: list[tuple], items: list[tuple], threshold: float = 0.8
) -> set[tuple]:
    def get_ngrams(tokens: list[str], n: int) -> set[tuple]:
        return {
            tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        }

    tokenised_items = [
        (item_id, terms(text), min(5, len(terms(text))))
        for item_id, text in items
        if terms(text)
    ]
    matches = set()
    for doc_id, text in documents:
        doc_ngrams = {
            n: get_ngrams(terms(text), n) for n in {n for _, _, n in tokenised_items}
        }
        for item_id, tokens, n in tokenised_items:
            item_ngrams = get_ngrams(tokens, n)
            if (overlap := len(item_ngrams & doc_ngrams[n])) / len(
                item_ngrams
            ) >= threshold:
                matches.add(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_ngrams),
                        overlap / len(item_ngrams),
                    )
                )
    return matches


def top_products(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), i)
                for i, vector in vectors
                if i != query_id
            )[:k],
            1,
        )
    ]


def tf_idf_vectors(
    texts: list[str | None], boosts: dict[str, float], oov_boost: float
) -> list[dict]:
    def with_stems(tokens: list[str]) -> list[str]:
        return tokens + [
            f"{token[:length]}*"
            for token in tokens
            for length in (4, 6)
            if len(token) > length
        ]

    term_freqs = [Counter(with_stems(terms(text))) for text in texts]
    doc_freq = Counter(term for counts in term_freqs for term in counts)
    idf = {
        term: 1
        + math.log((1 + len(texts)) / (1 + (doc_freq[term] if term in boosts else 1)))
        for term in doc_freq
    }
    scale = {term: idf[term] * boosts.get(term, oov_boost) for term in doc_freq}
    vectors = [
        {term: (1 + math.log(tf)) * scale[term] for term, tf in counts.items()}
        for counts in term_freqs
    ]
    return [
        {term: weight / math.hypot(*vector.values()) for term, weight in vector.items()}
        for vector in vectors
    ]


def _is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if _is_valid_pii(kind, match[0])
        ),
        key=lambda span: span[1],
    )
