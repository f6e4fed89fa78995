"""Brute-force reference implementations of the corpus reports, operating on lists of rows."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import xxhash
from tokenizers import Tokenizer

from coppice.llm.tokenizer_files import tokenizer_path

TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Each rule is (secret type, regex, capture group to check, minimum length of that group).
SECRET_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def paragraph_fingerprint(text: str | None) -> bytes:
    lanes = [0] * 128
    for paragraph in filter(None, (text or "").replace("\r", "\n").split("\n")):
        for lane, byte in enumerate(hashlib.shake_128(paragraph.encode()).digest(128)):
            lanes[lane] += 2 * (byte - 256 * (byte > 127)) + 1
    return b"".join((lane % 2**32).to_bytes(4, "little") for lane in lanes)


def majority(features: list[str]) -> int:
    hashes = [
        f"{xxhash.xxh64_intdigest(feature.encode(), 42):064b}" for feature in features
    ]
    bits = ["01"[2 * votes.count("1") > len(votes)] for votes in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = split_words((text or "").translate(TO_LOWER))
    return majority(
        [" ".join(ngram) for ngram in runs(words, shingle_words) or [words] if ngram]
    )


def simhash_groups(
    docs: list[tuple], shingle_words: int = 4, max_distance: int = 4
) -> list[tuple]:
    fingerprints = [simhash(text, shingle_words) for _, text in docs]
    unvisited, group_ids = set(fingerprints), {}
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        members = set(group)
        ids = [
            row[0]
            for row, fp in zip(docs, fingerprints)
            if fp in members and row[0] is not None
        ]
        group_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, f"{fp:016x}", group_ids[fp])
        for (doc_id, _), fp in zip(docs, fingerprints)
    ]


def kept_words(docs: list[tuple], ngram_size: int = 13) -> list[list[str]]:
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in runs(split_words(text), ngram_size) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    deduped_docs = []
    for doc_id, text in docs:
        words, duplicate_positions = split_words(text), set()
        for i, ngram in enumerate(runs(words, ngram_size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(i, i + ngram_size))
        deduped_docs.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduped_docs


def repeated_passages(docs: list[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(deduped),
            sha256(" ".join(deduped)),
        )
        for (doc_id, text), deduped in zip(docs, kept_words(docs))
    ]


def contamination(docs: list[tuple], items: list[tuple]) -> dict[tuple, float]:
    """Return the best item-sized window similarity per (document, item) pair, if at least 0.8."""

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    item_shingles = {item_id: set(runs(tokenize(text), 5)) for item_id, text in items}
    item_counts = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def weighted_jaccard(item: set, window: set) -> float:
        union_weight = sum(1 / item_counts[shingle] for shingle in item) + len(
            window - item
        )
        return sum(1 / item_counts[shingle] for shingle in item & window) / union_weight

    scores = {}
    for doc_id, text in docs:
        shingles = runs(tokenize(text), 5)
        for item_id, item_text in items:
            if not item_shingles[item_id].isdisjoint(shingles):
                length = len(tokenize(item_text)) - 4
                windows = (
                    set(shingles[max(end - length, 0) : end])
                    for end in range(len(shingles) + length)
                )
                scores[doc_id, item_id] = max(
                    weighted_jaccard(item_shingles[item_id], w) for w in windows
                )
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_spans(docs: list[tuple]) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        spans = base_spans(text)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in SECRET_RULES]
        rows.append(
            (
                doc_id,
                *counts,
                sha256(",".join("{}:{}:{}".format(*span) for span in spans)),
            )
        )
    return rows


def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(tokenizer: Tokenizer, docs: list[tuple]) -> list[list[int]]:
    texts = [text or "" for _, text in docs]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def document_token_counts(docs: list[tuple]) -> list[tuple]:
    encoded = library_ids(library_tokenizer("byte_bpe_50k.json"), docs)
    return [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(docs, encoded)
    ]


def bpe_round_trip(docs: list[tuple]) -> list[tuple]:
    tokenizer = library_tokenizer("word_bpe_49k.json")
    return [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for (doc_id, _), ids in zip(docs, library_ids(tokenizer, docs))
    ]


def url_verdicts(pages: list[tuple]) -> list[tuple]:
    rule_actions = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
    }
    rule_actions["org/fr/"] = "allow"
    rows = []
    for page_id, url, _ in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host = host_and_path.partition("/")[0]
        host, path = host.translate(TO_LOWER), host_and_path[len(host) :]
        matching_rules = [
            rule
            for rule in rule_actions
            if f".{host}".endswith(f".{rule.partition('/')[0]}")
            and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(matching_rules, key=len, default=None)
        rows.append((page_id, host, path, rule, rule_actions.get(rule, "allow")))
    return rows


def archive_round_trip(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *record_fields))
    return rows
