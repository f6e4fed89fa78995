"""Homomorphic fingerprints of the multiset of a text's paragraphs.

Each paragraph is hashed to a vector of 128 integers, and a text's fingerprint is the sum of its
paragraph vectors modulo 2**32, stored as 512 bytes. Order is ignored, but duplicates count. To
insert or delete a paragraph, add or subtract its vector; the rest of the text is not needed.

The entries are small and centred on zero, so the sum is also a random projection of the paragraph
counts, from which the overlap of two texts can be estimated. Accidental collisions have negligible
probability, but the hash is not designed to resist collision attacks.

A paragraph is a non-empty line, delimited by LF, CR or CRLF. Null and empty texts have no
paragraphs, so their fingerprint is all zeros. A null fingerprint is treated as all zeros.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.tables import select_texts

FINGERPRINT_DIM = 128
FINGERPRINT_DTYPE = np.dtype("<i4")
PARAGRAPHS_PER_BATCH = 16_384


def _count_paragraphs(texts: pa.Array) -> Iterator[Counter]:
    for text in texts.cast(pa.large_binary()):
        yield Counter(filter(None, (text.as_py() or b"").splitlines()))


def _sum_paragraph_vectors(paragraphs: Counter) -> np.ndarray:
    total = np.zeros(FINGERPRINT_DIM, np.int64)
    for batch in batched(paragraphs.items(), PARAGRAPHS_PER_BATCH):
        hashes = b"".join(
            shake_128(paragraph).digest(FINGERPRINT_DIM) for paragraph, _ in batch
        )
        # Odd entries cannot wrap around to zero until a paragraph occurs 2**32 times.
        vectors = (
            2
            * np.frombuffer(hashes, np.int8)
            .reshape(-1, FINGERPRINT_DIM)
            .astype(np.int64)
            + 1
        )
        total += np.array([count for _, count in batch]) @ vectors
    return total.astype(FINGERPRINT_DTYPE)


def _compute_fingerprints(multisets: Iterable[Counter]) -> np.ndarray:
    return np.fromiter(
        map(_sum_paragraph_vectors, multisets),
        np.dtype((FINGERPRINT_DTYPE, FINGERPRINT_DIM)),
    )


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    return pa.array([vector.tobytes() for vector in vectors], pa.binary())


def _unpack_vectors(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(bytes(FINGERPRINT_DIM * FINGERPRINT_DTYPE.itemsize))
    flat = np.frombuffer(b"".join(filled.to_pylist()), FINGERPRINT_DTYPE)
    return flat.reshape(len(fingerprints), FINGERPRINT_DIM)


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(float)
    right = right.astype(float)
    intersection = (left * right).sum(axis=1)
    union = intersection + ((left - right) ** 2).sum(axis=1)
    return np.divide(intersection, union, out=np.ones(len(left)), where=union > 0).clip(
        0, 1
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text column."""

    @F.arrow_udf("binary")
    def paragraph_fingerprint(texts: pa.Array) -> pa.Array:
        return _pack_vectors(_compute_fingerprints(_count_paragraphs(texts)))

    return paragraph_fingerprint(text)


def update_fingerprint(
    stored: Column | str, *, deleted: Column | str, inserted: Column | str
) -> Column:
    """Incrementally update a stored fingerprint with ``deleted`` and ``inserted`` paragraphs."""

    @F.arrow_udf("binary")
    def amended_fingerprint(
        before: pa.Array, deletions: pa.Array, insertions: pa.Array
    ) -> pa.Array:
        return _pack_vectors(
            _unpack_vectors(before)
            - _compute_fingerprints(_count_paragraphs(deletions))
            + _compute_fingerprints(_count_paragraphs(insertions))
        )

    return amended_fingerprint(stored, deleted, inserted)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs two texts have in common from their fingerprints.

    The similarity is in [0, 1], has an error of about 0.05, and is 1 only for equal fingerprints.
    """

    @F.arrow_udf("double")
    def fingerprint_likeness(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            _estimate_similarity(
                _unpack_vectors(left_batch), _unpack_vectors(right_batch)
            )
        )

    return fingerprint_likeness(left, right)


def compare_versions(text: Column | str, revised: Column | str) -> Column:
    """Return a struct of the ``before`` and ``after`` fingerprints and their ``likeness`` score.

    ``after`` is derived incrementally from ``before`` using only deleted and inserted paragraphs.
    """

    @F.arrow_udf("before binary, after binary, likeness double")
    def compared_versions(texts: pa.Array, revisions: pa.Array) -> pa.Array:
        before, after = np.zeros((2, len(texts), FINGERPRINT_DIM), FINGERPRINT_DTYPE)
        for row, (old, new) in enumerate(
            zip(_count_paragraphs(texts), _count_paragraphs(revisions))
        ):
            before[row] = _sum_paragraph_vectors(old)
            after[row] = (
                before[row]
                - _sum_paragraph_vectors(old - new)
                + _sum_paragraph_vectors(new - old)
            )
        fields = [
            _pack_vectors(before),
            _pack_vectors(after),
            pa.array(_estimate_similarity(before, after)),
        ]
        return pa.StructArray.from_arrays(fields, ["before", "after", "likeness"])

    return compared_versions(text, revised)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row.

    Null and empty texts get the zero fingerprint, and long texts are not truncated. Rows are hashed
    independently, so null ids and duplicate rows are preserved. Other columns are ignored, and
    empty input returns no rows.
    """
    return select_texts(docs).select("doc_id", fingerprint("text").alias("fingerprint"))
