"""A text classifier that averages subword embeddings and feeds the mean to a linear softmax.

A word's embedding is the sum of its character n-gram embeddings, so an unseen inflection or
misspelling shares most of its embedding with the forms seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.texts import WordCache, slice_bounds, segment_sums

NGRAM_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BYTES_PER_BATCH = 1 << 18
COUNTING_PASSES = 8

# A two-class softmax depends only on the difference between the logits (the margin).
CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class BagSettings:
    """Model and training hyperparameters.

    Only the ``max_ngrams`` most discriminative n-grams get an embedding. Each text's mean is
    smoothed with ``blank_words`` zero vectors, so that one unusual word cannot dominate a very
    short text.
    """

    ngram_lengths: range = range(3, 7)
    max_ngrams: int = 4_096
    dimensions: int = 8
    blank_words: int = 50
    steps: int = 40
    learning_rate: float = 1.0
    seed: int = 42


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace. Return the flattened words and their ``len(texts) + 1`` list offsets."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    return word_lists.values, word_lists.offsets.to_numpy()


def _iter_ngram_hashes(
    words: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(word indices, character n-gram hashes)``.

    Words are first trimmed of punctuation, lowercased and wrapped in ``<`` and ``>``.
    """
    for bounds in slice_bounds(words, WORD_BYTES_PER_BATCH):
        cleaned = pc.utf8_lower(pc.utf8_trim(words[bounds], punctuation))
        codepoints = np.frombuffer(
            f"<{'><'.join(cleaned.to_pylist())}>".encode("utf-32-le"), np.uint32
        )
        positions = np.arange(bounds.start, bounds.stop, dtype=np.int32)
        word_idx = np.repeat(positions, pc.utf8_length(cleaned).to_numpy() + 2)
        hashes = np.zeros(len(codepoints) + 1, np.uint64)
        for length in range(1, lengths[-1] + 1):
            hashes = (hashes[:-1] + codepoints[length - 1 :]) * NGRAM_BASE
            if length in lengths:
                within_word = np.flatnonzero(
                    word_idx[: len(hashes)] == word_idx[length - 1 :]
                )
                yield word_idx[within_word], hashes[within_word]


def _lookup_ngrams(words: pa.Array, vocabulary: pa.Array, lengths: range) -> np.ndarray:
    """Return the word index and vocabulary index of each in-vocabulary n-gram, as two rows."""
    matches = [np.empty((2, 0), np.int32)]
    for word_idx, hashes in _iter_ngram_hashes(words, lengths):
        vocab_idx = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        matches.append(np.stack([word_idx[in_vocab], vocab_idx[in_vocab]]))
    return np.hstack(matches)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector.take(self.columns), self.shape[0]
        )

    def transposed(self) -> _SparseMatrix:
        return _SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass
class SubwordBag:
    """A trained bag-of-subwords classifier. Its size is bounded by its settings."""

    settings: BagSettings
    vocabulary: pa.Array
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    _memo: WordCache = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._memo = WordCache(pa.float64())

    def _word_margins(self, words: pa.Array) -> pa.Array:
        """Project each word's embedding onto the difference between the two classes' weights."""
        word_idx, vocab_idx = _lookup_ngrams(
            words, self.vocabulary, self.settings.ngram_lengths
        )
        margins = self.vectors @ self.weights @ CONTRAST
        return pa.array(
            np.bincount(word_idx, margins[vocab_idx], len(words)), pa.float64()
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of class 1 for each text, without truncation."""
        margins = np.zeros(len(texts))
        for bounds in slice_bounds(texts):
            words, offsets = _split(texts[bounds])
            sums = segment_sums(
                self._memo.results(words, self._word_margins).to_numpy(), offsets
            )
            margins[bounds] = sums / (np.diff(offsets) + self.settings.blank_words)
        return _sigmoid(margins + self.bias @ CONTRAST)


def _compute_term_frequencies(
    texts: pa.Array, smoothing: int
) -> tuple[pa.Array, _SparseMatrix]:
    """Return the distinct words and a document-term matrix of smoothed relative frequencies."""
    entries, dictionaries = [], []
    for bounds in slice_bounds(texts):
        words, offsets = _split(texts[bounds])
        encoded = words.dictionary_encode()
        lengths = np.diff(offsets)
        text_idx = np.repeat(np.arange(len(lengths)), lengths)
        pairs, counts = np.unique(
            text_idx << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        text_idx = pairs >> 32
        word_idx = (pairs & 0xFFFFFFFF) + sum(map(len, dictionaries))
        freqs = counts / (lengths[text_idx] + smoothing)
        entries.append(
            (np.int32(text_idx + bounds.start), np.int32(word_idx), np.float32(freqs))
        )
        dictionaries.append(encoded.dictionary)
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    text_idx, word_idx, freqs = map(np.concatenate, zip(*entries))
    word_idx = merged.indices.to_numpy()[word_idx]
    return merged.dictionary, _SparseMatrix(
        text_idx, word_idx, freqs, (len(texts), len(merged.dictionary))
    )


def _count_ngrams(
    words: pa.Array, doc_freqs: np.ndarray, lengths: range
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield distinct n-grams and the sums of their words' ``doc_freqs``, per hash partition."""
    for length in lengths:
        batches = list(_iter_ngram_hashes(words, range(length, length + 1)))
        for partition in range(COUNTING_PASSES):
            batch_masks = (
                (batch, batch[1] % COUNTING_PASSES == partition) for batch in batches
            )
            filtered = (
                [column[mask] for column in batch] for batch, mask in batch_masks
            )
            word_idx, hashes = map(np.concatenate, zip(*filtered))
            encoded = pa.array(hashes).dictionary_encode()
            sums = [
                np.bincount(encoded.indices, freqs[word_idx]) for freqs in doc_freqs
            ]
            yield encoded.dictionary, np.stack(sums)
        batches.clear()


def _select_discriminative_ngrams(
    words: pa.Array, doc_freqs: np.ndarray, settings: BagSettings
) -> tuple[pa.Array, np.ndarray]:
    """Return the most discriminative n-grams and their G-test (likelihood ratio) scores.

    ``doc_freqs`` holds the document frequency for each class and word.
    """
    class_priors = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    hashes = np.empty(0, np.uint64)
    g_scores = np.empty(0)
    for partition_hashes, counts in _count_ngrams(
        words, doc_freqs, settings.ngram_lengths
    ):
        ratios = np.maximum(counts, 1) / (counts.sum(axis=0) * class_priors)
        hashes = np.append(hashes, partition_hashes)
        g_scores = np.append(g_scores, 2 * (counts * np.log(ratios)).sum(axis=0))
        top_idx = np.argsort(-g_scores, kind="stable")[: settings.max_ngrams]
        hashes = hashes[top_idx]
        g_scores = g_scores[top_idx]
    return pa.array(hashes), g_scores


def train(
    texts: pa.Array, labels: np.ndarray, settings: BagSettings = BagSettings()
) -> SubwordBag:
    """Jointly fit the n-gram embeddings and softmax with full-batch Adam on cross-entropy loss.

    Each n-gram's learning rate is proportional to its G-test score, which prevents overfitting to
    the many n-grams that differ between classes by chance. If either class has no examples, the
    model has an empty vocabulary and predicts the smoothed prior of class 1 (1/4 for empty input).
    """
    rng = np.random.default_rng(settings.seed)
    weights = rng.normal(size=(settings.dimensions, 2))
    class_sizes = np.bincount(labels, minlength=2)
    bias = np.log(class_sizes + [1.5, 0.5])
    if not class_sizes.all():
        empty_vectors = np.zeros((0, settings.dimensions))
        return SubwordBag(
            settings, pa.array([], pa.uint64()), empty_vectors, weights, bias
        )

    words, term_freqs = _compute_term_frequencies(texts, settings.blank_words)
    word_idx_by_class = (
        term_freqs.columns[labels[term_freqs.rows] == label] for label in (0, 1)
    )
    doc_freqs = np.stack(
        [np.bincount(idx, minlength=len(words)) for idx in word_idx_by_class]
    )
    vocabulary, g_scores = _select_discriminative_ngrams(words, doc_freqs, settings)
    word_idx, vocab_idx = _lookup_ngrams(words, vocabulary, settings.ngram_lengths)
    subwords = _SparseMatrix(word_idx, vocab_idx, 1.0, (len(words), len(vocabulary)))

    vectors = np.zeros((len(vocabulary), settings.dimensions))
    params = [vectors, weights, bias]
    lr_scales = [g_scores[:, None] / g_scores.max(initial=1.0), 0.1, 1.0]
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, settings.steps + 1):
        # Averaging is linear, so the embeddings can be projected onto the class contrast first.
        margins = (
            term_freqs @ (subwords @ (vectors @ weights @ CONTRAST)) + bias @ CONTRAST
        )
        errors = _sigmoid(margins) - labels
        ngram_grads = np.outer(
            subwords.transposed() @ (term_freqs.transposed() @ errors), CONTRAST
        )
        grads = [
            ngram_grads @ weights.T,
            vectors.T @ ngram_grads,
            errors.sum() * CONTRAST,
        ]
        for param, lr_scale, (mean, mean_sq), grad in zip(
            params, lr_scales, moments, grads
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-12)
            )
            param -= settings.learning_rate * lr_scale * direction
    return SubwordBag(settings, vocabulary, vectors, weights, bias)
