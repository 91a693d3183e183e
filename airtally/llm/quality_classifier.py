"""A k-nearest neighbours (k-NN) classifier for document quality.

Texts are embedded with latent semantic analysis (Deerwester et al., 1990) over three kinds of
terms: words, word shapes and repetition patterns. The labelled embeddings are broadcast, and each
task multiplies blocks of its document embeddings by all of them, so the neighbour search is exact
and the documents are never shuffled.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.tables import sanitize_text
from airtally.llm.tasks import make_batch_udf
from airtally.llm.words import TokenizedBatch, flatten_string_bytes

# A word's shape is a bitmask of the character classes it contains.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    "#*$%&^~`",
    "|<>{}=+/\\@_",
)
_CLASS_BITS = np.array(
    [
        sum(
            1 << bit
            for bit, chars in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_TERMS = 1024
_SHAPE_TERMS = 256
_RECURRENCE_TERMS = 4
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS

_TEXTS_PER_BLOCK = 128
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted k-NN model: the LSA projection and the labelled examples' unit-length embeddings."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: str = "text") -> Column:
        """Return a quality score from 0 (bad) to 1 (good) that depends only on the full text.

        The score is the mean label of the nearest neighbours, weighted by cosine similarity. All
        examples tied for k-th place are included. A text with no similar examples, such as a null
        or empty one, falls back to the mean of all labels, or 0.5 if there are no examples.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        score_udf = make_batch_udf(
            lambda texts: np.concatenate(
                [broadcast_model.value.vote(block) for block in _iter_blocks(texts)]
            ),
            "double",
        )
        return score_udf(sanitize_text(text))

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed a block of texts as unit vectors. A text with no words maps to the zero vector."""
        return _l2_normalize(np.sqrt(_count_terms(texts)) @ self.projection)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a block of texts by similarity-weighted k-NN voting."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_idx, neighbour_idx = np.nonzero(similarities >= cutoffs[:, None])
        weights = similarities[text_idx, neighbour_idx]
        label_sums = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(texts)
        )
        weight_sums = np.bincount(text_idx, weights, len(texts))
        return np.divide(
            label_sums,
            weight_sums,
            out=np.full(len(texts), self.labels.mean()),
            where=weight_sums > 0,
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityClassifier:
    """Fit the LSA projection and k-NN classifier on a sample of the labelled documents.

    ``labels`` maps each ``doc_id`` to 1 (good) or 0 (bad). Null ids and other label values are
    ignored, and multiple labels for the same id are averaged. The sample is selected by id hash and
    capped at ``max_examples``, which also bounds the data collected and broadcast: the classifier
    holds at most ``(max_examples + 1284) * dimensions`` values, 2.8 MB by default.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("max_examples, dimensions and neighbours must be positive")
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    count_terms_udf = make_batch_udf(_packed_term_counts, "binary")
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", count_terms_udf(sanitize_text()).alias("counts"))
        .orderBy(*sort_keys, "counts")
        .limit(max_examples)
        .collect()
    )
    vectors = np.zeros((len(sample), _NUM_TERMS))
    for vector, example in zip(vectors, sample):
        term_ids, counts = np.frombuffer(example.counts, np.int32).reshape(2, -1)
        vector[term_ids] = np.sqrt(counts)
    idf = 1 + np.log((1 + len(sample)) / (1 + np.count_nonzero(vectors, axis=0)))
    vectors *= idf
    axes = _compute_principal_axes(_l2_normalize(vectors), dimensions)
    train_labels = np.array([example.label for example in sample])
    return QualityClassifier(
        idf[:, None] * axes, _l2_normalize(vectors @ axes), train_labels, neighbours
    )


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Identical texts get the same score."""
    return docs.filter(classifier.score() >= threshold)


def _iter_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[start : start + _TEXTS_PER_BLOCK]
        for start in range(0, len(texts), _TEXTS_PER_BLOCK)
    )


def _count_terms(texts: pa.Array) -> np.ndarray:
    """Build a document-term count matrix of hashed words, word shapes and repetition patterns."""
    words = TokenizedBatch.words(texts)
    lowercased = pc.utf8_lower(words.distinct).cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(zlib.crc32, lowercased), np.int64, len(lowercased))
    data, offsets = flatten_string_bytes(words.distinct)
    shapes = np.bitwise_or.reduceat(np.append(_CLASS_BITS[data], 0), offsets[:-1])
    recurrences = np.select(
        [words.echoes(), words.in_repeated_window(3), words.seen_before()], [3, 2, 1], 0
    )
    term_ids = (
        (hashes % _WORD_TERMS)[words.codes],
        _WORD_TERMS + shapes[words.codes],
        _WORD_TERMS + _SHAPE_TERMS + recurrences,
    )
    flat_indices = np.concatenate([words.owners * _NUM_TERMS + ids for ids in term_ids])
    return np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )


def _packed_term_counts(texts: pa.Array) -> list[bytes]:
    """Serialize each text's sparse term vector as int32 term ids followed by their counts."""
    return [
        np.array([np.flatnonzero(counts), counts[counts > 0]], np.int32).tobytes()
        for block in _iter_blocks(texts)
        for counts in _count_terms(block)
    ]


def _compute_principal_axes(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by seeded subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal((matrix.shape[1], dimensions + 8))
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ vt[singular_values > _TIE_TOLERANCE][:dimensions].T


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, in place."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > _TIE_TOLERANCE)
