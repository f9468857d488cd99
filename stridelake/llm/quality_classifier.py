"""A fastText-style quality classifier based on learned subword embeddings.

A text's features are its words, their character n-grams and its word bigrams, hashed into a fixed number of
buckets. Each bucket has a learned embedding. The mean embedding of a text feeds a softmax layer, and both are
trained jointly with stochastic gradient descent (Joulin et al., "Bag of tricks for efficient text
classification", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.sql import named
from stridelake.llm.batches import (
    GOLDEN_RATIO_64,
    Columns,
    chain_hash,
    map_batches,
    map_partitions,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    unpack_ragged,
)
from stridelake.llm.documents import DOC_ID, TEXT, WordBatch, split_words
from stridelake.operators.dedupe import first_per_group

NGRAM_LENGTHS = (3, 4, 5)

# A hash bucket and its relative frequency among a text's features.
FEATURE_DTYPE = np.dtype([("bucket", "i4"), ("share", "f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The model is fitted in a single task on a sample of untruncated labelled documents. Sampling stops at
    `max_documents`, or after the document that takes the total text size past `max_text_bytes`.
    """

    max_documents: int = 4000
    max_text_bytes: int = 16 << 20
    bucket_bits: int = 19
    dimensions: int = 8
    epochs: int = 6
    # Averaging over thousands of features shrinks each embedding's gradient; the high learning rate compensates.
    vector_rate: float = 600.0
    softmax_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings, plus the softmax weights and biases for labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


class HashedFeatures(NamedTuple):
    """Feature buckets for a batch: a ragged array of buckets per distinct word, and a bigram bucket per occurrence."""

    words: WordBatch
    word_buckets: np.ndarray
    word_offsets: np.ndarray
    pair_buckets: np.ndarray

    def bag(self, row: int) -> np.ndarray:
        """Return the bag of features for one text as `FEATURE_DTYPE` records."""
        row_slice = slice(*self.words.offsets[row : row + 2])
        word_ids, word_counts = np.unique(
            self.words.indices[row_slice], return_counts=True
        )
        lengths = self.word_offsets[word_ids + 1] - self.word_offsets[word_ids]
        bigrams = self.pair_buckets[row_slice]
        buckets = np.concatenate(
            [self.word_buckets[ranges(self.word_offsets[word_ids], lengths)], bigrams]
        )
        buckets, inverse = np.unique(buckets, return_inverse=True)
        counts = np.bincount(
            inverse,
            np.concatenate([np.repeat(word_counts, lengths), np.ones(len(bigrams))]),
        )
        return np.rec.fromarrays(
            [buckets, counts / max(counts.sum(), 1)], dtype=FEATURE_DTYPE
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on the rows of `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, quality).

    Other label values and ids with conflicting labels are ignored. Documents are deduplicated by id and sampled by
    a hash of the id, so reruns are deterministic. With no labelled text, the model scores everything 0.5.
    """
    texts = docs.select(*named(doc_id=DOC_ID, text=TEXT))
    sample = (
        labels.filter("quality IN (0, 1)")
        .groupBy(*named(doc_id=DOC_ID))
        .agg(
            *named(
                label="int(min(quality))", is_disputed="min(quality) != max(quality)"
            )
        )
        .filter("NOT is_disputed")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label", *named(draw=f"xxhash64(doc_id, {training.seed})"))
        .orderBy("draw", "doc_id")
        .limit(training.max_documents)
    )
    examples = first_per_group(
        texts.join(F.broadcast(sample), "doc_id"), ["doc_id"], ["text"]
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions("draw", "doc_id")
    model_schema = "vectors binary, weights binary, biases binary"
    for model_row in map_partitions(
        sorted_examples, partial(_fit_sample, training=training), model_schema
    ).collect():
        embeddings, weights, biases = (
            np.frombuffer(values, np.float32) for values in model_row
        )
        return QualityModel(
            embeddings.reshape(-1, training.dimensions),
            weights.reshape(-1, len(biases)),
            biases,
        )
    return fit([], [], training)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row of `docs` (doc_id, text), returning doc_id and `score`, the probability of label 1.

    The score depends only on the text, which is never truncated. Texts with no words are scored from the biases
    alone. Duplicate rows are preserved, empty input returns no rows, and no shuffle is required.
    """
    # The output layer is linear, so it can be applied to each bucket's embedding before averaging.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray((model.vectors @ model.weights).T)
    )
    bucket_bits = len(model.vectors).bit_length() - 1
    biases = model.biases

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words, word_buckets, word_offsets, bigram_buckets = hash_features(
            batch["text"], bucket_bits
        )
        word_ids = offsets_to_row_indices(word_offsets)
        row_indices = offsets_to_row_indices(words.offsets)
        n_features = np.bincount(
            row_indices, np.diff(word_offsets)[words.indices] + 1, len(batch)
        )
        logits = np.empty((len(batch), len(biases)))
        for label, bucket_logits in enumerate(broadcast_logits.value):
            word_logits = (
                np.bincount(word_ids, bucket_logits[word_buckets])[words.indices]
                + bucket_logits[bigram_buckets]
            )
            logits[:, label] = np.bincount(
                row_indices, word_logits, len(batch)
            ) / np.maximum(n_features, 1)
        return {"doc_id": batch["doc_id"], "score": _softmax(logits + biases)[:, 1]}

    return map_batches(
        docs.select(*named(doc_id=DOC_ID, text=TEXT)),
        score_batch,
        "doc_id bigint, score double",
    )


def hash_features(texts: pa.Array, bucket_bits: int) -> HashedFeatures:
    """Hash the features of a batch of texts. N-grams are computed once per distinct word, wrapped in `<` and `>`."""
    words = split_words(texts)
    delimited_words = "".join(
        f"<{word}>" for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
    starts = lengths_to_offsets(lengths)
    remaining_chars = -ranges(-lengths, lengths)
    word_hashes = words.vocabulary_hashes()
    shift = np.uint64(64 - bucket_bits)

    # One row per character: the n-grams starting there, plus the whole word at its first character.
    buckets = np.full((len(code_points), len(NGRAM_LENGTHS) + 1), -1, np.int32)
    buckets[starts[:-1], -1] = word_hashes >> shift
    ngram_hashes = np.full(len(code_points), GOLDEN_RATIO_64)
    for n in range(1, max(NGRAM_LENGTHS) + 1):
        ngram_hashes = chain_hash(ngram_hashes, np.roll(code_points, 1 - n))
        if n in NGRAM_LENGTHS:
            buckets[:, NGRAM_LENGTHS.index(n)] = np.where(
                remaining_chars >= n, (ngram_hashes >> shift).astype(np.int32), -1
            )
    is_feature = (buckets >= 0).ravel()

    hashes = word_hashes[words.indices]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
    # All bigrams of two identical words share one hash, so the model learns repetition independently of the word.
    bigram_hashes = np.where(
        prev_hashes == hashes,
        GOLDEN_RATIO_64,
        chain_hash(prev_hashes * GOLDEN_RATIO_64, hashes),
    )
    word_offsets = lengths_to_offsets(is_feature)[starts * buckets.shape[1]]
    return HashedFeatures(
        words,
        buckets.ravel()[is_feature],
        word_offsets,
        (bigram_hashes >> shift).astype(np.int32),
    )


def fit(
    bags: Sequence[np.ndarray], labels: Sequence[int], training: TrainingConfig
) -> QualityModel:
    """Minimise cross-entropy with per-document SGD, decaying the learning rates linearly to zero.

    Embeddings are initialised to zero, so buckets unseen in training add nothing to the logits.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    biases = np.zeros(2, np.float32)

    order = [row for _ in range(training.epochs) for row in rng.permutation(len(bags))]
    for step, row in enumerate(order):
        buckets = bags[row]["bucket"].astype(np.intp)
        frequencies = bags[row]["share"].copy()
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean = frequencies @ bag_embeddings
        error = _softmax(mean @ weights + biases)
        error[labels[row]] -= 1
        error *= 1 - step / len(order)
        embeddings[buckets] = bag_embeddings - np.outer(
            training.vector_rate * frequencies, weights @ error
        )
        # The mean embedding of a short text can have a very large norm, so clip this update.
        weights -= training.softmax_rate * np.outer(mean / (1 + mean @ mean), error)
        biases -= training.softmax_rate * error
    return QualityModel(embeddings, weights, biases)


def _fit_sample(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[Columns]:
    bags, labels, n_bytes = [], [], 0
    for batch in batches:
        offsets = n_bytes + unpack_ragged(batch["text"])[1]
        n_bytes = offsets[-1]
        if n_selected := np.searchsorted(offsets[:-1], training.max_text_bytes):
            features = hash_features(batch["text"][:n_selected], training.bucket_bits)
            bags += map(features.bag, range(n_selected))
            labels += batch["label"][:n_selected].to_pylist()
    yield {
        name: [values.tobytes()]
        for name, values in vars(fit(bags, labels, training)).items()
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
