import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stridelake.llm import queries
from stridelake.llm.quality_classifier import (
    TrainingConfig,
    hash_features,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, prose
from tests.sheets import frame

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_features_include_words_char_ngrams_and_word_bigrams():
    features = hash_features(pa.array(["où", "", "abcd abcd"]), bucket_bits=24)
    # '<où>' has two 3-grams and a 4-gram. '<abcd>' has nine n-grams, and its two word bigrams are distinct.
    assert [len(features.bag(row)) for row in range(3)] == [5, 0, 12]


def test_holdout_accuracy(spark, tables):
    scored_df = queries.quality_scores(spark, tables)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_df.collect()
    )
    holdout_df = scored_df.filter("held_out").join(
        queries.read_table(spark, tables, "labels"), "doc_id"
    )
    confusion = bag(holdout_df, "quality", "predicted")
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[1, 1] >= 49 * confusion[1, 0]
        and confusion[0, 0]
    )


def test_holdout_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    labels = queries.read_table(spark, str(data_dir), "labels")
    flipped_labels = labels.selectExpr(
        "doc_id", f"IF({queries.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    flipped_labels.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    assert bag(queries.quality_scores(spark, str(tmp_path))) == bag(
        queries.quality_scores(spark, str(data_dir))
    )


def test_edge_case_scores_match_softmax_over_mean_embedding(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, prose(n) if n % 2 else prose(n).upper()) for n in range(40)),
    ]
    labels = [
        *((100 + n, n % 2) for n in range(40)),
        (1, 0),
        (7, 1),
        (8, 0),
        (8, 1),
        (9, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, rows)
    model = train_quality_model(
        docs, frame(spark, labels, LABEL_SCHEMA), TrainingConfig(bucket_bits=14)
    )

    def score(text: str | None) -> float:
        features = hash_features(pa.array([text or ""]), 14).bag(0)
        logits = (
            features["share"] @ model.vectors[features["bucket"]] @ model.weights
            + model.biases
        )
        return 1 / (1 + np.exp(logits[0] - logits[1]))

    scored_rows = score_quality(docs, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sorted(row.score for row in scored_rows) == pytest.approx(
        sorted(score(text) for _, text in rows), abs=1e-4
    )
    assert score(prose("new")) > 0.9 > 0.1 > score(prose("new").upper())


def test_training_sample_respects_document_and_byte_limits(spark):
    docs = documents(spark, [(i, f"{i:09d}") for i in range(50)])
    labels = frame(spark, [(i, i % 2) for i in range(50)], LABEL_SCHEMA)
    count_limited, byte_limited, larger_sample = (
        train_quality_model(
            docs, labels, TrainingConfig(bucket_bits=12, **limit)
        ).vectors
        for limit in (
            {"max_documents": 10},
            {"max_text_bytes": 85},
            {"max_documents": 11},
        )
    )
    assert np.array_equal(count_limited, byte_limited) and not np.array_equal(
        count_limited, larger_sample
    )


def test_model_trained_without_labels_scores_one_half(spark):
    docs = documents(spark, [(1, prose(1)), (2, None)])
    model = train_quality_model(docs, frame(spark, [], LABEL_SCHEMA))
    assert set(bag(score_quality(docs, model), "score")) == {(0.5,)}
    assert score_quality(docs.limit(0), model).collect() == []
