import random
import re
from collections import Counter

import pytest

from stridelake.llm import queries
from stridelake.llm.quality_rules import (
    QualityRule,
    filter_by_quality,
    fit_label_model,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.brute_force import base_measures
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, prose

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_metrics_match_brute_force(spark, generated):
    rng = random.Random(1)
    random_rows = [
        (None, "".join(rng.choices("ab| \n\r", k=rng.randrange(60))))
        for _ in range(300)
    ]
    rows = [*EDGE_CASE_ROWS, *generated, *random_rows]
    expected = Counter()
    for doc_id, text in rows:
        n_words, *_, n_repeat_words = metrics = base_measures(text)
        expected[doc_id, *metrics, n_words < 50 or 2 * n_repeat_words > n_words] += 1
    evaluated_df = evaluate_quality(documents(spark, rows))
    assert bag(evaluated_df, "doc_id", *MEASURES, "base_failed") == expected
    assert evaluated_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_base_thresholds_at_boundary_values(spark):
    phrase = prose("phrase", 25)
    texts = [
        prose(1, 49),
        prose(2, 50),
        f"{phrase} {prose(3, 50)} {phrase}",
        f"{phrase} {prose(4, 49)} {phrase}",
    ]
    failed_df = evaluate_quality(documents(spark, enumerate(texts))).where(
        "base_failed"
    )
    assert set(bag(failed_df, "doc_id")) == {(0,), (3,)}


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.6)

    def sample_votes(label: int) -> tuple[int, ...]:
        return tuple(
            (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes(1 if rng.random() < 0.65 else -1) for _ in range(40_000)),
        4,
    )
    assert (model.prior, *model.accuracies) == pytest.approx(
        (0.65, *accuracies), abs=0.02
    )


def test_filter_tolerates_one_negative_vote_but_drops_spam(spark):
    clean_rows = [(i, prose(i)) for i in range(40)]
    dup_lines_row = (40, "\n".join([prose("song", 150), *["la."] * 3]))
    spam_rows = [(50 + i, prose(i).replace(" ", "### ")) for i in range(8)]
    docs = documents(
        spark,
        [
            *clean_rows,
            clean_rows[0],
            dup_lines_row,
            *spam_rows,
            (None, prose("no id")),
            (99, None),
        ],
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert bag(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [0, *range(41), None]
    )
    assert -1 in evaluate_quality(docs).where("doc_id = 40").first().votes


def test_rule_predictions_match_ground_truth_labels(spark, tables):
    labeled_df = queries.quality_verdicts(spark, tables).join(
        queries.read_table(spark, tables, "labels"), "doc_id"
    )
    assert set(bag(labeled_df.where("NOT base_failed"), "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_text_metrics_plan_has_no_python_udfs_or_shuffles(spark, tables, capsys):
    compute_text_metrics(queries.read_table(spark, tables, "documents")).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_handles_empty_input_and_abstaining_or_missing_rules(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert evaluate_quality(
        documents(spark, [(1, prose(1))]), [QualityRule("silent")]
    ).first().probability == pytest.approx(0.8)
    with pytest.raises(ValueError, match="rules can vote"):
        evaluate_quality(documents(spark, []), [])
