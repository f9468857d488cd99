import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from stridelake.llm import queries
from stridelake.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_sorted_runs,
)
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents
from tests.sessions import recorded_stages, session_settings


def group_duplicates(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    return groups


@pytest.mark.parametrize("rounds_per_shuffle", [1, 3])
def test_duplicates_match_reference_for_each_merge_tree_shape(
    spark, rounds_per_shuffle
):
    skewed_rows = [
        (1000 + i, "hot" if i % 3 == 0 else f"text {i % 700}") for i in range(3000)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *skewed_rows,
        (20, " one"),
        (21, "one "),
        (22, "\n one"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    expected = Counter(
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in group_duplicates(rows).items()
        for rank, doc_id in enumerate(ids)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            bag(
                find_exact_duplicates(
                    documents(spark, rows, partitions=11), rounds_per_shuffle
                )
            )
            == expected
        )


def test_equal_digests_merge_only_when_length_and_checksum_match():
    # Simulate a hash collision: the same digest for texts with different lengths or checksums.
    first_run = [(b"a", 5, 1, False, 9, 0, 1), (b"b", 5, 1, False, 4, 1, 2)]
    second_run = [
        (b"a", 5, 2, False, 1, 2, 1),
        (b"a", 6, 1, False, 2, 3, 1),
        (b"b", 5, 1, True, 0, 4, 1),
    ]
    merged = merge_sorted_runs(
        np.array([*first_run, *second_run, (b"a", 5, 1, False, 3, 5, 4)], ENTRY_DTYPE)
    )
    actual = merged[["digest", "doc_id", "group_size"]].tolist()
    assert actual == [(b"a", 3, 5), (b"a", 1, 1), (b"a", 2, 1), (b"b", 4, 3)]


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {
        digest: ids[:1] for digest, ids in group_duplicates(EDGE_CASE_ROWS).items()
    }
    assert group_duplicates(bag(deduped_df, "doc_id", "text").elements()) == expected


def test_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        assert bag(queries.exact_copies(spark, tables)) == Counter(
            conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
        )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_drop_exact_duplicates_shuffles_text_once(spark, tables):
    docs = queries.read_table(spark, tables, "documents")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        drop_exact_duplicates(docs).write.format("noop").mode("overwrite").save()
    (n_chars,) = docs.selectExpr("sum(length(text))").first()
    assert sum(stage.shuffleWriteBytes() > n_chars / 4 for stage in stages) == 1
