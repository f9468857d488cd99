from collections import Counter

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, edited, prose


def run_stages(spark, docs, output_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        results[name] = docs = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_each_stage_processes_previous_stage_output(spark, token_ids, tmp_path):
    clean_rows = [(100 + i, prose(i), "abc"[i % 3]) for i in range(60)]
    spam = (200, prose(0).replace(" ", "$$$ "))
    exact_dup = (201, prose(1))
    near_dup = (202, edited(prose(2), 0))
    docs = documents(spark, [*EDGE_CASE_ROWS, *clean_rows, spam, exact_dup, near_dup])
    *stage_dfs, packed_df = run_stages(spark, docs, tmp_path).values()
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)

    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in [docs, *stage_dfs]
    )
    assert raw - filtered == Counter([1, 2, 3, 4, 5, 6, 10, 11, 200, None])
    assert filtered - exact_deduped == Counter([2**63 - 1, 7, None, 201])
    assert exact_deduped - near_deduped == Counter([202])
    assert mixed <= near_deduped + near_deduped and {
        mixed[100 + i] for i in range(60)
    } == {2}

    token_counts = Counter()
    for row in stage_dfs[-1].collect():
        token_counts[row.doc_id] += len(token_ids(row.text))
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert bag(corpus_pipeline.run(spark, str(tmp_path))) == bag(packed_df)


def test_all_stages_are_empty_when_every_document_is_filtered_out(spark, tmp_path):
    docs = documents(spark, [(1, None), (2, "too short")])
    assert all(df.isEmpty() for df in run_stages(spark, docs, tmp_path).values())
