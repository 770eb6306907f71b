"""Validate corpus queries on the sample tables against reference SQL or held-out labels."""

import zlib

import pytest
from pyspark.sql.functions import avg, col, when

from rateloom.crosscheck import read_sql_file
from rateloom.llm import queries
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement", "beyond_sql"),
    [
        (queries.jaccard_groups, "jaccard_groups", ()),
        (queries.benchmark_leaks, "benchmark_leaks", ()),
        (queries.license_findings, "license_mentions", ("labels", "score")),
        (queries.source_mix, "source_targets", ("taken", "copies", "source")),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement, beyond_sql):
    result_df = query(spark, folder).drop(*beyond_sql)
    assert_same_rows(result_df, folder, read_sql_file("rateloom.llm", statement))


@pytest.mark.parametrize(
    ("query", "table", "truth", "answer", "folds", "fold"),
    [
        (queries.language_predictions, "documents", "lang", "lang_pred", 4, 2),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 5, 0),
        (queries.quality_scores, "labels", "quality", "predicted", 4, 2),
    ],
)
def test_held_out_recall_is_high_without_label_leakage(
    spark, folder, tmp_path, query, table, truth, answer, folds, fold
):
    result_df = query(spark, folder)
    held_out_ids = [
        doc_id
        for doc_id, held_out in collect_sorted_rows(result_df, "doc_id", "held_out")
        if held_out
    ]
    assert held_out_ids == [
        n for n in range(1000) if zlib.crc32(b"%d" % n) % folds == fold
    ]
    eval_df = result_df.filter("held_out").join(
        queries.read_table(spark, folder, table), "doc_id"
    )
    recall_df = eval_df.groupBy(truth).agg(avg((col(truth) == col(answer)).cast("int")))
    assert min(recall for _, recall in recall_df.collect()) >= 0.95

    for name in ("documents", "labels"):
        df = queries.read_table(spark, folder, name)
        if name == table:
            df = df.withColumn(
                truth, when(~col("doc_id").isin(held_out_ids), col(truth))
            )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        result_df
    )
