"""End-to-end pipeline tests on the sample documents with synthetic cases injected."""

import pytest

import corpus_pipeline
from rateloom.llm.queries import read_table
from rateloom.session import create_small_dataframe
from rateloom.sources.scratch import materialize
from tests.llm.made_up import (
    preserves_conflicting_columns,
    generate_sentence,
    with_conflicting_columns,
)

ORIGINAL, COPY, NEAR_COPY, LEAK, ONLY_BOILERPLATE, NULL, EMPTY, REPEATED = range(-8, 0)
FOOTER = "Subscribe to our letter"


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    benchmark_text = (
        read_table(spark, folder, "benchmark")
        .filter("text NOT LIKE '%\n%'")
        .first()
        .text
    )
    synthetic_texts = {
        ORIGINAL: generate_sentence(1, 200),
        COPY: generate_sentence(1, 200),
        NEAR_COPY: generate_sentence(1, 195),
        LEAK: f"{generate_sentence(2, 900)} {benchmark_text} {generate_sentence(3, 900)}",
        ONLY_BOILERPLATE: FOOTER,
        NULL: None,
        EMPTY: "",
        REPEATED: generate_sentence(4, 30_000),
        **{-20 + n: f"{generate_sentence(10 + n, 50)}\n{FOOTER}" for n in range(6)},
    }
    rows = [
        (n, synthetic_texts[n], None, None, len(synthetic_texts[n] or ""))
        for n in (*synthetic_texts, REPEATED)
    ]
    sample_df = read_table(spark, folder, "documents")
    docs = with_conflicting_columns(
        sample_df.union(create_small_dataframe(spark, rows, sample_df.schema.toDDL()))
    )
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize(stage(spark, docs, folder))
    return outputs


def ids(docs) -> set[int]:
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_each_stage_removes_expected_documents(results):
    synthetic_ids = [{n for n in ids(docs) if n < 0} for docs in results.values()][:-1]
    assert [
        before - after for before, after in zip(synthetic_ids, synthetic_ids[1:])
    ] == [
        set(),
        {ONLY_BOILERPLATE},
        {COPY, NEAR_COPY},
        {LEAK},
    ]
    assert results["jaccard_join"].filter(f"doc_id = {REPEATED}").count() == 1


def test_drops_toxic_documents_and_keeps_clean_ones(spark, folder, results):
    labels_df = read_table(spark, folder, "labels")
    retained_ids = ids(results["toxicity"])
    toxic_ids = ids(labels_df.filter("toxic = 1"))
    clean_ids = ids(labels_df.filter("toxic = 0"))
    assert len(toxic_ids & retained_ids) <= 0.1 * len(toxic_ids)
    assert clean_ids <= retained_ids


def test_deduplicates_boilerplate_and_updates_n_chars(results):
    deduped_df = results["line_dedup"]
    assert ids(deduped_df.filter(f"contains(text, '{FOOTER}')")) == {-20}
    assert deduped_df.filter("n_chars != length(text)").isEmpty()


def test_preserves_input_columns(results):
    *upstream_dfs, mixed_df = results.values()
    assert all(docs.dtypes == upstream_dfs[0].dtypes for docs in upstream_dfs)
    assert mixed_df.columns == [*upstream_dfs[0].columns, "copy_no"]
    assert preserves_conflicting_columns(mixed_df)


def test_mixing_increases_word_count_by_50_percent(results):
    before, after = (
        sum(
            len((row.text or "").split())
            for row in results[name].select("text").collect()
        )
        for name in ("decontamination", "mixing")
    )
    assert after == pytest.approx(1.5 * before, rel=0.05)


def test_empty_input_produces_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
