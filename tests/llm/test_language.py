"""Tests for language identification, on synthetic languages with different alphabets."""

import pytest
from pyspark.sql.functions import avg, col, expr

from rateloom.llm.language import fit_language_model, identify_languages
from rateloom.llm.training import sample_per_class
from rateloom.session import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    collect_by_doc_id,
    make_corpus_df,
    preserves_conflicting_columns,
    generate_sentence,
    with_conflicting_columns,
)

LANGUAGE_ALPHABETS = [
    ("north", "aeikstn"),
    ("south", "aeolmrp"),
    ("both", "uyzvwa"),
    ("both", "абвгдеж"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            n,
            generate_sentence(n, 60, LANGUAGE_ALPHABETS[n % 4][1]),
            LANGUAGE_ALPHABETS[n % 4][0],
        )
        for n in range(160)
    ]
    edge_cases = [
        (200, None, "north"),
        (201, "12 !", "digits"),
        (202, "abc", None),
        (None, "x", "no id"),
    ]
    return create_small_dataframe(
        spark, rows + rows[:5] + edge_cases, "doc_id long, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled))


def test_identifies_language_of_unseen_texts_across_scripts(spark, model):
    texts = [
        generate_sentence(1000 + n, 200, LANGUAGE_ALPHABETS[n % 4][1])
        for n in range(40)
    ]
    predictions = identify_languages(
        make_corpus_df(spark, [*texts, texts[0].upper()]), model
    )
    assert collect_by_doc_id(predictions, "identified.language") == [
        LANGUAGE_ALPHABETS[n % 4][0] for n in range(41)
    ]
    assert model.languages.count("both") > 1
    assert set(model.languages) == {"north", "south", "both"}


def test_rejects_unknown_language_but_reports_nearest_match(spark, model):
    (prediction,) = collect_by_doc_id(
        identify_languages(make_corpus_df(spark, ["αβγ δεζη θικ " * 9]), model),
        "identified",
    )
    assert (prediction.language, prediction.rejected) == ("und", True)
    assert prediction.nearest in model.languages
    assert 0 <= prediction.cosine < 0.3


def test_idf_and_thresholds_use_all_rows_regardless_of_sample_size(labelled, model):
    small_sample_model = fit_language_model(
        labelled, sample_per_language=8, outlier_share=0.1
    )
    assert (small_sample_model.idf == model.idf).all()
    predictions = identify_languages(
        labelled.filter("doc_id < 200"), small_sample_model
    )
    rejection_rates = predictions.groupBy("lang").agg(
        avg(col("identified.rejected").cast("int"))
    )
    assert all(0 < rate <= 0.1 for _, rate in rejection_rates.collect())


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        make_corpus_df(spark, [None, "", " \n", "12 + 3", "😀", "́"]), model
    )
    assert set(collect_by_doc_id(predictions, "identified")) == {
        ("und", "und", 0.0, True)
    }


def test_scores_long_text_without_truncation(spark, model):
    text = (
        generate_sentence(1, 40, LANGUAGE_ALPHABETS[0][1])
        + " 1" * 300_000
        + generate_sentence(2, 50_000, LANGUAGE_ALPHABETS[1][1])
    )
    predictions = identify_languages(
        with_conflicting_columns(make_corpus_df(spark, [text, text])), model
    )
    assert collect_by_doc_id(predictions, "identified.nearest") == ["south", "south"]
    assert preserves_conflicting_columns(predictions)


def test_breaks_ties_by_language_name(spark):
    duplicate_docs = make_corpus_df(spark, ["same words"] * 2).withColumn(
        "lang", expr("if(doc_id = 0, 'z', 'a')")
    )
    predictions = identify_languages(duplicate_docs, fit_language_model(duplicate_docs))
    assert collect_by_doc_id(predictions, "identified.nearest") == ["a", "a"]


def test_handles_empty_training_or_inference_input(spark, labelled, model):
    empty_model = fit_language_model(labelled.limit(0))
    predictions = identify_languages(make_corpus_df(spark, ["a"]), empty_model)
    assert collect_by_doc_id(predictions, "identified.nearest") == ["und"]
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


def test_sample_is_capped_per_class_and_deterministic(spark):
    df = spark.range(3000).withColumn("label", expr("if(id < 7, 'rare', 'hot')"))
    sample = collect_sorted_rows(sample_per_class(df, "label", 100))
    assert [row[::2] for row in sample] == [("hot", 2993)] * 100 + [("rare", 7)] * 7
    assert (
        collect_sorted_rows(sample_per_class(df.repartition(5), "label", 100)) == sample
    )
