"""Tests for Order MinHash fingerprints, on synthetic texts."""

import random

from pyspark.sql.functions import col

from rateloom.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from rateloom.session import create_small_dataframe
from tests.llm.made_up import (
    collect_by_doc_id,
    make_corpus_df,
    preserves_conflicting_columns,
    generate_words,
    has_no_python_udfs,
    generate_sentence,
    with_conflicting_columns,
)

# Reference implementation: number the k-mer occurrences, rank them per slot and keep the top two.
WINDOW_REFERENCE_SQL = """
    WITH kmers AS (
        SELECT doc_id, at, hash(word, get(words, at + 1), get(words, at + 2)) AS kmer
        FROM (SELECT doc_id, split(text, ' ') AS words FROM {docs})
        LATERAL VIEW posexplode(words) AS at, word WHERE at <= greatest(size(words) - 3, 0)
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY doc_id, kmer ORDER BY at) - 1 AS occurrence
        FROM kmers
    ), ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY doc_id, start
            ORDER BY pmod(hash(bigint(kmer), occurrence) - start, 4294967296), at) AS place
        FROM numbered
        LATERAL VIEW explode(sequence(-2147483648L, 2147483647L, 134217728L)) AS start
    ), slots AS (
        SELECT doc_id, start, shiftrightunsigned(xxhash64(
            shiftleft(start, 32), sort_array(collect_list(struct(at, kmer))).kmer), 32) AS slot
        FROM ranked WHERE place <= 2 GROUP BY doc_id, start
    )
    SELECT doc_id, sort_array(collect_list(struct(start, slot))).slot AS slots
    FROM slots GROUP BY doc_id"""


def compute_similarities(spark, pairs, **options) -> list[float]:
    texts = create_small_dataframe(
        spark, [tuple(map(" ".join, pair)) for pair in pairs], "a string, b string"
    )
    fingerprints = texts.select(
        *(order_minhash(name, **options).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in fingerprints.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


def test_fingerprints_match_reference_sql(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", k=length)) for length in (1, 2, 3, 4, 5, 18, 66, 300)
    ]
    docs = make_corpus_df(spark, [*texts, generate_sentence(1, 500)])
    expected = collect_by_doc_id(spark.sql(WINDOW_REFERENCE_SQL, docs=docs), "slots")
    assert collect_by_doc_id(fingerprint_documents(docs), "fingerprint") == [
        "".join(f"{slot:08x}" for slot in slots) for slots in expected
    ]


def test_similarity_decreases_with_edit_distance(spark):
    words = generate_words(1, 2000)
    pairs = [
        (words, generate_words(2, edits) + words[edits:])
        for edits in (0, 100, 500, 1000, 2000)
    ]
    similarities = compute_similarities(spark, pairs, slots=128)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1.0, 0.0)


def test_order_and_repetition_affect_similarity_of_equal_token_sets(spark):
    words = generate_words(1, 1000)
    pairs = [(words, words[500:] + words[:500]), (words, words * 3)]
    swapped_similarity, tripled_similarity = compute_similarities(
        spark, pairs, kmer_tokens=1, slots=128
    )
    assert 0.35 < swapped_similarity < 0.65
    assert tripled_similarity < 0.25


def test_character_kmers_capture_subword_similarity(spark):
    word = "".join(generate_words(1, 100))
    (similarity,) = compute_similarities(
        spark, [([word], [word + "x"])], token_pattern="(?s).", kmer_tokens=6
    )
    assert similarity > 0.9


def test_handles_edge_case_rows(spark):
    long_text = "the " * 60_000
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        long_text,
        long_text + generate_sentence(1, 30_000),
    ]
    result = fingerprint_documents(
        with_conflicting_columns(make_corpus_df(spark, texts))
    )
    fingerprints = collect_by_doc_id(result, "fingerprint")
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
    ]
    assert set(map(len, fingerprints)) == {256}
    assert preserves_conflicting_columns(result.drop("fingerprint"))
    assert has_no_python_udfs(result)
    assert fingerprint_documents(make_corpus_df(spark, [])).collect() == []
