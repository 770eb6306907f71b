"""Tests for license scanning, on synthetic texts."""

import random

import pytest

from rateloom.llm.licenses import Template, scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    collect_by_doc_id,
    make_corpus_df,
    documents,
    generate_words,
    has_no_python_udfs,
    generate_sentence,
    with_conflicting_columns,
)


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_filters_keep_all_matching_blocks(at_scale, threshold):
    rng = random.Random(1)
    vocabulary = generate_words(0, 30)

    def sample_words(count: int) -> list[str]:
        return rng.choices(vocabulary, [1 / (rank + 2) for rank in range(30)], k=count)

    template_words = [sample_words(length) for length in (2, 3, 4, 4, 6, 8, 8, 10)]
    texts = [sample_words(rng.randint(0, 70)) for _ in range(150)]
    templates = [
        Template(str(n), str(n), " ".join(words))
        for n, words in enumerate(template_words)
    ]
    result = scan_licenses(
        make_corpus_df(at_scale, map(" ".join, texts)), templates, threshold=threshold
    )
    assert [
        [notice[:3] for notice in notices]
        for notices in collect_by_doc_id(result, "notices")
    ] == [
        [
            (start, str(n), containment)
            for start in range(0, max(len(words) - 10, 1), 10)
            for n, word_set in enumerate(map(set, template_words))
            if (
                containment := len(word_set & set(words[start : start + 20]))
                / len(word_set)
            )
            >= threshold
        ]
        for words in texts
    ]


def test_finds_multiline_notices_and_distinguishes_similar_licenses(spark):
    expected_labels = {
        "# Permission is herewith granted, free of charge, to any\n# person obtaining a copy of "
        "this software and\n# associated documentation files": {"mit"},
        "the GNU Lesser General Public\nLicense (version 3)": {"lgpl-3"},
        "Licensed under CC BY-SA 4.0. ALL RIGHTS RESERVED": {
            "cc-by-sa",
            "all-rights-reserved",
        },
        "the general public has no license to all these rights": set(),
    }
    texts = [
        f"{generate_sentence(n, 33 * n)} {text} {generate_sentence(n, 70)}"
        for n, text in enumerate(expected_labels)
    ]
    result = scan_licenses(make_corpus_df(spark, texts))
    labels = [
        {n.label for n in notices if n.is_best}
        for notices in collect_by_doc_id(result, "notices")
    ]
    assert labels == list(expected_labels.values())
    assert has_no_python_udfs(result)


def test_reports_all_mention_offsets_in_edge_case_rows(spark):
    text = "CC-BY-NC cc_by\nnc, under the MIT license"
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, "cc by ncé under the mıt license"),
        (4, "cc by " * 100_000 + "nc"),
    ]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    expected_mentions = [(0, "cc-by-nc"), (3, "cc-by-nc"), (6, "mit")]
    assert collect_sorted_rows(result, "doc_id", "n_words", "mentions") == [
        (None, 7, []),
        (1, 0, []),
        (2, 0, []),
        (3, 10, expected_mentions),
        (3, 10, expected_mentions),
        (4, 200_001, [(199_998, "cc-by-nc")]),
    ]


def test_marks_all_tied_templates_as_best(spark):
    result = scan_licenses(
        make_corpus_df(spark, ["GNU General Public License version 2 or 3"])
    )
    assert [n.label for n in collect_by_doc_id(result, "notices")[0] if n.is_best] == [
        "gpl-2",
        "gpl-3",
    ]


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
