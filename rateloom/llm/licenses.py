"""License notice detection with an exact containment join, using only Spark expressions.

Each text is split into overlapping blocks of words, so notices are found regardless of line breaks.
A block matches a template if it contains enough of the template's distinct words. As in PPJoin
(Xiao et al., 2008), words are ordered by ascending corpus frequency, and prefix, length and
positional filters prune pairs that cannot reach the threshold without causing false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rateloom.llm.expressions import ascii_lower, indices, tokenize
from rateloom.session import create_small_dataframe
from rateloom.sources.scratch import materialize

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A license notice template.

    Templates in a ``family`` have similar wording, so only the best match at a position counts.
    """

    label: str
    family: str
    text: str


# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices and opening words of common licenses.
TEMPLATES = (
    Template("mit", "mit", "under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining "
        "a copy of this software and associated documentation files",
    ),
    Template("apache-2", "apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without "
        "modification, are permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for "
        "any purpose with or without fee is hereby granted",
    ),
    Template(
        "mpl-2", "mpl", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    Template("gpl-2", "gnu", "GNU General Public License, version 2"),
    Template("gpl-3", "gnu", "GNU General Public License, version 3"),
    Template("lgpl-2.1", "gnu", "GNU Lesser General Public License, version 2.1"),
    Template("lgpl-3", "gnu", "GNU Lesser General Public License, version 3"),
    Template("agpl-3", "gnu", "GNU Affero General Public License, version 3"),
    Template("cc-by", "cc", "licensed under CC BY"),
    Template("cc-by", "cc", "Creative Commons Attribution License"),
    Template("cc-by-sa", "cc", "licensed under CC BY-SA"),
    Template("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike License"),
    Template("cc-by-nd", "cc", "licensed under CC BY-ND"),
    Template("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives License"),
    Template("cc-by-nc", "cc", "licensed under CC BY-NC"),
    Template("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial License"),
    Template("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the " "public domain",
    ),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``notices`` for each input row.

    ``mentions`` lists every exact phrase match as ``word`` (its zero-based word offset) and
    ``label``. ``notices`` lists every block that contains at least ``threshold`` of a template's
    distinct words, as ``word``, ``label``, ``containment`` and ``is_best``. ``is_best`` is false
    if a template in the same family scores higher at that position, ranked by containment and then
    by overlap. Tied matches are all marked best. Blocks are twice as long as the longest template
    and overlap by half.

    A null text has no words. Rows are scanned independently, even if ``doc_id`` is null or
    duplicated, and other columns are ignored. Texts are read once and never shuffled.
    """
    template_tokens = [_split_words(template.text) for template in templates]
    if not all([template_tokens, *template_tokens, *map(_split_words, phrases)]):
        raise ValueError(
            "templates are needed, and each template and phrase must have a word"
        )
    stride = max(map(len, template_tokens))
    vocabulary = sorted(set().union(*template_tokens))

    tokenized = docs.select(
        "doc_id", tokenize(ascii_lower("text"), _WORD_PATTERN).alias("words")
    )
    scanned = materialize(
        tokenized.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            size("words").cast("long").alias("n_words"),
            _find_mentions(col("words"), phrases).alias("mentions"),
            _split_into_blocks(col("words"), stride, vocabulary).alias("blocks"),
        )
    )
    blocks = scanned.select("row", inline("blocks"))
    token_order = _sort_by_block_frequency(blocks, vocabulary)
    notices = _select_best_notices(
        _containment_join(blocks, templates, token_order, threshold), stride
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _find_mentions(tokens: Column, phrases: Mapping[str, str]) -> Column:
    empty = array().cast("array<struct<word: int, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return F.slice(tokens, start + 1, len(phrase)) == lit(phrase)

        matches = transform(
            F.filter(indices(size(tokens)), matches_at),
            lambda start: struct(start.alias("word"), lit(label).alias("label")),
        )
        return when(array_contains(tokens, max(phrase, key=len)), matches).otherwise(
            empty
        )

    mentions = (
        find_phrase(_split_words(phrase), label) for phrase, label in phrases.items()
    )
    return sort_array(concat(empty, *mentions))


def _split_into_blocks(tokens: Column, stride: int, vocabulary: list[str]) -> Column:
    """Return each block's start offset and distinct words.

    Out-of-vocabulary words are dropped because they cannot contribute to an overlap.
    """

    def build_block(start: Column) -> Column:
        in_vocab = F.filter(
            F.slice(tokens, start + 1, 2 * stride), lambda t: t.isin(vocabulary)
        )
        return struct(start.alias("word"), array_distinct(in_vocab).alias("tokens"))

    last_start = greatest(size(tokens) - stride - 1, lit(0))
    return transform(sequence(lit(0), last_start, lit(stride)), build_block)


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by ascending block frequency. Collects one row per word to the driver."""
    counts = dict(
        blocks.select(explode("tokens").alias("t")).groupBy("t").count().collect()
    )
    return sorted(vocabulary, key=lambda token: counts.get(token, 0))


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[Template],
    token_order: list[str],
    threshold: float,
) -> DataFrame:
    rank_by_token = {token: rank for rank, token in enumerate(token_order, 1)}
    postings = []
    for template_id, (label, family, text) in enumerate(templates):
        ranks = sorted({rank_by_token[token] for token in _split_words(text)})
        min_overlap = max(math.ceil(round(threshold * len(ranks), 9)), 1)
        # Prefix filter: a block with none of these rarest words cannot reach the minimum overlap.
        prefix = ranks[: len(ranks) - min_overlap + 1]
        postings += [
            (rank, template_id, label, family, ranks, min_overlap) for rank in prefix
        ]
    index = create_small_dataframe(
        blocks.sparkSession,
        postings,
        "rank long, template int, label string, family string, wanted array<long>, needed int",
    )

    prefix_tokens = sorted({token_order[rank - 1] for rank, *_ in postings})
    ranks = transform("tokens", lambda token: array_position(lit(token_order), token))
    probes = (
        blocks.filter(exists("tokens", lambda token: token.isin(prefix_tokens)))
        .select("row", "word", sort_array(ranks).alias("held"))
        .select("*", posexplode("held").alias("place", "rank"))
    )
    length_filter = size("held") >= col("needed")
    # All other shared words sort after the rarest one, so enough words must remain from there on.
    positional_filter = size("held") - col("place") >= col("needed")
    candidates = probes.join(broadcast(index), "rank").filter(
        length_filter & positional_filter
    )
    scored = candidates.withColumn("overlap", size(array_intersect("held", "wanted")))
    return (
        scored.filter("overlap >= needed")
        .withColumn("containment", col("overlap") / size("wanted"))
        .select("row", "word", "template", "label", "family", "containment", "overlap")
        .distinct()
    )


def _select_best_notices(matches: DataFrame, stride: int) -> DataFrame:
    score = struct("containment", "overlap")
    overlapping = (
        Window.partitionBy("row", "family")
        .orderBy("word")
        .rangeBetween(-stride, stride)
    )
    flagged = matches.withColumn("is_best", score == F.max(score).over(overlapping))
    notice = struct("word", "label", "containment", "is_best")
    return flagged.groupBy("row").agg(sort_array(collect_list(notice)).alias("notices"))
