"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Training selects words and stems that are strongly overrepresented in toxic documents, and learns
separate weights for their exact and fuzzy matches. Scoring runs every word through the lexicon's
Levenshtein automaton. Each hit is reweighted if its context indicates a quotation, reported speech
or second-person address, and logistic regression maps the weighted hits to a probability.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    expr,
    get,
    inline,
    least,
    left,
    lit,
    log,
    lower,
    size,
    struct,
    transform,
    xxhash64,
)

from rateloom.llm import batches
from rateloom.llm.expressions import indices, tokenize
from rateloom.llm.fuzzy_lexicon import OBFUSCATION_CHARS, NO_TERM, FuzzyLexicon, Term
from rateloom.llm.training import (
    class_weights,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from rateloom.sources.scratch import materialize

# An obfuscation character is part of a word only between two alphanumeric characters.
_WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}]++(?:[{OBFUSCATION_CHARS}][\p{{L}}\p{{M}}\p{{N}}]++)*+"
)
_SHORTEST_STEM, _LONGEST_TERM = 3, 40
# Minimum lift (toxic-to-clean frequency ratio) for a term to count, and the lift for full weight.
_LEAST_LIFT, _FULL_LIFT = 8, 100
# Prior for fuzzy matches, as a fraction of the term's exact toxic count. It gives them weight
# unless clean texts show that they are ordinary words.
_MISSPELLING_RATE = 0.2
# Pseudocount added to each seed term's toxic occurrences.
_SEED_PSEUDOCOUNT = 50
_PASSAGE_WORDS = 100
_RIDGE = 1e-4

# Patterns for quotations, reported speech and second-person address, and their weight multipliers.
_OPEN_QUOTE = re.compile(r"""(?:(?<!\w)["'`](?!\s)|[“„«‘])(?:[^"'`”“»’]|\b['’]\b)*\Z""")
_CLOSE_QUOTE = re.compile(r"""["'`”“»’](?!\w)""")
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|called|wrote|quoted?|words?|terms?|slurs?|insults?)\b"
)
_SECOND_PERSON = re.compile(
    r"\b(?:you|your|yourself|u|du|dich|tu|toi|vous|tú|usted|eres)\b"
)
_QUOTED, _REPORTED, _ADDRESSED = 0.05, 0.3, 1.5


class _LabelCounts(NamedTuple):
    """Occurrence counts in toxic and clean texts."""

    toxic: float
    clean: float

    def lift(self, toxic, clean):
        """Return a term's smoothed toxic-to-clean frequency ratio, relative to these totals."""
        return toxic / max(self.toxic, 1) / ((clean + 0.5) / max(self.clean, 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based classifier. ``weights[term]`` holds the exact and fuzzy match weights."""

    lexicon: FuzzyLexicon
    weights: np.ndarray
    context_words: int
    intercept: float = 0.0
    slopes: tuple[float, ...] = (0.0, 0.0, 0.0)

    def assess(self, texts: list[str]) -> dict:
        texts = [text.lower() for text in texts]
        chars, starts, ends = _word_spans(texts)
        term_ids, edits = self.lexicon.match(chars.values, starts, ends)
        hits = np.flatnonzero(term_ids != NO_TERM)
        weights = np.zeros(len(starts))
        weights[hits] = self.weights[term_ids[hits], edits[hits].clip(max=1)]

        signals = np.zeros((len(texts), len(self.slopes)))
        matched_terms = [[] for _ in texts]
        word_offsets = np.searchsorted(starts, chars.bounds)
        for i in np.unique(
            np.searchsorted(word_offsets, np.flatnonzero(weights), "right") - 1
        ):
            doc_slice = slice(word_offsets[i], word_offsets[i + 1])
            spans = (
                starts[doc_slice] - chars.bounds[i],
                ends[doc_slice] - chars.bounds[i],
            )
            signals[i] = self._signals(texts[i], *spans, weights[doc_slice])
            matched_ids = set(term_ids[doc_slice][weights[doc_slice] > 0])
            matched_terms[i] = sorted(
                self.lexicon.terms[term_id].text for term_id in matched_ids
            )
        scores = sigmoid(self.intercept + (signals * self.slopes).sum(axis=1))
        return {"score": scores, "terms": matched_terms, "signals": list(signals)}

    def _signals(
        self, text: str, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
    ):
        """Return log1p of the total, maximum per-passage and mean per-passage hit weight."""
        hits = np.flatnonzero(weights)
        window_starts = starts[np.maximum(hits - self.context_words, 0)] * (
            hits > self.context_words
        )
        window_ends = np.append(starts, len(text)).take(
            hits + self.context_words + 1, mode="clip"
        )
        windows = zip(window_starts, starts[hits], ends[hits], window_ends, strict=True)
        hit_weights = weights[hits] * [
            _context_factor(text, *window) for window in windows
        ]
        cumsum = np.concatenate([[0], np.cumsum(hit_weights)])
        peak = (
            cumsum[np.searchsorted(hits, hits + _PASSAGE_WORDS)] - cumsum[:-1]
        ).max()
        return np.log1p(
            [cumsum[-1], peak, cumsum[-1] / max(len(starts) / _PASSAGE_WORDS, 1)]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    seed_terms: Sequence[Term] = (),
    sample_per_class: int = 5000,
    max_terms: int = 1000,
    context_words: int = 8,
) -> ToxicityModel:
    """Fit a model to predict the 0/1 ``labels[label_col]`` from full texts joined on ``doc_id``.

    Samples at most ``sample_per_class`` documents per class. The lexicon contains ``seed_terms``
    plus up to ``max_terms`` learned terms. The context window spans ``context_words`` words on each
    side of a hit. Rows with a null ID, text or label are ignored. If either class is missing, the
    model predicts a constant score, which is 0.5 if there are no labels.
    """
    sample = sample_labelled_texts(
        docs, labels.filter(col(label_col).isin(0, 1)), label_col, sample_per_class
    )
    sample = materialize(sample, long_rows=True)
    vocabulary = materialize(_count_words_by_label(sample))
    totals = _LabelCounts(
        *vocabulary.selectExpr("nvl(sum(toxic), 0)", "nvl(sum(clean), 0)").first()
    )
    terms = dict.fromkeys(
        [*seed_terms, *_select_significant_terms(vocabulary, totals, max_terms)]
    )
    lexicon = FuzzyLexicon(list(terms))
    weights = _hit_weights(lexicon, vocabulary, totals, seeds=len(set(seed_terms)))
    model = ToxicityModel(lexicon, weights, context_words)

    scored = sample.select(
        "doc_id", "label", "class_rows", _toxicity_column(sample, model)
    )
    table = scored.select("doc_id", "label", "class_rows", "toxicity.signals").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    targets = table["label"].to_numpy().astype(int)
    intercept, coefs = fit_logistic(
        np.reshape(table["signals"].to_pylist(), (-1, len(model.slopes))),
        targets,
        class_weights(targets, table["class_rows"].to_numpy()),
        ridge=_RIDGE,
        non_negative=True,
    )
    return replace(model, intercept=intercept, slopes=tuple(coefs))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column, overwriting any existing column of that name.

    The struct contains a ``score`` in [0, 1] and the sorted matched ``terms``. Scoring reads only
    the full ``text`` and needs no shuffle, so duplicate rows get the same result. Null and empty
    texts get the minimum score, the same as a text with no hits.
    """
    scored = docs.withColumn("toxicity", _toxicity_column(docs, model))
    return scored.withColumn("toxicity", col("toxicity").dropFields("signals"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows with at least one hit and a score >= ``threshold``, leaving the rest unchanged."""
    scored = docs.select(struct("*").alias("row"), _toxicity_column(docs, model))
    is_toxic = (col("toxicity.score") >= threshold) & (size("toxicity.terms") > 0)
    return scored.filter(~is_toxic).select("row.*")


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    toxicity_udf = batches.make_text_udf(
        lambda texts: broadcast_model.value.assess(texts),
        "score double, terms array<string>, signals array<double>",
    )
    return toxicity_udf(col("text")).alias("toxicity")


def _word_spans(texts: list[str]) -> tuple[batches.Ragged, np.ndarray, np.ndarray]:
    chars = batches.code_points(texts)
    in_word = batches.alphanumeric_table()[chars.values]
    gaps = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
    in_word[gaps] = np.isin(chars.values[gaps], list(map(ord, OBFUSCATION_CHARS)))
    return chars, *batches.find_runs(in_word)


def _context_factor(
    text: str, window_start: int, start: int, end: int, window_end: int
) -> float:
    """Return the weight multiplier for the hit ``text[start:end]``, given its context window."""
    before = text[max(window_start - 1, 0) : start]
    after = text[end:window_end]
    _, line_break, line = before.rpartition("\n")
    if (line_break or not window_start) and line.lstrip().startswith(">"):
        return _QUOTED
    if _CLOSE_QUOTE.search(after) and _OPEN_QUOTE.search(before):
        return _QUOTED
    if _REPORTED_SPEECH.search(before):
        return _REPORTED
    return (
        _ADDRESSED
        if _SECOND_PERSON.search(before) or _SECOND_PERSON.search(after)
        else 1.0
    )


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count word occurrences per label.

    Occurrences with the same neighbouring words are deduplicated, since they may be copied text.
    """
    tokens = col("tokens")

    def make_occurrence(word: Column, i: Column) -> Column:
        context_hash = xxhash64(get(tokens, i - 1), get(tokens, i + 1))
        return struct(word.alias("word"), context_hash.alias("neighbours"))

    tokenized = sample.select(
        "label", tokenize(lower("text"), _WORD_PATTERN).alias("tokens")
    )
    occurrences = tokenized.select(
        "label", inline(transform(tokens, make_occurrence))
    ).distinct()
    return occurrences.groupBy("word").agg(
        expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS clean")
    )


def _select_significant_terms(
    vocabulary: DataFrame, totals: _LabelCounts, limit: int
) -> list[Term]:
    """Select words and stems with statistically significant lift, most significant first."""
    if not all(totals):
        return []
    word, length = col("word"), F.length("word")
    stems = transform(
        indices(least(length, lit(_LONGEST_TERM)) - _SHORTEST_STEM + 1),
        lambda offset: struct(left(word, offset + _SHORTEST_STEM), lit(True)),
    ).cast("array<struct<text: string, is_stem: boolean>>")
    full_word = struct(word.alias("text"), lit(False).alias("is_stem"))
    candidates = vocabulary.select(
        inline(array_append(stems, full_word)), "toxic", "clean"
    )
    candidates = candidates.filter(F.length("text") <= _LONGEST_TERM).groupBy(
        "text", "is_stem"
    )
    candidates = candidates.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic, clean = col("toxic"), col("clean")
    # Log-likelihood ratio. Among n words, about one is expected to exceed log(n) by chance.
    llr = sum(
        coalesce(count * log(count / (toxic + clean) * sum(totals) / total), lit(0.0))
        for count, total in zip((toxic, clean), totals, strict=True)
    )
    is_significant = (llr > math.log(vocabulary.count())) & (
        totals.lift(toxic, clean) >= _LEAST_LIFT
    )
    ranked = candidates.filter(is_significant).orderBy(
        -llr, "is_stem", -F.length("text"), "text"
    )

    selected: list[Term] = []
    for text, is_stem, *_ in ranked.limit(limit * _LONGEST_TERM).collect():
        overlaps = (
            term.is_stem
            and text.startswith(term.text)
            or is_stem
            and term.text.startswith(text)
            for term in selected
        )
        if len(selected) < limit and not any(overlaps):
            selected.append(Term(text, is_stem))
    return selected


def _hit_weights(
    lexicon: FuzzyLexicon, vocabulary: DataFrame, totals: _LabelCounts, seeds: int
) -> np.ndarray:
    """Compute each term's exact and fuzzy match weights, in [0, 1], from lift in the sample."""
    broadcast_lexicon = vocabulary.sparkSession.sparkContext.broadcast(lexicon)

    def match_words(words: list[str]) -> dict[str, np.ndarray]:
        codes, bounds = batches.code_points(words)
        term_ids, edits = broadcast_lexicon.value.match(
            codes, bounds[:-1], bounds[1:] - 1
        )
        return {"term": term_ids, "misspelt": edits.clip(max=1)}

    hit = batches.make_text_udf(match_words, "term int, misspelt int")(col("word"))
    matched = vocabulary.withColumn("hit", hit).filter(col("hit.term") != NO_TERM)
    toxic, clean = np.zeros((2, len(lexicon.terms), 2))
    for hit_key, *counts in matched.groupBy("hit").sum("toxic", "clean").collect():
        toxic[tuple(hit_key)], clean[tuple(hit_key)] = counts
    toxic[:seeds, 0] += _SEED_PSEUDOCOUNT
    toxic[:, 1] += _MISSPELLING_RATE * toxic[:, 0]
    lift = totals.lift(toxic, clean)
    return (lift >= _LEAST_LIFT) * np.log(lift.clip(1, _FULL_LIFT)) / np.log(_FULL_LIFT)
