"""Interpretable rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on text features. Every root-to-node path is a candidate
rule, and lasso logistic regression selects a sparse subset. The model compiles to a single column
expression, so scoring runs in the JVM without a shuffle, and Spark computes only the features that
the selected rules reference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    exp,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    struct,
    when,
)

from rateloom.llm.expressions import null_to_empty, tokenize
from rateloom.llm.training import (
    class_weights,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)

_NUM_BINS = 64
_LEARNING_RATE = 0.3
_ROW_SUBSAMPLE_RATE = 0.7
_FEATURE_SUBSAMPLE_RATE = 0.6
# Added to a node's Hessian sum to prevent large updates from nodes with few rows.
_L2_REGULARIZATION = 1.0


class Condition(NamedTuple):
    """A threshold predicate (``>`` or ``<=``) on a single feature."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the predicate on ``features[statistic]``, a NumPy array or a Spark column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: dict[str, Column]) -> Column:
        """Return the predicted probability as a Spark column expression."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    sample_per_class: int = 5000,
    trees: int = 30,
    depth: int = 3,
    lasso: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to predict the 0/1 ``labels[label_col]`` from texts joined on ``doc_id``.

    Samples at most ``sample_per_class`` documents per class and collects their features, not their
    text, to the driver. Rows with a null ID, text or label are ignored. If either class is missing,
    the ensemble has no rules and predicts a constant score, which is 0.5 if there are no labels.
    """
    sample = sample_labelled_texts(
        docs, labels.filter(col(label_col).isin(0, 1)), label_col, sample_per_class
    )
    table = _with_text_features(sample).select(
        "row.doc_id", "row.label", "row.class_rows", "*"
    )
    table = (
        table.drop("row")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    targets = table["label"].to_numpy().astype(int)
    features = {name: table[name].to_numpy() for name in _text_features()}
    rules = _deduplicate_rules(
        _boosted_rules(features, targets, trees, depth), features
    )

    # Collapse rows with the same label and rule matches into one weighted row for the regression.
    design = np.column_stack(
        [targets > 0, *(_evaluate_rule(rule, features) for rule in rules)]
    )
    unique_rows, inverse = np.unique(design, axis=0, return_inverse=True)
    weights = np.bincount(
        inverse, class_weights(targets, table["class_rows"].to_numpy())
    )
    intercept, coefs = fit_logistic(
        unique_rows[:, 1:], unique_rows[:, 0], weights, lasso=lasso
    )
    return RuleEnsemble(
        intercept, {r: float(w) for r, w in zip(rules, coefs, strict=True) if w}
    )


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add a ``quality_score`` column in [0, 1], overwriting any existing column of that name.

    The score depends only on the full ``text``, so duplicate rows get the same score. Null text is
    treated as empty, and all features of an empty text are 0.
    """
    score = ensemble.probability({name: col(name) for name in _text_features()})
    scored_row = col("row").withField("quality_score", score)
    return _with_text_features(docs).select(scored_row.alias("row")).select("row.*")


def _text_features() -> dict[str, Column]:
    """Build language-agnostic features from the text, chars, words and lines columns."""
    text = col("text")
    tokens = col("words")
    lines = col("lines")
    n_chars = col("chars")
    n_words = size(tokens)
    n_lines = size(lines)

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_ratio(pattern: str) -> Column:
        return ratio(regexp_count(text, lit(pattern)), n_chars)

    def word_ratio(predicate) -> Column:
        return ratio(size(F.filter(tokens, predicate)), n_words)

    return {
        "word_count": n_words.cast("double"),
        "chars_per_word": ratio(n_chars, n_words),
        "words_per_line": ratio(n_words, n_lines),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio("[0-9]"),
        "symbol_share": char_ratio(r"[#$%&*+/<=>@\\^_`{|}~\[\]]"),
        "stop_share": char_ratio("[.,;:]"),
        "exclamation_share": char_ratio("[!?]"),
        "short_word_share": word_ratio(lambda word: length(word) <= 3),
        "stutter_share": word_ratio(lambda word, i: word == get(tokens, i - 1)),
        "repeated_word_share": ratio(n_words - size(array_distinct(tokens)), n_words),
        "repeated_line_share": ratio(n_lines - size(array_distinct(lines)), n_lines),
    }


def _with_text_features(docs: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct and append its text feature columns."""
    texts = docs.select(struct("*").alias("row"), null_to_empty("text").alias("text"))
    base_cols = {
        "chars": length("text"),
        "words": tokenize("text"),
        "lines": F.split("text", "\n"),
    }
    feature_cols = (expr.alias(name) for name, expr in _text_features().items())
    return texts.withColumns(base_cols).select("row", *feature_cols)


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _boosted_rules(
    features: dict[str, np.ndarray], targets: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit boosted trees with row and feature subsampling, yielding every root-to-node path."""
    if len(set(targets)) < 2:
        return
    rng = np.random.default_rng(0)
    thresholds = {name: _cut_points(values) for name, values in features.items()}
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    margins = np.full(len(targets), np.log(targets.mean() / (1 - targets.mean())))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals = targets - probs
        hessians = probs * (1 - probs)
        in_sample = rng.random(len(targets)) < _ROW_SUBSAMPLE_RATE
        sampled_bins = {
            name: bins[name] for name in bins if rng.random() < _FEATURE_SUBSAMPLE_RATE
        }
        nodes = [((), np.ones(len(targets), bool))]
        for path, in_node in nodes:
            rows = np.flatnonzero(in_node & in_sample)
            split = (
                _best_split(sampled_bins, rows, residuals, hessians)
                if len(path) < max_depth
                else None
            )
            if split is None:
                leaf_value = residuals[rows].sum() / (
                    hessians[rows].sum() + _L2_REGULARIZATION
                )
                margins[in_node] += _LEARNING_RATE * leaf_value
                continue
            name, split_bin = split
            for above in (False, True):
                condition = Condition(name, above, float(thresholds[name][split_bin]))
                nodes.append(((*path, condition), in_node & condition.holds(features)))
                yield nodes[-1][0]


def _cut_points(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, at evenly spaced ranks and in the widest gaps."""
    unique_values = np.unique(values)
    gaps = np.diff(unique_values)
    evenly_spaced = np.arange(0, len(gaps), max(len(gaps) // _NUM_BINS, 1))
    indices = np.union1d(evenly_spaced, np.argsort(gaps)[-_NUM_BINS:])
    return unique_values[indices] + gaps[indices] / 2


def _best_split(
    bins: dict[str, np.ndarray],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, int] | None:
    """Return the feature and bin with the highest gain, or None if no split reduces the loss."""
    best, best_gain = None, 1e-6
    for name, binned in bins.items():
        cum_resid = np.cumsum(np.bincount(binned[rows], residuals[rows], minlength=1))
        cum_hess = np.cumsum(np.bincount(binned[rows], hessians[rows], minlength=1))
        left_scores = cum_resid**2 / (cum_hess + _L2_REGULARIZATION)
        gains = (
            left_scores
            + (cum_resid[-1] - cum_resid) ** 2
            / (cum_hess[-1] - cum_hess + _L2_REGULARIZATION)
            - left_scores[-1]
        )
        if gains.max() > best_gain:
            best = (name, int(gains.argmax()))
            best_gain = gains.max()
    return best


def _deduplicate_rules(
    rules: Iterator[Rule], features: dict[str, np.ndarray]
) -> list[Rule]:
    """Deduplicate rules that split the sample identically, keeping the shortest."""
    unique_rules = {}
    for rule in sorted(rules, key=len):
        matches = _evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return list(unique_rules.values())
