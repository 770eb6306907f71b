"""Mix sources to target weights using cube method balanced sampling (Deville and Tillé, 2004).

If a source's target is 1.4 times its size, each document is included once, plus a second time with
probability 0.4. Independent sampling would miss the target by a few long documents. Instead, the
*flight phase* runs a random walk on the inclusion probabilities, within the null space of two
balancing constraints (total words and total documents), until nearly all are 0 or 1. The *landing
phase* rounds the remaining few.

Large sources are hash-partitioned into cells that run the flight phase in parallel. Undecided rows
are regrouped into fewer cells for the next round, so the landing phase runs only once per source
and no task holds more than one cell.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rateloom.llm.expressions import join_key, tokenize
from rateloom.operators.columns import union_all
from rateloom.operators.joins import lookup_join
from rateloom.operators.ranking import with_running_totals
from rateloom.sources.scratch import materialize

# The landing phase enumerates every possible rounding of up to this many documents.
_MAX_LANDING_UNITS = 14
# Being off by this fraction of a landing document's words costs as much as being off by a document.
_WORD_TOLERANCE = 0.01
_PROBABILITY_EPSILON = 1e-9


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    ranked = with_running_totals(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        {"sources": lit(1)},
    )
    cycle_index = (col("sources_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 0,
    cell_documents: int = 2000,
) -> DataFrame:
    """Return the number of ``copies`` to sample per row, with its ``size`` and source totals.

    Sizes are word counts, 0 for null text. A total of ``budget`` times the corpus size is allocated
    to sources in proportion to ``weights``. Each ``target`` is capped at ``max_repeats`` times the
    ``source_size``, and the excess is redistributed. Null is treated as a regular source. Sources
    without a positive weight get no allocation, and multiple weights for a source are summed.

    Each row is a separate sampling unit, including duplicates and rows with a null ``doc_id``.
    Extra columns are ignored. The plan is deterministic for given rows and ``seed``, regardless of
    order or partitioning. Only the few rows in a source's landing phase, mostly its longest,
    deviate from the source's inclusion probability.
    """
    if cell_documents < 2 * _MAX_LANDING_UNITS:
        raise ValueError(f"a cell needs at least {2 * _MAX_LANDING_UNITS} documents")
    units = docs.select(
        _unit_key(docs), size(tokenize("text")).cast("long").alias("size")
    )
    units = materialize(units).withColumn("origin", _source_key("unit.source"))
    sources = _allocate_budget(units, weights, budget, max_repeats)
    rate = nvl(try_divide("target", "source_size"), lit(0.0))
    pending = lookup_join(units, sources, "origin").withColumns(
        {
            "whole": floor(rate),
            "chance": rate - floor(rate),
            "draw": xxhash64("unit", lit(seed)),
            "cells": ceil(col("documents") / cell_documents),
        }
    )

    decided_dfs = []
    is_decided = col("chance").isin(0.0, 1.0)
    while not decided_dfs or not pending.isEmpty():
        cells = pending.groupBy("origin", pmod("draw", "cells"))
        sampled = materialize(cells.applyInArrow(_sample_cell, pending.schema))
        decided_dfs.append(sampled.filter(is_decided))
        next_cell_count = ceil(col("cells") * _MAX_LANDING_UNITS / cell_documents)
        pending = sampled.filter(~is_decided).withColumn("cells", next_cell_count)
    return union_all(decided_dfs).selectExpr(
        "unit.*", "size", "source_size", "target", "whole + bigint(chance) AS copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, adding a 1-based ``copy_no``.

    An existing ``copy_no`` column is overwritten. Rows with the same ID, source and text are
    deduplicated, and the remaining row is used for all of their copies.
    """
    unit_key = struct("doc_id", "source", "text_hash").alias("unit")
    copy_counts = (
        plan.filter("copies > 0").groupBy(unit_key).agg(F.sum("copies").alias("copies"))
    )
    joined = docs.select(_unit_key(docs), struct("*").alias("row")).join(
        copy_counts, "unit"
    )
    copy_no = explode(sequence(lit(1), "copies")).alias("copy_no")
    exploded = joined.dropDuplicates(["unit"]).select("row", copy_no)
    numbered_row = col("row").withField("copy_no", col("copy_no"))
    return exploded.select(numbered_row.alias("row")).select("row.*")


def _unit_key(docs: DataFrame) -> Column:
    return join_key(docs, "doc_id", "source", "xxhash64(text) AS text_hash").alias(
        "unit"
    )


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("origin")


def _allocate_budget(
    units: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate word targets by water-filling, redistributing the excess from capped sources."""
    sizes = units.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = weights.filter("weight > 0").groupBy(_source_key("source"))
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = materialize(
        sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )

    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(0.0)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        corpus_size, n_capped, allocated, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, level * weight)).drop(
                "weight"
            )
        level = max(level, (budget * corpus_size - allocated) / uncapped_weight)
        prev_n_capped = n_capped


def _sample_cell(cell: pa.Table) -> pa.Table:
    """Run the flight phase on a cell, then the landing phase if it is the source's only cell."""
    cell = cell.sort_by(
        [("size", "ascending"), ("draw", "ascending"), ("chance", "ascending")]
    )
    rng = np.random.default_rng(cell["draw"].to_numpy().view(np.uint64).sum())
    sizes = cell["size"].to_numpy()
    probs = np.array(_flight_phase(cell["chance"].to_pylist(), sizes.tolist(), rng))
    if cell["cells"][0].as_py() == 1:
        undecided = (probs > 0) & (probs < 1)
        probs[undecided] = _landing_phase(probs[undecided], sizes[undecided], rng)
    return cell.set_column(cell.column_names.index("chance"), "chance", pa.array(probs))


def _flight_phase(
    probs: list[float], sizes: list[int], rng: np.random.Generator
) -> list[float]:
    """Drive all but a few inclusion probabilities to 0 or 1, updating three at a time.

    Each step preserves both totals and every unit's expected value. Sizes are in ascending order,
    so the longest documents are left for the landing phase, where their errors offset each other.
    """
    pending = [unit for unit, prob in enumerate(probs) if 0 < prob < 1][::-1]
    active: list[int] = []
    while len(active) + len(pending) > _MAX_LANDING_UNITS:
        active += [pending.pop() for _ in range(3 - len(active))]
        a, b, c = (sizes[unit] for unit in active)
        # Moving along the cross product of (1, 1, 1) and the sizes preserves both totals.
        direction = (c - b, a - c, b - a) if a != c else (1, -1, 0)
        moves = [
            (unit, slope)
            for unit, slope in zip(active, direction, strict=True)
            if slope
        ]
        forward = min(((slope > 0) - probs[unit]) / slope for unit, slope in moves)
        backward = min((probs[unit] - (slope < 0)) / slope for unit, slope in moves)
        step = forward if rng.random() * (forward + backward) < backward else -backward
        for unit, slope in moves:
            updated = probs[unit] + step * slope
            probs[unit] = (
                updated
                if _PROBABILITY_EPSILON < updated < 1 - _PROBABILITY_EPSILON
                else float(round(updated))
            )
        active = [unit for unit in active if 0 < probs[unit] < 1]
    return probs


def _landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a 0/1 rounding by its probability, penalising deviation from both totals."""
    roundings = np.arange(1 << len(probs))[:, None] >> np.arange(len(probs)) & 1
    errors = roundings - probs
    tolerance = max(_WORD_TOLERANCE * sizes.sum() / _MAX_LANDING_UNITS, _WORD_TOLERANCE)
    cost = (errors @ sizes / tolerance) ** 2 + errors.sum(axis=1) ** 2
    log_odds = roundings @ (np.log(probs) - np.log1p(-probs))
    return roundings[np.argmax(log_odds - cost + rng.gumbel(size=len(roundings)))]
