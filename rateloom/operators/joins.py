"""Equi-joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from rateloom.operators.columns import as_list, quoted
from rateloom.operators.sizes import (
    measure_size,
    choose_partition_count,
    materialize_if_large,
)
from rateloom.session import get_skew_threshold, get_shuffle_partitions
from rateloom.sources.scratch import materialize

Keys = str | Sequence[str]

# Generated join code runs ten times slower when it passes through more top-level columns than this.
_MAX_UNPACKED_COLUMNS = 24
# Up to this many matches per row, balanced input partitions give sufficiently balanced output.
_LOW_FANOUT_THRESHOLD = 4
# Above this many matches per row, a few co-located rows can account for most of a join's work.
_HIGH_FANOUT_THRESHOLD = 1000
# Use several salts per partition's worth of rows to limit skew when two land in the same partition.
_SALTS_PER_PARTITION = 4
# File position distinguishes duplicate rows and is stable across task retries.
_ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")

PARTITION_COLUMN = "_task"


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join with at most one output row per input row: many-to-one, semi or anti.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if no aggregation in the lookup or downstream shares the
    join's shuffle. Adding the key's hash to the join keys prevents that reuse.
    Mismatched numeric key types are widened to a common type; other mismatches raise ``TypeError``.
    """
    keys = as_list(on)
    df, lookup = _align_key_types(df, lookup, keys)
    return (
        _with_key_hash(df, keys)
        .join(_with_key_hash(lookup, keys), ["_hash", *keys], how)
        .drop("_hash")
    )


def distinct_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    hot_hashes: list[int],
    how: str = "inner",
    size: int = 0,
) -> DataFrame:
    """Like ``lookup_join``, but deduplicate ``df`` using the join's own shuffle.

    That shuffle cannot be split, so keys in ``hot_hashes`` (from ``find_hot_key_hashes``) need two.
    Uses more partitions if ``size``, the row count, is too large for the session default.
    """
    keys = as_list(on)
    df, lookup = _align_key_types(df, lookup, keys)
    is_hot = xxhash64(*keys).isin(hot_hashes) if hot_hashes else lit(False)
    num_partitions = choose_partition_count(df.sparkSession, size)
    repartition_args = (
        [num_partitions, *keys]
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else keys
    )
    joined = (
        df.filter(~is_hot)
        .repartition(*repartition_args)
        .distinct()
        .join(lookup, keys, how)
    )
    if not hot_hashes:
        return joined
    hot_joined = lookup_join(
        df.filter(is_hot).distinct(), lookup.filter(is_hot), keys, how
    )
    return joined.unionByName(hot_joined)


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join that fans out rows, such as a price to each provider of a TIN.

    ``right`` is broadcast if its measured size allows; otherwise the join is salted. If ``left``
    is a subset of ``origin`` with added columns, an inner join counts keys in ``origin`` to
    avoid materializing ``left``.
    """
    right = materialize_if_large(right)
    right_size = measure_size(right, as_list(on))
    if not right_size.fits_broadcast:
        if origin is None or how != "inner":
            return salted_join(left, right, on, how)
        left, right = _align_key_types(left, right, as_list(on))
        right = materialize(right)
        partitioner = JoinPartitioner.of(origin.groupBy(as_list(on)).count(), right, on)
        return partitioner.join(
            partitioner.left(left, by=origin.columns), partitioner.right(right)
        )
    if right_size.most_per_key > _HIGH_FANOUT_THRESHOLD:
        left = left.repartition(get_shuffle_partitions(left.sparkSession))
    return broadcast_join(left, right, on, how)


def broadcast_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join without shuffling ``left``. ``right`` must have passed ``fits_broadcast``."""
    return _join(left, right, as_list(on), how, strategy="broadcast")


def salted_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Inner or left join two large DataFrames, balancing the output across partitions.

    AQE only sees a join's input sizes, so the output rows per key are counted first. Keys that
    exceed one partition's share are salted: the larger side is split across salt values, and the
    smaller side is replicated for each salt.
    """
    keys = as_list(on)
    left, right = _align_key_types(left, right, keys)
    right = materialize(right)
    right_counts = materialize(right.groupBy(keys).agg(count("*").alias("_right")))
    if (right_counts.agg(F.max("_right")).first()[0] or 0) <= _LOW_FANOUT_THRESHOLD:
        return _join(
            _with_key_hash(left, keys),
            _with_key_hash(right, keys),
            ["_hash", *keys],
            how,
        ).drop("_hash")

    left = materialize(left)
    hot_keys = broadcast(_find_hot_keys(left, right_counts, keys, how))
    salted_left = _with_salt(left, hot_keys, keys, side="left")
    salted_right = _with_salt(right, hot_keys, keys, side="right").drop("_divided")
    joined = _join(
        salted_left, salted_right.withColumn("_met", lit(True)), [*keys, "_lane"], how
    )
    # Drop unmatched replicas of left rows, since those rows have matches under other salts.
    return joined.filter("_met OR NOT _divided <=> 'right'").drop(
        "_lane", "_divided", "_met"
    )


@dataclass(frozen=True)
class JoinPartitioner:
    """Precomputed partition assignment for an inner fan-out join.

    Each side is shuffled once, by ``PARTITION_COLUMN``. It can then be deduplicated and enriched
    before the ``join`` without another shuffle. Hot keys are salted as in ``salted_join``.
    """

    keys: list[str]
    together: list[str]
    tasks: int
    hot_keys: DataFrame
    wide_groups: DataFrame | None

    @classmethod
    def of(
        cls, key_counts: DataFrame, right: DataFrame, on: Keys, colocate_by: Keys = ()
    ) -> Self:
        """Build from the left side's estimated ``count`` per key and the materialized ``right``.

        Rows that share the extra join keys ``colocate_by`` go to as few partitions as they fit in.
        """
        colocate_by = as_list(colocate_by)
        keys = [*colocate_by, *as_list(on)]
        right_counts = right.groupBy(keys).agg(count("*").alias("_right"))
        key_counts = (
            key_counts.groupBy(keys)
            .agg(F.sum("count").alias("_left"))
            .join(right_counts, keys)
        )
        load = expr("(double(_left) * _right + _left + _right) / 2")
        key_counts = materialize(key_counts.withColumn("_load", load))
        total_load = key_counts.agg(F.sum("_load")).first()[0] or 1
        num_partitions = choose_partition_count(right.sparkSession, total_load)
        num_splits = least(
            ceil(col("_load") / total_load * num_partitions * _SALTS_PER_PARTITION),
            lit(num_partitions),
        )
        hot_keys = _compute_salt_counts(
            key_counts.filter(num_splits > 1), keys, num_splits
        )
        if not colocate_by:
            return cls(keys, colocate_by, num_partitions, hot_keys, None)
        large_groups = (
            key_counts.groupBy(colocate_by)
            .agg(F.sum("_load").alias("_load"))
            .filter(num_splits > 1)
        )
        return cls(
            keys,
            colocate_by,
            num_partitions,
            hot_keys,
            large_groups.select(*colocate_by, num_splits.alias("_width")),
        )

    def left(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt and repartition the left side, co-locating rows with equal key and ``by`` values."""
        return self._placed(
            _with_salt(df, broadcast(self.hot_keys), self.keys, "left", by)
        )

    def right(self, df: DataFrame) -> DataFrame:
        """Salt and repartition the right side, which must be materialized."""
        return self._placed(
            _with_salt(df, broadcast(self.hot_keys), self.keys, "right")
        )

    def join(
        self, left: DataFrame, right: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Join the co-partitioned sides. Each partition is sorted by ``order``, then the join keys.

        ``order`` must name non-null columns of ``right``. Only the inputs are sorted: within its
        partition, each left row is replicated for every distinct ``order`` value among its matches.
        """
        keys = [*self.keys, PARTITION_COLUMN]
        if order:
            left = left.join(
                right.select(*keys, *order).distinct().hint("shuffle_hash"), keys
            )
        return _join(left, right, [*order, *keys], "inner").drop(PARTITION_COLUMN)

    def _placed(self, df: DataFrame) -> DataFrame:
        base_partition = pmod(xxhash64(*self.keys), lit(self.tasks))
        if self.together:
            df = df.join(broadcast(self.wide_groups), self.together, "left")
            offset = pmod(xxhash64(*self.keys), coalesce("_width", lit(1)))
            base_partition = pmod(xxhash64(*self.together), lit(self.tasks)) + offset
        df = df.withColumn(
            PARTITION_COLUMN, ((base_partition + col("_lane")) % self.tasks).cast("int")
        )
        return df.drop("_lane", "_divided", "_width").repartitionById(
            self.tasks, PARTITION_COLUMN
        )


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> list[DataFrame]:
    """Cast numeric join keys to a common type, since equal values hash differently by type."""
    dfs = [left, right]
    for key in keys:
        dtypes = [df.schema[key].dataType for df in dfs]
        if dtypes[0].simpleString() == dtypes[1].simpleString():
            continue
        if not all(isinstance(dtype, NumericType) for dtype in dtypes):
            raise TypeError(
                f"the key {key} is {' and '.join(t.simpleString() for t in dtypes)}"
            )
        common_type = (
            left.select(quoted(key)).union(right.select(quoted(key))).schema[0].dataType
        )
        dfs = [df.withColumn(key, col(quoted(key)).cast(common_type)) for df in dfs]
    return dfs


def _with_key_hash(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.selectExpr("*", f"xxhash64({', '.join(map(quoted, keys))}) AS _hash")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    strategy: str = "merge",
) -> DataFrame:
    payload_cols = [quoted(name) for name in right.columns if name not in keys]
    if len(payload_cols) <= _MAX_UNPACKED_COLUMNS:
        return left.join(right.hint(strategy), keys, how)
    packed = right.selectExpr(*keys, f"struct({', '.join(payload_cols)}) AS _packed")
    return (
        left.join(packed.hint(strategy), keys, how)
        .select("*", "_packed.*")
        .drop("_packed")
    )


def _find_hot_keys(
    left: DataFrame, right_counts: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Find keys above one partition's share of the output. There are fewer than partitions."""
    key_counts = (
        left.groupBy(keys).agg(count("*").alias("_left")).join(right_counts, keys, how)
    )
    key_counts = materialize(
        key_counts.withColumn("_output", expr("double(_left) * nvl(_right, 1)"))
    )
    threshold = get_skew_threshold(
        left.sparkSession, key_counts.agg(F.sum("_output")).first()[0] or 0
    )
    target_salts = ceil(col("_output") / threshold * _SALTS_PER_PARTITION)
    return _compute_salt_counts(
        key_counts.filter(col("_output") > threshold), keys, target_salts
    )


def _compute_salt_counts(
    key_counts: DataFrame, keys: list[str], target_salts: Column
) -> DataFrame:
    return key_counts.select(
        *keys,
        least(target_salts, greatest("_left", "_right")).cast("int").alias("_lanes"),
        expr("if(_right > _left, 'right', 'left') AS _divided"),
    )


def _with_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: list[str],
    side: str,
    by: Sequence[str] = _ROW_POSITION_COLUMNS,
) -> DataFrame:
    """Assign each row one salt in ``_lane``, or replicate it across all salts for its key.

    The salt is hashed from ``by``. The default uses file metadata and needs a materialized ``df``.
    """
    hashed = df.withColumn("_place", F.hash(*by))
    row_salt = array(pmod("_place", "_lanes"))
    all_salts = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
    salts = when(col("_divided") == side, row_salt).otherwise(all_salts)
    salted = hashed.join(hot_keys, keys, "left").withColumn("_lane", explode(salts))
    return salted.drop("_place", "_lanes")
