"""Test that join operators match a plain join and spread skewed keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rateloom.operators.dedupe import top_per_key
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.sizes import estimate_bytes, fits_broadcast
from rateloom.session import create_small_dataframe
from rateloom.sources.scratch import materialize
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def fixed_tasks(spark):
    """Return a session with auto-broadcast and AQE disabled, so partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_df(spark, num_rows: int, value_col: str):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 499 END AS key"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        key_expr, f"id AS {value_col}"
    )


def make_uniform_df(spark, value_col: str, per_key: int = 2):
    return spark.range(400 * per_key).selectExpr(
        "nullif(id % 400, 5) AS key", f"id AS {value_col}"
    )


def count_rows_per_partition(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot_side", "per_key"), [("left", 2), ("left", 6), ("right", 2)]
)
def test_salted_join_matches_plain_join(at_scale, how, hot_side, per_key):
    sides = make_skewed_df(at_scale, 3000, "a"), make_uniform_df(at_scale, "b", per_key)
    left, right = sides if hot_side == "left" else sides[::-1]
    assert collect_sorted_rows(
        fanout_join(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_fanout_join_spreads_hot_key_across_partitions(fixed_tasks):
    sides = make_skewed_df(fixed_tasks, 3000, "a"), make_skewed_df(
        fixed_tasks, 900, "b"
    )
    partition_sizes = count_rows_per_partition(fanout_join(*sides, "key"))
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fanout_join_spreads_duplicate_rows_across_partitions(fixed_tasks, how):
    single_row_df, duplicates_df = (
        fixed_tasks.range(n).selectExpr("0 AS key") for n in (1, 800_000)
    )
    partition_sizes = count_rows_per_partition(
        fanout_join(single_row_df, duplicates_df, "key", how)
    )
    assert sum(partition_sizes) == 800_000
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_high_fanout_broadcast_join_spreads_output_across_partitions(spark):
    left, right = (
        spark.range(n, numPartitions=1).selectExpr("id DIV 5000 AS key")
        for n in (80, 5000)
    )
    partition_sizes = count_rows_per_partition(fanout_join(left, right, "key"))
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_highly_compressed_table_is_not_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    duplicates_df = materialize(
        session.range(20_000).selectExpr("0 AS key", "repeat('x', 100) AS name")
    )
    assert estimate_bytes(duplicates_df) < 100_000
    assert not fits_broadcast(duplicates_df)
    assert fits_broadcast(duplicates_df.distinct())
    joined_df = fanout_join(
        session.range(1).selectExpr("0 AS key"), duplicates_df, "key"
    )
    assert "SortMergeJoin" in get_final_plan(joined_df, capsys)


def test_fanout_join_preserves_wide_table_columns(spark):
    wide_df = spark.range(2).selectExpr(
        "id AS key", *(f"id + {n} AS `c.{n}`" for n in range(40))
    )
    left = spark.range(1, 3).selectExpr("id AS key")
    actual = fanout_join(left, wide_df, "key", "left")
    expected = left.join(wide_df, "key", "left")
    assert (actual.columns, collect_sorted_rows(actual)) == (
        expected.columns,
        collect_sorted_rows(expected),
    )


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    lookup_df = make_uniform_df(session, "b").groupBy("key").agg(F.min("b").alias("b"))
    totals_df = (
        lookup_join(make_skewed_df(session, 200_000, "a"), lookup_df, "key")
        .groupBy("key")
        .sum()
    )
    assert "skew=true" in get_final_plan(totals_df, capsys)


def test_top_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_per_key(make_skewed_df(spark, 3000, "a"), "key", ["a"], 2, "place")
    assert collect_sorted_rows(top_df.filter("key = 0")) == [(0, 0, 1), (0, 3, 2)]
    assert ", 2, Partial" in get_final_plan(top_df, capsys)


def test_lookup_join_widens_numeric_keys_and_rejects_incompatible_types(spark):
    df = create_small_dataframe(spark, [(1,), (2,)], "key int")
    lookup_df = create_small_dataframe(
        spark, [(1, "one"), (2**32 + 2, "large")], "key bigint, name string"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key")) == [(1, "one")]
    with pytest.raises(TypeError, match="key is int and string"):
        lookup_join(df, lookup_df.selectExpr("string(key) AS key"), "key")
