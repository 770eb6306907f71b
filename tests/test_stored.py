"""Test stored tables, published outputs and scratch space."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import lit

from rateloom.analytics.queries import similar_fee_schedules
from rateloom.plans.housekeeping import list_superseded
from rateloom.session import create_small_dataframe
from rateloom.sources import files
from rateloom.sources.csv_files import read_by_header, write_csv
from rateloom.sources.scratch import materialize, scratch_path, scratch_scope
from rateloom.sources.stored import BucketSpec, StoredTable
from tests.comparing import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a [stored] table"))


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_writes_are_applied_in_order(spark, table):
    table.create("key string, value int")
    assert collect_sorted_rows(table.read()) == []
    table.append(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(
        make_key_value_df(spark, ("a", 5)),
        make_key_value_df(spark, ("a", 0), ("b", 0)).select("key"),
    )
    table.append(make_key_value_df(spark, ("a", 6)).select("value", "key"))
    snapshot_df = table.read()
    table.compact(max_writes=1)
    assert collect_sorted_rows(table.read()) == [("a", 5), ("a", 6), ("c", 4)]
    table.replace(make_key_value_df(spark, ("z", 0)))
    assert collect_sorted_rows(table.read()) == [("z", 0)]
    assert collect_sorted_rows(snapshot_df) == [("a", 5), ("a", 6), ("c", 4)]


def test_compaction_merges_small_writes_without_rewriting_large_files(spark, table):
    expected = {str(n): n for n in range(20_000)}
    table.replace(make_key_value_df(spark, *expected.items()).coalesce(1))
    base_files = set(table.read().inputFiles())
    for n in range(12):
        keys_df = make_key_value_df(spark, (str(n % 5), 0), (str(100 + n), 0)).select(
            "key"
        )
        table.upsert(
            make_key_value_df(spark, (str(n % 5), -n)),
            keys_df.coalesce(1),
            tag=f"batch-{n}",
        )
        table.compact(max_writes=4)
        expected[str(n % 5)] = -n
        del expected[str(100 + n)]
    active_files = set(table.read().inputFiles())
    assert (
        base_files < active_files
        and len({Path(path).parent.name for path in active_files}) <= 4
    )
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_key_lookup_prunes_other_buckets(spark, table):
    table.replace(
        make_key_value_df(spark, *((str(n), n) for n in range(200))),
        buckets=BucketSpec("key", 8),
    )
    update_df = make_key_value_df(spark, ("7", -7))
    table.upsert(update_df, update_df.select("key"))
    bucket_rows = collect_sorted_rows(table.read(near=update_df))
    assert (
        ("7", -7) in bucket_rows
        and ("7", 7) not in bucket_rows
        and len(bucket_rows) < 50
    )
    assert table.read().count() == 200


def test_tagged_write_is_idempotent(spark, table):
    for _ in range(2):
        table.append(make_key_value_df(spark, ("a", 1)), tag="batch 1.5/a")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, ("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "string(id) AS key", "int(1 / (id - 8)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    table.append(make_key_value_df(spark, ("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_rejects_unexpected_columns(spark, table):
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="extra"):
        table.append(make_key_value_df(spark).withColumn("extra", lit(1)))


def test_publishing_archives_replaced_output(spark, tmp_path):
    target = tmp_path / "out.txt"
    for text in ("first", "second"):
        with files.publishing(spark, str(target)) as staging_path:
            Path(staging_path).write_text(text)
    with pytest.raises(ZeroDivisionError), files.publishing(
        spark, str(target)
    ) as staging_path:
        Path(staging_path).write_text(str(1 / 0))
    assert target.read_text() == "second"
    assert [path.read_text() for path in tmp_path.glob("_replaced-*/*/*")] == ["first"]


def test_list_superseded_excludes_active_files(spark, tmp_path, table):
    export_path = str(tmp_path / "export.csv")
    for value in (1, 2):
        table.replace(make_key_value_df(spark, ("a", value), ("b", value)))
        table.upsert(
            make_key_value_df(spark, ("b", -value)),
            make_key_value_df(spark, ("b", 0)).select("key"),
        )
        write_csv(table.read(), export_path)
    superseded = list_superseded(spark, str(tmp_path)).collect()
    assert len(superseded) == 4
    active_files = (
        table.read().inputFiles() + read_by_header(spark, export_path).inputFiles()
    )
    for path, size in superseded:
        assert size > 0
        assert not any(
            path.removeprefix("file:") + "/" in unquote(uri) for uri in active_files
        )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_files = materialize(outer_df.filter("id > 0")).inputFiles()
    assert not any(files.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 3


def test_similarity_search_cleans_up_intermediate_tables(spark, odd_folder):
    with scratch_scope(spark):
        pairs_df = similar_fee_schedules(spark, odd_folder)
        (remaining_entry,) = files.list_entries(
            spark, scratch_path(spark, "any").rpartition("/")[0]
        )
        assert all(remaining_entry.name in path for path in pairs_df.inputFiles())


def test_materialize_writes_to_shared_directory(spark):
    df = materialize(spark.range(3))
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or "/"
    assert all(shared_dir in path and "/rateloom-" in path for path in df.inputFiles())
    assert materialize(df) is df
