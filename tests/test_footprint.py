"""Test the disk usage and shuffle footprint of the jobs, using synthetic data."""

import csv
import gzip
import io
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from rateloom.analytics.distributions import service_rate_stats
from rateloom.model.inputs import Inputs
from rateloom.operators.dedupe import count_copies
from rateloom.operators.joins import JoinPartitioner, distinct_lookup_join
from rateloom.operators.sizes import find_hot_key_hashes
from rateloom.plans import history, publish, refresh, steps
from rateloom.plans.combine import combine_rates
from rateloom.plans.current_rates import upsert_current_rates
from rateloom.plans.dedupe import dedupe_folder
from rateloom.plans.export import export_rate_documents
from rateloom.schemas import BUNDLE_TABLES
from rateloom.session import get_parallelism
from rateloom.sources import files
from rateloom.sources.csv_files import write_csv
from rateloom.sources.document_files import read_document_files
from rateloom.sources.scratch import materialize
from rateloom.sources.stored import StoredTable
from tests.comparing import get_optimized_plan, collect_sorted_rows
from tests.conftest import remote
from tests.made_up import FIELDS, write_rows, write_tables

TABLES = {
    "billing_codes": [("c", "2024", "70551", "CPT")],
    "tins": [("t", "ein", "01"), ("u", "ein", "02")],
    "rates": [(f"r{amount}", "c", "m", str(amount)) for amount in (1, 2, 3)],
    "rate_metadata": [("m", "professional", "negotiated")],
    "plan_files": [
        (name, "", "Payer", "", "two\nlines", "", "001", "", day)
        for name, day in (("jan", "2024-01-15"), ("feb", "2024-02-15"))
    ],
    "npi_tin": [("1", "t"), ("2", "t"), ("3", "u")],
    "tin_rate_file": [
        ("t", "r1", "jan"),
        ("t", "r1", "jan"),
        ("t", "r2", "jan"),
        ("u", "r2", "jan"),
        ("t", "r2", "feb"),
        ("t", "r3", "feb"),
    ],
    "facilities": [("1", "Alpha"), ("3", "Gamma")],
    "procedure_lookup": [("70551", "MRI")],
}
PRICE_COUNT = 9


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    filenames = {table.name: table.filename for table in BUNDLE_TABLES}
    for name, rows in TABLES.items():
        padded_rows = (row + ("",) * (len(FIELDS[name]) - len(row)) for row in rows)
        write_rows(
            tmp_path / "csv" / filenames.get(name, f"{name}.csv"),
            FIELDS[name],
            *padded_rows,
        )
    return tmp_path / "csv"


def read_gzipped_rows(folder: Path) -> list[dict[str, str]]:
    texts = (
        gzip.decompress(part.read_bytes()).decode() for part in folder.glob("part-*")
    )
    return [row for text in texts for row in csv.DictReader(io.StringIO(text))]


def test_combined_prices_can_be_exported_gzipped(spark, tmp_path, csv_folder):
    combine_rates(
        spark, str(csv_folder), f"{tmp_path}/data", "all", str(tmp_path), compress=True
    )
    plan_names = [row["plan_name"] for row in read_gzipped_rows(tmp_path / "all.csv")]
    assert plan_names == ["two\nlines"] * PRICE_COUNT


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(tmp_path / "tables", TABLES)


@pytest.mark.parametrize("place", [str, remote])
def test_single_file_write_does_not_double_disk_usage(
    spark, tmp_path, monkeypatch, place
):
    original_rename, disk_usage = files.rename, []

    def measure_and_rename(*args) -> None:
        disk_usage.append(
            sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        )
        original_rename(*args)

    monkeypatch.setattr(files, "rename", measure_and_rename)
    df = spark.range(5000, numPartitions=3).selectExpr("id", "repeat('é', 50) AS text")
    write_csv(df, place(tmp_path / "t.csv"), single_file=True)
    expected = (
        "id,text\n" + "".join(f"{n},{'é' * 50}\n" for n in range(5000))
    ).encode()
    assert (tmp_path / "t.csv").read_bytes() == expected
    assert max(disk_usage) < 1.2 * len(expected)


@pytest.fixture
def shuffles(monkeypatch) -> list[set[str]]:
    """Record the input columns of each shuffle planned for subsequent Parquet writes."""
    original_parquet = DataFrameWriter.parquet
    shuffle_columns = []

    def record_shuffles_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        explain = writer._spark._jvm.PythonSQLUtils.explainString
        plan = explain(writer._df._jdf.queryExecution(), "formatted")
        for exchange_input in re.findall(r"\) Exchange\nInput.*", plan):
            shuffle_columns.append(set(re.findall(r"(\w+)#", exchange_input)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return shuffle_columns


def count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    return sum(shuffle_columns.issuperset(columns) for shuffle_columns in shuffles)


@pytest.fixture
def many_providers(monkeypatch) -> None:
    """Disable broadcasting for fan-out joins while still allowing it for lookups."""
    monkeypatch.setattr("rateloom.operators.sizes._UNPACKED", 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_deduplicates_hot_and_regular_keys(at_scale, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 400 END AS key"
    df = at_scale.range(3000).selectExpr(key_expr, "id % 2 AS a")
    lookup_df = at_scale.range(300).selectExpr("id AS key", "-id AS b")
    hot_key_hashes = find_hot_key_hashes(df, ["key"])
    assert len(hot_key_hashes) == 2
    expected_df = df.distinct().join(lookup_df, "key", how)
    assert collect_sorted_rows(
        distinct_lookup_join(df, lookup_df, "key", hot_key_hashes, how)
    ) == collect_sorted_rows(expected_df)


def test_link_provider_join_does_not_shuffle_text_columns(
    spark, folder, many_providers, shuffles
):
    assert materialize(steps.joined_offers(spark, folder)).count() == PRICE_COUNT
    assert count_shuffles_with_columns(shuffles, "tin_id", "rate_id") == 2
    assert not count_shuffles_with_columns(shuffles, "tin_id", "url")


def test_price_columns_are_joined_after_the_last_shuffle(
    spark, folder, many_providers, shuffles
):
    prices_df = materialize(steps.joined_price_columns(spark, folder))
    assert collect_sorted_rows(
        prices_df.filter("npi = '3'"), "tin_value", "negotiated_rate"
    ) == [("02", 2)]
    for text_column in ("url", "service_code", "billing_code", "tin_value"):
        assert not count_shuffles_with_columns(shuffles, "negotiated_rate", text_column)


def test_upsert_does_not_join_new_and_previous_publications(
    spark, tmp_path, folder, shuffles
):
    report_df = upsert_current_rates(spark, folder, f"{tmp_path}/data")
    assert [row[1:] for row in collect_sorted_rows(report_df)] == [(3, 0, 0), (1, 1, 2)]
    assert count_shuffles_with_columns(shuffles, "tin_id", "rate_id") == 1


def test_dedupe_compresses_intermediate_files(spark, tmp_path, monkeypatch):
    original_remove = files._remove_work_folder
    suffixes = set()

    def record_suffixes_and_remove(session, work_dir: str) -> None:
        for part in Path(work_dir.removeprefix("file:")).rglob("part-*"):
            suffixes.add("".join(part.suffixes[-2:]))
        original_remove(session, work_dir)

    monkeypatch.setattr(files, "_remove_work_folder", record_suffixes_and_remove)
    write_rows(tmp_path / "t.csv", ("a", "b"), ("2", "x"), ("1", "y"), ("2", "x"))
    dedupe_folder(spark, str(tmp_path))
    assert (tmp_path / "t.csv").read_text() == "a,b\n2,x\n1,y\n"
    assert suffixes == {".csv.gz", ".zstd.parquet"}


def test_stored_tables_are_efficiently_compressed(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = spark.range(20_000, numPartitions=1)
    table.append(df.selectExpr("md5(string(id)) AS id"))
    assert table.read().distinct().count() == 20_000
    assert files.total_bytes(spark, table.path) < 20_000 * 22


def test_old_and_new_periods_are_compared_in_one_shuffle(
    spark, tmp_path, folder, shuffles
):
    bundle = Inputs(spark, folder).bundle()
    table = StoredTable(spark, f"{tmp_path}/history")
    for file_id in ("jan", "feb"):
        history.update_history(bundle.where_files(f"id = '{file_id}'"), table)
    assert count_shuffles_with_columns(shuffles, "valid_from", "valid_to") == 1
    assert collect_sorted_rows(table.read(), "tin_id", "rate") == [
        ("t", 1),
        ("t", 2),
        ("u", 2),
    ]


def test_service_statistics_keep_no_state_per_tin(spark, folder):
    stats_df = service_rate_stats(Inputs(spark, folder).bundle())
    assert collect_sorted_rows(stats_df, "value_count", "tin_count", "median_rate") == [
        (2, 1, 2.5),
        (3, 2, 2),
    ]
    assert "tin_id" not in get_optimized_plan(stats_df)


@pytest.mark.parametrize("size", [300, 1500])
def test_count_copies_keeps_partition_size_bounded(at_scale, size):
    df = at_scale.range(size).selectExpr("if(id % 3 = 0, NULL, id DIV 2) AS a")
    counts = count_copies(df).withColumn("task", spark_partition_id()).collect()
    assert {row[:2] for row in counts} == set(
        collect_sorted_rows(df.groupBy("a").count())
    )
    partition_ids = [row.task for row in counts]
    assert max(map(partition_ids.count, set(partition_ids))) < 50


def test_links_join_unskewed_rates_on_id_only(at_scale, folder, shuffles):
    assert materialize(steps.distinct_prices(at_scale, folder)).count() == PRICE_COUNT
    assert not count_shuffles_with_columns(
        shuffles, "rate_id", "negotiated_rate", "_hash"
    )


def test_hot_rate_key_preserves_all_prices(at_scale, tmp_path):
    links = TABLES["tin_rate_file"] + [("u", "r3", "feb")] * 200
    folder = write_tables(tmp_path, TABLES | {"tin_rate_file": links})
    assert steps.distinct_prices(at_scale, folder).count() == PRICE_COUNT + 1


def test_export_sorts_entries_once(spark, tmp_path, folder, shuffles, monkeypatch):
    original_text = DataFrameWriter.text

    def record_shuffles_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        materialize(writer._df)
        original_text(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", record_shuffles_and_write)
    items_df = materialize(export_rate_documents(spark, folder, f"{tmp_path}/out"))
    counts = collect_sorted_rows(
        items_df, "file_id", "entry_count", "quote_count", "provider_count", "rate_sum"
    )
    assert counts == [("feb", 2, 2, 2, 5), ("jan", 2, 3, 3, 5)]
    assert count_shuffles_with_columns(shuffles, "name", "text") == 1
    assert not count_shuffles_with_columns(shuffles, "name", "terms")
    assert not count_shuffles_with_columns(shuffles, "item_no", "npi")


def test_only_disproportionately_large_documents_are_repartitioned(spark, tmp_path):
    uncoalesced_spark = spark.newSession()
    uncoalesced_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for i, size in enumerate(
        [100 * get_parallelism(spark), *[10] * 2 * get_parallelism(spark)]
    ):
        items = [{"billing_code": str(code)} for code in range(size)]
        (tmp_path / f"{i}.json").write_text(json.dumps({"in_network": items}))
    chunks_df = read_document_files(uncoalesced_spark, str(tmp_path), piece_chars=100)
    file_partitions = chunks_df.select("filename", spark_partition_id()).collect()
    filenames = [name for name, _ in set(file_partitions)]
    assert len(set(filenames)) == 1 + 2 * get_parallelism(spark)
    assert {name for name in filenames if filenames.count(name) > 1} == {"0.json"}


def test_plan_datasets_are_written_without_output_shuffle(
    spark, tmp_path, folder, shuffles
):
    manifest_df = publish.export_plan_datasets(spark, folder, f"{tmp_path}/plans")
    assert collect_sorted_rows(manifest_df, "row_count", "provider_count") == [
        (4, 2),
        (5, 3),
    ]
    assert not count_shuffles_with_columns(shuffles, "negotiated_rate", "facility_name")
    assert count_shuffles_with_columns(shuffles, "cohort", "negotiated_rate") == 1


@pytest.mark.parametrize("together", [[], ["group"]])
def test_join_partitioner_preserves_rows_and_balances_partitions(
    at_scale, monkeypatch, together
):
    monkeypatch.setattr("rateloom.operators.sizes._HELD_ROWS", 1000)

    def make_skewed_df(hot_key: int, value_column: str) -> DataFrame:
        key_expr = f"CASE WHEN id < 2000 THEN {hot_key} WHEN id < 2600 THEN id % 300 END AS key"
        df = at_scale.range(2610).selectExpr(key_expr, f"id DIV 2 AS {value_column}")
        return materialize(df.withColumns({name: col("key") % 40 for name in together}))

    left_df = make_skewed_df(0, "a")
    right_df = make_skewed_df(1, "b")
    partitioner = JoinPartitioner.of(
        left_df.groupBy("key", *together).count(), right_df, "key", together
    )
    joined_df = partitioner.join(
        partitioner.left(left_df, by=["a"]), partitioner.right(right_df)
    )
    expected = collect_sorted_rows(left_df.join(right_df, [*together, "key"]))
    assert collect_sorted_rows(joined_df) == expected
    partition_ids = [
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(expected) / 4


def test_offers_are_not_materialized_before_provider_join(
    spark, tmp_path, many_providers, shuffles
):
    extra_providers = [(str(npi), "u") for npi in range(10, 20)]
    folder = write_tables(
        tmp_path, TABLES | {"npi_tin": TABLES["npi_tin"] + extra_providers}
    )
    prices_df = steps.joined_price_columns(spark, folder)
    assert not count_shuffles_with_columns(shuffles, "rate_id")
    assert materialize(prices_df).count() == PRICE_COUNT + len(extra_providers)
    assert count_shuffles_with_columns(shuffles, "tin_id", "rate_id") == 1


def test_distinct_lookup_join_keeps_partition_size_bounded(at_scale, monkeypatch):
    monkeypatch.setattr("rateloom.operators.sizes._HELD_ROWS", 100)
    df = at_scale.range(4000).selectExpr("id DIV 2 AS key")
    joined_df = distinct_lookup_join(
        df, at_scale.range(2000).toDF("key"), "key", [], size=4000
    )
    partition_ids = [
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    ]
    assert (
        len(partition_ids) == 2000
        and max(map(partition_ids.count, set(partition_ids))) < 100
    )


def test_enriched_prices_are_bucketed_without_output_shuffle(
    spark, tmp_path, folder, shuffles
):
    table = StoredTable(spark, f"{tmp_path}/enriched")
    refresh.store_enriched_prices(spark, folder, table.path)
    assert not count_shuffles_with_columns(shuffles, "negotiated_rate", "facility_name")
    assert count_shuffles_with_columns(shuffles, "cohort", "negotiated_rate") == 1
    expected_df = steps.enriched_prices(spark, folder)
    assert collect_sorted_rows(
        table.read().drop(refresh.RECORD_NO)
    ) == collect_sorted_rows(expected_df)
    assert (
        collect_sorted_rows(table.read(near=spark.range(1, 2).toDF("npi")), "npi")
        == [(1,)] * 4
    )


def test_price_lines_are_deduplicated_in_provider_join_shuffle(
    spark, folder, many_providers, shuffles
):
    facility_names = collect_sorted_rows(
        materialize(steps.enriched_prices(spark, folder)), "npi", "facility_name"
    )
    assert facility_names == [(1, "Alpha")] * 4 + [(2, None)] * 4 + [(3, "Gamma")]
    assert count_shuffles_with_columns(shuffles, "cohort", "negotiated_rate") == 1
    assert not count_shuffles_with_columns(shuffles, "negotiated_rate", "service_code")
