"""Streaming results match batch results with rows shuffled across three batches and one failure."""

import gzip
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rateloom.crosscheck import load_query
from rateloom.model.dataset import Dataset
from rateloom.model.inputs import Inputs
from rateloom.schemas import RATES
from rateloom.sources.document_files import CHUNK_CHARS
from rateloom.streaming import documents, facilities, jobs, rates
from rateloom.streaming.feeds import read_feed, run, upsert_into
from tests.comparing import run_query, assert_same_rows, collect_sorted_rows
from tests.made_up import write_rows, write_tables


@pytest.fixture
def survives(spark, tmp_path, odd_folder, stop_once):
    """Inject a failure into a job's second micro-batch, restart the job, and verify its output."""

    def assert_recovers(
        query: str, source: str, job, failing_table: str, after_writes: int = 2
    ) -> Dataset:
        table = pq.read_table(f"{odd_folder}/{source}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        (tmp_path / "feed").mkdir()
        for batch in range(3):
            pq.write_table(
                table.take(shuffled_indices[batch::3]),
                tmp_path / "feed" / f"{batch}.parquet",
            )
        schema = Inputs(spark, odd_folder).table(source).schema
        stream_df = read_feed(spark, str(tmp_path / "feed"), schema, files_per_batch=1)
        output = Dataset(spark, str(tmp_path / "out"))
        stop_once(failing_table, after_writes)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(stream_df, output)
        result_df = job(stream_df, output).read()
        assert_same_rows(result_df, odd_folder, load_query("rateloom.streaming", query))
        return output

    return assert_recovers


def test_rate_load_recovers_from_failure(spark, survives, odd_folder):
    output = survives("stream_rate_load", "rates", rates.load_rates, "first_rates")
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{output.path}/quarantine"), "line_no", "reason"
    )
    expected_sql = "SELECT line_no, reason FROM checked_rates WHERE reason IS NOT NULL"
    assert quarantined == sorted(run_query(odd_folder, expected_sql))


def test_facility_upsert_recovers_from_failure(spark, survives, odd_folder):
    job = facilities.upsert_directory
    output = survives("stream_facility_upsert", "facilities", job, "directory")
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{output.path}/quarantine"), "line_no"
    )
    expected_sql = "SELECT line_no FROM facilities ANTI JOIN records USING (line_no)"
    assert quarantined == sorted(run_query(odd_folder, expected_sql))


def test_directory_count_stays_bounded_after_fifty_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    (tmp_path / "feed").mkdir()
    for batch in range(50):
        pq.write_table(
            pa.table({"key": [batch % 25]}), tmp_path / "feed" / f"{batch}.parquet"
        )
    stream_df = read_feed(
        session, str(tmp_path / "feed"), "key bigint", files_per_batch=1
    )
    output = Dataset(session, str(tmp_path / "out"))
    table = output.table("counts")
    run(
        {"counts": upsert_into(stream_df.groupBy("key").count(), table, "key")},
        output,
        None,
    )
    assert collect_sorted_rows(table.read()) == [(key, 2) for key in range(25)]
    assert len({Path(path).parent.name for path in table.read().inputFiles()}) <= 16


def test_document_ingest_recovers_from_failure(survives, odd_folder):
    job = documents.ingest_documents
    output = survives(
        "stream_document_ingest", "rate_documents", job, "newest_documents"
    )
    expected = sorted(
        run_query(odd_folder, "SELECT doc_id FROM parsed_documents WHERE doc IS NULL")
    )
    assert (
        collect_sorted_rows(output.quarantine("documents").read(), "doc_id") == expected
    )


def test_daily_intake_recovers_from_failure(survives):
    survives(
        "stream_daily_intake",
        "rate_documents",
        documents.count_daily_intake,
        "first_days",
    )


def test_rate_alerts_recover_from_failure(spark, survives, odd_folder):
    def job(stream_df, output):
        return documents.raise_rate_alerts(
            stream_df, Inputs(spark, odd_folder).bundle(), output
        )

    output = survives("stream_rate_alerts", "rate_documents", job, "verdicts")
    alert_count = (
        output.table("verdicts")
        .read()
        .selectExpr("sum(high_count + low_count)")
        .first()[0]
    )
    assert output.table("flagged_amounts").read().count() == alert_count > 0


def test_rate_load_keeps_earliest_line_when_csv_arrives_out_of_order(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output = Dataset(spark, str(tmp_path / "out"))
    for line_no, rate in ((7, "20"), (3, "10")):
        write_rows(
            feed_dir / f"{line_no}.csv",
            RATES.raw_schema.names,
            (line_no, "r", "c", "NA", rate),
        )
        jobs.stream_rate_load(spark, str(feed_dir), output.path, file_format="csv")
    assert collect_sorted_rows(output.table("first_rates").read()) == [
        ("r", 3, "c", None, 10, 2)
    ]
    offsets = Path(
        output.path, "checkpoints", "first_rates", "offsets", "1"
    ).read_text()
    assert "RocksDBStateStoreProvider" in offsets


def test_json_files_replace_a_plan_only_if_they_are_newer(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output = Dataset(spark, str(tmp_path / "out"))
    feed_dir.mkdir()

    def build_plan_json_bytes(updated_on: str, rate: int, padding: int = 0) -> bytes:
        """Return an encoded synthetic JSON document with a single price."""
        price = {
            "negotiated_rate": rate,
            "negotiated_type": "derived",
            "billing_class": "any",
        }
        entry = {"provider_groups": [{"npi": [1, 2]}], "negotiated_prices": [price]}
        item = {
            "billing_code": "1",
            "billing_code_type": "CPT",
            "negotiated_rates": [entry],
        }
        header = {
            "reporting_entity_name": "Payer",
            "plan_id": "1",
            "last_updated_on": updated_on,
        }
        return json.dumps(header | {"in_network": [item]}).encode() + b" " * padding

    manifest_path = write_rows(
        tmp_path / "m.csv", ("file", "url"), ("d.json", "url d"), ("e.json", "url e")
    )

    def ingest_and_collect_prices() -> list[tuple]:
        jobs.stream_document_ingest(
            spark,
            str(feed_dir),
            output.path,
            file_format="json",
            manifest=manifest_path,
        )
        return collect_sorted_rows(
            output.table("plan_prices").read(), "min_rate", "provider_count"
        )

    (feed_dir / "a.json").write_bytes(build_plan_json_bytes("2024-02-01", 20))
    (feed_dir / "b.json.gz").write_bytes(
        gzip.compress(build_plan_json_bytes("2024-03-01", 30))
    )
    assert ingest_and_collect_prices() == [(30, 2)]
    (feed_dir / "c.json").write_bytes(
        build_plan_json_bytes("2024-04-01", 40, padding=CHUNK_CHARS)
    )
    (feed_dir / "d.json").write_bytes(build_plan_json_bytes("2024-05-01", 50)[:-1])
    assert ingest_and_collect_prices() == [(40, 2)]
    (feed_dir / "e.json").touch()
    assert ingest_and_collect_prices() == [(40, 2)]
    assert collect_sorted_rows(output.quarantine("documents").read(), "url") == [
        ("url d",),
        ("url e",),
    ]


def test_combine_rates_reads_links_from_csv(spark, tmp_path):
    tables = {
        "billing_codes": [("c", "", "1")],
        "tins": [('5" t',)],
        "rates": [("r", "c", "m", "5")],
        "rate_metadata": [("m",)],
        "plan_files": [("f\r\n",)],
        "npi_tin": [("7", '5" t')],
    }
    feed_dir = tmp_path / "feed"
    output = Dataset(spark, str(tmp_path / "out"))
    feed_dir.mkdir()
    (feed_dir / "links.csv").write_bytes(b'a,b,c\r\n5" t,r,"f\r\n"\r\n')
    bundle_path = write_tables(tmp_path / "in", tables)
    jobs.stream_combine_rates(
        spark, str(feed_dir), bundle_path, output.path, file_format="csv"
    )
    assert collect_sorted_rows(
        output.table("combined_prices").read(), "npi", "negotiated_rate"
    ) == [("7", 5)]


def test_files_and_manifest_entries_can_arrive_in_any_order(spark, tmp_path, stop_once):
    feed_dir, manifest_dir, output_dir = (
        tmp_path / name for name in ("feed", "manifest", "out")
    )
    feed_dir.mkdir()

    def write_manifest_entries(*doc_ids: int) -> None:
        rows = (
            (f"x/{doc_id}.json", doc_id, "NA", f"2024-06-0{doc_id} 10:00:00")
            for doc_id in doc_ids
        )
        write_rows(
            manifest_dir / f"{doc_ids[0]}.csv",
            ("path", "doc_id", "url", "fetched_at"),
            *rows,
        )

    def run_and_collect_bad_downloads() -> list[tuple]:
        jobs.stream_download_quarantine(
            spark, str(feed_dir), str(manifest_dir), str(output_dir)
        )
        return collect_sorted_rows(
            Dataset(spark, str(output_dir)).table("bad_downloads").read()
        )

    (feed_dir / "1.json").write_text("{}")
    (feed_dir / "3.json").write_text("<html>")
    (feed_dir / "4.json").write_text("{}")
    write_manifest_entries(2, 3)
    assert run_and_collect_bad_downloads() == [(3, "NA", "unreadable", 2, None)]
    (feed_dir / "2.json").touch()
    write_manifest_entries(1, 4)
    stop_once("bad_downloads")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_and_collect_bad_downloads()
    assert run_and_collect_bad_downloads() == [
        (2, "NA", "empty", 2, 4),
        (3, "NA", "unreadable", 3, 4),
    ]
