"""Test triage, repair, extension and export on synthetic data small enough to verify by hand."""

import gzip
import hashlib
import json
import zlib
from decimal import Decimal

import pytest
from rateloom.model.inputs import read_documents
from rateloom.plans.export import export_rate_documents
from rateloom.plans.extend import extend_bundle_from_documents
from rateloom.plans.replay import replay_quarantine
from rateloom.plans.triage import triage_download_folder
from rateloom.sources.csv_files import read_by_header
from tests.comparing import collect_sorted_rows
from tests.conftest import remote
from tests.made_up import write_rows, write_tables

TABLES = {
    "billing_codes": [("c", None, "70551", "CPT")],
    "tins": [("t2", "ein", "01"), ("t1", "ein", "01"), ("bare", "ein", None)],
    "rates": [
        ("r", "c", "m", "10.50"),
        ("r", "c", "m", "$9"),
        ("dear", "c", "m", "$1,204.00"),
        ("dear", "c", "m", "1,300"),
        ("odd", "c", "m", "12,50"),
        (None, "c", "m", "$1"),
    ],
    "rate_metadata": [("m", None, None, '["22", "21"]')],
    "plan_files": [("f", "a.json", "Payer"), ("late", None, *[None] * 6, "3/1/2024")],
    "npi_tin": [("1.0", "t1")],
    "tin_rate_file": [("t1", "r", "f"), ("t1", "dear", "f"), ("t1", "dear", "late")],
}


def test_triage_selects_latest_readable_file_per_url(spark, tmp_path):
    january, april = (
        json.dumps(
            {"reporting_entity_name": "P", "plan_id": "1", "last_updated_on": day}
        ).encode()
        for day in ("2024-01-05", "2024-04-05")
    )
    contents = {
        "1": january,
        "2": gzip.compress(april),
        "3": b"<html>",
        "4": b"",
        "5": gzip.compress(april)[:-12],
        "stray.json": april,
    }
    folder = tmp_path / "downloads"
    output = tmp_path / "out"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    manifest_rows = [
        (f"{folder}/{n}", n, "ab"[n > 3], "2024-06-01 10:00:00") for n in range(1, 7)
    ]
    manifest_path = write_rows(
        tmp_path / "m.csv", ("path", "doc_id", "url", "fetched_at"), *manifest_rows
    )
    result = collect_sorted_rows(
        triage_download_folder(spark, str(folder), manifest_path, str(output))
    )
    expected_statuses = [
        "superseded",
        "chosen",
        "unreadable",
        "empty",
        "unreadable",
        "absent",
    ]
    assert [row[2] for row in result] == expected_statuses
    assert result[1][3:] == (len(april), hashlib.sha256(april).hexdigest())
    assert (result[3][3], result[5][3]) == (0, None)

    def read_report(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            read_by_header(spark, f"{output}/{name}.csv"), *columns
        )

    assert ("5", "true") in read_report("downloads", "doc_id", "bad_gzip")
    assert read_report("unlisted") == [("stray.json",)]
    assert read_report("urls_to_refetch", "url", "attempt_count") == [("b", "3")]
    assert read_report("publication_gaps", "first_month", "month_count") == [
        ("2024-02-01", "2")
    ]
    assert (
        read_report("document_inventory", "readable")
        == [("false",)] * 4 + [("true",)] * 2
    )
    chosen_documents = read_documents(
        spark, str(folder), f"{output}/chosen.csv", listed_only=True
    )
    assert collect_sorted_rows(chosen_documents.headers(), "doc_id", "url") == [
        (2, "a")
    ]


def test_exported_document_is_standard_json(spark, tmp_path):
    export_rate_documents(
        spark, write_tables(tmp_path / "in", TABLES), str(tmp_path / "out")
    )
    (manifest_row,) = read_by_header(
        spark, str(tmp_path / "out" / "manifest.csv")
    ).collect()
    assert manifest_row[1:] == ("f", "a.json", None)
    json_bytes = gzip.decompress((tmp_path / "out" / manifest_row.path).read_bytes())
    document = json.loads(json_bytes, parse_float=Decimal)
    group = {"tin": {"type": "ein", "value": "01"}, "npi": [1]}
    (reference,) = document["provider_references"]
    assert reference == {"provider_group_id": "t1", "provider_groups": [group]}
    assert (document["reporting_entity_name"], document["plan_id"]) == ("Payer", None)
    (item,) = document["in_network"]
    (entry,) = item["negotiated_rates"]
    (price,) = entry["negotiated_prices"]
    assert (item["billing_code"], entry["provider_references"]) == ("70551", ["t1"])
    assert (price["negotiated_rate"], price["service_code"]) == (
        Decimal("10.5"),
        ["22", "21"],
    )


@pytest.mark.parametrize("place", [str, remote])
def test_multi_partition_export_writes_single_document(spark, tmp_path, place):
    uncoalesced_spark = spark.newSession()
    uncoalesced_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uncoalesced_spark.conf.set("spark.sql.shuffle.partitions", "16")
    folder = write_tables(tmp_path / "in", TABLES)
    expected_df = export_rate_documents(spark, folder, str(tmp_path / "one"))
    actual_df = export_rate_documents(
        uncoalesced_spark, folder, place(tmp_path / "many")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    multi_task_gzip, single_task_gzip = (
        path.read_bytes() for path in sorted(tmp_path.glob("*/documents/*.gz"))
    )
    assert gzip.decompress(multi_task_gzip) == gzip.decompress(single_task_gzip)
    first_member = zlib.decompressobj(wbits=31).decompress(multi_task_gzip)
    assert len(first_member) < len(gzip.decompress(multi_task_gzip))
