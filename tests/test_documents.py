"""Compare rate document parsing with a pure Python reference, using synthetic documents."""

import gzip
import io
import json
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rateloom.model.documents import (
    Documents,
    explode_entries,
    parse_body,
    explode_prices,
)
from rateloom.model.inputs import Inputs
from rateloom.plans.split import split_rate_documents, write_item_records
from rateloom.quality.keys import orphan_references
from rateloom.quality.publications import summarize_documents
from rateloom.session import create_small_dataframe
from rateloom.sources.csv_files import read_by_header
from rateloom.sources.document_files import read_document_files
from rateloom.sources.json_pieces import chunk_document
from tests.comparing import connect, collect_sorted_rows
from tests.conftest import remote
from tests.made_up import generate_edge_case_tables, write_rows

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text(),
    lambda values: st.lists(values) | st.dictionaries(st.text(), values),
    max_leaves=12,
)


def group(tin: str, *npis: int) -> dict:
    return {"npi": list(npis), "tin": {"type": "ein", "value": tin}}


def make_document(
    *entries: dict, defined: dict | None = None, code: str = "70551"
) -> str:
    definitions = [{"provider_group_id": 1, "provider_groups": [defined]}]
    item = {
        "billing_code": code,
        "billing_code_type": "CPT",
        "negotiated_rates": list(entries),
    }
    return json.dumps({"in_network": [item], "provider_references": definitions})


def entry(rate: float, *groups: dict, ids: tuple = ()) -> dict:
    prices = [{"negotiated_rate": rate, "billing_code_modifier": []}]
    return {
        "provider_groups": groups,
        "provider_references": ids,
        "negotiated_prices": prices,
    }


def count_expected_quotes(text: str) -> Counter:
    """Count each (price, provider group) pair by traversing the document in Python."""
    content = json.loads(text, parse_int=str, parse_float=str)

    def get_children(parent: dict, name: str) -> list:
        return [child for child in parent.get(name) or () if child is not None]

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(
                sorted((k, to_hashable(v)) for k, v in value.items() if v is not None)
            )
        return tuple(value) if isinstance(value, list) else value

    quotes = Counter()
    for item in get_children(content, "in_network"):
        for rate_entry in get_children(item, "negotiated_rates"):
            groups = get_children(rate_entry, "provider_groups") + [
                referenced_group
                for group_id in get_children(rate_entry, "provider_references")
                for definition in get_children(content, "provider_references")
                if definition["provider_group_id"] == group_id and group_id.isdigit()
                for referenced_group in get_children(definition, "provider_groups")
            ]
            prices = get_children(rate_entry, "negotiated_prices")
            quotes.update(
                (to_hashable(price), to_hashable(group))
                for price in prices
                for group in groups
            )
    return quotes


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.text(), JSON_VALUES),
    st.integers(1, 60),
    st.sampled_from([None, 1]),
)
def test_chunks_reassemble_into_original_document(content, chunk_chars, indent):
    rebuilt = {}
    stream = io.StringIO(json.dumps(content, indent=indent))
    for offset, _, chunk, *_ in chunk_document(stream, chunk_chars):
        for name, value in json.loads(chunk).items():
            assert offset == len(rebuilt.get(name, ()))
            rebuilt[name] = rebuilt[name] + value if offset else value
    assert rebuilt == content


@pytest.mark.parametrize(
    "text",
    [
        '{"a": [1, 2',
        '{"a": [1,, 2]}',
        '{"a": 1} {}',
        "[1, 2, 3]",
        '{"a": "open}',
        '{"a": 1,}',
    ],
)
def test_chunking_rejects_malformed_documents(text):
    with pytest.raises(ValueError):
        list(chunk_document(io.StringIO(text), 3))


def test_chunking_limits_read_ahead():
    stream = io.StringIO('{"in_network": [' + '{"a": "b"},' * 100_000 + "null]}")
    next(chunk_document(stream, 100))
    assert stream.tell() < 1000


def test_oversized_item_is_chunked_and_keeps_trailing_billing_code(spark, tmp_path):
    entries = [entry(rate, group("01", rate)) for rate in range(400)]
    items = [
        {"billing_code": "1"},
        {"negotiated_rates": entries, "billing_code": "2"},
        None,
        {},
    ]
    (tmp_path / "a.json").write_text(json.dumps({"in_network": items}))
    chunks_df = read_document_files(spark, str(tmp_path), piece_chars=1000)
    assert max(len(row.body) for row in chunks_df.collect()) < 2000
    entries_df = explode_entries(Documents.parse(chunks_df).items())
    assert collect_sorted_rows(
        entries_df.select("item_no", "billing_code").distinct()
    ) == [
        (1, "1"),
        (2, "2"),
        (4, None),
    ]
    rates_df = entries_df.selectExpr(
        "entry_no", "negotiated_prices.negotiated_rate"
    ).dropna()
    assert collect_sorted_rows(rates_df) == [(rate, [str(rate)]) for rate in range(400)]


def test_parse_body_requires_single_object_matching_schema(spark):
    readable = (
        "{}",
        ' {"in_network": [null], "other": {"x": [1.5]}}\n',
        '{"version": null}',
    )
    readable += (
        '{"plan_id": "{\\"a\\": 1}", "in_network": [{"billing_code" : "[1]"}]}',
    )
    unreadable = (
        None,
        "",
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}}",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
        "{1.5: 2}",
        '{"in_network": {}}',
        '{"in_network": [3]}',
        '{"in_network": [{"negotiated_rates": [{"provider_groups": [{"npi": 1}]}]}]}',
        '{"plan_id": {"a": 1}}',
        '{"version": "[", "in_network": [{"billing_code": ["1", "2"]}]}',
        '{"provider_references": [{"provider_groups": [{"npi": [[1], {"x": 2}]}]}]}',
        '{}],"complete":true} junk',
        '{}],"values":[{}',
        "{},{}]} junk",
    )
    bodies_df = create_small_dataframe(
        spark, [(body,) for body in readable + unreadable], "body string"
    )
    assert collect_sorted_rows(
        bodies_df.filter(parse_body("body").isNotNull())
    ) == sorted(zip(readable))


def test_parsing_is_consistent_across_chunk_sizes_and_filesystems(spark, tmp_path):
    first, second = (json.dumps(entry(rate, group("01", rate))) for rate in (1, 2))
    bodies = {
        "fields": '{"plan_id": "z", "plan_name": "Gold", "plan_\\u0069d": "a", "plan_name": null}',
        "lists": f"""{{"in_network": [{{"billing_code": "1"}}, {{}}], "in_network": [{{
            "billing_code": "9", "negotiated_rates": [{first}, {first}], "billing_code": "2",
            "negotiated_rates": [{second}]}}, {{{" " * 200}}}]}}""",
        "blank": "{" + " " * 200 + "}",
        "misfit": '{"plan_id": "fine", "plan_id": {"a": 1}}',
        "replaced": '{"plan_id": {"a": 1}, "plan_id": "fine"}',
        "spoilt": '{"plan_id": NaN, "plan_id": "fine"}',
        "trailing": '{"plan_id": "long enough to be cut"} junk',
        "empty": "",
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(body)
    for to_location, chunk_chars in ((str, 10_000), (str, 10), (remote, 10)):
        documents = Documents.parse(
            read_document_files(spark, to_location(tmp_path), None, chunk_chars)
        )
        assert collect_sorted_rows(
            documents.headers(), "filename", "readable", "plan_id", "plan_name"
        ) == [
            ("blank.json", True, None, None),
            ("empty.json", False, None, None),
            ("fields.json", True, "a", None),
            ("lists.json", True, None, None),
            ("misfit.json", False, None, None),
            ("replaced.json", True, "fine", None),
            ("spoilt.json", False, None, None),
            ("trailing.json", False, None, None),
        ]
        assert set(
            collect_sorted_rows(documents.items(), "item_no", "billing_code")
        ) == {(1, "2"), (2, None)}
        assert collect_sorted_rows(
            explode_prices(documents.items()), "negotiated_rate"
        ) == [(2,)]
    assert max(
        collect_sorted_rows(
            summarize_documents(documents).filter("readable"), "item_count"
        )
    ) == (2,)


def test_prices_exclude_provider_columns(spark, odd_folder):
    prices_df = explode_prices(Inputs(spark, odd_folder).documents().items())
    assert "npi" not in prices_df.schema.simpleString()


def test_parse_body_preserves_numeric_literals_as_strings(spark):
    literals = ["1.10", "-0", "1e3", "12345678901234567.891", "7", '"a \\" 1.50, b"']
    rows = [(f'{{"x": "1.0,", "version": {literal} }}',) for literal in literals]
    bodies_df = create_small_dataframe(spark, rows, "body string")
    versions = [
        row[0] for row in bodies_df.select(parse_body("body")["version"]).collect()
    ]
    assert versions == [*literals[:-1], 'a " 1.50, b']


def test_records_from_chunked_files_match_source_quotes(spark, tmp_path):
    bodies = {
        doc_id: body or ""
        for doc_id, *_, body in generate_edge_case_tables()["rate_documents"]
    }
    folder = tmp_path / "down loads"
    folder.mkdir()
    for doc_id, body in bodies.items():
        content = gzip.compress(body.encode()) if doc_id % 2 else body.encode()
        (folder / f"{doc_id}.json.gz").write_bytes(content)
    (folder / "-1.json.gz").write_bytes(
        gzip.compress(max(bodies.values(), key=len).encode())[:-20]
    )
    manifest_rows = [(f"{doc_id}.json.gz", "u", doc_id) for doc_id in (*bodies, -1)]
    manifest_df = create_small_dataframe(
        spark, manifest_rows, "file string, url string, doc_id bigint"
    )
    chunks_df = read_document_files(spark, str(folder), manifest_df, piece_chars=500)
    records = write_item_records(
        Documents.parse(chunks_df), str(tmp_path / "out")
    ).collect()

    valid_ids = {doc_id for doc_id, body in bodies.items() if is_json_object(body)}
    quarantined_df = read_by_header(
        spark, str(tmp_path / "out" / "quarantine" / "documents.csv")
    )
    assert {int(row.doc_id) for row in quarantined_df.collect()} == {
        *bodies,
        -1,
    } - valid_ids
    assert {record.doc_id for record in records} <= valid_ids
    for doc_id in valid_ids:
        doc_records = [record for record in records if record.doc_id == doc_id]
        items = json.loads(bodies[doc_id])["in_network"] or ()
        assert sorted(r.item_no for r in doc_records) == [
            n for n, item in enumerate(items, 1) if item
        ]
        assert sum(
            (count_expected_quotes(r.record) for r in doc_records), Counter()
        ) == count_expected_quotes(bodies[doc_id])
        assert all(
            r.quote_count == count_expected_quotes(r.record).total()
            for r in doc_records
        )
    lines_df = spark.read.text(str(tmp_path / "out" / "records"))
    assert collect_sorted_rows(lines_df) == sorted(
        (to_json_line(record),) for record in records
    )


def to_json_line(record) -> str:
    origin = {
        "doc_id": record.doc_id,
        "url": "u",
        "filename": f"{record.doc_id}.json.gz",
        "items_before": record.item_no - 1,
    }
    return (
        '{"origin":'
        + json.dumps(origin, separators=(",", ":"))
        + ","
        + record.record[1:]
    )


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.fixture
def downloads(tmp_path) -> tuple[str, str, str]:
    """Write downloads where two documents define a group ID differently and a TIN has two groups."""
    folder = tmp_path / "downloads"
    folder.mkdir()
    first = make_document(
        entry(10, ids=(1, 9)), entry(20, group("01", 2, 3)), defined=group("01", 1)
    )
    (folder / "a.json").write_text(first)
    second = make_document(entry(30, ids=(1,)), defined=group("02", 2))
    (folder / "b.json.gz").write_bytes(gzip.compress(second.encode()))
    (folder / "c.json").write_text(
        make_document(entry(40, group("01", 1)), code="99999")
    )
    (folder / "d.json").write_text("<html>busy</html>")
    codes_path = write_rows(
        tmp_path / "codes.csv", ("billing_code",), ("70551",), ("70551",)
    )
    return (
        str(folder),
        codes_path,
        write_rows(tmp_path / "npis.csv", ("NPI",), ("1",), ("2.0",), ("2",)),
    )


EXPECTED_QUOTES = [
    ("01", 1, Decimal(10)),
    ("01", 2, Decimal(20)),
    ("02", 2, Decimal(30)),
]
