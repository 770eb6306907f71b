"""Small input tables for tests. All names, numbers and malformed values are synthetic."""

import csv
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rateloom.schemas import BUNDLE_TABLES, KEYED_TABLES, LINE_NO, REGISTRY_FIELDS

FIELDS = {table.name: table.fields for table in BUNDLE_TABLES} | {
    "facilities": REGISTRY_FIELDS,
    "procedure_lookup": ("billing_code", "plain_language_description", "category"),
    "code_list": ("billing_code_type", "billing_code"),
    "npi_list": ("npi",),
    "rate_documents": ("doc_id", "url", "filename", "fetched_at", "body"),
}
_TABLES_WITH_LINE_NO = {table.name for table in KEYED_TABLES} | {
    "facilities",
    "procedure_lookup",
}
_TYPES = {LINE_NO: pa.int64(), "doc_id": pa.int64(), "fetched_at": pa.timestamp("us")}

_MISSING = (None, "", "NA", "null", "#N/A N/A", "-1.#IND")
_PAYERS = ('Acme, "Best" Health', "Peña/Salud", "PEÑA/SALUD", "ｚ Mutual", "😀 Care")
_CODES = (
    "70551",
    "70551",
    "0470",
    "470",
    "j1100",
    "J1100",
    " 470",
    "000",
    "G0105",
    "99213",
)
_DATES = (
    "2024-01-05",
    "2024-01-20",
    "2024-02-29",
    "2024-03-01",
    "2024-05-01",
    "2024-06-01",
)
_INVALID_DATES = ("2023-02-29", "2024", "2024-1-5", "2024-01-05 ", "2024-01-05\n")
_RATES = (
    *(
        "500",
        "500.0",
        "5.0e+02",
        " 500 ",
        "80.25",
        "120",
        "121",
        "33.33",
        "49.99",
        "5000",
    )
    * 3,
    "5000.0000000001",
    "0",
    "-1",
    ".5",
    "0.01",
    "0.00000000005",
    "99999999999999999.9999999999",
    "1e18",
    "$1,204.00",
    "500\n",
    "５００",
)
_NOTES = (
    'say "no"',
    "back\\slash\\",
    "two\nlines",
    "old\r\nbreak",
    " padded ",
    "#hash",
)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all twelve input tables as Parquet. Short rows are null-padded; omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, fields in FIELDS.items():
        columns = (LINE_NO, *fields) if name in _TABLES_WITH_LINE_NO else fields
        schema = pa.schema(
            [(column, _TYPES.get(column, pa.string())) for column in columns]
        )
        rows = [
            {LINE_NO: 3 * index + 2, **dict(zip(fields, row, strict=False))}
            for index, row in enumerate(tables.get(name, ()))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_rows(path: Path, *rows: tuple | list) -> str:
    """Write rows to a CSV file, with the first row as the header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return str(path)


def read_rows(path: Path) -> list[list[str]]:
    """Read all rows of a CSV file, including the header."""
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with missing, duplicate, malformed and orphaned values, skewed to one TIN."""
    return _EdgeCaseTableGenerator(seed).all()


class _EdgeCaseTableGenerator(random.Random):
    def all(self) -> dict[str, list[tuple]]:
        specs = {
            "billing_codes": (self.code, 22),
            "tins": (self.tin, 45),
            "rates": (self.rate, 330),
            "rate_metadata": (self.terms, 28),
            "plan_files": (self.file, 34),
            "npi_tin": (lambda n: (self.npi(), self.id("t", 40, hot=0.1)), 110),
            "tin_rate_file": (self.link, 3000),
            "facilities": (self.facility, 120),
            "procedure_lookup": (
                lambda n: (self.pick(_CODES), self.pick([f"Scan {n}"], 0.2)),
                12,
            ),
            "code_list": (
                lambda n: (self.pick(["CPT", "RC"], 0.4), self.pick(_CODES)),
                7,
            ),
            "npi_list": (lambda n: (self.npi(),), 25),
            "rate_documents": (self.download, 40),
        }
        tables = {
            name: [make_row(n) for n in range(size)]
            for name, (make_row, size) in specs.items()
        }
        schedule = [link[1:] for link in tables["tin_rate_file"] if link[0] == "t0"][
            :300
        ]
        for index, num_entries in enumerate((300, 300, 270, 240)):
            tables["tins"].append((f"twin{index}", "ein", "007"))
            tables["npi_tin"] += [
                (str(1_000_000_200 + index + n), f"twin{index}") for n in range(2)
            ]
            tables["tin_rate_file"] += [
                (f"twin{index}", *entry) for entry in schedule[:num_entries]
            ]
        return tables

    def pick(self, values, missing: float = 0.04):
        return self.choice(_MISSING if self.random() < missing else values)

    def id(self, prefix: str, max_id: int, hot: float = 0) -> str | None:
        return self.pick(
            [f"{prefix}{0 if self.random() < hot else self.randint(0, max_id)}"], 0.01
        )

    def own_id(self, prefix: str, index: int, num_ids: int) -> str | None:
        return self.pick([f"{prefix}{index % num_ids}"], 0.04 if index else 0)

    def day(self) -> str | None:
        return self.pick(_DATES * 8 + _INVALID_DATES)

    def npi(self) -> str | None:
        npi = 1_000_000_000 + self.randrange(80)
        edge_cases = (
            f"{npi}.0",
            f" {npi} ",
            f"{npi / 1e9:.9f}e9",
            f"{npi}.5",
            "0",
            "-7",
            "pending",
        )
        return self.pick((str(npi),) * 20 + edge_cases)

    def code(self, index: int) -> tuple:
        code_type = self.pick(["CPT"] * 6 + ["cpt", "RC"])
        return (
            self.own_id("c", index, 20),
            self.pick(["2023", "2024"]),
            self.pick(_CODES),
            code_type,
        )

    def tin(self, index: int) -> tuple:
        tin_value = self.pick([f"0{self.randrange(30)}"], 0.1)
        return self.own_id("t", index, 40), self.pick(["ein"]), tin_value

    def rate(self, index: int) -> tuple:
        rate_id = self.own_id("r", index, 300)
        return rate_id, self.id("c", 20, hot=0.3), self.id("m", 25), self.pick(_RATES)

    def link(self, index: int) -> tuple:
        return self.id("t", 40, hot=0.33), self.id("r", 300), self.id("f", 30)

    def terms(self, index: int) -> tuple:
        service_codes = (
            '["21", "22"]',
            ' [ "22","21" ,"21"] ',
            "[]",
            "11, 22",
            "[11]",
            '["11"] x',
            '["é"]',
        )
        return (
            self.own_id("m", index, 25),
            self.pick(["professional"] * 4 + ["institutional"]),
            self.pick(
                ["negotiated"] * 6
                + ["derived", "fee schedule", "percentage", "per diem"]
            ),
            self.pick(service_codes),
            self.day(),
            self.pick(_NOTES),
            self.pick(['["26"]', "[]", " "], missing=0.75),
        )

    def header(self) -> tuple:
        plan_id = self.pick(["001", "001", "1"])
        return (
            self.pick(_PAYERS),
            "insurer",
            "Gold",
            "hios",
            plan_id,
            "group",
            self.day(),
            "1.0",
        )

    def file(self, index: int) -> tuple:
        url = self.pick([f"https://example.org/{index % 20}"])
        return self.own_id("f", index, 30), f"{index}.json", *self.header(), url

    def facility(self, index: int) -> tuple:
        street_no = self.randrange(70)
        return (
            self.npi(),
            self.pick([f'Clinic "{self.randrange(6)}"']),
            self.pick([f"{street_no} Elm St.", f"{street_no} ELM\nST", "--"]),
            self.pick(["Ayr", "Bly"]),
            self.pick(["XA", "XA", "xa", "X/B"]),
            self.pick(["01234", "012345678"]),
            self.pick([f"(555) 010-{self.randrange(90):04d}", "555"]),
            self.day(),
            *(
                self.pick(["900A", "910B", "930C", "94"], 0.2 if n == 0 else 0.9)
                for n in range(15)
            ),
            *(self.pick([f"id {n}"], 0.5) for n in range(40)),
        )

    def some(self, factory, max_size: int) -> list | None:
        values = [
            factory() if self.random() > 0.05 else None
            for _ in range(self.randint(0, max_size))
        ]
        return values if self.random() > 0.05 else None

    def group(self) -> dict:
        npis = self.some(
            lambda: self.choice([self.npi(), 1_000_000_000 + self.randrange(80)]), 5
        )
        tin = {"type": "ein", "value": self.pick(["01", "02", "03"])}
        return {"npi": npis, "tin": tin if self.random() > 0.1 else None}

    def price(self) -> dict:
        return {
            "negotiated_rate": self.choice([self.pick(_RATES), 120, 80.25, 9000.5]),
            "billing_class": self.pick(["professional"]),
            "negotiated_type": self.pick(["negotiated"] * 5 + ["percentage"]),
            "expiration_date": self.day(),
            "additional_information": self.pick(_NOTES, 0.7),
            "service_code": self.some(lambda: self.pick(["22", "21", 11, "é"]), 3),
            "billing_code_modifier": self.some(lambda: self.pick(["26"], 0.5), 1),
        }

    def entry(self) -> dict:
        return {
            "provider_groups": self.some(self.group, 2),
            "provider_references": self.some(lambda: self.pick([1, "1", 2, 3, 4]), 3),
            "negotiated_prices": self.some(self.price, 4),
        }

    def item(self) -> dict:
        code = dict(zip(FIELDS["billing_codes"], self.code(0), strict=True))
        return code | {"negotiated_rates": self.some(self.entry, 4)}

    def download(self, index: int) -> tuple:
        def make_provider_reference() -> dict:
            group_id = self.pick([1, 2, "2", 3])
            return {
                "provider_group_id": group_id,
                "provider_groups": self.some(self.group, 3),
            }

        document = dict(zip(FIELDS["plan_files"][2:-1], self.header(), strict=True))
        document |= {"in_network": self.some(self.item, 6)}
        body = json.dumps(
            document | {"provider_references": self.some(make_provider_reference, 5)}
        )
        malformed_bodies = (
            None,
            "",
            "<html>busy</html>",
            body[:-9],
            f"[{body}]",
            body + " x",
        )
        url = self.choice(
            [f"https://h{index % 2}.example/{index % 9}", "no-scheme", "ftp://h"]
        )
        fetched_at = datetime(2024, 6, 1) + timedelta(hours=self.randrange(96))
        filename = self.choice(["rates.json", "rates.json.gz"])
        return (
            index * 5,
            url,
            filename,
            fetched_at,
            self.choice((body,) * 18 + malformed_bodies),
        )
