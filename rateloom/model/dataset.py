"""Bundle persistence, as a dataset of stored tables or as seven CSV files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rateloom.model.bundle import Bundle
from rateloom.operators.counts import row_counts
from rateloom.schemas import BUNDLE_TABLES, BundleTable
from rateloom.session import map_concurrently
from rateloom.sources import files
from rateloom.sources.csv_files import read_by_position, write_new_csv
from rateloom.sources.scratch import scratch_path
from rateloom.sources.stored import StoredTable

_LOADS, _QUARANTINE = "loads", "quarantine"


@dataclass(frozen=True)
class Dataset:
    """A folder that stores the seven bundle tables and any tables derived from them.

    Each bundle row has a ``delivery`` number identifying the load that inserted it.
    """

    spark: SparkSession
    path: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Return a new temporary dataset scoped to the Spark application."""
        return cls(spark, scratch_path(spark, "dataset"))

    def create(self) -> None:
        """Create the typed bundle tables if they do not exist."""

        def create_table(table: BundleTable) -> None:
            self.table(table.name).create(table.typed_schema.add("delivery", "integer"))

        map_concurrently(self.spark, create_table, BUNDLE_TABLES)

    def table(self, name: str) -> StoredTable:
        """Return the stored table with the given name."""
        return StoredTable(self.spark, files.join(self.path, name))

    def derived_table(self, name: str) -> StoredTable:
        """Return a stored table for derived data, rejecting names reserved for loads."""
        if name in (_LOADS, _QUARANTINE, *(table.name for table in BUNDLE_TABLES)):
            raise ValueError(f"{name} is one of the dataset's own tables")
        return self.table(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the stored tables without modifying the session's views."""
        names = filter(str.isidentifier, files.names(self.spark, self.path))
        tables = {
            name: self.table(name).read() for name in names if self.table(name).exists()
        }
        if not tables:
            raise FileNotFoundError(f"no stored tables in {self.path}")
        ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.replace("{", "{{").replace("}", "}}").rstrip("; \n")
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **tables)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for rows rejected from the named table."""
        return StoredTable(self.spark, files.join(self.path, _QUARANTINE, name))

    def quarantine_documents(self, unreadable: DataFrame, tag: str = "") -> None:
        """Append the unreadable documents that are not already quarantined."""
        table = self.quarantine("documents")
        table.append(
            unreadable.subtract(table.read()) if table.exists() else unreadable, tag
        )
        table.compact()

    def next_delivery(self) -> int:
        """Return the next delivery number, which only advances once a load is recorded."""
        return len(self.table(_LOADS).tags()) + 1

    def record_load(self, delivery: int, report: DataFrame) -> None:
        """Mark a load as complete by storing how many rows it added to each table."""
        counts = report.select(
            lit(delivery).alias("delivery"), "table_name", "rows_added"
        )
        self.table(_LOADS).append(counts.coalesce(1), tag=f"delivery-{delivery}")

    def stage_absent(
        self,
        table: BundleTable,
        df: DataFrame,
        key: Sequence[str],
        delivery: int,
        tag: str,
    ) -> Callable[[], None]:
        """Stage the rows whose ``key`` is not in the table yet, or all rows if ``key`` is empty.

        Return a callback that commits the staged rows to the table.
        """
        target = self.table(table.name)
        if key:
            df = df.join(target.read(), list(key), "left_anti")
        return target.stage_append(df.withColumn("delivery", lit(delivery)), tag)

    def bundle(self) -> Bundle:
        """Read the current contents of the bundle tables."""
        return Bundle(
            **{
                t.name: self.table(t.name).read().drop("delivery")
                for t in BUNDLE_TABLES
            }
        )


def write_bundle_files(bundle: Bundle, folder: str) -> None:
    """Write the bundle to a new folder as CSV files, with headers and columns in schema order."""
    tables = bundle.tables()

    def write_table(table: BundleTable) -> None:
        write_new_csv(
            tables[table.name].select(*table.fields), files.join(folder, table.filename)
        )

    map_concurrently(bundle.rates.sparkSession, write_table, BUNDLE_TABLES)


def count_bundle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``row_count`` of each bundle CSV file in a folder."""
    return row_counts(
        {
            table.name: read_by_position(
                spark, files.join(folder, table.filename), table.fields
            )
            for table in BUNDLE_TABLES
        }
    )
