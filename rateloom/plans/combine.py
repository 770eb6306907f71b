"""Build and export a dataset's derived tables, primarily the table of distinct prices."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.model.dataset import Dataset
from rateloom.model.prices import Prices
from rateloom.operators.counts import row_counts
from rateloom.plans.load import load_bundle
from rateloom.session import log_report
from rateloom.sources import files
from rateloom.sources.csv_files import write_csv
from rateloom.sources.scratch import releases_scratch


@releases_scratch
def combine_rates(
    spark: SparkSession,
    folder: str,
    dataset: str,
    table_name: str,
    export_folder: str,
    *,
    strict: bool = False,
    single_file: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Load a bundle, rebuild the dataset's table of distinct prices, and export it as CSV.

    A price is what a plan pays a provider for a billing code. The table covers the entire
    dataset, including earlier deliveries. Returns its row count.
    """
    stored_dataset = Dataset(spark, dataset)
    prices_table = stored_dataset.derived_table(table_name)
    load_bundle(spark, folder, dataset, strict=strict)
    prices_table.replace(Prices.from_bundle(stored_dataset.bundle()).rows())
    return export_table(
        spark,
        dataset,
        table_name,
        export_folder,
        single_file=single_file,
        compress=compress,
    )


def query_dataset(
    spark: SparkSession, dataset: str, statement: str, *, into: str | None = None
) -> DataFrame:
    """Run a SQL query that references a dataset's stored tables by name.

    If ``into`` is set, the result overwrites that table. The query may also read from it.
    """
    stored_dataset = Dataset(spark, dataset)
    if not into:
        return stored_dataset.sql(statement)
    table = stored_dataset.derived_table(into)
    table.replace(stored_dataset.sql(statement))
    return table.read()


def export_table(
    spark: SparkSession,
    dataset: str,
    table_name: str,
    export_folder: str,
    *,
    single_file: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Export a stored table as ``<table_name>.csv`` with a header, and report its row count."""
    df = Dataset(spark, dataset).table(table_name).read()
    path = files.join(export_folder, f"{table_name}.csv")
    write_csv(df, path, single_file=single_file, compress=compress)
    return log_report("export", row_counts({table_name: df}))
