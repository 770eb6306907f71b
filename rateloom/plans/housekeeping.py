"""Find data that a retention policy can delete. Jobs never delete the output of earlier runs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rateloom.session import create_small_dataframe
from rateloom.sources import files
from rateloom.sources.stored import StoredTable


def list_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's replaced outputs and the data that its stored tables no longer reference.

    Nothing is deleted. Run this only while no job is writing to the folder.
    """
    # Restore first: an interrupted run may have left an output's only copy marked as replaced.
    files.restore_interrupted(spark, folder)
    path_sizes = (
        (path, files.total_bytes(spark, path))
        for path in _find_superseded_paths(spark, folder)
    )
    return create_small_dataframe(spark, path_sizes, "path string, bytes bigint")


def _find_superseded_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    yield from StoredTable(spark, folder).unread_folders()
    for entry in files.list_entries(spark, folder):
        if entry.is_replaced:
            yield entry.path
        elif entry.is_folder:
            yield from StoredTable(spark, entry.path).unread_folders()
