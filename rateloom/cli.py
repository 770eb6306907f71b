"""Command-line interface with one subcommand per job function. See ``python -m rateloom --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_origin

from pyspark.sql import DataFrame, SparkSession

from rateloom.analytics import jobs as summaries
from rateloom.analytics import queries as analytics
from rateloom.learning import jobs as models
from rateloom.learning import queries as learning
from rateloom.plans import (
    append,
    combine,
    current_rates,
    dedupe,
    enrich,
    export,
    extend,
    finalize,
    history,
    housekeeping,
    ingest,
    load,
    price_table,
    publish,
    refresh,
    replay,
    split,
    steps,
    subsets,
    triage,
    typed_tables,
)
from rateloom.plans import queries as audits
from rateloom.quality import keys, profiles
from rateloom.quality import queries as quality
from rateloom.session import build_session
from rateloom.sources import files
from rateloom.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MAX_DISPLAY_ROWS = 100
_MAX_DISPLAY_CHARS = 200


def _discover_functions(*modules) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = _discover_functions(quality, analytics, learning, audits, steps)


def report(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a report on a folder of input tables."""
    return REPORTS[name](spark, folder)


JOBS: tuple[Job, ...] = (
    price_table.price_table,
    price_table.documents_to_price_table,
    ingest.ingest_rate_documents,
    dedupe.dedupe_folder,
    combine.combine_rates,
    enrich.enrich_with_facilities,
    finalize.finalize_prices,
    price_table.publish_single_csv,
    load.load_bundle,
    replay.replay_quarantine,
    combine.query_dataset,
    combine.export_table,
    ingest.normalize_rate_documents,
    extend.extend_bundle_from_documents,
    triage.triage_download_folder,
    split.split_rate_documents,
    export.export_rate_documents,
    subsets.filter_bundle_by_lists,
    subsets.select_facility_npis,
    profiles.infer_csv_types,
    typed_tables.store_typed_tables,
    keys.quarantine_rejected_rows,
    publish.export_plan_datasets,
    publish.provider_price_documents,
    append.append_price_files,
    current_rates.upsert_current_rates,
    refresh.store_enriched_prices,
    refresh.refresh_facility_details,
    history.rate_history,
    history.look_up_rates,
    housekeeping.list_superseded,
    *_discover_functions(streams, summaries, models).values(),
    report,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser from the job signatures.

    Positional parameters become positional arguments, and keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(prog="rateloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write all returned rows as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and display its result. The process exits with an error if the job fails."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rateloom").setLevel(logging.INFO)
    job = arguments.pop("job")
    save_path = arguments.pop("save")
    df = job(build_session(), **arguments)
    (_write_and_reload(df, save_path) if save_path else df).show(
        _MAX_DISPLAY_ROWS, truncate=_MAX_DISPLAY_CHARS
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with files.publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.parquet(files.literal(path))


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = {}
    if parameter.annotation is bool:
        kwargs["action"] = "store_true"
    elif parameter.annotation is int:
        kwargs["type"] = int
    elif get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    elif parameter.name == "name":
        kwargs = {
            "choices": sorted(REPORTS),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    if parameter.kind is parameter.KEYWORD_ONLY:
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(option, default=parameter.default, **kwargs)
    else:
        subparser.add_argument(parameter.name, **kwargs)
