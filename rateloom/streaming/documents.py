"""Streaming jobs for downloaded rate documents: current prices, intake metrics and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    isnull,
    lit,
    regexp_extract,
    to_date,
)

from rateloom.model.bundle import Bundle
from rateloom.model.dataset import Dataset
from rateloom.model.documents import (
    Documents,
    latest_per_plan,
    parse_body,
    repartition_downloads,
)
from rateloom.model.rates import outlier_direction, schedule_lines, service_medians
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.schemas import PLAN_KEY, SERVICE_KEY
from rateloom.sources.scratch import materialize
from rateloom.sources.stored import StoredTable
from rateloom.streaming.feeds import Feed, foreach_batch, run

_PLAN_PRICES_SCHEMA = """payer string, plan_id string, billing_code_type string, billing_code string,
    billing_class string, doc_id bigint, last_updated_on date, min_rate decimal(38, 10),
    max_rate decimal(38, 10), provider_count bigint"""
_LATEST_DOCUMENT_SCHEMA = """payer string, plan_id string, last_updated_on date, fetched_at timestamp_ntz,
    doc_id bigint"""
_INTAKE_SCHEMA = """host string, fetch_day date, document_count bigint, unreadable_count bigint,
    body_bytes bigint, repeat_count bigint"""
_ALERT_SCHEMA = """doc_id bigint, amount_count bigint, checked_count bigint, high_count bigint,
    low_count bigint, alert boolean"""

# An amount is an outlier if it is _ALERT_FACTOR times above or below its benchmark. A document
# triggers an alert if more than one in _ALERT_ONE_IN of its checked amounts is an outlier.
_ALERT_FACTOR = 5
_ALERT_ONE_IN = 20


def ingest_documents(
    downloads: DataFrame | Feed, output: Dataset, every: str | None = None
) -> StoredTable:
    """Upsert each plan's price ranges from its latest document; quarantine unreadable documents.

    Documents are ordered by ``last_updated_on``, then ``fetched_at``, then ``doc_id``. The latest
    replaces all of the plan's rows, even if it has no prices. Older documents are not flattened.
    """
    prices = output.table("plan_prices")
    latest_docs = output.table("newest_documents")
    prices.create(_PLAN_PRICES_SCHEMA)
    latest_docs.create(_LATEST_DOCUMENT_SCHEMA)

    def upsert_plans(batch: DataFrame, tag: str) -> None:
        documents = Documents.parse(batch)
        output.quarantine_documents(documents.unreadable(), tag)
        existing = latest_docs.read()
        incoming = documents.readable().select(existing.columns)
        candidates = incoming.withColumn("arrived", lit(True)).unionByName(
            existing, True
        )
        updates = materialize(
            latest_per_plan(candidates).filter("arrived").drop("arrived")
        )
        # Commit latest_docs last so that a replayed batch computes the same updates.
        prices.upsert(
            _compute_price_ranges(documents, updates), updates.select(*PLAN_KEY), tag
        )
        latest_docs.upsert(updates, updates.select(*PLAN_KEY), tag)
        prices.compact()
        latest_docs.compact()

    run({"plan_prices": foreach_batch(downloads, upsert_plans)}, output, every)
    return prices


def count_daily_intake(
    downloads: DataFrame | Feed, output: Dataset, every: str | None = None
) -> StoredTable:
    """Maintain counts of downloads, unreadable bodies, bytes and repeats per host and day.

    Every download of a URL after the earliest is a repeat. Each URL's first download day is
    tracked, and when a late row changes it, the counts for both days are corrected.
    """
    intake = output.table("daily_intake")
    first_days = output.table("first_days")
    intake.create(_INTAKE_SCHEMA)
    first_days.create("url string, first_day date")
    intake_key = ("host", "fetch_day")

    def update_counts(batch: DataFrame, tag: str) -> None:
        incoming = materialize(_count_downloads_by_url(repartition_downloads(batch)))
        earliest = incoming.groupBy("url", "host").agg(
            F.min("fetch_day").alias("new_day")
        )
        updates = earliest.join(first_days.read(), "url", "left")
        updates = materialize(
            updates.filter("first_day IS NULL OR new_day < first_day")
        )
        corrections = updates.selectExpr(
            "host", "stack(2, new_day, -1L, first_day, 1L) AS (fetch_day, repeat_count)"
        )
        deltas = incoming.drop("url").unionByName(
            corrections.dropna(), allowMissingColumns=True
        )
        changed_keys = deltas.select(*intake_key).distinct()
        counts = (
            intake.read()
            .join(changed_keys, list(intake_key), "left_semi")
            .unionByName(deltas)
        )
        sums = (F.sum(name).alias(name) for name in counts.drop(*intake_key).columns)
        # Commit first_days last so that a replayed batch computes the same corrections.
        intake.upsert(counts.groupBy(*intake_key).agg(*sums), changed_keys, tag)
        first_days.upsert(
            updates.selectExpr("url", "new_day AS first_day"),
            updates.select("url"),
            tag,
        )
        intake.compact()
        first_days.compact()

    run({"daily_intake": foreach_batch(downloads, update_counts)}, output, every)
    return intake


def raise_rate_alerts(
    downloads: DataFrame | Feed,
    bundle: Bundle,
    output: Dataset,
    every: str | None = None,
) -> StoredTable:
    """Append outlier counts and an alert flag for each readable document.

    The benchmark for each service is the median of the bundle's current prices. Outlier amounts
    are written to the ``flagged_amounts`` table.
    """
    benchmarks = service_medians(schedule_lines(bundle))
    verdicts = output.table("verdicts")
    flagged = output.table("flagged_amounts")
    verdicts.create(_ALERT_SCHEMA)

    def flag_outliers(batch: DataFrame, tag: str) -> None:
        documents = Documents.parse(batch)
        readable = materialize(
            documents.readable().select("doc_id", "payer", "last_updated_on")
        )
        amounts = documents.quoted(
            documents.base_prices(readable), *SERVICE_KEY, "rate"
        )
        amounts = lookup_join(amounts, benchmarks, SERVICE_KEY, "left")
        amounts = amounts.withColumn("direction", outlier_direction(_ALERT_FACTOR))
        amounts = materialize(amounts.drop("twice_median"))
        flagged.append(amounts.filter("direction IS NOT NULL"), tag)
        counts = amounts.groupBy("doc_id").agg(
            expr("count(*) AS amount_count"),
            expr("count(median_rate) AS checked_count"),
            expr("count_if(direction = 'high') AS high_count"),
            expr("count_if(direction = 'low') AS low_count"),
        )
        counts = readable.select("doc_id").join(counts, "doc_id", "left").fillna(0)
        alert = expr(f"(high_count + low_count) * {_ALERT_ONE_IN} > checked_count")
        verdicts.append(counts.withColumn("alert", alert), tag)
        flagged.compact()
        verdicts.compact()

    run({"verdicts": foreach_batch(downloads, flag_outliers)}, output, every)
    return verdicts


def _compute_price_ranges(documents: Documents, headers: DataFrame) -> DataFrame:
    quotes = documents.quotes(documents.base_prices(headers), *SERVICE_KEY, "rate")
    by_group = quotes.groupBy("doc_id", *SERVICE_KEY, "group_key").agg(
        F.min("rate").alias("low"), F.max("rate").alias("high")
    )
    members = documents.groups().select("group_key", explode_outer("npis").alias("npi"))
    ranges = (
        fanout_join(by_group, members, "group_key")
        .groupBy("doc_id", *SERVICE_KEY)
        .agg(
            F.min("low").alias("min_rate"),
            F.max("high").alias("max_rate"),
            count_distinct("npi").alias("provider_count"),
        )
    )
    return lookup_join(ranges, headers.drop("fetched_at"), "doc_id")


def _count_downloads_by_url(downloads: DataFrame) -> DataFrame:
    """Aggregate downloads by URL and day, initially counting every download as a repeat."""
    host = regexp_extract("url", "://([^/]*)", 1).alias("host")
    return downloads.groupBy("url", host, to_date("fetched_at").alias("fetch_day")).agg(
        count("*").alias("document_count"),
        count_if(isnull(parse_body("body"))).alias("unreadable_count"),
        expr("sum(nvl(octet_length(body), 0)) AS body_bytes"),
        count("*").alias("repeat_count"),
    )
