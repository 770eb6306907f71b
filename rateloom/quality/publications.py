"""Completeness and usability reports for published files and documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    trunc,
    try_divide,
)

from rateloom.functions.digests import sampling_hash
from rateloom.model.bundle import NON_DOLLAR_TYPES, Bundle, join_by_id, is_base
from rateloom.model.documents import (
    Documents,
    explode_entries,
    parse_body,
    repartition_downloads,
    explode_group_ids,
)
from rateloom.operators.columns import union_all
from rateloom.operators.dedupe import top_per_key
from rateloom.operators.joins import lookup_join
from rateloom.schemas import PLAN_KEY, TIN_RATE_FILE
from rateloom.sources.document_files import compute_body_metadata
from rateloom.sources.scratch import materialize

_METADATA_COLUMNS = ("doc_id", "readable", *PLAN_KEY, "last_updated_on")
_COUNT_COLUMNS = ("item_count", "price_count", "dangling_count")


def document_inventory(downloads: DataFrame) -> DataFrame:
    """Return each download's readability, content counts and first ``doc_id`` with that body."""
    documents = Documents.parse(
        downloads.withColumn("facts", compute_body_metadata("body"))
    )
    return build_inventory(summarize_documents(documents))


def summarize_documents(documents: Documents) -> DataFrame:
    """Return each document's ``readable`` flag, plan, date, counts and metadata (``facts``)."""
    entries = explode_entries(documents.items())
    content_counts = entries.groupBy("doc_id").agg(
        expr("count(DISTINCT item_no) AS item_count"),
        expr("sum(array_size(array_compact(negotiated_prices))) AS price_count"),
    )
    join_keys = ["doc_id", "group_id"]
    group_refs = explode_group_ids(entries).groupBy(join_keys).count()
    dangling_refs = group_refs.join(
        documents.definitions().select(join_keys).distinct(), join_keys, "left_anti"
    )
    dangling_counts = dangling_refs.groupBy("doc_id").agg(
        F.sum("count").alias("dangling_count")
    )
    summaries = (
        documents.headers()
        .join(content_counts, "doc_id", "left")
        .join(dangling_counts, "doc_id", "left")
    )
    count_exprs = (
        f"if(readable, coalesce({name}, 0), NULL) AS {name}" for name in _COUNT_COLUMNS
    )
    return materialize(summaries.selectExpr(*_METADATA_COLUMNS, *count_exprs, "facts"))


def build_inventory(summaries: DataFrame) -> DataFrame:
    """Add ``first_doc_id``, the lowest ID with the same body, to ``summarize_documents`` rows."""
    hashed_df = summaries.withColumn("digest", col("facts.sha256"))
    first_doc_ids = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    return lookup_join(hashed_df, first_doc_ids, "digest", "left").selectExpr(
        *_METADATA_COLUMNS,
        *_COUNT_COLUMNS,
        "coalesce(first_doc_id, doc_id) AS first_doc_id",
    )


def urls_to_refetch(downloads: DataFrame) -> DataFrame:
    """Return URLs with no readable download; see ``find_failed_urls``."""
    check_columns = {
        "readable": isnotnull(parse_body("body")),
        "facts": compute_body_metadata("body"),
    }
    return find_failed_urls(repartition_downloads(downloads).withColumns(check_columns))


def find_failed_urls(attempts: DataFrame) -> DataFrame:
    """Return URLs with no ``readable`` attempt, classifying the latest failure in ``fault``.

    ``empty`` and ``error_page`` suggest a server problem, and ``damaged_json`` a truncated
    transfer or unexpected nesting. ``other_content`` may not be a rate document at all.
    """
    failure_type = expr("""CASE if(facts.bad_gzip, '{', nvl(facts.opening, ''))
           WHEN '' THEN 'empty' WHEN '<' THEN 'error_page' WHEN '{' THEN 'damaged_json'
           ELSE 'other_content' END AS fault""")
    url_stats = attempts.groupBy("url").agg(
        count_if("readable").alias("readable_count"),
        count("*").alias("attempt_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(struct("fetched_at", "doc_id", failure_type)).alias("latest"),
    )
    return url_stats.filter("readable_count = 0").selectExpr(
        "url",
        "attempt_count",
        "first_fetched_at",
        "latest.fetched_at AS last_fetched_at",
        "latest.fault",
    )


def file_scorecard(bundle: Bundle) -> DataFrame:
    """Report how many of each file's links are duplicated, broken, expired or not dollar prices."""
    links = bundle.tin_rate_file.groupBy(*TIN_RATE_FILE.fields).agg(
        count("*").alias("copies")
    )
    links = join_by_id(links, bundle.files(), "file_id")
    links = join_by_id(
        links, bundle.tins.withColumn("has_tin", lit(True)), "tin_id", "left"
    )
    rates = bundle.described_rates().withColumn("has_rate", lit(True))
    is_offer = col("has_tin") & col("has_rate")
    conditions = {
        "offer_count": lit(True),
        "expired_count": expr("expiration_date < last_updated_on"),
        "no_amount_count": expr("coalesce(negotiated_rate <= 0, true)"),
        "non_dollar_count": col("negotiated_type").isin(*NON_DOLLAR_TYPES),
        "modifier_count": isnotnull("billing_code_modifier"),
        "base_count": is_base(),
    }
    counts = (
        join_by_id(links, rates, "rate_id", "left")
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("link_rows"),
            count("*").alias("distinct_links"),
            *(
                count_if(is_offer & condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    files = bundle.files().selectExpr("id AS file_id", "payer", "last_updated_on")
    scorecard = files.join(counts, "file_id", "left").fillna(0)
    return scorecard.withColumn(
        "usable_share", try_divide("base_count", "distinct_links")
    )


def publication_gaps(*publications: DataFrame) -> DataFrame:
    """Return the month ranges in which a plan has no ``last_updated_on`` in any input table.

    Each plan is checked from its first month through the latest month in which any plan published.
    """
    month = trunc("last_updated_on", "month").alias("month")
    plan_months = union_all(df.select(*PLAN_KEY, month) for df in publications)
    plan_months = materialize(plan_months.dropna().distinct())
    latest_month = plan_months.agg(F.max("month")).scalar()
    next_published_month = lead("month").over(
        Window.partitionBy(*PLAN_KEY).orderBy("month")
    )
    gaps = plan_months.withColumn("following", next_published_month).select(
        *PLAN_KEY,
        add_months("month", 1).alias("first_month"),
        coalesce(add_months("following", -1), latest_month).alias("last_month"),
        isnull("following").alias("ongoing"),
    )
    return gaps.filter("first_month <= last_month").selectExpr(
        *PLAN_KEY,
        "first_month",
        "last_month",
        "int(months_between(last_month, first_month)) + 1 AS month_count",
        "ongoing",
    )


def audit_sample(bundle: Bundle, sample_size: int = 20) -> DataFrame:
    """Deterministically sample up to ``sample_size`` offers per file, with sampling weights."""
    columns = ("file_id", "tin_id", "rate_id", "billing_code", "negotiated_rate")
    offers = materialize(bundle.offers().select(*columns))
    order_by = [sampling_hash("file_id", "tin_id", "rate_id"), "tin_id", "rate_id"]
    sample_df = top_per_key(offers, "file_id", order_by, sample_size, "place")
    files = bundle.plan_files.selectExpr("id AS file_id", "url")
    enriched_df = sample_df.join(offers.groupBy("file_id").count(), "file_id").join(
        files, "file_id"
    )
    return enriched_df.selectExpr(
        *columns, "url", f"count / least(count, {sample_size}) AS weight"
    )
