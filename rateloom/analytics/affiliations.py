"""Provider affiliation graphs: TINs linked by shared NPIs, and NPIs linked by a TIN or site."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    substring,
    upper,
    when,
)

from rateloom.functions.npi import has_ten_digits
from rateloom.model.bundle import Bundle, join_by_id
from rateloom.model.providers import current_records, listed_npis
from rateloom.operators.dedupe import mode_per_key
from rateloom.operators.graph import connected_components, nearest_sources
from rateloom.operators.joins import lookup_join
from rateloom.sources.scratch import materialize


def health_systems(bundle: Bundle) -> DataFrame:
    """Assign each TIN to a health system: a connected component of TINs that share providers."""
    tins = bundle.tins.selectExpr("id AS tin_id", "bigint(NULL) AS npi")
    members = materialize(_affiliations(bundle).unionByName(tins))
    systems = connected_components(members, "tin_id", "npi").toDF("tin_id", "system_id")
    systems = materialize(systems)
    system_sizes = (
        lookup_join(members, systems, "tin_id")
        .groupBy("system_id")
        .agg(
            count_if(isnull("npi")).alias("tin_count"),
            count_distinct("npi").alias("npi_count"),
        )
    )
    return lookup_join(systems, system_sizes, "system_id").select(
        "tin_id", *system_sizes.columns
    )


def expand_npi_list(bundle: Bundle, npi_list: DataFrame) -> DataFrame:
    """Expand the seed NPIs transitively via shared TINs, with the distance to the nearest seed."""
    seed_npis = listed_npis(npi_list).filter(has_ten_digits("npi"))
    reachable_npis = nearest_sources(_affiliations(bundle), seed_npis, "npi", "tin_id")
    return reachable_npis.withColumnRenamed("source", "nearest_listed_npi")


def facility_clusters(facilities: DataFrame) -> DataFrame:
    """Cluster NPIs into connected components by shared phone number or address."""
    phone = regexp_replace("phone", "[^0-9]", "")
    street = upper(regexp_replace("address", "[^A-Za-z0-9]", ""))
    site_keys = array(
        when(length(phone) == 10, phone),
        when(street != "", concat(street, lit("|"), substring("postal_code", 1, 5))),
    )
    records = materialize(
        current_records(facilities).select(
            "npi", "facility_name", site_keys.alias("site_keys")
        )
    )
    sites = records.select("npi", explode("site_keys").alias("site"))
    clusters = connected_components(sites, "npi", "site").toDF("npi", "cluster_npi")
    members = materialize(records.drop("site_keys").join(clusters, "npi"))
    sizes = members.groupBy("cluster_npi").agg(count("*").alias("cluster_size"))
    names = mode_per_key(members, "cluster_npi", "facility_name").toDF(
        "cluster_npi", "cluster_name"
    )
    cluster_details = sizes.join(names, "cluster_npi", "left")
    return lookup_join(members, cluster_details, "cluster_npi").select(
        "npi", *cluster_details.columns
    )


def _affiliations(bundle: Bundle) -> DataFrame:
    """Return TIN-NPI pairs for the loaded TINs, keeping only ten-digit NPIs.

    Placeholder NPIs such as 0 would otherwise link unrelated TINs.
    """
    valid_tin_npis = bundle.tin_npis().filter(has_ten_digits("npi"))
    return join_by_id(valid_tin_npis, bundle.tins, "tin_id", "left_semi")
