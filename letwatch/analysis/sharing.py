"""Analyses of licence numbers shared by multiple listings. A licence covers only one dwelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.functions.geo import great_circle_m
from letwatch.operators.components import connected_components
from letwatch.operators.licences import is_impossible_number
from letwatch.operators.listings import is_entire_home
from letwatch.operators.lookups import TableSize, with_group_size, join_lookup
from letwatch.operators.proximity import with_clusters
from letwatch.session import materialize
from letwatch.settings import Rules

# Licence sharing patterns in priority order; the first match applies.
PATTERNS = (
    "nonexistent",
    "copied",
    "several_flats",
    "possible_duplicate",
    "rooms_of_one_flat",
    "other",
)


def shared_licence_groups(declarations: DataFrame, rules: Rules) -> DataFrame:
    """Classify each licence number declared by multiple listings in a single snapshot.

    `spread_m` is the diagonal of the listings' bounding box, which avoids pairwise distances.
    """
    hosts = F.col("hosts")
    homes = F.col("entire_homes")
    spread = F.col("spread_m")
    is_same_site = spread <= rules.same_site_m
    conditions = (
        is_impossible_number(rules),
        (hosts > 1) & (spread > rules.far_apart_m),
        (hosts == 1) & is_same_site & (homes >= 2),
        (hosts > 1) & is_same_site,
        homes <= 1,
        F.lit(True),
    )
    bbox_diagonal = great_circle_m(
        F.min("longitude"), F.min("latitude"), F.max("longitude"), F.max("latitude")
    )
    return (
        declarations.filter(F.col("licence_number").isNotNull())
        .groupBy("licence_number")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("host_id").alias("hosts"),
            F.count_if(is_entire_home()).alias("entire_homes"),
            bbox_diagonal.alias("spread_m"),
        )
        .filter(F.col("listings") > 1)
        .withColumn("pattern", F.coalesce(*map(F.when, conditions, PATTERNS)))
    )


def shared_licence_patterns(groups: DataFrame) -> DataFrame:
    """Count shared licences and their listings for each observed pattern."""
    pattern_no = F.array_position(F.lit(list(PATTERNS)), F.col("pattern")).cast("int")
    return groups.groupBy(pattern_no.alias("pattern_no"), "pattern").agg(
        F.count("*").alias("licences"), F.sum("listings").alias("listings")
    )


def host_licence_networks(verified: DataFrame) -> DataFrame:
    """Return one row per host with a registered licence number, with its network id and size.

    A network is a connected component of hosts linked by shared licence numbers.
    """
    declarations = _filter_registered(verified).select(
        "listing_id", "host_id", "licence_number"
    )
    declarations = materialize(declarations.dropna().distinct(), "claims")

    # Linking each host to the licence's lowest host id gives the same connected components as
    # linking all pairs.
    min_hosts = (
        declarations.groupBy("licence_number")
        .agg(F.min("host_id").alias("b"), F.max("host_id").alias("highest"))
        .filter(F.col("b") < F.col("highest"))
    )
    edges = join_lookup(
        declarations, min_hosts, ["licence_number"], spread_by="listing_id"
    )
    components = connected_components(edges.withColumnRenamed("host_id", "a"))

    members = join_lookup(
        declarations,
        components.withColumnRenamed("node", "host_id"),
        ["host_id"],
        spread_by="listing_id",
        size=TableSize.of(components),
    ).withColumn("component", F.coalesce("component", "host_id"))
    networks = members.groupBy("component").agg(
        F.min("host_id").alias("network_id"),
        F.count_distinct("host_id").alias("network_hosts"),
        F.count_distinct("licence_number").alias("network_licences"),
        F.count_distinct("listing_id").alias("network_listings"),
    )
    hosts = members.select("host_id", "component").distinct()
    return join_lookup(hosts, networks, ["component"], spread_by="host_id").drop(
        "component"
    )


def shared_licence_sites(verified: DataFrame, rules: Rules) -> DataFrame:
    """Cluster each registered licence's geolocated listings into sites, one row per listing.

    `verified` is a single snapshot with coordinates. A site is a connected component of listings
    close enough to be in one building. A licence with multiple sites is being used for multiple
    dwellings.
    """
    geolocated = _filter_registered(verified).dropna(subset=["longitude", "latitude"])
    clustered = with_clusters(
        geolocated, "listing_id", "licence_number", rules.same_site_m
    )
    site_key = ["licence_number", "cluster"]
    sites = clustered.groupBy(*site_key).agg(
        F.min("listing_id").alias("site_id"), F.count("*").alias("site_listings")
    )
    sites = materialize(sites, "sites")
    return join_lookup(
        clustered,
        with_group_size(
            sites, ["licence_number"], "licence_sites", spread_by="cluster"
        ),
        site_key,
        spread_by="listing_id",
    ).select(
        "listing_id", "licence_number", "site_id", "site_listings", "licence_sites"
    )


def _filter_registered(verified: DataFrame) -> DataFrame:
    """Keep listings with a registered licence number.

    Number 0 is a placeholder, so it is excluded even if it appears in the registry.
    """
    return verified.filter(F.col("in_registry") & (F.col("licence_number") != 0))
