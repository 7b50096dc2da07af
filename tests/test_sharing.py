"""Tests that host networks and listing sites match a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

from letwatch.operators.components import connected_components
from letwatch.operators.proximity import with_clusters
from letwatch.queries import licences
from letwatch.session import summary_frame
from tests import by_hand
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_records

DEGREES_PER_METRE = math.degrees(1 / 6_371_008.8)


def get_registered_checks(data_dir: str) -> list[dict]:
    checks = fetch_sql_records("listing_licence_checks", data_dir)
    return [
        check
        for check in checks
        if check["in_registry"] and check["licence_number"] != 0
    ]


def brute_force_sites(points: list[dict]) -> dict[int, set[int]]:
    nearby_pairs = (
        (left["listing_id"], right["listing_id"])
        for left, right in combinations(points, 2)
        if left["licence_number"] == right["licence_number"]
        and by_hand.distance_m(left, right) <= 350
    )
    return by_hand.groups((point["listing_id"] for point in points), nearby_pairs)


def partition(members_and_labels: list[tuple]) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in members_and_labels:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def test_host_networks_match_brute_force(spark, data_dir):
    claims = [
        check
        for check in get_registered_checks(data_dir)
        if check["host_id"] is not None
    ]
    hosts_by_licence = defaultdict(set)
    for claim in claims:
        hosts_by_licence[claim["licence_number"]].add(claim["host_id"])
    edges = (
        pair for hosts in hosts_by_licence.values() for pair in combinations(hosts, 2)
    )
    expected = []
    for host, network in by_hand.groups(
        (claim["host_id"] for claim in claims), edges
    ).items():
        network_claims = [claim for claim in claims if claim["host_id"] in network]
        counts = (
            len({claim[key] for claim in network_claims})
            for key in ("licence_number", "listing_id")
        )
        expected.append((host, min(network), len(network), *counts))
    assert_same_rows(licences.host_licence_networks(spark, data_dir), expected)


def test_licence_sites_match_brute_force(spark, data_dir):
    facts = fetch_sql_records("latest_snapshot", data_dir)
    latest_facts = {(fact["listing_id"], fact["snapshot_date"]): fact for fact in facts}
    joined = (
        check | latest_facts[key]
        for check in get_registered_checks(data_dir)
        if (key := (check["listing_id"], check["snapshot_date"])) in latest_facts
    )
    points = [
        point for point in joined if None not in (point["longitude"], point["latitude"])
    ]
    site_by_listing = brute_force_sites(points)
    expected = []
    for point in points:
        site, licence_number = (
            site_by_listing[point["listing_id"]],
            point["licence_number"],
        )
        site_ids = {
            min(site_by_listing[p["listing_id"]])
            for p in points
            if p["licence_number"] == licence_number
        }
        expected.append(
            (point["listing_id"], licence_number, min(site), len(site), len(site_ids))
        )
    assert_same_rows(licences.shared_licence_sites(spark, data_dir), expected)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = Random(1)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(2**63 - 1, leaf) for leaf in range(1_000, 1_300)] * 2
    random_edges = [
        (-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + [(5_000, 5_000)]
    components_df = connected_components(
        summary_frame(spark, edges, "a bigint, b bigint")
    )
    expected = by_hand.groups({node for edge in edges for node in edge}, edges).values()
    assert partition(collect_sorted_rows(components_df)) == {
        frozenset(group) for group in expected if len(group) > 1
    }


def test_clusters_are_exact_for_radius_boundary_dense_points_and_antimeridian(spark):
    rng = Random(2)

    def make_point(
        group: int, east_m: float, north_m: float, origin=(2.0, 0.0)
    ) -> tuple:
        return (
            group,
            origin[0] + east_m * DEGREES_PER_METRE,
            origin[1] + north_m * DEGREES_PER_METRE,
        )

    def make_parallel_diagonals(group: int, gap_m: float) -> list[tuple]:
        shifts = (0, gap_m / math.sqrt(2))
        return [
            make_point(group, offset + s, offset - s)
            for offset in range(0, 300, 6)
            for s in shifts
        ]

    positions = [
        *(
            make_point(1, rng.uniform(0, 6_000), rng.uniform(0, 6_000))
            for _ in range(300)
        ),
        *make_parallel_diagonals(2, gap_m=350.002),
        *make_parallel_diagonals(3, gap_m=349.998),
        *[make_point(4, 0, 0)] * 300,
        *[
            (5, 179.999, 10.0),
            (5, -179.999, 10.0),
            (5, 0.0, 89.999),
            (5, 180.0, 89.999),
        ],
    ]
    columns = ("listing_id", "licence_number", "longitude", "latitude")
    rows = [
        (n, *position)
        for n, position in enumerate(rng.sample(positions, len(positions)))
    ]
    points_df = summary_frame(
        spark, rows, "{} long, {} long, {} double, {} double".format(*columns)
    )
    clustered_df = with_clusters(points_df, "listing_id", "licence_number", 350.0)
    expected = brute_force_sites([dict(zip(columns, row)) for row in rows]).values()
    assert partition(collect_sorted_rows(clustered_df, "listing_id", "cluster")) == set(
        map(frozenset, expected)
    )
