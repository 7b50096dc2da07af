"""Tests for boundary geometries, point-in-polygon matching and exported GeoJSON layers."""

from __future__ import annotations

import html
import json
from pathlib import Path

from letwatch.queries import maps
from tests import by_hand
from tests.made_up import JUNE, make_listing, make_boundary
from tests.support import assert_same_rows, read_table, fetch_sql_records, write_tables


def read_boundaries(data_dir: str) -> dict[int, dict]:
    return {
        row["boundary_id"]: {
            "layer": row["layer"],
            "code": (
                int(row["official_code"]) if row["official_code"].isdigit() else None
            ),
            "geometry": by_hand.wkt_to_geojson(row["geometria_wgs84"]),
        }
        for row in read_table(data_dir, "area_boundaries")
    }


def read_features_by_folder(root: Path) -> list[tuple[str, str]]:
    return sorted(
        (file.parent.name, line)
        for file in root.glob("*.geojsonl/*/part-*")
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    )


def test_boundary_geojson_preserves_vertices_and_keeps_invalid_wkt_rows(
    spark, data_dir
):
    expected = read_boundaries(data_dir)
    actual = maps.boundary_geojson(spark, data_dir).collect()
    assert sorted(row.boundary_id for row in actual) == sorted(expected)
    for row in actual:
        layer, code, geometry = expected[row.boundary_id].values()
        assert (row.layer, row.code) == (layer, code)
        if geometry is None:
            assert row[3:] == (None,) * 5
            continue
        polygons = by_hand.get_polygons(geometry)
        rings = [ring for polygon in polygons for ring in polygon]
        assert (row.geometry_type, json.loads(row.geometry_geojson)) == (
            geometry["type"],
            geometry,
        )
        assert row[5:] == (len(polygons), len(rings), sum(map(len, rings)))


def test_boundary_check_matches_brute_force_point_in_polygon(spark, data_dir):
    area_id_by_code = {
        row["area_code"]: row["area_id"] for row in read_table(data_dir, "area_mapping")
    }
    facts = fetch_sql_records("listing_facts", data_dir)
    points = [(fact["longitude"], fact["latitude"]) for fact in facts]
    containment_masks = [
        (
            area_id_by_code[boundary["code"]],
            by_hand.contains(boundary["geometry"], points),
        )
        for boundary in read_boundaries(data_dir).values()
        if boundary["layer"] == "area"
        and boundary["code"] in area_id_by_code
        and boundary["geometry"]
    ]
    expected = []
    for index, fact in enumerate(facts):
        matched_area = min(
            (area for area, mask in containment_masks if mask[index]), default=None
        )
        fact_values = (fact["listing_id"], fact["snapshot_date"], fact["area_id"])
        expected.append(
            (
                *fact_values,
                matched_area,
                matched_area and matched_area == fact["area_id"],
            )
        )
    assert_same_rows(maps.listing_boundary_check(spark, data_dir), expected)


def test_unmapped_name_suggestion_is_area_containing_most_listings(spark, tmp_path):
    squares = [
        make_boundary(n, f"0{n}", f"POLYGON(({n} 41, {n + 1} 41, {n + 1} 42, {n} 42))")
        for n in (1, 2)
    ]
    longitudes = {
        "Port": ["2.5", "2.6", "2.7", "1.5", "9", "9", "9", "9"],
        "Border": ["2.5", "1.5"],
        "Nowhere": ["9", None],
        "Hill": ["1.5"],
        "": ["1.5"],
        None: ["1.5"],
    }
    locations = ((name, x) for name in longitudes for x in longitudes[name])
    rows = [
        make_listing(n, neighbourhood_cleansed=loc[0], longitude=loc[1])
        for n, loc in enumerate(locations)
    ]
    input_dir = write_tables(tmp_path, listings=rows * 2, area_boundaries=squares)
    assert_same_rows(
        maps.unmapped_name_suggestions(spark, input_dir),
        [("Port", 8, "A2", 0.75), ("Border", 2, "A1", 0.5), ("Nowhere", 2, None, None)],
    )


def test_exported_features_include_formatted_properties(spark, data_dir, tmp_path):
    def format_number(number, unit: str = "") -> str:
        return "—" if number is None else f"{round(number):,}{unit}"

    labels = {
        row["listing_id"]: row["licence_label"]
        for row in fetch_sql_records("licence_labels", data_dir)
        if row["snapshot_date"] == JUNE
    }
    details = {
        row["listing_id"]: row
        for row in fetch_sql_records("listing_map_detail", data_dir)
    }
    exported = maps.licence_map_export(spark, data_dir, target=str(tmp_path)).collect()
    assert sorted(row.listing_id for row in exported) == sorted(details)
    for row in exported:
        detail = details[row.listing_id]
        licence_properties = {
            "in_registry_text": "sí" if detail["in_registry"] else "no",
            "registered_places_text": format_number(detail["registered_places"]),
            "distance_text": format_number(detail["distance_m"], " m"),
            "sharing_listings_text": format_number(detail["sharing_listings"]),
            "sharing_hosts_text": format_number(detail["sharing_hosts"]),
        }
        if detail["licence_number"] is None:
            licence_properties = dict.fromkeys(licence_properties, "—")
        properties = licence_properties | {
            **{
                key: detail[key]
                for key in ("listing_id", "category", "area_label", "room_type")
            },
            "title": html.escape(detail["listing_name"] or str(row.listing_id))[:60],
            "price_text": format_number(detail["price"], " $"),
            "minimum_nights_text": format_number(detail["minimum_nights"]),
            "accommodates_text": format_number(detail["accommodates"]),
            "host_listings_text": format_number(detail["host_listings"]),
            "licence_label": labels[row.listing_id],
        }
        assert row.asDict() == properties | {"feature": row.feature}
        assert json.loads(row.feature) == {
            "type": "Feature",
            "geometry": {
                "type": "Point",
                "coordinates": [detail["longitude"], detail["latitude"]],
            },
            "properties": properties,
        }
    expected_features = sorted(
        (f"category={row.category}", row.feature) for row in exported
    )
    assert read_features_by_folder(tmp_path) == expected_features


def test_reexport_removes_stale_layers(spark, tmp_path):
    target = tmp_path / "maps"
    for nights in ("2", "40"):
        input_dir = write_tables(
            tmp_path / nights, listings=[make_listing(1, JUNE, minimum_nights=nights)]
        )
        maps.licence_map_export(spark, input_dir, target=str(target))
    assert [folder for folder, _ in read_features_by_folder(target)] == [
        "category=seasonal"
    ]
