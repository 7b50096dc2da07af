"""Builders of input rows and files. All names, numbers and licences are made up for the tests."""

from __future__ import annotations

import csv
import gzip
import io
import json
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, time

from letwatch.settings import DEFAULTS

SEPTEMBER = date(2025, 9, 14)
DECEMBER = date(2025, 12, 14)
EARLY_MARCH = date(2026, 3, 2)
MARCH = date(2026, 3, 21)
JUNE = date(2026, 6, 24)
SNAPSHOT_DATES = (SEPTEMBER, DECEMBER, EARLY_MARCH, MARCH, JUNE)

MONTHLY_RENT_STAT = DEFAULTS.city.monthly_rent_stat
RENT_PER_M2_STAT = DEFAULTS.city.rent_per_m2_stat


def make_area(code: int, district: int, neighbourhood: str, official_name: str) -> dict:
    return {
        "area_id": f"A{code}",
        "area_code": code,
        "area_label": f"Area {code}",
        "neighbourhood": neighbourhood,
        "official_name": official_name,
        "district_id": f"D{district}",
        "district_code": district,
        "district_label": f"District {district}",
    }


AREA_MAPPING_ROWS = [
    make_area(1, 1, "Old Town", "Plaça Vella"),
    make_area(2, 1, "Harbour", "Sant Pau, l'Espigó"),
    make_area(3, 2, "Hill", "el Turó"),
    make_area(4, 3, "Fields", "els Camps"),
]


def make_timestamp(day: date, hour: int = 3) -> datetime:
    return datetime.combine(day, time(hour))


def _make_raw_row(day: date, **fields: object) -> dict:
    return {"snapshot_date": day, "loaded_at": make_timestamp(day)} | fields


def make_listing(
    listing_id: int | str, day: date = SEPTEMBER, **overrides: object
) -> dict:
    defaults = {
        "host_id": "7",
        "neighbourhood_cleansed": "Old Town",
        "latitude": "41.4",
        "longitude": "2.15",
        "property_type": "Flat",
        "room_type": "Entire home/apt",
        "price": "$100.00",
        "minimum_nights": "2",
        "availability_365": "200",
    }
    return _make_raw_row(day, id=str(listing_id), **defaults | overrides)


def make_calendar_day(
    listing_id: int | str, night: str, day: date = SEPTEMBER, **overrides: object
) -> dict:
    return _make_raw_row(
        day,
        listing_id=str(listing_id),
        calendar_date=night,
        **{"available": "t"} | overrides,
    )


def case_file(
    name: str | None, edition: date, licence: str | None, **overrides: object
) -> dict:
    defaults = {
        "codi_barri": "01",
        "numero_places": "4",
        "longitud_x": "2.15",
        "latitud_y": "41.4",
    }
    return _make_raw_row(
        edition,
        n_expedient=name,
        numero_registre_generalitat=licence,
        **defaults | overrides,
    )


def make_rent_cell(
    territory: str | None, quarter: date, value: str | None, **overrides: object
) -> dict:
    defaults = {
        "stat_id": RENT_PER_M2_STAT,
        "period_id": f"t_Trimestre_{quarter}T00:00:00Z",
        "period_type": "Trimestre",
        "territory_type": (
            "Districte" if territory and territory.startswith("D") else "Barri"
        ),
    }
    return _make_raw_row(
        JUNE, territory_id=territory, cell_value=value, **defaults | overrides
    )


def make_dwellings_row(
    census_district: str, period: date, count: str | None, **overrides: object
) -> dict:
    defaults = {
        "mun": census_district[:5],
        "plazas": "40",
        "porcentaje_vivienda_turistica": "1.5",
    }
    return _make_raw_row(
        period, codigo=census_district, vivienda_turistica=count, **defaults | overrides
    )


def make_csv_text(*records: Sequence[str], ending: str = "\n") -> str:
    lines = []
    for record in records:
        line = io.StringIO()
        csv.writer(line).writerow(record)
        lines.append(line.getvalue().removesuffix("\r\n") + ending)
    return "".join(lines)


def make_snapshot_file(
    file_id: int, day: date, content: str | bytes, kind: str = "listings"
) -> dict:
    """Build a snapshot file row. Text content is gzipped; bytes are stored unchanged."""
    return {
        "file_id": file_id,
        "file_name": f"{kind}.csv.gz",
        "file_kind": kind,
        "snapshot_date": day,
        "file_bytes": (
            gzip.compress(content.encode()) if isinstance(content, str) else content
        ),
    }


def zipped(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, content in enumerate(members):
            archive.writestr(f"member{index}.csv", content)
    return buffer.getvalue()


def make_registry_file(
    file_id: int, content: str | bytes, name: str = "2025_2T_registry.csv"
) -> dict:
    return {
        "file_id": file_id,
        "file_name": name,
        "last_modified": datetime(2026, 5, 21, 23, 30),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def make_cube_payload(periods: list, territories: list, cells: list) -> str:
    dims = [{"id": "dim0", "values": periods}, {"id": "dim1", "values": territories}]
    return json.dumps({"dims": dims, "values": cells})


def make_cube(
    cube_id: int,
    payload: str,
    stat_id: str = RENT_PER_M2_STAT,
    fetched_at: datetime = make_timestamp(JUNE),
) -> dict:
    return {
        "cube_id": cube_id,
        "stat_id": stat_id,
        "fetched_at": fetched_at,
        "payload": payload,
    }


def make_sheet(file_id: int, text: str, name: str = "dwellings_AGO2020.csv") -> dict:
    return {"file_id": file_id, "file_name": name, "sheet_text": text}


def make_boundary(boundary_id: int, code: str, wkt: str, layer: str = "area") -> dict:
    return {
        "boundary_id": boundary_id,
        "layer": layer,
        "official_code": code,
        "geometria_wgs84": wkt,
    }
