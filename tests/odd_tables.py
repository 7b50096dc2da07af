"""A small set of all input tables, made up for the tests and deliberately corrupted.

Raw rows are drawn with a fixed seed from pools that mix sound and odd cells. Landed files are
written out one by one, each with the fault it stands for.
"""

from __future__ import annotations

import gzip
import json
from datetime import date, datetime
from itertools import product
from random import Random

from tests import made_up
from tests.made_up import (
    DECEMBER,
    EARLY_MARCH,
    JUNE,
    MONTHLY_RENT_STAT,
    RENT_PER_M2_STAT,
    SNAPSHOT_DATES,
    make_timestamp,
    make_csv_text,
)

_INTEGERS = [
    "",
    None,
    " 2",
    "2 ",
    "2.0",
    "+3",
    "-1",
    "1d",
    "99999999999",
    "٣",
    "7\n",
    "+",
]
_DECIMALS = [
    "",
    None,
    ".",
    "NaN",
    "Infinity",
    "1e999",
    " 2.1",
    "2.1f",
    "0x1p3",
    "2,1,5",
]
_DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-5",
    "2024-01-05 ",
    "2024-01-05T10:00",
    "",
    None,
]
_PRICES = [
    "$1,234.00",
    "-$99.999",
    "$0.00",
    "1.2.3",
    ".5",
    "7.",
    ".",
    "",
    None,
    "$" + "9" * 17,
]
_LICENCES = [
    *(f"HUTB-{number:06}" for number in range(1, 13)),
    "HUTB3",
    "HUTB-000000",
    "HUTB-079999",
    "HUTB-080000",
    "HUTB-4294967295",
    "HUTB-4294967296 HUTB-1",
    "HUTB- 2, HUTB-5",
    "hutb-22",
    "National registration number<br />ESFCTU0001<br /><br />HUTB-000002",
    "ESFCTU0001 ESFCNT0002",
    "ESFCNT0002",
    "Regional registration number<br />HB-0042",
    "regional registration number<br />HB-0042",
    "EXEMPT",
    '<b>"it\'s" & ' + "🏠" * 90,
    " ",
    *["", None] * 6,
]
_REGISTRY_LICENCES = [
    *(f"HUTB-{number:04}" for number in range(11)),
    "HUTB3",
    " HUTB-4",
    "HUTB-80000",
    "",
]
_AREA_NAMES = [
    "PLAÇA VELLA",
    "Pla?a Vella",
    "Pla??a Vella",
    "el Tur.",
    "el Turó",
    "12",
    "",
]
_EDITIONS = [date(2020, 9, 30), date(2025, 9, 30), DECEMBER, date(2025, 12, 31), JUNE]
_QUARTERS = [
    date(year, month, 1) for year in range(2020, 2027) for month in (1, 4, 7, 10)
][:-3]

REGISTRY_HEADER = "N_EXPEDIENT,NOM_BARRI,NUMERO_REGISTRE_GENERALITAT,NUMERO_PLACES,LONGITUD_X,LATITUD_Y"
REGISTRY_LINES = [
    "01-2013-1, Plaça Vella ,not checked,4,9.9,99",
    '01-2013-2,"Sant Pau, ""l\'Espigó""",HUTB-2,4,2.1,41.4',
    "01-2013-3;el Turó; HUTB-3 ;4;2,1;41,4",
    "01-2013-4;el Turó,HUTB4,4;2.3;41.3",
    "01-2013-5,Sant Pau, l'Espigó,, i el Moll,HUTB-5,4,, 41.5",
    "01-2013-6,Sant Pau, l'Espigó,HUTB-6,4,2.31,41.4",
    "01-2013-7;el Turó;HUTB 7;4;2.1;41.4",
    '01-2013-8,5" wide,"HUTB"-8,4,2.1,41.4',
    '01-2013-9,"never closed,HUTB-9,4,2.1,41.4',
    "01-2013-10,cut",
    ",,,,,",
    " \t ",
    "01-2013-11,next\x85line\x0cfeed,HUTB-11,4,2.1,41.4",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(5)
    return {
        "listings": _make_listings(rng),
        "listing_calendar": _make_calendar(rng),
        "licence_registry": _make_registry(rng),
        "rent_stats": _make_rent_stats(rng),
        "tourist_dwellings": _make_dwellings(rng),
        "area_boundaries": _make_boundaries(),
        "snapshot_files": _make_snapshot_files(),
        "neighbourhood_maps": _make_maps(),
        "registry_files": _make_registry_files(),
        "rent_cubes": _make_cubes(),
        "dwelling_sheets": _make_sheets(),
    }


def _sample_with_edge_cases(
    rng: Random, default: object, edge_cases: list
) -> str | None:
    return str(default) if rng.random() < 0.8 else rng.choice(edge_cases)


def _make_listings(rng: Random) -> list[dict]:
    def make_row(listing_id: int | str, day: date, loaded_at: datetime) -> dict:
        return made_up.make_listing(
            listing_id,
            day,
            loaded_at=loaded_at,
            listing_name=rng.choice(["Loft", "", None, "<i>Tom's</i> " + "é☀️" * 30]),
            host_id=_sample_with_edge_cases(
                rng, rng.choice([7, rng.randrange(30)]), _INTEGERS
            ),
            host_since=rng.choice(_DATES),
            neighbourhood_cleansed=_sample_with_edge_cases(
                rng, rng.choice(["Old Town", "Harbour", "Hill"]), ["old town", "", None]
            ),
            latitude=_sample_with_edge_cases(
                rng, round(rng.uniform(41.395, 41.405), 5), _DECIMALS + ["41.45"]
            ),
            longitude=_sample_with_edge_cases(
                rng, round(rng.uniform(2.146, 2.154), 5), _DECIMALS + ["+21e-1"]
            ),
            property_type=rng.choice(["Flat", "flat", "", None]),
            room_type=_sample_with_edge_cases(
                rng, "Entire home/apt", ["Private room", "Entire home", "", None]
            ),
            accommodates=_sample_with_edge_cases(rng, 4, _INTEGERS),
            price=_sample_with_edge_cases(
                rng, rng.choice(["$100.00", "$100.00", "$120.50"]), _PRICES
            ),
            minimum_nights=_sample_with_edge_cases(
                rng, rng.choice([2, 30, 31]), _INTEGERS
            ),
            availability_365=_sample_with_edge_cases(rng, 200, _INTEGERS),
            instant_bookable=rng.choice(["t", "f", "T", "", None]),
            license=rng.choice(_LICENCES),
        )

    ids = [*range(1, 180), 2**63 - 1, 2**63, "x1", "", "-4"]
    rows = []
    for listing_id, day in product(ids, SNAPSHOT_DATES):
        initial_row = make_row(
            listing_id, day, make_timestamp(JUNE if day == EARLY_MARCH else day)
        )
        rows += [initial_row] * rng.choice([0, 1, 1, 1, 1, 3])
        if rng.random() < 0.1:
            rows.append(make_row(listing_id, day, datetime(2026, 7, 8)))
    return rng.sample(rows, len(rows))


def _make_calendar(rng: Random) -> list[dict]:
    nights = ["2026-06-30", "2026-07-01", "2026-07-02", "2026-02-30", "2026-7-3"]
    rows = []
    for listing_id, night, day, hour in product(
        [1, 2, 999, "x"], nights, SNAPSHOT_DATES[3:], (3, 9)
    ):
        row = made_up.make_calendar_day(
            listing_id,
            night,
            day,
            loaded_at=make_timestamp(day, hour),
            available=rng.choice(["t", "f", "T", "", None]),
            minimum_nights=_sample_with_edge_cases(rng, 2, _INTEGERS),
        )
        rows += [row] * rng.randrange(3)
    return rows


def _make_registry(rng: Random) -> list[dict]:
    record_ids = [
        *(f"01-{2018 + n % 9}-{n}" for n in range(24)),
        "01-20180-1",
        "loose",
        " ",
        "",
        None,
    ]
    return [
        made_up.case_file(
            record_id,
            edition,
            rng.choice(_REGISTRY_LICENCES) if edition >= DECEMBER else None,
            codi_barri=rng.choice(["01", "2", "03", "77", "256", "", None, None]),
            nom_barri=rng.choice(_AREA_NAMES),
            numero_places=_sample_with_edge_cases(
                rng, rng.randrange(9), _INTEGERS + ["65536"]
            ),
            longitud_x=_sample_with_edge_cases(
                rng, rng.choice(["2.15", "2,16", "1.9"]), _DECIMALS
            ),
            latitud_y=_sample_with_edge_cases(
                rng, rng.choice(["41.4", "41,5", "414"]), _DECIMALS
            ),
        )
        for record_id, edition in product(record_ids, _EDITIONS)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]


def _make_rent_stats(rng: Random) -> list[dict]:
    territories = ["A1", "A2", "A3", "A4", "A99", "D1", "D2", "D99", None]
    cells = [
        made_up.make_rent_cell(
            territory,
            quarter,
            _sample_with_edge_cases(
                rng, round(rng.uniform(10, 20), 1), _DECIMALS + ["0", "-1"] * 3
            ),
            stat_id=stat_id,
        )
        for territory, quarter, stat_id in product(
            territories, _QUARTERS, (RENT_PER_M2_STAT, MONTHLY_RENT_STAT, "x")
        )
        for _ in range(rng.choice([0, *[1] * 8, 2]))
    ]
    return cells + [
        made_up.make_rent_cell("A1", _QUARTERS[-1], "999", snapshot_date=DECEMBER),
        made_up.make_rent_cell("A1", _QUARTERS[-1], "999", period_type="Any"),
        made_up.make_rent_cell("A1", _QUARTERS[-1], "999", territory_type=None),
        made_up.make_rent_cell("A1", _QUARTERS[-1], "999", period_id="t_Trimestre"),
        made_up.make_rent_cell("A1", _QUARTERS[-1], "999", period_id=None),
    ]


def _make_dwellings(rng: Random) -> list[dict]:
    codes = [
        "0801901",
        "0801901",
        "080190299",
        "0801903",
        "0801999",
        "080191",
        "0810101",
    ]
    periods = [date(2020, 8, 1), date(2022, 2, 1), date(2024, 2, 1), date(2025, 11, 1)]
    return [
        made_up.make_dwellings_row(
            code,
            period,
            _sample_with_edge_cases(rng, rng.randrange(5) * 100, _INTEGERS),
        )
        for code, period in product(codes, periods)
    ]


def _make_boundaries() -> list[dict]:
    west = "(2.14 41.39, 2.1500001 41.39, 2.1520001 41.41, 2.14 41.41, 2.14 41.39)"
    hole = "(2.1470001 41.3970001,2.1490001 41.3970001,2.1480001 41.4030001,2.1470001 41.3970001)"
    east = "( 2.1490001 41.39 , 2.16 41.39 , 2.16 41.4020001 , 2.1490001  41.4020001 )"
    island = "(2.1 41.44, 2.2 41.44, 2.15 41.46, 2.1 41.44)"
    geometries = [
        ("01", f"POLYGON ({west}, {hole})"),
        ("02", f"MULTIPOLYGON( ({east}) ,({island}))"),
        ("77", f"POLYGON({west})"),
        ("3a", f"POLYGON({island})"),
        ("03", "POINT (2.1 41.4)"),
        ("03", "POLYGON ((2.1 41.4, 2.2))"),
        ("04", f"POLYGON ({west}"),
        ("04", f"POLYGON (({west}))"),
        ("04", "POLYGON EMPTY"),
    ]
    areas = [
        made_up.make_boundary(boundary_id, *geometry)
        for boundary_id, geometry in enumerate(geometries)
    ]
    return [*areas, made_up.make_boundary(20, "01", f"POLYGON({west})", "district")]


def _make_snapshot_files() -> list[dict]:
    autumn = date(2026, 9, 20)
    header = ["id", "listing_name", "neighbourhood_cleansed", "price"]
    edge_case_rows = [
        ["1", 'a, "b"\r\nc\\', "Hill", "$5.00"],
        ["2", " ", "", "NULL"],
        ["2", " ", "", "NULL"],
        ["x", "\\N 安静", "Harbour", "\0"],
    ]
    rng = Random(7)
    filler_rows = [
        [str(n), rng.randbytes(60).hex(), "Hill", "$9.00"] for n in range(1000, 2000)
    ]
    large_gzip = gzip.compress(
        make_csv_text(header, *filler_rows, *edge_case_rows).encode()
    )
    calendar_header = ["calendar_date", "listing_id", "available"]
    contents = [
        (autumn, make_csv_text(header, *edge_case_rows)),
        (
            autumn,
            make_csv_text(
                ["estimated_revenue_l365d", "id", "ID"], ["9", "3", "4"], ending="\r\n"
            ),
        ),
        (autumn, large_gzip),
        (JUNE, "\N{BYTE ORDER MARK}id,price\n1,$7.00"),
        (DECEMBER, make_csv_text(header)),
        (EARLY_MARCH, large_gzip[:-20]),
        (EARLY_MARCH, b"not gzip"),
        (EARLY_MARCH, gzip.compress(b"id,listing_name\n1,\xff\n")),
        (
            JUNE,
            make_csv_text(
                calendar_header, ["2026-07-01", "1", ""], ["2026-07-02", "1", "t"]
            ),
            "calendar",
        ),
        (JUNE, make_csv_text(["id"], ["1"]), "reviews"),
    ]
    return [
        made_up.make_snapshot_file(file_id, *content)
        for file_id, content in enumerate(contents)
    ]


def _make_maps() -> list[dict]:
    ring = [[2.0, 41.123456789012345], [2.1, 41.4], [2, 1e-7]]
    geometry = {"type": "Polygon", "coordinates": [ring]}
    named_feature = {
        "properties": {"neighbourhood": 'Plaça "A"', "neighbourhood_group": None}
    }
    features = [named_feature | {"geometry": geometry}] * 2 + [
        {"properties": None, "geometry": None},
        {},
    ]
    texts = [
        json.dumps({"features": features}, indent=1),
        '{"features": []}',
        '{"features": {}}',
    ]
    texts += ['[{"features": [{}]}]', '{"features": [{}]} and more']
    return [
        {"snapshot_date": day, "geojson": text}
        for day, text in zip(SNAPSHOT_DATES, texts)
    ]


def _make_registry_files() -> list[dict]:
    base_csv = "\n".join([REGISTRY_HEADER, "", *REGISTRY_LINES])
    contents = [
        base_csv,
        base_csv.replace("\n", "\r\n").encode("latin-1"),
        made_up.zipped(
            base_csv.replace("\n", "\r").encode("utf-8-sig"), b"SECOND\nmember"
        ),
        b"PK but no archive",
        made_up.zipped(),
        "",
        REGISTRY_HEADER,
        f"{REGISTRY_HEADER}{REGISTRY_LINES[1]}\n{REGISTRY_LINES[2]}",
        f"{REGISTRY_HEADER}{REGISTRY_LINES[4]}",
        "N_EXPEDIENT;BARRI;DISTRICTE;NEW\n1;a, b;c;d\n2;a;b;c;d\n3,a,b,c",
        "N_EXPEDIENT,LONGITUD_X -LATITUD_Y\n1,2.1,41.4\n2,2.1\n3,2.1\n4,2.1,41.4",
        "N_EXPEDIENT,LONGITUD_X -LATITUD_Y\n2,2.1\n1,2.1,41.4",
        "N_EXPEDIENT,LONGITUD_X,LATITUD_Y\n"
        + "1,HUTB-1,4,2.1,41.4\n" * 251
        + "2,2.1,41.4\n" * 300,
        "N_EXPEDIENT\n1,2,3",
        "N_EXPEDIENT,LONGITUD_X -LATITUD_Y \n1,2.1,41.4",
    ]
    names = ["2025_4T.zip", "current.csv", "2021_5T.csv", "2019_1T"]
    return [
        made_up.make_registry_file(file_id, content, names[file_id % len(names)])
        for file_id, content in enumerate(contents)
    ]


def _make_cubes() -> list[dict]:
    quarter = "t_Trimestre_2026-01-01T00:00:00Z"
    periods = [
        {"id": "y", "type": "Any", "values": [{"id": quarter, "type": "Trimestre"}]}
    ]
    nested_node = {"id": "A2", "type": "Barri", "label": 'with "value": 1 [inside'}
    for _ in range(120):
        nested_node = {"values": [nested_node]}
    territories = [
        {
            "id": "A1",
            "type": "first",
            "values": [{"id": "A1", "type": "child", "values": None}],
        },
        {"id": None, "values": [{"id": "A3", "label": "early"}, nested_node]},
        {"id": "A3", "type": "Barri"},
    ]
    cells = [
        {"dim0": quarter, "dim1": territory, "value": value}
        for territory, value in [
            ("A2", 12.0),
            ("A3", 12),
            ("A3", "n/a"),
            ("a3", None),
            (None, ""),
        ]
    ]
    valid_payload = made_up.make_cube_payload(
        periods, territories, [*cells, {"dim1": "A1"}]
    )
    invalid_payloads = [
        valid_payload[:-9],
        valid_payload + "}",
        f"[{valid_payload}]",
        "null",
        "",
        '{"error": "too many requests"}',
        '{"dims": null, "values": []}',
        '{"dims": [], "values": "[]"}',
        '{"dims": [{"id": "dim0"}], "values": []}',
        '{"dims": [1, 2], "values": []}',
        valid_payload.replace('"id": "dim0"', '"id": "DIM0"'),
        valid_payload.replace('"dims"', '"Dims"'),
        made_up.make_cube_payload(
            [], [], [*cells[:4], {"dim0": 1, "dim1": 2, "Value": 3}]
        ),
        made_up.make_cube_payload([], [], [None]),
        made_up.make_cube_payload([], [], [json.dumps(cells[0])]),
    ]
    return [
        made_up.make_cube(1, valid_payload.replace("12.0", "1.50")),
        made_up.make_cube(2, valid_payload.replace("12.0", "1.60E1")),
        made_up.make_cube(3, valid_payload, fetched_at=make_timestamp(JUNE, 1)),
        made_up.make_cube(4, valid_payload, "y", make_timestamp(DECEMBER, 23)),
        made_up.make_cube(5, made_up.make_cube_payload([], [], []), "x"),
        *(
            made_up.make_cube(n, text, MONTHLY_RENT_STAT, make_timestamp(JUNE, 9))
            for n, text in enumerate(invalid_payloads, 10)
        ),
    ]


def _make_sheets() -> list[dict]:
    base_csv = make_csv_text(
        [" CUDIS ", "Vivienda Turistica", "MUN", "A  Note"],
        ["0801901", "12.0", "08019", 'a, "b"'],
        ["", "1", "2", "a footnote\nover two lines"],
        ["Source:\r\nthe office"],
        [" ", ""],
        ending="\r\n",
    )
    return [
        made_up.make_sheet(1, base_csv + '\r\n"",x\r\n'),
        made_up.make_sheet(2, "mun,codigo\n08019,0801902,surplus", "t_NOV2026.csv"),
        made_up.make_sheet(3, "codigo", "t_FEB2022.csv"),
        made_up.make_sheet(4, base_csv, "t_ago2020.csv"),
        made_up.make_sheet(5, base_csv, "t_AGO2020.csv.bak"),
    ]
