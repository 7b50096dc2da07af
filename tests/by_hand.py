"""Reference file parsers and brute-force geometry used to verify the Spark jobs."""

from __future__ import annotations

import calendar
import csv
import gzip
import io
import json
import math
import re
import statistics
import zipfile
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np

LICENCE = "NUMERO_REGISTRE_GENERALITAT"
POSITION = ["LONGITUD_X", "LATITUD_Y"]
# Column names used in early registry snapshots, and the city's bounding box in degrees.
LEGACY_COLUMN_NAMES = {"DISTRICTE": "NOM_DISTRICTE", "BARRI": "NOM_BARRI"}
COORDINATE_BOUNDS = {"LONGITUD_X": (2.0, 2.3), "LATITUD_Y": (41.3, 41.5)}


def parse_csv_records(text: str, delimiter: str = ",") -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if row
    ]


def parse_gzip_records(data: bytes) -> list[list[str]] | None:
    """Return the header and records of a gzip CSV file, or None if it is unreadable."""
    try:
        return parse_csv_records(gzip.decompress(data).decode("utf-8-sig"))
    except (OSError, EOFError, UnicodeDecodeError):
        return None


def parse_sheet_period(file_name: str) -> date | None:
    match = re.fullmatch(r".*_(FEB|MAY|AGO|NOV)([0-9]{4})\.csv", file_name)
    months = {"FEB": 2, "MAY": 5, "AGO": 8, "NOV": 11}
    return date(int(match[2]), months[match[1]], 1) if match else None


def parse_sheet_rows(text: str) -> list[dict]:
    raw_header, *records = parse_csv_records(text)
    normalized_names = (name.strip().lower().replace(" ", "_") for name in raw_header)
    names = ["codigo" if name == "cudis" else name for name in normalized_names]
    return [dict(zip(names, record)) for record in records if record[0]]


def parse_json_object(text: str, **options: object) -> dict | None:
    try:
        parsed = json.loads(text, **options)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def classify_cube(payload: str) -> str:
    match parse_json_object(payload):
        case None:
            return "not_json"
        case {"dims": [{"id": "dim0"}, {"id": "dim1"}, *_], "values": list(cells)}:
            key_sets = [
                set(cell) if isinstance(cell, dict) else set() for cell in cells[:5]
            ]
            return (
                "ok"
                if all(keys >= {"dim0", "dim1", "value"} for keys in key_sets)
                else "bad_cell"
            )
        case {"dims": [_, _, *_], "values": list()}:
            return "wrong_dim_ids"
        case {"dims": _, "values": list()}:
            return "too_few_dims"
    return "missing_keys"


def flatten_dimension_tree(dimension: dict) -> dict[str, tuple]:
    """Map each node id to its type, label and depth, keeping the last node for duplicate ids."""
    visited = []
    stack = [(node, 1) for node in dimension.get("values") or []]
    while stack:
        node, depth = stack.pop(0)
        visited.append((node.get("id"), (node.get("type"), node.get("label"), depth)))
        stack[:0] = [(child, depth + 1) for child in node.get("values") or []]
    return {
        node_id: attributes for node_id, attributes in visited if node_id is not None
    }


def parse_cube_rows(payload: str) -> list[dict]:
    document = parse_json_object(payload, parse_float=str, parse_int=str)
    periods, territories = map(flatten_dimension_tree, document["dims"][:2])
    unknown = (None, None)
    return [
        {
            "period_id": cell.get("dim0"),
            "period_type": periods.get(cell.get("dim0"), unknown)[0],
            "territory_id": cell.get("dim1"),
            "territory_type": territories.get(cell.get("dim1"), unknown)[0],
            "territory_label": territories.get(cell.get("dim1"), unknown)[1],
            "cell_value": cell.get("value"),
        }
        for cell in document["values"]
    ]


@dataclass
class RegistryFile:
    """Reference parser for one row of the `registry_files` table."""

    file_id: int
    file_name: str
    last_modified: object
    file_bytes: bytes

    def __post_init__(self) -> None:
        self.zipped = self.file_bytes.startswith(b"PK")
        content = self._first_member() if self.zipped else self.file_bytes
        self.readable = content is not None
        content = content or b""
        is_utf8 = content.decode(errors="ignore").encode() == content
        self.encoding = "utf-8" if is_utf8 else "latin-1"
        text = content.decode(self.encoding).removeprefix("\N{BYTE ORDER MARK}")
        self.lines = [line for line in re.split("[\r\n]", text) if line.strip()]

        first_line = self.lines[0] if self.lines else ""
        self.delimiter = ";" if first_line.count(";") > first_line.count(",") else ","
        missing_newline = re.search(
            f"(?:^|{self.delimiter})LATITUD_Y(?=[^{self.delimiter}])", first_line
        )
        header_end = missing_newline.end() if missing_newline else len(first_line)
        self.glued = bool(missing_newline)
        numbered_lines = enumerate([first_line[header_end:], *self.lines[1:]], 1)
        self.data_lines = {line_no: line for line_no, line in numbered_lines if line}
        field_counts = [len(self._cells(line)) for line in self.data_lines.values()][
            :500
        ]
        self.usual_width = statistics.mode(field_counts) if field_counts else None
        self.header = (
            self._mended(self._cells(first_line[:header_end])) if first_line else []
        )

    @property
    def edition(self) -> date:
        if match := re.match("([0-9]{4})_([1-4])T", self.file_name):
            year, month = int(match[1]), 3 * int(match[2])
            return date(year, month, calendar.monthrange(year, month)[1])
        return self.last_modified.date()

    def readings(self) -> list[tuple[int, str, list[str] | None]]:
        """Return the line number, parse outcome and accepted cells of each data line."""
        return [
            (line_no, *self._reading(line)) for line_no, line in self.data_lines.items()
        ]

    def rows(self) -> list[dict]:
        names = [name.lower() for name in self.header]
        return [
            dict(zip(names, cells), line_no=n)
            for n, _, cells in self.readings()
            if cells
        ]

    def tally(self) -> tuple[int, int, int]:
        """Return the loaded, repaired and dropped row counts."""
        outcomes = [outcome for _, outcome, _ in self.readings()]
        loaded_count = len(outcomes) - outcomes.count("dropped")
        return (
            loaded_count,
            loaded_count - outcomes.count("intact"),
            outcomes.count("dropped"),
        )

    def _first_member(self) -> bytes | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.file_bytes))
            return next(map(archive.read, archive.infolist()), None)
        except zipfile.BadZipFile:
            return None

    def _cells(self, line: str) -> list[str]:
        return parse_csv_records(line, self.delimiter)[0]

    def _mended(self, raw_header: list[str]) -> list[str]:
        names = [LEGACY_COLUMN_NAMES.get(name, name) for name in raw_header]
        if self.usual_width == len(names) + 1:
            column_splits = {"LONGITUD_X -LATITUD_Y": POSITION}
            return [part for name in names for part in column_splits.get(name, [name])]
        if (
            self.usual_width == len(names) + 2
            and LICENCE not in names
            and names[-2:] == POSITION
        ):
            names[-2:-2] = [LICENCE, "NUMERO_PLACES"]
        return names

    def _reading(self, line: str) -> tuple[str, list[str] | None]:
        cells = self._cells(line)
        if len(cells) == len(self.header):
            return "intact", cells
        while len(cells) > len(self.header) and "NOM_BARRI" in self.header:
            name_index = self.header.index("NOM_BARRI")
            cells[name_index] += "," + cells.pop(name_index + 1)
        repairs = {
            "semicolons": line.split(";"),
            "mixed": line.replace(",", ";").split(";"),
            "name_commas": cells,
        }
        candidates = (
            (name, [cell.strip() for cell in row]) for name, row in repairs.items()
        )
        return next(
            (repair for repair in candidates if self._is_valid(repair[1])),
            ("dropped", None),
        )

    def _is_valid(self, cells: list[str]) -> bool:
        return len(cells) == len(self.header) and all(
            map(_is_plausible, self.header, cells)
        )


def _is_plausible(name: str, cell: str) -> bool:
    if cell and name in COORDINATE_BOUNDS:
        low, high = COORDINATE_BOUNDS[name]
        try:
            return low <= float(cell.replace(",", ".")) <= high
        except ValueError:
            return False
    return not cell or name != LICENCE or bool(re.fullmatch("HUTB-?[0-9]+", cell))


def parse_accepted_files(
    table: str, files: Sequence[dict]
) -> list[tuple[dict, list[dict]]]:
    """Return the partition values to overwrite and the rows of each accepted raw table file."""
    if table == "rent_stats":
        valid_cubes = [cube for cube in files if classify_cube(cube["payload"]) == "ok"]
        valid_cubes.sort(key=lambda cube: (cube["fetched_at"], cube["cube_id"]))
        files = list(
            {(c["stat_id"], c["fetched_at"].date()): c for c in valid_cubes}.values()
        )
    accepted = []
    for file in files:
        partition, rows = _parse_landed_file(table, file)
        if rows is not None:
            accepted.append(
                (
                    partition,
                    [
                        row | partition | {"file_id": file.get("file_id")}
                        for row in rows
                    ],
                )
            )
    return accepted


def _parse_landed_file(table: str, file: dict) -> tuple[dict, list[dict] | None]:
    if table == "licence_registry":
        parsed = RegistryFile(**file)
        return {"snapshot_date": parsed.edition}, (
            parsed.rows() if parsed.readable else None
        )
    if table == "rent_stats":
        partition = {
            "stat_id": file["stat_id"],
            "snapshot_date": file["fetched_at"].date(),
        }
        return partition, parse_cube_rows(file["payload"])
    if table == "tourist_dwellings":
        period = parse_sheet_period(file["file_name"])
        return {"snapshot_date": period}, period and parse_sheet_rows(
            file["sheet_text"]
        )
    partition = {"snapshot_date": file["snapshot_date"]}
    if table == "neighbourhoods":
        features = (parse_json_object(file["geojson"]) or {}).get("features")
        if not isinstance(features, list):
            return partition, None
        return partition, [
            feature | {"feature_no": n} for n, feature in enumerate(features, 1)
        ]
    kind = {"listings": "listings", "listing_calendar": "calendar"}[table]
    records = (
        parse_gzip_records(file["file_bytes"]) if file["file_kind"] == kind else None
    )
    return partition, records and [
        dict(zip(records[0], record)) for record in records[1:]
    ]


def wkt_to_geojson(wkt: str) -> dict | None:
    """Convert a WKT polygon or multipolygon to GeoJSON, returning None for any other text."""
    keyword, bracket, rest = wkt.partition("(")
    geometry_type = {"POLYGON": "Polygon", "MULTIPOLYGON": "MultiPolygon"}.get(
        keyword.strip()
    )
    points = re.sub(r"([-0-9.]+)\s+([-0-9.]+)", r"(\1,\2)", bracket + rest)
    geometry = parse_json_object(
        '{"coordinates": %s}' % points.translate({40: "[", 41: "]"})
    )
    if not geometry_type or not geometry:
        return None
    geometry["type"] = geometry_type
    return geometry if _nesting_depths(get_polygons(geometry)) == {4} else None


def _nesting_depths(nested: list | float) -> set[int]:
    """Return the distinct nesting depths of the leaf values."""
    if not isinstance(nested, list):
        return {0}
    return {depth + 1 for item in nested for depth in _nesting_depths(item)}


def get_polygons(geometry: dict) -> list:
    return (
        [geometry["coordinates"]]
        if geometry["type"] == "Polygon"
        else geometry["coordinates"]
    )


def contains(geometry: dict, positions: Sequence[tuple]) -> np.ndarray:
    """Return a point-in-polygon mask for (longitude, latitude) pairs; False if either is None."""
    points = np.array(positions, dtype=float) @ [1, 1j]

    def ring_contains(ring: list) -> np.ndarray:
        """Apply the winding number test: the edges subtend a full turn at an interior point."""
        rays = np.array(ring) @ [1, 1j] - points[:, None]
        return (
            abs(np.angle(np.roll(rays, 1, axis=1) * rays.conj()).sum(axis=1)) > math.pi
        )

    polygon_masks = [
        ring_contains(exterior)
        & ~np.any([ring_contains(hole) for hole in holes], axis=0)
        for exterior, *holes in get_polygons(geometry)
    ]
    return np.any(polygon_masks, axis=0)


def distance_m(start: dict, end: dict) -> float:
    def to_unit_vector(point: dict) -> tuple[float, ...]:
        lon = math.radians(point["longitude"])
        lat = math.radians(point["latitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(math.dist(to_unit_vector(start), to_unit_vector(end)) / 2)
    )


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
