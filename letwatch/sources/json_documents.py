"""Parse JSON downloads on executors into flat arrays for Spark to validate, explode and join.

Spark's built-in parser has fixed depth and size limits, and needs a session setting to accept
duplicate keys. This module parses any complete document and keeps the last value of duplicate keys.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from letwatch.sources.unpack import iter_rows, unpack_files
from letwatch.tasks import Batches

# The IDs of a cube's two dimensions. Cells use the same keys to reference their dimension nodes.
DIMENSIONS = {"dim0": "period", "dim1": "territory"}
CELL_KEYS = [*DIMENSIONS, "value"]
CELL_SAMPLE_SIZE = 5

# Flush an output batch once its documents reach either this total length or this count.
_BATCH_CHARACTERS = 1 << 20
_BATCH_DOCUMENTS = 1_000


def parse_documents(
    df: DataFrame, parts: Callable[[str | None], tuple], schema_ddl: str
) -> DataFrame:
    """Parse the last column's JSON with `parts` and replace it with the `schema_ddl` columns."""
    return unpack_files(df, _parse_batches, StructType.fromDDL(schema_ddl), parts=parts)


def cube_shape(payload: str | None) -> tuple:
    """Return top-level keys, `dims` IDs and keys of the first `values`; null on a type mismatch."""
    return _extract_shape(_parse_cube(payload))


def cube_shape_and_nodes(payload: str | None) -> tuple:
    cube = _parse_cube(payload)
    return *_extract_shape(cube), _extract_nodes(cube)


def cube_nodes_and_cells(payload: str | None) -> tuple:
    cube = _parse_cube(payload)
    cells = _get_list(cube, "values") or []
    return _extract_nodes(cube), [
        tuple(_to_text(_get_member(cell, key)) for key in CELL_KEYS) for cell in cells
    ]


def map_features(geojson: str | None) -> tuple:
    """Extract each feature's name, group, geometry type and geometry; null if no features list."""

    def parse_feature(feature: object) -> tuple:
        props = _get_member(feature, "properties")
        geometry = _get_member(feature, "geometry")
        names = (
            _get_member(props, "neighbourhood"),
            _get_member(props, "neighbourhood_group"),
        )
        return tuple(map(_to_text, (*names, _get_member(geometry, "type"), geometry)))

    features = _get_list(_parse_object(geojson), "features")
    return (features and list(map(parse_feature, features)),)


def _parse_batches(batches: Batches, schema: pa.Schema, parts: Callable) -> Batches:
    rows, buffered_chars = [], 0
    for *passthrough, text in iter_rows(batches):
        rows.append((*passthrough, *parts(text)))
        buffered_chars += len(text or "")
        if buffered_chars >= _BATCH_CHARACTERS or len(rows) >= _BATCH_DOCUMENTS:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows, buffered_chars = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _parse_cube(payload: str | None) -> dict | None:
    """Parse a cube, keeping numbers as strings so that 12.50 does not become 12.5."""
    return _parse_object(payload, parse_int=str, parse_float=str)


def _extract_shape(cube: dict | None) -> tuple:
    dims = _get_list(cube, "dims")
    cells = _get_list(cube, "values")
    return (
        _get_keys(cube),
        dims and [_to_text(_get_member(dim, "id")) for dim in dims],
        cells and [_get_keys(cell) or [] for cell in cells[:CELL_SAMPLE_SIZE]],
    )


def _extract_nodes(cube: dict | None) -> list[tuple]:
    trees = zip(DIMENSIONS.values(), _get_list(cube, "dims") or [])
    return [
        (dimension, *node) for dimension, tree in trees for node in _walk_tree(tree)
    ]


def _walk_tree(tree: object) -> Iterator[tuple]:
    """Yield the ID, type, label and depth of every descendant of `tree` in pre-order."""
    stack = [(tree, 0)]
    while stack:
        node, depth = stack.pop()
        if depth:
            yield *(
                _to_text(_get_member(node, key)) for key in ("id", "type", "label")
            ), depth
        stack.extend(
            (child, depth + 1) for child in reversed(_get_list(node, "values") or [])
        )


def _parse_object(text: str | None, **number_parsers: Callable) -> dict | None:
    """Parse `text`, returning None unless it is exactly one complete JSON object."""
    decoder = json.JSONDecoder(parse_constant=_reject_constant, **number_parsers)
    try:
        try:
            parsed = decoder.decode(text or "")
        except RecursionError:
            parsed = _decode_pure_python(decoder, text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _decode_pure_python(decoder: json.JSONDecoder, text: str) -> object:
    """Decode without the C accelerator, whose nesting depth is limited by the native stack."""
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("{") + text.count("[")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _get_member(value: object, key: str) -> object:
    return value.get(key) if isinstance(value, dict) else None


def _get_list(value: object, key: str) -> list | None:
    return member if isinstance(member := _get_member(value, key), list) else None


def _get_keys(value: object) -> list[str] | None:
    return list(map(_to_text, value)) if isinstance(value, dict) else None


def _to_text(value: object) -> str | None:
    """Replace unpaired surrogates (invalid in UTF-8) in strings; serialize other values as JSON."""
    if isinstance(value, str):
        return value if value.isascii() else value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value, separators=(",", ":"))
