"""Parsers for delimited text whose field count is not known in advance.

`from_csv` needs a schema and pads or truncates a record to fit it, but repairing a record requires
its actual field count. A double quote opens a quoted section only at the start of a field, two
quotes inside that section are an escaped quote, and an unclosed quote runs to the end of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_raw_fields(line: Column, delimiter: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return _extract_field_parts(line, delimiter, 1)


def parse_fields(line: Column, delimiter: Column) -> Column:
    """Parse a record into unquoted field values. `delimiter` is a comma or a semicolon."""
    unquoted = F.zip_with(
        _extract_field_parts(line, delimiter, 2),
        _extract_field_parts(line, delimiter, 3),
        lambda quoted, rest: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, delimiter))


def count_fields(line: Column, delimiter: Column) -> Column:
    """Count a record's fields, skipping the split when the record has no quotes."""
    delimiter_count = F.octet_length(line) - F.octet_length(F.replace(line, delimiter))
    count_if_quoted = F.when(
        line.contains('"'), F.size(split_raw_fields(line, delimiter))
    )
    return count_if_quoted.otherwise(delimiter_count + 1)


def _extract_field_parts(line: Column, delimiter: Column, group: int) -> Column:
    """Extract each field's full text (group 1), quoted prefix (2) or remainder (3)."""
    pattern = F.concat(
        delimiter, F.lit(f'((?:"({_QUOTED_PATTERN})"?)?([^'), delimiter, F.lit("]*+))")
    )
    return F.regexp_extract_all(F.concat(delimiter, line), pattern, group)


def split_records(text: Column) -> Column:
    """Split comma-separated text into non-empty records, preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def extract_first_record(text: Column) -> Column:
    return F.regexp_extract(text, _RECORD_PATTERN, 0)


def header_index(name: str | Column, header: Column) -> Column:
    """Return the zero-based index of `name` in a header, for use with `get`; -1 if absent."""
    return F.array_position(header, name).cast("int") - 1
