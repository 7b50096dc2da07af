"""Text normalisation for name matching, and display formatting."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown in place of a missing value.
NULL_PLACEHOLDER = "—"

# HTML's special characters and their entities. The ampersand has to be replaced first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

# Upper bounds on the code points that decompose into ASCII characters or are whitespace.
_MAX_DECOMPOSABLE_CODE_POINT = 0x1FFFF
_MAX_WHITESPACE_CODE_POINT = 0x3000
_WHITESPACE = "".join(
    c for c in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)) if c.isspace()
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def html_escape(text: Column) -> Column:
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_display_number(number: Column, unit: str = "") -> Column:
    """Format as an integer with comma separators, rounding half to even. Null becomes a dash."""
    formatted = F.concat(F.format_number(F.bround(number), 0), F.lit(unit))
    return F.coalesce(formatted, F.lit(NULL_PLACEHOLDER))


@cache
def _build_decomposition_map() -> dict[str, str]:
    """Map non-ASCII characters to the ASCII letters, dots and question marks in their NFKD form."""
    decompositions = {}
    for character in map(chr, range(0x80, _MAX_DECOMPOSABLE_CODE_POINT + 1)):
        if unicodedata.decomposition(character):
            folded = re.sub("[^A-Za-z.?]", "", unicodedata.normalize("NFKD", character))
            if folded:
                decompositions[character] = folded
    return decompositions


def fold_to_ascii(text: Column) -> Column:
    """Normalise `text` to lower-case NFKD, keeping only ASCII letters, dots and question marks.

    Spark has no Unicode normalisation, so the decompositions are precomputed from `unicodedata`.
    Nearly all map to one letter and use `translate`; ligatures and other multi-character
    decompositions are replaced individually where they occur. Null becomes ''.
    """
    single_char_map = {
        c: folded
        for c, folded in _build_decomposition_map().items()
        if len(folded) == 1
    }
    multi_char_pairs = ",".join(
        f"{c}:{folded}"
        for c, folded in _build_decomposition_map().items()
        if len(folded) > 1
    )
    ligatures = F.str_to_map(F.lit(multi_char_pairs))
    # Latin-1 has no ligature that decomposes, so ordinary accented names skip the lookup.
    non_latin1_chars = F.regexp_extract_all(text, F.lit(r"[^\x00-\xff]"), 0)
    expanded = F.aggregate(
        non_latin1_chars,
        text,
        lambda acc, c: F.replace(acc, c, F.coalesce(F.try_element_at(ligatures, c), c)),
    )
    unaccented = F.translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )
    return F.coalesce(
        F.lower(F.regexp_replace(unaccented, "[^A-Za-z.?]+", "")), F.lit("")
    )
