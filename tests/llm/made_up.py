"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.session import summary_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id id_ copies copy version name identity size position part place label score fingerprint "
    "component_id start length token_ids spans stratum predicted kept"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and   trailing\n\nspace \t ",
    "ÉCOLE Straße İstanbul no-break   wide　 space\u0085 next 日本語 🙂🙂",
    "nul\x00byte and\x1f separator \x1c here",
    "it's they'll  we've <|endoftext|> a  <|endoftext|>\n <|endoftext|>",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(rng: Random, num_words: int) -> str:
    """Generate sentences of synthetic words, where a few words are common and most are rare."""
    syllables = "ka lo mi ren tu sha vel on dri e pa sto".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(token + rng.choice([""] * 12 + [",", "."]) for token in tokens)


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build rows covering the edge-case texts, a long text, min and max bigint ids and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (-(2**63), "the lowest id there is"),
        (2**63 - 1, generate_text(Random(0), 30_000)),
        (None, "a row that nothing can refer to"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = summary_frame(spark, rows, schema)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns)


def drop_null_ids(rows: Iterable[Sequence]) -> list[Sequence]:
    return [row for row in rows if row[0] is not None]
