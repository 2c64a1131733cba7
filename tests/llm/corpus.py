"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_salt",
    "_column_0",
    "row",
    "place",
    "size",
    "root",
    "count",
    "a.b",
    "we`ird",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(seed: int, num_words: int, per_line: int = 10) -> str:
    """Generate a text of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows. Missing values are null."""
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate ids and rows."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\f ", "en", None),
        (None, generate_text(9004, 40), None, "web"),
        (None, None, "en", "web"),
        (9005, generate_text(9005, 30), "en", "web"),
        (9005, generate_text(9005, 30), "en", "web"),
        (9005, generate_text(9006, 30), "en", None),
        (9007, "Één\u00a0WOORD 字字字 \U0001f600 \x00 İ", "nl", "books"),
        (9008, generate_text(9008, 30_000), "en", "books"),
        (-9009, "x" * 50_000, "en", "books"),
    ]


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that every row still has the ``CONFLICTING_COLUMNS`` with their original values."""
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)
