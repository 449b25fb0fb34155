"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.chains import frame

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"
# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = "key row kept size score copies draw threshold epochs leaks bits lines spans start part col count".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return (
        frame(spark, DOCUMENT_SCHEMA, padded_rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka to mi ren sul da ve no ix bel ur sha",
) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable[Sequence]) -> list:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
