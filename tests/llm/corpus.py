"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.llm.text import WORD

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ter an su ven do ri el pa shu".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row row_key salt salts score spans size length ids fingerprint group part draw block quality a.b".split()
# Two texts that collide under Spark's 32-bit `hash`.
HASH_COLLISION_TEXTS = ("page 442867 of 3100069", "page 487293 of 3411051")


def words_of(text: str | None) -> list[str]:
    """Split a text into words using the `WORD` regex."""
    return re.findall(WORD, text or "")


def prose(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def odd_rows() -> list[tuple]:
    """Return edge-case (id, text) rows.

    Covers nulls, blank texts, unusual characters, duplicate rows and ids, and a text longer than one chunk.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Ünï çödé joined 漢字 😀 İ ſ \x1c \x00 end "),
        (6, prose("twice", 70)),
        (6, prose("twice", 70)),
        (7, prose("one id", 60)),
        (7, prose("two texts", 90)),
        (None, prose("no id", 60)),
        (None, None),
        (-(2**62), prose("negative", 55)),
        (2**62, prose("long", 190_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) tuples, optionally followed by a language and a source."""
    records = [
        dict(zip(SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS`, which an operator must neither read nor drop."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row in a DataFrame."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
