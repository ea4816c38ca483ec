"""Builders for small test corpora. All text, including any PII, is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï ÇÖDÉ 😀 x\x0by",
    "z" * 70_000,
    "a\x00b c",
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "variant count rows size digest shingle word part piece score score_features cell chance group "
    "n_words parts host spans selected probability item_id row"
).split()
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()
STOP_WORDS = "the of and to in is it".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with about one third stop words."""
    rng = Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(n_words):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.33 else rare_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign ids to the texts and append edge cases, a duplicate row and a row with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[1][1])]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
