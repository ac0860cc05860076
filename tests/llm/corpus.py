"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

FUNCTION_WORDS = {
    "en": "the of and to in a is that for it".split(),
    "de": "der die und den von zu das mit sich für".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """doc key keys line lines kept words start length size count seed position context
    fingerprint component passages removed trail terms piece page best a b""".split()
)

_SYLLABLES = "ka lo mi ren tus ba fé nor ip su den ga vo él zan qui".split()


def generate_words(seed: int, n_words: int, lang: str = "en") -> list[str]:
    """Generate synthetic words, about a third of which are function words of the language."""
    rng = Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, n_words, lang)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Build ``DOCUMENTS_SCHEMA`` rows from ``(doc_id, text[, lang])`` tuples."""
    return [
        (
            doc_id,
            text,
            lang[0] if lang else "en",
            None,
            None if text is None else len(text),
        )
        for doc_id, text, *lang in rows
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    extra_cols = {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    return (
        create_df(spark, make_document_rows(rows), DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns(extra_cols)
    )


def edit_distance(a, b) -> int:
    """Compute the Levenshtein distance using row-by-row dynamic programming."""
    row = list(range(len(b) + 1))
    for i, a_item in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, b_item in enumerate(b):
            row.append(
                min(prev_row[j] + (a_item != b_item), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def apply_random_edits(
    rng: Random, text: str, n_edits: int, alphabet: str = "abé😀"
) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text
