"""Small test corpora. All texts, languages and insults are synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.queries import DOCUMENTS
from tests.rows import make_df

SYLLABLES = {
    "north": "ka ki ko tu ta ma lo sa vi ru pe ni".split(),
    "south": "ba de ón ez ña gui rro al es ci lla ue".split(),
    "east": "ра но ти ве ска ло ми ду жа пре".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "One",
    "ÉCOLE école Straße İ",
    "no\xa0break space\x1cstays\x85inside",
    "漢字 😀 nul\x00byte <|endoftext|>",
    " padded \r\nlines \r\nlines \r\n",
    "12345 #*$ %&|<>",
    "w" * 5000,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row doc copy runs lines size start key n rank score label count piece length ids offset sequence_id"
    " n_words n_tokens lang_pred rare_0 shingles _salt Kept a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def generate_sentence(rng: Random, n_words: int, language: str = "north") -> str:
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(random_words).capitalize() + "."


def generate_text(rng: Random, n_sentences: int, language: str = "north") -> str:
    sentences = (
        generate_sentence(rng, rng.randint(6, 14), language) + rng.choice("  \n")
        for _ in range(n_sentences)
    )
    return "".join(sentences).strip()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    langs: Iterable[str | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs default to a sequence starting at 0."""
    nulls = [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(len(texts)),
        texts,
        langs or nulls,
        sources or nulls,
        lengths,
        strict=True,
    )
    return make_df(spark, DOCUMENTS.schema, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )
