"""Small test corpora. All words, languages, hosts and noise are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, spark_partition_id

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "ka": "ka ki ku mo na ri ta to shi yo".split(),
    "dr": "dro sch ver ung gen keit ber lich ä ö".split(),
    "ou": "eau oi que ment ré é ç ou aux elle".split(),
    "zh": "жи шу ща чё ны ры да бе ля мо".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "a a a a",
    "12 34 %% !!",
    "no\N{NO-BREAK SPACE}break and\N{EM SPACE}wide spaces \x00 nul",
    "東京 🙂 𝒳 e\N{COMBINING ACUTE ACCENT} İ",
    "same line\nsame line\n \n \nsame line\r\n\nsame line",
    "x" * 5_000,
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row words kept digest guess score label group seed copy rate sketch length offset host size "
    "count weight SEQUENCE_ID with.dot"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    """Generate synthetic words separated by spaces, random punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 30 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and IDs starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "ka", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, plus a map-typed column."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "tags": create_map(lit(1), lit(2))
    }
    return df.withColumns(extra_columns)


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
