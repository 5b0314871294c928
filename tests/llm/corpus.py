"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "  two  words ",
    "no\xa0break\u2003spaces\x85and\x1cseparators stay in words",
    "ÀÉÎ İstanbul ẞ Σίσυφος",
    "a 🙂 b 👩‍👩‍👧 c \U0010ffff d \x00 e \ufffd f",
    "日本語の文章には空白がありません。" * 5,
    "line\r\nline\r\nline\nline\n\n \n \nend",
]


def random_words(seed: int, num_words: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate random words, varied enough that different seeds share no phrases."""
    rng = Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(num_words)
    ]


def make_docs_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_docs_with_ids(spark, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its column name as the value."""
    return df.withColumns({name: lit(name) for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
