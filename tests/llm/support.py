"""Builders for small test corpora and reference implementations of shared text functions."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from beatlake.llm.tallies import PartitionConfig

# Small enough that a few kilobytes of text span many blocks, buckets, pools and waves.
TINY_SIZING = PartitionConfig(
    block_bytes=2000, bucket_keys=2000, pool_blocks=8, wave_keys_per_word=0.6
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two THREE four",
    "a b c\x1cd\x85e f\x00g \U0001f600 İstanbul ÀÉ straße 漢字 \n\n\n x",
    "la " * 40,
    "x" * 3000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "found",
    "size",
    "salt",
    "cuts",
    "rest",
    "place",
    "toxic",
    "a.b",
)

Rows = list[tuple[int | None, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ten sef ba dul or wi ne pra sto".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % 12] + (
            make_word(word_id // 12) if word_id >= 12 else ""
        )

    return " ".join(
        make_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def assign_doc_ids(texts: Iterable[str | None], first: int = 0) -> Rows:
    return list(enumerate(texts, first))


def documents(
    spark: SparkSession, rows: Rows, langs: list[str | None] | None = None
) -> DataFrame:
    """Build a three-partition DataFrame with the ``documents`` schema plus conflicting columns."""
    texts = [text for _, text in rows]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or [None] * len(rows), pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        }
    )
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_cols)


def evaluate_on_texts(
    spark: SparkSession, expr: Column, texts: Iterable[str | None]
) -> list[Row]:
    """Evaluate ``expr`` on each text and return the results in input order."""
    rows = (
        documents(spark, assign_doc_ids(texts))
        .select("doc_id", expr.alias("value"))
        .collect()
    )
    return [row["value"] for row in sorted(rows, key=lambda row: row["doc_id"])]
