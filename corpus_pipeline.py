"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All but the last return
the columns of ``documents`` and drop any others. Nulls in ``lang`` and ``source`` pass through, and
empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.llm.corpus import use_small_batches
from beatlake.llm.near_duplicates import NearDuplicateFinder
from beatlake.llm.packing import pack_documents
from beatlake.llm.quality import assess_quality
from beatlake.llm.queries import PACKING_CONFIG, TOKENIZER, read_documents
from beatlake.llm.repeats import remove_repeats
from beatlake.llm.secrets import find_secrets
from beatlake.llm.vocabularies import get_tokenizer_path
from beatlake.storage.scratch import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return _select_document_columns(spark, docs).filter(assess_quality("text")["kept"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID in each group."""
    return NearDuplicateFinder().drop(_select_document_columns(spark, docs))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages. Keep every row, even if its text becomes empty."""
    deduped_df = remove_repeats(_select_document_columns(spark, docs))
    return _with_text(deduped_df, F.col("text"), changed=F.size("removed") > 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text. Every row is kept, and null text stays null."""
    scanned_df = _select_document_columns(spark, docs).withColumn(
        "found", find_secrets("text")
    )
    return _with_text(
        scanned_df, F.col("found.masked"), changed=F.size("found.spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token IDs and a CRC32 of those IDs."""
    segments_df = pack_documents(
        _select_document_columns(spark, docs),
        get_tokenizer_path(f"{TOKENIZER}.json"),
        PACKING_CONFIG,
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materialising the output of each stage."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = PIPELINE_STAGES
    with Workspace(spark, "corpus") as workspace:
        for name, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return workspace.keep(last_stage(spark, docs, sf_dir), last_name)


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    use_small_batches(spark)
    return docs.select(COLUMNS)


def _with_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    n_chars = F.when(changed, F.length(text)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars}).select(COLUMNS)
