"""Queries that run the corpus operators on the full ``documents`` table with production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.llm import bpe
from beatlake.llm.corpus import in_fold, use_small_batches
from beatlake.llm.insults import learn_insults
from beatlake.llm.language import identify_languages, learn_profiles
from beatlake.llm.language_model import score_corpus
from beatlake.llm.near_duplicates import NearDuplicateFinder
from beatlake.llm.packing import PackingConfig, pack_documents
from beatlake.llm.quality import assess_quality
from beatlake.llm.repeats import remove_repeats
from beatlake.llm.secrets import BASE_RULES, find_secrets
from beatlake.llm.toxicity import score_toxicity
from beatlake.llm.vocabularies import ID_TYPE, read_ranks, get_tokenizer_path
from beatlake.operators.frames import repartition_small_scan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TOXICITY_THRESHOLD = 0.7
TOKENIZER = "byte_bpe_50k"
PACKING_CONFIG = PackingConfig(end_id=1)


def read_reference_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, the DuckDB reference query that tests compare results against."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session for long texts and read the documents table."""
    use_small_batches(spark)
    return repartition_small_scan(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using insults learned from two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(3, 1)
    labels = spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")
    insults = learn_insults(docs, labels.filter(~is_held_out))
    return docs.withColumn("found", score_toxicity("text", insults)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("found.clauses").alias("n_clauses"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a hash."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found.spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = read_documents(spark, data_dir).withColumn(
        "found", find_secrets("text")
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found.spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality filter result."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = (*count_fields, "base_failed", "kept", "reason", "ratio")
    metrics_df = read_documents(spark, data_dir).withColumn(
        "found", assess_quality("text")
    )
    return metrics_df.select("doc_id", *(f"found.{field}" for field in fields))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on four fifths of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(5, 0)
    profiles = learn_profiles(docs.filter(~is_held_out))
    return identify_languages(docs, profiles).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each text and its removed ``start:end`` spans."""
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    spans = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_spans"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "removed_chars"
        ),
        F.array_join(spans, ",").alias("removed_spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability with a trigram model trained on 6/7 of the documents."""
    return score_corpus(read_documents(spark, data_dir), held_out=in_fold(7, 2)).scores


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, get_tokenizer_path(f"{TOKENIZER}.json"), PACKING_CONFIG
    ).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "tier", "step_id", "rank"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return NearDuplicateFinder().components(read_documents(spark, data_dir))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    ranks = read_ranks(get_tokenizer_path(f"{TOKENIZER}.tiktoken"))
    encoded_df = read_documents(spark, data_dir).withColumn(
        "ids", bpe.encode("text", ranks)
    )
    return encoded_df.select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )
