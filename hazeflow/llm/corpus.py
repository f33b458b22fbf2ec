"""Corpus table schemas, readers and document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.sources.tables import read_parquet, get_table_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Only the six ASCII whitespace characters separate words.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full table ``table_name`` from a corpus folder."""
    return read_parquet(
        get_table_folder(spark, data_dir, table_name), SCHEMAS[table_name]
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key(*content_cols: str) -> Column:
    """Build a compact key whose content hash distinguishes rows with null or duplicate IDs."""
    # Match the type the key has once stored, so joins on it avoid a cast and a second shuffle.
    return F.struct("doc_id", F.xxhash64(*content_cols)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per ``key``, with all columns of ``docs`` in a ``document`` struct."""
    return docs.select(
        key.alias("key"), F.struct("*").alias("document")
    ).dropDuplicates(["key"])


def unpack_with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text and updating ``n_chars`` if present."""
    document = F.col("document").withField("text", F.col("_text"))
    if "n_chars" in docs.schema["document"].dataType.names:
        document = document.withField("n_chars", F.length("_text").cast("bigint"))
    updated_docs = docs.withColumn("_text", text).select(document.alias("document"))
    return updated_docs.select("document.*")
