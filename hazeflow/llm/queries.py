"""Queries that run each operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.llm.corpus import in_fold, read_corpus
from hazeflow.llm.language.identifier import fit_language_model
from hazeflow.llm.mixing.mixture import plan_mixture
from hazeflow.llm.packing.sequences import pack
from hazeflow.llm.packing.tokens import tokenize_into_pieces
from hazeflow.llm.quality import fit_quality_model, extract_features
from hazeflow.llm.search.top_k import quantize_embeddings, top_inner_products
from hazeflow.llm.simhash.near_duplicates import find_near_duplicates
from hazeflow.llm.suffix_dedup.repeats import remove_duplicate_spans
from hazeflow.llm.urls.addresses import Rule
from hazeflow.llm.urls.page_filter import classify_pages, contains_spam_words
from hazeflow.llm.warc.archives import read_archives
from hazeflow.llm.warc.pages import archive_pages, build_page_index
from hazeflow.sources.workspace import new_temp_folder, materialize_to_parquet

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span deduplication counts and a digest of the remaining text."""
    deduplicated = F.coalesce("kept", F.lit(b""))
    return remove_duplicate_spans(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length(deduplicated)).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2(deduplicated, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its host's spam rate."""
    pages = read_corpus(spark, data_dir, "pages")
    return classify_pages(pages, contains_spam_words(F.col("html")), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = in_fold(1, 3)
    features = materialize_to_parquet(
        extract_features(read_corpus(spark, data_dir, "documents"))
    )
    model = fit_quality_model(
        features, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    score = model.score("statistics").alias("score")
    scores = features.select("doc_id", held_out.alias("held_out"), score)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture with cycled source weights 1, 2, 3."""
    return plan_mixture(read_corpus(spark, data_dir, "documents")).usage()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, then read them back and index them."""
    archives = archive_pages(
        read_corpus(spark, data_dir, "pages"), new_temp_folder(spark, "warc")
    )
    return build_page_index(read_archives(archives))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = tokenize_into_pieces(read_corpus(spark, data_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).identify(F.col("text"))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its near-duplicate group."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner product matches for each embedding whose id is divisible by 20."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)
