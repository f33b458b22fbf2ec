"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory. Every stage except
the last preserves its input columns, including any that are not in the ``documents`` schema. All
stages return an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from hazeflow.llm.corpus import read_corpus
from hazeflow.llm.mixing.mixture import plan_mixture
from hazeflow.llm.packing.sequences import pack
from hazeflow.llm.packing.tokens import tokenize_into_pieces
from hazeflow.llm.quality import fit_quality_model, filter_by_quality, extract_features
from hazeflow.llm.simhash.near_duplicates import without_near_duplicates
from hazeflow.llm.suffix_dedup.repeats import deduplicate_substrings
from hazeflow.session import build_session
from hazeflow.sources.files import Folder
from hazeflow.sources.workspace import materialize_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the corpus labels; keep all if unlabelled.

    Null text is scored as empty text, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs,
        fit_quality_model(extract_features(docs), read_corpus(spark, sf_dir, "labels")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null and blank texts share a cluster, as do duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in an earlier document, and drop documents left blank."""
    return deduplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    A null source is treated as a separate source. Documents with no words are never sampled.
    """
    return plan_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return chunks with their sequence positions."""
    return pack(tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def run_and_persist(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but persist each result to an ``output`` subdirectory named for its stage.

    Stage directories are published atomically, so an interrupted job resumes after its last
    completed stage. Raises ``ValueError`` if ``output`` was created for a different corpus
    directory or stage list. The corpus tables must not change between runs.
    """
    output_dir = Folder(spark, output)
    manifest = {
        "corpus": Folder(spark, sf_dir).uri,
        "stages": [name for name, _ in STAGES],
    }
    if not (manifest_file := output_dir / "_recipe.json").exists():
        manifest_file.write_json(manifest)
    elif (saved_manifest := manifest_file.read_json()) != manifest:
        raise ValueError(
            f"{output} was begun with {saved_manifest}, not with {manifest}"
        )

    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            output_dir.publish(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the corpus folder"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="the same one resumes"
    )
    args = parser.parse_args()
    run_and_persist(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
