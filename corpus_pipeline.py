"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
processes the full document text and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.llm import mixing, packing, simhash
from highground.llm.language import fit_language_model
from highground.llm.markov import fit_randomness_model, generate_labelled_samples
from highground.llm.queries import END_OF_DOCUMENT, TOKENIZER, table
from highground.llm.sampling import held_out
from highground.llm.secret_scan import SecretScanner
from highground.llm.tokens import tokenizer_path
from highground.runtime import (
    scratch_path,
    scratch_scope,
    session_builder,
    repartition_small_input,
)
from highground.sources import files


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the documents' language labels and filter out texts in unrecognised languages.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows and rows with a null
    language or id are classified by their text as usual. If no row is labelled, no language is recognised.
    """
    return fit_language_model(docs.filter(~held_out())).keep_recognised(
        repartition_small_input(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of three-word shingles, keeping the smallest id in each cluster.

    Documents within a Hamming distance of 2 are linked into a cluster. Null and empty texts form one
    cluster. Exact duplicate rows are reduced to one, and all rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are kept; null and secret-free texts are unchanged."""
    return SecretScanner(fit_randomness_model(generate_labelled_samples(docs))).redact(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count.

    Upsampled documents appear as duplicate rows. A null source is treated as its own source,
    existing duplicates are kept or dropped together, and sources with no words are dropped.
    """
    nested_docs = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mixing.plan_mixture(docs).apply(nested_docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, checksum and position in a sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows are all packed, and
    other columns are dropped.
    """
    chunks = packing.split_into_pieces(docs, tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    return packing.pack_pieces(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to temporary Parquet files, which the next stage reads. They are
    deleted once that stage has written its own output.
    """
    docs = table(spark, sf_dir, "documents")
    cleanup_input = lambda: None
    scratch_dir = scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        path, cleanup_output = files.create_temp_folder(spark, scratch_dir, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path, mode="append")
        cleanup_input()
        docs = spark.read.parquet(path)
        cleanup_input = cleanup_output
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--inputs", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    packing.assemble_sequences(run(spark, options.inputs)).write.parquet(options.output)


if __name__ == "__main__":
    main()
