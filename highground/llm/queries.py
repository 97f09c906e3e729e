"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.llm import (
    approximate_search,
    exact_search,
    licenses,
    mixing,
    packing,
    simhash,
    warc,
)
from highground.llm.language import fit_language_model
from highground.llm.markov import fit_randomness_model, generate_labelled_samples
from highground.llm.sampling import held_out
from highground.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, SecretScanner
from highground.llm.tokens import tokenizer_path
from highground.llm.toxicity import fit_toxicity_model
from highground.llm.vectors import quantise_vectors
from highground.runtime import scratch_path, repartition_small_input

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

_NUM_NEIGHBOURS = 5
_QUERY_FILTER = "vec_id % 50 = 0"

# DuckDB equivalent of top_inner_products.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th embedding, after quantising to steps of 1/256."""
    vectors = quantise_vectors(_load_embeddings(spark, data_dir), 256)
    return exact_search.top_k(vectors.filter(_QUERY_FILTER), vectors, _NUM_NEIGHBOURS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 approximate nearest neighbours by cosine similarity for every 50th embedding."""
    vectors = _load_embeddings(spark, data_dir)
    return approximate_search.nearest_neighbours(
        vectors.filter(_QUERY_FILTER), vectors, _NUM_NEIGHBOURS
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their word positions."""
    return licenses.scan_licenses(
        repartition_small_input(table(spark, data_dir, "documents"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources and return the documents read in each epoch, with their training order."""
    doc_sizes = table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count().alias("tokens")
    )
    return mixing.plan_mixture(doc_sizes, F.col("tokens")).apply(doc_sizes)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = repartition_small_input(table(spark, data_dir, "documents"))
    pieces = packing.split_into_pieces(docs, tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~held_out())).identify(
        repartition_small_input(docs)
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = table(spark, data_dir, "documents")
    scored = fit_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~held_out())
    ).score(repartition_small_input(docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        repartition_small_input(table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of the full pattern matches, plus all spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, string(s.start), string(s.end))), ',')"

    docs = table(spark, data_dir, "documents")
    pattern_spans = f"filter(spans, s -> s.kind != '{RANDOM_KIND}')"
    return (
        SecretScanner(
            fit_randomness_model(generate_labelled_samples(docs)), whole_matches=True
        )
        .scan(repartition_small_input(docs))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
                for kind in PATTERN_KINDS
            ),
            f"sha2({format_spans_sql(pattern_spans)}, 256) AS base_sha256",
            f"{format_spans_sql('spans')} AS spans",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with payload deduplication and read them back."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_pages(table(spark, data_dir, "pages"), archive_dir)
    pages = warc.records_to_pages(warc.read_records(spark, archive_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
