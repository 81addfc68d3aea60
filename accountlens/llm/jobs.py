"""Batch jobs that run the operators on the full tables in a source directory, using production settings.

Results are manifests, with counts and SHA-256 digests instead of texts and ids, so that runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table, text_or_empty
from accountlens.llm.decontamination import find_contamination
from accountlens.llm.hamming_search import find_nearest_codes, sign_code
from accountlens.llm.language import TextModel, identify_languages
from accountlens.llm.line_dedup import dedup_lines
from accountlens.llm.near_dedup import find_near_duplicate_classes
from accountlens.llm.quality import QualityFilter
from accountlens.llm.sharding import assign_shards
from accountlens.llm.tokenization import PieceModel, encode_documents, load_model

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set, whose labels are reserved for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, source, "labels").filter(~is_held_out())


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece tokenizer model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def line_dedup_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines that appear in five or more documents.

    Returns each document's total and dropped line counts, and a digest of the remaining text.
    """
    return dedup_lines(_read_texts(spark, source)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents and their ``lang`` labels."""
    model = TextModel.fit(read_table(spark, source, "documents"))
    return identify_languages(read_table(spark, source, "pages"), model).drop(
        "probabilities"
    )


def quality_scores(
    spark: SparkSession, source: str, *, pass_score: float = 0.7
) -> DataFrame:
    """Compute each document's quality ``score`` from 0 to 1; ``predicted`` is 1 if it is at least ``pass_score``."""
    scores = QualityFilter.from_labels(
        _read_texts(spark, source), read_training_labels(spark, source)
    ).scores(pass_score)
    predicted = (F.col("score") >= pass_score).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_manifest(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(
        _read_texts(spark, source), load_piece_model(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, source: str, *, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot. ``law`` records the guarantee that shards are nearly equal in bytes.

    Adding a shard repacks all documents, so assignments are not stable and ``grown_shard`` is always null.
    """
    return assign_shards(_read_texts(spark, source), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word count, its 10-gram overlap with the benchmark, and a digest of matched item ids."""
    return find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_classes(_read_texts(spark, source))


def embedding_neighbours(
    spark: SparkSession, source: str, *, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by sign code for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, source, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(codes.filter(F.col("id") % query_every == 0), codes, k)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _list_digest(array_col: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(array_col).cast("array<string>")), 256)
