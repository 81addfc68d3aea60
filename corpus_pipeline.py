"""Turn raw documents into token ids: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory, from which it may read
``labels`` or ``benchmark``. All stages except the last preserve the input columns. The first stage drops null and empty
texts, but every stage accepts them, as well as null or duplicate ids, as documented by its underlying operator.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.cli import main
from accountlens.functions.hashing import compute_content_digest
from accountlens.llm.corpus import read_table
from accountlens.llm.decontamination import decontaminate
from accountlens.llm.jobs import load_piece_model, read_training_labels
from accountlens.llm.line_dedup import dedup_lines
from accountlens.llm.near_dedup import drop_near_duplicates
from accountlens.llm.quality import QualityFilter
from accountlens.llm.tokenization import encode_documents
from accountlens.sources.scratch import Scratch, scratch_scope
from accountlens.sources.tables import Table

INPUTS = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on the corpus labels."""
    return QualityFilter.from_labels(docs, read_training_labels(spark, sf_dir)).keep(
        docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, keeping documents that become empty. Update ``n_chars`` where the text changed."""
    deduped = dedup_lines(
        docs.select("doc_id", "text", F.struct(docs.drop("text")["*"]).alias("others"))
    )
    other_cols = F.col("others")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("dropped_lines") > 0, F.length("text")).otherwise(
            other_cols["n_chars"]
        )
        other_cols = other_cols.withField("n_chars", n_chars)
    return deduped.select(
        *(
            F.col("text") if name == "text" else other_cols[name].alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` flag for an exact round trip."""
    encoded = encode_documents(
        docs.select("doc_id", "text"), load_piece_model(), round_trip=True
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        lossless.alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_contaminated_documents),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    If ``output`` is set, results are published there in a directory named by the content hash of the input tables, and
    an interrupted run resumes after its last completed stage. Use a new ``output`` when the code or tokenizer changes.
    Without ``output``, each result stays in the shared scratch directory until the next one is written.
    """
    return (
        _run_in_scratch(spark, sf_dir)
        if output is None
        else _run_and_publish(spark, sf_dir, output)
    )


def _run_in_scratch(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        with previous_scratch, scratch_scope():
            docs = current_scratch.store(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs


def _run_and_publish(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    digests = " ".join(
        compute_content_digest(read_table(spark, sf_dir, table))[1] for table in INPUTS
    )
    run_dir = f"{output}/{hashlib.sha256(digests.encode()).hexdigest()[:16]}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{run_dir}/{name}")
        if not stage_table.exists():
            with scratch_scope():
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = spark.read.parquet(stage_table.current()[0].path)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
