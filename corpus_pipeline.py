"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents for training.

Each stage takes a Spark session, the previous stage's output and the directory of the other input
tables. Every stage except the last returns the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from porchlight.llm.decontamination import drop_contaminated
from porchlight.llm.documents import settle, configure_small_batches
from porchlight.llm.line_dedup import remove_repeated_lines
from porchlight.llm.near_dedup import drop_near_duplicates
from porchlight.llm.piece_lattice import PieceVocabulary
from porchlight.llm.pieces import sample_segmentations
from porchlight.llm.quality import keep_good_documents, train_quality
from porchlight.llm.tables import read_table
from porchlight.scratch import new_scratch_path
from porchlight.sources import files

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``."""
    configure_small_batches(spark)
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return keep_good_documents(docs.select(*COLUMNS), model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents that become blank as a result."""
    return (
        remove_repeated_lines(docs.select(*COLUMNS))
        .filter((col("n_lines_removed") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(*COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 3."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in ``benchmark``."""
    configure_small_batches(spark)
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations for each document."""
    configure_small_batches(spark)
    return sample_segmentations(docs, PieceVocabulary.load())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Output is published under the stage's name in ``out_dir`` only once complete. A rerun with the
    same directory resumes after the last completed stage, so new input needs a new directory.
    """
    base_dir = out_dir or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        if not files.exists(spark, path):
            with files.appearing_at(spark, path) as staging_path:
                settle(stage(spark, docs, sf_dir), staging_path)
        docs = spark.read.parquet(path)
    return docs
