"""Apply the corpus operators, with production settings, to a directory of tables.

The classifiers train on all but one fold and flag that fold's documents as ``held_out``, so the
output can be used to measure generalisation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from porchlight.llm.decontamination import flag_contamination
from porchlight.llm.fingerprints import to_hex
from porchlight.llm.language import identify_language, train_language_id
from porchlight.llm.line_dedup import remove_repeated_lines
from porchlight.llm.near_dedup import find_near_duplicate_groups
from porchlight.llm.piece_lattice import PieceVocabulary
from porchlight.llm.pieces import sample_segmentations
from porchlight.llm.quality import score_quality, train_quality
from porchlight.llm.substring_dedup import remove_repeated_substrings
from porchlight.llm.tables import read_table
from porchlight.llm.toxicity import score_toxicity, train_toxicity

# DuckDB equivalent of substring_dedup, reading from a ``documents`` view.
REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS gram
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, gram IS NOT NULL AND min(doc_id) OVER (PARTITION BY gram) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
), removed AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM covered
    WHERE goes
), runs AS (
    SELECT doc_id, {'start': min(place) - 1, 'end': max(place)} AS span
    FROM removed
    GROUP BY doc_id, run
), spans AS (
    SELECT doc_id, list(span ORDER BY span) AS spans FROM runs GROUP BY doc_id
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256,
    coalesce(any_value(spans.spans), []) AS removed_spans
FROM documents LEFT JOIN covered USING (doc_id) LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove word 13-grams that appear in an earlier document.

    Returns each document's word counts, removed spans and a hash of the remaining text.
    """
    return remove_repeated_substrings(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return remove_repeated_lines(_read_texts(spark, sf_dir))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle SimHash and the first id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, sf_dir)).select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matched items and overlap length."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return flag_contamination(_read_texts(spark, sf_dir), benchmark).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on four fifths of the labels."""
    docs = _read_texts(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out, *_prediction_columns("toxicity"), "n_insults"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on two thirds of the labels."""
    docs = _read_texts(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    model = train_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out, *_prediction_columns("quality"), "good_share"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents."""
    held_out = _in_fold(1, of=3)
    model = train_language_id(read_table(spark, sf_dir, "documents").filter(~held_out))
    return identify_language(_read_texts(spark, sf_dir), model).select(
        "doc_id",
        held_out,
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def sampled_segmentations(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with a round-trip check."""
    return sample_segmentations(
        _read_texts(spark, sf_dir), PieceVocabulary.load(model_path)
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _prediction_columns(score_col: str) -> tuple[Column, Column]:
    return col(score_col).alias("score"), (col(score_col) >= 0.5).cast("int").alias(
        "predicted"
    )
