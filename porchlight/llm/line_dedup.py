"""Deduplicate lines that match an earlier line exactly or within one edit, using only Spark SQL.

Two lines within one edit become equal once at most one character is deleted from each (Bocek et
al., "Fast Similarity Search in Large Dictionaries", 2007). Each line's deletion variants are
therefore hashed into join keys, and the resulting candidate pairs are verified.

Emitting a variant per character would greatly inflate the data, so two lossless filters run first.
Exact duplicates are reduced to their first occurrence. Then, since one edit leaves half of a line
unchanged, variants are generated only for lines that share a half with a different line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    isnull,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    right,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from porchlight.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    pack_documents,
    prepare_document_join,
    settle,
    unpack_documents,
)
from porchlight.operators.joins import join_lookup

_LINE_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "line_no")
_HALF_KEY_COLUMNS = ("head", "tail", "shorter_head", "shorter_tail")


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_lines_removed``.

    Lines are split on line feeds and ordered by ``doc_id``, then position. A line is removed if an
    earlier input line, in any document, is within ``max_edits`` (0 or 1) character insertions,
    deletions or substitutions. Lines are compared in full regardless of length.

    Blank lines are always kept. A null text stays null and has no lines, and a text with all its
    lines removed becomes empty. Rows with the same id and text count as one document and get the
    same result; different texts that share an id are ordered by their hash. Rows with a null id
    keep all their lines and never cause removals from other rows.
    """
    lines_to_remove = prepare_document_join(
        find_repeated_lines(docs, max_edits)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("line_no").alias("doomed"))
    )
    joined_docs = (
        pack_documents(docs)
        .join(lines_to_remove, list(DOC_KEY_COLUMNS), "left")
        .withColumn("lines", split("row.text", "\n"))
    )
    keep_indices = array_except(sequence(lit(0), array_size("lines") - 1), "doomed")
    deduped_text = array_join(transform(keep_indices, lambda i: get("lines", i)), "\n")
    return unpack_documents(
        joined_docs,
        text=when(isnull("doomed"), col("row.text")).otherwise(deduped_text),
        n_lines=zeroifnull(array_size("lines")).cast("long"),
        n_lines_removed=zeroifnull(array_size("doomed")).cast("long"),
    )


def find_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the document key and zero-based ``line_no`` of each duplicate of an earlier line."""
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    texts = select_keyed_texts(docs)
    lines = settle(
        texts.select(
            *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(btrim("line", lit(" \t\v\f\r")) != "")
        .withColumn("size", length("line"))
        .select(*_LINE_KEY_COLUMNS, *_half_keys())
    )
    # The head and tail hashes form a 128-bit line key, which determines the other two hashes.
    distinct_lines = settle(
        lines.groupBy(*_HALF_KEY_COLUMNS).agg(
            F.min(struct(*_LINE_KEY_COLUMNS)).alias("place"),
            (count("*") > 1).alias("copied"),
        )
    )
    duplicates = (
        lines.join(
            distinct_lines.filter("copied").select("head", "tail", "place"),
            ["head", "tail"],
        )
        .filter(struct(*_LINE_KEY_COLUMNS) > col("place"))
        .select(*_LINE_KEY_COLUMNS)
    )
    if max_edits == 0:
        return duplicates
    return duplicates.unionByName(
        _find_near_duplicate_lines(_find_candidate_lines(texts, distinct_lines)).select(
            "place.*"
        )
    )


def _half_keys() -> list[Column]:
    """Build hash keys for both halves of a line, at full length and one character shorter."""
    keys = []
    for size in (col("size"), col("size") - 1):
        half_size = shiftright(size, 1)
        keys.append(xxhash64(lit("head"), size, left("line", half_size)))
        keys.append(xxhash64(lit("tail"), size, right("line", size - half_size)))
    return [key.alias(name) for key, name in zip(keys, _HALF_KEY_COLUMNS)]


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the ``place`` and text of each distinct line that may have a near-duplicate."""
    halves = distinct_lines.select(
        "place.*", explode(array(*_HALF_KEY_COLUMNS)).alias("half")
    )
    shared_halves = settle(_find_duplicate_keys(halves, "half"))
    candidates = prepare_document_join(
        halves.join(shared_halves, "half", "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("line_no").alias("wanted"))
    )
    return settle(
        texts.join(candidates, list(DOC_KEY_COLUMNS))
        .withColumn("lines", split("text", "\n"))
        .withColumn("line_no", explode("wanted"))
        .select(
            struct(*_LINE_KEY_COLUMNS).alias("place"),
            get("lines", col("line_no")).alias("line"),
        )
        .distinct()
    )


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().filter("count > 1").select(key)


def _find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each line that is one edit away from an earlier line.

    Lines that produce a variant by the same deletion are equally distant from any other line with
    that variant. Using the earliest as their representative avoids a self-join within each group.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _hash_deletion_variants(lines.repartition(n_partitions, "place"))
    variants = settle(
        variants.join(settle(_find_duplicate_keys(variants, "key")), "key", "left_semi")
    )
    representatives = variants.groupBy("key", "deleted").agg(
        F.min("place").alias("earlier")
    )
    candidate_pairs = (
        join_lookup(variants, representatives.drop("deleted"), "key")
        .filter(col("earlier") < col("place"))
        .select("place", "earlier", "before", "after")
        .distinct()
        .join(lines, "place")
        .join(
            lines.withColumnsRenamed({"place": "earlier", "line": "other"}), "earlier"
        )
    )
    # A common prefix and suffix do not affect edit distance, so skip them to speed up long lines.
    within_one_edit = (
        (left("line", "before") == left("other", "before"))
        & (right("line", "after") == right("other", "after"))
        & (levenshtein(_extract_block("line"), _extract_block("other"), 1) >= 0)
    )
    return candidate_pairs.filter(within_one_edit).select("place").distinct()


def _hash_deletion_variants(lines: DataFrame) -> DataFrame:
    """Emit a ``key`` for each unmodified line (``deleted`` 0) and each single-character deletion.

    Hashing every variant in full would be quadratic in the line length. Instead, variants are
    split into blocks of about the square root of that length. The text ``before`` and ``after`` a
    block is hashed once, and only the block is rehashed for each deletion within it.
    """
    variant_size = length("line") - col("shortened")
    block_size = greatest(lit(32), sqrt("size").cast("int"))
    deletions = sequence(lit(1), length("block"))
    block_variant = when(col("deleted") == 0, col("block")).otherwise(
        overlay("block", lit(""), "deleted", 1)
    )
    return (
        lines.withColumn("shortened", explode(lit([0, 1])))
        .withColumn("size", variant_size)
        .withColumn("before", explode(sequence(lit(0), col("size"), block_size)))
        .withColumn("after", greatest(lit(0), col("size") - col("before") - block_size))
        .withColumn(
            "frame", xxhash64("size", left("line", "before"), right("line", "after"))
        )
        .withColumn("block", _extract_block("line"))
        .withColumn(
            "deleted",
            explode(when(col("shortened") == 1, deletions).otherwise(lit([0]))),
        )
        .withColumn("key", xxhash64("frame", block_variant))
        .select("place", "before", "after", "deleted", "key")
    )


def _extract_block(line: str) -> Column:
    block_size = length(line) - col("before") - col("after")
    return substring(line, col("before") + 1, block_size)
