"""Shared Spark helpers for the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from porchlight.llm.texts import SLICE_BYTES, iter_slices
from porchlight.scratch import new_scratch_path
from porchlight.session import enable_pickle_by_value

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Composite document key. The text hash distinguishes different texts that share an id.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select :data:`DOC_KEY_COLUMNS` and ``text``, dropping rows with a null id or text."""
    return docs.where(isnotnull("doc_id") & isnotnull("text")).select(
        *_doc_key_exprs(), "text"
    )


def _doc_key_exprs() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select :data:`DOC_KEY_COLUMNS` and nest all columns in ``row`` to avoid name collisions."""
    return docs.select(*_doc_key_exprs(), F.struct("*").alias("row"))


def unpack_documents(rows: DataFrame, **added: Column) -> DataFrame:
    """Reverse :func:`pack_documents`. Added columns replace existing ones with the same name."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in added.items()}
    return rows.select(*columns.values())


def prepare_document_join(doc_results: DataFrame) -> DataFrame:
    """Materialize a narrow per-document table and hint a shuffle hash join with the texts.

    The table grows with the corpus, so it is never broadcast. Using it as the build side of the
    join avoids sorting the texts.
    """
    return settle(doc_results).hint("shuffle_hash")


def map_texts(
    batch_fn: Callable[..., Sequence[np.ndarray | pa.Array]],
    fields: str,
    text: Column | str,
    *extra_columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to size-limited slices of whole texts, returning a ``fields`` struct."""
    enable_pickle_by_value()
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_slices(columns[0], slice_bytes):
            values = batch_fn(*(column[row_slice] for column in columns))
            chunks.append(
                pa.StructArray.from_arrays(values, schema.names).cast(arrow_type)
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, schema)(make_valid_utf8(text), *extra_columns)


def configure_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few slices each. Results are unaffected.

    The JVM and Python both retain buffers sized to the largest batch they have seen. This matters
    when an application alternates between Python stages and shuffles that fill the heap.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once."""
    packed_docs = docs.select(F.struct("*").alias("row"), struct.alias("added"))
    field_names = packed_docs.schema["added"].dataType.names
    return unpack_documents(
        packed_docs, **{name: col("added")[name] for name in field_names}
    )


def settle(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to a new Parquet directory, clean up its shuffle files, and read it back.

    This truncates the lineage, so the result is neither recomputed downstream nor lost with an
    executor. A job then needs scratch space only for its largest step, not for all steps combined.
    If ``path`` is omitted, the table is written under the shared scratch directory.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
