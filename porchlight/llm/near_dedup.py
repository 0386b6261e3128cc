"""Cluster near-duplicate documents by shingle SimHash and keep one document per cluster.

Identical fingerprints are deduplicated first. Block tables generate candidate pairs, which are
compared using bit planes. Each task emits a spanning forest instead of all of its edges.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from porchlight.llm import arrays
from porchlight.llm.bit_planes import LANES, BitPlanes
from porchlight.llm.block_tables import BlockTables, Tiles
from porchlight.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_documents,
    map_texts,
    settle,
    unpack_documents,
)
from porchlight.llm.fingerprints import bitwise_majority_vote
from porchlight.llm.texts import Words
from porchlight.operators.components import connected_components
from porchlight.operators.joins import join_lookup

_SEED = 42
_PAIR_BATCH_SIZE = 1 << 22


def shingle_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its shingle hashes.

    ASCII letters are lower-cased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words, including duplicates, is joined by spaces and hashed with XXH64 and
    seed 42. A shorter text is one shingle; a null text, or one without words, returns 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "value long", text)[
        "value"
    ]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, tables: BlockTables = BlockTables(radius=3)
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if they differ in at most ``tables.radius`` bits, and each connected
    component is identified by its smallest ``doc_id``. Texts without words have fingerprint 0 and
    are linked like any other. Duplicate input rows are preserved. Rows with a null id still
    connect other rows, and a component containing only such rows has a null id.
    """
    fingerprint = shingle_simhash("row.text", shingle_words).alias("fingerprint")
    doc_hashes = settle(pack_documents(docs).select(*DOC_KEY_COLUMNS, fingerprint))
    return doc_hashes.join(
        find_fingerprint_components(doc_hashes, tables), "fingerprint"
    ).select(*DOC_KEY_COLUMNS, "fingerprint", "component_id")


def find_fingerprint_components(
    doc_hashes: DataFrame, tables: BlockTables
) -> DataFrame:
    """Map each distinct fingerprint in ``(doc_id, fingerprint)`` rows to its ``component_id``."""
    nodes = settle(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = tables.scan(
        nodes.select("fingerprint"),
        partial(_link_tiles, tables.radius),
        "node long, neighbour long",
    )
    roots = connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )
    node_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return settle(
        join_lookup(node_roots, components, "root").select(
            "fingerprint", "component_id"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, tables: BlockTables = BlockTables(radius=3)
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicate_groups` component.

    All rows with that id in the component are kept, as are rows with a null id.
    """
    duplicate_keys = settle(
        find_near_duplicate_groups(docs, shingle_words, tables)
        .filter(col("doc_id") != col("component_id"))
        .select(*DOC_KEY_COLUMNS)
    )
    return unpack_documents(
        pack_documents(docs).join(duplicate_keys, list(DOC_KEY_COLUMNS), "left_anti")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray]:
    words = Words.exact(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    data = words.data.tobytes()
    spans = zip(words.offsets[starts].tolist(), (words.offsets[ends] - 1).tolist())
    shingles = [data[start:end] for start, end in spans]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    return (bitwise_majority_vote(hashes, arrays.sizes_to_bounds(shingle_counts)),)


def _link_tiles(radius: int, tiles: Tiles) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within these tiles."""
    planes = BitPlanes(tiles.fingerprints)
    values, nodes = np.unique(tiles.fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(values))
    for batch in arrays.split_by_cost(tiles.high - tiles.low + LANES, _PAIR_BATCH_SIZE):
        probes, matches = planes.within(
            tiles.fingerprints[batch], tiles.low[batch], tiles.high[batch], radius
        )
        roots = _union_components(roots, nodes[batch][probes], nodes[matches])
    has_parent = roots != np.arange(len(values))
    return pa.record_batch(
        {"node": values[has_parent], "neighbour": values[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its component's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
