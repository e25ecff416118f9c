"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so all copies map to one graph node. `pigeonring` finds edges
between distinct fingerprints, and connected components are computed with iterative joins. Only
fingerprints are shuffled.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import apply_text_udf
from reelhouse.llm.pigeonring import find_near_duplicate_edges
from reelhouse.llm.verdicts import filter_by_doc_keys, prepare_lookup_table, row_digest
from reelhouse.operators.graph import connected_components
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize

SEED = 42

# Row b holds the bits of byte value b, least significant first.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_OFFSETS = np.arange(8, dtype=np.uint16) * 256


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `fingerprint` (long) and `component_id` per row.

    ASCII letters are lowercased, and each shingle of `shingle_words` words is hashed; a shorter
    text is a single shingle. A fingerprint bit is set if it is set in more than half of the hashes,
    so ties give 0. Texts with no words, including nulls, get fingerprint 0 and cluster normally.

    `component_id` is the smallest id reachable through fingerprints within Hamming distance
    `max_distance` of each other. Duplicate rows are preserved. Null ids are ignored when taking the
    minimum, so `component_id` is null only if every member has a null id.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to one row per `near_duplicate_groups` cluster, preserving all columns.

    Keeps the row with the smallest id. On ties, including duplicate rows, exactly one is kept.
    """
    digest = row_digest(["text"])
    members = materialize(_assign_components(docs, shingle_words, max_distance))
    versions = members.groupBy("root", "component_id", "doc_id", "digest").count()
    min_id_versions = versions.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_digests = min_id_versions.groupBy("root").agg(
        F.min("digest").alias("winner")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("digest") == F.col("winner")
    )
    duplicate_keys = materialize(
        join_key_aggregates(versions, canonical_digests, "root")
        .select("doc_id", "digest", "count", is_canonical.alias("stays"))
        .filter("NOT stays OR count > 1")
    )
    unique_docs = filter_by_doc_keys(
        docs, prepare_lookup_table(duplicate_keys), digest, "anti"
    )
    if (canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        return unique_docs
    copies = filter_by_doc_keys(
        docs, prepare_lookup_table(canonical_keys), digest, "semi"
    )
    deduplicated = copies.groupBy("doc_id", digest).agg(
        F.first(F.struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed long."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    byte_values = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    histograms = np.bincount(byte_values.ravel(), minlength=8 * 256).reshape(8, 256)
    majority_bits = 2 * (histograms @ _BITS_OF_BYTE) > len(hashes)
    return int(np.packbits(majority_bits, bitorder="little").view("<i8")[0])


def _chunk_fingerprints(shingle_words: int, texts: pa.Array) -> list[int]:
    return [
        fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    ]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, digest, fingerprint, component id and component `root` fingerprint."""
    simhash = apply_text_udf(docs, partial(_chunk_fingerprints, shingle_words), "long")
    doc_fingerprints = materialize(
        docs.select(
            "doc_id", row_digest(["text"]).alias("digest"), simhash.alias("fingerprint")
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )
    nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    components = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labeled_nodes = join_key_aggregates(nodes.drop("first_id"), components, "root")
    return join_key_aggregates(doc_fingerprints, labeled_nodes, "fingerprint")
