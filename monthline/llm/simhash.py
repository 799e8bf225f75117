"""Near-duplicate document detection with SimHash.

A text's 64-bit fingerprint sets each bit that is set in over half of its shingle hashes. Two
fingerprints match if their Hamming distance is at most ``max_distance``. Each differing bit affects
one byte, so matching fingerprints agree in at least 8 - ``max_distance`` byte positions. An
inverted index from positional bytes to fingerprints generates candidate pairs. Pairs that share
that minimum number of bytes are then verified by exact Hamming distance.

A posting list keyed on a single byte would hold 1/256 of a large corpus, so the index key uses
enough positional bytes to keep the lists short. The key length does not affect which pairs match.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.llm.bloom import bloom_filter_join
from monthline.llm.rows import document_key, for_each_value, pack_rows, unpack_rows
from monthline.llm.skew import salted_join
from monthline.llm.tiles import SLICE_ROWS, link_bucket_members
from monthline.operators.components import connected_components
from monthline.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
MAX_POSTING_LIST_LENGTH = 128


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a long.

    A-Z is lowercased and the text is split on ASCII whitespace. Each window of ``shingle_words``
    words is joined by spaces and hashed with XXH64; a shorter text forms a single shingle. Null or
    blank text has fingerprint 0.
    """
    simhash_udf = for_each_value(
        lambda: partial(_compute_simhash, shingle_words), pa.int64()
    )
    return simhash_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all of those ids are null. Null and blank texts are matched like any other. Other
    columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group.

    Null and blank texts belong to one group. Ties between different texts with the same id are
    broken by hash, and rows with the same id and text are deduplicated to a single row.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    keep_flags = grouped.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    keep_flags = materialize(keep_flags.filter("count > 1 OR NOT stays"))
    keyed_docs = pack_rows(docs, key=document_key())
    row_count = F.col("count")
    unique_docs = bloom_filter_join(
        keyed_docs, keep_flags, "key", "left", copies=row_count
    ).filter("stays IS NULL")
    exact_duplicates = bloom_filter_join(
        keyed_docs, keep_flags.filter("stays"), "key", copies=row_count
    )
    deduplicated = exact_duplicates.groupBy("key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unpack_rows(unique_docs.select("row").union(deduplicated.select("row")))


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    target_list_length: float = MAX_POSTING_LIST_LENGTH,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return edges that connect all nodes with matching fingerprints.

    ``nodes`` must have a ``node`` column and a ``fingerprint`` column of distinct values.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, so that a whole byte is shared"
        )
    n_nodes, key_bytes = nodes.count(), 1
    while (
        key_bytes < 8 - max_distance and n_nodes > target_list_length * 256**key_bytes
    ):
        key_bytes += 1
    # Matching fingerprints agree in at least key_bytes of the first max_distance + key_bytes bytes.
    bucket_keys = [
        F.xxhash64(F.lit(list(positions)), *map(_fingerprint_byte, positions))
        for positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]
    postings = nodes.select(
        "node", "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    return link_bucket_members(
        postings, partial(_make_hamming_matcher, max_distance), slice_rows
    )


def _fingerprint_byte(position: int) -> Column:
    return F.shiftright("fingerprint", 8 * position).bitwiseAND(255)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``keeper``).

    Only distinct fingerprints are indexed, so exact duplicates share a single entry.
    """
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint_col)
    )
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    min_key = F.min(nulls_last_key).alias("node")
    row_count = F.count("*").alias("count")
    nodes = materialize(doc_fingerprints.groupBy("fingerprint").agg(min_key, row_count))
    components = connected_components(
        materialize(link_fingerprints(nodes, max_distance))
    )
    representatives = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("leader", "node")["key"].alias("keeper")
    )
    return salted_join(doc_fingerprints, representatives, ["fingerprint"], sizes=nodes)


@shipped
def _compute_simhash(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    majority_bits = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority_bits).tobytes(), signed=True)


def _make_hamming_matcher(max_distance: int, members: pa.Table):
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)

    def match_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        diff_bits = fingerprints[left] ^ fingerprints[right]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        return left[matches], right[matches]

    return match_pairs
