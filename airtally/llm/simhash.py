"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

If two fingerprints are within Hamming distance ``d``, at least one half is within ``d // 2``. Each
half is therefore used as a bucket key. Every fingerprint probes the buckets within that radius of
its own half, then checks the full distance to each candidate. Oversized buckets are recursively
re-indexed on the halves of their remaining bits instead of being scanned. This finds every matching
pair and bounds the work per fingerprint regardless of the number of near duplicates. Exact
duplicates are collapsed to one fingerprint up front.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder, temporary_folder
from airtally.llm.components import connected_components
from airtally.llm.tables import kept_documents, row_key, store, sanitize_text
from airtally.llm.tasks import make_row_udf

_BITS = 64
_SEED = 42
_MAX_SHINGLES_IN_MEMORY = 65_535
_BUCKET_COLUMNS = ["free", "key"]


def simhash(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint as a long: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Text with no words, including null, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_udf = make_row_udf(partial(_compute_simhash, shingle_words), "long")
    return simhash_udf(sanitize_text(text).cast("binary"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge. Each connected component is
    labelled with its smallest id, and exactly one row with that id is kept. Null ids sort last, so
    a component's id is null only if all of its ids are. Texts with no words are duplicates of each
    other. Empty input gives an empty result. ``bucket_size`` is the maximum number of fingerprints
    in a bucket before it is re-indexed; it affects performance but not the result.
    """
    fingerprints = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        F.monotonically_increasing_id().alias("row_number"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    members = store(fingerprints).rows
    with temporary_folder(docs.sparkSession, "simhash") as scratch:
        representatives = store(
            _find_component_representatives(members, max_distance, bucket_size, scratch)
        )
    return members.join(
        representatives.for_iterative_join(), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("row_number") == F.col("first_row"), F.lit(True)).alias(
            "kept"
        ),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` marks as kept, with all columns unchanged."""
    return kept_documents(docs, near_duplicates(docs, shingle_words, max_distance))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, scratch: Folder
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the smallest in its connected component.

    ``fingerprints`` must be deduplicated. It is read several times, so it should be materialised.
    """
    if max_distance < 0 or bucket_size < 2:
        raise ValueError("max_distance must be at least 0, and bucket_size at least 2")
    nodes = fingerprints.select(F.col("fingerprint").alias("node"))
    roots = connected_components(
        _find_neighbours(nodes, max_distance, bucket_size, scratch), scratch
    )
    return roots.for_iterative_join().toDF("fingerprint", "root")


def _find_component_representatives(
    members: DataFrame, max_distance: int, bucket_size: int, scratch: Folder
) -> DataFrame:
    """Map each fingerprint in a multi-row component to its representative's id and row number."""
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "row_key", "row_number"
    )
    aggregations = F.count("*").alias("size"), F.min(sort_key).alias("first")
    fingerprint_groups = store(
        members.groupBy("fingerprint").agg(*aggregations), scratch
    ).rows
    roots = cluster_fingerprints(fingerprint_groups, max_distance, bucket_size, scratch)
    root = F.coalesce("root", "fingerprint")
    clustered = fingerprint_groups.join(roots, "fingerprint", "left").withColumn(
        "root", root
    )
    representatives = (
        clustered.groupBy("root")
        .agg(F.sum("size").alias("size"), F.min("first").alias("first"))
        .filter("size > 1")
        .selectExpr("root", "first.doc_id as first_id", "first.row_number as first_row")
    )
    representative_lookup = store(representatives, scratch).for_iterative_join()
    return (
        clustered.select("fingerprint", "root")
        .join(representative_lookup, "root")
        .drop("root")
    )


def _find_neighbours(
    nodes: DataFrame, max_distance: int, bucket_size: int, scratch: Folder
) -> DataFrame:
    """Return rows of ``node`` and a ``neighbours`` array, covering every edge at least once.

    A bucket's ``key`` is the fingerprint with ``width`` bits masked out, starting at bit ``free``.
    A probe's ``target`` is its fingerprint with bits flipped to match the bucket being probed.
    """
    entries = nodes.withColumn("free", F.lit(0))
    # Repartition first: a small fingerprint file explodes into too many probes for one task.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = entries.repartition(n_partitions, "node").withColumn(
        "target", F.col("node")
    )
    matches = F.filter(
        "members",
        lambda other: _hamming_distance("node", other).between(1, max_distance),
    )
    edge_dfs, width = [], _BITS
    while True:
        width //= 2
        entries = _split_free_bits(entries, width).select(
            "node", "free", _key("node", width)
        )
        probes = _expand_probes(_split_free_bits(probes, width), width, max_distance)
        if not edge_dfs:
            # Matching is symmetric, so only the fingerprint with the greater half needs to probe.
            probes = probes.filter(F.col("target") <= F.col("node"))
        bucket_counts = entries.groupBy(*_BUCKET_COLUMNS).count()
        oversized = store(bucket_counts.filter(F.col("count") > bucket_size), scratch)
        buckets = (
            entries.join(oversized.for_iterative_join(), _BUCKET_COLUMNS, "left_anti")
            .groupBy(*_BUCKET_COLUMNS)
            .agg(F.collect_list("node").alias("members"))
        )
        # Force a sort-merge join. Spark's size estimate ignores the explode, so it would collect
        # all probes on the driver to broadcast them.
        candidates = probes.join(
            store(buckets, scratch).rows.hint("merge"), _BUCKET_COLUMNS
        )
        edge_dfs.append(
            candidates.select("node", matches.alias("neighbours")).filter(
                "size(neighbours) > 0"
            )
        )
        if oversized.rows.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        entries, probes = (
            store(
                df.join(oversized.for_iterative_join(), _BUCKET_COLUMNS, "left_semi"),
                scratch,
            ).rows
            for df in (entries, probes)
        )


def _split_free_bits(df: DataFrame, width: int) -> DataFrame:
    """Emit one row per half of the free bits, with that half ``keyed`` and the other ``free``."""
    free_offset = F.col("free")
    half_offset = F.col("half")
    exploded = df.withColumn("half", F.explode(F.lit([0, width])))
    return exploded.withColumns(
        {"keyed": free_offset + half_offset, "free": free_offset + width - half_offset}
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe to all variants of its keyed half within half its remaining distance."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    shifted_mask = F.call_function("shiftleft", F.col("flip"), F.col("keyed"))
    return (
        probes.withColumn("flip", F.explode(F.lit(np.array(flip_masks, np.int64))))
        .filter(
            2 * F.bit_count("flip")
            <= max_distance - _hamming_distance("node", F.col("target"))
        )
        .withColumn("target", F.col("target").bitwiseXOR(shifted_mask))
        .select("node", "target", "free", _key("target", width))
    )


def _key(column: str, width: int) -> Column:
    free_mask = F.call_function(
        "shiftleft", F.lit((1 << width) - 1).cast("long"), F.col("free")
    )
    return F.col(column).bitwiseAND(F.bitwise_not(free_mask)).alias("key")


def _hamming_distance(name: str, other: Column) -> Column:
    return F.bit_count(F.col(name).bitwiseXOR(other))


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_IN_MEMORY):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_IN_MEMORY].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
