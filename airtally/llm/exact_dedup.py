"""Exact deduplication using composable polynomial fingerprints (Karp and Rabin, 1987).

A text's fingerprint is the sum of ``byte[i] * base ** i`` modulo a prime. Each chunk contributes
its own hash times ``base ** offset``, so the chunks of a very large text can be hashed by different
tasks and summed in any order. Fingerprints only identify candidates: texts that share one are
compared chunk by chunk, so the result is exact even with hash collisions.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder, temporary_folder
from airtally.llm.tables import kept_documents, row_key, store, sanitize_text
from airtally.llm.tasks import make_row_udf

_LIMB_BITS = 31
_CANDIDATE_KEY_COLUMNS = ["n_bytes", "fingerprint"]


@dataclass(frozen=True)
class Fingerprinter:
    """Chunks and hashes texts. The settings do not affect which texts are considered equal."""

    chunk_bytes: int = 64 * 1024
    modulus: int = 2**61 - 1
    base: int = 1_181_783_497_276_652_981

    def __post_init__(self) -> None:
        if not (1 <= self.chunk_bytes <= 2**24 and 2 <= self.modulus < 2**62):
            raise ValueError(
                "chunks hold up to 2**24 bytes, and the modulus is below 2**62"
            )

    def chunks(self, text: bytes) -> list[bytes]:
        """Split the text into chunks, lowercasing ASCII letters."""
        offsets = range(0, len(text), self.chunk_bytes)
        return [text[offset : offset + self.chunk_bytes].lower() for offset in offsets]

    def share(self, chunk: bytes, index: int = 0) -> int:
        """Return the partial hash that the chunk at ``index`` contributes to the fingerprint."""
        low, high = _power_limbs(self)[:, : len(chunk)] @ np.frombuffer(
            chunk.lower(), np.uint8
        )
        shift = pow(self.base, index * self.chunk_bytes, self.modulus)
        return (int(low) + (int(high) << _LIMB_BITS)) * shift % self.modulus


@cache
def _power_limbs(hasher: Fingerprinter) -> np.ndarray:
    """Return the powers of the base as low and high limbs, so per-chunk sums fit in 64 bits."""
    powers = [1]
    for _ in range(hasher.chunk_bytes - 1):
        powers.append(powers[-1] * hasher.base % hasher.modulus)
    high, low = np.divmod(np.array(powers, np.int64), 1 << _LIMB_BITS)
    return np.stack([low, high])


def exact_duplicates(
    docs: DataFrame,
    hasher: Fingerprinter = Fingerprinter(),
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``row_key`` for each input row.

    Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty.
    Exactly one row per group is kept, even in a tie: the one with the largest id, with null ids
    ranked lowest. Empty input produces an empty result. ``carry`` specifies additional small
    columns to compute during the scan and pass through to the output.

    Groups are only aggregated or joined, so a group of any size is distributed across tasks.
    """
    carry = carry or {}
    extra_cols = {
        f"carried_{index}": column for index, column in enumerate(carry.values())
    }
    texts = docs.select(
        row_key().alias("row_key"), sanitize_text().cast("binary").alias("text")
    )
    with temporary_folder(docs.sparkSession, "exact-dedup") as temp_dir:
        fingerprints = _compute_fingerprints(docs, texts, hasher, extra_cols)
        members = _with_variant(fingerprints, texts, hasher, temp_dir)
    group_keys = [*_CANDIDATE_KEY_COLUMNS, "variant"]
    sort_key = F.struct("doc_id", "row_key", "row_number")
    duplicate_groups = store(
        members.groupBy(*group_keys)
        .agg(F.count("*").alias("group_size"), F.max(sort_key).alias("best"))
        .filter(F.col("group_size") > 1)
        .select(
            *group_keys,
            "group_size",
            F.col("best.doc_id").alias("keep_id"),
            F.col("best.row_number").alias("keep_row"),
        )
    )
    return members.join(duplicate_groups.for_join(), group_keys, "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row_number") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "row_key",
        *(F.col(temp_name).alias(name) for temp_name, name in zip(extra_cols, carry)),
    )


def drop_exact_duplicates(
    docs: DataFrame, hasher: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, with all columns unchanged."""
    return kept_documents(docs, exact_duplicates(docs, hasher))


def _chunk_rows(texts: DataFrame, hasher: Fingerprinter) -> DataFrame:
    """Explode ``text`` into one row per ``chunk``, with its ``index``."""
    chunked = texts.withColumn(
        "text", make_row_udf(hasher.chunks, "array<binary>")("text")
    )
    return chunked.select("*", F.posexplode("text").alias("index", "chunk")).drop(
        "text"
    )


def _compute_fingerprints(
    docs: DataFrame,
    texts: DataFrame,
    hasher: Fingerprinter,
    extra_cols: Mapping[str, Column],
) -> DataFrame:
    """Compute each row's byte length and fingerprint, dropping the text.

    The first chunk, which is the whole text for most rows, is hashed during the scan. Any remaining
    chunks are shuffled across the cluster.
    """
    hash_udf = make_row_udf(hasher.share, "long")
    text = sanitize_text().cast("binary")
    head_hashes = store(
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            F.monotonically_increasing_id().alias("row_number"),
            F.octet_length(text).alias("n_bytes"),
            hash_udf(F.substring(text, 1, hasher.chunk_bytes)).alias("fingerprint"),
            *(column.alias(name) for name, column in extra_cols.items()),
        )
    ).rows
    if head_hashes.filter(F.col("n_bytes") > hasher.chunk_bytes).isEmpty():
        return head_hashes
    tail_hashes = store(
        _chunk_rows(texts.filter(F.octet_length("text") > hasher.chunk_bytes), hasher)
        .filter(F.col("index") > 0)
        .distinct()
        .select(
            "row_key", hash_udf("chunk", "index").cast("decimal(28)").alias("share")
        )
        .groupBy("row_key")
        .agg((F.sum("share") % hasher.modulus).cast("long").alias("tail"))
    )
    full_hash = (F.col("fingerprint") + F.coalesce("tail", F.lit(0))) % hasher.modulus
    joined = head_hashes.join(tail_hashes.for_join(), "row_key", "left")
    return joined.withColumn("fingerprint", full_hash).drop("tail")


def _with_variant(
    fingerprints: DataFrame, texts: DataFrame, hasher: Fingerprinter, temp_dir: Folder
) -> DataFrame:
    """Add a ``variant`` column that distinguishes different texts whose fingerprints collide.

    Candidate chunks are aggregated to a min and max per index, so a task emits two chunks per index
    no matter how many duplicates it reads. Where min and max differ, each version of the chunk is
    identified by the smallest ``row_key`` that contains it. A text's variant lists these ids.
    """
    duplicate_keys = (
        fingerprints.groupBy(*_CANDIDATE_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    candidates = fingerprints.join(
        store(duplicate_keys, temp_dir).for_join(), _CANDIDATE_KEY_COLUMNS, "left_semi"
    )
    candidate_table = store(
        candidates.select("row_key", *_CANDIDATE_KEY_COLUMNS).distinct(), temp_dir
    )
    chunks = _chunk_rows(candidate_table.joined_to(texts, "row_key"), hasher)
    chunk_keys = [*_CANDIDATE_KEY_COLUMNS, "index"]
    compared = chunks.groupBy(*chunk_keys).agg(
        (F.min("chunk") != F.max("chunk")).alias("differs")
    )
    collisions = store(compared.filter("differs"), temp_dir)
    if collisions.rows.isEmpty():
        return fingerprints.withColumn("variant", F.lit(""))

    versions = store(
        chunks.join(collisions.for_join(), chunk_keys, "left_semi"), temp_dir
    ).rows
    version_ids = store(
        versions.groupBy(*chunk_keys, "chunk").agg(F.min("row_key").alias("name")),
        temp_dir,
    )
    variants = store(
        versions.join(version_ids.for_join(), [*chunk_keys, "chunk"])
        .groupBy("row_key")
        .agg(
            F.to_json(F.array_sort(F.collect_set(F.struct("index", "name")))).alias(
                "variant"
            )
        )
    )
    return fingerprints.join(variants.for_join(), "row_key", "left").fillna(
        {"variant": ""}
    )
