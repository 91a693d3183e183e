"""Mix sources to target weights by resampling documents, using only DataFrame operations.

Word counts are aggregated per source before the shuffle, so a source of any size reduces to one
row. The documents are shuffled only if there are too many sources to broadcast the sampling rates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import Folder, temporary_folder
from airtally.llm.tables import StoredTable, store, temp_column_name, with_struct_fields

_WORD = r"[^\x20\x09-\x0D]+"
_SAMPLING_HASH_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mixture of sources.

    ``weights`` maps each source to its weight; unlisted sources get weight 0. If it is a sequence,
    weights are assigned round-robin to the sources in code point order, with the null source last.
    A total of ``budget`` times the corpus word count is allocated by weight. Each source is capped
    at ``max_repeats`` times its own word count. Any excess is redistributed to the other sources
    by weight, or left unused once all sources are capped.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`with_copies`."""
    stats_col = temp_column_name()
    return repeated(
        _with_sampling_stats(docs, mixture, size, stats_col), F.col(stats_col)["copies"]
    ).drop(stats_col)


def repeated(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times."""
    copy_col = temp_column_name()
    return df.withColumn(copy_col, F.explode(F.array_repeat(F.lit(True), copies))).drop(
        copy_col
    )


def with_copies(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Add per-source ``source_size``, ``target`` and ``rate``, and per-document ``copies``.

    Each document gets ``floor(rate)`` copies, plus one if a hash of the seed, source and id falls
    below the fractional part of the rate. Sampling is therefore deterministic, and rows with the
    same source and id, including nulls, get the same count. ``size`` is a document's token count
    and defaults to its word count. A null source is treated like any other. Empty texts are sampled
    at their source's rate, and a source with no words has a target and rate of 0. Empty input
    produces an empty result.
    """
    stats_col = temp_column_name()
    return with_struct_fields(
        _with_sampling_stats(docs, mixture, size, stats_col), F.col(stats_col)
    ).drop(stats_col)


def compute_source_rates(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> StoredTable:
    """Compute ``source_size``, ``target`` and sampling ``rate`` (target / size) per ``source``."""
    source_sizes = docs.groupBy(_source_column().alias("source")).agg(
        F.coalesce(F.sum(word_count() if size is None else size), F.lit(0)).alias(
            "source_size"
        )
    )
    with temporary_folder(docs.sparkSession, "mixing") as temp_folder:
        sources = _with_weights(source_sizes, mixture.weights, temp_folder).withColumn(
            "room", F.col("source_size") * float(mixture.max_repeats)
        )
        target = F.least(
            "room", F.col("weight") * _compute_words_per_weight(sources, mixture.budget)
        )
        rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
        return store(
            sources.select(
                "source", "source_size", target.alias("target"), rate.alias("rate")
            )
        )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _with_sampling_stats(
    docs: DataFrame, mixture: Mixture, size: Column | None, stats_col: str
) -> DataFrame:
    """Add a struct column ``stats_col`` with each document's source statistics and copy count."""
    join_key = temp_column_name()
    rates = compute_source_rates(docs, mixture, size).for_join()
    source_stats = rates.select(
        F.col("source").alias(join_key),
        F.struct("source_size", "target", "rate").alias(stats_col),
    )
    doc_hash = F.xxhash64(
        F.lit(mixture.seed), _source_column(), F.col("doc_id").cast("string")
    )
    uniform_draw = (
        F.shiftrightunsigned(doc_hash, 64 - _SAMPLING_HASH_BITS)
        / 2**_SAMPLING_HASH_BITS
    )
    rate = F.col(stats_col)["rate"]
    copies = F.floor(rate).cast("int") + (uniform_draw < rate - F.floor(rate)).cast(
        "int"
    )
    joined = docs.join(source_stats, _source_column().eqNullSafe(F.col(join_key))).drop(
        join_key
    )
    return joined.withColumn(stats_col, F.col(stats_col).withField("copies", copies))


def _with_weights(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    temp_folder: Folder,
) -> DataFrame:
    """Add each source's ``weight`` and materialise the result so that later passes are cheap."""
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(_source_column().eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return store(
            source_sizes.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0))),
            temp_folder,
        ).rows

    # Number sources within each sorted partition so that no single task has to hold them all.
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_sources = store(
        source_sizes.orderBy(F.asc_nulls_last("source")).withColumns(position_cols),
        temp_folder,
    ).rows
    partition_stats = sorted_sources.groupBy("part").agg(
        F.count("*").alias("n"), F.min("place").alias("first")
    )
    preceding_count = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    partition_offsets = partition_stats.select(
        "part", (preceding_count - F.col("first")).alias("shift")
    )
    weight_index = ((F.col("place") + F.col("shift")) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return store(
        sorted_sources.join(partition_offsets, "part").withColumn("weight", weight),
        temp_folder,
    ).rows


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight, after redistributing the excess from capped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("room") <= F.col("weight") * words_per_weight
        next_estimate = sources.select(
            F.try_divide(
                F.sum("source_size") * budget
                - F.sum(F.when(is_capped, F.col("room")).otherwise(0.0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
