"""A two-level index over sorted lines, each starting with a key followed by a space.

Spark sorts the lines into shards. Each shard is a file of compressed blocks, with a sparse index
(``directory``) of each block's first key and byte range. A lookup routes each key to its candidate
shards, binary searches their sparse indexes, and reads only the relevant blocks.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.llm.archive_files import ArchiveFolder, read_member
from airtally.llm.tasks import map_rows, make_row_udf

_SHARD_SCHEMA = "first_key string, last_key string, blocks string, directory string"

# The manifest truncates each shard's first and last keys to this length. With at most one shard per
# shuffle partition, this bounds the size of the manifest, which is broadcast for every search.
_ROUTING_PREFIX_CHARS = 200


def write_index(lines: DataFrame, folder: Folder, lines_per_block: int) -> None:
    """Index a single-column DataFrame. Sorting by the full line lets a hot key span shards."""
    folder.create()
    sorted_df = lines.toDF("line").orderBy("line")
    shards = map_rows(
        sorted_df, partial(_write_shard, folder.uri(), lines_per_block), _SHARD_SCHEMA
    )
    shards.write.parquet((folder / "shards").path)


def search_index(
    keys: DataFrame, folder: Folder, as_prefixes: bool = False
) -> DataFrame:
    """Look up a single-column DataFrame of keys or prefixes, returning each matching line once."""
    spark = keys.sparkSession
    manifest = spark.read.schema(_SHARD_SCHEMA).parquet((folder / "shards").path)
    shards = spark.sparkContext.broadcast(sorted(map(tuple, manifest.collect())))

    def find_shards(key: str) -> list[tuple[str, str]]:
        routing_key = key[:_ROUTING_PREFIX_CHARS]
        prefix_length = len(key) if as_prefixes else None
        start = bisect_left(shards.value, routing_key, key=itemgetter(1))
        end = bisect_right(
            shards.value, routing_key, key=lambda shard: shard[0][:prefix_length]
        )
        return [shard[2:] for shard in shards.value[start:end]]

    route_udf = make_row_udf(
        find_shards, "array<struct<blocks string, directory string>>"
    )
    routed = keys.toDF("key").distinct().withColumn("shards", route_udf("key"))
    lookups = routed.select(F.inline("shards"), "key").repartition("blocks")
    sorted_df = lookups.sortWithinPartitions("blocks", "key")
    return map_rows(
        sorted_df, partial(_search_shards, folder.uri(), as_prefixes), "line string"
    )


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _write_shard(
    uri: str, lines_per_block: int, rows: Iterator[tuple[str]]
) -> Iterator[tuple]:
    lines = map(itemgetter(0), rows)
    block = list(islice(lines, lines_per_block))
    if not block:
        return
    folder = ArchiveFolder(uri)
    first_line = block[0]
    entries = []
    with folder.create(".cdx.gz") as block_writer:
        while block:
            offset, length = block_writer.append(
                "".join(f"{line}\n" for line in block).encode()
            )
            entries.append(f"{_extract_key(block[0])} {offset} {length}\n")
            last_line, block = block[-1], list(islice(lines, lines_per_block))
    with folder.create(".idx.gz") as index_writer:
        index_writer.append("".join(entries).encode())
    yield _extract_key(first_line)[:_ROUTING_PREFIX_CHARS], _extract_key(last_line)[
        :_ROUTING_PREFIX_CHARS
    ], block_writer.name, index_writer.name


def _search_shards(
    uri: str, as_prefixes: bool, lookups: Iterator[tuple[str, str, str]]
) -> Iterator[tuple[str]]:
    for (blocks_file, index_file), rows in groupby(lookups, itemgetter(0, 1)):
        keys = map(itemgetter(2), rows)
        yield from zip(
            search_shard(ArchiveFolder(uri), blocks_file, index_file, keys, as_prefixes)
        )


def search_shard(
    folder: ArchiveFolder,
    blocks_file: str,
    index_file: str,
    keys: Iterator[str],
    as_prefixes: bool = False,
) -> Iterator[str]:
    """Yield each line of a shard that matches the sorted keys once, without rereading blocks."""
    with folder.open(index_file) as file:
        entries = _decode_lines(read_member(file, 0, file.size()))
    with folder.open(blocks_file) as file:

        @lru_cache(maxsize=2)
        def read_block(entry: str) -> list[str]:
            return _decode_lines(read_member(file, *map(int, entry.split(" ")[1:])))

        for prefix in _drop_covered_prefixes(
            key if as_prefixes else f"{key} " for key in keys
        ):
            # Matches may start in the block just before the first matching index entry.
            entry_range = _find_prefix_range(entries, prefix)
            for lines in map(
                read_block, entries[max(entry_range.start - 1, 0) : entry_range.stop]
            ):
                yield from lines[_find_prefix_range(lines, prefix)]


def _drop_covered_prefixes(prefixes: Iterator[str]) -> Iterator[str]:
    """Filter sorted prefixes, skipping any that start with an earlier prefix."""
    previous = None
    for prefix in prefixes:
        if previous is None or not prefix.startswith(previous):
            yield (previous := prefix)


def _find_prefix_range(lines: list[str], prefix: str) -> slice:
    end = bisect_right(lines, prefix, key=lambda line: line[: len(prefix)])
    return slice(bisect_left(lines, prefix), end)


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]
