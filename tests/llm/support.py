"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}

# Column names that the operators use internally, and names that need quoting.
CLASHING_NAMES = (
    *"size rate target copies weight score label counts kept fingerprint row_key row row_number"
    " variant root node count digest payload host wrapper n_words detections token_ids".split(),
    "a.b",
    "two words",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "É é İ ß ﬁ   \x1c 北京 🙂 é \x00 ▁",
    "a b c a b c\nline\n\nline\n line\n#$ <|>",
    "x" * 70_000,
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo an el or us".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_low_quality_text(seed: int) -> str:
    """Generate text degraded with all caps, symbol noise or a single repeated word."""
    words = prose(seed).split()
    variants = [
        [f"{w.upper()}!!" for w in words],
        [f"{w}###" for w in words],
        words[:1] * 99,
    ]
    return " ".join(variants[seed % 3])


TEXTS = [make_low_quality_text(n) if n % 4 == 0 else prose(n) for n in range(160)]
LABELS = [(n, int(n % 4 != 0)) for n in range(160)]


def build_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, r)) for r in rows], SCHEMAS[name]
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table("documents", rows)).coalesce(2)


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table("pages", rows)).coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate id and a null id."""
    rows = [
        (n, text, None if n % 3 else "web") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (20, prose(1), "books")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (20, prose(2), "books"),
        (None, prose(3), "web"),
    ]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all three tables as Parquet and return the folder path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def texts_by_id(data_dir: str) -> dict[int, str]:
    table = run_sql("SELECT doc_id, coalesce(text, '') FROM documents", data_dir)
    return dict(zip(*table.to_pydict().values()))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_inner_join_strategies(plan: str) -> set[str]:
    """Return the strategies used for inner joins in a physical plan."""
    return set(re.findall(r"(\w+Join)\b.*\bInner\b", plan))
