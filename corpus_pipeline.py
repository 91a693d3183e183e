"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output.
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. All stages but the
last return rows of ``docs`` with every column unchanged, regardless of its name. In every stage,
null text is treated as empty, long text is not truncated, null ids are allowed, and empty input
produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from airtally.llm import queries
from airtally.llm.exact_dedup import drop_exact_duplicates
from airtally.llm.mixing import mix_sources
from airtally.llm.quality_classifier import drop_low_quality
from airtally.llm.simhash import drop_near_duplicates
from airtally.llm.tables import store
from airtally.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir``; drop documents scoring below 0.5."""
    return drop_low_quality(docs, queries.train_classifier(spark, sf_dir))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_sources(docs, queries.TRAINING_MIXTURE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and a digest of the decoded text for every row, including duplicates."""
    return queries.encode_and_decode(docs, queries.load_piece_model())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage and read back.

    A stage's table is removed once the next is written, so at most two of them exist at a time.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        result = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        docs, previous_output = result.rows, result.folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="From raw documents to a tokenised training mix."
    )
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("airtally corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
