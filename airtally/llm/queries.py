"""Predefined queries that run the corpus operators over a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, applies one operator to all of ``documents`` or ``pages``
with the production settings below, and returns one row per input row. Long outputs are returned as
SHA-256 digests so that runs can be compared. Each ``*_SQL`` constant is a DuckDB reference query
for the preceding function, covering the columns expressible in SQL; the tests compare the two.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import create_work_folder
from airtally.llm.exact_dedup import exact_duplicates
from airtally.llm.licenses import get_distinct_labels, with_licenses
from airtally.llm.main_text import with_main_text
from airtally.llm.mixing import Mixture, repeated, with_copies, word_count
from airtally.llm.personal_data import with_personal_data
from airtally.llm.quality_classifier import QualityClassifier, fit_quality_classifier
from airtally.llm.quality_rules import LENGTH_AND_REPETITION, with_verdict, write_ledger
from airtally.llm.sentence_pieces import PieceModel, with_round_trip
from airtally.llm.simhash import near_duplicates
from airtally.llm.tables import store, sanitize_text
from airtally.llm.tasks import make_row_udf
from airtally.llm.warc import read_records, write_archive

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_repeats=2)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
PIECE_MODEL_FILE = "piece_bpe_32k.model"

_PATTERN_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation split (one third of all ids)."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def train_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_classifier(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return PieceModel.load(os.path.join(model_dir, PIECE_MODEL_FILE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("number")
    doc_sizes = store(
        docs.select("doc_id", "source", word_count().alias("size"), row_id)
    ).rows
    sampling_plan = with_copies(doc_sizes, TRAINING_MIXTURE, F.col("size"))
    sampled_sizes = (
        repeated(sampling_plan, F.col("copies"))
        .groupBy("number")
        .agg(F.sum("size").alias("taken"))
    )
    return sampling_plan.join(sampled_sizes, "number", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per weight if all sources that fill up before this one are full.
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER filling - weight)) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    score = train_classifier(spark, data_dir).score()
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of email, IP, card and phone matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return with_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the match positions of the three license key phrases."""
    phrases = F.filter(
        "detections", lambda detection: detection["evidence"] == "phrase"
    )
    labels = F.sort_array(F.array_union("licenses", phrases["label"]))
    return with_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.array_size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        F.array_join(get_distinct_labels(phrases), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


LICENSE_PHRASES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, [
        CASE WHEN w[1] = 'cc' AND w[2] = 'by' THEN 'cc-by'
             WHEN w[1] = 'general' AND w[2] = 'public' AND w[3] = 'license' THEN 'gpl'
             WHEN w[1] = 'all' AND w[2] = 'rights' AND w[3] = 'reserved' THEN 'reserved' END
        FOR w IN list_zip(words, words[2:], words[3:])] AS labels
    FROM worded
), placed AS (
    SELECT *, [i - 1 FOR label, i IN labels IF label IS NOT NULL] AS places FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base, places[1] AS first_word, places[-1] AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return with_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the URL index, and return record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_path = create_work_folder(spark, "archive").path
    write_archive(pages, archive_path)
    return read_records(pages.select("url"), archive_path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs, load_piece_model()).drop("token_ids")


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``token_ids`` per row, with digests of the ids (as 32-bit integers) and decoded text."""
    return with_round_trip(docs, model).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail results under the first and current policies."""
    return with_verdict(
        write_ledger(read_corpus_table(spark, data_dir, "documents"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (LENGTH_AND_REPETITION.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


TEXT_MEASUREMENTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT n, unnest(list_zip(words, words[2:], words[3:])) AS three,
           generate_subscripts(words, 1) AS start
    FROM texts
), repeated AS (
    SELECT n, start FROM windows WHERE three[3] IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY n, three[1], three[2], three[3]) > 1
), covered AS (
    SELECT n, count(DISTINCT place) AS n_covered
    FROM (SELECT n, unnest([start, start + 1, start + 2]) AS place FROM repeated) GROUP BY n
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (n)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the group's retained id and its text digest."""
    digest_udf = make_row_udf(
        lambda text: hashlib.sha256(text.lower()).hexdigest(), "string"
    )
    extra_columns = {"text_sha256": digest_udf(sanitize_text().cast("binary"))}
    return exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), carry=extra_columns
    ).drop("row_key")


EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(body) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY body)
"""
