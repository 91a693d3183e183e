"""Test the built-in queries against reference SQL, including on edge-case and empty tables."""

import pytest

from airtally.llm import queries
from tests.llm.support import run_sql
from tests.support import assert_same_rows, to_sorted_rows

REFERENCE_SQL = {
    queries.source_mix: queries.SOURCE_TARGETS_SQL,
    queries.license_labels: queries.LICENSE_PHRASES_SQL,
    queries.warc_round_trip: queries.WARC_RECORDS_SQL,
    queries.quality_rule_verdicts: queries.TEXT_MEASUREMENTS_SQL,
    queries.exact_duplicate_groups: queries.EXACT_DUPLICATE_GROUPS_SQL,
}
ROW_ID_SQL = {
    queries.quality_scores: "SELECT doc_id FROM documents",
    queries.personal_data_spans: "SELECT doc_id FROM documents",
    queries.simhash_components: "SELECT doc_id FROM documents",
    queries.page_main_texts: "SELECT page_id, url FROM pages",
    queries.sentencepiece_round_trip: "SELECT doc_id FROM documents",
}


def assert_matches_sql(result_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    actual = result_df.toArrow().select(expected.column_names)
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("run", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, run, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_sql(run(spark, data_dir), REFERENCE_SQL[run], data_dir)


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("run", ROW_ID_SQL)
def test_query_returns_one_row_per_input_row(spark, request, run, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_sql(run(spark, data_dir), ROW_ID_SQL[run], data_dir)
