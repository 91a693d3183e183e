"""Test the k-NN quality classifier against a reference implementation and on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtally.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from airtally.llm.queries import read_corpus_table, is_held_out, quality_scores
from tests.llm.support import (
    LABELS,
    EDGE_CASE_TEXTS,
    TEXTS,
    build_arrow_table,
    create_documents_df,
    make_low_quality_text,
    edge_case_rows,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_sorted_rows


def fit(spark, documents, labels, **kwargs):
    labels_df = add_conflicting_columns(
        spark.createDataFrame(build_arrow_table("labels", labels))
    )
    return fit_quality_classifier(
        add_conflicting_columns(create_documents_df(spark, documents)),
        labels_df,
        **kwargs,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark, enumerate(TEXTS), LABELS, neighbours=15)


def test_scores_match_weighted_mean_of_exact_neighbour_labels(spark, classifier):
    texts = [
        f"{prose(n, 5 * (n % 40))} {make_low_quality_text(n)}"
        for n in range(1000, 1300)
    ]
    expected = []
    for text in texts:
        vector = classifier.embed(pa.array([text]))[0]
        similarities = [float(vector @ example) for example in classifier.examples]
        neighbours = [(s, label) for s, label in zip(similarities, classifier.labels)]
        neighbours = [
            pair for pair in neighbours if pair[0] >= sorted(similarities)[-15] - 1e-9
        ]
        expected.append(
            sum(s * label for s, label in neighbours) / sum(s for s, _ in neighbours)
        )
    scored_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", classifier.score()
    )
    assert [score for _, score in to_sorted_rows(scored_df)] == pytest.approx(expected)
    assert any(0.1 < score < 0.9 for score in expected)


def test_filter_keeps_prose_and_preserves_columns(spark, classifier):
    prose_rows = [
        (None, prose(500)),
        (1, prose(501, 30_000)),
        (2, prose(502)),
        (2, prose(502)),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark,
            [*prose_rows, *((n, make_low_quality_text(n)) for n in range(600, 606))],
        )
    )
    filtered_df = drop_low_quality(docs_df, classifier)
    assert to_sorted_rows(filtered_df) == to_sorted_rows(
        add_conflicting_columns(create_documents_df(spark, prose_rows))
    )


def test_texts_without_words_get_the_mean_label(classifier):
    scores = classifier.vote(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    assert list(scores[:3]) == [0.75] * 3
    assert np.all((scores >= 0) & (scores <= 1))


def test_score_includes_all_tied_neighbours(spark):
    documents = [(n, prose(1)) for n in range(4)] + [(4, make_low_quality_text(1))]
    model = fit(
        spark, documents, [(0, 1), (1, 1), (2, 1), (3, 0), (4, 0)], neighbours=1
    )
    assert model.vote(pa.array([prose(1)])) == pytest.approx([0.75])


def test_max_examples_is_enforced_with_duplicate_ids(spark):
    documents = [*enumerate(TEXTS), *enumerate(TEXTS), *edge_case_rows()]
    assert fit(
        spark, documents, LABELS, max_examples=30, dimensions=8
    ).examples.shape == (30, 8)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    ids_df = spark.range(160).select(F.col("id").alias("doc_id"))
    held_out_ids = {row.doc_id for row in ids_df.filter(is_held_out()).collect()}
    flipped_labels = [
        (n, 1 - label if n in held_out_ids else label) for n, label in LABELS
    ]
    scores = []
    for labels in (LABELS, flipped_labels):
        folder = tmp_path_factory.mktemp("labelled")
        data_dir = write_corpus(folder, documents=enumerate(TEXTS), labels=labels)
        scores.append(to_sorted_rows(quality_scores(spark, data_dir)))
    assert held_out_ids and scores[0] == scores[1]


def test_held_out_accuracy_is_high_for_both_classes(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    scored_df = (
        quality_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.99 and positive_rate_by_label[0] < 0.05
