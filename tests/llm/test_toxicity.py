"""Test the ordinal toxicity model on synthetic grades and held-out labels. The toxic terms are made-up nonsense words."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tradeloom.llm.jobs import read_table
from tradeloom.llm.ordinal import SparseRows, fit_ordinal
from tradeloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_severity_model,
)
from tradeloom.plans.frames import literal_frame

TOXIC_WORDS_BY_SEVERITY = [
    [],
    ["blorp", "snarf"],
    ["gribble", "Zonk"],
    ["vrexlor", "KRUNGE!"],
]
CLEAN_WORDS = generate_text(0, 300).split()


def graded_text(number: int) -> str:
    rng = random.Random(number)
    return " ".join(
        rng.choices(CLEAN_WORDS, k=40)
        + TOXIC_WORDS_BY_SEVERITY[number % 4] * 2
        + rng.choices(CLEAN_WORDS, k=rng.randint(0, 20))
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, doc_id % 4) for doc_id in range(400)),
        (3, 0),
        (4, None),
        (None, 3),
        (9999, 1),
    ]
    docs_df = make_corpus_df(spark, map(graded_text, range(400))).union(
        make_documents_df(spark, [(1, graded_text(1)), (None, None)])
    )
    labels_df = literal_frame(spark, labels, "doc_id long, grade int")
    return train_severity_model(with_conflicting_columns(docs_df, "grade"), labels_df)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    design_matrix = rng.normal(size=(40_000, 3))
    weights = [1.5, -0.7, 0.0]
    thresholds = [-1.0, 0.2, 2.0]
    levels = np.searchsorted(
        thresholds, design_matrix @ weights + rng.logistic(size=len(design_matrix))
    )
    row_indices, column_indices = np.indices(design_matrix.shape).reshape(2, -1)
    fitted_params = fit_ordinal(
        SparseRows(
            len(design_matrix), row_indices, column_indices, design_matrix.ravel()
        ),
        3,
        levels,
        ridge=1e-6,
    )
    np.testing.assert_allclose(fitted_params, [weights, thresholds], atol=0.05)


def test_predicts_correct_grade_for_unseen_texts(spark, model):
    assert list(model.grades) == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    unseen_df = make_documents_df(
        spark, [(doc_id, graded_text(doc_id)) for doc_id in range(1000, 1200)]
    )
    for row in score_toxicity(unseen_df, model).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.3)


def test_only_toxic_rows_are_dropped(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, graded_text(0)),
        (4, graded_text(4) * 5000),
        (2, ""),
    ]
    toxic_rows = [
        (5, graded_text(4) * 2000 + " vrexlor krunge" * 3000),
        (None, graded_text(3)),
        (1, graded_text(2)),
    ]
    actual = drop_toxic(
        with_conflicting_columns(
            make_documents_df(spark, clean_rows + toxic_rows), "toxic", "grade"
        ),
        model,
    ).collect()
    assert [row[:2] for row in actual] == clean_rows
    assert_conflicting_columns_unchanged(actual, "toxic", "grade")


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 2)], 2)]
)
def test_empty_or_single_class_labels_produce_constant_model(spark, labels, grade):
    docs_df = make_corpus_df(spark, ["some text", None])
    constant_model = train_severity_model(
        docs_df, literal_frame(spark, labels, "doc_id long, grade int")
    )
    assert (
        collect_sorted_rows(
            score_toxicity(docs_df, constant_model), "expected_severity", "toxic"
        )
        == [(grade, grade > 0)] * 2
    )


def test_shared_passage_does_not_increase_rows_collected_to_driver(spark, monkeypatch):
    passage = " ".join(CLEAN_WORDS[:100])
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"item{doc_id} {passage if doc_id % 2 else 'plain'}")
            for doc_id in range(200)
        ],
    )
    labels_df = literal_frame(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], "doc_id long, grade int"
    )
    original_to_arrow = type(docs_df).toArrow
    collected_row_counts = []

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        collected_row_counts.extend([len(table)] * ("example" in df.columns))
        return table

    with monkeypatch.context() as patch:
        patch.setattr(type(docs_df), "toArrow", spy_to_arrow)
        fitted_model = train_severity_model(
            docs_df, labels_df, training=TrainingConfig(min_z=0.5)
        )
    assert len(fitted_model.features) > 50 and max(collected_row_counts) == 200
    assert collect_sorted_rows(
        score_toxicity(docs_df, fitted_model), "doc_id", "grade"
    ) == collect_sorted_rows(labels_df)


def test_recall_and_precision_on_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    fitted_model = train_severity_model(
        docs_df,
        labels_df.filter("doc_id % 4 > 0"),
        "toxic",
        TrainingConfig(top_grade_steps=2),
    )
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id"
    )
    outcomes = collect_sorted_rows(
        score_toxicity(held_out_df, fitted_model), "label", "toxic"
    )
    true_positives = outcomes.count((1, True))
    assert list(fitted_model.grades) == [0, 1, 2]
    assert true_positives >= 0.88 * (true_positives + outcomes.count((1, False)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, True)))
