import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from playtally.llm.labels import in_fold, sample_labelled_documents
from playtally.llm.quality import _Features, train_quality_classifier
from playtally.llm.queries import quality_scores
from playtally.operators.tables import create_metrics_table
from playtally.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_scoring_and_training_use_same_features():
    features = _Features.of(
        pa.array([*EDGE_CASE_TEXTS, "ab ab abcde", generate_text(1, 500)]), 2**16
    )
    values = np.random.default_rng(0).normal(size=2**16)
    bags = list(features.bags())
    assert features.averages(values) == pytest.approx(
        [weights @ values[buckets] for buckets, weights in bags], abs=1e-6
    )
    # "one" yields the word itself, three character 3-grams, two 4-grams and the start-of-text bigram.
    assert len(bags[3][0]) == 7


def test_subword_features_generalize_to_unseen_words_and_cover_full_text(spark):
    def generate_spam(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words, 10**6).replace(" ", "$$$ ")

    texts = [
        generate_text(i, 40, 10**6) if i % 2 else generate_spam(i, 40)
        for i in range(200)
    ]
    labels = create_metrics_table(
        spark,
        [(i, i % 2) for i in range(202)] + [(None, 1), (3, 1), (500, None)],
        LABEL_SCHEMA,
    )
    docs = with_conflicting_columns(documents(spark, [*texts, None, ""]))
    model = train_quality_classifier(docs.union(docs), labels, steps=1500)

    unseen_texts = [
        None,
        " ",
        generate_text(-1, 50, 10**6),
        generate_spam(-2, 50),
        f"{generate_text(-3, 5_000)} {generate_spam(-4, 150_000)}",
    ]
    scores = [
        score
        for (score,) in collect_rows(
            documents(spark, unseen_texts).select(model.score())
        )
    ]
    assert scores[:2] == [0.5, 0.5] and scores[2] > 0.9 and max(scores[3:]) < 0.1
    assert (
        train_quality_classifier(docs.repartition(3), labels, steps=1500).vectors
        == model.vectors
    ).all()


def test_empty_training_set_yields_neutral_score(spark):
    model = train_quality_classifier(
        documents(spark, []), create_metrics_table(spark, [], LABEL_SCHEMA)
    )
    assert collect_rows(documents(spark, ["some text"]).select(model.score())) == [
        (0.5,)
    ]


def test_sample_is_capped_at_max_examples(spark):
    labels = create_metrics_table(spark, [(i, 1) for i in range(50)], LABEL_SCHEMA)
    assert (
        sample_labelled_documents(
            documents(spark, ["text"] * 50), labels, "quality", max_examples=7
        ).count()
        == 7
    )


def test_classifies_held_out_documents_without_label_leakage(spark, crawl, tmp_path):
    labels = read_table(spark, crawl, "labels")
    scores = quality_scores(spark, crawl)
    positive_rate_by_label = dict(
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.1

    flipped_label = when(in_fold(4, 2), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, crawl, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)
