from collections import Counter

import pytest

import corpus_pipeline
from playtally.scratch import materialize
from playtally.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)


def test_each_stage_transforms_previous_stage_output(spark, crawl, plain_ids):
    labelled_docs = (
        read_table(spark, crawl, "documents")
        .join(read_table(spark, crawl, "labels"), "doc_id")
        .orderBy("doc_id")
    )
    word_pool = [
        word
        for row in labelled_docs.where("quality = 1").take(40)
        for word in words(row.text)
    ]
    clean_texts = [" ".join(word_pool[start::41]) for start in range(30)]
    passage = " ".join(word_pool[30::41][:60])
    low_quality_text = labelled_docs.where("quality = 0").first().text
    texts = [
        *clean_texts[:28],
        f"{clean_texts[28]}\n{passage}",
        f"{passage}\n{clean_texts[29]}",
        low_quality_text,
        clean_texts[0],
        apply_random_edits(clean_texts[1], 1, 2),
        None,
    ]
    docs = documents(spark, texts, sources=["big"] * 24 + ["small"] * 10)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, crawl))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, passages_removed, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} == {*range(30), 31, 32}
    assert sorted(row.doc_id for row in deduplicated) == list(range(30))
    assert [(row.text, row.n_chars) for row in sorted(passages_removed)] == [
        (text, len(text)) for text in clean_texts
    ]
    assert sum(len(words(row.text)) for row in mixed) == pytest.approx(
        sum(len(words(text)) for text in clean_texts), abs=1
    )
    assert (
        Counter(row.doc_id for row in mixed)[29] == 3
        and sum(row.source == "big" for row in mixed) < 24
    )
    assert sum(piece.length for piece in packed) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, crawl, name, stage):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "twice over",
        "twice over",
        "no id",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(8), 9, 9, None], sources=["a", None] * 6)
    )
    result = stage(spark, docs, crawl)
    assert {row.doc_id for row in result.collect()} <= {*range(10), None}
    assert name == "packing" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), crawl).collect() == []


def test_pipeline_packs_sequences_near_capacity(spark, crawl):
    sequence_lengths = (
        corpus_pipeline.run(spark, crawl)
        .groupBy("sequence_id")
        .sum("length")
        .toPandas()["sum(length)"]
    )
    assert (
        len(sequence_lengths) > 50
        and sequence_lengths.max() <= 4096
        and sequence_lengths.mean() > 4000
    )
