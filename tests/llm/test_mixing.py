from collections import Counter

import pytest

from playtally.llm.mixing import mix_sources
from playtally.llm.queries import build_cyclic_mixture, source_mix
from playtally.operators.tables import create_metrics_table
from playtally.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    override_spark_conf,
    collect_rows,
)

WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        uncapped = [source for source in sources if source not in targets]
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if weights[source] * words_per_weight > 3 * source_sizes[source]
            ]
        ):
            return targets | {
                source: weights[source] * words_per_weight for source in uncapped
            }
        targets |= {source: 3 * source_sizes[source] for source in over_cap}


def assert_amounts_match_targets(amounts: list, docs: list) -> None:
    source_sizes = Counter()
    sampled_counts = Counter()
    for doc in docs:
        source_sizes[doc.source] += len(words(doc.text))
    targets = compute_expected_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in amounts) == Counter(
        (doc.doc_id, len(words(doc.text))) for doc in docs
    )
    for row in amounts:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = int(row.target + 0.5) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture
def uneven(spark):
    sources = (
        ["hot"] * 300
        + ["Zed"] * 60
        + ["é"] * 40
        + ["tiny", "", "😀", "￿"]
        + [None] * 30
        + ["blank"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f" {generate_text(i, i % 50 + 1)}\n"
            for i in range(len(sources) - len(EDGE_CASE_TEXTS) - 1)
        ),
        " ",
    ]
    return documents(
        spark, texts, ids=[*range(len(sources) - 9), *[None] * 9], sources=sources
    )


def test_each_source_meets_target_regardless_of_partitioning(spark, uneven):
    amounts = build_cyclic_mixture(with_conflicting_columns(uneven)).amounts()
    assert_amounts_match_targets(amounts.collect(), uneven.collect())
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        assert_same_rows(build_cyclic_mixture(uneven.repartition(5)).amounts(), amounts)


def test_mixed_document_word_counts_match_amounts(uneven):
    docs = with_conflicting_columns(uneven)
    mixture = build_cyclic_mixture(docs)
    sampled_counts = Counter()
    mixed = mixture.documents()
    original_texts = [text for (text,) in collect_rows(uneven.select("text")) if text]
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        sampled_counts[row.doc_id, row.source] += len(words(row.text))
        assert row.epoch in (0, 1, 2) and any(
            text.startswith(row.text) for text in original_texts
        )
    expected_counts = (
        mixture.amounts().filter("taken > 0").groupBy("doc_id", "source").sum("taken")
    )
    assert sampled_counts == {
        (doc_id, source): n_words
        for doc_id, source, n_words in collect_rows(expected_counts)
    }


def test_truncates_duplicates_equally_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark,
        [generate_text(1, 100_000)] * 3 + ["left out"],
        ids=[1, 1, 1, 2],
        sources=["a", "a", "a", "b"],
    )
    mixture = mix_sources(
        docs,
        create_metrics_table(spark, [("a", 1), ("absent", 5)], WEIGHT_SCHEMA),
        share=1.5,
    )
    assert sorted(row.taken for row in mixture.amounts().collect()) == [
        0,
        150_001,
        150_001,
        150_001,
    ]
    assert (
        sorted(len(words(row.text)) for row in mixture.documents().collect())
        == [50_001] * 3 + [100_000] * 3
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, ["a b", "c d e"], sources=["x", "y"])
    mixture = mix_sources(
        docs,
        create_metrics_table(spark, [("x", 1), ("y", 9)], WEIGHT_SCHEMA),
        share=10,
        max_epochs=2,
    )
    assert sorted(row.taken for row in mixture.amounts().collect()) == [4, 6]


def test_handles_empty_input(spark):
    mixture = build_cyclic_mixture(documents(spark, []))
    assert mixture.amounts().collect() == mixture.documents().collect() == []


def test_source_mix_query_meets_targets(spark, crawl):
    assert_amounts_match_targets(
        source_mix(spark, crawl).collect(),
        read_table(spark, crawl, "documents").collect(),
    )
