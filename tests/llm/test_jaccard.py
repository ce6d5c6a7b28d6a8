import re
from collections import Counter
from itertools import combinations

import pytest

from playtally.llm import queries, queries_sql
from playtally.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    override_spark_conf,
    collect_rows,
)


def cluster_by_brute_force(texts: list, width: int, percent: int) -> list[tuple]:
    tokenized_texts = [
        words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (i, len(shingles), component_ids[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def make_edge_case_corpus() -> list:
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "é", "É"]
    for size in (6, 12, 22, 50, 120, 700):
        texts += [
            apply_random_edits(
                generate_text(size, size), seed, seed % 3 + seed * size // 1000
            )
            for seed in range(14)
        ]
    base_words = words(generate_text(99, 400))
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [" ".join(base_words[200:end]) for end in range(205, 260)]
    return (
        texts
        + [apply_random_edits(generate_text(5, 90), seed, 1) for seed in range(90)]
        + [generate_text(seed, 40, 3) for seed in range(30)]
    )


@pytest.mark.parametrize(
    "width, percent, settings",
    [
        (3, 90, {}),
        (3, 90, LARGE_SCALE_CONF),
        (5, 80, LARGE_SCALE_CONF),
        (1, 100, {}),
        (2, 50, {}),
    ],
)
def test_jaccard_join_matches_brute_force(spark, width, percent, settings):
    texts = make_edge_case_corpus()
    with override_spark_conf(spark, settings):
        joined = jaccard_join(
            with_conflicting_columns(documents(spark, texts)), width, percent / 100
        )
        assert_same_rows(joined, cluster_by_brute_force(texts, width, percent))


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 90)])
def test_jaccard_groups_match_brute_force_on_dense_clusters(spark, width, percent):
    # A dense cluster whose first member is an outlier, plus peripheral texts that match only individual later members.
    dense_cluster = [
        apply_random_edits(generate_text(7, 150), 0, 9),
        *(
            apply_random_edits(generate_text(7, 150), seed, seed % 3 + 1)
            for seed in range(70)
        ),
    ]
    peripheral = [
        apply_random_edits(text, seed, 2)
        for seed, text in enumerate(dense_cluster[40:], 500)
    ]
    unrelated = [
        f"{generate_text(8, 80)} {generate_text(seed, 30)}" for seed in range(600, 660)
    ]
    texts = [*make_edge_case_corpus(), *dense_cluster, *peripheral, *unrelated]
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        grouped = jaccard_groups(
            with_conflicting_columns(documents(spark, texts)), width, percent / 100
        )
        assert_same_rows(
            grouped,
            [
                (doc_id, component_id)
                for doc_id, _, component_id, _ in cluster_by_brute_force(
                    texts, width, percent
                )
            ],
        )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_text(1, 150_000)
    texts = [
        prefix,
        f"{prefix} {generate_text(2, 10_000)}",
        f"{prefix} {generate_text(3, 60_000)}",
    ]
    assert_same_rows(
        jaccard_join(documents(spark, texts)), cluster_by_brute_force(texts, 5, 80)
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, None),
        (8, None),
        (9, "a"),
        (9, "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[0] for row in collect_rows(deduplicated)) == Counter(
        [3, None, 7, 8, 9]
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_similar_documents_query_matches_sql(spark, crawl):
    assert_matches_sql(
        queries.similar_documents(spark, crawl), crawl, queries_sql.SIMILAR_DOCUMENTS
    )
