import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from playtally.llm.groups import (
    TILE_PAIR_KEYS,
    assign_tiles,
    assign_tiles_by_core,
    connected_components,
    replicate_to_tile_pairs,
    with_group_aggregates,
)
from playtally.llm.words import Words, chunk_slices, window_hashes
from playtally.operators.tables import create_metrics_table
from tests.llm.corpora import find_connected_components, words
from tests.support import collect_rows


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text(" \t\n\v\f\r\0\x1f\x85\xa0abé😀", max_size=12), max_size=6
    )
)
def test_word_split_matches_regex_and_hashes_match_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == list(map(words, texts))
    assert (
        len(set(zip(tokens, tokenized.hashes())))
        == len(set(tokens))
        == len(set(tokenized.hashes()))
    )


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 13])
def test_window_hashes_match_iff_windows_are_equal(width):
    values = np.random.default_rng(0).integers(1, 3, 3000).astype(np.uint64)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(values, width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([3, 0, 50, 4, 4, 4, 4, 1])
    chunks = list(chunk_slices(sizes, 10))
    assert np.concatenate([sizes[chunk] for chunk in chunks]).tolist() == sizes.tolist()
    assert all(sizes[chunk][1:].sum() < 10 for chunk in chunks)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(3000, 4000)),
        (7000, 7001),
        (7001, 7000),
    ]
    edges += [tuple(rng.sample(range(1000, 1600), 2)) for _ in range(300)]
    components = connected_components(
        create_metrics_table(spark, [*edges, (9, 9)], "id long, other long")
    )
    assert sorted(collect_rows(components)) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_group_aggregates_are_added_to_every_row_of_a_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    result_df = with_group_aggregates(
        df, "key", "id", n=("sum", "1"), last=("max", "id")
    )
    assert set(collect_rows(result_df.filter("key = -1").select("n", "last"))) == {
        (1000, 2997)
    }
    assert result_df.filter("key != -1 AND n = 1 AND last = id").count() == 2000


def test_tile_pairs_cover_each_row_pair_once_and_have_bounded_size(spark):
    members = spark.range(130).selectExpr("id", "least(id DIV 5, 2) AS group")
    tile_pairs = (
        replicate_to_tile_pairs(assign_tiles(members, lit(1 / 10)))
        .groupBy(*TILE_PAIR_KEYS)
        .agg(expr("collect_list((id, side))"))
    )
    tile_pair_rows = [sorted(row[-1]) for row in tile_pairs.collect()]
    pair_counts = Counter(
        (left.id, right.id)
        for rows in tile_pair_rows
        for left, right in combinations(rows, 2)
        if left.side != right.side
    )
    assert pair_counts == Counter(
        pair
        for ids in (range(5), range(5, 10), range(10, 130))
        for pair in combinations(ids, 2)
    )
    assert max(map(len, tile_pair_rows)) <= 40


def test_tiling_by_core_skips_only_pairs_within_largest_core(spark):
    cores = [1] * 200 + [2] * 6 + [None] * 9
    rows = [(0, i, core) for i, core in enumerate(cores)] + [
        (1, i, 1) for i in range(200)
    ]
    members = spark.createDataFrame(rows, "group long, id long, core long")
    replicated_rows = replicate_to_tile_pairs(
        assign_tiles_by_core(members, lit(1 / 8))
    ).collect()
    assert Counter(row.id for row in replicated_rows if row.core == 1) == dict.fromkeys(
        range(200), 2
    )

    assignments = [
        (row.id, row.side, [row[name] for name in TILE_PAIR_KEYS])
        for row in sorted(replicated_rows, key=lambda row: row.id)
    ]
    pairs = [
        (a[0], b[0])
        for a, b in combinations(assignments, 2)
        if a[1] != b[1] and a[2] == b[2]
    ]
    assert sorted(pairs) == [
        (left, right)
        for left, right in combinations(range(len(cores)), 2)
        if right >= 200
    ]
