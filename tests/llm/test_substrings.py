from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import queries, queries_sql
from playtally.llm.substrings import _merge_sketches, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, get_query_plan


def compute_expected_removal_masks(texts: list, width: int) -> list[list[bool]]:
    """Return a boolean mask per text, marking for removal each word covered by a repeated window."""
    windows = [
        [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in map(words, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    duplicate_starts = [
        {i for i, window in enumerate(doc_windows) if counts[window] > 1}
        for doc_windows in windows
    ]
    return [
        [
            not doc_starts.isdisjoint(range(i - width + 1, i + 1))
            for i in range(len(words(text)))
        ]
        for text, doc_starts in zip(texts, duplicate_starts)
    ]


@pytest.mark.parametrize(
    "width, block_bytes, max_direct_blocks",
    [
        (35, 2**22, 100),
        (35, 20_000, 100),
        (4, 20_000, 100),
        (1, 50_000, 100),
        (35, 10_000, 1),
    ],
)
def test_removed_words_match_brute_force(spark, width, block_bytes, max_direct_blocks):
    passage = generate_text(0, 35)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        passage.rpartition(" ")[0],
        "a " * 36,
        "b " * 35,
        generate_text(9, 40) * 2,
    ]
    texts += [
        f"{generate_text(i, i)}\n{passage.replace(' ', '  ')}\t{generate_text(-i - 500, i % 7)}"
        for i in range(1, 60)
    ]
    texts += [
        apply_random_edits(generate_text(77, 300), seed, 5) for seed in range(5)
    ] + [f"{generate_text(88, 60_000)} {passage}"]
    docs = documents(spark, texts)
    rows = (
        remove_repeated_passages(docs, width, block_bytes, max_direct_blocks)
        .orderBy("doc_id")
        .collect()
    )

    for row, text, removal_mask in zip(
        rows, texts, compute_expected_removal_masks(texts, width), strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(removal_mask), sum(removal_mask))
        assert words(row.text) == [
            word
            for word, is_removed in zip(words(text), removal_mask)
            if not is_removed
        ]
        assert [
            i for start, end in row.removed_spans for i in range(start, end)
        ] == np.flatnonzero(removal_mask).tolist()
        assert any(removal_mask) or row.text == text


def test_preserves_whitespace_and_extra_columns_and_empties_duplicate_texts(spark):
    texts = [
        " keep\n\nx y z\tthis  é ",
        "end x y z \n",
        "p q r s",
        "p q r s",
        "alone here too",
    ]
    docs = with_conflicting_columns(documents(spark, texts, ids=[1, None, 3, 3, None]))
    result = remove_repeated_passages(docs, width=3)
    assert result.columns == [*docs.columns, "removed_spans"]
    rows = result.collect()
    assert sorted(row.text for row in rows) == [
        "",
        "",
        " keep\n\nthis  é ",
        "alone here too",
        "end",
    ]
    assert (
        {row["odd.name"] for row in rows} == {row.copies for row in rows} == {"extra"}
    )


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = (
        np.random.default_rng(0).choice(2**32, 100_000, replace=False).astype(np.uint32)
    )
    keys_by_block = [keys[:51_000], keys[50_000:]]
    counts_by_block = [np.ones(51_000, np.uint8), np.ones(50_000, np.uint8)]
    counts_by_block[0][:100] = 2
    messages = {
        "keys": [block_keys.tobytes() for block_keys in keys_by_block],
        "counts": [block_counts.tobytes() for block_counts in counts_by_block],
    }
    bitmaps = _merge_sketches(pa.table({"block": [0, 1], "shard": [0, 0], **messages}))[
        "suspected"
    ].to_pylist()
    first_mask, second_mask = (
        np.unpackbits(np.frombuffer(bitmap, np.uint8)) for bitmap in bitmaps
    )
    assert (
        first_mask[:100].all()
        and first_mask[50_000:].all()
        and second_mask[:1_000].all()
    )
    assert second_mask[1_000:].mean() < 0.02


def test_repeated_passages_query_scans_input_once(spark, crawl):
    result = queries.repeated_passages(spark, crawl)
    result.collect()
    assert (
        get_query_plan(result).partition("Initial Plan")[0].count("Scan parquet") == 1
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_sql(spark, crawl):
    assert_matches_sql(
        queries.repeated_passages(spark, crawl), crawl, queries_sql.REPEATED_PASSAGES
    )
