"""Builders for small test corpora and brute-force reference implementations of several operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.operators.tables import create_metrics_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id key row group block shard size score copies others content epoch n_words n_removed fingerprint tie origin "
    "label count terms _salt odd.name"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    " lead and trail ",
    "no break em\x1fsep É 😀 İ ß",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng = random.Random(seed)
    edited_words = words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(edited_words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    sources: Iterable | None = None,
) -> DataFrame:
    ids, sources = range(len(texts)) if ids is None else ids, sources or ["web"] * len(
        texts
    )
    rows = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return create_metrics_table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    component_ids, edges = {node: node for node in ids}, list(edges)
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
