"""Normalization and tokenization of review text.

Spark has no Unicode normalization, so accent folding is the only text step that needs Python. It
runs on Arrow batches.
"""

import string
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, lit, regexp_extract_all

# A token is a sequence of at least two of these characters.
WORD_CHARACTERS = string.ascii_letters + string.digits + "_"
TOKEN_PATTERN = r"\w\w+"

_SEPARATORS_TO_SPACE = bytes(
    code if chr(code) in WORD_CHARACTERS else ord(" ") for code in range(256)
)


def _normalize_to_ascii(text: str) -> bytes:
    return unicodedata.normalize("NFKD", text.lower()).encode("ascii", "ignore")


def text_length(column: Column | str) -> Column:
    """Return the text length in code points."""
    return length(column).cast("long")


def normalize_text(column: Column | str) -> Column:
    """Lowercase the text, decompose accents and ligatures, and drop non-ASCII characters."""

    @arrow_udf("string")
    def fold_to_ascii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else _normalize_to_ascii(text)
                for text in texts.to_numpy(False)
            ],
            pa.string(),
        )

    return fold_to_ascii(column)


def word_tokens(column: Column | str) -> Column:
    """Extract tokens from normalized text, preserving order and duplicates."""
    return regexp_extract_all(column, lit(TOKEN_PATTERN), 0)


def drop_stop_words(column: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(column, lambda token: ~token.isin(*stop_words))


def tokenize(column: Column | str, stop_words: Sequence[str]) -> Column:
    """Normalize and tokenize raw text, then remove stop words."""
    return drop_stop_words(word_tokens(normalize_text(column)), stop_words)


def term_counts(column: Column | str, stop_words: Sequence[str]) -> Column:
    """Return each distinct token from :func:`tokenize` with its term frequency.

    Counting while the batch is already in Arrow is about twice as fast as using array functions,
    and avoids grouping the whole corpus by (review, term).
    """
    stop_words = list(stop_words)

    @arrow_udf("array<struct<term: string, occurrences: int>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        normalized = [
            _normalize_to_ascii(text or "").translate(_SEPARATORS_TO_SPACE)
            for text in texts.to_numpy(False)
        ]
        word_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
        words = word_lists.flatten()
        is_stop_word = pc.is_in(words, pa.array(stop_words, pa.string()))
        is_token = pc.and_not(pc.greater(pc.binary_length(words), 1), is_stop_word)
        tokens = words.filter(is_token).dictionary_encode()
        row_indices = pc.list_parent_indices(word_lists).filter(is_token).to_numpy()

        n_terms = max(len(tokens.dictionary), 1)
        row_term_keys, counts = np.unique(
            row_indices * n_terms + tokens.indices.to_numpy(), return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [
                tokens.dictionary.take(row_term_keys % n_terms),
                pa.array(counts, pa.int32()),
            ],
            ["term", "occurrences"],
        )
        offsets = np.searchsorted(row_term_keys // n_terms, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)

    return count_terms(column)
