"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from playtally.llm.words import (
    Words,
    lengths_to_bounds,
    byte_lengths,
    chunk_slices,
    list_array,
    list_values,
)

# Bytes of text per task and per encoder call. Larger tasks get a higher word cache hit rate.
MIN_TASK_BYTES = 4 * 2**20
MAX_TASK_BYTES = 64 * 2**20
ENCODE_BYTES = 3 * 2**20
# Limits each task's word cache to a few tens of megabytes.
MAX_CACHED_WORDS = 1_000_000

_CHARS_PER_CALL = 2**14
_SEPARATOR = "^"
_PROBE = " It's  a test,\n\n12\t34 Words end... e.g. here. "
_SIMPLE_PROBE = f"the quick brown fox {_SEPARATOR} jumps overlazydogs {_SEPARATOR} "


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read the tokenizer JSON. It is serialised with the tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off commas and periods, e.g. "Word," becomes "word ,".

    Only characters adjacent to a lowercase ASCII letter are affected.
    """
    bounds = lengths_to_bounds(byte_lengths(words))
    data = np.append(
        np.frombuffer(words.buffers()[2] or b"", np.uint8, bounds[-1]), np.uint8(0)
    )
    is_lower = data - ord("a") < 26
    starts = bounds[:-1]
    data[starts[(data[starts] - ord("A") < 26) & is_lower[starts + 1]]] += ord(
        "a"
    ) - ord("A")
    punct_positions = 1 + np.flatnonzero(
        ((data[1:] == ord(",")) | (data[1:] == ord("."))) & is_lower[:-1]
    )
    offsets = (bounds + np.searchsorted(punct_positions, bounds)).astype(np.int32)
    spaced = np.insert(data, punct_positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(words), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_individually(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        (_encode_text(tokenizer, text) for text in texts),
        pa.list_(pa.int32()),
        size=len(texts),
    )


def _encode_batched(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.ListArray]:
    """Encode multiple words per tokenizer call, with a separator after each word."""
    (separator_id,) = _encode_text(tokenizer, _SEPARATOR)
    for chunk in chunk_slices(byte_lengths(words), _CHARS_PER_CALL):
        batch = words[chunk].to_numpy(zero_copy_only=False).tolist()
        ids = np.array(
            _encode_text(tokenizer, f" {_SEPARATOR} ".join([*batch, ""])), np.int32
        )
        if len(ends := np.flatnonzero(ids == separator_id)) == len(batch):
            yield list_array(
                np.delete(ids, ends), lengths_to_bounds(np.diff(ends, prepend=-1) - 1)
            )
        else:
            yield _encode_individually(tokenizer, batch)


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once, then assemble the token ids of each text."""
    words = Words.of(texts)
    ids_per_word = encode_words(words.vocabulary).take(words.codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.bounds), ids_per_word.values
    )


class Encoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Probe strings determine which optimisations are safe. If the tokenizer discards whitespace, each
    distinct word is encoded once. If it also ignores case and splits off punctuation, variants of a
    word share a cache entry. Lowercase ASCII words skip normalisation when it would be a no-op.
    """

    def __init__(self, tokenizer_json: str):
        self._full = Tokenizer.from_str(tokenizer_json)
        self._full.no_truncation()
        self._full.no_padding()
        added_tokens = [
            token.content for token in self._full.get_added_tokens_decoder().values()
        ]
        probe_ids = _encode_text(self._full, _PROBE)
        self._drops_space = (
            all(re.fullmatch(r"[<\[][^\s,.]+", token) for token in added_tokens)
            and len(_encode_text(self._full, _SEPARATOR)) == 1
            and probe_ids
            == _encode_individually(self._full, _PROBE.split()).values.to_pylist()
        )
        normalized_probe = " ".join(_normalize_words(pa.array(_PROBE.split())).tolist())
        self._ignores_spelling = probe_ids == _encode_text(self._full, normalized_probe)
        bare_tokenizer = Tokenizer(self._full.model)
        bare_tokenizer.pre_tokenizer = WhitespaceSplit()
        self._bare = (
            bare_tokenizer
            if _encode_text(bare_tokenizer, _SIMPLE_PROBE)
            == _encode_text(self._full, _SIMPLE_PROBE)
            else self._full
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the bounds of each text. Null texts produce no tokens."""
        if not self._drops_space:
            return list_values(
                _encode_individually(self._full, texts.fill_null("").to_pylist())
            )
        return list_values(
            _encode_by_word(
                texts,
                self._look_up_plainly if self._ignores_spelling else self._look_up,
            )
        )

    def _look_up_plainly(self, words: pa.Array) -> pa.ListArray:
        return _encode_by_word(_normalize_words(words), self._look_up)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding cache misses and caching them if they fit."""
        input_indices = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        misses = np.delete(np.arange(len(words)), input_indices[hits])
        is_lower_alpha = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_numpy(zero_copy_only=False)[misses]
        lower_indices = misses[is_lower_alpha]
        other_indices = misses[~is_lower_alpha]
        new_ids = [
            *_encode_batched(self._bare, words.take(lower_indices)),
            *_encode_batched(self._full, words.take(other_indices)),
        ]
        ids = pa.concat_arrays([self._known_ids.take(hits), *new_ids])
        if len(self._known_words) + len(misses) <= MAX_CACHED_WORDS:
            self._known_words = pa.concat_arrays(
                [
                    self._known_words,
                    words.take(lower_indices),
                    words.take(other_indices),
                ]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(
            np.argsort(
                np.concatenate([input_indices[hits], lower_indices, other_indices])
            )
        )


def append_end_id(
    ids: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
