"""A quality classifier on learned vectors of hashed words, word pairs and character n-grams.

A document is the average of its features' vectors, and a softmax layer turns that into the chances
of the labels 0 and 1 (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, pmod

from playtally.llm.corpus import sanitize_text
from playtally.llm.labels import sample_labelled_documents
from playtally.llm.words import (
    Words,
    lengths_to_bounds,
    byte_lengths,
    combine_hashes,
    chunk_slices,
    mix_hash,
    concat_ranges,
    segment_sums,
)
from playtally.operators.joins import cogroup_blocks

NGRAM_LENGTHS = (3, 4)
# The examples, and the bytes of their texts, that one task holds while it trains its copy of the model.
SHARD_EXAMPLES, SHARD_BYTES = 2_000, 32 * 2**20
N_SLICES = 64

_MODEL_SCHEMA = "slice long, values binary"


@dataclass(frozen=True)
class _Features:
    """The hash buckets of some texts' features.

    Every distinct word has a segment of ``of_words``: itself and its n-grams, with a space at both
    ends. Every word in a text has one entry in ``of_pairs``, for itself after the word before.
    """

    words: Words
    of_words: np.ndarray
    word_bounds: np.ndarray
    of_pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> "_Features":
        words = Words.of(texts)
        spelled = "".join(
            f" {word} " for word in words.vocabulary.to_numpy(zero_copy_only=False)
        )
        characters = np.frombuffer(spelled.encode("utf-32-le"), np.uint32)
        spaces = np.flatnonzero(characters == ord(" "))
        starts = spaces[::2]
        lengths = spaces[1::2] + 1 - spaces[::2]

        word_hashes = words.vocabulary_hashes()
        bounds = lengths_to_bounds(
            1 + sum(np.maximum(lengths - n + 1, 0) for n in NGRAM_LENGTHS)
        )
        features = np.empty(bounds[-1], np.uint64)
        features[bounds[:-1]], filled = word_hashes, bounds[:-1] + 1
        grams = letters = mix_hash(characters.astype(np.uint64))
        for n in range(2, max(NGRAM_LENGTHS) + 1):
            grams = combine_hashes(grams[:-1], letters[n - 1 :])
            if n in NGRAM_LENGTHS:
                counts = np.maximum(lengths - n + 1, 0)
                features[concat_ranges(filled, counts)] = grams[
                    concat_ranges(starts, counts)
                ]
                filled = filled + counts

        current = word_hashes[words.codes]
        previous = np.roll(current, 1)
        previous[words.bounds[:-1][words.counts > 0]] = 0
        # All pairs of equal words are one feature, so that what is learned of one stutter holds for any.
        pairs = np.where(previous == current, 0, combine_hashes(previous, current))
        return cls(
            words,
            (features % n_buckets).astype(np.int32),
            bounds,
            (pairs % n_buckets).astype(np.int32),
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's distinct buckets, and the share of its features in each."""
        sizes = np.diff(self.word_bounds)
        for start, end in zip(self.words.bounds, self.words.bounds[1:]):
            codes = self.words.codes[start:end]
            features = [
                self.of_words[concat_ranges(self.word_bounds[codes], sizes[codes])],
                self.of_pairs[start:end],
            ]
            buckets, counts = np.unique(np.concatenate(features), return_counts=True)
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Each text's average of a value per bucket. A word that occurs many times is summed once."""
        codes = self.words.codes
        bounds = self.words.bounds
        per_word = segment_sums(values[self.of_words], self.word_bounds, np.float64)
        n_features = segment_sums(np.diff(self.word_bounds)[codes] + 1, bounds)
        return segment_sums(
            per_word[codes] + values[self.of_pairs], bounds
        ) / np.maximum(n_features, 1)


@dataclass(frozen=True)
class QualityClassifier:
    """A vector per hash bucket, followed by the softmax layer's vectors for the labels 0 and 1."""

    vectors: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """The chance of the label 1, from the whole text. A null text, or one without words, gets 0.5."""
        # The softmax of two labels depends only on the gap between their logits, which is linear in the vectors.
        gaps = self.vectors[:-2] @ (self.vectors[-1] - self.vectors[-2])

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in chunk_slices(byte_lengths(texts)):
                    yield pa.array(
                        (
                            1
                            + np.tanh(
                                _Features.of(texts[rows], len(gaps)).averages(gaps) / 2
                            )
                        )
                        / 2
                    )

        return quality(sanitize_text(text))


def _run_sgd(
    vectors: np.ndarray, examples: pa.Table, rates: np.ndarray, seed: int
) -> None:
    """One step of stochastic gradient descent on the log loss per rate, going through the examples in random order."""
    examples = examples.sort_by("doc_id")
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    output = vectors[-2:]
    bags = [
        bag
        for rows in chunk_slices(byte_lengths(texts))
        for bag in _Features.of(texts[rows], len(vectors) - 2).bags()
    ]
    random = np.random.default_rng(seed)
    order = np.concatenate(
        [
            random.permutation(len(bags))
            for _ in range(math.ceil(len(rates) / len(bags)))
        ]
    )
    for example, rate in zip(order.tolist(), rates.tolist()):
        buckets, shares = bags[example]
        features = vectors.take(buckets, axis=0)
        hidden = shares @ features
        logits = output @ hidden
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example]] -= 1
        vectors[buckets] = features - np.outer(shares, rate * error @ output)
        output -= np.outer(rate * error, hidden)


@dataclass(frozen=True)
class _Trainer:
    """Trains copies of the model inside tasks. Between tasks a model travels as rows of (slice, values)."""

    n_shards: int
    n_buckets: int
    dimension: int
    seed: int

    def assemble(self, slices: Iterable[tuple[int, bytes]]) -> np.ndarray:
        """The vectors that the slices hold; without any, those that training starts from."""
        if data := bytearray().join(values for _, values in sorted(slices)):
            return np.frombuffer(data, np.float32).reshape(-1, self.dimension)
        start = (
            np.random.default_rng(self.seed).uniform(
                -1, 1, (self.n_buckets, self.dimension)
            )
            / self.dimension
        )
        return np.pad(start, [(0, 2), (0, 0)]).astype(np.float32)

    def round(
        self,
        examples: DataFrame,
        model: DataFrame | None,
        number: int,
        rates: np.ndarray,
    ) -> DataFrame:
        """Train a copy of the model on each shard of the examples, and average the copies slice by slice."""

        def train(examples: pa.Table, slices: pa.Table | None) -> pa.Table:
            vectors = self.assemble(
                zip(slices["slice"].to_pylist(), slices["values"].to_pylist())
                if slices
                else []
            )
            if len(examples):
                _run_sgd(vectors, examples, rates, self.seed + number)
            values = [part.tobytes() for part in np.array_split(vectors, N_SLICES)]
            return pa.table({"slice": np.arange(N_SLICES), "values": values})

        def average(copies: pa.Table) -> pa.Table:
            values = [
                np.frombuffer(copy, np.float32)
                for copy in sorted(copies["values"].to_pylist())
            ]
            return pa.table(
                {
                    "slice": copies["slice"][:1],
                    "values": [np.mean(values, axis=0).tobytes()],
                }
            )

        shards = examples.withColumn("shard", pmod(F.hash("doc_id"), self.n_shards))
        if model is None:
            by_shard = shards.repartitionById(self.n_shards, "shard").groupBy("shard")
            trained = by_shard.applyInArrow(
                lambda shard: train(shard, None), _MODEL_SCHEMA
            )
        else:
            dealt = model.withColumn(
                "shard", expr(f"explode(sequence(0, {self.n_shards - 1}))")
            )
            trained = cogroup_blocks(
                shards, dealt, self.n_shards, "shard"
            ).applyInArrow(train, _MODEL_SCHEMA)
        return trained.groupBy("slice").applyInArrow(average, _MODEL_SCHEMA)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 8_000,
    n_buckets: int = 2**18,
    dimension: int = 8,
    rounds: int = 2,
    steps: int = 8_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityClassifier:
    """Train on at most ``max_examples`` labelled documents, chosen by :func:`labelled_sample`.

    Each round takes ``steps`` steps on every shard of the examples side by side, at a rate that
    falls linearly to zero over all rounds. Only the finished model is collected. Without examples
    every score is 0.5.
    """
    examples = sample_labelled_documents(docs, labels, label, max_examples)
    needed = f"greatest(count(*) / {SHARD_EXAMPLES}, sum(octet_length(text)) / {SHARD_BYTES})"
    trainer = _Trainer(
        math.ceil(examples.selectExpr(needed).first()[0]), n_buckets, dimension, seed
    )
    model = None
    if trainer.n_shards:
        for number, rates in enumerate(
            np.linspace(learning_rate, 0, rounds * steps).reshape(rounds, steps)
        ):
            model = trainer.round(examples, model, number, rates)
    return QualityClassifier(trainer.assemble([] if model is None else model.collect()))
