"""Mix sources according to target weights.

Each document gets a hash as its sampling key. A source's documents are range-partitioned and sorted
by key, and prefix sums of their sizes locate the cutoff for the source's budget. A budget above the
source's size repeats the source for as many full epochs as fit, plus a partial one. Sizes are word counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from playtally.functions.strings import quote_identifier
from playtally.llm.corpus import WHITESPACE_PATTERN, extract_words
from playtally.operators.joins import Lookup, shuffle_join
from playtally.scratch import materialize
from playtally.session import rows_per_task, num_shuffle_partitions


def _null_safe_source_key(source_col: str = "source") -> Column:
    """Build a join key that treats null as a source of its own."""
    return coalesce(concat(lit("+"), col(source_col).cast("string")), lit(""))


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _solve_words_per_weight(
    sources: DataFrame, share: float, max_epochs: float
) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the total budget."""
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (
            col("weight") * words_per_weight < col("source_size") * max_epochs
        )
        totals = sources.agg(
            count_if(is_uncapped).alias("n_open"),
            F.sum(when(is_uncapped, col("weight"))).alias("open_weight"),
            F.sum(
                when(~is_uncapped & (col("weight") > 0), col("source_size")).otherwise(
                    0
                )
            ).alias("full_size"),
            F.sum("source_size").alias("size"),
        ).first()
        if totals.n_open in (0, n_uncapped):
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (share * totals.size - max_epochs * totals.full_size) / totals.open_weight,
        )
        n_uncapped = totals.n_open


def _with_prefix_sums(units: DataFrame, n_rows: int) -> DataFrame:
    """Add ``before``, the total word count of same-source documents with smaller keys.

    Keys are uniformly distributed, so equal-width ranges stay balanced for any source size. Each range
    holds a bounded number of rows, at most half of one task's even share of ``n_rows``.
    """
    spark = units.sparkSession
    rows_per_range = min(
        rows_per_task(spark), n_rows // (2 * num_shuffle_partitions(spark)) + 1
    )
    n_ranges = f"ceil(n_units / {rows_per_range})"
    bucketed = units.withColumn(
        "range", expr(f"floor((key / pow(2, 64) + 0.5) * {n_ranges})")
    )
    n_words = col("size") * col("copies")
    range_totals = bucketed.groupBy("group", "range").agg(F.sum(n_words).alias("words"))
    range_offset = F.sum("words").over(
        Window.partitionBy("group").orderBy("range")
    ) - col("words")
    bucketed = shuffle_join(
        bucketed,
        range_totals.select("group", "range", range_offset.alias("before")),
        ["group", "range"],
    )
    range_window = Window.partitionBy("group", "range").orderBy("key", "doc_id", "size")
    return bucketed.withColumn(
        "before", col("before") + F.sum(n_words).over(range_window) - n_words
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with a cutoff per source. ``units`` has one row per distinct document, with its count in ``copies``."""

    docs: DataFrame
    units: DataFrame
    seed: int

    def amounts(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and the words sampled from it over all epochs."""
        rows = self.units.withColumn("copy", explode(sequence(lit(1), "copies")))
        taken_expr = "epochs * size + last_words AS taken"
        return rows.selectExpr(
            "doc_id", "size", "source_size", "target", taken_expr, "source"
        )

    def documents(self) -> DataFrame:
        """Return the input columns plus ``epoch``, with one row for each time a document is sampled.

        The document at a source's cutoff is truncated, and documents without words are dropped.
        Texts are not shuffled, because each row is filtered by comparing its key to its source's cutoff.
        """
        cutoff_units = self.units.filter(
            "before <= rest AND rest < before + size * copies"
        )
        cutoffs = Lookup.of(
            cutoff_units.selectExpr("group", "epochs", "key AS cut_key", "last_words"),
            "group",
        )
        row = struct(*map(quote_identifier, self.docs.columns)).alias("row")
        non_blank_docs = self.docs.filter(
            ~col("text").rlike(rf"\A{WHITESPACE_PATTERN}*+\z")
        )
        rows = cutoffs.join(
            non_blank_docs.select(
                row,
                _null_safe_source_key().alias("group"),
                _sampling_key(self.seed).alias("key"),
            ),
            "inner",
        )

        n_epochs = expr(
            "epochs + int(key < cut_key OR key = cut_key AND last_words > 0)"
        )
        rows = rows.filter(n_epochs > 0).withColumn(
            "epoch", explode(sequence(lit(0), n_epochs - 1))
        )
        n_words = col("last_words").cast("int")
        words = split(
            "row.text",
            lit(rf"(?<!{WHITESPACE_PATTERN})(?!\A)(?={WHITESPACE_PATTERN})"),
            n_words + 1,
        )
        truncated_text = when(
            expr("key = cut_key AND epoch = epochs"),
            array_join(F.slice(words, 1, n_words), ""),
        )
        updated_row = (
            col("row")
            .withField("text", truncated_text.otherwise(col("row.text")))
            .withField("epoch", col("epoch"))
        )
        return rows.select(updated_row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> Mixture:
    """Allocate ``share`` times the total word count across sources by ``weights``, a table of (source, weight).

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight. Null is treated as its own source, and sources without a weight are not sampled. Each source
    contributes exactly its target, rounded to a word, unless the cutoff falls on a duplicated row.
    All copies are then truncated equally, so the source can fall short by less than one word per copy.
    """
    size = F.size(extract_words("text")).cast("long").alias("size")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _null_safe_source_key().alias("group"),
        _sampling_key(seed).alias("key"),
        size,
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    )

    source_sizes = units.groupBy("group").agg(
        expr("sum(size * copies) AS source_size"), expr("count(*) AS n_units")
    )
    source_weights = weights.groupBy(_null_safe_source_key().alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_weights = shuffle_join(
        source_sizes, source_weights.filter("weight > 0"), "group", "left"
    ).fillna({"weight": 0})
    sources = Lookup.of(source_weights, "group", all_units="coalesce(sum(n_units), 0)")
    max_words = col("source_size") * float(max_epochs)
    target = least(
        col("weight") * _solve_words_per_weight(sources.table, share, max_epochs),
        max_words,
    )

    with_budget = sources.join(units).withColumn("target", target)
    with_budget = with_budget.withColumn(
        "budget", least(F.round("target").cast("long"), floor(max_words))
    )
    epoch_exprs = (
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    last_epoch_words = expr("least(greatest(rest - before, 0) DIV copies, size)")
    with_offsets = _with_prefix_sums(
        with_budget.selectExpr("*", *epoch_exprs), sources.totals["all_units"]
    )
    return Mixture(docs, with_offsets.withColumn("last_words", last_epoch_words), seed)
