import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from playtally.errors import MissingColumnsError, NoTrainingRowsError
from playtally.operators import cleaning, metrics, quantiles, splits
from playtally.operators.dictionaries import encode_ids, extend_dictionary, index_ids
from playtally.operators.joins import Lookup
from playtally.operators.quantiles import Distribution
from playtally.operators.ranking import (
    latest_per_key,
    add_row_numbers,
    add_running_total,
)
from playtally.operators.tables import create_metrics_table
from playtally.session import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    override_spark_conf,
    get_query_plan,
    make_review,
    create_reviews_df,
    collect_rows,
)


def column(spark, values, data_type="double"):
    return create_metrics_table(
        spark, enumerate(values), f"row_id long, x {data_type}"
    ).repartition(3)


def collect_column(df, name="x"):
    return [row[name] for row in df.orderBy("row_id").collect()]


class TestCleaning:
    def test_drops_only_rows_missing_required_values(self, spark):
        rows = [
            make_review(1, hours=math.nan),
            make_review(2, text="\xa0"),
            make_review(3, early_access=None),
            make_review(4, hours=-1.0),
        ]
        raw_df = create_reviews_df(
            spark, [*rows, make_review(5, username=" ", text="\ta b\n")]
        )
        clean_df = cleaning.clean_table(raw_df).select("row_id", "username", "text")
        assert_same_rows(clean_df, [(4, "ana", "good game"), (5, None, "a b")])

    def test_cleaning_is_idempotent(self, spark, odd):
        clean_df = cleaning.clean_table(spark.read.parquet(f"{odd}/reviews.parquet"))
        assert_same_rows(cleaning.clean_table(clean_df), clean_df)

    def test_retains_extra_columns(self, spark):
        raw_df = create_reviews_df(spark, [make_review(1)]).selectExpr(
            "*", "' x ' AS `gift.``note`", "array(' y ') AS badges"
        )
        clean_df = cleaning.clean_table(raw_df)
        assert clean_df.columns == raw_df.columns
        assert clean_df.first()[-2:] == ("x", [" y "])

    def test_reports_missing_columns(self, spark):
        raw_df = create_reviews_df(spark, []).drop("hours", "text")
        assert cleaning.missing_columns(raw_df) == ["hours", "text"]
        with pytest.raises(MissingColumnsError, match="hours, text"):
            cleaning.clean_table(raw_df)
        with pytest.raises(MissingColumnsError, match="hours"):
            cleaning.select_model_columns(raw_df, ["page"], "hours")

    @pytest.mark.parametrize(
        ("limit", "kept"), [(2, [3]), (99, [3, 8]), (0, [3, 8]), (-1, [3, 8])]
    )
    def test_applies_limit_before_cleaning(self, spark, limit, kept):
        raw_df = create_reviews_df(
            spark, [make_review(8), make_review(-1, text=None), make_review(3)]
        )
        assert (
            collect_column(cleaning.clean_table(raw_df, limit=limit), "row_id") == kept
        )


class TestQuantiles:
    def test_exact_and_approximate_outlier_thresholds(self, spark):
        df = column(spark, [1.0, 2.0, 3.0, 10.0, None, math.nan])
        assert quantiles.exact_percentile(df, "x", [0.5, 0.9]) == pytest.approx(
            [2.5, 7.9]
        )
        assert collect_column(quantiles.trim_outliers(df, "x").drop("threshold")) == [
            1,
            2,
            3,
        ]
        assert quantiles.approx_quantile(df, "x", [0.9]) == [10]
        assert quantiles.approx_quantile(df, "x", [0, 0.5, 0.9], error=0) == [1, 2, 10]
        assert collect_column(
            quantiles.trim_outliers_approx(df, "x").drop("threshold")
        ) == [1, 2, 3, 10]

    def test_approximate_quantiles_are_within_tolerance_and_partition_independent(
        self, spark
    ):
        df = spark.range(10**6, 10**6 + 50_000)
        (p90,) = quantiles.approx_quantile(df, "id", [0.9])
        assert (p90 - 10**6) / 50_000 == pytest.approx(0.9, abs=0.01)
        assert quantiles.approx_quantile(df.repartition(7), "id", [0.9]) == [p90]

    def test_empty_or_non_finite_input(self, spark):
        assert quantiles.trim_outliers(column(spark, []), "x").isEmpty()
        assert quantiles.trim_outliers_approx(column(spark, []), "x").isEmpty()
        with pytest.raises(NoTrainingRowsError):
            quantiles.exact_percentile(column(spark, [math.inf]), "x", [0.5])

    @pytest.mark.parametrize(
        ("values", "data_type"),
        [
            ([1 + i * 2.0**-52 for i in range(300)], "double"),
            (
                [
                    -1.7e308,
                    -1e-320,
                    -0.0,
                    0.0,
                    5e-324,
                    1e-320,
                    1e-5,
                    1.7e308,
                    1.70001e308,
                ],
                "double",
            ),
            ([-(2**63), -(2**63) + 1, -1, 0, *range(2**63 - 300, 2**63)], "long"),
            ([(i % 7) * 2**40 + i for i in range(300)], "long"),
            ([5] * 200 + list(range(100)), "int"),
        ],
        ids=["adjacent", "extreme", "beyond_double", "clustered", "tied"],
    )
    def test_returns_exact_value_at_every_rank(self, spark, values, data_type):
        assert Distribution.of(column(spark, values, data_type), "x").at_ranks(
            range(len(values))
        ) == sorted(values)

    def test_histogram_size_is_bounded_for_high_cardinality(self, spark):
        distribution = Distribution.of(spark.range(10**12, 10**12 + 2_000_000), "id")
        assert distribution.at_ranks([1_234_567]) == [10**12 + 1_234_567]
        assert len(distribution._cells) < 2 * quantiles.CELLS_PER_PASS

    @pytest.mark.parametrize(
        ("fitted", "n_bins", "labels"),
        [
            ([1, 2, 3, 10], 2, [0, 0, 1, 1]),
            ([1, 1, 1, 10], 2, [0, 0, 0, 0]),
            ([1, 1, 1, 2.5, 9], 4, [0, 0, 1, 1]),
        ],
    )
    def test_assigns_quantile_bin_labels(self, spark, fitted, n_bins, labels):
        bins = quantiles.quantile_bins(
            Distribution.of(column(spark, fitted), "x"), n_bins
        )
        assert (
            collect_column(
                column(spark, [-5, 2.4, 2.5, 99]).withColumn("bin", bins.label("x")),
                "bin",
            )
            == labels
        )

    def test_group_statistics_with_hot_key(self, spark, as_if_huge):
        rng = np.random.default_rng(0)
        groups = {
            "hot": rng.normal(1e6, 3, 400).round(1),
            "cold": rng.normal(0, 1, 5),
            None: np.array([1.0, 1.0]),
        }
        rows = [
            (key, value, n)
            for key, values in groups.items()
            for value, n in Counter(values).items()
        ]
        counts = create_metrics_table(spark, rows, "key string, value double, n long")
        expected = [
            (
                key,
                len(values),
                values.mean(),
                values.std(ddof=1),
                values.min(),
                values.max(),
                np.percentile(values, 37),
            )
            for key, values in groups.items()
        ]
        assert_same_rows(
            quantiles.describe_groups(counts, ["key"], {"p": 0.37}), expected
        )


class TestSplits:
    @pytest.mark.parametrize(
        ("n_rows", "n_train"), [(0, 0), (1, 0), (5, 4), (7, 5), (35, 28)]
    )
    def test_ordered_split(self, spark, n_rows, n_train):
        split = splits.ordered_split(
            spark.range(n_rows).selectExpr("id * id - 9 AS row_id").repartition(4)
        )
        assert collect_column(split, "subset") == ["train"] * n_train + ["dev"] * (
            n_rows - n_train
        )

    def test_sampling_and_random_split_are_partition_independent(self, spark):
        df = spark.range(2000).toDF("row_id")
        for transform in (splits.sample_rows, splits.random_split):
            assert_same_rows(transform(df.repartition(7)), transform(df.coalesce(1)))

    def test_samples_rows_without_key(self, spark):
        assert splits.sample_rows(
            spark.range(20_000), key=None
        ).count() == pytest.approx(1000, abs=160)


class TestRanking:
    def test_row_numbers_are_contiguous_across_range_partitions(self, spark):
        names = [f"{random.Random(i).random()}" for i in range(500)] + [
            "～",
            "\U0001f47e",
        ]
        spark_conf = {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
        with override_spark_conf(spark, spark_conf):
            numbered = add_row_numbers(
                column(spark, names, "string"), [desc("x")], "place", start=5
            )
        assert_same_rows(
            numbered.select("place", "x"),
            enumerate(sorted(names, reverse=True), start=5),
        )

    def test_running_totals_with_hot_and_null_keys(self, spark, as_if_huge):
        keys = random.Random(1).choices(
            [None, "hot", "", *"abcdefgh"], [9, 9, *[1] * 9], k=300
        )
        df = column(spark, keys, "string")
        totals = add_running_total(
            df,
            ["x"],
            "row_id",
            "so_far",
            weight="row_id",
            overall={"last": ("max", "row_id")},
        )
        ids_by_key = defaultdict(list)
        for row_id, key in enumerate(keys):
            ids_by_key[key].append(row_id)
        expected = [
            (ids[i], key, sum(ids[: i + 1]), ids[-1])
            for key, ids in ids_by_key.items()
            for i in range(len(ids))
        ]
        assert_same_rows(totals, expected)

    def test_latest_per_key_treats_null_as_earliest(self, spark):
        rows = [("a", None, 9), ("a", 1, 2), ("a", 1, 3), ("b", None, 1)]
        df = create_metrics_table(spark, rows, "key string, at int, id int")
        assert_same_rows(
            latest_per_key(df, ["key"], ["at", "id"]), [("a", 1, 3), ("b", None, 1)]
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("broadcast_limit", "sign"),
    [("100", "Union"), ("-1", "_salt")],
    ids=["split", "salted"],
)
def test_large_lookup_join_matches_standard_join(
    spark, as_if_huge, how, broadcast_limit, sign
):
    df = column(
        spark,
        ["hot"] * 100 + [None] * 100 + ["hot but unlisted"] * 50 + list("abcab"),
        "string",
    ).select("x")
    lookup_df = create_metrics_table(
        spark, [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "x string, value int"
    )
    with override_spark_conf(spark, {BROADCAST_BYTES: broadcast_limit}):
        joined = Lookup.of(lookup_df, "x").join(df, how)
    assert sign in get_query_plan(joined)
    assert_same_rows(joined, df.join(lookup_df, "x", how))


def test_hot_key_matches_lookup_with_wider_join_key_type(spark, as_if_huge):
    lookup = Lookup.of(
        create_metrics_table(
            spark, [(7, "seven"), (2**40, "huge")], "x long, name string"
        ),
        "x",
    )
    assert (
        collect_column(lookup.join(column(spark, [7] * 100, "int")), "name")
        == ["seven"] * 100
    )


class TestDictionaries:
    def test_ids_are_indexed_by_frequency_and_unseen_ids_share_index(self, spark):
        dictionary = index_ids(
            column(spark, ["b", "a", "c", "c", None], "string"), "x", "index"
        )
        encoded = encode_ids(
            column(spark, ["c", "a", "b", "z", None], "string"),
            Lookup.of(dictionary, "x"),
            "index",
        )
        assert collect_column(encoded, "index") == [0, 1, 2, 3, 3]

    def test_repeated_extension_adds_no_entries(self, spark):
        dictionary = create_metrics_table(spark, [("a", 7)], "x string, index long")
        incoming_ids = column(spark, ["b", "a", "c", "c", None], "string")
        extended = extend_dictionary(dictionary, incoming_ids, "x", "index")
        assert_same_rows(
            extended, [("a", 7, 1, False), ("c", 8, 2, True), ("b", 9, 1, True)]
        )
        assert_same_rows(
            extend_dictionary(extended, incoming_ids, "x", "index"),
            extended.withColumn("is_new", lit(False)),
        )


class TestMetrics:
    PAIRS = [(1, 0), (2, 2), (3, 5), (4, 4)]

    def test_classification_metrics(self, spark):
        df = create_metrics_table(spark, self.PAIRS, "label int, prediction int")
        assert collect_rows(metrics.classification_metrics(df)) == [
            (4, 0.5, 1, 1, 25, 25)
        ]

    def test_invalid_rows_count_only_towards_coverage(self, spark):
        invalid = [(None, 1), (math.nan, 1), (math.inf, 1), (1, None), (1, math.nan)]
        df = create_metrics_table(
            spark, self.PAIRS + invalid, "hours double, prediction double"
        )
        assert_same_rows(
            metrics.regression_metrics(df),
            [(9, 8, 4, 1.25, math.sqrt(1.25), 1, 1, 25.0, 25.0)],
        )
        assert metrics.filter_valid_predictions(df).count() == 4
