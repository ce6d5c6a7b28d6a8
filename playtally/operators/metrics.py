"""Model evaluation metrics. The aggregates can be combined in a single pass, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnan, when

from playtally.functions.numbers import is_finite


def accuracy(label: str = "label", prediction: str = "prediction") -> Column:
    """Return the fraction of predictions that equal the label."""
    return expr(
        f"try_divide(count_if({prediction} = {label}), count({prediction} = {label})) AS accuracy"
    )


def mean_recall(
    n_classes: int, label: str = "label", prediction: str = "prediction"
) -> Column:
    """Return the macro-averaged recall over the classes present in the labels."""
    recalls = ", ".join(
        f"avg(int({prediction} = {i})) FILTER (WHERE {label} = {i})"
        for i in range(n_classes)
    )
    valid_recalls = f"array_compact(array({recalls}))"
    return expr(
        f"try_divide(aggregate({valid_recalls}, 0D, (total, one) -> total + one), size({valid_recalls})) AS mean_recall"
    )


def regression_error(
    label: str = "hours", prediction: str = "prediction"
) -> list[Column]:
    """Return ``mse`` and ``rmse`` over rows with a non-null label and prediction."""
    mse = f"avg(pow({prediction} - {label}, 2))"
    return [expr(f"{mse} AS mse"), expr(f"sqrt({mse}) AS rmse")]


def prediction_bias(label: str, prediction: str = "prediction") -> list[Column]:
    """Return counts and percentages of under- and over-predictions. Exact matches count as neither."""
    counts = {
        direction: f"count_if({prediction} {op} {label})"
        for direction, op in (("under", "<"), ("over", ">"))
    }
    n_compared = f"count({prediction} = {label})"
    return [
        *(expr(f"{count} AS n_{direction}") for direction, count in counts.items()),
        *(
            expr(f"try_divide(100 * {count}, {n_compared}) AS {direction}_pct")
            for direction, count in counts.items()
        ),
    ]


def filter_valid_predictions(
    df: DataFrame, label: str = "hours", prediction: str = "prediction"
) -> DataFrame:
    """Return rows where both the label and the prediction are finite."""
    return df.filter(is_finite(label) & is_finite(prediction))


def classification_metrics(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, accuracy and bias for class predictions."""
    n_rows = expr("count(*) AS n_rows")
    return df.groupBy(*by).agg(
        n_rows, accuracy(label, prediction), *prediction_bias(label, prediction)
    )


def regression_metrics(
    df: DataFrame,
    label: str = "hours",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute coverage (``n_rows``, ``n_scored``, ``n_valid``), plus error and bias over the valid rows."""
    labelled_df = df.withColumn(
        "_truth", when(is_finite(label) & ~isnan(prediction), col(label))
    )
    return labelled_df.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr(f"count({prediction}) AS n_scored"),
        expr(f"count({prediction} = _truth) AS n_valid"),
        *regression_error("_truth", prediction),
        *prediction_bias("_truth", prediction),
    )


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return the row count for each (label, prediction) pair and its fraction of that label's rows."""
    counts = df.groupBy(label, prediction).agg(expr("count(*) AS n_rows"))
    return counts.withColumn(
        "share_of_label", expr(f"n_rows / sum(n_rows) OVER (PARTITION BY {label})")
    )
