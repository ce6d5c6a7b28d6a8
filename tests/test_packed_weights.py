"""Test term weights kept in packed binary form between term weighting and tree training."""

import numpy as np
import pytest
from playtally.operators.quantiles import Distribution, PackedDistribution
from playtally.operators.tables import create_metrics_table


@pytest.mark.parametrize("n_distinct", [3, 4000])
def test_packed_quantiles_match_unpacked_quantiles(spark, n_distinct):
    values = np.append(
        np.resize(np.linspace(-0.01, 0.02, n_distinct), 4000), [np.nan, np.inf]
    ).astype(np.float32)
    packed_rows = [
        (None,),
        (b"",),
        *((chunk.tobytes(),) for chunk in np.array_split(values, 7)),
    ]
    packed = PackedDistribution.of(
        create_metrics_table(spark, packed_rows, "value binary"), "value"
    )
    unpacked = Distribution.of(
        create_metrics_table(spark, values[:, None].tolist(), "value double"), "value"
    )
    assert packed.cut_points(16) == unpacked.cut_points(16)
    assert packed.percentiles([0.1, 0.77]) == unpacked.percentiles([0.1, 0.77])
