"""Forecasts of the next bmi from earlier values of the same person."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import splits
from panelcast.operators.linear import solve_factor, triangular_factors
from panelcast.operators.series import with_lookback
from panelcast.plans.lifelog_views import PERSON, load_current_lifelog, person_series

WINDOW_LENGTHS = (5, 6, 7, 10, 45, 50, 60)


def window_length_search(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = WINDOW_LENGTHS,
                         fraction: float = 0.7) -> DataFrame:
    """Held-out error of a linear forecast of the next bmi, for several numbers of earlier rows.

    All lengths share their targets: the rows that have enough earlier ones for the longest.
    One pass reduces the targets with all their earlier values to a triangular factor each
    for training and test rows. Every fit, and its error, comes from the leading columns of
    these factors. Without test rows the errors are missing and no length is the best.
    """
    longest = max(lengths)
    series = person_series(load_current_lifelog(spark, data_dir).filter(F.col("bmi").isNotNull())
                           .select("record_id", "person_id", "collect_datetime", "bmi"))
    series = with_lookback(series, PERSON, "i", longest, {
        "before": lambda w: F.collect_list("bmi").over(w.rowsBetween(-longest, -1))})
    targets = splits.split_fraction(series.filter(F.col("i") >= longest), "i", "n", fraction)
    # The most recent value comes first, so that the first columns belong to the shortest window.
    row = F.concat(F.array(F.lit(1.0)), F.reverse("before"), F.array("bmi"))
    none = (0, np.zeros((0, longest + 2)))
    factors = triangular_factors(targets, row, longest + 2, "side")
    (n_train, train), (n_test, test) = factors.get("train", none), factors.get("test", none)
    rows = []
    for length in sorted(lengths):
        error = None
        if n_train and n_test:
            weights = solve_factor(train, length + 1)
            error = float(np.linalg.norm(test[:, :length + 1] @ weights - test[:, -1]) / np.sqrt(n_test))
        rows.append((length, n_train, n_test, error))
    best = min((r for r in rows if r[3] is not None), key=lambda r: r[3], default=(None,))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "window_length int, n_train long, n_test long, test_rmse double, best boolean")
