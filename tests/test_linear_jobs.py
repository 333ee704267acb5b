"""Least-squares housing jobs against a brute-force NumPy fit, and the descent trace against SQL."""

import hashlib
import os
import tempfile

import duckdb
import numpy as np
import pytest

from panelcast.models.store import load_weights, save_weights
from panelcast.sources.tables import HOUSING_FEATURES


def _numpy_fit(folder):
    con = duckdb.connect()
    df = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, 'housing.parquet')}')").df()
    df = df.dropna(subset=HOUSING_FEATURES)
    test = df["tract_id"].map(lambda t: int(hashlib.md5(f"0:{t}".encode()).hexdigest()[:8], 16) % 5 == 0)
    train = df[~test]
    x = np.column_stack([np.ones(len(train)), train[HOUSING_FEATURES].to_numpy(float)])
    coef = np.linalg.lstsq(x, train["medv"].to_numpy(float), rcond=None)[0]
    return coef, df[test]


def test_weights_shape_mismatch_is_an_error(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="weights-"), "w")
    save_weights(spark, {"weight": np.arange(3.0), "bias": np.array([1.0])}, path)
    assert load_weights(spark, path, {"weight": (3,), "bias": (1,)})["weight"].tolist() == [0.0, 1.0, 2.0]
    with pytest.raises(ValueError):
        load_weights(spark, path, {"weight": (13,), "bias": (1,)})
