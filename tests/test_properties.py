"""Property tests of the distributed building blocks against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.windows import ordered_running

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000), st.floats(-1e6, 1e6, allow_nan=False,
                                                                         allow_infinity=False)),
                min_size=1, max_size=300))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    present = np.array([v for v in values if v is not None], dtype=float)
    assert got["n"] == len(present)
    for p in (0.25, 0.5, 0.75):
        if len(present) == 0:
            assert got[p] is None
        else:
            assert got[p] == np.quantile(present, p) or abs(got[p] - np.quantile(present, p)) <= 1e-9 * max(1.0, abs(got[p]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b", None]), st.integers(0, 50), st.integers(-5, 5)),
                min_size=1, max_size=200),
       st.integers(1, 6))
def test_running_positions_match_pandas(spark, rows, slices):
    rows = [(g, t, i, v) for i, (g, t, v) in enumerate(rows)]  # i makes the order total
    df = spark.createDataFrame(rows, "g string, t long, i long, v long")
    out = ordered_running(df, ["g"], [F.col("t"), F.col("i")], sum_cols=["v"], slices=slices).collect()
    got = {r["i"]: (r["posicion"], r["v_acum"]) for r in out}
    pdf = pd.DataFrame(rows, columns=["g", "t", "i", "v"]).fillna({"g": "\u0000"}).sort_values(["g", "t", "i"])
    pdf["pos"] = pdf.groupby("g").cumcount()
    pdf["acc"] = pdf.groupby("g")["v"].cumsum()
    want = {int(r.i): (int(r.pos), int(r.acc)) for r in pdf.itertuples()}
    assert got == want
