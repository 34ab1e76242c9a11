"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Sums of doubles depend on the order partial sums are merged in, so
        # floats compare to 12 significant digits.
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame):
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(a, b) -> bool:
    """Equal, where two sums may be rounded to neighbouring numbers."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11)
    return a == b


def assert_same(spark_df, duck_rel, check_columns=True):
    left = spark_df.toPandas()
    if hasattr(duck_rel, "toPandas"):
        right = duck_rel.toPandas()
    elif hasattr(duck_rel, "df"):
        right = duck_rel.df()
    else:
        right = duck_rel
    if check_columns:
        assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(map(_same, x, y)), (x, y)
