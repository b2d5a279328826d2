"""Run a user-supplied sentiment scorer over post text on the executors.

The scorer is given as a factory: a function of no arguments that loads
the model and returns a callable from a list of texts (None allowed) to a
list of numbers.  The factory runs once per Python worker (the loaded model
is cached in the worker), never per row; texts reach it in Arrow batches of
``batch_size``.  A batch that fails is retried row by row, so one bad row
yields a NULL score for that row only.  Scores are rounded to ``digits``
decimals half away from zero, so results do not depend on batch size.
"""

from __future__ import annotations

import decimal
import hashlib
import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_MODELS: dict = {}


def _model(key: str, factory):
    """The model of this worker; only the last one is kept."""
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = factory()
    return _MODELS[key]


def _round(v, digits: int):
    if v is None:
        return None
    try:
        f = float(v)
    except (TypeError, ValueError, OverflowError):
        return None
    if not math.isfinite(f):
        return None
    if abs(f) >= 1e15:  # no decimal places left to round
        return f
    q = decimal.Decimal(1).scaleb(-digits)
    return float(decimal.Decimal(repr(f)).quantize(q, rounding=decimal.ROUND_HALF_UP))


def score(df: DataFrame, factory, text_col: str = "text", keep=("message_id", "source_file"),
          batch_size: int = 100, digits: int = 6) -> DataFrame:
    """Rows of ``keep`` columns with ``score`` = scorer(text) rounded; NULL where the scorer fails."""
    keep = list(keep)
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())])

    key = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()

    def run(batches):
        model = _model(key, factory)
        for pdf in batches:
            texts = [None if t is None else str(t) for t in pdf[text_col].tolist()]
            out = []
            for i in range(0, len(texts), batch_size):
                chunk = texts[i:i + batch_size]
                try:
                    vals = list(model(chunk))
                    if len(vals) != len(chunk):
                        raise ValueError("scorer returned a wrong number of scores")
                except Exception:
                    vals = []
                    for t in chunk:
                        try:
                            vals.append(model([t])[0])
                        except Exception:
                            vals.append(None)
                out.extend(_round(v, digits) for v in vals)
            res = pdf[keep].copy()
            res["score"] = out
            yield res

    return df.select(*dict.fromkeys(keep + [text_col])).mapInPandas(run, schema)
