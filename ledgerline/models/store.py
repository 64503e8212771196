"""Fitted models kept by what they were fitted on.

Jobs that need the same model share one fit: a model is stored under a fingerprint of
its training rows and parameters, in the session's shared folder. Changed rows or
parameters give another fingerprint and so a new fit.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from hashlib import sha256

import pyspark
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root
from ledgerline.sources.versions import newest_version


def fingerprint(rows: DataFrame, **parameters: object) -> str:
    """Digest of the rows, in any order and layout, their schema and the parameters."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    # A sum tells repeated rows apart, which cancel out in the XOR.
    content = rows.agg(F.count("*"), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).first()
    told = [str(v) for v in content] + [rows.schema.json(), json.dumps(parameters, sort_keys=True, default=str), pyspark.__version__]
    return sha256("\n".join(told).encode()).hexdigest()


def fitted(rows: DataFrame, name: str, kind: type[Model], fit: Callable[[DataFrame], tuple[Model, dict]],
           folder: str | None = None, **parameters: object) -> tuple[Model, dict]:
    """The stored model of ``rows`` and ``parameters``; ``fit`` makes it where there is none.

    ``fit`` takes the rows and returns the model and figures of the fit that the
    model does not keep itself (as JSON values). Two jobs that fit at the same time both
    succeed, and later ones take either result.
    """
    spark = rows.sparkSession
    path = f"{folder or checkpoint_root(spark) + '/modelos'}/{name}/{fingerprint(rows, **parameters)}"
    number = newest_version(spark, path, mark="figures/_SUCCESS")
    if number is None:
        model, figures = fit(rows)
        number = random.getrandbits(62)
        model.write().save(f"{path}/version={number}/model")
        spark.createDataFrame([(json.dumps(figures),)], "value string").coalesce(1).write.text(f"{path}/version={number}/figures")
    figures = spark.read.text(f"{path}/version={number}/figures").first()[0]
    return kind.load(f"{path}/version={number}/model"), json.loads(figures)
