import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from paysentry.functions.python_model import model_probability
from paysentry.plans.bronze_jobs import bronze


def make_model():
    # A stand-in model, made up for the test: a logistic score on two inputs.
    # Built inside each test so the Python workers receive it by value.
    def logistic(frame: pd.DataFrame) -> pd.Series:
        z = 0.5 * frame["is_account_empty"].fillna(0) + 1e-6 * frame["amount"].fillna(0) - 2.0
        return 1.0 / (1.0 + np.exp(-z))

    return logistic


def test_python_model_matches_plain_pandas(spark, tables):
    rows = bronze(spark, tables).limit(300)
    scored = rows.withColumn("p", model_probability(make_model())).select("amount", "newbalanceOrig", "p").collect()
    for r in scored:
        empty = 1 if (r.newbalanceOrig is not None and not math.isnan(r.newbalanceOrig) and r.newbalanceOrig <= 0.01) else 0
        amount = 0.0 if r.amount is None or math.isnan(r.amount) else r.amount
        expected = 1 / (1 + math.exp(-(0.5 * empty + 1e-6 * amount - 2.0)))
        assert abs(r.p - expected) < 1e-12


def test_python_model_in_a_stream(spark, tables, tmp_path):
    src = str(tmp_path / "in")
    bronze(spark, tables).limit(50).write.parquet(src)
    stream = spark.readStream.schema(bronze(spark, tables).schema).parquet(src)
    out = str(tmp_path / "out")
    q = (
        stream.withColumn("p", model_probability(make_model()))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 50 and got.where(F.col("p").isNull()).count() == 0
