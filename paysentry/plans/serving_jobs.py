"""Serving registered models: every scoring path uses the version that the serving alias names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import boosting, bootstrap
from paysentry.operators.trees import TreeEnsemble, load_ensemble, with_probability
from paysentry.plans import daily_batch, request_jobs, stream_jobs, training_jobs
from paysentry.plans.bronze_jobs import bronze, first_of_last_days
from paysentry.plans.training_jobs import MODEL_NAME, SERVING_ALIAS
from paysentry.session import new_work_dir, reliable_checkpoint, table_path
from paysentry.sources.registry import ModelRegistry

TEST_DAYS = 7


def serving_model(spark: SparkSession, registry_root: str, alias: str = SERVING_ALIAS) -> TreeEnsemble:
    """The registered model under ``alias``, ready to score."""
    return load_ensemble(ModelRegistry(spark, registry_root, MODEL_NAME).trees(alias))


def registered_model_scoring(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Register the stored and then a newly trained model, and score all three paths with each while it serves.

    Returns, per version and path, the rows scored and those flagged as fraud.
    """
    root = registry_root or f"{new_work_dir(spark, 'serving')}/registry"
    registry = ModelRegistry(spark, root, MODEL_NAME)
    stored = spark.read.parquet(table_path(tables_dir, "model_trees"))
    reports = []
    for trees in (stored, training_jobs.fit_boosted_trees(spark, tables_dir)):
        version = registry.register(trees)
        registry.set_alias(SERVING_ALIAS, version)
        model = serving_model(spark, root)
        gold = daily_batch.gold_backfill(spark, tables_dir, model=model)
        decisions = request_jobs.decision_table(spark, tables_dir, model=model)
        scores = stream_jobs.stream_scores(spark, tables_dir, model=model)
        reports += [
            _flagged(version, "batch", gold, F.col("prediction_isfraud") == 1),
            _flagged(version, "requests", decisions.where("prediction IS NOT NULL"), F.col("decision") == "FRAUD"),
            _flagged(version, "stream", scores, F.col("is_fraud_alert")),
        ]
    return reduce(DataFrame.unionByName, reports)


def _flagged(version: int, path: str, scored: DataFrame, is_fraud: Column) -> DataFrame:
    counts = scored.agg(F.count("*").alias("scored"), F.count_if(is_fraud).alias("flagged"))
    return counts.select(F.lit(version).cast("int").alias("version"), F.lit(path).alias("path"), "scored", "flagged")


def _train_and_test_rows(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows of earlier drops, and those of the latest ones."""
    first_test_day = F.lit(first_of_last_days(transfers, TEST_DAYS))
    rows = boosting.training_rows(transfers)
    return rows.where(F.col("ds") < first_test_day), rows.where(F.col("ds") >= first_test_day)


def challenger_promotion(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Train on earlier drops, test on the last seven, and let the new model serve only if it ranks fraud better.

    The stored model is the champion. Returns both models' metrics on the test
    rows and which of them serves afterwards.
    """
    work = new_work_dir(spark, "challenger")
    registry = ModelRegistry(spark, registry_root or f"{work}/registry", MODEL_NAME)
    transfers = bronze(spark, tables_dir)
    earlier, latest = _train_and_test_rows(transfers)

    stored = spark.read.parquet(table_path(tables_dir, "model_trees"))
    fitted = boosting.fit(earlier)
    trained = boosting.export_trees(spark, fitted, f"{work}/classifier")
    metrics = {
        name: reliable_checkpoint(training_jobs.evaluate(with_probability(latest, load_ensemble(trees))))
        for name, trees in (("champion", stored), ("challenger", trained))
    }
    champion = registry.register(stored, metrics=metrics["champion"])
    challenger = registry.register(trained, fitted, metrics=metrics["challenger"])
    precision = {name: table.first()["average_precision"] or 0.0 for name, table in metrics.items()}
    wins = precision["challenger"] > precision["champion"]
    registry.set_alias(SERVING_ALIAS, challenger if wins else champion)

    train_rows = {"champion": 0, "challenger": earlier.count()}
    return reduce(
        DataFrame.unionByName,
        [
            table.select(
                F.lit(name).alias("model"),
                F.lit(train_rows[name]).cast("bigint").alias("train_rows"),
                F.col("rows").alias("test_rows"),
                *["positives", "tn", "fp", "fn", "tp", "recall", "f2", "average_precision"],
                F.lit((name == "challenger") == wins).alias("serving"),
            )
            for name, table in metrics.items()
        ],
    )


def promotion_confidence(spark: SparkSession, tables_dir: str, resamples: int = bootstrap.RESAMPLES) -> DataFrame:
    """Whether a model retrained on earlier drops beats the stored one on the latest week by more than chance."""
    earlier, latest = _train_and_test_rows(bronze(spark, tables_dir))
    stored = spark.read.parquet(table_path(tables_dir, "model_trees"))
    trained = boosting.export_trees(spark, boosting.fit(earlier), f"{new_work_dir(spark, 'confidence')}/classifier")
    scored = latest
    for name, trees in (("champion", stored), ("challenger", trained)):
        scored = with_probability(scored, load_ensemble(trees), f"_{name}", name)
    compared = bootstrap.compare_models(scored, "champion", "challenger", "isFraud", resamples)
    return compared.withColumn("beyond_chance", (F.col("gap_low") > 0) | (F.col("gap_high") < 0))
