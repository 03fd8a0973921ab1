"""A folder-based model registry: versions, an alias per stage, and run records.

Layout under ``root/name``:

- ``versions/<n>/trees``   the node table of version n, which the scoring jobs use
- ``versions/<n>/model``   the saved pipeline, if it was trained here
- ``versions/<n>/...``     tables of the run that made it, such as its metrics
- ``_versions``            one row per registered version
- ``_aliases``             current (alias, version) pairs, rewritten on change

Everything is written through Spark, so the registry can live on any shared
file system the cluster reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "version INT, path STRING, created_at TIMESTAMP"
ALIASES_SCHEMA = "alias STRING, version INT"


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{name}"

    def _read(self, what: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.base}/{what}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def versions(self) -> DataFrame:
        return self._read("_versions", VERSIONS_SCHEMA)

    def _next_version(self) -> int:
        latest = self.versions().agg(F.max("version")).first()[0]
        return int(latest or 0) + 1

    def register(self, trees: DataFrame, pipeline: PipelineModel | None = None, **records: DataFrame) -> int:
        """Save a model's node table as a new version, with its pipeline and run records; return the version number."""
        version = self._next_version()
        folder = f"{self.base}/versions/{version}"
        if pipeline is not None:
            pipeline.write().overwrite().save(f"{folder}/model")
        for name, table in {"trees": trees, **records}.items():
            table.write.mode("overwrite").parquet(f"{folder}/{name}")
        row = [(version, folder, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, VERSIONS_SCHEMA).write.mode("append").parquet(
            f"{self.base}/_versions"
        )
        return version

    def set_alias(self, alias: str, version: int) -> None:
        # The alias table holds one row per alias: a handful of rows, read whole.
        rows = {r["alias"]: r["version"] for r in self._read("_aliases", ALIASES_SCHEMA).collect()}
        rows[alias] = version
        table = self.spark.createDataFrame(sorted(rows.items()), ALIASES_SCHEMA)
        table.write.mode("overwrite").parquet(f"{self.base}/_aliases")

    def version_of(self, alias: str) -> int:
        hit = self._read("_aliases", ALIASES_SCHEMA).where(F.col("alias") == alias).first()
        if hit is None:
            raise KeyError(f"no model under alias {alias!r}")
        return int(hit["version"])

    def trees(self, alias: str) -> DataFrame:
        """The node table of the version under ``alias``."""
        return self.spark.read.parquet(f"{self.base}/versions/{self.version_of(alias)}/trees")

    def load(self, alias: str) -> PipelineModel:
        return PipelineModel.load(f"{self.base}/versions/{self.version_of(alias)}/model")
