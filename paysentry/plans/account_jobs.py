"""Jobs that look at transfers account by account: history, rings of linked accounts, the way of stolen money.

A transfer that was delivered more than once counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.features import nan_to_null
from paysentry.operators.account_history import HISTORY_COLUMNS, with_account_history
from paysentry.operators.components import connected_components
from paysentry.operators.dedup import normalize_missing
from paysentry.operators.money_trails import follow_money
from paysentry.operators.trees import TreeEnsemble, with_probability
from paysentry.plans.bronze_jobs import bronze
from paysentry.plans.risk_signals import one_row_per_transfer
from paysentry.plans.scoring_jobs import scored_cte, stored_model
from paysentry.schema import SILVER_COLUMNS


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transfer, NULL and NaN being equal, with the highest isFraud among its copies."""
    return one_row_per_transfer(normalize_missing(transfers))


def account_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer with what its sender sent and its receiver received in the 24 hours before."""
    rows = distinct_transfers(bronze(spark, tables_dir))
    return with_account_history(rows).select(*SILVER_COLUMNS, "isFraud", *HISTORY_COLUMNS)


def account_rings_of(transfers: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Accounts that fraudulent or alerted transfers connect, with the size of their ring and what moved in it.

    Merchants (``M`` names) trade with everybody and connect nobody. A ring is
    named after its smallest account.
    """
    scored = with_probability(distinct_transfers(transfers), model)
    customers = ~F.col("nameOrig").startswith("M") & ~F.col("nameDest").startswith("M")
    suspicious = (F.col("isFraud") == 1) | (F.col("probability") > 0.5)
    links = scored.where(customers & suspicious).select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"), "isFraud", "amount")
    components = connected_components(links.select("a", "b")).withColumnRenamed("component", "ring")
    members = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(components, "id", "left")
    # An account that only ever paid itself is a ring of its own.
    members = members.select(F.col("id").alias("account"), F.coalesce("ring", "id").alias("ring"))
    moved = links.join(members, F.col("a") == F.col("account")).groupBy("ring").agg(
        F.count("*").alias("links"),
        F.count_if(F.col("isFraud") == 1).alias("frauds"),
        F.round(F.coalesce(F.sum(nan_to_null("amount")), F.lit(0.0)), 2).alias("amount"),
    )
    sizes = members.groupBy("ring").agg(F.count("*").alias("accounts"))
    return members.join(sizes.join(moved, "ring"), "ring").select("account", "ring", "accounts", "links", "frauds", "amount")


def account_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account of a fraud ring, so that investigators open one case per ring."""
    return account_rings_of(bronze(spark, tables_dir), stored_model(spark, tables_dir))


def money_trails_of(transfers: DataFrame) -> DataFrame:
    """Where the money of each labelled fraud may have gone; a cash-in moves money from receiver to sender."""
    cash_in = F.coalesce(F.col("type") == "CASH_IN", F.lit(False))
    payments = distinct_transfers(transfers).select(
        F.when(cash_in, F.col("nameDest")).otherwise(F.col("nameOrig")).alias("payer"),
        F.when(cash_in, F.col("nameOrig")).otherwise(F.col("nameDest")).alias("payee"),
        "step",
        "isFraud",
    )
    payments = payments.dropna(subset=["payer", "payee", "step"])
    stolen = payments.where("isFraud = 1").select(F.col("payee").alias("origin_account"), F.col("step").alias("origin_step"))
    return follow_money(payments, stolen)


def money_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that the money of labelled frauds may have reached, which are those to freeze."""
    return money_trails_of(bronze(spark, tables_dir))


# Reference SQL (DuckDB dialect).
def _known(name: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"


_MONEY = "amount oldbalanceOrg newbalanceOrig oldbalanceDest newbalanceDest".split()
_TRANSFERS = (
    f"(SELECT {', '.join(SILVER_COLUMNS)}, MAX(isFraud) AS isFraud "
    f"FROM (SELECT * REPLACE ({', '.join(map(_known, _MONEY))}) FROM transfers) GROUP BY ALL)"
)

ACCOUNT_HISTORY_FEATURES_SQL = f"""
WITH moved AS MATERIALIZED {_TRANSFERS}, sent AS (
  SELECT t.nameOrig, t.step, COUNT(*) AS n, SUM(h.amount) AS amount
  FROM (SELECT DISTINCT nameOrig, step FROM moved) t JOIN moved h ON h.nameOrig = t.nameOrig AND h.step BETWEEN t.step - 24 AND t.step - 1
  GROUP BY ALL
), received AS (
  SELECT t.nameDest, t.step, COUNT(*) AS n, SUM(h.amount) AS amount
  FROM (SELECT DISTINCT nameDest, step FROM moved) t JOIN moved h ON h.nameDest = t.nameDest AND h.step BETWEEN t.step - 24 AND t.step - 1
  GROUP BY ALL
)
SELECT m.*, COALESCE(s.n, 0), ROUND(COALESCE(s.amount, 0.0), 2), COALESCE(r.n, 0), ROUND(COALESCE(r.amount, 0.0), 2)
FROM moved m LEFT JOIN sent s USING (nameOrig, step) LEFT JOIN received r USING (nameDest, step)
"""

ACCOUNT_RINGS_SQL = scored_cte(f"(SELECT *, NULL AS isFlaggedFraud FROM {_TRANSFERS})").rstrip() + """, links AS MATERIALIZED (
  SELECT nameOrig AS a, nameDest AS b, isFraud, amount FROM scored
  WHERE (isFraud = 1 OR probability > 0.5) AND NOT starts_with(nameOrig, 'M') AND NOT starts_with(nameDest, 'M')
), joined AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT a, a FROM links UNION SELECT b, b FROM links
), reach(a, b) AS (
  SELECT a, b FROM joined UNION SELECT r.a, j.b FROM reach r JOIN joined j ON j.a = r.b
), rings AS (SELECT a AS account, MIN(b) AS ring, COUNT(*) AS accounts FROM reach GROUP BY a)
SELECT r.account, r.ring, r.accounts, m.links, m.frauds, m.amount
FROM rings r JOIN (
  SELECT COUNT(*) AS links, COUNT(*) FILTER (WHERE isFraud = 1) AS frauds, ROUND(COALESCE(SUM(amount), 0.0), 2) AS amount, ring
  FROM links JOIN rings ON account = a GROUP BY ring
) m USING (ring)
"""
