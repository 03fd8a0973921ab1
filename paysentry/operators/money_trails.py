"""Following money from account to account, always forward in time.

Trails grow by one transfer per round. Of all trails from an origin to an account
only the earliest arrival can lead anywhere new, so a round goes on from the
accounts whose arrival has just become earlier, and takes only the next transfer
to each payee. Rounds end when no arrival changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.session import reliable_checkpoint

# Payer-and-payee steps of one account that are searched in one task.
LEGS_PER_PART = 20_000

ORIGIN = ["origin_account", "origin_step"]


def _legs(payments: DataFrame) -> DataFrame:
    """Distinct (payer, payee, step) with ``after``, the previous step of the pair, and the part that searches it.

    Of the steps of one pair, exactly one is the next for money that arrives at
    a given time: that with ``after <= arrived < step``.
    """
    pair = Window.partitionBy("payer", "payee").orderBy("step")
    legs = payments.select("payer", "payee", "step").distinct().withColumn("after", F.lag("step").over(pair))
    parts = legs.groupBy("payer").agg(F.ceil(F.count("*") / LEGS_PER_PART).cast("int").alias("parts"))
    return legs.join(parts, "payer").withColumn("part", F.pmod(F.xxhash64("payee"), "parts").cast("int"))


def follow_money(payments: DataFrame, origins: DataFrame) -> DataFrame:
    """Every account that money from an origin may have reached, with the fewest hops and the earliest step.

    ``payments`` has payer, payee and step; ``origins`` has origin_account and
    origin_step. Each payment of a trail is strictly later than the one before.
    The origin account is reached only if money returns to it. Returns
    origin_account, origin_step, account, hops, first_step.
    """
    legs = reliable_checkpoint(_legs(payments.dropna(subset=["payer", "payee", "step"])))
    parts = legs.select(F.col("payer").alias("account"), "parts").distinct()
    start = [*ORIGIN, F.col("origin_account").alias("account"), F.col("origin_step").alias("first_step")]
    moving = origins.dropna(subset=ORIGIN).select(*ORIGIN).distinct().select(*start)
    reached = moving.where("false").withColumn("hops", F.lit(0))
    hops = 0
    while True:
        hops += 1
        # A busy payer's legs lie in several parts, and money that arrives there is searched for in each.
        waiting = moving.join(parts, "account").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        arrivals = waiting.select(F.col("account").alias("payer"), "part", F.col("first_step").alias("arrived")).distinct()
        onward = (F.col("step") > F.col("arrived")) & (F.col("after").isNull() | (F.col("after") <= F.col("arrived")))
        moves = arrivals.join(legs.drop("parts"), ["payer", "part"]).where(onward)
        moves = moves.select(F.col("payer").alias("account"), "part", F.col("arrived").alias("first_step"), "payee", "step")
        offers = waiting.join(moves, ["account", "part", "first_step"]).groupBy(*ORIGIN, F.col("payee").alias("account")).agg(F.min("step").alias("offer"))
        merged = reliable_checkpoint(
            reached.join(offers, [*ORIGIN, "account"], "full").select(
                *ORIGIN,
                "account",
                F.least("first_step", "offer").alias("first_step"),
                F.coalesce("hops", F.lit(hops)).alias("hops"),
                (F.col("offer") < F.coalesce("first_step", F.col("offer") + F.lit(1).cast("bigint"))).alias("earlier"),
            )
        )
        moving, reached = merged.where("earlier").drop("earlier", "hops"), merged.drop("earlier")
        if moving.isEmpty():
            return reached.select(*ORIGIN, "account", "hops", "first_step")
