"""Data-quality and volume profiles of bronze transfer drops.

Every profile is one or two hash aggregations with map-side partial steps, so
a hot receiver or a dominant transaction type collapses to one partial row per
input split before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.features import nan_to_null
from paysentry.operators.dedup import normalize_missing
from paysentry.schema import BALANCE_COLUMNS, FIRST_STEP_DAY, KNOWN_TYPES, SILVER_COLUMNS


def step_day(step: Column, first_day: str = FIRST_STEP_DAY) -> Column:
    """Calendar day of an hour counter: step 1 to 24 is ``first_day``."""
    offset = F.floor((step.cast("bigint") - F.lit(1)) / F.lit(24)).cast("int")
    return F.date_add(F.lit(first_day).cast("date"), offset)


def late_arrivals(bronze: DataFrame, first_day: str = FIRST_STEP_DAY) -> DataFrame:
    """Rows delivered in a drop other than the day of their hour, with the gap in days."""
    day = step_day(F.col("step"), first_day)
    return (
        bronze.withColumn("step_day", day)
        .withColumn("days_late", F.datediff(F.col("ds"), F.col("step_day")).cast("int"))
        .where(F.col("step").isNotNull() & (F.col("days_late") != 0))
    )


def _missing_any(names) -> Column:
    cond = F.lit(False)
    for n in names:
        c = F.col(n)
        cond = cond | c.isNull()
    return cond


def daily_quality_report(bronze: DataFrame, first_day: str = FIRST_STEP_DAY) -> DataFrame:
    """Per-drop profile: rows, distinct rows, missing values, bad amounts, odd types, late rows, fraud labels.

    Rows are first collapsed to distinct whole rows with their multiplicity;
    every measure is a function of the row, so the per-day sums weight each
    distinct row by how often it occurs.
    """
    normal = normalize_missing(bronze)  # NaN -> NULL: missing tests and distinct agree
    copies = normal.groupBy(*normal.columns).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    missing = _missing_any(["step", "type", "amount", *BALANCE_COLUMNS])
    odd_type = F.col("type").isNotNull() & ~F.col("type").isin(*KNOWN_TYPES)
    late = F.col("step").isNotNull() & (step_day(F.col("step"), first_day) < F.col("ds"))

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return copies.groupBy("ds").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        weighted(missing).alias("missing_rows"),
        weighted(F.col("amount") <= F.lit(0.0)).alias("nonpositive_amount_rows"),
        weighted(odd_type).alias("odd_type_rows"),
        weighted(late).alias("late_rows"),
        weighted(F.col("isFraud") == F.lit(1)).alias("fraud_rows"),
    )


def label_conflicts(bronze: DataFrame) -> DataFrame:
    """Transfers delivered more than once with both fraud labels, per non-label content."""
    normal = normalize_missing(bronze)
    return (
        normal.groupBy(*SILVER_COLUMNS)
        .agg(
            F.count_if(F.col("isFraud") == 1).cast("bigint").alias("fraud_copies"),
            F.count_if(F.col("isFraud") == 0).cast("bigint").alias("legit_copies"),
        )
        .where((F.col("fraud_copies") > 0) & (F.col("legit_copies") > 0))
    )


def label_prevalence_by_type(bronze: DataFrame) -> DataFrame:
    """Fraud rate per stored type text; NULL rate when a type has no labelled rows."""
    labelled = F.col("isFraud").isin(0, 1)
    return (
        bronze.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(labelled).cast("bigint").alias("labelled_rows"),
            F.count_if(F.col("isFraud") == 1).cast("bigint").alias("fraud_rows"),
        )
        .withColumn("fraud_rate", F.try_divide(F.col("fraud_rows").cast("double"), F.col("labelled_rows")))
    )


def pair_counts(df: DataFrame, left: str, right: str, left_name: str, right_name: str) -> DataFrame:
    """Counts of each (left, right) pair in {0, 1} x {0, 1}, four rows, zero cells included."""
    kept = df.where(F.col(left).isin(0, 1) & F.col(right).isin(0, 1))
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    counts = kept.agg(
        *[F.count_if((F.col(left) == a) & (F.col(right) == b)).alias(f"c{a}{b}") for a, b in cells]
    )
    rows = F.array(
        *[
            F.struct(F.lit(a).alias(left_name), F.lit(b).alias(right_name), F.col(f"c{a}{b}").cast("bigint").alias("rows"))
            for a, b in cells
        ]
    )
    return counts.select(F.inline(rows))


def daily_volume_by_type(bronze: DataFrame) -> DataFrame:
    """Rows, money moved (NaN and NULL skipped) and labelled fraud per drop and type."""
    amount = nan_to_null(F.col("amount"))
    return bronze.groupBy("ds", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount_sum"),
        F.count_if(F.col("isFraud") == 1).cast("bigint").alias("fraud_rows"),
    )


def distinct_senders(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct senders (HyperLogLog++) per drop."""
    return bronze.groupBy("ds").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("nameOrig", rsd).cast("bigint").alias("senders"),
    )


def top_counts(df: DataFrame, key: str, k: int = 20, count_name: str = "rows") -> DataFrame:
    """The ``k`` most frequent non-NULL keys with their share of non-NULL rows.

    Counting is a partial-then-final hash aggregate, so a key holding a third
    of all rows collapses per split; the top-k is a bounded take-ordered, not a
    global sort. Ties break on the key in byte order.
    """
    present = df.where(F.col(key).isNotNull())
    counts = present.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = present.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(rank_window(count_name, key))
    return top.select(
        rank.cast("int").alias("rank"),
        F.col(key),
        F.col(count_name),
        (F.col(count_name) / total).alias("share"),
    )


def rank_window(count_name: str, key: str):
    """Rank order by count descending, key ascending; used only over a top-k result."""
    return Window.orderBy(F.col(count_name).desc(), F.col(key).asc())


def quantiles_by_group(
    df: DataFrame, group: str, value: str, levels=(0.5, 0.9, 0.99), accuracy: int = 10000, count_name: str = "amounts"
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, ignoring NULL and NaN values.

    Each answer is a value present in the group with rank error at most
    1/accuracy of the group size (Greenwald-Khanna sketches merged per split).
    """
    present = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    per_group = present.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, list(levels), accuracy).alias("_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col("_values").alias("value"))
    return per_group.select(group, F.col(count_name), F.inline(pairs)).select(
        group, F.col("q").cast("double").alias("q"), count_name, F.col("value").cast("double").alias("value")
    )
