"""Spending of cleaned customers by city and category, with subtotals and an exact median."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GROUP = ["level", "city", "category"]


def _in_all_groups(rows: DataFrame) -> DataFrame:
    """Each row once for its pair, its city, its category and the total.

    What a group covers whole is an empty text here; ``level`` tells it from a real one.
    """
    city, category, all_of = F.col("city"), F.col("category"), F.lit("")
    groups = [(0, city, category), (1, city, all_of), (2, all_of, category), (3, all_of, all_of)]
    return rows.select(
        *[c for c in rows.columns if c not in ("city", "category")],
        F.inline(F.array(*[F.struct(F.lit(level).alias("level"), a.alias("city"),
                                    b.alias("category")) for level, a, b in groups])))


def _medians(counts: DataFrame) -> DataFrame:
    """The exact median of every group from its value counts (``spend``, ``n``).

    Counts per whole amount show where the middle lies; only the values there are then looked at.
    """
    whole = F.floor("spend").alias("whole")
    in_order = Window.partitionBy(*_GROUP).orderBy("whole")
    ranked = (counts.groupBy(*_GROUP, whole).agg(F.sum("n").alias("n"))
              .withColumn("upto", F.sum("n").over(in_order))
              .withColumn("total", F.sum("n").over(Window.partitionBy(*_GROUP)))
              .withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1")}))
    middle = (ranked.filter("upto >= low and upto - n < high")
              .withColumn("before", F.col("upto") - F.col("n"))
              .select(*_GROUP, "whole", "before", "low", "high"))
    values = Window.partitionBy(*_GROUP, "whole").orderBy("spend")
    near = (counts.withColumn("whole", F.floor("spend")).join(middle, [*_GROUP, "whole"])
            .withColumn("upto", F.col("before") + F.sum("n").over(values)))
    return near.groupBy(*_GROUP).agg(
        ((F.min(F.when(F.col("upto") >= F.col("low"), F.col("spend")))
          + F.min(F.when(F.col("upto") >= F.col("high"), F.col("spend")))) / 2)
        .alias("median_spend"))


def spend_report(customers: DataFrame) -> DataFrame:
    """Customers and their spending per city and category, per city, per category and in all.

    A null ``city`` or ``category`` in the result means all of them.  Every row counts, also if a
    customer has several; only ``customers`` counts ids once.
    """
    people = _in_all_groups(customers.select("city", "category", "customer_id").distinct())
    counts = _in_all_groups(customers.groupBy("city", "category", "spend")
                            .agg(F.count("*").alias("n"))).groupBy(*_GROUP, "spend").agg(
        F.sum("n").alias("n"))
    sums = counts.groupBy(*_GROUP).agg(
        F.coalesce(F.sum(F.when(F.col("spend") == 0, F.col("n"))), F.lit(0)).alias("without_spend"),
        F.sum(F.col("spend") * F.col("n")).alias("total_spend"), F.sum("n").alias("rows"))
    return (people.groupBy(*_GROUP).agg(F.count_distinct("customer_id").alias("customers"))
            .join(sums, _GROUP).join(_medians(counts), _GROUP)
            .select(F.when(F.col("level").isin(0, 1), F.col("city")).alias("city"),
                    F.when(F.col("level").isin(0, 2), F.col("category")).alias("category"),
                    "customers", "without_spend", "total_spend",
                    (F.col("total_spend") / F.col("rows")).alias("average_spend"), "median_spend"))
