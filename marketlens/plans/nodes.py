"""Where each bank customer was held over time, how full nodes got, how long stays last.

Table ``bank_customer_nodes`` has one row per allocation, with both dates
included; an open end is NULL or 9999-12-31. Allocations of a customer may
overlap, repeat or leave gaps. All jobs but the survival estimate, which counts
allocations, first settle on one node per customer and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.bank import OPEN_END
from marketlens.sources.tables import read_table


def held_nodes(nodes: DataFrame) -> DataFrame:
    """Spans of dates, none overlapping, with the node that held the customer.

    Where several allocations cover a date, the latest start counts, then the
    lowest node and the lowest region, NULL last. Only allocations that overlap are
    compared with each other, so a customer's whole history is never gathered.
    """
    spans = nodes.select("customer_id", "region_id", "node_id", "start_date",
                         F.coalesce("end_date", F.lit(OPEN_END)).alias("end_date")
                         ).filter("end_date >= start_date").distinct()
    in_order = Window.partitionBy("customer_id").orderBy("start_date", "end_date")
    last_end = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start_date") > last_end, F.lit(True)).cast("int")
    # Of these structs the greatest is the allocation that counts.
    allocation = F.struct("start_date", (-F.col("node_id")).alias("node"), (-F.col("region_id")).alias("region"), "end_date")
    overlapping = (spans.withColumn("apart", apart).withColumn("chain", F.sum("apart").over(in_order))
                   .groupBy("customer_id", "chain").agg(F.collect_list(allocation).alias("allocations"))
                   .withColumn("edges", F.array_sort(F.array_distinct(F.concat(
                       F.transform("allocations", lambda a: a.start_date),
                       F.transform("allocations", lambda a: F.date_add(a.end_date, 1)))))))

    def between_edges(edge, i):
        covering = F.filter("allocations", lambda a: (a.start_date <= edge) & (a.end_date >= edge))
        return F.struct(edge.alias("start_date"), F.date_sub(F.get("edges", i + 1), 1).alias("end_date"),
                        F.array_max(covering).alias("held"))

    parts = F.transform(F.slice("edges", 1, F.size("edges") - 1), between_edges)
    return overlapping.select("customer_id", F.inline(parts)).select(
        "customer_id", (-F.col("held.region")).alias("region_id"), (-F.col("held.node")).alias("node_id"),
        "start_date", "end_date")


def node_history(nodes: DataFrame) -> DataFrame:
    """Each customer's stretches on one node, and the gaps between them (node and region NULL).

    A stretch starts the day after the one before ends.
    """
    in_order = Window.partitionBy("customer_id").orderBy("start_date")
    before = F.lag(F.struct("region_id", "node_id", F.date_add("end_date", 1))).over(in_order)
    moved = ~before.eqNullSafe(F.struct("region_id", "node_id", "start_date"))
    stretches = (held_nodes(nodes).withColumn("moved", moved.cast("int"))
                 .withColumn("stretch", F.sum("moved").over(in_order))
                 .groupBy("customer_id", "stretch", "region_id", "node_id")
                 .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")))
    nowhere = F.lit(None).cast("int")
    gap = F.struct(nowhere.alias("region_id"), nowhere.alias("node_id"),
                   F.date_add(F.lag("end_date").over(in_order), 1).alias("start_date"),
                   F.date_sub("start_date", 1).alias("end_date"))
    return stretches.withColumn("gap", gap).select("customer_id", F.inline(F.filter(
        F.array("gap", F.struct("region_id", "node_id", "start_date", "end_date")),
        lambda s: s.start_date <= s.end_date)))


def node_peak(nodes: DataFrame) -> DataFrame:
    """Most customers each node held on a single date, and the first such date.

    Customers are counted up where they arrive and down after they leave, summed
    per date first; no date without a change is ever looked at.
    """
    changes = F.array(F.struct(F.col("start_date").alias("date"), F.lit(1).alias("change")),
                      F.struct(F.date_add("end_date", 1).alias("date"), F.lit(-1).alias("change")))
    per_date = (held_nodes(nodes).select("region_id", "node_id", F.inline(changes))
                .groupBy("region_id", "node_id", "date").agg(F.sum("change").alias("change")))
    upto = Window.partitionBy("region_id", "node_id").orderBy("date")
    fullest = F.min(F.struct((-F.col("customers")).alias("order"), "date"))
    return (per_date.withColumn("customers", F.sum("change").over(upto))
            .groupBy("region_id", "node_id").agg(fullest.alias("peak"))
            .select("region_id", "node_id", (-F.col("peak.order")).alias("peak_customers"),
                    F.col("peak.date").alias("peak_date")))


def stay_survival(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per region of the share of stays that last longer than ``days``.

    An open stay is known to last until the latest start date in the table at
    least. Rows appear for lengths after which a stay ended. Stays are
    counted per region and length first, so a region's window has one row per length.
    """
    is_open = F.col("end_date") == F.lit(OPEN_END)
    last_start = nodes.agg(F.max("start_date")).scalar()
    lengths = (nodes.filter("end_date >= start_date")
               .withColumn("days", F.datediff(F.when(is_open, last_start).otherwise(F.col("end_date")), "start_date"))
               .groupBy("region_id", "days")
               .agg(F.count(F.lit(1)).alias("stays"), F.count_if(~is_open).alias("ended")))
    longer = Window.partitionBy("region_id").orderBy(F.desc("days"))
    ends = lengths.withColumn("at_risk", F.sum("stays").over(longer)).filter("ended > 0")
    upto = Window.partitionBy("region_id").orderBy("days")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(upto)
    return (ends.withColumn("survival", survival).join(regions, "region_id")
            .select("region_id", "region_name", "days", "at_risk", "ended", "survival"))


def _nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bank_customer_nodes")


def run_node_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_history(_nodes(spark, base_dir))


def run_node_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_peak(_nodes(spark, base_dir))


def run_stay_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_survival(_nodes(spark, base_dir), read_table(spark, base_dir, "bank_regions"))
