"""Delivery data cleaning: order lines and runner deliveries.

Tables: ``pizza_customer_orders`` (one row per pizza; topping lists are
comma-separated text) and ``pizza_runner_orders`` (one row per delivery; times,
distances and durations are hand-entered text). Missing values appear as NULL,
the empty string or the text ``null``. Cleaning is a per-row projection, so it
runs inside one pipelined stage with no shuffle and keeps every row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import minutes_between, parse_timestamp
from marketlens.functions.text import (
    EMPTY_AND_NULL_TEXT, NULL_TEXT, null_if_missing, number_without_units)
from marketlens.sources.catalog import ensure_namespace, replace_table, replace_tables
from marketlens.sources.tables import read_table

CUSTOMER_ORDER_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras",
                          "order_time"]
RUNNER_ORDER_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration",
                        "cancellation"]


def clean_customer_orders(orders: DataFrame) -> DataFrame:
    """Order lines with missing topping lists as NULL; lists are otherwise kept as written."""
    return orders.select(
        "order_id", "customer_id", "pizza_id",
        null_if_missing(F.col("exclusions"), EMPTY_AND_NULL_TEXT).alias("exclusions"),
        null_if_missing(F.col("extras"), EMPTY_AND_NULL_TEXT).alias("extras"),
        "order_time")


CLEAN_CUSTOMER_ORDERS_SQL = """
SELECT order_id, customer_id, pizza_id,
       CASE WHEN lower(exclusions) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN lower(extras) IN ('', 'null') THEN NULL ELSE extras END AS extras,
       order_time
FROM pizza_customer_orders
"""


def clean_runner_orders(deliveries: DataFrame) -> DataFrame:
    """Deliveries with NULL for missing values, distance in km and duration in
    minutes as numbers, and the pickup time kept as text."""
    return deliveries.select(
        "order_id", "runner_id",
        null_if_missing(F.col("pickup_time"), NULL_TEXT).alias("pickup_time"),
        number_without_units(null_if_missing(F.col("distance"), NULL_TEXT)).alias("distance"),
        number_without_units(null_if_missing(F.col("duration"), NULL_TEXT)).alias("duration"),
        null_if_missing(F.col("cancellation"), EMPTY_AND_NULL_TEXT).alias("cancellation"))


def _number_sql(col: str) -> str:
    stripped = f"regexp_replace(regexp_replace({col}, '\\p{{L}}+', '', 'g'), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN lower({col}) = 'null' THEN NULL ELSE TRY_CAST({stripped} AS DOUBLE) END"


CLEAN_RUNNER_ORDERS_SQL = f"""
SELECT order_id, runner_id,
       CASE WHEN lower(pickup_time) = 'null' THEN NULL ELSE pickup_time END AS pickup_time,
       {_number_sql('distance')} AS distance,
       {_number_sql('duration')} AS duration,
       CASE WHEN lower(cancellation) IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
FROM pizza_runner_orders
"""


def runner_speed(deliveries: DataFrame) -> DataFrame:
    """Per runner: completed deliveries and their mean distance, duration and speed.

    A delivery counts when it was not cancelled and has a distance and a
    positive duration after cleaning; speed is km per hour per delivery.
    """
    clean = clean_runner_orders(deliveries)
    done = clean.filter(F.col("cancellation").isNull() & F.col("distance").isNotNull()
                        & (F.col("duration") > 0))
    speed = F.col("distance") / F.col("duration") * 60
    return (done.groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.avg("distance").alias("avg_distance_km"),
                 F.avg("duration").alias("avg_duration_min"),
                 F.avg(speed).alias("avg_speed_kmh")))


RUNNER_SPEED_SQL = f"""
WITH c AS ({CLEAN_RUNNER_ORDERS_SQL})
SELECT runner_id, COUNT(*) AS deliveries, AVG(distance) AS avg_distance_km,
       AVG(duration) AS avg_duration_min, AVG(distance / duration * 60) AS avg_speed_kmh
FROM c WHERE cancellation IS NULL AND distance IS NOT NULL AND duration > 0
GROUP BY runner_id
"""


def _topping_ids(listed: str) -> Column:
    """Explode a comma-separated topping list column into integer ids (junk dropped)."""
    return F.explode(F.split(F.col(listed), ",")).alias("token")


def topping_usage(orders: DataFrame) -> DataFrame:
    """Per topping id: how many order lines exclude it and how many add it.

    Lists are split on commas; spacing around ids is ignored and tokens that are
    not whole numbers are dropped. Repeated order lines count each time.
    """
    clean = clean_customer_orders(orders)
    uses = []
    for listed, kind in (("exclusions", "excluded"), ("extras", "added")):
        tokens = clean.select(_topping_ids(listed)).select(
            F.trim(F.col("token")).try_cast("int").alias("topping_id"), F.lit(kind).alias("kind"))
        uses.append(tokens.filter(F.col("topping_id").isNotNull()))
    both = uses[0].unionByName(uses[1])
    return (both.groupBy("topping_id")
            .agg(F.count_if(F.col("kind") == "excluded").alias("times_excluded"),
                 F.count_if(F.col("kind") == "added").alias("times_added")))


TOPPING_USAGE_SQL = f"""
WITH c AS ({CLEAN_CUSTOMER_ORDERS_SQL}),
t AS (SELECT TRY_CAST(trim(x) AS INTEGER) AS topping_id, 'excluded' AS kind
      FROM c, unnest(string_split(exclusions, ',')) AS u(x)
      UNION ALL
      SELECT TRY_CAST(trim(x) AS INTEGER), 'added' FROM c, unnest(string_split(extras, ',')) AS u(x))
SELECT topping_id, COUNT(*) FILTER (WHERE kind = 'excluded') AS times_excluded,
       COUNT(*) FILTER (WHERE kind = 'added') AS times_added
FROM t WHERE topping_id IS NOT NULL GROUP BY topping_id
"""


def _ids(listed: str) -> Column:
    """Whole numbers of a comma-separated list column; other items and missing lists add none."""
    ids = F.transform(F.split(F.col(listed), ","), lambda item: F.trim(item).try_cast("int"))
    return F.coalesce(F.array_compact(ids), F.array().cast("array<int>"))


def ingredient_totals(orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per topping: pizzas that exclude it, times it was added, and its total use.

    A pizza uses the toppings of its recipe that it does not exclude, and every
    extra. Toppings that no ordered pizza names show 0; ids without a name are
    kept. Equal pizzas are counted together before their lists are taken apart.
    """
    pizzas = orders.groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("n"))
    listed = pizzas.join(recipes, "pizza_id", "left").select(
        "n", F.array_distinct(_ids("toppings")).alias("recipe"),
        F.array_distinct(_ids("exclusions")).alias("excluded"), _ids("extras").alias("added"))

    def uses(ids: str, excluded: int, added: int, used: Callable[[Column], Column]) -> Column:
        return F.transform(ids, lambda i: F.struct(
            i.alias("topping_id"), F.lit(excluded).alias("excluded"), F.lit(added).alias("added"),
            used(i).alias("used")))

    every = F.concat(uses("excluded", 1, 0, lambda i: F.lit(0)), uses("added", 0, 1, lambda i: F.lit(1)),
                     uses("recipe", 0, 0, lambda i: (~F.array_contains("excluded", i)).cast("int")))
    totals = (listed.select("n", F.inline(every)).groupBy("topping_id")
              .agg(*[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("excluded", "added", "used")]))
    return totals.join(toppings, "topping_id", "full").select(
        "topping_id", "topping_name", F.coalesce("excluded", F.lit(0)).alias("times_excluded"),
        F.coalesce("added", F.lit(0)).alias("times_added"), F.coalesce("used", F.lit(0)).alias("total_used"))


def kitchen_tickets(orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """What to make for each order: every different pizza with its toppings, and how many of it.

    A pizza gets its recipe's toppings that it does not exclude, and one portion
    for each mention in its extras. Toppings are listed by id, with their names and
    the number of portions in front if there are several; ids without a name
    appear as they are.
    """
    names = toppings.groupBy("topping_id").agg(F.min("topping_name").alias("name")).agg(
        F.map_from_entries(F.collect_list(F.struct("topping_id", "name")))).scalar()
    pizzas = orders.join(recipes, "pizza_id", "left").select(
        "order_id", "pizza_id", _ids("extras").alias("added"),
        F.array_except(_ids("toppings"), _ids("exclusions")).alias("kept"), names.alias("names"))

    def portions(topping: Column) -> Column:
        mentions = F.size(F.filter("added", lambda extra: extra == topping))
        n = mentions + F.array_contains("kept", topping).cast("int")
        name = F.coalesce(F.element_at("names", topping), topping.cast("string"))
        return F.when(n > 1, F.concat(n, F.lit("x"), name)).otherwise(name)

    listed = F.transform(F.array_sort(F.array_distinct(F.concat("kept", "added"))), portions)
    return (pizzas.select("order_id", "pizza_id", listed.alias("toppings"))
            .groupBy("order_id", "pizza_id", "toppings").agg(F.count(F.lit(1)).alias("pizzas")))


def pickup_delay(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per runner: pickups and mean minutes from order to pickup.

    An order counts once however many pizzas it has, from its earliest time;
    repeated deliveries count once. Deliveries without a readable pickup time or
    without an order are left out.
    """
    ordered = orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    pickups = deliveries.select("order_id", "runner_id", parse_timestamp(F.col("pickup_time")).alias("picked_up"))
    return (pickups.filter("picked_up IS NOT NULL").distinct().join(ordered, "order_id")
            .groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("pickups"),
                 F.avg(minutes_between(F.col("order_time"), F.col("picked_up"))).alias("avg_minutes")))


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Clean deliveries with the pickup time as a timestamp, equal ones once."""
    return clean_runner_orders(deliveries).withColumn(
        "pickup_time", parse_timestamp(F.col("pickup_time"))).distinct()


def order_fulfilment(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order with its delivery, status and minutes to pickup.

    ``deliveries`` are those of :func:`distinct_deliveries`. An order with several
    different ones is in ``conflict`` and shows none of them; without one, or with
    one neither cancelled nor picked up, it is ``open``.
    """
    ordered = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizzas"))
    per_order = deliveries.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("runner_id", "pickup_time", "distance", "duration", "cancellation")).alias("found"))
    only = per_order.select("order_id", "n", F.when(F.col("n") == 1, F.col("found")).alias("delivery"))
    status = (F.when(F.col("n") > 1, "conflict")
              .when(F.col("delivery.cancellation").isNotNull(), "cancelled")
              .when(F.col("delivery.pickup_time").isNotNull(), "delivered").otherwise("open"))
    return ordered.join(only, "order_id", "left").select(
        "order_id", "customer_id", "order_time", "pizzas", status.alias("status"), "delivery.runner_id",
        "delivery.pickup_time", "delivery.distance", "delivery.duration",
        minutes_between(F.col("order_time"), F.col("delivery.pickup_time")).alias("minutes_to_pickup"))


def publish(df: DataFrame, namespace: str, name: str, columns: list[str]) -> DataFrame:
    """Write cleaned rows as table ``namespace.name`` (replacing it) and read them back."""
    ensure_namespace(df.sparkSession, namespace)
    table = replace_table(df, namespace, name)
    return df.sparkSession.table(table).select(*columns)


# Declared types of the pizza namespace tables; text columns stay raw.
PIZZA_TABLES = {
    "customer_orders": ("pizza_customer_orders",
                        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
                        "extras string, order_time timestamp_ntz"),
    "runner_orders": ("pizza_runner_orders",
                      "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                      "duration string, cancellation string"),
}


def load(spark: SparkSession, base_dir: str, namespace: str = "pizza",
         location: str | None = None) -> DataFrame:
    """Write raw order lines and deliveries, text kept as entered, into ``namespace``."""
    frames = {name: (read_table(spark, base_dir, raw), ddl)
              for name, (raw, ddl) in PIZZA_TABLES.items()}
    return replace_tables(spark, namespace, frames, location)


LOAD_SQL = """
SELECT 'customer_orders' AS table_name, COUNT(*) AS rows_written FROM pizza_customer_orders
UNION ALL SELECT 'runner_orders', COUNT(*) FROM pizza_runner_orders
"""


def run_clean_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean_customer_orders(read_table(spark, base_dir, "pizza_customer_orders"))
    return publish(cleaned, "pizza", "clean_customer_orders", CUSTOMER_ORDER_COLUMNS)


def run_clean_runner_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean_runner_orders(read_table(spark, base_dir, "pizza_runner_orders"))
    return publish(cleaned, "pizza", "clean_runner_orders", RUNNER_ORDER_COLUMNS)


def run_topping_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return topping_usage(read_table(spark, base_dir, "pizza_customer_orders"))


def run_runner_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_speed(read_table(spark, base_dir, "pizza_runner_orders"))


def run_ingredient_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingredient_totals(*[read_table(spark, base_dir, f"pizza_{name}")
                               for name in ("customer_orders", "recipes", "toppings")])


def run_pickup_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return pickup_delay(read_table(spark, base_dir, "pizza_customer_orders"),
                        read_table(spark, base_dir, "pizza_runner_orders"))


def run_order_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write ``pizza.order_fulfilment``, and deliveries without an order to ``pizza.unmatched_deliveries``."""
    orders = read_table(spark, base_dir, "pizza_customer_orders")
    deliveries = distinct_deliveries(read_table(spark, base_dir, "pizza_runner_orders"))
    publish(deliveries.join(orders, "order_id", "left_anti"), "pizza", "unmatched_deliveries", RUNNER_ORDER_COLUMNS)
    fulfilled = order_fulfilment(orders, deliveries)
    return publish(fulfilled, "pizza", "order_fulfilment", fulfilled.columns)


def run_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir)


def run_kitchen_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return kitchen_tickets(*(read_table(spark, base_dir, f"pizza_{name}") for name in ("customer_orders", "recipes", "toppings")))
