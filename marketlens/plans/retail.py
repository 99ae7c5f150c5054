"""Retail product revenue, shares and market-basket analytics.

Tables: ``retail_sales`` (one row per product line of a transaction; ``price``
is the unit price paid, ``discount`` is used as an amount) and
``retail_product_details`` (small catalogue with segment and category).
"Paid revenue" is ``qty * line price``; "list revenue" is ``qty * catalogue
price``. Lines of products missing from the catalogue count in whole-table
totals and drop out of per-product results.

Scale notes: every per-product result first aggregates the lines by prod_id
(partial aggregation, a few rows per task), so the catalogue join and any
window over segments work on one row per product. Whole-table denominators
are scalar subqueries. Basket triples are enumerated once per distinct basket
content, weighted by how many transactions share it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import rounded_ratio, rounded_ratio_sql
from marketlens.operators.baskets import triple_support, weighted_line_triples
from marketlens.operators.ranking import keep_extreme, top_k
from marketlens.operators.shares import share_of, share_within
from marketlens.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    full = {"sales": "retail_sales", "products": "retail_product_details"}
    return [read_table(spark, base_dir, full[n]) for n in names]


def _paid(qty: str = "qty", price: str = "price") -> Column:
    return F.col(qty).cast("bigint") * F.col(price)


def product_totals(sales: DataFrame) -> DataFrame:
    """Per prod_id: units, paid revenue, raw discount sum, lines with over one unit."""
    return (sales.groupBy("prod_id")
            .agg(F.sum("qty").alias("units"),
                 F.sum(_paid()).alias("paid_revenue"),
                 F.sum("discount").alias("discount"),
                 F.count_if(F.col("qty") > 1).alias("multi_unit_lines")))


def catalogued_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product totals joined to the catalogue (unknown codes drop out), with list revenue."""
    catalogue = products.withColumnRenamed("product_id", "prod_id").withColumnRenamed(
        "price", "list_price")
    return (product_totals(sales).join(catalogue, "prod_id")
            .withColumn("list_revenue", F.col("units") * F.col("list_price")))


def _all_paid_revenue(sales: DataFrame) -> Column:
    return sales.agg(F.sum(_paid())).scalar()


def _all_transactions(sales: DataFrame) -> Column:
    return sales.agg(F.count_distinct("txn_id")).scalar()


# ---------------------------------------------------------------- whole-table figures

def total_quantity(sales: DataFrame) -> DataFrame:
    """Units sold over all lines."""
    return sales.agg(F.sum("qty").cast("bigint").alias("Total_quantity_sold"))


TOTAL_QUANTITY_SQL = """
SELECT CAST(SUM(qty) AS BIGINT) AS Total_quantity_sold FROM retail_sales
"""


def gross_revenue(sales: DataFrame) -> DataFrame:
    """Paid revenue before discount over all lines."""
    return sales.agg(F.sum(_paid()).alias("Total_revenue_before_discount"))


GROSS_REVENUE_SQL = """
SELECT CAST(SUM(CAST(qty AS BIGINT) * price) AS BIGINT) AS Total_revenue_before_discount
FROM retail_sales
"""


def total_discount(sales: DataFrame) -> DataFrame:
    """Sum of the raw discount column over all lines."""
    return sales.agg(F.sum("discount").alias("total_discount_for_all_products"))


TOTAL_DISCOUNT_SQL = """
SELECT CAST(SUM(discount) AS BIGINT) AS total_discount_for_all_products FROM retail_sales
"""


def unique_transactions(sales: DataFrame) -> DataFrame:
    """Number of distinct transactions."""
    return sales.agg(F.count_distinct("txn_id").alias("num_unique_transactions"))


UNIQUE_TRANSACTIONS_SQL = """
SELECT COUNT(DISTINCT txn_id) AS num_unique_transactions FROM retail_sales
"""


def mean_distinct_product_id(sales: DataFrame) -> DataFrame:
    """Arithmetic mean of the distinct product id values sold (an average of identifiers)."""
    return sales.agg((F.sum_distinct("prod_id") / F.count_distinct("prod_id"))
                     .alias("avg_unique_products_per_txn"))


MEAN_DISTINCT_PRODUCT_ID_SQL = """
SELECT AVG(DISTINCT prod_id) AS avg_unique_products_per_txn FROM retail_sales
"""


def products_per_transaction(sales: DataFrame) -> DataFrame:
    """Mean number of distinct products per transaction."""
    per_txn = sales.groupBy("txn_id").agg(F.count_distinct("prod_id").alias("n"))
    return per_txn.agg(F.avg("n").alias("avg_unique_products_per_txn"))


PRODUCTS_PER_TRANSACTION_SQL = """
SELECT AVG(n) AS avg_unique_products_per_txn
FROM (SELECT txn_id, COUNT(DISTINCT prod_id) AS n FROM retail_sales GROUP BY txn_id)
"""


def line_discount_mean(sales: DataFrame) -> DataFrame:
    """Mean discount per line (non-NULL discounts), rounded to 2 places."""
    return sales.agg(rounded_ratio(F.sum("discount"), F.count("discount"))
                     .alias("average_discount_value"))


LINE_DISCOUNT_MEAN_SQL = f"""
SELECT {rounded_ratio_sql('s', 'n', 2)} AS average_discount_value
FROM (SELECT CAST(SUM(discount) AS HUGEINT) AS s, COUNT(discount) AS n FROM retail_sales)
"""


def transaction_discount_mean(sales: DataFrame) -> DataFrame:
    """Mean over transactions of each transaction's total discount, rounded to 2 places.

    The mean of per-transaction sums equals the grand sum over the number of
    transactions, so no per-transaction grouping is needed.
    """
    return sales.agg(rounded_ratio(F.coalesce(F.sum("discount"), F.lit(0)),
                                   F.count_distinct("txn_id"))
                     .alias("average_discount_value"))


TRANSACTION_DISCOUNT_MEAN_SQL = f"""
SELECT {rounded_ratio_sql('s', 'n', 2)} AS average_discount_value
FROM (SELECT CAST(SUM(COALESCE(d, 0)) AS HUGEINT) AS s, COUNT(*) AS n
      FROM (SELECT txn_id, SUM(discount) AS d FROM retail_sales GROUP BY txn_id))
"""


def member_transaction_split(sales: DataFrame) -> DataFrame:
    """Percent of distinct transactions per member flag (NULL is its own group)."""
    per_flag = sales.groupBy("member").agg(F.count_distinct("txn_id").alias("txns"))
    return per_flag.select("member", share_of(F.col("txns"), _all_transactions(sales))
                           .alias("percent_of_transactions"))


MEMBER_TRANSACTION_SPLIT_SQL = f"""
SELECT member, {rounded_ratio_sql('t', 'a', 2, 100)} AS percent_of_transactions
FROM (SELECT member, COUNT(DISTINCT txn_id) AS t FROM retail_sales GROUP BY member),
     (SELECT COUNT(DISTINCT txn_id) AS a FROM retail_sales)
"""


def member_line_revenue(sales: DataFrame) -> DataFrame:
    """Mean of ``price * qty - discount`` per line with a discount, per member flag."""
    net = _paid() - F.col("discount")
    return (sales.groupBy("member")
            .agg(rounded_ratio(F.sum(net), F.count(net)).alias("average_revenue_before_discount")))


MEMBER_LINE_REVENUE_SQL = f"""
SELECT member, {rounded_ratio_sql('s', 'n', 2)} AS average_revenue_before_discount
FROM (SELECT member, CAST(SUM(CAST(qty AS BIGINT) * price - discount) AS HUGEINT) AS s,
             COUNT(CAST(qty AS BIGINT) * price - discount) AS n
      FROM retail_sales GROUP BY member)
"""


def transaction_revenue(sales: DataFrame) -> DataFrame:
    """Mean paid revenue per transaction before and after its percentage discount,
    per member flag (NULL its own group).

    The mean of per-transaction sums is the group's grand sum over its number of
    distinct transactions, so no per-transaction grouping is needed. A NULL
    discount counts as no discount.
    """
    paid = _paid()
    after = paid * (F.lit(100) - F.coalesce(F.col("discount"), F.lit(0)))
    txns = F.count_distinct("txn_id")
    return (sales.groupBy("member")
            .agg(rounded_ratio(F.sum(paid), txns).alias("avg_revenue_before_discount"),
                 rounded_ratio(F.sum(after), txns * 100).alias("avg_revenue_after_discount")))


TRANSACTION_REVENUE_SQL = f"""
SELECT member, {rounded_ratio_sql('g', 't', 2)} AS avg_revenue_before_discount,
       {rounded_ratio_sql('a', '(100 * t)', 2)} AS avg_revenue_after_discount
FROM (SELECT member, SUM(CAST(qty AS BIGINT) * price) AS g,
             SUM(CAST(qty AS BIGINT) * price * (100 - COALESCE(discount, 0))) AS a,
             COUNT(DISTINCT txn_id) AS t
      FROM retail_sales GROUP BY member)
"""


# ---------------------------------------------------------------- products, segments, categories

def top_products(sales: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest paid revenue; ties go to the smaller id."""
    ranked = top_k(catalogued_totals(sales, products), k,
                   [F.col("paid_revenue").desc(), F.col("prod_id").asc()])
    return ranked.select("prod_id", "product_name",
                         F.col("paid_revenue").alias("revenue_before_discount"))


TOP_PRODUCTS_SQL = """
SELECT s.prod_id, p.product_name, CAST(SUM(CAST(s.qty AS BIGINT) * s.price) AS BIGINT)
         AS revenue_before_discount
FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
GROUP BY s.prod_id, p.product_name
ORDER BY revenue_before_discount DESC, s.prod_id LIMIT 3
"""


def _group_totals(sales: DataFrame, products: DataFrame, key: str, name: str) -> DataFrame:
    return (catalogued_totals(sales, products).groupBy(key, name)
            .agg(F.sum("units").cast("bigint").alias("total_quantity"),
                 F.sum("paid_revenue").alias("revenue"),
                 F.sum("discount").alias("total_discount")))


def segment_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, paid revenue and raw discount per segment."""
    return (_group_totals(sales, products, "segment_id", "segment_name")
            .select("segment_id", "segment_name", "total_quantity",
                    F.col("revenue").alias("total_revenue"), "total_discount"))


def category_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, paid revenue and raw discount per category."""
    return (_group_totals(sales, products, "category_id", "category_name")
            .select("category_id", "category_name", "total_quantity",
                    F.col("revenue").alias("total_sales"), "total_discount"))


def _group_totals_sql(key: str, name: str, revenue: str) -> str:
    return f"""
SELECT p.{key}, p.{name}, CAST(SUM(s.qty) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(s.qty AS BIGINT) * s.price) AS BIGINT) AS {revenue},
       CAST(SUM(s.discount) AS BIGINT) AS total_discount
FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
GROUP BY p.{key}, p.{name}
"""


SEGMENT_TOTALS_SQL = _group_totals_sql("segment_id", "segment_name", "total_revenue")
CATEGORY_TOTALS_SQL = _group_totals_sql("category_id", "category_name", "total_sales")


def _extreme_product(sales: DataFrame, products: DataFrame, group: str, revenue: str,
                     largest: bool) -> DataFrame:
    best = keep_extreme(catalogued_totals(sales, products), revenue, [group], largest=largest)
    return best.select(group, "product_name", F.col(revenue).alias("total_sales"))


def lowest_revenue_product_per_segment(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products with the lowest paid revenue in their segment (ties kept)."""
    return _extreme_product(sales, products, "segment_name", "paid_revenue", largest=False)


def top_revenue_product_per_segment(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products with the highest paid revenue in their segment (ties kept)."""
    return _extreme_product(sales, products, "segment_name", "paid_revenue", largest=True)


def top_list_revenue_product_per_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products with the highest list revenue in their category (ties kept)."""
    return _extreme_product(sales, products, "category_name", "list_revenue", largest=True)


def _extreme_product_sql(group: str, revenue: str, pick: str) -> str:
    return f"""
WITH r AS (SELECT p.{group}, p.product_id, p.product_name, SUM(CAST(s.qty AS BIGINT) * {revenue}) AS rev
           FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
           GROUP BY 1, 2, 3)
SELECT {group}, product_name, CAST(rev AS BIGINT) AS total_sales FROM r
WHERE rev = (SELECT {pick}(rev) FROM r r2 WHERE r2.{group} = r.{group})
"""


LOWEST_REVENUE_PRODUCT_PER_SEGMENT_SQL = _extreme_product_sql("segment_name", "s.price", "MIN")
TOP_REVENUE_PRODUCT_PER_SEGMENT_SQL = _extreme_product_sql("segment_name", "s.price", "MAX")
TOP_LIST_REVENUE_PRODUCT_PER_CATEGORY_SQL = _extreme_product_sql("category_name", "p.price", "MAX")


def _list_share_of_paid(sales: DataFrame, products: DataFrame, key: str, shown: list[str],
                        out: str) -> DataFrame:
    """List revenue of each ``key`` group as a percent of all paid revenue, unknown
    codes included in the denominator; ``shown`` columns label the groups."""
    grouped = catalogued_totals(sales, products).groupBy(key, *shown).agg(
        F.sum("list_revenue").alias("list_revenue"))
    return grouped.select(*shown, share_of(F.col("list_revenue"), _all_paid_revenue(sales))
                          .alias(out))


def product_list_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's list revenue as a percent of all paid revenue."""
    return _list_share_of_paid(sales, products, "prod_id", ["segment_name", "product_name"],
                               "sales_percent_split")


def segment_list_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each segment's list revenue as a percent of all paid revenue."""
    return _list_share_of_paid(sales, products, "segment_id", ["category_name", "segment_name"],
                               "percent_split")


def category_list_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's list revenue as a percent of all paid revenue."""
    return _list_share_of_paid(sales, products, "category_id", ["category_name"],
                               "percent_split")


def _list_share_sql(key: str, shown: str, out: str) -> str:
    return f"""
SELECT {shown}, {rounded_ratio_sql('n', 'd', 2, 100)} AS {out}
FROM (SELECT p.{key}, {shown}, SUM(CAST(s.qty AS BIGINT) * p.price) AS n
      FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
      GROUP BY p.{key}, {shown}),
     (SELECT SUM(CAST(qty AS BIGINT) * price) AS d FROM retail_sales)
"""


PRODUCT_LIST_SHARE_SQL = _list_share_sql("product_id", "segment_name, product_name",
                                         "sales_percent_split")
SEGMENT_LIST_SHARE_SQL = _list_share_sql("segment_id", "category_name, segment_name",
                                         "percent_split")
CATEGORY_LIST_SHARE_SQL = _list_share_sql("category_id", "category_name", "percent_split")


def product_share_of_segment(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's percent of its segment's paid revenue."""
    per_product = catalogued_totals(sales, products)
    return (share_within(per_product, "paid_revenue", ["segment_id"], "sales_percent_split")
            .select("segment_name", "product_name", "sales_percent_split"))


def segment_share_of_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each segment's percent of its category's paid revenue."""
    per_segment = (catalogued_totals(sales, products)
                   .groupBy("category_id", "category_name", "segment_id", "segment_name")
                   .agg(F.sum("paid_revenue").alias("paid_revenue")))
    return (share_within(per_segment, "paid_revenue", ["category_id"], "percent_split")
            .select("category_name", "segment_name", "percent_split"))


PRODUCT_SHARE_OF_SEGMENT_SQL = f"""
WITH r AS (SELECT p.segment_id, p.segment_name, p.product_name,
                  SUM(CAST(s.qty AS BIGINT) * s.price) AS n
           FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
           GROUP BY p.segment_id, p.segment_name, p.product_id, p.product_name),
t AS (SELECT *, SUM(n) OVER (PARTITION BY segment_id) AS d FROM r)
SELECT segment_name, product_name, {rounded_ratio_sql('n', 'd', 2, 100)} AS sales_percent_split FROM t
"""

SEGMENT_SHARE_OF_CATEGORY_SQL = f"""
WITH r AS (SELECT p.category_id, p.category_name, p.segment_name,
                  SUM(CAST(s.qty AS BIGINT) * s.price) AS n
           FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
           GROUP BY p.category_id, p.category_name, p.segment_id, p.segment_name),
t AS (SELECT *, SUM(n) OVER (PARTITION BY category_id) AS d FROM r)
SELECT category_name, segment_name, {rounded_ratio_sql('n', 'd', 2, 100)} AS percent_split FROM t
"""


def multi_unit_penetration(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines with more than one unit divided by all distinct transactions."""
    per_product = catalogued_totals(sales, products)
    return per_product.select(
        "prod_id", "product_name",
        share_of(F.col("multi_unit_lines"), _all_transactions(sales), 4, percent=False)
        .alias("penetration"))


MULTI_UNIT_PENETRATION_SQL = f"""
SELECT prod_id, product_name, {rounded_ratio_sql('n', 'd', 4)} AS penetration
FROM (SELECT s.prod_id, p.product_name, COUNT(*) FILTER (WHERE s.qty > 1) AS n
      FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
      GROUP BY s.prod_id, p.product_name),
     (SELECT COUNT(DISTINCT txn_id) AS d FROM retail_sales)
"""


def penetration(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: share of all transactions with at least one unit of it."""
    with_unit = F.when(F.col("qty") >= 1, F.col("txn_id"))
    bought = sales.groupBy("prod_id").agg(F.count_distinct(with_unit).alias("txns"))
    catalogue = products.select(F.col("product_id").alias("prod_id"), "product_name")
    return (bought.join(catalogue, "prod_id")
            .select("prod_id", "product_name",
                    share_of(F.col("txns"), _all_transactions(sales), 4, percent=False)
                    .alias("penetration")))


PENETRATION_SQL = f"""
SELECT prod_id, product_name, {rounded_ratio_sql('n', 'd', 4)} AS penetration
FROM (SELECT s.prod_id, p.product_name, COUNT(DISTINCT s.txn_id) FILTER (WHERE s.qty >= 1) AS n
      FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id
      GROUP BY s.prod_id, p.product_name),
     (SELECT COUNT(DISTINCT txn_id) AS d FROM retail_sales)
"""


# ---------------------------------------------------------------- baskets

def _catalogued_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    return sales.join(products.select(F.col("product_id").alias("prod_id")), "prod_id",
                      "left_semi")


def triple_frequencies(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions containing each catalogued product triple (at least one unit each)."""
    lines = _catalogued_lines(sales, products).filter(F.col("qty") >= 1)
    return (triple_support(lines, "txn_id", "prod_id")
            .select(F.col("item_1").alias("product_id_1"), F.col("item_2").alias("product_id_2"),
                    F.col("item_3").alias("product_id_3"), "frequency"))


TRIPLE_FREQUENCIES_SQL = """
WITH b AS (SELECT DISTINCT s.txn_id, s.prod_id FROM retail_sales s
           JOIN retail_product_details p ON s.prod_id = p.product_id WHERE s.qty >= 1)
SELECT x.prod_id AS product_id_1, y.prod_id AS product_id_2, z.prod_id AS product_id_3,
       COUNT(*) AS frequency
FROM b x JOIN b y ON x.txn_id = y.txn_id AND x.prod_id < y.prod_id
         JOIN b z ON y.txn_id = z.txn_id AND y.prod_id < z.prod_id
GROUP BY 1, 2, 3
"""


def _named_top_triple(triples: DataFrame, products: DataFrame) -> DataFrame:
    best = top_k(triples, 1, [F.col("frequency").desc(), F.col("item_1"), F.col("item_2"),
                              F.col("item_3")])
    named = best
    for i in (1, 2, 3):
        names = products.select(F.col("product_id").alias(f"item_{i}"),
                                F.col("product_name").alias(f"product{i}"))
        named = named.join(names, f"item_{i}")
    return named.select("product1", "product2", "product3", "frequency")


def top_triple(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The most frequent triple of lines a < b < c in a transaction, where a and c
    need one unit and b two; repeated lines are separate choices."""
    lines = _catalogued_lines(sales, products)
    qty = F.col("qty")
    triples = weighted_line_triples(lines, "txn_id", "prod_id", qty >= 1, qty >= 2, qty >= 1)
    return _named_top_triple(triples, products)


TOP_TRIPLE_SQL = """
WITH l AS (SELECT s.* FROM retail_sales s JOIN retail_product_details p ON s.prod_id = p.product_id),
t AS (SELECT a.prod_id AS p1, b.prod_id AS p2, c.prod_id AS p3, COUNT(*) AS frequency
      FROM l a JOIN l b ON a.txn_id = b.txn_id AND a.prod_id < b.prod_id
               JOIN l c ON b.txn_id = c.txn_id AND b.prod_id < c.prod_id
      WHERE a.qty >= 1 AND b.qty >= 2 AND c.qty >= 1
      GROUP BY 1, 2, 3 ORDER BY frequency DESC, p1, p2, p3 LIMIT 1)
SELECT x.product_name AS product1, y.product_name AS product2, z.product_name AS product3,
       t.frequency
FROM t JOIN retail_product_details x ON t.p1 = x.product_id
       JOIN retail_product_details y ON t.p2 = y.product_id
       JOIN retail_product_details z ON t.p3 = z.product_id
"""


def top_basket_triple(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogued product triple bought together in the most transactions."""
    triples = triple_frequencies(sales, products).select(
        F.col("product_id_1").alias("item_1"), F.col("product_id_2").alias("item_2"),
        F.col("product_id_3").alias("item_3"), "frequency")
    return _named_top_triple(triples, products)


TOP_BASKET_TRIPLE_SQL = f"""
WITH t AS ({TRIPLE_FREQUENCIES_SQL}
           ORDER BY frequency DESC, product_id_1, product_id_2, product_id_3 LIMIT 1)
SELECT x.product_name AS product1, y.product_name AS product2, z.product_name AS product3,
       t.frequency
FROM t JOIN retail_product_details x ON t.product_id_1 = x.product_id
       JOIN retail_product_details y ON t.product_id_2 = y.product_id
       JOIN retail_product_details z ON t.product_id_3 = z.product_id
"""


# ---------------------------------------------------------------- monthly summary

def monthly_summary(sales: DataFrame) -> DataFrame:
    """Per calendar month: distinct transactions, units, paid revenue and raw discount."""
    month = F.trunc(F.to_date("start_txn_time"), "month").alias("month")
    return (sales.groupBy(month)
            .agg(F.count_distinct("txn_id").alias("transactions"),
                 F.sum("qty").cast("bigint").alias("total_quantity"),
                 F.sum(_paid()).alias("revenue"),
                 F.sum("discount").alias("total_discount")))


MONTHLY_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', start_txn_time) AS DATE) AS month,
       COUNT(DISTINCT txn_id) AS transactions, CAST(SUM(qty) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(qty AS BIGINT) * price) AS BIGINT) AS revenue,
       CAST(SUM(discount) AS BIGINT) AS total_discount
FROM retail_sales GROUP BY 1
"""


# ---------------------------------------------------------------- approximate distinct

def approximate_daily_transactions(sales: DataFrame) -> DataFrame:
    """Estimated distinct transactions per calendar day, in one scan.

    Only one sketch per day and task crosses the shuffle. A sketch holds up to
    4,096 ids as they are, so quieter days are exact; on busier ones the standard
    error is 1.6%.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("txn_id"))
    return (sales.groupBy(F.to_date("start_txn_time").alias("sales_day"))
            .agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("approx_transactions")))


EXACT_DAILY_TRANSACTIONS_SQL = """
SELECT CAST(start_txn_time AS DATE) AS sales_day, COUNT(DISTINCT txn_id) AS approx_transactions
FROM retail_sales GROUP BY 1
"""


def basket_rules(sales: DataFrame, products: DataFrame, least_percent: int = 1) -> DataFrame:
    """Products often bought together, and the rules they give for one more product.

    A set of products is frequent if at least ``least_percent`` percent of all
    transactions contain it. Every frequent set gives one rule per product in it:
    who has the others (``antecedent``) also buys this one (``consequent``).
    """
    known = F.when((F.col("qty") >= 1) & F.col("product_id").isNotNull(), F.col("prod_id"))
    baskets = (sales.join(products.select("product_id"), F.col("prod_id") == F.col("product_id"), "left")
               .filter("txn_id IS NOT NULL").groupBy("txn_id").agg(F.collect_set(known).alias("items")))
    n = baskets.count()
    # Slightly below the exact share, as the search compares in floating point.
    model = FPGrowth(itemsCol="items", minSupport=least_percent / 100 * (1 - 1e-9)).fit(baskets.select("items"))
    frequent = (model.freqItemsets.filter(F.col("freq") * 100 >= least_percent * n)
                .select(F.array_sort("items").alias("items"), "freq"))
    rules = (frequent.filter(F.size("items") > 1)
             .select("items", F.col("freq").alias("transactions"), F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    having = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    buying = frequent.filter(F.size("items") == 1).select(
        F.get("items", F.lit(0)).alias("consequent"), F.col("freq").alias("with_consequent"))
    together = F.col("transactions")
    return rules.join(having, "antecedent").join(buying, "consequent").select(
        "antecedent", "consequent", "transactions", (together / F.lit(n)).alias("support"),
        (together / F.col("with_antecedent")).alias("confidence"),
        (together * F.lit(n) / (F.col("with_antecedent") * F.col("with_consequent"))).alias("lift"))


# ---------------------------------------------------------------- jobs

def run_total_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_quantity(*_tables(spark, base_dir, "sales"))


def run_gross_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return gross_revenue(*_tables(spark, base_dir, "sales"))


def run_total_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_discount(*_tables(spark, base_dir, "sales"))


def run_unique_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_transactions(*_tables(spark, base_dir, "sales"))


def run_mean_distinct_product_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_distinct_product_id(*_tables(spark, base_dir, "sales"))


def run_products_per_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_per_transaction(*_tables(spark, base_dir, "sales"))


def run_line_discount_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_discount_mean(*_tables(spark, base_dir, "sales"))


def run_transaction_discount_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_discount_mean(*_tables(spark, base_dir, "sales"))


def run_member_transaction_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_transaction_split(*_tables(spark, base_dir, "sales"))


def run_member_line_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_line_revenue(*_tables(spark, base_dir, "sales"))


def run_transaction_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_revenue(*_tables(spark, base_dir, "sales"))


def run_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products(*_tables(spark, base_dir, "sales", "products"))


def run_segment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_totals(*_tables(spark, base_dir, "sales", "products"))


def run_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_totals(*_tables(spark, base_dir, "sales", "products"))


def run_lowest_revenue_product_per_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowest_revenue_product_per_segment(*_tables(spark, base_dir, "sales", "products"))


def run_top_revenue_product_per_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_revenue_product_per_segment(*_tables(spark, base_dir, "sales", "products"))


def run_top_list_revenue_product_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_list_revenue_product_per_category(*_tables(spark, base_dir, "sales", "products"))


def run_product_list_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_list_share(*_tables(spark, base_dir, "sales", "products"))


def run_segment_list_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_list_share(*_tables(spark, base_dir, "sales", "products"))


def run_category_list_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_list_share(*_tables(spark, base_dir, "sales", "products"))


def run_product_share_of_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_share_of_segment(*_tables(spark, base_dir, "sales", "products"))


def run_segment_share_of_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_share_of_category(*_tables(spark, base_dir, "sales", "products"))


def run_multi_unit_penetration(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_unit_penetration(*_tables(spark, base_dir, "sales", "products"))


def run_penetration(spark: SparkSession, base_dir: str) -> DataFrame:
    return penetration(*_tables(spark, base_dir, "sales", "products"))


def run_triple_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return triple_frequencies(*_tables(spark, base_dir, "sales", "products"))


def run_top_triple(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_triple(*_tables(spark, base_dir, "sales", "products"))


def run_top_basket_triple(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_basket_triple(*_tables(spark, base_dir, "sales", "products"))


def run_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_summary(*_tables(spark, base_dir, "sales"))


def run_approximate_daily_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate_daily_transactions(*_tables(spark, base_dir, "sales"))


def run_basket_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_rules(*_tables(spark, base_dir, "sales", "products"))
