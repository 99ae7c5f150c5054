"""Weekly sales analytics: cleaning, calendar roll-ups, shares and before/after.

Table: ``mart_weekly_sales``, one row per week, region, platform, segment and
customer type, keyed by a day/month/two-digit-year text date. The clean form
parses the date once, derives calendar parts, decodes the segment code and
adds sales per transaction.

Several analyses pair every raw row with every clean row carrying the same
week text (an n-squared pairing per week). Because the clean row's calendar
fields come from that same text, a sum over the pairs equals, per text, the
raw-side sum times the number of clean rows in the group. Both sides are
aggregated per week text first and joined there, so the pairs are never
materialised. Sums over pairs are kept as decimals until the final cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import (
    iso_date_text, month_name, parse_day_month_year, sunday_week)
from marketlens.functions.numeric import rounded_ratio, rounded_ratio_sql
from marketlens.functions.segments import age_band, demographic
from marketlens.operators.ranking import keep_extreme
from marketlens.operators.shares import share_of, share_within
from marketlens.sources.catalog import ensure_namespace, replace_table
from marketlens.sources.tables import read_table

# Date of the business change that before/after comparisons split at.
PIVOT = dt.date(2020, 6, 15)
RETAIL = "Retail"
FIRST_WEEK, LAST_WEEK = 1, 53
_PAIR_SUM = "decimal(38,0)"

CLEAN_COLUMNS = ["original_date", "week_date", "week_number", "month_number", "calendar_year",
                 "region", "platform", "segment", "customer_type", "transactions", "sales",
                 "age_band", "demographic", "avg_transaction"]


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mart_weekly_sales")


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", parse_day_month_year(F.col("week_date")))


def clean_weekly_sales(raw: DataFrame) -> DataFrame:
    """One clean row per raw row: parsed date, calendar parts, decoded segment."""
    date = parse_day_month_year(F.col("week_date"))
    return raw.select(
        F.col("week_date").alias("original_date"),
        iso_date_text(date).alias("week_date"),
        sunday_week(date).alias("week_number"),
        F.month(date).alias("month_number"),
        F.year(date).alias("calendar_year"),
        "region", "platform", "segment", "customer_type", "transactions", "sales",
        age_band(F.col("segment")).alias("age_band"),
        demographic(F.col("segment")).alias("demographic"),
        rounded_ratio(F.col("sales"), F.col("transactions")).alias("avg_transaction"))


_CLEAN_SQL = f"""
WITH p AS (SELECT *, CAST(try_strptime(week_date, '%d/%m/%y') AS DATE) AS d FROM mart_weekly_sales),
clean AS (
  SELECT week_date AS original_date, strftime(d, '%Y-%m-%d') AS week_date,
         CAST(floor((dayofyear(d) + 7 - (dayofweek(d) + 1)) / 7) AS INTEGER) AS week_number,
         CAST(month(d) AS INTEGER) AS month_number, CAST(year(d) AS INTEGER) AS calendar_year,
         region, platform, segment, customer_type, transactions, sales,
         CASE WHEN segment IS NULL THEN NULL WHEN segment IN ('', 'null') THEN 'Unknown'
              WHEN right(segment, 1) = '1' THEN 'Young Adults'
              WHEN right(segment, 1) = '2' THEN 'Middle Aged'
              WHEN right(segment, 1) IN ('3', '4') THEN 'Retirees'
              WHEN right(segment, 1) IN ('5', '6', '7', '8', '9') THEN NULL
              ELSE 'Unknown' END AS age_band,
         CASE WHEN segment IS NULL THEN NULL WHEN segment IN ('', 'null') THEN 'Unknown'
              WHEN left(segment, 1) = 'C' THEN 'Couples'
              WHEN left(segment, 1) = 'F' THEN 'Families' END AS demographic,
         {rounded_ratio_sql('sales', 'transactions')} AS avg_transaction,
         d
  FROM p)
"""

CLEAN_WEEKLY_SALES_SQL = _CLEAN_SQL + "SELECT * EXCLUDE (d) FROM clean"


def publish_clean_weekly_sales(raw: DataFrame, namespace: str = "mart",
                               name: str = "clean_weekly_sales") -> DataFrame:
    """Write the clean table as ``namespace.name``, replacing any earlier one, and
    read it back.

    The table is partitioned by calendar year so that year filters prune files.
    """
    ensure_namespace(raw.sparkSession, namespace)
    table = replace_table(clean_weekly_sales(raw), namespace, name,
                          partition_by=["calendar_year"])
    return raw.sparkSession.table(table).select(*CLEAN_COLUMNS)


def day_of_week(raw: DataFrame) -> DataFrame:
    """Weekday (Sunday = 1) of every raw row's week date."""
    return raw.select(F.dayofweek(parse_day_month_year(F.col("week_date"))).alias("day_of_week"))


DAY_OF_WEEK_SQL = _CLEAN_SQL + """
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week FROM clean
"""


def _week_numbers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    spark = raw.sparkSession
    every = spark.range(FIRST_WEEK, LAST_WEEK + 1).select(F.col("id").cast("int").alias("week_number"))
    seen = clean_weekly_sales(raw).select("week_number").distinct()
    return every, seen


def week_numbers_with_match(raw: DataFrame) -> DataFrame:
    """Weeks 1 to 53 left-joined to the weeks present, without keeping only the
    unmatched ones: every week number once."""
    every, seen = _week_numbers(raw)
    return every.join(seen, "week_number", "left").select("week_number").distinct()


WEEK_NUMBERS_WITH_MATCH_SQL = _CLEAN_SQL + """
SELECT DISTINCT g.week_number
FROM (SELECT CAST(range AS INTEGER) AS week_number FROM range(1, 54)) g
LEFT JOIN (SELECT DISTINCT week_number FROM clean) c ON g.week_number = c.week_number
"""


def missing_weeks(raw: DataFrame) -> DataFrame:
    """Week numbers 1 to 53 that no row falls in."""
    every, seen = _week_numbers(raw)
    return every.join(seen, "week_number", "left_anti")


MISSING_WEEKS_SQL = _CLEAN_SQL + """
SELECT CAST(range AS INTEGER) AS week_number FROM range(1, 54)
WHERE range NOT IN (SELECT week_number FROM clean WHERE week_number IS NOT NULL)
"""


# ---------------------------------------------------------------- calendar roll-ups

def yearly_transactions(raw: DataFrame) -> DataFrame:
    """Transactions per calendar year."""
    year = F.year(parse_day_month_year(F.col("week_date"))).alias("year")
    return raw.groupBy(year).agg(F.sum("transactions").alias("total_transactions"))


YEARLY_TRANSACTIONS_SQL = _CLEAN_SQL + """
SELECT calendar_year AS year, CAST(SUM(transactions) AS BIGINT) AS total_transactions
FROM clean GROUP BY 1
"""


def region_month_sales(raw: DataFrame) -> DataFrame:
    """Sales per region and month name, years pooled."""
    month = month_name(parse_day_month_year(F.col("week_date"))).alias("month_name")
    return raw.groupBy("region", month).agg(F.sum("sales").alias("total_sales"))


REGION_MONTH_SALES_SQL = _CLEAN_SQL + """
SELECT region, monthname(d) AS month_name, CAST(SUM(sales) AS BIGINT) AS total_sales
FROM clean GROUP BY 1, 2
"""


def platform_transactions(raw: DataFrame) -> DataFrame:
    """Transactions per platform."""
    return raw.groupBy("platform").agg(F.sum("transactions").alias("transaction_count"))


PLATFORM_TRANSACTIONS_SQL = """
SELECT platform, CAST(SUM(transactions) AS BIGINT) AS transaction_count
FROM mart_weekly_sales GROUP BY platform
"""


def _all_sales(raw: DataFrame) -> Column:
    return raw.agg(F.sum("sales")).scalar()


def platform_share_of_all_sales(raw: DataFrame) -> DataFrame:
    """Sales of each month name and platform as a percent of all sales."""
    month = month_name(parse_day_month_year(F.col("week_date"))).alias("month_name")
    grouped = raw.groupBy(month, "platform").agg(F.sum("sales").alias("sales"))
    return grouped.select("month_name", "platform",
                          share_of(F.col("sales"), _all_sales(raw)).alias("sales_percent"))


PLATFORM_SHARE_OF_ALL_SALES_SQL = _CLEAN_SQL + f"""
SELECT month_name, platform, {rounded_ratio_sql('s', 't', 2, 100)} AS sales_percent
FROM (SELECT monthname(d) AS month_name, platform, SUM(sales) AS s FROM clean GROUP BY 1, 2),
     (SELECT SUM(sales) AS t FROM mart_weekly_sales)
"""


def platform_share_by_month(raw: DataFrame) -> DataFrame:
    """Each platform's percent of sales within each calendar month."""
    date = parse_day_month_year(F.col("week_date"))
    grouped = (raw.groupBy(F.year(date).alias("calendar_year"), month_name(date).alias("month_name"),
                           "platform")
               .agg(F.sum("sales").alias("sales")))
    return (share_within(grouped, "sales", ["calendar_year", "month_name"], "sales_percent")
            .select("calendar_year", "month_name", "platform", "sales_percent"))


PLATFORM_SHARE_BY_MONTH_SQL = _CLEAN_SQL + f"""
SELECT calendar_year, month_name, platform, {rounded_ratio_sql('s', 't', 2, 100)} AS sales_percent
FROM (SELECT calendar_year, monthname(d) AS month_name, platform, SUM(sales) AS s,
             SUM(SUM(sales)) OVER (PARTITION BY calendar_year, monthname(d)) AS t
      FROM clean GROUP BY 1, 2, 3)
"""


def demographic_share_by_year(raw: DataFrame) -> DataFrame:
    """Each demographic's percent of sales within each calendar year."""
    year = F.year(parse_day_month_year(F.col("week_date"))).alias("calendar_year")
    grouped = (raw.groupBy(year, demographic(F.col("segment")).alias("demographic"))
               .agg(F.sum("sales").alias("sales")))
    return (share_within(grouped, "sales", ["calendar_year"], "sales_percent")
            .select("calendar_year", "demographic", "sales_percent"))


DEMOGRAPHIC_SHARE_BY_YEAR_SQL = _CLEAN_SQL + f"""
SELECT calendar_year, demographic, {rounded_ratio_sql('s', 't', 2, 100)} AS sales_percent
FROM (SELECT calendar_year, demographic, SUM(sales) AS s,
             SUM(SUM(sales)) OVER (PARTITION BY calendar_year) AS t
      FROM clean GROUP BY 1, 2)
"""


def top_retail_segment(raw: DataFrame) -> DataFrame:
    """Age band and demographic pair(s) with the highest Retail sales."""
    retail = raw.filter(F.col("platform") == RETAIL)
    grouped = (retail.groupBy(age_band(F.col("segment")).alias("age_band"),
                              demographic(F.col("segment")).alias("demographic"))
               .agg(F.sum("sales").alias("sales")))
    return keep_extreme(grouped, "sales", largest=True).select("age_band", "demographic")


TOP_RETAIL_SEGMENT_SQL = _CLEAN_SQL + """
, g AS (SELECT age_band, demographic, SUM(sales) AS s FROM clean WHERE platform = 'Retail'
        GROUP BY 1, 2)
SELECT age_band, demographic FROM g WHERE s = (SELECT MAX(s) FROM g)
"""


def sales_per_transaction(raw: DataFrame) -> DataFrame:
    """Sales per transaction by calendar year and platform, over rows with sales."""
    year = F.year(parse_day_month_year(F.col("week_date"))).alias("calendar_year")
    with_sales = F.when(F.col("sales").isNotNull(), F.col("transactions"))
    return (raw.groupBy(year, "platform")
            .agg(rounded_ratio(F.sum("sales"), F.sum(with_sales))
                 .alias("average_transaction_size")))


SALES_PER_TRANSACTION_SQL = _CLEAN_SQL + f"""
SELECT calendar_year, platform, {rounded_ratio_sql('s', 't', 2)} AS average_transaction_size
FROM (SELECT calendar_year, platform, SUM(sales) AS s,
             SUM(transactions) FILTER (WHERE sales IS NOT NULL) AS t
      FROM clean GROUP BY 1, 2)
"""


# ---------------------------------------------------------------- same-text week pairing

def _week_text_totals(raw: DataFrame) -> DataFrame:
    """Per raw week text: sales sum (pairs' raw side), row count (clean rows), date, year."""
    date = parse_day_month_year(F.col("week_date"))
    return (raw.groupBy("week_date")
            .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("rows"))
            .withColumn("date", date)
            .withColumn("calendar_year", F.year("date"))
            .withColumn("paired_sales", F.col("sales").cast(_PAIR_SUM) * F.col("rows")))


def paired_demographic_share(raw: DataFrame) -> DataFrame:
    """Sales over same-text week pairs per clean year and demographic, divided by
    all raw sales (a ratio to 4 places)."""
    raw_side = raw.groupBy("week_date").agg(F.sum("sales").alias("sales"))
    clean_side = (clean_weekly_sales(raw)
                  .groupBy(F.col("original_date").alias("week_date"), "calendar_year",
                           "demographic")
                  .agg(F.count(F.lit(1)).alias("rows")))
    pairs = clean_side.join(raw_side, "week_date")
    grouped = pairs.groupBy("calendar_year", "demographic").agg(
        F.sum(F.col("sales").cast(_PAIR_SUM) * F.col("rows")).alias("paired_sales"))
    return grouped.select("calendar_year", "demographic",
                          share_of(F.col("paired_sales"), _all_sales(raw), 4, percent=False)
                          .alias("sales_percent"))


_PAIRS_SQL = _CLEAN_SQL + """
, pairs AS (SELECT r.platform AS r_platform, r.sales AS r_sales, r.transactions AS r_transactions,
                   c.calendar_year, c.demographic, c.age_band, c.d
            FROM mart_weekly_sales r JOIN clean c ON r.week_date = c.original_date)
"""

PAIRED_DEMOGRAPHIC_SHARE_SQL = _PAIRS_SQL + f"""
SELECT calendar_year, demographic, {rounded_ratio_sql('s', 't', 4)} AS sales_percent
FROM (SELECT calendar_year, demographic, SUM(r_sales) AS s FROM pairs GROUP BY 1, 2),
     (SELECT SUM(sales) AS t FROM mart_weekly_sales)
"""


def paired_lowest_retail_segment(raw: DataFrame) -> DataFrame:
    """Age band and demographic pair(s) with the lowest Retail sales over same-text
    week pairs (ties kept)."""
    raw_side = (raw.filter(F.col("platform") == RETAIL).groupBy("week_date")
                .agg(F.sum("sales").alias("sales")))
    clean_side = (clean_weekly_sales(raw)
                  .groupBy(F.col("original_date").alias("week_date"), "age_band", "demographic")
                  .agg(F.count(F.lit(1)).alias("rows")))
    grouped = (clean_side.join(raw_side, "week_date")
               .groupBy("age_band", "demographic")
               .agg(F.sum(F.col("sales").cast(_PAIR_SUM) * F.col("rows")).alias("paired_sales")))
    return keep_extreme(grouped, "paired_sales", largest=False).select("age_band", "demographic")


PAIRED_LOWEST_RETAIL_SEGMENT_SQL = _PAIRS_SQL + """
, g AS (SELECT age_band, demographic, SUM(r_sales) AS s FROM pairs WHERE r_platform = 'Retail'
        GROUP BY 1, 2)
SELECT age_band, demographic FROM g WHERE s = (SELECT MIN(s) FROM g)
"""


def paired_mean_transactions(raw: DataFrame) -> DataFrame:
    """Mean transaction count over same-text week pairs, by clean year and raw platform."""
    raw_side = (raw.groupBy("week_date", "platform")
                .agg(F.sum("transactions").alias("transactions"), F.count(F.lit(1)).alias("n")))
    clean_side = (raw.groupBy("week_date").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("calendar_year",
                              F.year(parse_day_month_year(F.col("week_date")))))
    pairs = raw_side.join(clean_side, "week_date")
    weighted = F.col("transactions").cast(_PAIR_SUM) * F.col("rows")
    return (pairs.groupBy("calendar_year", "platform")
            .agg(rounded_ratio(F.sum(weighted), F.sum(F.col("n") * F.col("rows")))
                 .alias("average_transaction_size")))


PAIRED_MEAN_TRANSACTIONS_SQL = _PAIRS_SQL + f"""
SELECT calendar_year, r_platform AS platform, {rounded_ratio_sql('s', 'n', 2)} AS average_transaction_size
FROM (SELECT calendar_year, r_platform, SUM(r_transactions) AS s, COUNT(r_transactions) AS n
      FROM pairs GROUP BY 1, 2)
"""


def paired_before_after(raw: DataFrame, pivot: dt.date = PIVOT) -> DataFrame:
    """Sales over same-text week pairs dated on or after ``pivot``, and before it.

    The established figure's four-week window compares each date with a window
    around itself, which every pair passes; only the pivot splits them.
    """
    weeks = _week_text_totals(raw)
    after = F.col("date") >= F.lit(pivot)
    before = F.col("date") < F.lit(pivot)
    return weeks.agg(
        F.sum(F.when(after, F.col("paired_sales"))).cast("bigint").alias("total_sales_after"),
        F.sum(F.when(before, F.col("paired_sales"))).cast("bigint").alias("total_sales_before"))


PAIRED_BEFORE_AFTER_SQL = _PAIRS_SQL + """
SELECT CAST(SUM(r_sales) FILTER (WHERE d >= DATE '2020-06-15') AS BIGINT) AS total_sales_after,
       CAST(SUM(r_sales) FILTER (WHERE d < DATE '2020-06-15') AS BIGINT) AS total_sales_before
FROM pairs
"""


def _period_rows(labels: list[str], totals: list[Column]) -> Column:
    """Rows (year label, total, previous total) in the given order."""
    rows = []
    for i, (label, total) in enumerate(zip(labels, totals)):
        prev = totals[i - 1] if i else F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(label).alias("year"), total.alias("total_sales"),
                             prev.alias("previous")))
    return F.inline(F.array(*rows))


def _compare_periods(sums: DataFrame, labels: list[str]) -> DataFrame:
    totals = [F.col(f"p{i}") for i in range(len(labels))]
    rows = sums.select(_period_rows(labels, totals))
    change = rounded_ratio(F.col("total_sales") - F.col("previous"), F.col("previous"), 2,
                           scale=100)
    return rows.select("year", "total_sales", change.alias("difference_percent"))


def _period_labels(pivot: dt.date) -> list[str]:
    return ["2018", "2019", f"12 weeks before {pivot.isoformat()}",
            f"12 weeks after {pivot.isoformat()}"]


def paired_period_comparison(raw: DataFrame, pivot: dt.date = PIVOT) -> DataFrame:
    """Sales over same-text week pairs for 2018, 2019 and 2020 before and from the
    pivot, with the percent change from the previous period."""
    weeks = _week_text_totals(raw)
    year, date, paired = F.col("calendar_year"), F.col("date"), F.col("paired_sales")
    conds = [year == pivot.year - 2, year == pivot.year - 1,
             (year == pivot.year) & (date < F.lit(pivot)),
             (year == pivot.year) & (date >= F.lit(pivot))]
    sums = weeks.agg(*[F.sum(F.when(c, paired)).cast("bigint").alias(f"p{i}")
                       for i, c in enumerate(conds)])
    return _compare_periods(sums, _period_labels(pivot))


def _comparison_sql(source: str, measure: str, conds: list[str]) -> str:
    labels = ["2018", "2019", "12 weeks before 2020-06-15", "12 weeks after 2020-06-15"]
    parts = " UNION ALL ".join(
        f"SELECT {i} AS k, '{label}' AS year, CAST(SUM({measure}) FILTER (WHERE {cond}) AS BIGINT)"
        f" AS total_sales FROM {source}"
        for i, (label, cond) in enumerate(zip(labels, conds)))
    return f"""
, periods AS ({parts})
SELECT year, total_sales,
       {rounded_ratio_sql('(total_sales - prev)', 'prev', 2, 100)} AS difference_percent
FROM (SELECT *, LAG(total_sales) OVER (ORDER BY k) AS prev FROM periods)
"""


PAIRED_PERIOD_COMPARISON_SQL = _PAIRS_SQL + _comparison_sql(
    "pairs", "r_sales",
    ["calendar_year = 2018", "calendar_year = 2019",
     "calendar_year = 2020 AND d < DATE '2020-06-15'",
     "calendar_year = 2020 AND d >= DATE '2020-06-15'"])


# ---------------------------------------------------------------- bounded windows

def _window_sums(raw: DataFrame, windows: list[tuple[Column, str]]) -> DataFrame:
    dated = _parsed(raw)
    return dated.agg(*[F.sum(F.when(cond, F.col("sales"))).alias(name) for cond, name in windows])


def _between(start: dt.date, end: dt.date) -> Column:
    return (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))


def before_after_weeks(raw: DataFrame, weeks: int, pivot: dt.date = PIVOT) -> DataFrame:
    """Sales in the ``weeks`` weeks before the pivot and the ``weeks`` weeks from it
    (half-open windows; 0 when a window has no row)."""
    span = dt.timedelta(days=7 * weeks)
    sums = _window_sums(raw, [(_between(pivot, pivot + span), "after"),
                              (_between(pivot - span, pivot), "before")])
    return sums.select(F.coalesce("after", F.lit(0)).alias("total_sales_after"),
                       F.coalesce("before", F.lit(0)).alias("total_sales_before"))


def _window_sql(weeks: int) -> str:
    days = 7 * weeks
    return _CLEAN_SQL + f"""
SELECT CAST(COALESCE(SUM(sales) FILTER (WHERE d >= DATE '2020-06-15'
                                        AND d < DATE '2020-06-15' + {days}), 0) AS BIGINT)
         AS total_sales_after,
       CAST(COALESCE(SUM(sales) FILTER (WHERE d >= DATE '2020-06-15' - {days}
                                        AND d < DATE '2020-06-15'), 0) AS BIGINT)
         AS total_sales_before
FROM clean
"""


BEFORE_AFTER_4_WEEKS_SQL = _window_sql(4)


def before_after_growth(raw: DataFrame, weeks: int = 12, pivot: dt.date = PIVOT) -> DataFrame:
    """Sales in the ``weeks`` weeks before and from the pivot, and the percent growth."""
    span = dt.timedelta(days=7 * weeks)
    sums = _window_sums(raw, [(_between(pivot, pivot + span), "after"),
                              (_between(pivot - span, pivot), "before")])
    growth = rounded_ratio(F.col("after") - F.col("before"), F.col("before"), 2, scale=100)
    return sums.select(F.col("after").alias("total_sales_after"),
                       F.col("before").alias("total_sales_before"),
                       growth.alias("percent_growth"))


BEFORE_AFTER_GROWTH_SQL = _CLEAN_SQL + f"""
SELECT CAST(a AS BIGINT) AS total_sales_after, CAST(b AS BIGINT) AS total_sales_before,
       {rounded_ratio_sql('(a - b)', 'b', 2, 100)} AS percent_growth
FROM (SELECT SUM(sales) FILTER (WHERE d >= DATE '2020-06-15' AND d < DATE '2020-09-07') AS a,
             SUM(sales) FILTER (WHERE d >= DATE '2020-03-23' AND d < DATE '2020-06-15') AS b
      FROM clean)
"""


def change_by_area(raw: DataFrame, weeks: int = 12, pivot: dt.date = PIVOT) -> DataFrame:
    """Sales in the ``weeks`` weeks before and from the pivot, and the percent growth,
    for every region, platform, age band, demographic and customer type.

    Rows are summed once per combination of the five, and these few sums are
    then added up per area.
    """
    span = dt.timedelta(days=7 * weeks)
    areas = {"region": F.col("region"), "platform": F.col("platform"), "age_band": age_band(F.col("segment")),
             "demographic": demographic(F.col("segment")), "customer_type": F.col("customer_type")}
    windows = {"before": _between(pivot - span, pivot), "after": _between(pivot, pivot + span)}
    combined = (_parsed(raw).filter(_between(pivot - span, pivot + span))
                .groupBy(*[value.alias(area) for area, value in areas.items()])
                .agg(*[F.sum(F.when(window, F.col("sales"))).alias(name) for name, window in windows.items()]))
    each = F.array(*[F.struct(F.lit(area).alias("area"), F.col(area).alias("area_value")) for area in areas])
    before, after = F.col("total_sales_before"), F.col("total_sales_after")
    return (combined.select("before", "after", F.inline(each)).groupBy("area", "area_value")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(f"total_sales_{name}") for name in windows])
            .withColumn("percent_growth", rounded_ratio(after - before, before, 2, scale=100)))


def period_comparison(raw: DataFrame, weeks: int = 12, pivot: dt.date = PIVOT) -> DataFrame:
    """Sales for 2018, 2019 and the ``weeks`` weeks either side of the pivot, with the
    percent change from the previous period."""
    span = dt.timedelta(days=7 * weeks)
    year = F.year("date")
    sums = _window_sums(raw, [(year == pivot.year - 2, "p0"), (year == pivot.year - 1, "p1"),
                              (_between(pivot - span, pivot), "p2"),
                              (_between(pivot, pivot + span), "p3")])
    return _compare_periods(sums, _period_labels(pivot))


PERIOD_COMPARISON_SQL = _CLEAN_SQL + _comparison_sql(
    "clean", "sales",
    ["calendar_year = 2018", "calendar_year = 2019",
     "d >= DATE '2020-03-23' AND d < DATE '2020-06-15'",
     "d >= DATE '2020-06-15' AND d < DATE '2020-09-07'"])


# ---------------------------------------------------------------- jobs

def run_clean_weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_clean_weekly_sales(_raw(spark, base_dir))


def run_change_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_by_area(_raw(spark, base_dir))


def run_day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_of_week(_raw(spark, base_dir))


def run_week_numbers_with_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return week_numbers_with_match(_raw(spark, base_dir))


def run_missing_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_weeks(_raw(spark, base_dir))


def run_yearly_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_transactions(_raw(spark, base_dir))


def run_region_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_month_sales(_raw(spark, base_dir))


def run_platform_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_transactions(_raw(spark, base_dir))


def run_platform_share_of_all_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_share_of_all_sales(_raw(spark, base_dir))


def run_platform_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_share_by_month(_raw(spark, base_dir))


def run_demographic_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return demographic_share_by_year(_raw(spark, base_dir))


def run_top_retail_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_retail_segment(_raw(spark, base_dir))


def run_sales_per_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_per_transaction(_raw(spark, base_dir))


def run_paired_demographic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return paired_demographic_share(_raw(spark, base_dir))


def run_paired_lowest_retail_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return paired_lowest_retail_segment(_raw(spark, base_dir))


def run_paired_mean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return paired_mean_transactions(_raw(spark, base_dir))


def run_paired_before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    return paired_before_after(_raw(spark, base_dir))


def run_paired_period_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return paired_period_comparison(_raw(spark, base_dir))


def run_before_after_4_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return before_after_weeks(_raw(spark, base_dir), 4)


def run_before_after_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return before_after_growth(_raw(spark, base_dir))


def run_period_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_comparison(_raw(spark, base_dir))
