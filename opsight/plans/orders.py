"""Analyses at order grain: facts per order, items bought together, open orders, complaint streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_clock_12h, parse_us_date
from opsight.operators.joins import dealt, join_dimension, real_text, small_side
from opsight.operators.ordered import default_buckets, running_sum
from opsight.plans.sql_fragments import CLOCK_12H, REAL_COMPLAINT, US_DATE

SECONDS_PER_DAY = 86_400


def only_value(column: str) -> Column:
    """The one distinct non-NULL value of a group; NULL if there are none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column))


# An order's id and whether it has one, so that rows without an id also meet in a join.
ORDER_KEY = ["_id", "_has_id"]


def _order_key() -> list[Column]:
    return [F.coalesce("order_id", F.lit(0).cast("long")).alias("_id"), F.col("order_id").isNotNull().alias("_has_id")]


def order_facts(od: DataFrame, mi: DataFrame, om: DataFrame, sm: DataFrame, cf: DataFrame) -> DataFrame:
    """One row per order found in lines, timings or feedback.

    Lines and timings that repeat another row exactly count once; every feedback row counts.
    Date, time, order type and shift are NULL where an order holds several different ones.
    ``revenue`` adds the non-NULL prices of all menu rows that a line matches. Mean times
    leave out negative values, ``avg_rating`` values outside 1 to 5.

    Rows are dealt by all their columns first: repeats meet, tasks that read files keep nothing,
    and an order with very many rows is spread over many tasks, each of which adds up its part.
    Lines and feedback are summed together, apart from timings: all they keep per order has a fixed
    width, so Spark sums them in a hash table, with one entry per order, and sorts no rows.
    """
    prices = mi.where("price IS NOT NULL").groupBy("menu_item_id").agg(F.sum("price").alias("price"))
    # A task holds its distinct lines and their sums at once.
    distinct_lines = dealt(od, *od.columns, times=2).distinct()
    lines = join_dimension(distinct_lines, prices.withColumnRenamed("menu_item_id", "item_id"), "item_id", "left").select(
        *_order_key(),
        parse_us_date("order_date").alias("order_date"),
        F.replace(parse_clock_12h("order_time"), F.lit(":"), F.lit("")).cast("int").alias("_hhmmss"),
        F.lit(1).alias("_line"),
        "price",
    )
    feedback = cf.select(
        *_order_key(),
        F.lit(1).alias("_feedback"),
        F.when(F.col("ratings").between(1, 5), F.col("ratings")).alias("_rating"),
        real_text("complaint_type").alias("_complaint"),
    )
    stacked = lines.unionByName(dealt(feedback, *feedback.columns), allowMissingColumns=True)
    sold = stacked.groupBy(*ORDER_KEY).agg(
        *[only_value(c).alias(c) for c in ("order_date", "_hhmmss")],
        F.count("_line").alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.count("_feedback").alias("feedback_rows"),
        F.avg("_rating").alias("avg_rating"),
        F.count_if("_complaint").alias("complaints"),
    )
    timings = dealt(om, *om.columns).distinct().select(
        *_order_key(),
        "order_type",
        "shift_id",
        *[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in ("prep_time", "wait_time")],
    )
    served = timings.groupBy(*ORDER_KEY).agg(
        *[only_value(c).alias(c) for c in ("order_type", "shift_id")],
        F.avg("prep_time").alias("prep_time"),
        F.avg("wait_time").alias("wait_time"),
    )
    periods = sm.groupBy("shift_id").agg(only_value("shift_time").alias("shift_time"))
    digits = F.lpad(F.col("_hhmmss").cast("string"), 6, "0")
    return join_dimension(sold.join(served, ORDER_KEY, "full"), periods, "shift_id", "left").select(
        F.when(F.col("_has_id"), F.col("_id")).alias("order_id"),
        "order_date",
        F.concat(F.substring(digits, 1, 2), F.lit(":"), F.substring(digits, 3, 2), F.lit(":"), F.substring(digits, 5, 2)).alias("order_time"),
        "order_type", "shift_id", "shift_time",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        "revenue", "prep_time", "wait_time",
        F.coalesce("feedback_rows", F.lit(0)).alias("feedback_rows"),
        "avg_rating",
        F.coalesce("complaints", F.lit(0)).alias("complaints"),
    )


def items_in_common_orders(od: DataFrame, mi: DataFrame) -> DataFrame:
    """Distinct orders per pair of item names, each pair once: item_a <= item_b, orders.

    The pair of a name with itself counts the orders holding it, and the pair of two NULLs all
    orders with a known item. An id on several menu rows takes its smallest name. An order
    contributes its distinct names, however many lines it has, and each task adds up
    its pairs before the shuffle, so no task grows with a popular item or a large order.
    """
    names = mi.where("menu_item_id IS NOT NULL").groupBy("menu_item_id").agg(F.min("item_name").alias("item_name"))
    named = od.select("order_id", "item_id").join(small_side(names), F.col("item_id") == names["menu_item_id"])
    baskets = named.groupBy("order_id").agg(F.array_sort(F.collect_set("item_name")).alias("items"))
    # A NULL in front stands for the order itself.
    firsts = baskets.select("items", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "items")).alias("place", "item_a"))
    others = F.when(F.col("place") == 0, F.array(F.lit(None).cast("string"))).otherwise(
        F.slice("items", F.greatest("place", F.lit(1)), F.size("items"))
    )
    return firsts.select("item_a", F.explode(others).alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))


def items_bought_together(common: DataFrame) -> DataFrame:
    """Pairs of items with the orders that hold both and their lift, from ``items_in_common_orders``.

    ``lift`` compares the common orders with those that chance alone would give: above 1 the
    items are ordered together more often. Reads ``common`` several times, so pass a stored table.
    """
    single = common.where("item_a = item_b")
    total = common.where("item_a IS NULL").select(F.col("orders").alias("_total"))
    return (
        common.where("item_a < item_b")
        .withColumnRenamed("orders", "orders_together")
        .join(small_side(single.select("item_a", F.col("orders").alias("orders_a"))), "item_a")
        .join(small_side(single.select("item_b", F.col("orders").alias("orders_b"))), "item_b")
        .withColumn("_total", total.scalar())
        .select(
            "item_a", "item_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def orders_in_progress(od: DataFrame, om: DataFrame) -> DataFrame:
    """Orders per date, the most that were open at once, and when that was first reached.

    An order opens at the earliest moment of its lines and stays open for its longest
    ``wait_time`` in minutes, its last moment excluded. Orders without a valid moment or a
    positive wait never open. One that runs past midnight counts on each date that it touches.

    Openings and closings are first added up per second, so the running total of a
    date reads at most 86,400 rows however many orders there are.
    """
    clock = F.split(parse_clock_12h("order_time"), ":")
    second = sum(F.element_at(clock, i + 1).cast("long") * unit for i, unit in enumerate((3600, 60, 1)))
    opened = od.groupBy("order_id").agg(F.min(F.unix_date(parse_us_date("order_date")).cast("long") * SECONDS_PER_DAY + second).alias("start"))
    waits = om.groupBy("order_id").agg((F.max("wait_time").cast("long") * 60).alias("seconds"))
    spans = (
        opened.where("start IS NOT NULL")
        .join(waits.where("seconds > 0"), "order_id")
        .select("start", (F.col("start") + F.col("seconds")).alias("end"))
        .withColumn("day", F.explode(F.sequence(F.expr(f"start div {SECONDS_PER_DAY}"), F.expr(f"(end - 1) div {SECONDS_PER_DAY}"))))
    )
    midnight = F.col("day") * SECONDS_PER_DAY
    opening = F.struct(F.greatest(F.col("start") - midnight, F.lit(0)).alias("second"), F.lit(1).alias("change"), F.lit(1).alias("order"))
    closing = F.struct((F.col("end") - midnight).alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("order"))
    moments = spans.select("day", F.inline(F.array(opening, closing))).where(F.col("second") < SECONDS_PER_DAY)
    per_second = moments.groupBy("day", "second").agg(F.sum("change").alias("change"), F.sum("order").alias("orders"))
    level = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    busiest = F.min(F.struct((-F.col("open")).alias("fewer"), "second"))
    per_day = per_second.withColumn("open", level).groupBy("day").agg(F.sum("orders").alias("orders"), busiest.alias("top"))
    at = F.col("top.second")
    return per_day.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("order_date"),
        "orders",
        (-F.col("top.fewer")).alias("most_open"),
        F.format_string("%02d:%02d:%02d", F.expr("top.second div 3600"), F.expr("top.second div 60") % 60, at % 60).alias("reached_at"),
    )


def complaint_streaks(cf: DataFrame, om: DataFrame, sm: DataFrame) -> DataFrame:
    """Runs of consecutive orders with a real complaint in each shift, longest ranked first.

    A shift's orders are those with feedback, by ascending id; an order timed in two shifts
    belongs to both. ``ranking`` counts the longer streaks of the shift, so ties share a rank.

    A streak is the complaints that follow the same number of orders without one. That number
    is a running total over ranges of order ids, so no task reads a whole shift. Ranks come from
    the number of streaks of each length.
    """
    served = join_dimension(om.select("order_id", "shift_id"), sm.select("shift_id"), "shift_id", "left_semi").distinct()
    judged = cf.groupBy("order_id").agg(F.max(real_text("complaint_type")).alias("complaint"))
    orders = served.join(judged, "order_id").withColumn("_calm", F.when(F.col("complaint"), 0).otherwise(1))
    counted = running_sum(orders, "order_id", "_calm", "_calm_before", default_buckets(om.sparkSession), within=["shift_id"])
    streaks = (
        counted.where("complaint")
        .groupBy("shift_id", "_calm_before")
        .agg(F.min("order_id").alias("first_order_id"), F.max("order_id").alias("last_order_id"), F.count(F.lit(1)).alias("orders"))
        .drop("_calm_before")
    )
    lengths = streaks.groupBy("shift_id", "orders").agg(F.count(F.lit(1)).alias("_streaks"))
    longer = Window.partitionBy("shift_id").orderBy(F.desc("orders")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = lengths.select("shift_id", "orders", (F.coalesce(F.sum("_streaks").over(longer), F.lit(0)) + 1).cast("int").alias("ranking"))
    return streaks.join(ranks, ["shift_id", "orders"]).select("shift_id", "first_order_id", "last_order_id", "orders", "ranking")


# Reference statements (DuckDB), over the tables as views.

ORDER_FACTS_SQL = f"""
WITH prices AS (SELECT menu_item_id, SUM(price) AS price FROM menu_items GROUP BY menu_item_id),
lines AS (
  SELECT order_id, COUNT(*) AS lines, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue,
         CASE WHEN COUNT(DISTINCT {US_DATE}) = 1 THEN MIN({US_DATE}) END AS order_date,
         CASE WHEN COUNT(DISTINCT {CLOCK_12H}) = 1 THEN MIN({CLOCK_12H}) END AS order_time
  FROM (SELECT DISTINCT * FROM order_details) LEFT JOIN prices ON item_id = menu_item_id GROUP BY order_id),
timings AS (
  SELECT order_id, AVG(prep_time) FILTER (WHERE prep_time >= 0) AS prep_time,
         AVG(wait_time) FILTER (WHERE wait_time >= 0) AS wait_time,
         CASE WHEN COUNT(DISTINCT order_type) = 1 THEN MIN(order_type) END AS order_type,
         CASE WHEN COUNT(DISTINCT shift_id) = 1 THEN MIN(shift_id) END AS shift_id
  FROM (SELECT DISTINCT * FROM operational_metrics) GROUP BY order_id),
feedback AS (
  SELECT order_id, COUNT(*) AS feedback_rows, AVG(ratings) FILTER (WHERE ratings BETWEEN 1 AND 5) AS avg_rating,
         COUNT(*) FILTER (WHERE {REAL_COMPLAINT}) AS complaints
  FROM customer_feedback cf GROUP BY order_id),
ids AS (SELECT order_id FROM lines UNION SELECT order_id FROM timings UNION SELECT order_id FROM feedback)
SELECT i.order_id, l.order_date, l.order_time, t.order_type, t.shift_id,
       (SELECT MIN(shift_time) FROM staffing_metrics sm WHERE sm.shift_id = t.shift_id) AS shift_time,
       COALESCE(l.lines, 0) AS lines, l.revenue, t.prep_time, t.wait_time,
       COALESCE(f.feedback_rows, 0) AS feedback_rows, f.avg_rating, COALESCE(f.complaints, 0) AS complaints
FROM ids i
LEFT JOIN lines l ON i.order_id IS NOT DISTINCT FROM l.order_id
LEFT JOIN timings t ON i.order_id IS NOT DISTINCT FROM t.order_id
LEFT JOIN feedback f ON i.order_id IS NOT DISTINCT FROM f.order_id
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH names AS (SELECT menu_item_id, MIN(item_name) AS item FROM menu_items GROUP BY menu_item_id),
held AS (SELECT DISTINCT order_id, item FROM order_details JOIN names ON item_id = menu_item_id),
single AS (SELECT item, COUNT(*) AS orders FROM held GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item GROUP BY a.item, b.item)
SELECT item_a, item_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN single a ON item_a = a.item JOIN single b ON item_b = b.item
"""

ORDERS_IN_PROGRESS_SQL = f"""
WITH opened AS (
  SELECT order_id, MIN(CAST({US_DATE} AS TIMESTAMP) + CAST({CLOCK_12H} AS INTERVAL)) AS t0
  FROM order_details GROUP BY order_id),
waits AS (SELECT order_id, MAX(wait_time) AS w FROM operational_metrics GROUP BY order_id),
spans AS (SELECT order_id, t0, t0 + to_minutes(w) AS t1 FROM opened JOIN waits USING (order_id) WHERE w > 0 AND t0 IS NOT NULL),
days AS (
  SELECT *, CAST(UNNEST(generate_series(CAST(t0 AS DATE), CAST(t1 - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans),
parts AS (
  SELECT day, GREATEST(t0, CAST(day AS TIMESTAMP)) AS t0, LEAST(t1, CAST(day + 1 AS TIMESTAMP)) AS t1 FROM days),
changes AS (SELECT day, t0 AS t, 1 AS d FROM parts UNION ALL SELECT day, t1, -1 FROM parts),
per_moment AS (SELECT day, t, SUM(d) AS d FROM changes GROUP BY day, t),
levels AS (SELECT day, t, SUM(d) OVER (PARTITION BY day ORDER BY t) AS open FROM per_moment),
tops AS (SELECT day, MAX(open) AS most FROM levels GROUP BY day)
SELECT l.day AS order_date, (SELECT COUNT(*) FROM parts p WHERE p.day = l.day) AS orders,
       CAST(most AS BIGINT) AS most_open, strftime(MIN(t), '%H:%M:%S') AS reached_at
FROM levels l JOIN tops ON l.day = tops.day AND open = most GROUP BY l.day, most
"""

COMPLAINT_STREAKS_SQL = f"""
WITH judged AS (
  SELECT order_id, BOOL_OR({REAL_COMPLAINT}) AS bad FROM customer_feedback cf GROUP BY order_id),
served AS (
  SELECT DISTINCT om.shift_id, om.order_id FROM operational_metrics om
  WHERE om.shift_id IN (SELECT shift_id FROM staffing_metrics)),
numbered AS (
  SELECT shift_id, order_id, bad, ROW_NUMBER() OVER (PARTITION BY shift_id ORDER BY order_id)
    - ROW_NUMBER() OVER (PARTITION BY shift_id, bad ORDER BY order_id) AS island
  FROM served JOIN judged USING (order_id)),
streaks AS (
  SELECT shift_id, MIN(order_id) AS first_order_id, MAX(order_id) AS last_order_id, COUNT(*) AS orders
  FROM numbered WHERE bad GROUP BY shift_id, island)
SELECT *, CAST(RANK() OVER (PARTITION BY shift_id ORDER BY orders DESC) AS INTEGER) AS ranking FROM streaks
"""
