"""Window analytics: ranks, running totals, moving averages and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_us_date
from opsight.functions.exact import half_up_decimal, half_up_long, mean_half_up, ratio_half_up
from opsight.operators.joins import real_text, small_side
from opsight.operators.ordered import default_buckets, key_cuts, running_sum, with_lags
from opsight.operators.ranking import keep_max, keep_ranks, rank_within
from opsight.plans.kpis import item_sales, mean_of_totals
from opsight.plans.links import feedback_totals, lines_with_timings, sales, timings_with_shifts
from opsight.plans.sql_fragments import FEEDBACK_SHIFTS_FROM, REAL_COMPLAINT, SALES_FROM, US_DATE

_INT = "decimal(38,0)"


def _buckets(df: DataFrame, buckets: int | None) -> int:
    return buckets or default_buckets(SparkSession.getActiveSession() or df.sparkSession)


def item_revenue_rank(mi: DataFrame, od: DataFrame) -> DataFrame:
    """Names ranked by revenue within their category (ties share a rank, NULL last)."""
    per_item = sales(od, mi).groupBy("category", "item_name").agg(
        F.count(F.lit(1)).alias("quantity"),
        F.sum("price").alias("_revenue"),
    )
    ranked = rank_within(per_item, ["category"], [F.col("_revenue").desc_nulls_last()], "revenue_rank")
    return ranked.select(
        "category",
        "item_name",
        "quantity",
        F.round("_revenue", 2).cast("decimal(20,2)").alias("total_revenue"),
        "revenue_rank",
    ).orderBy(F.asc_nulls_first("category"), "revenue_rank")


def period_ratings(sm: DataFrame, om: DataFrame, cf: DataFrame) -> DataFrame:
    """Mean rating per period over sm ⋈ om ⋈ cf."""
    return feedback_totals(cf, om, sm, ["shift_time"]).select("shift_time", mean_of_totals().alias("avg_ratings"))


def period_rating_rank(sm: DataFrame, om: DataFrame, cf: DataFrame) -> DataFrame:
    """Periods ranked by mean rating ascending (1 = worst), highest rank listed first."""
    ranked = rank_within(period_ratings(sm, om, cf), [], [F.col("avg_ratings").asc_nulls_first()], "avg_ratings_rank")
    return ranked.orderBy(F.desc("avg_ratings_rank"))


def best_rated_period(sm: DataFrame, om: DataFrame, cf: DataFrame) -> DataFrame:
    """The periods whose mean rating equals the best non-NULL mean."""
    return keep_max(period_ratings(sm, om, cf), "avg_ratings")


def running_revenue(mi: DataFrame, od: DataFrame, buckets: int | None = None) -> DataFrame:
    """Revenue per order and its running total in order-id order.

    The running total is computed per contiguous order-id bucket plus the sum
    of earlier buckets, so no single task holds every order.
    """
    per_order = sales(od, mi).groupBy("order_id").agg(F.sum("price").alias("total_revenue"))
    n = _buckets(per_order, buckets)
    cuts = key_cuts(od.select("order_id"), "order_id", n)
    totals = running_sum(per_order, "order_id", "total_revenue", "running_total", n, cuts)
    return totals.select(
        "order_id",
        F.round("total_revenue", 2).cast("decimal(20,2)").alias("total_revenue"),
        F.round("running_total", 2).cast("decimal(38,2)").alias("running_total"),
    )


def category_revenue_share(mi: DataFrame, od: DataFrame) -> DataFrame:
    """Revenue per category and its percent of the grand total, exact and rounded half up."""
    per_cat = sales(od, mi).groupBy("category").agg(F.sum("price").alias("category_revenue"))
    # One row per category: a small result, so the grand-total window is cheap.
    grand = F.sum("category_revenue").over(Window.partitionBy())
    cents = (F.col("category_revenue") * 100).cast(_INT)
    grand_cents = (grand * 100).cast(_INT)
    pct = ratio_half_up(cents * 100, grand_cents, 2)
    return per_cat.select("category", "category_revenue", pct.alias("revenue_pct"))


def second_best_seller(mi: DataFrame, od: DataFrame, n: int = 2) -> DataFrame:
    """Names at rank ``n`` by lines sold within their category."""
    per_item = sales(od, mi).groupBy("category", "item_name").agg(F.count(F.lit(1)).alias("total_orders"))
    ranked = rank_within(per_item, ["category"], [F.desc("total_orders")], "ranking")
    return keep_ranks(ranked, "ranking", equal=n)


def moving_average_wait(om: DataFrame, od: DataFrame, buckets: int | None = None) -> DataFrame:
    """Mean wait per order with lines, and a three-order moving mean over descending ids.

    Over om ⋈ od every timing row of an order is repeated once per line, which
    scales the order's wait sum and count alike, so the line-weighted mean is
    the mean of its timing rows. Orders are therefore reduced to (sum, count)
    first, and the moving mean is kept as an exact fraction until it is
    rounded half up.
    """
    # Distinct order ids first (map-side), so an order with very many lines
    # is one row by the time it reaches the semi join.
    with_lines = om.join(od.select("order_id").distinct(), "order_id", "left_semi")
    per_order = with_lines.groupBy("order_id").agg(
        F.sum("wait_time").alias("s"),
        F.count("wait_time").alias("c"),
    )
    n = _buckets(per_order, buckets)
    cuts = key_cuts(om.select("order_id"), "order_id", n)
    lagged = with_lags(per_order, "order_id", ["s", "c"], 2, True, n, cuts)

    terms = [("s", "c"), ("s_lag1", "c_lag1"), ("s_lag2", "c_lag2")]
    present = [F.col(c).isNotNull() & (F.col(c) > 0) for _, c in terms]
    k = sum(F.when(p, 1).otherwise(0) for p in present)

    def fraction_sum(mul, add, cast):
        nums = [cast(F.when(p, F.col(s)).otherwise(0)) for p, (s, _) in zip(present, terms)]
        dens = [cast(F.when(p, F.col(c)).otherwise(1)) for p, (_, c) in zip(present, terms)]
        numerator = add(
            add(mul(mul(nums[0], dens[1]), dens[2]), mul(mul(nums[1], dens[0]), dens[2])),
            mul(mul(nums[2], dens[0]), dens[1]),
        )
        denominator = mul(mul(mul(cast(k), dens[0]), dens[1]), dens[2])
        return numerator, denominator

    # Sum of up to three fractions s/c over a common denominator: on longs, and
    # on decimal(38,0) only for rows where a long product would overflow.
    fast = half_up_long(*fraction_sum(F.try_multiply, F.try_add, lambda c: c.cast("long")), 2)
    exact = half_up_decimal(*fraction_sum(lambda a, b: a * b, lambda a, b: a + b, lambda c: c.cast(_INT)), 2)
    return lagged.select(
        "order_id",
        F.try_divide(F.col("s").cast("double"), F.col("c")).alias("avg_wait_time"),
        F.when(k > 0, F.coalesce(fast, exact)).alias("moving_average_wait_time"),
    )


def item_sales_dense_rank(mi: DataFrame, od: DataFrame) -> DataFrame:
    """Dense rank of every item name by lines sold, most first.

    The ranked rows are item names, bounded by the menu, so one ordered window
    over them is cheap.
    """
    return rank_within(item_sales(od, mi), [], [F.desc("sales")], "ranks", dense=True)


def mean_wait_per_shift(om: DataFrame) -> DataFrame:
    """The mean wait of each shift code on the timings."""
    return om.where("shift_id IS NOT NULL").groupBy("shift_id").agg(F.avg("wait_time").alias("avg_wait_time"))


def orders_above_shift_average(om: DataFrame, shift_means: DataFrame) -> DataFrame:
    """Timing rows that waited longer than their shift's mean, shown with that mean.

    ``shift_means`` comes from ``mean_wait_per_shift``. It is read twice, so pass a stored table.
    Shift codes are few, so joining on them would crowd every timing row into a
    handful of shuffle partitions; the per-shift means are broadcast instead
    when their size is checked to be small.
    """
    return (
        om.join(small_side(shift_means), "shift_id")
        .where(F.col("wait_time") > F.col("avg_wait_time"))
        .select("order_id", "shift_id", "avg_wait_time")
    )


def shift_scorecard(sm: DataFrame, om: DataFrame, cf: DataFrame) -> DataFrame:
    """Per shift: volume, mean wait and rating against the overall means, with verdicts.

    Overall means cover all rated orders, also those of unknown shifts. Verdicts compare
    the unrounded means exactly, as integer cross products.

    Feedback is reduced to one row per order before the only large join. What remains is
    one row per shift code, over which the overall sums are a window.
    """
    rated = cf.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ratings").alias("_ratings"), F.count("ratings").alias("_rated")
    )
    per_code = (
        om.select("order_id", "wait_time", "shift_id")
        .join(rated, "order_id")
        .groupBy("shift_id")
        .agg(
            F.sum("_n").alias("total_orders"),
            F.sum(F.col("wait_time") * F.col("_n")).alias("w_s"),
            F.sum(F.when(F.col("wait_time").isNotNull(), F.col("_n")).otherwise(0)).alias("w_c"),
            F.sum("_ratings").alias("r_s"),
            F.sum("_rated").alias("r_c"),
        )
    )
    everything = Window.partitionBy()
    totals = {f"o{name}": F.sum(name).over(everything) for name in ("w_s", "w_c", "r_s", "r_c")}
    per_shift = per_code.withColumns(totals).join(small_side(sm.select("shift_id", "shift_time")), "shift_id")
    ow_s, ow_c, or_s, or_c = (F.col(name) for name in totals)

    def above(s, c, os, oc):
        return (F.col(s).cast(_INT) * oc.cast(_INT)) > (os.cast(_INT) * F.col(c).cast(_INT))

    slower = above("w_s", "w_c", ow_s, ow_c)
    better = above("r_s", "r_c", or_s, or_c)
    return per_shift.select(
        "shift_id",
        "shift_time",
        "total_orders",
        mean_half_up("w_s", "w_c", 2).alias("shift_avg_wait_time"),
        mean_half_up("r_s", "r_c", 2).alias("shift_avg_ratings"),
        mean_half_up(ow_s, ow_c, 0).alias("overall_avg_wait_time"),
        mean_half_up(or_s, or_c, 0).alias("overall_avg_rating"),
        F.when(slower, "Worse than overall").otherwise("Better than overall").alias("wait_time_performance"),
        F.when(better, "Better than overall").otherwise("Worse than overall").alias("rating_performance"),
    )


def with_cumulative_complaints(daily: DataFrame) -> DataFrame:
    """Add the running total of daily_complaints over dates, NULL date first.

    One row per date: the table is bounded by the calendar, so one ordered
    window over it is cheap.
    """
    running = F.sum("daily_complaints").over(Window.orderBy(F.asc_nulls_first("order_date")))
    return daily.withColumn("cumulative_complaints", running).orderBy(F.asc_nulls_first("order_date"))


def complaints_per_order(cf: DataFrame) -> DataFrame:
    """Real complaints per order_id (map-side combined before the shuffle)."""
    return cf.where(real_text("complaint_type")).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))


def cumulative_complaints(cf: DataFrame, od: DataFrame) -> DataFrame:
    """Daily and cumulative real complaints by order date, counted once per order line.

    Complaints are counted per order first (keyed by order, so partitioned as
    the join needs); each line then adds its order's count to its date.
    """
    lines = od.select("order_id", parse_us_date("order_date").alias("order_date"))
    daily = (
        complaints_per_order(cf)
        .join(lines, "order_id")
        .groupBy("order_date")
        .agg(F.sum("_n").cast("long").alias("daily_complaints"))
    )
    return with_cumulative_complaints(daily)


def order_dates(od: DataFrame) -> DataFrame:
    """Distinct (order_id, parsed order_date) pairs, de-duplicated map-side before the shuffle."""
    return od.select("order_id", parse_us_date("order_date").alias("order_date")).distinct()


def complaints_per_order_date(per_order: DataFrame, od: DataFrame) -> DataFrame:
    """Daily and cumulative complaints, from counts ``_n`` per order (an order may have several)."""
    daily = (
        per_order.join(order_dates(od), "order_id")
        .groupBy("order_date")
        .agg(F.sum("_n").cast("long").alias("daily_complaints"))
    )
    return with_cumulative_complaints(daily)


def complaint_trend(cf: DataFrame, od: DataFrame) -> DataFrame:
    """Daily and cumulative real complaints by order date, each complaint counted once per date."""
    return complaints_per_order_date(complaints_per_order(cf), od)


def wait_by_category(om: DataFrame, od: DataFrame, mi: DataFrame) -> DataFrame:
    """Mean wait per category over all matched lines, highest first (line-weighted)."""
    return (
        lines_with_timings(om, od, mi)
        .groupBy("category")
        .agg(F.avg("wait_time").alias("avg_wait_time"))
        .orderBy(F.desc("avg_wait_time"))
    )


def period_kpi_summary(om: DataFrame, sm: DataFrame, cf: DataFrame) -> DataFrame:
    """One row per period of the staffing table: orders, mean wait, feedback rows, complaint rate.

    Feedback is first reduced to (rows, real complaints) per order, then joined
    once to the shift-linked timings: every timing row then carries its order's
    feedback counts, so summing them gives the feedback rows of the full
    three-way join without materialising it.
    """
    feedback = cf.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(real_text("complaint_type")).alias("_real"),
    )
    per_period = (
        timings_with_shifts(om, sm)
        .select("order_id", "wait_time", "shift_time")
        .join(feedback, "order_id", "left")
        .groupBy("shift_time")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.avg("wait_time").alias("avg_wait_time"),
            F.sum("_rows").alias("feedback_rows"),
            F.sum("_real").alias("_real"),
        )
    )
    periods = sm.select("shift_time").distinct()
    rows = F.coalesce("feedback_rows", F.lit(0).cast("long"))
    return periods.join(per_period, "shift_time", "left").select(
        "shift_time",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        "avg_wait_time",
        rows.alias("feedback_rows"),
        F.when(rows > 0, F.col("_real") * 100.0 / rows).alias("complaint_percentage"),
    )


# Reference statements (DuckDB), over the tables as views.

ITEM_REVENUE_RANK_SQL = f"""
WITH s AS (
  SELECT mi.category, mi.item_name, COUNT(*) AS quantity, SUM(mi.price) AS revenue
  FROM {SALES_FROM} GROUP BY mi.category, mi.item_name)
SELECT category, item_name, quantity, CAST(ROUND(revenue, 2) AS DECIMAL(20,2)) AS total_revenue,
       CAST(RANK() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s ORDER BY category NULLS FIRST, revenue_rank
"""

_PERIOD_RATINGS = f"""
SELECT sm.shift_time, AVG(cf.ratings) AS avg_ratings FROM {FEEDBACK_SHIFTS_FROM} GROUP BY sm.shift_time
"""

PERIOD_RATING_RANK_SQL = f"""
WITH p AS ({_PERIOD_RATINGS})
SELECT shift_time, avg_ratings,
       CAST(RANK() OVER (ORDER BY avg_ratings ASC NULLS FIRST) AS INTEGER) AS avg_ratings_rank
FROM p ORDER BY avg_ratings_rank DESC
"""

BEST_RATED_PERIOD_SQL = f"""
WITH p AS ({_PERIOD_RATINGS})
SELECT shift_time, avg_ratings FROM p WHERE avg_ratings = (SELECT MAX(avg_ratings) FROM p)
"""

RUNNING_REVENUE_SQL = f"""
WITH o AS (SELECT od.order_id, SUM(mi.price) AS total_revenue FROM {SALES_FROM} GROUP BY od.order_id)
SELECT order_id, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(total_revenue) OVER (ORDER BY order_id ASC NULLS FIRST) AS DECIMAL(38,2)) AS running_total
FROM o
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (SELECT mi.category, SUM(mi.price) AS category_revenue FROM {SALES_FROM} GROUP BY mi.category),
t AS (SELECT category, category_revenue,
             CAST(category_revenue * 100 AS HUGEINT) AS num,
             CAST(SUM(category_revenue) OVER () * 100 AS HUGEINT) AS den
      FROM c)
SELECT category, CAST(category_revenue AS DECIMAL(20,2)) AS category_revenue,
       CASE WHEN den <> 0 THEN
         CAST(sign(num) * sign(den) * ((2 * abs(num) * 10000 + abs(den)) // (2 * abs(den))) AS DOUBLE) / 100
       END AS revenue_pct
FROM t
"""

SECOND_BEST_SELLER_SQL = f"""
WITH s AS (SELECT mi.category, mi.item_name, COUNT(*) AS total_orders FROM {SALES_FROM}
           GROUP BY mi.category, mi.item_name),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY category ORDER BY total_orders DESC) AS INTEGER) AS ranking
      FROM s)
SELECT * FROM r WHERE ranking = 2
"""

MOVING_AVERAGE_WAIT_SQL = """
WITH j AS (SELECT om.order_id, om.wait_time
           FROM operational_metrics om JOIN order_details od ON om.order_id = od.order_id),
a AS (SELECT order_id, AVG(wait_time) AS avg_wait_time,
             CAST(SUM(wait_time) AS HUGEINT) AS s, COUNT(wait_time) AS c
      FROM j GROUP BY order_id),
l AS (SELECT *, LAG(s, 1) OVER w AS s1, LAG(c, 1) OVER w AS c1, LAG(s, 2) OVER w AS s2, LAG(c, 2) OVER w AS c2
      FROM a WINDOW w AS (ORDER BY order_id DESC)),
t AS (SELECT order_id, avg_wait_time,
             CASE WHEN c > 0 THEN s ELSE 0 END AS n0, CASE WHEN c > 0 THEN c ELSE 1 END AS d0,
             CASE WHEN c1 > 0 THEN s1 ELSE 0 END AS n1, CASE WHEN c1 > 0 THEN c1 ELSE 1 END AS d1,
             CASE WHEN c2 > 0 THEN s2 ELSE 0 END AS n2, CASE WHEN c2 > 0 THEN c2 ELSE 1 END AS d2,
             (CASE WHEN c > 0 THEN 1 ELSE 0 END) + (CASE WHEN c1 > 0 THEN 1 ELSE 0 END)
               + (CASE WHEN c2 > 0 THEN 1 ELSE 0 END) AS k
      FROM l),
f AS (SELECT order_id, avg_wait_time,
             CAST(n0 * d1 * d2 + n1 * d0 * d2 + n2 * d0 * d1 AS HUGEINT) AS num,
             CAST(k * d0 * d1 * d2 AS HUGEINT) AS den
      FROM t)
SELECT order_id, avg_wait_time,
       CASE WHEN den > 0 THEN CAST(sign(num) * ((200 * abs(num) + den) // (2 * den)) AS DOUBLE) / 100 END
         AS moving_average_wait_time
FROM f
"""

ITEM_SALES_DENSE_RANK_SQL = f"""
WITH s AS (SELECT mi.item_name, COUNT(*) AS sales FROM {SALES_FROM} GROUP BY mi.item_name)
SELECT item_name, sales, CAST(DENSE_RANK() OVER (ORDER BY sales DESC) AS INTEGER) AS ranks FROM s
"""

ORDERS_ABOVE_SHIFT_AVERAGE_SQL = """
SELECT om.order_id, om.shift_id, a.avg_wait_time
FROM operational_metrics om
JOIN (SELECT shift_id, AVG(wait_time) AS avg_wait_time FROM operational_metrics
      WHERE shift_id IS NOT NULL GROUP BY shift_id) a ON om.shift_id = a.shift_id
WHERE om.wait_time > a.avg_wait_time
"""

SHIFT_SCORECARD_SQL = """
WITH j AS (
  SELECT sm.shift_id, sm.shift_time, om.wait_time, cf.ratings
  FROM staffing_metrics sm
  JOIN operational_metrics om ON sm.shift_id = om.shift_id
  JOIN customer_feedback cf ON om.order_id = cf.order_id),
o AS (
  SELECT AVG(om.wait_time) AS w, AVG(cf.ratings) AS r,
         CAST(SUM(om.wait_time) AS HUGEINT) AS ws, COUNT(om.wait_time) AS wc,
         CAST(SUM(cf.ratings) AS HUGEINT) AS rs, COUNT(cf.ratings) AS rc
  FROM operational_metrics om JOIN customer_feedback cf ON om.order_id = cf.order_id),
s AS (
  SELECT shift_id, shift_time, COUNT(*) AS total_orders,
         AVG(wait_time) AS w, AVG(ratings) AS r,
         CAST(SUM(wait_time) AS HUGEINT) AS ws, COUNT(wait_time) AS wc,
         CAST(SUM(ratings) AS HUGEINT) AS rs, COUNT(ratings) AS rc
  FROM j GROUP BY shift_id, shift_time)
SELECT s.shift_id, s.shift_time, s.total_orders,
  CASE WHEN s.wc > 0 THEN CAST(sign(s.ws) * ((200 * abs(s.ws) + s.wc) // (2 * s.wc)) AS DOUBLE) / 100 END
    AS shift_avg_wait_time,
  CASE WHEN s.rc > 0 THEN CAST(sign(s.rs) * ((200 * abs(s.rs) + s.rc) // (2 * s.rc)) AS DOUBLE) / 100 END
    AS shift_avg_ratings,
  CASE WHEN o.wc > 0 THEN CAST(sign(o.ws) * ((2 * abs(o.ws) + o.wc) // (2 * o.wc)) AS DOUBLE) END
    AS overall_avg_wait_time,
  CASE WHEN o.rc > 0 THEN CAST(sign(o.rs) * ((2 * abs(o.rs) + o.rc) // (2 * o.rc)) AS DOUBLE) END
    AS overall_avg_rating,
  CASE WHEN s.w > o.w THEN 'Worse than overall' ELSE 'Better than overall' END AS wait_time_performance,
  CASE WHEN s.r > o.r THEN 'Better than overall' ELSE 'Worse than overall' END AS rating_performance
FROM s CROSS JOIN o
"""

CUMULATIVE_COMPLAINTS_SQL = f"""
WITH lines AS (SELECT order_id, {US_DATE} AS order_date FROM order_details),
d AS (SELECT l.order_date, COUNT(*) AS daily_complaints
      FROM customer_feedback cf JOIN lines l ON cf.order_id = l.order_id
      WHERE {REAL_COMPLAINT} GROUP BY l.order_date)
SELECT order_date, daily_complaints,
       CAST(SUM(daily_complaints) OVER (ORDER BY order_date ASC NULLS FIRST) AS BIGINT) AS cumulative_complaints
FROM d ORDER BY order_date ASC NULLS FIRST
"""

COMPLAINT_TREND_SQL = f"""
WITH pairs AS (SELECT DISTINCT order_id, {US_DATE} AS order_date FROM order_details),
d AS (SELECT p.order_date, COUNT(*) AS daily_complaints
      FROM customer_feedback cf JOIN pairs p ON cf.order_id = p.order_id
      WHERE {REAL_COMPLAINT} GROUP BY p.order_date)
SELECT order_date, daily_complaints,
       CAST(SUM(daily_complaints) OVER (ORDER BY order_date ASC NULLS FIRST) AS BIGINT) AS cumulative_complaints
FROM d ORDER BY order_date ASC NULLS FIRST
"""

WAIT_BY_CATEGORY_SQL = """
SELECT mi.category, AVG(om.wait_time) AS avg_wait_time
FROM operational_metrics om
JOIN order_details od ON om.order_id = od.order_id
JOIN menu_items mi ON od.item_id = mi.menu_item_id
GROUP BY mi.category ORDER BY avg_wait_time DESC
"""

PERIOD_KPI_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT shift_time FROM staffing_metrics),
t AS (SELECT sm.shift_time, COUNT(DISTINCT om.order_id) AS orders, AVG(om.wait_time) AS avg_wait_time
      FROM operational_metrics om JOIN staffing_metrics sm ON om.shift_id = sm.shift_id
      GROUP BY sm.shift_time),
f AS (SELECT sm.shift_time, COUNT(*) AS feedback_rows,
             CAST(COUNT(*) FILTER (WHERE {REAL_COMPLAINT}) AS DOUBLE) * 100 / COUNT(*) AS complaint_percentage
      FROM {FEEDBACK_SHIFTS_FROM} GROUP BY sm.shift_time)
SELECT p.shift_time, COALESCE(t.orders, 0) AS orders, t.avg_wait_time,
       COALESCE(f.feedback_rows, 0) AS feedback_rows, f.complaint_percentage
FROM p LEFT JOIN t ON p.shift_time = t.shift_time LEFT JOIN f ON p.shift_time = f.shift_time
"""
