"""SQL text shared by the reference statements (DuckDB dialect).

The reference statements restate each analysis in plain SQL over the tables
registered as views under their own names; the tests run them in DuckDB and
compare with the Spark results.
"""

# Joined sales: one row per order line and matching menu row.
SALES_FROM = "order_details od JOIN menu_items mi ON od.item_id = mi.menu_item_id"

# Feedback rows linked to a shift through the order's timing row.
FEEDBACK_SHIFTS_FROM = (
    "customer_feedback cf JOIN operational_metrics om ON cf.order_id = om.order_id "
    "JOIN staffing_metrics sm ON om.shift_id = sm.shift_id"
)

# A real complaint: neither NULL nor the empty string.
REAL_COMPLAINT = "(cf.complaint_type IS NOT NULL AND cf.complaint_type <> '')"

# Raw M/D/YY text to a date (years 70-99 are 19YY, 00-69 are 20YY); anything else is NULL.
US_DATE = """CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d',
    TRY_CAST(split_part(order_date, '/', 3) AS INTEGER)
      + CASE WHEN TRY_CAST(split_part(order_date, '/', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END,
    TRY_CAST(split_part(order_date, '/', 1) AS INTEGER),
    TRY_CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE) END"""

# Raw h:mm:ss AM|PM text to 24-hour HH:mm:ss text; anything else is NULL.
CLOCK_12H = """CASE WHEN regexp_full_match(order_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] (AM|PM)')
      AND TRY_CAST(split_part(order_time, ':', 1) AS INTEGER) BETWEEN 1 AND 12
    THEN printf('%02d:%s:%s',
      TRY_CAST(split_part(order_time, ':', 1) AS INTEGER) % 12
        + CASE WHEN suffix(order_time, 'PM') THEN 12 ELSE 0 END,
      split_part(order_time, ':', 2),
      left(split_part(order_time, ':', 3), 2)) END"""
