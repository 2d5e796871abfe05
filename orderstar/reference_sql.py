"""Reference SQL for DuckDB over the landed tables (registered as views named
order_docs, order_pages, processed_ledger, sync_tracker and resync_requests).

Each constant restates what one job returns, written independently of the
Spark code with DuckDB's JSON functions, so tests can compare the two. Window
metrics are written as inequality self-joins to check the frames rather than
repeat them. Timestamps are compared in UTC.
"""

from __future__ import annotations

# Landed rows with their verdict, good documents, latest versions, orders.
_BASE = r"""
landed AS (
  SELECT order_id, restaurant_id, fetched_at, body,
         CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS j
  FROM order_docs
),
checked AS (
  SELECT *, json_extract(j, '$.Data') AS d,
         TRY_CAST(json_extract_string(j, '$.ErrorCode') AS DOUBLE) AS error_code
  FROM landed
),
verdict AS (
  SELECT *,
    CASE
      WHEN body IS NULL THEN 'no_body'
      WHEN j IS NULL THEN 'bad_json'
      WHEN error_code IS NULL OR error_code <> 0 THEN 'error_code'
      WHEN json_type(j, '$.Data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
      WHEN json_extract_string(d, '$.ID') IS NULL OR json_extract_string(d, '$.Restaurant.ID') IS NULL
        OR json_extract_string(d, '$.Customer.ID') IS NULL OR json_extract_string(d, '$.OrderMethod') IS NULL
        OR json_extract_string(d, '$.SubTotal') IS NULL OR json_extract_string(d, '$.Total') IS NULL
        OR json_extract_string(d, '$.CreationDate') IS NULL
        OR coalesce(json_type(d, '$.Payments'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN NOT regexp_matches(json_extract_string(d, '$.CreationDate'), '^/Date\(-?[0-9]+\)/$') THEN 'bad_creation_date'
      WHEN TRY_CAST(json_extract_string(d, '$.OrderMethod') AS INTEGER) = 1
        AND json_extract_string(d, '$.CustomerAddress.ID') IS NULL THEN 'no_address'
    END AS reason
  FROM checked
),
good AS (
  SELECT *, CAST(json_extract_string(d, '$.ID') AS BIGINT) AS id,
         epoch_ms(CAST(regexp_extract(json_extract_string(d, '$.CreationDate'), '^/Date\((-?[0-9]+)\)/$', 1) AS BIGINT)) AS creation_date
  FROM verdict WHERE reason IS NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, body DESC) AS rn FROM good
  ) WHERE rn = 1
),
orders AS (
  SELECT id,
    CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS restaurant_id,
    CAST(json_extract_string(d, '$.Customer.ID') AS BIGINT) AS customer_id,
    CASE WHEN CAST(json_extract_string(d, '$.OrderMethod') AS INTEGER) = 1
         THEN CAST(json_extract_string(d, '$.CustomerAddress.ID') AS BIGINT) END AS customer_address_id,
    CAST(json_extract_string(d, '$.DeliveryType') AS INTEGER) AS delivery_type,
    CAST(json_extract_string(d, '$.OrderMethod') AS INTEGER) AS order_method,
    CAST(json_extract_string(d, '$.SubTotal') AS DECIMAL(18,2)) AS sub_total,
    CAST(json_extract_string(d, '$.DeliveryFee') AS DECIMAL(18,2)) AS delivery_fee,
    CAST(json_extract_string(d, '$.ServiceCharge') AS DECIMAL(18,2)) AS service_charge,
    CAST(json_extract_string(d, '$.Total') AS DECIMAL(18,2)) AS total,
    CAST(json_extract_string(d, '$.Status') AS INTEGER) AS status,
    creation_date,
    CAST(json_extract_string(d, '$.PaymentStatus') AS INTEGER) AS payment_status,
    CAST(json_extract_string(d, '$.NumberOfOrders') AS INTEGER) AS number_of_orders,
    json_extract_string(d, '$.Phone') AS phone,
    CASE WHEN regexp_matches(json_extract_string(d, '$.OrderDate'), '^/Date\(-?[0-9]+\)/$')
         THEN epoch_ms(CAST(regexp_extract(json_extract_string(d, '$.OrderDate'), '^/Date\((-?[0-9]+)\)/$', 1) AS BIGINT)) END AS order_date,
    CAST(json_extract_string(d, '$.Promotion.ID') AS BIGINT) AS promotion_id,
    coalesce(CAST(json_extract_string(d, '$.LineItemDiscount') AS DECIMAL(18,2)), 0) AS line_item_discount,
    coalesce(CAST(json_extract_string(d, '$.Discount') AS DECIMAL(18,2)), 0) AS discount,
    CAST(json_extract_string(d, '$.DeliveryOptionType') AS INTEGER) AS delivery_option_type,
    coalesce(CAST(json_extract_string(d, '$.Tip') AS DECIMAL(18,2)), 0) AS tip,
    coalesce(CAST(json_extract_string(d, '$.UsedPoints') AS INTEGER), 0) AS used_points,
    coalesce(CAST(json_extract_string(d, '$.TotalPaid') AS DECIMAL(18,2)), 0) AS total_paid,
    coalesce(CAST(json_extract_string(d, '$.TotalBalance') AS DECIMAL(18,2)), 0) AS total_balance,
    CAST(json_extract_string(d, '$.ReviewRating') AS INTEGER) AS review_rating,
    json_extract_string(d, '$.ReviewMessage') AS review_message
  FROM latest
),
payments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT CAST(json_extract_string(p.v, '$.ID') AS BIGINT) AS id,
      CAST(json_extract_string(p.v, '$.OrderID') AS BIGINT) AS order_id,
      CAST(json_extract_string(p.v, '$.PaymentMethodID') AS BIGINT) AS payment_method_id,
      CAST(json_extract_string(p.v, '$.PaymentMethodType') AS INTEGER) AS payment_method_type,
      CAST(json_extract_string(p.v, '$.ExtraCharge') AS DECIMAL(18,2)) AS extra_charge,
      CAST(json_extract_string(p.v, '$.SubTotal') AS DECIMAL(18,2)) AS sub_total,
      coalesce(CAST(json_extract_string(p.v, '$.Discount') AS DECIMAL(18,2)), 0) AS discount,
      coalesce(CAST(json_extract_string(p.v, '$.Tax') AS DECIMAL(18,2)), 0) AS tax,
      CAST(json_extract_string(p.v, '$.Amount') AS DECIMAL(18,2)) AS amount,
      CAST(json_extract_string(p.v, '$.Status') AS INTEGER) AS status,
      coalesce(CAST(json_extract_string(p.v, '$.Tip') AS DECIMAL(18,2)), 0) AS tip,
      json_extract_string(p.v, '$.PaymentMethodName') AS payment_method_name,
      CAST(json_extract_string(l.d, '$.Restaurant.ID') AS BIGINT) AS restaurant_id,
      row_number() OVER (PARTITION BY CAST(json_extract_string(p.v, '$.ID') AS BIGINT)
                         ORDER BY l.creation_date DESC, l.id DESC) AS rn
    FROM latest l, unnest(CAST(json_extract(l.d, '$.Payments') AS JSON[])) AS p(v)
  ) WHERE rn = 1 AND id IS NOT NULL
)
"""


def _with(select: str) -> str:
    return "WITH " + _BASE.strip() + "\n" + select


ORDERS_TABLE_SQL = _with("SELECT * FROM orders")

QUARANTINE_SQL = _with(
    "SELECT order_id, restaurant_id, fetched_at, reason, body FROM verdict WHERE reason IS NOT NULL"
)

PAYMENTS_TABLE_SQL = _with("SELECT * FROM payments")

RESTAURANTS_TABLE_SQL = _with(r"""
SELECT id, name, menuid FROM (
  SELECT CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS id,
         json_extract_string(d, '$.Restaurant.Name') AS name,
         CAST(json_extract_string(d, '$.Restaurant.MenuID') AS BIGINT) AS menuid,
         row_number() OVER (PARTITION BY CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT)
                            ORDER BY creation_date DESC, id DESC) AS rn
  FROM latest) WHERE rn = 1
""")

PROMOTIONS_EXTERNAL_ID_SQL = _with(r"""
SELECT id, external_id FROM (
  SELECT CAST(json_extract_string(d, '$.Promotion.ID') AS BIGINT) AS id,
    coalesce(CASE
      WHEN json_type(d, '$.Promotion.ExternalID') = 'VARCHAR' THEN
        CASE WHEN regexp_matches(json_extract_string(d, '$.Promotion.ExternalID'), '^[0-9]+$')
             THEN TRY_CAST(json_extract_string(d, '$.Promotion.ExternalID') AS BIGINT) END
      WHEN json_type(d, '$.Promotion.ExternalID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
        CAST(trunc(CAST(json_extract_string(d, '$.Promotion.ExternalID') AS DOUBLE)) AS BIGINT)
    END, 0) AS external_id,
    row_number() OVER (PARTITION BY CAST(json_extract_string(d, '$.Promotion.ID') AS BIGINT)
                       ORDER BY creation_date DESC, id DESC) AS rn
  FROM latest WHERE json_extract_string(d, '$.Promotion.ID') IS NOT NULL) WHERE rn = 1
""")

RESTAURANT_DAILY_SALES_SQL = _with(r"""
, per_hour AS (
  SELECT restaurant_id, CAST(creation_date AS DATE) AS day, hour(creation_date) AS h, count(*) AS n
  FROM orders GROUP BY ALL
), peak AS (
  SELECT restaurant_id, day, arg_min(h, (-n, h)) AS peak_hour, max(n) AS peak_hour_orders FROM per_hour GROUP BY ALL
)
SELECT o.restaurant_id, CAST(o.creation_date AS DATE) AS day, count(*) AS total_orders,
       CAST(sum(o.total) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(o.total) AS DOUBLE) / count(*) AS avg_order_value,
       any_value(p.peak_hour) AS peak_hour, any_value(p.peak_hour_orders) AS peak_hour_orders
FROM orders o JOIN peak p ON p.restaurant_id = o.restaurant_id AND p.day = CAST(o.creation_date AS DATE)
GROUP BY o.restaurant_id, CAST(o.creation_date AS DATE)
""")

FACT_CUSTOMER_METRICS_SQL = _with(r"""
, daily AS (
  SELECT customer_id, CAST(creation_date AS DATE) AS day, count(*) AS daily_orders,
         sum(total) AS daily_spend, sum(used_points) AS points_used
  FROM orders GROUP BY ALL
), prior AS (
  SELECT o.id, count(e.id) AS n, coalesce(sum(e.total), 0) AS spend,
         min(e.creation_date) AS first_at, max(e.creation_date) AS last_at
  FROM orders o LEFT JOIN orders e ON e.customer_id = o.customer_id AND e.creation_date < o.creation_date
  GROUP BY o.id
)
SELECT o.id AS metric_key, o.id AS order_id, o.customer_id AS customer_key,
  CAST(strftime(CAST(o.creation_date AS DATE), '%Y%m%d') AS BIGINT) * 100 AS datetime_key,
  CAST(d.daily_orders AS INTEGER) AS daily_orders, CAST(d.daily_spend AS DECIMAL(18,2)) AS daily_spend,
  CAST(d.points_used AS INTEGER) AS points_used,
  CAST(p.n + 1 AS INTEGER) AS running_order_count,
  CAST(o.total + p.spend AS DECIMAL(18,2)) AS running_total_spend,
  CAST(((CAST((o.total + p.spend) * 100 AS BIGINT) * 2 + (p.n + 1)) // (2 * (p.n + 1))) / 100.0 AS DECIMAL(18,2)) AS running_avg_order_value,
  CAST(CASE WHEN p.n > 0 THEN ceil((epoch_us(o.creation_date) - epoch_us(p.last_at)) / 86400000000.0) ELSE 0 END AS INTEGER) AS days_since_last_order,
  CASE WHEN p.n > 0 THEN CAST(format('{:.2f}', floor((epoch_us(o.creation_date) - epoch_us(p.first_at)) / 86400000000.0) / p.n) AS DOUBLE) ELSE 0.0 END AS order_frequency_days,
  o.restaurant_id AS restaurant_key
FROM orders o JOIN prior p ON p.id = o.id
JOIN daily d ON d.customer_id = o.customer_id AND d.day = CAST(o.creation_date AS DATE)
""")

UNPROCESSED_ORDERS_SQL = _with(r"""
SELECT o.id AS order_id, t.fact_type
FROM orders o, (VALUES ('customer_metrics'), ('restaurant_metrics')) t(fact_type)
WHERE NOT EXISTS (SELECT 1 FROM processed_ledger l WHERE l.order_id = o.id AND l.fact_type = t.fact_type)
""")

DIRTY_RESTAURANT_DAYS_SQL = _with(r"""
SELECT restaurant_id, CAST(creation_date AS DATE) AS day, count(*) AS orders,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM processed_ledger l
                   WHERE l.order_id = o.id AND l.fact_type = 'restaurant_metrics')) AS unprocessed_orders
FROM orders o GROUP BY ALL HAVING unprocessed_orders > 0
""")

CHECKPOINT_BACKLOG_SQL = _with(r"""
SELECT t.restaurant_id,
  count(o.id) AS backlog_orders, min(o.creation_date) AS oldest_pending
FROM sync_tracker t LEFT JOIN orders o ON o.restaurant_id = t.restaurant_id
  AND (o.creation_date > t.last_order_date OR (o.creation_date = t.last_order_date AND o.id > t.last_order_id))
GROUP BY t.restaurant_id
""")

DUPLICATE_LANDINGS_SQL = _with(r"""
SELECT order_id, count(*) AS landed_rows, count(DISTINCT body) AS distinct_bodies,
       count(*) FILTER (WHERE reason IS NULL) AS good_documents
FROM verdict GROUP BY order_id HAVING count(*) >= 2
""")

LEDGER_DUPLICATES_SQL = """
SELECT order_id, fact_type, count(*) AS entries, min(processed_date) AS first_processed,
       max(processed_date) AS last_processed
FROM processed_ledger GROUP BY ALL HAVING count(*) >= 2
"""

IN_WEEKLY_WINDOW_SQL = """
SELECT order_id, fetched_at,
  (epoch_us(fetched_at) - epoch_us(date_trunc('day', fetched_at))) BETWEEN 3600000000 AND 79200000000 AS in_window
FROM order_docs
"""

FORMAT_ORDER_DATES_SQL = _with("SELECT id AS order_id, strftime(creation_date, '%Y-%m-%d %H:%M:%S') AS creation_text FROM orders")

PAYMENT_RECONCILIATION_SQL = _with(r"""
SELECT o.id AS order_id, o.total, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(o.total - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS difference
FROM orders o LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM payments GROUP BY ALL) p ON p.order_id = o.id
WHERE coalesce(p.paid, 0) <> o.total
""")

LATE_ARRIVALS_SQL = _with(r"""
SELECT o.restaurant_id, CAST(o.creation_date AS DATE) AS day, count(*) AS late_orders,
       max((epoch_us(a.arrived) - epoch_us(o.creation_date)) / 3600000000.0) AS max_delay_hours
FROM orders o JOIN (SELECT id, min(fetched_at) AS arrived FROM good GROUP BY id) a ON a.id = o.id
WHERE epoch_us(a.arrived) - epoch_us(o.creation_date) > 86400000000
GROUP BY ALL
""")

NEW_ORDERS_SQL = _with(r"""
SELECT g.id AS order_id, any_value(o.restaurant_id) AS restaurant_id, min(g.fetched_at) AS first_fetched_at
FROM good g JOIN orders o ON o.id = g.id
WHERE g.fetched_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
  AND g.id NOT IN (SELECT id FROM good WHERE fetched_at < TIMESTAMPTZ '2024-12-01 00:00:00+00')
GROUP BY g.id
""")

INIT_CHECKPOINTS_SQL = _with(r"""
SELECT coalesce(t.restaurant_id, r.restaurant_id) AS restaurant_id,
  coalesce(t.last_order_id, 0) AS last_order_id,
  coalesce(t.last_order_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS last_order_date,
  t.restaurant_id IS NULL AS first_load
FROM sync_tracker t FULL JOIN (SELECT DISTINCT restaurant_id FROM orders) r ON r.restaurant_id = t.restaurant_id
""")

REFERENCE_SQL = {
    "load_order_entities": ORDERS_TABLE_SQL,
    "quarantine_documents": QUARANTINE_SQL,
    "payments_table": PAYMENTS_TABLE_SQL,
    "restaurants_table": RESTAURANTS_TABLE_SQL,
    "restaurant_daily_sales": RESTAURANT_DAILY_SALES_SQL,
    "fact_customer_metrics": FACT_CUSTOMER_METRICS_SQL,
    "unprocessed_orders": UNPROCESSED_ORDERS_SQL,
    "dirty_restaurant_days": DIRTY_RESTAURANT_DAYS_SQL,
    "checkpoint_backlog": CHECKPOINT_BACKLOG_SQL,
    "duplicate_landings": DUPLICATE_LANDINGS_SQL,
    "ledger_duplicates": LEDGER_DUPLICATES_SQL,
    "in_weekly_window": IN_WEEKLY_WINDOW_SQL,
    "format_order_dates": FORMAT_ORDER_DATES_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "new_orders": NEW_ORDERS_SQL,
    "init_checkpoints": INIT_CHECKPOINTS_SQL,
}

# List-page summaries of bodies that parse, with parsed dates.
_PAGES = r"""
, pages_parsed AS (
  SELECT crawl_id, restaurant_id, page_index, fetched_at,
         CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS j
  FROM order_pages
), summary_raw AS (
  SELECT p.crawl_id, p.restaurant_id, p.page_index, p.fetched_at,
         CAST(json_extract_string(s.v, '$.ID') AS BIGINT) AS order_id,
         json_extract_string(s.v, '$.CreationDate') AS raw
  FROM pages_parsed p,
       unnest(CASE WHEN json_type(p.j, '$.Data') = 'ARRAY' THEN CAST(json_extract(p.j, '$.Data') AS JSON[]) END) AS s(v)
), summaries AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^/Date\(-?[0-9]+\)/$')
                 THEN epoch_ms(CAST(regexp_extract(raw, '^/Date\((-?[0-9]+)\)/$', 1) AS BIGINT)) END AS creation_date
  FROM summary_raw
), after_checkpoint AS (
  SELECT restaurant_id, order_id, creation_date FROM (
    SELECT s.restaurant_id, s.order_id, s.creation_date,
           row_number() OVER (PARTITION BY s.restaurant_id, s.order_id ORDER BY s.fetched_at DESC, s.creation_date DESC) AS rn
    FROM summaries s LEFT JOIN sync_tracker t ON t.restaurant_id = s.restaurant_id
    WHERE s.creation_date IS NOT NULL AND s.order_id IS NOT NULL AND s.creation_date >= TIMESTAMP '2020-01-01'
      AND (t.restaurant_id IS NULL OR s.creation_date > t.last_order_date
           OR (s.creation_date = t.last_order_date AND s.order_id > t.last_order_id))
  ) WHERE rn = 1
)
"""


def _with_pages(select: str) -> str:
    return "WITH " + _BASE.strip() + _PAGES + "\n" + select


ORDERS_AFTER_CHECKPOINT_SQL = _with_pages("SELECT * FROM after_checkpoint")

UNFETCHED_ORDERS_SQL = _with_pages(r"""
SELECT l.restaurant_id, l.order_id, (SELECT count(*) FROM order_docs o WHERE o.order_id = l.order_id) AS attempts
FROM (SELECT DISTINCT restaurant_id, order_id FROM summaries WHERE order_id IS NOT NULL) l
WHERE l.order_id NOT IN (SELECT id FROM good)
""")

SYNC_STATS_SQL = _with_pages(r"""
, r AS (SELECT DISTINCT restaurant_id FROM order_pages)
SELECT r.restaurant_id,
  (SELECT count(*) FROM (SELECT DISTINCT crawl_id, page_index FROM pages_parsed p
     WHERE p.restaurant_id = r.restaurant_id AND json_array_length(json_extract(p.j, '$.Data')) > 0)) AS pages,
  (SELECT count(DISTINCT order_id) FROM summaries s WHERE s.restaurant_id = r.restaurant_id) AS orders_seen,
  (SELECT count(*) FROM after_checkpoint a WHERE a.restaurant_id = r.restaurant_id) AS new_orders,
  (SELECT count(DISTINCT order_id) FROM summaries s WHERE s.restaurant_id = r.restaurant_id)
    - (SELECT count(*) FROM after_checkpoint a WHERE a.restaurant_id = r.restaurant_id) AS skipped_orders,
  (SELECT count(DISTINCT s.order_id) FROM summaries s WHERE s.restaurant_id = r.restaurant_id
     AND s.order_id IN (SELECT order_id FROM order_docs) AND s.order_id NOT IN (SELECT id FROM good)) AS errors,
  (SELECT max(creation_date) FROM summaries s WHERE s.restaurant_id = r.restaurant_id) AS newest_order_date
FROM r
""")

PAGE_DETAIL_MISMATCH_SQL = _with_pages(r"""
SELECT l.restaurant_id, l.order_id, l.creation_date AS listed_date, o.creation_date AS detail_date FROM (
  SELECT * FROM (SELECT restaurant_id, order_id, creation_date,
     row_number() OVER (PARTITION BY restaurant_id, order_id ORDER BY fetched_at DESC, creation_date DESC) AS rn
   FROM summaries WHERE creation_date IS NOT NULL AND order_id IS NOT NULL) WHERE rn = 1) l
JOIN orders o ON o.id = l.order_id
WHERE l.creation_date <> o.creation_date
""")

BOOTSTRAP_CHECKPOINTS_SQL = _with(r"""
SELECT o.restaurant_id, json_extract_string(l.d, '$.Restaurant.Name') AS restaurant_name,
  o.id AS last_order_id, o.creation_date AS last_order_date, TIMESTAMP '2025-01-03 00:00:00' AS last_sync_date,
  CAST(c.n AS INTEGER) AS total_orders_synced
FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY creation_date DESC, id DESC) AS rn FROM orders) o
JOIN latest l ON l.id = o.id
JOIN (SELECT restaurant_id, count(DISTINCT id) AS n FROM orders GROUP BY ALL) c ON c.restaurant_id = o.restaurant_id
WHERE o.rn = 1
""")

SEEK_CHECKPOINTS_SQL = _with(r"""
, f AS (
  SELECT * FROM (SELECT restaurant_id, id, creation_date,
    row_number() OVER (PARTITION BY restaurant_id ORDER BY creation_date, id) AS rn
    FROM orders WHERE creation_date >= TIMESTAMP '2024-01-01') WHERE rn = 1
)
SELECT t.restaurant_id, t.restaurant_name,
  CASE WHEN f.id IS NULL THEN t.last_order_id ELSE f.id END AS last_order_id,
  CASE WHEN f.id IS NULL THEN t.last_order_date ELSE f.creation_date END AS last_order_date,
  t.last_sync_date,
  CASE WHEN f.id IS NULL THEN t.total_orders_synced
       ELSE CAST((SELECT count(*) FROM orders o WHERE o.restaurant_id = t.restaurant_id AND o.id <= f.id) AS INTEGER) END
    AS total_orders_synced,
  f.id IS NOT NULL AS matched
FROM sync_tracker t LEFT JOIN f ON f.restaurant_id = t.restaurant_id
""")

RESYNC_RESTAURANTS_SQL = _with(r"""
, last_req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY requested_at DESC, request_id DESC) AS rn
                 FROM resync_requests) WHERE rn = 1
), tgt AS (
  SELECT restaurant_id, requested_at,
    CASE WHEN days_back IS NOT NULL AND days_back <> 0 THEN requested_at - to_days(days_back)
         WHEN from_date IS NOT NULL THEN CAST(from_date AS TIMESTAMPTZ) END AS target
  FROM last_req
), hit AS (
  SELECT g.restaurant_id, g.requested_at,
    (SELECT max((o.creation_date, o.id)) FROM orders o WHERE o.restaurant_id = g.restaurant_id
       AND g.target IS NOT NULL AND o.creation_date < g.target) AS b
  FROM tgt g
)
SELECT t.restaurant_id, t.restaurant_name,
  CASE WHEN h.restaurant_id IS NULL THEN t.last_order_id ELSE coalesce(h.b[2], 0) END AS last_order_id,
  CASE WHEN h.restaurant_id IS NULL THEN t.last_order_date
       ELSE coalesce(CAST(h.b[1] AS TIMESTAMPTZ), TIMESTAMPTZ '1900-01-01 00:00:00+00') END AS last_order_date,
  CASE WHEN h.restaurant_id IS NULL THEN t.last_sync_date ELSE h.requested_at END AS last_sync_date,
  t.total_orders_synced
FROM sync_tracker t LEFT JOIN hit h ON h.restaurant_id = t.restaurant_id
""")

MARK_PROCESSED_SQL = _with(r"""
SELECT order_id, fact_type, min(processed_date) AS processed_date FROM processed_ledger GROUP BY ALL
UNION ALL
SELECT o.id, t.fact_type, TIMESTAMPTZ '2025-01-03 00:00:00+00'
FROM orders o, (VALUES ('customer_metrics'), ('restaurant_metrics')) t(fact_type)
WHERE NOT EXISTS (SELECT 1 FROM processed_ledger l WHERE l.order_id = o.id AND l.fact_type = t.fact_type)
""")

RESET_PROCESSED_SQL = _with(r"""
SELECT l.* FROM processed_ledger l
WHERE l.order_id NOT IN (
  SELECT o.id FROM orders o JOIN resync_requests r ON r.restaurant_id = o.restaurant_id
  WHERE r.full_resync OR (coalesce(r.days_back, 0) = 0 AND r.from_date IS NULL))
""")

PRE_FLOOR_ORDERS_SQL = _with(r"""
SELECT id AS order_id, CASE WHEN cd IS NULL THEN 'undated' ELSE 'before_floor' END AS reason, cd AS creation_date
FROM (
  SELECT CAST(json_extract_string(d, '$.ID') AS BIGINT) AS id,
    CASE WHEN regexp_matches(json_extract_string(d, '$.CreationDate'), '^/Date\(-?[0-9]+\)/$')
         THEN epoch_ms(CAST(regexp_extract(json_extract_string(d, '$.CreationDate'), '^/Date\((-?[0-9]+)\)/$', 1) AS BIGINT)) END AS cd,
    row_number() OVER (PARTITION BY CAST(json_extract_string(d, '$.ID') AS BIGINT) ORDER BY fetched_at DESC, body DESC) AS rn
  FROM verdict
  WHERE j IS NOT NULL AND error_code = 0 AND json_type(j, '$.Data') = 'OBJECT' AND json_extract_string(d, '$.ID') IS NOT NULL
) WHERE rn = 1 AND (cd IS NULL OR cd < TIMESTAMP '2020-01-01')
""")

ORDER_EDITS_SQL = _with(r"""
, f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, body) AS rn FROM good) WHERE rn = 1)
SELECT f.id AS order_id, f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
  CAST(json_extract_string(f.d, '$.Status') AS INTEGER) AS first_status,
  CAST(json_extract_string(l.d, '$.Status') AS INTEGER) AS last_status,
  CAST(json_extract_string(f.d, '$.ReviewRating') AS INTEGER) AS first_review_rating,
  CAST(json_extract_string(l.d, '$.ReviewRating') AS INTEGER) AS last_review_rating
FROM f JOIN latest l ON l.id = f.id
WHERE json_extract_string(f.d, '$.Status') IS DISTINCT FROM json_extract_string(l.d, '$.Status')
   OR json_extract_string(f.d, '$.PaymentStatus') IS DISTINCT FROM json_extract_string(l.d, '$.PaymentStatus')
   OR json_extract_string(f.d, '$.ReviewRating') IS DISTINCT FROM json_extract_string(l.d, '$.ReviewRating')
   OR json_extract_string(f.d, '$.ReviewMessage') IS DISTINCT FROM json_extract_string(l.d, '$.ReviewMessage')
""")

VALIDATE_REQUIRED_SQL = _with(r"""
SELECT order_id, fetched_at, CASE
  WHEN coalesce(json_type(d, '$.ID'), 'NULL') = 'NULL' THEN 'ID'
  WHEN coalesce(json_type(d, '$.CreationDate'), 'NULL') = 'NULL' THEN 'CreationDate'
  WHEN coalesce(json_type(d, '$.Phone'), 'NULL') = 'NULL' THEN 'Phone'
  WHEN coalesce(json_type(d, '$.OrderDate'), 'NULL') = 'NULL' THEN 'OrderDate'
  WHEN coalesce(json_type(d, '$.Customer.BirthDate'), 'NULL') = 'NULL' THEN 'Customer.BirthDate'
  WHEN coalesce(json_type(d, '$.Customer.Email'), 'NULL') = 'NULL' THEN 'Customer.Email'
  WHEN coalesce(json_type(d, '$.ReviewRating'), 'NULL') = 'NULL' THEN 'ReviewRating' END AS missing_field
FROM checked WHERE j IS NOT NULL AND json_type(j, '$.Data') = 'OBJECT' AND missing_field IS NOT NULL
""")

VALIDATE_NUMERIC_SQL = _with(r"""
, v AS (
  SELECT order_id, fetched_at, f.field, CAST(NULL AS INTEGER) AS position, json_extract(d, '$.' || f.field) AS x
  FROM checked, (VALUES ('SubTotal'), ('Total'), ('Tip'), ('Discount')) f(field)
  WHERE j IS NOT NULL AND json_type(j, '$.Data') = 'OBJECT'
  UNION ALL
  SELECT order_id, fetched_at, 'Amount', CAST(p.i - 1 AS INTEGER), json_extract(p.v, '$.Amount')
  FROM checked, unnest(CASE WHEN json_type(d, '$.Payments') = 'ARRAY' THEN CAST(json_extract(d, '$.Payments') AS JSON[]) END)
       WITH ORDINALITY AS p(v, i)
  WHERE j IS NOT NULL AND json_type(j, '$.Data') = 'OBJECT'
)
SELECT order_id, fetched_at, field, position, CAST(x AS VARCHAR) AS value FROM v
WHERE NOT coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                   AND CAST(CASE WHEN json_type(x) = 'BOOLEAN' THEN CAST(CAST(x AS BOOLEAN) AS INTEGER)
                                 ELSE CAST(x AS DOUBLE) END AS DOUBLE) BETWEEN 0 AND 100000, false)
""")

FACT_ORDERS_SQL = _with(r"""
SELECT id AS order_key, id AS order_id,
  CAST(strftime(creation_date, '%Y%m%d%H') AS BIGINT) AS datetime_key,
  CAST(json_extract_string(d, '$.Customer.ID') AS BIGINT) AS customer_key,
  CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS restaurant_key,
  CASE WHEN CAST(json_extract_string(d, '$.Promotion.ID') AS BIGINT) <> 0 THEN CAST(json_extract_string(d, '$.Promotion.ID') AS BIGINT) END AS promotion_key,
  CAST(json_extract_string(d, '$.Status') AS INTEGER) AS order_status,
  CAST(json_extract_string(d, '$.DeliveryType') AS INTEGER) AS delivery_type,
  CAST(json_extract_string(d, '$.OrderMethod') AS INTEGER) AS order_method,
  CAST(json_extract_string(d, '$.SubTotal') AS DECIMAL(18,2)) AS sub_total,
  coalesce(CAST(json_extract_string(d, '$.DeliveryFee') AS DECIMAL(18,2)), 0) AS delivery_fee,
  coalesce(CAST(json_extract_string(d, '$.ServiceCharge') AS DECIMAL(18,2)), 0) AS service_charge,
  coalesce(CAST(json_extract_string(d, '$.Discount') AS DECIMAL(18,2)), 0) AS total_discount,
  CAST(json_extract_string(d, '$.Total') AS DECIMAL(18,2)) AS total,
  coalesce(CAST(json_extract_string(d, '$.UsedPoints') AS INTEGER), 0) AS used_points,
  coalesce(CAST(json_extract_string(d, '$.Promotion.ID') AS BIGINT), 0) <> 0 AS is_promotion_applied,
  CAST(json_extract_string(d, '$.ReviewRating') AS INTEGER) AS review_rating,
  left(json_extract_string(d, '$.ReviewMessage'), 1000) AS review_message
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, body) AS rn FROM good) WHERE rn = 1)
""")

FACT_RESTAURANT_METRICS_SQL = _with(r"""
, o AS (SELECT *, CAST(creation_date AS DATE) AS day, hour(creation_date) AS h FROM orders)
, hours AS (SELECT restaurant_id, day, h, count(*) AS n FROM o GROUP BY ALL)
, peak AS (SELECT restaurant_id, day, arg_min(h, (-n, h)) AS peak_hour, max(n) AS peak_hour_orders FROM hours GROUP BY ALL)
, pay AS (SELECT o.restaurant_id, o.day,
    count(*) FILTER (WHERE p.payment_method_type = 2) AS cash_payments,
    count(*) FILTER (WHERE p.payment_method_type = 4) AS card_payments,
    count(*) FILTER (WHERE p.payment_method_type = 1) AS reward_points
  FROM payments p JOIN o ON o.id = p.order_id GROUP BY ALL)
, daily AS (SELECT restaurant_id, day, count(*) AS total_orders, sum(total) AS total_revenue,
    count(*) FILTER (WHERE h >= 6 AND h < 18) AS before_peak_orders,
    count(*) FILTER (WHERE h >= 18 AND h < 21) AS peak_orders,
    count(*) FILTER (WHERE h >= 21 AND h < 24) AS after_peak_orders,
    count(*) FILTER (WHERE delivery_type = 1) AS delivery_orders,
    count(*) FILTER (WHERE delivery_type = 2) AS pickup_orders,
    count(promotion_id) AS orders_with_promotion, sum(discount) AS total_discount_amount,
    count(review_rating) AS daily_reviews_count, avg(review_rating) AS daily_avg_rating
  FROM o GROUP BY ALL)
SELECT d.restaurant_id AS restaurant_key, CAST(strftime(d.day, '%Y%m%d') AS BIGINT) * 100 AS datetime_key,
  CAST(d.total_orders AS INTEGER) AS total_orders, CAST(d.total_revenue AS DECIMAL(18,2)) AS total_revenue,
  CAST(d.total_revenue AS DOUBLE) / d.total_orders AS avg_order_value,
  CAST(d.before_peak_orders AS INTEGER) AS before_peak_orders, CAST(d.peak_orders AS INTEGER) AS peak_orders,
  CAST(d.after_peak_orders AS INTEGER) AS after_peak_orders, CAST(d.delivery_orders AS INTEGER) AS delivery_orders,
  CAST(d.pickup_orders AS INTEGER) AS pickup_orders,
  CAST(coalesce(p.cash_payments, 0) AS INTEGER) AS cash_payments, CAST(coalesce(p.card_payments, 0) AS INTEGER) AS card_payments,
  CAST(coalesce(p.reward_points, 0) AS INTEGER) AS reward_points,
  CAST(d.orders_with_promotion AS INTEGER) AS orders_with_promotion,
  CAST(d.total_discount_amount AS DECIMAL(18,2)) AS total_discount_amount,
  CAST(k.peak_hour_orders AS INTEGER) AS peak_hour_orders, CAST(k.peak_hour AS INTEGER) AS peak_hour,
  CAST(d.daily_reviews_count AS INTEGER) AS daily_reviews_count, coalesce(d.daily_avg_rating, 0.0) AS daily_avg_rating,
  coalesce((SELECT avg(x.review_rating) FROM orders x WHERE x.restaurant_id = d.restaurant_id
            AND x.creation_date <= CAST(d.day AS TIMESTAMP)), 0.0) AS cumulative_avg_rating
FROM daily d JOIN peak k USING (restaurant_id, day) LEFT JOIN pay p USING (restaurant_id, day)
""")

DIM_CUSTOMER_SQL = _with(r"""
, c AS (
  SELECT * FROM (SELECT CAST(json_extract_string(d, '$.Customer.ID') AS BIGINT) AS cid,
    json_extract_string(d, '$.Customer.FullName') AS full_name, json_extract_string(d, '$.Customer.Email') AS email,
    json_extract_string(d, '$.Customer.Mobile') AS mobile,
    CASE WHEN regexp_matches(json_extract_string(d, '$.Customer.BirthDate'), '^/Date\(-?[0-9]+\)/$')
         THEN epoch_ms(CAST(regexp_extract(json_extract_string(d, '$.Customer.BirthDate'), '^/Date\((-?[0-9]+)\)/$', 1) AS BIGINT)) END AS birth_date,
    CAST(json_extract_string(d, '$.Customer.IsEmailMarketingAllowed') AS BOOLEAN) AS is_email_marketing_allowed,
    CAST(json_extract_string(d, '$.Customer.IsSmsMarketingAllowed') AS BOOLEAN) AS is_sms_marketing_allowed,
    row_number() OVER (PARTITION BY CAST(json_extract_string(d, '$.Customer.ID') AS BIGINT) ORDER BY creation_date DESC, id DESC) AS rn
  FROM latest) WHERE rn = 1
), life AS (
  SELECT customer_id, count(*) AS n, sum(total) AS v, min(creation_date) AS first_at, max(creation_date) AS last_at,
         arg_min(restaurant_id, (creation_date, id)) AS first_restaurant
  FROM orders GROUP BY ALL
), m AS (
  SELECT c.*, l.*, CAST(((CAST(l.v * 100 AS BIGINT) * 2 + l.n) // (2 * l.n)) / 100.0 AS DECIMAL(18,2)) AS avg_value,
    floor((epoch_us(TIMESTAMP '2025-01-03') - epoch_us(c.birth_date)) / 86400000000.0) AS age_days
  FROM c JOIN life l ON l.customer_id = c.cid
)
SELECT cid AS customer_key, first_restaurant AS restaurant_key, cid AS customer_id, full_name, email, mobile, birth_date,
  CASE WHEN birth_date IS NULL THEN 'Unknown' WHEN floor(age_days / 365) < 18 THEN 'Under 18'
       WHEN floor(age_days / 365) < 25 THEN '18-24' WHEN floor(age_days / 365) < 35 THEN '25-34'
       WHEN floor(age_days / 365) < 45 THEN '35-44' WHEN floor(age_days / 365) < 55 THEN '45-54' ELSE '55+' END AS age_group,
  TIMESTAMP '2025-01-03' AS effective_date, true AS is_current, is_email_marketing_allowed, is_sms_marketing_allowed,
  CAST(n AS INTEGER) AS lifetime_order_count, CAST(v AS DECIMAL(18,2)) AS lifetime_order_value, avg_value AS average_order_value,
  first_at AS first_order_date, last_at AS last_order_date,
  CASE WHEN n >= 24 AND avg_value >= 50 THEN 'VIP' WHEN n >= 12 THEN 'Regular' WHEN n >= 3 THEN 'Occasional' ELSE 'New' END AS customer_segment,
  CAST(floor((epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0) AS INTEGER) AS customer_tenure_days
FROM m
""")

INCREMENTAL_SYNC_SQL = _with(r"""
, loaded AS (SELECT o.*, json_extract_string(l.d, '$.Restaurant.Name') AS rname FROM orders o JOIN latest l ON l.id = o.id
             WHERE o.creation_date >= TIMESTAMP '2020-01-01')
, newest AS (SELECT * FROM (SELECT restaurant_id, id, creation_date, rname,
               row_number() OVER (PARTITION BY restaurant_id ORDER BY creation_date DESC, id DESC) AS rn FROM loaded) WHERE rn = 1)
, cnt AS (SELECT restaurant_id, count(DISTINCT id) AS n FROM loaded GROUP BY ALL)
, s AS (
  SELECT coalesce(t.restaurant_id, n.restaurant_id) AS restaurant_id, t.restaurant_name,
    coalesce(t.last_order_id, 0) AS last_id, coalesce(t.last_order_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS last_date,
    t.last_sync_date, CASE WHEN t.restaurant_id IS NULL THEN 0 ELSE t.total_orders_synced END AS counter,
    t.restaurant_id IS NOT NULL AS known, n.id AS nid, n.creation_date AS ndate, n.rname, c.n
  FROM sync_tracker t FULL JOIN newest n ON n.restaurant_id = t.restaurant_id
  LEFT JOIN cnt c ON c.restaurant_id = coalesce(t.restaurant_id, n.restaurant_id)
), mv AS (SELECT *, nid IS NOT NULL AND (ndate > last_date OR (ndate = last_date AND nid > last_id)) AS moves FROM s)
SELECT restaurant_id, CASE WHEN moves THEN rname ELSE restaurant_name END AS restaurant_name,
  CASE WHEN moves THEN nid ELSE last_id END AS last_order_id,
  CASE WHEN moves THEN CAST(ndate AS TIMESTAMPTZ) ELSE last_date END AS last_order_date,
  CASE WHEN moves THEN TIMESTAMPTZ '2025-01-03 00:00:00+00' ELSE last_sync_date END AS last_sync_date,
  CAST(CASE WHEN moves THEN coalesce(counter, 0) + n ELSE counter END AS INTEGER) AS total_orders_synced
FROM mv
""")

REFERENCE_SQL.update({
    "orders_after_checkpoint": ORDERS_AFTER_CHECKPOINT_SQL,
    "unfetched_orders": UNFETCHED_ORDERS_SQL,
    "sync_stats": SYNC_STATS_SQL,
    "page_detail_mismatch": PAGE_DETAIL_MISMATCH_SQL,
    "bootstrap_checkpoints": BOOTSTRAP_CHECKPOINTS_SQL,
    "seek_checkpoints": SEEK_CHECKPOINTS_SQL,
    "resync_restaurants": RESYNC_RESTAURANTS_SQL,
    "mark_processed": MARK_PROCESSED_SQL,
    "reset_processed": RESET_PROCESSED_SQL,
    "pre_floor_orders": PRE_FLOOR_ORDERS_SQL,
    "order_edits": ORDER_EDITS_SQL,
    "validate_required": VALIDATE_REQUIRED_SQL,
    "validate_numeric": VALIDATE_NUMERIC_SQL,
    "build_warehouse": FACT_ORDERS_SQL,
    "fact_restaurant_metrics": FACT_RESTAURANT_METRICS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "incremental_sync": INCREMENTAL_SYNC_SQL,
})

# Entity tables beyond orders and payments, and the first versions.
_MORE = r"""
, customers AS (
  SELECT * EXCLUDE (rn) FROM (SELECT CAST(json_extract_string(d, '$.Customer.ID') AS BIGINT) AS id,
    json_extract_string(d, '$.Customer.FullName') AS full_name, json_extract_string(d, '$.Customer.Email') AS email,
    json_extract_string(d, '$.Customer.Mobile') AS mobile,
    CASE WHEN regexp_matches(json_extract_string(d, '$.Customer.BirthDate'), '^/Date\(-?[0-9]+\)/$')
         THEN epoch_ms(CAST(regexp_extract(json_extract_string(d, '$.Customer.BirthDate'), '^/Date\((-?[0-9]+)\)/$', 1) AS BIGINT)) END AS birth_date,
    CAST(json_extract_string(d, '$.Customer.IsEmailMarketingAllowed') AS BOOLEAN) AS is_email_marketing_allowed,
    CAST(json_extract_string(d, '$.Customer.IsSmsMarketingAllowed') AS BOOLEAN) AS is_sms_marketing_allowed,
    CAST(json_extract_string(d, '$.Customer.Points') AS INTEGER) AS points,
    CAST(json_extract_string(d, '$.Customer.Status') AS INTEGER) AS status,
    CASE WHEN regexp_matches(json_extract_string(d, '$.Customer.CreationDate'), '^/Date\(-?[0-9]+\)/$')
         THEN epoch_ms(CAST(regexp_extract(json_extract_string(d, '$.Customer.CreationDate'), '^/Date\((-?[0-9]+)\)/$', 1) AS BIGINT)) END AS creation_date,
    CAST(json_extract_string(d, '$.NumberOfOrders') AS INTEGER) AS order_count,
    CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS restaurant_id,
    row_number() OVER (PARTITION BY CAST(json_extract_string(d, '$.Customer.ID') AS BIGINT) ORDER BY creation_date DESC, id DESC) AS rn
  FROM latest) WHERE rn = 1
), customer_addresses AS (
  SELECT * EXCLUDE (rn) FROM (SELECT CAST(json_extract_string(d, '$.CustomerAddress.ID') AS BIGINT) AS id,
    CAST(json_extract_string(d, '$.CustomerAddress.CustomerID') AS BIGINT) AS customer_id,
    CAST(json_extract_string(d, '$.CustomerAddress.AddressType') AS INTEGER) AS address_type,
    json_extract_string(d, '$.CustomerAddress.Street1') AS street1, json_extract_string(d, '$.CustomerAddress.Street2') AS street2,
    json_extract_string(d, '$.CustomerAddress.CityTownName') AS city_town_name,
    json_extract_string(d, '$.CustomerAddress.PostalCode') AS postal_code, json_extract_string(d, '$.CustomerAddress.Phone') AS phone,
    CAST(json_extract_string(d, '$.CustomerAddress.Latitude') AS DOUBLE) AS latitude,
    CAST(json_extract_string(d, '$.CustomerAddress.Longitude') AS DOUBLE) AS longitude,
    CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS restaurant_id,
    row_number() OVER (PARTITION BY CAST(json_extract_string(d, '$.CustomerAddress.ID') AS BIGINT) ORDER BY creation_date DESC, id DESC) AS rn
  FROM latest WHERE CAST(json_extract_string(d, '$.OrderMethod') AS INTEGER) = 1
    AND json_extract_string(d, '$.CustomerAddress.ID') IS NOT NULL) WHERE rn = 1
), promotion_rows AS (
  SELECT CAST(json_extract_string(d, '$.Promotion.ID') AS BIGINT) AS pid, creation_date, id,
    CAST(json_extract_string(d, '$.Promotion.CompanyID') AS BIGINT) AS company_id,
    CAST(json_extract_string(d, '$.Promotion.PromotionType') AS INTEGER) AS promotion_type,
    CAST(json_extract_string(d, '$.Promotion.BenefitType') AS INTEGER) AS benefit_type,
    json_extract_string(d, '$.Promotion.Name') AS name, json_extract_string(d, '$.Promotion.Description') AS description,
    CAST(json_extract_string(d, '$.Promotion.OncePerCustomer') AS BOOLEAN) AS once_per_customer,
    CAST(json_extract_string(d, '$.Promotion.OnlyFirstOrder') AS BOOLEAN) AS only_first_order,
    CAST(json_extract_string(d, '$.Promotion.MinSubTotal') AS DECIMAL(18,2)) AS min_sub_total,
    CAST(json_extract_string(d, '$.Promotion.DiscountType') AS INTEGER) AS discount_type,
    CAST(json_extract_string(d, '$.Promotion.DiscountAmount') AS DECIMAL(18,2)) AS discount_amount,
    json_extract_string(d, '$.Promotion.CouponCode') AS coupon_code,
    CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS restaurant_id
  FROM latest WHERE json_extract_string(d, '$.Promotion.ID') IS NOT NULL
), promotions AS (
  SELECT pid AS id, * EXCLUDE (pid, creation_date, id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY creation_date DESC, id DESC) AS rn FROM promotion_rows) WHERE rn = 1
), first_good AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, body) AS rn FROM good) WHERE rn = 1
), restaurants AS (
  SELECT id, name, menuid FROM (
    SELECT CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS id, json_extract_string(d, '$.Restaurant.Name') AS name,
      CAST(json_extract_string(d, '$.Restaurant.MenuID') AS BIGINT) AS menuid,
      row_number() OVER (PARTITION BY CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) ORDER BY creation_date DESC, id DESC) AS rn
    FROM latest) WHERE rn = 1
), fact_payments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT CAST(json_extract_string(p.v, '$.ID') AS BIGINT) AS payment_key, CAST(json_extract_string(p.v, '$.ID') AS BIGINT) AS payment_id,
      f.id AS order_key, CAST(strftime(f.creation_date, '%Y%m%d%H') AS BIGINT) AS datetime_key,
      CAST(json_extract_string(f.d, '$.Restaurant.ID') AS BIGINT) * 4294967296 + CAST(json_extract_string(p.v, '$.PaymentMethodID') AS BIGINT) AS payment_method_key,
      CAST(json_extract_string(p.v, '$.SubTotal') AS DECIMAL(18,2)) AS sub_total,
      CAST(json_extract_string(p.v, '$.ExtraCharge') AS DECIMAL(18,2)) AS extra_charge,
      coalesce(CAST(json_extract_string(p.v, '$.Discount') AS DECIMAL(18,2)), 0) AS discount,
      coalesce(CAST(json_extract_string(p.v, '$.Tax') AS DECIMAL(18,2)), 0) AS tax,
      coalesce(CAST(json_extract_string(p.v, '$.Tip') AS DECIMAL(18,2)), 0) AS tip,
      CAST(json_extract_string(p.v, '$.Amount') AS DECIMAL(18,2)) AS total_amount,
      CAST(json_extract_string(p.v, '$.Status') AS INTEGER) AS payment_status,
      CAST(json_extract_string(f.d, '$.Restaurant.ID') AS BIGINT) AS restaurant_key,
      row_number() OVER (PARTITION BY CAST(json_extract_string(p.v, '$.ID') AS BIGINT) ORDER BY f.creation_date, f.id) AS rn
    FROM first_good f, unnest(CAST(json_extract(f.d, '$.Payments') AS JSON[])) AS p(v)
  ) WHERE rn = 1 AND payment_id IS NOT NULL
), dim_payment_method AS (
  SELECT CAST(restaurant_id AS BIGINT) * 4294967296 + payment_method_id AS payment_method_key, payment_method_id,
    payment_method_name, payment_method_type, coalesce(extra_charge > 0, false) AS requires_extra_charge,
    coalesce(payment_method_type IN (1, 2), false) AS is_digital, coalesce(payment_method_type = 3, false) AS is_card,
    coalesce(payment_method_type = 2, false) AS is_cash, restaurant_id
  FROM (SELECT p.*, row_number() OVER (PARTITION BY p.payment_method_id, p.restaurant_id ORDER BY o.creation_date, p.order_id, p.id) AS rn
        FROM payments p JOIN orders o ON o.id = p.order_id
        WHERE p.payment_method_id IS NOT NULL AND p.restaurant_id IS NOT NULL) WHERE rn = 1
)
"""


def _with_more(select: str) -> str:
    return "WITH " + _BASE.strip() + _MORE + "\n" + select


CUSTOMERS_TABLE_SQL = _with_more("SELECT * FROM customers")
CUSTOMER_ADDRESSES_TABLE_SQL = _with_more("SELECT * FROM customer_addresses")
FACT_PAYMENTS_SQL = _with_more("SELECT * FROM fact_payments")
DIM_PAYMENT_METHOD_SQL = _with_more("SELECT * FROM dim_payment_method")

DIM_PROMOTION_SQL = _with_more(r"""
SELECT pid AS promotion_key, pid AS promotion_id, name AS promotion_name, description AS promotion_description,
  promotion_type, benefit_type, discount_type, discount_amount, min_sub_total AS min_subtotal, coupon_code,
  only_first_order AS is_first_order_only, once_per_customer AS is_once_per_customer, company_id,
  restaurant_id AS restaurant_key
FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY creation_date, id) AS rn FROM promotion_rows) WHERE rn = 1
""")

DIM_RESTAURANT_SQL = _with_more(r"""
SELECT id AS restaurant_key, id AS restaurant_id, name AS restaurant_name, CAST(NULL AS BIGINT) AS company_id,
  CAST(NULL AS VARCHAR) AS company_name, true AS is_active FROM restaurants
""")

SALES_BY_DAY_PART_SQL = _with(r"""
, f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, body) AS rn FROM good) WHERE rn = 1)
, h AS (SELECT date_trunc('hour', creation_date) AS t, CAST(json_extract_string(d, '$.Total') AS DECIMAL(18,2)) AS total FROM f)
SELECT year(t) * 100 + month(t) AS year_month,
  CASE WHEN hour(t) >= 6 AND hour(t) < 11 THEN 'breakfast' WHEN hour(t) >= 12 AND hour(t) < 16 THEN 'lunch'
       WHEN hour(t) >= 17 AND hour(t) < 23 THEN 'dinner' ELSE 'off_hours' END AS day_part,
  isodow(t) IN (5, 6, 7) AS is_weekend, count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS revenue
FROM h GROUP BY ALL
""")

PAYMENT_METHOD_MIX_SQL = _with_more(r"""
SELECT f.restaurant_key, f.payment_method_key, CAST(f.datetime_key // 10000 AS INTEGER) AS year_month,
  any_value(m.payment_method_name) AS payment_method_name, count(*) AS payments, CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS amount
FROM fact_payments f LEFT JOIN dim_payment_method m ON m.payment_method_key = f.payment_method_key
GROUP BY f.restaurant_key, f.payment_method_key, f.datetime_key // 10000
""")

RESTAURANT_RENAMES_SQL = _with(r"""
, n AS (SELECT CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS restaurant_id,
          regexp_replace(json_extract_string(d, '$.Restaurant.Name'), '^\s+|\s+$', '', 'g') AS name, creation_date
        FROM latest WHERE json_extract_string(d, '$.Restaurant.Name') IS NOT NULL)
, g AS (SELECT restaurant_id, name, min(creation_date) AS first_seen, max(creation_date) AS last_seen FROM n GROUP BY ALL)
SELECT * FROM g WHERE restaurant_id IN (SELECT restaurant_id FROM g GROUP BY ALL HAVING count(*) >= 2)
""")

CONSTRAINT_VIOLATIONS_SQL = _with_more(r"""
SELECT DISTINCT * FROM (
  SELECT 'restaurants' AS table_name, 'name' AS column_name, 'length' AS rule, id AS row_id, name AS value FROM restaurants WHERE length(name) > 255
  UNION ALL SELECT 'customers', 'full_name', 'length', id, full_name FROM customers WHERE length(full_name) > 255
  UNION ALL SELECT 'customers', 'email', 'length', id, email FROM customers WHERE length(email) > 255
  UNION ALL SELECT 'customers', 'mobile', 'length', id, mobile FROM customers WHERE length(mobile) > 20
  UNION ALL SELECT 'customer_addresses', 'postal_code', 'length', id, postal_code FROM customer_addresses WHERE length(postal_code) > 20
  UNION ALL SELECT 'customer_addresses', 'phone', 'length', id, phone FROM customer_addresses WHERE length(phone) > 20
  UNION ALL SELECT 'promotions', 'name', 'length', id, name FROM promotions WHERE length(name) > 255
  UNION ALL SELECT 'promotions', 'description', 'length', id, description FROM promotions WHERE length(description) > 255
  UNION ALL SELECT 'orders', 'phone', 'length', id, phone FROM orders WHERE length(phone) > 15
  UNION ALL SELECT 'orders', 'review_message', 'length', id, review_message FROM orders WHERE length(review_message) > 4000
  UNION ALL SELECT 'orders', 'review_message_fact', 'length', id, review_message FROM orders WHERE length(review_message) > 1000
  UNION ALL SELECT 'orders', 'customer_id', 'foreign_key', id, CAST(customer_id AS VARCHAR) FROM orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)
  UNION ALL SELECT 'orders', 'restaurant_id', 'foreign_key', id, CAST(restaurant_id AS VARCHAR) FROM orders
    WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM restaurants)
  UNION ALL SELECT 'orders', 'promotion_id', 'foreign_key', id, CAST(promotion_id AS VARCHAR) FROM orders
    WHERE promotion_id IS NOT NULL AND promotion_id NOT IN (SELECT id FROM promotions)
  UNION ALL SELECT 'orders', 'customer_address_id', 'foreign_key', id, CAST(customer_address_id AS VARCHAR) FROM orders
    WHERE customer_address_id IS NOT NULL AND customer_address_id NOT IN (SELECT id FROM customer_addresses)
  UNION ALL SELECT 'payments', 'order_id', 'foreign_key', id, CAST(order_id AS VARCHAR) FROM payments
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM orders)
)
""")

REFERENCE_SQL.update({
    "customers_table": CUSTOMERS_TABLE_SQL,
    "customer_addresses_table": CUSTOMER_ADDRESSES_TABLE_SQL,
    "fact_payments": FACT_PAYMENTS_SQL,
    "dim_payment_method": DIM_PAYMENT_METHOD_SQL,
    "dim_promotion": DIM_PROMOTION_SQL,
    "dim_restaurant": DIM_RESTAURANT_SQL,
    "sales_by_day_part": SALES_BY_DAY_PART_SQL,
    "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
    "restaurant_renames": RESTAURANT_RENAMES_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
})

CUSTOMER_SEGMENT_MIX_SQL = (
    "SELECT restaurant_key, customer_segment, count(*) AS customers FROM (\n" + DIM_CUSTOMER_SQL + "\n) GROUP BY ALL"
)

REFERENCE_SQL["customer_segment_mix"] = CUSTOMER_SEGMENT_MIX_SQL

# The calendar's hours; and, checked on their own columns only, coerced external ids.
EXTEND_CALENDAR_KEYS_SQL = _with(r"""
, r AS (
  SELECT least(DATE '2020-01-01', CAST(date_trunc('month', min(creation_date)) AS DATE)) AS lo,
         greatest(CAST(TIMESTAMP '2025-01-03' + INTERVAL 365 DAYS AS DATE), CAST(max(creation_date) + INTERVAL 30 DAYS AS DATE)) AS hi
  FROM orders
)
SELECT CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS datetime_key, t AS datetime, CAST(t AS DATE) AS date
FROM r, generate_series(CAST(r.lo AS TIMESTAMP), CAST(r.hi AS TIMESTAMP) + INTERVAL 23 HOURS, INTERVAL 1 HOUR) AS g(t)
""")

PARTIAL_REFERENCE_SQL = {
    "promotions_table": PROMOTIONS_EXTERNAL_ID_SQL,
}

REFERENCE_SQL["extend_calendar"] = EXTEND_CALENDAR_KEYS_SQL

CUSTOMER_LIFETIME_SQL = _with(r"""
SELECT customer_id, CAST(count(*) AS INTEGER) AS lifetime_order_count, CAST(sum(total) AS DECIMAL(18,2)) AS lifetime_order_value,
  CAST(((CAST(sum(total) * 100 AS BIGINT) * 2 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(18,2)) AS average_order_value,
  min(creation_date) AS first_order_date, max(creation_date) AS last_order_date,
  arg_min(restaurant_id, (creation_date, id)) AS first_restaurant_id
FROM orders GROUP BY customer_id
""")

CUSTOMER_DAILY_TOTALS_SQL = _with(r"""
SELECT customer_id, CAST(creation_date AS DATE) AS day, CAST(count(*) AS INTEGER) AS daily_orders,
  CAST(sum(total) AS DECIMAL(18,2)) AS daily_spend, CAST(sum(used_points) AS INTEGER) AS points_used
FROM orders GROUP BY ALL
""")

REFERENCE_SQL["customer_lifetime"] = CUSTOMER_LIFETIME_SQL
REFERENCE_SQL["customer_daily_totals"] = CUSTOMER_DAILY_TOTALS_SQL

CHECKPOINT_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY restaurant_name ASC NULLS LAST, restaurant_id) AS INTEGER) AS position,\n"
    "  restaurant_id, restaurant_name, last_order_id, last_order_date, matched\nFROM (\n" + SEEK_CHECKPOINTS_SQL + "\n)"
)

PARSE_MIXED_DATES_SQL = _with(r"""
, raw AS (
  SELECT DISTINCT v AS raw FROM (
    SELECT unnest([
      CASE WHEN json_type(j, '$.Data.CreationDate') = 'VARCHAR' THEN json_extract_string(j, '$.Data.CreationDate') END,
      CASE WHEN json_type(j, '$.Data.OrderDate') = 'VARCHAR' THEN json_extract_string(j, '$.Data.OrderDate') END,
      CASE WHEN json_type(j, '$.Data.Customer.BirthDate') = 'VARCHAR' THEN json_extract_string(j, '$.Data.Customer.BirthDate') END,
      CASE WHEN json_type(j, '$.Data.Customer.CreationDate') = 'VARCHAR' THEN json_extract_string(j, '$.Data.Customer.CreationDate') END
    ]) AS v FROM landed WHERE j IS NOT NULL
  ) WHERE v IS NOT NULL
)
SELECT raw, CASE
  WHEN raw IN ('', 'null') THEN NULL
  WHEN contains(raw, '/Date(') THEN
    CASE WHEN regexp_matches(replace(replace(raw, '/Date(', ''), ')/', ''), '^[+-]?[0-9]+$')
         THEN epoch_ms(CAST(replace(replace(raw, '/Date(', ''), ')/', '') AS BIGINT)) END
  WHEN contains(raw, 'T') THEN CAST(TRY_CAST(raw AS TIMESTAMPTZ) AS TIMESTAMP)
  ELSE CAST(try_strptime(raw, '%Y-%m-%d') AS TIMESTAMP) END AS parsed
FROM raw
""")

REFERENCE_SQL["checkpoint_report"] = CHECKPOINT_REPORT_SQL
REFERENCE_SQL["parse_mixed_dates"] = PARSE_MIXED_DATES_SQL

PROMOTIONS_TABLE_SQL = (
    "WITH p AS (\n" + _with_more("SELECT * FROM promotions") + "\n), e AS (\n" + PROMOTIONS_EXTERNAL_ID_SQL + "\n)\n"
    "SELECT p.id, p.company_id, e.external_id, p.promotion_type, p.benefit_type, p.name, p.description,\n"
    "  p.once_per_customer, p.only_first_order, p.min_sub_total, p.discount_type, p.discount_amount,\n"
    "  p.coupon_code, p.restaurant_id\nFROM p JOIN e ON e.id = p.id"
)

REFERENCE_SQL["promotions_table"] = PROMOTIONS_TABLE_SQL

# Customer metrics over landings before the cut (old) against all landings (new).
_OLD_CUSTOMER_METRICS_SQL = FACT_CUSTOMER_METRICS_SQL.replace(
    "FROM order_docs\n", "FROM order_docs WHERE fetched_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'\n", 1
)

REFRESH_LATE_METRICS_SQL = (
    "WITH new AS (\n" + FACT_CUSTOMER_METRICS_SQL + "\n), old AS (\n" + _OLD_CUSTOMER_METRICS_SQL + "\n)\n"
    "SELECT n.order_id, o.order_id IS NULL AS is_new, n.running_order_count, n.running_total_spend,\n"
    "  n.days_since_last_order, n.order_frequency_days\n"
    "FROM new n LEFT JOIN old o ON o.order_id = n.order_id\n"
    "WHERE o.order_id IS NULL OR n.daily_orders IS DISTINCT FROM o.daily_orders\n"
    "  OR n.daily_spend IS DISTINCT FROM o.daily_spend OR n.points_used IS DISTINCT FROM o.points_used\n"
    "  OR n.running_order_count IS DISTINCT FROM o.running_order_count\n"
    "  OR n.running_total_spend IS DISTINCT FROM o.running_total_spend\n"
    "  OR n.running_avg_order_value IS DISTINCT FROM o.running_avg_order_value\n"
    "  OR n.days_since_last_order IS DISTINCT FROM o.days_since_last_order\n"
    "  OR n.order_frequency_days IS DISTINCT FROM o.order_frequency_days"
)

REFERENCE_SQL["refresh_late_metrics"] = REFRESH_LATE_METRICS_SQL

DELIVERY_VS_PICKUP_SQL = _with(r"""
, o AS (SELECT *, CAST(strftime(creation_date, '%Y%m') AS INTEGER) AS year_month,
          CASE delivery_type WHEN 1 THEN 'delivery' WHEN 2 THEN 'pickup' ELSE 'other' END AS fulfilment FROM orders)
, months AS (SELECT restaurant_id, year_month, count(*) AS n FROM o GROUP BY ALL)
SELECT o.restaurant_id, o.year_month, fulfilment, count(*) AS orders, count(*) / any_value(m.n) AS order_share,
  CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
  CAST(((CAST(sum(total) * 100 AS BIGINT) * 2 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(18,2)) AS avg_order_value,
  CAST(coalesce(sum(delivery_fee), 0) AS DECIMAL(18,2)) AS delivery_fees, CAST(sum(tip) AS DECIMAL(18,2)) AS tips,
  count(review_rating) AS reviews, coalesce(avg(review_rating), 0.0) AS avg_rating
FROM o JOIN months m ON m.restaurant_id = o.restaurant_id AND m.year_month = o.year_month
GROUP BY o.restaurant_id, o.year_month, fulfilment
""")

CUSTOMER_COHORTS_SQL = _with(r"""
, firsts AS (SELECT customer_id, date_trunc('month', min(creation_date)) AS cohort FROM orders GROUP BY ALL)
, sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY ALL)
, grid AS (SELECT cohort, n, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP), (SELECT date_trunc('month', max(creation_date)) FROM orders), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes)
, active AS (SELECT f.cohort, CAST(date_trunc('month', o.creation_date) AS DATE) AS month, count(DISTINCT o.customer_id) AS customers, count(*) AS orders, sum(o.total) AS revenue
             FROM orders o JOIN firsts f ON f.customer_id = o.customer_id GROUP BY ALL)
SELECT CAST(g.cohort AS DATE) AS cohort_month, g.month AS order_month, CAST(datediff('month', g.cohort, g.month) AS INTEGER) AS months_since,
  g.n AS cohort_customers, coalesce(a.customers, 0) AS active_customers, coalesce(a.orders, 0) AS orders,
  CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(a.customers, 0) / g.n AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.month = g.month
""")

RESTAURANT_RATING_HISTORY_SQL = _with(r"""
, days AS (SELECT DISTINCT restaurant_id, CAST(creation_date AS DATE) AS day FROM orders)
SELECT d.restaurant_id, d.day, count(o.review_rating) AS reviews_to_date, coalesce(avg(o.review_rating), 0.0) AS avg_rating,
  CAST(trunc(coalesce(avg(o.review_rating), 0.0)) AS INTEGER) AS whole_rating
FROM days d LEFT JOIN orders o ON o.restaurant_id = d.restaurant_id AND o.creation_date <= CAST(d.day AS TIMESTAMP)
GROUP BY d.restaurant_id, d.day
""")


def _landed(sql: str, when: str) -> str:
    """The query over the landings of a time only."""
    return sql.replace("FROM order_docs\n", f"FROM order_docs WHERE fetched_at {when}\n", 1)


_CURRENT_FACTS_SQL = FACT_ORDERS_SQL.replace("ORDER BY fetched_at, body)", "ORDER BY fetched_at DESC, body DESC)")
REFRESH_ORDER_FACTS_SQL = (
    "WITH new AS (\n" + _CURRENT_FACTS_SQL + "\n), old AS (\n"
    + _landed(_CURRENT_FACTS_SQL, "< TIMESTAMPTZ '2024-12-01 00:00:00+00'") + "\n)\n"
    "SELECT CASE WHEN order_id IN (SELECT order_id FROM old) THEN 'edited' ELSE 'new' END AS change, *\n"
    "FROM (SELECT * FROM new EXCEPT SELECT * FROM old)"
)

RESYNC_AND_LOAD_SQL = (
    "WITH start AS (\n" + _landed(RESYNC_RESTAURANTS_SQL, "< TIMESTAMPTZ '2024-07-01 00:00:00+00'") + "\n), stored AS (\n"
    + _landed(ORDERS_TABLE_SQL, "< TIMESTAMPTZ '2024-07-01 00:00:00+00'") + "\n), batch AS (\n"
    + _landed(ORDERS_TABLE_SQL, ">= TIMESTAMPTZ '2024-07-01 00:00:00+00'") + r"""
), judged AS (
  SELECT b.restaurant_id, b.id, CAST(b.creation_date AS TIMESTAMPTZ) AS created,
    CASE WHEN (CAST(b.creation_date AS TIMESTAMPTZ), b.id) <= (coalesce(s.last_order_date, TIMESTAMPTZ '1900-01-01 00:00:00+00'), coalesce(s.last_order_id, 0)) THEN 'behind'
         WHEN b.id IN (SELECT id FROM stored) THEN 'stored' ELSE 'loaded' END AS outcome
  FROM batch b LEFT JOIN start s ON s.restaurant_id = b.restaurant_id WHERE b.creation_date >= TIMESTAMP '2020-01-01'
), restaurants AS (SELECT restaurant_id FROM start UNION SELECT restaurant_id FROM judged)
, ends AS (
  SELECT r.restaurant_id, coalesce(s.last_order_id, 0) AS start_order_id, coalesce(s.last_order_date, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS start_order_date,
    (SELECT count(*) FROM judged j WHERE j.restaurant_id = r.restaurant_id AND outcome = 'loaded') AS loaded_orders,
    (SELECT count(*) FROM judged j WHERE j.restaurant_id = r.restaurant_id AND outcome = 'behind') AS skipped_behind,
    (SELECT count(*) FROM judged j WHERE j.restaurant_id = r.restaurant_id AND outcome = 'stored') AS skipped_stored,
    (SELECT max((created, id)) FROM judged j WHERE j.restaurant_id = r.restaurant_id AND outcome = 'loaded') AS newest
  FROM restaurants r LEFT JOIN start s ON s.restaurant_id = r.restaurant_id
)
SELECT restaurant_id, start_order_id, start_order_date, loaded_orders, skipped_behind, skipped_stored,
  coalesce(newest[2], start_order_id) AS last_order_id, coalesce(newest[1], start_order_date) AS last_order_date
FROM ends
"""
)

REFERENCE_SQL.update({
    "delivery_vs_pickup": DELIVERY_VS_PICKUP_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "restaurant_rating_history": RESTAURANT_RATING_HISTORY_SQL,
    "refresh_order_facts": REFRESH_ORDER_FACTS_SQL,
    "resync_and_load": RESYNC_AND_LOAD_SQL,
})

# Every month against the customers of the month before, by joins instead of ordered windows.
CUSTOMER_LIFECYCLE_SQL = _with(r"""
, monthly AS (SELECT restaurant_id, customer_id, CAST(date_trunc('month', creation_date) AS DATE) AS month, sum(total) AS revenue FROM orders GROUP BY ALL)
, firsts AS (SELECT restaurant_id, customer_id, min(month) AS first_month FROM monthly GROUP BY ALL)
, steps AS (
  SELECT m.restaurant_id, m.month, m.revenue,
    CASE WHEN m.month = f.first_month THEN 'new' WHEN b.month IS NOT NULL THEN 'retained' ELSE 'reactivated' END AS state
  FROM monthly m JOIN firsts f ON f.restaurant_id = m.restaurant_id AND f.customer_id = m.customer_id
  LEFT JOIN monthly b ON b.restaurant_id = m.restaurant_id AND b.customer_id = m.customer_id AND b.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
  UNION ALL
  SELECT restaurant_id, CAST(month + INTERVAL 1 MONTH AS DATE), NULL, 'lapsed' FROM monthly b
  WHERE month < (SELECT max(month) FROM monthly) AND NOT EXISTS (
    SELECT 1 FROM monthly m WHERE m.restaurant_id = b.restaurant_id AND m.customer_id = b.customer_id AND m.month = CAST(b.month + INTERVAL 1 MONTH AS DATE))
)
SELECT restaurant_id, month, count(*) FILTER (state = 'new') AS new_customers, count(*) FILTER (state = 'retained') AS retained_customers,
  count(*) FILTER (state = 'reactivated') AS reactivated_customers, count(*) FILTER (state = 'lapsed') AS lapsed_customers,
  CAST(coalesce(sum(revenue) FILTER (state = 'new'), 0) AS DECIMAL(18,2)) AS new_revenue,
  CAST(coalesce(sum(revenue) FILTER (state <> 'new'), 0) AS DECIMAL(18,2)) AS returning_revenue
FROM steps GROUP BY restaurant_id, month
""")

DELIVERY_AREAS_SQL = _with_more(r"""
, coded AS (SELECT id, upper(regexp_replace(postal_code, '[^A-Za-z0-9]', '', 'g')) AS code FROM customer_addresses)
SELECT o.restaurant_id, CASE WHEN length(code) >= 5 THEN code[:-4] ELSE 'unknown' END AS area, count(*) AS orders,
  count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(sum(delivery_fee), 0) AS DECIMAL(18,2)) AS delivery_fees,
  CAST(((CAST(sum(total) * 100 AS BIGINT) * 2 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(18,2)) AS avg_order_value
FROM orders o LEFT JOIN coded c ON c.id = o.customer_address_id WHERE order_method = 1 GROUP BY ALL
""")

# The orders known at each month's end are chosen anew for every month.
RESTATED_MONTHS_SQL = _with(r"""
, landings AS (
  SELECT id, fetched_at, body, CAST(date_trunc('month', creation_date) AS DATE) AS month,
    CAST(json_extract_string(d, '$.Restaurant.ID') AS BIGINT) AS restaurant_id, CAST(json_extract_string(d, '$.Total') AS DECIMAL(18,2)) AS total
  FROM good)
, closes AS (SELECT DISTINCT month, CAST(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS TIMESTAMPTZ) AS close FROM landings)
, known AS (
  SELECT c.month AS closed_month, l.id, arg_max(struct_pack(restaurant_id, month := l.month, total), (l.fetched_at, l.body)) AS v
  FROM closes c JOIN landings l ON l.fetched_at < c.close GROUP BY ALL)
, closed AS (SELECT v.restaurant_id, closed_month AS month, count(*) AS n, sum(v.total) AS revenue FROM known WHERE v.month = closed_month GROUP BY ALL)
, now AS (
  SELECT o.restaurant_id, c.month, count(*) AS n, sum(o.total) AS revenue,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM landings l WHERE l.id = o.id AND l.fetched_at < c.close)) AS late
  FROM orders o JOIN closes c ON c.month = CAST(date_trunc('month', o.creation_date) AS DATE) GROUP BY ALL)
SELECT restaurant_id, month, coalesce(c.n, 0) AS closed_orders, CAST(coalesce(c.revenue, 0) AS DECIMAL(18,2)) AS closed_revenue,
  coalesce(n.n, 0) AS current_orders, CAST(coalesce(n.revenue, 0) AS DECIMAL(18,2)) AS current_revenue,
  CAST(coalesce(n.revenue, 0) - coalesce(c.revenue, 0) AS DECIMAL(18,2)) AS restated, coalesce(n.late, 0) AS late_orders
FROM now n FULL JOIN closed c USING (restaurant_id, month)
""")

REFERENCE_SQL.update({
    "customer_lifecycle": CUSTOMER_LIFECYCLE_SQL,
    "delivery_areas": DELIVERY_AREAS_SQL,
    "restated_months": RESTATED_MONTHS_SQL,
})

ERASE_INACTIVE_CUSTOMERS_SQL = _with_more(r"""
SELECT customer_id, max(creation_date) AS last_order_date, count(*) AS orders, count(phone) AS phones_erased,
  count(review_message) AS reviews_erased, (SELECT count(*) FROM customer_addresses a WHERE a.customer_id = o.customer_id) AS addresses_erased
FROM orders o GROUP BY customer_id HAVING max(creation_date) < TIMESTAMP '2024-01-01'
""")
REFERENCE_SQL["erase_inactive_customers"] = ERASE_INACTIVE_CUSTOMERS_SQL
