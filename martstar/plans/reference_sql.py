"""Reference SQL for the queries, written independently for DuckDB.

These statements restate each query's definition in plain SQL over the three
landed export tables (``raw_sales``, ``raw_international_sales``,
``raw_product_master``) so that tests can compare the Spark jobs against a
second engine. They favour clarity over speed and run on one machine.

Text matching folds case and accents with ``strip_accents(lower(...))``;
every output column is cast to the type the Spark job returns.
"""

from __future__ import annotations


def _k(c: str) -> str:
    """Match key of a text column: accents and case folded, spaces kept."""
    return f"strip_accents(lower({c}))"


def _fk(c: str) -> str:
    """Match key with NULL read as empty."""
    return _k(f"coalesce({c}, '')")


def star_ctes(sales: str = "raw_sales", master: str = "raw_product_master", other_date: str = "NULL") -> str:
    """Clean sales lines, dimensions and fact; ``other_date`` is the date of lines whose date text breaks the rule."""
    return f"""
s AS (
  SELECT raw_id, index_no, order_id, date_text, status, fulfilment, sales_channel, ship_service_level, style, sku,
         category, size, asin, courier_status, qty, currency, amount, ship_city, ship_state, ship_postal_code,
         ship_country, promotion_ids, b2b, fulfilled_by
  FROM {sales}),
c0 AS (
  SELECT s.*, trim(date_text) AS _dt,
         regexp_extract(qty, '^ *([+-]?[0-9]+)', 1) AS _q,
         regexp_extract(amount, '^ *([+-]?[0-9]*\\.?[0-9]+)', 1) AS _a,
         {_k('status')} AS _st
  FROM s),
c1 AS (
  SELECT c0.*,
    coalesce(CASE WHEN regexp_full_match(_dt, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') THEN
      try_cast(printf('%04d-%02d-%02d',
        CAST(split_part(_dt, '-', 3) AS INTEGER)
          + CASE WHEN CAST(split_part(_dt, '-', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END,
        CAST(split_part(_dt, '-', 1) AS INTEGER), CAST(split_part(_dt, '-', 2) AS INTEGER)) AS DATE)
    END, CAST({other_date} AS DATE)) AS sale_date,
    CASE WHEN qty IS NULL THEN NULL WHEN _q = '' THEN 0 ELSE try_cast(_q AS INTEGER) END AS qty_n,
    CASE WHEN amount IS NULL THEN NULL WHEN _a = '' THEN CAST(0 AS DECIMAL(12,2))
         ELSE try_cast(_a AS DECIMAL(12,2)) END AS amount_n,
    CASE WHEN _st LIKE '%cancelled%' OR _st LIKE '%returned%' OR _st LIKE '%returning%' THEN 1 ELSE 0 END AS canc,
    CASE WHEN _st LIKE '%returned%' OR _st LIKE '%returning%' THEN 1 ELSE 0 END AS ret,
    CASE WHEN _st IN ('shipped', 'shipped - delivered to buyer') THEN 1 ELSE 0 END AS succ
  FROM c0),
clean AS (
  SELECT raw_id AS sales_id, order_id, sale_date, sku, style, category, size, qty_n AS qty, amount_n AS amount,
         status, fulfilment, sales_channel, courier_status, ship_city, ship_state, ship_country, b2b, fulfilled_by,
         CAST(canc AS TINYINT) AS is_cancelled,
         CAST(CASE WHEN canc = 1 THEN 0 ELSE amount_n END AS DECIMAL(12,2)) AS line_revenue,
         CAST(ret AS TINYINT) AS is_returned, CAST(succ AS TINYINT) AS is_successful, _st
  FROM c1),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY min(sales_id)) AS BIGINT) AS date_key, sale_date AS full_date,
         CAST(day(sale_date) AS INTEGER) AS day_num, CAST(month(sale_date) AS INTEGER) AS month_num,
         monthname(sale_date) AS month_name, CAST(quarter(sale_date) AS INTEGER) AS quarter_num,
         CAST(year(sale_date) AS INTEGER) AS year_num
  FROM clean WHERE sale_date IS NOT NULL GROUP BY sale_date),
prod_m AS (
  SELECT {_k('sku')} AS k, min(sales_id) AS first_id, first(sku ORDER BY sales_id) AS sku,
         first(style ORDER BY sales_id) AS style, first(category ORDER BY sales_id) AS category,
         first(size ORDER BY sales_id) AS size
  FROM clean WHERE sku IS NOT NULL AND sku <> '' GROUP BY 1),
master_m AS (
  SELECT {_k('sku')} AS k, first(design_no ORDER BY raw_id) AS design_no, first(stock ORDER BY raw_id) AS stock
  FROM {master} WHERE sku IS NOT NULL GROUP BY 1),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY p.first_id) AS BIGINT) AS product_key, p.sku, p.style, p.category, p.size,
         m.design_no, m.stock, p.k
  FROM prod_m p LEFT JOIN master_m m ON p.k = m.k),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY min(sales_id)) AS BIGINT) AS location_key,
         first(coalesce(ship_city, '') ORDER BY sales_id) AS ship_city,
         first(coalesce(ship_state, '') ORDER BY sales_id) AS ship_state,
         first(coalesce(ship_country, '') ORDER BY sales_id) AS ship_country,
         {_fk('ship_city')} AS k1, {_fk('ship_state')} AS k2, {_fk('ship_country')} AS k3
  FROM clean GROUP BY {_fk('ship_city')}, {_fk('ship_state')}, {_fk('ship_country')}),
dim_channel AS (
  SELECT CAST(row_number() OVER (ORDER BY min(sales_id)) AS BIGINT) AS channel_key,
         first(coalesce(sales_channel, '') ORDER BY sales_id) AS sales_channel,
         first(coalesce(fulfilment, '') ORDER BY sales_id) AS fulfilment,
         first(coalesce(b2b, '') ORDER BY sales_id) AS b2b,
         {_fk('sales_channel')} AS k1, {_fk('fulfilment')} AS k2, {_fk('b2b')} AS k3
  FROM clean GROUP BY {_fk('sales_channel')}, {_fk('fulfilment')}, {_fk('b2b')}),
fact AS (
  SELECT c.sales_id AS fact_id, d.date_key, p.product_key, l.location_key, ch.channel_key, c.order_id, c.qty,
         c.amount, c.line_revenue, c.is_cancelled, c.is_returned, c.is_successful,
         CASE WHEN c.is_successful = 1 THEN 'Delivered' WHEN c._st = 'cancelled' THEN 'Cancelled'
              WHEN c.is_returned = 1 THEN 'Returned' WHEN c._st LIKE 'pending%' THEN 'Pending'
              ELSE 'Other' END AS order_state
  FROM clean c
  JOIN dim_date d ON c.sale_date = d.full_date
  JOIN dim_product p ON {_k('c.sku')} = p.k
  JOIN dim_location l ON {_fk('c.ship_city')} = l.k1 AND {_fk('c.ship_state')} = l.k2
                     AND {_fk('c.ship_country')} = l.k3
  JOIN dim_channel ch ON {_fk('c.sales_channel')} = ch.k1 AND {_fk('c.fulfilment')} = ch.k2
                     AND {_fk('c.b2b')} = ch.k3
  WHERE c.sku <> ''),
rejected AS (
  SELECT sales_id, CASE WHEN sale_date IS NULL AND (sku IS NULL OR sku = '') THEN 'date_and_sku'
                        WHEN sale_date IS NULL THEN 'date' ELSE 'sku' END AS reason,
         order_id, amount, line_revenue
  FROM clean WHERE sale_date IS NULL OR sku IS NULL OR sku = ''),
intl AS (
  SELECT raw_id,
    CASE WHEN regexp_full_match(trim(date_text), '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') THEN
      try_cast(printf('%04d-%02d-%02d',
        CAST(split_part(trim(date_text), '-', 3) AS INTEGER)
          + CASE WHEN CAST(split_part(trim(date_text), '-', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END,
        CAST(split_part(trim(date_text), '-', 1) AS INTEGER),
        CAST(split_part(trim(date_text), '-', 2) AS INTEGER)) AS DATE)
    END AS sale_date,
    customer, sku, style, size,
    CASE WHEN pcs IS NULL THEN NULL WHEN regexp_extract(pcs, '^ *([+-]?[0-9]+)', 1) = '' THEN 0
         ELSE try_cast(regexp_extract(pcs, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS pcs,
    CASE WHEN rate IS NULL THEN NULL WHEN regexp_extract(rate, '^ *([+-]?[0-9]*\\.?[0-9]+)', 1) = ''
         THEN CAST(0 AS DECIMAL(12,2))
         ELSE try_cast(regexp_extract(rate, '^ *([+-]?[0-9]*\\.?[0-9]+)', 1) AS DECIMAL(12,2)) END AS rate,
    CASE WHEN gross_amount IS NULL THEN NULL
         WHEN regexp_extract(gross_amount, '^ *([+-]?[0-9]*\\.?[0-9]+)', 1) = '' THEN CAST(0 AS DECIMAL(12,2))
         ELSE try_cast(regexp_extract(gross_amount, '^ *([+-]?[0-9]*\\.?[0-9]+)', 1) AS DECIMAL(12,2))
    END AS gross_amount
  FROM raw_international_sales
  WHERE coalesce(upper(trim(pcs)) <> 'PCS', true))
"""


STAR_CTES = star_ctes()


def _rate(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN NULL ELSE 100.0::DOUBLE * ({part}) / ({whole}) END"


def _money(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(22,2))"


def _by_attribute(dim: str, key: str, attrs: list[str], measures: str, extra_join: str = "") -> str:
    spell = ", ".join(f"first(x.{a} ORDER BY f.fact_id) AS {a}" for a in attrs)
    group = ", ".join(_k(f"x.{a}") if a not in ("year_num", "month_num", "quarter_num") else f"x.{a}"
                      for a in attrs)
    return (f"SELECT {spell}, {measures} FROM fact f JOIN {dim} x ON f.{key} = x.{key} {extra_join} "
            f"GROUP BY {group}")


LINES = "CAST(count(*) AS BIGINT) AS lines"
CANCELLED = "CAST(count(*) FILTER (WHERE f.is_cancelled = 1) AS BIGINT)"
RETURNED = "CAST(count(*) FILTER (WHERE f.is_returned = 1) AS BIGINT)"
ORDERS = "CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders"

TOTAL_REVENUE_SQL = f"""
SELECT {LINES}, {ORDERS}, {_money('f.amount')} AS gross_revenue, {_money('f.line_revenue')} AS net_revenue FROM fact f"""

AVERAGE_ORDER_VALUE_SQL = """
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CASE WHEN count(DISTINCT order_id) = 0 THEN NULL ELSE CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_id) END
         AS gross_aov,
       CASE WHEN count(DISTINCT order_id) = 0 THEN NULL
            ELSE CAST(sum(line_revenue) AS DOUBLE) / count(DISTINCT order_id) END AS net_aov
FROM fact"""

CANCELLATION_RATE_SQL = f"""
SELECT {LINES}, {CANCELLED} AS cancelled_lines, {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct FROM fact f"""

ORDER_STATE_DISTRIBUTION_SQL = """
SELECT order_state, CAST(count(*) AS BIGINT) AS line_count FROM fact GROUP BY order_state"""

CANCELLATION_BY_FULFILMENT_SQL = _by_attribute(
    "dim_channel", "channel_key", ["fulfilment"],
    f"{LINES}, {CANCELLED} AS cancelled_lines, {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct")

REVENUE_BY_FULFILMENT_SQL = _by_attribute(
    "dim_channel", "channel_key", ["fulfilment"],
    f"{LINES}, {ORDERS}, {_money('f.amount')} AS gross_revenue, {_money('f.line_revenue')} AS net_revenue")

B2B_VS_CONSUMER_SQL = _by_attribute(
    "dim_channel", "channel_key", ["b2b"],
    f"{LINES}, {ORDERS}, {_money('f.line_revenue')} AS net_revenue, "
    f"CASE WHEN count(DISTINCT f.order_id) = 0 THEN NULL ELSE CAST({_money('f.line_revenue')} AS DOUBLE) "
    f"/ count(DISTINCT f.order_id) END AS net_aov, {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct")

CANCELLATION_BY_STATE_SQL = _by_attribute(
    "dim_location", "location_key", ["ship_state"],
    f"{LINES}, {ORDERS}, {CANCELLED} AS cancelled_lines, {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct, "
    f"{_money('f.line_revenue')} AS net_revenue")

REVENUE_SHARE_BY_STATE_SQL = f"""
SELECT ship_state, net_revenue,
       CASE WHEN sum(net_revenue) OVER () = 0 THEN NULL
            ELSE 100.0::DOUBLE * CAST(net_revenue AS DOUBLE) / CAST(sum(net_revenue) OVER () AS DOUBLE) END AS share_pct,
       CAST(rank() OVER (ORDER BY net_revenue DESC) AS INTEGER) AS rank
FROM ({_by_attribute('dim_location', 'location_key', ['ship_state'], _money('f.line_revenue') + ' AS net_revenue')})"""

RETURN_RATE_BY_CATEGORY_SQL = _by_attribute(
    "dim_product", "product_key", ["category"],
    f"{LINES}, {RETURNED} AS returned_lines, {_rate(RETURNED, 'count(*)')} AS return_rate_pct, "
    f"{_money('CASE WHEN f.is_returned = 1 THEN f.amount END')} AS returned_amount")

CANCELLATION_BY_CATEGORY_SIZE_SQL = _by_attribute(
    "dim_product", "product_key", ["category", "size"],
    f"{LINES}, {CANCELLED} AS cancelled_lines, {RETURNED} AS returned_lines, "
    f"{_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct, {_rate(RETURNED, 'count(*)')} AS return_rate_pct")

CANCELLATION_DRIVERS_SQL = f"""
SELECT first(ch.fulfilment ORDER BY f.fact_id) AS fulfilment, first(p.category ORDER BY f.fact_id) AS category,
       {LINES}, {CANCELLED} AS cancelled_lines, {RETURNED} AS returned_lines,
       {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct, {_rate(RETURNED, 'count(*)')} AS return_rate_pct
FROM fact f JOIN dim_channel ch ON f.channel_key = ch.channel_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY {_k('ch.fulfilment')}, {_k('p.category')}"""

SALES_PERFORMANCE_SQL = f"""
SELECT d.year_num, d.month_num, first(p.category ORDER BY f.fact_id) AS category, {LINES}, {ORDERS},
       CAST(coalesce(sum(f.qty), 0) AS BIGINT) AS units, {_money('f.amount')} AS gross_revenue,
       {_money('f.line_revenue')} AS net_revenue,
       CASE WHEN count(DISTINCT f.order_id) = 0 THEN NULL
            ELSE CAST({_money('f.line_revenue')} AS DOUBLE) / count(DISTINCT f.order_id) END AS net_aov
FROM fact f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY d.year_num, d.month_num, {_k('p.category')}"""


def _lift_part(attribute: str, dim: str, key: str) -> str:
    return (f"SELECT '{attribute}' AS attribute, first(x.{attribute} ORDER BY f.fact_id) AS value, "
            f"CAST(count(*) AS BIGINT) AS lines, {CANCELLED} AS cancelled_lines "
            f"FROM fact f JOIN {dim} x ON f.{key} = x.{key} GROUP BY {_k('x.' + attribute)}")


CANCELLATION_LIFT_BY_ATTRIBUTE_SQL = f"""
WITH parts AS (
  {_lift_part('fulfilment', 'dim_channel', 'channel_key')} UNION ALL
  {_lift_part('sales_channel', 'dim_channel', 'channel_key')} UNION ALL
  {_lift_part('b2b', 'dim_channel', 'channel_key')} UNION ALL
  {_lift_part('category', 'dim_product', 'product_key')} UNION ALL
  {_lift_part('size', 'dim_product', 'product_key')} UNION ALL
  {_lift_part('ship_state', 'dim_location', 'location_key')}),
overall AS (SELECT {_rate(CANCELLED, 'count(*)')} AS rate FROM fact f)
SELECT attribute, value, lines, cancelled_lines, {_rate('cancelled_lines', 'lines')} AS cancellation_rate_pct,
       CASE WHEN overall.rate = 0 THEN NULL ELSE ({_rate('cancelled_lines', 'lines')}) / overall.rate END AS lift
FROM parts, overall"""

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS (
  SELECT d.year_num, d.month_num, {LINES}, {ORDERS}, {_money('f.line_revenue')} AS net_revenue,
         {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct, d.year_num * 12 + d.month_num - 1 AS idx
  FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year_num, d.month_num)
SELECT m.year_num, m.month_num, m.lines, m.orders, m.net_revenue, m.cancellation_rate_pct,
       CASE WHEN p.net_revenue IS NULL OR p.net_revenue = 0 THEN NULL
            ELSE 100.0::DOUBLE * CAST(m.net_revenue - p.net_revenue AS DOUBLE) / CAST(p.net_revenue AS DOUBLE)
       END AS net_change_pct
FROM m LEFT JOIN m p ON p.idx = m.idx - 1"""

SALES_ROLLUP_BY_CALENDAR_SQL = f"""
SELECT CASE grouping(d.year_num, d.quarter_num, d.month_num) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       d.year_num, d.quarter_num, d.month_num, {LINES}, {ORDERS}, {_money('f.line_revenue')} AS net_revenue
FROM fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ROLLUP (d.year_num, d.quarter_num, d.month_num)"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH daily AS (
  SELECT d.full_date, {LINES}, {_money('f.line_revenue')} AS net_revenue
  FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.full_date)
SELECT full_date, lines, net_revenue,
       CAST(sum(net_revenue) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS running_net_revenue
FROM daily"""

_PRODUCT_TOTALS = f"""
  SELECT f.product_key, {LINES}, CAST(coalesce(sum(f.qty), 0) AS BIGINT) AS units,
         {_money('f.line_revenue')} AS net_revenue,
         CAST(coalesce(sum(CASE WHEN f.is_successful = 1 THEN f.qty END), 0) AS BIGINT) AS units_sold
  FROM fact f GROUP BY f.product_key"""

TOP_SKUS_BY_NET_REVENUE_SQL = f"""
WITH t AS ({_PRODUCT_TOTALS})
SELECT CAST(row_number() OVER (ORDER BY t.net_revenue DESC, t.product_key) AS INTEGER) AS rank, t.product_key, p.sku,
       t.lines, t.units, t.net_revenue
FROM t JOIN dim_product p ON t.product_key = p.product_key
ORDER BY t.net_revenue DESC, t.product_key LIMIT 20"""

UNMATCHED_SKUS_SQL = f"""
WITH t AS ({_PRODUCT_TOTALS})
SELECT p.product_key, p.sku, CAST(coalesce(t.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(t.net_revenue, 0) AS DECIMAL(22,2)) AS net_revenue
FROM dim_product p LEFT JOIN t ON p.product_key = t.product_key WHERE p.design_no IS NULL"""

UNITS_VS_STOCK_SQL = f"""
WITH t AS ({_PRODUCT_TOTALS}),
e AS (
  SELECT p.product_key, p.sku,
         CASE WHEN p.stock IS NULL THEN NULL WHEN regexp_extract(p.stock, '^ *([+-]?[0-9]+)', 1) = '' THEN 0
              ELSE try_cast(regexp_extract(p.stock, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS stock_units,
         CAST(coalesce(t.units_sold, 0) AS BIGINT) AS units_sold
  FROM dim_product p LEFT JOIN t ON p.product_key = t.product_key WHERE p.design_no IS NOT NULL)
SELECT product_key, sku, units_sold, stock_units,
       CASE WHEN stock_units IS NULL OR units_sold + stock_units = 0 THEN NULL
            ELSE 100.0::DOUBLE * units_sold / (units_sold + stock_units) END AS sell_through_pct
FROM e"""

ENRICHED_PRODUCTS_SQL = """SELECT CAST(count(design_no) AS BIGINT) AS enriched_products FROM dim_product"""

TOP_CITIES_PER_STATE_SQL = f"""
WITH cities AS (
  SELECT {_k('l.ship_state')} AS sk, {_k('l.ship_city')} AS ck,
         first(l.ship_city ORDER BY f.fact_id) AS ship_city, min(f.fact_id) AS first_fact, {ORDERS}
  FROM fact f JOIN dim_location l ON f.location_key = l.location_key GROUP BY 1, 2),
states AS (
  SELECT {_k('l.ship_state')} AS sk, first(l.ship_state ORDER BY f.fact_id) AS ship_state
  FROM fact f JOIN dim_location l ON f.location_key = l.location_key GROUP BY 1),
ranked AS (
  SELECT cities.*, row_number() OVER (PARTITION BY sk ORDER BY orders DESC, first_fact) AS rn FROM cities)
SELECT states.ship_state, ranked.ship_city, ranked.orders, CAST(ranked.rn AS INTEGER) AS rank
FROM ranked JOIN states ON ranked.sk = states.sk WHERE ranked.rn <= 3"""

ORDER_SUMMARY_SQL = f"""
SELECT f.order_id, {LINES}, CAST(coalesce(sum(f.qty), 0) AS BIGINT) AS units, {_money('f.amount')} AS gross_amount,
       {_money('f.line_revenue')} AS net_revenue, {CANCELLED} AS cancelled_lines, min(d.full_date) AS order_date,
       CASE WHEN {CANCELLED} = count(*) THEN 'cancelled' WHEN {CANCELLED} = 0 THEN 'kept' ELSE 'partial' END
         AS outcome
FROM fact f JOIN dim_date d ON f.date_key = d.date_key WHERE f.order_id IS NOT NULL GROUP BY f.order_id"""

PARTIALLY_CANCELLED_ORDERS_SQL = f"""
SELECT f.order_id, {LINES}, {CANCELLED} AS cancelled_lines,
       {_money('CASE WHEN f.is_cancelled = 1 THEN f.amount END')} AS cancelled_amount,
       {_money('f.line_revenue')} AS net_revenue
FROM fact f WHERE f.order_id IS NOT NULL GROUP BY f.order_id
HAVING {CANCELLED} > 0 AND {CANCELLED} < count(*)"""

CATEGORY_PAIR_CO_ORDERS_SQL = f"""
WITH oc AS (
  SELECT DISTINCT f.order_id, coalesce({_k('p.category')}, chr(0) || 'null') AS ck
  FROM fact f JOIN dim_product p ON f.product_key = p.product_key WHERE f.order_id IS NOT NULL),
names AS (
  SELECT coalesce({_k('p.category')}, chr(0) || 'null') AS ck, first(p.category ORDER BY f.fact_id) AS category
  FROM fact f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1),
pairs AS (
  SELECT a.ck AS ka, b.ck AS kb, count(DISTINCT a.order_id) AS orders
  FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.ck < b.ck GROUP BY 1, 2),
named AS (SELECT na.category AS ca, nb.category AS cb, orders FROM pairs
          JOIN names na ON pairs.ka = na.ck JOIN names nb ON pairs.kb = nb.ck),
ordered AS (
  SELECT *, cb IS NULL OR (ca IS NOT NULL AND (lower(ca) < lower(cb) OR (lower(ca) = lower(cb) AND ca <= cb)))
              AS a_first
  FROM named)
SELECT CASE WHEN a_first THEN ca ELSE cb END AS category_a, CASE WHEN a_first THEN cb ELSE ca END AS category_b,
       CAST(orders AS BIGINT) AS orders
FROM ordered"""

# an order line: all text fields but the two statuses
_LINE = ("order_id, date_text, fulfilment, sales_channel, ship_service_level, style, sku, category, size, asin, qty, currency, "
         "amount, ship_city, ship_state, ship_postal_code, ship_country, promotion_ids, b2b, fulfilled_by")

FULFILMENT_EFFECT_SQL = f"""
WITH t AS (
  SELECT f.fact_id, f.is_cancelled, ch.fulfilment,
         avg(f.is_cancelled) OVER (PARTITION BY {_k('p.category')}, {_k('l.ship_state')}) AS rate
  FROM fact f JOIN dim_channel ch USING (channel_key) JOIN dim_product p USING (product_key)
  JOIN dim_location l USING (location_key)),
g AS (
  SELECT first(fulfilment ORDER BY fact_id) AS fulfilment, CAST(count(*) AS BIGINT) AS lines,
         CAST(sum(is_cancelled) AS BIGINT) AS cancelled_lines, sum(rate) AS expected_cancelled
  FROM t GROUP BY {_k('fulfilment')})
SELECT *, cancelled_lines / nullif(expected_cancelled, 0) AS ratio,
       cancelled_lines / nullif(expected_cancelled, 0) * 100 * (SELECT avg(is_cancelled) FROM fact) AS adjusted_rate_pct
FROM g"""

CANCELLATION_ALERTS_SQL = f"""
WITH t AS (
  SELECT {_k('ch.fulfilment')} AS g, d.full_date, f.fact_id, f.is_cancelled, ch.fulfilment
  FROM fact f JOIN dim_channel ch USING (channel_key) JOIN dim_date d USING (date_key)),
names AS (SELECT g, first(fulfilment ORDER BY fact_id) AS fulfilment FROM t GROUP BY g),
days AS (SELECT g, full_date, CAST(count(*) AS HUGEINT) AS n, CAST(sum(is_cancelled) AS HUGEINT) AS x FROM t GROUP BY g, full_date),
w AS (
  SELECT a.g, a.full_date, a.n, a.x, CAST(sum(b.n) AS HUGEINT) AS bn, CAST(sum(b.x) AS HUGEINT) AS bx
  FROM days a JOIN days b ON a.g = b.g AND b.full_date BETWEEN a.full_date - 28 AND a.full_date - 1
  GROUP BY a.g, a.full_date, a.n, a.x)
SELECT fulfilment, full_date, CAST(n AS BIGINT) AS lines, CAST(x AS BIGINT) AS cancelled_lines,
       100.0::DOUBLE * x / n AS cancellation_rate_pct, 100.0::DOUBLE * bx / bn AS baseline_rate_pct,
       CAST(x * bn - bx * n AS DOUBLE) / sqrt(CAST(n * bx * (bn - bx) AS DOUBLE)) AS score
FROM w JOIN names USING (g)
WHERE n >= 20 AND bx > 0 AND bx < bn AND x * bn > bx * n AND (x * bn - bx * n) * (x * bn - bx * n) > 9 * n * bx * (bn - bx)"""

_HOTSPOT_ATTRIBUTES = {"fulfilment": "ch", "sales_channel": "ch", "b2b": "ch", "category": "p", "size": "p", "ship_state": "l"}
_KEYS = ", ".join(f"k_{a}" for a in _HOTSPOT_ATTRIBUTES)
# k_ columns hold '=' and the match key of a fixed value, '=' alone for NULL, and '' where the attribute isn't fixed
CANCELLATION_HOTSPOTS_SQL = f"""
WITH t AS (
  SELECT f.fact_id, f.is_cancelled, {", ".join(f"{d}.{a}" for a, d in _HOTSPOT_ATTRIBUTES.items())},
         {", ".join(f"concat('=', {_k(f'{d}.{a}')}) AS k_{a}" for a, d in _HOTSPOT_ATTRIBUTES.items())}
  FROM fact f JOIN dim_channel ch USING (channel_key) JOIN dim_product p USING (product_key) JOIN dim_location l USING (location_key)),
masks AS (SELECT range AS m FROM range(64) WHERE bit_count(range) <= 3),
combos AS (
  SELECT m, {", ".join(f"CASE WHEN m & {1 << i} > 0 THEN k_{a} ELSE '' END AS k_{a}" for i, a in enumerate(_HOTSPOT_ATTRIBUTES))},
         CAST(count(*) AS HUGEINT) AS n, CAST(sum(is_cancelled) AS HUGEINT) AS x
  FROM t, masks GROUP BY ALL),
tops AS (
  SELECT a.*, first(b.n ORDER BY b.x / b.n DESC) AS bn, first(b.x ORDER BY b.x / b.n DESC) AS bx
  FROM combos a JOIN combos b ON a.m & b.m = b.m AND bit_count(a.m) = bit_count(b.m) + 1
   AND {" AND ".join(f"b.k_{a} = CASE WHEN b.m & {1 << i} > 0 THEN a.k_{a} ELSE '' END" for i, a in enumerate(_HOTSPOT_ATTRIBUTES))}
  GROUP BY ALL)
SELECT concat_ws(',', {", ".join(f"CASE WHEN m & {1 << i} > 0 THEN '{a}' END" for i, a in enumerate(_HOTSPOT_ATTRIBUTES))}) AS attributes,
       {", ".join(f"(SELECT first({a} ORDER BY fact_id) FROM t WHERE t.k_{a} = tops.k_{a}) AS {a}" for a in _HOTSPOT_ATTRIBUTES)},
       CAST(n AS BIGINT) AS lines, CAST(x AS BIGINT) AS cancelled_lines, 100.0::DOUBLE * x / n AS cancellation_rate_pct,
       100.0::DOUBLE * bx / bn AS simpler_rate_pct, CAST(x * bn - bx * n AS DOUBLE) / sqrt(CAST(n * bx * (bn - bx) AS DOUBLE)) AS score
FROM tops WHERE n >= 20 AND bx > 0 AND bx < bn AND x * bn > bx * n
  AND (x * bn - bx * n) * (x * bn - bx * n) > 9 * n * bx * (bn - bx)"""

_REPAIRED = """coalesce(
  CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(date_text), '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(trim(date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(date_text), '%m/%d/%Y') END,
  CASE WHEN regexp_full_match(trim(date_text), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(date_text), '%m-%d-%Y') END,
  CASE WHEN regexp_full_match(trim(date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
    regexp_replace(trim(date_text), '/([0-9]{2})$', CASE WHEN right(trim(date_text), 2) >= '70' THEN '/19\\1' ELSE '/20\\1' END), '%m/%d/%Y') END)"""
REPAIRED_DATES_SQL = f"""
SELECT 'sales' AS source, raw_id, date_text, CAST({_REPAIRED} AS DATE) AS repaired_date
FROM raw_sales JOIN (SELECT sales_id AS raw_id FROM clean WHERE sale_date IS NULL) USING (raw_id)
UNION ALL
SELECT 'international', raw_id, date_text, CAST({_REPAIRED} AS DATE)
FROM raw_international_sales JOIN (SELECT raw_id FROM intl WHERE sale_date IS NULL) USING (raw_id)"""

PROMOTION_PERFORMANCE_SQL = f"""
WITH t AS (
  SELECT f.*, list_distinct(list_filter(list_transform(string_split(upper(coalesce(r.promotion_ids, '')), ','),
                                                       lambda c: trim(c)), lambda c: c <> '')) AS codes
  FROM fact f JOIN raw_sales r ON r.raw_id = f.fact_id),
f AS (SELECT unnest(CASE WHEN len(codes) = 0 THEN [''] ELSE codes END) AS promotion_id, order_id, is_cancelled, line_revenue FROM t)
SELECT promotion_id, {LINES}, {ORDERS}, {CANCELLED} AS cancelled_lines, {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct,
       {_money('f.line_revenue')} AS net_revenue
FROM f GROUP BY promotion_id"""

RESTATED_HEADLINES_SQL = f"""
WITH t AS (
  SELECT f.*, {_k('ch.fulfilment')} AS g, ch.fulfilment,
         coalesce(r.order_id, '') = '' OR f.fact_id = max(f.fact_id) OVER (
           PARTITION BY {', '.join('r.' + c for c in _LINE.split(', '))}) AS latest
  FROM fact f JOIN raw_sales r ON r.raw_id = f.fact_id JOIN dim_channel ch USING (channel_key)),
names AS (SELECT g, first(fulfilment ORDER BY fact_id) AS fulfilment FROM t GROUP BY g),
b AS (SELECT 'loaded' AS basis, * FROM t UNION ALL SELECT 'current', * FROM t WHERE latest),
sums AS (
  SELECT basis, g, {LINES}, {ORDERS}, {_money('f.line_revenue')} AS net_revenue, {CANCELLED} AS cancelled
  FROM b f GROUP BY GROUPING SETS ((basis), (basis, g)))
SELECT basis, fulfilment, lines, orders, net_revenue, CAST(net_revenue AS DOUBLE) / nullif(orders, 0) AS net_aov,
       100.0::DOUBLE * cancelled / lines AS cancellation_rate_pct
FROM sums LEFT JOIN names USING (g)"""

SALES_AS_REPORTED_SQL = f"""
WITH names AS (SELECT raw_id, min(raw_id) OVER (PARTITION BY {_LINE}) AS line FROM raw_sales),
t AS (
  SELECT f.*, d.year_num, d.month_num, CASE WHEN f.order_id <> '' THEN names.line ELSE f.fact_id END AS line,
         (SELECT min(landed_at) FROM sales_landings WHERE f.fact_id BETWEEN first_raw_id AND last_raw_id) AS arrival
  FROM fact f JOIN names ON names.raw_id = f.fact_id JOIN dim_date d USING (date_key)),
months AS (SELECT DISTINCT CAST(date_trunc('month', arrival) AS DATE) AS report_month FROM t WHERE arrival IS NOT NULL),
known AS (
  SELECT * FROM months JOIN t ON arrival IS NULL OR arrival < report_month + INTERVAL 1 MONTH
  QUALIFY fact_id = max(fact_id) OVER (PARTITION BY report_month, line)),
sums AS (
  SELECT report_month, year_num, month_num, {LINES}, {ORDERS}, {_money('f.line_revenue')} AS net_revenue,
         {_rate(CANCELLED, 'count(*)')} AS cancellation_rate_pct
  FROM known f GROUP BY ALL)
SELECT *, CAST(net_revenue - lag(net_revenue) OVER (PARTITION BY year_num, month_num ORDER BY report_month) AS DECIMAL(22,2)) AS net_revision
FROM sums"""

_MEMBERS_LEFT = "min(sales_id) AS first_sales_id, CAST(count(*) FILTER (WHERE in_fact) AS BIGINT) AS fact_lines FROM rest"
WITHDRAW_LANDING_SQL = f"""
WITH file AS (SELECT * FROM sales_landings ORDER BY landed_at NULLS LAST, landing_id LIMIT 1),
rest AS (
  SELECT *, sale_date IS NOT NULL AND coalesce(sku, '') <> '' AS in_fact FROM clean
  WHERE NOT EXISTS (SELECT 1 FROM file WHERE sales_id BETWEEN first_raw_id AND last_raw_id))
SELECT 'dim_date' AS table_name, date_key AS member_key, {_MEMBERS_LEFT} JOIN dim_date ON sale_date = full_date GROUP BY ALL
UNION ALL
SELECT 'dim_product', product_key, {_MEMBERS_LEFT} JOIN dim_product p ON {_k('rest.sku')} = p.k GROUP BY ALL
UNION ALL
SELECT 'dim_location', location_key, {_MEMBERS_LEFT} JOIN dim_location l
  ON {_fk('rest.ship_city')} = l.k1 AND {_fk('rest.ship_state')} = l.k2 AND {_fk('rest.ship_country')} = l.k3 GROUP BY ALL
UNION ALL
SELECT 'dim_channel', channel_key, {_MEMBERS_LEFT} JOIN dim_channel c
  ON {_fk('rest.sales_channel')} = c.k1 AND {_fk('rest.fulfilment')} = c.k2 AND {_fk('rest.b2b')} = c.k3 GROUP BY ALL"""

_AMOUNT_FORM = "'₹?([0-9]+|[0-9]{1,3}(,[0-9]{2,3})*,[0-9]{3})(\\.[0-9]+)?'"
#: A complete statement, as its star differs from the shared one.
REPAIRED_STAR_SQL = "WITH " + star_ctes(
    sales=f"""(SELECT * REPLACE (CASE WHEN regexp_full_match(amount, {_AMOUNT_FORM}) THEN replace(replace(amount, '₹', ''), ',', '')
                                      ELSE amount END AS amount)
               FROM (SELECT raw_id, index_no, trim(COLUMNS(* EXCLUDE (raw_id, index_no))) FROM raw_sales))""",
    master="(SELECT raw_id, row_no, trim(COLUMNS(* EXCLUDE (raw_id, row_no))) FROM raw_product_master)",
    other_date=_REPAIRED) + " SELECT * FROM fact"

LATE_ORDERS_SQL = """
WITH o AS (
  SELECT order_id, min(sales_id) AS first_raw_id, first(sale_date ORDER BY sales_id) AS order_date
  FROM clean WHERE sale_date IS NOT NULL AND order_id <> '' GROUP BY order_id),
w AS (
  SELECT *, list_sort(list_concat(
           list(order_date) OVER (ORDER BY first_raw_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           list(order_date) OVER (ORDER BY first_raw_id ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING))) AS near
  FROM o),
m AS (SELECT order_id, first_raw_id, order_date, near[(len(near) + 1) // 2] AS neighbour_date FROM w)
SELECT *, CAST(neighbour_date - order_date AS INTEGER) AS gap_days FROM m WHERE neighbour_date - order_date BETWEEN 3 AND 365"""

REPEATED_STATUS_LINES_SQL = f"""
WITH t AS (
  SELECT raw_id, order_id, sku, status, lag(raw_id) OVER w AS previous_raw_id, lag(status) OVER w AS previous_status
  FROM raw_sales WHERE order_id <> '' WINDOW w AS (PARTITION BY {_LINE} ORDER BY raw_id))
SELECT raw_id, previous_raw_id, order_id, sku, previous_status, status, raw_id - previous_raw_id AS id_gap
FROM t WHERE previous_raw_id IS NOT NULL AND {_fk('status')} <> {_fk('previous_status')}"""

_SKU_FORM = "'[^-]+(-[^-]+){2,}'"
_SHIFTED = (f"coalesce(regexp_full_match(trim(style), {_SKU_FORM}), false) "
            f"AND NOT coalesce(regexp_full_match(trim(sku), {_SKU_FORM}), false)")
SHIFTED_INTERNATIONAL_ROWS_SQL = f"""
SELECT raw_id, style, sku, size, split_part(trim(style), '-', 1) AS repaired_style, trim(style) AS repaired_sku,
       trim(sku) AS repaired_size
FROM raw_international_sales WHERE {_SHIFTED}"""

BUILD_FACT_WHOLESALE_SQL = f"""
WITH i AS (
  SELECT raw_id, sale_date, CASE WHEN {_SHIFTED} THEN trim(style) ELSE sku END AS sku, pcs, rate, gross_amount,
         {_k("trim(coalesce(customer, ''))")} AS ck
  FROM intl),
customers AS (SELECT ck, CAST(row_number() OVER (ORDER BY min(raw_id)) AS BIGINT) AS customer_key FROM i GROUP BY ck)
SELECT raw_id AS wholesale_id, date_key, product_key, customer_key, i.sku, pcs, rate, gross_amount
FROM i JOIN customers USING (ck) LEFT JOIN dim_date d ON d.full_date = i.sale_date LEFT JOIN dim_product p ON p.k = {_k('i.sku')}"""

_STAGED_SALES_COLUMNS = ("raw_id, index_no, order_id, date_text, status, fulfilment, sales_channel, ship_service_level, "
                         "style, sku, category, size, asin, courier_status, qty, currency, amount, ship_city, "
                         "ship_state, ship_postal_code, ship_country, promotion_ids, b2b, fulfilled_by")

STAGE_SALES_EXPORT_SQL = f"SELECT {_STAGED_SALES_COLUMNS} FROM raw_sales"
STAGE_INTERNATIONAL_EXPORT_SQL = ("SELECT raw_id, row_no, date_text, customer, sku, style, size, pcs, rate, gross_amount "
                                  "FROM raw_international_sales")
STAGE_PRODUCT_MASTER_SQL = "SELECT raw_id, row_no, sku, design_no, stock, category, size FROM raw_product_master"

EXTRACT_PHASE_SQL = """
SELECT 'raw_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_sales UNION ALL
SELECT 'raw_international_sales', CAST(count(*) AS BIGINT) FROM raw_international_sales UNION ALL
SELECT 'raw_product_master', CAST(count(*) AS BIGINT) FROM raw_product_master"""

ROW_COUNTS_SQL = EXTRACT_PHASE_SQL + """ UNION ALL
SELECT 'sales_clean', CAST(count(*) AS BIGINT) FROM clean UNION ALL
SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date UNION ALL
SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product UNION ALL
SELECT 'dim_location', CAST(count(*) AS BIGINT) FROM dim_location UNION ALL
SELECT 'dim_channel', CAST(count(*) AS BIGINT) FROM dim_channel UNION ALL
SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact"""

RECONCILE_HANDOFFS_SQL = """
WITH n AS (SELECT (SELECT count(*) FROM raw_sales) AS e, (SELECT count(*) FROM s) AS st,
                  (SELECT count(*) FROM clean) AS c, (SELECT count(*) FROM fact) AS f)
SELECT 'extract' AS handoff, CAST(e AS BIGINT) AS rows_in, CAST(st AS BIGINT) AS rows_out,
       CAST(e - st AS BIGINT) AS difference FROM n UNION ALL
SELECT 'transform', CAST(st AS BIGINT), CAST(c AS BIGINT), CAST(st - c AS BIGINT) FROM n UNION ALL
SELECT 'load', CAST(c AS BIGINT), CAST(f AS BIGINT), CAST(c - f AS BIGINT) FROM n"""

STAGING_PREVIEW_SQL = """
SELECT * FROM (SELECT 'raw_sales' AS table_name, raw_id, index_no AS position, sku, style FROM raw_sales
               ORDER BY raw_id LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'raw_international_sales', raw_id, row_no, sku, style FROM raw_international_sales
                         ORDER BY raw_id LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'raw_product_master', raw_id, row_no, sku, CAST(NULL AS VARCHAR)
                         FROM raw_product_master ORDER BY raw_id LIMIT 10)"""


def _width_checks(table: str, widths: dict[str, int | None]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, raw_id, CAST(length({c}) AS INTEGER) AS value_length "
        f"FROM {table} WHERE length({c}) > {w}"
        for c, w in widths.items() if w is not None
    ]
    return " UNION ALL ".join(parts)


def _width_violations_sql() -> str:
    from martstar.sources.layouts import INTERNATIONAL, PRODUCTS, SALES

    return " UNION ALL ".join(_width_checks(layout.table, layout.widths) for layout in (SALES, INTERNATIONAL, PRODUCTS))


WIDTH_VIOLATIONS_SQL = _width_violations_sql()

CLEAN_SALES_SQL = """
SELECT sales_id, order_id, sale_date, sku, style, category, size, qty, amount, status, fulfilment, sales_channel,
       courier_status, ship_city, ship_state, ship_country, b2b, fulfilled_by, is_cancelled, line_revenue,
       is_returned, is_successful
FROM clean"""

DATE_PARSE_PREVIEW_SQL = """
SELECT c.sales_id AS raw_id, s.date_text, c.sale_date AS converted_date
FROM clean c JOIN s ON c.sales_id = s.raw_id ORDER BY c.sales_id LIMIT 20"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT first(status ORDER BY raw_id) AS status, CAST(count(*) AS BIGINT) AS line_count FROM s GROUP BY {_k('status')}"""

_DUPLICATE_FIGURES = f"""
  SELECT CAST(count(*) AS BIGINT) AS total_rows,
         CAST(count(DISTINCT {_k("order_id || '-' || sku")}) AS BIGINT) AS unique_order_lines
  FROM s"""

DUPLICATE_PROFILE_SQL = f"""
SELECT total_rows, unique_order_lines, total_rows - unique_order_lines AS duplicate_rows FROM ({_DUPLICATE_FIGURES})"""

MISSING_VALUES_SQL = """
SELECT CAST(count(*) FILTER (WHERE coalesce(amount, '') = '') AS BIGINT) AS missing_amounts,
       CAST(count(*) FILTER (WHERE coalesce(date_text, '') = '') AS BIGINT) AS missing_dates,
       CAST(count(*) FILTER (WHERE coalesce(sku, '') = '') AS BIGINT) AS missing_skus
FROM s"""

DISTINCT_SKUS_SQL = f"SELECT CAST(count(DISTINCT {_k('sku')}) AS BIGINT) AS distinct_skus FROM s"

MASTER_COVERAGE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS distinct_skus, CAST(count(m.k) AS BIGINT) AS skus_in_master
FROM (SELECT DISTINCT {_k('sku')} AS k FROM s WHERE sku IS NOT NULL) x
LEFT JOIN (SELECT DISTINCT {_k('sku')} AS k FROM raw_product_master WHERE sku IS NOT NULL) m ON x.k = m.k"""

UNPARSED_DATES_SQL = "SELECT CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS unparsed_dates FROM clean"

CANCELLED_SPLIT_SQL = "SELECT is_cancelled, CAST(count(*) AS BIGINT) AS line_count FROM clean GROUP BY is_cancelled"

TOP_CATEGORIES_SQL = f"""
SELECT category, revenue FROM (
  SELECT first(category ORDER BY sales_id) AS category, CAST(round(sum(line_revenue), 0) AS DECIMAL(22,0)) AS revenue
  FROM clean GROUP BY {_k('category')})
ORDER BY revenue DESC NULLS LAST, lower(category) NULLS LAST LIMIT 10"""


def _kind(c: str, integer: bool) -> str:
    p = "[+-]?[0-9]+" if integer else "[+-]?[0-9]*\\.?[0-9]+"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '' THEN 'empty' "
            f"WHEN regexp_full_match({c}, ' *{p}') THEN 'clean' "
            f"WHEN regexp_matches({c}, '^ *{p}') THEN 'partial' ELSE 'none' END")


COERCED_VALUES_REPORT_SQL = f"""
WITH k AS (SELECT {_kind('qty', True)} AS qk, {_kind('amount', False)} AS ak FROM s),
kinds AS (SELECT unnest(['empty', 'partial', 'none']) AS kind)
SELECT 'qty' AS column_name, kinds.kind, CAST((SELECT count(*) FROM k WHERE qk = kinds.kind) AS BIGINT) AS value_count
FROM kinds UNION ALL
SELECT 'amount', kinds.kind, CAST((SELECT count(*) FROM k WHERE ak = kinds.kind) AS BIGINT) FROM kinds"""

BUILD_DIM_DATE_SQL = "SELECT * FROM dim_date"
BUILD_DIM_PRODUCT_SQL = "SELECT product_key, sku, style, category, size, design_no, stock FROM dim_product"
BUILD_DIM_LOCATION_SQL = "SELECT location_key, ship_city, ship_state, ship_country FROM dim_location"
BUILD_DIM_CHANNEL_SQL = "SELECT channel_key, sales_channel, fulfilment, b2b FROM dim_channel"
BUILD_FACT_SALES_SQL = "SELECT * FROM fact"

DIMENSION_MISMATCHES_SQL = f"""
SELECT 'date' AS dimension, CAST(count(*) FILTER (WHERE d.full_date IS NULL) AS BIGINT) AS mismatched_lines
FROM clean c LEFT JOIN dim_date d ON c.sale_date = d.full_date UNION ALL
SELECT 'product', CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT)
FROM clean c LEFT JOIN dim_product p ON {_k('c.sku')} = p.k UNION ALL
SELECT 'location', CAST(count(*) FILTER (WHERE l.k1 IS NULL) AS BIGINT)
FROM clean c LEFT JOIN dim_location l ON {_fk('c.ship_city')} = l.k1 AND {_fk('c.ship_state')} = l.k2
                                      AND {_fk('c.ship_country')} = l.k3 UNION ALL
SELECT 'channel', CAST(count(*) FILTER (WHERE ch.k1 IS NULL) AS BIGINT)
FROM clean c LEFT JOIN dim_channel ch ON {_fk('c.sales_channel')} = ch.k1 AND {_fk('c.fulfilment')} = ch.k2
                                     AND {_fk('c.b2b')} = ch.k3"""

LOAD_PHASE_SQL = f"""
SELECT 'sales_clean_rows' AS check_name, CAST(count(*) AS BIGINT) AS value FROM clean UNION ALL
SELECT 'dim_date_rows', CAST(count(*) AS BIGINT) FROM dim_date UNION ALL
SELECT 'dim_product_rows', CAST(count(*) AS BIGINT) FROM dim_product UNION ALL
SELECT 'dim_location_rows', CAST(count(*) AS BIGINT) FROM dim_location UNION ALL
SELECT 'dim_channel_rows', CAST(count(*) AS BIGINT) FROM dim_channel UNION ALL
SELECT 'fact_sales_rows', CAST(count(*) AS BIGINT) FROM fact UNION ALL
SELECT 'enriched_products', CAST(count(design_no) AS BIGINT) FROM dim_product UNION ALL
SELECT dimension || '_mismatches', mismatched_lines FROM ({DIMENSION_MISMATCHES_SQL})"""

TRANSFORM_PHASE_SQL = f"""
WITH d AS ({_DUPLICATE_FIGURES}), m AS ({MISSING_VALUES_SQL}), cov AS ({MASTER_COVERAGE_SQL}),
cl AS (SELECT CAST(count(*) AS BIGINT) AS clean_rows,
              CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS unparsed_dates,
              CAST(count(*) FILTER (WHERE is_cancelled = 1) AS BIGINT) AS cancelled_lines,
              CAST(count(*) FILTER (WHERE is_cancelled = 0) AS BIGINT) AS other_lines FROM clean)
SELECT 'total_rows' AS check_name, total_rows AS value FROM d UNION ALL
SELECT 'unique_order_lines', unique_order_lines FROM d UNION ALL
SELECT 'duplicate_rows', total_rows - unique_order_lines FROM d UNION ALL
SELECT 'missing_amounts', missing_amounts FROM m UNION ALL
SELECT 'missing_dates', missing_dates FROM m UNION ALL
SELECT 'missing_skus', missing_skus FROM m UNION ALL
SELECT 'distinct_skus', distinct_skus FROM cov UNION ALL
SELECT 'skus_in_master', skus_in_master FROM cov UNION ALL
SELECT 'clean_rows', clean_rows FROM cl UNION ALL
SELECT 'unparsed_dates', unparsed_dates FROM cl UNION ALL
SELECT 'cancelled_lines', cancelled_lines FROM cl UNION ALL
SELECT 'other_lines', other_lines FROM cl"""

FULL_REFRESH_SQL = RECONCILE_HANDOFFS_SQL

UNIQUE_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT 'dim_date' AS table_name, 'date_key' AS key_name, coalesce(CAST(date_key AS VARCHAR), 'NULL') AS key_value,
         CAST(count(*) AS BIGINT) AS occurrences FROM dim_date GROUP BY date_key
         HAVING count(*) > 1 OR date_key IS NULL
  UNION ALL
  SELECT 'dim_date', 'full_date', CAST(full_date AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_date
         GROUP BY full_date HAVING count(*) > 1
  UNION ALL
  SELECT 'dim_product', 'product_key', coalesce(CAST(product_key AS VARCHAR), 'NULL'), CAST(count(*) AS BIGINT)
         FROM dim_product GROUP BY product_key HAVING count(*) > 1 OR product_key IS NULL
  UNION ALL
  SELECT 'dim_product', 'sku', min(sku), CAST(count(*) AS BIGINT) FROM dim_product GROUP BY {_k('sku')}
         HAVING count(*) > 1
  UNION ALL
  SELECT 'dim_location', 'location_key', coalesce(CAST(location_key AS VARCHAR), 'NULL'), CAST(count(*) AS BIGINT)
         FROM dim_location GROUP BY location_key HAVING count(*) > 1 OR location_key IS NULL
  UNION ALL
  SELECT 'dim_channel', 'channel_key', coalesce(CAST(channel_key AS VARCHAR), 'NULL'), CAST(count(*) AS BIGINT)
         FROM dim_channel GROUP BY channel_key HAVING count(*) > 1 OR channel_key IS NULL
  UNION ALL
  SELECT 'fact_sales', 'fact_id', coalesce(CAST(fact_id AS VARCHAR), 'NULL'), CAST(count(*) AS BIGINT)
         FROM fact GROUP BY fact_id HAVING count(*) > 1 OR fact_id IS NULL)"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'date' AS dimension, f.fact_id, f.date_key AS key_value FROM fact f
  WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date) UNION ALL
SELECT 'product', f.fact_id, f.product_key FROM fact f
  WHERE f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM dim_product) UNION ALL
SELECT 'location', f.fact_id, f.location_key FROM fact f
  WHERE f.location_key IS NOT NULL AND f.location_key NOT IN (SELECT location_key FROM dim_location) UNION ALL
SELECT 'channel', f.fact_id, f.channel_key FROM fact f
  WHERE f.channel_key IS NOT NULL AND f.channel_key NOT IN (SELECT channel_key FROM dim_channel)"""

REJECTED_FACT_LINES_SQL = "SELECT * FROM rejected"

RECONCILE_REVENUE_SQL = f"""
WITH t AS (
  SELECT (SELECT {_money('amount')} FROM clean) AS ca, (SELECT {_money('amount')} FROM fact) AS fa,
         (SELECT {_money('amount')} FROM rejected) AS ra,
         (SELECT {_money('line_revenue')} FROM clean) AS cl, (SELECT {_money('line_revenue')} FROM fact) AS fl,
         (SELECT {_money('line_revenue')} FROM rejected) AS rl)
SELECT 'amount' AS measure, ca AS clean_total, fa AS fact_total, ra AS rejected_total,
       CAST(ca - fa - ra AS DECIMAL(22,2)) AS difference FROM t UNION ALL
SELECT 'line_revenue', cl, fl, rl, CAST(cl - fl - rl AS DECIMAL(22,2)) FROM t"""

EXACT_DUPLICATE_LINES_SQL = f"""
SELECT CAST(min(raw_id) AS BIGINT) AS first_raw_id, CAST(count(*) AS BIGINT) AS copies, order_id, sku
FROM s GROUP BY {', '.join(c for c in _STAGED_SALES_COLUMNS.split(', ') if c not in ('raw_id', 'index_no'))}
HAVING count(*) >= 2"""

LOCATION_SPELLING_VARIANTS_SQL = f"""
SELECT first(coalesce(ship_city, '') ORDER BY sales_id) AS ship_city,
       CAST(count(DISTINCT coalesce(ship_city, '')) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS lines
FROM clean GROUP BY {_fk('ship_city')} HAVING count(DISTINCT coalesce(ship_city, '')) >= 2"""

PRODUCT_MASTER_CONFLICTS_SQL = f"""
SELECT first(sku ORDER BY raw_id) AS sku, CAST(min(raw_id) AS BIGINT) AS first_raw_id,
       CAST(count(*) AS BIGINT) AS master_rows,
       CAST(count(DISTINCT (design_no, stock)) AS BIGINT) AS variants
FROM raw_product_master WHERE sku IS NOT NULL GROUP BY {_k('sku')}
HAVING count(DISTINCT (design_no, stock)) >= 2"""

CLEAN_INTERNATIONAL_SALES_SQL = "SELECT * FROM intl"

INTERNATIONAL_REVENUE_BY_CUSTOMER_SQL = f"""
WITH g AS (
  SELECT first(trim(coalesce(customer, '')) ORDER BY raw_id) AS customer, CAST(count(*) AS BIGINT) AS lines,
         CAST(sum(pcs) AS BIGINT) AS pieces, {_money('gross_amount')} AS gross_amount
  FROM intl GROUP BY {_k("trim(coalesce(customer, ''))")})
SELECT customer, lines, pieces, gross_amount, CAST(rank() OVER (ORDER BY gross_amount DESC) AS INTEGER) AS rank FROM g"""

COMBINED_MONTHLY_REVENUE_SQL = f"""
WITH dom AS (
  SELECT d.year_num, d.month_num, {_money('f.line_revenue')} AS domestic_net
  FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2),
wh AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year_num, CAST(month(sale_date) AS INTEGER) AS month_num,
         {_money('gross_amount')} AS international_gross
  FROM intl WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(dom.year_num, wh.year_num) AS year_num, coalesce(dom.month_num, wh.month_num) AS month_num,
       CAST(coalesce(domestic_net, 0) AS DECIMAL(22,2)) AS domestic_net,
       CAST(coalesce(international_gross, 0) AS DECIMAL(22,2)) AS international_gross,
       CAST(coalesce(domestic_net, 0) + coalesce(international_gross, 0) AS DECIMAL(23,2)) AS total
FROM dom FULL OUTER JOIN wh ON dom.year_num = wh.year_num AND dom.month_num = wh.month_num"""

LATEST_LINE_STATUS_SQL = """
SELECT order_id, sku, max(raw_id) AS raw_id, last(status ORDER BY raw_id) AS status, last(qty ORDER BY raw_id) AS qty,
       last(amount ORDER BY raw_id) AS amount, CAST(count(DISTINCT raw_id) AS BIGINT) AS versions
FROM s WHERE order_id IS NOT NULL AND sku IS NOT NULL GROUP BY order_id, sku"""

STREAM_DAILY_REVENUE_SQL = f"""
SELECT d.full_date AS sale_date, {LINES}, {_money('f.line_revenue')} AS net_revenue
FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.full_date"""

PRODUCT_REFERENCE_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (
  SELECT {_k('sku')} AS k, first(sku ORDER BY raw_id) AS sku, min(raw_id) AS first_raw_id
  FROM s WHERE sku IS NOT NULL AND sku <> '' GROUP BY 1),
na AS (SELECT DISTINCT {_k('sku')} AS k, asin FROM s WHERE sku IS NOT NULL AND sku <> '' AND asin IS NOT NULL
       AND asin <> ''),
edges AS (SELECT DISTINCT a.k AS a, b.k AS b FROM na a JOIN na b ON a.asin = b.asin),
reach(a, b) AS (SELECT k, k FROM nodes UNION SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a),
comp AS (SELECT reach.a AS k, min(n.first_raw_id) AS component_id FROM reach JOIN nodes n ON reach.b = n.k
         GROUP BY reach.a)
SELECT n.sku, CAST(n.first_raw_id AS BIGINT) AS first_raw_id, CAST(c.component_id AS BIGINT) AS component_id,
       CAST(count(*) OVER (PARTITION BY c.component_id) AS BIGINT) AS component_size
FROM nodes n JOIN comp c ON n.k = c.k"""


def with_star(select: str) -> str:
    """A complete statement: the shared star CTEs followed by ``select``."""
    body = select.strip()
    if body.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + STAR_CTES + ",\n" + body[len("WITH RECURSIVE"):].lstrip()
    if body.upper().startswith("WITH"):
        return "WITH " + STAR_CTES + ",\n" + body[4:].lstrip()
    return "WITH " + STAR_CTES + "\n" + body


# query name -> reference statement
REFERENCE_SQL = {
    "total_revenue": TOTAL_REVENUE_SQL,
    "average_order_value": AVERAGE_ORDER_VALUE_SQL,
    "cancellation_rate": CANCELLATION_RATE_SQL,
    "order_state_distribution": ORDER_STATE_DISTRIBUTION_SQL,
    "cancellation_by_fulfilment": CANCELLATION_BY_FULFILMENT_SQL,
    "revenue_by_fulfilment": REVENUE_BY_FULFILMENT_SQL,
    "b2b_vs_consumer": B2B_VS_CONSUMER_SQL,
    "cancellation_by_state": CANCELLATION_BY_STATE_SQL,
    "revenue_share_by_state": REVENUE_SHARE_BY_STATE_SQL,
    "return_rate_by_category": RETURN_RATE_BY_CATEGORY_SQL,
    "cancellation_by_category_size": CANCELLATION_BY_CATEGORY_SIZE_SQL,
    "cancellation_drivers": CANCELLATION_DRIVERS_SQL,
    "sales_performance": SALES_PERFORMANCE_SQL,
    "cancellation_lift_by_attribute": CANCELLATION_LIFT_BY_ATTRIBUTE_SQL,
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "sales_rollup_by_calendar": SALES_ROLLUP_BY_CALENDAR_SQL,
    "daily_revenue_running_total": DAILY_REVENUE_RUNNING_TOTAL_SQL,
    "top_skus_by_net_revenue": TOP_SKUS_BY_NET_REVENUE_SQL,
    "unmatched_skus": UNMATCHED_SKUS_SQL,
    "units_vs_stock": UNITS_VS_STOCK_SQL,
    "enriched_products": ENRICHED_PRODUCTS_SQL,
    "top_cities_per_state": TOP_CITIES_PER_STATE_SQL,
    "order_summary": ORDER_SUMMARY_SQL,
    "partially_cancelled_orders": PARTIALLY_CANCELLED_ORDERS_SQL,
    "category_pair_co_orders": CATEGORY_PAIR_CO_ORDERS_SQL,
    "fulfilment_effect": FULFILMENT_EFFECT_SQL,
    "cancellation_alerts": CANCELLATION_ALERTS_SQL,
    "promotion_performance": PROMOTION_PERFORMANCE_SQL,
    "restated_headlines": RESTATED_HEADLINES_SQL,
    "sales_as_reported": SALES_AS_REPORTED_SQL,
    "withdraw_landing": WITHDRAW_LANDING_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "repeated_status_lines": REPEATED_STATUS_LINES_SQL,
    "shifted_international_rows": SHIFTED_INTERNATIONAL_ROWS_SQL,
    "build_fact_wholesale": BUILD_FACT_WHOLESALE_SQL,
    "cancellation_hotspots": CANCELLATION_HOTSPOTS_SQL,
    "repaired_dates": REPAIRED_DATES_SQL,
    "stage_sales_export": STAGE_SALES_EXPORT_SQL,
    "stage_international_export": STAGE_INTERNATIONAL_EXPORT_SQL,
    "stage_product_master": STAGE_PRODUCT_MASTER_SQL,
    "extract_phase": EXTRACT_PHASE_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "staging_preview": STAGING_PREVIEW_SQL,
    "width_violations": WIDTH_VIOLATIONS_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "reconcile_handoffs": RECONCILE_HANDOFFS_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "transform_phase": TRANSFORM_PHASE_SQL,
    "date_parse_preview": DATE_PARSE_PREVIEW_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "duplicate_profile": DUPLICATE_PROFILE_SQL,
    "missing_values": MISSING_VALUES_SQL,
    "distinct_skus": DISTINCT_SKUS_SQL,
    "master_coverage": MASTER_COVERAGE_SQL,
    "unparsed_dates": UNPARSED_DATES_SQL,
    "cancelled_split": CANCELLED_SPLIT_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "coerced_values_report": COERCED_VALUES_REPORT_SQL,
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "build_dim_product": BUILD_DIM_PRODUCT_SQL,
    "build_dim_location": BUILD_DIM_LOCATION_SQL,
    "build_dim_channel": BUILD_DIM_CHANNEL_SQL,
    "build_fact_sales": BUILD_FACT_SALES_SQL,
    "load_phase": LOAD_PHASE_SQL,
    "dimension_mismatches": DIMENSION_MISMATCHES_SQL,
    "unique_violations": UNIQUE_VIOLATIONS_SQL,
    "foreign_key_violations": FOREIGN_KEY_VIOLATIONS_SQL,
    "rejected_fact_lines": REJECTED_FACT_LINES_SQL,
    "reconcile_revenue": RECONCILE_REVENUE_SQL,
    "exact_duplicate_lines": EXACT_DUPLICATE_LINES_SQL,
    "location_spelling_variants": LOCATION_SPELLING_VARIANTS_SQL,
    "product_master_conflicts": PRODUCT_MASTER_CONFLICTS_SQL,
    "clean_international_sales": CLEAN_INTERNATIONAL_SALES_SQL,
    "international_revenue_by_customer": INTERNATIONAL_REVENUE_BY_CUSTOMER_SQL,
    "combined_monthly_revenue": COMBINED_MONTHLY_REVENUE_SQL,
    "product_reference_components": PRODUCT_REFERENCE_COMPONENTS_SQL,
    "incremental_star_merge": BUILD_FACT_SALES_SQL,
}


def reference_statements() -> dict[str, str]:
    """Every reference statement, complete and ready for DuckDB."""
    return {name: with_star(sql) for name, sql in REFERENCE_SQL.items()} | {"repaired_star": REPAIRED_STAR_SQL}
