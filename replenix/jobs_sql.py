"""Plain SQL statements of what the jobs compute, for checking them.

Each constant is one DuckDB statement over the input tables registered as
views under their own names; it states a job's result independently of the
Spark code (tests compare the two). Jobs whose result is not fixed exactly
(approximations, the forecast, whole reports) have no statement.
"""

from __future__ import annotations

import re


def nk(x: str) -> str:
    """Normalised key: upper-cased, trimmed of spaces, tabs, no-break spaces."""
    return rf"upper(regexp_replace({x}, '^[ \t\x{{00A0}}]+|[ \t\x{{00A0}}]+$', '', 'g'))"


def ymd(x: str) -> str:
    return (rf"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
            rf"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def utc_date(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def dec(x: str) -> str:
    t = rf"regexp_replace({x}, '^[ \t\x{{00A0}}]+|[ \t\x{{00A0}}]+$', '', 'g')"
    return rf"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST({t} AS DOUBLE) END)"


def eff(p: str = "") -> str:
    return (f"COALESCE(NULLIF({p}outbound_qty, 0), NULLIF({p}prepare_qty, 0), "
            f"NULLIF({p}delivery_notice_qty, 0), {p}order_qty)")


REMAP = (f"CASE {nk('distributor_name')} "
         "WHEN 'CV LORADENT JAYA - HARBOR CITY' THEN 'PT ZELVORA NIAGA - HARBOR CITY' "
         "WHEN 'PT QUASTIRA DAGANG - WEST RIDGE' THEN 'PT BELMARO SUPLAI - WEST RIDGE' "
         f"ELSE {nk('distributor_name')} END")

FEED_COLS = ("order_no, customer_order_no, sku, distributor_name, region, brand, sales_order_type, order_date, "
             "sign_off_time, order_qty, delivery_notice_qty, prepare_qty, outbound_qty")

REMAPPED_SELL_THROUGH = f"""
SELECT {REMAP} AS distributor_name, {nk('product_id')} AS sku, brand, calendar_date, quantity
FROM sell_through
"""

_MONTHLY = f"""
monthly AS (
  SELECT {REMAP} AS distributor_name, {nk('product_id')} AS sku,
         CAST(date_trunc('month', calendar_date) AS DATE) AS month, SUM(quantity) AS monthly_qty
  FROM sell_through
  WHERE calendar_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'
  GROUP BY 1, 2, 3)
"""

MONTHLY_SELL_THROUGH = f"WITH {_MONTHLY} SELECT * FROM monthly"

ACTIVE_MONTH_AVERAGE = f"""
WITH {_MONTHLY}
SELECT distributor_name, sku, COALESCE(SUM(monthly_qty), 0) AS total_qty,
       COUNT(*) FILTER (WHERE monthly_qty <> 0) AS active_months,
       CASE WHEN COUNT(*) FILTER (WHERE monthly_qty <> 0) = 0 THEN 0
            ELSE COALESCE(SUM(monthly_qty), 0) / COUNT(*) FILTER (WHERE monthly_qty <> 0) END AS avg_am_qty
FROM monthly GROUP BY 1, 2
"""

CALENDAR_MONTH_AVERAGE = f"""
WITH {_MONTHLY}
SELECT distributor_name, sku, COALESCE(SUM(monthly_qty), 0) AS total_qty,
       COALESCE(SUM(monthly_qty), 0) / 3.0 AS last_month_qty
FROM monthly GROUP BY 1, 2
"""

_PEAKS = f"""
m AS (
  SELECT {nk('distributor_name')} AS distributor_name, {nk('product_id')} AS sku,
         CAST(date_trunc('month', calendar_date) AS DATE) AS month, SUM(quantity) AS q
  FROM sell_through
  WHERE calendar_date BETWEEN DATE '2025-05-01' AND DATE '2025-10-31'
  GROUP BY 1, 2, 3),
peaks AS (
  SELECT distributor_name, sku,
         MAX(q) FILTER (WHERE month >= DATE '2025-08-01') AS recent_peak,
         MAX(q) FILTER (WHERE month < DATE '2025-08-01') AS prior_peak
  FROM m GROUP BY 1, 2)
"""

PEAK_MONTH_DEMAND = f"WITH {_PEAKS} SELECT * FROM peaks"

PEAK_WITH_FALLBACK = f"""
WITH {_PEAKS}
SELECT distributor_name, sku,
       CASE WHEN recent_peak IS NULL OR recent_peak = 0 THEN prior_peak ELSE recent_peak END AS last_month_qty
FROM peaks
"""

_STOCK_DATES = f"""
sd AS (
  SELECT {nk('distributor')} AS distributor, MAX({ymd('date')}) AS current_stock_date
  FROM stock
  WHERE {nk('tagging')} = 'CURRENT STOCK' AND {ymd('date')} IS NOT NULL
  GROUP BY 1)
"""

LATEST_STOCK_DATE = f"WITH {_STOCK_DATES} SELECT * FROM sd"

EFFECTIVE_TRANSIT_QTY = f"""
SELECT order_no, customer_order_no, sku, distributor_name, order_qty, {eff()} AS in_transit_qty
FROM po_in_transit
"""

STACKED_ORDER_FEEDS = f"""
SELECT {FEED_COLS}, 'in_transit_from_it' AS source_table, CAST(1 AS BIGINT) AS source_priority FROM po_in_transit
UNION ALL SELECT {FEED_COLS}, 'in_transit_from_mtd', 2 FROM po_tracking_mtd
UNION ALL SELECT {FEED_COLS}, 'in_transit_from_lm_shipment', 3 FROM po_shipment_mtd
UNION ALL SELECT {FEED_COLS}, 'in_transit_from_lm_shipment_all', 4 FROM po_shipment_all
UNION ALL SELECT {FEED_COLS}, 'in_transit_from_lm_tracking_all', 5 FROM po_tracking_all
"""

_DIRECT = f"{nk('p.sales_order_type')} = 'GT DIRECT PURCHASE'"
_FRESH = f"COALESCE({utc_date('p.sign_off_time')} >= sd.current_stock_date, false)"
_OCT = "p.order_date >= DATE '2025-10-01' AND p.order_date < DATE '2025-11-01'"


def _feed(table: str, tag: str, prio: int, cond: str) -> str:
    if prio == 1:
        return (f"SELECT {', '.join('p.' + c.strip() for c in FEED_COLS.split(','))}, {eff('p.')} AS in_transit_qty, "
                f"CAST(NULL AS DATE) AS current_stock_date, '{tag}' AS source_table, CAST({prio} AS BIGINT) "
                f"AS source_priority FROM {table} p WHERE {_DIRECT}")
    return (f"SELECT {', '.join('p.' + c.strip() for c in FEED_COLS.split(','))}, {eff('p.')} AS in_transit_qty, "
            f"sd.current_stock_date, '{tag}' AS source_table, CAST({prio} AS BIGINT) AS source_priority "
            f"FROM {table} p LEFT JOIN sd ON {nk('p.distributor_name')} = sd.distributor "
            f"WHERE {_DIRECT} AND {cond}")


_OPEN = f"""
{_STOCK_DATES},
open_lines AS (
  {_feed('po_in_transit', 'in_transit_from_it', 1, '')}
  UNION ALL {_feed('po_tracking_mtd', 'in_transit_from_mtd', 2, _FRESH)}
  UNION ALL {_feed('po_shipment_mtd', 'in_transit_from_lm_shipment', 3, _FRESH + ' AND ' + _OCT)}
  UNION ALL {_feed('po_shipment_all', 'in_transit_from_lm_shipment_all', 4, _FRESH + ' AND ' + _OCT)}
  UNION ALL {_feed('po_tracking_all', 'in_transit_from_lm_tracking_all', 5,
                   '(p.sign_off_time IS NULL OR ' + _FRESH + ') AND ' + _OCT)})
"""

OPEN_ORDER_LINES = f"""
WITH {_OPEN}
SELECT order_no, customer_order_no, sku, distributor_name, source_priority, current_stock_date, in_transit_qty
FROM open_lines
"""

# Ties on priority and customer order no are broken by the remaining columns,
# NULLs first, as the Spark code does.
_TIE_OPEN = ", ".join(f"{c} NULLS FIRST" for c in [
    "order_no", "sku", "distributor_name", "region", "brand", "sales_order_type", "order_date", "sign_off_time",
    "order_qty", "delivery_notice_qty", "prepare_qty", "outbound_qty", "in_transit_qty", "current_stock_date",
    "source_table"])
_TIE_STACKED = ", ".join(f"{c} NULLS FIRST" for c in [
    "order_no", "sku", "distributor_name", "region", "brand", "sales_order_type", "order_date", "sign_off_time",
    "order_qty", "delivery_notice_qty", "prepare_qty", "outbound_qty", "source_table"])

IN_TRANSIT_REPORT = f"""
WITH {_OPEN},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY order_no, regexp_replace(customer_order_no, '_RES[0-9]?$', ''), {nk('sku')}
      ORDER BY source_priority, customer_order_no, {_TIE_OPEN}) AS rn
  FROM open_lines)
SELECT * FROM ranked WHERE rn = 1
"""

DEDUPED_ORDER_LINES = f"""
WITH s AS ({STACKED_ORDER_FEEDS}),
ranked AS (
  SELECT order_no, regexp_replace(customer_order_no, '_RES[0-9]?$', '') AS base_customer_order_no,
         {nk('sku')} AS sku, customer_order_no, source_priority,
         ROW_NUMBER() OVER (PARTITION BY order_no, regexp_replace(customer_order_no, '_RES[0-9]?$', ''), {nk('sku')}
                            ORDER BY source_priority, customer_order_no, {_TIE_STACKED}) AS rn
  FROM s)
SELECT order_no, base_customer_order_no, sku, customer_order_no, source_priority FROM ranked WHERE rn = 1
"""

_IN_TRANSIT_BY_SKU = f"""
{_STOCK_DATES},
itb AS (
  SELECT {nk('p.distributor_name')} AS distributor_name, {nk('p.sku')} AS sku, SUM({eff('p.')}) AS in_transit_qty
  FROM po_in_transit p LEFT JOIN sd ON {nk('p.distributor_name')} = sd.distributor
  WHERE p.sign_off_time IS NULL OR COALESCE({utc_date('p.sign_off_time')} >= sd.current_stock_date, false)
  GROUP BY 1, 2)
"""

IN_TRANSIT_BY_SKU = f"WITH {_IN_TRANSIT_BY_SKU} SELECT * FROM itb"

_STOCK_POSITION = f"""
{_IN_TRANSIT_BY_SKU},
onhand AS (
  SELECT {nk('distributor')} AS distributor, {nk('prod_id')} AS sku, stock AS on_q, CAST(NULL AS DOUBLE) AS it_q
  FROM stock
  WHERE {nk('tagging')} = 'CURRENT STOCK' AND NOT (date IS NOT NULL AND {ymd('date')} IS NULL)
  UNION ALL
  SELECT distributor_name, sku, NULL, in_transit_qty FROM itb),
pos AS (
  SELECT distributor, sku, COALESCE(SUM(on_q), 0) AS current_stock_qty, COALESCE(SUM(it_q), 0) AS in_transit_stock_qty,
         COALESCE(SUM(on_q), 0) + COALESCE(SUM(it_q), 0) AS total_stock
  FROM onhand GROUP BY 1, 2)
"""

STOCK_POSITION = f"WITH {_STOCK_POSITION} SELECT * FROM pos"

TAGGED_STOCK_POSITION = f"""
SELECT {nk('distributor')} AS distributor, {nk('prod_id')} AS sku,
       COALESCE(SUM(stock) FILTER (WHERE {nk('tagging')} = 'CURRENT STOCK'), 0) AS current_stock_qty,
       COALESCE(SUM(stock) FILTER (WHERE {nk('tagging')} = 'IN TRANSIT'), 0) AS in_transit_stock_qty,
       COALESCE(SUM(stock), 0) AS total_stock
FROM stock
WHERE NOT (date IS NOT NULL AND {ymd('date')} IS NULL)
GROUP BY 1, 2
"""

_SINCE = f"""
since AS (
  SELECT {nk('t.distributor_name')} AS distributor, {nk('t.product_id')} AS sku, SUM(t.quantity) AS st_since_stock_date
  FROM sell_through t JOIN sd ON {nk('t.distributor_name')} = sd.distributor
  WHERE {nk('t.brand')} = 'KAVEX' AND t.calendar_date > sd.current_stock_date AND t.calendar_date <= DATE '2025-11-20'
  GROUP BY 1, 2)
"""

SALES_SINCE_SNAPSHOT = f"WITH {_STOCK_DATES}, {_SINCE} SELECT * FROM since"

FLAG_BLOCKED_SUPPLY = f"""
SELECT p.sku, COALESCE(s.supply_control_status_gt, 'UNAVAILABLE') AS supply_control_status_gt,
       COALESCE({nk("COALESCE(s.supply_control_status_gt, 'UNAVAILABLE')")} IN ('DISCONTINUED', 'STOP PO', 'OOS'),
                false) AS blocked
FROM products p LEFT JOIN sku_policy s ON {nk('p.sku')} = {nk('s.sku')}
"""


def _grid(codes: list[tuple[str, str]]) -> str:
    conds = " OR ".join(f"(strpos(upper(d.brand), '{c}') > 0 AND {nk('p.brand')} = '{b}')" for b, c in codes)
    return f"""
SELECT DISTINCT d.region, d.distributor_company, d.distributor_code, d.distributor, d.brand AS distributor_brand,
       COALESCE({dec('d.lead_time_week')}, 0) AS lead_time_week, p.brand, p.sku, p.product_name,
       p.price_for_distri, p.price_for_store, p.category, p.assortment, p.moq, p.inner_pcs
FROM distributors d CROSS JOIN products p
WHERE d.status = 'Active' AND ({conds})
"""


_CODES5 = [("KAVEX", "KVX"), ("LUMARA", "LMA"), ("ORBELLE", "ORB"), ("FENNIQ", "FN"), ("BRIZO", "BZ")]

DISTRIBUTOR_PRODUCT_GRID = _grid(_CODES5)

PO_VALUE_MTD = f"""
SELECT {nk('o.distributor_name')} AS distributor_name, {nk('o.brand')} AS brand,
       SUM(COALESCE(o.order_qty, 0) * COALESCE(p.price_for_distri, 0)) AS order_val
FROM po_tracking_mtd o LEFT JOIN products p ON {nk('o.sku')} = {nk('p.sku')}
GROUP BY 1, 2
"""

LAUNCH_ORDERS = f"""
SELECT {nk('region')} AS region, {nk('distributor_name')} AS distributor_name, {nk('sku')} AS sku,
       COALESCE(SUM(order_qty), 0) AS order_qty
FROM po_tracking_mtd
WHERE NOT ({nk('sku')} IN ('KVX-227', 'KVX-228', 'KVX-229', 'KVX-230')
           AND (order_date IS NULL OR order_date < DATE '2025-11-12'))
GROUP BY 1, 2, 3
"""

KEY_SPELLING_VARIANTS = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS source, {nk(c)} AS key_norm, COUNT(DISTINCT {c}) AS spellings, COUNT(*) AS rows
FROM {t} WHERE {c} IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT {c}) >= 2"""
    for t, c in [("distributors", "distributor"), ("sell_through", "distributor_name"),
                 ("sell_through", "product_id"), ("stock", "distributor"), ("stock", "prod_id"),
                 ("targets", "distributor"), ("po_tracking_all", "distributor_name"), ("po_tracking_all", "sku")])

AUDIT_DUPLICATE_KEYS = f"""
WITH k AS (
  SELECT 'distributors' AS table_name, COALESCE({nk('distributor')}, '') AS key_text FROM distributors
  UNION ALL SELECT 'products', COALESCE({nk('sku')}, '') FROM products
  UNION ALL SELECT 'sku_policy', COALESCE({nk('sku')}, '') FROM sku_policy
  UNION ALL SELECT 'targets', COALESCE({nk('distributor')}, '') || '|' || COALESCE({nk('type_subject')}, '') || '|'
                   || COALESCE(strftime(calendar_date, '%Y-%m'), '') FROM targets
  UNION ALL SELECT 'launch_quota', COALESCE({nk('region')}, '') || '|' || COALESCE({nk('sku')}, '') || '|'
                   || COALESCE(strftime(calendar_date, '%Y-%m'), '') FROM launch_quota)
SELECT table_name, key_text, COUNT(*) AS occurrences FROM k GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

AUDIT_CONTROL_TOTAL = f"""
SELECT 'recent_sell_through' AS measure, COALESCE(SUM(quantity), 0) AS total, COUNT(*) AS rows
FROM sell_through WHERE calendar_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'
UNION ALL SELECT 'current_stock', COALESCE(SUM(stock), 0), COUNT(*) FROM stock WHERE {nk('tagging')} = 'CURRENT STOCK'
UNION ALL SELECT 'in_transit_ordered', COALESCE(SUM(order_qty), 0), COUNT(*) FROM po_in_transit
UNION ALL SELECT 'mtd_ordered', COALESCE(SUM(order_qty), 0), COUNT(*) FROM po_tracking_mtd
"""

REPEATED_FACT_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in ("sell_through", "stock", "po_in_transit", "po_tracking_mtd", "po_shipment_mtd", "po_shipment_all",
              "po_tracking_all"))

STOCK_SNAPSHOT_QUALITY = f"""
SELECT {nk('distributor')} AS distributor, COUNT(*) AS rows,
       COUNT(DISTINCT CASE WHEN {nk('tagging')} = 'CURRENT STOCK' THEN {ymd('date')} END) AS snapshot_dates,
       COUNT(*) FILTER (WHERE date IS NOT NULL AND {ymd('date')} IS NULL) AS unreadable_dates,
       COUNT(*) FILTER (WHERE date IS NULL) AS null_dates,
       COUNT(*) FILTER (WHERE stock < 0) AS negative_stock,
       COUNT(*) FILTER (WHERE stock IS NULL) AS null_stock,
       COUNT(DISTINCT distributor) AS spellings
FROM stock GROUP BY 1
"""

WEEKLY_SELL_THROUGH_SERIES = f"""
SELECT {nk('distributor_name')} AS distributor_name, {nk('product_id')} AS sku,
       CAST(date_trunc('week', calendar_date) AS DATE) AS week_start, SUM(quantity) AS net_qty, COUNT(*) AS rows
FROM sell_through WHERE calendar_date IS NOT NULL GROUP BY 1, 2, 3
"""

ROLLING_THREE_MONTH_DEMAND = f"""
WITH m AS (
  SELECT {nk('distributor_name')} AS distributor_name, {nk('product_id')} AS sku,
         CAST(date_trunc('month', calendar_date) AS DATE) AS month, SUM(quantity) AS monthly_qty
  FROM sell_through WHERE calendar_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.distributor_name, a.sku, a.month, a.monthly_qty,
       COALESCE(SUM(b.monthly_qty), 0) AS trailing_qty,
       COUNT(*) FILTER (WHERE b.monthly_qty <> 0) AS trailing_active_months,
       CASE WHEN COUNT(*) FILTER (WHERE b.monthly_qty <> 0) = 0 THEN 0
            ELSE COALESCE(SUM(b.monthly_qty), 0) / COUNT(*) FILTER (WHERE b.monthly_qty <> 0) END AS trailing_avg_am
FROM m a JOIN m b ON a.distributor_name = b.distributor_name AND a.sku = b.sku
     AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY 1, 2, 3, 4
"""

NEW_AND_LOST_SKUS = f"""
WITH a AS (
  SELECT {nk('distributor_name')} AS distributor_name, {nk('product_id')} AS sku,
         COALESCE(SUM(quantity) FILTER (WHERE calendar_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'), 0) AS recent_qty,
         COALESCE(SUM(quantity) FILTER (WHERE calendar_date BETWEEN DATE '2025-05-01' AND DATE '2025-07-31'), 0) AS prior_qty
  FROM sell_through WHERE calendar_date BETWEEN DATE '2025-05-01' AND DATE '2025-10-31' GROUP BY 1, 2)
SELECT distributor_name, sku, CASE WHEN recent_qty > 0 AND prior_qty <= 0 THEN 'new' ELSE 'lost' END AS status,
       recent_qty, prior_qty
FROM a WHERE (recent_qty > 0 AND prior_qty <= 0) OR (prior_qty > 0 AND recent_qty <= 0)
"""

RETURNS_SHARE = f"""
SELECT {nk('distributor_name')} AS distributor_name, {nk('brand')} AS brand,
       COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS sold_qty,
       COALESCE(SUM(-quantity) FILTER (WHERE quantity < 0), 0) AS returned_qty,
       COALESCE(SUM(-quantity) FILTER (WHERE quantity < 0), 0)
         / NULLIF(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0), 0) AS return_rate
FROM sell_through
WHERE calendar_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND quantity IS NOT NULL
GROUP BY 1, 2
"""

_REGION = f"reg AS (SELECT {nk('distributor')} AS dk, MIN({nk('region')}) AS region FROM distributors GROUP BY 1)"

TOP_SKUS_PER_REGION = f"""
WITH {_REGION},
s AS (
  SELECT COALESCE(reg.region, 'UNASSIGNED') AS region, {nk('t.product_id')} AS sku, SUM(t.quantity) AS net_qty
  FROM sell_through t LEFT JOIN reg ON {nk('t.distributor_name')} = reg.dk
  WHERE t.calendar_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31' AND t.quantity IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY net_qty DESC, sku) AS sku_rank FROM s)
SELECT region, sku, net_qty, sku_rank FROM r WHERE sku_rank <= 10
"""

REGIONAL_SELL_THROUGH_ROLLUP = f"""
WITH {_REGION},
pr AS (SELECT {nk('sku')} AS sk, MIN({nk('brand')}) AS brand, MAX(price_for_store) AS p FROM products GROUP BY 1),
b AS (
  SELECT COALESCE(reg.region, 'UNASSIGNED') AS region, COALESCE(pr.brand, 'UNKNOWN') AS brand,
         CAST(date_trunc('month', t.calendar_date) AS DATE) AS month, t.quantity AS q,
         t.quantity * COALESCE(pr.p, 0) AS v
  FROM sell_through t LEFT JOIN reg ON {nk('t.distributor_name')} = reg.dk
       LEFT JOIN pr ON {nk('t.product_id')} = pr.sk
  WHERE t.calendar_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND t.quantity IS NOT NULL)
SELECT 'region_brand' AS level, region, brand, month, SUM(q) AS net_qty, SUM(v) AS net_value FROM b GROUP BY 2, 3, 4
UNION ALL SELECT 'region', region, NULL, month, SUM(q), SUM(v) FROM b GROUP BY 2, 4
UNION ALL SELECT 'all', NULL, NULL, month, SUM(q), SUM(v) FROM b GROUP BY 4
"""


def _targets(subject: str, start: str, end: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {nk('distributor')} AS distributor, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
       '{b}' AS brand, {c} AS v
FROM targets WHERE {nk('type_subject')} = '{subject}'
  AND calendar_date BETWEEN DATE '{start}' AND DATE '{end}'"""
        for b, c in [("KAVEX", "kavex_target"), ("LUMARA", "lumara_target"), ("ORBELLE", "orbelle_target")])


SELL_IN_ATTAINMENT = f"""
WITH t AS (SELECT distributor, month, brand, SUM(v) AS target
           FROM ({_targets('SELL IN', '2025-05-01', '2025-11-30')}) GROUP BY 1, 2, 3 HAVING SUM(v) IS NOT NULL),
pr AS (SELECT {nk('sku')} AS sk, MIN({nk('brand')}) AS brand, MAX(price_for_distri) AS p FROM products GROUP BY 1),
o AS (SELECT DISTINCT * FROM po_tracking_all WHERE order_date BETWEEN DATE '2025-05-01' AND DATE '2025-11-30'),
v AS (SELECT {nk('o.distributor_name')} AS distributor, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
             pr.brand, SUM(COALESCE(o.order_qty, 0) * COALESCE(pr.p, 0)) AS po_value
      FROM o JOIN pr ON {nk('o.sku')} = pr.sk GROUP BY 1, 2, 3)
SELECT t.distributor, t.month, t.brand, t.target, COALESCE(v.po_value, 0) AS po_value,
       COALESCE(v.po_value, 0) / NULLIF(t.target, 0) AS attainment
FROM t LEFT JOIN v ON t.distributor = v.distributor AND t.month = v.month AND t.brand = v.brand
"""

SELL_OUT_ATTAINMENT = f"""
WITH t AS (SELECT distributor, month, brand, SUM(v) AS target
           FROM ({_targets('SELL OUT', '2025-01-01', '2025-11-30')}) GROUP BY 1, 2, 3 HAVING SUM(v) IS NOT NULL),
pr AS (SELECT {nk('sku')} AS sk, MIN({nk('brand')}) AS brand, MAX(price_for_store) AS p FROM products GROUP BY 1),
v AS (SELECT {nk('s.distributor_name')} AS distributor, CAST(date_trunc('month', s.calendar_date) AS DATE) AS month,
             pr.brand, SUM(COALESCE(s.quantity, 0) * COALESCE(pr.p, 0)) AS st_value
      FROM sell_through s JOIN pr ON {nk('s.product_id')} = pr.sk
      WHERE s.calendar_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-30' GROUP BY 1, 2, 3)
SELECT t.distributor, t.month, t.brand, t.target, COALESCE(v.st_value, 0) AS st_value,
       COALESCE(v.st_value, 0) / NULLIF(t.target, 0) AS attainment
FROM t LEFT JOIN v ON t.distributor = v.distributor AND t.month = v.month AND t.brand = v.brand
"""

LAUNCH_SKU_UPTAKE = f"""
WITH q AS (SELECT {nk('region')} AS region, {nk('sku')} AS sku, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
                  SUM(allocation) AS quota FROM launch_quota GROUP BY 1, 2, 3),
o AS (SELECT {nk('region')} AS region, {nk('sku')} AS sku, CAST(date_trunc('month', order_date) AS DATE) AS month,
             SUM(order_qty) AS ordered FROM (SELECT DISTINCT * FROM po_tracking_all) GROUP BY 1, 2, 3)
SELECT q.region, q.sku, q.month, q.quota, COALESCE(o.ordered, 0) AS ordered,
       COALESCE(o.ordered, 0) / NULLIF(q.quota, 0) AS uptake
FROM q LEFT JOIN o ON q.region = o.region AND q.sku = o.sku AND q.month = o.month
"""

STOCK_VALUE_BY_REGION = f"""
WITH {_REGION},
r AS (SELECT {nk('distributor')} AS dk, {nk('prod_id')} AS sk, {ymd('date')} AS d, stock FROM stock
      WHERE {nk('tagging')} = 'CURRENT STOCK' AND {ymd('date')} IS NOT NULL),
l AS (SELECT dk, MAX(d) AS d FROM r GROUP BY 1),
pr AS (SELECT {nk('sku')} AS sk, MIN({nk('brand')}) AS brand, MAX(price_for_distri) AS p FROM products GROUP BY 1)
SELECT COALESCE(reg.region, 'UNASSIGNED') AS region, COALESCE(pr.brand, 'UNKNOWN') AS brand,
       SUM(r.stock) AS on_hand_qty, SUM(r.stock * COALESCE(pr.p, 0)) AS on_hand_value
FROM r JOIN l ON r.dk = l.dk AND r.d = l.d LEFT JOIN reg ON r.dk = reg.dk LEFT JOIN pr ON r.sk = pr.sk
WHERE r.stock IS NOT NULL
GROUP BY 1, 2
"""

OBSERVED_LEAD_TIME = f"""
WITH o AS (SELECT DISTINCT * FROM po_tracking_all
           WHERE {nk('sales_order_type')} = 'GT DIRECT PURCHASE' AND sign_off_time IS NOT NULL AND order_date IS NOT NULL),
l AS (SELECT {nk('distributor_name')} AS distributor_name, COUNT(*) AS received_lines,
             AVG({utc_date('sign_off_time')} - order_date) AS avg_lead_days,
             MAX({utc_date('sign_off_time')} - order_date) AS max_lead_days FROM o GROUP BY 1),
m AS (SELECT {nk('distributor')} AS distributor_name, MAX({dec('lead_time_week')}) AS master_lead_time_week
      FROM distributors GROUP BY 1)
SELECT l.*, m.master_lead_time_week FROM l LEFT JOIN m USING (distributor_name)
"""

FILL_RATE_BY_DISTRIBUTOR = f"""
SELECT {nk('distributor_name')} AS distributor_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
       SUM(COALESCE(order_qty, 0)) AS ordered_qty, SUM(COALESCE(outbound_qty, 0)) AS shipped_qty,
       SUM(COALESCE(outbound_qty, 0)) / NULLIF(SUM(COALESCE(order_qty, 0)), 0) AS fill_rate
FROM (SELECT DISTINCT * FROM po_shipment_all WHERE order_date IS NOT NULL)
GROUP BY 1, 2
"""

ORDER_STAGE_FUNNEL = f"""
WITH l AS (
  SELECT order_no, {nk('sku')} AS sk, MIN(order_date) AS first_date,
         bool_or(COALESCE(delivery_notice_qty > 0, false)) AS n, bool_or(COALESCE(prepare_qty > 0, false)) AS p,
         bool_or(COALESCE(outbound_qty > 0, false)) AS s, bool_or(sign_off_time IS NOT NULL) AS r
  FROM po_tracking_all WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE n) AS noticed, COUNT(*) FILTER (WHERE p) AS prepared,
       COUNT(*) FILTER (WHERE s) AS shipped, COUNT(*) FILTER (WHERE r) AS received
FROM l GROUP BY 1
"""

_FEED_NAMES = ["po_in_transit", "po_tracking_mtd", "po_shipment_mtd", "po_shipment_all", "po_tracking_all"]

FEED_OVERLAP_COUNTS = " UNION ALL ".join(
    f"""SELECT '{a}' AS feed_a, '{b}' AS feed_b, (SELECT COUNT(*) FROM (
  SELECT DISTINCT order_no, {nk('sku')} FROM {a} WHERE order_no IS NOT NULL AND sku IS NOT NULL
  INTERSECT SELECT DISTINCT order_no, {nk('sku')} FROM {b} WHERE order_no IS NOT NULL AND sku IS NOT NULL)) AS shared_lines"""
    for i, a in enumerate(sorted(_FEED_NAMES)) for b in sorted(_FEED_NAMES)[i:])

RESERVATION_SUFFIX_GROUPS = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT order_no, customer_order_no, {nk('sku')} AS sku, '{f}' AS feed FROM {f} "
    f"WHERE order_no IS NOT NULL AND customer_order_no IS NOT NULL" for f in _FEED_NAMES) + """)
SELECT order_no, regexp_replace(customer_order_no, '_RES[0-9]?$', '') AS base_customer_order_no, sku,
       COUNT(DISTINCT customer_order_no) AS variants, COUNT(DISTINCT feed) AS feeds
FROM s GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT customer_order_no) >= 2
"""

ORDER_LINE_REGISTER = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT order_no, {nk('sku')} AS sku, {nk('distributor_name')} AS dn, order_date, order_qty, outbound_qty, "
    f"{'shipment_ach_time' if f in ('po_in_transit', 'po_shipment_mtd', 'po_shipment_all') else 'CAST(NULL AS TIMESTAMPTZ)'}"
    f" AS ship, sign_off_time, '{f}' AS feed FROM {f}" for f in _FEED_NAMES) + """)
SELECT order_no, sku, MIN(dn) AS distributor_name, COUNT(DISTINCT feed) AS feeds, MIN(order_date) AS order_date,
       MAX(order_qty) AS order_qty, MAX(outbound_qty) AS shipped_qty, MIN(ship) AS first_shipment,
       MAX(sign_off_time) AS last_sign_off, bool_or(sign_off_time IS NOT NULL) AS received
FROM s GROUP BY 1, 2
"""

SELL_THROUGH_MONTHLY_UPSERT = f"""
SELECT {nk('distributor_name')} AS distributor_name, {nk('product_id')} AS sku,
       CAST(date_trunc('month', calendar_date) AS DATE) AS month, SUM(quantity) AS net_qty, COUNT(*) AS row_count
FROM sell_through WHERE calendar_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2, 3
"""

SELL_THROUGH_STREAM_MONTHLY = f"""
SELECT {nk('distributor_name')} AS distributor_name, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
       SUM(quantity) AS net_qty, COUNT(DISTINCT CASE WHEN quantity IS NOT NULL THEN {nk('product_id')} END) AS skus_sold,
       COUNT(*) AS rows
FROM sell_through WHERE calendar_date IS NOT NULL GROUP BY 1, 2
"""

STOCK_SNAPSHOT_STREAM = f"""
WITH r AS (SELECT {nk('distributor')} AS distributor, {ymd('date')} AS d, {nk('prod_id')} AS sk, stock FROM stock
           WHERE {nk('tagging')} = 'CURRENT STOCK' AND {ymd('date')} IS NOT NULL),
l AS (SELECT distributor, MAX(d) AS d FROM r GROUP BY 1)
SELECT r.distributor, r.d AS stock_date, COALESCE(SUM(r.stock), 0) AS on_hand, COUNT(DISTINCT r.sk) AS lines
FROM r JOIN l ON r.distributor = l.distributor AND r.d = l.d GROUP BY 1, 2
"""

_REJECT = {
    "distributors": ["distributor"], "products": ["sku"], "sku_policy": ["sku"],
    "sell_through": ["distributor_name", "product_id"], "stock": ["distributor", "prod_id", "tagging"],
    "targets": ["distributor", "type_subject"], "launch_quota": ["region", "sku"],
    **{f: ["order_no", "sku", "distributor_name"] for f in _FEED_NAMES},
}


def _bad(t: str) -> str:
    parts = [rf"({c} IS NULL OR regexp_replace({c}, '^[ \t\x{{00A0}}]+|[ \t\x{{00A0}}]+$', '', 'g') = '')"
             for c in _REJECT[t]]
    if t == "stock":
        parts.append(f"(date IS NOT NULL AND {ymd('date')} IS NULL)")
    if t in ("distributors", "products", "sku_policy"):
        k = "distributor" if t == "distributors" else "sku"
        parts.append(f"(COUNT(*) OVER (PARTITION BY {nk(k)}) > 1)")
    return " OR ".join(parts)


PLANNING_INPUTS_LOAD = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT bad) AS rows_written,
       COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT ({_bad(t)}) AS bad FROM {t})"""
    for t in _REJECT)


def statements() -> dict[str, str]:
    """Job name -> its SQL statement, for every job that has one."""
    return {k.lower(): v for k, v in globals().items()
            if k.isupper() and not k.startswith("_") and isinstance(v, str) and k not in ("REMAP", "FEED_COLS")}


# ---- the national plan's distributor x SKU frame, step by step ---------------

_NATIONAL_FRAME = f"""
{_STOCK_POSITION},
{_SINCE},
{_MONTHLY},
g AS ({DISTRIBUTOR_PRODUCT_GRID}),
gk AS (SELECT *, {nk('distributor')} AS dk, {nk('sku')} AS sk, {nk('brand')} AS bk FROM g),
dem AS (SELECT distributor_name, sku,
               CASE WHEN COUNT(*) FILTER (WHERE monthly_qty <> 0) = 0 THEN 0
                    ELSE COALESCE(SUM(monthly_qty), 0) / COUNT(*) FILTER (WHERE monthly_qty <> 0) END AS am,
               COALESCE(SUM(monthly_qty), 0) / 3.0 AS lm
        FROM monthly GROUP BY 1, 2),
pol AS (SELECT {nk('sku')} AS sk, rank, woi_standard AS std, supply_control_status_gt AS status FROM sku_policy),
nat AS (SELECT MAX(current_stock_date) AS d FROM sd),
f0 AS (
  SELECT gk.*, pol.rank, pol.std + gk.lead_time_week AS woi_standard,
         COALESCE({nk("COALESCE(pol.status, 'UNAVAILABLE')")} IN ('DISCONTINUED', 'STOP PO', 'OOS'), false) AS blocked,
         COALESCE(dem.am, 0) AS avg_am, COALESCE(dem.lm, 0) AS lm_qty,
         COALESCE(dem.am, 0) / 30 * 7 AS w_am, COALESCE(dem.lm, 0) / 30 * 7 AS w_lm,
         COALESCE(pos.current_stock_qty, 0) AS ori, COALESCE(pos.in_transit_stock_qty, 0) AS it,
         COALESCE(since.st_since_stock_date, 0) AS st, COALESCE(sd.current_stock_date, nat.d) AS used_stock_date
  FROM gk LEFT JOIN pol ON gk.sk = pol.sk
       LEFT JOIN dem ON gk.dk = dem.distributor_name AND gk.sk = dem.sku
       LEFT JOIN pos ON gk.dk = pos.distributor AND gk.sk = pos.sku
       LEFT JOIN since ON gk.dk = since.distributor AND gk.sk = since.sku
       LEFT JOIN sd ON gk.dk = sd.distributor CROSS JOIN nat),
f1 AS (
  SELECT *, ori - st AS cur, ori - st + it AS total, ori + it AS s0,
         CASE WHEN w_am = 0 THEN 0 ELSE (ori - st + it) / w_am END AS woi_am,
         CASE WHEN w_lm = 0 THEN 0 ELSE (ori - st + it) / w_lm END AS woi_lm
  FROM f0),
f2 AS (
  SELECT *,
         CASE WHEN blocked OR woi_am >= woi_standard OR woi_standard IS NULL OR woi_standard = 0 OR w_am = 0 THEN 0
              WHEN round(w_am * woi_standard - greatest(total, 0), 6) > 0
              THEN ceil(round(w_am * woi_standard - greatest(total, 0), 6)) ELSE 0 END AS base_am,
         CASE WHEN blocked OR woi_lm >= woi_standard OR woi_standard IS NULL OR woi_standard = 0 OR w_lm = 0 THEN 0
              WHEN round(w_lm * woi_standard - greatest(total, 0), 6) > 0
              THEN ceil(round(w_lm * woi_standard - greatest(total, 0), 6)) ELSE 0 END AS base_lm,
         CASE WHEN used_stock_date IS NULL THEN NULL
              ELSE greatest(DATE '2025-11-30' - used_stock_date, 0) END AS days_remaining
  FROM f1),
f3 AS (
  SELECT *, ceil(round(lm_qty / 30 * days_remaining, 6)) AS consumption,
         s0 - ceil(round(lm_qty / 30 * days_remaining, 6)) AS projected, w_lm * COALESCE(woi_standard, 0) AS required
  FROM f2),
frame AS (
  SELECT *,
         CASE WHEN blocked THEN 0
              WHEN woi_standard IS NULL OR woi_standard = 0 OR w_lm = 0 THEN base_lm
              WHEN required IS NULL OR projected IS NULL THEN NULL
              ELSE greatest(required - projected, 0) END AS gap_lm
  FROM f3)
"""

WEEKLY_RUN_RATE = f"""
WITH {_NATIONAL_FRAME}
SELECT distributor_code, sku, w_am AS avg_weekly_st_am_l3m_qty, w_am * price_for_store AS avg_weekly_st_am_l3m_val,
       w_lm AS avg_weekly_st_lm_qty, w_lm * price_for_store AS avg_weekly_st_lm_val
FROM frame
"""

COVER_TARGET_BY_SKU = f"WITH {_NATIONAL_FRAME} SELECT distributor_code, sku, rank, woi_standard FROM frame"

DEPLETE_STOCK = f"""
WITH {_NATIONAL_FRAME}
SELECT distributor_code, sku, ori AS ori_current_stock_qty, ori * price_for_distri AS ori_current_stock_value,
       st AS st_since_stock_date, cur AS current_stock_qty, cur * price_for_distri AS current_stock_value,
       it AS in_transit_stock_qty, total AS total_stock, total * price_for_distri AS total_stock_value, used_stock_date
FROM frame
"""

WEEKS_OF_INVENTORY = f"""
WITH {_NATIONAL_FRAME}
SELECT distributor_code, sku, total AS total_stock, woi_am AS current_woi_by_am_l3m, woi_lm AS current_woi_by_lm
FROM frame
"""

GROUP_WEEKS_OF_INVENTORY = f"""
WITH {_NATIONAL_FRAME}
SELECT distributor_code, bk AS brand, SUM(total) AS total_stock,
       SUM(total) / NULLIF(SUM(w_am), 0) AS dist_woi_am_l3m, SUM(total) / NULLIF(SUM(w_lm), 0) AS dist_woi_lm
FROM frame GROUP BY 1, 2
"""

STOCK_DATE_WITH_FALLBACK = f"""
WITH {_STOCK_DATES}, nat AS (SELECT MAX(current_stock_date) AS d FROM sd),
g AS ({DISTRIBUTOR_PRODUCT_GRID})
SELECT DISTINCT g.distributor_code, g.distributor, COALESCE(sd.current_stock_date, nat.d) AS used_stock_date,
       (sd.current_stock_date IS NULL AND nat.d IS NOT NULL) AS is_fallback
FROM g LEFT JOIN sd ON {nk('g.distributor')} = sd.distributor CROSS JOIN nat
"""

BASE_BUFFER = f"""
WITH {_NATIONAL_FRAME}
SELECT distributor_code, sku, base_am AS buffer_plan_by_am_l3m_qty, base_lm AS buffer_plan_by_lm_qty FROM frame
"""

MONTH_END_PROJECTION = f"""
WITH {_NATIONAL_FRAME}
SELECT distributor_code, sku, days_remaining, consumption AS expected_consumption_to_month_end,
       projected AS projected_stock_end, required AS required_stock
FROM frame
"""

GAP_BUFFER = f"""
WITH {_NATIONAL_FRAME}
SELECT distributor_code, sku, base_am AS buffer_plan_by_am_l3m_qty, gap_lm AS buffer_plan_by_lm_qty FROM frame
"""

_TARGETS = f"""
g AS ({DISTRIBUTOR_PRODUCT_GRID}),
groups AS (SELECT DISTINCT distributor_code, {nk('brand')} AS brand, {nk('distributor')} AS dk FROM g),
t AS (SELECT distributor, brand, SUM(v) AS target_si
      FROM ({_targets('SELL IN', '2025-10-01', '2025-10-31')}) GROUP BY 1, 2),
bt AS (SELECT groups.distributor_code, groups.brand, groups.dk, t.target_si
       FROM groups LEFT JOIN t ON groups.dk = t.distributor AND groups.brand = t.brand),
pv AS ({PO_VALUE_MTD})
"""

BRAND_TARGETS = f"WITH {_TARGETS} SELECT distributor_code, brand, target_si FROM bt"

TARGET_REMAINING = f"""
WITH {_TARGETS}
SELECT bt.distributor_code, bt.brand, bt.target_si, COALESCE(pv.order_val, 0) AS order_val,
       CASE WHEN bt.target_si IS NULL THEN NULL ELSE greatest(bt.target_si - COALESCE(pv.order_val, 0), 0) END
         AS target_remaining
FROM bt LEFT JOIN pv ON bt.dk = pv.distributor_name AND bt.brand = pv.brand
"""

_CONTRIB = f"""
{_NATIONAL_FRAME},
c AS (SELECT {nk('region')} AS region, {nk('distributor')} AS distributor, SUM(lm_qty) AS contrib_qty
      FROM frame WHERE strpos(upper(brand), 'KAVEX') > 0 GROUP BY 1, 2)
"""

CONTRIBUTION_SHARE = f"""
WITH {_CONTRIB}
SELECT region, distributor, contrib_qty, SUM(contrib_qty) OVER (PARTITION BY region) AS total_contrib,
       contrib_qty / NULLIF(SUM(contrib_qty) OVER (PARTITION BY region), 0) AS contrib_ratio
FROM c
"""

SPLIT_LAUNCH_QUOTA = f"""
WITH {_CONTRIB},
share AS (SELECT region, distributor, contrib_qty / NULLIF(SUM(contrib_qty) OVER (PARTITION BY region), 0) AS r FROM c),
q AS (SELECT {nk('region')} AS region, {nk('sku')} AS sku, SUM(allocation) AS allocation FROM launch_quota
      WHERE calendar_date >= DATE '2025-11-01' AND calendar_date < DATE '2025-12-01' GROUP BY 1, 2)
SELECT q.region, q.sku, share.distributor, q.allocation, share.r AS contrib_ratio,
       round(round(q.allocation * share.r, 6)) AS allocation_per_dist
FROM q JOIN share ON q.region = share.region
"""

REBALANCE_QUOTA = f"""
WITH s AS ({SPLIT_LAUNCH_QUOTA}),
o AS (SELECT distributor_name, sku, SUM(order_qty) AS ordered FROM ({LAUNCH_ORDERS}) GROUP BY 1, 2),
r AS (SELECT s.*, s.allocation_per_dist - COALESCE(o.ordered, 0) AS r
      FROM s LEFT JOIN o ON s.distributor = o.distributor_name AND s.sku = o.sku),
pm AS (SELECT *, CASE WHEN r IS NULL THEN NULL ELSE greatest(r, 0) END AS plus,
              CASE WHEN r IS NULL THEN NULL ELSE greatest(-r, 0) END AS minus FROM r),
t AS (SELECT *, SUM(plus) OVER (PARTITION BY region, sku) AS P, SUM(minus) OVER (PARTITION BY region, sku) AS M FROM pm)
SELECT region, sku, distributor,
       CASE WHEN P < M THEN 0 WHEN plus > 0 THEN plus * (P - M) / P ELSE 0 END AS remaining_allocation_qty,
       CASE WHEN P IS NULL OR M IS NULL THEN NULL ELSE greatest(P - M, 0) END AS remaining_allocation_qty_region
FROM t
"""

RANK_ASSORTMENT = f"""
WITH m AS (
  SELECT {nk('distributor_name')} AS dn, {nk('product_id')} AS sk,
         CAST(date_trunc('month', calendar_date) AS DATE) AS month, SUM(quantity) AS q
  FROM sell_through WHERE calendar_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31' GROUP BY 1, 2, 3),
a AS (SELECT dn, sk, CASE WHEN COUNT(*) FILTER (WHERE q <> 0) = 0 THEN 0
                          ELSE COALESCE(SUM(q), 0) / COUNT(*) FILTER (WHERE q <> 0) END AS am FROM m GROUP BY 1, 2),
g AS ({_grid(_CODES5[:3])}),
r AS (SELECT g.distributor, g.sku, g.lead_time_week, COALESCE(a.am, 0) AS avg_am_qty,
             ROW_NUMBER() OVER (PARTITION BY upper(g.distributor) ORDER BY COALESCE(a.am, 0) DESC, g.sku) AS assortment_rank
      FROM g LEFT JOIN a ON {nk('g.distributor')} = a.dn AND {nk('g.sku')} = a.sk)
SELECT distributor, sku, avg_am_qty, assortment_rank,
       CASE WHEN assortment_rank <= 16 THEN 'Must Have SKU' WHEN assortment_rank <= 46 THEN 'Best Selling SKU'
            WHEN assortment_rank <= 112 THEN 'Popular SKU' ELSE 'Others SKU' END AS tier,
       CASE WHEN assortment_rank <= 16 THEN 8 WHEN assortment_rank <= 46 THEN 6 ELSE 4 END + lead_time_week AS woi_standard
FROM r
"""


# ---- the national plan from its buffers to the final report -------------------

def _floored(x: str) -> str:
    """The larger of x and 0, NULL for NULL."""
    return f"CASE WHEN ({x}) IS NULL THEN NULL ELSE greatest({x}, 0) END"


def _headroom(w: str, v: str) -> str:
    return (f"CASE WHEN COALESCE({nk('assortment')} IN ('MUST HAVE SKU', 'BEST SELLING SKU'), false) THEN "
            + _floored(f"(woi_standard + 2 - woi_lm) * {w} * price_for_distri - COALESCE({v}, 0)") + " ELSE 0 END")


def _topped_up(b: str) -> str:
    share = f"COALESCE({_floored(f'w_{b} * (target_remaining - t_{b})')} / NULLIF(s_{b}, 0), 0)"
    return (f"CASE WHEN dw_{b} >= 24 THEN 0 WHEN hs_{b} < target_remaining - t_{b} THEN v_{b} + h_{b} "
            f"WHEN h_{b} IS NULL THEN NULL ELSE v_{b} + least({share}, h_{b}) END")


def _packed(v: str) -> str:
    return (f"CASE WHEN COALESCE(price_for_distri, 0) = 0 OR {v} IS NULL THEN 0 "
            f"ELSE pack * ceil(round({v} / price_for_distri / pack, 6)) END")


_NATIONAL_PLAN = f"""
{_NATIONAL_FRAME},
open_targets AS ({TARGET_REMAINING}),
quotas AS ({REBALANCE_QUOTA}),
p1 AS (
  SELECT frame.*, open_targets.target_remaining, base_am * price_for_distri AS v_am, gap_lm * price_for_distri AS v_lm
  FROM frame LEFT JOIN open_targets ON frame.distributor_code = open_targets.distributor_code
                                   AND frame.bk = open_targets.brand),
p2 AS (
  SELECT *, SUM(v_am) OVER g AS t_am, SUM(v_lm) OVER g AS t_lm, SUM(total) OVER g / NULLIF(SUM(w_am) OVER g, 0) AS dw_am,
         SUM(total) OVER g / NULLIF(SUM(w_lm) OVER g, 0) AS dw_lm,
         {_headroom('w_am', 'v_am')} AS h_am, {_headroom('w_lm', 'v_lm')} AS h_lm
  FROM p1 WINDOW g AS (PARTITION BY distributor_code, bk)),
p3 AS (
  SELECT *, SUM(h_am) OVER g AS hs_am, SUM(h_lm) OVER g AS hs_lm,
         SUM(w_am) FILTER (WHERE h_am > 0) OVER g AS s_am, SUM(w_lm) FILTER (WHERE h_lm > 0) OVER g AS s_lm,
         CASE WHEN COALESCE(inner_pcs, 0) = 0 OR inner_pcs > 50 THEN 1 ELSE inner_pcs END AS pack
  FROM p2 WINDOW g AS (PARTITION BY distributor_code, bk)),
p4 AS (SELECT *, {_topped_up('am')} AS a_am, {_topped_up('lm')} AS a_lm FROM p3),
p5 AS (SELECT *, {_packed('a_am')} AS packed_am, {_packed('a_lm')} AS packed_lm FROM p4),
plan AS (
  SELECT p5.*, packed_am AS q_am, quotas.remaining_allocation_qty_region,
         CASE WHEN blocked THEN 0 ELSE COALESCE(quotas.remaining_allocation_qty, packed_lm) END AS q_lm
  FROM p5 LEFT JOIN quotas ON {nk('p5.region')} = quotas.region AND p5.sk = quotas.sku AND p5.dk = quotas.distributor)
"""


def _plan(columns: str) -> str:
    return f"WITH {_NATIONAL_PLAN} SELECT distributor_code, sku, {columns} FROM plan"


def _potential(b: str) -> str:
    cover = f"(q_{b} + total) / NULLIF(w_{b}, 0)"
    return f"CASE WHEN {cover} > woi_standard THEN round(round(({cover} - woi_standard) * w_{b}, 6)) ELSE 0 END"


_MONTH_END_COVER = f"COALESCE({_floored('total + q_lm - consumption')} / NULLIF(w_lm, 0), 0)"

BUFFER_TOTALS = _plan("bk AS brand, v_am AS buffer_plan_by_am_l3m_val, v_lm AS buffer_plan_by_lm_val, "
                      "t_am AS total_buffer_am_val, t_lm AS total_buffer_lm_val, target_remaining")

HEADROOM = _plan("h_am AS headroom_am, h_lm AS headroom_lm")

ALLOCATE_TARGET_GAP = _plan("a_am AS buffer_plan_by_am_l3m_val_aloc, a_lm AS buffer_plan_by_lm_val_aloc")

ROUND_TO_PACK = _plan("pack AS inner_pcs_adj, packed_am AS buffer_plan_by_am_l3m_qty_adj, "
                      "packed_lm AS buffer_plan_by_lm_qty_adj")

APPLY_LAUNCH_OVERRIDE = _plan("q_am AS buffer_plan_by_am_l3m_qty_adj, q_lm AS buffer_plan_by_lm_qty_adj, "
                              "remaining_allocation_qty_region")

POST_ORDER_COVER = _plan(
    "q_am * price_for_distri AS buffer_plan_by_am_l3m_val_adj, q_lm * price_for_distri AS buffer_plan_by_lm_val_adj, "
    "COALESCE((total + q_am) / NULLIF(w_am, 0), 0) AS woi_after_buffer_plan_by_am_l3m, "
    "COALESCE((total + q_lm) / NULLIF(w_lm, 0), 0) AS woi_after_buffer_plan_by_lm")

MONTH_END_COVER = _plan(f"{_MONTH_END_COVER} AS woi_end_of_month_by_lm")

SELL_THROUGH_POTENTIAL = _plan(
    f"{_potential('am')} AS st_potential_by_am_l3m_qty, {_potential('am')} * price_for_store AS st_potential_by_am_l3m_val, "
    f"{_potential('lm')} AS st_potential_by_lm_qty, {_potential('lm')} * price_for_store AS st_potential_by_lm_val")

STOCK_ANALYSIS = f"""
WITH {_NATIONAL_PLAN}
SELECT region, distributor_company, distributor_code, distributor, distributor_brand, brand, sku, product_name,
       category, assortment, woi_standard, moq, rank,
       COALESCE(p.supply_control_status_gt, 'UNAVAILABLE') AS supply_control_status_gt, price_for_distri, price_for_store,
       avg_am AS avg_am_l3m_st_qty, avg_am * price_for_store AS avg_am_l3m_st_value, lm_qty AS last_month_st_qty,
       lm_qty * price_for_store AS last_month_st_value, w_am AS avg_weekly_st_am_l3m_qty,
       w_am * price_for_store AS avg_weekly_st_am_l3m_val, w_lm AS avg_weekly_st_lm_qty,
       w_lm * price_for_store AS avg_weekly_st_lm_val, ori AS ori_current_stock_qty,
       ori * price_for_distri AS ori_current_stock_value, st AS st_since_stock_date, used_stock_date,
       cur AS current_stock_qty, cur * price_for_distri AS current_stock_value, it AS in_transit_stock_qty,
       it * price_for_distri AS in_transit_stock_value, total AS total_stock, total * price_for_distri AS total_stock_value,
       woi_am AS current_woi_by_am_l3m, woi_lm AS current_woi_by_lm, q_am AS buffer_plan_by_am_l3m_qty_adj,
       q_am * price_for_distri AS buffer_plan_by_am_l3m_val_adj, q_lm AS buffer_plan_by_lm_qty_adj,
       q_lm * price_for_distri AS buffer_plan_by_lm_val_adj,
       COALESCE((total + q_am) / NULLIF(w_am, 0), 0) AS woi_after_buffer_plan_by_am_l3m,
       COALESCE((total + q_lm) / NULLIF(w_lm, 0), 0) AS woi_after_buffer_plan_by_lm,
       consumption AS expected_consumption_to_month_end, {_MONTH_END_COVER} AS woi_end_of_month_by_lm,
       remaining_allocation_qty_region, {_potential('am')} AS st_potential_by_am_l3m_qty,
       {_potential('am')} * price_for_store AS st_potential_by_am_l3m_val, {_potential('lm')} AS st_potential_by_lm_qty,
       {_potential('lm')} * price_for_store AS st_potential_by_lm_val
FROM plan LEFT JOIN (SELECT {nk('sku')} AS key, supply_control_status_gt FROM sku_policy) p ON plan.sk = p.key
"""


def _for_first_of_december(sql: str) -> str:
    """A statement of the plan for 2025-11-20 with its dates moved to the plan
    for 2025-12-01. The launch SKUs' release date stays."""
    moved = {"2025-08-01": "2025-09-01", "2025-10-01": "2025-11-01", "2025-10-31": "2025-11-30",
             "2025-11-01": "2025-12-01", "2025-11-20": "2025-12-01", "2025-11-30": "2025-12-31",
             "2025-12-01": "2026-01-01"}
    return re.sub("|".join(moved), lambda m: moved[m.group()], sql)


_SUGGESTED = _plan("price_for_distri, q_lm AS qty")

PLAN_ROLLOVER = f"""
SELECT a.distributor_code, a.sku, a.qty AS qty_now, b.qty AS qty_next, b.qty - a.qty AS qty_change,
       (b.qty - a.qty) * a.price_for_distri AS val_change
FROM ({_SUGGESTED}) a JOIN ({_for_first_of_december(_SUGGESTED)}) b
  ON a.distributor_code = b.distributor_code AND a.sku = b.sku
"""

BRANCH_TRANSFER_PLAN = f"""
WITH {_NATIONAL_FRAME},
u AS (SELECT {nk('distributor_company')} AS company, sku, distributor_code AS code, price_for_distri AS price,
             round(woi_standard * w_lm - total, 6) AS short, round(least(total - woi_standard * w_lm, cur), 6) AS over
      FROM frame WHERE woi_standard * w_lm IS NOT NULL),
s AS (SELECT *, floor(over) AS n, SUM(floor(over)) OVER
        (PARTITION BY company, sku ORDER BY floor(over) DESC, code ROWS UNBOUNDED PRECEDING) AS upto
      FROM u WHERE over >= 1),
r AS (SELECT *, ceil(short) AS n, SUM(ceil(short)) OVER
        (PARTITION BY company, sku ORDER BY ceil(short) DESC, code ROWS UNBOUNDED PRECEDING) AS upto
      FROM u WHERE short > 0),
m AS (SELECT s.sku, s.code AS from_distributor_code, r.code AS to_distributor_code, s.price,
             least(s.upto, r.upto) - greatest(s.upto - s.n, r.upto - r.n) AS transfer_qty
      FROM s JOIN r ON s.company = r.company AND s.sku = r.sku)
SELECT sku, from_distributor_code, to_distributor_code, transfer_qty, transfer_qty * price AS transfer_val
FROM m WHERE transfer_qty > 0
"""


# ---- demand without keying errors --------------------------------------------

_TYPICAL = f"""
typical AS (SELECT {nk('product_id')} AS sku, median(abs(quantity)) AS typical_qty
            FROM sell_through WHERE quantity <> 0 GROUP BY 1)
"""

KEYING_ERROR_QUARANTINE = f"""
WITH {_TYPICAL}
SELECT s.*, t.typical_qty FROM sell_through s JOIN typical t ON {nk('s.product_id')} = t.sku
WHERE abs(s.quantity) >= 100 * t.typical_qty
"""

_CLEAN = f"""
{_TYPICAL},
clean AS (SELECT r.* FROM ({REMAPPED_SELL_THROUGH}) r LEFT JOIN typical t ON r.sku = t.sku
          WHERE r.quantity IS NOT NULL AND r.calendar_date IS NOT NULL
            AND NOT COALESCE(abs(r.quantity) >= 100 * t.typical_qty, false))
"""

REORDER_POINTS = f"""
WITH {_NATIONAL_FRAME}, {_CLEAN},
weeks AS (SELECT CAST(w AS DATE) AS week FROM generate_series(DATE '2025-08-18', DATE '2025-11-10', INTERVAL 7 DAY) x(w)),
sold AS (SELECT distributor_name, sku, CAST(date_trunc('week', calendar_date) AS DATE) AS week, SUM(quantity) AS q
         FROM clean WHERE calendar_date BETWEEN DATE '2025-08-18' AND DATE '2025-11-16' GROUP BY 1, 2, 3),
v AS (SELECT distributor_code, f.sku, greatest(any_value(lead_time_week) + 1, 0) AS l, any_value(total) AS total_stock,
             avg(COALESCE(q, 0)) AS mean_weekly_qty, stddev_samp(COALESCE(q, 0)) AS sd_weekly_qty
      FROM frame f CROSS JOIN weeks LEFT JOIN sold ON f.dk = sold.distributor_name AND f.sk = sold.sku
                                                   AND weeks.week = sold.week
      GROUP BY 1, 2),
p AS (SELECT *, 1.645 * sd_weekly_qty * sqrt(l) AS safety_stock FROM v),
r AS (SELECT *, greatest(ceil(round(mean_weekly_qty * l + safety_stock, 6)), 0) AS reorder_point FROM p)
SELECT distributor_code, sku, mean_weekly_qty, sd_weekly_qty, safety_stock, reorder_point, total_stock,
       total_stock < reorder_point AS order_now
FROM r
"""

DEMAND_BASIS_BACKTEST = f"""
WITH {_CLEAN},
nets AS (SELECT distributor_name AS d, sku, CAST(date_trunc('month', calendar_date) AS DATE) AS m, SUM(quantity) AS q
         FROM clean GROUP BY 1, 2, 3),
months AS (SELECT CAST(x AS DATE) AS month
           FROM generate_series(DATE '2025-07-01', DATE '2025-10-01', INTERVAL 1 MONTH) s(x)),
f AS (SELECT month, d, sku, COALESCE(SUM(q) FILTER (WHERE m = month), 0) AS net,
             COALESCE(SUM(q) FILTER (WHERE m < month AND m >= month - INTERVAL 3 MONTH), 0) AS total,
             COUNT(*) FILTER (WHERE m < month AND m >= month - INTERVAL 3 MONTH AND q <> 0) AS active,
             MAX(q) FILTER (WHERE m < month AND m >= month - INTERVAL 3 MONTH) AS recent,
             MAX(q) FILTER (WHERE m < month - INTERVAL 3 MONTH) AS prior
      FROM nets JOIN months ON m BETWEEN month - INTERVAL 6 MONTH AND month GROUP BY 1, 2, 3),
e AS (SELECT month, f.sku, net, abs(CASE WHEN active = 0 THEN 0 ELSE total / active END - net) AS am,
             abs(total / 3 - net) AS lm, abs(COALESCE(NULLIF(recent, 0), prior, 0) - net) AS peak
      FROM f),
b AS (SELECT {nk('sku')} AS sku, MIN({nk('brand')}) AS brand FROM products GROUP BY 1)
SELECT month, brand, COUNT(*) AS pairs, SUM(net) AS actual_qty, SUM(am) / NULLIF(SUM(abs(net)), 0) AS am_error,
       SUM(lm) / NULLIF(SUM(abs(net)), 0) AS lm_error, SUM(peak) / NULLIF(SUM(abs(net)), 0) AS peak_error
FROM e LEFT JOIN b ON e.sku = b.sku GROUP BY 1, 2
"""
