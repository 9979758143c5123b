"""The cleaning rules, wide views and reports stated once more in plain SQL (DuckDB dialect).

These statements run over the six landing tables registered as views under
their own names. They restate the rules of the Spark jobs independently, so
tests can compare the two implementations on whole tables.
"""

from __future__ import annotations

# Effective deliveries, supplier master spellings, accepted product lines,
# products with their latest attributes, and the three wide views.
WIDE_VIEWS_SQL = r"""
WITH
eff AS (
  SELECT file_id, feed_kind, file_name, business_date, delivered_at FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY feed_kind, file_name ORDER BY delivered_at DESC, file_id DESC) = 1
),
masters AS (
  SELECT lower(n) AS mkey, CASE WHEN count(*) = 1 THEN min(n) END AS master_name
  FROM (
    SELECT DISTINCT trim(s.supplier_name) AS n
    FROM supplier_feed s JOIN eff e ON s.file_id = e.file_id AND e.feed_kind = 'suppliers'
    WHERE s.supplier_name IS NOT NULL AND trim(s.supplier_name) NOT IN ('NULL', '')
  ) GROUP BY lower(n)
),
suppliers_clean AS (
  SELECT DISTINCT nullif(trim(s.supplier_name), 'NULL') AS SupplierName, nullif(trim(s.description), 'NULL') AS Description,
    nullif(trim(s.phone), 'NULL') AS Phone, nullif(trim(s.email), 'NULL') AS Email, nullif(trim(s.fax), 'NULL') AS Fax,
    nullif(trim(s.first_line_address), 'NULL') AS Address, nullif(trim(s.post_code), 'NULL') AS PostCode,
    nullif(trim(s.city), 'NULL') AS City, nullif(trim(s.country_id), 'NULL') AS Country
  FROM supplier_feed s JOIN eff e ON s.file_id = e.file_id AND e.feed_kind = 'suppliers'
),
dim_supplier AS (
  SELECT row_number() OVER (ORDER BY SupplierName) AS SupplierKey, * EXCLUDE (same_name) FROM (
    SELECT *, count(*) OVER (PARTITION BY SupplierName) AS same_name FROM suppliers_clean
  ) WHERE coalesce(SupplierName, '') <> '' AND same_name = 1
    AND length(SupplierName) <= 100 AND coalesce(length(Description), 0) <= 255 AND coalesce(length(Phone), 0) <= 20
    AND coalesce(length(Email), 0) <= 100 AND coalesce(length(Fax), 0) <= 20 AND coalesce(length(Address), 0) <= 255
    AND coalesce(length(PostCode), 0) <= 10 AND coalesce(length(City), 0) <= 50 AND coalesce(length(Country), 0) <= 50
),
-- Spellings of suppliers that the dimension holds.
known_suppliers AS (
  SELECT mkey, master_name FROM masters WHERE master_name IN (SELECT SupplierName FROM dim_supplier)
),
locations AS (
  SELECT rtrim(outlet_name) AS loc_name, outlet_type, city, country,
         row_number() OVER (ORDER BY rtrim(outlet_name)) AS LocationKey
  FROM outlet_list
  WHERE rtrim(outlet_name) <> '' AND length(rtrim(outlet_name)) <= 100 AND coalesce(length(outlet_type), 0) <= 50
),
stock_location AS (SELECT loc_name FROM locations WHERE loc_name LIKE '%Central Warehouse'),
p_lines AS (
  SELECT e.business_date AS snap, p.sku, p.product_name, p.description, p.condition, p.product_type,
         p.brand, p.supplier_name, p.tags, p.cost_price, p.retail_price, p.current_stock_level,
         p.date_created_at, p.date_discontinued_at, p.is_active, min(p.file_id) AS file_id
  FROM product_snapshots p JOIN eff e ON p.file_id = e.file_id AND e.feed_kind = 'products'
  WHERE p.sku IS DISTINCT FROM 'SKU'
  GROUP BY ALL
),
p_typed AS (
  SELECT l.*,
    nullif(l.sku, 'NULL') AS c_sku,
    rtrim(nullif(l.product_name, 'NULL')) AS c_name,
    nullif(l.description, 'NULL') AS c_desc,
    nullif(l.condition, 'NULL') AS c_cond,
    nullif(l.product_type, 'NULL') AS c_type,
    nullif(l.brand, 'NULL') AS c_brand,
    nullif(l.tags, 'NULL') AS c_tags,
    m.master_name AS c_supplier,
    CASE WHEN regexp_full_match(trim(l.cost_price), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(l.cost_price) AS DECIMAL(10,2)) END AS c_cost,
    CASE WHEN regexp_full_match(trim(l.retail_price), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(l.retail_price) AS DECIMAL(10,2)) END AS c_retail,
    CASE WHEN regexp_full_match(trim(l.current_stock_level), '[0-9]+')
         THEN TRY_CAST(trim(l.current_stock_level) AS INTEGER) END AS c_level,
    CASE WHEN regexp_full_match(trim(l.is_active), '[0-9]+')
         THEN TRY_CAST(trim(l.is_active) AS INTEGER) END AS c_active,
    CASE WHEN nullif(l.date_created_at, 'NULL') IS NULL OR l.date_created_at = '01/01/1900' THEN NULL
         WHEN regexp_full_match(l.date_created_at, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(l.date_created_at, '%d/%m/%Y') AS DATE) END AS c_created,
    CASE WHEN nullif(l.date_discontinued_at, 'NULL') IS NULL OR l.date_discontinued_at = '01/01/1900' THEN NULL
         WHEN regexp_full_match(l.date_discontinued_at, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(l.date_discontinued_at, '%d/%m/%Y') AS DATE) END AS c_discontinued,
    count(*) OVER (PARTITION BY l.snap, l.sku) AS same_key
  FROM p_lines l LEFT JOIN known_suppliers m ON lower(trim(l.supplier_name)) = m.mkey
),
accepted AS (
  SELECT snap AS SnapshotDate, c_sku AS SKU, c_name AS ProductName, c_desc AS Description, c_cond AS Condition,
         c_type AS ProductType, c_brand AS Brand, c_supplier AS SupplierName, c_tags AS Tags, c_cost AS CostPrice,
         c_retail AS RetailPrice, c_level AS CurrentStockLevel, c_created AS DateCreatedAt,
         c_discontinued AS DateDiscontinuedAt, c_active AS IsActive
  FROM p_typed
  WHERE coalesce(c_sku, '') <> '' AND coalesce(c_name, '') <> '' AND coalesce(c_cond, '') <> ''
    AND coalesce(c_type, '') <> '' AND coalesce(c_brand, '') <> ''
    AND c_cost IS NOT NULL AND c_retail IS NOT NULL AND c_level IS NOT NULL
    AND c_active IN (0, 1) AND c_supplier IS NOT NULL
    AND (nullif(date_created_at, 'NULL') IS NULL OR date_created_at = '01/01/1900' OR c_created IS NOT NULL)
    AND (nullif(date_discontinued_at, 'NULL') IS NULL OR date_discontinued_at = '01/01/1900'
         OR c_discontinued IS NOT NULL)
    AND length(c_sku) <= 20 AND length(c_name) <= 255 AND coalesce(length(c_desc), 0) <= 255
    AND length(c_cond) <= 20 AND length(c_type) <= 50 AND length(c_brand) <= 50
    AND coalesce(length(c_tags), 0) <= 255 AND same_key = 1
),
products AS (
  SELECT SKU, ProductName, ProductType, Brand, SupplierName, 2 AS MinStockLevel FROM accepted
  QUALIFY row_number() OVER (PARTITION BY SKU ORDER BY SnapshotDate DESC) = 1
),
daily_stock AS (
  SELECT a.SnapshotDate AS FullDate,
         CAST(week(a.SnapshotDate + INTERVAL 1 DAY) AS INTEGER) AS WeekOfYear,
         monthname(a.SnapshotDate) AS MonthName, CAST(year(a.SnapshotDate) AS INTEGER) AS CalendarYear,
         a.SKU, p.ProductName, p.ProductType, p.Brand, p.MinStockLevel, p.SupplierName,
         (SELECT loc_name FROM stock_location) AS LocationName,
         a.CurrentStockLevel, a.CostPrice, a.RetailPrice,
         CAST(a.CurrentStockLevel * a.CostPrice AS DECIMAL(21,2)) AS StockValueAtCost,
         CAST(a.CurrentStockLevel * a.RetailPrice AS DECIMAL(21,2)) AS StockValueAtRetail,
         CASE WHEN a.CurrentStockLevel <= p.MinStockLevel THEN 'YES' ELSE 'NO' END AS BelowMinStock
  FROM accepted a JOIN products p ON a.SKU = p.SKU
),
sent_t AS (
  SELECT s.file_id, e.business_date, rtrim(s.purchase_order_code) AS code, s.product_sku, s.supplier_name,
         trim(s.destination_outlet) AS outlet, s.sent_date AS raw_sent, s.ordered_qty AS raw_ordered,
         p.SKU AS psku, p.ProductName, p.ProductType, p.Brand, m.master_name, l.loc_name,
         CASE WHEN regexp_full_match(s.sent_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(s.sent_date, '%d/%m/%Y') AS DATE) END AS sent,
         CASE WHEN regexp_full_match(trim(s.ordered_qty), '[0-9]+')
              THEN TRY_CAST(trim(s.ordered_qty) AS INTEGER) END AS ordered
  FROM sent_order_lines s JOIN eff e ON s.file_id = e.file_id AND e.feed_kind = 'sent_orders'
  LEFT JOIN products p ON s.product_sku = p.SKU
  LEFT JOIN known_suppliers m ON lower(trim(s.supplier_name)) = m.mkey
  LEFT JOIN locations l ON trim(s.destination_outlet) = l.loc_name
  WHERE s.purchase_order_code IS DISTINCT FROM 'PurchaseOrderCode'
),
sent_ok AS (
  SELECT * FROM sent_t
  WHERE coalesce(code, '') <> '' AND length(code) <= 100 AND psku IS NOT NULL AND master_name IS NOT NULL
    AND loc_name IS NOT NULL AND sent IS NOT NULL AND ordered > 0
),
sent_po AS (
  SELECT sent AS SentDate, CAST(week(sent + INTERVAL 1 DAY) AS INTEGER) AS WeekOfYear, monthname(sent) AS MonthName,
         CAST(year(sent) AS INTEGER) AS CalendarYear, psku AS SKU, ProductName, ProductType, Brand,
         master_name AS SupplierName, loc_name AS LocationName, code AS PurchaseOrderCode, ordered AS OrderedQty
  FROM sent_ok
),
received_t AS (
  SELECT r.file_id, e.business_date, rtrim(r.purchase_order_code) AS code, p.SKU AS psku, p.ProductName,
         p.ProductType, p.Brand, r.product_sku, r.supplier_name, trim(r.destination_outlet_id) AS outlet,
         r.sent_date AS raw_sent, r.received_date AS raw_received, r.ordered_qty AS raw_ordered,
         r.received_qty AS raw_received_qty,
         m.master_name, l.loc_name,
         CASE WHEN regexp_full_match(r.sent_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(r.sent_date, '%d/%m/%Y') AS DATE) END AS sent,
         CASE WHEN regexp_full_match(r.received_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(r.received_date, '%d/%m/%Y') AS DATE) END AS received,
         CASE WHEN regexp_full_match(trim(r.ordered_qty), '[0-9]+')
              THEN TRY_CAST(trim(r.ordered_qty) AS INTEGER) END AS ordered,
         CASE WHEN regexp_full_match(trim(r.received_qty), '[0-9]+')
              THEN TRY_CAST(trim(r.received_qty) AS INTEGER) END AS got
  FROM received_order_lines r JOIN eff e ON r.file_id = e.file_id AND e.feed_kind = 'received_orders'
  LEFT JOIN products p ON r.product_sku = p.SKU
  LEFT JOIN known_suppliers m ON lower(trim(r.supplier_name)) = m.mkey
  LEFT JOIN locations l ON trim(r.destination_outlet_id) = l.loc_name
  WHERE r.purchase_order_code IS DISTINCT FROM 'PurchaseOrderCode'
),
received_ok AS (
  SELECT * FROM received_t
  WHERE coalesce(code, '') <> '' AND length(code) <= 100 AND psku IS NOT NULL AND master_name IS NOT NULL
    AND loc_name IS NOT NULL AND sent IS NOT NULL AND received IS NOT NULL AND ordered IS NOT NULL
    AND got IS NOT NULL AND received >= sent
),
received_po AS (
  SELECT sent AS SentDate, received AS ReceivedDate, psku AS SKU, ProductName, ProductType, Brand,
         master_name AS SupplierName, loc_name AS LocationName, code AS PurchaseOrderCode,
         ordered AS OrderedQty, got AS ReceivedQty, CAST(ordered - got AS INTEGER) AS UnfulfilledQty,
         CAST(received - sent AS INTEGER) AS LeadTimeDays
  FROM received_ok
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY a.SKU) AS ProductKey, d.SupplierKey, a.SKU, a.ProductName, a.Description,
    a.Condition, a.ProductType, a.Brand, a.Tags, a.CostPrice, a.RetailPrice, 2 AS MinStockLevel, a.IsActive,
    a.DateCreatedAt, a.DateDiscontinuedAt
  FROM (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY SKU ORDER BY SnapshotDate DESC) = 1) a
  LEFT JOIN dim_supplier d ON a.SupplierName = d.SupplierName
),
fact_dates AS (
  SELECT SnapshotDate AS d FROM accepted UNION SELECT SentDate FROM sent_po
  UNION SELECT SentDate FROM received_po UNION SELECT ReceivedDate FROM received_po
)
"""

_STOCK = """CAST(sum(CurrentStockLevel) AS BIGINT) AS TotalUnits,
  CAST(sum(StockValueAtCost) AS DECIMAL(31,2)) AS TotalCostValue,
  CAST(sum(StockValueAtRetail) AS DECIMAL(31,2)) AS TotalRetailValue, CAST(count(*) AS BIGINT) AS ProductLines"""
_FLOW = """CAST(count(*) AS BIGINT) AS OrderLines, CAST(sum(OrderedQty) AS BIGINT) AS TotalQtyOrdered,
  CAST(sum(ReceivedQty) AS BIGINT) AS TotalQtyReceived, CAST(sum(UnfulfilledQty) AS BIGINT) AS TotalUnfulfilled"""
_FILL = """CAST(count(*) AS BIGINT) AS OrderLines, CAST(sum(OrderedQty) AS BIGINT) AS TotalOrdered,
  CAST(sum(ReceivedQty) AS BIGINT) AS TotalReceived, CAST(sum(UnfulfilledQty) AS BIGINT) AS TotalUnfulfilled"""
_LEAD = """CAST(min(LeadTimeDays) AS INTEGER) AS MinLeadDays, CAST(max(LeadTimeDays) AS INTEGER) AS MaxLeadDays,
  CAST(avg(LeadTimeDays) AS DOUBLE) AS AvgLeadDays"""
_LATEST_STOCK = "(SELECT max(FullDate) FROM daily_stock)"


def _over_views(select: str) -> str:
    return WIDE_VIEWS_SQL + select


DAILY_STOCK_VIEW_SQL = _over_views("SELECT * FROM daily_stock")
SENT_PO_VIEW_SQL = _over_views("SELECT * FROM sent_po")
RECEIVED_PO_VIEW_SQL = _over_views("SELECT * FROM received_po")
ACCEPTED_PRODUCT_LINES_SQL = _over_views("SELECT * FROM accepted")
DAILY_STOCK_LEVELS_SQL = _over_views(
    """SELECT FullDate, SKU, ProductName, ProductType, Brand, SupplierName, MinStockLevel, CurrentStockLevel,
  StockValueAtRetail, BelowMinStock FROM daily_stock ORDER BY FullDate, SKU"""
)
STOCK_LAST_MONTH_SQL = _over_views(
    f"""SELECT FullDate, SKU, ProductName, ProductType, Brand, SupplierName, MinStockLevel, CurrentStockLevel,
  StockValueAtRetail, BelowMinStock FROM daily_stock
  WHERE FullDate > CAST({_LATEST_STOCK} - INTERVAL 1 MONTH AS DATE) AND FullDate <= {_LATEST_STOCK}
  ORDER BY FullDate, SKU"""
)
WEEKLY_LOW_STOCK_DETAIL_SQL = _over_views(
    """SELECT CalendarYear, WeekOfYear, FullDate, SKU, ProductName, Brand, SupplierName, MinStockLevel,
  CurrentStockLevel FROM daily_stock WHERE BelowMinStock = 'YES'
  ORDER BY CalendarYear, WeekOfYear, SKU, FullDate"""
)
WEEKLY_LOW_STOCK_SUMMARY_SQL = _over_views(
    """SELECT CalendarYear, WeekOfYear, CAST(count(*) AS BIGINT) AS ProductsBelowMin FROM daily_stock
  WHERE BelowMinStock = 'YES' GROUP BY CalendarYear, WeekOfYear ORDER BY CalendarYear, WeekOfYear"""
)


def _stock_by(key: str) -> str:
    return _over_views(
        f"""SELECT {key}, {_STOCK} FROM daily_stock WHERE FullDate = {_LATEST_STOCK}
  GROUP BY {key} ORDER BY TotalRetailValue DESC, {key}"""
    )


STOCK_BY_BRAND_SQL = _stock_by("Brand")
STOCK_BY_TYPE_SQL = _stock_by("ProductType")
STOCK_BY_SUPPLIER_SQL = _stock_by("SupplierName")
STOCK_BELOW_MIN_SQL = _over_views(
    f"""SELECT SKU, ProductName, ProductType, SupplierName, MinStockLevel, CurrentStockLevel, StockValueAtRetail
  FROM daily_stock WHERE FullDate = {_LATEST_STOCK} AND BelowMinStock = 'YES' ORDER BY SupplierName, SKU"""
)
STOCK_VALUE_BY_TYPE_SUPPLIER_SQL = _over_views(
    f"""SELECT ProductType, SupplierName, CAST(sum(StockValueAtCost) AS DECIMAL(31,2)) AS TotalCostValue,
  CAST(sum(StockValueAtRetail) AS DECIMAL(31,2)) AS TotalRetailValue,
  CAST(sum(CurrentStockLevel) AS BIGINT) AS TotalUnits, CAST(count(*) AS BIGINT) AS ProductLines
  FROM daily_stock WHERE FullDate = {_LATEST_STOCK} GROUP BY ProductType, SupplierName
  ORDER BY ProductType, TotalRetailValue DESC, SupplierName"""
)
SENT_DAILY_SQL = _over_views(
    """SELECT SentDate, CAST(count(*) AS BIGINT) AS OrderLines, CAST(sum(OrderedQty) AS BIGINT) AS TotalQtyOrdered
  FROM sent_po GROUP BY SentDate ORDER BY SentDate"""
)
SENT_LAST_FOUR_WEEKS_SQL = _over_views(
    """SELECT SentDate, CAST(count(*) AS BIGINT) AS OrderLines, CAST(sum(OrderedQty) AS BIGINT) AS TotalQtyOrdered
  FROM sent_po WHERE SentDate > (SELECT max(SentDate) FROM sent_po) - 28
    AND SentDate <= (SELECT max(SentDate) FROM sent_po)
  GROUP BY SentDate ORDER BY SentDate"""
)
SENT_WEEKLY_SQL = _over_views(
    """SELECT CalendarYear, WeekOfYear, CAST(count(*) AS BIGINT) AS OrderLines,
  CAST(sum(OrderedQty) AS BIGINT) AS TotalQtyOrdered FROM sent_po GROUP BY CalendarYear, WeekOfYear
  ORDER BY CalendarYear, WeekOfYear"""
)
RECEIVED_DAILY_SQL = _over_views(
    f"SELECT ReceivedDate, {_FLOW} FROM received_po GROUP BY ReceivedDate ORDER BY ReceivedDate"
)
RECEIVED_LAST_FOUR_WEEKS_SQL = _over_views(
    f"""SELECT ReceivedDate, {_FLOW} FROM received_po
  WHERE ReceivedDate > (SELECT max(ReceivedDate) FROM received_po) - 28
    AND ReceivedDate <= (SELECT max(ReceivedDate) FROM received_po)
  GROUP BY ReceivedDate ORDER BY ReceivedDate"""
)
RECEIVED_MONTHLY_SQL = _over_views(
    f"""SELECT strftime(ReceivedDate, '%Y-%m') AS YearMonth, {_FLOW} FROM received_po GROUP BY YearMonth
  ORDER BY YearMonth"""
)
RECEIVED_WEEKLY_SQL = _over_views(
    f"""SELECT CAST(year(ReceivedDate) AS INTEGER) AS CalendarYear,
  CAST(week(ReceivedDate + INTERVAL 1 DAY) AS INTEGER) AS WeekOfYear, {_FLOW}
  FROM received_po GROUP BY CalendarYear, WeekOfYear ORDER BY CalendarYear, WeekOfYear"""
)
RECEIVED_BY_SUPPLIER_SQL = _over_views(
    f"SELECT SupplierName, {_FILL}, {_LEAD} FROM received_po GROUP BY SupplierName ORDER BY SupplierName"
)
RECEIVED_BY_MONTH_SQL = _over_views(
    f"""SELECT strftime(ReceivedDate, '%Y-%m') AS YearMonth, {_FILL} FROM received_po GROUP BY YearMonth
  ORDER BY YearMonth"""
)
RECEIVED_BY_SUPPLIER_MONTH_SQL = _over_views(
    f"""SELECT SupplierName, strftime(ReceivedDate, '%Y-%m') AS YearMonth, {_FILL},
  CAST(avg(LeadTimeDays) AS DOUBLE) AS AvgLeadDays FROM received_po GROUP BY SupplierName, YearMonth
  ORDER BY SupplierName, YearMonth"""
)
SUPPLIER_LEAD_TIMES_SQL = _over_views(
    f"""SELECT SupplierName, CAST(count(*) AS BIGINT) AS OrderLines, {_LEAD},
  CAST(sum(OrderedQty) AS BIGINT) AS TotalOrdered, CAST(sum(ReceivedQty) AS BIGINT) AS TotalReceived,
  CAST(sum(UnfulfilledQty) AS BIGINT) AS TotalUnfulfilled
  FROM received_po GROUP BY SupplierName ORDER BY AvgLeadDays, SupplierName"""
)
RECEIPTS_BY_OUTLET_MONTH_SQL = _over_views(
    f"""SELECT LocationName, strftime(ReceivedDate, '%Y-%m') AS YearMonth, {_FLOW} FROM received_po
  GROUP BY LocationName, YearMonth"""
)
LEAD_TIME_BY_PRODUCT_TYPE_SQL = _over_views(
    f"""SELECT ProductType, CAST(count(*) AS BIGINT) AS OrderLines, {_LEAD},
  CAST(sum(OrderedQty) AS BIGINT) AS TotalOrdered, CAST(sum(ReceivedQty) AS BIGINT) AS TotalReceived
  FROM received_po GROUP BY ProductType"""
)
UNMATCHED_RECEIPTS_SQL = _over_views(
    """SELECT r.PurchaseOrderCode, r.SKU, r.SupplierName, r.LocationName, r.SentDate, r.ReceivedDate,
  r.ReceivedQty, r.OrderedQty FROM received_po r
  WHERE NOT EXISTS (SELECT 1 FROM sent_po s WHERE s.PurchaseOrderCode = r.PurchaseOrderCode AND s.SKU = r.SKU)"""
)
ORDER_RECEIPT_MATCHING_SQL = _over_views(
    """, o AS (SELECT PurchaseOrderCode, SKU, min(SentDate) AS SentDate, CAST(sum(OrderedQty) AS BIGINT) AS OrderedQty
             FROM sent_po GROUP BY PurchaseOrderCode, SKU),
  g AS (SELECT PurchaseOrderCode, SKU, CAST(count(*) AS BIGINT) AS n, CAST(sum(ReceivedQty) AS BIGINT) AS q,
               max(ReceivedDate) AS last FROM received_po GROUP BY PurchaseOrderCode, SKU)
  SELECT o.PurchaseOrderCode, o.SKU, o.SentDate, o.OrderedQty, coalesce(g.n, 0) AS ReceiptLines,
    coalesce(g.q, 0) AS ReceivedQty, g.last AS LastReceivedDate, o.OrderedQty - coalesce(g.q, 0) AS OutstandingQty,
    CASE WHEN coalesce(g.n, 0) = 0 THEN 'open' WHEN coalesce(g.q, 0) < o.OrderedQty THEN 'partial'
         WHEN coalesce(g.q, 0) = o.OrderedQty THEN 'complete' ELSE 'over' END AS Status
  FROM o LEFT JOIN g USING (PurchaseOrderCode, SKU)"""
)
STOCK_DAILY_MOVEMENT_SQL = _over_views(
    """, m AS (SELECT FullDate, SKU, lag(FullDate) OVER w AS PrevDate, lag(CurrentStockLevel) OVER w AS PrevLevel,
                    CurrentStockLevel FROM daily_stock WINDOW w AS (PARTITION BY SKU ORDER BY FullDate))
  SELECT FullDate, SKU, PrevDate, PrevLevel, CurrentStockLevel, CAST(CurrentStockLevel - PrevLevel AS INTEGER) AS Change,
    CAST(FullDate - PrevDate AS INTEGER) AS GapDays FROM m WHERE PrevDate IS NOT NULL"""
)
STOCK_TOTALS_ROLLUP_SQL = _over_views(
    f""", d AS (SELECT * FROM daily_stock WHERE FullDate = {_LATEST_STOCK})
  SELECT 'brand' AS Dimension, Brand AS Value, {_STOCK} FROM d GROUP BY Brand
  UNION ALL SELECT 'type', ProductType, {_STOCK} FROM d GROUP BY ProductType
  UNION ALL SELECT 'supplier', SupplierName, {_STOCK} FROM d GROUP BY SupplierName
  UNION ALL SELECT 'all', NULL, {_STOCK} FROM d"""
)
RESOLVE_FEED_DELIVERIES_SQL = """
SELECT feed_kind AS FeedKind, file_name AS FileName,
  arg_max(file_id, (delivered_at, file_id)) AS FileId,
  arg_max(business_date, (delivered_at, file_id)) AS BusinessDate,
  max(delivered_at) AS DeliveredAt, CAST(count(*) AS BIGINT) AS Deliveries,
  CAST(CAST(min(delivered_at) AS DATE) - arg_max(business_date, (delivered_at, file_id)) AS INTEGER) AS LagDays,
  CAST(CAST(min(delivered_at) AS DATE) - arg_max(business_date, (delivered_at, file_id)) AS INTEGER) > 1 AS Late
FROM feed_files GROUP BY feed_kind, file_name"""
MISSING_SNAPSHOT_DATES_SQL = """
SELECT CAST(d AS DATE) AS MissingDate FROM range(
  (SELECT min(business_date) FROM feed_files WHERE feed_kind = 'products'),
  (SELECT max(business_date) FROM feed_files WHERE feed_kind = 'products') + INTERVAL 1 DAY,
  INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT business_date FROM feed_files WHERE feed_kind = 'products')"""

_DATE_KEY = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"

BUILD_DIM_SUPPLIER_SQL = _over_views("SELECT * FROM dim_supplier")
BUILD_DIM_LOCATION_SQL = _over_views(
    """SELECT LocationKey, loc_name AS LocationName, outlet_type AS LocationType, city AS City, country AS Country
  FROM locations"""
)
BUILD_DIM_PRODUCT_SQL = _over_views("SELECT * FROM dim_product")
BUILD_DIM_DATE_SQL = _over_views(
    f"""SELECT {_DATE_KEY.format(d="d")} AS DateKey, d AS FullDate, strftime(d, '%Y/%m/%d') AS DateName,
  CAST(dayofweek(d) + 1 AS INTEGER) AS DayOfWeek, dayname(d) AS DayNameOfWeek, CAST(dayofyear(d) AS INTEGER) AS DayOfYear,
  CAST(week(d + INTERVAL 1 DAY) AS INTEGER) AS WeekOfYear, monthname(d) AS MonthName,
  CAST(month(d) AS INTEGER) AS MonthOfYear, CAST(quarter(d) AS INTEGER) AS CalendarQuarter,
  CAST(year(d) AS INTEGER) AS CalendarYear FROM fact_dates"""
)
BUILD_FACT_DAILY_STOCK_SQL = _over_views(
    f"""SELECT row_number() OVER (ORDER BY DateKey, ProductKey) AS StockFactKey, * FROM (
  SELECT {_DATE_KEY.format(d="a.SnapshotDate")} AS DateKey, p.ProductKey, p.SupplierKey,
    (SELECT LocationKey FROM locations WHERE loc_name = (SELECT loc_name FROM stock_location)) AS LocationKey,
    a.CurrentStockLevel, a.CostPrice, a.RetailPrice,
    CAST(a.CurrentStockLevel * a.CostPrice AS DECIMAL(21,2)) AS StockValueAtCost,
    CAST(a.CurrentStockLevel * a.RetailPrice AS DECIMAL(21,2)) AS StockValueAtRetail
  FROM accepted a JOIN dim_product p ON a.SKU = p.SKU)"""
)
BUILD_FACT_SENT_ORDERS_SQL = _over_views(
    f"""SELECT row_number() OVER (ORDER BY SentDateKey, ProductKey, SupplierKey, LocationKey, PurchaseOrderCode,
  OrderedQty) AS SentPOFactKey, * FROM (
  SELECT {_DATE_KEY.format(d="s.SentDate")} AS SentDateKey, p.ProductKey, d.SupplierKey, l.LocationKey,
    s.PurchaseOrderCode, s.OrderedQty
  FROM sent_po s JOIN dim_product p ON s.SKU = p.SKU LEFT JOIN dim_supplier d ON s.SupplierName = d.SupplierName
  JOIN locations l ON s.LocationName = l.loc_name)"""
)
BUILD_FACT_RECEIVED_ORDERS_SQL = _over_views(
    f"""SELECT row_number() OVER (ORDER BY SentDateKey, ReceivedDateKey, ProductKey, SupplierKey, LocationKey,
  PurchaseOrderCode, OrderedQty, ReceivedQty, UnfulfilledQty, LeadTimeDays) AS ReceivedPOFactKey, * FROM (
  SELECT {_DATE_KEY.format(d="r.SentDate")} AS SentDateKey, {_DATE_KEY.format(d="r.ReceivedDate")} AS ReceivedDateKey,
    p.ProductKey, d.SupplierKey, l.LocationKey, r.PurchaseOrderCode, r.OrderedQty, r.ReceivedQty,
    r.UnfulfilledQty, r.LeadTimeDays
  FROM received_po r JOIN dim_product p ON r.SKU = p.SKU LEFT JOIN dim_supplier d ON r.SupplierName = d.SupplierName
  JOIN locations l ON r.LocationName = l.loc_name)"""
)
CONFORM_SUPPLIER_NAMES_SQL = _over_views(
    """, raw AS (
    SELECT p.supplier_name FROM product_snapshots p JOIN eff e ON p.file_id = e.file_id AND e.feed_kind = 'products'
    UNION ALL SELECT s.supplier_name FROM sent_order_lines s
      JOIN eff e ON s.file_id = e.file_id AND e.feed_kind = 'sent_orders'
    UNION ALL SELECT r.supplier_name FROM received_order_lines r
      JOIN eff e ON r.file_id = e.file_id AND e.feed_kind = 'received_orders')
  SELECT raw.supplier_name AS RawName, m.master_name AS SupplierName, CAST(count(*) AS BIGINT) AS Occurrences
  FROM raw LEFT JOIN masters m ON lower(trim(raw.supplier_name)) = m.mkey
  WHERE raw.supplier_name IS NOT NULL AND raw.supplier_name <> 'SupplierName'
  GROUP BY raw.supplier_name, m.master_name"""
)


def _duplicates(table: str, columns: str, header_column: str, header: str) -> str:
    return f"""SELECT file_id, sum(n) AS lines,
      sum(CASE WHEN {header_column} IS NOT DISTINCT FROM '{header}' THEN n ELSE 0 END) AS headers,
      sum(CASE WHEN {header_column} IS NOT DISTINCT FROM '{header}' THEN 0 ELSE n - 1 END) AS repeats
    FROM (SELECT file_id, {columns}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY file_id"""


DUPLICATE_FEED_LINES_SQL = f"""
WITH counts AS (
  {_duplicates("product_snapshots", "sku, product_name, description, condition, product_type, brand, supplier_name, "
               "tags, cost_price, retail_price, current_stock_level, date_created_at, date_discontinued_at, is_active",
               "sku", "SKU")}
  UNION ALL {_duplicates("supplier_feed", "supplier_name, description, phone, email, fax, first_line_address, "
                         "post_code, city, state, country_id", "supplier_name", "SupplierName")}
  UNION ALL {_duplicates("sent_order_lines", "purchase_order_code, product_sku, supplier_name, destination_outlet, "
                         "sent_date, ordered_qty", "purchase_order_code", "PurchaseOrderCode")}
  UNION ALL {_duplicates("received_order_lines", "purchase_order_code, product_sku, supplier_name, "
                         "destination_outlet_id, sent_date, received_date, received_qty, ordered_qty",
                         "purchase_order_code", "PurchaseOrderCode")}
)
SELECT c.file_id AS FileId, f.feed_kind AS FeedKind, f.file_name AS FileName, CAST(c.lines AS BIGINT) AS Lines,
  CAST(c.headers AS BIGINT) AS HeaderLines, CAST(c.repeats AS BIGINT) AS RepeatedLines
FROM counts c JOIN feed_files f ON c.file_id = f.file_id"""
SUPPLIER_FILL_RATE_RANKING_SQL = _over_views(
    """, t AS (SELECT SupplierName, CAST(sum(OrderedQty) AS BIGINT) AS TotalOrdered,
                  CAST(sum(ReceivedQty) AS BIGINT) AS TotalReceived FROM received_po GROUP BY SupplierName)
  SELECT *, CASE WHEN TotalOrdered <> 0 THEN CAST(TotalReceived AS DOUBLE) / TotalOrdered END AS FillRate,
    CAST(dense_rank() OVER (ORDER BY CASE WHEN TotalOrdered <> 0 THEN CAST(TotalReceived AS DOUBLE) / TotalOrdered END
                            DESC NULLS LAST) AS INTEGER) AS FillRank
  FROM t"""
)
OPEN_PURCHASE_ORDERS_SQL = _over_views(
    """, cutoff_day AS (SELECT max(business_date) AS d FROM feed_files),
  o AS (SELECT PurchaseOrderCode, SKU, min(SentDate) AS SentDate, CAST(sum(OrderedQty) AS BIGINT) AS OrderedQty,
               arg_min(SupplierName, (SentDate, SupplierName, LocationName)) AS SupplierName,
               arg_min(LocationName, (SentDate, SupplierName, LocationName)) AS LocationName
        FROM sent_po WHERE SentDate <= (SELECT d FROM cutoff_day) GROUP BY PurchaseOrderCode, SKU),
  g AS (SELECT PurchaseOrderCode, SKU, CAST(sum(ReceivedQty) AS BIGINT) AS q FROM received_po
        WHERE ReceivedDate <= (SELECT d FROM cutoff_day) GROUP BY PurchaseOrderCode, SKU)
  SELECT o.PurchaseOrderCode, o.SKU, o.SupplierName, o.LocationName, o.SentDate, o.OrderedQty,
    coalesce(g.q, 0) AS ReceivedQty, o.OrderedQty - coalesce(g.q, 0) AS OutstandingQty,
    CAST((SELECT d FROM cutoff_day) - o.SentDate AS INTEGER) AS AgeDays
  FROM o LEFT JOIN g USING (PurchaseOrderCode, SKU) WHERE o.OrderedQty - coalesce(g.q, 0) > 0"""
)
LATE_REPORTED_ORDER_LINES_SQL = _over_views(
    """SELECT 'sent' AS Feed, file_id AS FileId, code AS PurchaseOrderCode, psku AS SKU, sent AS LineDate,
    business_date AS FileDate, CAST(business_date - sent AS INTEGER) AS DaysLate FROM sent_ok WHERE business_date > sent
  UNION ALL
  SELECT 'received', file_id, code, psku, received, business_date, CAST(business_date - received AS INTEGER)
  FROM received_ok WHERE business_date > received"""
)
STOCK_VALUE_TREND_WEEKLY_SQL = _over_views(
    f""", daily AS (SELECT CalendarYear, WeekOfYear, FullDate, {_STOCK} FROM daily_stock
                  GROUP BY CalendarYear, WeekOfYear, FullDate)
  SELECT CalendarYear, WeekOfYear, FullDate AS LastDate, TotalUnits, TotalCostValue, TotalRetailValue, ProductLines
  FROM daily QUALIFY row_number() OVER (PARTITION BY CalendarYear, WeekOfYear ORDER BY FullDate DESC) = 1"""
)

_BLANK = "coalesce(nullif(trim({c}), 'NULL'), '') = ''"
PRODUCT_FEED_REJECTS_SQL = _over_views(
    f""", ruled AS (
  SELECT file_id, snap, sku, list_sort(list_filter([
    CASE WHEN coalesce(c_sku, '') = '' OR coalesce(c_name, '') = '' OR coalesce(c_cond, '') = ''
           OR coalesce(c_type, '') = '' OR coalesce(c_brand, '') = '' OR {_BLANK.format(c="cost_price")}
           OR {_BLANK.format(c="retail_price")} OR {_BLANK.format(c="current_stock_level")} THEN 'required' END,
    CASE WHEN c_active IS NULL OR (NOT {_BLANK.format(c="cost_price")} AND c_cost IS NULL)
           OR (NOT {_BLANK.format(c="retail_price")} AND c_retail IS NULL)
           OR (NOT {_BLANK.format(c="current_stock_level")} AND c_level IS NULL) THEN 'number' END,
    CASE WHEN c_active NOT IN (0, 1) THEN 'flag' END,
    CASE WHEN (nullif(date_created_at, 'NULL') IS NOT NULL AND date_created_at <> '01/01/1900' AND c_created IS NULL)
           OR (nullif(date_discontinued_at, 'NULL') IS NOT NULL AND date_discontinued_at <> '01/01/1900'
               AND c_discontinued IS NULL) THEN 'date' END,
    CASE WHEN c_supplier IS NULL THEN 'supplier' END,
    CASE WHEN length(c_sku) > 20 OR length(c_name) > 255 OR length(c_desc) > 255 OR length(c_cond) > 20
           OR length(c_type) > 50 OR length(c_brand) > 50 OR length(c_tags) > 255 THEN 'length' END,
    CASE WHEN sku IS NOT NULL AND same_key > 1 THEN 'duplicate_key' END
  ], lambda x: x IS NOT NULL)) AS Rules
  FROM p_typed)
  SELECT file_id AS FileId, snap AS SnapshotDate, sku AS SKU, Rules FROM ruled WHERE len(Rules) > 0"""
)


def _order_rules(feed: str, extra: str) -> str:
    return f"""list_sort(list_filter([
    CASE WHEN coalesce(code, '') = '' OR coalesce(product_sku, '') = '' OR coalesce(supplier_name, '') = ''
           OR coalesce(outlet, '') = '' OR {{blank_dates}} OR {{blank_quantities}} THEN 'required' END,
    CASE WHEN length(code) > 100 THEN 'length' END,
    CASE WHEN coalesce(product_sku, '') <> '' AND psku IS NULL THEN 'sku' END,
    CASE WHEN coalesce(supplier_name, '') <> '' AND master_name IS NULL THEN 'supplier' END,
    CASE WHEN coalesce(outlet, '') <> '' AND loc_name IS NULL THEN 'outlet' END,
    {{date_rule}},
    {{number_rule}},
    {extra}
  ], lambda x: x IS NOT NULL))"""


def _blank(c: str) -> str:
    return f"coalesce(trim({c}), '') = ''"


_SENT_RULES = _order_rules("sent", "CASE WHEN ordered = 0 THEN 'quantity' END").format(
    blank_dates=_blank("raw_sent"),
    blank_quantities=_blank("raw_ordered"),
    date_rule=f"CASE WHEN NOT {_blank('raw_sent')} AND sent IS NULL THEN 'date' END",
    number_rule=f"CASE WHEN NOT {_blank('raw_ordered')} AND ordered IS NULL THEN 'number' END",
)
_RECEIVED_RULES = _order_rules("received", "CASE WHEN received < sent THEN 'lead_time' END").format(
    blank_dates=f"{_blank('raw_sent')} OR {_blank('raw_received')}",
    blank_quantities=f"{_blank('raw_ordered')} OR {_blank('raw_received_qty')}",
    date_rule=(
        f"CASE WHEN (NOT {_blank('raw_sent')} AND sent IS NULL) OR (NOT {_blank('raw_received')} "
        "AND received IS NULL) THEN 'date' END"
    ),
    number_rule=(
        f"CASE WHEN (NOT {_blank('raw_ordered')} AND ordered IS NULL) OR (NOT {_blank('raw_received_qty')} "
        "AND got IS NULL) THEN 'number' END"
    ),
)
ORDER_LINE_REJECTS_SQL = _over_views(
    f""", ruled AS (
    SELECT 'sent' AS Feed, file_id AS FileId, code AS PurchaseOrderCode, product_sku AS ProductSKU,
      {_SENT_RULES} AS Rules FROM sent_t
    UNION ALL
    SELECT 'received', file_id, code, product_sku, {_RECEIVED_RULES} FROM received_t)
  SELECT * FROM ruled WHERE len(Rules) > 0"""
)

UNRESOLVED_REFERENCES_SQL = _over_views(
    """, lines AS (
    SELECT 'products' AS Feed, p.supplier_name, NULL AS product_sku, NULL AS outlet
    FROM product_snapshots p JOIN eff e ON p.file_id = e.file_id AND e.feed_kind = 'products'
    WHERE p.sku IS DISTINCT FROM 'SKU'
    UNION ALL
    SELECT 'sent', s.supplier_name, s.product_sku, s.destination_outlet
    FROM sent_order_lines s JOIN eff e ON s.file_id = e.file_id AND e.feed_kind = 'sent_orders'
    WHERE s.purchase_order_code IS DISTINCT FROM 'PurchaseOrderCode'
    UNION ALL
    SELECT 'received', r.supplier_name, r.product_sku, r.destination_outlet_id
    FROM received_order_lines r JOIN eff e ON r.file_id = e.file_id AND e.feed_kind = 'received_orders'
    WHERE r.purchase_order_code IS DISTINCT FROM 'PurchaseOrderCode')
  SELECT Feed, 'supplier' AS Kind, supplier_name AS RawValue, CAST(count(*) AS BIGINT) AS Lines FROM lines l
  WHERE supplier_name IS NOT NULL AND supplier_name <> 'SupplierName'
    AND NOT EXISTS (SELECT 1 FROM known_suppliers m WHERE m.mkey = lower(trim(l.supplier_name)))
  GROUP BY ALL
  UNION ALL
  SELECT Feed, 'sku', product_sku, CAST(count(*) AS BIGINT) FROM lines
  WHERE Feed <> 'products' AND product_sku IS NOT NULL AND product_sku NOT IN (SELECT SKU FROM products)
  GROUP BY ALL
  UNION ALL
  SELECT Feed, 'outlet', outlet, CAST(count(*) AS BIGINT) FROM lines
  WHERE Feed <> 'products' AND outlet IS NOT NULL AND trim(outlet) NOT IN (SELECT loc_name FROM locations)
  GROUP BY ALL"""
)

# Query name -> SQL stating its result.
REPORT_SQL = {
    "daily_stock_view": DAILY_STOCK_VIEW_SQL,
    "sent_po_view": SENT_PO_VIEW_SQL,
    "received_po_view": RECEIVED_PO_VIEW_SQL,
    "clean_product_snapshots": ACCEPTED_PRODUCT_LINES_SQL,
    "daily_stock_levels": DAILY_STOCK_LEVELS_SQL,
    "stock_last_month": STOCK_LAST_MONTH_SQL,
    "weekly_low_stock_detail": WEEKLY_LOW_STOCK_DETAIL_SQL,
    "weekly_low_stock_summary": WEEKLY_LOW_STOCK_SUMMARY_SQL,
    "stock_by_brand": STOCK_BY_BRAND_SQL,
    "stock_by_type": STOCK_BY_TYPE_SQL,
    "stock_by_supplier": STOCK_BY_SUPPLIER_SQL,
    "stock_below_min": STOCK_BELOW_MIN_SQL,
    "stock_value_by_type_supplier": STOCK_VALUE_BY_TYPE_SUPPLIER_SQL,
    "sent_daily": SENT_DAILY_SQL,
    "sent_last_four_weeks": SENT_LAST_FOUR_WEEKS_SQL,
    "sent_weekly": SENT_WEEKLY_SQL,
    "received_daily": RECEIVED_DAILY_SQL,
    "received_last_four_weeks": RECEIVED_LAST_FOUR_WEEKS_SQL,
    "received_monthly": RECEIVED_MONTHLY_SQL,
    "received_weekly": RECEIVED_WEEKLY_SQL,
    "received_by_supplier": RECEIVED_BY_SUPPLIER_SQL,
    "received_by_month": RECEIVED_BY_MONTH_SQL,
    "received_by_supplier_month": RECEIVED_BY_SUPPLIER_MONTH_SQL,
    "supplier_lead_times": SUPPLIER_LEAD_TIMES_SQL,
    "receipts_by_outlet_month": RECEIPTS_BY_OUTLET_MONTH_SQL,
    "lead_time_by_product_type": LEAD_TIME_BY_PRODUCT_TYPE_SQL,
    "unmatched_receipts": UNMATCHED_RECEIPTS_SQL,
    "order_receipt_matching": ORDER_RECEIPT_MATCHING_SQL,
    "stock_daily_movement": STOCK_DAILY_MOVEMENT_SQL,
    "stock_totals_rollup": STOCK_TOTALS_ROLLUP_SQL,
    "resolve_feed_deliveries": RESOLVE_FEED_DELIVERIES_SQL,
    "missing_snapshot_dates": MISSING_SNAPSHOT_DATES_SQL,
    "build_dim_supplier": BUILD_DIM_SUPPLIER_SQL,
    "build_dim_location": BUILD_DIM_LOCATION_SQL,
    "build_dim_product": BUILD_DIM_PRODUCT_SQL,
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "build_fact_daily_stock": BUILD_FACT_DAILY_STOCK_SQL,
    "build_fact_sent_orders": BUILD_FACT_SENT_ORDERS_SQL,
    "build_fact_received_orders": BUILD_FACT_RECEIVED_ORDERS_SQL,
    "conform_supplier_names": CONFORM_SUPPLIER_NAMES_SQL,
    "duplicate_feed_lines": DUPLICATE_FEED_LINES_SQL,
    "supplier_fill_rate_ranking": SUPPLIER_FILL_RATE_RANKING_SQL,
    "open_purchase_orders": OPEN_PURCHASE_ORDERS_SQL,
    "late_reported_order_lines": LATE_REPORTED_ORDER_LINES_SQL,
    "stock_value_trend_weekly": STOCK_VALUE_TREND_WEEKLY_SQL,
    "product_feed_rejects": PRODUCT_FEED_REJECTS_SQL,
    "order_line_rejects": ORDER_LINE_REJECTS_SQL,
    "unresolved_references": UNRESOLVED_REFERENCES_SQL,
}
