WITH first AS (
  SELECT o_custkey, o_orderdate, CASE WHEN isnan(o_totalprice) THEN NULL ELSE o_totalprice END AS price
  FROM orders
  QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey) = 1),
urgent AS (SELECT o_custkey, max(CASE WHEN o_orderpriority ILIKE '%urgent%' THEN 1 ELSE 0 END) AS urgent FROM orders GROUP BY 1),
latest AS (
  SELECT user_id, event_type, value FROM events WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC NULLS LAST, value DESC) = 1)
SELECT c.c_custkey, CASE c.c_mktsegment WHEN 'BUILDING' THEN 0 WHEN 'MACHINERY' THEN 1 END AS segment,
       f.o_orderdate AS first_order, f.price AS first_price, coalesce(u.urgent, 0) AS urgent,
       p.value AS last_purchase, e.value AS last_error
FROM customer c JOIN first f ON f.o_custkey = c.c_custkey LEFT JOIN urgent u ON u.o_custkey = c.c_custkey
LEFT JOIN latest p ON p.user_id = c.c_custkey AND p.event_type = 'purchase'
LEFT JOIN latest e ON e.user_id = c.c_custkey AND e.event_type = 'error'
WHERE f.price IS NOT NULL
