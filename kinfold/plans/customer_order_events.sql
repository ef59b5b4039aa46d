-- Customer events with nested orders, built with SQL string functions:
-- one row per customer, payload members in order, null members omitted.
WITH element AS (
    SELECT o_custkey, o_orderkey,
           '{"orderIdentifier":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(CAST(o_orderkey AS VARCHAR)), '') || '}'
           || ',"orderStatus":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(o_orderstatus), '') || '}'
           || ',"orderDate":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(strftime(CAST(o_orderdate AS DATE), '%Y-%m-%d')), '') || '}'
           || ',"orderTotal":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(CAST(CAST(o_totalprice AS DECIMAL(18, 2)) AS VARCHAR)), '') || '}}' AS element_json
    FROM orders
),
nested AS (
    SELECT o_custkey, '[' || string_agg(element_json, ',' ORDER BY o_orderkey, element_json) || ']' AS orders_json
    FROM element
    WHERE o_custkey IS NOT NULL
    GROUP BY o_custkey
)
SELECT CAST(c.c_custkey AS VARCHAR) AS event_key,
       '{' || concat_ws(',',
           '"customerIdentifier":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(CAST(c.c_custkey AS VARCHAR)), '') || '}',
           '"customerName":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(c.c_name), '') || '}',
           '"customerNation":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(n.n_name), '') || '}',
           '"customerSegment":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(c.c_mktsegment), '') || '}',
           '"orders":' || x.orders_json) || '}' AS payload_json
FROM customer c
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN nested x ON c.c_custkey = x.o_custkey
