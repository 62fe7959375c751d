"""Plain SQL (DuckDB dialect) stating what the export-file jobs compute, over views named
after the raw tables. Tests compare the Spark jobs with it."""

# Non-blank lines split into fields, with typed values and the reject reason.
CHECKED_CTES = r"""
WITH split AS (
  SELECT 'orders' AS source, *, regexp_split_to_array(regexp_replace(line, '(\s*,\s*)+$', ''), '\s*,\s*') AS f
  FROM order_file_lines WHERE NOT regexp_matches(line, '^\s*$')
  UNION ALL
  SELECT 'shoppers', *, regexp_split_to_array(regexp_replace(line, '(\s*,\s*)+$', ''), '\s*,\s*')
  FROM shopper_file_lines WHERE NOT regexp_matches(line, '^\s*$')
  UNION ALL
  SELECT 'products', *, regexp_split_to_array(regexp_replace(line, '(\s*,\s*)+$', ''), '\s*,\s*')
  FROM product_file_lines WHERE NOT regexp_matches(line, '^\s*$')
), parts AS (
  SELECT *, len(f) = 4 AS four,
    CASE WHEN len(f) = 4 AND regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END AS int4,
    CASE WHEN len(f) = 4 AND regexp_matches(f[4], '^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$')
         THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS dbl4,
    CASE WHEN len(f) = 4 AND regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      THEN [CAST(substr(f[3], 1, 4) AS INTEGER), CAST(substr(f[3], 6, 2) AS INTEGER), CAST(substr(f[3], 9, 2) AS INTEGER),
            CAST(substr(f[3], 12, 2) AS INTEGER), CAST(substr(f[3], 15, 2) AS INTEGER), CAST(substr(f[3], 18, 2) AS INTEGER)]
    END AS tp
  FROM split
), checked AS (
  SELECT *,
    CASE WHEN tp IS NOT NULL AND tp[2] BETWEEN 1 AND 12 AND tp[3] BETWEEN 1 AND 31 AND tp[4] BETWEEN 0 AND 23
              AND tp[5] BETWEEN 0 AND 59 AND tp[6] BETWEEN 0 AND 59
         THEN epoch_ms(make_timestamp(tp[1], tp[2], least(tp[3], day(last_day(make_date(tp[1], tp[2], 1)))),
                                      tp[4], tp[5], tp[6])) END AS ms,
  FROM parts
), reasons AS (
  SELECT *, CASE WHEN NOT four THEN 'field_count'
                 WHEN source = 'orders' AND ms IS NULL THEN 'bad_time'
                 WHEN source IN ('orders', 'shoppers') AND int4 IS NULL THEN 'bad_number'
                 WHEN source = 'products' AND dbl4 IS NULL THEN 'bad_number' END AS reason
  FROM checked
), orders AS (
  SELECT line_id, file_name, line_no, f[1] AS user_name, f[2] AS item_name, ms AS transaction_ms, int4 AS quantity
  FROM reasons WHERE source = 'orders' AND reason IS NULL
), shoppers AS (
  SELECT line_id, file_name, line_no, f[1] AS user_name, f[2] AS user_address, f[3] AS gender, int4 AS age
  FROM reasons WHERE source = 'shoppers' AND reason IS NULL
), products AS (
  SELECT line_id, file_name, line_no, f[1] AS item_name, f[2] AS item_address, f[3] AS category, dbl4 AS price
  FROM reasons WHERE source = 'products' AND reason IS NULL
), shoppers_latest AS (
  SELECT user_name, arg_max(user_address, (file_name, line_no)) AS user_address,
         arg_max(gender, (file_name, line_no)) AS gender, arg_max(age, (file_name, line_no)) AS age,
         arg_max(line_id, (file_name, line_no)) AS line_id
  FROM shoppers GROUP BY user_name
), products_latest AS (
  SELECT item_name, arg_max(item_address, (file_name, line_no)) AS item_address,
         arg_max(category, (file_name, line_no)) AS category, arg_max(price, (file_name, line_no)) AS price,
         arg_max(line_id, (file_name, line_no)) AS line_id
  FROM products GROUP BY item_name
)
"""

PARSE_ORDER_LINES_SQL = CHECKED_CTES + """
SELECT line_id, user_name, item_name, transaction_ms, quantity FROM orders
"""

PARSE_SHOPPER_LINES_SQL = CHECKED_CTES + """
SELECT * FROM shoppers
"""

PARSE_PRODUCT_LINES_SQL = CHECKED_CTES + """
SELECT * FROM products
"""

REJECTED_LINES_SQL = CHECKED_CTES + """
SELECT source, line_id, file_name, line_no, line, reason FROM reasons WHERE reason IS NOT NULL
"""

SHOPPERS_FROM_FILES_SQL = CHECKED_CTES + """
SELECT * FROM shoppers_latest
"""

PRODUCTS_FROM_FILES_SQL = CHECKED_CTES + """
SELECT * FROM products_latest
"""

FILE_TOP_ITEMS_SQL = CHECKED_CTES + """
, kept AS (
  SELECT o.*, p.category, p.price FROM orders o
  JOIN shoppers_latest s ON s.user_name = o.user_name AND s.age BETWEEN 18 AND 35
  JOIN products_latest p ON p.item_name = o.item_name
), totals AS (
  SELECT category, item_name, any_value(price) AS price, CAST(sum(quantity) AS BIGINT) AS quantity,
         any_value(price) * sum(quantity) AS amount, arg_min(transaction_ms, (file_name, line_no)) AS transaction_ms
  FROM kept GROUP BY category, item_name
), ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY amount DESC, item_name) AS INTEGER) AS rank,
         item_name, price, quantity, amount, transaction_ms FROM totals
)
SELECT * FROM ranked WHERE rank <= 10
"""
