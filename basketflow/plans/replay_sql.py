"""Plain SQL (DuckDB dialect) stating what the replay jobs compute, over views named after
the raw tables. Tests run it next to the Spark jobs and compare results; it
states what the jobs compute in the most direct form, with no concern for
scale: one global arrival sequence and ``ASOF`` joins.
"""

# Decoded logs: one row per distinct record, typed JSON fields, corrupt
# payloads removed; ``seq`` is the global arrival order over the three logs.
DECODED_CTES = r"""
WITH o_raw AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM order_records
), s_raw AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM shopper_records WHERE record_key IS NOT NULL
), p_raw AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM product_records WHERE record_key IS NOT NULL
), o_ok AS (
  SELECT *, CASE WHEN json_valid(record_value) THEN (json_type(record_value) = 'OBJECT'
     AND coalesce(json_type(record_value, '$.userName'), 'NULL') IN ('NULL', 'VARCHAR')
     AND coalesce(json_type(record_value, '$.itemName'), 'NULL') IN ('NULL', 'VARCHAR')
     AND coalesce(json_type(record_value, '$.transactionDate'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
     AND (coalesce(json_type(record_value, '$.quantity'), 'NULL') = 'NULL'
          OR (json_type(record_value, '$.quantity') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(record_value, '$.quantity') AS INTEGER) IS NOT NULL))) ELSE false END AS ok
  FROM o_raw WHERE record_value IS NOT NULL
), orders AS (
  SELECT topic_partition, record_offset, record_time, record_key,
         json_extract_string(record_value, '$.userName') AS user_name,
         json_extract_string(record_value, '$.itemName') AS item_name,
         coalesce(CAST(json_extract(record_value, '$.transactionDate') AS BIGINT), 0) AS transaction_ms,
         coalesce(CAST(json_extract(record_value, '$.quantity') AS INTEGER), 0) AS quantity
  FROM o_ok WHERE ok
), s_ok AS (
  SELECT *, record_value IS NULL OR CASE WHEN json_valid(record_value) THEN (json_type(record_value) = 'OBJECT'
     AND coalesce(json_type(record_value, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
     AND coalesce(json_type(record_value, '$.address'), 'NULL') IN ('NULL', 'VARCHAR')
     AND coalesce(json_type(record_value, '$.gender'), 'NULL') IN ('NULL', 'VARCHAR')
     AND (coalesce(json_type(record_value, '$.age'), 'NULL') = 'NULL'
          OR (json_type(record_value, '$.age') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(record_value, '$.age') AS INTEGER) IS NOT NULL))) ELSE false END AS ok
  FROM s_raw
), shoppers AS (
  SELECT topic_partition, record_offset, record_time, record_key AS user_name,
         record_value IS NULL AS deleted,
         json_extract_string(record_value, '$.address') AS user_address,
         json_extract_string(record_value, '$.gender') AS gender,
         CASE WHEN record_value IS NOT NULL
              THEN coalesce(CAST(json_extract(record_value, '$.age') AS INTEGER), 0) END AS age
  FROM s_ok WHERE ok
), p_ok AS (
  SELECT *, record_value IS NULL OR CASE WHEN json_valid(record_value) THEN (json_type(record_value) = 'OBJECT'
     AND coalesce(json_type(record_value, '$.itemName'), 'NULL') IN ('NULL', 'VARCHAR')
     AND coalesce(json_type(record_value, '$.address'), 'NULL') IN ('NULL', 'VARCHAR')
     AND coalesce(json_type(record_value, '$.type'), 'NULL') IN ('NULL', 'VARCHAR')
     AND coalesce(json_type(record_value, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) ELSE false END AS ok
  FROM p_raw
), products AS (
  SELECT topic_partition, record_offset, record_time, record_key AS item_name,
         record_value IS NULL AS deleted,
         json_extract_string(record_value, '$.address') AS item_address,
         json_extract_string(record_value, '$.type') AS category,
         CASE WHEN record_value IS NOT NULL
              THEN coalesce(CAST(json_extract(record_value, '$.price') AS DOUBLE), 0.0) END AS price
  FROM p_ok WHERE ok
), arrivals AS (
  SELECT 0 AS log_rank, topic_partition, record_offset, record_time FROM shoppers
  UNION ALL SELECT 1, topic_partition, record_offset, record_time FROM products
  UNION ALL SELECT 2, topic_partition, record_offset, record_time FROM orders
), seqs AS (
  SELECT log_rank, topic_partition, record_offset,
         row_number() OVER (ORDER BY record_time, log_rank, topic_partition, record_offset) AS seq
  FROM arrivals
), o_seq AS (
  SELECT o.*, q.seq FROM orders o JOIN seqs q
    ON q.log_rank = 2 AND q.topic_partition = o.topic_partition AND q.record_offset = o.record_offset
), s_seq AS (
  SELECT s.*, q.seq FROM shoppers s JOIN seqs q
    ON q.log_rank = 0 AND q.topic_partition = s.topic_partition AND q.record_offset = s.record_offset
), p_seq AS (
  SELECT p.*, q.seq FROM products p JOIN seqs q
    ON q.log_rank = 1 AND q.topic_partition = p.topic_partition AND q.record_offset = p.record_offset
), enriched AS (
  SELECT o.topic_partition, o.record_offset, o.record_time, o.record_key, o.item_name,
         o.transaction_ms, o.quantity, o.seq,
         coalesce(NOT s.deleted, false) AS user_found,
         CASE WHEN NOT s.deleted THEN s.user_address END AS user_address,
         CASE WHEN NOT s.deleted THEN s.gender END AS gender,
         CASE WHEN NOT s.deleted THEN s.age END AS age,
         coalesce(NOT p.deleted, false) AS item_found,
         CASE WHEN NOT p.deleted THEN p.item_address END AS item_address,
         CASE WHEN NOT p.deleted THEN p.category END AS category,
         CASE WHEN NOT p.deleted THEN p.price END AS price
  FROM o_seq o
  ASOF LEFT JOIN s_seq s ON o.record_key = s.user_name AND o.seq > s.seq
  ASOF LEFT JOIN p_seq p ON o.item_name = p.item_name AND o.seq > p.seq
), qualifying AS (
  SELECT *, price * quantity AS amount FROM enriched
  WHERE user_found AND user_address IS NOT NULL AND age BETWEEN 18 AND 35
    AND item_found AND category IS NOT NULL
), totals AS (
  SELECT category, item_name, arg_min(price, seq) AS price, CAST(sum(quantity) AS BIGINT) AS quantity,
         arg_min(price, seq) * sum(quantity) AS amount, arg_min(transaction_ms, seq) AS transaction_ms
  FROM qualifying GROUP BY category, item_name
), ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY amount DESC, item_name) AS INTEGER) AS rank,
         item_name, price, quantity, amount, transaction_ms
  FROM totals
)
"""

CATEGORY_TOP_ITEMS_SQL = DECODED_CTES + """
SELECT * FROM ranked WHERE rank <= 10
"""

ITEM_RANKS_SQL = DECODED_CTES + """
SELECT * FROM ranked
"""

ITEM_TOTALS_SQL = DECODED_CTES + """
SELECT category, item_name, price, quantity, amount, transaction_ms FROM totals
"""

ENRICHED_ORDERS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, record_time, record_key, item_name, transaction_ms, quantity,
       user_address, gender, age, item_address, category, price, price * quantity AS amount
FROM enriched
"""

ORDERS_ASOF_USERS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, record_key, item_name, transaction_ms, quantity,
       user_address, gender, age
FROM enriched
"""

ORDERS_ASOF_ITEMS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, record_key, item_name, transaction_ms, quantity,
       item_address, category, price
FROM enriched
"""

QUALIFYING_PURCHASES_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, category, item_name, price, quantity, amount, transaction_ms
FROM qualifying
"""

DROPPED_PURCHASES_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, record_key, item_name,
       CASE WHEN record_key IS NULL THEN 'no_key'
            WHEN NOT user_found THEN 'unknown_user'
            WHEN user_address IS NULL THEN 'no_address'
            WHEN age NOT BETWEEN 18 AND 35 THEN 'age_out_of_band'
            WHEN NOT item_found THEN 'unknown_item'
            ELSE 'no_category' END AS reason
FROM enriched
WHERE NOT (user_found AND user_address IS NOT NULL AND age BETWEEN 18 AND 35
           AND item_found AND category IS NOT NULL)
"""

DECODE_ORDER_RECORDS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, record_time, record_key, user_name, item_name, transaction_ms, quantity
FROM orders
"""

DECODE_SHOPPER_RECORDS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, record_time, user_name, deleted, user_address, gender, age FROM shoppers
"""

DECODE_PRODUCT_RECORDS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, record_time, item_name, deleted, item_address, category, price FROM products
"""

SHOPPERS_LATEST_SQL = DECODED_CTES + """
SELECT user_name, struct_extract(s, 'user_address') AS user_address, struct_extract(s, 'gender') AS gender,
       struct_extract(s, 'age') AS age, struct_extract(s, 'updated_at') AS updated_at FROM (
  SELECT user_name, arg_max(struct_pack(deleted, user_address, gender, age, updated_at := record_time),
                            struct_pack(record_time, topic_partition, record_offset)) AS s
  FROM shoppers GROUP BY user_name)
WHERE NOT struct_extract(s, 'deleted')
"""

PRODUCTS_LATEST_SQL = DECODED_CTES + """
SELECT item_name, struct_extract(s, 'item_address') AS item_address, struct_extract(s, 'category') AS category,
       struct_extract(s, 'price') AS price, struct_extract(s, 'updated_at') AS updated_at FROM (
  SELECT item_name, arg_max(struct_pack(deleted, item_address, category, price, updated_at := record_time),
                            struct_pack(record_time, topic_partition, record_offset)) AS s
  FROM products GROUP BY item_name)
WHERE NOT struct_extract(s, 'deleted')
"""

SHOPPER_VERSIONS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, user_name, user_address, gender, age, valid_from, valid_to FROM (
  SELECT *, record_time AS valid_from,
         lead(record_time) OVER (PARTITION BY user_name ORDER BY record_time, topic_partition, record_offset) AS valid_to
  FROM shoppers)
WHERE NOT deleted
"""

PRODUCT_VERSIONS_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, item_name, item_address, category, price, valid_from, valid_to FROM (
  SELECT *, record_time AS valid_from,
         lead(record_time) OVER (PARTITION BY item_name ORDER BY record_time, topic_partition, record_offset) AS valid_to
  FROM products)
WHERE NOT deleted
"""

HOPPING_ITEM_TOTALS_SQL = DECODED_CTES + """
, panes AS (
  SELECT *, transaction_ms - (((transaction_ms % 5000) + 5000) % 5000) AS last_start FROM qualifying
), win AS (
  SELECT unnest(range(last_start - 3600000 + 5000, last_start + 1, 5000)) AS ws,
         category, item_name, price, quantity, transaction_ms, seq
  FROM panes
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       category, item_name, arg_min(price, seq) AS price, CAST(sum(quantity) AS BIGINT) AS quantity,
       arg_min(price, seq) * sum(quantity) AS amount, arg_min(transaction_ms, seq) AS transaction_ms
FROM win GROUP BY ws, category, item_name
"""

CORRUPT_RECORDS_SQL = DECODED_CTES + """
SELECT 'orders' AS log, topic_partition, record_offset, record_time, record_key, record_value FROM o_ok WHERE NOT ok
UNION ALL
SELECT 'shoppers', topic_partition, record_offset, record_time, record_key, record_value FROM s_ok
WHERE record_value IS NOT NULL AND NOT ok
UNION ALL
SELECT 'products', topic_partition, record_offset, record_time, record_key, record_value FROM p_ok
WHERE record_value IS NOT NULL AND NOT ok
"""

RECORD_EVENT_TIMES_SQL = DECODED_CTES + """
, all_o AS (SELECT DISTINCT topic_partition, record_offset FROM order_records)
, all_s AS (SELECT DISTINCT topic_partition, record_offset, record_key, record_value FROM shopper_records)
, all_p AS (SELECT DISTINCT topic_partition, record_offset, record_key, record_value FROM product_records)
SELECT 'orders' AS log, a.topic_partition, a.record_offset,
       coalesce(make_timestamp(o.transaction_ms * 1000), TIMESTAMP '2015-11-10 00:00:10') AS event_time
FROM all_o a LEFT JOIN orders o USING (topic_partition, record_offset)
UNION ALL
SELECT 'shoppers', topic_partition, record_offset,
       CASE WHEN NOT coalesce(json_valid(record_value), false) THEN TIMESTAMP '2015-11-10 00:00:10'
            WHEN json_type(record_value) = 'OBJECT'
             AND coalesce(json_type(record_value, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
             AND coalesce(json_type(record_value, '$.address'), 'NULL') IN ('NULL', 'VARCHAR')
             AND coalesce(json_type(record_value, '$.gender'), 'NULL') IN ('NULL', 'VARCHAR')
             AND (coalesce(json_type(record_value, '$.age'), 'NULL') = 'NULL'
                  OR (json_type(record_value, '$.age') IN ('BIGINT', 'UBIGINT')
                      AND TRY_CAST(json_extract(record_value, '$.age') AS INTEGER) IS NOT NULL))
            THEN TIMESTAMP '2015-12-11 00:00:10' ELSE TIMESTAMP '2015-11-10 00:00:10' END
FROM all_s
UNION ALL
SELECT 'products', topic_partition, record_offset,
       CASE WHEN NOT coalesce(json_valid(record_value), false) THEN TIMESTAMP '2015-11-10 00:00:10'
            WHEN json_type(record_value) = 'OBJECT'
             AND coalesce(json_type(record_value, '$.itemName'), 'NULL') IN ('NULL', 'VARCHAR')
             AND coalesce(json_type(record_value, '$.address'), 'NULL') IN ('NULL', 'VARCHAR')
             AND coalesce(json_type(record_value, '$.type'), 'NULL') IN ('NULL', 'VARCHAR')
             AND coalesce(json_type(record_value, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TIMESTAMP '2015-12-11 01:00:10' ELSE TIMESTAMP '2015-11-10 00:00:10' END
FROM all_p
"""

_CURRENT_SNAPSHOTS = """
, s_latest AS (
  SELECT user_name, struct_extract(s, 'user_address') AS user_address, struct_extract(s, 'gender') AS gender,
         struct_extract(s, 'age') AS age FROM (
    SELECT user_name, arg_max(struct_pack(deleted, user_address, gender, age),
                              struct_pack(record_time, topic_partition, record_offset)) AS s
    FROM shoppers GROUP BY user_name) WHERE NOT struct_extract(s, 'deleted')
), p_latest AS (
  SELECT item_name, struct_extract(p, 'item_address') AS item_address, struct_extract(p, 'category') AS category,
         struct_extract(p, 'price') AS price FROM (
    SELECT item_name, arg_max(struct_pack(deleted, item_address, category, price),
                              struct_pack(record_time, topic_partition, record_offset)) AS p
    FROM products GROUP BY item_name) WHERE NOT struct_extract(p, 'deleted')
)
"""

ORDERS_WITH_USERS_SQL = DECODED_CTES + _CURRENT_SNAPSHOTS + """
SELECT o.topic_partition, o.record_offset, o.record_key, o.item_name, o.transaction_ms, o.quantity,
       s.user_address, s.gender, s.age
FROM orders o LEFT JOIN s_latest s ON s.user_name = o.record_key
"""

ORDERS_WITH_ITEMS_SQL = DECODED_CTES + _CURRENT_SNAPSHOTS + """
SELECT o.topic_partition, o.record_offset, o.record_key, o.item_name, o.transaction_ms, o.quantity,
       s.user_address, s.gender, s.age, p.item_address, p.category, p.price
FROM orders o LEFT JOIN s_latest s ON s.user_name = o.record_key
LEFT JOIN p_latest p ON p.item_name = o.item_name
"""

SEGMENT_PURCHASE_LINES_SQL = DECODED_CTES + """
SELECT topic_partition, record_offset, user_address || ',' || coalesce(gender, 'null') AS segment, quantity,
       price * quantity AS amount
FROM enriched WHERE user_found AND user_address IS NOT NULL AND age BETWEEN 18 AND 35
"""

PRICE_PERIOD_SALES_SQL = DECODED_CTES + """
, steps AS (
  SELECT *, CAST(deleted OR coalesce(lag(deleted) OVER w, true) OR price <> lag(price) OVER w AS INTEGER) AS step,
         lead(record_time) OVER w AS next_time
  FROM p_seq WINDOW w AS (PARTITION BY item_name ORDER BY seq)
), runs AS (
  SELECT *, sum(step) OVER (PARTITION BY item_name ORDER BY seq) AS run FROM steps
), periods AS (
  SELECT item_name, run, arg_min(topic_partition, seq) AS topic_partition, arg_min(record_offset, seq) AS record_offset, any_value(price) AS price,
         min(record_time) AS valid_from, max_by(struct_pack(t := next_time), seq).t AS valid_to
  FROM runs WHERE NOT deleted GROUP BY item_name, run
), sold AS (
  SELECT r.item_name, r.run, count(*) AS order_count, sum(o.quantity) AS quantity
  FROM o_seq o ASOF JOIN runs r ON o.item_name = r.item_name AND o.seq > r.seq GROUP BY r.item_name, r.run
)
SELECT topic_partition, record_offset, item_name, price, valid_from, valid_to, coalesce(order_count, 0) AS order_count,
       CAST(coalesce(quantity, 0) AS BIGINT) AS quantity, price * coalesce(quantity, 0) AS revenue
FROM periods LEFT JOIN sold USING (item_name, run)
"""

RECOVERABLE_PURCHASES_SQL = DECODED_CTES + """
, filled AS (
  SELECT e.* EXCLUDE (category, price, age, user_address), s.record_time AS user_time, p.record_time AS item_time,
         CASE WHEN s.seq IS NULL THEN e.user_address ELSE s.user_address END AS user_address, coalesce(s.age, e.age) AS age,
         CASE WHEN p.seq IS NULL THEN e.category ELSE p.category END AS category, coalesce(p.price, e.price) AS price
  FROM enriched e
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM s_seq WHERE NOT deleted) s
    ON s.user_name = e.record_key AND s.n = 1 AND e.seq < (SELECT min(seq) FROM s_seq a WHERE a.user_name = e.record_key)
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY seq) AS n FROM p_seq WHERE NOT deleted) p
    ON p.item_name = e.item_name AND p.n = 1 AND e.seq < (SELECT min(seq) FROM p_seq a WHERE a.item_name = e.item_name)
)
SELECT topic_partition, record_offset, category, item_name, price, quantity, price * quantity AS amount, transaction_ms,
       CASE WHEN user_time IS NULL THEN 'product' WHEN item_time IS NULL THEN 'shopper' ELSE 'both' END AS late_side,
       greatest(user_time, item_time) AS recoverable_at
FROM filled
WHERE (user_found OR user_time IS NOT NULL) AND user_address IS NOT NULL AND age BETWEEN 18 AND 35
  AND (item_found OR item_time IS NOT NULL) AND category IS NOT NULL AND (user_time IS NOT NULL OR item_time IS NOT NULL)
"""

DAILY_LEADERBOARD_MOVES_SQL = DECODED_CTES + """
, days AS (
  SELECT CAST(unnest(generate_series(min(record_time)::DATE, max(record_time)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM qualifying
), daily AS (
  SELECT day, category, item_name, sum(quantity) AS quantity, arg_min(price, seq) * sum(quantity) AS amount
  FROM days JOIN qualifying ON record_time::DATE <= day GROUP BY day, category, item_name
), places AS (
  SELECT *, row_number() OVER (PARTITION BY day, category ORDER BY amount DESC, item_name) AS place FROM daily
), compared AS (
  SELECT *, CASE WHEN place <= 10 THEN place END AS rank,
         lag(CASE WHEN place <= 10 THEN place END) OVER (PARTITION BY category, item_name ORDER BY day) AS previous_rank
  FROM places
)
SELECT day, category, item_name, CAST(previous_rank AS INTEGER) AS previous_rank, CAST(rank AS INTEGER) AS rank,
       CAST(quantity AS BIGINT) AS quantity, amount
FROM compared WHERE rank IS DISTINCT FROM previous_rank
"""

DECISIVE_ORDERS_SQL = DECODED_CTES + """
, tried AS (
  SELECT q.topic_partition, q.record_offset, q.category, q.item_name, q.quantity, r.rank,
         (SELECT arg_min(o.price, o.seq) * sum(o.quantity) FROM qualifying o
          WHERE o.category = q.category AND o.item_name = q.item_name AND o.seq <> q.seq) AS amount_without
  FROM qualifying q JOIN ranked r ON r.category = q.category AND r.item_name = q.item_name AND r.rank <= 10
)
SELECT t.*, n.item_name AS replaced_by
FROM tried t LEFT JOIN ranked n ON n.category = t.category AND n.rank = 11
WHERE amount_without IS NULL OR (
  SELECT count(*) FROM totals o WHERE o.category = t.category AND o.item_name <> t.item_name
     AND (o.amount > t.amount_without OR (o.amount = t.amount_without AND o.item_name < t.item_name))) >= 10
"""

ALSO_BOUGHT_ITEMS_SQL = DECODED_CTES + """
, bought AS (
  SELECT DISTINCT record_key, floor(transaction_ms / 86400000.0) AS day, item_name FROM orders
  WHERE record_key IS NOT NULL AND item_name IS NOT NULL AND quantity > 0
), shared AS (
  SELECT a.item_name, b.item_name AS other_item, count(DISTINCT record_key) AS shoppers
  FROM bought a JOIN bought b USING (record_key, day) WHERE a.item_name <> b.item_name GROUP BY ALL
)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY shoppers DESC, other_item) AS rank FROM shared WHERE shoppers >= 2)
WHERE rank <= 10
"""
