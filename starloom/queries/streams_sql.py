"""DuckDB reference SQL for the queries in ``streams``."""

from starloom.queries.shared_sql import (
    DECODED_CTES,
    ID_COLUMNS_SQL,
    NUMBER_FIELDS,
    SALE_TOTAL,
    attributes,
    round_half_up,
    parse_iso_date,
    normalized,
)

_REVENUE = f"coalesce(sum({SALE_TOTAL}), 0)::DECIMAL(22, 2) AS revenue"
_FAILED_CAST_FIELDS = ", ".join(
    f"if((body ->> '{name}') <> '' AND {name} IS NULL, '{name}', NULL)"
    for name in NUMBER_FIELDS
)


def _build_dimension_columns(dimension: str) -> str:
    return ", ".join(f"{dimension}_{name}" for name in ("id", *attributes(dimension)))


DECODE_MESSAGES = f"""
WITH {DECODED_CTES}
SELECT msg_offset, id, {_build_dimension_columns("customer")}, {_build_dimension_columns("seller")},
       product_id, product_name, product_category, product_price, product_quantity, product_weight,
       product_color, product_size, product_brand, product_material, product_rating,
       product_reviews, product_release_date_sql, product_expiry_date_sql,
       {_build_dimension_columns("store")}, {_build_dimension_columns("supplier")}, sale_date_sql, sale_quantity, sale_total_price
FROM decoded"""

DEAD_LETTER_MESSAGES = f"""
WITH {DECODED_CTES}, checked AS (
    SELECT *, list_sort(list_filter([{_FAILED_CAST_FIELDS}], lambda name: name IS NOT NULL)) AS lost_fields
    FROM bodies LEFT JOIN decoded USING (msg_offset)
)
SELECT msg_offset, msg_key,
       CASE WHEN {normalized("msg_value")} = '' THEN 'empty'
            WHEN body IS NULL THEN 'unreadable'
            WHEN coalesce({ID_COLUMNS_SQL}) IS NULL THEN 'no_ids'
            WHEN len(lost_fields) > 0 THEN 'unfit_fields' END AS reason, lost_fields
FROM checked WHERE reason IS NOT NULL"""

STREAM_DROP_RETRIES = """
SELECT min(msg_offset) AS msg_offset, sent_at, msg_key, msg_value
FROM topic_messages GROUP BY ALL"""

STREAM_PRICE_CHANGES = f"""
WITH {DECODED_CTES}, quotes AS (
    SELECT msg_offset, product_id, sent_at, {round_half_up("product_price", 10)} AS new_price
    FROM decoded WHERE product_id IS NOT NULL AND new_price > 0
)
SELECT msg_offset, product_id, sent_at,
       coalesce(lag(new_price) OVER (PARTITION BY product_id ORDER BY msg_offset),
                if(price > 0, price, NULL)) AS old_price, new_price
FROM quotes LEFT JOIN star_product USING (product_id)
QUALIFY old_price <> new_price"""

STREAM_MESSAGE_COUNTS = f"""
WITH {DECODED_CTES}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
       count(*) - count(body) AS unreadable,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys
FROM bodies GROUP BY ALL"""

STREAM_DAILY_STORE_REVENUE = f"""
WITH {DECODED_CTES}
SELECT {parse_iso_date("sale_date_sql")} AS sale_date, store_id, count(*) AS sales,
       coalesce(sum(sale_quantity), 0)::BIGINT AS units, {_REVENUE}
FROM decoded WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL"""

STREAM_COUNTRY_REVENUE = f"""
WITH {DECODED_CTES},
customers AS (SELECT customer_id, {normalized("country")} AS country FROM star_customer),
products AS (SELECT product_id, {normalized("category")} AS category FROM star_product)
SELECT country, category, count(*) AS sales, {_REVENUE}
FROM decoded LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
WHERE coalesce(customer_id, product_id) IS NOT NULL GROUP BY ALL"""

STREAM_CUSTOMER_VISITS = f"""
WITH {DECODED_CTES}, gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY customer_id ORDER BY sent_at)
                        + INTERVAL 30 MINUTES AS is_start
    FROM decoded WHERE customer_id <> 0
), visits AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY customer_id ORDER BY sent_at) AS visit
    FROM gaps
)
SELECT customer_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS sales, {_REVENUE}
FROM visits GROUP BY customer_id, visit"""
