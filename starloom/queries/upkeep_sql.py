"""DuckDB SQL equivalents of the queries in ``upkeep``."""

from starloom.queries.checks_sql import SENT_KEYS
from starloom.queries.shared_sql import (
    DECODED_CTES,
    DIMENSION_NAMES,
    MONTH,
    UPDATE_CTES,
    REVENUE,
    SALES_CTES,
    TOTALS,
    attributes,
    parse_iso_date,
    normalized,
    union,
)

ADD_MISSING_MEMBERS = union(
    f"""SELECT '{d}' AS dim_name, {d}_id AS member_id, count(*) AS sales,
               min(sale_id) AS first_sale_id, min(created_at) AS created_at
        FROM star_fact ANTI JOIN star_{d} USING ({d}_id) WHERE {d}_id IS NOT NULL GROUP BY ALL"""
    for d in DIMENSION_NAMES
)

MERGE_DUPLICATE_CUSTOMERS = f"""
WITH retired AS (
    SELECT customer_id, {normalized("email")} AS email_key,
           min(customer_id) OVER (PARTITION BY email_key) AS survivor_id
    FROM star_customer WHERE customer_id <> 0 AND email_key <> ''
    QUALIFY customer_id > survivor_id
)
SELECT customer_id, survivor_id, email_key, count(sale_id) AS sales_moved,
       coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS revenue_moved
FROM retired LEFT JOIN star_fact USING (customer_id) GROUP BY ALL"""

REPAIR_MESSAGE_IDS = f"""
WITH {DECODED_CTES}
SELECT msg_offset, dim_name, natural_key, sent_id, member_id AS right_id
FROM ({SENT_KEYS}) JOIN key_registry USING (dim_name, natural_key)
WHERE sent_id IS DISTINCT FROM member_id"""

_CUSTOMER_ATTRIBUTES = ", ".join(attributes("customer"))
CUSTOMER_HISTORY = f"""
WITH {UPDATE_CTES}, starts AS (
    FROM customer_offers
    QUALIFY struct_pack({_CUSTOMER_ATTRIBUTES}) IS DISTINCT FROM
            lag(struct_pack({_CUSTOMER_ATTRIBUTES})) OVER (PARTITION BY customer_id ORDER BY msg_offset)
)
SELECT customer_id, (row_number() OVER member)::INTEGER AS version_no, {_CUSTOMER_ATTRIBUTES},
       sent_at AS valid_from, msg_offset AS from_offset, lead(msg_offset) OVER member AS to_offset
FROM starts WINDOW member AS (PARTITION BY customer_id ORDER BY msg_offset)"""

PRODUCT_PRICE_AS_OF = f"""
WITH {UPDATE_CTES}, sold AS (
    SELECT msg_offset, product_id, {parse_iso_date("sale_date_sql")} AS sale_date
    FROM decoded WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT s.*, q.price AS price_as_of, q.msg_offset AS quote_offset
FROM sold s LEFT JOIN product_offers q
  ON q.product_id = s.product_id AND q.price > 0 AND q.sent_at::DATE <= s.sale_date
QUALIFY row_number() OVER (
    PARTITION BY s.msg_offset ORDER BY q.sent_at DESC, q.msg_offset DESC) = 1"""


def _format_export_column(expr: str, alias: str) -> str:
    if alias.endswith("_date"):
        expr = f"month({expr}) || '/' || day({expr}) || '/' || ({expr}::VARCHAR)[:4]"
    return f"coalesce(({expr})::VARCHAR, '') AS {alias}"


_FLAT_FIELDS = [
    *(
        _format_export_column(f"star_{d}.{a}", f"{d}_{a}")
        for d in DIMENSION_NAMES
        for a in attributes(d)
    ),
    _format_export_column("star_date.sale_date", "sale_date"),
    _format_export_column("quantity", "sale_quantity"),
    _format_export_column("total_price", "sale_total_price"),
]
EXPORT_FLAT_SALES = f"""
SELECT sale_id, {", ".join(_FLAT_FIELDS)} FROM star_fact
{" ".join(f"LEFT JOIN star_{d} USING ({d}_id)" for d in ("date", *DIMENSION_NAMES))}"""

REFRESH_MONTHLY_SUMMARY = f"""
WITH {SALES_CTES} SELECT {MONTH} AS month_start, store_id, {TOTALS} FROM sales GROUP BY ALL"""

REWRITE_FACT_BY_MONTH = f"""
WITH {SALES_CTES}
SELECT {MONTH} AS month_start, count(*) AS sales, min(sale_id) AS first_sale_id,
       max(sale_id) AS last_sale_id, {REVENUE}
FROM sales GROUP BY ALL"""
