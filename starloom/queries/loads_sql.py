"""DuckDB reference SQL for the queries in ``loads``."""

from starloom.queries.ingest_sql import USED_IDS
from starloom.queries.shared_sql import (
    DECODED_CTES,
    DIMENSION_NAMES,
    ID_COLUMNS_SQL,
    IS_ACCEPTED,
    IS_READ,
    UPDATE_CTES,
    RAW_CTES,
    SALE_TOTAL,
    attributes,
    build_change_predicate,
    round_half_up,
    parse_iso_date,
    build_surrogate_key_ctes,
    get_max_lengths,
    union,
    whole,
)


def _build_column_metadata_query(
    table: str, source: str, columns: list[str], max_lengths: dict[str, int]
) -> str:
    return union(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no,
                   {position} = 1 AS is_key, {max_lengths.get(name, "NULL")}::INTEGER AS max_length,
                   count("{name}") AS filled_rows FROM {source}"""
        for position, name in enumerate(columns, start=1)
    )


def _build_new_facts_sql(sales_query: str, stored: str, extra: str = "") -> str:
    """Build SQL for new fact rows, numbered by ``seq`` after existing rows matching ``stored``."""
    return f"""
new_sales AS ({sales_query}), old_days AS (
    SELECT sale_date, min(date_id) AS date_id FROM star_date WHERE {stored} GROUP BY sale_date
), new_days AS (
    SELECT sale_date, (SELECT coalesce(max(date_id), 0) FROM star_date WHERE {stored})
                      + row_number() OVER (ORDER BY min(seq)) AS date_id
    FROM new_sales ANTI JOIN old_days USING (sale_date)
    WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT (SELECT coalesce(max(sale_id), 0) FROM star_fact WHERE {stored})
       + row_number() OVER (ORDER BY seq) AS sale_id, {extra}
       date_id, {ID_COLUMNS_SQL}, sale_quantity AS quantity, {SALE_TOTAL} AS total_price
FROM new_sales LEFT JOIN (FROM old_days UNION ALL FROM new_days) USING (sale_date)"""


def _build_upsert_query(dimension: str) -> str:
    select_exprs = (
        f"if(w.msg_offset IS NULL, s.{a}, w.{a}) AS {a}" for a in attributes(dimension)
    )
    return f"""
SELECT {dimension}_id, {", ".join(select_exprs)},
       if(s.{dimension}_id IS NULL, TIMESTAMP '2025-01-01', s.created_at) AS created_at,
       CASE WHEN s.{dimension}_id IS NULL THEN 'inserted'
            WHEN w.msg_offset IS NOT NULL AND ({build_change_predicate(dimension)}) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM star_{dimension} s FULL JOIN {dimension}_winners w USING ({dimension}_id)"""


_LATEST_UPDATES = union(
    f"SELECT '{d}' AS dim_name, {d}_id AS member_id, * EXCLUDE ({d}_id) FROM {d}_winners"
    for d in DIMENSION_NAMES
)
_TOPIC_SALES = f"""
SELECT *, msg_offset AS seq, {parse_iso_date("sale_date_sql")} AS sale_date
FROM decoded WHERE coalesce({ID_COLUMNS_SQL}) IS NOT NULL"""
_STORED_IDS = " UNION ALL ".join(
    f"SELECT '{d}', {d}_id FROM star_{d}" for d in DIMENSION_NAMES
)
_DATE_COLUMNS = "date_id sale_date year month day quarter day_of_week".split()
_FACT_COLUMNS = (
    f"sale_id, date_id, {ID_COLUMNS_SQL}, quantity, total_price, created_at".split(", ")
)

CREATE_STAR_SCHEMA = union(
    [
        *(
            _build_column_metadata_query(
                f"dim_{d}",
                f"star_{d}",
                [f"{d}_id", *attributes(d), "created_at"],
                get_max_lengths(d),
            )
            for d in DIMENSION_NAMES
        ),
        _build_column_metadata_query(
            "dim_date", "star_date", _DATE_COLUMNS, {"day_of_week": 10}
        ),
        _build_column_metadata_query("fact_sales", "star_fact", _FACT_COLUMNS, {}),
    ]
)

BUILD_DIM_DATE = f"""
WITH {RAW_CTES}
SELECT row_number() OVER (ORDER BY min(seq)) AS date_id, sale_date,
       year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       day(sale_date)::INTEGER AS day, quarter(sale_date)::INTEGER AS quarter,
       dayname(sale_date) AS day_of_week
FROM raw WHERE sale_date IS NOT NULL GROUP BY sale_date"""

_RAW_VALUES = {
    "age": whole("customer_age"),
    "price": round_half_up("product_price", 10),
    "weight": round_half_up("product_weight", 10),
    "rating": round_half_up("product_rating", 3, 1),
}
_LATEST_RAW_ROWS = union(
    f"""SELECT '{d}' AS dim_name, {d}_id AS member_id,
               {", ".join(f"{_RAW_VALUES.get(a, f'{d}_{a}')} AS {a}" for a in attributes(d))}
        FROM keyed WHERE {IS_ACCEPTED} QUALIFY seq = max(seq) OVER (PARTITION BY {d}_id)"""
    for d in DIMENSION_NAMES
)
BUILD_DIMENSIONS = f"WITH {build_surrogate_key_ctes(IS_READ)} {_LATEST_RAW_ROWS}"

BATCH_STAR_LOAD = f"""
WITH {build_surrogate_key_ctes(IS_READ)}, {_build_new_facts_sql(f"FROM keyed WHERE {IS_ACCEPTED}", stored="false")}"""

APPEND_STAR_LOAD = f"""
WITH {build_surrogate_key_ctes(IS_READ, "FROM key_registry", f"{USED_IDS} UNION ALL {_STORED_IDS}")},
{_build_new_facts_sql(f"FROM keyed WHERE {IS_ACCEPTED}", stored="true")}"""

UPSERT_DIM_CUSTOMER = f"WITH {UPDATE_CTES} {_build_upsert_query('customer')}"
UPSERT_DIM_SELLER = f"WITH {UPDATE_CTES} {_build_upsert_query('seller')}"
UPSERT_DIM_PRODUCT = f"WITH {UPDATE_CTES} {_build_upsert_query('product')}"
UPSERT_DIM_STORE = f"WITH {UPDATE_CTES} {_build_upsert_query('store')}"
UPSERT_DIM_SUPPLIER = f"WITH {UPDATE_CTES} {_build_upsert_query('supplier')}"


def _build_length_predicate(dimension: str) -> str:
    max_lengths = get_max_lengths(dimension).items()
    return " AND ".join(
        f"coalesce(length({name}), 0) <= {limit}" for name, limit in max_lengths
    )


def _build_upsert_report_query(dimension: str) -> str:
    key = f"{dimension}_id"
    return f"""
SELECT '{dimension}' AS dim_name, count(s.{key}) AS rows_before,
       count(*) - count(s.{key}) AS rows_inserted,
       count(*) FILTER (s.{key} = w.{key} AND ({build_change_predicate(dimension)})) AS rows_changed,
       count(*) AS rows_after,
       (SELECT count(*) FROM {dimension}_offers WHERE is_refused) AS offers_rejected
FROM (FROM star_{dimension} WHERE {_build_length_predicate(dimension)}) s
FULL JOIN {dimension}_winners w USING ({key})"""


DATABASE_UPSERT_DIMENSIONS = (
    f"WITH {UPDATE_CTES} {union(map(_build_upsert_report_query, DIMENSION_NAMES))}"
)

STREAM_LOAD_DIMENSIONS = f"""
WITH {UPDATE_CTES} SELECT * EXCLUDE (msg_offset, sent_at, is_refused, offers) FROM ({_LATEST_UPDATES})"""

STREAM_DATABASE_LOAD = STREAM_LOAD_DIMENSIONS

PARTITIONED_TOPIC_LOAD = f"""
WITH topic_messages AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_no, send_no, delivery_no) AS msg_offset, *
    FROM partitioned_messages
), {UPDATE_CTES}
SELECT dim_name, member_id, run_no, send_no,
       w.* EXCLUDE (dim_name, member_id, msg_offset, sent_at, is_refused, offers)
FROM ({_LATEST_UPDATES}) w JOIN topic_messages USING (msg_offset)"""


def _build_copy_report_query(
    table: str, source: str, valid_cte: str, revenue_expr: str = "NULL"
) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_copied,
       (SELECT count(*) FROM {source}) - count(*) AS rows_refused,
       {revenue_expr}::DECIMAL(22, 2) AS revenue
FROM {valid_cte}"""


_VALID_MEMBER_CTES = ", ".join(
    f"fit_{d} AS (FROM star_{d} WHERE {_build_length_predicate(d)})"
    for d in DIMENSION_NAMES
)
_REFERENCED_DIMENSIONS = (*DIMENSION_NAMES, "date")
_HAS_VALID_FOREIGN_KEYS = " AND ".join(
    f"({d}_id IS NULL OR {d}_id IN (SELECT {d}_id FROM fit_{d}))"
    for d in _REFERENCED_DIMENSIONS
)
COPY_STAR_TO_DATABASE = f"""
WITH {_VALID_MEMBER_CTES}, fit_date AS (
    FROM star_date WHERE coalesce(length(day_of_week), 0) <= 10
    QUALIFY sale_date IS NULL OR date_id = min(date_id) OVER (PARTITION BY sale_date)
), fit_sales AS (FROM star_fact WHERE {_HAS_VALID_FOREIGN_KEYS})
{union(_build_copy_report_query(f"dim_{d}", f"star_{d}", f"fit_{d}") for d in _REFERENCED_DIMENSIONS)}
UNION ALL {_build_copy_report_query("fact_sales", "star_fact", "fit_sales", "coalesce(sum(total_price), 0)")}"""

_ALL_MERGED = union(
    f"SELECT '{d}' AS dim_name, {d}_id AS member_id, * FROM ({_build_upsert_query(d)})"
    for d in DIMENSION_NAMES
)
REPLAY_TOPIC_LOAD = f"""
WITH {UPDATE_CTES} SELECT dim_name, member_id, name, email, country, created_at FROM ({_ALL_MERGED})"""

RESUME_STREAM_LOAD = f"""
WITH {UPDATE_CTES}
SELECT dim_name, member_id, offers, msg_offset AS last_offset, name, email, country
FROM ({_LATEST_UPDATES})"""

STREAM_APPEND_FACTS = f"WITH {DECODED_CTES}, {_build_new_facts_sql(_TOPIC_SALES, 'true', extra='msg_offset,')}"

_DIMENSION_SIZES = union(
    f"""SELECT 'dim_{d}' AS table_name, count(DISTINCT {d}_id) AS row_count,
               row_count - (SELECT count(*) FROM {d}_winners) AS placeholders FROM {d}_offers"""
    for d in DIMENSION_NAMES
)
STREAM_STAR_LOAD = f"""
WITH {UPDATE_CTES}, new_sales AS ({_TOPIC_SALES})
{_DIMENSION_SIZES}
UNION ALL BY NAME
SELECT 'dim_date' AS table_name, count(DISTINCT sale_date) AS row_count, 0 AS placeholders
FROM new_sales
UNION ALL BY NAME
SELECT 'fact_sales' AS table_name, count(*) AS row_count, 0 AS placeholders,
       coalesce(sum({SALE_TOTAL}), 0)::DECIMAL(22, 2) AS revenue
FROM new_sales"""
