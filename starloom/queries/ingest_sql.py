"""DuckDB reference SQL for the queries in ``ingest``."""

from starloom.queries.shared_sql import (
    DATE_FIELDS,
    DIMENSION_NAMES,
    ID_COLUMNS_SQL,
    IS_ACCEPTED,
    IS_READ,
    MEASURE_PARSERS,
    RAW_CTES,
    build_natural_key,
    build_surrogate_key_ctes,
)

_MEASURES = ", ".join(MEASURE_PARSERS)
_ISO_DATES = ", ".join(f"{name}::VARCHAR AS {name}_sql" for name in DATE_FIELDS)
_DATE_FORMS = ", ".join(
    f"{name}::VARCHAR AS {name}_sql, replace({name}_sql, '-', '')::INTEGER AS {name}_number"
    for name in DATE_FIELDS
)
USED_IDS = "SELECT dim_name, member_id FROM key_registry UNION ALL FROM key_counters"

ARRIVAL_ORDER = """
SELECT file_name, row_no, dense_rank() OVER (ORDER BY file_name) AS file_no,
       row_number() OVER (ORDER BY file_name, row_no) AS seq
FROM sale_rows"""

NORMALIZE_KEYS = f"""
SELECT file_name, row_no, {", ".join(f"{build_natural_key(d)} AS {d}_key" for d in DIMENSION_NAMES)}
FROM sale_rows"""

NORMALIZE_DATES = f"WITH {RAW_CTES} SELECT file_name, row_no, {_DATE_FORMS} FROM raw"

COERCE_NUMBERS = f"""
WITH {RAW_CTES}
SELECT file_name, row_no, {_MEASURES}, (7 - list_count([{_MEASURES}]))::INTEGER AS bad_measures
FROM raw"""

ISOLATE_BAD_FILES = f"""
WITH {RAW_CTES}
SELECT r.file_name, r.row_no, if(r.row_no = r.cut, 'bad_measure', 'unread') AS reason,
       r.cut AS cause_row_no, bad.bad_column AS cause_column,
       CASE bad.bad_column {" ".join(f"WHEN '{name}' THEN s.{name}" for name in MEASURE_PARSERS)}
       END AS cause_value
FROM raw r
JOIN raw bad ON bad.file_name = r.file_name AND bad.row_no = r.cut
JOIN sale_rows s ON s.file_name = r.file_name AND s.row_no = r.cut
WHERE r.row_no >= r.cut"""

INGEST_COUNTS = f"""
WITH {RAW_CTES}
SELECT if(file_name IS NULL, 'total', 'file') AS scope, file_name, count(*) AS rows_found,
       count(*) FILTER ({IS_ACCEPTED}) AS rows_sent, count(*) FILTER (row_no >= cut) AS rows_lost,
       if(file_name IS NULL, NULL, min(cut)) AS first_bad_row_no
FROM raw GROUP BY ROLLUP (file_name)"""

DEDUPE_SALE_ROWS = """
WITH records AS (
    SELECT file_name, row_no, [*COLUMNS(* EXCLUDE (file_name, row_no))] AS record FROM sale_rows
)
SELECT first(file_name ORDER BY file_name, row_no) AS file_name,
       first(row_no ORDER BY records.file_name, row_no) AS row_no,
       count(*) AS copies, count(DISTINCT records.file_name) AS files
FROM records GROUP BY record"""

EMAIL_SURROGATE_KEYS = f"""
WITH {build_surrogate_key_ctes()} SELECT file_name, row_no, customer_id, seller_id, supplier_id FROM keyed"""

COMPOSITE_SURROGATE_KEYS = f"""
WITH {build_surrogate_key_ctes()}
SELECT file_name, row_no, {build_natural_key("product")} AS product_key, product_id,
       {build_natural_key("store")} AS store_key, store_id
FROM keyed"""

DATE_SURROGATE_KEYS = f"""
WITH {RAW_CTES}, days AS (
    SELECT sale_date, row_number() OVER (ORDER BY min(seq)) AS date_id
    FROM raw WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT file_name, row_no, sale_date, date_id FROM raw LEFT JOIN days USING (sale_date)"""

EXTEND_KEY_REGISTRY = f"""
WITH {build_surrogate_key_ctes(known="FROM key_registry", used=USED_IDS)}, listed AS (
    SELECT *, false AS is_new FROM key_registry WHERE dim_name IN {DIMENSION_NAMES}
    UNION ALL
    SELECT dim_name, natural_key, counter, true FROM counted
    WHERE is_first AND NOT is_blank AND member_id IS NULL
), ends AS (
    SELECT dim_name, max(counter) AS last_id
    FROM (SELECT dim_name, counter FROM counted UNION ALL FROM starts) GROUP BY dim_name
)
SELECT * FROM listed JOIN ends USING (dim_name)"""

ENRICH_SALES = f"""
WITH {build_surrogate_key_ctes()}
SELECT file_name, row_no, {ID_COLUMNS_SQL}, {_ISO_DATES}, {_MEASURES}, supplier_email
FROM keyed WHERE bad_column IS NULL"""

RESUME_FILE_PUBLISH = f"""
WITH {build_surrogate_key_ctes(IS_READ)}
SELECT file_name, row_no, row_number() OVER (ORDER BY seq) AS send_no,
       coalesce(supplier_email, '') AS msg_key, {ID_COLUMNS_SQL}
FROM keyed WHERE {IS_ACCEPTED}"""
