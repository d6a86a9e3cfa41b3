"""DuckDB reference SQL for the queries in ``checks``."""

from starloom.queries.shared_sql import (
    DECODED_CTES,
    DIMENSION_NAMES,
    EMAIL_DIMENSIONS,
    MESSAGE_FIELDS,
    UPDATE_CTES,
    EXCEEDS_WEIGHT_LIMIT,
    attributes,
    build_change_predicate,
    round_half_up,
    build_natural_key,
    normalized,
    real,
    strip_whitespace,
    get_max_lengths,
    union,
    whole,
)

_BLANK_KEYS = {"product": "||", "store": "|"}

# The sent id and natural key per message and dimension, excluding keys whose fields are all blank.
SENT_KEYS = union(
    f"""SELECT msg_offset, '{d}' AS dim_name, {d}_id AS sent_id, {build_natural_key(d)} AS natural_key
        FROM decoded WHERE natural_key <> '{_BLANK_KEYS.get(d, "")}'"""
    for d in DIMENSION_NAMES
)

DIMENSION_COUNTS = union(
    f"SELECT 'dim_{d}' AS t, count(*) AS count FROM star_{d}" for d in DIMENSION_NAMES
)

CHECK_FOREIGN_KEYS = union(
    f"""SELECT sale_id, '{d}' AS dim_name, {d}_id AS missing_id
        FROM star_fact ANTI JOIN star_{d} USING ({d}_id) WHERE {d}_id IS NOT NULL"""
    for d in ("date", *DIMENSION_NAMES)
)

_LENGTH_CHECKS = (
    f"""SELECT 'dim_{d}' AS table_name, {d}_id AS row_id, '{name}' AS column_name,
               'too_long' AS problem FROM star_{d} WHERE length({name}) > {max_length}"""
    for d in DIMENSION_NAMES
    for name, max_length in get_max_lengths(d).items()
)
_PRIMARY_KEYS = [
    (f"dim_{d}", f"star_{d}", f"{d}_id") for d in ("date", *DIMENSION_NAMES)
]
_PRIMARY_KEY_CHECKS = (
    f"""SELECT '{table}' AS table_name, {key} AS row_id, '{key}' AS column_name,
               if({key} IS NULL, 'missing', 'repeated') AS problem FROM {source}
        QUALIFY {key} IS NULL OR row_number() OVER (PARTITION BY {key}) = 2"""
    for table, source, key in [*_PRIMARY_KEYS, ("fact_sales", "star_fact", "sale_id")]
)
_DUPLICATE_DATE_CHECK = """
SELECT 'dim_date' AS table_name, min(date_id) AS row_id, 'sale_date' AS column_name,
       'repeated' AS problem
FROM star_date GROUP BY sale_date HAVING count(sale_date) > 1"""
CHECK_STORED_CONSTRAINTS = union(
    [*_LENGTH_CHECKS, *_PRIMARY_KEY_CHECKS, _DUPLICATE_DATE_CHECK]
)

PROFILE_RAW_COLUMNS = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS n, {strip_whitespace("value")} <> '' AS is_filled
    FROM (SELECT * EXCLUDE (file_name, row_no) FROM sale_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
       coalesce(sum(n) FILTER (NOT is_filled), 0)::BIGINT AS blanks,
       count(*) FILTER (is_filled) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (is_filled) AS top_value,
       coalesce(max(n) FILTER (is_filled), 0) AS top_count,
       max(length(value))::INTEGER AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (file_name, row_no) FROM sale_rows)
LEFT JOIN counts USING (column_name) GROUP BY column_name"""

CHECK_SALE_TOTALS = f"""
SELECT file_name, row_no, {round_half_up(real("product_price"), 10)} AS price,
       {whole("sale_quantity")} AS quantity,
       {round_half_up(real("sale_total_price"), 12)} AS total_price,
       (price::DECIMAL(22, 2) * quantity)::DECIMAL(22, 2) AS expected,
       (total_price - expected)::DECIMAL(22, 2) AS difference
FROM sale_rows WHERE abs(difference) > 0.01 * abs(quantity::BIGINT)"""


def _build_violation_queries(dimension: str):
    select_prefix = f"SELECT msg_offset, '{dimension}' AS dim_name"
    for name, max_length in get_max_lengths(dimension).items():
        yield f"""{select_prefix}, '{name}' AS column_name, 'too_long' AS problem,
                  length({name})::INTEGER AS text_length
                  FROM {dimension}_offers WHERE text_length > {max_length}"""
    range_checks = {
        f"{dimension}_id": f"{dimension}_id NOT BETWEEN -2147483648 AND 2147483647"
    }
    if dimension == "product":
        range_checks["weight"] = EXCEEDS_WEIGHT_LIMIT
    for name, is_out_of_range in range_checks.items():
        yield f"""{select_prefix}, '{name}' AS column_name, 'out_of_range' AS problem
                  FROM {dimension}_offers WHERE {is_out_of_range}"""


CHECK_TABLE_LIMITS = f"WITH {UPDATE_CTES} {union(query for d in DIMENSION_NAMES for query in _build_violation_queries(d))}"

_DECIMAL_CAST_CHECKS = (
    f"""SELECT msg_offset, o.product_id, '{name}' AS column_name,
               if({name} IS NULL, 'overflow', 'rounded') AS problem, {name}::VARCHAR AS stored_value
        FROM product_offers o JOIN decoded USING (msg_offset)
        WHERE stored_value::DOUBLE IS DISTINCT FROM product_{name}"""
    for name in ("price", "weight", "rating")
)
_DATE_CAST_CHECKS = (
    f"""SELECT msg_offset, o.product_id, '{name}' AS column_name, 'invalid_date' AS problem
        FROM product_offers o JOIN decoded USING (msg_offset)
        WHERE {name} IS NULL AND product_{name}_sql IS NOT NULL"""
    for name in ("release_date", "expiry_date")
)
LOSSY_CAST_AUDIT = (
    f"WITH {UPDATE_CTES} {union([*_DECIMAL_CAST_CHECKS, *_DATE_CAST_CHECKS])}"
)

MESSAGE_FIELD_DRIFT = f"""
WITH {DECODED_CTES}, fields AS (SELECT msg_offset, key, type FROM bodies, json_each(body))
SELECT key AS field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       key IN {tuple(MESSAGE_FIELDS)} AS is_declared, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM fields GROUP BY ALL"""

LATE_MESSAGE_REPORT = """
SELECT *, epoch_us(clock) - epoch_us(sent_at) AS lag_micros
FROM (SELECT msg_offset, sent_at, max(sent_at) OVER (ORDER BY msg_offset) AS clock
      FROM topic_messages)
WHERE sent_at < clock"""

_ATTRIBUTE_WRITES = union(
    f"""SELECT '{d}' AS dim_name, {d}_id AS member_id, '{name}' AS column_name, {name} AS value,
               msg_offset FROM {d}_offers WHERE {d}_id <> 0"""
    for d in DIMENSION_NAMES
    for name in get_max_lengths(d)
)
ERASED_ATTRIBUTE_AUDIT = f"""
WITH {UPDATE_CTES}
SELECT dim_name, member_id, column_name, value AS last_known, msg_offset AS known_offset,
       lead(msg_offset) OVER (attribute ORDER BY msg_offset) AS erased_offset
FROM ({_ATTRIBUTE_WRITES})
WINDOW attribute AS (PARTITION BY dim_name, member_id, column_name)
QUALIFY erased_offset IS NOT NULL
    AND msg_offset = max(msg_offset) FILTER ({strip_whitespace("value")} <> '') OVER attribute"""


def _build_changes_query(dimension: str) -> str:
    changed_column_exprs = (
        f"if(w.{attr} IS DISTINCT FROM s.{attr}, '{attr}', NULL)"
        for attr in attributes(dimension)
    )
    return f"""
SELECT '{dimension}' AS dim_name, {dimension}_id AS member_id, msg_offset,
       list_sort(list_filter([{", ".join(changed_column_exprs)}], lambda a: a IS NOT NULL)) AS changed_columns
FROM star_{dimension} s JOIN {dimension}_winners w USING ({dimension}_id)
WHERE {build_change_predicate(dimension)}"""


PREVIEW_DIMENSION_CHANGES = (
    f"WITH {UPDATE_CTES} {union(map(_build_changes_query, DIMENSION_NAMES))}"
)

KEY_SEPARATOR_COLLISIONS = f"""
WITH tuples AS (
    SELECT 'product' AS dim_name, [product_name, product_brand, product_category] AS fields
    FROM sale_rows
    UNION ALL SELECT 'store', [store_name, store_city] FROM sale_rows
)
SELECT dim_name, array_to_string(parts, '|') AS natural_key, count(DISTINCT parts) AS variants,
       count(*) AS sales
FROM (SELECT dim_name, list_transform(fields, lambda f: {normalized("f")}) AS parts FROM tuples)
GROUP BY ALL HAVING variants > 1"""

REUSED_ID_CONFLICTS = f"""
WITH {DECODED_CTES}, uses AS (
    SELECT dim_name, sent_id AS member_id, natural_key, count(*) AS messages,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM ({SENT_KEYS}) WHERE sent_id IS NOT NULL GROUP BY ALL
)
SELECT *, last_offset = max(last_offset) OVER member AS is_latest
FROM uses WINDOW member AS (PARTITION BY dim_name, member_id)
QUALIFY count(*) OVER member > 1"""

_STORED_KEYS = union(
    f"""SELECT '{d}' AS dim_name, {d}_id AS member_id, {build_natural_key(d, prefixed=False)} AS stored_key
        FROM star_{d}"""
    for d in DIMENSION_NAMES
)
RECONCILE_REGISTRY = f"""
SELECT dim_name, member_id, natural_key AS registry_key, stored_key,
       CASE WHEN stored_key IS NULL THEN 'not_stored'
            WHEN natural_key IS NULL THEN 'not_registered' ELSE 'overwritten' END AS problem
FROM key_registry FULL JOIN ({_STORED_KEYS}) USING (dim_name, member_id)
WHERE natural_key IS DISTINCT FROM stored_key AND dim_name IN {DIMENSION_NAMES}
  AND NOT (member_id = 0 AND dim_name IN {EMAIL_DIMENSIONS})"""

# DuckDB's levenshtein operates on bytes, so check for a single edit at each code point instead.
NEAR_DUPLICATE_CUSTOMERS = f"""
WITH people AS MATERIALIZED (
    SELECT customer_id, {normalized("email")} AS e, length(e) AS n,
           [{normalized("first_name")}, {normalized("last_name")}] AS name
    FROM star_customer WHERE e <> ''
), gaps AS MATERIALIZED (
    SELECT people.*, e[:place] AS head, e[place + 1 + width:] AS tail
    FROM people, range(n + 1) places(place), range(2) widths(width)
)
SELECT DISTINCT a.customer_id, b.customer_id AS other_id, a.e AS email_key,
       b.e AS other_email_key, a.name = b.name AS same_name
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.customer_id < b.customer_id AND a.e <> b.e"""

SUPPLIER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT DISTINCT {normalized("supplier_email")} AS email_key,
           nullif(regexp_replace(supplier_phone, '[^0-9]', '', 'g'), '') AS phone
    FROM sale_rows WHERE email_key <> ''
), labels(email_key, cluster_key) USING KEY (email_key) AS (
    SELECT DISTINCT email_key, email_key FROM contacts
    UNION ALL
    SELECT b.email_key, min(changed.cluster_key)
    FROM labels changed JOIN contacts a USING (email_key) JOIN contacts b USING (phone)
    JOIN recurring.labels known ON known.email_key = b.email_key
    WHERE changed.cluster_key < known.cluster_key GROUP BY b.email_key
)
SELECT *, count(*) OVER (PARTITION BY cluster_key) AS cluster_size FROM labels"""

FIND_LOST_SENDS = """
SELECT run_no, lag(send_no, 1, 0) OVER (PARTITION BY run_no ORDER BY send_no) + 1 AS first_lost,
       send_no - 1 AS last_lost, send_no - first_lost AS lost_sends
FROM (SELECT DISTINCT run_no, send_no FROM partitioned_messages WHERE send_no >= 1)
QUALIFY first_lost < send_no"""
