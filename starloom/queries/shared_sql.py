"""Shared fragments for the DuckDB reference SQL in the ``*_sql`` modules.

The reference SQL defines the result that the tests expect from each query, favoring simplicity
over scalability. It shares no code with the Spark implementation, not even table definitions,
so a bug there cannot carry over into the expected results.
"""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\p{Z}]+"

DIMENSION_NAMES = ("customer", "seller", "product", "store", "supplier")
EMAIL_DIMENSIONS = "('customer', 'seller', 'supplier')"
ID_COLUMNS_SQL = "customer_id, seller_id, product_id, store_id, supplier_id"

# Attribute columns per dimension, followed by the subset with non-string types.
ATTRIBUTES = {
    "customer": "first_name last_name age email country postal_code pet_type pet_name pet_breed",
    "seller": "first_name last_name email country postal_code",
    "product": "name category price weight color size brand material rating reviews "
    "release_date expiry_date",
    "store": "name location city state country phone email",
    "supplier": "name contact email phone address city country",
}
NON_TEXT_ATTRIBUTES = {
    "age",
    "price",
    "weight",
    "rating",
    "reviews",
    "release_date",
    "expiry_date",
}

# String columns whose maximum length differs from the default of 255.
MAX_LENGTH_OVERRIDES = {
    "postal_code": 20,
    "pet_type": 100,
    "category": 100,
    "color": 100,
    "size": 50,
    "state": 100,
    "phone": 20,
}


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$', '', 'g')"


def normalized(text: str) -> str:
    return f"coalesce(lower({strip_whitespace(text)}), '')"


def whole(text: str, sql_type: str = "INTEGER") -> str:
    return f"try_cast(regexp_extract({strip_whitespace(text)}, '^[+-]?[0-9]+$') AS {sql_type})"


def real(text: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    cast_expr = (
        f"try_cast(regexp_extract({strip_whitespace(text)}, '{pattern}') AS DOUBLE)"
    )
    return f"nullif(nullif({cast_expr}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


def round_half_up(expr: str, precision: int, scale: int = 2) -> str:
    return f"try_cast(({expr})::VARCHAR AS DECIMAL({precision}, {scale}))"


def parse_feed_date(text: str) -> str:
    date_text = f"regexp_extract({strip_whitespace(text)}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')"
    return f"if({date_text} LIKE '%0000', NULL, try_strptime({date_text}, '%m/%d/%Y')::DATE)"


def parse_iso_date(text: str) -> str:
    date_text = f"regexp_extract({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')"
    return f"if({text} LIKE '0000%', NULL, try_cast({date_text} AS DATE))"


def build_natural_key(dimension: str, prefixed: bool = True) -> str:
    """Build the natural key from feed fields if ``prefixed``, else from dimension attributes."""
    key_columns = {"product": ("name", "brand", "category"), "store": ("name", "city")}
    prefix = f"{dimension}_" if prefixed else ""
    return " || '|' || ".join(
        normalized(prefix + name) for name in key_columns.get(dimension, ["email"])
    )


def attributes(dimension: str) -> list[str]:
    return ATTRIBUTES[dimension].split()


def get_max_lengths(dimension: str) -> dict[str, int]:
    return {
        a: MAX_LENGTH_OVERRIDES.get(a, 255)
        for a in attributes(dimension)
        if a not in NON_TEXT_ATTRIBUTES
    }


def union(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def _extract_json_field(name: str) -> str:
    return f"(body ->> '{name}')"


def _parse_measure(name: str, parser) -> str:
    return f"if(coalesce({name}, '') = '', 0, {parser(name)}) AS {name}"


MEASURE_PARSERS = {
    "product_price": real,
    "product_quantity": whole,
    "product_weight": real,
    "product_rating": real,
    "product_reviews": whole,
    "sale_quantity": whole,
    "sale_total_price": real,
}
DATE_FIELDS = ("sale_date", "product_release_date", "product_expiry_date")
TEXT_FIELDS = [f"{d}_{name}" for d in DIMENSION_NAMES for name in get_max_lengths(d)]
NUMBER_FIELDS = {
    "id": whole(_extract_json_field("id")),
    "customer_age": whole(_extract_json_field("customer_age")),
    **{
        f"{d}_id": whole(_extract_json_field(f"{d}_id"), "BIGINT")
        for d in DIMENSION_NAMES
    },
    **{
        name: parser(_extract_json_field(name))
        for name, parser in MEASURE_PARSERS.items()
    },
}
MESSAGE_FIELDS = {
    **NUMBER_FIELDS,
    **{
        name: _extract_json_field(name)
        for name in (*TEXT_FIELDS, *(f"{d}_sql" for d in DATE_FIELDS))
    },
}

# ``raw``: all raw sales, typed, in arrival order. ``cut`` is the file's first invalid row number.
RAW_CTES = f"""
typed AS (
    SELECT * REPLACE ({", ".join(_parse_measure(*pair) for pair in MEASURE_PARSERS.items())},
                      {", ".join(f"{parse_feed_date(name)} AS {name}" for name in DATE_FIELDS)}),
           row_number() OVER (ORDER BY file_name, row_no) AS seq
    FROM sale_rows
), judged AS (
    SELECT *, CASE {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in MEASURE_PARSERS)} END
              AS bad_column
    FROM typed
), raw AS MATERIALIZED (
    SELECT *, min(row_no) FILTER (bad_column IS NOT NULL) OVER (PARTITION BY file_name) AS cut
    FROM judged
)"""

IS_READ = "cut IS NULL OR row_no <= cut"
IS_ACCEPTED = "cut IS NULL OR row_no < cut"
EMPTY_REGISTRY = "SELECT '' AS dim_name, '' AS natural_key, 0 AS member_id WHERE false"


def build_surrogate_key_ctes(
    predicate: str = "true", known: str = EMPTY_REGISTRY, used: str = EMPTY_REGISTRY
) -> str:
    """Build ``keyed``: raw sales matching ``predicate`` with surrogate keys, given the key registry
    ``known`` and allocated IDs ``used``. ``counted`` holds the key counter after each row.
    """
    natural_keys_query = union(
        f"SELECT seq, '{d}' AS dim_name, {build_natural_key(d)} AS natural_key FROM raw WHERE {predicate}"
        for d in DIMENSION_NAMES
    )
    id_exprs = ", ".join(
        f"max(id) FILTER (dim_name = '{d}') AS {d}_id" for d in DIMENSION_NAMES
    )
    return f"""{RAW_CTES},
mentions AS (
    SELECT *, natural_key = '' AND dim_name IN {EMAIL_DIMENSIONS} AS is_blank,
           seq = min(seq) OVER (PARTITION BY dim_name, natural_key) AS is_first
    FROM ({natural_keys_query}) LEFT JOIN ({known}) USING (dim_name, natural_key)
), starts AS (
    SELECT dim_name, greatest(max(member_id), 0) AS start FROM ({used}) GROUP BY dim_name
), counted AS (
    SELECT *, coalesce(start, 0) + count(*) FILTER (is_blank OR is_first AND member_id IS NULL)
                                   OVER (PARTITION BY dim_name ORDER BY seq) AS counter
    FROM mentions LEFT JOIN starts USING (dim_name)
), ids AS (
    SELECT seq, dim_name, if(is_blank, 0, coalesce(
               member_id, min(counter) OVER (PARTITION BY dim_name, natural_key))) AS id
    FROM counted
), keyed AS (
    SELECT * FROM raw JOIN (SELECT seq, {id_exprs} FROM ids GROUP BY seq) USING (seq)
)"""


# ``decoded``: the parseable messages with their 50 typed fields.
DECODED_CTES = f"""
bodies AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\\s*[{{]')
                   THEN msg_value END AS body
    FROM topic_messages
), decoded AS MATERIALIZED (
    SELECT msg_offset, sent_at,
           {", ".join(f"{expr} AS {name}" for name, expr in MESSAGE_FIELDS.items())}
    FROM bodies WHERE body IS NOT NULL
)"""

SALE_TOTAL = round_half_up("sale_total_price", 12)
EXCEEDS_WEIGHT_LIMIT = "abs(weight) >= 1000000"


def _offers(dimension: str) -> str:
    cast_exprs = {
        "price": round_half_up("product_price", 10),
        "weight": round_half_up("product_weight", 10),
        "rating": round_half_up("product_rating", 3, 1),
        "release_date": parse_iso_date("product_release_date_sql"),
        "expiry_date": parse_iso_date("product_expiry_date_sql"),
    }
    select_exprs = (
        f"{cast_exprs.get(a, f'{dimension}_{a}')} AS {a}" for a in attributes(dimension)
    )
    reject_predicates = [
        f"length({name}) > {limit}"
        for name, limit in get_max_lengths(dimension).items()
    ]
    reject_predicates += [EXCEEDS_WEIGHT_LIMIT] if dimension == "product" else []
    replace_clause = (
        "REPLACE (weight::DECIMAL(8, 2) AS weight)" if dimension == "product" else ""
    )
    return f"""
{dimension}_offers AS (
    SELECT *, coalesce({" OR ".join(reject_predicates)}, false) AS is_refused
    FROM (SELECT msg_offset, sent_at, {dimension}_id, {", ".join(select_exprs)}
          FROM decoded WHERE {dimension}_id IS NOT NULL)
), {dimension}_winners AS (
    SELECT * {replace_clause}, count(*) OVER (PARTITION BY {dimension}_id) AS offers
    FROM {dimension}_offers WHERE NOT is_refused
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY {dimension}_id)
)"""


# ``<dimension>_offers``: the candidate updates from the topic.
# ``<dimension>_winners``: the latest valid update for each ID.
UPDATE_CTES = ",".join([DECODED_CTES, *map(_offers, DIMENSION_NAMES)])


def build_change_predicate(dimension: str) -> str:
    """Build a predicate testing whether the latest update ``w`` differs from stored row ``s``."""
    return " OR ".join(
        f"w.{name} IS DISTINCT FROM s.{name}" for name in attributes(dimension)
    )


# ``sales``: fact rows left-joined to the date dimension; ``dated``: those with a non-null date.
SALES_CTES = """
sales AS (SELECT f.*, d.sale_date FROM star_fact f LEFT JOIN star_date d USING (date_id)),
dated AS (SELECT * FROM sales WHERE sale_date IS NOT NULL)"""

MONTH = "date_trunc('month', sale_date)::DATE"
REVENUE = "coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS revenue"
TOTALS = (
    f"count(sale_id) AS sales, coalesce(sum(quantity), 0)::BIGINT AS units, {REVENUE}"
)
