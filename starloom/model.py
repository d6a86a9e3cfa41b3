"""The retail star schema: source feed fields, and the columns and constraints of its seven tables.

Every job derives its projections, checks and DDL from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(10, 2)
SALE_TOTAL = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)

# The unknown-member id, shared by all customers, sellers or suppliers without an email.
BLANK_ID = 0


@dataclass(frozen=True)
class ColumnSpec:
    """A table column definition.

    ``feed_type`` is set when the source type is wider than the column type. ``unique`` and
    ``points_to`` (the table a foreign key references) become database constraints.
    """

    name: str
    type: DataType
    max_length: int | None = None
    feed_type: DataType | None = None
    unique: bool = False
    points_to: str | None = None

    @property
    def incoming_type(self) -> DataType:
        return self.feed_type or self.type


@dataclass(frozen=True)
class TableSpec:
    """A star schema table definition. The first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    def schema(self, with_limits: bool = True) -> StructType:
        """Return the Spark schema, with the primary key and length limits as column metadata.

        If ``with_limits`` is false, omit the length limits and use the wider source types.
        """
        fields = []
        for column in self.columns:
            metadata = {"is_key": True} if column.name == self.key else {}
            if with_limits and column.max_length:
                metadata["max_length"] = column.max_length
            data_type = column.type if with_limits else column.incoming_type
            fields.append(StructField(column.name, data_type, metadata=metadata))
        return StructType(fields)


CREATED_AT = ColumnSpec("created_at", TimestampNTZType())


@dataclass(frozen=True)
class Dimension:
    """A dimension populated from the sale fields prefixed with its name.

    ``identity`` lists the attributes that form the natural key. If ``shares_blank`` is set, a
    blank key maps to the unknown member, ``BLANK_ID``; otherwise it is treated as a regular key.
    """

    name: str
    identity: tuple[str, ...]
    shares_blank: bool
    attributes: tuple[ColumnSpec, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def key_fields(self) -> tuple[str, ...]:
        """The feed fields that form the natural key."""
        return tuple(f"{self.name}_{part}" for part in self.identity)

    @property
    def message_fields(self) -> list[str]:
        """The message fields that make up a row of this dimension."""
        return [self.id_column, *map(self.field_of, self.attributes)]

    @property
    def table(self) -> TableSpec:
        key = ColumnSpec(self.id_column, LongType())
        return TableSpec(f"dim_{self.name}", (key, *self.attributes, CREATED_AT))

    def field_of(self, attribute: ColumnSpec) -> str:
        """Return the message field name for an attribute. Dates are serialized as ISO strings."""
        suffix = "_sql" if attribute.type == DateType() else ""
        return f"{self.name}_{attribute.name}{suffix}"


def _text_column(name: str, max_length: int = 255) -> ColumnSpec:
    return ColumnSpec(name, StringType(), max_length)


# Attributes, types and length limits of the five dimensions, in table column order.
CUSTOMER = Dimension(
    name="customer",
    identity=("email",),
    shares_blank=True,
    attributes=(
        _text_column("first_name"),
        _text_column("last_name"),
        ColumnSpec("age", IntegerType()),
        _text_column("email"),
        _text_column("country"),
        _text_column("postal_code", 20),
        _text_column("pet_type", 100),
        _text_column("pet_name"),
        _text_column("pet_breed"),
    ),
)
SELLER = Dimension(
    name="seller",
    identity=("email",),
    shares_blank=True,
    attributes=(
        _text_column("first_name"),
        _text_column("last_name"),
        _text_column("email"),
        _text_column("country"),
        _text_column("postal_code", 20),
    ),
)
PRODUCT = Dimension(
    name="product",
    identity=("name", "brand", "category"),
    shares_blank=False,
    attributes=(
        _text_column("name"),
        _text_column("category", 100),
        ColumnSpec("price", PRICE),
        ColumnSpec("weight", DecimalType(8, 2), feed_type=DecimalType(10, 2)),
        _text_column("color", 100),
        _text_column("size", 50),
        _text_column("brand"),
        _text_column("material"),
        ColumnSpec("rating", DecimalType(3, 1)),
        ColumnSpec("reviews", IntegerType()),
        ColumnSpec("release_date", DateType()),
        ColumnSpec("expiry_date", DateType()),
    ),
)
STORE = Dimension(
    name="store",
    identity=("name", "city"),
    shares_blank=False,
    attributes=(
        _text_column("name"),
        _text_column("location"),
        _text_column("city"),
        _text_column("state", 100),
        _text_column("country"),
        _text_column("phone", 20),
        _text_column("email"),
    ),
)
SUPPLIER = Dimension(
    name="supplier",
    identity=("email",),
    shares_blank=True,
    attributes=(
        _text_column("name"),
        _text_column("contact"),
        _text_column("email"),
        _text_column("phone", 20),
        _text_column("address"),
        _text_column("city"),
        _text_column("country"),
    ),
)
DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
ID_COLUMNS = tuple(dimension.id_column for dimension in DIMENSIONS)
KEY_FIELDS = tuple(field for dimension in DIMENSIONS for field in dimension.key_fields)

DIM_DATE = TableSpec(
    "dim_date",
    (
        ColumnSpec("date_id", LongType()),
        ColumnSpec("sale_date", DateType(), unique=True),
        *(
            ColumnSpec(part, IntegerType())
            for part in ("year", "month", "day", "quarter")
        ),
        _text_column("day_of_week", 10),
    ),
)
FACT_SALES = TableSpec(
    "fact_sales",
    (
        ColumnSpec("sale_id", LongType()),
        *(
            ColumnSpec(table.key, LongType(), points_to=table.name)
            for table in (DIM_DATE, *(dimension.table for dimension in DIMENSIONS))
        ),
        ColumnSpec("quantity", IntegerType()),
        ColumnSpec("total_price", SALE_TOTAL),
        CREATED_AT,
    ),
)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), DIM_DATE, FACT_SALES)

# The 45 columns of a sales file, in the exporter's order.
RAW_FIELDS = tuple("""
    id
    customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    product_name product_category product_price product_quantity product_weight product_color
    product_size product_brand product_material product_rating product_reviews
    product_release_date product_expiry_date
    store_name store_location store_city store_state store_country store_phone store_email
    supplier_name supplier_contact supplier_email supplier_phone supplier_address supplier_city
    supplier_country
    sale_date sale_quantity sale_total_price
    """.split())

# Raw sales are ordered by file name (lexicographically), then by row number within the file.
ARRIVAL_ORDER = ("file_name", "row_no")

# Composite key of a dimension member in tables that span multiple dimensions.
MEMBER_KEY = ["dim_name", "member_id"]

DATE_FIELDS = ("sale_date", "product_release_date", "product_expiry_date")

# The raw fields that must be numeric, in validation order.
MEASURES: dict[str, DataType] = {
    "product_price": DoubleType(),
    "product_quantity": IntegerType(),
    "product_weight": DoubleType(),
    "product_rating": DoubleType(),
    "product_reviews": IntegerType(),
    "sale_quantity": IntegerType(),
    "sale_total_price": DoubleType(),
}


def _build_message_fields() -> dict[str, DataType]:
    """Return the raw fields with dates as ISO strings and each id before its dimension's fields."""
    numeric_types = {"id": IntegerType(), "customer_age": IntegerType(), **MEASURES}
    fields: dict[str, DataType] = {}
    for name in RAW_FIELDS:
        id_column = f"{name.split('_')[0]}_id"
        if id_column in ID_COLUMNS:
            fields.setdefault(id_column, LongType())
        fields[f"{name}_sql" if name in DATE_FIELDS else name] = numeric_types.get(
            name, StringType()
        )
    return fields


# The 50 fields that consumers read from a message.
MESSAGE_FIELDS = _build_message_fields()

RAW_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("row_no", LongType()),
        *(StructField(name, StringType()) for name in RAW_FIELDS),
    ]
)
TOPIC_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
    ]
)

# The producer's monotonically increasing run number, then the 1-based sequence number in that run.
SEND_ORDER = ("run_no", "send_no")

# Message headers set by the producer: run and sequence numbers, and the source file and row.
HEADERS = StructType(
    [*(StructField(name, LongType()) for name in SEND_ORDER), *RAW_SCHEMA[:2]]
)
SENT_SCHEMA = StructType([*TOPIC_SCHEMA, *HEADERS])

# The raw sales column that maps the names of a file's undeclared columns to their values.
UNDECLARED = "undeclared"

REGISTRY_SCHEMA = StructType(
    [
        StructField("dim_name", StringType()),
        StructField("natural_key", StringType()),
        StructField("member_id", LongType()),
    ]
)
