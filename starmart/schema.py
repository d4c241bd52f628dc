"""Column layout of the landing table and of its typed form."""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 text fields of one exported sale record, in file order.
RECORD_FIELDS: tuple[str, ...] = (
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
)

# Landing table: load sequence number, then the 50 fields.
LANDING_COLUMNS: tuple[str, ...] = ("raw_id",) + RECORD_FIELDS

# Fields typed on staging, grouped by the parser that reads them.
INTEGER_FIELDS: tuple[str, ...] = (
    "customer_age", "product_quantity", "sale_quantity", "product_reviews",
)
DOUBLE_FIELDS: tuple[str, ...] = (
    "product_price", "sale_total_price", "product_weight", "product_rating",
)
DATE_FIELDS: tuple[str, ...] = (
    "sale_date", "product_release_date", "product_expiry_date",
)


def record_schema() -> T.StructType:
    """The 50 record fields as nullable strings (CSV export layout)."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_FIELDS])


def landing_schema() -> T.StructType:
    """raw_id as long, then the 50 record fields as nullable strings."""
    return T.StructType(
        [T.StructField("raw_id", T.LongType(), False)]
        + list(record_schema().fields)
    )


def late_landing_schema() -> T.StructType:
    """A later landing batch: the landing columns plus the load timestamp."""
    return T.StructType(
        list(landing_schema().fields)
        + [T.StructField("loaded_at", T.TimestampType(), True)]
    )
