"""Star schema: entity dimensions declared as data, the date dimension and the fact.

Each entity dimension is one declaration (key name, identity fields in hash
order, output columns) consumed by one generic builder. Keys are computed
from each sale's own fields, so the fact needs no lookup join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, date_parts
from starmart.functions.keys import surrogate_key


@dataclass(frozen=True)
class Dimension:
    """An entity dimension: key, hashed identity fields and output columns.

    ``columns`` maps each output column to its typed landing field. Every
    non-key column comes from the sale with the lowest raw_id under the key.
    """

    name: str
    key: str
    identity: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    @property
    def output_columns(self) -> list[str]:
        return [self.key] + [out for out, _ in self.columns]

    def key_column(self) -> F.Column:
        return surrogate_key(*self.identity)


CUSTOMER = Dimension(
    name="dim_customer",
    key="customer_key",
    identity=(
        "sale_customer_id", "customer_first_name", "customer_last_name", "customer_age",
        "customer_email", "customer_country", "customer_postal_code", "customer_pet_type",
        "customer_pet_name", "customer_pet_breed",
    ),
    columns=(
        ("source_customer_id", "sale_customer_id"),
        ("customer_first_name", "customer_first_name"),
        ("customer_last_name", "customer_last_name"),
        ("customer_age", "customer_age"),
        ("customer_email", "customer_email"),
        ("customer_country", "customer_country"),
        ("customer_postal_code", "customer_postal_code"),
        ("customer_pet_type", "customer_pet_type"),
        ("customer_pet_name", "customer_pet_name"),
        ("customer_pet_breed", "customer_pet_breed"),
    ),
)

SELLER = Dimension(
    name="dim_seller",
    key="seller_key",
    identity=(
        "sale_seller_id", "seller_first_name", "seller_last_name", "seller_email",
        "seller_country", "seller_postal_code",
    ),
    columns=(
        ("source_seller_id", "sale_seller_id"),
        ("seller_first_name", "seller_first_name"),
        ("seller_last_name", "seller_last_name"),
        ("seller_email", "seller_email"),
        ("seller_country", "seller_country"),
        ("seller_postal_code", "seller_postal_code"),
    ),
)

PRODUCT = Dimension(
    name="dim_product",
    key="product_key",
    # Hash order differs from output order.
    identity=(
        "sale_product_id", "product_name", "product_category", "pet_category",
        "product_brand", "product_material", "product_color", "product_size",
    ),
    columns=(
        ("source_product_id", "sale_product_id"),
        ("product_name", "product_name"),
        ("product_category", "product_category"),
        ("pet_category", "pet_category"),
        ("product_price", "product_price"),
        ("product_quantity", "product_quantity"),
        ("product_weight", "product_weight"),
        ("product_color", "product_color"),
        ("product_size", "product_size"),
        ("product_brand", "product_brand"),
        ("product_material", "product_material"),
        ("product_description", "product_description"),
        ("product_rating", "product_rating"),
        ("product_reviews", "product_reviews"),
        ("product_release_date", "product_release_date"),
        ("product_expiry_date", "product_expiry_date"),
    ),
)

_STORE_FIELDS = (
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
)
STORE = Dimension(
    name="dim_store",
    key="store_key",
    identity=_STORE_FIELDS,
    columns=tuple((c, c) for c in _STORE_FIELDS),
)

_SUPPLIER_FIELDS = (
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
)
SUPPLIER = Dimension(
    name="dim_supplier",
    key="supplier_key",
    identity=_SUPPLIER_FIELDS,
    columns=tuple((c, c) for c in _SUPPLIER_FIELDS),
)

ENTITY_DIMENSIONS: tuple[Dimension, ...] = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
DIMENSION_BY_NAME = {d.name: d for d in ENTITY_DIMENSIONS}

DATE_COLUMNS = ("date_key", "sale_date", "day", "month", "quarter", "year")
FACT_COLUMNS = (
    "sale_key", "date_key", "customer_key", "seller_key", "product_key", "store_key",
    "supplier_key", "sale_quantity", "sale_total_price",
)
STAR_TABLES = tuple(d.name for d in ENTITY_DIMENSIONS) + ("dim_date", "fact_sales")


def build_dimension(typed: DataFrame, dim: Dimension) -> DataFrame:
    """One row per distinct key, attributes from the lowest-raw_id sale under it."""
    return first_sales(typed, dim).drop("first_sale")


def first_sales(typed: DataFrame, dim: Dimension) -> DataFrame:
    """The dimension's rows, each with ``first_sale``, the raw_id its attributes come from."""
    columns = [F.col(src).alias(out) for out, src in dim.columns]
    return earliest_rows(
        typed.select(dim.key_column().alias(dim.key), F.col("raw_id").alias("first_sale"), *columns), dim
    )


def earliest_rows(rows: DataFrame, dim: Dimension) -> DataFrame:
    """Per key the row with the lowest ``first_sale``.

    Only the dimension's own fields are projected before the shuffle, and the
    ``min_by`` aggregate combines map-side, so a hot key costs one row per
    map task rather than one row per sale.
    """
    row = F.struct("first_sale", *[out for out, _ in dim.columns])
    return rows.groupBy(dim.key).agg(F.min_by(row, "first_sale").alias("_row")).select(dim.key, "_row.*")


def dim_customer(typed: DataFrame) -> DataFrame:
    return build_dimension(typed, CUSTOMER)


def dim_seller(typed: DataFrame) -> DataFrame:
    return build_dimension(typed, SELLER)


def dim_product(typed: DataFrame) -> DataFrame:
    return build_dimension(typed, PRODUCT)


def dim_store(typed: DataFrame) -> DataFrame:
    return build_dimension(typed, STORE)


def dim_supplier(typed: DataFrame) -> DataFrame:
    return build_dimension(typed, SUPPLIER)


def distinct_sale_dates(typed: DataFrame) -> DataFrame:
    """Each distinct parsed sale date once."""
    return typed.select("sale_date").where(F.col("sale_date").isNotNull()).distinct()


def dim_date(typed: DataFrame) -> DataFrame:
    """One row per observed sale date: yyyyMMdd key and calendar parts."""
    d = F.col("sale_date")
    parts = date_parts(d)
    return distinct_sale_dates(typed).select(
        date_key(d).alias("date_key"), d.alias("sale_date"),
        *[parts[p].alias(p) for p in ("day", "month", "quarter", "year")],
    )


def sale_foreign_keys(typed: DataFrame) -> DataFrame:
    """sale_key and the six warehouse keys derived from each sale's own fields."""
    return typed.select(*_key_columns())


def _key_columns() -> list[F.Column]:
    return [
        F.col("raw_id").cast("bigint").alias("sale_key"),
        date_key("sale_date").alias("date_key"),
        *[d.key_column().alias(d.key) for d in ENTITY_DIMENSIONS],
    ]


def fact_sales(typed: DataFrame) -> DataFrame:
    """One fact row per landing row: keys plus units and recorded amount; no shuffle."""
    return typed.select(*_key_columns(), "sale_quantity", "sale_total_price")


def first_sale_per_customer(fact: DataFrame) -> DataFrame:
    """Each customer's earliest loaded sale (smallest sale_key)."""
    row = F.struct("sale_key", "date_key", "sale_total_price")
    return (
        fact.groupBy("customer_key")
        .agg(F.min_by(row, "sale_key").alias("_r"))
        .select("customer_key", "_r.*")
    )


def customer_id_map(customers: DataFrame) -> DataFrame:
    """Every (source customer id, customer key) pair of the customer dimension."""
    return customers.select("source_customer_id", "customer_key").distinct()


@dataclass
class Star:
    """The seven star tables as DataFrames (lazy plans or stored tables)."""

    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    @classmethod
    def from_typed(cls, typed: DataFrame) -> "Star":
        return cls(
            dim_customer=dim_customer(typed),
            dim_seller=dim_seller(typed),
            dim_product=dim_product(typed),
            dim_store=dim_store(typed),
            dim_supplier=dim_supplier(typed),
            dim_date=dim_date(typed),
            fact_sales=fact_sales(typed),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}
