"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is one statement over the landing tables registered as views
under their own names (``pet_sales_raw``, ``pet_sales_late``). They are
written independently of the Spark plans, from the definitions: typing by
regular expression, dimensions by ``QUALIFY row_number()``, ranks by plain
ordered windows. The tests run both and compare.
"""

from __future__ import annotations

from starmart.schema import DATE_FIELDS, DOUBLE_FIELDS, INTEGER_FIELDS, LANDING_COLUMNS


def _int(c: str) -> str:
    digits = rf"regexp_extract({c}, '^\s*[+-]?(\d*)', 1)"
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN "
        rf"TRY_CAST(regexp_extract({c}, '^\s*([+-]?)', 1) || "
        rf"CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS INTEGER) END"
    )


def _double(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') "
        rf"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _date(c: str) -> str:
    def part(i: int) -> str:
        return f"CAST(split_part({c}, '/', {i}) AS INTEGER)"

    return (
        rf"CASE WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') AND {part(3)} >= 1 "
        rf"THEN try(make_date({part(3)}, {part(1)}, {part(2)})) END"
    )


def _typed_select(source: str) -> str:
    cols = []
    for c in LANDING_COLUMNS:
        if c == "raw_id":
            cols.append("CAST(raw_id AS BIGINT) AS raw_id")
        elif c in INTEGER_FIELDS:
            cols.append(f"{_int(c)} AS {c}")
        elif c in DOUBLE_FIELDS:
            cols.append(f"{_double(c)} AS {c}")
        elif c in DATE_FIELDS:
            cols.append(f"{_date(c)} AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {source}"


def _key(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return f"sha256(concat_ws('||', {parts}))"


CUSTOMER_IDENTITY = (
    "sale_customer_id", "customer_first_name", "customer_last_name", "customer_age",
    "customer_email", "customer_country", "customer_postal_code", "customer_pet_type",
    "customer_pet_name", "customer_pet_breed",
)
SELLER_IDENTITY = (
    "sale_seller_id", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code",
)
PRODUCT_IDENTITY = (
    "sale_product_id", "product_name", "product_category", "pet_category", "product_brand",
    "product_material", "product_color", "product_size",
)
STORE_IDENTITY = (
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
)
SUPPLIER_IDENTITY = (
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
)
PRODUCT_OUTPUT = (
    "source_product_id", "product_name", "product_category", "pet_category", "product_price",
    "product_quantity", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
)

_DATE_KEY = "CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER)"
_AMOUNT = "CAST(sale_total_price AS DECIMAL(38, 4))"


def _dimension(key: str, identity: tuple[str, ...], columns: list[str]) -> str:
    select = ", ".join(
        "sale_" + c.removeprefix("source_") + " AS " + c if c.startswith("source_") else c
        for c in columns
    )
    return (
        f"SELECT {key}, {', '.join(columns)} FROM ("
        f"SELECT {_key(*identity)} AS {key}, raw_id, {select} FROM typed "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY raw_id) = 1)"
    )


STAR_CTES = f"""
typed AS ({_typed_select('pet_sales_raw')}),
fact_sales AS (
  SELECT raw_id AS sale_key, {_DATE_KEY} AS date_key,
    {_key(*CUSTOMER_IDENTITY)} AS customer_key, {_key(*SELLER_IDENTITY)} AS seller_key,
    {_key(*PRODUCT_IDENTITY)} AS product_key, {_key(*STORE_IDENTITY)} AS store_key,
    {_key(*SUPPLIER_IDENTITY)} AS supplier_key, sale_quantity, sale_total_price
  FROM typed),
dim_customer AS ({_dimension('customer_key', CUSTOMER_IDENTITY, ['source_customer_id'] + list(CUSTOMER_IDENTITY[1:]))}),
dim_seller AS ({_dimension('seller_key', SELLER_IDENTITY, ['source_seller_id'] + list(SELLER_IDENTITY[1:]))}),
dim_product AS ({_dimension('product_key', PRODUCT_IDENTITY, list(PRODUCT_OUTPUT))}),
dim_store AS ({_dimension('store_key', STORE_IDENTITY, list(STORE_IDENTITY))}),
dim_supplier AS ({_dimension('supplier_key', SUPPLIER_IDENTITY, list(SUPPLIER_IDENTITY))}),
dim_date AS (
  SELECT DISTINCT {_DATE_KEY} AS date_key, sale_date,
    CAST(day(sale_date) AS INTEGER) AS day, CAST(month(sale_date) AS INTEGER) AS month,
    CAST(quarter(sale_date) AS INTEGER) AS quarter, CAST(year(sale_date) AS INTEGER) AS year
  FROM typed WHERE sale_date IS NOT NULL)
"""


def _with(body: str, *ctes: str) -> str:
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {STAR_CTES}{extra}\n{body}"


def _mean(total: str, count: str) -> str:
    return f"CASE WHEN {count} > 0 THEN CAST({total} AS DOUBLE) / {count} END"


# Exact rational order of a decimal mean: floor(mean * 1e18) as a 128-bit integer.
def _exact_mean_order(total: str, count: str) -> str:
    return (
        f"CASE WHEN {count} > 0 THEN "
        f"(CAST({total} * 10000 AS HUGEINT) * CAST(100000000000000 AS HUGEINT)) // {count} END"
    )


PRODUCT_GROUPS = """product_groups AS (
  SELECT p.product_name, p.product_category,
    SUM(CAST(f.sale_total_price AS DECIMAL(38, 4))) AS revenue,
    CAST(SUM(f.sale_quantity) AS BIGINT) AS units,
    COUNT(*) AS sales,
    SUM(CAST(p.product_rating AS DECIMAL(24, 4))) AS rating_sum,
    COUNT(p.product_rating) AS rating_n,
    CAST(SUM(p.product_reviews) AS BIGINT) AS reviews
  FROM fact_sales f LEFT JOIN dim_product p USING (product_key)
  GROUP BY p.product_name, p.product_category)"""

SALES_BY_PRODUCTS = _with(f"""
SELECT {_key('product_name', 'product_category')} AS report_product_key,
  product_name, product_category, CAST(revenue AS DOUBLE) AS total_revenue,
  units AS total_quantity_sold, sales AS sales_count,
  {_mean('rating_sum', 'rating_n')} AS avg_rating, reviews AS reviews_count,
  CAST(dense_rank() OVER (ORDER BY units DESC NULLS LAST) AS INTEGER) AS sales_rank,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CAST(SUM(revenue) OVER (PARTITION BY product_category) AS DOUBLE) AS category_revenue
FROM product_groups""", PRODUCT_GROUPS)

PRODUCT_QUALITY = _with(f"""
SELECT {_key('product_name', 'product_category')} AS report_product_key,
  product_name, product_category, avg_rating, reviews AS reviews_count,
  units AS total_quantity_sold, CAST(revenue AS DOUBLE) AS total_revenue,
  CAST(dense_rank() OVER (ORDER BY rating_order DESC NULLS LAST) AS INTEGER) AS rating_rank_desc,
  CAST(dense_rank() OVER (ORDER BY rating_order ASC NULLS FIRST) AS INTEGER) AS rating_rank_asc,
  CAST(dense_rank() OVER (ORDER BY reviews DESC NULLS LAST) AS INTEGER) AS reviews_rank,
  (SELECT correlation FROM correlation) AS rating_sales_correlation
FROM rated""", PRODUCT_GROUPS, f"""rated AS (
  SELECT *, {_mean('rating_sum', 'rating_n')} AS avg_rating,
    {_exact_mean_order('rating_sum', 'rating_n')} AS rating_order
  FROM product_groups)""", """correlation AS (
  SELECT CASE WHEN COUNT(*) >= 2 AND stddev_pop(avg_rating) > 0
      AND stddev_pop(CAST(units AS DOUBLE)) > 0
    THEN covar_pop(avg_rating, CAST(units AS DOUBLE))
      / (stddev_pop(avg_rating) * stddev_pop(CAST(units AS DOUBLE))) END AS correlation,
    COUNT(*) AS pairs
  FROM rated WHERE avg_rating IS NOT NULL AND units IS NOT NULL)""")

SALES_BY_CUSTOMERS = _with(f"""
SELECT customer_key, customer_first_name, customer_last_name, customer_email, customer_country,
  CAST(revenue AS DOUBLE) AS total_purchase_amount, sales AS orders_count, units AS items_count,
  {_mean('revenue', 'amounts')} AS avg_check,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS purchase_rank,
  COUNT(*) OVER (PARTITION BY customer_country) AS country_customer_count
FROM (
  SELECT f.customer_key, c.customer_first_name, c.customer_last_name, c.customer_email,
    c.customer_country, SUM({_AMOUNT}) AS revenue, COUNT(sale_total_price) AS amounts,
    COUNT(*) AS sales, CAST(SUM(sale_quantity) AS BIGINT) AS units
  FROM fact_sales f LEFT JOIN dim_customer c USING (customer_key)
  GROUP BY ALL)""")

SALES_BY_TIME = _with(f"""
SELECT CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN make_date(year, month, 1) END
    AS period_start,
  year, month, CAST(revenue AS DOUBLE) AS total_revenue,
  CAST(SUM(revenue) OVER (PARTITION BY year) AS DOUBLE) AS year_revenue,
  sales AS orders_count, units AS items_count, {_mean('revenue', 'amounts')} AS avg_order_amount,
  CAST(LAG(revenue) OVER w AS DOUBLE) AS prev_month_revenue,
  CAST(revenue - LAG(revenue) OVER w AS DOUBLE) AS revenue_diff_to_prev_month
FROM (
  SELECT d.year, d.month, SUM({_AMOUNT}) AS revenue, COUNT(sale_total_price) AS amounts,
    COUNT(*) AS sales, CAST(SUM(sale_quantity) AS BIGINT) AS units
  FROM fact_sales f LEFT JOIN dim_date d USING (date_key)
  GROUP BY d.year, d.month)
WINDOW w AS (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST)""")

SALES_BY_STORES = _with(f"""
SELECT {_key('store_name')} AS report_store_key, store_name, CAST(revenue AS DOUBLE) AS total_revenue,
  sales AS orders_count, units AS items_count, {_mean('revenue', 'amounts')} AS avg_check,
  cities AS cities_count, countries AS countries_count,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (
  SELECT s.store_name, SUM({_AMOUNT}) AS revenue, COUNT(sale_total_price) AS amounts,
    COUNT(*) AS sales, CAST(SUM(sale_quantity) AS BIGINT) AS units,
    COUNT(DISTINCT s.store_city) AS cities, COUNT(DISTINCT s.store_country) AS countries
  FROM fact_sales f LEFT JOIN dim_store s USING (store_key)
  GROUP BY s.store_name)""")

SALES_BY_SUPPLIERS = _with(f"""
SELECT {_key('supplier_name')} AS report_supplier_key, supplier_name,
  CAST(revenue AS DOUBLE) AS total_revenue, units AS items_count,
  {_mean('price_sum', 'price_n')} AS avg_product_price, products AS products_count,
  cities AS cities_count, countries AS countries_count,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (
  SELECT s.supplier_name, SUM({_AMOUNT}) AS revenue, CAST(SUM(sale_quantity) AS BIGINT) AS units,
    SUM(CAST(p.product_price AS DECIMAL(24, 4))) AS price_sum, COUNT(p.product_price) AS price_n,
    COUNT(DISTINCT f.product_key) AS products,
    COUNT(DISTINCT s.supplier_city) AS cities, COUNT(DISTINCT s.supplier_country) AS countries
  FROM fact_sales f LEFT JOIN dim_supplier s USING (supplier_key)
    LEFT JOIN dim_product p USING (product_key)
  GROUP BY s.supplier_name)""")


def _filled(mart_sql: str, columns: dict[str, str], body: str) -> str:
    fill = ", ".join(
        f"coalesce({c}, {default}) AS {c}" if default else c for c, default in columns.items()
    )
    return f"WITH m0 AS (\n{mart_sql}\n), m AS (SELECT {fill} FROM m0)\n{body}"


def _defaults(types: dict[str, str]) -> dict[str, str]:
    d = {"s": "''", "n": "0", "f": "0.0", "d": "DATE '1970-01-01'"}
    return {c: d[t] for c, t in types.items()}


PRODUCTS_TYPES = _defaults({
    "report_product_key": "s", "product_name": "s", "product_category": "s",
    "total_revenue": "f", "total_quantity_sold": "n", "sales_count": "n", "avg_rating": "f",
    "reviews_count": "n", "sales_rank": "n", "revenue_rank": "n", "category_revenue": "f",
})
CUSTOMERS_TYPES = _defaults({
    "customer_key": "s", "customer_first_name": "s", "customer_last_name": "s",
    "customer_email": "s", "customer_country": "s", "total_purchase_amount": "f",
    "orders_count": "n", "items_count": "n", "avg_check": "f", "purchase_rank": "n",
    "country_customer_count": "n",
})
TIME_TYPES = _defaults({
    "period_start": "d", "year": "n", "month": "n", "total_revenue": "f", "year_revenue": "f",
    "orders_count": "n", "items_count": "n", "avg_order_amount": "f",
    "prev_month_revenue": "f", "revenue_diff_to_prev_month": "f",
})
STORES_TYPES = _defaults({
    "report_store_key": "s", "store_name": "s", "total_revenue": "f", "orders_count": "n",
    "items_count": "n", "avg_check": "f", "cities_count": "n", "countries_count": "n",
    "revenue_rank": "n",
})
SUPPLIERS_TYPES = _defaults({
    "report_supplier_key": "s", "supplier_name": "s", "total_revenue": "f", "items_count": "n",
    "avg_product_price": "f", "products_count": "n", "cities_count": "n",
    "countries_count": "n", "revenue_rank": "n",
})
QUALITY_TYPES = _defaults({
    "report_product_key": "s", "product_name": "s", "product_category": "s",
    "avg_rating": "f", "reviews_count": "n", "total_quantity_sold": "n", "total_revenue": "f",
    "rating_rank_desc": "n", "rating_rank_asc": "n", "reviews_rank": "n",
    "rating_sales_correlation": "f",
})

SALES_BY_TIME_PUBLISHED = _filled(SALES_BY_TIME, TIME_TYPES, "SELECT * FROM m")

TOP_PRODUCTS = _filled(SALES_BY_PRODUCTS, PRODUCTS_TYPES, """
SELECT product_name, product_category, total_quantity_sold, total_revenue FROM m
ORDER BY total_quantity_sold DESC, product_name, product_category LIMIT 10""")

TOP_CUSTOMERS = _filled(SALES_BY_CUSTOMERS, CUSTOMERS_TYPES, """
SELECT customer_key, customer_first_name, customer_last_name, total_purchase_amount FROM m
ORDER BY total_purchase_amount DESC, customer_key LIMIT 10""")

MONTHLY_TREND = _filled(SALES_BY_TIME, TIME_TYPES, """
SELECT period_start, total_revenue, avg_order_amount FROM m ORDER BY period_start""")

TOP_STORES = _filled(SALES_BY_STORES, STORES_TYPES, """
SELECT store_name, total_revenue FROM m ORDER BY total_revenue DESC, store_name LIMIT 5""")

TOP_SUPPLIERS = _filled(SALES_BY_SUPPLIERS, SUPPLIERS_TYPES, """
SELECT supplier_name, total_revenue, avg_product_price FROM m
ORDER BY total_revenue DESC, supplier_name LIMIT 5""")

TOP_RATED_PRODUCTS = _filled(PRODUCT_QUALITY, QUALITY_TYPES, """
SELECT product_name, product_category, avg_rating, reviews_count, rating_sales_correlation FROM m
ORDER BY avg_rating DESC, product_name, product_category LIMIT 10""")

REVENUE_BY_CATEGORY = _filled(SALES_BY_PRODUCTS, PRODUCTS_TYPES, """
SELECT DISTINCT product_category, category_revenue FROM m""")

CUSTOMERS_BY_COUNTRY = _filled(SALES_BY_CUSTOMERS, CUSTOMERS_TYPES, """
SELECT customer_country, COUNT(*) AS customer_count FROM m GROUP BY customer_country""")

YEARLY_TREND = _filled(SALES_BY_TIME, TIME_TYPES, """
SELECT DISTINCT CAST(year AS INTEGER) AS year, year_revenue FROM m""")

LOWEST_RATED_PRODUCTS = f"""WITH q AS ({PRODUCT_QUALITY})
SELECT product_name, product_category, avg_rating, rating_rank_asc FROM q WHERE rating_rank_asc <= 10"""

MOST_REVIEWED_PRODUCTS = f"""WITH q AS ({PRODUCT_QUALITY})
SELECT product_name, product_category, reviews_count, reviews_rank FROM q WHERE reviews_rank <= 10"""

RATING_RANK_ASCENDING = f"""WITH q AS ({PRODUCT_QUALITY})
SELECT product_name, product_category, avg_rating, rating_rank_asc FROM q"""

CATEGORY_REVENUE_SHARE = f"""WITH q AS ({SALES_BY_PRODUCTS})
SELECT product_name, product_category, total_revenue, category_revenue FROM q"""

RATING_VOLUME_CORRELATION = _with(
    "SELECT correlation, pairs FROM correlation", PRODUCT_GROUPS,
    f"""rated AS (SELECT *, {_mean('rating_sum', 'rating_n')} AS avg_rating FROM product_groups)""",
    """correlation AS (
  SELECT CASE WHEN COUNT(*) >= 2 AND stddev_pop(avg_rating) > 0
      AND stddev_pop(CAST(units AS DOUBLE)) > 0
    THEN covar_pop(avg_rating, CAST(units AS DOUBLE))
      / (stddev_pop(avg_rating) * stddev_pop(CAST(units AS DOUBLE))) END AS correlation,
    COUNT(*) AS pairs
  FROM rated WHERE avg_rating IS NOT NULL AND units IS NOT NULL)""")

MONTH_OVER_MONTH = f"""WITH t AS ({SALES_BY_TIME})
SELECT year, month, total_revenue, prev_month_revenue FROM t"""

PERIOD_DELTA = f"""WITH t AS ({SALES_BY_TIME})
SELECT year, month, total_revenue, prev_month_revenue, revenue_diff_to_prev_month AS revenue_diff
FROM t"""

SALES_BY_STORE_LOCATION = _with(f"""
SELECT s.store_country, s.store_city, CAST(SUM({_AMOUNT}) AS DOUBLE) AS total_revenue,
  COUNT(*) AS sales_count, CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_store s USING (store_key)
GROUP BY s.store_country, s.store_city""")

SALES_BY_SUPPLIER_COUNTRY = _with(f"""
SELECT s.supplier_country, CAST(SUM({_AMOUNT}) AS DOUBLE) AS total_revenue,
  COUNT(*) AS sales_count, CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_supplier s USING (supplier_key)
GROUP BY s.supplier_country""")

AVERAGE_SALE_BY_STORE_COUNTRY = _with(f"""
SELECT s.store_country, {_mean(f'SUM({_AMOUNT})', 'COUNT(sale_total_price)')} AS avg_amount,
  COUNT(sale_total_price) AS amount_count
FROM fact_sales f LEFT JOIN dim_store s USING (store_key)
GROUP BY s.store_country""")

SELLER_REVENUE = _with(f"""
SELECT seller_key, CAST(SUM({_AMOUNT}) AS DOUBLE) AS total_revenue,
  CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity
FROM fact_sales GROUP BY seller_key""")

SALES_COUNT_BY_DATE = _with("SELECT date_key, COUNT(*) AS sales_count FROM fact_sales GROUP BY date_key")

CUSTOMERS_PER_STORE = _with("""
SELECT store_key, COUNT(DISTINCT customer_key) AS customers, COUNT(DISTINCT product_key) AS products
FROM fact_sales GROUP BY store_key""")

PRODUCT_REVENUE_RANK = _with(f"""
SELECT product_key, CAST(revenue AS DOUBLE) AS total_revenue,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT product_key, SUM({_AMOUNT}) AS revenue FROM fact_sales GROUP BY product_key)""")

COUNTRY_CUSTOMER_HEADCOUNT = _with("""
SELECT customer_key, customer_country,
  COUNT(*) OVER (PARTITION BY customer_country) AS country_customer_count
FROM dim_customer""")

SALES_WITH_PRODUCT = _with("""
SELECT f.sale_key, f.product_key, f.sale_quantity, f.sale_total_price, p.product_name,
  p.product_category, p.product_price, p.product_rating, p.product_reviews
FROM fact_sales f LEFT JOIN dim_product p USING (product_key)""")

SALES_WITH_SUPPLIER_AND_PRODUCT = _with("""
SELECT f.sale_key, f.supplier_key, f.product_key, f.sale_total_price, s.supplier_name,
  s.supplier_city, s.supplier_country, p.product_name, p.product_price
FROM fact_sales f LEFT JOIN dim_supplier s USING (supplier_key)
  LEFT JOIN dim_product p USING (product_key)""")

AMOUNT_VS_GLOBAL_AVERAGE = _with(f"""
SELECT sale_key, sale_total_price,
  (SELECT {_mean(f'SUM({_AMOUNT})', 'COUNT(sale_total_price)')} FROM fact_sales) AS global_avg_amount
FROM fact_sales""")

FIRST_SALE_PER_CUSTOMER = _with("""
SELECT customer_key, sale_key, date_key, sale_total_price FROM fact_sales
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY sale_key) = 1""")

CUSTOMER_ID_MAP = _with("SELECT DISTINCT source_customer_id, customer_key FROM dim_customer")

TYPED_SALES = f"WITH {STAR_CTES}\nSELECT * FROM typed"
DATED_SALES = f"WITH {STAR_CTES}\nSELECT * FROM typed WHERE sale_date IS NOT NULL"
PARSE_INTEGER = f"WITH {STAR_CTES}\nSELECT raw_id, {', '.join(INTEGER_FIELDS)} FROM typed"
PARSE_DOUBLE = f"WITH {STAR_CTES}\nSELECT raw_id, {', '.join(DOUBLE_FIELDS)} FROM typed"
PARSE_DATE = f"WITH {STAR_CTES}\nSELECT raw_id, {', '.join(DATE_FIELDS)} FROM typed"

NULL_SAFE_CONCAT = _with(f"""
SELECT raw_id,
  concat_ws('||', {', '.join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in STORE_IDENTITY)}) AS store_identity,
  concat_ws('||', {', '.join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in CUSTOMER_IDENTITY)}) AS customer_identity
FROM typed""")

SURROGATE_KEY = _with(f"""
SELECT raw_id, {_key(*STORE_IDENTITY)} AS store_key, {_key(*CUSTOMER_IDENTITY)} AS customer_key
FROM typed""")

DATE_KEY = _with(f"SELECT raw_id, {_DATE_KEY} AS date_key FROM typed")

DATE_PARTS = _with("SELECT sale_date, day, month, quarter, year FROM dim_date")

MONTH_START = _with("""
SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
  CASE WHEN sale_date IS NOT NULL THEN make_date(year(sale_date), month(sale_date), 1) END
    AS period_start
FROM typed""")

EPOCH_DEFAULT = _with("""
SELECT raw_id, coalesce(sale_date, DATE '1970-01-01') AS sale_date_filled,
  coalesce(product_release_date, DATE '1970-01-01') AS release_date_filled,
  coalesce(product_expiry_date, DATE '1970-01-01') AS expiry_date_filled
FROM typed""")

DISTINCT_SALE_DATES = _with("SELECT DISTINCT sale_date FROM typed WHERE sale_date IS NOT NULL")


def _rejects() -> str:
    checks = [(c, f"typed.{c}") for c in INTEGER_FIELDS + DOUBLE_FIELDS + DATE_FIELDS]
    unions = "\nUNION ALL ".join(
        f"SELECT r.raw_id, '{c}' AS column_name, r.{c} AS raw_value FROM pet_sales_raw r "
        f"JOIN typed USING (raw_id) WHERE r.{c} IS NOT NULL "
        rf"AND regexp_replace(r.{c}, '^\s+|\s+$', '', 'g') <> '' AND {t} IS NULL"
        for c, t in checks
    )
    return f"WITH {STAR_CTES}\n{unions}"


TYPING_REJECTS = _rejects()

_RECORD = ", ".join(LANDING_COLUMNS[1:])
REPEATED_RECORDS = f"""
SELECT MIN(CAST(raw_id AS BIGINT)) AS first_raw_id, COUNT(*) AS copies,
  list(CAST(raw_id AS BIGINT) ORDER BY raw_id) AS raw_ids
FROM pet_sales_raw GROUP BY {_RECORD} HAVING COUNT(*) > 1"""

LANDING_UNION = f"""
SELECT CAST(raw_id AS BIGINT) AS raw_id, {_RECORD} FROM pet_sales_raw
UNION ALL SELECT CAST(raw_id AS BIGINT) AS raw_id, {_RECORD} FROM pet_sales_late"""

DIM_CUSTOMER = _with("SELECT * FROM dim_customer")
DIM_SELLER = _with("SELECT * FROM dim_seller")
DIM_PRODUCT = _with("SELECT * FROM dim_product")
DIM_STORE = _with("SELECT * FROM dim_store")
DIM_SUPPLIER = _with("SELECT * FROM dim_supplier")
DIM_DATE = _with("SELECT * FROM dim_date")
FACT_SALES = _with("SELECT * FROM fact_sales")
SALE_FOREIGN_KEYS = _with("""
SELECT sale_key, date_key, customer_key, seller_key, product_key, store_key, supplier_key
FROM fact_sales""")


def reference_queries() -> dict[str, str]:
    """Reference SQL per report name."""
    return {
        "typed_sales": TYPED_SALES,
        "parse_integer": PARSE_INTEGER,
        "parse_double": PARSE_DOUBLE,
        "parse_date": PARSE_DATE,
        "null_safe_concat": NULL_SAFE_CONCAT,
        "surrogate_key": SURROGATE_KEY,
        "date_key": DATE_KEY,
        "date_parts": DATE_PARTS,
        "month_start": MONTH_START,
        "period_delta": PERIOD_DELTA,
        "epoch_default": EPOCH_DEFAULT,
        "dated_sales": DATED_SALES,
        "typing_rejects": TYPING_REJECTS,
        "repeated_records": REPEATED_RECORDS,
        "landing_union": LANDING_UNION,
        "dim_customer": DIM_CUSTOMER,
        "dim_seller": DIM_SELLER,
        "dim_product": DIM_PRODUCT,
        "dim_store": DIM_STORE,
        "dim_supplier": DIM_SUPPLIER,
        "dim_date": DIM_DATE,
        "fact_sales": FACT_SALES,
        "sale_foreign_keys": SALE_FOREIGN_KEYS,
        "first_sale_per_customer": FIRST_SALE_PER_CUSTOMER,
        "distinct_sale_dates": DISTINCT_SALE_DATES,
        "customer_id_map": CUSTOMER_ID_MAP,
        "sales_by_products": SALES_BY_PRODUCTS,
        "sales_by_customers": SALES_BY_CUSTOMERS,
        "sales_by_time": SALES_BY_TIME,
        "sales_by_stores": SALES_BY_STORES,
        "sales_by_suppliers": SALES_BY_SUPPLIERS,
        "product_quality": PRODUCT_QUALITY,
        "sales_by_time_published": SALES_BY_TIME_PUBLISHED,
        "seller_revenue": SELLER_REVENUE,
        "sales_count_by_date": SALES_COUNT_BY_DATE,
        "average_sale_by_store_country": AVERAGE_SALE_BY_STORE_COUNTRY,
        "customers_per_store": CUSTOMERS_PER_STORE,
        "rating_volume_correlation": RATING_VOLUME_CORRELATION,
        "product_revenue_rank": PRODUCT_REVENUE_RANK,
        "rating_rank_ascending": RATING_RANK_ASCENDING,
        "category_revenue_share": CATEGORY_REVENUE_SHARE,
        "country_customer_headcount": COUNTRY_CUSTOMER_HEADCOUNT,
        "month_over_month": MONTH_OVER_MONTH,
        "sales_by_store_location": SALES_BY_STORE_LOCATION,
        "sales_by_supplier_country": SALES_BY_SUPPLIER_COUNTRY,
        "sales_with_product": SALES_WITH_PRODUCT,
        "sales_with_supplier_and_product": SALES_WITH_SUPPLIER_AND_PRODUCT,
        "amount_vs_global_average": AMOUNT_VS_GLOBAL_AVERAGE,
        "lowest_rated_products": LOWEST_RATED_PRODUCTS,
        "most_reviewed_products": MOST_REVIEWED_PRODUCTS,
        "top_products": TOP_PRODUCTS,
        "top_customers": TOP_CUSTOMERS,
        "monthly_trend": MONTHLY_TREND,
        "top_stores": TOP_STORES,
        "top_suppliers": TOP_SUPPLIERS,
        "top_rated_products": TOP_RATED_PRODUCTS,
        "revenue_by_category": REVENUE_BY_CATEGORY,
        "customers_by_country": CUSTOMERS_BY_COUNTRY,
        "yearly_trend": YEARLY_TREND,
    }
