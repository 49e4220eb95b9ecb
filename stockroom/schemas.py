"""Declared schemas of the raw sources.

Sources are always read with these schemas (Spark DDL strings) rather than
inferred ones, so a changed export fails fast instead of silently changing
types downstream.
"""

from __future__ import annotations

STORE_MASTER = (
    "store_key string, store_name string, address string, city string, state string, "
    "zip_code string, region string, store_type string, opening_date date, "
    "closing_date date, is_active boolean"
)

PRODUCT_CATALOG = (
    "product_id bigint, product_code string, product_name string, category string, "
    "subcategory string, supplier_ids string, standard_cost decimal(19,4), "
    "list_price decimal(19,4), base_price decimal(10,2), unit_price decimal(10,2), "
    "reorder_level int, target_level int, discontinued boolean"
)

PROMOTION_LIST = (
    "promotion_key string, promotion_name string, description string, start_date date, "
    "end_date date, discount_type string, discount_rate decimal(5,2), "
    "minimum_purchase decimal(10,2), is_active boolean"
)

STAFF_ROSTER = (
    "employee_id bigint, first_name string, last_name string, email_address string, "
    "job_title string, business_phone string, city string, state_province string, "
    "country_region string"
)

CUSTOMER_DOCS = (
    "doc_id string, customer_id bigint, first_name string, last_name string, company string, "
    "email string, phone string, registration_date string, city string, state string, "
    "country string, postal_code string, updated_at timestamp_ntz"
)

SALES_FEED = (
    "transaction_key string, batch_id bigint, sale_date string, store_key string, "
    "product_id bigint, customer_id bigint, promotion_key string, quantity bigint, "
    "unit_price double, discount_rate double, tax_amount double, payment_method string, "
    "received_at timestamp_ntz"
)

STORE_ORDERS = (
    "doc_id string, order_ref string, line_no int, order_date string, ship_date string, "
    "ship_mode string, customer_name string, segment string, country string, city string, "
    "state string, postal_code string, region string, category string, sub_category string, "
    "product_name string, sales double, quantity bigint, discount double"
)

STOCK_MOVES = (
    "move_id bigint, transaction_type tinyint, created_at timestamp_ntz, product_id bigint, "
    "store_key string, quantity int, purchase_order_id bigint, customer_order_id bigint, "
    "comments string"
)

SHOP_ORDERS = (
    "order_id bigint, employee_id bigint, customer_id bigint, order_date timestamp_ntz, "
    "shipped_date timestamp_ntz, shipping_fee decimal(19,4), payment_type string, "
    "status_id tinyint"
)

ORDER_DETAILS = (
    "detail_id bigint, order_id bigint, product_id bigint, quantity decimal(18,4), "
    "unit_price decimal(19,4), discount double, status_id int, date_allocated timestamp_ntz"
)

DUMP_LINES = "line_no bigint, line string"

RAW_SCHEMAS: dict[str, str] = {
    "store_master": STORE_MASTER,
    "product_catalog": PRODUCT_CATALOG,
    "promotion_list": PROMOTION_LIST,
    "staff_roster": STAFF_ROSTER,
    "customer_docs": CUSTOMER_DOCS,
    "sales_feed": SALES_FEED,
    "store_orders": STORE_ORDERS,
    "stock_moves": STOCK_MOVES,
    "shop_orders": SHOP_ORDERS,
    "order_details": ORDER_DETAILS,
    "dump_lines": DUMP_LINES,
}
