"""Declared schemas of the landed page log and the three staging tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
          "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType()}


def struct_of(columns: str) -> StructType:
    """StructType from ``"name TYPE, name TYPE, ..."`` with the simple types above."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

API_PAGES = struct_of(
    "response_id BIGINT, run_id BIGINT, entity STRING, page INT, attempt INT, "
    "status INT, request_url STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, body STRING"
)

PRODUCTS = struct_of(
    "product_id STRING, product_code STRING, product_name STRING, product_price DOUBLE, "
    "product_cost DOUBLE, product_stock BIGINT, product_status BOOLEAN, category_name STRING, "
    "product_type STRING, tax_classification STRING, tax_included INT, unit_label STRING, "
    "brand STRING, created_date STRING, last_updated STRING, has_stock_control INT, "
    "warehouse_count BIGINT"
)

CUSTOMERS = struct_of(
    "customer_id STRING, customer_type STRING, customer_identification STRING, "
    "customer_name STRING, customer_active BOOLEAN, customer_vat_responsible BOOLEAN, "
    "customer_id_type_name STRING, customer_fiscal_responsibility_name STRING, "
    "customer_address STRING, customer_city_name STRING, customer_state_name STRING, "
    "customer_phone_number STRING, customer_email STRING"
)

INVOICE_LINES = struct_of(
    "invoice_id STRING, item_id STRING, invoice_number STRING, invoice_date STRING, "
    "status STRING, created_date STRING, customer_id STRING, customer_name STRING, "
    "customer_email STRING, customer_phone STRING, seller_name STRING, warehouse_name STRING, "
    "product_id STRING, item_description STRING, item_quantity DOUBLE, item_price DOUBLE, "
    "item_total DOUBLE, item_tax DOUBLE, item_discount DOUBLE, reference_number STRING, "
    "document_type STRING, notes STRING"
)

INVOICE_PAYMENTS = struct_of(
    "invoice_id STRING, invoice_number STRING, invoice_date STRING, invoice_total DOUBLE, "
    "seller_id STRING, customer_id STRING, customer_identification STRING, "
    "payment_method STRING, payment_value DOUBLE, item_id STRING, item_code STRING, "
    "item_quantity DOUBLE, item_price DOUBLE, item_description STRING, item_total DOUBLE"
)

STAGING = {"stg_products": PRODUCTS, "stg_customers": CUSTOMERS, "stg_invoice_lines": INVOICE_LINES}
STAGING_KEYS = {"stg_products": "product_id", "stg_customers": "customer_id", "stg_invoice_lines": "invoice_id"}
ENTITY_TABLE = {"products": "stg_products", "customers": "stg_customers", "invoices": "stg_invoice_lines"}


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def conform(df, schema: StructType):
    """Select the declared columns, in declared order and types (even for an
    empty batch)."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
