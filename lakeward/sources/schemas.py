"""Declared schemas of the six landed source extracts (Spark DDL)."""

from __future__ import annotations

from pyspark.sql.types import StructType

BRONZE_SCHEMAS = {
    "bronze_customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, country STRING, "
        "status STRING, created_date STRING, _src_file STRING, _src_line BIGINT, _ingest_ts TIMESTAMP"
    ),
    "bronze_products": (
        "product_id BIGINT, product_name STRING, category STRING, unit_price DOUBLE, stock_quantity INT, "
        "created_date STRING, _src_file STRING, _src_line BIGINT, _ingest_ts TIMESTAMP"
    ),
    "bronze_orders": (
        "order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity BIGINT, unit_price DOUBLE, "
        "total_amount DOUBLE, currency STRING, order_date STRING, order_status STRING, _src_file STRING, "
        "_src_line BIGINT, _ingest_ts TIMESTAMP"
    ),
    "bronze_payments": (
        "payment_id BIGINT, order_id BIGINT, amount DOUBLE, currency STRING, payment_method STRING, "
        "payment_status STRING, payment_date STRING, _src_file STRING, _src_line BIGINT, _ingest_ts TIMESTAMP"
    ),
    "bronze_billing_transactions": (
        "transaction_id BIGINT, customer_id BIGINT, invoice_no STRING, amount DOUBLE, billed_date STRING, "
        "memo STRING, _src_file STRING, _src_line BIGINT, _ingest_ts TIMESTAMP"
    ),
    "bronze_metadata": (
        "column_id BIGINT, column_name STRING, column_desc STRING, term_name STRING, term_description STRING, "
        "security_classification STRING, critical_data_element_flag BOOLEAN, pii_flag STRING, "
        "term_subdomain STRING, data_steward STRING, table_id BIGINT, table_name STRING, table_desc STRING, "
        "table_owner_in_source STRING, schema_id BIGINT, schema_name STRING, database_id BIGINT, "
        "database_name STRING, system_id BIGINT, system_name STRING, location STRING, "
        "total_record_count BIGINT, invalid_record_count BIGINT, tag_name STRING, tag_value STRING, "
        "certification_level STRING, data_type STRING, ordinal_position INT, source_file STRING, "
        "source_line BIGINT, extracted_at TIMESTAMP"
    ),
}


def bronze_schema(name: str) -> StructType:
    return StructType.fromDDL(BRONZE_SCHEMAS[name])
