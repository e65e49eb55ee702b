"""Declared schemas of the campaign's source tables.

Identifiers are UUID text, quantities and balances exact decimals, times UTC instants.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "timestamp": TimestampType(), "date": DateType(),
    "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
    "boolean": BooleanType(), "decimal(38,18)": DecimalType(38, 18),
}


def struct(ddl: str) -> StructType:
    """StructType from ``"name type, ..."`` using the handful of types the tables need."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)

RETAILERS_DDL = (
    "id string, manufacturer_id string, buyer_account_id string, created_at timestamp, "
    "updated_at timestamp, erp_code string, status string, state string, district string, "
    "sub_district string, sales_region string, zone string, mdt_hq string, legal_name string, "
    "first_name string, last_name string, phone_number string")

ENTRIES_DDL = (
    "id string, ticket_number string, farmer_name string, farmer_mobile string, "
    "retailer_account_id string, product_id string, manufacturer_id string, "
    "quantity decimal(38,18), inventory_ledger_id string, notification_status string, "
    "notification_sent_at timestamp, created_at timestamp")

LEDGER_DDL = (
    "id string, inventory_id string, retailer_account_id string, product_id string, "
    "manufacturer_id string, quantity_change decimal(38,18), balance_after decimal(38,18), "
    "ledger_type string, actor_type string, actor_id string, reference_id string, "
    "created_at timestamp")

INVENTORY_DDL = (
    "id string, retailer_account_id string, product_id string, manufacturer_id string, "
    "stock_balance decimal(38,18), created_at timestamp, updated_at timestamp")

EXPORT_LINES_DDL = "file_name string, line_number bigint, line string"

ENTRY_ARRIVALS_DDL = (
    "entry_id string, quantity decimal(38,18), created_at timestamp, arrived_at timestamp")

RETAILERS = struct(RETAILERS_DDL)
ENTRIES = struct(ENTRIES_DDL)
LEDGER = struct(LEDGER_DDL)
INVENTORY = struct(INVENTORY_DDL)
EXPORT_LINES = struct(EXPORT_LINES_DDL)
ENTRY_ARRIVALS = struct(ENTRY_ARRIVALS_DDL)

# Source table name -> declared schema. Entries are stored as `lucky_draw`.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "retailers": RETAILERS,
    "lucky_draw": ENTRIES,
    "retailer_ledger": LEDGER,
    "retailer_inventory": INVENTORY,
    "retailer_export_lines": EXPORT_LINES,
    "entry_arrivals": ENTRY_ARRIVALS,
}


def column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema.fields]
