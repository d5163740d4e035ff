"""The retail data model: five business entities, their audit columns and their key formats."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

DEFAULT_SOURCE = "retail"

AUDIT_PREFIX = "ctrl_"
FILE_NAME = "ctrl_filename"
FILE_PATH = "ctrl_filepath"
LOAD_TIME = "ctrl_timestamp"
AUDIT_COLUMNS = {FILE_NAME: "string", FILE_PATH: "string", LOAD_TIME: "string"}
# Bronze tables with inferred types also store the raw text of values that do not round-trip.
TYPE_MASKS = "ctrl_spellings"

# Default formats of the business keys. An order id starts with the digit zero, not the letter O.
ORDER_ID_PATTERN = "0RD[0-9]{8}"
CUSTOMER_ID_PATTERN = "C[0-9]{6}"
PRODUCT_ID_PATTERN = "P[0-9]{4}"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Entity:
    """A business entity with its data columns, expected primary key and key formats."""

    name: str
    key: str
    columns: Mapping[str, str]
    key_formats: Mapping[str, str] = field(default_factory=dict)

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_name(self) -> str:
        return f"silver_{self.name}"

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def bronze_schema(self) -> str:
        return to_ddl({**self.columns, **AUDIT_COLUMNS})


SALES = Entity(
    "sales",
    key="order_id",
    columns={
        "order_id": "string",
        "order_date": "string",
        "customer_id": "string",
        "product_id": "string",
        "store_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "discount": "double",
        "revenue": "double",
        "receipt_ref": "string",
    },
    key_formats={
        "order_id": ORDER_ID_PATTERN,
        "customer_id": CUSTOMER_ID_PATTERN,
        "product_id": PRODUCT_ID_PATTERN,
    },
)

CUSTOMERS = Entity(
    "customers",
    key="customer_id",
    columns={
        "customer_id": "string",
        "customer_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "segment": "string",
        "join_date": "string",
    },
    key_formats={"customer_id": CUSTOMER_ID_PATTERN},
)

PRODUCTS = Entity(
    "products",
    key="product_id",
    columns={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "list_price": "double",
        "last_update": "string",
    },
    key_formats={"product_id": PRODUCT_ID_PATTERN},
)

STORES = Entity(
    "stores",
    key="store_id",
    columns={
        "store_id": "bigint",
        "store_name": "string",
        "store_region": "string",
        "store_type": "string",
        "open_date": "string",
    },
)

CALENDAR = Entity(
    "calendar",
    key="calendar_date",
    columns={
        "calendar_date": "string",
        "fiscal_period": "string",
        "is_holiday": "boolean",
    },
)

ENTITIES = (CALENDAR, CUSTOMERS, PRODUCTS, SALES, STORES)
