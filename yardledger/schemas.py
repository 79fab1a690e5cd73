"""Schemas for the landing inputs and the core warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and constraints.

    Columns prefixed with an underscore are internal metadata and are excluded from reads by default.

    Attributes:
        ddl: The schema, as comma-separated ``name type`` entries.
        key: The primary key columns.
        max_lengths: The maximum length, in characters, of each string column.
        nullable: The columns that allow NULL and may be omitted from a write.
        newest_by: The version column for upsert tables; the row with the highest value per key is
            current. It must increase with every write, as ``_version`` does automatically.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    nullable: tuple[str, ...] = ()
    newest_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Column names mapped to data types in schema order, including metadata columns."""
        return dict(entry.split() for entry in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        """Column names in schema order, excluding metadata columns."""
        return [name for name in self.types if not name.startswith("_")]


# One raw JSON line of an ERP extract; seq is the ingestion order.
EXTRACT_DDL = "seq bigint, raw string"

_REQUEST_DDL = "event_id bigint, received_at timestamp_ntz, body string"
ARRIVAL_REQUESTS = TableSpec("arrival_requests", _REQUEST_DDL, key=("event_id",))
NOTICE_REQUESTS = TableSpec("notice_requests", _REQUEST_DDL, key=("event_id",))
STATION_LOGS = TableSpec(
    "station_logs",
    "event_id bigint, logged_at timestamp_ntz, order_id string, station string",
)

# Log schema for a single station. Event ids are unique across all stations.
STATION_FEED_DDL = "event_id bigint, logged_at timestamp_ntz, order_id string"

PICKINGS = TableSpec(
    "pickings",
    "id bigint, note string, _version bigint",
    key=("id",),
    nullable=("note",),
    newest_by="_version",
)

SALE_ORDER = TableSpec(
    "sale_order",
    """id bigint, source_id bigint, name string, partner_id bigint, partner_name string,
    state string, date_order timestamp_ntz, picking_id bigint, amount_untaxed double,
    amount_tax double, amount_total double, source_write_date string, synced_at timestamp_ntz,
    _version bigint""",
    key=("source_id",),
    newest_by="_version",
    max_lengths={
        "name": 100,
        "partner_name": 255,
        "state": 50,
        "source_write_date": 50,
    },
)

SALE_ORDER_LINE = TableSpec(
    "sale_order_line",
    """source_id bigint, order_id bigint, order_name string, product_id bigint, product_name string,
    product_code string, qty double, price_unit double, cost double, price_subtotal double,
    source_write_date string, synced_at timestamp_ntz, _version bigint""",
    key=("source_id",),
    newest_by="_version",
    max_lengths={
        "order_name": 100,
        "product_name": 255,
        "product_code": 100,
        "source_write_date": 50,
    },
)

INVENTORY_STOCK = TableSpec(
    "inventory_stock",
    """source_id bigint, product_id bigint, product_name string, product_code string,
    location_id bigint, location_name string, quantity double, reserved_quantity double,
    source_write_date string, synced_at timestamp_ntz, _streamed_seq bigint, _version bigint""",
    key=("source_id",),
    newest_by="_version",
    nullable=("_streamed_seq",),
    max_lengths={
        "product_name": 255,
        "product_code": 100,
        "location_name": 255,
        "source_write_date": 50,
    },
)

TRUCK_ARRIVAL = TableSpec(
    "truck_arrival",
    """id bigint, order_id string, rfid_tag string, license_plate string, company string,
    arrival_time timestamp_ntz, gas_type string, _event_id bigint""",
    key=("id",),
    max_lengths=dict.fromkeys(
        ("order_id", "rfid_tag", "license_plate", "company", "gas_type"), 50
    ),
    nullable=("license_plate", "company"),
)

WEBHOOK_ERROR_LOG = TableSpec(
    "webhook_error_log",
    """id bigint, trigger_name string, picking_id bigint, error_msg string, failed_at timestamp_ntz,
    _event_id bigint, _attempt int""",
    key=("id",),
    max_lengths={"trigger_name": 100},
    nullable=("picking_id",),
)

CORE_TABLES = (
    SALE_ORDER,
    SALE_ORDER_LINE,
    INVENTORY_STOCK,
    TRUCK_ARRIVAL,
    WEBHOOK_ERROR_LOG,
)
