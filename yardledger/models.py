"""ERP models read by the sync jobs, with their field-to-column mappings."""

from __future__ import annotations

from dataclasses import dataclass, replace

from yardledger.functions.field_types import FieldType
from yardledger.operators.documents import Field
from yardledger.schemas import INVENTORY_STOCK, SALE_ORDER, SALE_ORDER_LINE, TableSpec


@dataclass(frozen=True)
class Model:
    """An ERP model, its landed extract's name and the table whose constraints it must satisfy."""

    name: str
    extract: str
    fields: tuple[Field, ...]
    table: TableSpec | None = None

    @property
    def synced_columns(self) -> list[str]:
        """Target table columns sourced from the ERP rather than generated by the sync."""
        return [name for name in self.table.columns if name not in ("id", "synced_at")]

    def only(self, *keys: str) -> Model:
        """Return a copy with only the given fields, for readers that accept invalid records too."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.key in keys)
        )


_PRODUCT = Field.of(
    "product_id", FieldType.PRODUCT, "product_id", "product_name", "product_code"
)
_WRITE_DATE = Field.of("write_date", FieldType.TEXT, "source_write_date")

ORDERS = Model(
    "sale.order",
    "erp_orders",
    (
        Field.of("name", FieldType.TEXT),
        Field.of("partner_id", FieldType.PAIR, "partner_id", "partner_name"),
        Field.of("state", FieldType.TEXT),
        Field.of("date_order", FieldType.DATE),
        Field.of("picking_ids", FieldType.ID_LIST, "picking_ids", "picking_id"),
        Field.of("amount_untaxed", FieldType.NUMBER),
        Field.of("amount_tax", FieldType.NUMBER),
        Field.of("amount_total", FieldType.NUMBER),
        _WRITE_DATE,
    ),
    SALE_ORDER,
)

ORDER_LINES = Model(
    "sale.order.line",
    "erp_order_lines",
    (
        Field.of("order_id", FieldType.PAIR, "order_id", "order_name"),
        _PRODUCT,
        Field.of("product_uom_qty", FieldType.NUMBER, "qty"),
        Field.of("price_unit", FieldType.NUMBER),
        Field.of("price_subtotal", FieldType.NUMBER),
        _WRITE_DATE,
    ),
    SALE_ORDER_LINE,
)

QUANTS = Model(
    "stock.quant",
    "erp_quants",
    (
        _PRODUCT,
        Field.of("location_id", FieldType.PAIR, "location_id", "location_name"),
        Field.of("quantity", FieldType.NUMBER),
        Field.of("reserved_quantity", FieldType.NUMBER),
        _WRITE_DATE,
    ),
    INVENTORY_STOCK,
)

PRODUCTS = Model(
    "product.product",
    "erp_products",
    (Field.of("standard_price", FieldType.NUMBER, "cost"),),
)

LOCATIONS = Model(
    "stock.location",
    "erp_locations",
    (
        Field.of("usage", FieldType.TEXT),
        Field.of("location_id", FieldType.PAIR, "parent_id", "parent_name"),
    ),
)

SYNCED_MODELS = (ORDERS, ORDER_LINES, QUANTS)
MODELS = (*SYNCED_MODELS, PRODUCTS, LOCATIONS)

# Fields common to the records of all models.
ANY_MODEL = Model("any", "any", (Field.of("write_date", FieldType.TEXT),))
