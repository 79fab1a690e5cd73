"""JSON field types and the output columns each type produces."""

from __future__ import annotations

from enum import Enum, auto

from yardledger.functions.json_values import JsonValue
from yardledger.functions.labels import product_code, product_name


class FieldType(Enum):
    """The type of a JSON field. Most types produce a single column.

    ID_LIST produces the full list and its first id, PAIR an id and a label, and PRODUCT an id, a
    name and a code. PAIR_IS_SET flags whether a PAIR or PRODUCT field is set.
    """

    INTEGER = auto()
    TEXT = auto()
    NUMBER = auto()
    DATE = auto()
    ID_LIST = auto()
    PAIR = auto()
    PRODUCT = auto()
    PAIR_IS_SET = auto()

    def read(self, value: JsonValue) -> list[str]:
        """Return one SQL expression per output column. The first is NULL on a type mismatch."""
        match self:
            case FieldType.INTEGER:
                return [value.integer]
            case FieldType.TEXT:
                return [value.text]
            case FieldType.NUMBER:
                return [value.number]
            case FieldType.DATE:
                return [value.timestamp]
            case FieldType.ID_LIST:
                return [value.id_list, f"coalesce(get({value.id_list}, 0), 0L)"]
            case FieldType.PAIR:
                return [value.pair_id, value.pair_label]
            case FieldType.PRODUCT:
                label = value.pair_label
                return [value.pair_id, product_name(label), product_code(label)]
            case FieldType.PAIR_IS_SET:
                return [value.names_record]
