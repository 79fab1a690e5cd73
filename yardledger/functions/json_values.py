"""Parse loosely typed JSON values from the ERP and the yard devices.

The ERP writes ``false`` for an empty field of any type, so values are read as variants to
distinguish ``false`` from ``"false"``. A value is *unset* if it is missing, ``null``, ``false``,
zero, ``""``, ``[]`` or ``{}``.
"""

from __future__ import annotations

from dataclasses import dataclass

from yardledger.functions.json_text import extract_raw_member

# Unset JSON values as serialized by Spark.
_UNSET_TEXTS = """('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')"""

_PLAIN_DECIMAL = r"\A[+-]?(\d++\.?\d*+|\.\d++)\z"
_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"


@dataclass(frozen=True)
class JsonValue:
    """Accessors for a JSON value, each returning a Spark SQL expression.

    Typed accessors evaluate to their default for an unset value and to NULL on a type mismatch.

    Attributes:
        variant: SQL for the value as a variant, which is NULL if the value is missing.
        as_written: SQL for the raw text of a number, array or object in the original document.
    """

    variant: str
    as_written: str = "NULL"

    @classmethod
    def member(cls, text: str, document: str, key: str) -> JsonValue:
        """Extract a top-level ``key`` from ``document``, the variant parsed from ``text``."""
        return cls(
            f"try_variant_get({document}, '$.{key}')", extract_raw_member(text, key)
        )

    @property
    def is_unset(self) -> str:
        """Whether the value is unset. The strings ``"0"`` and ``"false"`` count as set."""
        return f"coalesce(to_json({self.variant}), 'null') IN {_UNSET_TEXTS}"

    @property
    def type_name(self) -> str:
        """The JSON type name: null, boolean, number, string, array or object."""
        return f"""CASE regexp_extract({self._schema}, '^[A-Z]+', 0)
            WHEN 'STRING' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""

    @property
    def json(self) -> str:
        """The compact JSON text. Serializing the variant would sort keys and turn 12.0 into 12."""
        return f"""if({self._schema} RLIKE '^(OBJECT|ARRAY|DECIMAL|DOUBLE)',
            {self.as_written}, to_json({self.variant}))"""

    @property
    def text(self) -> str:
        """The value as text: strings unchanged, ``''`` if unset, otherwise compact JSON."""
        return f"""CASE WHEN {self._schema} = 'STRING' THEN {self.variant}::string
            WHEN {self.is_unset} THEN '' ELSE {self.json} END"""

    @property
    def integer(self) -> str:
        """A JSON integer as a bigint. Has no default."""
        return f"CASE WHEN {self._schema} = 'BIGINT' THEN {self._digits}::bigint END"

    @property
    def number(self) -> str:
        """A JSON number or plain decimal string as a double. Defaults to 0.0."""
        is_exact = f"startswith({self._schema}, 'DECIMAL') OR {self._schema} = 'BIGINT'"
        return f"""CASE WHEN {is_exact} THEN {self._digits}::double
            WHEN {self._schema} = 'DOUBLE' OR {self.variant}::string RLIKE r'{_PLAIN_DECIMAL}'
            THEN {self.variant}::double WHEN {self.is_unset} THEN 0D END"""

    @property
    def timestamp(self) -> str:
        """A valid ISO date with an optional time. Stricter than Spark's cast; has no default."""
        text = f"regexp_extract({self.variant}::string, r'{_ISO_TIMESTAMP}', 0)"
        return f"try_cast({text} AS timestamp_ntz)"

    @property
    def id_list(self) -> str:
        """An array of integers in their original order. Defaults to an empty array."""
        has_nulls = f"contains({self.variant}::string, 'null')"
        return f"""CASE WHEN {self._schema} = 'ARRAY<BIGINT>' AND NOT {has_nulls}
            THEN {self.variant}::array<bigint> WHEN {self.is_unset} THEN array() END"""

    @property
    def pair_id(self) -> str:
        """The id of a foreign key encoded as ``[id, "label"]`` or ``[id]``. Defaults to 0."""
        first, second, third = map(self._element, range(3))
        return f"""CASE WHEN {first._schema} = 'BIGINT'
                AND coalesce({second._schema}, 'STRING') = 'STRING' AND {third.variant} IS NULL
            THEN {first._digits}::bigint WHEN {self.is_unset} THEN 0L END"""

    @property
    def names_record(self) -> str:
        """Whether a foreign key is set. Distinguishes ``[0]`` from an unset key's default id."""
        return f"{self._element(0).variant} IS NOT NULL"

    @property
    def pair_label(self) -> str:
        """The label of a foreign key, or ``''``. Use :attr:`pair_id` to validate the pair."""
        return f"coalesce(try_variant_get({self.variant}, '$[1]', 'string'), '')"

    @property
    def _schema(self) -> str:
        return f"schema_of_variant({self.variant})"

    @property
    def _digits(self) -> str:
        """An integer or decimal as exact text, which Spark casts faster than the variant."""
        return f"to_json({self.variant})"

    def _element(self, index: int) -> JsonValue:
        """Get an element via a typed array, since unmatched variant paths are much slower."""
        return JsonValue(
            f"get(try_variant_get({self.variant}, '$', 'array<variant>'), {index})"
        )
