"""Builders for small test inputs. All names, tags and malformed texts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yardledger import schemas
from yardledger.models import MODELS, Model
from yardledger.plans.inputs import Inputs
from yardledger.runtime import create_small_dataframe
from yardledger.schemas import TableSpec

START = datetime(2024, 3, 1)

_EXTRACT = TableSpec("extract", schemas.EXTRACT_DDL)
_ARROW_TYPES_AND_DEFAULTS = {
    "bigint": (pa.int64(), 0),
    "double": (pa.float64(), 0.0),
    "string": (pa.string(), ""),
    "timestamp_ntz": (pa.timestamp("us"), START),
}
LANDING_TABLES = (
    *MODELS,
    schemas.SALE_ORDER,
    schemas.SALE_ORDER_LINE,
    schemas.INVENTORY_STOCK,
    schemas.PICKINGS,
    schemas.ARRIVAL_REQUESTS,
    schemas.NOTICE_REQUESTS,
    schemas.STATION_LOGS,
)


def time_at(**offset: float) -> datetime:
    """Return :data:`START` plus the given offset."""
    return START + timedelta(**offset)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    names = [column_def.split()[0] for column_def in ddl.split(",")]
    return create_small_dataframe(
        spark, [dict(zip(names, row, strict=True)) for row in rows], ddl
    )


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, NULLs first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def as_text(document: Mapping | str | None) -> str | None:
    return json.dumps(document) if isinstance(document, Mapping) else document


def order(id: int, **fields) -> dict:
    """Build a valid, active order record."""
    return {
        "id": id,
        "name": f"SO{id}",
        "state": "sale",
        "date_order": "2024-03-01",
    } | fields


def make_arrival_body(order_id="SO1", rfid_tag="T1", gas_type="LPG", **fields) -> dict:
    """Build a valid arrival request body."""
    return {"order_id": order_id, "rfid_tag": rfid_tag, "gas_type": gas_type} | fields


class LandingFolder(Inputs):
    """A writable landing directory for tests. Each write appends a new Parquet file."""

    @classmethod
    def empty(cls, spark: SparkSession, folder: Path) -> LandingFolder:
        landing = cls(spark, str(folder))
        for source in LANDING_TABLES:
            landing.land(source, [])
        return landing

    def land(self, source: TableSpec | Model, rows: Iterable[Mapping]) -> None:
        """Append rows to a landing table, filling missing columns with defaults."""
        spec = _EXTRACT if isinstance(source, Model) else source
        column_specs = {
            name: _ARROW_TYPES_AND_DEFAULTS[spec.types[name]] for name in spec.columns
        }
        defaults = {name: default for name, (_, default) in column_specs.items()}
        schema = pa.schema(
            {name: arrow_type for name, (arrow_type, _) in column_specs.items()}
        )
        self.land_table(
            source, pa.Table.from_pylist([defaults | row for row in rows], schema)
        )

    def land_table(self, source: TableSpec | Model, table: pa.Table) -> None:
        table_dir = Path(self.path(source))
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(table, table_dir / f"_{file_name}")
        (table_dir / f"_{file_name}").rename(table_dir / file_name)

    def land_records(self, model: Model, *records: Mapping | str | None) -> None:
        """Append ERP records or raw strings, continuing the existing sequence numbers."""
        numbered = enumerate(records, self._next_number(model))
        self.land(
            model, [{"seq": seq, "raw": as_text(record)} for seq, record in numbered]
        )

    def land_requests(
        self, spec: TableSpec, *requests: tuple[datetime, Mapping | str | None]
    ) -> None:
        rows = [
            {"event_id": event_id, "received_at": received_at, "body": as_text(body)}
            for event_id, (received_at, body) in enumerate(
                requests, self._next_number(spec)
            )
        ]
        self.land(spec, rows)

    def land_station_rows(self, *rows: tuple[int, datetime, str | None, str]) -> None:
        columns = schemas.STATION_LOGS.columns
        self.land(
            schemas.STATION_LOGS, [dict(zip(columns, row, strict=True)) for row in rows]
        )

    def _next_number(self, source: TableSpec | Model) -> int:
        return len(pq.read_table(self.path(source))) + 1
