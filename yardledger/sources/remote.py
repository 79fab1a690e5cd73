"""Read any model directly from the live ERP using parallel, paginated requests."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from yardledger.models import ORDER_LINES, ORDERS, QUANTS, Model
from yardledger.runtime import create_small_dataframe
from yardledger.schemas import EXTRACT_DDL
from yardledger.transport import Connection, Transport

# Filter conditions such as ("state", "!=", "cancel"), combined with AND and evaluated by the ERP.
Domain = Sequence[Any]

# Maps (model, domain, max readers, limit) to each reader's inclusive upper id bound, ascending.
# A trailing None leaves the last reader's range unbounded.
IdBounds = Callable[[str, Domain, int, int], Sequence[int | None]]

# The default sync filters, expressed as ERP domains.
DEFAULT_DOMAINS = {
    ORDERS: [("state", "!=", "cancel")],
    ORDER_LINES: [("order_id.state", "!=", "cancel")],
    QUANTS: [("location_id.usage", "=", "internal")],
}

_PAGE_SCHEMA = pa.schema({"seq": pa.int64(), "raw": pa.utf8()})
_ID_RANGE_DDL = "reader int, after bigint, last bigint"
_ID_RANGE_SCHEMA = pa.schema(
    {"reader": pa.int32(), "after": pa.int64(), "last": pa.int64()}
)


@dataclass(frozen=True)
class RemoteErp:
    """A live ERP source that returns the extract schema, so any sync job can read from it.

    Attributes:
        readers: The maximum number of concurrent read tasks per model.
        page_size: The maximum number of records per call, which bounds a task's memory use.
        id_bounds: Computes the readers' id ranges. If unset, a single task queries the ERP for them.
    """

    spark: SparkSession
    transport: Transport
    readers: int = 8
    page_size: int = 2000
    id_bounds: IdBounds | None = None

    def extract(self, model: Model, domain: Domain = ()) -> DataFrame:
        """Fetch the records matching ``domain``, with the fields used by the sync jobs."""
        return self.search_read(
            model.name, domain, [field.key for field in model.fields]
        )

    def by_id(self, model: Model, ids_df: DataFrame) -> DataFrame:
        """Like :meth:`extract`, but for a single column of distinct ids. Unknown ids are skipped.

        Ids are range-partitioned and sorted so that each call reads one range of the ERP's table.
        """
        transport = self.transport
        page_size = self.page_size
        model_name = model.name
        fields = ["id", *(field.key for field in model.fields)]

        def fetch_by_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            conn = None
            record_ids = (
                record_id for batch in batches for record_id in batch["id"].to_pylist()
            )
            for page_ids in batched(record_ids, page_size):
                conn = conn or transport.login()
                yield _to_record_batch(
                    conn(
                        model_name,
                        "search_read",
                        [("id", "in", page_ids)],
                        fields=fields,
                    )
                )

        partitioned_df = (
            ids_df.toDF("id")
            .repartitionByRange(self.readers, "id")
            .sortWithinPartitions("id")
        )
        return partitioned_df.mapInArrow(fetch_by_ids, EXTRACT_DDL)

    def describe(self, model: str) -> DataFrame:
        """Return the name, type and label of each field that the ERP defines for a model."""
        field_metadata = self.transport.login()(
            model, "fields_get", attributes=["type", "string"]
        )
        rows = [
            {
                "field": name,
                "type": attributes["type"],
                "label": attributes.get("string", ""),
            }
            for name, attributes in sorted(field_metadata.items())
        ]
        return create_small_dataframe(
            self.spark, rows, "field string, type string, label string"
        )

    def search_read(
        self,
        model: str,
        domain: Domain = (),
        fields: Sequence[str] = (),
        limit: int = 0,
    ) -> DataFrame:
        """Fetch the matching records as ``seq`` (record id) and ``raw`` (JSON string).

        ``domain`` and ``fields`` are pushed down to the ERP; empty ``fields`` selects all fields.
        ``limit`` keeps the lowest ids, and 0 means no limit. A failed login or call fails the read.
        """
        transport = self.transport
        max_readers = self.readers
        page_size = self.page_size
        selected_fields = list(dict.fromkeys(["id", *fields])) if fields else []

        def plan_id_ranges(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            conn = transport.login()
            count = conn(model, "search_count", list(domain))
            count = min(count, limit) if limit else count
            id_ranges = _split_id_ranges(
                conn, model, domain, count, min(max_readers, -(-count // page_size))
            )
            yield pa.RecordBatch.from_pylist(list(id_ranges), _ID_RANGE_SCHEMA)

        def fetch_id_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for id_range in (row for batch in batches for row in batch.to_pylist()):
                range_domain = _add_id_bounds(
                    domain, id_range["after"], id_range["last"]
                )
                yield from _fetch_pages(
                    transport.login(), model, range_domain, selected_fields, page_size
                )

        if self.id_bounds:
            upper_bounds = self.id_bounds(model, domain, max_readers, limit)
            id_ranges = [
                {"reader": reader_id, "after": after_id, "last": last_id}
                for reader_id, (after_id, last_id) in enumerate(
                    pairwise([None, *upper_bounds])
                )
            ]
            ranges_df = create_small_dataframe(self.spark, id_ranges, _ID_RANGE_DDL)
        else:
            ranges_df = self.spark.range(1, numPartitions=1).mapInArrow(
                plan_id_ranges, _ID_RANGE_DDL
            )
        return ranges_df.repartitionById(max_readers, "reader").mapInArrow(
            fetch_id_ranges, EXTRACT_DDL
        )


def _split_id_ranges(
    conn: Connection, model: str, domain: Domain, count: int, num_readers: int
) -> Iterator[dict[str, int | None]]:
    """Query the ERP to split the first ``count`` matching records evenly into id ranges."""
    after_id = None
    for reader_id in range(num_readers):
        size = (count + reader_id) // num_readers
        remaining_domain = _add_id_bounds(domain, after_id)
        boundary_ids = conn(
            model, "search", remaining_domain, offset=size - 1, limit=1, order="id"
        )
        yield {
            "reader": reader_id,
            "after": after_id,
            "last": boundary_ids[0] if boundary_ids else None,
        }
        if not boundary_ids:
            # Records were deleted since they were counted.
            return
        after_id = boundary_ids[0]


def _add_id_bounds(
    domain: Domain, after_id: int | None, last_id: int | None = None
) -> list:
    bounds = (("id", ">", after_id), ("id", "<=", last_id))
    return [*domain, *(bound for bound in bounds if bound[2] is not None)]


def _fetch_pages(
    conn: Connection, model: str, domain: list, fields: list[str], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Fetch with keyset pagination on id; offsets could skip or repeat rows under concurrent edits."""
    page_domain = domain
    while page := conn(
        model, "search_read", page_domain, fields=fields, limit=page_size, order="id"
    ):
        yield _to_record_batch(page)
        page_domain = _add_id_bounds(domain, page[-1]["id"])


def _to_record_batch(records: list[dict]) -> pa.RecordBatch:
    encode = json.JSONEncoder(default=str, check_circular=False).encode
    columns = {
        "seq": [record["id"] for record in records],
        "raw": list(map(encode, records)),
    }
    return pa.RecordBatch.from_pydict(columns, _PAGE_SCHEMA)
