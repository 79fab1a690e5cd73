"""Tests for loading JSON Lines files. The malformed lines are synthetic."""

import os

from tests.builders import sorted_rows
from yardledger.models import ORDERS, QUANTS
from yardledger.sources.extract_files import RAW_LINES_QUARANTINE, ExtractFiles


def test_files_are_loaded_once_in_landing_order(warehouse, tmp_path):
    def write_extract_file(model, filename, age_seconds, *lines):
        path = tmp_path / "lines" / model.name / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines), encoding="utf-8")
        os.utime(path, (path.stat().st_mtime - age_seconds,) * 2)

    def load_files():
        files.load(str(tmp_path / "lines"), [ORDERS, QUANTS])

    files = ExtractFiles(warehouse)
    older_lines = [
        '{"id":1,"write_date":false}',
        '{"id":2,"cut',
        "",
        '{"id":1,"write_date":"false"}',
    ]
    write_extract_file(ORDERS, "z.jsonl", 60, *older_lines)
    write_extract_file(ORDERS, "a.jsonl", 30, '{"id":3,"name":"ก"}')
    write_extract_file(QUANTS, "q.jsonl", 10, '{"id":9}', '{"id":9}')
    load_files()
    write_extract_file(ORDERS, "restored.jsonl", 90 * 86_400, '{"id":4}')
    load_files()
    load_files()

    raw_lines = [raw for _, raw in sorted_rows(files.extract(ORDERS))]
    assert raw_lines == [*older_lines, '{"id":3,"name":"ก"}', '{"id":4}']
    assert sorted_rows(files.records(), "seq", "source_id", "write_date") == [
        (1, 1, ""),
        (4, 1, "false"),
        (5, 3, ""),
        (6, 9, ""),
        (7, 9, ""),
        (8, 4, ""),
    ]
    assert sorted_rows(
        warehouse.read(RAW_LINES_QUARANTINE), "source_table", "seq", "reason", "raw"
    ) == [
        ("sale.order", 2, "unreadable", '{"id":2,"cut'),
        ("sale.order", 3, "unreadable", ""),
    ]
