"""Tests for ERP record decoding. The malformed records are synthetic."""

import json
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import as_text, make_df, order
from yardledger.models import ORDER_LINES, ORDERS, QUANTS
from yardledger.schemas import EXTRACT_DDL
from yardledger.sync.records import decode


def decoded(spark, model, records, *columns):
    extract_df = make_df(spark, EXTRACT_DDL, enumerate(map(as_text, records)))
    rows = decode(extract_df, model).orderBy("seq").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_decodes(spark, model, key, cases, *columns):
    records = [order(1) | {key: value} for value, _ in cases]
    assert decoded(spark, model, records, *columns) == [
        expected for _, expected in cases
    ]


def test_records_must_be_json_objects_with_integer_id(spark):
    lines = [
        None,
        "",
        "[]",
        "7",
        '{"id":1',
        "{'id':1}",
        '{"id":"1"}',
        '{"id":1.0}',
        '{"id":true}',
    ]
    lines += [
        '{"ID":1}',
        '{"x":{"id":1}}',
        '{"id":99999999999999999999}',
        '{"id":1,"x":NaN}',
    ]
    results = decoded(spark, ORDERS, lines, "source_id", "fault", "bad_field")
    assert set(results) == {(None, "unreadable", None)}


def test_decodes_text_fields(spark):
    unset = [(value, "") for value in (None, False, 0, 0.0, -0.0, "", [], {})]
    strings = [(value, value) for value in ("false", "0", " ", "[]", "ก๊าซ 😀\n")]
    coerced = [
        (True, "true"),
        (42, "42"),
        (12.0, "12.0"),
        ({"z": 1, "a": [2]}, '{"z":1,"a":[2]}'),
    ]
    assert_decodes(spark, ORDERS, "name", unset + strings + coerced, "name")


def test_decodes_numeric_fields(spark):
    valid = [(-3, -3.0), ("2.5", 2.5), (1e30, 1e30), (False, 0.0), ("", 0.0), ({}, 0.0)]
    invalid = ["abc", "1,250.00", "NaN", "1e3", " 2", "2\n", "2d", "๒", True, [1]]
    assert_decodes(
        spark, ORDERS, "amount_tax", valid + [(v, None) for v in invalid], "amount_tax"
    )


def test_numbers_of_any_length_decode_to_nearest_double(spark):
    texts = [
        "100",
        "100.0",
        "0.1",
        "1e-7",
        "1e999",
        str(2**53 + 1),
        str(-(2**63)),
        "9" * 38,
    ]
    texts += [
        "9" * 39,
        "0." + "0" * 37 + "1",
        "-1234567890123456789.0123456789012345678",
    ]
    records = [f'{{"id":1,"amount_tax":{text}}}' for text in texts]
    assert decoded(spark, ORDERS, records, "amount_tax") == list(map(float, texts))


def test_decodes_date_fields(spark):
    valid = [
        ("2024-03-01", datetime(2024, 3, 1)),
        ("2024-02-29T08:30:00", datetime(2024, 2, 29, 8, 30)),
        ("2024-03-10 02:30:00.25", datetime(2024, 3, 10, 2, 30, 0, 250_000)),
    ]
    invalid = [
        False,
        20240301,
        "2024",
        "2024-3-1",
        "2023-02-29",
        "0000-01-01",
        "2024-03-01\n",
    ]
    invalid += ["2024-03-01 24:00:00", "2024-03-01 08:30", "2024-03-01T08:30:00Z"]
    assert_decodes(
        spark, ORDERS, "date_order", valid + [(v, None) for v in invalid], "date_order"
    )


def test_decodes_id_name_pairs(spark):
    valid = [
        ([7, "Acme"], (7, "Acme")),
        ([7], (7, "")),
        (False, (0, "")),
        ([], (0, "")),
    ]
    assert_decodes(spark, ORDERS, "partner_id", valid, "partner_id", "partner_name")
    invalid = [
        "[7]",
        7,
        ["7", "Acme"],
        [7.0],
        [7, 8],
        [7, None],
        [7, "Acme", None],
        {"0": 7},
    ]
    assert_decodes(
        spark, ORDERS, "partner_id", [(v, "partner_id") for v in invalid], "bad_field"
    )


def test_keeps_first_picking_id_rather_than_lowest(spark):
    valid = [([9, 4], (9, None)), ([], (0, None)), (False, (0, None))]
    invalid = [
        (value, (0, "bad_value")) for value in (9, "[9]", [9, "4"], [9, None], [[9]])
    ]
    assert_decodes(spark, ORDERS, "picking_ids", valid + invalid, "picking_id", "fault")


def test_splits_product_label_into_code_and_name(spark):
    labels = {
        "[A1] Gas": ("A1", "Gas"),
        "[ A1 ]  Gas\x1f　": ("A1", "Gas"),
        " [A1] Gas ": ("", " [A1] Gas "),
        "[A1 Gas": ("", "[A1 Gas"),
        "[] Gas": ("", "Gas"),
        "[A1]": ("A1", ""),
        "[A][B] x\ny\n": ("A", "[B] x\ny"),
        "[😀] ​ก๊าซ": ("😀", "​ก๊าซ"),
    }
    cases = [([1, label], parts) for label, parts in labels.items()]
    assert_decodes(spark, QUANTS, "product_id", cases, "product_code", "product_name")


def test_length_limits_count_characters_after_label_split(spark):
    labels = [f"[{'c' * 100}]   {'😀' * 255} ", f"[{'c' * 101}] n", "n" * 256]
    records = [{"id": 1, "product_id": [1, label]} for label in labels]
    assert decoded(spark, QUANTS, records, "fault") == [None, "too_long", "too_long"]


def test_bad_value_takes_precedence_over_too_long_and_first_invalid_field_is_reported(
    spark,
):
    record = order(1, state="s" * 51, name="n" * 101, partner_id="x", amount_total="y")
    result = decoded(spark, ORDERS, [record], "fault", "bad_field", "long_field")
    assert result == [("bad_value", "amount_total", "name")]


def plain_python_line(record):
    """Decode an order line to (product id, code, name, quantity), or None if a field is invalid."""
    product = record["product_id"] or [0]
    qty = record["product_uom_qty"] or 0
    if type(product) is not list or list(map(type, product)) not in ([int], [int, str]):
        return None
    is_decimal = type(qty) is str and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", qty
    )
    if type(qty) not in (int, float) and not is_decimal:
        return None
    label = "".join(product[1:])
    label_match = re.fullmatch(r"\[(.*?)\](.*)", label, re.DOTALL)
    code, name = map(str.strip, label_match.groups()) if label_match else ("", label)
    return product[0], code, name, float(qty)


integers = st.integers(-(2**63), 2**63 - 1)
texts = st.text('[] \t \x1c"\\aก😀0.1-', max_size=8)
scalars = st.none() | st.booleans() | integers | texts | st.floats(-1e300, 1e300)
values = (
    scalars
    | st.lists(scalars, max_size=3)
    | st.dictionaries(texts, scalars, max_size=1)
)
pairs = st.tuples(integers, texts | texts.map("[{}".format)).map(list)
lines = st.fixed_dictionaries(
    {"id": integers, "product_id": pairs | values, "product_uom_qty": values}
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(lines, min_size=60, max_size=120))
def test_order_line_decoding_matches_python_reference(spark, records):
    raw = [json.dumps(record, ensure_ascii=record["id"] % 2 == 0) for record in records]
    columns = ("fault", "product_id", "product_code", "product_name", "qty")
    actual = [
        None if row[0] else row[1:]
        for row in decoded(spark, ORDER_LINES, raw, *columns)
    ]
    assert actual == list(map(plain_python_line, records))
