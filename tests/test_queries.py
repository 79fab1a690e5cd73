"""Tests that each built-in query matches its reference SQL statement, where one exists."""

import pytest

from tests.comparison import assert_matches_sql
from yardledger.plans import sql
from yardledger.plans.catalog import all_queries


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_sql_on_dirty_data(spark, rough_tables, name):
    assert_matches_sql(
        all_queries()[name](spark, rough_tables), rough_tables, sql.load_statement(name)
    )


@pytest.mark.parametrize(
    "name", ["sync_orders", "sync_inventory", "mark_pickings_done"]
)
def test_main_jobs_match_sql_on_large_tables(spark, large_tables, name):
    assert_matches_sql(
        all_queries()[name](spark, large_tables), large_tables, sql.load_statement(name)
    )


def test_streamed_arrivals_get_unique_contiguous_ids_in_any_order(spark, rough_tables):
    arrivals_df = all_queries()["stream_truck_arrivals"](spark, rough_tables)
    reference_sql = sql.with_decoded_inputs(
        f"SELECT {', '.join(arrivals_df.drop('id').columns)} FROM arrivals"
    )
    assert_matches_sql(arrivals_df.drop("id"), rough_tables, reference_sql)
    assert sorted(row.id for row in arrivals_df.collect()) == list(
        range(1, arrivals_df.count() + 1)
    )
