"""What the plans of queries move between tasks."""

import contextlib
import io
import re

import pytest

from veilgraph.operators import frequent_keys, pregel
from veilgraph.plans import analytics, reads, reports, store_jobs

import helpers


def version_columns(df) -> str:
    """The columns of stored versions that go through the shuffle in which the current one is picked."""
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain("formatted")
    return " ".join(line for line in printed.getvalue().splitlines() if line.startswith("Functions") and "partial_max_by" in line)


@pytest.mark.parametrize("name", ["map_edges", "map_vertices", "triplets", "filter_vertices", "filter_by_property", "graph_counts", "mixed_kind_vertices"])
def test_no_property_list_or_map_is_shuffled(spark, name):
    shuffled = version_columns(getattr(analytics, name)(spark, helpers.data_dir("sf0.001")))
    assert shuffled and "props" not in shuffled and "properties" not in shuffled


def test_routes_read_one_weight_instead_of_all_properties(spark):
    shuffled = version_columns(analytics.route_graph(spark, helpers.data_dir("sf0.001")).edges)
    assert shuffled and "props" not in shuffled and "properties" not in shuffled


def test_the_check_sees_property_maps_where_they_are_needed(spark):
    shuffled = version_columns(analytics.set_edge_property(spark, helpers.data_dir("sf0.001")))
    assert "props" in shuffled


def printed_plan(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


@pytest.mark.parametrize("name", ["scan_edges", "visible_to_user"])
def test_whole_elements_are_not_sorted_before_the_shuffle(spark, name):
    plan = printed_plan(getattr(reads, name)(spark, helpers.data_dir("sf0.001")))
    assert plan.count("Exchange ") == 1
    assert "Sort" not in plan.split("Exchange ")[1]


def test_problems_are_found_without_shuffling_properties(spark):
    shuffled = version_columns(reports.element_problems(spark, helpers.data_dir("sf0.001")))
    assert "from_key" in shuffled and "properties" not in shuffled


def test_relabelled_elements_are_listed_without_shuffling_properties(spark):
    shuffled = version_columns(store_jobs.relabel_visibility_job(spark, helpers.data_dir("sf0.001")))
    assert "changed" in shuffled and not re.search(r"max_by\(_?properties#", shuffled)


def test_only_frequent_keys_repeat_the_table_of_a_join(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "FREQUENT_ROWS", 10)
    rows = spark.range(100).selectExpr("id AS n", "if(id < 50, 0, id) AS key")
    joined = frequent_keys.join_small(rows, spark.range(200).selectExpr("id AS key", "-id AS value"), "key", most=0, salts=4)
    assert sorted(map(tuple, joined.select("n", "key", "value").collect())) == [(n, n * (n >= 50), -n * (n >= 50)) for n in range(100)]


def test_runs_over_the_same_edges_lay_them_out_once(spark, monkeypatch):
    made, index = [], pregel.EdgeIndex
    for module in (pregel, analytics):
        monkeypatch.setattr(module, "EdgeIndex", lambda *args, **options: made.append(index(*args, **options)) or made[-1], raising=False)
    analytics.pregel_either_end(spark, helpers.data_dir("sf0.001"), rounds=1)
    assert len(made) == 1
