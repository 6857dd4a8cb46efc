"""Connected components, index lookups, and index runs whose elements or arguments changed."""

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from veilgraph.functions.visibility import label_allowed
from veilgraph.operators.components import connected_components
from veilgraph.operators.ids import parse_key
from veilgraph.operators.pregel import RoundKeeper


@pytest.mark.parametrize("one_task_edges", [1_000_000, 0])
def test_components_of_chains_stars_and_loops(spark, one_task_edges):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, (9, 9), (3, 139), (3, 139), (None, 4)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges, one_task_edges).collect()}
    assert found == {**{i: 3 for i in range(100, 141)}, **{i: 7 for i in range(200, 260)}}


def test_line_breaks_are_not_part_of_labels_and_keys(spark):
    labels = spark.createDataFrame([("vis1",), ("vis1\n",), ("vis1&vis22\n",)], "v string")
    assert [r[0] for r in labels.select(label_allowed("v", ["vis1", "vis22"])).collect()] == [True, False, False]
    with pytest.raises(Exception, match="not a decimal integer"):
        spark.createDataFrame([("12\n",)], "k string").select(parse_key("k")).collect()


def test_loop_state_keeps_a_plan_of_one_size(spark):
    keeper, state, sizes = RoundKeeper(spark), spark.range(20).select("id", F.lit(0).alias("n")), []
    for _ in range(4):
        state, _ = keeper.keep(state.join(state.groupBy("id").agg(F.max("n").alias("m")), "id").select("id", F.expr("m + 1 AS n")), F.lit(True))
        sizes.append(len(state._jdf.queryExecution().optimizedPlan().collectLeaves().toString()))
    assert max(sizes) - min(sizes) < 40 and state.agg(F.min("n")).first()[0] == 4
