"""Drop the rows of a table that a duplicate search did not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilgraph.session import stored

BROADCAST_ROWS = 1_000_000  # rows of two longs


def keep_one_of_each(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, unchanged.

    ``judged`` has ``doc_id``, ``text_hash`` (XXH64 of the text) and ``kept``. An id
    alone doesn't name a row, so a text is never dropped because another one shares
    its id. Of rows that repeat an id and its text, one stays. Texts that are
    kept stay where they are if few rows are dropped.
    """
    row = F.struct("doc_id", "text_hash")
    fate = judged.groupBy("doc_id", "text_hash").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    fate = stored(fate.filter("NOT kept OR rows > 1").select(row.alias("_row"), F.col("kept").alias("_kept")), "fate")
    known = F.broadcast(fate) if fate.count() <= BROADCAST_ROWS else fate
    same = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")) == F.col("_row")
    rest = docs.join(known.select("_row"), same, "left_anti")
    repeated = docs.join(known.filter("_kept").select("_row"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.unionByName(repeated)
