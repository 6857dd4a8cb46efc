"""Archiving elements out of use, against plain Python over the same rows."""

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from veilgraph.plans import archive

CUTOFF = "2026-10-01T00:00:00Z"


def plain_stale(vertices, edges, cutoff):
    """Both are dicts by row key, of the time of writing and, for edges, the two ends."""
    in_use = {end for time, *ends in edges.values() if time >= cutoff for end in ends}
    stale = {k for k, (time,) in vertices.items() if time < cutoff and k not in in_use}
    return {("vertex", k) for k in stale} | {("edge", k) for k, (_, a, b) in edges.items() if a in stale or b in stale}


def test_stale_elements_of_made_up_rows(spark):
    vertices = {"a": (1,), "b": (1,), "c": (1,), "d": (5,), "e": (9,), "alone": (4,)}
    edges = {"ab": (2, "a", "b"), "bb": (3, "b", "b"), "cd": (5, "c", "d"), "ac": (4, "c", "a"), "gone": (1, "x", "y"), "old": (1, "c", "e"), "xa": (2, "x", "a")}
    time = F.timestamp_seconds("t").alias("written_at")
    v = spark.createDataFrame([(k, *r) for k, r in vertices.items()], "row_key string, t long").select("row_key", time)
    e = spark.createDataFrame([(k, *r) for k, r in edges.items()], "row_key string, t long, from_key string, to_key string")
    found = archive.stale_elements(v, e.select("row_key", time, "from_key", "to_key"), "1970-01-01T00:00:05Z").collect()
    assert len(found) == len({(r.kind, r.row_key) for r in found})
    assert {(r.kind, r.row_key) for r in found} == plain_stale(vertices, edges, 5)
    assert {r.row_key for r in found} == {"a", "b", "alone", "ab", "bb", "ac", "xa"}


def test_only_keys_ends_and_times_are_kept_aside(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(archive, "stored", lambda df, name: kept.append(df.columns) or df)
    archive.archive_stale_job(spark, data_dir("sf0.001"))
    assert kept and not any("properties" in columns for columns in kept)
