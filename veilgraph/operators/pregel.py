"""Message passing over a graph: an edge layout for repeated rounds, and Pregel.

Iterative graph algorithms join the vertices that send in a round (the
*frontier*) with their out-edges, combine the messages per target and update
the vertex state. Re-shuffling the edge table every round would dominate the
cost, so :class:`EdgeIndex` lays the edges out once:

- edges are written once as a table bucketed by ``(source, bucket)`` and
  sorted within buckets, in the session's shared checkpoint folder; Spark
  reads a bucketed table with its hash partitioning, so every round joins the
  edges in place and only the frontier is shuffled to them;
- a vertex with many out-edges (a hub) has its edges spread over several
  buckets, so no task holds a hub's whole fan-out;
- a per-vertex bucket count (``fanout``) is partitioned like the vertex state,
  so each round expands the frontier to its buckets without a shuffle and only
  the (small) expanded frontier moves to the edges.

Messages are combined per target with an ordinary aggregate, which Spark
combines map-side before the shuffle. The vertex state is kept hash-partitioned
by id with the same partition count, so joining combined messages into the
state needs no further shuffle. After every job the state is written as a table
bucketed by id in the shared checkpoint folder, and the table before it is
dropped. So the plan of every round has the same size, and the state survives
lost executors. (``DataFrame.checkpoint`` would cut the plan too, but it forgets
the partitioning, so every later round would re-shuffle.)
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilgraph.graph import Graph
from veilgraph.session import checkpoint_dir, stored, work_dir


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucketed_table(df: DataFrame, columns: Sequence[str], buckets: int, sort: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a table bucketed by ``columns`` in the shared checkpoint
    folder and read it back; the result is hash-partitioned by those columns.

    The table lives in the session catalog under a fresh name, with its files
    in a fresh folder of its own.
    """
    spark = df.sparkSession
    path = work_dir(spark, "table")
    name = "vg_" + path.rsplit("-", 1)[-1]
    writer = df.write.bucketBy(buckets, *columns)
    if sort:
        writer = writer.sortBy(*sort)
    writer.option("path", path).saveAsTable(name)
    table = spark.table(name)
    _written[id(table)] = (table, name, path)
    return table


_written: dict[int, tuple[DataFrame, str, str]] = {}


def drop_table(table: DataFrame) -> None:
    """Drop a table that :func:`bucketed_table` made in this run, with its files."""
    _, name, path = _written.pop(id(table))
    spark = table.sparkSession
    spark.sql(f"DROP TABLE {name}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class RoundKeeper:
    """Writes the state of a loop after every job, so that its plan never grows.

    A loop runs ``rounds_per_job`` rounds lazily per job; rounds after convergence
    change nothing, so unrolling never alters a result. Each :meth:`keep` writes the
    state as a table bucketed by its key, drops the table before it, and counts the
    rows still active.
    """

    def __init__(self, spark, rounds_per_job: int = 1):
        checkpoint_dir(spark)
        self.rounds_per_job = max(1, rounds_per_job)
        self._last: DataFrame | None = None

    def keep(self, df: DataFrame, active: Column, key: str = "id", buckets: int | None = None) -> tuple[DataFrame, int]:
        kept = bucketed_table(df, [key], buckets or shuffle_partitions(df))
        remaining = kept.where(active).count()
        if self._last is not None:
            drop_table(self._last)
        self._last = kept
        return kept, remaining


class EdgeIndex:
    """Edges laid out for repeated frontier joins (see the module docstring).

    ``source`` and ``target`` name the edge columns messages travel from and to
    (``src``/``dst`` along edge direction, swapped to travel backwards).
    ``columns`` are carried to the message builder. ``bucket_edges`` is the
    largest number of one vertex's edges kept together; by default it is the
    average number of edges per partition, so a hub is spread over as many
    buckets as it would fill partitions. With ``both_ends``, edges can also be joined
    to the state of their targets, spread over buckets in the same way.
    """

    def __init__(
        self,
        edges: DataFrame,
        source: str = "src",
        target: str = "dst",
        columns: Sequence[str] = (),
        partitions: int | None = None,
        bucket_edges: int | None = None,
        both_ends: bool = False,
    ):
        checkpoint_dir(edges.sparkSession)
        self.partitions = n = partitions or shuffle_partitions(edges)
        self.columns = list(columns)
        narrow = stored(
            edges.select(F.col(source).alias("__from"), F.col(target).alias("__to"), *[F.col(c) for c in columns]), "edges"
        )
        per_bucket = bucket_edges or max(1, math.ceil(narrow.count() / n))
        edge_hash = F.xxhash64(*narrow.columns)
        self.fanout = self._fanout(narrow, "__from", per_bucket)
        laid = narrow.join(self.fanout.select("__from", "__k"), "__from").withColumn("__bucket", F.pmod(edge_hash, "__k").cast("int")).drop("__k")
        if both_ends:
            self.fanin = self._fanout(narrow, "__to", per_bucket)
            laid = laid.join(self.fanin.select("__to", "__k"), "__to").withColumn("__to_bucket", F.pmod(edge_hash, "__k").cast("int")).drop("__k")
        self.edges = bucketed_table(laid.repartition(n, "__from", "__bucket"), ["__from", "__bucket"], n, ["__from", "__bucket"])

    def _fanout(self, edges: DataFrame, end: str, per_bucket: int) -> DataFrame:
        """For each vertex at this end of an edge, its number of edges and of buckets."""
        degree = edges.groupBy(end).agg(F.count(F.lit(1)).alias("__degree"))
        buckets = F.greatest(F.lit(1), F.ceil(F.col("__degree") / F.lit(per_bucket))).cast("int")
        return bucketed_table(degree.select(end, "__degree", buckets.alias("__k")), [end], self.partitions)

    def degrees(self) -> DataFrame:
        """``id, degree``: edges leaving each vertex along the index direction."""
        return self.fanout.select(F.col("__from").alias("id"), F.col("__degree").alias("degree"))

    def send(self, senders: DataFrame, message: Callable[[DataFrame], Sequence[Column]]) -> DataFrame:
        """Join senders (``id`` + payload) to their edges and build messages.

        ``message`` receives the joined frame (sender payload, ``__to`` and the
        carried edge columns) and returns the message columns. The result has
        ``id`` (the target) plus those columns, ready to be combined.
        """
        joined = self.leaving(senders)
        return joined.select(F.col("__to").alias("id"), *message(joined))

    def leaving(self, senders: DataFrame) -> DataFrame:
        """The edges that leave ``senders``, with the senders' payload.

        The edges are read in place: a hash join on the bucket columns shuffles
        only the senders, repeated once for each of their buckets, and sorts nothing.
        """
        expanded = _spread(senders, self.fanout, "__from", "__bucket")
        return expanded.hint("shuffle_hash").join(self.edges, ["__from", "__bucket"])

    def triplets(self, state: DataFrame, active: str) -> DataFrame:
        """Edges with the ``state`` of both ends, where the ends that ``active`` asks
        for (see :func:`pregel`) are active. Needs an index made with ``both_ends``."""
        sources = state.where("active") if active in ("out", "both") else state
        targets = state.where("active") if active in ("in", "both") else state
        sources = sources.select("id", F.col("state").alias("src_state"), F.col("active").alias("__src_active"))
        targets = targets.select("id", F.col("state").alias("dst_state"), F.col("active").alias("__dst_active"))
        joined = self.leaving(sources).join(
            _spread(targets, self.fanin, "__to", "__to_bucket").hint("shuffle_hash"), ["__to", "__to_bucket"]
        )
        return joined.where("__src_active OR __dst_active")


def _spread(rows: DataFrame, fanout: DataFrame, end: str, bucket: str) -> DataFrame:
    """Repeat each vertex (``id`` + payload) once for every bucket that holds edges of it."""
    return rows.hint("shuffle_hash").join(fanout.select(end, "__k"), F.col("id") == F.col(end)).select(
        *[F.col(c) for c in rows.columns if c != "id"], end, F.explode(F.sequence(F.lit(0), F.col("__k") - 1)).alias(bucket)
    )


def pregel(
    g: Graph,
    initial_state: Column,
    initial_message: Column,
    update: Callable[[Column, Column], Column],
    merge: Callable[[Column], Column],
    max_iter: int,
    to_dst: Column | None = None,
    to_src: Column | None = None,
    active: str = "out",
    both_ends: bool = False,
    edge_columns: Sequence[str] = (),
    rounds_per_job: int = 1,
    until_stable: bool = False,
    start_active: Column | None = None,
    with_active: bool = False,
    index: EdgeIndex | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Pregel-style message passing. Returns ``id, state``.

    Round 0 applies ``update(state, initial_message)`` to every vertex, with
    ``initial_state`` as the starting state, and makes all vertices active. In each
    later round, edges send ``to_dst`` to their target and ``to_src`` to their
    source, where given and not null. Both are expressions over ``src``, ``dst``,
    ``src_state``, the ``edge_columns`` and, with ``both_ends``, ``dst_state``.

    ``active`` says which edges take part: those whose source (``out``), target
    (``in``), ``either`` or ``both`` are active. All but ``out`` make ``dst_state``
    available too; that costs one more shuffle of these edges in each round.

    Messages to one vertex are combined with the aggregate ``merge`` (associative
    and commutative). A vertex that received one runs ``update(state, combined)``
    and is active in the next round; others keep their state. Stops when no message
    is sent or after ``max_iter`` rounds. The ends of all edges must be vertices.

    With ``until_stable``, only vertices whose state a message changed are active in the
    next round. A run can be continued: ``with_active`` returns the column ``active`` too, and
    ``start_active`` says which vertices are active at first. Several runs over the
    same edges can share one ``index``, made with the same ``edge_columns`` and ``both_ends``.
    The vertices are dealt over ``partitions`` tasks, or as many as the session sets for shuffles.
    """
    if active not in ("out", "in", "either", "both"):
        raise ValueError(f"active must be out, in, either or both, got {active!r}")
    messages = [(end, m) for end, m in (("dst", to_dst), ("src", to_src)) if m is not None]
    if not messages:
        raise ValueError("give to_dst, to_src or both")
    both_ends = both_ends or active != "out"
    n = index.partitions if index else partitions or shuffle_partitions(g.vertices)
    keeper = RoundKeeper(g.vertices.sparkSession, rounds_per_job)
    index = index or EdgeIndex(g.edges, columns=edge_columns, partitions=n, both_ends=both_ends)
    start_active = F.lit(True) if start_active is None else start_active
    state = g.vertices.select(
        "id", update(initial_state, initial_message).alias("state"), start_active.alias("active")
    ).repartition(n, "id")
    state, remaining = keeper.keep(state, F.col("active"), buckets=n)
    done = 0
    while remaining and done < max_iter:
        for _ in range(min(keeper.rounds_per_job, max_iter - done)):
            if both_ends:
                edges = index.triplets(state, active)
            else:
                edges = index.leaving(state.where("active").select("id", F.col("state").alias("src_state")))
            sent = F.array(*[F.struct(F.col(end).alias("id"), m.alias("msg")) for end, m in messages])
            edges = edges.withColumnsRenamed({"__from": "src", "__to": "dst"})
            combined = edges.select(F.inline(sent)).where("msg IS NOT NULL").groupBy("id").agg(merge(F.col("msg")).alias("msg"))
            received = F.col("msg").isNotNull()
            new = F.when(received, update(F.col("state"), F.col("msg"))).otherwise(F.col("state"))
            state = state.join(combined.hint("shuffle_hash"), "id", "left").select(
                "id", new.alias("state"), (received & ~new.eqNullSafe(F.col("state")) if until_stable else received).alias("active")
            )
            done += 1
        state, remaining = keeper.keep(state, F.col("active"), buckets=n)
    return state.select("id", "state", *(["active"] if with_active else []))
