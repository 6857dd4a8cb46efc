r"""Chat formatting in budgeted windows.

A conversation is cut into windows of whole turns. A window takes turns as long as
all it holds fits the budget, marks and roles included. Each later window begins
with the system turn and with the last few turns before it. These repeated turns
are context: only assistant texts that a window holds for the first time are
targets of the loss.

Most conversations fit one window. For the others, one pass over the sizes of the
turns finds where windows begin; texts stay where they are.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. Inside texts,
``\`` becomes ``\\`` and ``<|`` becomes ``<\|``, so a text cannot imitate a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilgraph.llm.prefix_sums import prefix_sums
from veilgraph.session import stored

START, END = "<|im_start|>", "<|im_end|>\n"
TOKEN = r"<\|im_start\|>|<\|im_end\|>|\w+|[^\w\s]"
TURNS_IN_STRETCH = 256
BROADCAST_ROWS = 1_000_000  # rows of a few longs


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), _escape_role(role), F.lit("\n"))


def _long_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """``_conv, _place, window, new`` for every turn in every window of the conversations
    that exceed ``budget``. A window's number is the place of its first new turn."""
    system = F.when(F.col("is_system"), F.col("tokens"))
    long = (
        turns.groupBy("conv_id").agg(F.sum("tokens").alias("total"), F.coalesce(F.max(system), F.lit(0)).alias("system"), F.count("*").alias("n_turns"))
        .filter(F.col("total") > budget).withColumnRenamed("conv_id", "_conv")
    )
    recent = Window.partitionBy("_conv").orderBy("before").rangeBetween(-history, -1)
    sized = turns.join(long, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "_conv", "system", "n_turns", "place", "before", "tokens",
        F.min(F.when(~F.col("is_system"), F.struct("before", "place"))).over(recent).alias("oldest"),
    )
    repeated = F.coalesce(F.col("before") - F.col("oldest.before"), F.lit(0))
    fits = F.col("oldest").isNotNull() & (F.col("system") + repeated + F.col("tokens") <= budget)
    context = F.when(F.col("place") == 0, 0).otherwise(F.col("system") + F.when(fits, repeated).otherwise(0))
    turn = F.struct("place", "tokens", context.alias("context"), F.when(fits, F.col("oldest.place")).otherwise(F.col("place")).alias("first"))
    stretches = sized.groupBy("_conv", "system", "n_turns", F.floor(F.col("place") / TURNS_IN_STRETCH).alias("stretch")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    whole = stretches.groupBy("_conv", "system", "n_turns").agg(F.sort_array(F.collect_list(F.struct("stretch", "turns"))).alias("stretches"))

    def state(used: Column, begun: Column) -> Column:
        return F.struct(used.cast("long").alias("used"), begun.alias("begun"))

    def add_turn(now: Column, t: Column) -> Column:
        more = now["used"] + t["tokens"]
        begin = F.concat(now["begun"], F.array(F.struct(t["place"].alias("place"), t["first"].alias("first"))))
        return state(F.when(more <= budget, more).otherwise(t["context"] + t["tokens"]), F.when(more <= budget, now["begun"]).otherwise(begin))

    none = F.expr("CAST(array() AS array<struct<place: bigint, first: bigint>>)")
    # a list for each stretch, as adding to one long list would copy it every time
    lists = F.aggregate(
        "stretches", F.array(state(F.lit(budget), none)),
        lambda done, s: F.concat(done, F.array(F.aggregate(s["turns"], state(F.element_at(done, -1)["used"], none), add_turn))),
    )
    begun = whole.select("_conv", "system", "n_turns", F.flatten(lists["begun"]).alias("begun"))
    ends = F.transform("begun", lambda w, i: F.struct(w["place"].alias("window"), w["first"].alias("first"), F.coalesce(F.get("begun", i + 1)["place"], F.col("n_turns")).alias("end")))
    windows = begun.select("_conv", "system", F.explode(ends).alias("w")).select("_conv", "system", "w.*")
    places = F.sequence("first", F.col("end") - 1)
    with_system = F.when((F.col("system") > 0) & (F.col("window") > 0), F.concat(F.array(F.lit(0).cast("long")), places)).otherwise(places)
    return windows.select("_conv", "window", F.explode(with_system).alias("_place")).select("*", (F.col("_place") >= F.col("window")).alias("new"))


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Formatted windows of conversations with rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``window`` (ascending; numbers can be skipped), ``text``,
    ``n_repeated`` (turns at its start that an earlier window holds too) and
    ``loss`` (start and length in code points of each target).

    A window ends before the turn that would take its text over ``budget`` tokens:
    words, punctuation and the template's marks, repeated turns included. Turns are
    never cut, so a turn that does not fit beside the system turn exceeds the budget,
    as the only new turn of its window. The whole turns among the last ``history``
    tokens before a window are repeated in it if its first new turn fits beside them.
    The first turn is kept in every window if its role is ``system``.

    Turns are ordered by number, nulls last, and equal numbers by role and text;
    repeated rows stay. Null roles and texts are empty. No rows give no windows.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    formatted = F.concat(_head(F.col("role")), escape(F.col("text")), F.lit(END))
    sized = turns.select(
        "*", F.regexp_count(formatted, F.lit(TOKEN)).cast("long").alias("tokens"), F.lit(1).alias("one"),
        F.floor(F.col("turn") / TURNS_IN_STRETCH).alias("stretch"),
    )
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    placed = prefix_sums(sized, "conv_id", "stretch", order, {"before": "tokens", "place": "one"})
    is_system = (F.col("place") == 0) & (F.col("role") == "system")
    rows = stored(placed.select("conv_id", "place", "role", "text", "before", "tokens", is_system.alias("is_system")))

    spread = stored(_long_windows(rows.drop("role", "text"), budget, history))
    if spread.count() <= BROADCAST_ROWS:
        spread = F.broadcast(spread)
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    head, body = _head(F.col("role")), escape(F.col("text"))
    new = F.coalesce("new", F.lit(True))
    pieces = rows.join(spread, same, "left").select(
        "conv_id", F.coalesce("window", F.lit(0)).alias("window"), "place", new.alias("new"), F.concat(head, body, F.lit(END)).alias("piece"),
        F.char_length(head).alias("head"), F.char_length(body).alias("length"), (new & (F.col("role") == "assistant")).alias("target"),
    )
    earlier = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(earlier), F.lit(0)) + F.col("head")
    span = F.when(F.col("target"), F.struct(start.alias("start"), F.col("length").cast("long").alias("length")))
    return (
        pieces.select("conv_id", "window", "place", "new", "piece", span.alias("span"))
        .groupBy("conv_id", "window")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
            F.sort_array(F.collect_list("span")).alias("loss"),
            F.count_if(~F.col("new")).alias("n_repeated"),
        )
        .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "n_repeated", "loss")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``turns`` (role and text of those not repeated)
    and ``targets`` (the texts under the loss mask), beside the given columns."""
    turns = F.split("text", r"<\|im_end\|>\n")
    fresh = F.slice(turns, F.col("n_repeated").cast("int") + 1, F.greatest(F.size(turns) - 1 - F.col("n_repeated").cast("int"), F.lit(0)))
    line = len(START) + 1

    def parsed(turn: Column) -> Column:
        end = F.locate("\n", turn)
        return F.struct(
            _unescape_role(F.substring(turn, F.lit(line), end - line)).alias("role"),
            unescape(F.substring(turn, end + 1, F.char_length(turn))).alias("text"),
        )

    target = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.select("*", F.transform(fresh, parsed).alias("turns"), target.alias("targets"))
