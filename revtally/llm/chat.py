"""Formats conversations as prefix trees.

Conversations that share their first turns share one branch.  Each turn of a
tree is emitted once, parents before children, in one sequence per tree.  The
turns that a conversation adds to the branch it shares form a run.  A run
carries its place in that sequence, the position id of its first character, and
the intervals of the sequence that it may attend to besides itself: its
ancestors.

Conversations sorted by their paths come in depth-first order, so a run is what
follows the turns shared with the conversation before.

The template marks turns with control strings.  Where a text holds one of them,
a backslash after its first character tells it apart; :func:`parsed` undoes that.

A null text or role counts as empty.  Turns that share a number are ordered by
role and text.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.llm import frames

SPANS = "array<struct<start: bigint, stop: bigint>>"
_REST = r"(?=/?(?:s>|INST\])|</?SYS>>)"  # a control string after its first character


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def rendered(role: Column, text: Column) -> Column:
    """One turn in the template; roles besides user and assistant are named in it."""
    other = F.concat(F.lit("<<SYS>>"), F.url_encode(role), F.lit("\n"), escaped(text), F.lit("<</SYS>>"))
    user = F.concat(F.lit("[INST] "), escaped(text), F.lit(" [/INST]"))
    return F.when(role == "user", user).when(role == "assistant", F.concat(escaped(text), F.lit("</s>"))).otherwise(other)


def parsed(turn: Column) -> Column:
    """``struct<role, text>`` of a turn that :func:`rendered` made."""
    body = lambda before, after: unescaped(F.substring(turn, before + 1, F.length(turn) - before - after))
    named = F.instr(turn, "\n")
    system = F.struct(
        F.url_decode(F.substring(turn, F.lit(8), named - 8)).alias("role"), body(named, F.lit(8)).alias("text")
    )
    user = F.struct(F.lit("user").alias("role"), body(F.lit(7), F.lit(8)).alias("text"))
    reply = F.struct(F.lit("assistant").alias("role"), body(F.lit(0), F.lit(4)).alias("text"))
    return F.when(turn.startswith("<<SYS>>"), system).when(turn.startswith("[INST] "), user).otherwise(reply)


def _runs(shown: DataFrame) -> DataFrame:
    """What each of ``shown (conv_id, turns)`` adds to its tree, without texts.

    Returns ``(conv_id, tree, path, shared, position, length, start)``; the
    first ``shared`` nodes of ``path`` belong to earlier runs.
    """
    def grow(path: Column, t: Column) -> Column:
        last = F.get(path, F.size(path) - 1)
        node = F.md5(F.concat(F.coalesce(last["node"], F.lit("")), F.md5(t["turn"])))
        stop = F.coalesce(last["stop"], F.lit(0)) + F.length(t["turn"])
        return F.concat(path, F.array(F.struct(node.alias("node"), stop.cast("bigint").alias("stop"))))

    path = F.aggregate("turns", F.array().cast("array<struct<node: string, stop: bigint>>"), grow)
    order = ["path", "conv_id"]
    paths = shown.select("conv_id", path.alias("path")).repartitionByRange(*order)
    paths = frames.staged(paths.withColumn("part", F.spark_partition_id()), "conversation-paths")

    ends = paths.groupBy(F.col("part").alias("_part")).agg(F.max("path").alias("_end"))
    ends = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_end"))
    before = F.lag("path").over(Window.partitionBy("part").orderBy(*order))
    runs = paths.withColumn("_before", before).join(ends, F.col("part") == F.col("_part"))
    common = F.array_intersect("path.node", F.coalesce("_before", "_end")["node"])
    runs = runs.select(*order, "part", F.coalesce(F.size(common), F.lit(0)).alias("shared"))
    position = F.coalesce(F.get("path", F.col("shared") - 1)["stop"], F.lit(0))
    runs = runs.withColumns({
        "tree": F.get("path", F.lit(0))["node"], "position": position,
        "length": F.element_at("path", -1)["stop"] - position,
    })
    return frames.staged(frames.running_total(runs, "length", ["tree"], "part", order, "start"), "runs").drop("part")


def _ancestors(runs: DataFrame) -> DataFrame:
    """``(_parent, ancestors)`` for each node that a run branches off from."""
    parent = F.get("path", F.col("shared") - 1)["node"].alias("_parent")
    asked = runs.where("shared > 0").groupBy(parent).agg(F.first(F.slice("path.node", F.lit(1), F.col("shared"))).alias("above"))
    own = F.slice("path", F.col("shared") + 1, F.size("path") - F.col("shared"))
    nodes = runs.where("length > 0").select("start", "position", F.explode(own).alias("n")).select(
        F.col("n.node").alias("node"), "start", (F.col("start") + F.col("n.stop") - F.col("position")).alias("stop")
    )
    spans = asked.select("_parent", F.explode("above").alias("_node")).join(nodes, F.col("_node") == F.col("node"))
    spans = spans.groupBy("_parent", "start").agg(F.max("stop").alias("stop"))
    return spans.groupBy("_parent").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("ancestors"))


def prefix_trees(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees and leaves of ``conversations (conv_id, turn, role, text)``.

    The first table has one row for each run: ``(tree, start, length, position,
    ancestors, turns)``, where ``ancestors`` is an array of ``(start, stop)``
    and ``turns`` one of ``(turn, in_loss, stop)``.  The second gives the
    ``tree`` of each ``conv_id`` and the ``spans`` that hold its turns.  Lengths
    are code points.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    shown = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        rendered(t["role"], t["text"]).alias("turn"), (t["role"] == "assistant").alias("in_loss")
    )).alias("turns"))

    runs = _runs(shown)
    parent = F.get("path", F.col("shared") - 1)["node"]
    runs = runs.join(_ancestors(runs), parent == F.col("_parent"), "left").drop("_parent")
    runs = runs.withColumn("ancestors", F.coalesce("ancestors", F.array().cast(SPANS)))

    placed = F.zip_with("turns", "path", lambda t, n: F.struct(
        t["turn"].alias("turn"), t["in_loss"].alias("in_loss"), (F.col("start") + n["stop"] - F.col("position")).alias("stop")
    ))
    added = F.slice(placed, F.col("shared") + 1, F.size("path") - F.col("shared"))
    texts = shown.withColumnRenamed("conv_id", "_conv")
    trees = runs.where("length > 0").join(texts, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "tree", "start", "length", "position", "ancestors", added.alias("turns")
    )
    own = F.array(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))
    spans = F.when(F.col("length") > 0, F.concat("ancestors", own)).otherwise(F.col("ancestors"))
    return trees, runs.select("conv_id", "tree", spans.alias("spans"))


def read_back(trees: DataFrame, leaves: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the turns in the spans of each conversation, in order."""
    wanted = leaves.select("conv_id", F.col("tree").alias("_tree"), F.explode("spans").alias("span"))
    found = wanted.join(trees, (F.col("_tree") == F.col("tree")) & (F.col("span.start") == F.col("start")))
    inside = F.filter("turns", lambda t: t["stop"] <= F.col("span.stop"))
    parts = F.array_sort(F.collect_list(F.struct("start", inside.alias("turns"))))
    return found.groupBy("conv_id").agg(F.flatten(parts["turns"]).alias("turns"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their trees.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.
    """
    trees, leaves = prefix_trees(conversations)
    turns = read_back(frames.staged(trees, "trees"), leaves)
    plain = F.transform("turns", lambda t: F.struct(parsed(t["turn"]).alias("t"), t["in_loss"].alias("in_loss")))
    turns = turns.select("conv_id", plain.alias("plain"), F.array_join("turns.turn", "").alias("formatted"))
    whole = F.array_join(F.transform("plain", lambda p: F.concat(p["t"]["role"], F.lit("\n"), p["t"]["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("plain", lambda p: p["in_loss"]), lambda p: p["t"]["text"]), "")
    return turns.select(
        "conv_id", F.size("plain").cast("bigint").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
