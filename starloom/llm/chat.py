"""Chat formatting of reply trees: every root-to-leaf path becomes a conversation.

Only DataFrame operations.  Paths come from self-joins that double their reach
each round, so a thread of a thousand replies takes ten rounds, not a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    """Puts a backslash into every ``<|``, so that no text holds a control string.

    ``<\\|`` becomes ``<\\\\|`` and so on, which makes it reversible.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_nodes(turns: DataFrame) -> DataFrame:
    """Plain threads (``conv_id``, ``turn``, ``role``, ``text``) as reply trees.

    Each row answers the one before it.  Rows of one turn go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node_id"))
    above = F.when(F.col("node_id") > 1, F.col("node_id") - 1)
    return numbered.select("conv_id", "node_id", above.alias("parent_id"), "role", "text",
                           F.lit(0.0).alias("score"))


def reply_paths(links: DataFrame) -> DataFrame:
    """``(conv_id, leaf, node_id, above)`` for all nodes on the paths from leaves to roots.

    ``links`` has ``conv_id``, ``node_id`` (unique in its tree) and
    ``parent_id`` (NULL, or absent from the tree, for a root).  ``above`` counts
    the steps from the leaf.  Replies that lead into a loop have no root and no
    path.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select("conv_id", "node_id", "parent_id").checkpoint(eager=True)
    tree, parents = ["conv_id", "node_id"], nodes.select("conv_id", F.col("parent_id").alias("node_id"))
    leaves = nodes.join(parents, tree, "left_anti").select("conv_id", F.col("node_id").alias("leaf"))
    jumps = [nodes.join(nodes.select("conv_id", F.col("node_id").alias("parent_id")),
                        ["conv_id", "parent_id"])
             .select("conv_id", "node_id", F.col("parent_id").alias("up")).checkpoint(eager=True)]
    left, most = jumps[0].count(), nodes.count()
    while left and 1 << len(jumps) <= 2 * most:
        last = jumps[-1]
        far = last.select("conv_id", F.col("node_id").alias("up"), F.col("up").alias("_far"))
        jumps.append(last.join(far, ["conv_id", "up"])
                     .select("conv_id", "node_id", F.col("_far").alias("up")).checkpoint(eager=True))
        left = jumps[-1].count()
    if left:  # steps beyond the number of nodes: a loop
        lost = jumps[-1].select("conv_id", F.col("node_id").alias("leaf"))
        leaves = leaves.join(lost, ["conv_id", "leaf"], "left_anti")
    paths = leaves.select("conv_id", "leaf", F.col("leaf").alias("node_id"), F.lit(0).alias("above"))
    for power in reversed(range(len(jumps))):
        higher = paths.join(jumps[power], tree).select(
            "conv_id", "leaf", F.col("up").alias("node_id"), (F.col("above") + (1 << power)).alias("above"))
        paths = paths.unionByName(higher).checkpoint(eager=True)
    return paths


def format_conversations(nodes: DataFrame, best: int | None = None,
                         trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation per root-to-leaf path.

    ``nodes`` has ``conv_id``, ``node_id``, ``parent_id``, ``role``, ``text``
    and ``score``; of rows with the same ``conv_id`` and ``node_id`` the
    smallest counts.  NULL roles and texts are empty, a NULL score is 0.

    Returns ``conv_id``, ``branch`` (1 for the path with the best mean score,
    ties by leaf), ``pieces`` (text and whether it is trained on, in order) and
    ``formatted``, all pieces joined.  ``best`` keeps that many branches of a
    tree, all by default.
    """
    empty = F.lit("")
    nodes = (nodes.groupBy("conv_id", "node_id")
             .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("_n"))
             .select("conv_id", "node_id", "_n.*"))
    turn = F.struct((-F.col("above")).alias("at"), F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    threads = (reply_paths(nodes).join(nodes, ["conv_id", "node_id"]).groupBy("conv_id", "leaf")
               .agg(F.array_sort(F.collect_list(turn)).alias("turns"),
                    F.avg(F.coalesce("score", F.lit(0.0))).alias("score")))
    rank = Window.partitionBy("conv_id").orderBy(F.col("score").desc(), "leaf")
    threads = threads.withColumn("branch", F.row_number().over(rank))
    if best is not None:
        threads = threads.where(F.col("branch") <= best)

    def piece(text: Column, train: Column) -> Column:
        return F.struct(text.alias("text"), train.alias("train"))

    plain = F.lit(False)
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)), plain),
        piece(escape(t["text"]), t["role"] == trained_role), piece(F.lit(END), plain))))
    return (threads.select("conv_id", "branch", pieces.alias("pieces"))
            .withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    rows = F.split(formatted, r"<\|end\|>")
    rows = F.slice(rows, 1, F.size(rows) - 1)

    def turn(row: Column) -> Column:
        parts = F.split(row, r"<\|message\|>")
        return F.struct(unescape(F.substring(parts[0], len(START) + 1, 1 << 30)).alias("role"),
                        unescape(parts[1]).alias("text"))
    return F.transform(rows, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and checksums of what is read back from formatted conversations."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("pieces", lambda p: p["train"]),
                                       lambda p: unescape(p["text"])), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("_loss", trained)
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("_loss").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"), "branch"))
