"""Convert reply trees into training conversations.

Messages have the schema ``(conv_id, message_id, parent_id, role, text, score)``, with ids that
are unique within a ``conv_id``. Paths are resolved by pointer jumping: each self-join doubles the
distance covered towards the root, so a tree of depth d takes log d iterations. The self-joins
carry only ids; texts are shuffled once, to join the selected paths. Only built-in DataFrame
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    nanvl,
    nullif,
    row_number,
    sort_array,
    struct,
    try_subtract,
    when,
)

from vicinal.errors import InvalidArgument
from vicinal.llm.chat_template import ChatTemplate
from vicinal.llm.rows import or_empty
from vicinal.plans.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    build_salt_count_lookup,
)
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import ROWS_PER_SALT

JoinFn = Callable[[DataFrame, DataFrame, str, str, str], DataFrame]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert a flat log ``(conv_id, turn, role, text)`` into linear chains of replies.

    Each message has the id ``(turn, place)`` and replies to the previous message. All rows are
    kept, including duplicates: rows with the same turn are ordered by role and then text, and
    null turns sort last. For unique, consecutive turns the parent id is computed directly, which
    avoids shuffling the text.
    """
    turn_key = struct("conv_id", "turn").alias("slot")
    turn = col("slot.turn")
    rows = turns.select(turn_key, or_empty("role"), or_empty("text"))
    turn_window = Window.partitionBy("slot.conv_id").orderBy(asc_nulls_last(turn))
    prev_id = lag(_chain_id(turn, col("count"))).over(turn_window).alias("before")
    prev_turn = try_subtract(turn, lit(1))
    default_parent = when(prev_turn.isNotNull(), _chain_id(prev_turn, lit(1)))
    turn_counts = rows.groupBy("slot").count().select("*", prev_id)
    parent_differs = isnotnull("before") & ~default_parent.eqNullSafe(col("before"))
    irregular = materialize(
        turn_counts.where(parent_differs | (col("count") > 1)).drop("count")
    )
    irregular = broadcast_if_small(irregular)

    tie_rank = row_number().over(Window.partitionBy("slot").orderBy("role", "text"))
    regular = rows.join(irregular, "slot", "left_anti").select(
        "*", default_parent, lit(1)
    )
    numbered = rows.join(irregular, "slot").withColumn("place", tie_rank).union(regular)
    position = col("place")
    parent = when(position > 1, _chain_id(turn, position - 1)).otherwise(col("before"))
    return numbered.select(
        "slot.conv_id",
        _chain_id(turn, position).alias("message_id"),
        parent.alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each ``conv_id``.

    Returns ``(conv_id, rank, leaf_id, score, n_turns, formatted, loss_spans)``. A path's score is
    the mean over its scored messages. Ties are broken by longer path and then smaller leaf id,
    and unscored paths rank last. ``loss_spans`` are ``(start, end)`` code point offsets into
    ``formatted``.

    A message whose parent is null, missing or itself is a root. Messages whose ancestors form a
    cycle and messages with a null id are excluded. Rows with the same id are deduplicated, keeping
    the minimum by parent, score, role and text. Null roles and texts become empty strings, and a
    null ``conv_id`` is treated as a regular key. Trees may be of any size, but each selected path
    must fit in one row.
    """
    if branches < 1:
        raise InvalidArgument("branches must be at least 1")
    nodes = messages.where("message_id IS NOT NULL").select(
        struct("conv_id", col("message_id").alias("id")).alias("node"),
        nullif("parent_id", "message_id").alias("parent_id"),
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        or_empty("role"),
        or_empty("text"),
    )
    texts = nodes.select(
        "node.*", struct("parent_id", "score", "role", "text").alias("message")
    )
    links = materialize(_build_parent_links(nodes))
    conv_ids = links.select("node.conv_id")
    with_salts = build_salt_count_lookup(
        conv_ids, col("conv_id"), ROWS_PER_SALT.of(conv_ids.sparkSession)
    )
    # Skewed message or path keys only occur in large trees, so skip key counting if there are none.
    join_fn = (
        _plain_join
        if with_salts(conv_ids).where("_salts > 1").isEmpty()
        else salted_join
    )
    steps = _root_to_leaf_paths(links, join_fn)
    top_steps = join_fn(
        steps, _select_top_branches(steps, links, branches), "leaf", "node", "inner"
    )

    step = struct("rank", col("leaf.id").alias("leaf_id"), "score", "n_turns", "height")
    combined = texts.unionByName(
        top_steps.select("node.*", step.alias("step")), allowMissingColumns=True
    )
    salted = with_salts(combined)
    # Later stages reuse one shuffle by conv_id. Large trees shuffle by message, then by path.
    small_trees = salted.where("_salts = 1").repartition("conv_id")
    large_trees = salted.where("_salts > 1")
    return _format_conversations(small_trees, template).union(
        _format_conversations(large_trees, template)
    )


def _chain_id(turn: Column, position: Column) -> Column:
    return struct(turn.alias("turn"), position.cast("long").alias("place"))


def _plain_join(
    rows: DataFrame, table: DataFrame, key: str, _: str, how: str
) -> DataFrame:
    return rows.join(table, key, how)


def _build_parent_links(nodes: DataFrame) -> DataFrame:
    """Return ``(node, up, score, present, answered)`` for each message and referenced parent."""

    def parent_key(parent_col: str) -> Column:
        parent_node = struct("node.conv_id", parent_col).cast(
            dict(nodes.dtypes)["node"]
        )
        return when(isnotnull(parent_col), parent_node)

    links = nodes.select("node", struct("parent_id", "score").alias("link"))
    deduped = materialize(links.groupBy("node").agg(F.min("link").alias("link")))
    parents = deduped.select(parent_key("link.parent_id").alias("node")).dropna()
    grouped = deduped.unionByName(parents, allowMissingColumns=True).groupBy("node")
    return grouped.agg(
        F.min("link").alias("link"), expr("any(link IS NULL) AS answered")
    ).select(
        "node",
        parent_key("link.parent_id").alias("up"),
        "link.score",
        isnotnull("link").alias("present"),
        "answered",
    )


def _root_to_leaf_paths(links: DataFrame, join_fn: JoinFn) -> DataFrame:
    """Return ``(leaf, node, height)`` for every node on every path, with the leaf at height 0.

    A row ``(start, node, height)`` is a step on the path from the leaf ``start`` or, if its height
    is null, a jump pointer to the ancestor ``stride`` levels up. Each iteration joins every row to
    the jump pointer of its node, doubling the length of both jumps and paths. A step is finished
    once its node has no jump pointer.
    """
    replies = links.where("up IS NOT NULL")
    jumps = replies.selectExpr("node AS start", "up AS node", "bigint(NULL) AS height")
    leaves = links.where("NOT answered").selectExpr(
        "node AS start", "node", "0L AS height"
    )
    active, finished = jumps.union(leaves), []
    stride = 1
    num_jumps = jumps.count()
    prev_num_jumps = None
    # Without cycles the jump count falls every iteration. If it stalls, the rest lead into cycles.
    while num_jumps not in (0, prev_num_jumps):
        ancestors = jumps.selectExpr("start AS node", "node AS up")
        current_sql = (
            "struct(if(height IS NULL, NULL, node) AS node, height, up IS NULL AS done)"
        )
        advanced_sql = f"struct(up AS node, height + {stride} AS height, false AS done)"
        joined = join_fn(active, ancestors, "node", "start", "left")
        exploded = joined.selectExpr(
            "start", f"inline(array({current_sql}, {advanced_sql}))"
        )
        reached = materialize(exploded.where("node IS NOT NULL"))
        finished.append(reached.where("done").drop("done"))
        active = reached.where("NOT done").drop("done")
        jumps = active.where("height IS NULL")
        stride, num_jumps, prev_num_jumps = 2 * stride, jumps.count(), num_jumps
    steps = reduce(DataFrame.union, finished, active.where("height IS NOT NULL"))
    acyclic = (
        join_fn(steps, jumps.select("start"), "start", "node", "left_anti")
        if num_jumps
        else steps
    )
    return acyclic.withColumnRenamed("start", "leaf")


def _select_top_branches(
    steps: DataFrame, links: DataFrame, branches: int
) -> DataFrame:
    """Return ``(leaf, score, n_turns, rank)`` for the top paths of each conversation.

    A missing parent terminates a path but does not count as a turn.
    """
    scored_or_missing = links.where("score IS NOT NULL OR NOT present").select(
        "node", "score", "present"
    )
    turns = lookup_join(steps, scored_or_missing, "node", "leaf", "left").where(
        "present IS NOT FALSE"
    )
    # Round so that floating-point summation order cannot break ties between equal branches.
    mean_score = F.round(avg("score"), 9).alias("score")
    paths = turns.groupBy("leaf").agg(mean_score, count("*").alias("n_turns"))
    order = [desc_nulls_last("score"), desc("n_turns"), "leaf"]
    return top_per_key(paths, [col("leaf.conv_id")], order, branches)


def _format_conversations(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format conversations from ``(conv_id, id)`` rows holding a ``message`` or a path ``step``."""
    grouped = rows.groupBy("conv_id", "id").agg(
        F.min("message").alias("message"), collect_list("step").alias("steps")
    )
    messages = grouped.where("message IS NOT NULL")
    turns = messages.select("conv_id", "message.role", "message.text", inline("steps"))
    header = template.header(col("role"))
    body = template.escape(col("text"))
    rendered = turns.withColumns({"header": header, "body": body}).drop("text")
    path_window = Window.partitionBy("conv_id", "rank").orderBy(desc("height"))
    footer_length = length(template.footer())
    turn_length = length("header") + length("body") + footer_length
    with_offsets = rendered.withColumn(
        "end", F.sum(turn_length).over(path_window) - footer_length
    )

    span = struct((col("end") - length("body")).alias("start"), "end")
    loss_span = when(col("role").isin(*template.trained_roles), span)
    turn = struct("end", concat("header", "body", template.footer()).alias("turn"))
    return with_offsets.groupBy("conv_id", "rank", "leaf_id", "score", "n_turns").agg(
        concat_ws("", sort_array(collect_list(turn))["turn"]).alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
