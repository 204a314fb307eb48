"""Training conversations from trees of replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
_TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Keep control strings inside a text from being read as such: one backslash more goes
    between ``<`` and ``|``, however many are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """As ``escape``, on one line."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """All paths from a first message to one without replies.

    ``messages`` has id and parent (null for a first message). Self-joins find for every
    message the ancestors 1, 2, 4, ... steps up; the same steps, largest first, then reach
    each ancestor of a leaf exactly once. The number of joins grows with the logarithm of
    the longest path. Returns leaf, id and up (steps from the leaf). A message whose parent
    is missing counts as a first one. Messages in a circle of replies, and those below one,
    are on no path.
    """
    step = messages.join(messages.select(F.col("id").alias("parent")).distinct(), "parent", "left_semi").select("id", "parent")
    paths = messages.join(step.select(F.col("parent").alias("id")).distinct(), "id", "left_anti").select(F.col("id").alias("leaf"), "id", F.lit(0).alias("up"))
    steps = [materialize(step)]
    count, most = steps[0].count(), messages.count()
    while count and 1 << (len(steps) - 1) < most:
        upper = steps[-1].select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        steps.append(materialize(steps[-1].join(upper, "parent").select("id", F.col("above").alias("parent"))))
        count = steps[-1].count()
    if count:  # more steps up than there are messages: the way leads into a circle
        paths = paths.join(steps[-1].select("id"), "id", "left_anti").select("leaf", "id", "up")
    for k in reversed(range(len(steps))):
        higher = paths.join(steps[k], "id").select("leaf", F.col("parent").alias("id"), (F.col("up") + (1 << k)).alias("up"))
        paths = materialize(paths.union(higher))
    return paths


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation for each path through the reply trees.

    ``messages`` has id (unique), parent, role, text and score; null texts and roles are
    empty, null scores 0. Paths of a tree are ranked by the mean score of their messages,
    then by leaf; ``best`` keeps that many of each tree.

    Returns root, leaf, branch_rank, n_turns, conversation (each turn between control
    strings, with control strings in its text escaped) and loss_spans: start and end, in
    characters, of each assistant text, which is what a model learns to write.
    """
    paths = root_to_leaf_paths(messages.select("id", "parent"))
    turn = F.struct((-F.col("up")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "id")
    joined = paths.join(messages.select("id", "role", "text", "score"), "id")
    rows = joined.groupBy("leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    rows = rows.withColumn("root", F.col("turns")[0]["id"])
    order = Window.partitionBy("root").orderBy(F.col("score").desc(), "leaf")
    rows = rows.withColumn("branch_rank", F.row_number().over(order))
    if best is not None:
        rows = rows.where(F.col("branch_rank") <= best)
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")))
    rows = rows.withColumn("heads", heads).withColumn("bodies", F.transform("turns", lambda t: escape(t["text"])))
    rows = rows.withColumn("parts", F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END + "\n"))))
    ends = F.expr("""aggregate(parts, struct(0L as n, cast(array() as array<long>) as ends),
        (a, p) -> struct(a.n + length(p) as n, concat(a.ends, array(a.n + length(p))) as ends), a -> a.ends)""")
    rows = rows.withColumn("ends", ends)
    spans = F.expr(f"""transform(filter(sequence(0, size(turns) - 1), i -> turns[i].role = 'assistant'),
        i -> struct(ends[i] - {len(END) + 1} - length(bodies[i]) as start, ends[i] - {len(END) + 1} as end))""")
    return rows.select("root", "leaf", "branch_rank", F.size("turns").cast("long").alias("n_turns"),
                       F.array_join("parts", "").alias("conversation"), spans.alias("loss_spans"))


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Conversations with numbered turns as reply trees with one branch: each row answers
    the one before it. Rows with the same turn follow each other, by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.withColumn("_n", F.row_number().over(order))
    parent = F.when(F.col("_n") > 1, F.struct("conv_id", (F.col("_n") - 1).alias("n")))
    return rows.select(F.struct("conv_id", F.col("_n").alias("n")).alias("id"), parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of all turns and of the text to learn, to
    prove that nothing was lost or added."""
    part = lambda group: F.regexp_extract_all("conversation", F.lit(_TURN), F.lit(group))
    turns = F.zip_with(part(1), part(2), lambda role, text: F.concat(unescape_role(role), F.lit("\n"), unescape(text), F.lit("\n")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("conversation"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    digest = lambda text: F.sha2(F.col(text).cast("binary"), 256)
    return (formatted.select(F.col("root.conv_id").alias("conv_id"), "conversation", turns.alias("turns"), learned.alias("learned"))
            .withColumn("all", F.array_join("turns", ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest("all").alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), digest("learned").alias("loss_sha256"),
                    F.length("conversation").cast("long").alias("formatted_chars")))
