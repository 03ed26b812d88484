"""Conversations as training texts: windows of whole turns with a mask of what to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of the template: a turn is its role, its text and an end.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"
#: Where a text could be taken for this or another common chat template, a backslash breaks the control string up;
#: backslashes of the text itself are doubled.
CONTROL = r"(\\)|(?<=<)(?=\|(?:role|text|end)\||/?s>|<SYS>>|</SYS>>)|(?<=\[)(?=/?INST\])"

LOSS = "array<struct<start:bigint,end:bigint>>"


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` restores it."""
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def turn_tokens(text: Column) -> Column:
    """How many tokens a text takes at most, by a cautious rule that holds for byte-level vocabularies in any script.

    Two ASCII letters or digits, one other sign, and each white space but a single one count as a token; so does every
    byte of a character beyond ASCII.
    """
    pieces = F.regexp_count(text, F.lit(r"[A-Za-z0-9]{1,2}|[^\sA-Za-z0-9]|\s(?=\s)|[^\S ]"))
    return pieces + F.octet_length(text) - F.char_length(text)


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """Windows of at most ``budget`` tokens that hold every turn, each as a new turn exactly once.

    Returns ``conv_id``, ``window`` (from 0), ``formatted``, ``loss`` (the characters of ``formatted`` to learn from: the
    texts of new assistant turns) and ``repeated`` (how many turns at the start an earlier window has had). A turn's
    place in the running sum of tokens decides its window. Turns that lie whole in one stretch of the sum share a
    window, and a turn across a border has one to itself, as has one longer than the budget, which alone may exceed it. Later windows repeat
    the opening system turn and the latest turns that fit into ``history`` tokens, outside the loss.

    Turns go by ``turn``, equal ones by role and text; null roles and texts count as empty, a null turn comes first,
    repeated rows are turns of their own, rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("turn_text", F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(TEXT), escaped(F.col("text")),
                                                   F.lit(END)))
    placed = turns.withColumn("tokens", turn_tokens(F.col("turn_text"))).select(
        "*", F.row_number().over(order).alias("number"),
        (F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("before"))
    # The opening system turn goes to every window, so the others have that much less room.
    by_place = Window.partitionBy("conv_id").orderBy("before")
    opening = (F.col("number") == 1) & (F.col("role") == "system")
    system = F.first(F.when(opening, F.struct("turn_text", "tokens"))).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    recent = F.collect_list(F.when(~opening, F.col("turn_text"))).over(by_place.rangeBetween(-history, -1))
    placed = placed.select("*", system.alias("system"), recent.alias("recent"), opening.alias("opening"))
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)))
    at = F.col("before") - F.coalesce("system.tokens", F.lit(0))
    stretch = F.when(F.col("opening"), F.lit(0)).otherwise(F.floor(at / room))
    across = ~F.col("opening") & (F.floor((at + F.col("tokens") - 1) / room) > stretch)
    spans = placed.select("*", stretch.alias("stretch"), across.alias("across")).groupBy("conv_id", "stretch", "across").agg(
        F.array_sort(F.collect_list(F.struct("number", "role", "turn_text", "recent"))).alias("new"),
        F.first("system.turn_text").alias("system"))
    first = F.col("new")[0]
    head = F.when(first["number"] > 1, F.concat(F.array_compact(F.array("system")), first["recent"])).otherwise(
        F.array().cast("array<string>"))
    windows = spans.select("conv_id", first["number"].alias("first"), "new", head.alias("head"))

    def add(seen: Column, turn: Column) -> Column:
        end = seen["at"] + F.length(turn["turn_text"])
        start = seen["at"] + F.locate(TEXT, turn["turn_text"]) + len(TEXT) - 1
        learned = F.array(F.struct(start.alias("start"), (end - len(END)).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(seen["loss"], learned))
                        .otherwise(seen["loss"]).cast(LOSS).alias("loss"))

    begin = F.struct(F.length(F.array_join("head", "")).cast("bigint").alias("at"), F.array().cast(LOSS).alias("loss"))
    return windows.select(
        "conv_id", (F.row_number().over(Window.partitionBy("conv_id").orderBy("first")) - 1).alias("window"),
        F.concat(F.array_join("head", ""), F.array_join(F.transform("new", lambda t: t["turn_text"]), "")).alias("formatted"),
        F.aggregate("new", begin, add, lambda seen: seen["loss"]).alias("loss"), F.size("head").alias("repeated"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window: an array of ``role`` and ``text`` as they were."""
    parts = F.transform(F.split(formatted, r"<\|end\|>\n"), lambda turn: F.split(turn, r"<\|text\|>"))
    return F.transform(F.filter(parts, lambda turn: F.size(turn) == 2), lambda turn: F.struct(
        unescaped(F.substring(turn[0], len(ROLE) + 1, 2147483647)).alias("role"), unescaped(turn[1]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads the result back: per conversation its turns and what is learned, as checksums.

    Null, repeated and clashing values are treated as in ``format_conversations``; no turns give no rows.
    """
    windows = format_conversations(turns)
    new = F.slice(read_turns(F.col("formatted")), F.col("repeated") + 1, F.lit(2147483647))
    learned = F.array_join(F.transform("loss", lambda s: unescaped(
        F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    told = F.array_join(F.transform("new", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.withColumn("new", new).select("conv_id", F.struct(
        "window", told.alias("told"), learned.alias("learned"), F.size("new").alias("turns"),
        F.length("formatted").alias("chars")).alias("part"))
    parts = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    total = lambda name: F.aggregate(f"parts.{name}", F.lit(0).cast("bigint"), lambda a, x: a + x)
    text = lambda name: F.array_join(f"parts.{name}", "")
    return parts.select("conv_id", total("turns").alias("n_turns"), F.sha2(text("told"), 256).alias("turns_sha256"),
                        F.length(text("learned")).cast("bigint").alias("loss_chars"),
                        F.sha2(text("learned"), 256).alias("loss_sha256"), total("chars").alias("formatted_chars"),
                        F.size("parts").alias("n_windows"))
