"""Conversations rebuilt from messages that quote each other.

A reply quotes its original with one more `>` before each line, and what the original quotes
with two more.  Most replies quote whole messages, down to some level: then the hash of all
levels they still hold finds the original.  Where it finds none, every quoted line, paragraph
and level is looked up by itself, and the message that holds most of the quotation is the
original.  Line breaks, spacing, case and `On ... wrote:` lines do not matter.  Messages then
follow their originals up to the message that began the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARKS = r"^(?:\s*>)+"
_SILENT = r"^\s*$|^\s*On .{1,200} wrote:\s*$"
# Passages that more messages hold than this are compared by kinds of messages.
FREQUENT = 50
# The last bits of a passage's hash hold its length.
_LENGTH = (1 << 16) - 1


def _lines(text: Column) -> Column:
    """(level, content) of every line; lines that say nothing have no content."""
    def line(given: Column) -> Column:
        content = F.regexp_replace(given, _MARKS, "")
        return F.struct(F.length(F.regexp_replace(F.regexp_extract(given, _MARKS, 0), r"\s", "")).alias("level"),
                        F.when(content.rlike(_SILENT), "").otherwise(F.trim(F.regexp_replace(content, r"\s+", " "))).alias("content"))

    return F.transform(F.split(text, r"\r?\n"), line)


def _runs(lines: Column) -> Column:
    """(level, content) of neighbouring lines of one level, flowing together in lower case; an empty line ends a run."""
    def marked(line: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        flows = (i > 0) & (before["level"] == line["level"]) & (before["content"] != "") & (line["content"] != "")
        return F.concat(F.when(flows, " ").otherwise(F.concat(F.lit("\n"), line["level"], F.lit(" "))), F.lower(line["content"]))

    runs = F.filter(F.split(F.array_join(F.transform(lines, marked), ""), "\n"), lambda run: run.rlike(r"^[0-9]+ ."))
    return F.transform(runs, lambda run: F.struct(
        F.substring_index(run, " ", 1).cast("int").alias("level"), F.regexp_replace(run, "^[0-9]+ ", "").alias("content")))


def _levels(runs: Column) -> Column:
    """(level, content) of everything said at each level, by level."""
    levels = F.array_sort(F.array_distinct(F.transform(runs, lambda run: run["level"])))
    return F.transform(levels, lambda level: F.struct(level.alias("level"), F.array_join(
        F.transform(F.filter(runs, lambda run: run["level"] == level), lambda run: run["content"]), " ").alias("content")))


def _hashed(passages: Column) -> Column:
    """(level, words) of passages: the hash of each one's content, which ends in its length."""
    return F.transform(passages, lambda p: F.struct(p["level"].alias("level"), F.xxhash64(p["content"]).bitwiseAND(~_LENGTH).bitwiseOR(
        F.least(F.length(p["content"]), F.lit(_LENGTH)).cast("long")).alias("words")))


def _from_level(levels: Column, first: Column | int) -> Column:
    """Key of what is held from level `first` on, as a message has it whose own words stand there."""
    return F.xxhash64(F.transform(F.filter(levels, lambda p: p["level"] >= first), lambda p: F.struct(
        (p["level"] - first).alias("level"), p["words"].alias("words"))))


def _beginnings(levels: Column) -> Column:
    """(key, whole) of a message's levels from its own words down to each level, and of the whole message."""
    keys = F.transform(levels, lambda p, i: F.struct(
        F.xxhash64(F.slice(levels, 1, i + 1)).alias("key"), (i == F.size(levels) - 1).alias("whole")))
    return F.filter(keys, lambda k: k["whole"] | (F.get(levels, F.lit(0))["level"] == 0))


def parse(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """message_id, the message's own words, its `beginnings`, and the key of all it `quotes`, or null."""
    rows = messages.select(F.col(message_id).alias("message_id"), _lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
    rows = rows.withColumn("lines", F.filter("lines", lambda line: line["content"] != ""))
    rows = rows.withColumn("runs", _runs(F.col("lines"))).withColumn("levels", _hashed(_levels(F.col("runs"))))
    own = F.filter("lines", lambda line: line["level"] == 0)
    return rows.select(
        "message_id", F.array_join(F.transform(own, lambda line: line["content"]), "\n").alias("own_text"),
        _beginnings(F.col("levels")).alias("beginnings"),
        F.when(F.exists("levels", lambda p: p["level"] > 0), _from_level(F.col("levels"), 1)).alias("quotes"))


def link(parsed: DataFrame) -> DataFrame:
    """`parsed` with reply_to, the message whose beginning each one quotes, or null.

    A message quoted to its end comes before one whose oldest quotations were trimmed.  Of
    originals with the same text the first counts, so copies add no links.  An original has a
    smaller message_id than its replies.
    """
    begun = parsed.select("message_id", F.explode("beginnings").alias("b")).groupBy(F.col("b.key").alias("key")).agg(
        F.min(F.when(F.col("b.whole"), F.col("message_id"))).alias("whole"), F.min("message_id").alias("trimmed"))
    earlier = [F.when(F.col(name) < F.col("message_id"), F.col(name)) for name in ("whole", "trimmed")]
    found = parsed.where(F.col("quotes").isNotNull()).join(begun, F.col("quotes") == F.col("key"), "left").select(
        "message_id", "own_text", F.lit(True).alias("quoting"), F.coalesce(*earlier).alias("reply_to"))
    # Messages without quotations would all meet in one task of the join.
    return found.union(parsed.where(F.col("quotes").isNull()).select(
        "message_id", "own_text", F.lit(False), F.lit(None).cast(parsed.schema["message_id"].dataType)))


def _passages(messages: DataFrame, message_id: str, text: str) -> DataFrame:
    """message_id, `levels`, and `held`: every line, paragraph and level of the message."""
    rows = messages.select(F.col(message_id).alias("message_id"), _lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
    rows = rows.withColumn("runs", _runs(F.col("lines"))).withColumn("whole", _levels(F.col("runs")))
    lines = F.transform(F.filter("lines", lambda line: line["content"] != ""), lambda line: F.struct(
        line["level"].alias("level"), F.lower(line["content"]).alias("content")))
    return rows.select("message_id", _hashed(F.col("whole")).alias("levels"),
                       F.array_distinct(_hashed(F.concat(lines, F.col("runs"), F.col("whole")))).alias("held"))


def _weight(keys: Column) -> Column:
    return F.aggregate(keys, F.lit(0).cast("long"), lambda total, key: total + key.bitwiseAND(_LENGTH))


def _placed(up: Column) -> Column:
    """(key, own) of what is held from level `up` on; a key also tells how far below `up` its passage stands, `own` if at `up`."""
    return F.transform(F.filter("held", lambda p: p["level"] >= up), lambda p: F.struct(
        F.xxhash64(p["words"], p["level"] - up).bitwiseAND(~_LENGTH).bitwiseOR(p["words"].bitwiseAND(_LENGTH)).alias("key"),
        (p["level"] == up).alias("own")))


def link_by_passages(replies: DataFrame, passages: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """message_id and reply_to of those `replies` that quote parts of a known message.

    An original says at least half of what is quoted at its level.  The one that holds most of
    the quotation counts, then the nearest level, then the first message.  Messages that hold a
    passage known to at most `frequent` ones are compared one by one; `_link_by_common` finds
    the rest, so the links do not depend on that number.
    """
    levels = F.filter(F.transform("levels", lambda p: p["level"]), lambda level: level > 0)
    quoted = replies.select("message_id", "levels", "held", F.explode(levels).alias("up")).select(
        "message_id", "up", _placed(F.col("up")).alias("placed"),
        _weight(F.transform(F.filter("levels", lambda p: p["level"] == F.col("up")), lambda p: p["words"])).alias("quoted"))
    asked = quoted.select("message_id", "up", "quoted", F.inline("placed"))
    known = passages.where(F.exists("held", lambda p: p["level"] == 0)).select(
        F.col("message_id").alias("original"), F.transform(_placed(F.lit(0)), lambda p: p["key"]).alias("theirs"))
    holders = known.select("original", F.explode("theirs").alias("key")).join(asked.select("key").distinct(), "key", "left_semi")
    times = holders.groupBy("key").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    asked = asked.join(times, "key").checkpoint()

    rare = F.col("times") <= frequent
    met = asked.where(rare).select("message_id", "up", "key").join(holders, "key").where("original < message_id").select(
        "message_id", "up", "original").distinct()
    both = met.join(quoted, ["message_id", "up"]).join(known, "original")
    said = lambda which: _weight(F.array_intersect(F.transform(which, lambda p: p["key"]), "theirs"))
    both = both.select("message_id", "up", "original", "quoted", said(F.col("placed")).alias("same"),
                       said(F.filter("placed", lambda p: p["own"])).alias("said"))
    best = _best(both.where("2 * said >= quoted")).checkpoint()

    # What is left to find holds common passages alone, so it can't hold more of them than are quoted.
    common = asked.where(~rare).groupBy("message_id", "up", "quoted").agg(
        F.array_sort(F.collect_set(F.struct("key", "own"))).alias("common"))
    common = common.join(best.select("message_id", "same"), "message_id", "left").where(
        _weight(F.transform("common", lambda p: p["key"])) >= F.coalesce("same", F.lit(0))).drop("same").checkpoint()
    if not common.isEmpty():
        best = _best(best.unionByName(_link_by_common(common, holders.join(times.where(~rare), "key"))))
    return best.select("message_id", F.col("original").alias("reply_to"))


def _best(links: DataFrame) -> DataFrame:
    """Of each message's links (same, up, original) the one that counts."""
    return links.groupBy("message_id").agg(F.min(F.struct((-F.col("same")).alias("same"), "up", "original")).alias("l")).select(
        "message_id", (-F.col("l.same")).alias("same"), "l.up", "l.original")


def _link_by_common(asked: DataFrame, holders: DataFrame) -> DataFrame:
    """Links (message_id, same, up, original) by passages that many messages hold.

    Messages that hold the same ones of them are one kind, and so are quotations.  Kinds are
    compared instead of messages.  Of the kinds that fit a quotation, one counts only if it
    began before all that hold more.
    """
    kinds = holders.groupBy("original").agg(F.array_sort(F.collect_set("key")).alias("theirs")).groupBy("theirs").agg(
        F.min("original").alias("original")).select("original", F.explode("theirs").alias("key"))
    asked = asked.withColumn("kind", F.xxhash64("common", "quoted"))
    quotations = asked.select("kind", "quoted", "common").distinct().select("kind", "quoted", F.inline("common"))
    weight = F.col("key").bitwiseAND(_LENGTH)
    fits = quotations.join(kinds, "key").groupBy("kind", "quoted", "original").agg(
        F.sum(weight).alias("same"), F.sum(F.when(F.col("own"), weight).otherwise(0)).alias("said")).where("2 * said >= quoted")
    fuller = Window.partitionBy("kind").orderBy(F.desc("same"), "original").rowsBetween(Window.unboundedPreceding, -1)
    fits = fits.withColumn("before", F.min("original").over(fuller)).where("before is null or original < before")
    return asked.join(fits.select("kind", "original", "same"), "kind").where("original < message_id").select("message_id", "same", "up", "original")


def conversations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """message_id, conversation_id, depth, reply_to and own_text of every message.

    conversation_id is the message that began the conversation; ordered by depth and then
    message_id, its messages follow what they reply to.  A message that quotes nothing known
    begins its own conversation; one without a text has an empty own_text.
    """
    linked = link(parse(messages, message_id, text).checkpoint()).checkpoint()
    unknown = linked.where(F.col("quoting") & F.col("reply_to").isNull()).select("message_id").distinct()
    if not unknown.isEmpty():
        passages = _passages(messages, message_id, text).checkpoint()
        parts = link_by_passages(passages.join(unknown, "message_id", "left_semi"), passages).withColumnRenamed("reply_to", "part_of")
        linked = linked.join(parts, "message_id", "left").withColumn("reply_to", F.coalesce("reply_to", "part_of")).checkpoint()
    # Each round doubles how far up a message has looked, until it meets one that knows its root.  A repeated message_id takes its smallest link.
    steps = linked.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(F.min("reply_to").alias("up"))
    steps = steps.select("message_id", F.coalesce("up", "message_id").alias("up"), F.col("up").isNotNull().cast("int").alias("depth"),
                         F.col("up").isNull().alias("done")).checkpoint()
    while not steps.where("not done").isEmpty():
        above = steps.select(F.col("message_id").alias("_id"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        further = steps.where("not done").join(above, F.col("up") == F.col("_id")).select(
            "message_id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_done").alias("done"))
        steps = steps.where("done").union(further).checkpoint()
    found = steps.drop("done").withColumnRenamed("message_id", "_id")
    return linked.join(found, F.col("message_id") == F.col("_id"), "left").select(
        "message_id", F.col("up").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "reply_to", "own_text")
