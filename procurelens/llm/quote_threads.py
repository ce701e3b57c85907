"""Conversations from messages that quote each other.

Mail and forum exports keep no thread ids, but replies quote what they answer,
with one more ``>`` before each line per level. Each message is parsed into its
own words and its first two quote levels; white space and letter case are
normalised and the passages hashed. A reply's quotes name its original, the
latest earlier message that fits best: one whose own words are the reply's
first level and whose quote is its second; else one with these own words; else
one that holds a quoted paragraph. So replies that trim an older quote, or
quote a single paragraph, are linked too. The links give each message its
conversation and its turn, and the text keeps only the message's own words.

A passage that thousands of messages share (a greeting, a notice) leads each
reply to the latest copy before it, found in sorted slices of all rows, so no
pair of copies is formed and no task holds a whole passage's rows.

Defined cases: NULL, empty and blank texts start conversations of their own,
with an empty text, and are never an original. A reply whose quote matches
nothing starts a conversation. Rows with a NULL id are left out, for no order
is known. Of rows that repeat an id, with any texts, one is kept.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.operators.sequence import latest_in_order

_QUOTED = re.compile(r"[ \t]*((?:>[ \t]?)+)(.*)", re.DOTALL)
# The line that mail programs put before a quote.
_ATTRIBUTION = re.compile(r"(?:On|Le|Am|El) .{1,200}:\s*", re.DOTALL)


def parse_quotes(text: str | None) -> tuple[str, list[str]]:
    """A message's own words, and its quoted passages of level 1 and 2 ('' where it has none)."""
    levels: list[list[str]] = [[], [], []]
    for line in (text or "").split("\n"):
        quoted = _QUOTED.fullmatch(line)
        level = quoted[1].count(">") if quoted else 0
        if level == 1 and not levels[1]:
            # An attribution may be wrapped over two lines.
            for lines in (1, 2):
                if _ATTRIBUTION.fullmatch("\n".join(levels[0][-lines:])):
                    del levels[0][-lines:]
                    break
        if level < len(levels):
            levels[level].append(quoted[2] if quoted else line)
    own, first, second = ("\n".join(x).strip() for x in levels)
    return own, [first, second]


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``<id>, conversation_id, parent_id, turn, text`` per message; ids must grow with time.

    conversation_id is the id of the message that began it, turn the number
    of replies that lead from there to the message.
    """
    rows = stored(_parsed(messages.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                          .where("id is not null").dropDuplicates(["id"])), "messages")
    # At its own id a reply asks before the message counts as an original, so nothing answers itself.
    names = lambda column, kind: rows.select("id", F.lit(kind).alias("kind"), F.explode(column).alias("name"))
    asked = names("answers", 0).withColumn("original", F.lit(None).cast(rows.schema["id"].dataType))
    offered = names("named", 1).withColumn("original", F.col("id"))
    found = latest_in_order(asked.unionByName(offered), "name", ["id", "kind"], "original", "parent").where("kind = 0 and parent is not null")
    # The best fit first, of equal ones the latest.
    links = found.groupBy("id").agg(F.max(F.struct((-F.col("name.fit")).alias("fit"), "parent")).alias("best")).select("id", "best.parent")
    placed = _placed(stored(links, "reply-links"))
    return rows.select("id", "own").join(placed, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("first", "id").alias("conversation_id"), F.col("parent").alias("parent_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"), F.col("own").alias("text"))


def passage_names(passage: str, quote: str) -> list[tuple[int, int]]:
    """``fit, hash`` of what a passage can be known by: with the quote below it (0), alone (1), by its paragraphs (2)."""
    plain = lambda text: " ".join(text.lower().split())
    if not plain(passage):
        return []
    parts = [(0, f"{plain(passage)}\0{plain(quote)}"), (1, plain(passage)), *((2, plain(p)) for p in re.split(r"\n\s*\n", passage) if plain(p))]
    return list(dict.fromkeys((fit, xxhash.xxh64_intdigest(part) - (1 << 63)) for fit, part in parts))


def _parsed(messages: DataFrame) -> DataFrame:
    """``id, own, named, answers``: the names a message has as an original, and those of the original it quotes."""
    def parse(text: pd.Series) -> pd.DataFrame:
        rows = []
        for own, (first, second) in map(parse_quotes, text):
            rows.append((own, *([{"fit": fit, "hash": code} for fit, code in passage_names(*x)] for x in ((own, first), (first, second)))))
        return pd.DataFrame(rows, columns=["own", "named", "answers"])

    name = "array<struct<fit: int, hash: long>>"
    parts = F.pandas_udf(parse, f"own string, named {name}, answers {name}").asNondeterministic()
    return messages.select("id", parts("text").alias("parts")).select("id", "parts.*")


def _placed(links: DataFrame) -> DataFrame:
    """``id, parent, first, turn`` per reply.

    Each round doubles how far up a reply sees. Replies that see the beginning
    of their conversation leave the rounds, so only long conversations go on.
    """
    waiting = links.select("id", "parent", F.col("parent").alias("first"), F.lit(1).alias("turn"), F.lit(False).alias("done"))
    placed = waiting.where("done")
    while True:
        above = waiting.unionByName(placed).select(*[F.col(c).alias(f"_{c}") for c in ("id", "first", "turn", "done")])
        seen = stored(waiting.join(above, F.col("first") == F.col("_id"), "left").select(
            "id", "parent", F.coalesce("_first", "first").alias("first"), (F.col("turn") + F.coalesce("_turn", F.lit(0))).alias("turn"),
            F.coalesce("_done", F.lit(True)).alias("done")), "reply-chains")
        placed, waiting = placed.unionByName(seen.where("done")), seen.where("not done")
        if waiting.isEmpty():
            return placed.drop("done")
