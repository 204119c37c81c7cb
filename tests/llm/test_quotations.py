"""Replies that quote parts of messages find their originals, however common the parts are.  All mail is made up."""

import random

import pytest
from pyspark.sql import functions as F

from tickertape.llm import quotations


@pytest.mark.parametrize("threads", [40, 3000])
def test_common_answers_with_part_of_a_question_find_their_thread(spark, threads):
    rows = []
    for i in range(threads):
        rows += [(4 * i, f"Where is parcel {i}?\n\nIt left depot {i} on Monday."),
                 (4 * i + 1, f"No idea\n\n> Where is parcel {i}?\n>\n> It left depot {i} on Monday."),
                 (4 * i + 2, f"Please ask\n\n> No idea\n>> Where is parcel {i}?")]
    got = quotations.conversations(spark.createDataFrame(rows, "message_id long, text string"))
    links = {r.message_id: r.reply_to for r in got.collect()}
    assert all(links[4 * i + 2] == 4 * i + 1 and links[4 * i + 1] == 4 * i for i in range(threads))


def _passages(message_id, text):
    found = set()
    for line in text.split("\n"):
        level = len(line) - len(line.lstrip(">"))
        found.add((level, line[level:]))
    return found


def test_links_do_not_depend_on_what_counts_as_frequent(spark):
    rng = random.Random(6)
    words = ["ok", "thanks", "see you there", "how are you", "the plan is fine", "no"]
    rows = []
    for i in range(250):
        # Each level says one line, so its lines, paragraphs and whole are the same passage.
        said = [">" * level + rng.choice(words) for level in range(rng.randint(1, 4))]
        rows.append((i, "\n".join(said)))
    messages = spark.createDataFrame(rows, "message_id long, text string")
    passages = quotations._passages(messages, "message_id", "text").checkpoint()
    replies = passages.where(F.exists("levels", lambda p: p["level"] > 0))
    held = [_passages(*row) for row in rows]
    wanted = {}
    for i, mine in enumerate(held):
        found = []
        for up in {level for level, _ in mine if level}:
            quoted = {(level - up, text) for level, text in mine if level >= up}
            found += [(-sum(len(text) for _, text in quoted & held[o]), up, o) for o in range(i)
                      if any(level == 0 for level, _ in quoted & held[o])]
        if found:
            wanted[i] = min(found)[2]
    for frequent in (0, 20, 10_000):
        got = quotations.link_by_passages(replies, passages, frequent)
        assert {r.message_id: r.reply_to for r in got.collect()} == wanted, frequent
