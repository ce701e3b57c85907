"""Conversations from made-up mails."""

import random

from procurelens.llm.quote_threads import conversations, parse_quotes, passage_names


def test_quote_levels():
    own, quotes = parse_quotes("Yes.\nOn Monday, Kim wrote:\n> Shall we?\n>> Lunch\n> > today?\n>>> older\n\nBye")
    assert (own, quotes) == ("Yes.\n\nBye", ["Shall we?", "Lunch\ntoday?"])


def test_replies_follow_their_originals(spark):
    rows = [(1, "Hello all"), (2, "Hello all"), (3, "Re one\n> hello  ALL"), (4, "Hello all"), (5, "Deeper\n> Re one\n> > Hello all"),
            (6, "Other branch\n> Hello all"), (7, "No such\n> original"), (8, None), (9, ""), (10, "> "), (11, "Empty quote\n> \n>"),
            (12, "Deepest\n> Deeper\n>> Re one\n>>> Hello all"), (None, "lost"), (1, "Hello all")]
    found = {r.message_id: (r.conversation_id, r.parent_id, r.turn, r.text)
             for r in conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None, 0, "Hello all"), 2: (2, None, 0, "Hello all"), 3: (2, 2, 1, "Re one"), 4: (4, None, 0, "Hello all"),
                     5: (2, 3, 2, "Deeper"), 6: (4, 4, 1, "Other branch"), 7: (7, None, 0, "No such"), 8: (8, None, 0, ""),
                     9: (9, None, 0, ""), 10: (10, None, 0, ""), 11: (11, None, 0, "Empty quote"), 12: (2, 5, 3, "Deepest")}


def test_usual_ways_to_quote(spark):
    rows = [(1, "First part.\n\nSecond part."), (2, "Fine.\n> First part.\n>\n> Second part."), (3, "Agreed\n> Fine."), (4, "Only this\n> Second part."),
            (5, "Sure.\nOn Monday, 3 June 2024, Kim of the office\nwrote:\n> Agreed\n> > Fine."), (6, "Fine."), (7, "So\n> Fine.\n> > First part.\n> >\n> > Second part.")]
    found = {r.message_id: (r.parent_id, r.text) for r in conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    # The last reply's quote names message 2, though message 6 has the same words.
    assert found == {1: (None, "First part.\n\nSecond part."), 2: (1, "Fine."), 3: (2, "Agreed"), 4: (1, "Only this"), 5: (3, "Sure."), 6: (None, "Fine."), 7: (2, "So")}


def test_links_equal_looking_at_every_earlier_message(spark):
    draw = random.Random(4)
    texts = []
    for i in range(150):
        own = draw.choice(["yes", "no", "see below", f"point {i}", f"point {i}\n\nyes"])
        quoted = [parse_quotes(draw.choice(texts)) for _ in range(draw.random() < 0.8 and i > 0)]
        lines = [f"> {x}" for q in quoted for x in draw.choice([q[0], q[0].split("\n\n")[0]]).split("\n")]
        lines += [f"> > {x}" for q in quoted if draw.random() < 0.6 for x in q[1][0].split("\n")]
        texts.append("\n".join([own, *lines]))
    expected = {}
    for i, text in enumerate(texts):
        _, (first, second) = parse_quotes(text)
        wanted = set(passage_names(first, second))
        earlier = [(j, wanted & set(passage_names(own, quote))) for j in range(i) for own, (quote, _) in [parse_quotes(texts[j])]]
        fits = [(min(same)[0], -j) for j, same in earlier if same]
        expected[i] = -min(fits)[1] if fits else None
    found = {r.message_id: r.parent_id for r in conversations(spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")).collect()}
    assert found == expected


def test_long_chains_and_empty_tables(spark):
    rows = [(i, f"m{i}" + (f"\n> m{i - 1}" if i else "") + (f"\n> > m{i - 2}" if i > 1 else "")) for i in range(70)]
    found = conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert all((r.conversation_id, r.turn) == (0, r.message_id) for r in found) and len(found) == 70
    assert conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0
