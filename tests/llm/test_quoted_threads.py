"""Conversations rebuilt from quotes. All messages are made up for the test."""

import random

from punctuality.llm.quoted_threads import reply_conversations

SCHEMA = "message_id string, mailbox string, sent long, text string, depth string"


def test_replies_find_what_they_quote(spark):
    rows = [
        ("a", "m", 1, "Shall we meet?\nOn Monday?", None),
        ("b", "m", 2, "Yes.\n> Shall we  meet?\n> on monday", None),
        ("c", "m", 3, "> > Shall we meet?\n> > On Monday?\n> Yes.\n\nGood, at noon.", None),
        ("d", "m", 4, "No, Tuesday.\r\n>Shall we meet?\r\n>On Monday?", None),
        ("e", "m", 5, "I missed a mail.\n>> Good, at noon.", None),
        ("f", "other", 6, "Elsewhere\n> Yes.", None),
        ("g", "m", 7, "> quoted from nowhere\nHello", None),
        ("h", "m", None, None, None),
        (None, None, 9, "> Yes.", "x"),
    ]
    found = reply_conversations(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["message_id", "mailbox", "sent", "text", "conversation", "reply_to", "depth"]
    got = {r.message_id: (r.conversation, r.reply_to, r.depth, r.text) for r in found.collect()}
    assert got == {
        "a": ("a", None, 0, "Shall we meet?\nOn Monday?"),
        "b": ("a", "a", 1, "Yes."),
        "c": ("a", "b", 2, "Good, at noon."),
        "d": ("a", "a", 1, "No, Tuesday."),
        "e": ("a", "c", 3, "I missed a mail."),
        "f": ("f", None, 0, "Elsewhere"),
        "g": ("g", None, 0, "Hello"),
        "h": ("h", None, 0, None),
        None: (None, None, 0, ""),
    }


def test_repeated_texts_are_told_apart(spark):
    rows = [
        ("a1", "m", 1, "Lunch?", None),
        ("a2", "m", 2, "Thanks!\n> Lunch?", None),
        ("b1", "m", 3, "The report", None),
        ("b2", "m", 4, "Thanks!\n> The report", None),
        ("b3", "m", 5, "Welcome.\n> Thanks!\n> > The report", None),
        ("a3", "m", 6, "See you.\n> Thanks!\n> > Lunch?", None),
        ("b4", "m", 7, "Any time.\n> Thanks!", None),
    ]
    # Many more of one text, so that its quotes are looked up in several ranges.
    rows += [(f"c{i:04}", "n", i, "ok" if i % 2 else f"{i}\n> ok", None) for i in range(1, 4_000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = {r.message_id: r.reply_to for r in reply_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [links[i] for i in ("a1", "a2", "b1", "b2", "b3", "a3", "b4")] == [None, "a1", None, "b1", "b2", "a2", "b2"]
    assert all(links[f"c{i:04}"] == (None if i % 2 else f"c{i - 1:04}") for i in range(1, 4_000))


def test_long_chain_and_empty_table(spark):
    rows = [("0", "m", 0, "message 0", None)] + [(str(i), "m", i, f"message {i}\n> message {i - 1}", None) for i in range(1, 40)]
    found = reply_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.message_id, r.conversation, r.depth, r.text) for r in found] == [(str(i), "0", i, f"message {i}") for i in range(40)]
    assert reply_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parts_of_a_message_are_found(spark):
    rows = [
        ("a", "m", 1, "Shall we meet on Monday?\n\nThe room is booked.\nBring the plans.", None),
        ("x", "m", 2, "Another matter.\nThe room is cold.", None),
        ("b", "m", 3, "On Sunday, Ann wrote:\n> The room is booked.\nWhich one?", None),
        ("c", "m", 4, "> Shall we meet on Monday?\nYes.\n> Bring the plans.\nI will.", None),
        ("d", "m", 5, "On Tuesday, Bob wrote:\n> Which one?\nThe large one. She wrote:\nsee you", None),
        ("e", "m", 6, "Good.\n> I will.", None),
    ]
    found = {r.message_id: (r.reply_to, r.text) for r in reply_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: parent for i, (parent, _) in found.items()} == {"a": None, "x": None, "b": "a", "c": "a", "d": "b", "e": "c"}
    assert found["b"][1] == "Which one?" and found["d"][1] == "The large one. She wrote:\nsee you"


def test_one_id_at_several_times(spark):
    rows = [
        ("a", "m", 1, "First question", None),
        ("b", "m", 2, "An answer\n> First question", None),
        ("a", "m", 3, "First question, sent again\n> An answer", None),
        ("a", "m", 3, "First question, sent again\n> An answer", None),
    ]
    found = reply_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.message_id, r.conversation, r.reply_to) for r in found if r.message_id == "b") == [("b", "a", "a")]
    assert [(r.conversation, r.reply_to) for r in found if r.message_id == "a"] == [("a", None)] * 3


def test_links_match_a_search_through_all_messages(spark):
    """Every message has lines of its own and quotes some of an earlier one's."""
    rng = random.Random(9)
    said, rows, want = {}, [], {}
    for i in range(150):
        own = [f"line {i} {n} {rng.randrange(10**6)}" for n in range(rng.randint(1, 5))]
        quoted = rng.randrange(i) if i and rng.random() < 0.8 else None
        part = [] if quoted is None else sorted(rng.sample(range(len(said[quoted])), rng.randint(1, len(said[quoted]))))
        text = [*own, *(f"> {said[quoted][n]}" for n in part)]
        said[i], want[str(i)] = own, None if quoted is None else str(quoted)
        rows.append((str(i), "m", i, "\n".join(text), None))
    found = {r.message_id: r.reply_to for r in reply_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == want
