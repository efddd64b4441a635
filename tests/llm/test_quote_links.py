"""Conversations rebuilt from made-up messages."""

import random

from emporia.llm.quote_links import linked_conversations, own_text, quote_levels


def test_quote_levels():
    text = "Yes.\nOn Monday A wrote:\n> Shall we?\n>> When?\n> > Today\n\nB"
    assert quote_levels(text) == [(0, "Yes.\nOn Monday A wrote:"), (1, "Shall we?"), (2, "When?\nToday"), (0, "\nB")]
    assert own_text(quote_levels(text)) == "Yes.\nB"


def test_conversations(spark):
    messages = {
        1: "Who comes to the  meeting?", 2: "I do.\n> who comes to the meeting?", 3: "Fine.\n> I do.\n> > Who comes to\n> > the meeting?",
        4: "Not me.\n> Who comes to the meeting?", 70_000: "Who comes to the meeting?", 70_001: "Me\n> Who comes to the meeting?",
        140_000: "Late\n> Who comes to the meeting?", 200_000: "?\n> words that nobody wrote", 200_001: None, 200_002: "",
        200_003: "long " * 50_000, 200_004: "ok\n> " + "long " * 50_000}
    rows = list(messages.items()) + [(None, "x"), (4, messages[4])]
    table = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "1 AS id", "2 AS depth")
    found = {r.message_id: tuple(r)[1:4] for r in linked_conversations(table).collect()}
    assert found == {1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 1), 70_000: (None, 70_000, 0),
                     70_001: (70_000, 70_000, 1), 140_000: (70_000, 70_000, 1), 200_000: (None, 200_000, 0),
                     200_001: (None, 200_001, 0), 200_002: (None, 200_002, 0), 200_003: (None, 200_003, 0),
                     200_004: (200_003, 200_003, 1)}
    texts = {r.message_id: r.text for r in linked_conversations(table).collect()}
    assert texts[3] == "Fine." and texts[200_000] == "?" and texts[200_001] == ""


def test_trimmed_quotes(spark):
    messages = {1: "We meet on Monday.\nBring the plans to the office.\nLunch is at noon.", 2: "Lunch is at noon.",
                3: "Ok\n> We meet on Monday.\n> Bring the plans to the office.", 4: "First part\nof it.\n\nSecond part.\n\nThird part.",
                5: "Yes\n> First part\n> of it.\n>\n> Second part.", 6: "Good\n> Bring the plans to the office.\n> Lunch is at noon."}
    table = spark.createDataFrame(list(messages.items()), "message_id long, text string")
    assert {r.message_id: r.parent_id for r in linked_conversations(table).collect()} == {
        1: None, 2: None, 3: 1, 4: None, 5: 4, 6: 1}


def test_long_chain_and_empty_table(spark):
    rows = [(k, f"word{k}" + (f"\n> word{k - 1}" if k > 3 else "")) for k in range(3, 40)]
    table = spark.createDataFrame(rows, "message_id long, text string")
    assert {(r.message_id, r.conversation_id, r.depth) for r in linked_conversations(table).collect()} == {
        (k, 3, k - 3) for k in range(3, 40)}
    assert linked_conversations(table.limit(0)).collect() == []


def test_common_lines_link_nothing(spark):
    """Mail with greetings and signatures; one reply quotes a message that nobody has, with a line that others hold."""
    messages = {1: "Hello all,\nthe new printer stands on the second floor.\nThanks!", 2: "Thanks!\nSee you tomorrow at the station.",
                3: "No idea.\n> Where did you put the blue folder with the contracts?\n> Thanks!",
                4: "Great\n> the new printer stands on the second floor.\n> Thanks!", 5: "Thanks!", 6: "You're welcome\n> Thanks!"}
    table = spark.createDataFrame(list(messages.items()), "message_id long, text string")
    assert {r.message_id: r.parent_id for r in linked_conversations(table).collect()} == {1: None, 2: None, 3: None, 4: 1, 5: None, 6: 5}


def test_matches_plain_linking(spark):
    """Made-up mail: each message has lines of its own between a greeting and a signature that all share."""
    rng = random.Random(2)
    own, texts, expected = {}, {}, {}
    for k in range(1, 120):
        own[k] = ["Hello,", *(f"message {k} says thing {rng.random()}" for _ in range(rng.randrange(1, 5))), "Best wishes"]
        answered = rng.choice([None, *range(max(1, k - 30), k)]) if k > 1 else None
        quote = [] if answered is None else rng.sample(own[answered], rng.randrange(1, len(own[answered]) + 1))
        quote += rng.choice([[], [], ["a line nobody wrote, longer than any other line in all of these messages" * 3]])
        texts[k] = "\n".join([*own[k], "", *(f"> {line}" for line in quote)])
        size = lambda lines: sum(len("".join(line.split())) for line in lines)
        known = size(line for line in quote if line.startswith("message"))
        whole = quote == own.get(answered)
        expected[k] = answered if quote and (2 * known > size(quote) or whole) else None
    table = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    assert {r.message_id: r.parent_id for r in linked_conversations(table).where("message_id > 15").collect()} == {
        k: v for k, v in expected.items() if k > 15}
