"""All messages in these tests are synthetic."""

from dealwright.llm.quotations import build_conversations, parse_messages
from tests.llm.support import table

MESSAGE_SCHEMA = "message_id long, sent_at int, author string, text string"
QUESTION = "Does the nightly build still fail on the big cluster? I could not reproduce it at home."
ANSWER = "It fails whenever the disk is nearly full."


def collect_turns_by_message_id(spark, rows: list[tuple]) -> dict:
    conversations = build_conversations(
        table(
            spark, rows, MESSAGE_SCHEMA, clashing="level depth message position lines"
        )
    )
    conversations.explain()
    turns = conversations.collect()
    assert len(turns) == len(set(rows))
    return {turn.message_id: turn for turn in turns}


def test_parses_quote_levels_regardless_of_marker_spacing(spark):
    text = "Top.\r\nOn Monday, Kim wrote:\r\n> One\r\n> > Two\n>>two more\n  >>> Three\nBetween: 2 > 1\n>\n"
    [message] = parse_messages(
        table(spark, [(1, 1, "a", text)], MESSAGE_SCHEMA)
    ).collect()
    assert message.text == "Top.\nBetween: 2 > 1"
    assert [(passage.level, passage.characters) for passage in message.passages] == [
        (0, 3),
        (1, 3),
        (2, 10),
        (3, 5),
        (0, 9),
    ]


def test_reconstructs_thread_from_rewrapped_partial_and_nested_quotes(
    spark, spread, only_native_tables
):
    rewrapped = "> DOES the nightly build still\n> fail on the big cluster?  I could\n> not reproduce it at home."
    turns = collect_turns_by_message_id(
        spark,
        [
            (10, 1, "kim", QUESTION),
            (20, 2, "lee", "Lunch at noon, anyone?"),
            (11, 3, "max", f"On Monday, Kim wrote:\n{rewrapped}\n\n{ANSWER}"),
            (12, 4, "kim", f"Thanks!\n\n> Kim wrote:\n> > {QUESTION}\n>\n> {ANSWER}"),
            (13, 5, "lee", "> I could not reproduce it at home.\nNor could I."),
            (
                14,
                6,
                "max",
                f"> This message never reached the archive.\n>> {ANSWER}\nAgreed.",
            ),
            (15, 7, "ada", f"> Lunch at noon, anyone?\nYes.\n> {QUESTION}\nNo."),
            (30, 0, "eve", f"> {QUESTION}\nSent before its original."),
        ],
    )
    assert {
        message_id: (*turn[:3], turn.parent_id, turn.text)
        for message_id, turn in turns.items()
    } == {
        10: (10, 1, 0, None, QUESTION),
        11: (10, 2, 1, 10, ANSWER),
        13: (10, 3, 1, 10, "Nor could I."),
        15: (10, 4, 1, 10, "Yes.\nNo."),
        12: (10, 5, 2, 11, "Thanks!"),
        14: (10, 6, 2, 11, "Agreed."),
        20: (20, 1, 0, None, "Lunch at noon, anyone?"),
        30: (30, 1, 0, None, "Sent before its original."),
    }


def test_frequently_quoted_passage_links_to_latest_source_across_partitions(
    spark, spread
):
    greetings = [
        (n, n, "a", "Hello" if n % 150 == 0 else "> Hello") for n in range(300)
    ]
    reply_chain = [
        (1000 + n, 1000 + n, "b", f"> step {n - 1}\nstep {n}") for n in range(7)
    ]
    turns = collect_turns_by_message_id(spark, greetings + reply_chain)
    assert [turns[n][:2] for n in range(300)] == [
        (n // 150 * 150, n % 150 + 1) for n in range(300)
    ]
    assert [turns[1000 + n][:3] for n in range(7)] == [
        (1000, n + 1, n) for n in range(7)
    ]


def test_handles_edge_case_messages(spark):
    long_text = "\n".join(
        f"Line {n} of a very long message goes here.\n> aside {n}" for n in range(5000)
    )
    rows = [
        (1, None, None, None),
        (2, 1, "a", ""),
        (None, 1, "a", "No id."),
        (3, 2, "b", "> No id.\nRepeated."),
        (3, 2, "b", "> No id.\nRepeated."),
        (4, 3, "c", "Myself.\n> Myself."),
        (5, 4, "d", long_text),
        (6, 4, "e", "> Line 4999 of a very long message goes here."),
    ]
    turns = collect_turns_by_message_id(spark, rows)
    assert {message_id: turn.depth for message_id, turn in turns.items()} == {
        1: 0,
        2: 0,
        None: 0,
        3: 1,
        4: 0,
        5: 0,
        6: 1,
    }
    assert [turns[message_id].text for message_id in (1, 2, 3, 4, 6)] == [
        "",
        "",
        "Repeated.",
        "Myself.",
        "",
    ]
    assert (turns[6].parent_id, turns[5].text.count("\n")) == (5, 4999)


def test_empty_input_returns_no_turns(spark):
    assert collect_turns_by_message_id(spark, []) == {}
