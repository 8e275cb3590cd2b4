"""Tests for reconstructing conversation threads from quoted replies. All messages are synthetic."""

from patronage.llm.quotations import build_conversations, split_quotes
from patronage.sources.workspace import create_small_table
from tests.llm.corpora import make_random_text

SCHEMA = "message_id bigint, sent int, role string, text string, forum string"


def infer_parent_ids(spark, texts: list[str]) -> list[int | None]:
    messages_df = create_small_table(
        spark, [(n, n, "user", text, "a") for n, text in enumerate(texts)], SCHEMA
    )
    return [
        row.parent_id
        for row in build_conversations(messages_df).orderBy("message_id").collect()
    ]


def test_parses_quote_levels_and_drops_attribution_lines():
    text = "Kim wrote:\r\n\r\n> Ash wrote:\n> > deep\n>> deeper\n> middle\nmine, a > b\nand then I wrote:"
    assert split_quotes(text) == [
        (0, ""),
        (2, "deep\ndeeper"),
        (1, "middle"),
        (0, "mine, a > b\nand then I wrote:"),
    ]


def test_links_replies_to_parents_and_strips_quotes(spark):
    long_text = make_random_text(1, 30_000)
    messages = [
        (1, 10, "user", "How do I sort a list? It has dates.", "a"),
        (
            2,
            20,
            "assistant",
            "Kim wrote:\n> how do I\n> SORT a list?\n\nUse a key.",
            "a",
        ),
        (3, 30, "user", ">> How do I sort a list?\n> Use a key.\nThanks!", "a"),
        (4, 40, "assistant", "Parse them first.\n> It has dates.\nThen sort.", "a"),
        (5, 50, "user", "> > Use a key.\n> A lost message.\nI agree.", "a"),
        (6, 60, "user", "> Use a key.\nThat was said elsewhere.", "b"),
        (7, 5, "user", "> Use a key.\nThat was said later.", "a"),
        (8, 70, "user", "Thanks!", "a"),
        (9, 70, "user", "> Thanks!\nWelcome.", "a"),
        (9, 70, "user", "> Thanks!\nWelcome.", "a"),
        (None, None, None, None, None),
        (10, 80, "user", long_text, None),
        (11, 90, "user", f"> {long_text}", None),
        (12, 95, "user", "> Myself.\nMyself.", None),
    ]
    messages_df = create_small_table(spark, messages, SCHEMA).selectExpr(
        "*", "0 AS no", "0 AS scope", "0 AS turn", "0 AS _slice"
    )
    turns = (
        build_conversations(messages_df, scope=["forum"])
        .orderBy("conversation_id", "turn")
        .collect()
    )
    assert [(*row[:5], row.text) for row in turns] == [
        (None, 0, 0, None, None, ""),
        (1, 0, 0, 1, None, "How do I sort a list? It has dates."),
        (1, 1, 1, 2, 1, "Use a key."),
        (1, 2, 1, 4, 1, "Parse them first.\nThen sort."),
        (1, 3, 2, 3, 2, "Thanks!"),
        (1, 4, 2, 5, 2, "I agree."),
        (6, 0, 0, 6, None, "That was said elsewhere."),
        (7, 0, 0, 7, None, "That was said later."),
        (8, 0, 0, 8, None, "Thanks!"),
        (8, 1, 1, 9, 8, "Welcome."),
        (10, 0, 0, 10, None, long_text),
        (10, 1, 1, 11, 10, ""),
        (12, 0, 0, 12, None, "Myself."),
    ]
    assert turns[2].formatted == "<|im_start|>assistant\nUse a key.<|im_end|>\n"


def test_conversations_with_identical_middle_turns_are_not_merged(spark):
    texts = [f"Question {n}?" for n in range(30)]
    for reply in ("Let me think.", "Please continue.", "Answer {}."):
        texts += [
            "> " + text.replace("\n", "\n> ") + "\n" + reply.format(n)
            for n, text in enumerate(texts[-30:])
        ]
    assert infer_parent_ids(spark, texts) == [None] * 30 + list(range(90))


def test_later_partial_quote_match_is_not_chosen_as_parent(spark):
    expected = {
        "That is a very good question. Use a key. Then sort.": None,
        "That is a very good question. Nobody knows.": None,
        "Use a key. Or knock.": None,
        "Shuffle. Then sort.": None,
        "> That is a very good question. Use a key. Then sort.\nAll of it.": 0,
        "> That is a very good question. Use a key.\nIts beginning.": 0,
        "> That is a very good question.\nIn between.\n> Snipped. Then sort.\nIts end.": 0,
        "> That is a very good question. Use a key.\nOne message.\n> Shuffle.\nAnd another.": 0,
        "> That is a very good question.\nEither of two.": 1,
    }
    assert infer_parent_ids(spark, list(expected)) == list(expected.values())


def test_long_reply_chain_forms_one_conversation(spark):
    chain = [(100 - n, n, "user", f"> step {n - 1}\nstep {n}", "a") for n in range(40)]
    turns = (
        build_conversations(create_small_table(spark, chain, SCHEMA))
        .orderBy("turn")
        .collect()
    )
    assert [row[:4] for row in turns] == [(100, n, n, 100 - n) for n in range(40)]


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(create_small_table(spark, [], SCHEMA)).collect() == []
