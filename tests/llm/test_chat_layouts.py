"""Layouts with parts that say nothing new. All turns are made up for the tests."""

from __future__ import annotations

from epiframe.llm.chat_format import format_records, read_turns


def turns(records):
    formatted = format_records(records, "id")
    row = formatted.select(read_turns(formatted["formatted"]).alias("turns"), "known").first()
    return row.known, [tuple(turn) for turn in row.turns]


def test_an_empty_input_leaves_no_blank_lines(spark):
    records = spark.createDataFrame([(1, "Name a bird.", "", "Heron")],
                                    "id int, instruction string, input string, output string")
    assert turns(records) == (True, [("user", "Name a bird."), ("assistant", "Heron")])


def test_messages_count_where_a_prompt_stands_beside_them(spark):
    records = spark.createDataFrame(
        [(1, "Hi", [("user", "Hi"), ("assistant", "Hello")])],
        "id int, prompt string, messages array<struct<role: string, content: string>>")
    assert turns(records) == (True, [("user", "Hi"), ("assistant", "Hello")])
