"""Chat records (all made up for these tests) of several layouts, through the template and back."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import chat_format as chat

# Made-up texts that imitate control strings, or end where a mark begins.
TRICKY = ["", "<|end|>", "<|start|>user<|message|>x", r"<\|end|>", r"<\\|", "a<", "|b", "\\", "plain\n\ntext", "<<||", "é<|ü"]


def read(df):
    return [(r["layout"], None if r["turns"] is None else [tuple(t) for t in r["turns"]]) for r in df.collect()]


def test_template_gives_back_what_was_said(spark):
    turns = [(role, text) for text in TRICKY for role in ("user", "assistant", "<|end|>")]
    df = spark.createDataFrame([(1, turns), (2, [])], f"id int, turns {chat.TURNS}")
    out = chat.format_turns(df).select("id", "segments", chat.parse_text(chat.formatted_text()).alias("back"),
                                       chat.learned_text().alias("learned")).orderBy("id").collect()
    assert [tuple(t) for t in out[0]["back"]] == turns and out[1]["back"] == []
    assert out[0]["learned"] == "".join(text for role, text in turns if role == "assistant")
    text = "".join(s["text"] for s in out[0]["segments"])
    assert text.count(chat.END) == text.count(chat.START) == len(turns)


def test_mixed_layouts_in_one_table(spark):
    records = spark.createDataFrame([
        ("hi", "yo", None, None, None, None, None),
        ("hi", "yo", "be brief", None, None, None, None),
        (None, None, None, "add", "1 2", "3", None),
        (None, None, None, "add", None, "3", None),
        (None, None, None, None, None, None, [("human", "a"), ("gpt", None), (None, "c")]),
        ("hi", None, None, None, None, "3", None),
        (None,) * 7,
    ], "prompt string, completion string, system string, instruction string, input string, output string, "
       "conversations array<struct<`from`:string,value:string>>")
    assert read(chat.read_turns(records)) == [
        ("prompt", [("user", "hi"), ("assistant", "yo")]),
        ("prompt", [("system", "be brief"), ("user", "hi"), ("assistant", "yo")]),
        ("instruction", [("user", "add\n\n1 2"), ("assistant", "3")]),
        ("instruction", [("user", "add"), ("assistant", "3")]),
        ("conversations", [("user", "a"), ("assistant", ""), ("", "c")]),
        (None, None), (None, None)]


def test_layouts_of_the_caller_and_clashing_columns(spark):
    own = [chat.Layout("dialogue", (chat.Listed("lines", "who", "what", (("bot", "assistant"),)),))]
    df = spark.createDataFrame([(1, "x", "y", [("bot", "hello")])], "id int, layout string, turns string, lines array<struct<who:string,what:string>>")
    assert read(chat.read_turns(df, own)) == [("dialogue", [("assistant", "hello")])]
    assert read(chat.read_turns(df)) == [(None, None)]


@pytest.mark.parametrize("empty", [False, True])
def test_rows_become_conversations(spark, empty):
    rows = [] if empty else [(1, 2, "assistant", "b"), (1, 0, "user", None), (1, None, "user", "last"), (1, 0, "user", None),
                             (2, 1, None, "x" * 300_000), (3, None, None, None)]
    df = spark.createDataFrame(rows, "conv int, turn int, role string, text string")
    gathered = chat.read_turns(chat.gather_turns(df, "conv", "turn", "role", "text"))
    got = {r["conv"]: r for r in chat.chat_digest(chat.format_turns(gathered), "conv").collect()}
    said = {} if empty else {1: [("user", ""), ("user", ""), ("assistant", "b"), ("user", "last")], 2: [("", "x" * 300_000)],
                             3: [("", "")]}
    assert set(got) == set(said)
    for conv, turns in said.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[conv]["n_turns"] == len(turns) and got[conv]["loss_chars"] == len(learned)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_no_python_on_the_way(spark):
    df = spark.createDataFrame([(1, 0, "user", "a")], "conv int, turn int, role string, text string")
    out = chat.chat_digest(chat.format_turns(chat.read_turns(chat.gather_turns(df, "conv", "turn", "role", "text"))), "conv")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and out.select(F.col("n_turns")).first()[0] == 1
