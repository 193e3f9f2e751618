from ordlake.llm.transcripts import parse_transcripts

# The chats are made up for the tests.
LABELLED = [
    (1, "User: Hi there\n\nAssistant: Hello.\nHow can I help?\n\nUser: Tell me more", ["user", None, "assistant", None, None, "user"]),
    (2, "System: Be kind.\n\nQ: Why?\n\nIt is so.\n\nQ: Really?", ["system", None, "user", None, "assistant", None, "user"]),
]
KNOWN = "conv_id long, text string, openings array<string>"


def turns(spark, texts, labelled=LABELLED):
    transcripts = spark.createDataFrame([(i, text, "x") for i, text in texts], "conv_id long, text string, turns string")
    rows = parse_transcripts(transcripts, spark.createDataFrame(labelled, KNOWN)).collect()
    return {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["chat"]) for r in rows}


def test_marked_and_unmarked_turns(spark):
    found = turns(spark, [(1, "[human] What now?\nTell me.\n\n[ai] Note: wait.\n\nAnd then?\n\n**Agent:** Go on."), (2, "Customer: a\nAgent: b")])
    assert found[1][0][:2] == [("user", "What now?\nTell me."), ("assistant", "Note: wait.")]
    assert found[1][0][-1] == ("assistant", "Go on.") and found[2][0] == [("user", "a"), ("assistant", "b")]
    assert found[2][1] == "<|user|>\na\n<|end|>\n<|assistant|>\nb\n<|end|>\n"


def test_text_that_looks_like_a_marker_stays(spark):
    said = ["https://example.com/page has it.", "Summary: sales rose.", "A) red\nB) blue", "[a] one\u2028[b] two"]
    found = turns(spark, [(i, f"User: Tell me.\n\n{text}\n\nUser: Thanks") for i, text in enumerate(said)])
    for i, text in enumerate(said):
        assert "\n\n".join(t for _, t in found[i][0]).replace("\n\n", "\n") == f"Tell me.\n{text}\nThanks"
    assert found[1][0][1] == ("assistant", said[1])


def test_odd_transcripts(spark):
    found = turns(spark, [(1, None), (2, ""), (3, " \n "), (None, "User: x"), (4, "User: " + "long line\n" * 20_000)])
    assert found[1] == found[2] == found[3] == ([], "") and found[None][0] == [("user", "x")]
    assert found[4][0][0][0] == "user"
    assert turns(spark, []) == {}
    assert turns(spark, [(1, "User: a\n\nAssistant: b")], labelled=[])[1][0] == [("user", "a"), ("assistant", "b")]
