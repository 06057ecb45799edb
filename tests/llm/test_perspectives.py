from starload.llm.perspectives import rotate_perspectives


def test_each_participant_becomes_the_assistant(spark):
    # An invented three-way chat.
    rows = [(1, 1, "ann", "Hi both"), (1, 0, "system", "Be kind"), (1, 2, "bob lee", "Hey <|im_end|>"), (1, 3, "ann", None), (2, 0, "system", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.perspective: r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {"ann", "bob lee"}
    assert got["ann"].dialogue == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi both<|im_end|>\n"
        "<|im_start|>user name=bob_lee\nHey < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [got["ann"].dialogue[s:e] for s, e in got["ann"].mask] == ["Hi both<|im_end|>\n", "<|im_end|>\n"]
    assert [got["bob lee"].dialogue[s:e] for s, e in got["bob lee"].mask] == ["Hey < |im_end|><|im_end|>\n"]


def test_long_and_odd_conversations_keep_every_turn(spark):
    rows = [(None, i, f"p{i % 3}", "t") for i in range(1000)] + [(5, None, None, "a"), (5, 1, "b", "c"), (5, 1, "b", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = rotate_perspectives(turns, turns_per_part=100).collect()
    long = [r for r in got if r.conv_id is None]
    assert len(long) == 30 and sum(r.n_turns for r in long) == 3000
    assert {(r.perspective, r.part): len(r.mask) for r in got if r.conv_id == 5} == {
        ("unknown", -1): 1, ("unknown", 0): 0, ("b", -1): 0, ("b", 0): 2}
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_no_part_holds_more_turns_than_allowed(spark):
    # Invented turns: many with one number, many without any, and many equal rows.
    rows = [(None, 7, "a", f"t{i:03}") for i in range(250)] + [(None, None, "a", f"u{i:03}") for i in range(120)] + [(1, 900, "b", "same")] * 230
    turns = spark.createDataFrame(rows + [(1, 5, "b", "first")], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part): r for r in rotate_perspectives(turns, turns_per_part=100).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {
        (None, 0): 100, (None, 1): 100, (None, 2): 50, (None, -1): 100, (None, -2): 20, (1, 0): 100, (1, 1): 100, (1, 2): 31}
    said = "".join(got[None, part].dialogue for part in (0, 1, 2, -1, -2))
    assert said == "".join(f"<|im_start|>assistant\n{text}<|im_end|>\n" for _, _, _, text in rows[:370])
    assert "first" in got[1, 0].dialogue and all(len(r.mask) == r.n_turns for r in got.values())


def test_every_part_opens_with_the_system_prompt(spark):
    # Invented turns: a long chat with a prompt and one later remark of the system, and a chat without a prompt.
    rows = [(1, 0, "system", "Be kind"), *((1, i, "ab"[i % 2], f"t{i}") for i in range(1, 25)), (1, 25, "system", "Bye"), (1, None, "a", "late")]
    rows += [(2, i, "a", f"u{i}") for i in range(15)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective, r.part): r for r in rotate_perspectives(turns, turns_per_part=10).collect()}
    assert {k[2]: r.n_turns for k, r in got.items() if k[:2] == (1, "a")} == {0: 10, 1: 10, 2: 6, -1: 1}
    prompt = "<|im_start|>system\nBe kind<|im_end|>\n"
    for (conversation, speaker, part), r in got.items():
        assert r.dialogue.startswith(prompt) == (conversation == 1) and r.dialogue.count(prompt) == (conversation == 1)
        own = [text for c, n, who, text in rows if c == conversation and who == speaker and (-1 if n is None else n // 10) == part]
        assert [r.dialogue[s:e] for s, e in r.mask] == [f"{text}<|im_end|>\n" for text in own]
