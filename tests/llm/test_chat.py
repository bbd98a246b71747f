"""Prefix trees of conversations.  All turns here are made up for the tests."""

import hashlib
from collections import defaultdict

from revtally.llm import chat

TEXTS = [
    "", None, "plain", "</s>[INST] ok [/INST]", "<\\/s> [\\\\INST] <<SYS>>x\n<</SYS>>", "<s><<s>[/INST]]", " lead\n", "\\", "é\U0001f600 $1 \\1",
]


def _rows():
    rows = []
    for conv in range(60):
        for turn in range(1 + conv % 5):
            role = ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, TEXTS[(conv // 12 if turn < 2 else conv) % len(TEXTS)]))
    rows += [(70, 0, "system", "be <<SYS>> brief"), (70, 1, None, "x"), (70, 2, "a b>>\n", TEXTS[3]), (70, None, "user", "first")]
    return rows + [rows[3], (None, 1, "user", "no id")]


def test_read_back_equals_input_and_shared_turns_appear_once(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    got = {r.conv_id: r for r in chat.formatted_conversations(df).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        turns.sort()
        whole = "".join(f"{r}\n{t}\n" for _, r, t in turns)
        loss = "".join(t for _, r, t in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest()), conv
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())

    trees = defaultdict(list)
    for n in chat.prefix_trees(df)[0].collect():
        trees[n.tree].append(n)
    prefixes = {tuple(t[1:] for t in turns[: k + 1]) for turns in want.values() for k in range(len(turns))}
    assert sum(len(n.turns) for runs in trees.values() for n in runs) == len(prefixes)
    for runs in trees.values():
        runs.sort(key=lambda n: n.start)
        at = 0
        for n in runs:
            assert n.start == at and n.length == sum(len(t.turn) for t in n.turns)
            assert sum(a.stop - a.start for a in n.ancestors) == n.position
            assert all(a.stop <= n.start for a in n.ancestors)
            for t in n.turns:
                at += len(t.turn)
                assert t.stop == at


def test_attention_covers_exactly_the_turns_above(spark):
    texts = {1: "abc", 2: "abd", 3: "ab", 4: "ae", 5: "abcf", 6: "abc", 7: "x", 8: "abdgh", 9: "abdgi"}
    rows = [(conv, turn, "user", word) for conv, turns in texts.items() for turn, word in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    trees, leaves = chat.prefix_trees(df)
    runs = trees.collect()
    turn = {(n.tree, t.stop): t.turn for n in runs for t in n.turns}
    paths = set()
    for n in runs:
        seen = "".join(
            turn[key][7] for key in sorted(turn) if key[0] == n.tree and any(a.start < key[1] <= a.stop for a in n.ancestors)
        )
        paths |= {seen + "".join(t.turn[7] for t in n.turns[: k + 1]) for k in range(len(n.turns))}
    assert paths == {turns[: k + 1] for turns in texts.values() for k in range(len(turns))}
    read = {r.conv_id: "".join(t.turn[7] for t in r.turns) for r in chat.read_back(trees, leaves).collect()}
    assert read == texts


def test_empty_table(spark):
    assert chat.formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
