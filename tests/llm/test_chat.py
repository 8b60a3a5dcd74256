"""Chat windows read back and compared with their source. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from stopwise.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window string, tokens int"
# A vocabulary of single bytes: every byte is a token.
RANKS = {bytes([i]): i for i in range(256)}


def table(spark, turns):
    return spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(2)
    words = ["hello", "</s>", "<\\/s>", "<|im_end|>\n", "<|im_start|>user\n", "[INST]", "<<SYS>>", "\\", "é", "\n", "<", "[\\\\/INST]", " "]
    out = []
    for conv in range(60):
        first = ["system"] if conv % 3 == 0 else []
        for turn in range(rng.randrange(1, 30)):
            role = (first + ["user", "assistant"] * 20)[turn]
            out.append((conv, turn, role, "".join(rng.choice(words) for _ in range(rng.randrange(12)))))
    return out + [(70, 0, None, None), (70, None, "assistant", ""), (71, 0, "a b\n<s>", "x" * 5000), (71, 1, "assistant", " " * 100_000),
                  (72, 0, "user", "same"), (72, 0, "user", "same"), (None, 0, "assistant", "no key")]


def test_round_trip(spark, turns):
    windows = chat.chat_windows(table(spark, turns), RANKS, window_tokens=600, history_tokens=150)
    rows = windows.collect()
    got = {}
    for row in sorted(rows, key=lambda r: (str(r.conv_id), r.window)):
        assert row.n_tokens == len(row.text.encode())
        new = chat.read_window(row.text, row.n_repeated)
        assert row.n_tokens <= 600 or len(new) == 1
        every = chat.read_window(row.text)
        before = got.setdefault(row.conv_id, [])
        if row.window:
            system = before[:1] if before[0][0] == "system" else []
            history = every[len(system) : row.n_repeated]
            assert every[: len(system)] == system and (not history or before[-len(history) :] == history)
        before += new
        marked = [chat.unescaped(row.text[s.start : s.end]) for s in row.loss_spans]
        assert marked == [text for role, text in new if role == "assistant"]
    want = {}
    for conv, _, role, text in sorted(turns, key=lambda t: (-1 if t[1] is None else t[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got == want
    assert any(row.n_repeated > 1 for row in rows)
    for control in chat.CONTROLS[2:]:
        assert not any(control in row.text for row in rows)

    digests = {r.conv_id: r for r in chat.window_digests(windows).collect()}
    assert digests.keys() == want.keys()
    for conv, said in want.items():
        answers = "".join(text for role, text in said if role == "assistant")
        assert digests[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (digests[conv].n_turns, digests[conv].loss_chars) == (len(said), len(answers))
        assert digests[conv].loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()


def test_empty(spark):
    windows = chat.chat_windows(table(spark, []), RANKS)
    assert windows.count() == 0
    assert chat.window_digests(windows).count() == 0
