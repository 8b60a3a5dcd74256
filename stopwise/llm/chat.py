"""Conversations formatted as training windows of a limited number of tokens.

Each turn becomes ``<|im_start|>role``, its text on the next lines, and ``<|im_end|>``. Control strings of common
templates inside a text get a backslash after their first character (one more, if they have some), so that no text can end
its turn, and :func:`read_windows` can take them out again. The role is written URL-encoded.

A window holds whole turns. Prefix sums of their tokens say how many follow until the budget is spent. Each later
window begins with the conversation's system turn and with the last turns before it, as far as the limit for
history and the budget allow. Only assistant texts that no earlier window has are marked for the loss.

Windows are chosen from token counts alone, in one pass over sorted numbers that remembers no more than the history.
The texts are joined to them and put together window by window, so a conversation of any length is spread over the tasks.

Defined cases: turns of one conversation come by turn number (null first), equal ones in a fixed order, and repeated rows
are turns of their own. A null text or role is empty. A turn that is longer than the budget gets a window to
itself, behind the system turn, and is not cut. Only a first turn with the role system is repeated in every window. A null
conversation key is one conversation. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.packing import WordCoder
from stopwise.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings with which common chat templates mark turns, texts and system prompts.
CONTROLS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
# Texts are tokenised in slices, so that a long run of spaces does no harm.
SLICE_CHARS = 4096

_BEHIND = "(?=" + "|".join(re.sub(r"([|\[\]])", r"\\\1", control[1:]) for control in CONTROLS) + ")"
_ESCAPE = r"([<\[])(\\*)" + _BEHIND
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _BEHIND)


def unescaped(text: str) -> str:
    """The text as it was before control strings in it were escaped."""
    return _UNESCAPE.sub(r"\1\2", text)


def formatted_turns(turns: DataFrame, ranks: dict[bytes, int], key: str, order: str, role: str, text: str) -> DataFrame:
    """Each turn with its formatted piece, the range of the text in it, and its number of tokens."""
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def token_count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = WordCoder(shared.value)
        width = coder.kind().itemsize

        def count(piece: str) -> int:
            return sum(len(coder.encode(piece[at : at + SLICE_CHARS])) for at in range(0, len(piece), SLICE_CHARS)) // width

        for pieces in batches:
            yield pieces.map(count).astype("int64")

    rows = turns.select(
        turns[key].alias("key"), turns[order].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text"),
    )
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    parts = rows.select(
        "key", "turn", F.xxhash64("role", "text").alias("tie"), "role", head.alias("head"),
        F.regexp_replace("text", _ESCAPE, r"$1\\$2").alias("body"), F.monotonically_increasing_id().alias("row"),
    )
    return parts.select(
        "row", "key", "turn", "tie", "role", F.concat("head", "body", F.lit(END)).alias("piece"),
        F.char_length("head").alias("text_from"), F.char_length("body").alias("text_chars"),
    ).withColumn("tokens", token_count("piece"))


def place_turns(budget: int, history: int):
    """A function that assigns sorted turns to windows: rows of turn, window, place in it, and whether it is new there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, key = False, None
        for batch in batches:
            out: list[tuple[int, int, int, bool]] = []
            for row, own, is_system, tokens in zip(*[column.to_pylist() for column in batch.columns]):
                if not started or own != key:
                    started, key = True, own
                    system: list[tuple[int, int]] = []
                    recent: deque[tuple[int, int]] = deque()
                    window = place = reach = begin = carried = kept = 0
                    if is_system:
                        system, carried, place = [(row, tokens)], tokens, 1
                        out.append((row, 0, 0, True))
                        continue
                reach += tokens  # the prefix sum of all turns but the system's
                if carried + reach - begin > budget and reach - tokens > begin:
                    window, begin = window + 1, reach - tokens
                    fixed = sum(size for _, size in system)
                    while recent and fixed + kept + tokens > budget:
                        kept -= recent.popleft()[1]
                    out += [(old, window, i, False) for i, (old, _) in enumerate([*system, *recent])]
                    place, carried = len(system) + len(recent), fixed + kept
                out.append((row, window, place, True))
                place += 1
                recent.append((row, tokens))
                kept += tokens
                while kept > history:
                    kept -= recent.popleft()[1]
            rows, windows, places, new = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(windows, pa.int64()), pa.array(places, pa.int32()), pa.array(new, pa.bool_())],
                names=["row", "window", "place", "is_new"],
            )

    return run


def chat_windows(
    turns: DataFrame,
    ranks: dict[bytes, int],
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """Formatted windows of every conversation.

    Columns: ``key``, ``window`` (from 0), ``text``, ``n_tokens``, ``n_repeated`` (its first turns that earlier windows have)
    and ``loss_spans``, the ranges of code points that count for the loss.
    """
    pieces = stored(formatted_turns(turns, ranks, key, order, role, text), "chat_turns")
    numbers = pieces.select("key", "turn", "tie", "row", (F.col("role") == "system").alias("is_system"), "tokens")
    in_order = numbers.repartition("key").sortWithinPartitions("key", "turn", "tie", "row")
    places = in_order.select("row", "key", "is_system", "tokens").mapInArrow(
        place_turns(window_tokens, history_tokens), "row bigint, window bigint, place int, is_new boolean"
    )
    before = Window.partitionBy("key", "window").orderBy("place")
    start = F.sum(F.char_length("piece")).over(before) - F.char_length("piece") + F.col("text_from")
    marked = F.col("is_new") & (F.col("role") == "assistant")
    span = F.when(marked, F.struct("start", (F.col("start") + F.col("text_chars")).alias("end")))
    return (
        pieces.join(places, "row").withColumn("start", start).groupBy("key", "window").agg(
            F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("parts"),
            F.sum("tokens").alias("n_tokens"),
            F.count_if(~F.col("is_new")).alias("n_repeated"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
        .select(F.col("key").alias(key), "window", F.array_join("parts.piece", "").alias("text"), "n_tokens", "n_repeated", "loss_spans")
    )


def read_window(text: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of every turn of a window but the repeated ones."""
    turns = []
    for piece in text.split(START)[1 + n_repeated :]:
        role, body = piece.removesuffix(END).split("\n", 1)
        turns.append((unquote_plus(role), unescaped(body)))
    return turns


def window_digests(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read back from their text, to compare with the source.

    ``turns_sha256`` covers role and text of every turn once, each followed by a line end; ``loss_sha256`` covers the texts
    marked for the loss. Windows are read one after the other, so long conversations need no more memory.
    """
    kind = windows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, current = False, None

        def closed() -> pa.RecordBatch:
            values = [current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([
                pa.field(key, batch.schema.field(0).type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
            ])
            done = []
            for own, text, n_repeated, spans in zip(*[column.to_pylist() for column in batch.columns]):
                if not started or own != current:
                    if started:
                        done.append(closed())
                    started, current = True, own
                    n_turns = loss_chars = chars = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, body in read_window(text, n_repeated):
                    turns.update(f"{role}\n{body}\n".encode())
                    n_turns += 1
                for span in spans:
                    counted = unescaped(text[span["start"] : span["end"]])
                    loss.update(counted.encode())
                    loss_chars += len(counted)
                chars += len(text)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if started:
            yield closed()

    in_order = windows.repartition(key).sortWithinPartitions(key, "window")
    return in_order.select(key, "text", "n_repeated", "loss_spans").mapInArrow(
        run, f"{key} {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
