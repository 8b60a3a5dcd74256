"""Token ids packed into fixed-length training rows.

Each task tokenises its documents and packs the pieces itself, so no text is
shuffled. Documents longer than a row are cut into row-length pieces and a rest;
nothing is dropped. Pieces go in decreasing size to the row with the least room
that still fits (best fit decreasing); a segment tree over the amounts of room
finds that row in a fixed number of steps.

An output row holds the token ids as little-endian 16-bit (or 32-bit) integers,
the cumulative segment lengths, the places where positions restart at zero, and
for each segment its document and offset there, so documents can be rebuilt.

Defined cases: null and empty texts consist of the end token alone. Texts of any length are encoded whole. Repeated rows
are packed each. A null key stays null. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

ROW_TOKENS = 2048
# A task packs this many tokens at a time, which bounds its memory.
GROUP_TOKENS = 16 << 20
RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
_SPACES = re.compile(r"\s\s")
# White space as the tokeniser sees it, in runs so long that its search for their end would overflow the stack.
_LONG_SPACES = re.compile("[ \\t-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


class WordCoder:
    """A byte-pair tokeniser that remembers the ids of words it has met.

    The split pattern never joins text across a single space, so a text can be
    encoded word by word; texts with runs of white space are encoded whole. A very
    long run is one piece but for its last character, which belongs to what follows.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece_coder = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.kind = np.uint16 if max(ranks.values()) + 1 < 1 << 16 else np.uint32

    def encode(self, text: str) -> bytes:
        if _SPACES.search(text):
            return np.array(self._spaced(text), self.kind).tobytes()
        first, *rest = text.split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        parts = [np.array(self.coder.encode_ordinary(first), self.kind).tobytes()]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = np.array(self.coder.encode_ordinary(" " + word), self.kind).tobytes()
            parts.append(ids)
        return b"".join(parts)

    def _spaced(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in _LONG_SPACES.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.coder.encode_ordinary(text[at : run.start()]) + self.piece_coder.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.coder.encode_ordinary(text[at:])


class RoomTree:
    """Open rows by the room they have left; ``take`` finds the least room that is enough."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(self.size)]
        self.open = [False] * (2 * self.size)

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        node = self.size + room
        while node and not self.open[node]:
            self.open[node] = True
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``need``, and that room; it leaves the tree."""
        node = self.size + need
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.open[node] = False
            node >>= 1
            while node and not (self.open[2 * node] or self.open[2 * node + 1]):
                self.open[node] = False
                node >>= 1
        return row, room


def pack(lengths: list[int], most: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (document, first token, number of tokens), none longer than ``most`` in all."""
    rows, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % most
        rows += [[(doc, at, most)] for at in range(0, whole, most)]
        if length > whole:
            rests.append((length - whole, doc, whole))
    tree = RoomTree(most)
    for size, doc, at in sorted(rests, key=lambda r: (-r[0], r[1])):
        found = tree.take(size)
        if found is None:
            rows.append([])
            found = len(rows) - 1, most
        row, room = found
        rows[row].append((doc, at, size))
        if room > size:
            tree.put(row, room - size)
    return rows


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", row_tokens: int = ROW_TOKENS
) -> DataFrame:
    """Packed rows of ``row_tokens`` ids; each document ends with the first id after ``ranks``."""
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def emit(keys: list[pa.Array], coded: list[bytes], width: np.dtype, end: int) -> Iterator[pa.RecordBatch]:
        names = pa.concat_arrays(keys)
        packed = pack([len(c) // width.itemsize for c in coded], row_tokens)
        for first in range(0, len(packed), 1024):
            ids, segments, resets, owner, offset = [], [], [], [], []
            for row in packed[first : first + 1024]:
                used = sum(size for *_, size in row)
                padding = np.full(row_tokens - used, end, width).tobytes()
                ids.append(b"".join(coded[d][at * width.itemsize : (at + size) * width.itemsize] for d, at, size in row) + padding)
                reach = np.cumsum([0] + [size for *_, size in row]).tolist()
                segments.append(reach)
                resets.append(reach if used < row_tokens else reach[:-1])
                owner.append([d for d, _, _ in row])
                offset.append([at for _, at, _ in row])
            counts = np.cumsum([0] + [len(o) for o in owner]).astype(np.int32)
            members = names.take(pa.array([d for o in owner for d in o], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.binary()),
                    pa.array(segments, pa.list_(pa.int32())),
                    pa.array(resets, pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(pa.array(counts), members),
                    pa.array(offset, pa.list_(pa.int64())),
                ],
                names=["token_ids", "segment_ends", "position_resets", "doc_ids", "doc_offsets"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(shared.value)
        width, end = np.dtype(coder.kind), max(shared.value.values()) + 1
        stop = np.array([end], width).tobytes()
        keys: list[pa.Array] = []
        coded: list[bytes] = []
        held = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                keys.append(part.column(0))
                for value in part.column(1).to_pylist():
                    coded.append(coder.encode(value or "") + stop)
                    held += len(coded[-1]) // width.itemsize
                if held >= GROUP_TOKENS:
                    yield from emit(keys, coded, width, end)
                    keys, coded, held = [], [], 0
        if coded:
            yield from emit(keys, coded, width, end)

    return rows.mapInArrow(
        run,
        "token_ids binary, segment_ends array<int>, position_resets array<int>, "
        f"doc_ids array<{kind}>, doc_offsets array<bigint>",
    )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte-pair ranks from a file of base64 tokens and numbers; by default one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` as packed rows of token ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_ranks())
