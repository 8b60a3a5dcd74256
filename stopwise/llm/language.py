"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window; each
keeps its strongest response (max pooling), and a softmax layer turns the
responses into one probability per language. The network is trained in numpy on
a bounded sample of labelled documents and then reads every window of every
text. A text's score is the mean over its windows, weighted by their length.

Defined cases: a text that is null, empty or without a letter is ``und`` with
score 0, and so is every text if no document is labelled. Repeated rows get the
same answer. Rows without a key are never held out. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.arrays import Slice, slices, small_latin

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
CODES = 64  # distinct byte codes that the filters see
# Training reads about this many documents of each language, and of each this many windows, spread over the whole text.
SAMPLE_PER_LANGUAGE = 1_000
SAMPLE_WINDOWS = 8


class Network(NamedTuple):
    languages: list[str]
    tables: list[np.ndarray]  # per width: (width, CODES, FILTERS), a filter's weight for each byte at each offset
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes as codes below CODES: 0 for what is no letter, 1 to 26 for a to z, the rest beyond ASCII."""
    table = np.zeros(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % (CODES - 27)
    return table[small_latin(data)]


def train(texts: list[str], labels: list[str], epochs: int = 8, seed: int = 5) -> Network:
    """Fit the network by Adam on random windows of the labelled texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    coded = [folded(np.frombuffer(t.encode(), dtype=np.uint8)) for t in texts]
    coded = [c if len(c) else np.zeros(1, np.uint8) for c in coded]
    units = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.3, (w, CODES, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [np.zeros(units, np.float32), rng.normal(0, 0.1, (units, len(languages))).astype(np.float32)]
    params += [np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(coded))
        for first in range(0, len(order), 64):
            rows = order[first : first + 64]
            batch = np.zeros((len(rows), WINDOW), np.uint8)
            for i, r in enumerate(rows):
                size = int(rng.integers(24, WINDOW + 1))
                at = int(rng.integers(0, max(1, len(coded[r]) - size + 1)))
                piece = coded[r][at : at + size]
                batch[i, : len(piece)] = piece
            pooled, places = [], []
            for width, table in zip(WIDTHS, params):
                n = WINDOW - width + 1
                response = sum(table[k][batch[:, k : k + n]] for k in range(width))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
            hidden = np.concatenate(pooled, axis=1) + params[-3]
            active = np.maximum(hidden, 0)
            logits = active @ params[-2] + params[-1]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(rows)), target[rows]] -= 1
            chance /= len(rows)
            back = (chance @ params[-2].T) * (hidden > 0)
            slopes = []
            for j, width in enumerate(WIDTHS):
                slope = np.zeros_like(params[j])
                part = back[:, j * FILTERS : (j + 1) * FILTERS]
                for k in range(width):
                    seen = np.take_along_axis(batch, places[j] + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), active.T @ chance, chance.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, params[: len(WIDTHS)], params[-3], params[-2], params[-1])


def paired(network: Network) -> list[list[np.ndarray]]:
    """Filter weights for two neighbouring bytes at once, which halves the look-ups."""
    out = []
    for table in network.tables:
        steps = [(table[k][:, None] + table[k + 1][None]).reshape(CODES * CODES, FILTERS) for k in range(0, len(table) - 1, 2)]
        out.append(steps + ([table[-1]] if len(table) % 2 else []))
    return out


def language_scores(part: Slice, network: Network, pairs: list[list[np.ndarray]]) -> np.ndarray:
    """Probability of each language for each row of a slice, over all its windows."""
    data = folded(part.data)
    size = np.diff(part.offsets)
    count = -(-size // WINDOW)
    row = np.repeat(np.arange(len(size)), count)
    first = part.offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    length = np.minimum(part.offsets[row + 1] - first, WINDOW)
    total = np.zeros((len(size), len(network.languages)))
    reach = np.arange(WINDOW)[:, None]
    for at in range(0, len(row), 128):
        some = slice(at, at + 128)
        # One column per window, so that pooling runs over whole rows of memory.
        window = data[np.minimum(first[None, some] + reach, len(data) - 1)].astype(np.int64)
        window[reach >= length[None, some]] = 0
        pair = window[:-1] * CODES + window[1:]
        pooled = []
        for width, tables in zip(WIDTHS, pairs):
            n = WINDOW - width + 1
            response = tables[0].take(pair[:n], axis=0)
            for k, table in enumerate(tables[1:], 1):
                response += table.take((window if len(table) == CODES else pair)[2 * k : 2 * k + n], axis=0)
            pooled.append(response.max(axis=0))
        logits = np.maximum(np.concatenate(pooled, axis=1) + network.bias, 0) @ network.output + network.output_bias
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        np.add.at(total, row[some], logits * length[some, None])
    total /= np.maximum(size, 1)[:, None]
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def held_out(key: Column) -> Column:
    """A fixed quarter of the keys, never used for training."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """About SAMPLE_PER_LANGUAGE labelled documents of each language, chosen by hash of the key."""
    labelled = docs.where(docs[lang].isNotNull() & docs[text].isNotNull() & ~held_out(docs[key]))
    sizes = [(r[0], r[1]) for r in labelled.groupBy(lang).count().collect()]
    # Hashes fill the whole range of 64 bits, so a share of it works for any number of documents.
    draw = F.xxhash64(docs[key])
    chosen = F.lit(False)
    for name, count in sizes:
        bound = -(1 << 63) + int((1 << 64) * min(1.0, SAMPLE_PER_LANGUAGE / count)) - 1
        chosen = chosen | ((docs[lang] == name) & (draw <= F.lit(bound)))
    part = F.length(docs[text]) / SAMPLE_WINDOWS

    def window(i: Column) -> Column:
        """A window that begins at a random place in the i-th part of the text."""
        start = F.floor((i + F.pmod(F.xxhash64(docs[key], i), F.lit(1_000)) / 1_000) * part)
        return F.substring(docs[text], (start + 1).cast("int"), F.lit(WINDOW))

    short = F.length(docs[text]) <= SAMPLE_WINDOWS * WINDOW
    windows = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_WINDOWS - 1)), window)
    pieces = F.when(short, F.array(docs[text])).otherwise(windows)
    return labelled.where(chosen).select(docs[key].alias("k"), docs[lang].alias("lang"), F.concat_ws(" ", pieces).alias("text"))


def identify_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: whether it was held out, its predicted language and that language's probability."""
    sample = sorted(training_sample(docs, key, text, lang).collect(), key=lambda r: (str(r.k), r.text))
    network = train([r.text for r in sample], [r.lang for r in sample]) if sample else None
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.select(docs[key], held_out(docs[key]).alias("held_out"), docs[text].alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        pairs = paired(network) if network else []
        for batch in batches:
            names, scores = [], []
            for part in slices(batch.column(2)):
                n = len(part.offsets) - 1
                lettered = _has_letter(part)
                if network is None or not len(part.data):
                    names += [UNKNOWN] * n
                    scores.append(np.zeros(n))
                    continue
                chance = language_scores(part, network, pairs)
                best = chance.argmax(axis=1)
                names += [network.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores.append(np.where(lettered, chance.max(axis=1), 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                names=[key, "held_out", "lang_pred", "score"],
            )

    return rows.mapInArrow(predict, f"`{key}` {kind}, held_out boolean, lang_pred string, score double")


def _has_letter(part: Slice) -> np.ndarray:
    data = part.data | 0x20
    sums = np.concatenate([[0], np.cumsum((data >= ord("a")) & (data <= ord("z")) & (part.data < 128))])
    found = sums[part.offsets[1:]] > sums[part.offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document in ``folder``."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
