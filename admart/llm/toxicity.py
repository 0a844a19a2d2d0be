"""Toxicity scores from a small bidirectional recurrent network.

Each word enters the network as three numbers: how much more often toxic texts
hold the word, and the largest and the summed such figure over the runs of
four bytes inside it. The latter recognise unseen forms of a known stem. Two
gated recurrent passes, one in each direction, read windows of 24 words that
overlap by half; attention pools each window, and a text scores as its
highest window. The network and the figures are fitted in numpy on a bounded
sample of labelled texts; every text is scored whole, inside its own task,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.llm.text import Words, slices, words_of
from admart.sources.tables import ensure_checkpoint_dir

WINDOW, STRIDE, HIDDEN, INPUTS = 24, 12, 8, 3
#: Windows read side by side.
BATCH = 1 << 13
#: Buckets of the word and byte-run tables.
BUCKET_BITS = 20
#: Labelled texts used for fitting, of each label on average, and the longest among them in characters.
FIT_TEXTS, FIT_CHARS = 3000, 20_000

_RUN_VALUES = np.random.default_rng(7).integers(0, 1 << 32, (4, 256), dtype=np.uint32)


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, and of the run of four bytes at each byte; 0 where a word ends before."""
    data = np.concatenate([words.data, np.full(3, 32, np.uint8)])
    n = len(words.data)
    runs = _RUN_VALUES[0][data[:n]]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    whole = ~space[:n]
    for k in range(1, 4):
        runs = runs + _RUN_VALUES[k][data[k : n + k]]
        whole &= ~space[k : n + k]
    for k in range(1, 4):  # a text may begin without white space before it
        at = words.starts - k
        whole[at[at >= 0]] = False
    runs = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BUCKET_BITS)
    return (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.where(whole, runs | np.uint32(1), np.uint32(0)).astype(np.int32)


def _evidence(toxic, clean, share: float):
    """Log ratio of toxic to clean texts that hold something, 0 where none does."""
    return np.log((toxic + 4 * share) / (clean + 4 * (1 - share)) * ((1 - share) / share)).astype(np.float32) / 3


def _inputs(words: Words, of_words: np.ndarray, of_runs: np.ndarray) -> np.ndarray:
    """(words + 1, 3) network inputs from the figure of each word and each byte; the last row, zeros, pads windows."""
    x = np.zeros((len(words.starts) + 1, INPUTS), np.float32)
    if len(words.starts):
        x[:-1, 0] = of_words
        x[:-1, 1] = np.maximum.reduceat(of_runs, words.starts)
        x[:-1, 2] = np.add.reduceat(of_runs, words.starts) / 4
    return x


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and end of the text for every window, and each text's first window; an empty text has one."""
    count = 1 + np.maximum(0, -(-(np.diff(bounds) - WINDOW) // STRIDE))
    first = np.cumsum(count) - count
    start = np.repeat(bounds[:-1], count) + STRIDE * (np.arange(count.sum()) - np.repeat(first, count))
    return start, np.repeat(bounds[1:], count), first


def _soft(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _slope(y: np.ndarray) -> np.ndarray:
    """The derivative of _soft where it gave y."""
    return (1 - np.abs(y)) ** 2


class Network:
    """The fitted figures and weights; without both labels to learn from it scores every text 0."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
        self.w = {
            "in": draw(2, INPUTS, 3 * HIDDEN), "back": draw(2, HIDDEN, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "base": np.zeros(1, np.float32),
        }
        self.words = self.runs = None

    def read(self, x: np.ndarray, keep: bool = False):
        """Logit of each window of ``x`` (steps, windows, inputs); with ``keep`` also what ``learn`` needs."""
        w, steps = self.w, len(x)
        both = np.stack([x, x[::-1]], 1)
        h = np.zeros((2, x.shape[1], HIDDEN), np.float32)
        states, trail = np.empty((steps, x.shape[1], 2 * HIDDEN), np.float32), []
        for t in range(steps):
            given, own = both[t] @ w["in"] + w["bias"], h @ w["back"]
            gates = _soft(given[..., : 2 * HIDDEN] + own[..., : 2 * HIDDEN])
            stay, reset = np.split(0.5 + 0.5 * gates, 2, axis=-1)
            new = _soft(given[..., 2 * HIDDEN :] + reset * own[..., 2 * HIDDEN :])
            if keep:
                trail.append((h, own[..., 2 * HIDDEN :], gates, stay, reset, new))
            h = new + stay * (h - new)
            states[t, :, :HIDDEN], states[steps - 1 - t, :, HIDDEN:] = h[0], h[1]
        weight = states @ w["attend"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[..., None] * states).sum(0)
        logit = pooled @ w["out"] + w["base"]
        return (logit, (both, states, trail, weight, pooled)) if keep else logit

    def learn(self, x: np.ndarray, y: np.ndarray, moments: dict, rate: float) -> None:
        """One step of gradient descent with moment estimates on windows ``x`` and their labels."""
        w = self.w
        logit, (both, states, trail, weight, pooled) = self.read(x, keep=True)
        d = (1 / (1 + np.exp(-logit)) - y) / len(y)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"], grad["base"] = d @ pooled, d.sum(keepdims=True)
        d_pooled = d[:, None] * w["out"]
        d_weight = weight * ((states - pooled) * d_pooled).sum(-1)
        grad["attend"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = weight[..., None] * d_pooled + d_weight[..., None] * w["attend"]
        d_h = np.zeros_like(trail[0][0])
        for t in reversed(range(len(x))):
            h, own, gates, stay, reset, new = trail[t]
            d_h = d_h + np.stack([d_states[t, :, :HIDDEN], d_states[len(x) - 1 - t, :, HIDDEN:]])
            d_new = d_h * (1 - stay) * _slope(new)
            d_gates = 0.5 * np.concatenate([d_h * (h - new), d_new * own], -1) * _slope(gates)
            d_given = np.concatenate([d_gates, d_new], -1)
            d_own = np.concatenate([d_gates, d_new * reset], -1)
            grad["in"] += both[t].transpose(0, 2, 1) @ d_given
            grad["bias"] += d_given.sum(1, keepdims=True)
            grad["back"] += h.transpose(0, 2, 1) @ d_own
            d_h = d_h * stay + d_own @ w["back"].transpose(0, 2, 1)
        n = moments["n"] = moments.get("n", 0) + 1
        for k, g in grad.items():
            m, v = moments.get(k, (0, 0))
            m, v = moments[k] = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w[k] = (w[k] - rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-6)).astype(np.float32)

    def logits(self, x: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), np.float32)
        for a in range(0, len(start), BATCH):
            out[a : a + BATCH] = self.read(_steps(x, start[a : a + BATCH], end[a : a + BATCH]))
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text of a column."""
        if self.words is None or not len(column):
            return np.zeros(len(column))
        words = words_of(column)
        of_words, of_runs = _buckets(words)
        start, end, first = _windows(words.bounds)
        best = np.maximum.reduceat(self.logits(_inputs(words, self.words[of_words], self.runs[of_runs]), start, end), first)
        return 1 / (1 + np.exp(-best.astype(float)))


def _steps(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    at = start + np.arange(WINDOW)[:, None]
    return x[np.where(at < end, at, len(x) - 1)]


def _held(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """How many texts of each label hold each word and each run: (words or runs, label, bucket)."""
    words, out = words_of(texts), np.zeros((2, 2, 1 << BUCKET_BITS), np.int32)
    for table, (buckets, cut) in zip(out, _lists(words)):
        for y, i, j in zip(toxic, cut, cut[1:]):
            table[int(y), np.unique(buckets[i:j])] += 1
    return out


def _lists(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """The buckets of words and of runs, each with the places where texts begin, then the end."""
    of_words, of_runs = _buckets(words)
    return [(of_words, words.bounds), (of_runs, np.append(words.starts, len(words.data))[words.bounds])]


def _own_inputs(texts: pa.Array, toxic: np.ndarray, held: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Network inputs of labelled texts, whose own words do not count, and the range of each text's words."""
    words, figures = words_of(texts), []
    for table, (b, cut) in zip(held, lists := _lists(words)):
        own_text = [_evidence(table[1][b[i:j]] - y, table[0][b[i:j]] - (1 - y), share) for y, i, j in zip(toxic.astype(np.float32), cut, cut[1:])]
        figures.append(np.concatenate(own_text))
    of_runs, first = lists[1][0], lists[1][1][0]
    figures[1][of_runs[first:] == 0] = 0
    return _inputs(words, figures[0], np.concatenate([np.zeros(first, np.float32), figures[1]])), words.bounds


def fit(texts: pa.Array, toxic: np.ndarray) -> Network:
    """Fit a network on texts labelled 1 (toxic) or 0."""
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if not 0 < share < 1:
        return Network()
    held = _held(texts, toxic)
    return _trained(held, *_own_inputs(texts, toxic, held, share), toxic, share)


def _trained(held: np.ndarray, x: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, share: float, rounds: int = 4, steps: int = 150) -> Network:
    """The network fitted on the inputs of labelled texts.

    A label says that something in the text is toxic, not where. Each round
    learns from the window of each text that scores highest so far, at first
    the one with the largest inputs. While fitting, a text's own words do not
    count towards their figures, as those of a new text would not.
    """
    model = Network()
    model.words, model.runs = (_evidence(table[1].astype(np.float32), table[0].astype(np.float32), share) for table in held)
    model.runs[0] = 0
    start, end, first = _windows(bounds)
    sums = np.concatenate([[0], np.cumsum(np.maximum(x[:, :2], 0).sum(1))])
    best = sums[np.minimum(start + WINDOW, end)] - sums[start]
    rng, moments = np.random.default_rng(5), {}
    weight_of = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    for turn in range(rounds):
        order = np.lexsort((best, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(start))))))
        top = order[np.append(first[1:], len(start)) - 1]
        for _ in range(steps):
            part = rng.choice(len(top), 256, p=weight_of / weight_of.sum())
            at = np.append(top[part], top[part[:1]])
            end_at = np.append(end[top[part]], start[top[part[:1]]])  # one window without words, which is clean
            model.learn(_steps(x, start[at], end_at), np.append(toxic[part], 0), moments, 0.02 / (1 + turn))
        best = model.logits(x, start, end)
    return model


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Network:
    """Fit on the texts that ``labels`` marks 1 or 0 by ``key``; other labels and repeated texts are left out.

    About FIT_TEXTS keys of each label are drawn by a hash of the key, and
    texts longer than FIT_CHARS are passed over, so the sample is equally
    small for any table. Executors read the texts; only figures reach the
    Spark driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("mark"))
    count = {r[0]: r[1] for r in marked.groupBy("mark").count().collect()}
    share = F.when(F.col("mark") == 1, FIT_TEXTS / count.get(1, 1)).otherwise(FIT_TEXTS / count.get(0, 1))
    drawn = marked.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000).groupBy(key).agg(F.max("mark").alias("mark"))
    rows = docs.where(F.length(text) <= FIT_CHARS).select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key)
    found = rows.groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("mark").alias("mark")).checkpoint()
    toxic, texts = found.agg(F.sum("mark"), F.count(F.lit(1))).first()
    if not toxic or toxic == texts:
        return Network()
    marks = lambda batch: batch.column("mark").to_numpy().astype(np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_held(batch.column("text"), marks(batch)) for batch in slices(batches, "text")), np.zeros((2, 2, 1 << BUCKET_BITS), np.int32)).ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "n"])

    cells = found.mapInArrow(counted, "cell int, n int").groupBy("cell").agg(F.sum("n").cast("int").alias("n")).toArrow()
    held = np.zeros(4 << BUCKET_BITS, np.int32)
    held[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    held = held.reshape(2, 2, -1)
    shared = docs.sparkSession.sparkContext.broadcast((held, toxic / texts))

    def figured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, bounds = _own_inputs(batch.column("text"), marks(batch), *shared.value)
            own = [x[i:j].astype(np.float16).tobytes() for i, j in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("h"), batch.column("mark"), pa.array(own, pa.binary())], ["h", "mark", "x"])

    sample = found.mapInArrow(figured, "h bigint, mark int, x binary").orderBy("h").toArrow()
    own = [np.frombuffer(x.as_buffer() or b"", np.float16).reshape(-1, INPUTS) for x in sample["x"]]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in own])])
    x = np.concatenate([*own, np.zeros((1, INPUTS), np.float16)]).astype(np.float32)
    return _trained(held, x, bounds, sample["mark"].to_numpy().astype(np.int64), toxic / texts)


def with_scores(docs: DataFrame, model: Network, text: str = "text", score: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` with the score of the whole text in a new last column.

    An empty or null text scores as a window without words. A column that
    already has the new column's name is replaced.
    """
    docs = docs.drop(score)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = shared.value.scores(batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, score])

    return docs.mapInArrow(run, schema)
