"""Language identification with a small bidirectional recurrent network over bytes.

Two gated recurrent layers read the bytes of a text, one forwards and one
backwards; every byte gets a probability for each language, and their mean is
the document's. The network is trained here, in numpy, by backpropagation
through time on a bounded sample of labelled texts.

Texts are read whole, cut into windows of ``WINDOW`` bytes that the network
reads side by side. A very long text is many windows, not a long wait.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlog.llm.word_hashes import text_slices

WINDOW = 128
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights of both directions (first axis) and of the output.

    ``bytes``: what each byte adds to the reset gate, update gate and
    candidate (256 x 3 hidden); ``state``: the same for the state before;
    ``out``: from both states to the languages.
    """

    languages: list[str]
    bytes: np.ndarray
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.bytes, self.state, self.out, self.bias]


def new_network(languages: list[str], hidden: int, seed: int) -> Network:
    rng = np.random.default_rng(seed)
    make = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    return Network(languages, make(2, 256, 3 * hidden, scale=0.3), make(2, hidden, 3 * hidden, scale=0.3),
                   make(2 * hidden, len(languages), scale=0.3), np.zeros(len(languages), np.float32))


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _states(net: Network, texts: np.ndarray, side: int, trace: list | None = None) -> np.ndarray:
    """States of one direction after each byte: steps x windows x hidden. ``texts`` is steps x windows."""
    hidden = net.state.shape[1]
    table, recurrent = net.bytes[side], net.state[side]
    states = np.zeros((len(texts) + 1, texts.shape[1], hidden), np.float32)
    for step in range(len(texts)):
        h = states[step]
        given = table[texts[step] if side == 0 else texts[-1 - step]]
        kept = h @ recurrent
        gates = _gate(given[:, :2 * hidden] + kept[:, :2 * hidden])
        reset, update = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[:, 2 * hidden:] + reset * kept[:, 2 * hidden:])
        states[step + 1] = new + update * (h - new)
        if trace is not None:
            trace.append((reset, update, new, kept[:, 2 * hidden:]))
    return states


def position_probabilities(net: Network, texts: np.ndarray) -> np.ndarray:
    """Probability of each language at every byte: steps x windows x languages."""
    both = np.concatenate([_states(net, texts, 0)[1:], _states(net, texts, 1)[:0:-1]], axis=2)
    scores = both @ net.out + net.bias
    np.exp(scores - scores.max(axis=2, keepdims=True), out=scores)
    return scores / scores.sum(axis=2, keepdims=True)


def gradients(net: Network, texts: np.ndarray, labels: np.ndarray, used: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over the used positions and its gradients, by backpropagation through time."""
    hidden = net.state.shape[1]
    traces: list[list] = [[], []]
    states = [_states(net, texts, side, traces[side]) for side in (0, 1)]
    both = np.concatenate([states[0][1:], states[1][:0:-1]], axis=2)
    scores = both @ net.out + net.bias
    scores -= scores.max(axis=2, keepdims=True)
    chances = np.exp(scores)
    chances /= chances.sum(axis=2, keepdims=True)
    share = used / used.sum()
    columns = np.arange(texts.shape[1])
    loss = -float((np.log(chances[:, columns, labels] + 1e-9) * share).sum())
    error = chances
    error[:, columns, labels] -= 1
    error *= share[:, :, None]
    into = error @ net.out.T
    found = [np.zeros_like(w) for w in net.weights]
    found[2][:] = np.einsum("twh,twl->hl", both, error, optimize=True)
    found[3][:] = error.sum(axis=(0, 1))
    for side in (0, 1):
        recurrent = net.state[side]
        back = np.zeros((texts.shape[1], hidden), np.float32)
        for step in range(len(texts) - 1, -1, -1):
            at = step if side == 0 else len(texts) - 1 - step
            reset, update, new, kept = traces[side][step]
            h = states[side][step]
            back = back + into[at][:, side * hidden:(side + 1) * hidden]
            d_new = back * (1 - update) * (1 - new * new)
            d_update = back * (h - new) * update * (1 - update)
            d_reset = d_new * kept * reset * (1 - reset)
            d_given = np.concatenate([d_reset, d_update, d_new], axis=1)
            d_kept = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
            np.add.at(found[0][side], texts[at], d_given)
            found[1][side] += h.T @ d_kept
            back = back * update + d_kept @ recurrent.T
    return loss, found


def train(texts: list[str], labels: list[str], hidden: int = 8, steps: int = 400, windows: int = 128, seed: int = 5) -> Network:
    """Fit a network to labelled texts with Adam, on random windows of 8 to 64 bytes."""
    net = new_network(sorted(set(labels)), hidden, seed)
    rng = np.random.default_rng(seed)
    numbers = np.array([net.languages.index(label) for label in labels])
    by_language = [np.flatnonzero(numbers == i) for i in range(len(net.languages))]
    content = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    for step in range(1, steps + 1):
        width = int(rng.integers(8, 65))
        chosen = np.array([rng.choice(by_language[i]) for i in rng.integers(0, len(by_language), windows)])
        batch, used = np.full((width, windows), 32, np.uint8), np.zeros((width, windows), np.float32)
        for column, number in enumerate(chosen):
            text = content[number]
            first = int(rng.integers(0, max(1, len(text) - width + 1)))
            piece = text[first:first + width]
            batch[:len(piece), column], used[:len(piece), column] = piece, 1
        _, found = gradients(net, batch, numbers[chosen], used)
        size = float(np.sqrt(sum(float((g * g).sum()) for g in found)))
        rate = 0.02 * min(1.0, 2.0 * (1 - step / (steps + 1)))
        for weight, gradient, (mean, square) in zip(net.weights, found, moments, strict=True):
            gradient *= min(1.0, 1.0 / (size + 1e-9))
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return net


def train_on_sample(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                    per_language: int = 400, characters: int = 1000, **settings) -> Network | None:
    """Train on a fixed sample of ``per_language`` texts of each language, ``characters`` of each at most.

    The sample is the same in every run: the texts whose keys have the smallest
    hashes. Two scans find it, however many languages there are. The first one
    counts each language's texts, so that the second only sorts a few times as
    many as it keeps. A language of mostly repeated keys may give fewer texts,
    but one at least. None if no text has a label.
    """
    place = F.xxhash64(F.col(f"`{key}`")) / F.lit(2.0 ** 64) + 0.5  # 0 to 1
    labelled = docs.where(F.col(f"`{label}`").isNotNull() & has_letter(F.col(f"`{text}`"))) \
        .select(F.col(f"`{label}`").alias("lang"), place.alias("place"), F.col(f"`{text}`").alias("text"))
    bounds = labelled.groupBy("lang").agg(F.greatest(F.min("place"), 4.0 * per_language / F.count(F.lit(1))).alias("bound"))
    near = labelled.join(F.broadcast(bounds), "lang").where(F.col("place") <= F.col("bound")) \
        .select("lang", "place", F.substring("text", 1, characters).alias("text"))
    order = Window.partitionBy("lang").orderBy("place", "text")
    rows = near.withColumn("number", F.row_number().over(order)).where(F.col("number") <= per_language).select("text", "lang").collect()
    rows.sort()
    return train([r["text"] for r in rows], [r["lang"] for r in rows], **settings) if rows else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def _pooled(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content, offsets in text_slices(batch.column(1), 1 << 19):
                # Windows of each text, the last one filled up with spaces that do not count.
                sizes = np.diff(offsets)
                counts = -(-sizes // WINDOW)
                owner = np.repeat(np.arange(len(sizes)), counts)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                begins = offsets[:-1][owner] + number * WINDOW
                lengths = np.minimum(WINDOW, offsets[1:][owner] - begins)
                sums = np.zeros((len(sizes), len(net.languages)))
                # Windows of like length together, so that short texts cost little.
                order = np.argsort(lengths, kind="stable")
                for low in range(0, len(order), 1024):
                    some = order[low:low + 1024]
                    steps = np.arange(int(lengths[some].max()))[:, None]
                    used = steps < lengths[some]
                    windows = np.where(used, content[np.minimum(begins[some] + steps, len(content) - 1)], np.uint8(32))
                    np.add.at(sums, owner[some], np.einsum("twl,tw->wl", position_probabilities(net, windows), used.astype(np.float32)))
                chances = sums / np.maximum(sizes, 1)[:, None]
                best = chances.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array([net.languages[i] for i in best]),
                    pa.array(np.clip(chances[np.arange(len(best)), best], 0, 1)), batch.column(2).slice(first, len(sizes)),
                ], names=["id", "lang_pred", "score", "readable"])
    return run


def predict_language(docs: DataFrame, net: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The most probable language of every text: ``key`` (long), ``lang_pred`` and ``score`` (its mean probability).

    A NULL text or one without any letter is ``und`` with score 0, as is every
    text if there is no network. Only the text is looked at; repeated rows get
    the same answer.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"), has_letter(F.col(f"`{text}`")).alias("readable"))
    if net is None:
        return rows.select(F.col("id").alias(key), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    read = rows.mapInArrow(_pooled(net), "id long, lang_pred string, score double, readable boolean")
    return read.select(F.col("id").alias(key), F.when(F.col("readable"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                       F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"))
