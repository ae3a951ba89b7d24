"""Document quality from a linear-chain model over the lines.

A conditional random field labels each line good or bad from features of the
line and of its neighbours, and from the label next to it. A document's quality
is the mean probability of its lines to be good, weighted by their length, put
on the scale of the labels by a logistic curve.

Labels are known for whole documents only. Training starts with each line
labelled as its document is; then the lines of bad documents that look good to
the model are relabelled, and the model is fitted again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from marketlake.llm.words import Slice, slices

#: Labelled documents that a model is fitted on, at most; they are collected.
SAMPLE = 3000

_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".,;:'\"?-()")
_KIND = np.full(256, len(_GROUPS), np.int64)  # other signs
_KIND[128:] = len(_GROUPS) + 1  # letters beyond ASCII, for the most part
for _number, _group in enumerate(_GROUPS):
    _KIND[list(_group)] = _number
_KINDS = len(_GROUPS) + 2


def line_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all non-empty lines, and each text's lines as a
    range of them."""
    data, offsets = part.data, part.offsets
    ends = np.unique(np.concatenate([np.flatnonzero(data == 10), offsets]))
    starts, ends = ends[:-1] + (data[ends[:-1]] == 10 if len(data) else 0), ends[1:]
    starts, ends = starts[starts < ends], ends[starts < ends]
    lengths = ends - starts
    line = np.repeat(np.arange(len(starts)), lengths)
    at = np.arange(len(line)) + np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(starts) else starts, lengths)
    own = data[at]
    kind = _KIND[own]
    shares = np.bincount(line * _KINDS + kind, minlength=len(starts) * _KINDS).reshape(-1, _KINDS) / np.maximum(lengths, 1)[:, None]
    again = np.zeros(len(own))
    again[1:] = (own[1:] == own[:-1]) & (line[1:] == line[:-1])
    doubled = np.bincount(line, again, len(starts)) / np.maximum(lengths, 1)
    # Words, and those that repeat the word before them.
    place = np.searchsorted(starts, part.starts, "right") - 1
    stutters = np.flatnonzero((part.hashes[1:] == part.hashes[:-1]) & (place[1:] == place[:-1])) + 1
    words = np.bincount(place, minlength=len(starts)) + 1
    stuttered = np.bincount(place[stutters], minlength=len(starts)) / words
    own = np.column_stack([stuttered, np.log(lengths / words + 1) / 3, shares, np.sqrt(shares[:, [1, 2, 5]]), doubled, np.log1p(lengths) / 5, np.ones(len(starts))])
    bounds = np.searchsorted(starts, offsets)
    first, last = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    some = bounds[1:] > bounds[:-1]
    first[bounds[:-1][some]], last[bounds[1:][some] - 1] = True, True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([own, before, after]), lengths, bounds


def good_marginals(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains padded to one width.

    ``scores`` are log odds of each line (chains x lines), ``change`` the
    potentials of each pair of neighbouring labels. Returns the probability of
    each line to be good, and the expected number of each pair of labels.
    """
    count, width = scores.shape
    odds = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=-1)
    inside = np.arange(width) < lengths[:, None]
    ahead, behind = np.full((width, count, 2), 0.5), np.full((width, count, 2), 0.5)
    for t in range(width):
        ahead[t] = odds[:, t] * (ahead[t - 1] @ change if t else 1.0)
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        message = (odds[:, t + 1] * behind[t + 1]) @ change.T
        behind[t] = np.where(inside[:, t + 1, None], message / message.sum(axis=1, keepdims=True), 0.5)
    both = ahead * behind
    pairs = np.einsum("tni,ij,tnj->tnij", ahead[:-1], change, odds.transpose(1, 0, 2)[1:] * behind[1:])
    pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    return (both[..., 1] / both.sum(axis=-1)).T, (pairs * inside.T[1:, :, None, None]).sum(axis=(0, 1))


def _padded(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each range of ``values`` as a row, filled up with zeros."""
    lengths = np.diff(bounds)
    inside = np.arange(max(lengths, default=0)) < lengths[:, None]
    out = np.zeros((*inside.shape, *values.shape[1:]))
    out[inside] = values[bounds[0] : bounds[-1]] if len(lengths) else values[:0]
    return out


@dataclass
class LineModel:
    weights: np.ndarray
    change: np.ndarray
    scale: tuple[float, float]
    empty: float

    def lines(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each line's probability to be good; texts of like length go together."""
        scores, out = features @ self.weights, np.zeros(len(features))
        lengths = np.diff(bounds)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        while len(order):
            # As many texts as fit a million lines when padded to the longest of them.
            fits = max(1, int(np.searchsorted(lengths[order] * np.arange(1, len(order) + 1), 1_000_000, "right")))
            some, order = order[:fits], order[fits:]
            inside = np.arange(lengths[some[-1]]) < lengths[some][:, None]
            at = (bounds[some][:, None] + np.arange(inside.shape[1]))[inside]
            grid = np.zeros(inside.shape)
            grid[inside] = scores[at]
            out[at] = good_marginals(grid, lengths[some], self.change)[0][inside]
        return out

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Each text's score from 0 to 1; one without lines gets the share of
        good documents among the labelled ones."""
        out = np.full(len(texts), self.empty)
        for part in slices(texts):
            features, lengths, bounds = line_features(part)
            mean = _weighted(self.lines(features, bounds), lengths, bounds)
            some = np.flatnonzero(np.diff(bounds))
            out[part.first + some] = 1 / (1 + np.exp(-(self.scale[0] * mean[some] + self.scale[1])))
        return out


def _weighted(good: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[bounds])
    return total(good * lengths) / np.maximum(total(lengths), 1)


def _ascend(gradient, start: np.ndarray, steps: int) -> np.ndarray:
    """Adam, with the usual constants."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x


def fit(texts: list[str], labels: list[int]) -> LineModel:
    """A model of labelled texts; without both labels, one that scores all alike."""
    known = np.array(labels, float)
    share = float(known.mean()) if len(known) else 0.5
    parts = [line_features(part) for part in slices(pa.array([*texts, ""], pa.string()))]
    if share in (0.0, 1.0) or not len(known) or not sum(len(x[0]) for x in parts):
        return LineModel(np.zeros(parts[0][0].shape[1]), np.ones((2, 2)), (0.0, 40 * (share - 0.5)), share)
    features, lengths = np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])
    counts = np.concatenate([np.diff(x[2]) for x in parts])[:-1]
    some = counts > 0
    counts, known = counts[some], known[some]
    order = np.argsort(counts, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in order])
    features, lengths, counts, known = features[at], lengths[at], counts[order], known[order]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    # Padding stays small within groups of texts of like length.
    cuts = np.unique(np.linspace(0, len(counts), 9).astype(int))
    groups = [(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    labels, width = np.repeat(known, counts), features.shape[1]

    def gradient(x: np.ndarray) -> np.ndarray:
        out = -0.01 * x
        for a, b in groups:
            rows = slice(bounds[a], bounds[b])
            inside = np.arange(counts[b - 1]) < counts[a:b, None]
            good, pairs = good_marginals(_padded(features[rows] @ x[:width], bounds[a : b + 1] - bounds[a]), counts[a:b], np.exp(x[width:].reshape(2, 2)))
            out[:width] += features[rows].T @ (labels[rows] - good[inside]) / len(counts)
            new = np.isin(np.arange(bounds[a], bounds[b]), bounds[a:b])[1:]
            seen = (2 * labels[rows][:-1] + labels[rows][1:])[~new].astype(int)
            out[width:] += (np.bincount(seen, minlength=4) - pairs.ravel()) / len(counts)
        return out

    x = np.zeros(width + 4)
    for _ in range(2):
        x = _ascend(gradient, x, 60)
        model = LineModel(x[:width], np.exp(x[width:].reshape(2, 2)), (1.0, 0.0), share)
        good = model.lines(features, bounds)
        worst = np.repeat(np.minimum.reduceat(good, bounds[:-1]), counts)
        labels = np.where((np.repeat(known, counts) == 1) | ((good > 0.5) & (good > worst)), 1.0, 0.0)
    mean = _weighted(model.lines(features, bounds), lengths, bounds)
    curve = lambda x: np.array([(d := known - 1 / (1 + np.exp(-np.clip(x[0] * mean + x[1], -40, 40)))) @ mean, d.sum()]) / len(mean) - 1e-5 * x
    model.scale = tuple(_ascend(curve, np.zeros(2), 1500).tolist())
    return model


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Fits on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``sample`` labelled ids are used, picked by a hash of the id.
    """
    picked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = sorted(rows.collect())
    return fit([x["text"] or "" for x in rows], [x["quality"] for x in rows])


def quality(text: Column, model: LineModel) -> Column:
    """The score of each text, 0 to 1; higher is likelier good."""

    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.quality(texts))

    return score(text)
