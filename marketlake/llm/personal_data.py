"""Personal data in texts: fixed patterns, and a tagger for other spellings.

The patterns find email addresses, IP addresses, card numbers and phone numbers
in their usual form. A character-level model adds those written differently
(digits in groups, no country code, brackets around dots): a bidirectional LSTM
scores each character, and a conditional random field over its scores picks the
best sequence of kinds. It reads overlapping windows; where two overlap, each
character takes the kind it has in the window it lies deeper in, so that spans
come out the same wherever windows begin.

A span must pass its kind's own test (digits, check sum, ranges), and all tests
ask for a digit or an @. Windows without either are not read, as nothing in them
could pass.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from marketlake.llm.graph import stored

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 96, 48
HIDDEN = 12
#: Texts whose lines the labelled examples are set into, at most.
SAMPLE = 400
#: Characters taken from each of them, at most.
EXCERPT = 20_000

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks around each @ only, which spares reading long words again and again."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _passes(kind: str, text: str) -> bool:
    """The test that a match of ``kind`` must pass."""
    digits = _DIGITS.sub("", text)
    if kind == "email":
        return "@" in text
    if kind == "ip":
        parts = _DIGITS.sub(" ", text).split()
        return len(parts) == 4 and all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by kind and start; ends are exclusive."""
    out = [("email", *x) for x in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if _passes(kind, m[0])]
    return out


# The tagger.

_SIGNS = " \n\t0@.-+()[]_,:;/'\"="
_OTHER = len(_SIGNS)  # then small letters, capitals, and padding


def _symbols(text: str) -> np.ndarray:
    """Characters as small numbers; digits are alike, and so are letters."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return _TABLE[np.minimum(points, 128)]


_TABLE = np.full(129, _OTHER, np.uint8)
for _i, _x in enumerate(_SIGNS):
    _TABLE[ord(_x)] = _i
_TABLE[ord("0") : ord("9") + 1] = _SIGNS.index("0")
_TABLE[ord("a") : ord("z") + 1] = _TABLE[128] = _OTHER + 1
_TABLE[ord("A") : ord("Z") + 1] = _OTHER + 2
_PADDING = _OTHER + 3
_LABELS = 1 + len(KINDS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Tagger:
    """Weights of both directions (first axis) and of the labels' transitions."""

    input: np.ndarray  # 2 x symbols x 4 hidden
    recurrent: np.ndarray  # 2 x hidden x 4 hidden
    output: np.ndarray  # (2 hidden + 1) x labels
    change: np.ndarray  # labels x labels

    @classmethod
    def new(cls, seed: int = 0) -> "Tagger":
        random = np.random.default_rng(seed)
        normal = lambda *shape: random.normal(0, 0.3, shape)
        return cls(normal(2, _PADDING + 1, 4 * HIDDEN), normal(2, HIDDEN, 4 * HIDDEN), normal(2 * HIDDEN + 1, _LABELS), np.zeros((_LABELS, _LABELS)))

    def weights(self) -> list[np.ndarray]:
        return [self.input, self.recurrent, self.output, self.change]

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Scores of the labels (windows x places x labels), and the states."""
        both = np.stack([windows, windows[:, ::-1]])
        hidden = cell = np.zeros((2, len(windows), HIDDEN))
        states = []
        for t in range(windows.shape[1]):
            gates = np.stack([self.input[d][both[d, :, t]] for d in (0, 1)]) + hidden @ self.recurrent
            keep, write, show = (_sigmoid(gates[..., i * HIDDEN : (i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[..., 3 * HIDDEN :])
            before, cell = cell, keep * cell + write * new
            shown = np.tanh(cell)
            states.append((hidden, before, keep, write, show, new, shown))
            hidden = show * shown
            states[-1] += (hidden,)
        steps = np.stack([x[-1] for x in states], axis=2)
        features = np.concatenate([steps[0], steps[1][:, ::-1], np.ones((*windows.shape, 1))], axis=-1)
        return features @ self.output, [both, states, features]

    def labels(self, windows: np.ndarray) -> np.ndarray:
        """The best sequence of labels for each window."""
        scores = self.read(windows)[0]
        best, came = scores[:, 0], []
        for t in range(1, windows.shape[1]):
            paths = best[:, :, None] + self.change
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        out = np.zeros(windows.shape, np.int64)
        out[:, -1] = best.argmax(axis=1)
        for t in range(len(came) - 1, -1, -1):
            out[:, t] = came[t][np.arange(len(windows)), out[:, t + 1]]
        return out

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the labels' log likelihood, in the order of ``weights``."""
        scores, (both, states, features) = self.read(windows)
        count, width = windows.shape
        top = scores.max(axis=-1, keepdims=True)
        local, change = np.exp(scores - top), np.exp(self.change)
        ahead, behind = np.zeros_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, width):
            ahead[:, t] = (ahead[:, t - 1] @ change) * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=-1, keepdims=True)
        for t in range(width - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * local[:, t + 1]) @ change.T
            behind[:, t] /= behind[:, t].sum(axis=-1, keepdims=True)
        marginal = ahead * behind
        gold = np.eye(_LABELS)[labels]
        wrong = gold - marginal / marginal.sum(axis=-1, keepdims=True)
        pairs = np.einsum("nti,ij,ntj->ntij", ahead[:, :-1], change, (local * behind)[:, 1:])
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        d_change = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:]) - pairs.sum(axis=(0, 1))
        d_output = np.einsum("ntf,ntl->fl", features, wrong)
        down = wrong @ self.output[:-1].T
        down = np.stack([down[..., :HIDDEN], down[:, ::-1, HIDDEN:]])
        d_input, d_recurrent = np.zeros_like(self.input), np.zeros_like(self.recurrent)
        d_hidden = d_cell = np.zeros((2, count, HIDDEN))
        for t in range(width - 1, -1, -1):
            hidden, before, keep, write, show, new, shown, _ = states[t]
            d_hidden = d_hidden + down[:, :, t]
            d_cell = d_cell + d_hidden * show * (1 - shown**2)
            d_gates = np.concatenate(
                [d_cell * before * keep * (1 - keep), d_cell * new * write * (1 - write), d_hidden * shown * show * (1 - show), d_cell * write * (1 - new**2)], axis=-1
            )
            for d in (0, 1):
                np.add.at(d_input[d], both[d, :, t], d_gates[d])
            d_recurrent += hidden.transpose(0, 2, 1) @ d_gates
            d_hidden, d_cell = d_gates @ self.recurrent.transpose(0, 2, 1), d_cell * keep
        return [x / count for x in (d_input, d_recurrent, d_output, d_change)]


def _example(random: np.random.Generator) -> tuple[str, str]:
    """A made-up value and its kind; without a kind, something that looks like one."""
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    pick = lambda *x: x[random.integers(len(x))]
    word = lambda: "".join(random.choice(list("abcdefghiklmnoprstuw"), random.integers(3, 9)))
    kind = pick("email", "ip", "card", "phone", "")
    if kind == "email":
        at, dot = pick(("@", "."), ("@", "."), (" @ ", "."), ("[@]", "[.]"), (" @ ", " . "))
        return word() + pick("", ".", "_") + digits(random.integers(0, 3)) + at + word() + digits(random.integers(0, 2)) + dot + pick("com", "org", "net", "example.com"), kind
    if kind == "ip":
        return pick(".", ".", "[.]", " . ", "(.)").join(str(x) for x in random.integers(1, 256, 4)), kind
    if kind == "card":
        body = pick("4", "5", "3") + digits(14)
        body = next(body + x for x in "0123456789" if luhn(body + x))
        return pick("", " ", "-", ".", "/", "  ").join(re.findall("....", body)), kind
    if kind == "phone":
        a, b, c = digits(3), digits(3), digits(4)
        return pick(f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"({a}) {b} {c}", f"{a}.{b}.{c}", f"+{digits(2)} {a} {b} {c}"), kind
    letters = "0123456789abcdef"
    text = "".join(random.choice(list(letters), random.integers(12, 41)))
    return pick(text, text.upper(), f'token = "{text}"', digits(random.integers(1, 9)), digits(3) + "." + digits(2), f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(2)}:{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(1)}", "@" + word()), kind


def examples(texts: list[str], count: int, seed: int, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``texts`` with made-up values set in, and their labels."""
    random = np.random.default_rng(seed)
    texts = [x for x in texts if len(x) > width] or ["A line of plain words to set the values in, and some more of them. " * 3]
    windows, labels = np.zeros((count, width), np.uint8), np.zeros((count, width), np.int64)
    for i in range(count):
        text = texts[random.integers(len(texts))]
        at = int(random.integers(0, len(text) - width))
        line, place = text[at : at + width], int(random.integers(0, width - 8))
        value, kind = _example(random)
        before, after = line[:place] + " ", " " + line[place:]
        windows[i] = _symbols((before + value + after)[:width])
        if kind:
            labels[i, len(before) : len(before) + len(value)] = 1 + KINDS.index(kind)
    return windows, labels


def fit(texts: list[str], steps: int = 300, batch: int = 48, width: int = 64) -> Tagger:
    """A tagger trained on values set into ``texts``; the same for the same texts."""
    # Lines with digits of their own may hold personal data that nobody has labelled.
    texts = [line for x in texts for line in re.findall(r"[^0-9@]{100,400}", x)]
    tagger = Tagger.new()
    weights = tagger.weights()
    means, squares = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
    for step in range(1, steps + 1):
        rate = 0.03 * (1 - step / (steps + 1))
        for x, g, mean, square in zip(weights, tagger.gradient(*examples(texts, batch, step, width)), means, squares):
            g = np.clip(g, -5, 5)
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def excerpts(docs: DataFrame, sample: int, length: int) -> list[str]:
    """At most ``sample`` texts of ``docs``, picked by a hash of the id; of a text
    with more than ``length`` characters, so many from a place picked by its hash.

    The texts are picked by their hashes first, so that no others are moved.
    """
    named = docs.where("text is not null").select(F.xxhash64("doc_id").alias("h"), F.xxhash64("text").alias("v"), "text")
    picked = stored(named.select("h", "v").orderBy("h", "v").limit(sample).distinct())
    start = 1 + F.pmod(F.col("v"), F.greatest(F.length("text") - length, F.lit(0)) + 1).cast("int")
    found = named.join(F.broadcast(picked), ["h", "v"]).select("h", "v", F.substring("text", start, F.lit(length)).alias("text"))
    return [x["text"] for x in sorted(found.groupBy("h", "v").agg(F.min("text").alias("text")).collect())]


def fit_on(docs: DataFrame, sample: int = SAMPLE, length: int = EXCERPT) -> Tagger:
    """Trains on lines of at most ``sample`` texts of ``docs`` (doc_id, text), from
    anywhere in them but at most ``length`` characters of each; what is to be
    found comes from ``examples``."""
    return fit(excerpts(docs, sample, length))


_EDGE = " \n\t.,:;/'\"=-_"
_SHAPES = {
    "email": re.compile(r"[\w.%+-]{1,40} ?[\[(]?@[\])]? ?[\w-]{1,40}(?: ?[\[(]?\.[\])]? ?[\w-]{2,20})+"),
    "ip": re.compile(r"[0-9]{1,3}(?:[ \[(]*\.[ \])]*[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]{4}(?:[ ./-]{0,2}[0-9]){9,15}"),
    "phone": re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){8,14}"),
}


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The windows to read and where they start: those with a digit or an @, and
    those next to them."""
    marks = np.array([m.start() for m in re.finditer("[0-9@]", text)], np.int64)
    if not len(marks):
        return np.zeros(0, np.int64), np.zeros((0, WINDOW), np.uint8)
    near = np.unique(np.unique(marks // STEP)[:, None] + np.arange(-2, 2))
    starts = near[(near >= 0) & (near * STEP < len(text))] * STEP
    padded = np.full(len(text) + WINDOW, _PADDING, np.uint8)
    padded[: len(text)] = _symbols(text)
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def _spans_of(labels: np.ndarray, text: str, taken: list[Span]) -> list[Span]:
    """Runs of one kind that pass its tests and touch no span already found."""
    cuts = np.flatnonzero(np.diff(labels)) + 1
    out = []
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(labels)]):
        if kind := labels[start]:
            kind = KINDS[kind - 1]
            while start < end and text[start] in _EDGE:
                start += 1
            while start < end and text[end - 1] in _EDGE:
                end -= 1
            whole = _SHAPES[kind].fullmatch(text, start, end) and _passes(kind, text[start:end])
            cut = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            if whole and not cut and all(end <= a or b <= start for _, a, b in taken):
                out.append((kind, start, end))
    return out


def find_all(texts: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the tagger adds."""
    group, size = [], 0
    for i, text in enumerate(texts):
        group.append((text, *_windows(text)))
        size += len(group[-1][1])
        if size < 256 and i + 1 < len(texts):
            continue
        windows = np.concatenate([x[2] for x in group])
        # A text with very many windows is read in parts, too.
        labels = np.concatenate([tagger.labels(windows[j : j + 256]) for j in range(0, len(windows), 256)] or [np.zeros((0, WINDOW), np.int64)])
        for text, starts, _ in group:
            own, labels = labels[: len(starts)], labels[len(starts) :]
            base = pattern_spans(text)
            if not own.any():
                yield base, []
                continue
            merged = np.zeros(len(text) + WINDOW, np.int64)
            deep = (WINDOW - STEP) // 2
            for start, row in zip(starts.tolist(), own):
                skip = deep if start else 0
                merged[start + skip : start + deep + STEP] = row[skip : deep + STEP]
            yield base, _spans_of(merged[: len(text)], text, base)
        group, size = [], 0


_FOUND = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("by_pattern", BooleanType())]))


def personal_data(text: Column, tagger: Tagger) -> Column:
    """The spans of each text as structs (kind, start, end, by_pattern), by kind
    in the order of ``KINDS`` and start. Positions count characters; ``end`` is
    exclusive. A null text counts as empty."""

    @arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for base, added in find_all([x or "" for x in texts.to_pylist()], tagger):
            spans = [(*x, True) for x in base] + [(*x, False) for x in added]
            spans.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
            rows.append([dict(zip(("kind", "start", "end", "by_pattern"), x)) for x in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return find(text)


def mask(text: Column, tagger: Tagger) -> Column:
    """Each text with its personal data replaced by the kind, as in ``[EMAIL]``.

    A null text stays null. Where spans of two kinds overlap, both go.
    """

    @arrow_udf(StringType())
    def masked(texts: pa.Array) -> pa.Array:
        out, texts = [], texts.to_pylist()
        for text, (base, added) in zip(texts, find_all([x or "" for x in texts], tagger)):
            parts, done = [], 0
            for kind, start, end in sorted(base + added, key=lambda x: (x[1], -x[2])):
                if start >= done:
                    parts += [text[done:start], f"[{kind.upper()}]"]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(out, pa.string())

    return masked(text)
