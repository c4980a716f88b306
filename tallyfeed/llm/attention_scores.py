"""Scores texts with a small causal self-attention model over subword ids.

The model sees up to 32 tokens and predicts the class of the next one; within
its class, a token is as likely as it is frequent in all training texts. Classes
join tokens with similar neighbours. Windows overlap, so that every token is
scored once and, but for the first of a text, with at least 8 tokens before it.

Classes, counts and the attention layer are all learned from every window of
every training text. The layer is fitted in rounds: each task goes on from the
same parameters with its own texts, and their average begins the next round.
Words are counted apart for a plain score by word frequency, which the model's
score can be held against.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyfeed.llm.frames import keyed_schema, stored, utf8
from tallyfeed.llm.subwords import piece_ids

WINDOW, STEP = 32, 24
CLASSES = 64
BUCKETS = 128
#: Rounds in which the tasks go through their texts once.
SLICES = 4
#: Parameters are added up as whole multiples of one part in so many.
FINENESS = 1 << 16
VECTORS = "row long, sums binary"
#: Numbers per token and use; one more column of the tables marks padding or sums weights.
WIDTH = 15
#: Powers of 2 are found faster than those of e, which they are for numbers times this.
BITS = np.float32(np.log2(np.e))
#: Windows worked on at once, so that what is known of them stays in the processor's cache.
BLOCK = 32
TOKENS = 49_408
END, PAD = TOKENS - 1, TOKENS
#: Words kept longer than this between flushes would fill a task's memory.
HELD_WORDS = 400_000


def text_windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of texts given by their ids: inputs, targets of the last ``STEP`` inputs, and each window's text.

    A text begins after an end token and is followed by one. PAD stands where there is nothing.
    """
    flat = np.concatenate([part for t in texts for part in ([END], t)] + [[END]]).astype("i4")
    length = np.array([len(t) + 1 for t in texts])
    start = np.cumsum(length) - length
    count = -(-length // STEP)
    owner = np.repeat(np.arange(len(texts)), count)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    first, end = start[owner, None], (start + length)[owner, None]
    at = first + turn[:, None] * STEP + np.arange(STEP - WINDOW, STEP)
    real = (at >= first) & (at < end)
    at = np.where(real, at, 0)
    return np.where(real, flat[at], PAD), np.where(real, flat[at + 1], PAD)[:, WINDOW - STEP :], owner


def _distance() -> np.ndarray:
    """How far before each scored input (row) each input (column) stands; negative: after it."""
    return np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)[None, :]


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``ids`` in order, and where each of ``ids`` stands among them."""
    found, place = np.zeros(TOKENS + 1, bool), np.empty(TOKENS + 1, "i8")
    found[ids] = True
    tokens = np.flatnonzero(found)
    place[tokens] = np.arange(len(tokens))
    return tokens, place.take(ids)


def _bound(table: np.ndarray, most: float = 60) -> np.ndarray:
    """``table`` with no number above ``most``, changed in place."""
    return np.minimum(table, np.float32(most), out=table) if table.max(initial=0) > most else table


def neighbour_counts(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of windows, and how often others stand before and after each, by ``BUCKETS`` of their ids."""
    before, after = x[:, WINDOW - STEP :].ravel(), y.ravel()
    tokens, at = _numbered(np.concatenate([after, before]))
    bucket = np.concatenate([before % BUCKETS, BUCKETS + after % BUCKETS])
    sides = np.bincount(at * (2 * BUCKETS) + bucket, minlength=len(tokens) * 2 * BUCKETS)
    return tokens, sides.reshape(-1, 2 * BUCKETS)


def token_counts(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each token stands in the texts whose neighbour ``counts`` these are: as often as another, or their begin, stands before it."""
    found = np.zeros(TOKENS + 1)
    found[tokens] = counts[:, :BUCKETS].sum(axis=1)
    return found[:TOKENS]


def grouped(tokens: np.ndarray, counts: np.ndarray, rounds: int = 8) -> np.ndarray:
    """A class for each token, by k-means over the ``counts`` of its neighbours."""
    sides = np.zeros((TOKENS + 1, 2 * BUCKETS), "f4")
    sides[tokens] = np.sqrt(counts)
    often = np.argsort(-sides.sum(axis=1), kind="stable")
    sides /= np.maximum(1e-9, np.linalg.norm(sides, axis=1, keepdims=True))
    centres = sides[often[:CLASSES]]
    for _ in range(rounds):
        label = (sides @ centres.T).argmax(axis=1)
        for k in range(CLASSES):
            if (label == k).any():
                centre = sides[label == k].sum(axis=0)
                centres[k] = centre / max(1e-9, np.linalg.norm(centre))
    return label


def token_classes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A class for each token, by the tokens before and after it in windows."""
    return grouped(*neighbour_counts(x, y))


def first_parameters(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    d = WIDTH
    shapes = {"embed": (TOKENS + 1, d), "query": (d, d), "key": (d, d), "value": (d, d), "own": (d, d), "near": (WINDOW,), "out": (d, CLASSES), "bias": (CLASSES,)}
    return {k: (rng.normal(size=s) * (0.3 if len(s) > 1 else 0)).astype("f4") for k, s in shapes.items()}


class Fitting:
    """Changes the parameters ``p`` in place by Adam, one batch of windows at a time.

    Of the embeddings, only those of tokens in the batch are changed.
    """

    def __init__(self, p: dict[str, np.ndarray], classes: np.ndarray):
        self.p, self.classes, self.turn = p, classes, 0
        self.moments = {k: (np.zeros_like(a), np.zeros_like(a)) for k, a in p.items()}
        self.distance = np.maximum(_distance(), 0)
        self.ahead = np.where(_distance() < 0, np.float32(-1e9), np.float32(0))

    def slopes(self, xs: np.ndarray, ys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The tokens of windows ``xs``, and how the mean loss over the targets ``ys`` grows with each parameter.

        Of the embeddings, only those of these tokens have a slope. What follows from a
        token alone is worked out once for each of them, and then taken for every place.
        """
        p, d, w, context = self.p, WIDTH, WIDTH + 1, WINDOW - STEP
        rows = lambda a: a.reshape(-1, a.shape[-1])
        tokens, at = _numbered(xs)
        embed = p["embed"].take(tokens, 0)
        # Keys, values and embeddings of inputs; queries, own parts and embeddings of the scored ones. One
        # more column of each masks padding in the keys, and sums the weights in the values.
        given, asked = np.zeros((2, len(tokens), 3 * w), "f4")
        back = np.zeros((2, 2 * w, w), "f4")
        for k, (table, names) in enumerate(((given, ("key", "value")), (asked, ("query", "own")))):
            for a, name in zip((0, w), names):
                table[:, a : a + d] = embed @ p[name]
                back[k, a : a + d, :d] = p[name].T
            table[:, 2 * w : 2 * w + d] = embed
        given[:, d], given[:, w + d], asked[:, d] = np.where(tokens == PAD, -1e9, 0), 1, 1
        near = p["near"][self.distance] + self.ahead
        guessing = np.concatenate([p["out"], p["bias"][None]])
        guessed, ones = np.ascontiguousarray(guessing.T), np.ones(CLASSES, "f4")
        classes, scale = self.classes.take(ys), (ys != PAD) / np.float32(max(1, (ys != PAD).sum()))

        d_embed = np.empty((*xs.shape, w), "f4")
        d_given, d_asked = np.zeros((2, w, 2 * w), "f4")
        d_near, d_guessing = np.zeros_like(near), np.zeros_like(guessing)
        for block in (slice(a, a + BLOCK) for a in range(0, len(xs), BLOCK)):
            inputs, scored = given.take(at[block], 0), asked.take(at[block, context:], 0)
            q, k, v = scored[:, :, :w], inputs[:, :, :w], inputs[:, :, w : 2 * w]
            weight = q @ k.transpose(0, 2, 1)
            weight += near
            np.exp(_bound(weight), out=weight)
            seen = weight @ v
            # Padding sees nothing, so that its total is 0.
            share = 1 / np.maximum(seen[:, :, d:], np.float32(1e-20))
            seen *= share
            hidden = seen + scored[:, :, w : 2 * w]
            np.maximum(hidden, 0, out=hidden)

            guess = _bound(rows(hidden) @ guessing)
            guess *= BITS
            np.exp2(guess, out=guess)
            total = guess @ ones
            guess.ravel()[np.arange(0, guess.size, CLASSES) + classes[block].ravel()] -= total
            part = (scale[block].ravel() / total)[:, None]
            d_guessing += (rows(hidden) * part).T @ guess
            d_hidden = guess @ guessed
            d_hidden *= part
            d_hidden *= rows(hidden) > 0
            d_hidden[:, d] = 0

            d_hidden = d_hidden.reshape(hidden.shape)
            d_seen = d_hidden * share
            rows(d_seen)[:, d] = -(rows(d_seen * seen) @ ones[:w])
            d_inputs, d_scored = np.empty((*weight.shape[::2], 2 * w), "f4"), np.empty((*weight.shape[:2], 2 * w), "f4")
            np.matmul(weight.transpose(0, 2, 1), d_seen, out=d_inputs[:, :, w:])
            weight *= d_seen @ v.transpose(0, 2, 1)
            np.matmul(weight.transpose(0, 2, 1), q, out=d_inputs[:, :, :w])
            np.matmul(weight, k, out=d_scored[:, :, :w])
            d_scored[:, :, w:] = d_hidden
            d_near += weight.sum(axis=0)
            d_given += rows(inputs)[:, 2 * w :].T @ rows(d_inputs)
            d_asked += rows(scored)[:, 2 * w :].T @ rows(d_scored)
            np.matmul(rows(d_inputs), back[0], out=rows(d_embed[block]))
            d_embed[block, context:] += (rows(d_scored) @ back[1]).reshape(hidden.shape)

        at = at.ravel()
        return tokens, {
            "embed": np.stack([np.bincount(at, g, len(tokens)) for g in rows(d_embed)[:, :d].T.astype("f8", order="C")], axis=1).astype("f4"),
            "query": d_asked[:d, :d], "key": d_given[:d, :d], "value": d_given[:d, w : w + d], "own": d_asked[:d, w : w + d],
            "near": np.bincount(self.distance.ravel(), d_near.ravel(), WINDOW),
            "out": d_guessing[:d], "bias": d_guessing[d],
        }

    def learn(self, xs: np.ndarray, ys: np.ndarray, rate: float) -> None:
        tokens, slope = self.slopes(xs, ys)
        self.turn += 1
        step = rate * math.sqrt(1 - 0.99**self.turn) / (1 - 0.9**self.turn)
        for name, g in slope.items():
            whole = *self.moments[name], self.p[name]
            mean, square, now = changed = [a.take(tokens, 0) for a in whole] if name == "embed" else whole
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            now -= step * mean / (np.sqrt(square) + 1e-8)
            if name == "embed":
                for a, b in zip(whole, changed):
                    a[tokens] = b


def fit(x: np.ndarray, y: np.ndarray, classes: np.ndarray, epochs: int = 3, batch: int = 64, rate: float = 0.01, seed: int = 1) -> dict[str, np.ndarray]:
    """Fits the layer on windows ``x`` with targets ``y``."""
    rng = np.random.default_rng(seed)
    fitting = Fitting(first_parameters(seed), classes)
    total = epochs * -(-len(x) // batch)
    for order in (rng.permutation(len(x)) for _ in range(epochs)):
        for at in range(0, len(x), batch):
            chosen = order[at : at + batch]
            fitting.learn(x[chosen], y[chosen], rate * (1 - (fitting.turn + 1) / (total + 1)))
    return fitting.p


def _bounded(table: np.ndarray, most: float) -> np.ndarray:
    """Rows shortened to ``most``, so that no exponential of their products can overflow."""
    return table * np.minimum(1, most / np.maximum(1e-9, np.linalg.norm(table, axis=-1, keepdims=True)))


class AttentionModel:
    """The fitted layer as one table per use of a token, ready for scoring."""

    def __init__(self, p: dict[str, np.ndarray], classes: np.ndarray, counts: np.ndarray):
        """``counts``: how often each token stands in all training texts."""
        use = lambda name, mark: np.concatenate([_bounded(p["embed"] @ p[name], 6), np.full((TOKENS + 1, 1), mark)], axis=1).astype("f4")
        self.query, self.key, self.value, self.own = use("query", 1), use("key", 0), use("value", 1), use("own", 0)
        self.key[PAD] = [0] * WIDTH + [-1e9]
        self.out = np.concatenate([_bounded(p["out"].T, 5).T, np.clip(p["bias"], -20, 20)[None]]).astype("f4")
        distance = _distance()
        self.near = np.where(distance < 0, -1e9, np.clip(p["near"], -20, 20)[np.maximum(distance, 0)]).astype("f4")
        self.classes = classes.astype("i8")
        counts = counts + 0.5
        self.within = np.log(counts / np.bincount(classes[:TOKENS], counts, CLASSES)[classes[:TOKENS]])
        self.within = np.append(self.within, 0)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text with its end."""
        x, y, owner = text_windows(texts)
        ones, found = np.ones(CLASSES, "f4"), np.empty(y.shape)
        for block in (slice(a, a + BLOCK) for a in range(0, len(x), BLOCK)):
            xs, last = x[block], x[block, WINDOW - STEP :]
            weight = self.query.take(last, 0) @ self.key.take(xs, 0).transpose(0, 2, 1)
            weight += self.near
            np.exp(weight, out=weight)
            hidden = weight @ self.value.take(xs, 0)
            # A place that is padding itself sees nothing; its score is not used.
            hidden /= hidden[:, :, -1:] + np.float32(1e-30)
            hidden += self.own.take(last, 0)
            np.maximum(hidden, 0, out=hidden)
            hidden[:, :, -1] = 1
            guess = hidden.reshape(-1, WIDTH + 1) @ self.out
            chosen = guess.take(np.arange(0, guess.size, CLASSES) + self.classes.take(y[block].ravel()))
            guess *= BITS
            np.exp2(guess, out=guess)
            found[block] = (chosen - np.log(guess @ ones)).reshape(-1, STEP)
        found += self.within.take(y)
        return np.bincount(owner, np.where(y == PAD, 0, found).sum(axis=1), len(texts)) / np.log(10)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (in UTF-8, A-Z lower-cased) stands in all ``docs`` (text); the empty word counts texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in utf8(batch.column("text")):
                seen.update(text.lower().split())
                seen[b""] += 1
                if len(seen) > HELD_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The most frequent of the counted ``words`` (word, n), at most ``most``: all above a level of frequency."""
    level = F.floor(F.log2("n") * 32)
    total, lowest = 0, None
    for found, size in sorted(words.groupBy(level).count().collect(), reverse=True):
        total += size
        if total > most:
            break
        lowest = found
    return words.where(level >= F.lit(lowest))


def text_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` (text, ...) with the token ids of each text, in 16 bits each, dealt evenly to ``SLICES`` slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_ids(tokenizer_dir)
        for batch in batches:
            ids = [np.frombuffer(pieces.text(t.lower()), "<u4").astype("<u2").tobytes() for t in utf8(batch.column("text"))]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    schema = StructType([*docs.schema, StructField("ids", BinaryType())])
    return docs.mapInArrow(run, schema).withColumn("slice", F.monotonically_increasing_id() % SLICES)


def _windows(batches: Iterable[pa.RecordBatch], tokens: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and targets of all texts (ids), for about so many ``tokens`` at once or one longer text."""
    held, size = [], 0
    for ids in (i for batch in batches for i in batch.column("ids").to_pylist()):
        held.append(np.frombuffer(ids, "<u2"))
        size += len(held[-1]) + 1
        if size >= tokens:
            yield text_windows(held)[:2]
            held, size = [], 0
    if held:
        yield text_windows(held)[:2]


def _vectors(rows: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array([v.tobytes() for v in sums.astype("<i8")], pa.binary())], ["row", "sums"])


def _added(rows: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One sum for each row number. Sums of integers are the same in any order."""
    order = np.argsort(rows, kind="stable")
    own, first = np.unique(rows[order], return_index=True)
    return own, np.add.reduceat(sums[order], first, axis=0) if len(own) else sums


def add_up(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and sums of the ``vectors`` (row, sums) that tasks gave, each of ``width`` integers."""
    read = lambda column: np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(0, "i8"), np.zeros((0, width), "i8")
        for batch in batches:
            rows, sums = _added(np.append(rows, batch.column("row").to_numpy()), np.concatenate([sums, read(batch.column("sums"))]))
        yield _vectors(rows, sums)

    found = vectors.repartition("row").mapInArrow(run, VECTORS).toArrow()
    return _added(found.column("row").to_numpy(), read(found.column("sums")))


def count_neighbours(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The neighbour counts of all ``texts`` (ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(0, "i8"), np.zeros((0, 2 * BUCKETS), "i8")
        for x, y in _windows(batches):
            more, counts = neighbour_counts(x, y)
            rows, sums = _added(np.append(rows, more), np.concatenate([sums, counts]))
        yield _vectors(rows, sums)

    return add_up(texts.select("ids").mapInArrow(run, VECTORS), 2 * BUCKETS)


def fit_round(texts: DataFrame, p: dict[str, np.ndarray], classes: np.ndarray, rate: float, batch: int = 128) -> dict[str, np.ndarray]:
    """The average of the parameters that tasks reach from ``p``, each with all its ``texts`` (ids).

    A task counts by its windows, and for the embedding of a token by how often it has met it.
    """
    others = [k for k in p if k != "embed"]
    shipped = texts.sparkSession.sparkContext.broadcast((p, classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, known = shipped.value
        fitting = Fitting({k: a.copy() for k, a in start.items()}, known)
        rng, met, windows = np.random.default_rng(1), np.zeros(TOKENS + 1, "i8"), 0
        for x, y in _windows(batches):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                fitting.learn(x[order[at : at + batch]], y[order[at : at + batch]], rate)
            met += np.bincount(x.ravel(), minlength=TOKENS + 1)
            windows += len(x)
        if windows:
            rest = np.concatenate([fitting.p[k].ravel() for k in others])
            rest = np.pad(rest, (0, -len(rest) % WIDTH)).reshape(-1, WIDTH)
            rows = np.append(np.flatnonzero(met), TOKENS + 1 + np.arange(len(rest)))
            weight = np.append(met[met > 0], np.full(len(rest), windows))[:, None]
            values = np.concatenate([fitting.p["embed"][met > 0], rest]).astype("f8")
            yield _vectors(rows, np.concatenate([np.rint(values * FINENESS).astype("i8") * weight, weight], axis=1))

    rows, sums = add_up(texts.select("ids").mapInArrow(run, VECTORS), WIDTH + 1)
    shipped.destroy()
    if not len(rows):
        return p
    mean = (sums[:, :WIDTH] / sums[:, WIDTH:] / FINENESS).astype("f4")
    out = {"embed": p["embed"].copy()}
    out["embed"][rows[rows <= TOKENS]] = mean[rows <= TOKENS]
    cuts = np.cumsum([p[k].size for k in others])
    return out | {k: part.reshape(p[k].shape) for k, part in zip(others, np.split(mean[rows > TOKENS].ravel(), cuts))}


def learn_attention(texts: DataFrame, epochs: int = 1, rate: float = 0.01) -> AttentionModel:
    """A model of all ``texts`` (ids, slice); the layer goes ``epochs`` times through every text."""
    neighbours = count_neighbours(texts)
    classes = grouped(*neighbours)
    p, rounds = first_parameters(), epochs * SLICES
    for turn in range(rounds):
        p = fit_round(texts.where(F.col("slice") == turn % SLICES), p, classes, rate * (1 - turn / rounds))
    return AttentionModel(p, classes, token_counts(*neighbours))


def score_texts(docs: DataFrame, training: Column, epochs: int = 1, common: int = 250_000, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores all ``docs`` (doc_id, text), learning from those where ``training`` is true.

    Returns per row doc_id, n_tokens (words and one end), n_known (those that
    training texts have), train_tokens, base_score (log10 probability by word
    counts, one added to each) and score (the attention model's log10 probability
    of the text). A null text counts as empty and has just an end. Repeated rows
    are scored each, other columns are left out. Without training texts no word is
    known and train_tokens is 0; no documents give no rows. Counts of the most frequent
    words, ``common`` at most, are sent to all tasks; the others are joined.
    """
    learned = docs.where(training)
    counts = stored(count_words(learned), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Texts are stored with their ids, so that each is tokenized once for learning and scoring.
    texts = stored(text_ids(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learned")), tokenizer_dir), "text-ids")
    model = learn_attention(texts.where("learned"), epochs)
    most = most_frequent(counts, common).toArrow()
    logs = np.log10(most.column("n").to_numpy() + 1.0)
    context = docs.sparkSession.sparkContext
    shipped = context.broadcast((model, dict(zip(most.column("word").to_pylist(), logs.tolist()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = shipped.value
        for batch in batches:
            for rows in _portions(batch):
                sizes, sums, seen, rare = [], [], [], []
                ids = [np.frombuffer(i, "<u2") for i in rows.column("ids").to_pylist()]
                for text in utf8(rows.column("text")):
                    words = text.lower().split()
                    words.append(b"")
                    log = np.fromiter(map(known.get, words, repeat(-1.0)), "f8", len(words))
                    missed = np.flatnonzero(log < 0).tolist()
                    rare.append([words[k] for k in missed])
                    sizes.append(len(words))
                    seen.append(len(words) - len(missed))
                    sums.append(log.sum() + len(missed))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(seen, pa.int64()), pa.array(sums), pa.array(own.score(ids)), pa.array(rare, pa.list_(pa.binary()))],
                    ["doc_id", "n_tokens", "seen", "logs", "score", "rare"],
                )

    schema = keyed_schema(docs, "doc_id", "n_tokens long, seen long, logs double, score double, rare array<binary>")
    scored = texts.select("doc_id", "text", "ids").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "text-scores")
    more = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    more = more.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    return scored.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        "score",
    )


def _portions(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterable[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, or one longer text."""
    lengths = np.cumsum([len(t) for t in utf8(batch.column("text"))]) // size
    cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
