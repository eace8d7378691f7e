"""A log-bilinear language model with normalised token probabilities.

The neural part predicts the class of the next token from the classes of the two before it.  Frequent
words are classes of their own; all others share a few classes by their last letter.  Within a class a
word has its share of the corpus counts, with one place kept for unseen words, so probabilities add up
to one over all words.

Of the score of two context classes and a next class, ``exp(c1[a].q[w] + c2[b].q[w] + bias[w])``, the
sum over all next classes is one entry of a matrix product.  All normalisers are therefore computed at
once, and scoring a token is a few table look-ups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.batches import slices
from feeledger.storage import materialize

#: The token after the last word of a text.  No word is empty.
END = b""

#: Words that are classes of their own; the number of classes for all others.
FREQUENT = 1_000
TAIL_CLASSES = 64

#: Frequent words whose counts go to every task; all others are joined.  An entry takes about 100 bytes.
TABLE_WORDS = 100_000

DIMENSIONS = 24
NOISE = 64
BATCH = 2_048
RATE = 0.1

#: All tasks continue from weights that were trained on a few texts, so that their results can be averaged.
WARM_UP_TEXTS = 400
WARM_UP_CHARS = 8_000
PENDING_WORDS = 400_000


def words(text: str | None) -> list[bytes]:
    """White-space separated words with A-Z in lower case; none for NULL."""
    return text.encode().lower().split() if text else []


def tail_class(word: bytes) -> int:
    """The class of an infrequent word: its last letter, where letters beyond a-z share the rest."""
    for byte in reversed(word):
        if 97 <= byte <= 122:
            return byte - 97
        if byte >= 128:
            return 26 + byte % (TAIL_CLASSES - 27)
    return TAIL_CLASSES - 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (binary), its count ``c`` and its ``tail`` class over all texts, the end token included."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            keys = list(found)
            columns = [pa.array(keys, pa.binary()), pa.array(found.values(), pa.int64()), pa.array(map(tail_class, keys), pa.int32())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "c", "tail"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found.update(words(text))
                found[END] += 1
            if len(found) > PENDING_WORDS:
                yield out()
        if found:
            yield out()

    partial = docs.select("text").mapInArrow(run, "word binary, c bigint, tail int")
    return partial.groupBy("word", "tail").agg(F.sum("c").alias("c"))


class Classes:
    """Class ids of words: the frequent ones from 0 on, then the tail classes."""

    def __init__(self, frequent: list[bytes]):
        self.size = len(frequent) + TAIL_CLASSES
        self.first_tail = len(frequent)
        self.ids = {word: i for i, word in enumerate(frequent)}

    def of(self, tokens: list[bytes]) -> np.ndarray:
        known, tail = self.ids, self.first_tail
        return np.fromiter((known[w] if w in known else tail + tail_class(w) for w in tokens), np.int64, len(tokens))

    def texts(self, texts: list[str | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each text, and over all of them the class, the one before and the one before that.

        Before a text stand end tokens.
        """
        tokens = [[*words(text), END] for text in texts]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = self.of([w for t in tokens for w in t])
        starts = np.cumsum(lengths) - lengths
        end = self.ids[END] if END in self.ids else self.first_tail + tail_class(END)
        before = np.concatenate([[end], flat[:-1]])
        before[starts] = end
        second = np.concatenate([[end], before[:-1]])
        second[starts] = end
        return tokens, flat, before, second


class Weights:
    """Context vectors for the last and the second last class, output vectors and biases."""

    def __init__(self, values: np.ndarray):
        """values: a row for each class and table, as ``rows`` gives them."""
        n = len(values) // 3
        self.last, self.second, self.out = values[:n, :-1], values[n : 2 * n, :-1], values[2 * n :, :-1]
        self.bias = values[2 * n :, -1]
        self.rows = values
        self.seen = np.ones_like(values)  # squares of past steps, which slow down further ones

    @classmethod
    def start(cls, share: np.ndarray) -> Weights:
        """Small random vectors, the same in every task, and the log share of each class as its bias."""
        values = np.random.default_rng(0).normal(0, 0.1, (3 * len(share), DIMENSIONS + 1)).astype(np.float32)
        values[2 * len(share) :, -1] = np.log(share)
        return cls(values)

    def train(self, flat: np.ndarray, before: np.ndarray, second: np.ndarray, share: np.ndarray, seed: int) -> None:
        """One pass of noise-contrastive estimation.

        Each true class is told from ``NOISE`` classes drawn by their corpus share, which a batch has in common.
        """
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(flat))
        total = np.cumsum(share)
        log_noise = np.log(NOISE * share).astype(np.float32)
        n = len(share)
        for i in range(0, len(order), BATCH):
            at = order[i : i + BATCH]
            w, a, b = flat[at], before[at], second[at]
            noise = np.minimum(np.searchsorted(total, rng.random(NOISE) * total[-1]), n - 1)
            context = self.last[a] + self.second[b]
            true = np.einsum("ij,ij->i", context, self.out[w]) + self.bias[w] - log_noise[w]
            false = context @ self.out[noise].T + self.bias[noise] - log_noise[noise]
            up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
            down = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
            step = up[:, None] * self.out[w] + down @ self.out[noise]
            gradient = np.zeros_like(self.rows)
            for first, classes, values in ((0, a, step), (n, b, step), (2 * n, w, np.column_stack([up[:, None] * context, up]))):
                by_class = np.argsort(classes, kind="stable")
                found, starts = np.unique(classes[by_class], return_index=True)
                gradient[first + found, : values.shape[1]] += np.add.reduceat(values[by_class], starts, axis=0)
            np.add.at(gradient, 2 * n + noise, np.column_stack([down.T @ context, down.sum(0)]))
            self.seen += gradient * gradient
            self.rows += RATE * gradient / np.sqrt(self.seen)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural-log scores by (last, next) and (second last, next), and normalisers by (last, second last)."""
        one, two = self.last @ self.out.T + self.bias, self.second @ self.out.T
        high_one, high_two = one.max(1, keepdims=True), two.max(1, keepdims=True)
        sums = np.exp(one - high_one) @ np.exp(two - high_two).T
        return one, two, np.log(np.maximum(sums, 1e-30)) + high_one + high_two.T


def fit(docs: DataFrame, classes: Classes, share: np.ndarray) -> Weights:
    """Train on all texts: every task makes one pass over its own, and the results are averaged by tokens."""
    start = Weights.start(share)
    few = docs.select("text").where(F.length("text").between(1, WARM_UP_CHARS)).withColumn("order", F.xxhash64("text"))
    texts = [r["text"] for r in few.orderBy("order", "text").limit(WARM_UP_TEXTS).collect()]
    for turn in range(4 if texts else 0):
        start.train(*classes.texts(texts)[1:], share, turn)
    begin, seen = start.rows, start.seen

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, tokens = Weights(begin.copy()), 0
        weights.seen = seen.copy()
        for batch in slices(batches):
            _, flat, before, second = classes.texts(batch.column("text").to_pylist())
            weights.train(flat, before, second, share, tokens)
            tokens += len(flat)
        if tokens:
            values = [row.tolist() for row in weights.rows * tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()), pa.array([tokens] * len(values), pa.int64()), pa.array(values, pa.list_(pa.float64()))],
                names=["row", "tokens", "total"],
            )

    parts = docs.select("text").mapInArrow(run, "row int, tokens bigint, total array<double>")
    sums = [F.sum(F.col("total")[i]).alias(f"x{i}") for i in range(DIMENSIONS + 1)]
    rows = parts.groupBy("row").agg(F.sum("tokens").alias("tokens"), *sums).orderBy("row").collect()
    if not rows:
        return start
    return Weights(np.array([[value / r["tokens"] for value in r[2:]] for r in rows], np.float32))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole ``text`` under the model learnt from ``training``.

    Returns for each row ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (from single-token shares with 0.1 added to each count) and
    ``score`` (from the neural model).  A NULL or empty text is the end token alone.  Without training
    rows every token is unknown.  ``doc_id`` must tell rows apart, as it does in ``docs``; rows that
    share one are scored together.  Other columns are ignored.
    """
    spark = docs.sparkSession
    counts = materialize(count_words(training))
    totals = counts.agg(F.sum("c"), F.count("*")).first()
    n, v = totals[0] or 0, totals[1]
    common = counts.orderBy(F.desc("c"), "word").limit(TABLE_WORDS).collect()
    frequent = [bytes(r["word"]) for r in common[:FREQUENT]]
    classes = Classes(frequent)
    # The tail classes' own counts and distinct words.
    by_class = {r["tail"]: (r["n"], r["v"]) for r in counts.groupBy("tail").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect()}
    tail = np.array([by_class.get(i, (0, 0)) for i in range(TAIL_CLASSES)], np.float64)
    for r in common[:FREQUENT]:
        tail[r["tail"]] -= (r["c"], 1)
    share = np.concatenate([[r["c"] for r in common[:FREQUENT]], tail[:, 0]]) + 1.0
    share /= share.sum()
    weights = fit(training, classes, share)

    # log10 of a token's share in its class: nothing for a class of one word.
    class_total = np.concatenate([np.zeros(len(frequent)), np.log10(tail[:, 0] + 0.1 * (tail[:, 1] + 1))])
    base_total = float(np.log10(n + 0.1 * (v + 1)))
    table = spark.sparkContext.broadcast((classes, weights.rows, {bytes(r["word"]): r["c"] for r in common}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, rows, known = table.value
        one, two, norm = Weights(rows).tables()
        tail_ids = classes.first_tail
        for batch in slices(batches):
            doc_ids = batch.column("doc_id").to_pylist()
            tokens, flat, before, second = classes.texts(batch.column("text").to_pylist())
            neural = (one[before, flat] + two[second, flat] - norm[before, second]) / np.log(10) - class_total[flat]
            counts = np.fromiter((known.get(w, 0) for t in tokens for w in t), np.float64, len(flat))
            logs = np.log10(np.maximum(counts, 0.1) + 0.1 * (counts > 0))
            found = counts > 0
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            starts = np.cumsum(lengths) - lengths
            share = np.where(found & (flat >= tail_ids), logs, 0)
            base = np.where(found, logs, 0)
            rest: list[tuple] = [
                (i, None, int(k), int(h), float(b), float(s))
                for i, k, h, b, s in zip(doc_ids, lengths, np.add.reduceat(found, starts, dtype=np.int64), np.add.reduceat(base, starts), np.add.reduceat(neural + share, starts), strict=True)
            ]
            # Words that are not in the table meet their counts in a join.
            missing = ~found
            for i, t, start in zip(doc_ids, tokens, starts.tolist(), strict=True):
                where = np.flatnonzero(missing[start : start + len(t)])
                if len(where):
                    rest += [(i, w, k, 0, 0.0, 0.0) for w, k in Counter(t[j] for j in where.tolist()).items()]
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rest, strict=True), kinds, strict=True)], names=["doc_id", "word", "k", "known", "base", "neural"])

    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, word binary, k bigint, known bigint, base double, neural double")
    held = materialize(parts)
    summed = held.where(F.col("word").isNull()).select("doc_id", F.col("k").alias("n_tokens"), "known", "base", "neural")
    unseen = F.log10(F.coalesce("c", F.lit(0)) + F.lit(0.1)) * F.col("k")
    joined = (
        held.where(F.col("word").isNotNull())
        .join(counts.select("word", "c"), "word", "left")
        .select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("c") > 0, F.col("k")).otherwise(0).alias("known"), unseen.alias("base"), unseen.alias("neural"))
    )
    return (
        summed.unionByName(joined)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base"), F.sum("neural").alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * F.lit(base_total)).alias("base_score"), "score")
    )
