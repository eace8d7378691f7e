"""Personal data in texts: fixed patterns, and a skip-chain conditional random field that adds to them.

The field's sites are the tokens with a digit or an ``@``; no other token can be personal data, so the
chain falls apart between them.  Neighbouring sites are linked, and so are the occurrences of an equal
token anywhere in a document, each with the next.  Loopy message passing then settles all labels of a
document together: what is a phone number in one place is one in the others, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.batches import slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SITE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGE = ".,;:!?\"'()[]<>"

#: Sample that the field is trained on: texts with a site, and the longest of them.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 8_000

#: A site's label counts if it has this probability.
SURE = 0.9
ROUNDS = 8

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then kind; those of one kind do not overlap."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((start, 0, done := m.end()))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdecimal, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _features(token: str) -> list[float]:
    core = token.strip(_EDGE)
    digits = "".join(c for c in core if "0" <= c <= "9")
    n = len(digits)
    letters = any(map(str.isalpha, core))
    size = [float(low <= n <= high) for low, high in ((1, 3), (4, 6), (7, 9), (10, 13), (14, 19), (20, 1 << 60))]
    return [
        1.0,
        *size,
        float("@" in core),
        float("@" in core and "." in core.partition("@")[2]),
        float(core.count(".") == 3 and not letters),
        float("." in core),
        float(token.startswith("+")),
        float(token.startswith("(")),
        float("-" in core and not letters),
        float(letters),
        float(14 <= n <= 19 and passes_luhn(digits)),
    ]


@dataclass
class Sites:
    """Sites of several texts with their links: chain links to the right neighbour, and skip links."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    x: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Sites:
        rows, features, chain, skip = [], [], [], []
        for k, text in enumerate(texts):
            last: dict[str, int] = {}
            for m in _SITE.finditer(text):
                i = len(rows)
                if rows and rows[-1][0] == k and m.start() - rows[-1][2] == 1:
                    chain.append((i - 1, i))
                key = m[0].strip(_EDGE)
                if key in last:
                    skip.append((last[key], i))
                last[key] = i
                rows.append((k, m.start(), m.end()))
                features.append(_features(m[0]))
        table = np.array(rows, np.int64).reshape(-1, 3)
        links = [np.array(edges, np.int64).reshape(-1, 2) for edges in (chain, skip)]
        return cls(*table.T, np.array(features, float).reshape(len(rows), len(_features("0"))), *links)

    def labels(self, spans: list[list[Span]]) -> np.ndarray:
        """1 + the kind of the pattern match that overlaps a site, or 0."""
        out = np.zeros(len(self.text), np.int64)
        for k, own in enumerate(spans):
            first, last = np.searchsorted(self.text, [k, k + 1])
            for start, kind, end in own:
                a, b = first + np.searchsorted(self.end[first:last], start, side="right"), first + np.searchsorted(self.start[first:last], end)
                out[a:b] = kind + 1
        return out


@dataclass
class Field:
    """Weights of features by label, and of label pairs along chain and skip links."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], steps: int = 300, rate: float = 1.0, decay: float = 1e-4) -> Field:
        """Pseudo-likelihood: each site's label given its features and its neighbours' labels."""
        n = len(KINDS) + 1
        sites = Sites.of(texts)
        out = cls(np.zeros((len(_features("0")), n)), np.zeros((n, n)), np.zeros((n, n)))
        if not len(sites.text):
            return out
        y = np.eye(n)[sites.labels([pattern_spans(t) for t in texts])]
        for _ in range(steps):
            logits = sites.x @ out.unary
            for (a, b), w in ((sites.chain.T, out.chain), (sites.skip.T, out.skip)):
                np.add.at(logits, b, y[a] @ w)
                np.add.at(logits, a, y[b] @ w.T)
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = y - p / p.sum(1, keepdims=True)
            out.unary += rate * (sites.x.T @ error / len(y) - decay * out.unary)
            for (a, b), w in ((sites.chain.T, out.chain), (sites.skip.T, out.skip)):
                w += rate * ((y[a].T @ error[b] + error[a].T @ y[b]) / len(y) - decay * w)
        out.skip = (out.skip + out.skip.T) / 2
        return out

    def marginals(self, sites: Sites) -> np.ndarray:
        """Label probabilities of all sites after ``ROUNDS`` rounds of loopy message passing."""
        logits = sites.x @ self.unary
        edges = np.concatenate([sites.chain, sites.skip])
        pair = np.concatenate([np.broadcast_to(w, (len(e), *w.shape)) for e, w in ((sites.chain, self.chain), (sites.skip, self.skip))])
        a, b = edges.T
        right, left = np.zeros((len(edges), logits.shape[1])), np.zeros((len(edges), logits.shape[1]))
        belief = logits
        for _ in range(ROUNDS if len(edges) else 0):
            new_right = np.logaddexp.reduce((belief[a] - left)[:, :, None] + pair, axis=1)
            new_left = np.logaddexp.reduce((belief[b] - right)[:, None, :] + pair, axis=2)
            right, left = new_right - new_right.max(1, keepdims=True), new_left - new_left.max(1, keepdims=True)
            belief = logits.copy()
            np.add.at(belief, b, right)
            np.add.at(belief, a, left)
        p = np.exp(belief - belief.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)

    def spans(self, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
        """What the field finds beyond the pattern matches in ``known``; neighbours of one kind are one span."""
        out: list[list[Span]] = [[] for _ in texts]
        sites = Sites.of(texts)
        if not len(sites.text):
            return out
        p = self.marginals(sites)
        label = np.where(p.max(1) >= SURE, p.argmax(1), 0)
        label[sites.labels(known) > 0] = 0
        linked = set(sites.chain[:, 1].tolist())
        for i in np.flatnonzero(label).tolist():
            own, kind = out[sites.text[i]], int(label[i]) - 1
            if i in linked and label[i - 1] == label[i]:
                own[-1] = (own[-1][0], kind, int(sites.end[i]))
            else:
                own.append((int(sites.start[i]), kind, int(sites.end[i])))
        for text, own in zip(texts, out, strict=True):
            for k, (start, kind, end) in enumerate(own):
                piece = text[start:end]
                own[k] = (start + len(piece) - len(piece.lstrip(_EDGE)), kind, end - len(piece) + len(piece.rstrip(_EDGE)))
        return out


def fit(docs: DataFrame) -> Field:
    """Train on a bounded sample of the texts that have a site, with the pattern matches as labels."""
    usable = docs.select("text").where(F.col("text").rlike("[0-9@]") & (F.length("text") <= SAMPLE_CHARS))
    rows = usable.withColumn("order", F.xxhash64("text")).orderBy("order", "text").limit(SAMPLE_TEXTS).collect()
    return Field.fit([r["text"] for r in rows])


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Every whole ``text`` with its personal data.

    Adds to the columns of ``docs``, or replaces, ``pattern_spans`` and ``field_spans``: arrays of ``start``, ``kind``
    (a place in ``KINDS``) and ``end`` (exclusive; both in characters), by start and then kind.  The field's spans do
    not touch those of the patterns.  A NULL or empty text has none; repeated rows are searched each.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    added = ("pattern_spans", "field_spans")
    kept = docs.drop(*added)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "kind", "end")
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            by_pattern = [pattern_spans(t) for t in texts]
            by_field = field.spans(texts, by_pattern)
            columns = [pa.array([[dict(zip(names, s, strict=True)) for s in own] for own in found], span) for found in (by_pattern, by_field)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    fields = "array<struct<start:int,kind:int,end:int>>"
    schema = kept.withColumns({name: F.lit(None).cast(fields) for name in added}).schema
    return kept.mapInArrow(run, schema)


def mask_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """The rows of ``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets."""
    found = find_personal_data(docs, field)
    spans = F.array_sort(F.concat("pattern_spans", "field_spans"))
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state, s):
        between = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        # Of overlapping spans the first is named, and the rest of the others goes with it.
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["text"], between, F.get(names, s["kind"])).alias("text"))).otherwise(
            F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["text"].alias("text"))
        )

    masked = F.aggregate(spans, start, add, lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))).select(*docs.columns)
