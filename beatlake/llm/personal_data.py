"""Personal data in texts: patterns, and a skip-chain random field that finds what repeats them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.columns import with_fields

KINDS = ("email", "ip", "card", "phone")
#: Labels of the random field: something else, or one of the kinds.
LABELS = (None, *KINDS)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SUSPECT = re.compile(r"[0-9@]")
#: Runs of digits that may be personal data written in another way.
NUMBER = re.compile(r"[+(]?[0-9][0-9().\x20-]{5,}[0-9]")
ROUNDS = 6


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def passes_luhn(number: str) -> bool:
    doubled = "".join(str(2 * int(d)) for d in number[-2::-2])
    return sum(map(int, number[::-2] + doubled)) % 10 == 0


def patterns(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, by kind and then by place."""
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL_PART))
        host = HOST.match(text, at + 1)
        if start < at and host:
            found.append(Span("email", start, host.end()))
            last = host.end()
        else:
            last = at + 1
        at = text.find("@", last)
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [Span("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(number := digits(m[0])) <= 19 and passes_luhn(number)]
    found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


class Candidate(NamedTuple):
    start: int
    end: int
    #: Index in LABELS if a pattern has matched here, else 0.
    label: int
    shape: tuple
    #: Candidates with the same key may be the same thing written again.
    key: str


def candidates(text: str, base: list[Span]) -> list[Candidate]:
    """Pattern matches and other places that resemble them, in order of place."""
    places = [(s.start, s.end, LABELS.index(s.kind)) for s in base]
    taken = np.array(sorted(p[:2] for p in places) or [(-1, -1)])
    reach = np.maximum.accumulate(taken[:, 1])

    def free(start: int, end: int) -> bool:
        before = np.searchsorted(taken[:, 0], end) - 1
        return before < 0 or reach[before] <= start

    places += [(*m.span(), 0) for m in NUMBER.finditer(text) if len(digits(m[0])) <= 19 and free(*m.span())]
    breaks = [-1, *(m.start() for m in re.finditer(r"[\s@]", text)), len(text)]
    for before, at, after in zip(breaks, breaks[1:], breaks[2:]):
        if text[at] == "@" and before + 1 < at and at + 1 < after and free(before + 1, after):
            places.append((before + 1, after, 0))
    found = []
    for start, end, label in sorted(places):
        part = text[start:end]
        number = digits(part)
        mail = "@" in part
        shape = (mail, min(len(number), 20) if not mail else 0, part.count(".") == 3, "(" in part or "-" in part)
        found.append(Candidate(start, end, label, shape, part.partition("@")[0].lower() if mail else number[-9:]))
    return found


@dataclass
class FieldModel:
    """Log potentials: of each label given a candidate's shape, between neighbours, and between repetitions."""

    shapes: dict[tuple, np.ndarray]
    unknown: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, nodes: list[Candidate]) -> np.ndarray:
        """Most likely label of each candidate by loopy belief propagation.

        Pattern matches keep their label. What repeats none of them is something else: a shape alone proves nothing.
        """
        own = np.array([self.shapes.get(n.shape, self.unknown) for n in nodes])
        matched = {n.key for n in nodes if n.label}
        own[[n.key not in matched for n in nodes], 1:] = -30
        fixed = np.array([n.label for n in nodes])
        # However many repetitions speak against a match, it stays certain.
        own[fixed > 0] = -np.inf
        own[fixed > 0, fixed[fixed > 0]] = 0
        edges, last, first = {(i, i + 1, 0) for i in range(len(nodes) - 1)}, {}, {}
        for i, node in enumerate(nodes):
            if node.label:
                first.setdefault(node.key, i)
        # The first match may stand later: a link to it spares its repetitions the way from one to the next.
        for i, node in enumerate(nodes):
            edges |= {(min(i, j), max(i, j), 1) for j in (last.get(node.key), first.get(node.key)) if j not in (None, i)}
            last[node.key] = i
        if not edges:
            return own.argmax(1)
        a, b, kind = np.array(sorted(edges)).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        back = np.roll(np.arange(len(source)), len(edges))
        potential = np.exp(np.stack([self.chain, self.skip]))[np.concatenate([kind, kind])]
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            out = belief[source] - messages[back]
            out = np.einsum("ei,eij->ej", np.exp(out - out.max(1, keepdims=True)), potential)
            messages = 0.5 * messages + 0.5 * np.log(out / out.sum(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(1)


def find(text: str | None, model: FieldModel) -> tuple[list[Span], list[Span]]:
    """Spans that patterns find, and those that the field adds to them."""
    if not text or not SUSPECT.search(text):
        return [], []
    base = patterns(text)
    nodes = candidates(text, base) if base else []
    if all(n.label for n in nodes):
        return base, []
    labels = model.label(nodes)
    return base, [Span(LABELS[label], n.start, n.end) for n, label in zip(nodes, labels) if label and not n.label]


def redact(text: str | None, spans: list[Span]) -> str | None:
    """Replace spans by their kind in brackets; of overlapping ones, the first stands for all."""
    parts, last = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= last:
            parts += [text[last : span.start], f"[{span.kind.upper()}]"]
        last = max(last, span.end)
    return "".join([*parts, text[last:]]) if spans else text


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of labelled shapes, and of label pairs of neighbours and repetitions."""
    for batch in batches:
        counts: dict[tuple, int] = defaultdict(int)
        for text in batch["text"].to_pylist():
            nodes = candidates(text, patterns(text))
            labelled = {n.key for n in nodes if n.label}
            last: dict[str, Candidate] = {}
            for i, node in enumerate(nodes):
                # What repeats a match isn't counted as something else: it is what the field should find.
                if node.label or node.key not in labelled:
                    counts["shape", *map(int, node.shape), node.label] += 1
                if i:
                    counts["chain", 0, 0, 0, nodes[i - 1].label, node.label] += 1
                if node.label and (other := last.get(node.key)):
                    counts["skip", 0, 0, 0, other.label, node.label] += 1
                if node.label:
                    last[node.key] = node
        names = ("part", "x1", "x2", "x3", "x4", "label", "n")
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*k, n))) for k, n in counts.items()], pa.schema([("part", pa.string()), *((x, pa.int64()) for x in names[1:])]))


def fit_field(documents: DataFrame, text: str = "text", most_documents: int = 10_000) -> FieldModel:
    """Estimate the field's potentials from pattern matches in about `most_documents` texts, spread evenly by a hash.

    Potentials are smoothed log frequencies, estimated piece by piece: without any match, only patterns count.
    """
    texts = documents.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    share = most_documents / max(1, documents.count())
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).where(F.col("text").rlike("[0-9@]"))
    counts = sample.mapInArrow(_examples, "part string, x1 bigint, x2 bigint, x3 bigint, x4 bigint, label bigint, n bigint")
    size = len(LABELS)
    shapes: dict[tuple, np.ndarray] = defaultdict(lambda: np.full(size, 0.2))
    pairs = {"chain": np.ones((size, size)), "skip": np.full((size, size), 0.01) + np.eye(size)}
    for part, x1, x2, x3, x4, label, n in counts.groupBy("part", "x1", "x2", "x3", "x4", "label").sum("n").collect():
        if part == "shape":
            shapes[bool(x1), x2, bool(x3), bool(x4)][label] += n
        else:
            pairs[part][x4, label] += n
            pairs[part][label, x4] += n
    # Neighbours say little about each other, beyond how frequent their labels are.
    chain = pairs["chain"]
    chain = np.clip(np.log(chain * chain.sum() / chain.sum(0) / chain.sum(1)[:, None]), -0.5, 0.5)
    agree = np.trace(pairs["skip"]) / pairs["skip"].sum()
    skip = np.log(np.where(np.eye(size), agree, (1 - agree) / (size - 1)))
    unknown = np.log(np.array([0.96, *[0.01] * len(KINDS)]))
    return FieldModel({s: np.log(c / c.sum()) for s, c in shapes.items()}, unknown, chain, skip)


def with_personal_data(documents: DataFrame, model: FieldModel, text: str = "text", spans: str = "personal_data", redacted: str = "redacted_text") -> DataFrame:
    """Add the personal data in each text and the text without it.

    `spans` holds (kind, start, end, pattern) with places in code points, end exclusive, by
    kind and then by place; `pattern` tells spans that patterns find from those that the field
    adds because they repeat one. In `redacted`, each span gives way to its kind in brackets.
    A null text has no spans and stays null. Columns already named like the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, clean = [], []
            for text in texts.to_pylist():
                base, added = find(text, shared.value)
                marked = [(*s, True) for s in base] + [(*s, False) for s in added]
                found.append([dict(zip(("kind", "start", "end", "pattern"), s)) for s in sorted(marked, key=lambda s: (KINDS.index(s[0]), s[1]))])
                clean.append(redact(text, base + added))
            yield pa.StructArray.from_arrays([pa.array(found, pa.list_(span)), pa.array(clean, pa.string())], ["spans", "redacted"])

    kind = "struct<spans:array<struct<kind:string,start:int,end:int,pattern:boolean>>,redacted:string>"
    return with_fields(documents, F.arrow_udf(search, kind)(F.col(text)), {spans: "spans", redacted: "redacted"})
