"""Secrets in texts: three patterns, and a conditional random field that finds more.

Groups of key characters (letters, digits and ``+/_.=-``) are cut into tokens,
which a linear-chain conditional random field tags as the beginning of a secret,
inside one, or outside. It looks at a token's shape, at the words around its
group and at the text as a whole, and Viterbi's algorithm finds the best tags. A
secret has a digit, eight characters or more and no white space, so groups
without these are outside and the rest are decoded one by one.

The field learns from what the patterns find in a sample, half of which comes from
texts with a match, however rare these are. Each group is shown
with and without its surroundings, so that shapes alone can give a secret away
where no pattern applies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.spans import Span, digest, joined
from paysentry.llm.tables import map_batches, read_table, sampled, saved, texts_of

KINDS = ("assign", "access", "hex", "tagged")
TAGGED = KINDS.index("tagged")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_GROUP = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{8,}")
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_WORD = re.compile(r"[A-Za-z]+")

#: Documents that the field learns from, at most, and slots for hashed features.
SAMPLE, SLOTS = 5_000, 1 << 12
OUTSIDE, BEGIN, INSIDE = range(3)
#: Characters before and after a group that count as its surroundings.
AROUND = 24


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns, leftmost and without overlaps for each."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _slot(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value % SLOTS


def _shape(token: str) -> list[str]:
    kinds = ("9" if any(map(str.isdigit, token)) else "") + ("a" if any(map(str.islower, token)) else "") + ("A" if any(map(str.isupper, token)) else "")
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    length = min(len(token).bit_length(), 7)
    return [f"kinds {kinds}", f"length {length}", f"turns {min(turns, 8)}", f"{kinds} {length} {min(turns, 4)}"]


def token_features(text: str, start: int, end: int, surroundings: bool = True) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """The tokens of a group of key characters, and for each the slots of its features."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    shared = ["any", f"tokens {min(len(tokens), 5)}"]
    if surroundings:
        before = _WORD.findall(text[max(0, start - AROUND) : start])[-2:]
        after = _WORD.findall(text[end : end + AROUND])[:1]
        shared += [f"before {word.lower()}" for word in before] + [f"after {word.lower()}" for word in after]
        shared += [f"edges {text[max(0, start - 1) : start]} {text[end : end + 1]}", f"text {len(text).bit_length() // 3} {'{' in text} {'=' in text}"]
    return tokens, [
        [_slot(name) for name in [*shared, *_shape(text[a:b]), f"joined by {text[a - 1 : a] if a > start else ''}"]] for a, b in tokens
    ]


@dataclass(frozen=True)
class SecretTagger:
    """Scores of features for each tag, and of each tag after another; a group begins after an outside tag."""

    emissions: np.ndarray
    transitions: np.ndarray

    def tags(self, features: list[list[int]]) -> list[int]:
        """The best tags of a chain, by Viterbi's algorithm."""
        best, back = self.transitions[OUTSIDE] + self.emissions[features[0]].sum(axis=0), []
        for slots in features[1:]:
            scores = best[:, None] + self.transitions
            back.append(scores.argmax(axis=0))
            best = scores.max(axis=0) + self.emissions[slots].sum(axis=0)
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def spans(self, text: str) -> Iterator[Span]:
        """Secrets that the field finds in a whole text."""
        for group in _GROUP.finditer(text):
            tokens, features = token_features(text, *group.span())
            begun = None
            for (start, end), tag in zip(tokens, self.tags(features), strict=True):
                if begun is not None and tag != INSIDE:
                    yield begun, TAGGED, last
                    begun = None
                if tag == BEGIN:
                    begun = start
                last = end
            if begun is not None:
                yield begun, TAGGED, last


def fit_tagger(chains: list[tuple[list[list[int]], list[int]]], steps: int = 150, penalty: float = 0.02) -> SecretTagger:
    """Fit a field to chains of token features with their tags, by gradient steps on the likelihood.

    Without any chain, everything is outside.
    """
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -1e4
    if not chains:
        return SecretTagger(np.zeros((SLOTS, 3)), forbidden + np.array([1.0, 0, 0]))
    by_length: dict[int, list[int]] = {}
    for i, (features, _) in enumerate(chains):
        by_length.setdefault(len(features), []).append(i)
    groups = []
    for length, members in by_length.items():
        slots = [np.array(token) for i in members for token in chains[i][0]]
        tags = np.array([chains[i][1] for i in members])
        groups.append((length, len(members), np.repeat(np.arange(len(slots)), [len(token) for token in slots]), np.concatenate(slots), tags))
    emissions, transitions = np.zeros((SLOTS, 3)), np.zeros((3, 3))
    squares = [np.full((SLOTS, 3), 1e-6), np.full((3, 3), 1e-6)]
    for _ in range(steps):
        slopes = [-penalty * emissions, -penalty * transitions]
        allowed = transitions + forbidden
        for length, count, owner, slots, tags in groups:
            scores = np.stack([np.bincount(owner, emissions[slots, tag], minlength=count * length) for tag in range(3)], axis=1).reshape(count, length, 3)
            forward = [allowed[OUTSIDE] + scores[:, 0]]
            for at in range(1, length):
                forward.append(np.logaddexp.reduce(forward[-1][:, :, None] + allowed, axis=1) + scores[:, at])
            backward = [np.zeros((count, 3))]
            for at in range(length - 1, 0, -1):
                backward.append(np.logaddexp.reduce(allowed + (scores[:, at] + backward[-1])[:, None, :], axis=2))
            backward.reverse()
            total = np.logaddexp.reduce(forward[-1], axis=1)
            one = np.eye(3)
            missing = one[tags] - np.exp(np.stack(forward, axis=1) + np.stack(backward, axis=1) - total[:, None, None])
            flat = missing.reshape(-1, 3)
            for tag in range(3):
                slopes[0][:, tag] += np.bincount(slots, flat[owner, tag], minlength=SLOTS)
            slopes[1][OUTSIDE] += missing[:, 0].sum(axis=0)
            for at in range(1, length):
                pairs = np.exp(forward[at - 1][:, :, None] + allowed + (scores[:, at] + backward[at])[:, None, :] - total[:, None, None])
                slopes[1] += one[tags[:, at - 1]].T @ one[tags[:, at]] - pairs.sum(axis=0)
        for values, slope, square in zip((emissions, transitions), slopes, squares, strict=True):
            square += slope**2
            values += 0.5 * slope / np.sqrt(square)
    return SecretTagger(emissions, transitions + forbidden)


def marked_chains(text: str) -> Iterator[tuple[list[list[int]], list[int]]]:
    """What the patterns say about each group of a text: its tokens' features and tags, with and without surroundings."""
    secret = [(start if kind else end - len(_GROUP_END.search(text[start:end])[0]), end) for start, kind, end in pattern_spans(text)]
    for group in _GROUP.finditer(text):
        for surroundings in (True, False):
            tokens, features = token_features(text, *group.span(), surroundings)
            inside = [any(a <= start and end <= b for a, b in secret) for start, end in tokens]
            yield features, [OUTSIDE if not now else INSIDE if before else BEGIN for now, before in zip(inside, [False, *inside], strict=False)]


_GROUP_END = re.compile(r"[A-Za-z0-9+/_.=-]+\Z")


def learn_tagger(documents: DataFrame, sample: int = SAMPLE, chains: int = 4_000) -> SecretTagger:
    """Fit a field to what the patterns find in a bounded sample of documents; ``chains`` bounds its groups.

    Up to half of the documents are drawn from all those in which a pattern matches,
    and up to half of the groups from those that hold a secret.
    """

    def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"features": features, "tags": tags} for features, tags in marked_chains(text)] for text in batch["text"].to_pylist()]
        kind = pa.list_(pa.struct({"features": pa.list_(pa.list_(pa.int32())), "tags": pa.list_(pa.int32())}))
        return pa.record_batch([batch["doc_id"], pa.array(found, kind)], ["doc_id", "chains"])

    def matched(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([bool(pattern_spans(text)) for text in batch["text"].to_pylist()])
        return pa.record_batch([batch["doc_id"]], ["doc_id"]).filter(found)

    known = texts_of(documents).where("doc_id is not null")
    with_secret = sampled(map_batches(known, matched, "doc_id long"), sample // 2)
    ids = with_secret.union(sampled(known.select("doc_id"), sample - sample // 2)).distinct()
    texts = known.join(F.broadcast(ids), "doc_id")
    schema = "doc_id long, chains array<struct<features: array<array<int>>, tags: array<int>>>"
    each = saved(map_batches(texts, mark, schema).select("doc_id", F.posexplode("chains").alias("place", "chain")).where("size(chain.tags) <= 64"))
    drawn: list[tuple[list[list[int]], list[int]]] = []
    for secret, most in ((True, chains // 2), (False, chains)):
        some = each.where(F.exists("chain.tags", lambda tag: tag != OUTSIDE) == secret)
        rows = some.orderBy(F.xxhash64("doc_id", "place"), "doc_id", "place").limit(most - len(drawn)).select("chain.*").toArrow()
        drawn += zip(rows["features"].to_pylist(), rows["tags"].to_pylist(), strict=True)
    return fit_tagger(drawn)


def find_secrets(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``doc_id``, matches of each pattern, their digest, and all spans of every document.

    Spans of the field are kept where no pattern matched. A null text counts as
    empty; texts without secrets have zeros and an empty list.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch["text"].to_pylist():
            base = pattern_spans(text)
            more = [span for span in shared.value.spans(text) if not any(span[0] < end and start < span[2] for start, _, end in base)]
            counts = [sum(kind == i for _, kind, _ in base) for i in range(TAGGED)]
            rows.append((*counts, digest(base, KINDS), joined(base + more, KINDS)))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_batches(texts_of(documents), find, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a tagger learned from some of them."""
    documents = read_table(spark, data_dir, "documents")
    return find_secrets(documents, learn_tagger(documents))
