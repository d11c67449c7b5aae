"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. Each distinct value is an entity to protect. Information theory then
says which words of the texts that mention it reveal it: the pointwise mutual information
of word and entity, estimated from all texts, is set against the information of the
entity itself. A word that carries most of it discloses the entity and is
removed or generalised along with it. So does a word found nowhere else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.spans import Span, digest
from paysentry.llm.tables import map_batches, read_table, saved, texts_of, utf8
from paysentry.llm.words import LETTERS_DIGITS, word_hashes
from paysentry.operators.joins import bounded_broadcast

KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Part of an entity's information from which a term discloses it.
DISCLOSURE = 0.9
#: Texts by which the share of an entity among a term's texts is drawn towards its share among all.
PRIOR = 0.5
#: Terms and entities whose counts every task knows, so that words too frequent to disclose anything stay out of joins.
FREQUENT = 1 << 16


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        # A name can't reach back over an earlier @ or into the address before.
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in _NOT_DIGIT.sub("", match)] if len(match) < 40 else []
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost and without overlaps for each."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    return found + [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]


def find_entities(documents: DataFrame) -> DataFrame:
    """Each document's counts by kind, digest, ``found`` spans and ``entities``, with its text if it has any of these."""
    span = pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()})

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch["text"].to_pylist():
            spans = sorted(pattern_spans(text))
            entities = {xxhash.xxh3_64_intdigest(f"{kind} {text[start:end].lower()}") - (1 << 63) for start, kind, end in spans}
            counts = [sum(kind == i for _, kind, _ in spans) for i in range(TERM)]
            rows.append((*counts, digest(spans, KINDS), [dict(zip(("start", "kind", "end"), one, strict=True)) for one in spans], list(entities), text if spans else None))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(span), pa.list_(pa.int64()), pa.string()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "found", "entities", "text"]
        return pa.record_batch([batch["doc_id"], *columns], ["doc_id", *names])

    schema = (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "found array<struct<start: int, kind: int, end: int>>, entities array<long>, text string"
    )
    return map_batches(texts_of(documents), find, schema)


def _term_counts(texts: DataFrame) -> DataFrame:
    """Every ``term`` of all texts and ``with_term``, the number of texts that it occurs in."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(word_hashes(text, LETTERS_DIGITS)) for text in utf8(batch["text"])]
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["term", "texts"])

    return map_batches(texts.select("text"), count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("with_term"))


@dataclass(frozen=True)
class Frequent:
    """The most frequent keys with their counts; any other key occurs at most ``rest`` times."""

    keys: np.ndarray
    counts: np.ndarray
    rest: int

    @staticmethod
    def of(counted: DataFrame, key: str, count: str) -> Frequent:
        top = counted.orderBy(F.desc(count), key).limit(FREQUENT).select(key, count).toArrow()
        keys, counts = top[key].to_numpy(), top[count].to_numpy()
        order = np.argsort(keys)
        return Frequent(keys[order], counts[order], int(counts[-1]) if len(counts) == FREQUENT else 0)

    def look_up(self, keys: np.ndarray, other: int) -> np.ndarray:
        """The keys' counts, and ``other`` for those that aren't among the most frequent."""
        if not len(self.keys):
            return np.full(len(keys), other)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], other)


def _most_texts(with_entity, total: int, disclosure: float):
    """How many texts a term can be in at most, if it discloses an entity that is in ``with_entity`` texts."""
    return (with_entity + PRIOR) * (total / with_entity) ** (1 - disclosure) - PRIOR


def _rare_terms(entities: DataFrame, terms: Frequent, protected: Frequent, total: int, disclosure: float) -> DataFrame:
    """Where each text with entities has terms that are rare enough to disclose one: ``row``, ``term``, ``start``, ``end``, and whether it is the term's ``first`` place."""
    shared = entities.sparkSession.sparkContext.broadcast((terms, protected))
    place = pa.struct({"term": pa.int64(), "start": pa.int32(), "end": pa.int32(), "first": pa.bool_()})

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        common, known = shared.value
        found, sizes = [], [0]
        for text, own, spans in zip(batch["text"].to_pylist(), batch["entities"].to_pylist(), batch["found"].to_pylist(), strict=True):
            most = _most_texts(max(1, known.look_up(np.array(own), known.rest).max()), total, disclosure)
            hashes = word_hashes(text.encode(), LETTERS_DIGITS).view(np.int64)
            places = np.array([match.span() for match in _TERM.finditer(text)], dtype=np.int32).reshape(-1, 2)
            covered = np.zeros(len(text) + 1, dtype=np.int32)
            for span in spans:
                covered[span["start"] + 1 : span["end"] + 1] = 1
            np.cumsum(covered, out=covered)
            kept = (common.look_up(hashes, 0) <= most) & (covered[places[:, 1]] == covered[places[:, 0]])
            hashes, places = hashes[kept], places[kept]
            first = np.zeros(len(hashes), dtype=bool)
            first[np.unique(hashes, return_index=True)[1]] = True
            found.append((hashes, places[:, 0], places[:, 1], first))
            sizes.append(sizes[-1] + len(hashes))
        columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(place)))
        return pa.record_batch([batch["row"], lists], ["row", "places"])

    schema = "row long, places array<struct<term: long, start: int, end: int, first: boolean>>"
    texts = entities.where("text is not null").select("row", "text", "entities", "found")
    return map_batches(texts, find, schema).select("row", F.explode("places").alias("place")).select("row", "place.*")


def disclosing_terms(texts: DataFrame, entities: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Every place (``row``, ``start``, ``end``) of a term that discloses an entity of its text.

    A term discloses an entity if knowing the term yields at least ``disclosure`` of
    the entity's information: log(P(entity | term) / P(entity)) against -log P(entity),
    with shares of texts for probabilities. P(entity | term) is drawn towards P(entity)
    by half a text, so that one meeting of rare words counts less than many.

    Terms and entities that occur in the same texts give the same figures. They are
    put into classes by these texts, and only classes are paired, so that a long list
    of names and addresses doesn't give all pairs of them.
    """
    total = entities.count()
    texts_hash = F.bit_xor(F.xxhash64("row"))
    owned = entities.select("row", F.explode("entities").alias("entity"))
    protected = saved(owned.groupBy("entity").agg(F.count("*").alias("with_entity"), texts_hash.alias("entity_class")).where(F.col("with_entity") < total))
    counts = saved(_term_counts(texts))
    common = [Frequent.of(counts, "term", "with_term"), Frequent.of(protected, "entity", "with_entity")]
    places = saved(_rare_terms(entities, *common, total, disclosure))
    classes = places.where("first").groupBy("term").agg(texts_hash.alias("term_class")).join(counts, "term")
    terms = saved(places.join(classes, "term"))
    left = owned.join(bounded_broadcast(protected), "entity").select("row", "entity_class", "with_entity").distinct()
    right = terms.select("row", "term_class", "with_term").distinct()
    base = F.col("with_entity") / F.lit(float(total))
    can_disclose = F.col("with_term") <= (F.col("with_entity") + PRIOR) * F.pow(base, F.lit(disclosure - 1)) - PRIOR
    pairs = saved(left.join(right, "row").where(can_disclose))
    both = ["entity_class", "with_entity", "term_class", "with_term"]
    given_term = (F.col("with_both") + PRIOR * base) / (F.col("with_term") + PRIOR)
    disclosing = pairs.groupBy(*both).agg(F.count("*").alias("with_both")).where(F.log(given_term / base) >= -disclosure * F.log(base))
    found = pairs.join(bounded_broadcast(disclosing.select(*both)), both, "left_semi").select("row", "term_class", "with_term").distinct()
    return terms.join(found, ["row", "term_class", "with_term"], "left_semi").select("row", "start", "end")


def find_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Personal data of every document and the terms anywhere in it that disclose it.

    Returns ``doc_id``, matches by pattern, their digest and ``found``, all spans in
    order. A null text counts as empty; texts without personal data have zeros and
    no spans, whatever their words. Repeated rows stay repeated.
    """
    texts = texts_of(documents)
    entities = saved(find_entities(documents).withColumn("row", F.monotonically_increasing_id()))
    term = F.struct("start", F.lit(TERM).alias("kind"), "end")
    extra = disclosing_terms(texts, entities, disclosure).groupBy("row").agg(F.collect_list(term).alias("terms"))
    nothing = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    spans = F.array_sort(F.concat("found", F.coalesce("terms", nothing)))
    columns = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]
    return entities.select("row", *columns, "found").join(extra, "row", "left").select(*columns, spans.alias("found"))


def sanitized(text: str, found: list[dict]) -> str:
    """The text with each entity generalised to its kind, and disclosing terms removed."""
    parts, at = [], 0
    for span in found:
        if span["start"] >= at:
            parts += [text[at : span["start"]], "" if span["kind"] == TERM else f"[{KINDS[span['kind']]}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms of every document, with spans as text."""
    names = F.array(*map(F.lit, KINDS))
    text = F.transform("found", lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string")))
    return find_personal_data(read_table(spark, data_dir, "documents")).withColumn("spans", F.concat_ws(",", text)).drop("found")
