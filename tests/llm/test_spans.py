"""Secrets and personal data; every value here is made up for the test."""

from __future__ import annotations

import math
import random
import re

from paysentry.llm import personal, secrets
from paysentry.llm.spans import joined


def _plain(text, patterns):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(patterns) for m in re.finditer(pattern, text) if holds(m))


def _digits(match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


SECRETS = [
    (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]
PERSONAL = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
]


def test_patterns_equal_plain_searches():
    pick = random.Random(3)
    parts = ["a@b.c", "@", ".", "x_y@d-e.f.g", "1.2.3.4", "256.1.1.1", "0009.8.7.6", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (23) 456-7890", " ", "é", "-", "5", "+"]
    parts += ["token", "=", ":", "'", "PassWord: ", "api_key=", "abcdef12", "AKIA" + "A1" * 9, "0a" * 13, "0123456789abcdef", "ſecret=abcdefg"]
    for _ in range(4000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(1, 12)))
        assert sorted(personal.pattern_spans(text)) == _plain(text, PERSONAL), text
        assert sorted(secrets.pattern_spans(text)) == _plain(text, SECRETS), text


def test_patterns_take_linear_time_on_hostile_texts():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "token " * 50_000, "a-" * 150_000):
        personal.pattern_spans(text)
        list(secrets.fit_tagger([]).spans(text)), secrets.pattern_spans(text)


def test_tagger_finds_secrets_without_a_pattern(make_documents, prose):
    pick = random.Random(4)
    key = lambda letters: "".join(pick.choice(letters) for _ in range(40))
    texts = [f"{prose(i, 30)} token = '{key('0123456789abcdef')}' {prose(i + 1, 9)} call 555-1234-99 or see v1.20.3-rc4" for i in range(300)]
    tagger = secrets.learn_tagger(make_documents(texts))
    hidden = key("0123456789ABCDEF")
    text = f"{prose(900, 20)} {hidden} {prose(901, 20)} call 555-9876-11"
    row = secrets.find_secrets(make_documents([text]), tagger).first()
    at = text.index(hidden)
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (0, 0, 0)
    assert row["spans"] == joined([(at, secrets.TAGGED, at + 40)], secrets.KINDS)


def test_tagger_learns_from_rare_secrets(make_documents, prose):
    pick = random.Random(5)
    key = lambda letters: "".join(pick.choice(letters) for _ in range(40))
    texts = [f"{prose(i, 20)} call 555-1234-{i:04} or see v1.20.{i}-rc4" for i in range(3000)]
    for i in range(0, 3000, 300):
        texts[i] += f" token = '{key('0123456789abcdef')}' {prose(i, 9)}"
    tagger = secrets.learn_tagger(make_documents(texts), sample=40, chains=200)
    hidden = key("0123456789ABCDEF")
    text = f"{prose(900, 20)} {hidden} {prose(901, 20)} call 555-9876-1111"
    assert [text[start:end] for start, _, end in tagger.spans(text)] == [hidden]


def test_terms_that_disclose_an_entity(make_documents, prose):
    texts = [prose(i, 60) for i in range(200)]
    for i in range(5):
        texts[i] = f"{prose(i, 9)} write to quillfeather garden {prose(i + 50, 2)} q.f@mail.example {prose(i, 20)}"
    documents = make_documents(texts)
    rows = {row["doc_id"]: row["found"] for row in personal.find_personal_data(documents).collect()}
    assert all(not rows[i] for i in range(5, 200))
    for i in range(5):
        cut = personal.sanitized(texts[i], rows[i])
        assert "quillfeather" not in cut and "q.f@" not in cut
        assert "[email]" in cut and "garden" in cut


def test_short_names_and_numbers_disclose(make_documents, prose):
    texts = [prose(i, 60) for i in range(200)]
    for i in range(5):
        texts[i] = f"{prose(i, 9)} Kim of garden staff 40717 {prose(i + 50, 2)} k.l@mail.example {prose(i, 20)}"
    rows = {row["doc_id"]: row["found"] for row in personal.find_personal_data(make_documents(texts)).collect()}
    for i in range(5):
        cut = personal.sanitized(texts[i], rows[i])
        assert "Kim" not in cut and "40717" not in cut and "garden" in cut


def test_terms_far_from_a_single_mention_disclose(make_documents, prose):
    texts = [prose(i, 60) for i in range(200)]
    texts[3] = f"Dear Quillfeather, {prose(3, 300)} Write to q.f@mail.example"
    texts[4] = f"{prose(4, 20)} Zephyrine {prose(5, 20)}"
    rows = {row["doc_id"]: row["found"] for row in personal.find_personal_data(make_documents(texts)).collect()}
    cut = personal.sanitized(texts[3], rows[3])
    assert "Quillfeather" not in cut and "q.f" not in cut and "garden" in cut
    assert not any(rows[i] for i in rows if i != 3)


def test_disclosing_terms_equal_a_plain_count(make_documents):
    pick = random.Random(8)
    names, people = [f"name{i}" for i in range(30)], [f"p{i}@mail.example" for i in range(8)]
    texts = []
    for _ in range(150):
        own = pick.sample(people, pick.choice([0, 0, 1, 2]))
        texts.append(" ".join(pick.choices(names, [1 / (i + 1) ** 2 for i in range(30)], k=6) + own + [f"friend{person[1]}" for person in own if pick.random() < 0.8]))
    texts += [texts[-1]] * 3
    words = [set(re.findall("[a-z0-9]+", re.sub(r"\S+@\S+", " ", text))) for text in texts]
    mentions = [set(re.findall(r"\S+@\S+", text)) for text in texts]

    def discloses(word, person):
        share = sum(person in own for own in mentions) / len(texts)
        both = sum(word in has and person in own for has, own in zip(words, mentions, strict=True))
        given = (both + 0.5 * share) / (sum(word in has for has in words) + 0.5)
        return math.log(given / share) >= -0.9 * math.log(share)

    for row in personal.find_personal_data(make_documents(texts)).collect():
        text = texts[row["doc_id"]]
        found = {text[span["start"] : span["end"]] for span in row["found"] if span["kind"] == personal.TERM}
        assert found == {word for word in words[row["doc_id"]] if any(discloses(word, person) for person in mentions[row["doc_id"]])}
