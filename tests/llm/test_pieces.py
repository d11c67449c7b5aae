"""Encoding and decoding agree with the library on whole texts."""

from __future__ import annotations

import sentencepiece

from paysentry.llm import pieces


def test_same_ids_and_texts_as_the_library(make_documents, odd_texts, prose):
    texts = [*odd_texts, "  two  spaces  ", " lead", "trail ", "a▁b", "tab\there", "é é", "𝔘nicode ﬁ ½", prose(3, 400)]
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    documents = make_documents(texts)
    found = pieces.decode_ids(pieces.encode_texts(documents)).orderBy("doc_id").collect()
    assert pieces.round_trip(documents).orderBy("doc_id").collect() == found
    for text, row in zip(texts, found, strict=True):
        ids = library.encode(text or "")
        assert row["ids"] == ids
        assert row["text"] == library.decode(ids)
