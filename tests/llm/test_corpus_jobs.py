"""The corpus jobs over whole tables against direct computations."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import sentencepiece

from statemood.llm import jobs
from tests.llm.test_corpus_operators import exact_components


def test_tokens_are_the_librarys(spark, small):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.table(spark, small, "documents").collect()}
    found = jobs.document_tokens(spark, small).collect()
    expected = {i: (len(text.encode()), len(library.encode(text))) for i, text in texts.items()}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in found)


def test_duplicates_are_those_of_all_pairs(spark, small):
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, small, "documents").collect()}
    found = jobs.duplicate_documents(spark, small).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == exact_components(texts, 4, 0.8)


def test_archived_pages_refer_to_their_first_copy(spark, small):
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in jobs.table(spark, small, "pages").collect()}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    found = jobs.archived_pages(spark, small).collect()
    assert sorted(r["page_id"] for r in found) == sorted(payloads)
    for r in found:
        payload = payloads[r["page_id"]]
        original = first[payload]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (
            ("response", None) if original == r["page_id"] else ("revisit", original))


def test_matches_are_the_best_of_all_vectors(spark, small):
    rows = jobs.table(spark, small, "embeddings").collect()
    held = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(np.int64) for r in rows
            if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()}
    expected = set()
    for query in (i for i in held if i % 50 == 0):
        best = sorted((-int(held[query] @ vector), i) for i, vector in held.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = jobs.embedding_matches(spark, small).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_languages_of_documents_held_out(spark, medium):
    labels = {r["doc_id"]: r["lang"] for r in jobs.table(spark, medium, "documents").select("doc_id", "lang").collect()}
    found = jobs.document_languages(spark, medium).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found) and len(found) == len(labels)
    right = [r["lang_pred"] == labels[r["doc_id"]] for r in found if r["held_out"] and labels[r["doc_id"]]]
    assert np.mean(right) > 0.95 and all(0 <= r["score"] <= 1 for r in found)
