"""Repeated passages, fill-in-the-middle examples and vector codes against brute force.

All rows here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from statemood.llm import infilling, jobs, repeated_passages, vector_codes

DOCS = "doc_id bigint, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- repeated passages

def without_repeats(docs: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    """Words, removed words and kept text of each document, by looking at every window."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = np.zeros(len(words), bool)
        for at in range(len(words) - window + 1):
            passage = tuple(words[at:at + window])
            removed[at:at + window] |= passage in seen
            seen.add(passage)
        out[doc] = len(words), int(removed.sum()), " ".join(w for w, gone in zip(words, removed, strict=True) if not gone)
    return out


def texts_with_passages(rng: random.Random, n: int, vocabulary: int) -> list[tuple[int, str | None]]:
    """Texts that share passages, whole copies, copies with an edit, and repetitions within one text."""
    draw = lambda size: [f"w{rng.randrange(vocabulary)}" for _ in range(size)]
    passages = [draw(rng.randint(4, 40)) for _ in range(6)]
    texts = []
    for _ in range(n):
        words = [word for _ in range(rng.randint(0, 5)) for word in rng.choice([draw(rng.randint(0, 15)), *passages])]
        if texts and rng.random() < 0.4:
            words = list(rng.choice(texts))
            if words and rng.random() < 0.5:
                words[rng.randrange(len(words))] = "edit"
            words = words[rng.randint(0, 3):]
        texts.append(words)
    return [(doc, rng.choice([" ", "\n", " \t"]).join(words)) for doc, words in enumerate(texts)]


@pytest.mark.parametrize(("window", "vocabulary"), [(20, 1000), (7, 30), (4, 3), (2, 4), (1, 40)])
def test_repeated_passages_as_by_brute_force(spark, window, vocabulary):
    docs = texts_with_passages(random.Random(window), 120, vocabulary)
    docs += [(500, None), (501, ""), (502, " \n"), (503, "same " * 5000), (504, "é ü 😀 " * 30), (-3, docs[5][1])]
    table = spark.createDataFrame(docs, DOCS).repartition(5).withColumn("spans", F.lit(1)).withColumn("first", F.lit(2))
    found = repeated_passages.without_repeats(table, window)
    assert found.columns == ["doc_id", "text", "spans", "first", "unrepeated"]
    assert {r["doc_id"]: tuple(r["unrepeated"]) for r in found.collect()} == without_repeats(docs, window)


def test_texts_that_share_an_id_or_have_none(spark):
    passage = " ".join(map(str, range(30)))
    docs = [(1, passage), (1, passage), (1, "x " + passage), (None, passage), (2, "y " + passage)]
    found = repeated_passages.without_repeats(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["unrepeated"]["n_removed"]) for r in found) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 30)]
    assert repeated_passages.without_repeats(spark.createDataFrame([], DOCS)).count() == 0


# ---------------------------------------------------------------- fill in the middle

def expected_example(doc: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    draws = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:start], units[start:end], units[end:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_are_cut_arranged_and_restored(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abYZ  .\n<>PSMé😀", k=rng.randint(0, 60))) for _ in range(300)]
    docs = [*enumerate(texts), (900, None), (901, ""), (902, "a <M> b"), (903, "long words " * 50_000), (904, "<" * 9)]
    table = spark.createDataFrame(docs, DOCS).withColumn("pieces", F.lit(0))
    made = table.select("doc_id", "text", infilling.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    rows = made.withColumn("output", infilling.written(F.col("text"), F.col("made.pieces"))).collect()
    assert {r["made"]["form"] for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(docs)
    for row in rows:
        made, text = row["made"], row["text"] or ""
        found = made["n"], made["form"], made["prefix_chars"], made["middle_chars"], row["output"]
        assert found == expected_example(row["doc_id"], text)
        assert (made["output_sha256"], made["restored_sha256"]) == (sha(row["output"]), sha(text))


def test_examples_without_an_id(spark):
    rows = spark.createDataFrame([(None, "some text")] * 2, DOCS).select(
        infilling.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made")).collect()
    assert rows[0] == rows[1] and rows[0]["made"]["restored_sha256"] == sha("some text")


# ---------------------------------------------------------------- vector codes

def coded(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int) -> tuple[dict[int, tuple[str, int]], list]:
    """Codes and codebooks by comparing every part with every entry, in plain integers."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in sorted(vectors.items())}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]
    nearest = lambda part, book: min((sum((x - y) ** 2 for x, y in zip(part, e, strict=True)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(xs) // len(xs) for xs in zip(*some, strict=True)] if some else entry
                        for some, entry in zip(members, book, strict=True)]
    found = {i: [nearest(part, book) for part, book in zip(v, books, strict=True)] for i, v in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in v), sum(d for d, _ in v)) for i, v in found.items()}, books


@pytest.mark.parametrize(("count", "spread"), [(700, 60), (700, 2), (9, 1000), (1, 5)])
def test_codes_as_by_brute_force(spark, count, spread):
    rng = random.Random(count + spread)
    vectors = {i: [round(rng.gauss(0, spread)) for _ in range(24)] for i in range(count)}
    vectors |= {i + 5000: vectors[i % count] for i in range(40)}  # equal vectors and ties
    table = spark.createDataFrame([*vectors.items(), (-1, None)], "id bigint, vector array<bigint>").repartition(6)
    books = vector_codes.fit_codebooks(table, parts=8, entries=32)
    expected, expected_books = coded(vectors, 8, 32, 2)
    assert books.tolist() == expected_books
    found = table.select("id", vector_codes.encoded(F.col("vector"), books).alias("found")).collect()
    assert {r["id"]: tuple(r["found"]) for r in found} == expected | {-1: (None, None)}


def test_codes_of_few_short_and_no_vectors(spark):
    kind = "id bigint, vector array<bigint>"
    table = spark.createDataFrame([(1, [3, 4, 5]), (2, []), (3, [3]), (4, None)], kind)
    books = vector_codes.fit_codebooks(table, parts=2, entries=64)
    assert books.shape == (2, 3, 2) and books[:, 0].tolist() == [[3, 4], [5, 0]]
    for rows in (table.limit(0), table.where("vector is null"), table.where("id = 2")):
        books = vector_codes.fit_codebooks(rows, parts=2)
        assert rows.select(vector_codes.encoded(F.col("vector"), books)).count() == rows.count()
        assert len(vector_codes.books_digest(books)) == 64


def test_embedding_job_sums_errors_by_label(spark, small):
    rows = jobs.compressed_embeddings(spark, small).collect()
    given = {r["vec_id"]: r for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    vectors = {i: [int(np.floor(256 * float(x))) for x in r["embedding"]] for i, r in given.items()}
    expected, books = coded(vectors, 16, 64, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == expected
    totals = {}
    for i, (_, error) in expected.items():
        totals[given[i]["label"]] = totals.get(given[i]["label"], 0) + error
    assert all(r["label_error"] == totals[given[r["vec_id"]]["label"]] for r in rows)
    assert {r["codebooks_sha256"] for r in rows} == {sha(",".join(str(x) for book in books for e in book for x in e))}


def test_text_jobs_on_a_table(spark, small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    expected = without_repeats([*texts.items()], 20)
    for row in jobs.unrepeated_documents(spark, small).collect():
        words, removed, kept = expected[row["doc_id"]]
        assert tuple(row)[1:] == (words, removed, sha(kept))
    for row in jobs.infilling_examples(spark, small).collect():
        *cuts, output = expected_example(row["doc_id"], texts[row["doc_id"]] or "")
        assert tuple(row)[1:] == (*cuts, sha(output), sha(texts[row["doc_id"]] or ""))
