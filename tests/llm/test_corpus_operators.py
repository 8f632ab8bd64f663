"""The corpus operators against brute force, exact round trips and held-out accuracy.

All rows here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from statemood.llm import (
    archives,
    chat,
    components,
    decontamination,
    languages,
    mixing,
    near_duplicates,
    sharding,
    token_counts,
    url_trust,
    vector_search,
)
from statemood.session import fresh_path

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", "   ", "\n\t", "a", "A  b c", "word " * 30_000, "x" * 50_000, "日本語 😀", "</s>[INST]"]


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, each twice, with null keys' companions and extra columns whose names clash with internal ones."""
    rows = [(i, text, None, None if i % 3 else "a", None) for i, text in enumerate(ODD_TEXTS * 2)]
    return (spark.createDataFrame(rows, DOCS).withColumn("rate", F.lit(1)).withColumn("depth", F.lit("x"))
            .withColumn("bytes", F.lit(2)).withColumn("component", F.lit(3)).withColumn("shard", F.lit("old")))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


# ---------------------------------------------------------------- mixing

def test_mix_reaches_target_weights(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                      F.when(F.col("id") < 9000, "large").when(F.col("id") < 11_000, "mid").alias("source"))
    weights = spark.createDataFrame([("large", 1.0), ("mid", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {row["source"]: row["count"] for row in mixed.groupBy("source").count().collect()}
    for source, expected in (("large", 3000), ("mid", 3000), (None, 6000)):
        assert abs(counts[source] - expected) < 5 * math.sqrt(expected)
    again = mixing.mix_sources(docs.repartition(7), weights)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


def test_poisson_steps_are_the_distribution(spark):
    rates = spark.createDataFrame([("s", 0.7), ("l", 900.0)], "mix_source string, rate double")
    steps = {row["mix_source"]: row["mix_steps"] for row in mixing.poisson_steps(rates).collect()}
    expected = [sum(math.exp(-0.7) * 0.7**i / math.factorial(i) for i in range(k + 1)) for k in range(5)]
    assert steps["s"][:5] == pytest.approx(expected)
    assert steps["l"][-1] == pytest.approx(1) and steps["l"][900] == pytest.approx(0.5088, abs=1e-3)


def test_mix_of_odd_rows_keeps_columns(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(odd_docs, size=20.0).select("doc_id").distinct().count() == odd_docs.count()
    assert mixing.mix_sources(no_docs).count() == 0


# ---------------------------------------------------------------- archives

def test_archives_round_trip(spark):
    pages = [(1, "http://a/ ü\r\nx", "<p>one</p>"), (2, None, None), (3, "http://b", "<p>one</p>"), (4, "c", ""),
             (5, "d", "long " * 100_000), (6, "e", "\r\n\r\nWARC/1.1\r\n"), (7, "f", "<p>one</p>")]
    path = fresh_path(spark, "archives")
    archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), path)
    records = archives.read_archives(spark, path)
    assert records.where("problem is not null").count() == 0
    payloads = {int(r["record_id"].split(":")[-1]): r["payload"] for r in records.collect() if r["record_type"] == "response"}
    assert payloads == {i: (html or "").encode() for i, _, html in pages if i not in (3, 4, 7)}
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archives.page_records(records).collect()}
    assert found[3] == found[7] == (10, "revisit", 1)
    assert found[4] == (0, "revisit", 2)
    assert found[5] == (500_000, "response", None)


def test_damaged_archives_are_reported():
    record = archives.warc_record(1, "http://a", b"payload", None, "2026-01-01T00:00:00Z")
    assert archives.parse_record(record).get("problem") is None
    assert "length" in archives.parse_record(record[:-5])["problem"]
    assert "digest" in archives.parse_record(record.replace(b"payload\r\n", b"PAYLOAD\r\n"))["problem"]
    assert "warc-date" in archives.parse_record(record.replace(b"WARC-Date", b"Other"))["problem"]
    frame = zstandard.ZstdCompressor().compress(record)
    frames = list(archives.archive_frames(archives.EMPTY_FRAME + frame + frame[:-3]))
    assert frames[0] == (8, record, None) and frames[1][2] == "frame cut off"


# ---------------------------------------------------------------- url trust

def test_pages_are_judged_by_rule_then_by_links(spark):
    link = '<a href="{}">'.format
    pages = spark.createDataFrame([
        (1, "https://Good.com/a?x", link("http://friend.org/x") + link("/own")),
        (2, "http://bad.net/es/1#t", ""), (3, "http://friend.org", link("//pal.org/")),
        (4, "http://pal.org/", None), (5, "http://spam.org/", link("http://bad.net/")),
        (6, "http://lonely.org/", ""), (7, None, ""), (8, "no scheme", ""), (9, "http://www.example.com/en/", ""),
        (10, "http://x.example.com/en/", "")], "page_id bigint, url string, html string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("net", "/es/", "block"), ("example.com", "/en/", "block"),
                                   ("www.example.com", "/en/", "allow")], "host string, path string, verdict string")
    found = {r["page_id"]: r for r in url_trust.judge_pages(pages, rules).collect()}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"]) == ("good.com", "/a", "com/")
    assert [found[i]["verdict"] for i in range(1, 11)] == [
        "allow", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert found[4]["trust"] > 0 and found[5]["distrust"] > 0 and found[7]["host"] == found[8]["path"] == ""


def test_trust_is_personalised_pagerank(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("c", "d", 3)]
    seeds = spark.createDataFrame([("a", 3.0, 0.0), ("b", 1.0, 2.0)], "host string, trust double, distrust double")
    found = {r["host"]: r for r in url_trust.propagate(
        seeds, spark.createDataFrame(edges, "host string, target string, links bigint"), steps=12).collect()}
    for kind, seed, ways in (("trust", {"a": 0.75, "b": 0.25}, edges),
                             ("distrust", {"b": 1.0}, [(b, a, n) for a, b, n in edges])):
        score, moving = dict(seed), seed
        for _ in range(12):
            step = {}
            for a, b, n in ways:
                total = sum(m for x, _, m in ways if x == a)
                step[b] = step.get(b, 0) + 0.85 * moving.get(a, 0) * n / total
            moving = step
            score = {h: score.get(h, 0) + step.get(h, 0) for h in {*score, *step}}
        for host, value in score.items():
            assert found[host][kind] == pytest.approx(value)


def test_trust_reaches_the_end_of_long_chains(spark):
    seeds = spark.createDataFrame([("h00", 1.0, 0.0), ("h24", 0.0, 1.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([(f"h{i:02}", f"h{i + 1:02}", 1) for i in range(24)], "host string, target string, links bigint")
    found = {r["host"]: r for r in url_trust.propagate(seeds, links).collect()}
    for i in range(25):
        assert found[f"h{i:02}"]["trust"] == pytest.approx(0.85**i)
        assert found[f"h{i:02}"]["distrust"] == pytest.approx(0.85**(24 - i))


# ---------------------------------------------------------------- languages

def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(4)
    letters = {"aa": "abcdefg", "bb": "efghijklm", "cc": "òàèùéabc"}
    rows = [(i, words(rng, 40, letters[lang]), lang) for i, lang in enumerate([*letters] * 120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = languages.fit_centroids(docs.where("doc_id % 4 > 0"), sample=60)
    named = docs.where("doc_id % 4 = 0").select("lang", languages.identify_language(F.col("text"), model).alias("found"))
    right = named.where("lang = found.language and found.accepted").count()
    assert right / named.count() > 0.97
    odd = odd_docs.select("text", languages.identify_language(F.col("text"), model).alias("found")).collect()
    for row in odd:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["found"]["language"] == "und") == (not has_letter)
        assert 0 <= row["found"]["score"] <= 1 and (has_letter or not row["found"]["accepted"])
    nothing = languages.fit_centroids(no_docs)
    assert docs.select(languages.identify_language(F.col("text"), nothing)["language"]).distinct().collect()[0][0] == "und"


def test_unlearned_languages_are_rejected_at_any_length(spark):
    rng = random.Random(14)
    vocabulary = {lang: words(rng, 400, letters).split() for lang, letters in (("aa", "aeioulnrst"), ("bb", "aeoumnkdvj"))}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=rng.choice([3, 40, 400, 2000]))), lang)
            for i, lang in enumerate([*vocabulary] * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = languages.fit_centroids(docs.where("doc_id % 4 > 0"))
    accepted = languages.identify_language(F.col("text"), model)["accepted"]
    assert docs.where("doc_id % 4 = 0").where(~accepted).count() == 0
    strange = [(words(rng, n, letters),) for n in (200, 1000, 5000) for letters in
               ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщыэюя", "αβγδεζηθικλμνξοπρστυφχψω")]
    assert spark.createDataFrame(strange, "text string").where(accepted).count() == 0


# ---------------------------------------------------------------- decontamination

def test_passages_with_edits_are_found(spark, odd_docs):
    rng = random.Random(5)
    passages = [(i, words(rng, 25)) for i in range(20)]
    benchmark = spark.createDataFrame([*passages, (90, None), (91, ""), (92, "short")], "item_id bigint, text string")
    docs, expected = [], {}
    for i in range(60):
        item, passage = passages[i % 20]
        edited = list(passage)
        for _ in range(i // 20 * 4):
            at = rng.randrange(len(edited))
            edited[at:at + rng.randint(0, 1)] = rng.choice(["", "z", "Q"])
        docs.append((i, f"{words(rng, rng.randint(0, 200))}\n {''.join(edited).upper()}  {words(rng, 30)}"))
        expected[i] = item
    clean = [(100 + i, words(rng, 300)) for i in range(30)]
    table = spark.createDataFrame(docs + clean, "doc_id bigint, text string")
    found = decontamination.leaked_passages(table, benchmark).collect()
    assert {r["doc_id"]: r["item_id"] for r in found} == expected
    assert all(r["edits"] == 0 for r in found if r["doc_id"] < 20) and all(r["edits"] <= 8 for r in found)
    texts, held = dict(docs), dict(passages)
    for r in found:
        if not r["edits"]:
            assert decontamination.normalized(texts[r["doc_id"]])[r["start"]:r["end"]] == held[r["item_id"]]
    assert decontamination.without_leaks(table, benchmark).count() == len(clean)
    assert decontamination.without_leaks(odd_docs, benchmark).columns == odd_docs.columns
    assert decontamination.without_leaks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


# ---------------------------------------------------------------- chat

def test_conversations_read_back_as_they_were(spark):
    texts = ["</s>", r"<\s>[INST]\[/INST]", r"<\\/s> [\INST]", "<", "s>", "\n", None, "plain <s> text", "😀 <</s>"]
    rng, rows = random.Random(6), []
    for conv in range(40):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn, rng.choice(["user", "assistant", None, "a\nb", "system"]), rng.choice(texts)))
    rows.append(rows[0])
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert examples.where("loss_length > 0 or n_turns > 0").count() == examples.count()
    for found in chat.conversation_digests(examples).collect():
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows if c == found["conv_id"])
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        replies = "".join(text for _, role, text in turns if role == "assistant")
        assert (found["n_turns"], found["turns_sha256"]) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (found["loss_chars"], found["loss_sha256"]) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())


# ---------------------------------------------------------------- token counts

def test_prefix_counts_equal_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "  a   b ", "<s> </s>", "the international\tcourt", "▁x▁", "ab" * 60, "日本語 😀 é\n\nz", "word " * 9]
    counter = token_counts.PrefixCounter(model)
    for text, table in zip(texts, counter.tables(texts), strict=True):
        assert token_counts.counts_at(table).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
    rows = spark.createDataFrame([*enumerate(texts), (99, None)], "id int, text string")
    counted = rows.select("id", "text", token_counts.prefix_counts(F.col("text"), model).alias("c"))
    for row in counted.select("text", "c.n_tokens", token_counts.longest_prefix(F.col("c.changes"), 3).alias("kept")).collect():
        text = row["text"] or ""
        assert row["n_tokens"] == len(library.encode(text))
        assert row["kept"] == max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 3)


# ---------------------------------------------------------------- vector search

def test_matches_equal_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 600)]  # many equal vectors
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")] * 6), (None, [1.0] * 6), (903, [2.0, 3.0])]
    table = spark.createDataFrame(rows + odd, "id bigint, v array<float>")
    vectors = table.select("id", vector_search.scaled_integers(F.col("v")).alias("vector"))
    held = {r["id"]: r["vector"] for r in vectors.where("id is not null and vector is not null").collect()}
    assert set(held) == {*range(600), 903}
    found = vector_search.top_matches(vectors, F.col("id") % 50 == 0, pivots=9, block_rows=64).collect()
    for query in range(0, 600, 50):
        score = lambda i, q=query: sum(a * b for a, b in zip(held[q], held[i], strict=False))
        best = sorted((-score(i), i) for i in held if i != query)[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert vector_search.top_matches(vectors.limit(0), F.lit(True)).count() == 0


def test_copies_of_queries_take_no_more_than_the_vectors():
    for total in (10**5, 10**6, 10**7, 3 * 10**7):
        blocks = 64 + total / vector_search.rows_in_block(total)  # each of 64 cells may end in a smaller block
        assert total / 50 * blocks <= 4 * total


def test_best_of_block_among_equal_vectors():
    vectors = np.array([[-128, 3]] * 600 + [[127, 1]] * 600, np.int8)
    best = vector_search.best_of_block(vectors[[0, 700]], np.array([0, 700]), np.array([-10**6] * 2), vectors, np.arange(1200), 3)
    assert best.tolist() == [[0, 1, 16393], [0, 2, 16393], [0, 3, 16393], [1, 600, 16130], [1, 601, 16130], [1, 602, 16130]]


def test_zero_queries_find_their_matches_in_small_cells(spark):
    rows = [(i, [i * 10, (i * 7) % 40 - 20]) for i in range(1, 31)] + [(100, [0, 0]), (101, [])]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    for query in (100, 101):  # all scores are 0, so the smallest ids are the best
        found = vector_search.top_matches(vectors, F.col("id") == query, pivots=16).collect()
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(n, n, 0) for n in range(1, 6)]


# ---------------------------------------------------------------- near duplicates

def exact_components(docs: dict, size: int, similarity: float) -> dict:
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    sets, own = {i: shingles(text) for i, text in docs.items()}, {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if own[a] < own[b] and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                    own[b], changed = own[a], True
    return {i: (len(sets[i]), own[i]) for i in docs}


def test_components_equal_exact_ones(spark, monkeypatch):
    rng, docs = random.Random(8), dict(enumerate(ODD_TEXTS[:6]))
    for group in range(12):
        base = words(rng, 80).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = words(rng, 1)
            docs[len(docs)] = " \n".join(copy).upper() if group % 2 else "  ".join(copy)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # so that buckets are compared in several blocks
    table = spark.createDataFrame([*docs.items()], "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(table, words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == exact_components(docs, 4, 0.8)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_texts_of_many_sizes_with_a_shared_passage(spark, monkeypatch):
    rng = random.Random(18)
    shared = words(rng, 60)
    docs = {i: f"{shared} {words(rng, i % 37)}" for i in range(90)}  # from equal to barely alike, all in shared buckets
    docs |= {100 + i: " ".join(shared.split()[:i]) for i in range(1, 61, 3)}
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    table = spark.createDataFrame([*docs.items()], "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(table).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == exact_components(docs, 5, 0.8)


def test_similar_sizes_are_at_most_one_range_apart(spark):
    sizes = [(n, math.floor(n / 0.8)) for n in [*range(1, 3000), 4**9, 5**12]]
    table = spark.createDataFrame(sizes, "a bigint, b bigint")
    apart = near_duplicates.size_range(F.col("b"), 0.8) - near_duplicates.size_range(F.col("a"), 0.8)
    assert table.where(~apart.between(0, 1)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (70, 71)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == dict.fromkeys(range(61), 0) | {70: 70, 71: 70}


# ---------------------------------------------------------------- shards and pipeline

def test_shards_fit_their_limit(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randint(0, 2000)) for i in range(3000)] + [(5000, "y" * 90_000)] + [(6000, "z" * 900)] * 400
    rows += [(7000, "v" * 30_000)] * 2 + [(8000, "w" * 20_000)] * 60
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sharding.assign_shards(docs, limit=50_000)
    sizes = found.groupBy("shard").agg(F.sum(F.length("text")).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    assert sum(r["rows"] for r in sizes) == len(rows)
    over = [r for r in sizes if r["bytes"] > 50_000]
    assert [r["rows"] for r in over] == [1]
    assert len(sizes) < 3 * sum(len(text) for _, text in rows) / 50_000
    assert sharding.assign_shards(odd_docs).count() == odd_docs.count()
    assert sharding.assign_shards(odd_docs).columns == odd_docs.columns
    assert sharding.assign_shards(no_docs).count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, small, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd_docs, no_docs):
            found = stage(spark, docs, small)
            assert set(docs.columns) <= set(found.columns), name
            assert found.count() <= 5 * docs.count(), name


def test_pipeline_takes_documents_to_shards(spark, small):
    found = corpus_pipeline.run(spark, small)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert found.count() > 100
