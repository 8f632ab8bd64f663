"""Benchmark passages of any length, and trust on a graph whose links end.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from statemood.llm import decontamination, url_trust


def fewest_edits(passage: str, text: str) -> int:
    """Edits that turn the passage into some part of the text."""
    costs = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(costs[j - 1] + (a != b), costs[j] + 1, row[-1] + 1))
        costs = row
    return min(costs)


def test_passages_of_any_length(spark):
    rng = random.Random(1)
    draw = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    passages = [(i, draw(n)) for i, n in enumerate([1, 2, 3, 5, 7, 8, 9, 10, 12, 15, 19, 20, 24, 29, 31, 33, 39, 40, 45, 60] * 2)]
    texts = []
    for _, passage in passages:
        letters = list(passage)
        for _ in range(rng.randint(0, len(passage) // 10 + 1)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "z", "zy"])
        texts.append(f"{draw(30)} {''.join(letters)} {draw(30)}")
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*passages, (900, None), (901, " ")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.leaked_passages(docs, benchmark).collect()}
    edits = {(doc, item): fewest_edits(passage, text) for doc, text in enumerate(texts) for item, passage in passages}
    assert found == {pair: n for pair, n in edits.items() if n <= len(passages[pair[1]][1]) // 10}


def test_verdicts_on_links_with_dead_ends(spark):
    rng = random.Random(4)
    hosts = [f"h{i}.org" for i in range(30)]
    links = {a: {b for b in rng.sample(hosts, rng.randint(0, 3)) if b != a} for a in hosts}
    pages = [(i, f"http://{a}/", "".join(f'<a href="http://{b}/">' for b in sorted(links[a]))) for i, a in enumerate(hosts)]
    seeds = {"trust": hosts[:3], "distrust": hosts[3:5]}
    rules = [(h, "/", "allow") for h in seeds["trust"]] + [(h, "/", "block") for h in seeds["distrust"]]
    scores = {}
    for kind in seeds:
        ways = {a: [b for b in hosts if (b in links[a] if kind == "trust" else a in links[b])] for a in hosts}
        moving = {h: 1 / len(seeds[kind]) for h in seeds[kind]}
        score = dict(moving)
        for _ in range(200):
            following = {}
            for a, mass in moving.items():
                for b in ways[a]:
                    following[b] = following.get(b, 0) + 0.85 * mass / len(ways[a])
            moving = following
            for h, mass in moving.items():
                score[h] = score.get(h, 0) + mass
        scores[kind] = {h: score.get(h, 0) / sum(score.values()) for h in hosts}
    found = url_trust.judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"),
                                  spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    for row in found:
        trust, distrust = scores["trust"][row["host"]], scores["distrust"][row["host"]]
        assert (row["trust"], row["distrust"]) == pytest.approx((trust, distrust), abs=0.005)
        if row["rule"] is None and abs(trust - distrust) > 0.01:
            assert row["verdict"] == ("block" if distrust > trust else "allow")
