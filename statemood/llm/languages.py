"""Language identification by the nearest of several centroids per language.

A text becomes a vector of character n-grams (one to three letters, hashed to
``DIMENSIONS`` places) with TF-IDF weights and length one.  Each language has a
few centroids, found by clustering its training texts; a text gets the language
of the centroid with the highest cosine, and is rejected if even that is far.
Long texts have higher cosines than short ones in any language, so how far is
too far is learned for each length from the training texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.llm.scratch import saved

DIMENSIONS = 4096
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"
LENGTHS = 32  # length classes; each is twice as long as the one before


def letter_codes(text: str) -> np.ndarray:
    """The text's letters in lower case as numbers; all between two letters counts as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes >= 0xC0) | ((codes >= 97) & (codes <= 122)), codes, 32).astype(np.uint32)
    return codes[(codes != 32) | (np.append(codes[1:], 32) != 32)]


def ngram_counts(codes: np.ndarray) -> np.ndarray:
    """Counts of the n-grams of :func:`letter_codes`."""
    pairs = codes[:-1] * np.uint32(0x01000193) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x01000193) + codes[2:]
    grams = np.concatenate([codes, pairs, triples]) * np.uint32(0x9E3779B1)
    return np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


def weighed(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one."""
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, most: int, rounds: int = 12) -> np.ndarray:
    """Up to ``most`` centroids of length one; the first is near the mean, each next far from those before."""
    centres = rows.mean(axis=0, keepdims=True)
    while len(centres) < min(most, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(rows @ centres.T, axis=1)
        centres = np.vstack([rows[own == c].mean(axis=0) for c in np.unique(own)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def main_clusters(rows: np.ndarray, most: int, least_share: float) -> np.ndarray:
    """The centroids of :func:`cluster` that hold ``least_share`` of the rows or more, or else the largest."""
    centres = cluster(rows, most)
    shares = np.bincount(np.argmax(rows @ centres.T, axis=1), minlength=len(centres)) / len(rows)
    return centres[(shares >= least_share) | (shares == shares.max())]


def least_scores(texts: list[np.ndarray], rows: np.ndarray, idf: np.ndarray, fit: Callable[[np.ndarray], np.ndarray],
                 default: float) -> np.ndarray:
    """The score that a text of the language reaches at least, for each length class.

    Every text is scored against centroids of the half that it is not in, as a
    whole and cut to each shorter class, so short classes are learned too.  The
    least score is three quarters of the lowest hundredth: the room below keeps
    the rare clean text that is unlike the others.  A hundredth means little for
    fewer than 100 texts, so longer classes with fewer take the value of the last
    that has them; a language with 30 to 99 texts in all gets twice the room, and
    one with fewer the score ``default``.
    """
    least = np.full(LENGTHS, default)
    enough, share = (100, 0.75) if len(texts) >= 100 else (30, 0.5)
    if len(texts) < enough:
        return least
    centres = [fit(rows[1::2]), fit(rows[::2])]
    for size in range(LENGTHS):
        long = [i for i, codes in enumerate(texts) if len(codes) >= 1 << size]
        if len(long) < enough:
            least[size:] = least[max(size - 1, 0)]
            break
        scores = [(weighed(ngram_counts(texts[i][:1 << size]), idf) @ centres[i % 2].T).max() for i in long]
        least[size] = share * np.quantile(scores, 0.01)
    return least


def fit_centroids(labelled: DataFrame, sample: int = 2000, per_language: int = 4, least_share: float = 0.05,
                  least_score: float = 0.1, key: str = "doc_id", text: str = "text", label: str = "lang") -> dict:
    """Learn ``languages``, ``centroids`` and ``least`` (a row for each language in that list) and ``idf``.

    About ``sample`` whole texts of each label are used, chosen by a hash of
    the key; that bounds what is learned from, not what is predicted.  Labels
    may be wrong now and then: texts that are nearer to another language's mean
    than to their own are left out, as are clusters with less than
    ``least_share`` of a language.  ``least`` has the lowest accepted score for
    each length class; it is ``least_score`` for labels with too few texts to
    learn it from.  The driver gets sums, centroids and these scores alone.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.rlike(text, F.lit(HAS_LETTER))).select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.col(label).alias("language"))
    rates = saved(usable.groupBy("language").agg((sample / F.count(F.lit(1))).alias("rate")), "language_rates")
    uniform = F.pmod(F.xxhash64(F.lit("sample"), F.col("id")), F.lit(1 << 30)) / float(1 << 30)
    chosen = saved(usable.join(rates, "language").where(uniform < F.col("rate")).select("language", "text"),
                   "language_sample")

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        seen, total = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
        for value in group["text"]:
            counts = ngram_counts(letter_codes(value))
            seen += counts > 0
            total += np.log1p(counts) / np.linalg.norm(np.log1p(counts))
        return pd.DataFrame({"language": [group["language"].iloc[0]], "n": [len(group)],
                             "seen": [seen.tolist()], "total": [total.tolist()]})

    sums = chosen.groupBy("language").applyInPandas(
        summed, "language string, n bigint, seen array<double>, total array<double>").toPandas()
    if sums.empty:
        return {"languages": [], "centroids": np.zeros((0, DIMENSIONS)), "least": np.zeros((0, LENGTHS)),
                "idf": np.ones(DIMENSIONS)}
    idf = np.log((1 + sums["n"].sum()) / (1 + np.sum(sums["seen"].tolist(), axis=0))) + 1
    means = np.array(sums["total"].tolist()) * idf
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    names = sums["language"].tolist()

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        own = names.index(group["language"].iloc[0])
        texts = [letter_codes(value) for value in group["text"]]
        rows = weighed(np.array([ngram_counts(codes) for codes in texts]), idf)
        fitting = np.flatnonzero(np.argmax(rows @ means.T, axis=1) == own)
        if len(fitting):
            texts, rows = [texts[i] for i in fitting], rows[fitting]
        fit = lambda part: main_clusters(part, per_language, least_share)
        centres, least = fit(rows), least_scores(texts, rows, idf, fit, least_score)
        return pd.DataFrame({"language": names[own], "centroid": centres.tolist(), "least": [least.tolist()] * len(centres)})

    found = chosen.groupBy("language").applyInPandas(
        clustered, "language string, centroid array<double>, least array<double>"
    ).toPandas().sort_values("language", kind="stable")
    return {"languages": found["language"].tolist(), "centroids": np.array(found["centroid"].tolist()),
            "least": np.array(found["least"].tolist()), "idf": idf}


def identify_language(text: Column, model: dict) -> Column:
    """A struct of ``language``, ``score`` (the cosine, 0 to 1) and ``accepted``.

    A text without a letter, or null, is ``und`` with score 0 and is rejected.
    So is every text if nothing was learned.  Other texts get the nearest
    language, and are accepted if their score is at least what texts of that
    language and length reach.
    """
    names = np.array(model["languages"], dtype=object)
    least, centres, idf = model["least"], model["centroids"].astype(np.float32).T, model["idf"].astype(np.float32)

    @F.pandas_udf("language string, score double, accepted boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            accepted = np.zeros(len(texts), bool)
            for i, value in enumerate(texts):
                if value and len(names) and any(map(str.isalpha, value)):
                    codes = letter_codes(value)
                    near = weighed(ngram_counts(codes), idf) @ centres
                    best = int(np.argmax(near))
                    languages[i], scores[i] = names[best], min(max(float(near[best]), 0.0), 1.0)
                    accepted[i] = scores[i] >= least[best, max(len(codes), 1).bit_length() - 1]
            yield pd.DataFrame({"language": languages, "score": scores, "accepted": accepted})
    return nearest(text)
