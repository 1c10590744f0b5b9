"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text's feature is the mean embedding of its byte n-grams, hashed into a fixed number of
buckets.  Embeddings and softmax are trained together by stochastic gradient descent in numpy
on a bounded sample of labelled documents; a part of the sample kept out of training sets the
softmax temperature, so that scores can be read as probabilities, and with it the rejection of
doubtful texts.  As the model is linear, scoring adds one row of a small table per n-gram.

A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.common import table

UNKNOWN = "und"
BUCKETS = 1 << 15
#: n-gram length in bytes to the multiplier that hashes it.
GRAMS = {2: 2654435761, 3: 2246822519, 4: 3266489917}
#: At most so many labelled documents are used to train, dealt evenly over the languages.
SAMPLE_DOCS = 1200
STEP_BYTES = 1 << 20


def buckets_of(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of ``text``, in steps that bound memory."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    for at in range(0, len(data), STEP_BYTES):
        part = data[at:at + STEP_BYTES + max(GRAMS) - 1].astype(np.uint32)
        for n, factor in GRAMS.items():
            count = min(STEP_BYTES, len(part) - n + 1)
            if count > 0:
                gram = part[:count].copy()
                for k in range(1, n):
                    gram <<= np.uint32(8)
                    gram |= part[k:k + count]
                gram *= np.uint32(factor)
                yield gram >> np.uint32(32 - (BUCKETS.bit_length() - 1))


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # a row per bucket: its embedding times the softmax weights
    bias: np.ndarray

    def scores(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in buckets_of(text):
            total += self.logits.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return softmax(total / max(count, 1) + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def labelled_sample(docs: DataFrame, size: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``size`` labelled documents, and never over twice as many, as many of each language
    as possible: language, buckets in use, and their shares of the text's n-grams.  The choice
    and the order depend on content only."""
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in
              usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return []
    each = size / len(counts)
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, each / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = usable.filter(draw < share[F.col("lang")]).limit(2 * size)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                count = sum(np.bincount(b, minlength=BUCKETS) for b in buckets_of(text))
                used = np.flatnonzero(count)
                rows.append((used.astype(np.uint16).tobytes(),
                             (count[used] / count.sum()).astype(np.float32).tobytes()))
            yield pd.DataFrame({"lang": frame["lang"], "buckets": [r[0] for r in rows],
                                "shares": [r[1] for r in rows]})

    found = chosen.select("lang", "text").mapInPandas(
        features, "lang string, buckets binary, shares binary")
    return [(r["lang"], np.frombuffer(r["buckets"], np.uint16), np.frombuffer(
        r["shares"], np.float32)) for r in found.orderBy(F.xxhash64("buckets"), "lang").collect()]


def train(docs: DataFrame, size: int = SAMPLE_DOCS, width: int = 16, epochs: int = 8,
          rate: float = 20.0, seed: int = 1) -> LanguageModel:
    """Fits the model on ``text`` and ``lang`` of a bounded sample of ``docs``."""
    sample = labelled_sample(docs, size)
    languages = sorted({lang for lang, *_ in sample})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rows = [(used, shares, languages.index(lang)) for lang, used, shares in sample]
    held, learn = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, width))
    weights = rng.normal(0, 0.1, (width, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(learn)):
            used, shares, lang = learn[i]
            mean = shares @ embed[used]
            wrong = softmax(mean @ weights + bias)
            wrong[lang] -= 1
            back = weights @ wrong
            weights -= 0.01 * step * np.outer(mean, wrong)
            bias -= 0.001 * step * wrong
            embed[used] -= step * shares[:, None] * back
    logits = embed @ weights
    raw = np.array([s @ logits[b] + bias for b, s, _ in held])
    truth = np.array([lang for *_, lang in held])
    heat = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0), key=lambda t: -np.log(
        softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean())
    return LanguageModel(languages, (logits / heat).astype(np.float32), bias / heat)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, replacing such columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, out = shared.value, []
        for text in texts:
            if text is None:
                out.append((UNKNOWN, 0.0))
            else:
                p = model.scores(text)
                out.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    has_letter = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    found = docs.withColumn("_found", predict(has_letter))
    return (found.withColumns({"lang_pred": F.col("_found.lang_pred"),
                               "score": F.col("_found.score")}).drop("_found"))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of every document; learns from three quarters of them, chosen by a
    checksum of the id, and marks the held-out quarter."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.filter(~held))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``least_score``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = identify(docs.withColumn("_row", row), train(docs))
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return kept.select("_row.*")
