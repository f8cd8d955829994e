"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is clean, so the classifier sees toxic texts and a
mix of all texts. Its risk on clean texts is the risk of the mix less that of the
toxic share in it, which is known from the class prior. That difference cannot be
negative in truth; where it becomes so on the sample, the classifier has learnt
the sample by heart, and the step is taken back.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import map_texts, remainder
from tablekit.sources.files import stored

# words of letters; in scripts without spaces every character is one
TERM = re.compile("[぀-ヿ㐀-鿿]|[^\\W\\d_぀-ヿ㐀-鿿]+")


def terms_of(text: str) -> dict[str, float]:
    """The words of a text in lower case, and the beginnings of longer ones (with a
    hyphen), which inflected and compound words share. Each comes with its
    occurrences in 100 words, 1 at most, so that chance finds in long texts count
    for little."""
    words = Counter(TERM.findall(text.lower()))
    for word, times in list(words.items()):
        for n in (5, 7):
            if len(word) > n:
                words[word[:n] + "-"] += times
    size = max(1, sum(times for word, times in words.items() if word[-1] != "-"))
    return {word: min(1.0, 100 * times / size) for word, times in words.items()}


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Chance from 0 to 1 that a text is toxic."""
        total = self.bias + sum(self.weights[self.terms[t]] * x for t, x in terms_of(text).items()
                                if t in self.terms)
        return 1 / (1 + math.exp(-min(max(total, -30.0), 30.0)))


def fit_classifier(toxic: np.ndarray, mixed: np.ndarray, prior: float, *, steps: int = 500,
                   rate: float = 0.05, penalty: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with the least non-negative
    positive-unlabelled risk under logistic loss. Rows are texts, columns terms;
    ``prior`` is the share of toxic texts in ``mixed``."""
    def log_loss(margin: np.ndarray) -> float:
        return float(np.logaddexp(0, -margin).mean())

    def pull(rows: np.ndarray, share: np.ndarray) -> np.ndarray:
        return np.append(share.astype(rows.dtype) @ rows, share.sum()) / max(1, len(rows))

    at = np.zeros(toxic.shape[1] + 1)
    at[-1] = math.log(prior / (1 - prior))
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights = at[:-1].astype(toxic.dtype)  # numpy would widen the whole table otherwise
        in_toxic, in_mixed = toxic @ weights + at[-1], mixed @ weights + at[-1]
        clean_risk = log_loss(-in_mixed) - prior * log_loss(-in_toxic)
        chance_toxic, chance_mixed = 1 / (1 + np.exp(-in_toxic)), 1 / (1 + np.exp(-in_mixed))
        clean = pull(mixed, chance_mixed) - prior * pull(toxic, chance_toxic)
        slope = clean - prior * pull(toxic, 1 - chance_toxic) if clean_risk >= 0 else -clean
        slope[:-1] += penalty * at[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return at[:-1], float(at[-1])


def train(docs: DataFrame, labels: DataFrame, *, prior: float | None = None, max_toxic: int = 4000,
          max_mixed: int = 12_000, max_terms: int = 1000, min_gap: float = 4.0, label: str = "toxic",
          doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from at most ``max_toxic`` documents with label 1 and at most
    ``max_mixed`` of all ``docs``, both picked by a hash of their id.

    ``prior`` is the share of toxic documents; by default that among the labels, or
    0.1 if they hold no 0. Words count whose shares of toxic and of all documents
    lie at least ``min_gap`` standard deviations apart, ``max_terms`` at most. Null ids, labels and texts are left out. Without a
    toxic document every score is 0.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    counts = known.agg(F.count_if(F.col(label) == 1).alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if prior is None:
        prior = counts["toxic"] / counts["all"] if 0 < counts["toxic"] < counts["all"] else 0.1

    def picked(rows: DataFrame, size: int, toxic: bool) -> DataFrame:
        ids = rows.where(F.col(doc_id).isNotNull()).select(doc_id).distinct()
        return ids.orderBy(F.xxhash64(doc_id), doc_id).limit(size).withColumn("__toxic", F.lit(toxic))

    # at most ``max_toxic`` + ``max_mixed`` ids, so that texts stay where they are
    both = F.broadcast(
        picked(known.where(F.col(label) == 1), max_toxic, True).union(picked(docs, max_mixed, False)))
    texts = docs.select(doc_id, text).where(F.col(text).isNotNull()).join(both, doc_id)
    sample = stored(map_texts(texts, lambda: _term_lists,
                              "terms array<string>, shares array<double>", keep=["__toxic"], text=text),
                    "toxicity-sample")
    sizes = {r["__toxic"]: r["count"] for r in sample.groupBy("__toxic").count().collect()}
    n_toxic, n_mixed = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_mixed:
        return ToxicityModel({}, np.zeros(0), -30.0)

    # how many standard deviations lie between the shares of texts with a word
    in_toxic, in_mixed = F.count_if("__toxic"), F.count_if(~F.col("__toxic"))
    share = (in_toxic + in_mixed + 1.0) / (n_toxic + n_mixed + 2.0)
    gap = (in_toxic / n_toxic - in_mixed / n_mixed) / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_mixed))
    words = sample.select("__toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.abs(gap).alias("gap")).where(F.col("gap") >= min_gap)
    best = [r["term"] for r in words.orderBy(F.desc("gap"), "term").limit(max_terms).collect()]
    number = {term: i for i, term in enumerate(best)}

    wanted = F.filter(F.arrays_zip("terms", "shares"), lambda t: t["terms"].isin(best))
    found = {True: np.zeros((n_toxic, len(best)), np.float32), False: np.zeros((n_mixed, len(best)), np.float32)}
    at = {True: 0, False: 0}
    for toxic, terms in sample.select("__toxic", wanted.alias("terms")).collect():
        for term, share in terms:
            found[toxic][at[toxic], number[term]] = share
        at[toxic] += 1
    weights, bias = fit_classifier(found[True], found[False], prior)
    return ToxicityModel(number, weights, bias)


def _term_lists(texts: list[str]) -> list[list]:
    found = [terms_of(t) for t in texts]
    return [[list(f) for f in found], [list(f.values()) for f in found]]


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.3,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from
    ``threshold`` on) of every whole text. Null and empty texts are scored as texts
    without a telling word; repeated rows stay."""
    held = docs.sparkSession.sparkContext.broadcast(vars(model))

    def setup():
        own = ToxicityModel(**held.value)

        def run(texts):
            scores = [own.score(t) for t in texts]
            return [scores, [int(s >= threshold) for s in scores]]

        return run

    return map_texts(docs, setup, "score double, predicted int", keep=[doc_id], text=text)


def document_toxicity(spark, tables: str) -> DataFrame:
    """Toxicity score of every document; a fixed quarter of the documents is held
    out of training."""
    held_out = remainder("doc_id", 4) == 2
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = train(docs.where(~held_out), labels.where(~held_out))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
