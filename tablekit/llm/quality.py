"""Quality scores by nearest-neighbour voting among labelled documents.

Texts become counts of "shape" terms: trigrams of character classes, and how
often words repeat. Shapes tell prose from shouting, symbol noise, lists and
loops in any language. A truncated SVD of the labelled documents' weighted
terms gives latent vectors; the labelled vectors are broadcast, every document
is compared with all of them, and the nearest vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import map_texts, remainder

CLASSES = 16
REPEAT_TERMS = 32
TERMS = CLASSES**3 + REPEAT_TERMS


def _class_table() -> np.ndarray:
    """Character class of each code point below U+3000."""
    table = np.zeros(0x3000, np.int64)
    signs = {" ": 4, "\n": 5, ".": 6, ",": 7, "!": 8, "?": 8, "|": 9, "#": 10, "*": 10, "%": 10,
             "$": 10, "&": 10, "@": 11, ":": 12, "/": 12, "-": 13, "'": 13, "\"": 13}
    for code in range(0x3000):
        c = chr(code)
        table[code] = signs.get(c) or (1 if c.isupper() else 2 if c.isdigit() else
                                       4 if c.isspace() else 0 if c.isalpha() else 14)
    return table


def term_counter():
    """A function from a text to its term counts, damped and with length 1."""
    table = _class_table()

    def count(text: str) -> np.ndarray:
        out = np.zeros(TERMS, np.float32)
        code = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), np.uint32)
        kind = np.where(code < 0x3000, table[np.minimum(code, 0x2FFF)], 0)
        if len(kind) > 2:
            grams = np.bincount(kind[:-2] * CLASSES**2 + kind[1:-1] * CLASSES + kind[2:],
                                minlength=CLASSES**3)
            out[: CLASSES**3] = np.sqrt(grams / grams.sum())
        words = text.lower().split()
        distinct = len(set(words)) / max(1, len(words))
        doubled = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
        # the share of distinct words is compared with texts of like length
        size = min(7, len(words).bit_length() // 2)
        half = CLASSES**3 + REPEAT_TERMS // 2
        out[half + size] = 0.2
        out[CLASSES**3 + min(7, int(8 * distinct))] = 0.5
        out[half + 8 + min(7, int(16 * doubled))] = 0.5 if doubled > 1 / 16 else 0.0
        return out / np.linalg.norm(out)

    return count


@dataclass
class QualityModel:
    weight: np.ndarray  # by term
    axes: np.ndarray  # term x latent dimension
    vectors: np.ndarray  # labelled documents in latent space, length 1
    labels: np.ndarray
    prior: float

    def latent(self, terms: np.ndarray) -> np.ndarray:
        found = (terms * self.weight) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray, neighbours: int) -> np.ndarray:
        """Share of label 1 among the nearest vectors, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(terms), self.prior)
        like = self.latent(terms) @ self.vectors.T
        k = min(neighbours, like.shape[1])
        nearest = np.argpartition(-like, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(like, nearest, 1), 1e-6) ** 8
        return np.clip((votes * self.labels[nearest]).sum(1) / votes.sum(1), 0, 1)


def train(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 4000, dimensions: int = 48,
          label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of
    their id; rows with a null id or label are left out. With no labelled
    document every score is 0.5."""
    known = labels.where(F.col(label).isNotNull()).select(doc_id, F.col(label).alias("__label"))
    picked = known.distinct().orderBy(F.xxhash64(doc_id), "__label").limit(max_labelled)
    rows = map_texts(docs.select(doc_id, text).join(picked, doc_id), lambda: _packed_terms,
                     "terms binary", keep=[doc_id, "__label"], text=text).collect()
    y = np.array([r["__label"] for r in rows], np.float32)
    if not len(y):
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                            np.zeros((0, 1), np.float32), y, 0.5)
    x = np.stack([np.frombuffer(r["terms"], np.float16) for r in rows]).astype(np.float32)
    weight = np.log((len(x) + 1) / ((x > 0).sum(0) + 0.5)).clip(0.2).astype(np.float32)
    used = np.flatnonzero((x > 0).any(0))
    _, axes = np.linalg.eigh((x[:, used] * weight[used]).T @ (x[:, used] * weight[used]))
    full = np.zeros((TERMS, min(dimensions, len(used))), np.float32)
    full[used] = axes[:, ::-1][:, : full.shape[1]]
    model = QualityModel(weight, full, np.zeros((0, 1), np.float32), y, float(y.mean()))
    model.vectors = model.latent(x)
    return model


def _packed_terms(texts: list[str]) -> list[list[bytes]]:
    count = term_counter()
    return [[count(t).astype(np.float16).tobytes() for t in texts]]


def score_quality(docs: DataFrame, model: QualityModel, *, neighbours: int = 25,
                  threshold: float = 0.7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1, higher for better texts) and ``predicted``
    (1 from ``threshold`` on) of every whole text; null and empty texts are
    scored like any other, by the labelled texts nearest to an empty one."""
    held = docs.sparkSession.sparkContext.broadcast(vars(model))

    def setup():
        own, count = QualityModel(**held.value), term_counter()

        def run(texts):
            parts = [own.score(np.stack([count(t) for t in texts[i: i + 512]]), neighbours)
                     for i in range(0, len(texts), 512)]
            scores = np.concatenate(parts).astype(float)
            return [scores, (scores >= threshold).astype(np.int32)]

        return run

    return map_texts(docs, setup, "score double, predicted int", keep=[doc_id], text=text)


def document_quality(spark, tables: str) -> DataFrame:
    """Quality score of every document; labels of a fixed quarter of the
    documents are held out."""
    held_out = remainder("doc_id", 4) == 2
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = score_quality(docs, train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
