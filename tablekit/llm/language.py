"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
hashed character trigrams tells the languages with that bit set from the
others. Decoding picks the language whose codeword fits all bits best, with
each bit's loss weighted by how well its classifier separates that language,
so a few wrong bits are corrected. A close runner-up makes a text ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import map_texts, remainder

GRAMS = 1 << 15
UNKNOWN = "und"


def gram_ids(text: str) -> np.ndarray:
    """Hashed trigrams of the lower-case text with a space at either end;
    digits and ASCII signs count as spaces and trigrams without letters go."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter = (code >= 0xAA) | ((code >= 97) & (code <= 122))
    code = np.where(letter, code, np.uint32(32))
    mixed = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77)
             ^ code[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(17))[letter[:-2] | letter[1:-1] | letter[2:]]


def codewords(n: int) -> np.ndarray:
    """An ``n`` by bits matrix of -1 and 1. Up to five languages use every
    split into two groups; more use the most distant of 200 random codes."""
    if n == 1:
        return np.ones((1, 1))
    if n <= 5:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits[None] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    bits, rng = int(np.ceil(10 * np.log2(n))), np.random.default_rng(0)
    codes = [c for c in np.where(rng.random((200, n, bits)) < 0.5, 1.0, -1.0)
             if (np.abs(c.sum(0)) < n).all()]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(n)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    evidence: np.ndarray  # trigram x bit: log-odds of the bit being set
    weights: np.ndarray  # language x bit

    def score(self, text: str) -> tuple[str, float, float]:
        """The language, its share of the decoding and its lead over the
        runner-up (0 to 1)."""
        ids = gram_ids(text) if self.languages and any(map(str.isalpha, text)) else ()
        if not len(ids):
            return UNKNOWN, 0.0, 0.0
        total = np.zeros(self.codes.shape[1])
        for part in range(0, len(ids), 100_000):
            total += self.evidence[ids[part: part + 100_000]].sum(0)
        # neighbouring trigrams overlap, so evidence grows with the root of their number
        margin = self.codes * (total / np.sqrt(len(ids)))
        loss = (self.weights * np.logaddexp(0, -margin)).sum(1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(np.argmax(share))
        runner_up = np.max(np.delete(share, best), initial=0.0)
        return self.languages[best], float(share[best]), float(share[best] - runner_up)


def train(docs: DataFrame, *, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn from every row with a language. Trigrams are counted per language
    in the tasks and summed by Spark; the driver gets one count for each
    language and hashed trigram at most."""
    def count(batches):
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = totals.setdefault(label, np.zeros(GRAMS, np.int64))
                ids = gram_ids(value)
                if len(ids) < GRAMS // 8:
                    np.add.at(counts, ids, 1)
                else:
                    counts += np.bincount(ids, minlength=GRAMS)
        for label, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([label] * len(seen), pa.string()),
                "gram": pa.array(seen, pa.int32()), "n": pa.array(counts[seen], pa.int64())})

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    rows = (known.mapInArrow(count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((GRAMS, 1), np.float32), np.ones((0, 1)))
    counts = np.zeros((len(languages), GRAMS))
    counts[np.searchsorted(languages, rows["lang"]), rows["gram"]] = rows["n"]
    # every language weighs the same, however many documents it has
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    codes = codewords(len(languages))
    evidence = np.zeros((GRAMS, codes.shape[1]))
    for bit, code in enumerate(codes.T):
        if len(languages) > 1:
            evidence[:, bit] = np.log(share[code > 0].mean(0)) - np.log(share[code < 0].mean(0))
    gain = np.maximum(codes * (share @ evidence), 1e-3)
    return LanguageModel(languages, codes, evidence.astype(np.float32), gain / gain.sum(1, keepdims=True) * codes.shape[1])


def identify(docs: DataFrame, model: LanguageModel, *, ambiguous_below: float = 0.2,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every
    text. Texts that are null or have no letter are ``und`` with score 0, and
    so is everything if the model knows no language."""
    held = docs.sparkSession.sparkContext.broadcast(vars(model))

    def setup():
        own = LanguageModel(**held.value)

        def run(texts):
            scored = [own.score(t) for t in texts]
            return [[s[0] for s in scored], [s[1] for s in scored],
                    [s[2] < ambiguous_below for s in scored]]

        return run

    return map_texts(docs, setup, "lang_pred string, score double, ambiguous boolean",
                     keep=[doc_id], text=text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter of the ids."""
    return remainder(doc_id, 4) == 2


def document_languages(spark, tables: str) -> DataFrame:
    """Predicted language of every document; the model never sees the held-out
    quarter."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def keep_identified(docs: DataFrame, model: LanguageModel, *, ambiguous_below: float = 0.2,
                    lang: str = "lang", text: str = "text") -> DataFrame:
    """``docs`` with ``lang`` set to the language found; texts without letters
    and ambiguous texts go."""
    held = docs.sparkSession.sparkContext.broadcast(vars(model))
    text_at, lang_at = docs.columns.index(text), docs.columns.index(lang)

    def run(batches):
        import pyarrow as pa

        own = LanguageModel(**held.value)
        for batch in batches:
            scored = [own.score(t or "") for t in batch.column(text_at).to_pylist()]
            field = batch.schema.field(lang_at)
            found = batch.set_column(lang_at, field, pa.array([s[0] for s in scored], field.type))
            yield found.filter(pa.array([s[0] != UNKNOWN and s[2] >= ambiguous_below for s in scored],
                                        pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
