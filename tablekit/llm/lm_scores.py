"""Language-model scores of whole documents.

Word counts of all training documents are summed by Spark. The most frequent
words make up the vocabulary of a gated recurrent model; rarer words count as
one "other" word of the model, and are told apart by their own counts. The
model is trained on all training documents by trainers whose number grows with
the corpus and whose parameters are averaged.
"""

from __future__ import annotations

import pickle
from collections import Counter
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablekit.llm import gru
from tablekit.llm.texts import map_texts, remainder, shared_checkpoint

END_WORD = b"\n"  # stands for the end of a text; words hold no white space


def _hash(word: bytes) -> int:
    import xxhash

    value = xxhash.xxh3_64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def words_of(text: str) -> list[bytes]:
    """A-Z lower-cased, split at ASCII white space."""
    return text.encode().lower().split()


def word_counts(docs: DataFrame, *, text: str = "text", group_words: int = 1_000_000) -> DataFrame:
    """``word`` (a 64-bit hash) and its count ``n`` over all texts, text ends
    included. Words are counted in the tasks before they are shuffled."""
    def run(batches):
        import pyarrow as pa

        def emit():
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_hash, counts), pa.int64()), pa.array(counts.values(), pa.int64())],
                names=["word", "n"])
            counts.clear()

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(words_of(value))
                counts[END_WORD] += 1
                if len(counts) > group_words:
                    yield from emit()
        if counts:
            yield from emit()

    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, k: int) -> list[Row]:
    """The ``k`` words with the highest counts, ties to the smaller hash.

    Every partition sends its own best ``k`` to the driver, so rarer words are
    left out first: by the number of words per binary length of their count.
    """
    length = F.length(F.bin("n")).alias("length")
    lengths = sorted(counts.groupBy(length).count().collect(), reverse=True)
    least, words = 1, 0
    for row in lengths:
        least, words = 1 << (row["length"] - 1), words + row["count"]
        if words >= k:
            break
    return counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(k).collect()


class Numbers(dict):
    """Numbers of words by frequency; -1, and a note in ``rare``, for words
    that are not among the frequent ones."""

    def __init__(self, frequent: dict[int, int]):
        self.frequent, self.rare = frequent, []
        super().__init__()

    def __missing__(self, word: bytes) -> int:
        key = _hash(word)
        number = self.frequent.get(key, -1)
        if number < 0:
            self.rare.append(key)
        else:
            self[word] = number
        return number

    def of(self, text: str) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _average(results) -> tuple[int, dict[str, np.ndarray]]:
    """Words seen in all ``results``, pairs of words seen and pickled parameters,
    and the mean of the parameters weighted by them."""
    total, mean = 0, {}
    for seen, parameters in results:
        total += seen
        for k, v in pickle.loads(parameters).items():
            mean[k] = mean[k] + (v - mean[k]) * (seen / total) if k in mean else v.astype(float)
    return total, {k: v.astype(np.float32) for k, v in mean.items()}


def _train(docs: DataFrame, frequent, start: dict[str, np.ndarray], trainers: int, rounds: int,
           text: str) -> dict[str, np.ndarray]:
    """Average the parameters of ``trainers`` tasks after each round."""
    def number(texts):
        numbers = Numbers(frequent.value)
        out = []
        for t in texts:
            found = numbers.of(t)
            out.append(np.where((found < 0) | (found >= gru.VOCABULARY), gru.OTHER, found).astype(np.int16))
        return [out]

    numbered = shared_checkpoint(map_texts(docs, lambda: number, "words array<smallint>", keep=[],
                                           text=text).repartition(trainers))
    for _ in range(rounds):
        held = docs.sparkSession.sparkContext.broadcast(start)

        def run(batches):
            import pyarrow as pa

            own = {k: v.copy() for k, v in held.value.items()}
            past, seen = {k: np.zeros_like(v) for k, v in own.items()}, 0
            for batch in batches:
                if not batch.num_rows:
                    continue
                edges = batch.column(0).offsets.to_numpy()
                words = batch.column(0).flatten().to_numpy().astype(np.int32)
                texts = np.split(words, edges[1:-1] - edges[0])
                gru.train(own, texts, past)
                seen += sum(map(len, texts)) + len(texts)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen], "parameters": [pickle.dumps(own)]})

        def combine(batches):
            import pyarrow as pa

            seen, mean = _average((n.as_py(), p.as_py()) for b in batches for n, p in zip(*b.columns))
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen], "parameters": [pickle.dumps(mean)]})

        # averaged in tasks first, so that the driver receives few of them
        schema = "seen bigint, parameters binary"
        results = numbered.mapInArrow(run, schema).repartition(isqrt(trainers)).mapInArrow(
            combine, schema).collect()
        if results:
            start = _average(results)[1]
    return start


def score_documents(docs: DataFrame, training: Column, *, frequent_words: int = 1 << 16,
                    trainers: int = 6, trainer_words: int = 4_000_000, rounds: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text, learning from those where ``training`` holds.

    Returns the id and, over the words of the text and its end: ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens`` (tokens in training),
    ``base_score`` (log10 probability by add-one word counts) and ``score``
    (log10 probability by the recurrent model). A null or empty text is its end
    alone. All training documents train the recurrent model, ``rounds`` times, in
    ``trainers`` tasks or one for every ``trainer_words`` words if more. Only the
    ``frequent_words`` most frequent words are broadcast; the others meet their
    counts in a join. Words are compared by 64-bit hashes.
    """
    context = docs.sparkSession.sparkContext
    learnt = docs.where(training)
    counts = shared_checkpoint(word_counts(learnt, text=text))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = _hash(END_WORD)
    top = most_frequent(counts.where(F.col("word") != end), frequent_words)
    ends = sum(r["n"] for r in counts.where(F.col("word") == end).collect())
    # numbers: the end, "other", then words by frequency
    count = np.array([ends, 0, *[r["n"] for r in top]], float)
    in_model = count[: gru.VOCABULARY]
    rest = total - in_model.sum()
    rest_words = max(0, distinct - len(top[: gru.VOCABULARY - 2]) - 1)
    model_counts = np.zeros(gru.VOCABULARY)
    model_counts[: len(in_model)] = in_model
    model_counts[gru.OTHER] = rest
    frequent = context.broadcast({r["word"]: i for i, r in enumerate(top, 2)})
    trainers = max(trainers, -(-total // trainer_words))
    parameters = _train(learnt, frequent, gru.initial(model_counts), trainers, rounds, text)
    base = np.log10((count + 1) / (total + distinct + 1))
    # how an "other" word is told from the rest of them
    other = np.log10((count + 1) / (rest + rest_words + 1))
    other[: gru.VOCABULARY] = 0
    held = context.broadcast((parameters, base, other))

    def setup():
        parameters, base, other = held.value
        numbers = Numbers(frequent.value)

        def run(texts):
            sizes, bases, others, rare, words = [], [], [], [], []
            for text in texts:
                numbers.rare = []
                found = numbers.of(text)
                sizes.append(len(found) + 1)
                rare.append(numbers.rare)
                known = found[found >= 0]
                bases.append(base[known].sum() + base[gru.END])
                others.append(other[known].sum())
                words.append(np.where((found < 0) | (found >= gru.VOCABULARY), gru.OTHER, found)
                             .astype(np.int32))
            scores = gru.log_likelihood(parameters, words) / np.log(10) + np.array(others)
            return [sizes, bases, scores, rare]

        return run

    # equal texts of one id are scored alike, so rows may share the key
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("key"),
                        F.col(text).alias("text"))
    scored = shared_checkpoint(map_texts(
        keyed, setup, "n_tokens bigint, base double, model double, rare array<bigint>",
        keep=["doc_id", "key"]))
    rare = (scored.where(F.size("rare") > 0).dropDuplicates(["doc_id", "key"])
            .select("doc_id", "key", F.explode("rare").alias("word")))
    n = F.coalesce("n", F.lit(0))
    sums = rare.join(counts, "word", "left").groupBy("doc_id", "key").agg(
        F.sum(F.log10((n + 1) / F.lit(float(total + distinct + 1)))).alias("rare_base"),
        F.sum(F.log10((n + 1) / F.lit(float(rest + rest_words + 1)))).alias("rare_model"),
        F.count_if(n == 0).alias("unknown"))
    sums = sums.select(F.col("doc_id").alias("r_id"), F.col("key").alias("r_key"),
                       "rare_base", "rare_model", "unknown")
    zero = lambda c: F.coalesce(c, F.lit(0))
    unseen_end = 0 if ends else 1
    return scored.join(sums, F.col("doc_id").eqNullSafe(F.col("r_id")) & (F.col("key") == F.col("r_key")),
                       "left").select(
        F.col("doc_id").alias(doc_id), "n_tokens",
        (F.col("n_tokens") - zero("unknown") - unseen_end).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + zero("rare_base")).alias("base_score"),
        (F.col("model") + zero("rare_model")).alias("score"))


def document_scores(spark, tables: str) -> DataFrame:
    """Language-model scores of every document; a fixed seventh is held out."""
    held_out = remainder("doc_id", 7) == 2
    scores = score_documents(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
