"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into pieces; where both cut, their tokens can be
matched. A text is split at such a shared cut near its middle, and both halves
likewise, until no shared cut is left: the tokens in between form a group. How
often two ids end together anywhere in the corpus then tells the usual partner
of each id from chance.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from itertools import accumulate, chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.bpe import byte_symbols
from tablekit.llm.texts import map_texts
from tablekit.sources.files import stored

SPACE = "▁"
# Neither tokenizer joins a space to what stands before it, unless that is white
# space too, so the words of a text can be encoded one by one.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
CLOSE_SPACES = re.compile(r"\s\s|\s\Z")
PAIR = 1 << 32  # a pair of ids as one number: first * PAIR + second


def from_middle(n: int) -> list[int]:
    """0 to ``n`` - 1, the middle first."""
    return sorted(range(n), key=lambda i: abs(2 * i + 1 - n))


# most words have a few tokens only
SHORT_ORDERS = [from_middle(n) for n in range(32)]


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Where two ascending lists of token ends agree: positions after the tokens
    of ``a`` and ``b`` that end there. Both lists end at the same offset."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        # ``a1`` and ``b1`` are shared; look for another cut, nearest to the middle
        inner = a1 - a0 - 1 if b1 - b0 > 1 else 0
        for k in SHORT_ORDERS[inner] if inner < len(SHORT_ORDERS) else from_middle(inner):
            i = a0 + k
            j = bisect_left(b, a[i], b0, b1 - 1)
            if b[j] == a[i]:
                todo += (i + 1, a1, j + 1, b1), (a0, i + 1, b0, j + 1)
                break
        else:
            found.append((a1, b1))
    return found


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens.

    Words seen before are looked up; the memo holds up to ``memo_chars``
    characters of words of up to ``memo_word`` characters. Texts are taken in groups
    of about ``group_chars`` characters.
    """

    def __init__(self, byte_bpe: str, piece_bpe: bytes, memo_chars: int = 5_000_000,
                 memo_word: int = 60, group_chars: int = 1_000_000):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.first = Tokenizer.from_str(byte_bpe)
        self.first.encode_special_tokens = True
        value = {symbol: byte for byte, symbol in byte_symbols().items()}
        vocab = self.first.get_vocab(with_added_tokens=True)
        self.first_bytes = {i: bytes(map(value.get, t)) for t, i in vocab.items() if set(t) <= value.keys()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i)
                             else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.memo_chars, self.memo_word, self.group_chars = memo_chars, memo_word, group_chars
        self.memo, self.held = {}, 0

    def words(self, text: str) -> list[str]:
        """The words of a space and ``text``, each without the space it starts with."""
        if CLOSE_SPACES.search(text) or text[:1].isspace():
            return [w[1:] for w in WORD_START.split(" " + text)]
        return text.split(" ")

    def align(self, texts: list[str]) -> list[tuple | None]:
        """Per text: numbers of first and second tokens and of groups, the groups
        as text, and the linked pairs; None where a text has no tokens."""
        found, group, size = [], [], 0
        for text in texts:
            group.append(self.words(text) if text else [])
            size += len(text)
            if size >= self.group_chars:
                found += self.align_words(group)
                group, size = [], 0
        return found + self.align_words(group)

    def align_words(self, group: list[list[str]]) -> list[tuple | None]:
        """``align`` for a group of texts given as words, encoding new words together."""
        new = [w for w in dict.fromkeys(chain.from_iterable(group)) if w not in self.memo]
        extra = self.learn(new) if new else {}
        found = []
        for words in group:
            parts = [self.memo[w] if w in self.memo else extra[w] for w in words]
            if not parts or None in parts:
                found.append(None)
                continue
            n_a, n_b, n_groups, groups, pairs = zip(*parts, strict=True)
            found.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups),
                          np.frombuffer(b"".join(pairs), np.int64)))
        return found

    def learn(self, words: list[str]) -> dict:
        """Align new words; those not kept in the memo are returned."""
        size = sum(map(len, words))
        known = {}
        if self.held + size > self.memo_chars:
            # frequent words come up early, so the half learnt first stays; the
            # texts at hand may still need the others
            items = list(self.memo.items())
            self.memo, known = dict(items[: len(items) // 2]), dict(items[len(items) // 2:])
            self.held = sum(map(len, self.memo))
        first = self.first.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        second = self.second.encode(words, num_threads=1)
        for word, a, b in zip(words, first, second, strict=True):
            entry = self.align_word(" " + word, a.ids, b)
            if len(word) <= self.memo_word and self.held < self.memo_chars:
                self.memo[word] = entry
                self.held += len(word)
            else:
                known[word] = entry
        return known

    def align_word(self, text: str, a: list[int], b: list[int]) -> tuple | None:
        """The entry of one word from its ids; None if a tokenizer changes it."""
        a_bytes, b_bytes = [*map(self.first_bytes.get, a)], [*map(self.second_bytes.__getitem__, b)]
        whole = text.encode()
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            return None
        cuts = shared_cuts([*accumulate(map(len, a_bytes))], [*accumulate(map(len, b_bytes))])
        groups, pairs, i, j = [], [], 0, 0
        for next_i, next_j in cuts:
            groups.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
            pairs.append(a[next_i - 1] * PAIR + b[next_j - 1])
            i, j = next_i, next_j
        return len(a), len(b), len(cuts), ";".join(groups), array("q", pairs).tobytes()


def aligned_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, *, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per document: numbers of tokens and groups, the SHA-256 of the groups, and
    the different linked pairs with how often each is linked.

    ``byte_bpe`` is a byte-level ``tokenizers`` JSON file, ``piece_bpe`` a
    ``sentencepiece`` model; paths on the machine that plans the job."""
    with open(byte_bpe, encoding="utf-8") as a, open(piece_bpe, "rb") as b:
        held = docs.sparkSession.sparkContext.broadcast({"files": (a.read(), b.read())})

    def setup():
        # workers keep broadcast values between tasks, and so the words seen
        if "aligner" not in held.value:
            held.value["aligner"] = Aligner(*held.value["files"])
        aligner, none = held.value["aligner"], np.empty(0, np.int64)

        def run(texts):
            rows = []
            for found in aligner.align(texts):
                if found is None:
                    rows.append((0, 0, 0, "", none, none))
                    continue
                *counts, groups, pairs = found
                digest = hashlib.sha256(groups.encode()).hexdigest()
                rows.append((*counts, digest, *np.unique(pairs, return_counts=True)))
            return list(zip(*rows, strict=True))

        return run

    return map_texts(docs, setup, "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                     "pairs array<bigint>, times array<bigint>", keep=[doc_id], text=text)


def align_tokenizers(docs: DataFrame, byte_bpe: str | None = None, piece_bpe: str | None = None, *,
                     doc_id: str = "doc_id", text: str = "text", frequent: int = 1 << 17) -> DataFrame:
    """Per document, how its tokens under two tokenizers match.

    Tokens that end at the same byte are linked. ``n_links`` counts the links,
    ``count_sum`` adds up how often each link's pair of ids is linked in all
    documents, and ``n_best`` counts links whose pair is the most frequent one of
    its second id. A text without tokens (null, empty, or changed by one of the
    tokenizers) has zeros and an empty ``groups_sha256``. Each row is treated on its
    own, so ids may repeat or be null. The files default to ``byte_bpe_50k.json``
    and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Pairs that make up more than one in ``frequent`` of all links are fewer than
    ``frequent``, so their counts are broadcast. The others are too rare to crowd
    one task and are joined by a shuffle.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    texts = aligned_tokens(docs, byte_bpe or os.path.join(folder, "byte_bpe_50k.json"),
                           piece_bpe or os.path.join(folder, "piece_bpe_32k.model"), doc_id=doc_id, text=text)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "linked-pairs")
    second = F.col("pair").bitwiseAND(F.lit(PAIR - 1)).alias("second")
    best = counts.groupBy(second).agg(F.max("count").alias("most"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    judged = stored(counts.join(best, second == best["second"]).select(
        F.col("pair").alias("known"), "count", (F.col("count") == F.col("most")).cast("int").alias("best"),
        (F.col("count") * frequent > total).alias("often")), "judged-pairs")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    often = F.broadcast(judged.where("often"))
    same = F.col("pair") == F.col("known")
    common = summed(links.join(often, same))
    rare = summed(links.join(often, same, "left_anti").join(judged.where("NOT often"), same))
    sums = common.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"),
                                                F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return texts.join(sums, "row", "left").select(
        doc_id, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256")


def document_alignments(spark, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return align_tokenizers(spark.read.parquet(f"{tables}/documents.parquet"))
