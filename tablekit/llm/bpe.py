"""Byte-pair encoding and decoding with a word-level vocabulary file.

Words are inserted into a trie and the trie is walked depth first. The
encoding of a prefix is fixed by its last token: token ``t`` ends the encoding
of a prefix exactly when ``t`` may follow the last token of what stands before
it. So each trie node keeps one last-token state, and every prefix that words
share is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Callable
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame

from tablekit.llm.texts import map_texts

WORD_END = "</w>"
# Unicode white space; str.split() also splits at the separators U+001C to U+001F
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NOT_WHITE = regex.compile(f"[^{WHITE}]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 characters stand for themselves, the other
    bytes for the characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose model is BPE over words
    with an end-of-word suffix (NFC, lower case, white space dropped).

    Words seen before are looked up. When the memo would pass ``memo_words``
    words, the half learnt first stays, as frequent words come up early. Texts
    are taken in groups of about ``group_chars`` characters, so memory stays
    bounded.
    """

    def __init__(self, tokenizer_json: str, memo_words: int = 900_000,
                 group_chars: int = 4_000_000):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.memo_words, self.group_chars = memo_words, group_chars
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.rank = {tuple(m): i for i, m in enumerate(spec["model"]["merges"])}
        self.inner = {t: i for t, i in vocab.items() if not t.endswith(WORD_END)}
        self.final = {t[: -len(WORD_END)]: i for t, i in vocab.items() if t.endswith(WORD_END)}
        # how long a token with given last three characters can be
        self.reach = [self._reach(self.inner), self._reach(self.final)]
        self.symbols = byte_symbols()
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", WHITE))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.follows: dict[int, dict[int, bool]] = {t: {} for t in (-1, *self.tokens)}
        self.memo: dict[str, bytes] = {}
        self.decimal = [str(i) for i in range(max(self.tokens) + 1)].__getitem__

    def decode(self, ids: array) -> str:
        """The tokens of ``ids`` joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    @staticmethod
    def _reach(vocab: dict[str, int]) -> dict[str, int]:
        reach: dict[str, int] = {}
        for token in vocab:
            reach[token[-3:]] = max(len(token), reach.get(token[-3:], 0))
        return reach

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain BPE: apply the earliest learnt merge, leftmost first."""
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1),
                       key=lambda i: self.rank.get((symbols[i], symbols[i + 1]), 1 << 30))
            if (symbols[best], symbols[best + 1]) not in self.rank:
                break
            symbols[best: best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE keeps ``left`` and ``right`` apart when they meet
        (``left`` -1: whether ``right`` is the encoding of its own text)."""
        tokens = [self.tokens[t] for t in (left, right) if t >= 0]
        symbols = list("".join(tokens).removesuffix(WORD_END))
        if tokens[-1].endswith(WORD_END):
            symbols[-1] += WORD_END
        return self.merged(symbols) == tokens

    def encode_pieces(self, pieces: set[str]) -> dict[str, list[int]]:
        """Ids of distinct words, given as byte symbols. Sorted order visits
        their trie depth first; the path to the current node is kept, with the
        last token of its prefix and the length of what stands before it."""
        follows = self.follows
        last, before = [-1], [0]
        found, previous = {}, ""
        for word in sorted(pieces):
            size = len(word)
            shared = 0
            for x, y in zip(previous, word):
                if x != y:
                    break
                shared += 1
            # the node of a whole word has a state of its own
            depth = min(shared, len(last) - 1, size - 1)
            del last[depth + 1:], before[depth + 1:]
            for end in range(depth + 1, size + 1):
                vocab, reach = (self.inner, self.reach[0]) if end < size else (self.final, self.reach[1])
                start = end - reach.get(word[end - 3 if end > 3 else 0: end], 2)
                for start in range(start if start > 0 else 0, end):
                    token = vocab.get(word[start:end])
                    if token is not None:
                        after = follows[last[start]]
                        fits = after.get(token)
                        if fits is None:
                            fits = after[token] = self.may_follow(last[start], token)
                        if fits:
                            break
                else:
                    raise ValueError(f"no encoding for {word!r}")
                if end < size:
                    last.append(token)
                    before.append(start)
            ids = [token]
            while start:
                ids.append(last[start])
                start = before[start]
            ids.reverse()
            found[word] = ids
            previous = word
        return found

    def split(self, word: str) -> list[str]:
        """The pieces of a white-space separated word, as byte symbols."""
        if word.isascii() and word.isprintable():
            return [word.lower()] if word.isalpha() else self.pieces.findall(word.lower())
        # a capital sigma always becomes the same small sigma, as each
        # character is lower-cased by itself
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return [p.encode().decode("latin-1").translate(self.symbols)
                for p in self.pieces.findall(word)]

    def learn(self, words: set[str]) -> None:
        """Put the ids of all of ``words`` into the memo."""
        new = words.difference(self.memo)
        if len(self.memo) + len(new) > self.memo_words:
            self.memo = dict(islice(self.memo.items(), self.memo_words // 2))
            new = words.difference(self.memo)
        split = [self.split(w) for w in new]
        ids = self.encode_pieces({p for pieces in split for p in pieces})
        for word, pieces in zip(new, split):
            self.memo[word] = array("I", ids[pieces[0]] if len(pieces) == 1 else
                                    [i for p in pieces for i in ids[p]]).tobytes()

    def _parts(self, text: str) -> list[str | list[str]]:
        """Special tokens and, between them, lists of words."""
        parts = self.specials.split(text) if "<|" in text else [text]
        return [p if p in self.special
                else NOT_WHITE.findall(p) if any(c in p for c in SEPARATORS) else p.split()
                for p in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out, group, chars = [], [], 0
        for i, text in enumerate(texts):
            group.append(self._parts(text))
            chars += len(text)
            if chars >= self.group_chars or i == len(texts) - 1:
                self.learn(set().union(*[p for parts in group for p in parts if isinstance(p, list)]))
                ids = self.memo.__getitem__  # learn() may have replaced the memo
                out += [b"".join(array("I", [self.special[p]]).tobytes() if isinstance(p, str)
                                 else b"".join(map(ids, p)) for p in parts) for parts in group]
                group, chars = [], 0
        return out


class RankEncoder(WordEncoder):
    """Gives the same ids as ``WordEncoder`` with the merges of new words done
    by tiktoken, for jobs that need ids and no more.

    A NUL byte marks the end of a word. Ids count bytes, ended bytes and then
    merges in the order learnt, so they serve as merge ranks as they are.
    """

    def __init__(self, tokenizer_json: str, memo_words: int = 500_000,
                 group_chars: int = 4_000_000):
        import tiktoken

        super().__init__(tokenizer_json, memo_words, group_chars)
        byte = {s: b for b, s in self.symbols.items()}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in self.inner.items()}
        ranks |= {bytes(map(byte.__getitem__, t)) + b"\0": i for t, i in self.final.items()}
        self.ends = np.zeros(len(self.tokens), bool)
        self.ends[[*self.final.values()]] = True
        self.ranks = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks,
                                       special_tokens={})

    def text_pieces(self, word: str) -> list[str]:
        if word.isascii():
            return [word.lower()] if word.isalpha() else self.pieces.findall(word.lower())
        return self.pieces.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def learn(self, words: set[str]) -> None:
        new = words.difference(self.memo)
        if len(self.memo) + len(new) > self.memo_words:
            self.memo = dict(islice(self.memo.items(), self.memo_words // 2))
            new = words.difference(self.memo)
        marked = {w for w in new if "\0" in w}
        if marked:
            super().learn(marked)
            new -= marked
        if not new:
            return
        split = list(map(self.text_pieces, new))
        ids = np.array(self.ranks.encode_ordinary("\0".join(map("\0".join, split)) + "\0"), np.uint32)
        piece_ends = np.flatnonzero(self.ends[ids]) + 1
        stops = (4 * piece_ends[np.cumsum(list(map(len, split))) - 1]).tolist()
        packed = ids.tobytes()
        self.memo.update(zip(new, [packed[a:b] for a, b in zip([0, *stops], stops)]))


def load_encoder(docs: DataFrame, tokenizer_file: str | None = None,
                 kind: type[WordEncoder] = WordEncoder) -> Callable[[], WordEncoder]:
    """A function that gives workers the encoder of a ``tokenizers`` file.
    They keep broadcast values between tasks, so the encoder is stored there,
    with the words it has seen."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        held = docs.sparkSession.sparkContext.broadcast({"file": file.read()})

    def encoder() -> WordEncoder:
        if "encoder" not in held.value:
            held.value["encoder"] = kind(held.value["file"])
        return held.value["encoder"]

    return encoder


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, *,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``ids`` (array of int) and ``decoded`` text of every document.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, by default
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Ids equal those of that
    library without added special tokens; the vocabulary has no decoder, so
    decoding joins tokens by spaces. A null or empty text has no ids.
    """
    encoder = load_encoder(docs, tokenizer_file)

    def setup():
        own = encoder()

        def run(texts):
            ids = [array("I", i) for i in own.encode(texts)]
            return [ids, [own.decode(i) for i in ids]]

        return run

    return map_texts(docs, setup, "ids array<int>, decoded string", keep=[doc_id], text=text)


def encoding_digests(docs: DataFrame, tokenizer_file: str | None = None, *,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids (decimal,
    joined by spaces) and of the decoded text, without moving either."""
    encoder = load_encoder(docs, tokenizer_file)

    def setup():
        own = encoder()

        def run(texts):
            counts, ids_digests, text_digests = [], [], []
            for packed in own.encode(texts):
                ids = array("I", packed)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(own.decimal, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            return [counts, ids_digests, text_digests]

        return run

    return map_texts(docs, setup, "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                     keep=[doc_id], text=text)


def document_encodings(spark, tables: str) -> DataFrame:
    """Token count and digests of the encoding and decoding of every document."""
    return encoding_digests(spark.read.parquet(f"{tables}/documents.parquet"))
