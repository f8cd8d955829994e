"""Secret scans: credential patterns plus a token-efficiency test.

A tokenizer's vocabulary covers what people write, so ordinary strings take
few tokens. A random string breaks into many short ones: its ratio of
characters to tokens is low, whatever its format. Strings that are random by
nature but not secret (digests, UUIDs, plain numbers) are excluded first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import map_texts

#: kinds of spans, in the order used for spans that start at the same place
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# digests (MD5, SHA-1, SHA-2 in hex), UUIDs, times, and numbers with separators
KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9-]+Z?|[0-9+/_=-]+")
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

SPAN_TYPE = "array<struct<start:int,end:int,kind:string>>"


def scanner(ranks: bytes, max_chars_per_token: float) -> Callable[[str], list[tuple]]:
    """A function from a text to its secret spans ``(start, end, kind)``.
    ``ranks`` is the content of a tiktoken rank file."""
    import tiktoken

    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())})

    @lru_cache(100_000)
    def is_random(word: str) -> bool:
        if KNOWN.fullmatch(word):
            return False
        # short words vary more in their ratio, and those of one case most
        plain = word.isalpha() and (word[1:].islower() or word.isupper())
        share = 1 if len(word) >= 20 else 0.75 if plain else 0.8
        return len(word) <= share * max_chars_per_token * len(encoding.encode_ordinary(word))

    def scan(text: str) -> list[tuple[int, int, str]]:
        spans = []
        if ":" in text or "=" in text:
            spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text)
                      if len(m[2]) >= 6]
        if "AKIA" in text:
            spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
        spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
        covered, reach, at = sorted(spans), 0, 0
        for m in CANDIDATE.finditer(text):
            # the farthest end of all spans that start before this string ends
            while at < len(covered) and covered[at][0] < m.end():
                reach, at = max(reach, covered[at][1]), at + 1
            if reach <= m.start() and is_random(m[0]):
                spans.append((m.start(), m.end(), "random"))
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))

    return scan


def find_secrets(docs: DataFrame, ranks_file: str | None = None, *,
                 max_chars_per_token: float = 2.0, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Secret spans of every whole text: the id and ``secrets``, an array of
    ``(start, end, kind)`` in code points, end exclusive.

    Kinds: ``assign`` (a credential name with a value of six or more
    characters), ``access`` (cloud access keys), ``hex`` (24 or more hex
    digits) and ``random`` (strings of at most ``max_chars_per_token``
    characters per token of the vocabulary in ``ranks_file``, by default
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``, that no other span
    touches). Random strings have 16 or more characters; below 20, where clean
    words come closer, they need a fifth fewer characters per token, or a
    quarter fewer if all letters have one case. A null or empty text has no spans.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                         "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        scan = scanner(ranks.value, max_chars_per_token)
        return lambda texts: [[[dict(start=s, end=e, kind=k) for s, e, k in scan(t)]
                               for t in texts]]

    return map_texts(docs, setup, f"secrets {SPAN_TYPE}", keep=[doc_id], text=text)


def redact_secrets(docs: DataFrame, ranks_file: str | None = None, *, mark: str = "[SECRET]",
                   max_chars_per_token: float = 2.0, text: str = "text") -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mark``; other
    columns, null texts and row order within partitions stay."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                         "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    at = docs.columns.index(text)

    def run(batches):
        import pyarrow as pa

        scan = scanner(ranks.value, max_chars_per_token)

        def clean(value: str | None) -> str | None:
            parts, end = [], 0
            for start, stop, _ in scan(value) if value else ():
                if stop > end:
                    parts += [value[end:start], mark] if start >= end else []
                    end = stop
            return "".join([*parts, value[end:]]) if parts else value

        for batch in batches:
            column = pa.array([clean(t) for t in batch.column(at).to_pylist()],
                              batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), column)

    return docs.mapInArrow(run, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, tables: str) -> DataFrame:
    """Secrets in every document: counts per credential pattern, a digest of
    the pattern spans, and all spans as ``kind:start:end``."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )
