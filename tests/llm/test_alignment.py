"""Token alignment against whole texts encoded by the libraries and compared
offset by offset. All texts are made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tablekit.llm.alignment import Aligner, align_tokenizers, shared_cuts
from tablekit.llm.bpe import byte_symbols

TEXTS = ["a stone house by the river, greenish", "the river  by\n the stonehouse \n", " lead", "end ", "", None,
         "日本語のテスト  です", "<|endoftext|> <s> </s> it's", "é é ﬁ　 　x", "x▁y the", "\n", "  ",
         "\x00 \x1c a\x1c b", "w" * 3000 + " the" * 500, "a stone house by the river, greenish"]
SCHEMA = "doc_id bigint, text string, row string, pair int, count int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected_rows(files):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte = {s: b for b, s in byte_symbols().items()}
    rows, pairs = [], Counter()
    for text in TEXTS:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = f" {text}".encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, [], ""))
            continue
        a_ends = dict(zip(accumulate(map(len, a_bytes)), range(len(a)), strict=True))
        b_ends = dict(zip(accumulate(map(len, b_bytes)), range(len(b)), strict=True))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            x, y = a_ends[end] + 1, b_ends[end] + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        pairs.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    return [(i, n_a, n_b, len(links), len(links), sum(pairs[p] == most[p[1]] for p in links),
             sum(pairs[p] for p in links), digest) for i, (n_a, n_b, links, digest) in enumerate(rows)]


@pytest.mark.parametrize("frequent", [1 << 17, 20])
def test_alignment_equals_a_comparison_of_all_offsets(spark, files, frequent):
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(TEXTS)], SCHEMA)
    found = align_tokenizers(docs, *files, frequent=frequent)
    assert sorted(map(tuple, found.collect())) == expected_rows(files)
    assert align_tokenizers(docs.limit(0), *files).count() == 0


def test_a_full_memo_changes_nothing(files):
    with open(files[0]) as a, open(files[1], "rb") as b:
        content = a.read(), b.read()
    texts = [t or "" for t in TEXTS]
    small = Aligner(*content, memo_chars=30, memo_word=5, group_chars=10).align(texts)
    large = Aligner(*content).align(texts)
    assert [f and f[:4] for f in small] == [f and f[:4] for f in large]


def test_shared_cuts():
    assert shared_cuts([1, 2, 5, 9], [2, 3, 4, 5, 7, 9]) == [(2, 1), (3, 4), (4, 6)]
    assert shared_cuts([*range(2, 200, 2), 200], [*range(1, 200, 2), 200]) == [(100, 101)]
