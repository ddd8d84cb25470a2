"""Alignment against a plain comparison of all token pairs, on texts made up
for the test and the documents of a small table."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm.token_alignment import aligned_tokens, common_ends

from ..helpers import data_dir

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n", "word▁word", "x 　 y", "<|endoftext|> <s></s><unk>",
    "中文文本，没有空格。" * 30, "été ﬁ ½ İ", "a" * 3000, "don't stop. " * 50, "\x00 \x1c tab\tand\r\n", "🎉🎉 👩‍👩‍👧", "... ... !?",
]


def brute_force(texts):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = {c: k for k, c in enumerate(_byte_characters())}
    rows, docs, seen = [], Counter(), {}
    for text in texts:
        raw = (" " + (text or "")).encode()
        ids = [a.encode(" " + (text or "")).ids, b.encode(text or "")]
        spans = []
        for k, tokens in enumerate(ids):
            at, out = 0, []
            for t in tokens:
                if k:
                    piece = b.id_to_piece(t)
                    value = bytes([int(piece[3:5], 16)]) if b.is_byte(t) else piece.replace("▁", " ").encode()
                else:
                    value = bytes(letters[c] for c in a.id_to_token(t))
                out.append((t, at, at + len(value), value))
                at += len(value)
            spans.append(out)
        if not text or any(b"".join(s[3] for s in x) != raw for x in spans):
            rows.append(None)
            continue
        links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        shared = sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]})
        groups = ";".join(
            "|".join(",".join(str(s[0]) for s in x if low < s[2] <= high) for x in spans)
            for low, high in zip([0, *shared], shared)
        )
        rows.append((len(ids[0]), len(ids[1]), len(shared), links, hashlib.sha256(groups.encode()).hexdigest()))
        docs.update(set(links))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [
        (0,) * 6 + ("",) if r is None
        else (*r[:3], len(r[3]), sum(docs[p] == best[p[0]] for p in r[3]), sum(docs[p] for p in r[3]), r[4])
        for r in rows
    ]


def _byte_characters():
    """The characters that a byte-level vocabulary writes for bytes 0 to 255."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


@pytest.mark.parametrize("frequent", [1_000_000, 5])
def test_alignment_matches_brute_force(spark, frequent):
    words = [r[0][:1500] for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("text").dropna().limit(40).collect()]
    texts = ODD + words + ["again"] * 3
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    got = aligned_tokens(docs.repartition(3), *FILES, frequent_pairs=frequent).orderBy("doc_id").collect()
    for text, row, expected in zip(texts, got, brute_force(texts)):
        assert tuple(row)[1:] == expected, text
    assert len(got) == len(texts)


def test_common_ends():
    rng = random.Random(3)
    for size in [1, 2, 5, 40, 300] * 20:
        a, b = (sorted({*rng.sample(range(size * 3), rng.randint(0, size)), size * 3}) for _ in range(2))
        assert [a[k] for k in common_ends(a, b)] == sorted(set(a) & set(b))


def test_no_documents(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
