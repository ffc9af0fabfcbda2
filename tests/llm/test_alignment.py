"""Token alignment against plain loops over every pair of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakerefine.llm import alignment
from lakerefine.llm.tokens import byte_alphabet

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_common_ends():
    rng = random.Random(6)
    for sizes in [(0, 5), (1, 1), (3, 400), (200, 220), (400, 3)] * 20:
        a, b = (np.array(sorted(rng.sample(range(1, 500), n)), np.int64) for n in sizes)
        at_a, at_b = alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def plain(texts):
    """The expected rows, from every pair of tokens in a group."""
    a_model, b_model, alphabet = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), byte_alphabet()
    a_model.encode_special_tokens = True
    rows, linked, held = [], [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        encoded = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
        b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
             for i in b_model.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        groups, i, j, at, to = [([], [])] if a else [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= to:
                groups[-1][0].append(a[i][0])
                at, i = at + len(a[i][1]), i + 1
            else:
                groups[-1][1].append(b[j][0])
                to, j = to + len(b[j][1]), j + 1
            if at == to and (i < len(a) or j < len(b)):
                groups.append(([], []))
        pairs = [(x, y) for own_a, own_b in groups for x in own_a for y in own_b]
        linked.append(pairs)
        held.update(set(pairs))
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append([len(a), len(b), len(groups), len(pairs), written and hashlib.sha256(written.encode()).hexdigest()])
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(*row[:4], sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs), row[4]) for row, pairs in zip(rows, linked, strict=True)]


def test_links_of_wide_groups(monkeypatch):
    rng = np.random.default_rng(1)
    a, b, stops = rng.integers(0, 5, 60), rng.integers(0, 5, 60), np.array([1, 20, 24, 60])
    found = []
    for wide in (3, 99999):
        monkeypatch.setattr(alignment, "WIDE_GROUP", wide)
        counts = Counter()
        for pair, times, group in zip(*alignment.links(a, b, stops, stops), strict=True):
            counts[pair, group] += times
        found.append(counts)
    assert found[0] == found[1] and sum(found[0].values()) == 1 + 19 ** 2 + 4 ** 2 + 36 ** 2


@pytest.mark.parametrize("block", [2_000_000, 100])
def test_alignment_equals_plain_loops(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    rng = random.Random(7)
    texts = [None, "", " ", "a", "▁x", "x <|endoftext|> <s>y</s><0x41>", "\x00 \r\n\t é漢字🙂 \U000323b0", "ab1" * 3000, "x" * 9999, "  " * 50,
             *("".join(rng.choices(["the ", "é", "12", "\n", "'s", ",", "漢", "🙂", "Xy", "  ", "tion", "un"], k=k % 60)) for k in range(150))]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, links string, block int")
    got = alignment.align_tokens(docs.repartition(3), A, B)
    assert [tuple(r)[1:] for r in sorted(got.collect())] == plain(texts)
    assert alignment.align_tokens(docs.limit(0), A, B).count() == 0
