"""SentencePiece encoding against the library, on small texts made up for these tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerwise.llm.piece_bpe import PieceBpe, piece_digests
from ledgerwise.llm.text_arrays import CHUNK_CHARS

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe():
    return PieceBpe.from_file(MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    rng = random.Random(5)
    letters = "thein aorsuT  ▁\n\r\t;)}é中語ß€🙂\x00　<>/.,'0"
    texts = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]
    texts += [" " * n for n in range(40)] + ["x" * 3000, "ab" * 3000, "中" * 2000, "the" * 500, "a" + " " * 500 + "b"]
    same = "ab"  # differs from its complement, though a polynomial modulo 2**64 can't tell
    while len(same) < 2048:
        same += same.translate({97: "b", 98: "a"})
    return texts + [None, "", "</s> <unk> <0x0A>", "�", same, same.translate({97: "b", 98: "a"}), "word; \r\n" * (CHUNK_CHARS // 4)]


def test_ids_and_texts_equal_the_library(bpe, library):
    texts = odd_texts()
    parts = [[np.zeros(0, np.uint32)] for _ in texts]
    for row, ids in bpe.encode_parts(texts):
        parts[row].append(ids)
    for text, found in zip(texts, map(np.concatenate, parts), strict=True):
        ids = library.encode(text or "")
        assert found.tolist() == ids
        assert bpe.decode(found)[1:].decode() == library.decode(ids)


def test_digests_have_an_end_token(spark, bpe, library):
    texts = [*odd_texts()[:50], None, "", "The end."]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: tuple(r)[1:] for r in piece_digests(rows, bpe).drop("text").collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), library.eos_id()]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        assert found[i] == (len(ids), *digests)
    assert piece_digests(rows.limit(0), bpe).count() == 0


def test_only_a_token_that_merging_leaves_can_follow(bpe):
    assert bpe.merged("▁the") == ["▁the"]
    assert bpe.fits("", "▁the") and not bpe.fits("▁t", "he")
