"""Piece ids against those of the sentencepiece library."""

import os
import random
import struct

import numpy as np
import pytest
import sentencepiece

from packwise.llm.sentencepiece_codec import PieceCodec

# Made up for the test: characters that models know, and some that they don't.
ALPHABET = "aabbcde  $$\t\n.,éß▁漢🙂́"


def field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field of a model file."""
    if isinstance(value, bytes):
        return bytes([number << 3 | 2, len(value)]) + value
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    return bytes([number << 3, value])


def unigram_model(**more: float) -> bytes:
    """A small model with many equal scores, written out by hand."""
    scores = {"▁": 2.5, "a": 3.5, "b": 3.5, "c": 3.5, "$": 3.5, "$$": 4.25, "▁a": 4.25, "ab": 4.25, "ba": 4.25}
    scores |= {"bb": 4.25, "▁ab": 6.5, "abc": 7.75, "bc": 4.25, "cab": 7.75, "é": 5.5, "aa": 7.0, ".": 3.5} | more
    pieces = [field(1, field(1, b"<unk>") + field(2, 0.0) + field(3, 2))]
    pieces += [field(1, field(1, piece.encode()) + field(2, -score)) for piece, score in scores.items()]
    return b"".join(pieces) + field(2, field(3, 1))


def mixed_model() -> bytes:
    """The same with a piece that joins letters to another character."""
    return unigram_model(**{"b.a": 5.25})


def merge_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("make_model", [unigram_model, mixed_model, merge_model])
def test_ids_equal_the_librarys(make_model):
    model = make_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(5)
    texts = ["", " ", "$$$", "a" * 99] + ["".join(draw.choices(ALPHABET, k=draw.randint(1, 40))) for _ in range(5000)]
    got = [np.frombuffer(ids, "<i4").tolist() for ids in PieceCodec(model).encode(texts)]
    assert got == library.encode(texts)


def test_repeated_words_are_looked_up_once():
    codec, asked = PieceCodec(unigram_model()), []
    encodings = codec.words.encodings
    codec.words.encodings = lambda words: asked.extend(words) or encodings(words)
    ids = codec.encode(["ab abc ab", "", "ab"])
    assert sorted(asked) == ["▁ab", "▁abc"]
    assert ids[0] == ids[2] + codec.encode(["abc"])[0] + ids[2]


def test_pairs_stay_apart_where_the_library_leaves_them_apart():
    codec, draw = PieceCodec(merge_model()), random.Random(7)
    first = [p for p in codec.ids if p[0] == "▁" and p[1:].isalpha() and p[1:].isascii()]
    later = [p for p in codec.ids if p.isalpha() and p.isascii()]
    for left, right in zip(draw.choices(first, k=5000), draw.choices(later, k=5000), strict=True):
        merged = codec.model.encode(left[1:] + right, out_type=str)
        assert codec.stay_apart(left, right) == (merged == [left, right])
