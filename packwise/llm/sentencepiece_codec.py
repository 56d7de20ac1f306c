"""SentencePiece encoding by a forward search that shares prefixes, and decoding.

Texts are normalised by the model's own rules, which also mark spaces.  No
piece has a mark after another character, so the segmentation of a text is that
of its marked words one by one.  The distinct words of a batch are sorted, which
walks their trie depth-first: each word keeps the forward steps of the prefix it
shares with the word before and computes only the rest.  The pieces that a prefix
ends with are read off a second trie, that of the pieces.

For a Unigram model a step is Viterbi's: the last piece of the likeliest
segmentation of the prefix.  A BPE model has no likelihoods but merges in a fixed
order.  There, too, each prefix has one last piece: the one that stays whole,
and apart from the piece before it, when the two are merged from characters.
Characters without a piece are written as bytes, or a run of them as one unknown id
if the model has no bytes.  Ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.llm.words import WordMemory, in_portions

MARK = "▁"
# Most models have no piece that joins letters to other characters.  Letters and
# what stands around them are then words of their own, of which there are fewer.
_LETTERS = r"\p{L}\p{M}"
_MIXED = regex.compile(rf"[{_LETTERS}][^{_LETTERS}]|[^{_LETTERS}{MARK}][{_LETTERS}]")
_LINES = regex.compile(r"[\t\n]")
_MARKED, _OTHER, _LETTER, _BREAK = range(4)

# Pairs of pieces a worker remembers as staying apart or not; some 40 MB.
PAIRS = 200_000
# Steps from one beginning of a piece to the next that a worker remembers; some 40 MB.
STEPS = 500_000
NO_PIECE = float("-inf")


def _stored(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


def _kinds(letters_apart: bool) -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    if letters_apart:
        every = np.arange(len(kinds), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
        for run in regex.finditer(f"[{_LETTERS}]+", every):
            kinds[run.start() : run.end()] = _LETTER
    kinds[ord(MARK)] = _MARKED
    kinds[[ord("\t"), ord("\n")]] = _BREAK
    return kinds


class PieceTrie:
    """The beginnings of all pieces, linked as far as texts have led through them."""

    def __init__(self, ids: dict[str, bytes]):
        self.ids = ids
        self.beginnings = {piece[:end] for piece in ids for end in range(len(piece) + 1)} | {""}
        self.reached: dict[str, Beginning] = {}
        self.steps = 0

    def longest(self, text: str) -> Beginning:
        """The longest beginning of a piece that the text ends with."""
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.reached:
            self.reached[text] = Beginning(text, self)
        return self.reached[text]


class Beginning(dict[str, "Beginning"]):
    """A beginning of a piece; by next character, the longest one that follows.

    ``pieces`` are all pieces it ends with, longest first, with length and id.
    """

    __slots__ = ("pieces", "text", "trie")

    def __init__(self, text: str, trie: PieceTrie):
        self.text, self.trie = text, trie
        endings = [text[start:] for start in range(len(text))]
        self.pieces = [(len(e), e, trie.ids[e]) for e in endings if e in trie.ids]

    def __missing__(self, char: str) -> Beginning:
        following = self.trie.longest(self.text + char)
        if self.trie.steps < STEPS:
            self.trie.steps += 1
            self[char] = following
        return following


class PieceCodec:
    """Encoder and decoder over the pieces of one model file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        plain = [
            i
            for i in range(size)
            if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))
        ]
        if any(MARK in pieces[i].lstrip(MARK) or (len(pieces[i]) > 1 and _LINES.search(pieces[i])) for i in plain):
            raise ValueError("the model has pieces that span words")
        self.kinds = _kinds(letters_apart=not any(_MIXED.search(pieces[i]) for i in plain))
        scores = [self.model.get_score(i) for i in plain]
        # BPE models number their pieces in the order of merges.
        self.by_merges = all(s == int(s) for s in scores)
        self.ids = {pieces[i]: _stored(i) for i in plain}
        self.scores = {pieces[i]: s for i, s in zip(plain, scores, strict=True)}
        self.trie = PieceTrie(self.ids)
        self.unknown = min(scores, default=0.0) - 10
        self.bytes = {int(pieces[i][3:5], 16): _stored(i) for i in range(size) if self.model.is_byte(i)}
        self.unknown_id = _stored(self.model.unk_id())
        self.raw = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else p.encode()
            for i, p in enumerate(pieces)
        ]
        self.pieces = pa.array(self.raw, pa.binary())
        self.words = WordMemory(self.encode_words)
        self.merges = lru_cache(maxsize=PAIRS)(self._merges)
        self.stay_apart = lru_cache(maxsize=PAIRS)(self._stay_apart)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids (little-endian, 32 bits) of each marked word; quickest if sorted."""
        forward = self._merge_forward if self.by_merges else self._likeliest_forward
        # Per prefix: the id and length of its last piece, that piece or the score of
        # the segmentation, and the beginning of a piece that the prefix ends with.
        path = [(b"", 0, "" if self.by_merges else 0.0, self.trie.longest(""))]
        out, before = [], ""
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            forward(word[shared:], path)
            ids, end = [], len(word)
            while end:
                last_id, length, _, _ = path[end]
                ids.append(last_id)
                end -= length
            ids.reverse()
            out.append(b"".join(ids))
            before = word
        return out

    def _likeliest_forward(self, chars: str, path: list[tuple[bytes, int, float, Beginning]]) -> None:
        for char in chars:
            _, _, score, beginning = path[-1]
            beginning = beginning[char]
            top, last = score + self.unknown, None
            for length, piece, piece_id in reversed(beginning.pieces):
                score = path[-length][2] + self.scores[piece]
                # Of equals, the longest last piece.
                if score >= top:
                    top, last = score, (piece_id, length)
            path.append((*(last or (self._without_piece(char), 1)), top, beginning))

    def _merge_forward(self, chars: str, path: list[tuple[bytes, int, str, Beginning]]) -> None:
        stay_apart = self.stay_apart
        for char in chars:
            beginning = path[-1][3][char]
            for length, piece, piece_id in beginning.pieces:
                # One piece always fits, so the shortest needs no test.
                if length == 1 or stay_apart(path[-length][2], piece):
                    path.append((piece_id, length, piece, beginning))
                    break
            else:
                path.append((self._without_piece(char), 1, char, beginning))

    def _without_piece(self, char: str) -> bytes:
        """Ids of a character that has no piece."""
        return b"".join(self.bytes[b] for b in char.encode("utf-8")) if self.bytes else self.unknown_id

    def _merges(self, piece: str) -> list[tuple[str, str, float]] | None:
        """How the piece is merged from its characters, or None if it never is.

        Before each merge and after the last: the first part, the last part, and
        the score of the merge that is next.
        """
        parts, merges = list(piece), []
        while True:
            scores = [self.scores.get(a + b, NO_PIECE) for a, b in pairwise(parts)]
            top = max(scores, default=NO_PIECE)
            merges.append((parts[0], parts[-1], top))
            if top == NO_PIECE:
                return merges if len(parts) == 1 else None
            at = scores.index(top)
            parts[at] += parts.pop(at + 1)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both ends with just these two pieces."""
        after = self.merges(right)
        before = self.merges(left) if left else [("", "", NO_PIECE)]
        if before is None or after is None:
            return False
        if not left:
            return True
        i = j = 0
        while True:
            (_, end, on_left), (start, _, on_right) = before[i], after[j]
            across = self.scores.get(end + start, NO_PIECE)
            # The best merge is next; of equals, the first in the text.
            if across > on_left and across >= on_right:
                return False
            if on_left == on_right == NO_PIECE:
                return True
            if on_left >= on_right:
                i += 1
            else:
                j += 1

    def _words(self, marked: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, and how many there are up to each text's end.

        A word is a run of one kind of character with the marks before it.
        """
        none = np.empty(0, np.uint8)
        kinds = np.concatenate([none, *(self.kinds[np.frombuffer(t.encode("utf-32-le"), "<u4")] for t in marked)])
        before, after = kinds[:-1], kinds[1:]
        starts = np.zeros(len(kinds) + 1, bool)
        starts[1:-1] = (before != after) & ((before != _MARKED) | (after == _BREAK))
        ends = np.cumsum([0, *map(len, marked)])
        starts[ends] = True
        raw = np.frombuffer("".join(marked).encode(), np.uint8)
        # In UTF-8 all bytes of a character but the first begin with the bits 10.
        in_bytes = np.append(raw & 0xC0 != 0x80, True)
        in_bytes[in_bytes] = starts
        places = np.flatnonzero(in_bytes)
        words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(raw))
        return words, np.searchsorted(np.flatnonzero(starts), ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids (little-endian, 32 bits) of each text."""
        words, ends = self._words([self.model.normalize(t) for t in texts])
        distinct = words.dictionary_encode()
        ids = pa.array(self.words.encodings(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
        # The ids of a text's words lie next to each other.
        _, places, raw = ids.buffers()
        bounds = pa.py_buffer(np.frombuffer(places, np.int64)[ends])
        encoded = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, bounds, raw]).to_pylist()
        return encoded if self.bytes else [self._one_unknown_per_run(ids) for ids in encoded]

    def _one_unknown_per_run(self, encoded: bytes) -> bytes:
        ids = np.frombuffer(encoded, "<i4")
        unknown = ids == self.model.unk_id()
        return ids[~(unknown & np.concatenate([[False], unknown[:-1]]))].tobytes() if len(ids) else encoded

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; the space the model puts first is taken off."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.pieces.take(ids.flatten()))
        texts = [raw.decode("utf-8", "replace").replace(MARK, " ") for raw in pc.binary_join(pieces, b"").to_pylist()]
        return [t[1:] if t.startswith(" ") else t for t in texts]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process, so that its known words serve all tasks."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null is empty."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in in_portions(texts):
                encoded = codec.encode(texts[start:end])
                offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.ListArray.from_arrays(offsets, values)],
                    ["doc_id", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and the text they stand for.  Null ids give an empty text."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            texts = codec.decode(batch.column("ids"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def encode_and_check(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens, ids and text_sha256 of the text decoded from the ids."""
    return decode_documents(encode_documents(docs, model_path), model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("text_sha256")
    )
