"""Byte-level BPE encoding and decoding over Arrow batches with the ``tokenizers`` library.

The library works on characters, so each byte is mapped to a printable one first and back when
decoding.  Texts repeat most of their words: a bounded cache keeps the ids of blank-separated
chunks, and only new ones go through the split pattern and the merges.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from icurisk.llm.frames import map_batches

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 150_000  # in each of two generations
# White space (as the pattern's \s has it) followed by a space: there a text may not be cut at the space.
BLANK_BEFORE_SPACE = [chr(c) + " " for c in [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the others from U+0100 on in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


BYTE_CHARACTERS = byte_characters()
_TO_CHARACTERS = str.maketrans({chr(b): c for b, c in enumerate(BYTE_CHARACTERS)})


def mapped(piece: bytes) -> str:
    """The piece as the characters that stand for its bytes."""
    return piece.decode("latin-1").translate(_TO_CHARACTERS)


def vocabulary(ranks: dict[bytes, int]) -> dict[str, int]:
    return {mapped(token): rank for token, rank in ranks.items()}


class Encoder(dict):
    """Byte-level BPE with the merges that a table of ranks implies.

    As a dict it maps a chunk that follows a space to the ids of both, packed as 32-bit integers.
    When it is full, the chunks used since the last time survive.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.vocabulary = vocabulary(ranks)
        # Any two tokens whose union is a token may merge; the union's rank decides which pair is first.
        merges = sorted(
            (rank, ranks[token[:i]], ranks[token[i:]], mapped(token[:i]), mapped(token[i:]))
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.model = models.BPE(vocab=self.vocabulary, merges=[m[3:] for m in merges], cache_capacity=0)
        self.sizes = np.zeros(max(ranks.values(), default=-1) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.older: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        characters = piece.replace(" ", BYTE_CHARACTERS[32]) if piece.isascii() and piece.isprintable() else mapped(piece.encode())
        whole = self.vocabulary.get(characters)
        return array("i", [whole] if whole is not None else [token.id for token in self.model.tokenize(characters)]).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            if chunk.isalpha():
                ids = self._encode_piece(" " + chunk)
            elif chunk[-1:] in (",", ".") and chunk[:-1].isalpha():
                ids = self[chunk[:-1]] + self._encode_piece(chunk[-1])
            else:
                ids = self._encode_all(" " + chunk)
        if len(chunk) <= 64:
            if len(self) >= CACHED_CHUNKS:
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def _encode_all(self, text: str) -> bytes:
        return b"".join(map(self._encode_piece, self.pieces(text)))

    def encode(self, text: str) -> bytes:
        """Packed ids of the text.  No piece of the pattern reaches across a space that follows a non-blank."""
        if any(blank in text for blank in BLANK_BEFORE_SPACE):
            return self._encode_all(text)
        first, *rest = text.split(" ")
        return b"".join((self._encode_all(first), *map(self.__getitem__, rest)))

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token the index of the character that holds its first byte; tokens may split a character."""
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.sizes[ids]) - self.sizes[ids]].astype(np.int32)


def token_bytes(words: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a vocabulary: the byte table in reverse.

    Decoding joins them, so a character split over tokens comes out whole.
    """
    byte_of = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
    tokens = [b""] * (max(words.values(), default=-1) + 1)
    for word, rank in words.items():
        tokens[rank] = bytes(byte_of[character] for character in word)
    return tokens


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    return Encoder(read_ranks(SparkFiles.get(name)))


@lru_cache(maxsize=2)
def _decoder(name: str) -> list[bytes]:
    return token_bytes(vocabulary(read_ranks(SparkFiles.get(name))))


def _ship(df: DataFrame, ranks_path: str) -> str:
    """Send the rank file to all executors once; its name there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def _lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(part) // 4 for part in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False) -> DataFrame:
    """``(id, ids array<int>)`` of every whole text, without special tokens; null counts as empty.

    With ``offsets`` a column ``starts`` holds the character index at which each token begins.
    """
    name = _ship(docs, ranks_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe, texts = _encoder(name), batch.column(1).to_pylist()
        ids = [bpe.encode(text or "") for text in texts]
        columns = [batch.column(0), _lists(ids)]
        if offsets:
            columns.append(_lists([bpe.starts(t, np.frombuffer(i, dtype=np.int32)).tobytes() if i else b"" for t, i in zip(texts, ids)]))
        return pa.RecordBatch.from_arrays(columns, ["id", "ids", "starts"][:len(columns)])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, run, "id long, ids array<int>" + ", starts array<int>" * offsets).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id, ids, bytes binary)``: the ids beside the bytes they stand for; null ids count as none."""
    name = _ship(encoded, ranks_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, lists = _decoder(name), batch.column(1)
        flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        texts = [b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])]
        return pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.binary())], ["id", "ids", "bytes"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return map_batches(rows, run, "id long, ids array<int>, bytes binary").withColumnRenamed("id", id_col)
