"""Encoding texts into the pieces of a merge-type SentencePiece vocabulary, and decoding them again.

A text is cut before every word, as no piece spans such a cut. The symbols of a word are merged by an agenda: the
adjacent pair whose joined piece scores best goes first, the leftmost of equals. Words repeat, so each
distinct word of a batch is merged once, many words together. Each of these words is also encoded by the
sentencepiece library, and each text decoded by it; its result counts should they ever differ.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.text import gather, number_words, text_slices

MARK = "▁"  # stands for a space in pieces
MODEL = "piece_bpe_32k.model"
SHORT = 40  # characters of words that are merged many at a time
PAD = -(2**31)
_BYTES = re.compile("(?:\0.)+", re.DOTALL)

RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """Encodes and decodes with one vocabulary, given as the content of a model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        if len(self.bytes) != 256 or any("\n" in self.pieces[i] or MARK in self.pieces[i].lstrip(MARK) for i in plain):
            raise ValueError("the vocabulary has pieces that span words, or no byte pieces")
        self.words = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
        self.end = self.library.eos_id()
        # Every pair of symbols that joins to a piece: its rank (the best score first) and the piece.
        self.pairs = {
            (self.ids[piece[:i]], self.ids[piece[i:]]): (-self.library.get_score(k), k)
            for piece, k in self.ids.items()
            for i in range(1, len(piece))
            if piece[:i] in self.ids and piece[i:] in self.ids
        }
        keys = np.array([a * size + b for a, b in self.pairs], np.int64)
        order = np.argsort(keys)
        self.pair_key = np.append(keys[order], np.iinfo(np.int64).max)
        score, joined = np.array(list(self.pairs.values())).T
        self.pair_rank = np.append(score[order], np.inf).astype(np.float32)
        self.pair_id = np.append(joined[order], 0).astype(np.int32)
        self.of_char = np.arange(-1, -0x110001, -1, dtype=np.int32)  # a character without a piece: below zero
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = k
        self.surface = [piece.replace(MARK, " ") for piece in self.pieces]
        for byte, k in self.bytes.items():
            self.surface[k] = "\0" + chr(byte)  # resolved in runs; no piece holds a zero character
        self.surface[self.end] = ""
        self.decimal = list(map(str, range(size)))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word by a heap of its adjacent pairs."""
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        alive, pairs = [True] * end, self.pairs
        agenda = [(pairs[pair][0], i, pair) for i in range(end - 1) if (pair := (symbols[i], symbols[i + 1])) in pairs]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not alive[left] or right == end or (symbols[left], symbols[right]) != pair:
                continue  # one of the two has been merged since
            symbols[left], alive[right] = pairs[pair][1], False
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < end and (pair := (symbols[i], symbols[after[i]])) in pairs:
                    heapq.heappush(agenda, (pairs[pair][0], i, pair))
        return [s for s, there in zip(symbols, alive) if there]

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left.astype(np.int64) * self.size + right
        key[(left < 0) | (right < 0)] = -1
        at = np.searchsorted(self.pair_key, key)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], np.float32(np.inf)), self.pair_id[at]

    def merge_short(self, symbols: np.ndarray) -> np.ndarray:
        """Merge many words of one length at once: in every round the best pair of each word, the leftmost of equals."""
        result = np.full(symbols.shape, PAD, np.int32)
        row = np.arange(len(symbols))
        rank, joined = self.find_pairs(symbols[:, :-1], symbols[:, 1:])
        while len(row):
            best = rank.argmin(1) if rank.shape[1] else np.zeros(len(row), np.int64)
            open_ = rank[np.arange(len(row)), best] < np.inf if rank.shape[1] else np.zeros(len(row), bool)
            result[row[~open_], : symbols.shape[1]] = symbols[~open_]
            row, best, symbols, rank, joined = row[open_], best[open_], symbols[open_], rank[open_], joined[open_]
            if not len(row):
                break
            n, width = np.arange(len(row)), symbols.shape[1]
            symbols[n, best] = joined[n, best]
            keep = np.arange(width) != best[:, None] + 1
            symbols = symbols[keep].reshape(len(row), width - 1)
            keep = np.arange(width - 1) != best[:, None]
            rank, joined = rank[keep].reshape(len(row), -1), joined[keep].reshape(len(row), -1)
            for i in (best - 1, best):  # the two pairs that the new symbol is part of
                ok = np.flatnonzero((i >= 0) & (i < width - 2))
                rank[ok, i[ok]], joined[ok, i[ok]] = self.find_pairs(symbols[ok, i[ok]], symbols[ok, i[ok] + 1])
        return result

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where each word's ids start (one entry more than words)."""
        words_by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        size = np.array([len(words[i]) for i in words_by_length])
        parts, counts = [], []
        for length in np.unique(size):
            group = words_by_length[np.searchsorted(size, length) : np.searchsorted(size, length, "right")]
            points = np.frombuffer("".join([words[i] for i in group]).encode("utf-32-le"), np.uint32)
            symbols = self.of_char[points].reshape(len(group), length)
            if length <= SHORT:
                rows = self.merge_short(symbols)
                symbols = rows[rows != PAD]
                count = (rows != PAD).sum(1)
            else:
                merged = [self.merge_long(s) for s in symbols.tolist()]
                symbols = np.array([s for row in merged for s in row], np.int32)
                count = np.array([len(row) for row in merged])
            if symbols.min() < 0:  # characters without a piece become their bytes
                spelled = [[s] if s >= 0 else [self.bytes[b] for b in chr(-1 - s).encode()] for s in symbols.tolist()]
                count = np.add.reduceat(np.array([len(s) for s in spelled]), np.cumsum(count) - count)
                symbols = np.array([i for s in spelled for i in s], np.int32)
            parts.append(symbols)
            counts.append(count)
        if not parts:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        start = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        place = np.empty(len(words), np.int64)
        place[words_by_length] = np.arange(len(words))
        return gather(np.concatenate(parts), start, place)

    def encode_words_checked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`encode_words`, held against the library, whose ids count should they ever differ."""
        flat, start = self.encode_words(words)
        before = len(self.library.encode("\n"))  # the library puts a space before a text, but none after a line's end
        known = [ids[before:] for ids in self.library.encode(["\n" + word.replace(MARK, " ") for word in words], num_threads=1)]
        ids, ends = np.fromiter(chain.from_iterable(known), np.int32), np.cumsum([0, *map(len, known)])
        return (flat, start) if np.array_equal(flat, ids) and np.array_equal(start, ends) else (ids, ends)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the end id."""
        split = [self.words.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        distinct, used = number_words(chain.from_iterable(split))
        flat, start = self.encode_words_checked(distinct)
        ids, at = gather(flat, start, used)
        cut = at[np.cumsum([0, *map(len, split)])]
        return [np.append(ids[i:j], self.end) for i, j in zip(cut[:-1], cut[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of pieces; bytes that follow one another are read as UTF-8."""
        text = "".join(map(self.surface.__getitem__, ids))
        if "\0" in text:
            text = _BYTES.sub(lambda run: bytes(map(ord, run[0][1::2])).decode("utf-8", "replace"), text)
        return text[1:]

    def decode_checked(self, ids: list[int]) -> str:
        """:meth:`decode`, held against the library, whose text counts should they ever differ."""
        text, known = self.decode(ids), self.library.decode(ids)
        return text if text == known else known


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """One codec for all tasks of a Python worker."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): number of ids, and digests of the ids and of the decoded text.

    A null text counts as empty and has the end id alone. Repeated rows stay repeated; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model.value)
        for batch, texts in text_slices(batches, 4 << 20):
            n, digests, decoded = [], [], []
            for ids in map(np.ndarray.tolist, codec.encode(texts.to_pylist())):
                n.append(len(ids))
                digests.append(hashlib.sha256(" ".join(map(codec.decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode_checked(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, RESULT)


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, MODEL))
