"""Packing tokenised documents into training sequences of bounded length.

The documents of a task form one stream of ids in their given order. Sequences are windows of that stream, cut at
ends of documents or sentences where possible. Dynamic programming chooses the cuts with the least sum of padding
and cut penalties; a monotone queue holds the best earlier cuts, so every cut is looked at once.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from bourse.llm.text import gather, text_slices

TOKENIZER = "word_bpe_49k.json"
LENGTH = 2048
END = 1  # the id after every document
TOGETHER = 64  # words of letters encoded at a time
REMEMBERED = 300_000  # distinct words after which a worker's memory starts anew

SENTENCE_CUT = 2.0  # what a cut inside a document costs, in tokens of padding: at the end of a sentence,
INNER_CUT = 24.0  # and elsewhere
INNER_GAP = 96  # longer sentences may be cut every so many ids

RESULT = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

MARKS = ".,!"  # between a letter or digit and white space, these part from the word before them


def _parts(word: str) -> list[str]:
    stem = word.rstrip(MARKS)
    return [stem, word[len(stem) :]] if stem != word and stem[-1:].isalnum() else [word]


class WordIds:
    """Ids of texts by a tokenizer whose ids of a word do not depend on its neighbours; repeated words are kept.

    The tokenizer composes characters (NFC), lower-cases them, takes runs of letters as words and marks a word's last
    id by the ending ``</w>``. So words of letters alone can be encoded many at a time and told apart afterwards.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.letters = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.tokenizer.normalizer = self.letters.normalizer = None  # learn() composes and lower-cases
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of composed, lower-cased words, one after the other, and how many each has."""
        simple = np.fromiter(map(str.isalpha, words), bool, len(words))
        letters = [*compress(words, simple)]
        together = [" ".join(letters[i : i + TOGETHER]) for i in range(0, len(letters), TOGETHER)]
        others = [e.ids for e in self.tokenizer.encode_batch_fast([*compress(words, ~simple)], add_special_tokens=False)]
        runs = [np.array(e.ids, np.uint32) for e in self.letters.encode_batch_fast(together, add_special_tokens=False)]
        letter_ids = np.concatenate([np.zeros(0, np.uint32), *runs])
        count = np.zeros(len(words), np.int64)
        count[simple] = np.diff(np.flatnonzero(self.last[letter_ids]), prepend=-1)
        count[~simple] = [*map(len, others)]
        ids, of_letters = np.empty(count.sum(), np.uint32), np.repeat(simple, count)
        ids[of_letters] = letter_ids
        ids[~of_letters] = np.fromiter(chain.from_iterable(others), np.uint32)
        return ids, count

    def forget(self) -> None:
        self.number: dict[bytes, int] = _Numbered()
        self.flat, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.closing = np.zeros(0, bool)

    def learn(self) -> None:
        """Encode the words numbered since the last call."""
        if len(self.closing) == len(self.number):
            return
        new = b" ".join(islice(self.number, len(self.closing), None)).decode()
        new = unicodedata.normalize("NFC", new).replace("Σ", "σ").lower().split(" ")  # lower() has another σ at ends
        split = [_parts(word) for word in new]
        part: dict[str, int] = _Numbered()  # words without the marks that follow them, and such marks
        used = np.fromiter(map(part.__getitem__, chain.from_iterable(split)), np.int64)
        ids, count = self.word_ids([*part])
        flat, at = gather(ids, np.concatenate([[0], np.cumsum(count)]), used)
        self.flat = np.concatenate([self.flat, flat])
        self.start = np.concatenate([self.start, self.start[-1] + at[np.cumsum(np.array([*map(len, split)], np.int64))]])
        self.closing = np.concatenate([self.closing, np.array([w[-1] in ".!?" for w in new], bool)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids with the end ids, where each text's ids start (one entry more), and where sentences end."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = [text.encode().split() for text in texts]  # at ASCII white space
        used = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        self.learn()
        ids, at = gather(self.flat, self.start, used)
        last = np.cumsum([0, *map(len, split)])
        stop = at[last[1:]]
        closing = np.flatnonzero(self.closing[used])
        sentences = at[closing + 1] + np.searchsorted(last, closing, "right") - 1  # after the ends of earlier texts
        first = np.concatenate([[0], stop + np.arange(1, len(texts) + 1)])
        return np.insert(ids, stop, END), first, sentences


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One encoder for all tasks that a Python worker runs, so that each word is encoded once."""
    return WordIds(tokenizer)


class _Numbered(dict):
    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def best_cuts(places: np.ndarray, cost: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Of ascending places from 0 to the stream's end, those at which to cut, both ends included.

    Windows hold at most ``length`` ids. A window costs its padding up to ``length``, or nothing at a power of two,
    and the cost of the place that ends it. Neighbouring places must be at most ``length`` apart.
    """
    exact: dict[int, list[int]] = {}
    for size in (length >> k for k in range(1, 4)):
        at = np.searchsorted(places, places - size)
        for j in np.flatnonzero((places >= size) & (places[at] == places - size)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
    place, extra = places.tolist(), cost.tolist()
    total, came = [0.0], [0]
    queue = deque([(0.0, 0, 0)])  # cost so far plus place, ascending, of cuts still in reach
    for j in range(1, len(place)):
        here = place[j]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, i = queue[0]
        least += length - here
        for k in exact.get(j, ()):
            if total[k] < least:
                least, i = total[k], k
        least += extra[j]
        total.append(least)
        came.append(i)
        least += here
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, here, j))
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return places[cuts[::-1]]


def cut_places(first: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places at which a stream may be cut, and what each costs; long sentences get places inside."""
    cost = np.full(first[-1] + 1, np.inf, np.float32)
    cost[sentences] = SENTENCE_CUT
    cost[first] = 0
    places = np.flatnonzero(cost < np.inf)
    more = (np.diff(places) - 1) // INNER_GAP
    inner = np.repeat(places[:-1], more) + INNER_GAP * (1 + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
    cost[inner] = INNER_CUT
    places = np.flatnonzero(cost < np.inf)
    return places, cost[places]


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of documents in sequences of at most 2048 ids, for ``docs`` (doc_id, text).

    Columns: doc_id; start, the document's ids before the piece; length; ids_crc32 of the ids as little-endian
    unsigned 32-bit numbers; doc_tokens, the document's ids with its end id; sequence_id; offset in the sequence.
    A null or empty text has the end id alone. Repeated rows are packed each time; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer.value)
        sequence = TaskContext.get().partitionId() << 40
        for batch, texts in text_slices(batches):
            ids, first, sentences = encoder.encode(texts.to_pylist())
            cuts = best_cuts(*cut_places(first, sentences))
            bound = np.union1d(cuts, first)
            begin, end = bound[:-1], bound[1:]
            doc = np.searchsorted(first, begin, "right") - 1
            window = np.searchsorted(cuts, begin, "right") - 1
            data = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(begin.tolist(), end.tolist())]
            columns = (
                batch.column(0).cast(pa.int64()).take(pa.array(doc)), begin - first[doc], end - begin, crc,
                first[doc + 1] - first[doc], sequence + window, begin - cuts[window],
            )
            sequence += len(cuts) - 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in RESULT.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(pack, RESULT)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 ids; see :func:`pack_documents`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, TOKENIZER))
