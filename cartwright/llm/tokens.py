"""Token ids of whole texts, cut into pieces that fit a training sequence.

Common words make up most of any text, and this kind of tokenizer never joins characters
across white space or between letters and punctuation. Each worker therefore looks up the ids of
words it has met, in lower case and without the punctuation around them, and passes only new words
to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwright.llm.textbytes import TextChunk, chunks

#: Words a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: New words passed to the tokenizer as one text.
TOGETHER = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))

PIECES = "doc_id long, piece int, start long, length long, tokens binary"


class WordTokens:
    """Ids of texts by way of their words; ``definition`` is the text of a tokenizer's JSON file.

    It must be a tokenizer that drops white space and case, splits letters from punctuation and marks
    the last unit of a word with ``</w>``, such as ``word_bpe_49k.json``.
    """

    def __init__(self, definition: str, end: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(definition), end
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[number for unit, number in vocabulary.items() if unit.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Remember only the closing id, as word 0."""
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pool, self.ends = np.array([self.end], np.uint32), np.array([0, 1])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in a row, how many each word has, and the order in which words stand.

        Words of letters alone are passed in together, since each ends at a closing unit. Where the
        number of those says otherwise, the words go in one by one like all others.
        """
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        plain, single = np.flatnonzero(letters), [np.flatnonzero(~letters)]
        groups = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        ids, sizes, order = [], [], []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join([words[i] for i in g]) for g in groups], add_special_tokens=False)):
            units = np.array(found.ids, np.uint32)
            last = np.flatnonzero(self.closing[units])
            if len(last) == len(group):
                ids.append(units)
                sizes.append(np.diff(last, prepend=-1))
                order.append(group)
            else:
                single.append(group)
        order.append(np.concatenate(single))
        found = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in order[-1]], add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter((i for word in found for i in word), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes), np.concatenate(order)

    def numbers(self, chunk: TextChunk, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number under which each word is remembered; ``hashes`` ascend."""
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        if new.any():
            data = chunk.data.tobytes()
            ids, sizes, order = self.encode([data[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            number = np.empty(len(order), np.int64)
            number[order] = len(self.ends) - 1 + np.arange(len(order))
            self.known, self.number = np.insert(self.known, at[new], hashes[new]), np.insert(self.number, at[new], number)
            self.pool = np.concatenate((self.pool, ids))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            at = np.searchsorted(self.known, hashes)
        return self.number[at]

    @staticmethod
    def parts(chunk: TextChunk) -> tuple[TextChunk, np.ndarray, np.ndarray, np.ndarray]:
        """The texts in lower case and their words, split where letters meet punctuation.

        Words with an apostrophe stay whole, because endings such as 's are one unit, and so do
        words with ``<|``, which may name a special token and keep their case too.
        """
        starts, ends, _ = chunk.words()
        lower = _LOWER[chunk.data]
        named = np.flatnonzero((lower[:-1] == ord("<")) & (lower[1:] == ord("|")))
        for word in np.unique(np.searchsorted(starts, named, "right") - 1).tolist():
            lower[starts[word] : ends[word]] = chunk.data[starts[word] : ends[word]]
        whole = np.zeros(len(starts) + 1, bool)
        whole[np.searchsorted(starts, np.concatenate((named, np.flatnonzero(lower == ord("'")))), "right") - 1] = True
        letter, mark = _LETTER[lower], _MARK[lower]
        cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        word = np.searchsorted(starts, cuts, "right") - 1
        cuts = cuts[~whole[word] & (cuts > starts[word])] if len(starts) else cuts[:0]
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
        return TextChunk(lower, chunk.offsets), starts, ends, np.searchsorted(starts, chunk.offsets)

    def __call__(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end``, and where each text begins (one more at the end)."""
        chunk, starts, ends, first = self.parts(chunk)
        hashes, where, word = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
        number = self.numbers(chunk, hashes, starts[where], ends[where])
        words = np.insert(number[word], first[1:], 0)
        sizes = np.diff(self.ends)[words]
        total = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(total[-1]) + np.repeat(self.ends[words] - total[:-1], sizes)
        return self.pool[at], total[first + np.arange(len(first))]


_workers: dict[int, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, most: int = 2048, end: int = 0) -> DataFrame:
    """Token ids of each row of ``docs`` (``doc_id``, ``text``), closed by ``end``, in pieces of at most ``most``.

    ``tokenizer`` is the path of a tokenizer's JSON file, read where the query is built. Returns
    doc_id, piece (from 0), start (ids before the piece), length and tokens (the ids as
    little-endian 32-bit numbers). Only the last piece of a document is shorter than ``most``.
    A null or empty text is one piece that holds ``end`` alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash((definition.value, end))
        if key not in _workers:
            _workers.clear()
            _workers[key] = WordTokens(definition.value, end)
        for batch in batches:
            for row, chunk in chunks(batch["text"]):
                ids, begin = _workers[key](chunk)
                counts = -(-np.diff(begin) // most)
                text = np.repeat(np.arange(len(chunk)), counts)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * most
                cuts = np.append(begin[text] + start, begin[-1])
                tokens = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(text), [None, pa.py_buffer(4 * cuts.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                )
                columns = [batch["doc_id"].take(pa.array(row + text)), piece.astype(np.int32), start, np.diff(cuts), tokens.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "piece", "start", "length", "tokens"]
                )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)
