"""Quality of whole texts, learned from labels that hold for a document as a whole.

A text is a bag of passages. Each passage is described by its words, which have learned vectors, and
by how it is written (case, digits, kinds of punctuation, word and line lengths, repetition). A small
layer encodes both. A gated attention layer learns which passages matter, and the weighted mean of
their codes gives the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartwright.llm.labelled import Adam, sigmoid
from cartwright.llm.textbytes import TextChunk, chunks, ngrams

PASSAGE = 64
CODE, GATE = 16, 8
#: Words are dealt to this many learned vectors by their hashes, so that every word has one.
WORD_VECTORS = 4096

_KINDS = [
    [b for b in range(256) if chr(b).isascii() and chr(b).isupper()],
    [b for b in range(256) if chr(b).isascii() and chr(b).islower()],
    list(b"0123456789"),
    list(range(0x80, 0x100)),
    list(b".,;:'"),
    list(b"!?"),
    list(b"#$%&*+=@^~"),
    list(b"|/\\<>_[]{}()-"),
    [0x0A],
]
_KIND = np.zeros(256, np.int64) + len(_KINDS)
for _number, _members in enumerate(_KINDS):
    _KIND[_members] = _number
FEATURES = len(_KINDS) + 6


class Passages(NamedTuple):
    """Passages in a row: their features, their numbers of words and, word by word, the vectors of these."""

    features: np.ndarray
    words: np.ndarray
    vectors: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Each passage's value for every word of it, divided so that long passages weigh little more than short ones."""
        return np.repeat(values / np.sqrt(np.maximum(1, self.words)).astype(values.dtype), self.words)


def passages(chunk: TextChunk) -> tuple[Passages, np.ndarray]:
    """All passages of at most ``PASSAGE`` words, and the text each belongs to.

    A text without words has one passage without words whose features are all 0.
    """
    starts, ends, first = chunk.words()
    counts = np.maximum(1, -(-np.diff(first) // PASSAGE))
    text = np.repeat(np.arange(len(chunk)), counts)
    begin = first[text] + PASSAGE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    end = np.minimum(begin + PASSAGE, first[text + 1])
    words = end - begin
    filled = np.flatnonzero(words)
    features = np.zeros((len(text), FEATURES), np.float32)
    hashes = chunk.hashes(starts, ends)
    found = Passages(features, words, (hashes % np.uint64(WORD_VECTORS)).astype(np.int32))
    if not len(filled):
        return found, text
    # From the passage's first byte up to the next passage, so the line feeds between words count.
    at, owner = starts[begin[filled]], np.full(len(chunk.data), -1)
    owner[at] = np.diff(np.concatenate(([-1], filled)))
    owner = np.cumsum(np.where(owner > 0, owner, 0)) - 1
    inside = owner >= 0
    kinds = np.bincount(owner[inside] * (len(_KINDS) + 1) + _KIND[chunk.data[inside]], minlength=len(text) * (len(_KINDS) + 1))
    kinds = kinds.reshape(len(text), -1)[:, : len(_KINDS)]
    sizes = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = (sizes[end] - sizes[begin])[filled]
    features[filled, : len(_KINDS)] = np.sqrt(kinds[filled] / letters[:, None])

    grams, from_gram = ngrams(hashes, first, 3)
    of = np.repeat(np.arange(len(chunk), dtype=np.uint64), np.diff(from_gram))
    fresh = np.zeros(len(grams), bool)
    fresh[np.unique(grams + of * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]] = True
    old = np.concatenate(([0], np.cumsum(~fresh)))
    shift = first[text] - from_gram[text]
    low, high = begin - shift, np.minimum(end - shift, from_gram[text + 1])
    low = np.minimum(low, high)
    repeated = old[high] - old[low]
    more = [letters / words[filled] / 10, np.log1p(words[filled]) / 5, repeated[filled] / words[filled], np.log1p(np.diff(first))[text[filled]] / 10]
    features[filled, len(_KINDS) : len(_KINDS) + 4] = np.stack(more, axis=1)
    whole = np.bincount(text, repeated, len(chunk)) / np.maximum(1, np.diff(first))
    features[filled, -2] = whole[text[filled]]
    features[filled, -1] = 1
    return found, text


class QualityModel:
    """Call it with an array of texts for their scores, from 0 to 1."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.rng, self.mean, self.spread = rng, np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.w = {"code": draw(FEATURES, CODE), "code_at": np.zeros(CODE, np.float32), "word": np.zeros((CODE, WORD_VECTORS), np.float32), "look": draw(CODE, GATE), "gate": draw(CODE, GATE), "heed": draw(GATE), "out": draw(CODE), "bias": np.zeros(1, np.float32)}

    def forward(self, x: Passages, begin: np.ndarray, text: np.ndarray) -> tuple:
        """Scores of texts whose passages ``x`` stand in a row, those of one text from ``begin`` on."""
        w = self.w
        code = ((x.features - self.mean) / self.spread) @ w["code"] + w["code_at"]
        filled = np.flatnonzero(x.words)
        if len(filled):
            first = (np.cumsum(x.words) - x.words)[filled]
            sums = np.stack([np.add.reduceat(vectors[x.vectors], first) for vectors in w["word"]], axis=1)
            code[filled] += sums / np.sqrt(x.words[filled, None]).astype(sums.dtype)
        code = np.tanh(code)
        look, gate = np.tanh(code @ w["look"]), sigmoid(code @ w["gate"])
        heed = np.exp(np.clip((look * gate) @ w["heed"], -30, 30))
        heed = heed / np.add.reduceat(heed, begin)[text]
        pooled = np.add.reduceat(heed[:, None] * code, begin)
        return sigmoid(pooled @ w["out"] + w["bias"][0]), pooled, heed, look, gate, code

    def gradients(self, x: Passages, begin: np.ndarray, text: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w = self.w
        score, pooled, heed, look, gate, code = self.forward(x, begin, text)
        off = (score - target) / len(target)
        d_pooled = (off[:, None] * w["out"])[text]
        d_heed = (code * d_pooled).sum(axis=1)
        d_heed = heed * (d_heed - np.add.reduceat(heed * d_heed, begin)[text])
        d_look = d_heed[:, None] * w["heed"] * gate * (1 - look**2)
        d_gate = d_heed[:, None] * w["heed"] * look * gate * (1 - gate)
        d_code = (heed[:, None] * d_pooled + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - code**2)
        d_word = np.stack([np.bincount(x.vectors, x.spread(d), WORD_VECTORS) for d in d_code.T])
        return {
            "word": d_word.astype(w["word"].dtype), "out": pooled.T @ off, "bias": off.sum(keepdims=True), "heed": (look * gate).T @ d_heed,
            "look": code.T @ d_look, "gate": code.T @ d_gate, "code": ((x.features - self.mean) / self.spread).T @ d_code, "code_at": d_code.sum(axis=0),
        }

    def fit(self, texts: pa.Array, labels: np.ndarray, passes: int = 40, batch: int = 64) -> "QualityModel":
        """Learn from texts with 0/1 labels; without any, all texts score about the same."""
        if not len(texts):
            return self
        parts, owners = zip(*((part[0], row + part[1]) for row, chunk in chunks(texts) for part in [passages(chunk)]))
        x, owner = Passages(*map(np.concatenate, zip(*parts))), np.concatenate(owners)
        self.mean, self.spread = x.features.mean(axis=0), x.features.std(axis=0) + np.float32(0.01)
        from_word = np.concatenate(([0], np.cumsum(x.words)))
        from_row = np.searchsorted(owner, np.arange(len(labels) + 1))
        adam, order = Adam(self.w, 0.01, 1e-5), np.arange(len(labels))
        for turn in range(passes):
            adam.rate = 0.01 * (1 - turn / passes) + 0.0005
            self.rng.shuffle(order)
            for i in range(0, len(order), batch):
                part = order[i : i + batch]
                sizes = from_row[part + 1] - from_row[part]
                begin = np.cumsum(sizes) - sizes
                rows = np.repeat(from_row[part] - begin, sizes) + np.arange(sizes.sum())
                vectors = np.concatenate([x.vectors[from_word[from_row[p]] : from_word[from_row[p + 1]]] for p in part])
                adam.step(self.gradients(Passages(x.features[rows], x.words[rows], vectors), begin, np.repeat(np.arange(len(part)), sizes), labels[part]))
        return self

    def __call__(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, chunk in chunks(texts):
            x, text = passages(chunk)
            out.append(self.forward(x, np.searchsorted(text, np.arange(len(chunk))), text)[0])
        return np.concatenate(out)
