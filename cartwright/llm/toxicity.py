"""Toxicity of whole texts: a small recurrent network that reads overlapping windows.

A word enters as the sum of a learned word vector and the mean of learned vectors of its letter
pairs, so a word that was never seen still says something. A gated recurrent unit reads each
window forwards and another backwards, attention weighs their states, and the window's score is
a logistic function of the weighted state. A text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.labelled import Adam, sigmoid
from cartwright.llm.staging import staged
from cartwright.llm.textbytes import TextChunk, chunks

WINDOW, STRIDE = 32, 16
WIDTH, STATE = 12, 8
PAIRS = 4096
#: Words with a vector of their own: those that say most about the label.
VOCABULARY = 4000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of the text for every window; a text has at least one."""
    sizes = np.diff(first)
    counts = np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(sizes)), counts)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, first[text] + turn * STRIDE, first[text + 1]


class _Words:
    """Distinct words of a chunk: hashes, letter pairs, and which of them stands where."""

    def __init__(self, chunk: TextChunk):
        lower = TextChunk(_LOWER[chunk.data], chunk.offsets)
        starts, ends = self.starts, self.ends = lower.spans(_IN_WORD[lower.data])
        self.first = np.searchsorted(starts, chunk.offsets)
        self.hashes, where, self.word = np.unique(lower.hashes(starts, ends), return_index=True, return_inverse=True)
        begin, self.sizes = starts[where], (ends - starts)[where]
        self.begins = np.cumsum(self.sizes) - self.sizes
        at = np.repeat(begin - self.begins, self.sizes) + np.arange(self.sizes.sum())
        ahead = np.append(lower.data, 0)[at + 1].astype(np.int64)
        ahead[self.begins + self.sizes - 1] = 0
        self.pairs = (lower.data[at].astype(np.int64) * 31 + ahead * 257) % PAIRS


class ToxicityModel:
    """Call it with an array of texts for their scores, from 0 to 1."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.rng, self.vocabulary = rng, np.zeros(0, np.uint64)
        self.w = {"pairs": draw(PAIRS, WIDTH), "look": draw(2 * STATE, STATE), "heed": draw(STATE), "out": draw(2 * STATE), "bias": np.full(1, -1, np.float32)}
        for way in "fb":
            self.w |= {f"in_{way}": draw(WIDTH, 3 * STATE), f"on_{way}": draw(STATE, 3 * STATE), f"at_{way}": np.zeros(3 * STATE, np.float32)}

    def vectors(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Vector and vocabulary number (0: unknown) of each distinct word."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == words.hashes, at + 1, 0)
        if not len(words.hashes):
            return np.zeros((0, WIDTH), np.float32), number
        letters = np.add.reduceat(self.w["pairs"][words.pairs], words.begins) / words.sizes[:, None].astype(np.float32)
        return self.w["words"][number] + letters, number

    def read(self, inputs: np.ndarray, at: np.ndarray, there: np.ndarray, way: str) -> list[tuple]:
        """States of one direction; ``inputs[at[t]]`` are the gate inputs at place t of each window."""
        state, steps = np.zeros((at.shape[1], STATE), np.float32), []
        recur = self.w[f"on_{way}"]
        for t in range(len(at)) if way == "f" else reversed(range(len(at))):
            given, back = inputs[at[t]], state @ recur
            gates = sigmoid(given[:, : 2 * STATE] + back[:, : 2 * STATE])
            reset, keep = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[:, 2 * STATE :] + reset * back[:, 2 * STATE :])
            after = np.where(there[t][:, None], new + keep * (state - new), state)
            steps.append((t, state, reset, keep, new, back[:, 2 * STATE :], after))
            state = after
        return steps if way == "f" else steps[::-1]

    def forward(self, vectors: np.ndarray, at: np.ndarray, there: np.ndarray) -> tuple:
        steps = {way: self.read(vectors @ self.w[f"in_{way}"] + self.w[f"at_{way}"], at, there, way) for way in "fb"}
        states = np.concatenate([np.stack([s[-1] for s in steps[way]]) for way in "fb"], axis=2)
        looks = np.tanh(states @ self.w["look"])
        heed = np.where(there, np.exp(np.clip(looks @ self.w["heed"], -30, 30)), 0)
        heed = heed / np.maximum(heed.sum(axis=0), 1e-9)
        pooled = (heed[:, :, None] * states).sum(axis=0)
        return sigmoid(pooled @ self.w["out"] + self.w["bias"][0]), pooled, heed, looks, states, steps

    def gradients(self, vectors: np.ndarray, at: np.ndarray, there: np.ndarray, target: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss for all weights but the word and letter vectors, and for ``vectors``."""
        score, pooled, heed, looks, states, steps = self.forward(vectors, at, there)
        off = ((score - target) / len(target)).astype(np.float32)
        g = {"out": pooled.T @ off, "bias": off.sum(keepdims=True)}
        d_pooled = off[:, None] * self.w["out"]
        d_heed = (states * d_pooled).sum(axis=2)
        d_look = heed * (d_heed - (heed * d_heed).sum(axis=0))
        g["heed"] = np.einsum("tbk,tb->k", looks, d_look)
        d_inner = d_look[:, :, None] * self.w["heed"] * (1 - looks**2)
        g["look"] = np.einsum("tbi,tbk->ik", states, d_inner)
        d_states = heed[:, :, None] * d_pooled + d_inner @ self.w["look"].T
        d_vectors = np.zeros_like(vectors)
        for k, way in enumerate("fb"):
            recur, carried = self.w[f"on_{way}"], 0
            d_recur, d_given = np.zeros_like(recur), np.zeros((*at.shape, 3 * STATE), np.float32)
            for t, before, reset, keep, new, back, _ in reversed(steps[way]) if way == "f" else steps[way]:
                d = d_states[t, :, k * STATE : (k + 1) * STATE] + carried
                live = d * there[t][:, None]
                d_new = live * (1 - keep) * (1 - new**2)
                d_gates = np.concatenate((d_new * back * reset * (1 - reset), live * (before - new) * keep * (1 - keep), d_new), axis=1)
                d_back = d_gates.copy()
                d_back[:, 2 * STATE :] *= reset
                d_given[t], d_recur = d_gates, d_recur + before.T @ d_back
                carried = d - live + live * keep + d_back @ recur.T
            flat = d_given.reshape(-1, 3 * STATE)
            g |= {f"on_{way}": d_recur, f"at_{way}": flat.sum(axis=0), f"in_{way}": vectors[at.ravel()].T @ flat}
            np.add.at(d_vectors, at.ravel(), flat @ self.w[f"in_{way}"].T)
        return g, d_vectors

    def fit(self, windows: pa.Array, labels: np.ndarray, words: np.ndarray, odds: np.ndarray, steps: int = 900, batch: int = 64) -> "ToxicityModel":
        """Learn from windows with 0/1 labels; ``words`` (hashes) get vectors of their own, which start from their ``odds``."""
        both = next((_Words(chunk) for _, chunk in chunks(windows, 2**62)), None)
        self.vocabulary = np.sort(words) if len(words) else np.zeros(1, np.uint64)
        self.w["words"] = np.zeros((len(self.vocabulary) + 1, WIDTH), np.float32)
        if both is None or not len(both.hashes):
            return self
        if len(words):
            self.w["words"][1:, 0] = odds[np.argsort(words)]
        begin, end = both.first[:-1], both.first[1:]
        chosen, number = np.arange(len(labels)), self.vectors(both)[1]
        adam = Adam(self.w, 0.01, 1e-5)
        for _ in range(-(-steps * batch // len(chosen))):
            self.rng.shuffle(chosen)
            for i in range(0, len(chosen), batch):
                part = chosen[i : i + batch]
                at = begin[part] + np.arange(WINDOW)[:, None]
                there = at < end[part]
                used, at = np.unique(both.word[np.where(there, at, 0)], return_inverse=True)
                at = at.reshape(there.shape)
                sizes = both.sizes[used]
                pairs = both.pairs[np.repeat(both.begins[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                part_of = np.repeat(np.arange(len(used)), sizes)
                letters = np.add.reduceat(self.w["pairs"][pairs], np.cumsum(sizes) - sizes) / sizes[:, None].astype(np.float32)
                g, d = self.gradients(self.w["words"][number[used]] + letters, at, there, labels[part])
                g |= {"words": np.zeros_like(self.w["words"]), "pairs": np.zeros_like(self.w["pairs"])}
                np.add.at(g["words"], number[used], d)
                g["words"][0] = 0
                np.add.at(g["pairs"], pairs, (d / sizes[:, None].astype(np.float32))[part_of])
                adam.step(g)
        return self

    def __call__(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, chunk in chunks(texts):
            words = _Words(chunk)
            owner, begin, end = _windows(words.first)
            vectors = np.concatenate((self.vectors(words)[0], np.zeros((1, WIDTH), np.float32)))
            word = np.append(words.word, len(vectors) - 1)
            best = np.zeros(len(chunk))
            for i in range(0, len(owner), 8192):
                part = slice(i, i + 8192)
                at = begin[part] + np.arange(WINDOW)[:, None]
                there = at < end[part]
                np.maximum.at(best, owner[part], self.forward(vectors, word[np.where(there, at, len(word) - 1)], there)[0])
            out.append(best)
        return np.concatenate(out)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a chunk contain each word, and how many of these have label 1."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row, chunk in chunks(batch["text"]):
            words = _Words(chunk)
            text, word = np.unique(np.stack((np.repeat(np.arange(len(chunk)), np.diff(words.first)), words.word)), axis=1)
            counts = [np.bincount(word, weights, len(words.hashes)).astype(np.int64) for weights in (None, labels[row + text])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (words.hashes.view(np.int64), *counts)], ["word", "texts", "toxic"])


def _labelled_windows(batches: Iterator[pa.RecordBatch], words: np.ndarray, odds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The window of each text that speaks most for label 1 (``top``), and every window of texts with label 0."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row, chunk in chunks(batch["text"]):
            found = _Words(chunk)
            owner, begin, end = _windows(found.first)
            end = np.minimum(begin + WINDOW, end)
            at = np.minimum(np.searchsorted(words, found.hashes), max(0, len(words) - 1))
            own = np.where(words[at] == found.hashes, np.maximum(odds[at], 0), 0) if len(words) else np.zeros(len(found.hashes))
            sums = np.concatenate(([0], np.cumsum(own[found.word] ** 2)))
            order = np.lexsort((sums[begin] - sums[end], owner))
            top = order[np.searchsorted(owner[order], np.arange(len(chunk)))]
            chosen = np.concatenate((top, np.flatnonzero(labels[row + owner] == 0)))
            texts = [chunk.data[found.starts[a] : found.ends[b - 1]].tobytes() if b > a else b"" for a, b in zip(begin[chosen], end[chosen])]
            columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(labels[row + owner[chosen]]), pa.array(np.arange(len(chosen)) < len(top))]
            yield pa.RecordBatch.from_arrays(columns, ["text", "label", "top"])


def learn(texts: DataFrame) -> ToxicityModel:
    """A model fitted on ``texts`` (``text``, ``label`` 0 or 1), a bounded sample.

    A label holds for a text, not for each window. So each text is represented by the window whose words
    speak most for label 1, by how often texts of either label contain them, and texts with label 0 by
    as many windows drawn at random as well. Spark counts the words and cuts the windows;
    only the counts of words in more than two texts and the chosen windows reach the driver.
    """
    texts = staged(texts.select("text", "label"), "labelled-texts")
    n, share = texts.agg(F.count("label"), F.coalesce(F.avg("label"), F.lit(0.5))).first()
    share = min(0.99, max(0.01, share))
    counts = texts.mapInArrow(_word_counts, "word long, texts long, toxic long").groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    counts = counts.where("texts > 2").toArrow()
    words, total, toxic = (counts[c].to_numpy() for c in ("word", "texts", "toxic"))
    order = np.argsort(words.view(np.uint64))
    words, total, toxic = words.view(np.uint64)[order], total[order], toxic[order]
    odds = np.log((toxic + share) / (total - toxic + 1 - share) * (1 - share) / share)
    known = np.argsort(-np.abs(odds) * np.sqrt(total), kind="stable")[:VOCABULARY]

    windows = texts.mapInArrow(lambda part: _labelled_windows(part, words, odds), "text string, label float, top boolean")
    windows = staged(windows, "labelled-windows")
    drawn = windows.where("NOT top").orderBy(F.xxhash64("text"), "text").limit(n)
    chosen = windows.where("top").unionByName(drawn).select("text", "label").orderBy("text", "label").toArrow()
    return ToxicityModel().fit(chosen["text"].combine_chunks(), chosen["label"].to_numpy(), words[known], odds[known])
