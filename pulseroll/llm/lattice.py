"""Subword lattices: all ways to spell words with the pieces of a fixed vocabulary.

Every word becomes a lattice whose arcs are pieces. The forward recursion adds up, in log
space, the probabilities of all paths, so a word's probability does not hang on one
segmentation. A batch of words is worked on together; each step handles the arcs that end
at one place with one length, in all words at once. Very long words, which would need as many
steps for themselves alone, are followed one by one instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from pulseroll.llm.words import Spans, Words

SPACE = "▁"
#: Longer words, in bytes, are scored one by one, and learned from in parts of this size.
LONGEST = 1024
#: Scored words that a task remembers before it starts anew.
REMEMBERED = 1 << 18


@dataclass
class Vocabulary:
    """Pieces as hashes of their bytes: those that begin a word, with its leading space, and
    those inside one. ``space`` is the piece that is a leading space alone."""

    hashes: np.ndarray
    pieces: np.ndarray
    lengths: list[int]
    size: int
    space: int

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Pieces of a published SentencePiece model; its single bytes spell anything else."""
        model = SentencePieceProcessor(model_file=model_file)
        size, spelled = model.get_piece_size(), []
        for i in range(size):
            if model.is_byte(i):
                value = bytes([int(model.id_to_piece(i)[1:-1], 16)])
                spelled.append((b"\0" + value, i))
            elif not (model.is_control(i) or model.is_unknown(i)):
                piece = model.id_to_piece(i)
                if piece.startswith(SPACE):
                    spelled.append((b"\1" + piece[1:].encode(), i))
                else:
                    spelled.append((b"\0" + piece.encode(), i))
        spelled = {text: i for text, i in spelled if len(text) > 1 and SPACE.encode() not in text}
        data = np.frombuffer(b"".join(text[1:] for text in spelled), np.uint8)
        ends = np.cumsum([len(text) - 1 for text in spelled])
        starts = np.concatenate([[0], ends[:-1]])
        begins = np.array([text[0] for text in spelled], np.uint64)
        hashes = Spans.of(data).hash(starts, ends) ^ begins
        order = np.argsort(hashes)
        return cls(hashes[order], np.array(list(spelled.values()))[order], sorted(set((ends - starts).tolist())), size, model.piece_to_id(SPACE))

    def arcs(self, words: Words, text: np.ndarray, left: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces that stand at the given bytes, of which so many are left in the word:
        the places in ``text``, whether the piece includes the leading space (only at the
        ``first`` bytes of words), its length and its number."""
        spans, table, found = Spans.of(words.data), _Table.of(self), []
        for length in self.lengths:
            at = np.flatnonzero(left >= length)
            keys = spans.hash(text[at], text[at] + length)
            begins = np.flatnonzero(first[at])
            at, keys = np.concatenate([at, at[begins]]), np.concatenate([keys, keys[begins] ^ np.uint64(1)])
            spaced = np.arange(len(at)) >= len(at) - len(begins)
            piece = table.find(keys)
            hit = piece >= 0
            found.append((at[hit], spaced[hit], np.full(hit.sum(), length), piece[hit]))
        return tuple(map(np.concatenate, zip(*found)))


@dataclass
class Lattice:
    """Arcs of a batch of words, in steps: those of one end position and one length.
    ``owner`` is the word that each of the scored parts belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    nodes: int
    owner: np.ndarray

    @classmethod
    def of(cls, words: Words, chosen: np.ndarray, vocabulary: Vocabulary) -> Lattice:
        """The lattices of the chosen words. Of part p, node ``ends[p] - size`` stands before its
        first byte and ``ends[p]`` after its last. One more stands before the leading space,
        where the first part of a word starts."""
        sizes = words.ends[chosen] - words.starts[chosen]
        parts = np.maximum(-(-sizes // LONGEST), 1)
        owner = np.repeat(np.arange(len(chosen)), parts)
        skipped = LONGEST * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        begins, sizes = words.starts[chosen][owner] + skipped, np.minimum(sizes[owner] - skipped, LONGEST)
        ends = np.cumsum(sizes + 2) - 1
        part = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        node = ends[part] - sizes[part] + place
        starts = ends - sizes - (skipped == 0)
        if not len(part):
            return cls(starts, ends, [], 0, owner)
        at, spaced, length, piece = vocabulary.arcs(words, begins[part] + place, sizes[part] - place, (place == 0) & (skipped[part] == 0))
        alone = np.flatnonzero(skipped == 0)
        source = np.concatenate([starts[alone], node[at] - spaced])
        target = np.concatenate([starts[alone] + 1, node[at] + length])
        end = np.concatenate([np.zeros(len(alone), np.int64), place[at] + length])
        length = np.concatenate([np.zeros(len(alone), np.int64), 2 * length + spaced])
        piece = np.concatenate([np.full(len(alone), vocabulary.space), piece])
        order = np.lexsort((length, end))
        end, length, source, target, piece = (values[order] for values in (end, length, source, target, piece))
        cuts = np.flatnonzero((np.diff(end) != 0) | (np.diff(length) != 0)) + 1
        bounds = [0, *cuts.tolist(), len(end)]
        return cls(starts, ends, [(source[a:b], target[a:b], piece[a:b]) for a, b in zip(bounds, bounds[1:])], int(ends[-1]) + 1, owner)

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Log weight of all paths from the word's start to each node; one column for each
        column of piece scores."""
        total = np.full((self.nodes, scores.shape[1]), -np.inf)
        total[self.starts] = 0
        for begin, end, piece in self.steps:
            total[end] = np.logaddexp(total[end], total[begin] + scores[piece])
        return total

    def words(self, scores: np.ndarray) -> np.ndarray:
        """Log probability of each word, summed over all of its segmentations."""
        parts = self.forward(scores)[self.ends]
        return np.stack([np.bincount(self.owner, column) for column in parts.T], axis=1) if len(parts) else parts

    def expected(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` occurrences of the words, on average
        over segmentations by their probability. ``scores`` has one column."""
        ahead, back = self.forward(scores)[:, 0], np.full(self.nodes, -np.inf)
        back[self.ends] = 0
        for begin, end, piece in reversed(self.steps):
            back[begin] = np.logaddexp(back[begin], scores[piece, 0] + back[end])
        counts = np.asarray(counts)[self.owner]
        owner = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=-1))
        whole, used = ahead[self.ends][owner], np.zeros(len(scores))
        for begin, end, piece in self.steps:
            share = np.exp(ahead[begin] + scores[piece, 0] + back[end] - whole[begin])
            used += np.bincount(piece, share * counts[owner[begin]], minlength=len(used))
        return used


def long_word(words: Words, word: int, vocabulary: Vocabulary, scores: np.ndarray) -> np.ndarray:
    """Log probability of one word of any length, by the same recursion, byte after byte."""
    start, size = int(words.starts[word]), int(words.ends[word] - words.starts[word])
    longest, per_slice = vocabulary.lengths[-1], 1 << 16
    ahead = [[-math.inf] * longest + [float(score)] for score in scores[vocabulary.space]]
    for begin in range(0, size, per_slice):
        stop = min(begin + per_slice, size)
        place = np.arange(max(begin - longest, 0), stop)
        at, spaced, length, piece = vocabulary.arcs(words, start + place, size - place, place == 0)
        end = place[at] + length
        order = np.argsort(end, kind="stable")
        order = order[(end[order] > begin) & (end[order] <= stop)]
        bounds = np.searchsorted(end[order], np.arange(begin + 1, stop + 2)).tolist()
        back, whole = length[order].tolist(), spaced[order].tolist()
        for column, total in enumerate(ahead):
            score = scores[piece[order], column].tolist()
            for a, b in zip(bounds, bounds[1:]):
                paths = [score[k] if whole[k] else score[k] + total[-back[k]] for k in range(a, b)]
                most = max(paths)
                total.append(most + math.log(sum([math.exp(path - most) for path in paths])) if len(paths) > 1 else most)
            del total[:-longest - 1]
    return np.array([total[-1] for total in ahead])


class WordScores:
    """Log probabilities of words, one column for each column of piece scores. Words scored
    before are remembered, as most words of a text were in those before it."""

    def __init__(self, vocabulary: Vocabulary, scores: np.ndarray):
        self.vocabulary, self.scores = vocabulary, scores
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.known = np.zeros(0, np.uint64), np.zeros((0, self.scores.shape[1]))

    def of(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        """Scores of the chosen words, whose hashes are distinct and ascend."""
        hashes = words.hash[chosen]
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + new.sum() > REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            fresh = np.zeros((int(new.sum()), self.scores.shape[1]))
            long = words.ends[chosen[new]] - words.starts[chosen[new]] > LONGEST
            fresh[~long] = Lattice.of(words, chosen[new][~long], self.vocabulary).words(self.scores)
            for i in np.flatnonzero(long):
                fresh[i] = long_word(words, chosen[new][i], self.vocabulary, self.scores)
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes, self.known = merged[order], np.concatenate([self.known, fresh])[order]
        return self.known[np.searchsorted(self.hashes, hashes)]


@dataclass
class _Table:
    """Looks hashes up in a vocabulary; a small table of seen prefixes rules most out."""

    vocabulary: Vocabulary
    seen: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _Table:
        seen = np.zeros(1 << 20, bool)
        seen[vocabulary.hashes >> np.uint64(44)] = True
        return cls(vocabulary, seen)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each hash, -1 where there is none."""
        found = np.full(len(keys), -1)
        likely = np.flatnonzero(self.seen[keys >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary.hashes, keys[likely]).clip(0, len(self.vocabulary.hashes) - 1)
        same = self.vocabulary.hashes[at] == keys[likely]
        found[likely[same]] = self.vocabulary.pieces[at[same]]
        return found


def rank_scores(vocabulary: Vocabulary) -> np.ndarray:
    """Log probabilities that fall with a piece's rank in the vocabulary, by Zipf's law."""
    weights = 1.0 / (np.arange(vocabulary.size) + 10.0)
    return np.log(weights / weights.sum())[:, None]


def count_scores(counts: np.ndarray, prior: np.ndarray, weight: float = 1000.0) -> np.ndarray:
    """Log probabilities from expected counts, with ``weight`` more uses spread by ``prior``."""
    return np.log((counts + weight * np.exp(prior)) / (counts.sum() + weight))
