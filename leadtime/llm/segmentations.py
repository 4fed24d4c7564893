"""Sampled subword segmentations without replacement, with a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice, word by word.  A piece's probability
follows its rank in the vocabulary.  Adding Gumbel noise to every segmentation's log
probability and taking the *k* largest draws *k* different ones without replacement.  The
search finds them without listing the others: the best of a set is drawn from the lattice,
and what is left of the set splits at each word into those that first differ there.  Each
part has a known total probability, hence a bound on its best noisy score, and the part with
the largest bound is opened next.

The noise comes from a hash of the row's key, so a row gets the same samples wherever and
whenever it is processed.  Characters outside the vocabulary become byte pieces, and
``decode`` restores every text exactly.  A null or empty text has one segmentation without
pieces; a text with fewer than *k* segmentations returns all of them.
"""

from __future__ import annotations

import functools
import heapq
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import textbatch as tb

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
SAMPLES = 2
SLICE_BYTES = 3 << 20
SAMPLES_TYPE = "doc_id long, sample int, ids array<int>, log_prob double, noisy double, log_inclusion double"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Vocabulary:
    """Pieces, their log probabilities and a lookup by the piece's characters."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(self.size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(self.size)]
        usual = [i for i in range(self.size) if not special[i]]
        weights = 1 / np.arange(2, len(usual) + 3)
        self.scores = np.full(self.size + 1, math.log(weights[-1] / weights.sum()))
        self.scores[usual] = np.log(weights[:-1] / weights.sum())
        self.longest = max(len(self.pieces[i]) for i in usual)
        sizes = np.array([len(self.pieces[i]) for i in usual])
        chars = np.frombuffer("".join(self.pieces[i].ljust(self.longest) for i in usual).encode("utf-32-le"), np.uint32).reshape(len(usual), -1)
        # Every beginning of a piece is listed, so that a search can stop where none goes on.
        keys, prefixes = np.zeros(len(usual), np.uint64), {}
        for length in range(self.longest):
            keys = np.where(sizes > length, self.extend(keys, chars[:, length].astype(np.uint64)), keys)
            for key, size, piece in zip(keys.tolist(), sizes.tolist(), usual, strict=True):
                if size > length:
                    prefixes[key] = piece if size == length + 1 else prefixes.get(key, -1)
        keys, values = np.fromiter(prefixes, np.uint64, len(prefixes)), np.fromiter(prefixes.values(), np.int32, len(prefixes))
        self.tables, left = [], np.arange(len(keys))
        while len(left):
            slot = self._slot(keys[left], len(self.tables))
            held, slots = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int32)
            held[slot], slots[slot] = keys[left], values[left]
            self.tables.append((held, slots))
            left = left[held[slot] != keys[left]]

    @staticmethod
    def extend(keys: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Keys of strings made longer by one character each."""
        return tb.mix64(keys * _STEP + chars + np.uint64(1))

    @staticmethod
    def _slot(keys: np.ndarray, table: int) -> np.ndarray:
        return (keys >> np.uint64(7 * table) & np.uint64((1 << 20) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece with each key, -1 for the beginning of a longer piece, or -2."""
        found = np.full(len(keys), -2, np.int32)
        for number, (held, slots) in enumerate(self.tables):
            left = np.flatnonzero(found == -2) if number else slice(None)
            at = self._slot(keys[left], number)
            found[left] = np.where(held[at] == keys[left], slots[at], -2)
        return found


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file; one per process."""
    return Vocabulary(path)


class Lattice:
    """The segmentations of many words: pieces from every position, and how likely each is."""

    def __init__(self, words: list[str], known: Vocabulary):
        self.known = known
        # A word ends with a slot of its own, where its segmentations end.
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.first = tb.starts_of(sizes)[:-1]
        codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        # A mark inside a word is a character of the text and not a blank.
        inside = codes == ord(SPACE)
        inside[self.first] = False
        self.ascii = np.array([known.bytes[b] for b in range(128)])
        self.codes = np.where(inside, np.uint64(0x200000), codes)
        n = len(codes)
        self.over = np.zeros(n, bool)
        self.over[self.first + sizes - 1] = True
        left = np.repeat(self.first + sizes - 1, sizes) - np.arange(n)
        longest = int(min(known.longest, max(sizes.max() - 1, 1)))
        self.piece = np.full((n, longest), -1, np.int32)
        at, keys = np.flatnonzero(left > 0), None
        keys = np.zeros(len(at), np.uint64)
        for length in range(longest):
            far = left[at] > length
            at, keys = at[far], known.extend(keys[far], self.codes[at[far] + length])
            found = known.find(keys)
            self.piece[at, length] = np.maximum(found, -1)
            at, keys = at[found > -2], keys[found > -2]
        # Characters that are no piece are spelt in bytes, as number ``size``.
        alone = (left > 0) & (self.piece[:, 0] < 0)
        self.piece[alone, 0] = known.size
        self.ascii = np.array([self.known.bytes[b] for b in range(128)])
        self.rest = np.zeros(n)
        self.ways = np.ones(n)
        # One edge per piece, in order of the distance that is left and then of the position.
        order = np.argsort(left, kind="stable")[np.count_nonzero(left == 0) :]
        row, length = np.nonzero(self.piece[order] >= 0)
        start = order[row]
        after, scores = start + length + 1, known.scores[self.piece[start, length]]
        firsts = np.flatnonzero(np.diff(row, prepend=-1))
        chances = np.empty(len(row))
        steps = np.searchsorted(left[order], np.arange(1, int(left.max(initial=0)) + 2))
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            if low == high:
                continue
            a, b = firsts[low], firsts[high] if high < len(firsts) else len(row)
            at, own = firsts[low:high] - a, order[low:high]
            found = scores[a:b] + self.rest[after[a:b]]
            top = np.maximum.reduceat(found, at)
            found = np.exp(found - top[row[a:b] - low])
            total = np.add.reduceat(found, at)
            chances[a:b] = found / total[row[a:b] - low]
            self.rest[own] = top + np.log(total)
            self.ways[own] = np.minimum(np.add.reduceat(self.ways[after[a:b]], at), 1e6)
        self.choice = np.zeros((n, longest), np.float32)
        self.choice[start, length] = chances
        np.cumsum(self.choice, axis=1, out=self.choice)
        last = np.append(firsts[1:], len(row)) - 1
        self.known_ways: dict[int, list[tuple[float, int, int, float]]] = {}
        self.last = np.zeros(n, np.int64)
        self.last[order] = length[last]

    def _spelt(self, codes: np.ndarray) -> np.ndarray:
        """What stands for characters that are no piece: a byte, or the code until its bytes are written."""
        return np.where(codes < 128, self.ascii[np.minimum(codes, 127)], self.known.size + codes)

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation per word: pieces per word, all pieces, and log probabilities."""
        at, who = self.first[words], np.arange(len(words))
        total = -self.rest[at]
        owners, pieces = [], []
        step = 0
        while len(who):
            step += 1
            u = (tb.mix64(seeds[who] + np.uint64(step * int(_STEP) & (1 << 64) - 1)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            length = np.minimum((self.choice[at] <= u[:, None]).sum(axis=1), self.last[at])
            piece = self.piece[at, length].astype(np.int64)
            total[who] += self.known.scores[piece]
            spelt = np.flatnonzero(piece == self.known.size)
            piece[spelt] = self._spelt(self.codes[at[spelt]].astype(np.int64))
            pieces.append(piece)
            owners.append(who)
            at = at + length + 1
            going = ~self.over[at]
            at, who = at[going], who[going]
        owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
        order = np.argsort(owner, kind="stable")
        return np.bincount(owner, minlength=len(words)), np.concatenate(pieces)[order] if pieces else owner, np.minimum(total, 0)

    def _ways(self, at: int) -> list[tuple[float, int, int, float]]:
        """The pieces that can follow at a position: chance, piece, next position and score.

        Texts share words, so what was worked out once is kept as long as the lattice.
        """
        if at in self.known_ways:
            return self.known_ways[at]
        out = self.known_ways[at] = []
        for length in np.flatnonzero(self.piece[at] >= 0):
            piece, after = int(self.piece[at, length]), int(at + length + 1)
            chance = math.exp(self.known.scores[piece] + self.rest[after] - self.rest[at])
            number = int(self._spelt(self.codes[at].astype(np.int64))) if piece == self.known.size else piece
            out.append((chance, number, after, self.known.scores[piece]))
        return out

    def _around(self, at: int, banned: list[tuple[int, ...]]) -> tuple[list[dict[int, int]], list[float]]:
        """The banned segmentations as a tree of pieces, and the chance to leave it from each of its nodes.

        The first node is the position ``at``; children are listed by piece.  The chances add
        up from the ends of the paths, so a word may be of any length.
        """
        nodes, children, chances, above = [(at, 0, range(len(banned)))], [{}], [], [(0, 0.0)]
        for number, (place, depth, paths) in enumerate(nodes):
            on: dict[int, list[int]] = {}
            for path in () if self.over[place] else paths:
                on.setdefault(banned[path][depth], []).append(path)
            free = 0.0
            for chance, piece, after, _ in self._ways(place) if on else ():
                if piece in on:
                    children[number][piece] = len(nodes)
                    nodes.append((after, depth + 1, on[piece]))
                    children.append({})
                    above.append((number, chance))
                else:
                    free += chance
            chances.append(free)
        for number in range(len(nodes) - 1, 0, -1):
            parent, chance = above[number]
            chances[parent] += chance * chances[number]
        return children, chances

    def open_chance(self, at: int, banned: list[tuple[int, ...]]) -> float:
        """The chance that a segmentation from this position is none of the banned ones."""
        return self._around(at, banned)[1][0] if banned else 1.0

    def draw_other(self, word: int, banned: list[tuple[int, ...]], uniform) -> tuple[tuple[int, ...], float]:
        """A segmentation of a word that is none of the banned ones, and its log probability."""
        at, path, total = int(self.first[word]), [], -self.rest[self.first[word]]
        children, chances = self._around(at, banned)
        node: int | None = 0
        while not self.over[at]:
            below = children[node] if node is not None else {}
            ways = [(chance * chances[below[piece]] if piece in below else chance, piece, after, score) for chance, piece, after, score in self._ways(at)]
            mark = next(uniform) * math.fsum(way[0] for way in ways)
            for chance, piece, after, score in (way for way in ways if way[0] > 0):
                mark -= chance
                chosen = piece, after, score
                if mark < 0:
                    break
            piece, at, score = chosen
            node = below.get(piece)
            path.append(piece)
            total += score
        return tuple(path), min(float(total), 0.0)


def _spell(ids: np.ndarray, known: Vocabulary) -> np.ndarray:
    """Pieces with the spelt characters written in bytes."""
    if not (ids >= known.size).any():
        return ids
    out = []
    for i in ids.tolist():
        if i < known.size:
            out.append(i)
        else:
            char = SPACE if i - known.size == 0x200000 else chr(i - known.size)
            out += [known.bytes[b] for b in char.encode("utf-8", "surrogatepass")]
    return np.array(out, np.int64)


def decode(ids, known: Vocabulary) -> str:
    """The text of a list of pieces."""
    spelt = {i: b for b, i in known.bytes.items()}
    raw = b"".join(bytes([spelt[i]]) if i in spelt else known.pieces[i].replace(SPACE, " ").encode() for i in ids)
    return raw.decode("utf-8", "surrogatepass")[1:]


def _largest(weights: np.ndarray, below: float, *draws: float) -> tuple[float, int]:
    """The largest noisy score among parts with the given log weights, all below a bound, and whose it is."""
    top = weights.max(initial=-math.inf)
    if top == -math.inf:
        return top, -1
    shares = np.cumsum(np.exp(weights - top))
    location = top + math.log(shares[-1])
    score = location - math.log(math.exp(min(location - below, 700.0)) - math.log(draws[0]))
    return min(score, below), min(int(np.searchsorted(shares, draws[1] * shares[-1], side="right")), len(weights) - 1)


class _Sample:
    """A segmentation of a text, and the parts of the rest that share its words up to one that differs."""

    def __init__(self, counts: np.ndarray, pieces: np.ndarray, chances: np.ndarray):
        self.ends, self.pieces, self.chances = tb.starts_of(counts), pieces, chances

    def word(self, at: int) -> tuple[int, ...]:
        return tuple(self.pieces[self.ends[at] : self.ends[at + 1]].tolist())

    def leave(self, at: int, banned: list[tuple[int, ...]], ways: np.ndarray, left: float) -> None:
        """Weigh the parts: word ``at`` is none of ``banned``, with chance ``left``, or a later word differs from this sample."""
        reached = np.concatenate([[0], np.cumsum(self.chances)])[:-1]
        self.weights = np.where(ways > 1, reached + np.log(np.maximum(-np.expm1(self.chances), 1e-15)), -np.inf)
        self.weights[: max(at, 0)] = -np.inf
        self.at, self.banned = at, banned
        if at >= 0:
            self.weights[at] = reached[at] + math.log(left) if left > 0 else -math.inf

    def banned_at(self, at: int) -> list[tuple[int, ...]]:
        return self.banned if at == self.at else [self.word(at)]


def sample_text(lattice: Lattice, words: np.ndarray, drawn: list[_Sample], seed: int) -> list[dict]:
    """The ``len(drawn)`` segmentations of one text with the largest noisy scores, largest first.

    ``drawn`` holds one independent draw of the whole text per sample to be found.
    """
    uniform = (((xxhash.xxh64_intdigest(i.to_bytes(8, "little"), seed) >> 11) + 0.5) / 2**53 for i in range(1 << 62))
    ways = lattice.ways[lattice.first[words]]
    found: list[_Sample] = []
    scores: list[float] = []
    queue: list[tuple[float, int, int, int, int, int]] = []

    def offer(number: int, low: int, high: int, below: float) -> None:
        score, which = _largest(found[number].weights[low:high], below, next(uniform), next(uniform))
        if which >= 0:
            heapq.heappush(queue, (-score, number, low, high, low + which, 0))

    score, at, banned, left = -math.log(-math.log(next(uniform))), -1, [], 0.0
    while True:
        sample = drawn[len(found)]
        if at >= 0:
            path, chance = lattice.draw_other(words[at], banned, uniform)
            counts = np.diff(sample.ends)
            counts[:at], counts[at] = np.diff(model.ends)[:at], len(path)
            pieces = np.concatenate([model.pieces[: model.ends[at]], np.array(path, np.int64), sample.pieces[sample.ends[at + 1] :]])
            sample = _Sample(counts, pieces, np.concatenate([model.chances[:at], [chance], sample.chances[at + 1 :]]))
            banned = [*banned, path]
            left = lattice.open_chance(int(lattice.first[words[at]]), banned)
        sample.leave(at, banned, ways, left)
        found.append(sample)
        scores.append(score)
        offer(len(found) - 1, max(at, 0), len(words), score)
        if not queue or len(found) == len(drawn):
            break
        bound, number, low, high, at, _ = heapq.heappop(queue)
        score, model = -bound, found[number]
        banned = model.banned_at(at)
        offer(number, low, at, score)
        offer(number, at + 1, high, score)
    limit = -queue[0][0] if queue else -math.inf
    out = []
    for i, (sample, noisy) in enumerate(zip(found, scores, strict=True)):
        log_prob = float(sample.chances.sum())
        over = log_prob - limit
        inclusion = over if over < -30 else math.log(-math.expm1(-math.exp(min(over, 700.0))))
        out.append({"sample": i, "ids": _spell(sample.pieces, lattice.known), "log_prob": log_prob, "noisy": noisy, "log_inclusion": inclusion})
    return out


def segmentations(docs: DataFrame, model: str | None = None, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Up to ``samples`` different segmentations per document, seeded by its ``doc_id``.

    ``log_prob`` is the segmentation's own log probability, ``noisy`` the score it was chosen
    by and ``log_inclusion`` the log of its chance to be among those returned, by which
    estimates from the samples are weighted.
    """
    path = model or default_model()

    def cut(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        keys = pc.fill_null(doc_ids, -1).to_numpy(zero_copy_only=False)
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        lattice = Lattice([SPACE + w for w in coded.dictionary.to_pylist()], vocabulary(path))
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        ends = tb.starts_of(counts)
        inside = np.arange(len(words)) - np.repeat(ends[:-1], counts)
        seeds = np.repeat(tb.mix64(keys.view(np.uint64) + np.uint64(seed)), counts)
        draws = []
        for number in range(samples):
            sizes, pieces, chances = lattice.draw(words, tb.mix64(seeds ^ (inside * samples + number + 1).astype(np.uint64)))
            draws.append((sizes, pieces, chances, tb.starts_of(sizes)))
        rows = []
        for row, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if not texts[row].as_py():
                rows.append([{"sample": 0, "ids": np.empty(0, np.int64), "log_prob": 0.0, "noisy": 0.0, "log_inclusion": 0.0}])
                continue
            own = [_Sample(sizes[a:b], pieces[at[a] : at[b]], chances[a:b]) for sizes, pieces, chances, at in draws]
            rows.append(sample_text(lattice, words[a:b], own, int(keys[row]) & (1 << 64) - 1 ^ seed))
        found = [sample for row in rows for sample in row]
        ids = np.concatenate([f["ids"] for f in found]).astype(np.int32)
        offsets = tb.starts_of(np.fromiter((len(f["ids"]) for f in found), np.int64, len(found))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(np.repeat(np.arange(len(rows)), [len(row) for row in rows]))),
                pa.array([f["sample"] for f in found], pa.int32()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                *(pa.array([f[name] for f in found], pa.float64()) for name in ("log_prob", "noisy", "log_inclusion")),
            ],
            names=["doc_id", "sample", "ids", "log_prob", "noisy", "log_inclusion"],
        )

    def sampled(batches):
        for batch in batches:
            for a, b in tb.slice_bounds(tb.text_sizes(batch.column(1)), SLICE_BYTES):
                yield cut(batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sampled, SAMPLES_TYPE)


def document_segmentations(spark: SparkSession, source: str) -> DataFrame:
    """Two different sampled segmentations of every document of the folder."""
    return segmentations(spark.read.parquet(f"{source}/documents.parquet"))
