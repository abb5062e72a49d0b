"""Scoring texts with a gated recurrent language model written in numpy.

The probability of a word is that of its class, given everything before it in the
document, times that of the word within its class. A gated recurrent unit predicts
the class; word counts over all training documents give the second factor. Common
words are classes of their own, the others are classed by their frequency and by
the group of documents (a language or style) in which they occur most. Words below
the vocabulary share one class, and their counts are joined in Spark.

Training: the unit is first fitted on passages of a bounded sample, then every task goes
on from there with all of its own training documents, and the results are averaged. In
training and scoring, the documents of a batch run side by side in lanes, and state is
carried from window to window, so each document is read whole.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import stored
from martstar.llm.words import mix, word_hashes

#: Training documents that fit the document groups and the first weights.
SAMPLE_DOCS = 1500
#: Most words that are known by class; their table goes to every task.
VOCABULARY = 1 << 18
#: Words below this count stand for those that training never saw.
LEAST_COUNT = 3
#: Document groups, frequency bands in each, and words with a class of their own.
GROUPS, BANDS, OWN = 12, 4, 64
CLASSES = OWN + GROUPS * BANDS + 2
RARE, END = CLASSES - 2, CLASSES - 1
HIDDEN, STEPS, LANES = 48, 24, 512
#: Lanes in training; fewer make more steps.
TRAINING_LANES = 128
#: Windows of a sampled document that fit the first weights in one turn.
WINDOWS = 3
END_WORD = np.uint64(0x5851F42D4C957F2D)


class GatedUnit:
    """A gated recurrent unit over word classes, with a softmax over the next class."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        pick = np.random.default_rng(7)
        start = lambda *shape: (pick.standard_normal(shape) * 0.1).astype(np.float32)
        self.w = weights or {"inputs": start(CLASSES, 3 * HIDDEN), "gates": start(HIDDEN, 2 * HIDDEN),
                             "memory": start(HIDDEN, HIDDEN), "outputs": start(HIDDEN, CLASSES),
                             "bias": np.zeros(CLASSES, np.float32)}
        self.moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.w.items()}
        self.turn = 0

    def run(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step (step, lane, unit); class ``END`` before a step starts a new document."""
        states, kept = np.empty((*before.shape, HIDDEN), np.float32), []
        for t, last in enumerate(before):
            state = state * (last != END)[:, None]
            given = self.w["inputs"][last]
            gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + state @ self.w["gates"])))
            reset = gates[:, HIDDEN:] * state
            fresh = np.tanh(given[:, 2 * HIDDEN:] + reset @ self.w["memory"])
            kept.append((state, gates, reset, fresh))
            state = states[t] = fresh + gates[:, :HIDDEN] * (state - fresh)
        return states, kept

    def scores(self, states: np.ndarray) -> np.ndarray:
        """Score of each next class after each of ``states`` (row, unit); the best is 0, and the softmax gives probabilities."""
        scores = states @ self.w["outputs"]
        scores += self.w["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores

    def learn(self, before: np.ndarray, after: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One step of truncated backpropagation through a window; targets below 0 don't count. Returns the last state."""
        states, kept = self.run(before, state)
        flat, targets = states.reshape(-1, HIDDEN), after.ravel()
        real = np.flatnonzero(targets >= 0)
        wrong = self.scores(flat)
        np.exp(wrong, out=wrong)
        wrong *= ((targets >= 0) / max(1, len(real)) / wrong.sum(axis=1)).astype(np.float32)[:, None]
        wrong[real, targets[real]] -= np.float32(1 / max(1, len(real)))
        slope = {"outputs": flat.T @ wrong, "bias": wrong.sum(axis=0), "inputs": np.zeros_like(self.w["inputs"])}
        blame = (wrong @ self.w["outputs"].T).reshape(states.shape)
        back, given = np.zeros_like(state), np.empty((*before.shape, 3 * HIDDEN), np.float32)
        for t in range(len(before) - 1, -1, -1):
            last, gates, reset, fresh = kept[t]
            back = back + blame[t]
            keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
            d_fresh = back * (1 - keep) * (1 - fresh ** 2)
            d_reset = d_fresh @ self.w["memory"].T
            d_gates = np.concatenate([back * (last - fresh), d_reset * last], axis=1) * gates * (1 - gates)
            given[t, :, :2 * HIDDEN], given[t, :, 2 * HIDDEN:] = d_gates, d_fresh
            back = (back * keep + d_reset * use + d_gates @ self.w["gates"].T) * (before[t] != END)[:, None]
        given = given.reshape(-1, 3 * HIDDEN)
        slope["gates"] = np.concatenate([k[0] for k in kept]).T @ given[:, :2 * HIDDEN]
        slope["memory"] = np.concatenate([k[2] for k in kept]).T @ given[:, 2 * HIDDEN:]
        by_class = np.argsort(before.ravel(), kind="stable")
        classes, first = np.unique(before.ravel()[by_class], return_index=True)
        slope["inputs"][classes] = np.add.reduceat(given[by_class], first)
        self.turn += 1
        for k, v in slope.items():
            mean, square = self.moments[k]
            mean += 0.1 * (v - mean)
            square += 0.01 * (v ** 2 - square)
            self.w[k] -= (rate * mean / (1 - 0.9 ** self.turn) / (np.sqrt(square / (1 - 0.99 ** self.turn)) + 1e-8)).astype(np.float32)
        return states[-1]


def lanes(sizes: np.ndarray, count: int) -> list[list[int]]:
    """Deal texts to lanes of nearly equal length, longest lane first."""
    heap = [(0, i) for i in range(min(count, len(sizes)))]
    own: list[list[int]] = [[] for _ in heap]
    for text in np.argsort(-sizes, kind="stable").tolist():
        size, i = heap[0]
        own[i].append(text)
        heapq.heapreplace(heap, (size + int(sizes[text]), i))
    return [own[i] for _, i in sorted(heap, key=lambda x: -x[0])]


def windows(starts: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """Places of the next ``STEPS`` tokens of each lane (step, lane), or -1 behind its end, until all texts are read."""
    order = [np.concatenate([np.arange(starts[i], starts[i + 1]) for i in own]) for own in lanes(np.diff(starts), count)]
    lengths = np.array([len(o) for o in order])
    for at in range(0, int(lengths.max(initial=0)), STEPS):
        index = np.full((STEPS, int((lengths > at).sum())), -1)
        for i in range(index.shape[1]):
            part = order[i][at:at + STEPS]
            index[:len(part), i] = part
        yield index


def classes_before(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class before each token; ``END`` before a text's first one."""
    before = np.concatenate([[END], classes[:-1]]).astype(np.int64)
    before[starts[:-1]] = END
    return before


def class_scores(unit: GatedUnit, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural log probability of every token's class; a text is ``classes[starts[i]:starts[i + 1]]``."""
    result, before = np.zeros(len(classes), np.float32), classes_before(classes, starts)
    state = np.zeros((LANES, HIDDEN), np.float32)
    for index in windows(starts, LANES):
        states, _ = unit.run(before[index], state[:index.shape[1]])
        state = states[-1]
        real = index >= 0
        scores, found = unit.scores(states[real]), index[real]
        own = scores[np.arange(len(found)), classes[found]]
        result[found] = own - np.log(np.exp(scores, out=scores).sum(axis=1))
    return result


def learn_texts(unit: GatedUnit, classes: np.ndarray, starts: np.ndarray, rate: float) -> int:
    """Learn every token of all texts once; returns the tokens seen.

    The rate falls with the share of a full window that is left, so the end of one
    long text weighs no more than its tokens.
    """
    seen, before = 0, classes_before(classes, starts)
    state = np.zeros((TRAINING_LANES, HIDDEN), np.float32)
    for index in windows(starts, TRAINING_LANES):
        real = index >= 0
        state = unit.learn(before[index], np.where(real, classes[index], -1), state[:index.shape[1]],
                           rate * real.sum() / (STEPS * TRAINING_LANES))
        seen += int(real.sum())
    return seen


def with_ends(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words followed by the end token."""
    return np.insert(words, starts[1:], END_WORD), starts + np.arange(len(starts))


class Vocabulary:
    """Known words by hash with their classes and training counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, groups: np.ndarray):
        """``groups`` is the group of documents in which each word occurs most."""
        rank = np.argsort(-counts, kind="stable")
        words, counts, groups = words[rank], counts[rank], groups[rank]
        mass = np.cumsum(counts) / max(1, counts.sum())
        start = mass[min(OWN, len(mass) - 1)] if len(mass) else 0
        band = np.clip(((mass - start) / max(1e-9, 1 - start) * BANDS).astype(int), 0, BANDS - 1)
        classes = np.where(np.arange(len(words)) < OWN, np.arange(len(words)), OWN + groups * BANDS + band)
        classes[words == END_WORD] = END
        order = np.argsort(words)
        self.words, self.counts, self.classes = words[order], counts[order], classes[order]
        size = np.bincount(self.classes, self.counts, CLASSES)
        self.within = np.log10(self.counts / size[self.classes])

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the table, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def classes_of(self, places: np.ndarray) -> np.ndarray:
        return np.where(places >= 0, self.classes[places], RARE) if len(self.words) else np.full(len(places), RARE)


class DocumentGroups:
    """Groups of documents by their use of common words, found by k-means on a sample."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        found, counts = np.unique(words, return_counts=True)
        self.common = np.sort(found[np.argsort(-counts)[:256]])
        use = self._use(words, starts)
        self.centres = use[np.linspace(0, len(use) - 1, GROUPS).astype(int)] if len(use) else np.zeros((GROUPS, 0))
        for _ in range(20 if len(use) else 0):
            own = np.argmax(use @ self.centres.T, axis=1)
            sums = np.stack([use[own == g].sum(axis=0) for g in range(GROUPS)])
            self.centres = sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))

    def _use(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.common, words), max(0, len(self.common) - 1))
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        common = self.common[at] == words if len(self.common) else np.zeros(0, bool)
        counts = np.bincount(text[common] * len(self.common) + at[common], minlength=(len(starts) - 1) * len(self.common))
        use = np.sqrt(counts.reshape(len(starts) - 1, len(self.common)))
        return use / np.maximum(1e-9, np.linalg.norm(use, axis=1, keepdims=True))

    def of(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.argmax(self._use(words, starts) @ self.centres.T, axis=1)


def held_out(ids: pa.Array) -> np.ndarray:
    """Whether each document is kept out of training; this depends on its id alone."""
    return np.array([zlib.crc32(str(i).encode()) % 5 == 1 for i in ids.to_pylist()], bool)


def _learn_passages(unit: GatedUnit, classes: np.ndarray, starts: np.ndarray, rate: float, turns: int) -> None:
    """Learn a passage of every text, at a place that changes with the turn."""
    span, before = WINDOWS * STEPS, classes_before(classes, starts)
    for turn in range(turns):
        spare = np.maximum(0, np.diff(starts) - span)
        first = starts[:-1] + (mix(starts[:-1].astype(np.uint64) + np.uint64(turn)) % (spare + 1).astype(np.uint64)).astype(np.int64)
        for i in range(0, len(first), 128):
            index = first[i:i + 128] + np.arange(span)[:, None]
            inside = index < starts[1:][i:i + 128]
            index = np.minimum(index, len(classes) - 1)
            after, state = np.where(inside, classes[index], -1), np.zeros((index.shape[1], HIDDEN), np.float32)
            for t in range(0, span, STEPS):
                state = unit.learn(before[index[t:t + STEPS]], after[t:t + STEPS], state, rate)


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            yield part.column(0), held_out(part.column(0)), *with_ends(*word_hashes(part.column(1)))


def _training(words: np.ndarray, starts: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(starts)
    return words[np.repeat(~out, sizes)], np.concatenate([[0], np.cumsum(sizes[~out])]).astype(np.int64)


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probabilities (base 10) of all whole texts under the model and under plain word frequencies.

    Training documents are those whose crc32 of the id as text leaves another
    remainder than 1 by 5. Returns the id, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    and ``score``. Null text is empty and consists of the end alone. Rows that
    share an id, or have none, are summed up as one document. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    total = texts.count()
    chosen = texts.filter(F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(5)) != 1)
    sample = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(min(1, SAMPLE_DOCS / max(1, total)) * (1 << 30))).toArrow()
    sample_words, sample_starts = with_ends(*word_hashes(sample["text"]))
    groups = DocumentGroups(sample_words, sample_starts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, out, words, starts in _slices(batches, 4000):
            words, starts = _training(words, starts, out)
            own = groups.of(words, starts)
            for g in np.unique(own):
                found, n = np.unique(words[np.repeat(own == g, np.diff(starts))], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(n), g, np.int32)),
                                                  pa.array(n.astype(np.int64))], ["word", "part", "n"])

    counts = texts.mapInArrow(count, "word long, part int, n long").groupBy("word", "part").agg(F.sum("n").alias("n"))
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n"), F.max_by("part", "n").alias("part")), "counts")
    bins = counts.groupBy(F.floor(F.log2("n") * 16).alias("bin")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).orderBy(F.desc("bin")).collect()
    all_words, all_tokens = sum(b.words for b in bins), sum(b.tokens for b in bins)
    least, held = None, 0
    for b in bins:
        if held + b.words > VOCABULARY or b.least < LEAST_COUNT:
            break
        least, held = b.least, held + b.words
    rare_words, rare_tokens = all_words - held, all_tokens - sum(b.tokens for b in bins if least and b.least >= least)
    end = F.col("word") == int(END_WORD)
    known = counts.filter((F.col("n") >= least) | end if least else end).toArrow()
    words = Vocabulary(known["word"].to_numpy().view(np.uint64), known["n"].to_numpy(), known["part"].to_numpy().astype(np.int64))

    unit = GatedUnit()
    sample_classes = words.classes_of(words.find(sample_words))
    if len(sample_classes):
        unit.w["bias"] = np.log(np.bincount(sample_classes, minlength=CLASSES) + 0.5).astype(np.float32)
        _learn_passages(unit, sample_classes, sample_starts, 0.01, 12)
    names, shapes = list(unit.w), {k: v.shape for k, v in unit.w.items()}
    first = {k: v.copy() for k, v in unit.w.items()}

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = GatedUnit({k: v.copy() for k, v in first.items()}), 0
        for _, out, found, starts in _slices(batches, 4000):
            found, starts = _training(found, starts, out)
            if len(found):
                seen += learn_texts(own, words.classes_of(words.find(found)), starts, 0.002)
        flat = np.concatenate([own.w[k].ravel() for k in names]).astype(np.float64) * seen
        yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([flat.tobytes()], pa.binary())], ["seen", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sums = 0, 0.0
        for batch in batches:
            for n, flat in zip(*(c.to_pylist() for c in batch.columns)):
                seen, sums = seen + n, sums + np.frombuffer(flat)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([sums.tobytes()], pa.binary())], ["seen", "sums"])

    results = texts.mapInArrow(train, "seen long, sums binary").repartition(8).mapInArrow(add, "seen long, sums binary").collect()
    if results:
        flat = sum(np.frombuffer(r.sums) for r in results) / sum(r.seen for r in results)
        for k, part in zip(names, np.split(flat, np.cumsum([unit.w[k].size for k in names])[:-1])):
            first[k] = part.reshape(shapes[k]).astype(np.float32)

    base_size, rare_size = np.log10(all_tokens + 0.5 * (all_words + 1)), np.log10(rare_tokens + 0.5 * (rare_words + 1))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = GatedUnit(first)
        for ids, out, found, starts in _slices(batches, 4000):
            places = words.find(found)
            rare, text = places < 0, np.repeat(np.arange(len(ids)), np.diff(starts))
            classes = words.classes_of(places)
            scores = class_scores(model, classes, starts).astype(np.float64) / np.log(10)
            scores += np.where(rare, -rare_size, words.within[places]) if len(words.words) else -rare_size
            base = np.where(rare, 0, np.log10(words.counts[places] + 0.5)) if len(words.words) else np.zeros(len(found))
            sums = lambda x: pa.array(np.bincount(text, x, len(ids)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.nulls(len(ids), pa.int64()), pa.array(np.diff(starts)), sums(~rare).cast(pa.int64()),
                 sums(base - base_size), sums(scores), pa.array(out)], NAMES)
            owner, count_of = text[rare], int(rare.sum())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner)), pa.array(found[rare].view(np.int64)), *(pa.nulls(count_of, t) for t in (
                    pa.int64(), pa.int64(), pa.float64(), pa.float64())), pa.array(out[owner])], NAMES)

    parts = stored(texts.mapInArrow(judge, ", ".join(map(" ".join, zip(NAMES, TYPES)))), "scores")
    rare = parts.filter("word is not null").select("id", "word", "held_out").join(counts.select("word", "n"), "word", "left")
    weight = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = rare.groupBy("id", "held_out").agg(F.lit(0).cast("long").alias("n_tokens"), F.count("n").alias("n_known"),
                                              F.sum(weight).alias("base_score"), F.sum(weight).alias("score"))
    both = parts.filter("word is null").select(rare.columns).union(rare)
    return both.groupBy("id", "held_out").agg(*(F.sum(c).alias(c) for c in rare.columns[2:])).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


NAMES = ["id", "word", "n_tokens", "n_known", "base_score", "score", "held_out"]
TYPES = ["long", "long", "long", "long", "double", "double", "boolean"]
