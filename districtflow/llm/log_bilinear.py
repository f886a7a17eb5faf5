"""Log probabilities of documents under a log-bilinear language model.

Words are counted over all training documents, and their last bytes put them into
classes. From the tokens before it the model predicts a token's class and, within
the class, the word, both by matrix products. The most frequent words are told apart
there, more of them the larger the vocabulary is. A class's other words are predicted
together and share their probability by discounted frequency; what the discount frees
goes to unknown words, which count as one word in each class. As context, too, each word
has its own vector or its class's, so the order of all words matters.

The model is trained by noise-contrastive estimation. A hash of their keys deals the
documents to rounds, and in each round to groups. Every group trains a copy that starts
from the mean of the round before. So every document counts, storage doesn't change
the result, and only the means of the parameters reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import repeat
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .simhash import LOWER

END = ""  # the token after a text's last word; no word is empty

# Words whose counts every task holds; the others' are joined.
FREQUENT_WORDS = 200_000
# Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 400_000

# Words with vectors of their own, for each word of the square root of the vocabulary.
OWN_PER_ROOT = 8
ENDING = 3  # the last bytes of a word that decide its class
DIMENSIONS = 16
CONTEXT = 3  # tokens before a token that predict it
CLASS_NOISE = 32
STEP_TOKENS = 8_192
LEARNT_AT_ONCE = 16 * STEP_TOKENS
ROUNDS = 4
# Up to so many multiplications a matrix product stays in its own thread. Tasks share
# the cores already, and further threads would only wait for each other.
ONE_THREAD = 262_144
# A group has about so many tokens for each word with its own vectors.
TOKENS_PER_WORD = 500


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.translate(LOWER).split() if text else []


def held_out(key: Column | str) -> Column:
    """True for the seventh of the documents that is never learnt from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 7 == 2


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all texts; the word ``END`` counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(seen.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                seen.update(words_of(value.as_py()))
            seen[END.encode()] += batch.num_rows
            if len(seen) > COUNTED_AT_ONCE:
                yield counted()
                seen.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_number(word: Column | str, classes: int) -> Column:
    """The class of a word, as :meth:`Vocabulary.class_of` gives it."""
    word = F.col(word) if isinstance(word, str) else word
    return (F.crc32(F.substring(word.cast("binary"), -ENDING, ENDING)) % classes).cast("int")


class Vocabulary:
    """The frequent words, and the numbers under which the model predicts words.

    ``top`` are the frequent words with their counts, the first ``own`` of which have
    numbers of their own. ``totals`` gives each class's tokens and distinct words. The
    numbers of a class are consecutive; its last one stands for all its other words.
    """

    def __init__(self, top: list[tuple[str, int]], own: int, classes: int, totals: dict[int, tuple[int, int]], discount: float):
        self.classes, self.discount = classes, discount
        words = [w.encode() for w, _ in top]
        self.index = {w: i for i, w in enumerate(words)}
        self.counts = np.array([n for _, n in top], dtype=float)
        class_of = np.array([self.class_of(w) for w in words], dtype=np.int64)
        order = np.argsort(class_of[:own], kind="stable")
        sizes = np.bincount(class_of[:own], minlength=classes) + 1
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.others = self.first[1:] - 1
        self.class_at = np.repeat(np.arange(classes), sizes)
        self.number = self.others[class_of]
        self.number[order] = np.arange(own) + class_of[order]

        tokens, distinct = np.array([totals.get(c, (0, 0)) for c in range(classes)], dtype=float).T
        self.other_tokens = tokens - np.bincount(class_of[:own], self.counts[:own], classes)
        self.other_words = distinct - (sizes - 1)
        self.frequency = np.empty(self.first[-1])
        self.frequency[self.others] = self.other_tokens + 1
        self.frequency[self.number[:own]] = self.counts[:own]
        # log10 of a frequent word's share among the words of its number.
        self.share = np.zeros(len(words))
        self.share[own:] = np.log10((self.counts[own:] - discount) / self.other_tokens[class_of[own:]])

    def class_of(self, word: bytes) -> int:
        return crc32(word[-ENDING:]) % self.classes

    def numbers(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number, and its place among the frequent words or -1."""
        place = np.fromiter(map(self.index.get, tokens, repeat(-1)), np.int64, len(tokens))
        missing = np.flatnonzero(place < 0)
        number = np.append(self.number, 0)[place]
        number[missing] = self.others[[self.class_of(tokens[i]) for i in missing.tolist()]]
        return number, place

    def other_share(self, word: str, count: str) -> Column:
        """``share`` of a word that isn't frequent, from its count; a null count marks an unknown word."""
        some = np.maximum(self.other_tokens, 1)
        unknown = np.where(self.other_tokens > 0, self.discount * self.other_words / some, 1.0)
        own = class_number(word, self.classes)
        known = F.log10(F.col(count) - self.discount) - F.get(F.lit(np.log10(some).tolist()), own)
        return F.when(F.col(count).isNull(), F.get(F.lit(np.log10(unknown).tolist()), own)).otherwise(known)


@dataclass
class Parameters:
    """A token's vector is the sum of ``context[c] * position[i]`` over the tokens ``c`` before it.

    Its product with ``class_target`` and ``target``, and the biases, score classes, and words in a class.
    """

    context: np.ndarray
    position: np.ndarray
    class_target: np.ndarray
    class_bias: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, words: Vocabulary) -> Parameters:
        """Knows how frequent classes and words are, and nothing of their order."""
        size, by_class = len(words.frequency), np.add.reduceat(words.frequency, words.first[:-1])
        parts = (
            np.random.default_rng(0).normal(0, 0.1, (size + 1, DIMENSIONS)),  # the last one precedes a text
            np.ones((CONTEXT, DIMENSIONS)),
            np.zeros((words.classes, DIMENSIONS)),
            np.log(by_class / by_class.sum()),
            np.zeros((size, DIMENSIONS)),
            np.log(words.frequency / by_class[words.class_at]),
        )
        return cls(*(p.astype(np.float32) for p in parts))

    def parts(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def filled(self, values: np.ndarray) -> Parameters:
        """Parameters of the same shapes with copies of ``values``."""
        ends = np.cumsum([p.size for p in self.parts()])[:-1]
        parts = zip(np.split(values.astype(np.float32), ends), self.parts(), strict=True)
        return Parameters(*(v.reshape(p.shape).copy() for v, p in parts))

    def hidden(self, before: np.ndarray) -> np.ndarray:
        total = np.empty((before.shape[1], DIMENSIONS), np.float32)
        for i in range(0, len(total), STEP_TOKENS):  # such parts stay in the processor's cache
            part = total[i : i + STEP_TOKENS]
            np.multiply(self.context.take(before[0, i : i + STEP_TOKENS], axis=0), self.position[0], out=part)
            for numbers, weight in zip(before[1:], self.position[1:], strict=True):
                part += self.context.take(numbers[i : i + STEP_TOKENS], axis=0) * weight
        return total


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of whole numbers from 0, by digits of 16 bits, which numpy sorts in linear time."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    rest = keys >> 16
    while rest.any():
        order = order[np.argsort(rest[order].astype(np.uint16), kind="stable")]
        rest = rest >> 16
    return order


def log10_probability(model: Parameters, words: Vocabulary, before: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Normalised log10 probability of each number after its context."""
    hidden, own = model.hidden(before), words.class_at[numbers]
    found = np.zeros(len(numbers))

    def add(rows: np.ndarray, target: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> None:
        most = min(len(rows), max(1, ONE_THREAD // target.size))
        biases, places = np.tile(bias, (most, 1)), np.arange(most) * len(target)
        value, total = np.empty((2, len(rows)), np.float32)
        for i in range(0, len(rows), most):
            part = slice(i, i + most)
            scores = hidden.take(rows[part], axis=0) @ target.T
            scores += biases[: len(scores)]  # near log probabilities, so their exponentials are small
            value[part] = scores.ravel().take(places[: len(scores)] + chosen[part])
            total[part] = np.exp(scores, out=scores).sum(axis=1)
        found[rows] += value - np.log(total)

    add(np.arange(len(numbers)), model.class_target, model.class_bias, own)
    order = _order(own)
    ends = np.searchsorted(own[order], np.arange(words.classes + 1))
    for c in np.flatnonzero(np.diff(ends)):
        rows, members = order[ends[c] : ends[c + 1]], slice(words.first[c], words.first[c + 1])
        add(rows, model.target[members], model.bias[members], numbers[rows] - words.first[c])
    return found / np.log(10)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` by groups of rows, in one thread."""
    most = max(1, ONE_THREAD // b.size)
    return np.concatenate([a[i : i + most] @ b for i in range(0, len(a), most)])


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of each one's ``values``."""
    order = _order(rows)
    ordered = rows[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[starts], np.add.reduceat(values.take(order, axis=0), starts)


class NoiseContrastive:
    """Trains a copy of a model to tell classes and words from noise drawn by frequency.

    ``squares`` are the summed squares of each parameter's slopes; steps shrink with their root.
    """

    def __init__(self, model: Parameters, squares: Parameters, words: Vocabulary, seed: int = 0, rate: float = 0.05) -> None:
        self.model, self.squares = model.filled(model.flat()), squares.filled(squares.flat())
        self.words, self.rate, self.draw = words, rate, np.random.default_rng(seed)
        self.until = np.cumsum(words.frequency)
        self.by_class = np.add.reduceat(words.frequency, words.first[:-1])
        self.chance = self.by_class / self.by_class.sum()
        self.class_noise = np.log(CLASS_NOISE * self.chance).astype(np.float32)
        self.word_noise = np.log(words.frequency / self.by_class[words.class_at]).astype(np.float32)

    def learn(self, before: np.ndarray, numbers: np.ndarray) -> None:
        for part in np.array_split(np.arange(len(numbers)), len(numbers) // STEP_TOKENS + 1):
            if len(part):
                self._step(before[:, part], numbers[part])

    def _step(self, before: np.ndarray, numbers: np.ndarray) -> None:
        m, words = self.model, self.words
        hidden, own = m.hidden(before), words.class_at[numbers]

        def missed(score: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(np.clip(score, -30, 30)))

        noise, own_target = self.draw.choice(words.classes, CLASS_NOISE, p=self.chance), m.class_target.take(own, axis=0)
        up = missed((hidden * own_target).sum(axis=1) + m.class_bias[own] - self.class_noise[own])
        down = missed(self.class_noise[noise] - _product(hidden, m.class_target[noise].T) - m.class_bias[noise])
        back = up[:, None] * own_target - _product(down, m.class_target[noise])
        class_target = np.zeros_like(m.class_target)
        rows, sums = _summed(own, up[:, None] * hidden)
        class_target[rows] = sums
        most = ONE_THREAD // (CLASS_NOISE * DIMENSIONS)
        for i in range(0, len(hidden), most):
            np.subtract.at(class_target, noise, down[i : i + most].T @ hidden[i : i + most])
        class_bias = np.bincount(own, up, words.classes) - np.bincount(noise, down.sum(axis=0), words.classes)

        # For each token one word of its class, drawn by frequency.
        start = self.until[words.others[own]] - self.by_class[own]
        other = np.searchsorted(self.until, start + self.draw.random(len(own)) * self.by_class[own], side="right")
        other = np.clip(other, words.first[own], words.others[own])
        right, wrong = m.target.take(numbers, axis=0), m.target.take(other, axis=0)
        up = missed((hidden * right).sum(axis=1) + m.bias[numbers] - self.word_noise[numbers])
        down = -missed(self.word_noise[other] - (hidden * wrong).sum(axis=1) - m.bias[other])
        back += up[:, None] * right + down[:, None] * wrong
        both, slope = np.concatenate([numbers, other]), np.concatenate([up, down])
        target = _summed(both, slope[:, None] * np.concatenate([hidden, hidden]))
        bias = np.bincount(both, slope, len(m.bias))

        position = np.stack([(m.context.take(c, axis=0) * back).sum(axis=0) for c in before])
        context = _summed(before.ravel(), np.concatenate([back * p for p in m.position]))
        every = slice(None)
        slopes = [context, (every, position), (every, class_target), (every, class_bias), target, (every, bias)]
        for part, squares, (rows, values) in zip(m.parts(), self.squares.parts(), slopes, strict=True):
            squares[rows] += values * values
            part[rows] += self.rate * values / np.sqrt(squares[rows])


def _contexts(numbers: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """The numbers one, two and more places before each token; ``start`` stands for what precedes its text.

    ``ends`` are the texts' end positions.
    """
    lengths = np.diff(ends, prepend=0)
    place = np.arange(len(numbers)) - np.repeat(ends - lengths, lengths)
    before = np.full((CONTEXT, len(numbers)), start)
    for back, row in enumerate(before, start=1):
        inside = np.flatnonzero(place >= back)
        row[inside] = numbers[inside - back]
    return before


def _tokens(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """Tokens of all texts, and where each text ends among them."""
    tokens: list[bytes] = []
    ends = []
    for text in texts:
        tokens += words_of(text)
        tokens.append(END.encode())
        ends.append(len(tokens))
    return tokens, np.array(ends)


def _portions(batch: pa.RecordBatch, column: int, most: int = 2_000_000) -> Iterator[tuple[int, list[bytes | None]]]:
    """Runs of texts with about ``most`` bytes at most, each with the number of its first row."""
    texts: list[bytes | None] = []
    size, first = 0, 0
    for i, value in enumerate(batch.column(column).cast(pa.binary())):
        text = value.as_py()
        if texts and size + len(text or b"") > most:
            yield first, texts
            texts, size, first = [], 0, i
        texts.append(text)
        size += len(text or b"")
    if texts:
        yield first, texts


def train(docs: DataFrame, words: Vocabulary, text: str = "text") -> Parameters:
    """Train on all texts of ``docs``, each once."""
    model = Parameters.initial(words)
    squares = model.filled(np.full(len(model.flat()), 1e-4))
    size = len(words.frequency)
    groups = int(words.frequency.sum() // (ROUNDS * TOKENS_PER_WORD * size)) + 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS * groups))
    dealt = docs.select((part % ROUNDS).alias("round"), F.floor(part / ROUNDS).cast("int").alias("group"), "doc_id", text)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _portions(batch, 2):
                tokens, ends = _tokens(texts)
                numbers = np.split(words.numbers(tokens)[0].astype(np.int32), ends[:-1])
                own = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array([n.tobytes() for n in numbers], pa.binary())],
                    ["group", "doc_id", "numbers"],
                )

    for turn in range(ROUNDS):
        start, start_squares = model, squares

        def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, group = None, None
            waiting: list[np.ndarray] = []

            def learn() -> None:
                if not waiting:  # the group's last text was learnt already
                    return
                ends = np.cumsum([len(n) for n in waiting])
                numbers = np.concatenate(waiting).astype(np.int64)
                trainer.learn(_contexts(numbers, ends, size), numbers)
                waiting.clear()

            def result() -> pa.RecordBatch:
                learn()
                squares = trainer.squares.flat().astype(float)
                weight = squares - start_squares.flat() + 1e-9
                columns = [np.arange(len(weight)), trainer.model.flat() * weight, squares * weight, weight]
                return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "value", "square", "weight"])

            tokens = 0
            for batch in batches:
                for own, numbers in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    if own != group:
                        if trainer:
                            yield result()
                        trainer, group, tokens = NoiseContrastive(start, start_squares, words, seed=own), own, 0
                    waiting.append(np.frombuffer(numbers.as_buffer(), np.int32))
                    tokens += len(waiting[-1])
                    if tokens >= LEARNT_AT_ONCE:
                        learn()
                        tokens = 0
            if trainer:
                yield result()

        # A group counts towards a parameter as much as its documents had to say on it.
        means = (
            dealt.where(F.col("round") == turn)
            .drop("round")
            .mapInArrow(numbered, "group int, doc_id long, numbers binary")
            .repartitionById(groups, "group")
            .sortWithinPartitions("group", "doc_id", "numbers")
            .select("group", "numbers")
            .mapInArrow(learnt, "i long, value double, square double, weight double")
            .groupBy("i")
            .agg((F.sum("value") / F.sum("weight")).alias("value"), (F.sum("square") / F.sum("weight")).alias("square"))
            .toArrow()
            .sort_by("i")
        )
        if means.num_rows:
            model, squares = (start.filled(means.column(c).to_numpy()) for c in ("value", "square"))
    return model


def _score_frequent(docs: DataFrame, words: Vocabulary, model: Parameters) -> DataFrame:
    """Per document what the model says, and its ``rest`` of words that aren't frequent with their counts."""
    counted, share = np.append(np.log10(words.counts + 1), 0.0), np.append(words.share, 0.0)
    schema = "doc_id long, n_tokens long, n_known long, base double, score double, rest map<string,int>"
    arrow = pa.schema(
        {
            "doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(),
            "score": pa.float64(), "rest": pa.map_(pa.string(), pa.int32()),
        }
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _portions(batch, 1):
                tokens, ends = _tokens(texts)
                number, place = words.numbers(tokens)
                found = log10_probability(model, words, _contexts(number, ends, len(words.frequency)), number)
                starts = np.concatenate([[0], ends[:-1]])
                rest: list[Counter[str]] = [Counter() for _ in texts]
                missing = np.flatnonzero(place < 0)
                for i, text in zip(missing.tolist(), np.searchsorted(ends, missing, side="right").tolist(), strict=True):
                    rest[text][tokens[i].decode()] += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)).cast(pa.int64()),
                        pa.array(ends - starts),
                        pa.array(np.add.reduceat((place >= 0).astype(np.int64), starts)),
                        pa.array(np.add.reduceat(counted[place], starts)),
                        pa.array(np.add.reduceat(found + share[place], starts)),
                        pa.array([list(r.items()) for r in rest], arrow.field("rest").type),
                    ],
                    schema=arrow,
                )

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def frequent_words(counts: DataFrame) -> list[tuple[str, int]]:
    """``END`` and the most frequent words with their counts, most frequent first.

    Words are taken by bands of about equal counts, as many whole bands as make up
    ``FREQUENT_WORDS`` words or fewer, so no more than these reach the driver.
    """
    band = F.floor(F.log2("n") * 16)
    taken, lowest = 0, float("inf")
    for value, words in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):
        taken += words
        if taken > FREQUENT_WORDS:
            break
        lowest = value
    rows = counts.where((band >= lowest) | (F.col("word") == END)).collect()
    return sorted(((r["word"], r["n"]) for r in rows), key=lambda r: (r[0] != END, -r[1], r[0]))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table ``(word, n)``; a row for each class and the frequent words reach the driver."""
    top = frequent_words(counts)
    distinct, once, twice = counts.agg(F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    own = min(len(top), OWN_PER_ROOT * isqrt(distinct))
    classes = isqrt(own) + 1
    totals = counts.groupBy(class_number("word", classes).alias("class")).agg(F.sum("n"), F.count("n")).collect()
    discount = (once + 1) / (once + 2 * twice + 2)
    return Vocabulary(top, own, classes, {c: (tokens, words) for c, tokens, words in totals}, discount)


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its log10 probability, next to that of smoothed word frequencies.

    Learns from the documents where :func:`held_out` is false. Null texts count as
    empty: only the end token is scored. ``base_score`` adds one to each word's
    count; ``n_known`` are the tokens that occur in training documents,
    ``train_tokens`` their number there.
    """
    training = docs.where(~held_out("doc_id"))
    counts = stored(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    words = vocabulary(counts)
    model = train(training, words)

    rows = stored(_score_frequent(docs, words, model).withColumn("row", F.monotonically_increasing_id()))
    n, times = F.col("n"), F.col("times")
    rest = (
        rows.select("row", F.explode("rest").alias("word", "times"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(n.isNotNull(), times).otherwise(0)).alias("known"),
            F.sum(times * F.log10(F.coalesce(n, F.lit(0)) + 1)).alias("rest_base"),
            F.sum(times * words.other_share("word", "n")).alias("rest_score"),
        )
    )
    zero = F.lit(0)
    return rows.drop("rest").join(rest, "row", "left").select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (
            F.col("base") + F.coalesce("rest_base", zero) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
        ).alias("base_score"),
        (F.col("score") + F.coalesce("rest_score", zero)).alias("score"),
    )
