"""Toxicity by a string-kernel support vector machine over the words of a text.

The kernel compares words by the four-letter subsequences they share, gaps allowed at a discount,
so an insult with letters inserted, dropped or replaced by look-alikes stays close to the plain
one.  The machine is trained on the kernel's values against a few landmark words (the Nyström
approximation).  A decision that is linear in those values is also linear in the subsequences, so
the trained model folds into one table of subsequence weights, and scoring a corpus is a sum of
table lookups per word.  A text is as toxic as its worst words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python
from pvrelay.llm.text_bytes import WHITESPACE, WordHasher, text_chunks, word_spans
from pvrelay.llm.training_texts import text_hash, training_texts

TABLE_BITS = 18
DECAY = 0.6
LONGEST_SPAN = 5
# Training words whose kernel values are held in double precision at once.
ROWS_AT_ONCE = 4000
# Words and landmarks whose shared subsequences are compared at once; most memory of training goes there.
WORDS_AT_ONCE = 250
LANDMARKS_AT_ONCE = 200
# Offsets of the second to fourth letter from the first.
_SHAPES = [s for s in combinations(range(1, LONGEST_SPAN + 1), 3)]


def _letter_classes() -> np.ndarray:
    """Small numbers for bytes: 0 white space, 1-26 letters and digits or signs used as letters."""
    classes = np.full(256, 28, dtype=np.uint32)
    classes[48:58] = 27
    for i in range(26):
        classes[[65 + i, 97 + i]] = i + 1
    for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
        classes[ord(sign)] = ord(letter) - 96
    classes[128:] = 29 + np.arange(128) % 32
    classes[WHITESPACE] = 0
    return classes


_CLASSES = _letter_classes()


def _subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """First position, table index and weight of every subsequence inside one word.

    The blanks around a word count as its first and last letter.  ``data`` ends with a blank and
    is read as if one stood before it.
    """
    letters = np.concatenate([np.zeros(1, np.uint32), _CLASSES[data]])
    n = len(letters)
    blanks = np.flatnonzero(letters == 0)
    room = np.repeat(blanks[1:], np.diff(blanks)) - np.arange(n - 1)  # letters up to the next blank
    for shape in _SHAPES:
        at = np.flatnonzero(room >= shape[2])
        code = letters[at]
        for offset in shape:
            code = code * np.uint32(61) + letters[at + offset]
        index = (code * np.uint32(2_654_435_761)) >> np.uint32(32 - TABLE_BITS)
        yield at, index, DECAY ** (shape[2] - 3)


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of the subsequence vector of words with so many letters, if none repeats."""
    total = np.zeros(len(sizes))
    for shape in _SHAPES:
        total += DECAY ** (2 * (shape[2] - 3)) * np.maximum(sizes + 2 - shape[2], 0)
    return np.sqrt(np.maximum(total, 1.0))


def word_scores(data: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and kernel decision value of every word in a buffer that ends with a blank."""
    gain = np.zeros(len(data) + 1, dtype=np.float32)
    for at, index, weight in _subsequences(data):
        gain[at] += weights[index] * np.float32(weight)
    blanks = np.flatnonzero(np.concatenate([[True], WHITESPACE[data]]))
    sizes = np.diff(blanks) - 1
    sums = np.add.reduceat(gain, blanks)[:-1]
    words = sizes > 0
    return blanks[:-1][words], sums[words] / _norms(sizes[words])


@dataclass(frozen=True)
class ToxicityModel:
    """Subsequence weights, and the logistic curve from a text's worst words to a score."""

    weights: np.ndarray
    slope: float
    middle: float


def text_evidence(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The decision value of each text's worst word; -10 for a text without words.

    Every distinct word of a chunk of texts is scored once.
    """
    out = np.full(len(texts), -10.0)
    hasher = WordHasher()
    for first, last, data, bounds in text_chunks(texts):
        starts, ends = word_spans(data, WHITESPACE)
        if len(starts) == 0:
            continue
        _, pick, back = np.unique(hasher(data, starts, ends), return_index=True, return_inverse=True)
        sizes = ends[pick] - starts[pick] + 1  # with the blank after the word
        before = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) + np.repeat(starts[pick] - before, sizes)
        scores = word_scores(data[place], weights)[1][back]
        cuts = np.searchsorted(starts, bounds)
        filled = np.flatnonzero(np.diff(cuts))
        out[first + filled] = np.maximum.reduceat(scores, cuts[filled])
    return out


def _never_toxic() -> ToxicityModel:
    """What is learnt when nothing tells the labels apart: every text scores near 0."""
    return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 1.0, 10.0)


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised subsequence kernel between words and landmarks."""

    def vectors(some):
        data = np.frombuffer(" ".join([*some, ""]).encode(), dtype=np.uint8)
        blanks = np.flatnonzero(np.concatenate([[True], WHITESPACE[data]]))
        norms = _norms(np.diff(blanks) - 1)
        for at, index, weight in _subsequences(data):
            owner = np.searchsorted(blanks, at, side="right") - 1
            yield owner, index, weight / norms[owner]

    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    parts = list(vectors(landmarks))
    used = np.unique(np.concatenate([index for _, index, _ in parts]))
    for left in range(0, len(landmarks), LANDMARKS_AT_ONCE):
        columns = out[:, left : left + LANDMARKS_AT_ONCE]
        table = np.zeros((len(used), columns.shape[1]), dtype=np.float32)
        for owner, index, value in parts:
            mine = (owner >= left) & (owner < left + columns.shape[1])
            np.add.at(table, (np.searchsorted(used, index[mine]), owner[mine] - left), value[mine])
        for begin in range(0, len(words), WORDS_AT_ONCE):
            for owner, index, value in vectors(words[begin : begin + WORDS_AT_ONCE]):
                row = np.minimum(np.searchsorted(used, index), len(used) - 1)
                hit = used[row] == index
                owner, row, value = owner[hit], row[hit], value[hit].astype(np.float32)
                first = np.flatnonzero(np.diff(owner, prepend=-1))  # owners come in order
                if len(first):
                    columns[begin + owner[first]] += np.add.reduceat(table[row] * value[:, None], first)
    return out


def _support_vector_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Linear weights of least squared hinge loss, classes weighted equally, by Newton steps."""
    w = np.zeros(x.shape[1])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    for _ in range(15):
        curvature, pull = penalty * np.eye(len(w)), -penalty * w
        for at in range(0, len(x), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            part = x[rows].astype(np.float64)
            slack = 1 - y[rows] * (part @ w)
            on = slack > 0
            part = part[on]
            weighted = part * share[rows][on, None]
            curvature += weighted.T @ part
            pull += weighted.T @ (y[rows] * slack)[on]
        step = np.linalg.solve(curvature, pull)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[str], toxic: np.ndarray, landmarks: int = 600, rounds: int = 3) -> ToxicityModel:
    """Fit the model to labelled texts.

    A label covers a whole text, not its words.  Words that occur in more toxic texts than chance
    explains, and in hardly any other, are insults; later rounds add the words that the machine
    itself finds in toxic texts, such as rarer spellings.  Copies of one text repeat its words
    beside the same neighbours, so a word counts once for each word it follows.  Words of other
    texts are never insults.
    """
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for text, flag in zip(texts, toxic, strict=True):
        counts[flag].update(set(text.lower().split()))
    if not counts[0] or not counts[1]:
        return _never_toxic()
    clean = [w for w, _ in sorted(counts[0].items(), key=lambda x: (-x[1], x[0]))]
    spread = clean[:: max(1, len(clean) // 12_000)]
    harmless = list(dict.fromkeys(spread + clean[:2000]))
    hard: list[str] = []
    # So many toxic texts, and almost no others, have a word by chance less than once.
    share = min(0.9, toxic.mean())
    by_chance = np.log(len(counts[0]) + len(counts[1])) / -np.log(share)
    only = sorted(
        (w for w, n in counts[1].items() if 20 * counts[0][w] <= n), key=lambda w: (-counts[1][w], w)
    )
    suspects = {w for w in only if counts[1][w] >= by_chance}
    follows = {
        pair
        for text, flag in zip(texts, toxic, strict=True)
        if flag
        for pair in pairwise(["", *text.lower().split()])
        if pair[1] in suspects
    }
    contexts = Counter(word for _, word in follows)
    certain = [w for w in only if min(counts[1][w], contexts[w]) >= by_chance][:2000] or only[:20]
    insults = certain
    column = pa.array(texts, pa.string())
    model = None
    for _ in range(rounds):
        if not insults:
            break
        third = landmarks // 3
        marks = insults[:third] + hard[:: max(1, len(hard) // third)][:third]
        marks += spread[:: max(1, len(spread) // (landmarks - len(marks)))]
        marks = list(dict.fromkeys(marks))
        values, axes = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
        big = values > 1e-4 * values.max()
        root = axes[:, big] / np.sqrt(values[big])
        rows = insults + harmless
        y = np.where(np.arange(len(rows)) < len(insults), 1.0, -1.0)
        x = np.empty((len(rows), root.shape[1]), dtype=np.float32)
        for at in range(0, len(rows), ROWS_AT_ONCE):
            x[at : at + ROWS_AT_ONCE] = _kernel(rows[at : at + ROWS_AT_ONCE], marks) @ root
        w = _support_vector_weights(x, y)
        # Fold: the weight of a subsequence is its share in every landmark times that one's weight.
        alpha = root @ w
        weights = np.zeros(1 << TABLE_BITS, dtype=np.float64)
        data = np.frombuffer(" ".join([*marks, ""]).encode(), dtype=np.uint8)
        blanks = np.flatnonzero(np.concatenate([[True], WHITESPACE[data]]))
        share = alpha / _norms(np.diff(blanks) - 1)
        for at, index, weight in _subsequences(data):
            np.add.at(weights, index, weight * share[np.searchsorted(blanks, at, side="right") - 1])
        weights = weights.astype(np.float32)
        evidence = text_evidence(column, weights)
        model = ToxicityModel(weights, *_curve(evidence, toxic))
        worst: Counter = Counter()
        for text, flag, _ in zip(texts, toxic, evidence, strict=True):
            if flag:
                data = np.frombuffer((text + " ").encode(), dtype=np.uint8)
                starts, scores = word_scores(data, weights)
                for k in np.flatnonzero(scores > model.middle):
                    worst[bytes(data[starts[k] :][:200]).decode("utf-8", "ignore").split()[0].lower()] += 1
        found = sorted(worst, key=lambda w: (-worst[w], w))
        found = [w for w in found if 20 * counts[0][w] <= counts[1][w]]
        insults = list(dict.fromkeys(certain + found))[:3000]
        # Harmless words that the machine finds bad are the ones to learn from.
        scores = np.concatenate([
            word_scores(np.frombuffer(" ".join([*clean[at : at + ROWS_AT_ONCE], ""]).encode(), np.uint8), weights)[1]
            for at in range(0, len(clean), ROWS_AT_ONCE)
        ])
        hard = [clean[k] for k in np.argsort(-scores)[:4000]]
        harmless = list(dict.fromkeys(hard + harmless))
    return model or _never_toxic()


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve whose middle parts the classes with fewest errors."""
    order = np.argsort(evidence)
    flags = toxic[order]
    # Errors with the cut before each position: toxic below it and clean from it on.
    wrong = np.concatenate([[0], np.cumsum(flags)]) + (1 - flags).sum() - np.concatenate([[0], np.cumsum(1 - flags)])
    best = np.flatnonzero(wrong == wrong.min())
    values = np.concatenate([[evidence.min() - 1], evidence[order], [evidence.max() + 1]])
    low, high = values[best[len(best) // 2]], values[best[len(best) // 2] + 1]
    return 12.0, float((low + high) / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_label: int = 2500,
    longest_text: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``rows_per_label`` distinct texts of each label, those with the smallest hash.

    ``labels`` tells by ``id_col`` which of ``docs`` are toxic (1) or not (0).  Only texts of up to
    ``longest_text`` characters are learnt from.  Rows without id, text or label are left out.  If
    one label is missing, every text will score near 0.  One task trains on the sample, so that
    neither texts nor training take up the driver.
    """
    ship_package(docs.sparkSession)
    short = docs.filter(F.length(text_col) <= longest_text)
    flags = labels.select(id_col, F.col(label_col).cast("int").alias("label")).filter("label IN (0, 1)")
    labelled = short.select(id_col, text_hash(text_col).alias("hash")).join(flags, id_col)

    def fit(batches):
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            toxic += batch.column(1).to_pylist()
        model = train(texts, np.array(toxic, dtype=np.int64))
        yield pa.RecordBatch.from_pydict(
            {"weights": [model.weights.tobytes()], "slope": [model.slope], "middle": [model.middle]}
        )

    sample = training_texts(short, labelled, rows_per_label, text_col).coalesce(1)
    sample = sample.sortWithinPartitions("label", "hash").select("text", "label")
    found = sample.mapInArrow(fit, "weights binary, slope double, middle double").first()
    if found is None:  # Spark may skip the task if it knows that there are no rows
        return _never_toxic()
    return ToxicityModel(np.frombuffer(found.weights, dtype=np.float32), found.slope, found.middle)


def score_toxicity(
    df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id, score, predicted``: a score from 0 to 1, and 1 where it is at least 0.5.

    Every word of every text counts.  A null, empty or blank text scores near 0.  Ids may repeat
    or be null; other columns are ignored.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    given = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = given.schema["id"].dataType.simpleString()

    def score(batches):
        m = shared.value
        for batch in batches:
            evidence = text_evidence(batch.column(1), m.weights)
            scores = 1 / (1 + np.exp(np.clip(-m.slope * (evidence - m.middle), -500, 500)))
            yield pa.RecordBatch.from_pydict(
                {"id": batch.column(0), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
            )

    schema = f"id {id_type}, score double, predicted int"
    return spread_for_python(given).mapInArrow(score, schema).withColumnRenamed("id", id_col)
