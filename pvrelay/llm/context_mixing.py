"""Probability of texts under a language model that mixes bit predictors online.

A text is coded token by token.  A word seen in training is coded as the binary digits of its
frequency class (how often it occurs, to a power of two) and then as its share of that class; any
other word as class 0 and then letter by letter.  Every binary digit has several predictors, each
of which looks at another hashed context: the words or letters before it.  Their log odds are summed
with weights that belong to the digit's place (the gate), and the weights follow the text as it is
read, so predictors that do well in a text gain influence within it.

What the model knows comes from all training texts.  The exact count of every word is gathered by
shuffles and travels only to the groups of texts that hold the word, so the vocabulary may outgrow
any machine.  The predictors' counts lie in one hashed table of fixed size, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvrelay.config import ship_package, written_copy
from pvrelay.llm.text_bytes import ASCII_LOWER, WHITESPACE, WordHasher, mix, text_chunks, word_spans

GROUP_BYTES = 16 << 20  # text of one group, which looks its words up together
TABLE_BITS = 20
CLASS_BITS = 6  # enough for words that occur up to 2^63 times
ENDING_BITS = 6
N_CONTEXTS = 5
SYMBOLS_AT_ONCE = 1 << 15
SYMBOLS_IN_CACHE = 1 << 11  # their places are computed together, so that they stay in a core's cache
FIRST_WEIGHT, LEARNING_RATE, LARGEST_ODDS = 0.3, 0.03, 10.0
FIRST_BLOCK, LAST_BLOCK = 16, 1024  # symbols read between two updates of the weights
_END = np.uint64(0x5EED)  # stands for the end of a text among hashed words


# ---------------------------------------------------------------- words and their counts


def _tokens(texts: pa.Array) -> Iterator[tuple]:
    """Chunks of texts as ``(first, last, data, starts, ends, owners, words)``.

    Token i of a chunk is ``data[starts[i]:ends[i]]`` of text ``first + owners[i]``; an empty one
    ends each text.  ``words`` are 64-bit hashes.
    """
    hasher = WordHasher()
    for first, last, data, bounds in text_chunks(texts):
        data = ASCII_LOWER[data]
        starts, ends = word_spans(data, WHITESPACE)
        words = hasher(data, starts, ends)
        at = np.searchsorted(starts, bounds[1:])
        starts, ends = np.insert(starts, at, bounds[1:] - 1), np.insert(ends, at, bounds[1:] - 1)
        owners = np.searchsorted(bounds, starts, side="right") - 1
        yield first, last, data, starts, ends, owners, np.insert(words, at, _END)


def _column(table: pa.Table, name: str) -> pa.Array:
    found = table.column(name).combine_chunks()
    return found if isinstance(found, pa.Array) else found.chunk(0)


def _count_words(docs: pa.Table) -> pa.Table:
    """The distinct words of a group of texts, with their number in its training texts."""
    train = np.asarray(_column(docs, "train").to_numpy(zero_copy_only=False), dtype=bool)
    learnt, other = [], []
    for first, _, _, _, _, owners, words in _tokens(_column(docs, "text")):
        taken = train[first + owners]
        learnt.append(words[taken])
        other.append(np.unique(words[~taken]))
    known, counts = np.unique(np.concatenate(learnt), return_counts=True)
    unknown = np.setdiff1d(np.concatenate(other), known)
    words = np.concatenate([known, unknown]).view(np.int64)
    counts = np.concatenate([counts, np.zeros(len(unknown), dtype=np.int64)])
    return pa.table({"part": np.full(len(words), docs["part"][0].as_py(), dtype=np.int32),
                     "word": words, "n": counts.astype(np.int64)})


_CODED = (
    "train boolean, n_bytes long, n_tokens long, n_known long, log_known double, log_smoothed double, "
    "new_words long, codes binary, rare binary"
)


def _code_texts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """One row per text of a group: its tokens as 16-bit codes, its rare words letter by letter.

    A code holds the token's frequency class, whether its count is a power of two (a training text's
    own word would then fall one class lower without it), a hash of the word's last two letters and
    three more bits of the word's own hash.
    """
    ids, train = _column(docs, "id"), _column(docs, "train").to_numpy(zero_copy_only=False).astype(bool)
    known = _column(counts, "word").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, total = known[order], _column(counts, "total").to_numpy()[order]
    rows: dict[str, list] = {name.split()[0]: [] for name in _CODED.split(", ")}
    for first, last, data, starts, ends, owners, words in _tokens(_column(docs, "text")):
        n = last - first
        count = total[np.searchsorted(known, words)]
        fraction, level = np.frexp(count.astype(np.float64))
        power = (fraction == 0.5).astype(np.uint16)
        final = [np.where(starts + k <= ends, data[ends - k], 0).astype(np.uint64) for k in (1, 2)]
        ending = mix(final[0] << np.uint64(8) | final[1]) >> np.uint64(64 - ENDING_BITS)
        rest = ending << np.uint64(3) | words >> np.uint64(61)
        code = (level.astype(np.uint16) << 10) | (power << 9) | rest.astype(np.uint16)
        bounds = np.searchsorted(owners, np.arange(n + 1))
        learnt = train[first:last]
        rare = np.flatnonzero((count == 0) | (learnt[owners] & (count == 1)))
        rare_bounds = np.searchsorted(owners[rare], np.arange(n + 1))
        spelt = [data[s:e].tobytes() + b" " for s, e in zip(starts[rare].tolist(), ends[rare].tolist())]
        rows["train"] += learnt.tolist()
        rows["n_tokens"] += np.diff(bounds).tolist()
        rows["n_known"] += np.bincount(owners, count > 0, n).astype(np.int64).tolist()
        rows["log_known"] += np.bincount(owners, np.log10(np.maximum(count, 1)), n).tolist()
        rows["log_smoothed"] += np.bincount(owners, np.log10(count + 0.1), n).tolist()
        rows["codes"] += [code[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        rows["rare"] += [b"".join(spelt[a:b]) for a, b in zip(rare_bounds[:-1], rare_bounds[1:])]
    rows["n_bytes"] = _column(docs, "n_bytes")
    # Each distinct word counts once, in the first of its groups.
    fresh = int(np.count_nonzero(_column(counts, "first").to_numpy(zero_copy_only=False)))
    rows["new_words"] = [fresh] + [0] * (len(ids) - 1)
    return pa.table({"id": ids, **rows})


# ---------------------------------------------------------------- bit predictors


class Symbols:
    """Symbols of consecutive texts, each with the contexts that its bit predictors look at."""

    def __init__(self, values: np.ndarray, contexts: list[np.ndarray], bits: int, first_number: int) -> None:
        self.values, self.bits = values.astype(np.int64), bits
        self.contexts = np.stack([mix(c * np.uint64(16) + np.uint64(first_number + k)) for k, c in enumerate(contexts)])

    def places(self, part: slice) -> np.ndarray:
        """Table places ``[bit, predictor, symbol]``: hashes of context and of the digits before."""
        values, contexts = self.values[part], self.contexts[:, part]
        found = np.empty((self.bits, len(contexts), len(values)), dtype=np.uint64)
        shifts = np.arange(self.bits, 0, -1)[:, None]
        for a in range(0, len(values), SYMBOLS_IN_CACHE):
            few = slice(a, a + SYMBOLS_IN_CACHE)
            before = ((values[few] | (1 << self.bits)) >> shifts).astype(np.uint64)
            joint = (before * np.uint64(0x9E3779B97F4A7C15))[:, None, :] ^ contexts[None, :, few]
            joint *= np.uint64(0xD6E8FEB86659FD93)
            np.right_shift(joint, np.uint64(64 - TABLE_BITS), out=found[:, :, few])
        return found.view(np.int64)

    def digits(self, part: slice) -> np.ndarray:
        """The symbols' binary digits ``[bit, symbol]``, highest first."""
        return (self.values[part] >> np.arange(self.bits - 1, -1, -1)[:, None]) & 1

    def tally(self) -> np.ndarray:
        """How often a 0 and a 1 came at each place: ``[place, digit]``."""
        counts = np.zeros(2 << TABLE_BITS, dtype=np.int64)
        for a in range(0, len(self.values), 4 * SYMBOLS_AT_ONCE):
            part = slice(a, a + 4 * SYMBOLS_AT_ONCE)
            seen = self.places(part)
            seen <<= 1
            seen |= self.digits(part)[:, None, :]
            counts += np.bincount(seen.ravel(), minlength=len(counts))
        return counts.reshape(-1, 2)

    def log10(self, sizes: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """Log10 probability of each text of ``sizes`` symbols under the table's log ``odds``."""
        bounds = np.append(0, np.cumsum(sizes))
        cuts = [0]
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - cuts[-1] > SYMBOLS_AT_ONCE and low > cuts[-1]:
                cuts.append(low)
            while high - cuts[-1] > SYMBOLS_AT_ONCE:
                cuts.append(cuts[-1] + SYMBOLS_AT_ONCE)
        scores, mixer, text = np.zeros(len(sizes)), None, 0
        for a, b in zip(cuts, [*cuts[1:], len(self.values)]):
            found = odds[self.places(slice(a, b))].transpose(2, 0, 1)
            truth = self.digits(slice(a, b)).astype(np.float32).T
            while text < len(sizes) and bounds[text] < b:
                low, high = max(bounds[text], a), min(bounds[text + 1], b)
                if low == bounds[text]:
                    mixer = Mixer(self.bits)
                scores[text] += mixer.read(found[low - a : high - a], truth[low - a : high - a])
                if bounds[text + 1] > b:
                    break
                text += 1
        return scores


class Mixer:
    """Weights of the predictors for one text: equal at first, then learnt from what was read.

    Each digit of a symbol has its own weights.  After every block of symbols they move along the
    gradient of the block's coding cost.
    """

    def __init__(self, bits: int) -> None:
        self.weights = np.full((bits, N_CONTEXTS), FIRST_WEIGHT, dtype=np.float32)
        self.block = FIRST_BLOCK

    def read(self, odds: np.ndarray, digits: np.ndarray) -> float:
        """Log10 probability of the next symbols: log ``odds[symbol, bit, predictor]``, ``digits[symbol, bit]``."""
        odds, digits, total, start = odds.transpose(1, 2, 0), digits.T, 0.0, 0
        while start < digits.shape[1]:
            block, truth = odds[:, :, start : start + self.block], digits[:, start : start + self.block]
            mixed = (self.weights[:, None, :] @ block)[:, 0]
            np.clip(mixed, -LARGEST_ODDS, LARGEST_ODDS, out=mixed)
            chance = 1 / (1 + np.exp(-mixed))
            total += float(np.log(np.abs(1 - truth - chance), dtype=np.float64).sum())
            slope = (block @ (truth - chance)[:, :, None])[:, :, 0]
            self.weights += (LEARNING_RATE / np.sqrt(truth.shape[1])) * slope
            start += self.block
            self.block = min(2 * self.block, LAST_BLOCK)
        return total / np.log(10)


def _earlier(values: np.ndarray, back: int, place: np.ndarray) -> np.ndarray:
    """The value ``back`` places before each; 0 where the text (or word) starts later."""
    moved = np.zeros_like(values)
    moved[back:] = values[:-back]
    return np.where(place >= back, moved, np.uint64(0))


def _places_within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several consecutive stretches."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def cells(codes: np.ndarray) -> np.ndarray:
    """Frequency class and ending of coded tokens, as one number; unseen words have no ending."""
    both = codes >> 10 << ENDING_BITS | codes >> 3 & (1 << ENDING_BITS) - 1
    return np.where(codes >> 10, both, 0).astype(np.uint64)


def frequent_words(codes: np.ndarray, sizes: np.ndarray, level: int, back: int) -> np.ndarray:
    """The last word but ``back - 1`` before each token whose class is at least ``level``; 0 if none.

    Such words tell the language of what follows.
    """
    place, here = _places_within(sizes), np.arange(len(codes))
    frequent = np.append(np.flatnonzero(codes >> 10 >= level), 0)
    passed = np.searchsorted(frequent[:-1], here)
    at = frequent[np.maximum(passed - back, 0)]
    return np.where((passed >= back) & (at >= here - place), codes[at].astype(np.uint64) + np.uint64(1), np.uint64(0))


def token_symbols(codes: np.ndarray, sizes: np.ndarray, n_train: int) -> Symbols:
    """The frequency classes and endings of texts' tokens, in the context of the words before."""
    place, cell = _places_within(sizes), cells(codes)
    sign, second = (frequent_words(codes, sizes, frequent_level(n_train), back) for back in (1, 2))
    last = _earlier(codes.astype(np.uint64) + np.uint64(1), 1, place)
    ending = _earlier(cell & np.uint64((1 << ENDING_BITS) - 1), 1, place)
    contexts = [np.minimum(place, 1).astype(np.uint64), last, sign, sign << np.uint64(16) | second,
                sign << np.uint64(16) | ending]
    return Symbols(cell, contexts, max(1, n_train.bit_length().bit_length()) + ENDING_BITS, 0)


def frequent_level(n_train: int) -> int:
    """The lowest class whose words each make about 1 in 200 tokens."""
    return max(1, n_train.bit_length() - 7)


def letter_symbols(spelt: list[bytes], signs: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """The letters of each text's rare words, in the context of their word, and their number.

    ``signs`` holds, for each rare word, the frequent word before it.
    """
    letters = np.frombuffer(b"".join(spelt), dtype=np.uint8).astype(np.uint64)
    lengths = np.diff(np.flatnonzero(letters == 32) + 1, prepend=0)
    place, sign = _places_within(lengths), np.repeat(signs, lengths)
    joined, contexts = np.zeros_like(letters), []
    for back in (1, 2, 3, 4):
        joined = joined << np.uint64(8) | _earlier(letters, back, place)
        contexts.append(joined)
    contexts[0] = contexts[0] << np.uint64(4) | np.minimum(place, 12).astype(np.uint64)
    contexts.append(contexts[1] << np.uint64(17) | sign)
    return Symbols(letters, contexts, 8, 8), np.array(list(map(len, spelt)), dtype=np.int64)


# ---------------------------------------------------------------- the whole model


def _read_codes(codes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all texts in a row without their power mark, the marks, and the texts' sizes."""
    held = codes.to_pylist()
    values = np.frombuffer(b"".join(held), dtype=np.uint16)
    sizes = np.array([len(h) // 2 for h in held], dtype=np.int64)
    return values & 0xFDFF, values >> 9 & 1, sizes


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            yield batch.slice(at, 512)


def _learn(coded: DataFrame, n_train: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds at every table place, and the training tokens of each class and ending.

    A training text is read as it would look without its own copy of each word, so words that
    occur once teach what unseen words are like.  At most the fixed number of places is collected.
    """

    def tally(batches):
        table = np.zeros((1 << TABLE_BITS, 2), dtype=np.int64)
        known = np.zeros((1 << CLASS_BITS + ENDING_BITS, 2), dtype=np.int64)
        for batch in _parts(batches):
            codes, power, sizes = _read_codes(batch.column(0))
            known[:, 0] += np.bincount(cells(codes).astype(np.int64), minlength=len(known))
            codes -= power << 10
            table += token_symbols(codes, sizes, n_train).tally()
            signs = frequent_words(codes, sizes, frequent_level(n_train), 1)[codes >> 10 == 0]
            table += letter_symbols(batch.column(1).to_pylist(), signs)[0].tally()
        table = np.concatenate([table, known])
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_pydict({"place": used, "zeros": table[used, 0], "ones": table[used, 1]})

    tallied = coded.filter("train").select("codes", "rare").mapInArrow(tally, "place long, zeros long, ones long")
    sums = tallied.groupBy("place").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    table = np.zeros(((1 << TABLE_BITS) + (1 << CLASS_BITS + ENDING_BITS), 2))
    table[sums["place"].to_numpy()] = np.stack([sums["zeros"].to_numpy(), sums["ones"].to_numpy()], axis=1)
    odds = np.log(table[: 1 << TABLE_BITS, 1] + 0.4) - np.log(table[: 1 << TABLE_BITS, 0] + 0.4)
    return np.clip(odds, -LARGEST_ODDS, LARGEST_ODDS).astype(np.float32), table[1 << TABLE_BITS :, 0]


def score_texts(df: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    The rows where ``train`` holds teach the model; every row is scored.  Tokens are the words
    between ASCII white space, with A-Z in lower case, then one end; ``n_known`` of them occur in
    training texts, which have ``train_tokens`` in all.  ``score`` is the mixed model's log10
    probability of the text and ``bits_per_byte`` its coding cost per byte (null for an empty text);
    ``base_score`` is that of a unigram model with 0.1 added to each count.  A null or empty text is
    just its end; a null ``train`` means no.  Rows are scored one by one, whatever ids repeat or are
    null; other columns are ignored.  An empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    docs = df.select(
        F.col(id_col).alias("id"), text.alias("text"), F.coalesce(train, F.lit(False)).alias("train"),
        F.length(text).cast("long").alias("n_bytes"),
    )
    held = docs.agg(F.sum(F.col("n_bytes") + 64)).first()[0] or 0
    parts = 1 + held // GROUP_BYTES
    # The same grouping serves both steps below, so texts are shuffled once.
    grouped = docs.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))
    words = grouped.groupBy("part").applyInArrow(_count_words, "part int, word long, n long")
    same_word = Window.partitionBy("word")
    counts = words.select(
        "part", "word", F.sum("n").over(same_word).alias("total"),
        (F.min("part").over(same_word) == F.col("part")).alias("first"),
    ).withColumn("first", F.col("first") & (F.col("total") > 0))
    id_type = docs.schema["id"].dataType.simpleString()
    coded = written_copy(
        grouped.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(_code_texts, f"id {id_type}, {_CODED}"),
        "context_mixing",
    )
    seen = coded.agg(F.sum(F.when(F.col("train"), F.col("n_tokens"))), F.sum("new_words")).first()
    n_train, n_words = seen[0] or 0, seen[1] or 0
    model = df.sparkSession.sparkContext.broadcast(_learn(coded, n_train))

    def score(batches):
        odds, known = model.value
        held = np.log10(np.maximum(known, 1))
        for batch in _parts(batches):
            codes, _, sizes = _read_codes(batch.column("codes"))
            found = token_symbols(codes, sizes, n_train).log10(sizes, odds)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            found -= np.bincount(owners, held[cells(codes)] * (codes >> 10 > 0), len(sizes))
            # Rare words of training texts are known, so they are not spelt out.
            taught, rare = batch.column("train").to_pylist(), batch.column("rare").to_pylist()
            signs = frequent_words(codes, sizes, frequent_level(n_train), 1)[codes >> 10 == 0]
            letters, lengths = letter_symbols([b"" if t else r for t, r in zip(taught, rare)], signs)
            found += letters.log10(lengths, odds)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found)], names=["row", "found"])

    kept = F.struct("id", "n_bytes", "n_tokens", "n_known", "log_known", "log_smoothed").alias("row")
    given = coded.select(kept, "train", "codes", "rare")
    row_type = given.schema["row"].dataType.simpleString()
    scored = given.mapInArrow(score, f"row {row_type}, found double").select("row.*", "found")
    total = F.col("found") + F.col("log_known")
    smoothing = float(np.log10(n_train + 0.1 * (n_words + 1)))
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_smoothed") - F.col("n_tokens") * F.lit(smoothing)).alias("base_score"),
        total.alias("score"),
        F.when(F.col("n_bytes") > 0, -total * F.lit(float(np.log2(10))) / F.col("n_bytes")).alias("bits_per_byte"),
    )
