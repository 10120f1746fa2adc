"""Score texts with a hashed maximum-entropy language model.

A token's probability is that of its class after the two tokens before it,
times its share within the class. A word's class comes from its last letters,
so unknown words have one too; the end of a text is a class of its own. The
class model is a softmax over hashed features of the context: the class before,
the pair of classes before (n-grams), and the class two before alone (a skip).
As contexts are pairs of classes, the corpus reduces to a table of counts per
context and class, whose size has a fixed bound; every training token enters
it. Each update adds up the gradients of the table's partitions.

The word before is a feature too, with a weight for every class that may follow.
These weights grow with the vocabulary and stay distributed: what follows a word
is one row of at most as many counts as there are classes, and each row is fitted
where it lies, on top of the class model's chances after a word of that class.

Within a class, a word seen c times has (c + 1) / (tokens + words + 1) of the
class, and all unseen words together have what is left, like the unigram base
score. Counts and weights of words cover all training texts and are joined to
the texts: those of the most frequent words, bounded in number, are sent to every
task, and the other words meet theirs in a shuffle, where none is frequent enough
to be a hot key.

Words are the runs between ``[\\x20\\x09-\\x0D]`` with A-Z lower-cased, and every
text has one end token; a missing text has only that. Rows that repeat count
and are scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.heads import most_frequent
from tunelake.llm.wordhash import Words, mix, text_blocks
from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

#: Word classes; the end of a text is one more, and the start of a text is a symbol only of contexts.
WORD_CLASSES = 61
END, START = WORD_CLASSES, WORD_CLASSES + 1
CLASSES, SYMBOLS = WORD_CLASSES + 1, WORD_CLASSES + 2
#: Buckets of hashed features, updates, and the weight that keeps rare features small.
BUCKETS, UPDATES, RIDGE = 1 << 13, 30, 0.5
#: A word's own weights need this many occurrences; they are kept in steps of 1/16, from -7.9 to 7.9.
MIN_SEEN, STEPS = 8, 16
#: Most frequent words that every task gets.
MAX_HEAD = 1 << 17
#: Words counted together in a task.
COUNTED_AT_ONCE = 1 << 21
#: Tokens whose chances of all classes are held at once.
SCORED_AT_ONCE = 1 << 16

_END_HASH = np.uint64(0x1D8E4E27C47D124F)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


class _Tokens:
    """Tokens of a block of texts: hashes, classes, contexts and the text of each."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts)
        ends = words.bounds[1:]
        classes = (mix((words.tail & np.uint32(0xFFFF)).astype(np.uint64)) % np.uint64(WORD_CLASSES)).astype(np.int64)
        self.hashes = np.insert(words.hashes, ends, _END_HASH)
        self.classes = np.insert(classes, ends, END)
        self.text = np.insert(words.text, ends, np.arange(len(texts)))
        self.counts = np.diff(words.bounds) + 1
        first = np.cumsum(self.counts) - self.counts
        before = np.concatenate(([START], self.classes[:-1]))
        before[first] = START
        earlier = np.concatenate(([START], before[:-1]))
        earlier[first] = START
        self.contexts = earlier * SYMBOLS + before
        #: Index of each token's next one; an end token has none and points at itself.
        self.next = np.arange(len(self.classes)) + (self.classes != END)


def _features(contexts: np.ndarray) -> np.ndarray:
    """Buckets of the features of each context (n x 3)."""
    earlier, before = contexts // SYMBOLS, contexts % SYMBOLS
    names = np.stack([before, (1 << 20) + contexts, (2 << 20) + earlier], axis=1).astype(np.uint64)
    return (mix(names) % np.uint64(BUCKETS)).astype(np.int64)


def class_log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of every class after each context."""
    logits = weights[_features(contexts)].sum(axis=1)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def count_corpus(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each class follows a word, and each (context, class) cell.

    ``kind`` is the word's class times CLASSES plus the class that follows, and
    -1 for cells. An end token is followed by its own class.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(SYMBOLS * SYMBOLS * CLASSES, dtype=np.int64)
        hashes, kinds, size = [], [], 0

        def words() -> pd.DataFrame:
            rows = pd.DataFrame({"kind": np.concatenate(kinds), "key": np.concatenate(hashes).view(np.int64)})
            # A word has one class, so the word and what follows it tell rows apart.
            mixed = mix(rows["key"].to_numpy().view(np.uint64) ^ (rows["kind"].to_numpy() % CLASSES).astype(np.uint64))
            _, at, n = np.unique(mixed, return_index=True, return_counts=True)
            return rows.iloc[at].assign(n=n)

        for batch in batches:
            for _, block in text_blocks(batch["text"]):
                tokens = _Tokens(block)
                cells += np.bincount(tokens.contexts * CLASSES + tokens.classes, minlength=len(cells))
                hashes.append(tokens.hashes)
                kinds.append((tokens.classes * CLASSES + tokens.classes[tokens.next]).astype(np.int32))
                size += len(tokens.hashes)
                if size >= COUNTED_AT_ONCE:
                    yield words()
                    hashes, kinds, size = [], [], 0
        if hashes:
            yield words()
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"kind": -1, "key": used, "n": cells[used]})

    return texts.select("text").mapInPandas(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def word_weights(followed: np.ndarray, expected: np.ndarray, updates: int = UPDATES) -> np.ndarray:
    """Weights (word x class, in whole steps) of the word before, from how often each class followed it.

    ``expected`` holds the class model's chances after a word of the same class.
    Updates are gradients scaled like those of the class model.
    """
    weights = np.zeros(followed.shape)
    total = followed.sum(axis=1, keepdims=True)
    for _ in range(updates):
        chances = expected * np.exp(weights)
        chances *= total / chances.sum(axis=1, keepdims=True)
        step = (followed - chances - RIDGE * weights) / (np.minimum(followed, chances) + RIDGE)
        weights += np.clip(step, -0.5, 0.5)
    return np.clip(np.rint(weights * STEPS), -127, 127).astype(np.int8)


def count_words(counts: DataFrame, after: np.ndarray) -> DataFrame:
    """(key, kind, n, weights): each word's class, count, and weights as bytes if it occurs often enough.

    ``after`` holds the chances of every class after a word of each class.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            often = np.flatnonzero((batch["n"] >= MIN_SEEN) & (batch["kind"] != END))
            weights = np.full(len(batch), None, dtype=object)
            if len(often):
                rows = batch["follows"].to_numpy()[often]
                row = np.repeat(np.arange(len(often)), [len(r) for r in rows])
                followed = np.zeros((len(often), CLASSES))
                followed[row, np.concatenate(rows)] = np.concatenate(batch["times"].to_numpy()[often])
                fitted = word_weights(followed, after[batch["kind"].to_numpy()[often]])
                weights[often] = [w.tobytes() for w in fitted]
            yield batch[["key", "kind", "n"]].assign(weights=weights)

    # One pass over the pairs keeps both lists in the same order.
    pairs = F.collect_list(F.struct((F.col("kind") % CLASSES).alias("follows"), "n"))
    words = counts.where("kind >= 0").groupBy("key").agg(
        F.floor(F.min("kind") / CLASSES).cast("int").alias("kind"), F.sum("n").alias("n"), pairs.alias("pairs")
    )
    return words.select("key", "kind", "n", F.col("pairs.follows").alias("follows"), F.col("pairs.n").alias("times")).mapInPandas(
        fit, "key long, kind int, n long, weights binary"
    )


def class_chances(chances: np.ndarray, contexts: np.ndarray, classes: np.ndarray, weights: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's class, given its context and the weights of the word before.

    ``chances`` (context x class) comes from the class model; ``row`` is the row
    of ``weights`` that belongs to the word before.
    """
    factor = np.exp(np.arange(-128, 128) / STEPS).astype(np.float32)
    out = np.empty(len(contexts))
    for a in range(0, len(contexts), SCORED_AT_ONCE):
        part = slice(a, a + SCORED_AT_ONCE)
        shares = chances[contexts[part]]
        shares *= factor[weights[row[part]].astype(np.int16) + 128]
        out[part] = np.log10(shares[np.arange(len(shares)), classes[part]] / shares.sum(axis=1))
    return out


def train_classes(cells: DataFrame, updates: int = UPDATES, tasks: int = 4) -> np.ndarray:
    """Weights (bucket x class) of the class model, from counts (key, n) of (context, class) cells.

    Each task returns the observed and expected counts of its contexts'
    features; their difference is the gradient, which is scaled by the expected
    counts. What the driver adds up has a fixed size.
    """
    spark = cells.sparkSession
    cells = cells.repartition(tasks, F.floor(F.col("key") / CLASSES)).select("key", "n").checkpoint(eager=True)
    weights = np.zeros((BUCKETS, CLASSES))
    for _ in range(updates):
        shared = spark.sparkContext.broadcast(weights)

        def gradient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [batch for batch in batches if len(batch)]
            if not parts:
                return
            rows = pd.concat(parts, ignore_index=True)
            contexts, row = np.unique(rows["key"].to_numpy() // CLASSES, return_inverse=True)
            observed = np.zeros((len(contexts), CLASSES))
            observed[row, rows["key"].to_numpy() % CLASSES] = rows["n"]
            expected = observed.sum(axis=1, keepdims=True) * np.exp(class_log_probabilities(shared.value, contexts))
            sums = np.zeros((2, BUCKETS, CLASSES))
            for buckets in _features(contexts).T:
                np.add.at(sums[0], buckets, observed)
                np.add.at(sums[1], buckets, expected)
            used = np.flatnonzero(sums[1].any(axis=1))
            yield pd.DataFrame({"bucket": used, "sums": [sums[:, b].astype("<f8").tobytes() for b in used]})

        total = np.zeros((BUCKETS, 2, CLASSES))
        for r in cells.mapInPandas(gradient, "bucket int, sums binary").collect():
            total[r.bucket] += np.frombuffer(r.sums, dtype="<f8").reshape(2, CLASSES)
        observed, expected = total[:, 0], total[:, 1]
        step = (observed - expected - RIDGE * weights) / (3 * (np.minimum(observed, expected) + RIDGE))
        weights = weights + np.clip(step, -0.5, 0.5)
        shared.unpersist()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one row per row of ``docs``; the scores are log10 probabilities of
    the whole text, by single words and by the model.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    counts = count_corpus(docs.where("not held_out")).checkpoint(eager=True)
    cells = counts.where("kind = -1")
    chances = np.exp(class_log_probabilities(train_classes(cells), np.arange(SYMBOLS * SYMBOLS)))
    # Chances after a word of each class, whatever came before it.
    context = F.floor(F.col("key") / CLASSES)
    seen = np.full(SYMBOLS * SYMBOLS, 1e-9)
    for r in cells.groupBy(context.alias("context")).agg(F.sum("n").alias("n")).collect():
        seen[r.context] += r.n
    after = (chances * seen[:, None]).reshape(SYMBOLS, SYMBOLS, CLASSES).sum(axis=0)
    after /= after.sum(axis=1, keepdims=True)
    chances = chances.astype(np.float32)

    words = count_words(counts, after).checkpoint(eager=True)
    in_class = np.zeros((2, CLASSES))
    for r in words.groupBy("kind").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():
        in_class[:, r.kind] = r.tokens, r.words
    train_tokens, distinct = (int(x) for x in in_class.sum(axis=1))
    class_size = np.log10(in_class.sum(axis=0) + 1)
    known = most_frequent(words, MAX_HEAD).select("key", "n", "weights").toPandas()
    keys = known["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    # The last row, without weights and gain, is for words that are not among these.
    plain = bytes(CLASSES)
    weights = np.frombuffer(b"".join([bytes(known["weights"][i] or plain) for i in order] + [plain]), dtype=np.int8).reshape(-1, CLASSES)
    gains = np.append(np.log10(known["n"].to_numpy(dtype=float)[order] + 1), 0.0)
    model = docs.sparkSession.sparkContext.broadcast((chances, keys[order], gains, weights))

    @F.pandas_udf("n_tokens long, n_head long, head_gain double, classes double, rest array<long>, then array<int>")
    def score(texts: pd.Series) -> pd.DataFrame:
        chances, keys, gains, weights = model.value
        out = []
        for _, block in text_blocks(texts):
            tokens, n = _Tokens(block), len(block)
            row = np.full(len(tokens.hashes), len(keys))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, tokens.hashes), len(keys) - 1)
                row = np.where(keys[at] == tokens.hashes, at, len(keys))
            found = row < len(keys)
            before = np.full(len(row), len(keys))
            inner = tokens.next != np.arange(len(row))
            before[tokens.next[inner]] = row[inner]
            fit = class_chances(chances, tokens.contexts, tokens.classes, weights, before) - class_size[tokens.classes]
            rest = tokens.hashes[~found].view(np.int64)
            # An end token is followed by nothing, which is cell -1.
            then = np.where(inner, (tokens.contexts * CLASSES + tokens.classes)[tokens.next], -1)[~found].astype(np.int32)
            cuts = np.cumsum(np.bincount(tokens.text[~found], minlength=n))[:-1]
            out.append(pd.DataFrame({
                "n_tokens": tokens.counts, "n_head": np.bincount(tokens.text[found], minlength=n),
                "head_gain": np.bincount(tokens.text, gains[row], minlength=n), "classes": np.bincount(tokens.text, fit, minlength=n),
                "rest": np.split(rest, cuts), "then": np.split(then, cuts),
            }))
        return pd.concat(out, ignore_index=True)

    @F.pandas_udf("double")
    def corrected(then: pd.Series, own: pd.Series) -> pd.Series:
        """What a rarer word's own weights change in the log-probability of the class after it."""
        chances = model.value[0]
        cells = then.to_numpy()
        weights = np.frombuffer(b"".join([*own, plain]), dtype=np.int8).reshape(-1, CLASSES)
        contexts, classes = cells // CLASSES, cells % CLASSES
        return pd.Series(class_chances(chances, contexts, classes, weights, np.arange(len(cells))) - np.log10(chances[contexts, classes]))

    scored = docs.select("doc_id", "held_out", score("text").alias("s")).select("doc_id", "held_out", "s.*").checkpoint(eager=True)
    # The checkpoint fixes partitions and order, so these row numbers stay the same.
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode(F.arrays_zip("rest", "then")).alias("t")).select("row", F.col("t.rest").alias("key"), "t.then")
    met = rare.join(words.select("key", "n", "weights"), "key")
    weighted = (F.col("then") >= 0) & F.col("weights").isNotNull()
    tail = met.groupBy("row").agg(F.count("*").alias("n_tail"), F.sum(F.log10(F.col("n") + 1)).alias("tail_gain"))
    shifts = met.where(weighted).select("row", corrected("then", "weights").alias("shift")).groupBy("row").agg(F.sum("shift").alias("shift"))
    gain = F.col("head_gain") + F.coalesce("tail_gain", F.lit(0.0))
    return scored.drop("rest", "then").join(tail, "row", "left").join(shifts, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (gain - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (gain + F.col("classes") + F.coalesce("shift", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents of the corpus."""
    return score_texts(read_table(spark, root, "documents"))
