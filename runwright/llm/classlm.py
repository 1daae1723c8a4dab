"""Perplexity under a class-based word model (Brown clusters).

Words are counted over all training text.  Exchange clustering moves each of the
most frequent words to the class that keeps most mutual information between
successive classes.  Every other word then joins the class that suits its
neighbours best.  A text's probability is the product of class transitions and of
each word's share of its class.

Tasks know the classes of the most frequent words, a bounded number.  All others
are joined: as the word before, they count by their length only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.durable import durable
from runwright.llm.texts import lower_ascii, mix, most_frequent, text_bytes, word_bounds, word_hashes

CLASSES = 24
FOUNDERS = 600
LOOKED_UP = 1 << 18
ROUNDS = 2
EXCHANGES = 3
TEXTS_AT_ONCE = 256
BANDS = 4
END = np.int64(0x7E0D)
ADD = 0.1


def tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length band of each word and of the end that closes the text."""
    raw = lower_ascii(text_bytes(text))
    starts, ends = word_bounds(raw)
    return (np.append(word_hashes(raw, starts).view(np.int64), END),
            np.append(np.minimum((ends - starts) // 4, BANDS - 1), 0))


def token_parts(batches, column: int):
    """(part of a batch, words, bands, number of tokens per text) for a few hundred texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            found = [tokens(t or "") for t in part.column(column).to_pylist()]
            yield part, np.concatenate([w for w, _ in found]), np.concatenate([b for _, b in found]), np.array([len(w) for w, _ in found])


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, band, n) over all rows."""
    def count(batches):
        for batch in batches:
            found = [tokens(t or "") for t in batch.column(0).to_pylist()]
            if found:
                words, first, n = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
                bands = np.concatenate([b for _, b in found])[first]
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(bands), pa.array(n)], ["word", "band", "n"])

    return (docs.select(text).mapInArrow(count, "word long, band long, n long")
            .groupBy("word").agg(F.min("band").alias("band"), F.sum("n").alias("n")))


def symbols(words: np.ndarray, bands: np.ndarray, known: np.ndarray) -> np.ndarray:
    """0 for the end, then the known words in order of hash, then one symbol per length band for all others."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1) if len(known) else np.zeros(len(words), np.int64)
    hit = known[at] == words if len(known) else np.zeros(len(words), bool)
    return np.where(words == END, 0, np.where(hit, at + 1, len(known) + 1 + bands))


def symbol_texts(docs: DataFrame, text: str, known: np.ndarray) -> DataFrame:
    """(s, rare): the symbols of each text, closed by its end, and the hashes of the words that aren't known."""
    def run(batches):
        for _, words, bands, sizes in token_parts(batches, 0):
            s = symbols(words, bands, known).astype(np.int32)
            last = np.cumsum(sizes)
            rare = s > len(known)
            cuts = last, np.cumsum(rare)[last - 1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.append(0, cut).astype(np.int32)), pa.array(x))
                                              for cut, x in zip(cuts, (s, words[rare]))], ["s", "rare"])

    return docs.select(text).mapInArrow(run, "s array<int>, rare array<long>")


def count_successions(texts: DataFrame, of: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, over all rows; a text starts after an end."""
    size = int(of.max()) + 1

    def count(batches):
        sums = np.zeros(size * size, np.int64)
        for batch in batches:
            c = of[batch.column(0).flatten().to_numpy()].astype(np.int64)
            sums += np.bincount(np.append(0, c[:-1])[: len(c)] * size + c, minlength=size * size)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "n"])

    rows = texts.select("s").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[rows.place.to_numpy(np.int64)] = rows.n.to_numpy(float)
    return out.reshape(size, size)


def best_classes(texts: DataFrame, of: np.ndarray, table: np.ndarray, known: np.ndarray, rare: bool) -> DataFrame:
    """(word, class, before, n): the class in which each word makes its neighbours' classes likeliest.

    Of the known words, or of all others.  Tasks count the classes on both sides of
    each word.  Rows without a word say how often words of a class follow each class.
    """
    size, fixed = len(table), 1 + BANDS
    after = np.log((table + ADD) / (table.sum(1, keepdims=True) + ADD * size))[fixed:].T
    before = np.log((table + ADD) / (table.sum(0) + ADD * size))[:, fixed:]
    likely = np.vstack([before, after])

    def count(batches):
        for batch in batches:
            s = batch.column(0).flatten().to_numpy().astype(np.int64)
            c = of[s].astype(np.int64)
            at = np.flatnonzero(s > len(known)) if rare else np.flatnonzero((s > 0) & (s <= len(known)))
            words, row = np.unique(batch.column(1).flatten().to_numpy() if rare else s[at], return_inverse=True)
            sides = np.append(0, c[:-1])[: len(c)][at], size + np.append(c[1:], 0)[: len(c)][at]
            places, n = np.unique(np.concatenate([row * 2 * size + side for side in sides]), return_counts=True)
            ends = pa.array(np.searchsorted(places, np.arange(len(words) + 1) * 2 * size).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(words if rare else known[words - 1]), pa.ListArray.from_arrays(ends, pa.array((places % (2 * size)).astype(np.int16))),
                                              pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))], ["word", "side", "n"])

    def choose(batches):
        parts = []
        for batch in batches:
            sides, n = batch.column(1), batch.column(2)
            parts.append((np.repeat(batch.column(0).to_numpy(), np.diff(sides.offsets.to_numpy())), sides.flatten().to_numpy(), n.flatten().to_numpy()))
        if parts:
            word, side, n = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(word, kind="stable")
            word, side, n = word[order], side[order], n[order].astype(float)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
            fits = np.zeros((len(first), size - fixed))
            for k in range(size - fixed):
                fits[:, k] = np.add.reduceat(likely[side, k] * n, first) if len(first) else 0
            chosen = fixed + np.argmax(fits, axis=1)
            of_row = np.repeat(chosen, np.diff(np.append(first, len(word))))
            back = side < size
            times = np.bincount(np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))[back], n[back], len(first))
            sums = np.bincount(of_row[back] * size + side[back], n[back], size * size)
            used = np.flatnonzero(sums)
            none = np.zeros(len(first), np.int64) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(word[first], np.zeros(len(used), np.int64)), mask=np.append(none == 0, np.ones(len(used), bool))),
                 pa.array(np.append(chosen, used // size)), pa.array(np.append(none, used % size)), pa.array(np.append(times, sums[used]).astype(np.int64))],
                ["word", "class", "before", "n"])

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.select("s", *["rare"] * rare).mapInArrow(count, "word long, side array<short>, n array<int>").repartition(tasks, "word")
            .mapInArrow(choose, "word long, class long, before long, n long"))


def cluster(texts: DataFrame, known: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every symbol, and how often classes follow each other.

    The most frequent words found the classes by exact exchanges; then all known
    words choose among them.
    """
    first = np.sort(np.argsort(-n, kind="stable")[:FOUNDERS])
    alone = np.concatenate([[0], np.full(len(n), len(first) + 1), len(first) + 1 + np.arange(BANDS)]).astype(np.int16)
    alone[first + 1] = 1 + np.arange(len(first))
    of = exchange(count_successions(texts, alone))[alone].astype(np.int16)
    table = count_successions(texts, of)
    for _ in range(ROUNDS if len(n) else 0):
        moved = best_classes(texts, of, table, known, False).where("word is not null").select("word", "class").toPandas()
        of[1 + np.searchsorted(known, moved.word.to_numpy())] = moved["class"].to_numpy()
        table = count_successions(texts, of)
    return of, table


def exchange(follows: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGES) -> np.ndarray:
    """Class of each clustered word (symbols 1 up to the bands) after rounds of single-word exchanges."""
    n = len(follows) - 1 - BANDS
    fixed = 1 + BANDS
    of = np.concatenate([[0], fixed + np.arange(n) % classes, 1 + np.arange(BANDS)]).astype(np.int64)
    total = fixed + classes
    entropy = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1)), 0.0)
    onehot = np.zeros((len(follows), total))
    onehot[np.arange(len(of)), of] = 1
    table = onehot.T @ follows @ onehot
    for _ in range(rounds):
        moved = 0
        for w in range(1, n + 1):
            out, into, own = follows[w] @ onehot, follows[:, w] @ onehot, follows[w, w]
            a = of[w]
            out[a] -= own
            into[a] -= own
            table[a] -= out
            table[:, a] -= into
            table[a, a] -= own
            options = np.arange(fixed, total)
            rows, columns = table[options], table[:, options].T
            gain = (entropy(rows + out) - entropy(rows)).sum(1) + (entropy(columns + into) - entropy(columns)).sum(1)
            corner = table[options, options]
            gain += (entropy(corner + out[options] + into[options] + own) - entropy(corner + out[options])
                     - entropy(corner + into[options]) + entropy(corner))
            sums = table.sum(1)[options], table.sum(0)[options]
            gain -= entropy(sums[0] + out.sum() + own) - entropy(sums[0]) + entropy(sums[1] + into.sum() + own) - entropy(sums[1])
            b = int(options[np.argmax(gain)])
            table[b] += out
            table[:, b] += into
            table[b, b] += own
            onehot[w, a], onehot[w, b], of[w] = 0, 1, b
            moved += a != b
        if not moved:
            break
    return of


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", looked_up: int = LOOKED_UP) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    base_score is the word model's and score the class model's log10 probability.
    NULL and empty texts consist of one end.  Words that training lacks share one
    class per length.  Every row is scored by itself, also where keys are NULL or
    repeated.
    """
    rows = docs.select(F.struct(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row")).alias("doc"), text)
    counts = durable(count_words(training, text))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, v_all = int(totals[0]), int(totals[1])
    ends = counts.where(F.col("word") == END.item()).first()
    common = most_frequent(counts.where(F.col("word") != END.item()), looked_up)[1].sort_by("word")
    known, known_n = common["word"].to_numpy(), common["n"].to_numpy()
    texts = durable(symbol_texts(training, text, known))
    of, table = cluster(texts, known, known_n)
    size = len(table)
    others = durable(best_classes(texts, of, table, known, True))
    table[:, 1:1 + BANDS] = 0
    types = np.bincount(of, minlength=size).astype(float)
    types[1:1 + BANDS] = 0
    for r in others.groupBy("class", "before").agg(F.count("word").alias("types"), F.sum("n").alias("n")).collect():
        if r.before >= 0:
            table[r.before, r["class"]] += r.n
        types[r["class"]] += r.types
    moves = np.log10((table + ADD) / (table.sum(1, keepdims=True) + ADD * size))
    emission_of = np.log10(np.append(ends.n if ends else 0, known_n) + ADD)
    mass = np.log10(table.sum(0) + ADD * (types + 1))
    base_mass = float(np.log10(n_all + ADD * (v_all + 1)))

    def score(batches):
        for part, words, bands, sizes in token_parts(batches, 1):
            row, rows = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
            s = symbols(words, bands, known)
            cls = of[s].astype(np.int64)
            before = np.append(0, cls[:-1])
            hit = s <= len(known)
            total = lambda values: np.bincount(row[hit], values, rows)
            base = total(emission_of[s[hit]] - base_mass) - base_mass * np.bincount(row[~hit], minlength=rows)
            model = total(moves[before[hit], cls[hit]] - mass[cls[hit]] + emission_of[s[hit]])
            hits = total((s[hit] > 0) | (ends is not None)).astype(np.int64)
            rare = np.column_stack([row, words, before, 1 + bands])[~hit]
            rare = rare[np.lexsort((rare[:, 2], rare[:, 1], rare[:, 0]))]
            first = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]).any(1))[: len(rare)])
            # The first rows carry the sums of each text; their made-up words spread them over tasks.
            heads = np.column_stack([np.arange(rows), mix((np.arange(rows) + sizes).astype(np.uint64)).view(np.int64), np.zeros(rows, np.int64), np.ones(rows, np.int64)])
            times = np.append(np.zeros(rows, np.int64), np.diff(np.append(first, len(rare))))
            place, *keys = np.concatenate([heads, rare[first]]).T
            sums = [np.append(x, np.zeros(len(first), x.dtype)) for x in (sizes, hits, base, model)]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(place)), *(pa.array(np.ascontiguousarray(x)) for x in (*keys, times, *sums))], names)

    names = ["doc", "word", "before", "band", "times", "n_tokens", "hits", "base", "model"]
    kind = rows.schema["doc"].dataType.simpleString()
    parts = rows.mapInArrow(
        score, f"doc {kind}, word long, before long, band long, times long, n_tokens long, hits long, base double, model double")
    learned = others.where("word is not null").select("word", "class", "n")
    seen = F.coalesce("n", F.lit(0))
    chosen = F.coalesce("class", "band")
    emission = F.col("times") * F.log10(seen + F.lit(ADD))
    move = F.get(F.lit((moves - mass).ravel().tolist()), (F.col("before") * size + chosen).cast("int"))
    return (parts.join(learned, "word", "left").groupBy("doc").agg(
        F.sum("n_tokens").alias("n_tokens"), (F.sum("hits") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"), (F.sum("base") + F.sum(emission)).alias("base_score"),
        (F.sum("model") + F.sum(emission + F.col("times") * move)).alias("score"))
        .select(F.col("doc.id").alias(key), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def document_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    scored = score_texts(docs, docs.where(~held))
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
