"""How two tokenizers cut the same texts, and which of their tokens usually stand for each other.

Neither tokenizer ever joins a space that follows a word to that word, so a text
falls apart at such spaces and every different piece is tokenized only once a
task.  Within a piece the spans that both tokenizers report are the cuts.  Where
characters take several bytes, tokens can share one; there the bytes that each
token decodes to tell where it ends.

Counts of linked tokens cover all texts.  The most frequent pairs, a bounded
number, are looked up in tasks; all others are joined.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.durable import durable, written
from runwright.llm.texts import most_frequent

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
LOOKED_UP = 1 << 20
REMEMBERED = 1 << 18
TEXTS_AT_ONCE = 256
WORDS_A_TEXT = 64
SPACES = re.compile(r"\s\s")
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@functools.cache
def load_tokenizers(folder: str, byte_level: str, pieces: str):
    """Both tokenizers and the bytes of each of their tokens by id."""
    import sentencepiece
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    a = Tokenizer.from_file(os.path.join(folder, byte_level))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces))
    letters = byte_alphabet()
    a_bytes = [bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
               for token in (a.id_to_token(k) or "" for k in range(a.get_vocab_size()))]
    b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
               for k in range(b.get_piece_size())]
    return a, b, a_bytes, b_bytes


def token_ends(ids: np.ndarray, spans: np.ndarray, word: np.ndarray, sizes: np.ndarray, plain: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes from the first word's start.

    Spans tell it for plain words.  In others several tokens may report the same
    character, so the lengths of the decoded tokens are added up.
    """
    starts = np.cumsum(sizes) - sizes
    ends = starts[word] + spans
    rest = ~plain[word]
    odd = np.where(plain, 0, sizes)
    ends[rest] = np.cumsum(lengths[ids[rest]]) + (starts - np.cumsum(odd) + odd)[word[rest]]
    return ends


def word_aligner(folder: str, byte_level: str = BYTE_LEVEL, pieces: str = PIECES):
    """A function from words, each with a space before it, to their matched tokens; and the factor of a in a link a * factor + b.

    Per word: the numbers of tokens of both, of groups and of links; the groups as
    text; and the links.  None where some tokens don't spell the word.
    """
    a, b, a_bytes, b_bytes = load_tokenizers(folder, byte_level, pieces)
    lengths = [np.array([*map(len, x)]) for x in (a_bytes, b_bytes)]
    base, most = len(b_bytes), max(len(a_bytes), len(b_bytes))
    names = np.array([f"{k}{end}" for end in ",|;" for k in range(most)], object)

    def tokenize(words: list[str], raws: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For both tokenizers: each token's id, word and end in its word, as its span has it (in characters, then in bytes)."""
        texts = [" ".join(words[k:k + WORDS_A_TEXT]) for k in range(0, len(words), WORDS_A_TEXT)]
        sizes = [len(w) + 1 for w in words], [*map(len, raws)]
        starts = [(np.cumsum(s) - s)[::WORDS_A_TEXT].tolist() for s in sizes]
        spans = [[], []]
        for x, at in zip(a.encode_batch([" " + t for t in texts], add_special_tokens=False), starts[0]):
            spans[0] += zip(x.ids, [at + end for _, end in x.offsets])
        for y, at in zip(b.encode(texts, return_type="proto", num_threads=1), starts[1]):
            spans[1] += [(p.id, at + 1 + p.end) for p in y.pieces]
        out = []
        for found, size in zip(spans, sizes):
            ids, ends = np.fromiter(chain.from_iterable(found), np.int64, 2 * len(found)).reshape(-1, 2).T
            last = np.cumsum(size)
            word = np.minimum(np.searchsorted(last, ends), len(words) - 1)
            out.append((ids, word, ends - (last - size)[word]))
        return out

    def match(words: list[str]) -> list[tuple[bytes, str, bytes] | None]:
        """Tokens of words that neither begin nor end with white space (or of a single word of any kind), cut out of common texts."""
        raws = [b" " + w.encode() for w in words]
        sizes = np.array([*map(len, raws)])
        both = tokenize(words, raws)
        good = np.logical_and(*(np.bincount(word, size[ids], len(words)) == sizes for (ids, word, _), size in zip(both, lengths)))
        spelled = [b"".join([table[k] for k in ids[good[word]].tolist()]) for (ids, word, _), table in zip(both, (a_bytes, b_bytes))]
        text = b"".join([r for r, g in zip(raws, good) if g])
        if spelled != [text, text]:
            return [x for w in words for x in match([w])] if len(words) > 1 else [None]
        if not good.any():
            return [None] * len(words)
        renumber = np.cumsum(good) - 1
        sizes = sizes[good]
        plain = np.array([len(r) == len(w) + 1 and w.isprintable() and " " not in w for r, w, g in zip(raws, words, good) if g])
        ids, ends, many = [], [], []
        for (tokens, word, spans), length in zip(both, lengths):
            keep = good[word]
            tokens, word = tokens[keep], renumber[word[keep]]
            ids.append(tokens)
            ends.append(token_ends(tokens, spans[keep], word, sizes, plain, length))
            many.append(np.bincount(word, minlength=len(sizes)))
        every = np.sort(np.concatenate(ends), kind="stable")
        every = every[np.append(True, every[1:] != every[:-1])]
        at = [np.searchsorted(e, every) for e in ends]
        links = (ids[0][at[0]] * base + ids[1][at[1]]).tobytes()
        whole = [other[np.searchsorted(other, e)] == e for e, other in (ends, ends[::-1])]
        group = np.concatenate([2 * (np.cumsum(w) - w) + side for side, w in enumerate(whole)])
        parts = np.concatenate([k + w * (most * last) for w, k, last in zip(whole, ids, (1, 2))])
        parts = names[parts[np.argsort(group, kind="stable")]].tolist()
        last = np.cumsum(sizes)
        cut = [0, *np.cumsum(many[0] + many[1]).tolist()]
        linked = np.append(0, np.searchsorted(every, last, "right"))
        groups = np.diff(np.append(0, np.searchsorted(ends[0][whole[0]], last, "right")))
        counts = np.column_stack([*many, groups, np.diff(linked)]).astype(np.int64).tobytes()
        linked = linked.tolist()
        made = iter([(counts[32 * k:32 * k + 32], "".join(parts[cut[k]:cut[k + 1]]), links[8 * linked[k]:8 * linked[k + 1]]) for k in range(len(sizes))])
        return [next(made) if g else None for g in good]

    def align(words: list[str]) -> dict[str, tuple[bytes, str, bytes] | None]:
        inner, edges = [], []
        for w in words:
            (edges if w[0].isspace() or w[-1].isspace() else inner).append(w)
        return dict(zip(inner, match(inner)) if inner else ()) | {w: match([w])[0] for w in edges}

    return align, base


def split_text(text: str | None) -> list[str]:
    """The words of a text with all white space that isn't a single space between two of them."""
    if not text:
        return []
    if SPACES.search(text) or text[0] == " " or text[-1] == " ":
        return BETWEEN_WORDS.split(text)
    return text.split(" ")


class Words:
    """Matched words that a Python worker remembers, also for its next tasks: those met lately, in two halves of bounded size."""

    def __init__(self, folder: str, byte_level: str, pieces: str):
        self.align, self.base = word_aligner(folder, byte_level, pieces)
        self.known, self.older = {}, {}

    def learn(self, words: set[str]) -> dict[str, tuple[bytes, str, bytes] | None]:
        """A dictionary that has all these words."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = [w for w in words if w not in self.known]
        self.known.update((w, self.older[w]) for w in missing if w in self.older)
        self.known.update(self.align([w for w in missing if w not in self.older]))
        return self.known


remembered_words = functools.cache(Words)


def align_batches(batches, folder: str, byte_level: str, pieces: str):
    """Per text: its counts, the digest of its groups, and its different links with how often it has each."""
    memory = remembered_words(folder, byte_level, pieces)
    gc.disable()  # nothing here is cyclic, and looking through all remembered words takes long
    try:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                yield align_texts(batch.slice(at, TEXTS_AT_ONCE), memory)
    finally:
        gc.enable()


def align_texts(part: pa.RecordBatch, memory: Words) -> pa.RecordBatch:
    texts = [split_text(t) for t in part.column(1).to_pylist()]
    known = memory.learn(set().union(*texts))
    counts, digests, links, times, ends = [], [], [], [], [0]
    for words in texts:
        found = [*map(known.__getitem__, words)]
        numbers, groups, codes = zip(*found) if found and all(found) else ((), (), ())
        codes = np.sort(np.frombuffer(b"".join(codes), np.int64))
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
        codes, n = codes[first], np.diff(np.append(first, len(codes)))
        counts.append(np.frombuffer(b"".join(numbers), np.int64).reshape(-1, 4).sum(0))
        digests.append(hashlib.sha256("".join(groups)[:-1].encode()).hexdigest() if groups else "")
        links.append(codes)
        times.append(n)
        ends.append(ends[-1] + len(codes))
    codes, ends = np.concatenate(links), pa.array(ends, pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (codes // memory.base, codes % memory.base, np.concatenate(times))]
    return pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, np.array(counts).T), pa.array(digests), *lists],
                                      ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "times"])


def flat_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair (a in the upper half of 64 bits, b in the lower) and count of all links of a batch."""
    a, b, times = (batch.column(batch.schema.get_field_index(n)) for n in ("a", "b", "times"))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(a.offsets.to_numpy()))
    return rows, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many links join two tokens, and whether none joins the second one more often."""
    def count(batches):
        for batch in batches:
            _, pairs, times = flat_links(batch)
            unique, place = np.unique(pairs, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(np.bincount(place, times, len(unique)).astype(np.int64))], ["pair", "n"])

    pairs = durable(aligned.select("a", "b", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                    .withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", byte_level: str = BYTE_LEVEL, pieces: str = PIECES,
                 looked_up: int = LOOKED_UP) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    Texts that are NULL or empty, and those that some token sequence doesn't spell
    exactly (a word piece may stand for other characters), have no tokens: zeros and
    an empty digest.  Rows with a NULL or repeated key are aligned each for itself.
    """
    kind = docs.schema[key].dataType.simpleString()
    aligned = written(docs.select(key, text).mapInArrow(
        lambda batches: align_batches(batches, folder, byte_level, pieces),
        f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"))
    pairs = durable(count_pairs(aligned))
    least, frequent = most_frequent(pairs, looked_up)
    frequent = frequent.sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])
    fixed = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "row"]

    def look_up(batches):
        known, n, best = shared.value
        for batch in batches:
            rows, codes, times = flat_links(batch)
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            hit = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], rows[hit], times[hit] * best[at[hit]])
            np.add.at(sums[1], rows[hit], times[hit] * n[at[hit]])
            missed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rows[~hit], np.arange(batch.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(codes[~hit]), pa.array(times[~hit])], ["pair", "times"]))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in fixed), *map(pa.array, sums), missed],
                                             [*fixed, "n_best", "count_sum", "missed"])

    found = (aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        look_up, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, row long, n_best long, count_sum long, "
                 "missed array<struct<pair:long,times:long>>"))
    columns = [F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if least == 1:
        return found.select(*columns)
    found = written(found)
    rare = (found.select("row", F.explode("missed").alias("m")).select("row", "m.*").join(pairs, "pair").groupBy("row")
            .agg(F.sum(F.expr("if(best, times, 0)")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
    return (found.join(rare, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))).select(*columns))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens under two public tokenizers, matched; vocabulary files lie in the folder TOKENIZER_DIR."""
    return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), os.environ["TOKENIZER_DIR"])
