"""Words of a corpus that are likely misspelt or variant forms of more frequent ones.

Words one letter apart are found through pairs of letters ("grams"). The rarest few grams of a word are its
prefix, and two of them that don't overlap are its pivots. One edit spares a pivot and all letters on one side of
it, so a word's pivots are looked up among the prefixes of others by gram, the letters on that side, and length.
Of two words, the one whose prefix ends with the rarer gram finds the other; what is found is then verified."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph.llm.words import signed
from citygraph.operators.joins import salted_lookup
from citygraph.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
PREFIX = 3
# Words are looked up in so many at a time under keys of few letters, which grow with the vocabulary.
WORDS_PER_SALT = 4_000_000
SHORT_KEY = 3
BATCH = 20_000
# How much rarer each further letter beside a gram makes a key.
_RARER = 8.0
_LENGTH = 0x9E3779B97F4A7C15


def spelled_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in ``docs(doc_id, text)``, A-Z lower-cased. A null text has none."""
    text = F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))


def pivots(places: list[int], first: list[float], second: list[float]) -> tuple[int, int]:
    """Two of the ascending ``places`` whose grams don't overlap, with the least sum of ``first`` of the one before
    and ``second`` of the one behind. The best start up to each place is found once."""
    starts = list(accumulate(zip(first, places), min))
    _, one, two = min((starts[j][0] + second[i], starts[j][1], at) for i, at in enumerate(places)
                      if (j := i - 1 if i and places[i - 1] < at - 1 else i - 2) >= 0)
    return one, two


def _key(side: str, letters: str) -> tuple[int, bool]:
    return int.from_bytes(blake2b((side + letters).encode(), digest_size=8).digest(), "little"), len(letters) <= SHORT_KEY


class Signer:
    """The keys of words, by the numbers of words that hold each gram."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.order = {gram: rank for rank, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def prefix(self, word: str) -> tuple[int, list[int]]:
        """The rank of the last gram of a word's prefix, and the places of all grams up to it."""
        ranks = [self.order[word[i:i + 2]] for i in range(len(word) - 1)]
        last = sorted(ranks)[PREFIX - 1]
        return last, [i for i, rank in enumerate(ranks) if rank <= last]

    def asked(self, word: str) -> tuple[int, list[tuple[int, bool]]]:
        """The keys under which to look for words one letter away from this one: its pivots, for three lengths."""
        last, places = self.prefix(word)
        cost = lambda i, beside: self.counts[word[i:i + 2]] / _RARER ** min(beside, 99)
        one, two = pivots(places, [cost(i, i) for i in places], [cost(i, len(word) - 2 - i) for i in places])
        return last, [(key + n * _LENGTH, short) for key, short in (_key("start", word[:one + 2]), _key("end", word[two:]))
                      for n in (len(word) - 1, len(word), len(word) + 1)]

    def held(self, word: str) -> tuple[int, list[tuple[int, bool]]]:
        """The keys under which others find this word: every gram of its prefix."""
        last, places = self.prefix(word)
        return last, [(key + len(word) * _LENGTH, short) for i in places for key, short in (_key("start", word[:i + 2]), _key("end", word[i:]))]


def _sign(counts: dict[str, int], asks: bool):
    """A task function from ``word, n`` to a row for each key of each word."""
    signer = Signer(counts)
    keys_of = signer.asked if asks else signer.held

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, BATCH) for at in range(0, len(whole), BATCH)):
                owners, lasts, letters, keys = [], [], [], []
                for row, word in enumerate(batch.column(0).to_pylist()):
                    last, found = keys_of(word)
                    owners += [row] * len(found)
                    lasts += [last] * len(found)
                    letters += [sum(1 << c for c in {ord(x) % 63 for x in word})] * len(found)
                    keys += found
                owner = pa.array(owners, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(owner) for c in batch.columns), pa.array(lasts, pa.int32()), pa.array(letters, pa.int64()),
                     pa.array(signed(np.array([k % 2 ** 64 for k, _ in keys], np.uint64))), pa.array([s for _, s in keys], pa.bool_())],
                    ["word", "n", "last", "letters", "key", "short"])
    return sign


def near_words(words: DataFrame, salts: int | None = None) -> DataFrame:
    """``word, n, near, near_n`` for all ordered pairs of ``words(word, n)`` that differ by one inserted, deleted or
    replaced letter. Words are distinct and have four letters or more."""
    gram = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))))
    # There are no more grams than pairs of letters of the alphabet.
    counts = {r[0]: r[1] for r in words.select(gram.alias("gram")).groupBy("gram").count().collect()}
    salts = salts or 1 + words.count() // WORDS_PER_SALT
    columns = "word string, n bigint, last int, letters bigint, key bigint, short boolean"
    spread = F.when(F.col("short"), F.pmod(F.xxhash64("word"), F.lit(salts)).cast("int")).otherwise(0)
    copies = F.explode(F.sequence(F.lit(0), F.when(F.col("short"), F.lit(salts - 1)).otherwise(0)))
    asked = words.select("word", "n").mapInArrow(_sign(counts, True), columns).withColumn("salt", spread).alias("a")
    held = words.select("word", "n").mapInArrow(_sign(counts, False), columns).withColumn("salt", copies).alias("b")
    close = (F.col("a.last") <= F.col("b.last")) & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2) \
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    found = asked.join(held, ["key", "salt"]).where(close)
    side = lambda one, other: F.struct(*(F.col(f"{t}.{c}").alias(name) for t, c, name in (
        (one, "word", "word"), (one, "n", "n"), (other, "word", "near"), (other, "n", "near_n"))))
    return found.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: where forms lead to. Each round doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = salted_lookup(links, further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on"))
        moved = moved.checkpoint()
        links = moved.select("word", "root")
        if moved.where("on").isEmpty():
            return links


def variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of ``words(word)`` that has ``least_letters`` letters
    and occurs ``least_count`` times.

    Two words are near if one letter is inserted, deleted or replaced. ``form`` is the near word that occurs most often (of
    equally frequent ones the first by code points), if it does at least ``times`` as often as the word; else null, as is
    ``form_n``, its count. ``root`` is where following forms ends, the word itself without a form; ``n_near`` counts the near
    words. Null words count for nothing, other columns are not read, and no words give an empty result."""
    if least_letters < PREFIX + 1 or times < 2:
        raise ValueError("words need four letters or more, and forms twice the count")
    checkpoint_root(words.sparkSession)
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    best = near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = best.select("word", "n_near", F.when(-F.col("best.col1") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.col1")).alias("n"))).alias("form")).checkpoint()
    roots = _roots(near.where("form IS NOT NULL").select("word", "form.form"))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", F.col("form.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("form.n").alias("form_n"))
