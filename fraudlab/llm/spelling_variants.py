"""Grouping of spelling variants: words of a corpus that differ by one letter.

The words form an acceptor, a minimised automaton that reads exactly them.
Composed with a transducer that inserts, deletes or replaces one letter, and
with the acceptor again, it reads the pairs of words that are one edit apart. To
spread this over tasks, the composition starts behind the first half of a word:
of two words with one edit between them, either the first halves agree or the
last halves do. Words that share a half, and with it the state that the acceptor
reaches there, are composed in one go; for last halves, words are read backwards.

A word's form is its nearest common spelling: of the words one edit away the most
frequent, if it is at least twice as frequent as the word. Forms of forms lead to
the root.

Words are runs of Latin letters, A-Z taken as a-z. Missing and empty texts have
none, texts may have any length, and repeated rows count again. Without words the
result is empty. Only the text column is read.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlab.llm.words import as_bytes, checkpointed, slices

MIN_CHARS = 5
MIN_COUNT = 3
#: How much more frequent a form is than its variant.
RATIO = 2
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 400_000

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
LETTERS = re.compile("[a-zÀ-ÿ]+")


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts."""

    def count(batches):
        held = Counter()
        for part in slices(batches):
            for text in as_bytes(part.column("text")):
                held.update(LETTERS.findall(text.translate(LOWER).decode("utf-8", "replace")))
            if len(held) > HELD_WORDS:
                yield batch(held)
                held.clear()
        yield batch(held)

    def batch(held):
        long = [(w, n) for w, n in held.items() if len(w) >= min_chars]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """A minimised automaton that reads the given words, which must be distinct and in order.

    ``edges[state]`` maps a letter to the next state and to how many of the
    words that continue from ``state`` come before that letter's; a path's sum
    of these is thus the place of the word it reads.
    """

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.sizes: list[int] = []
        known: dict[tuple, int] = {}
        path, last = [[False, []]], ""
        for word in [*words, None]:
            shared = 0
            while word is not None and shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = self._settle(path.pop(), known)
                path[-1][1].append((last[len(path) - 1], state))
            if word is not None:
                path += [[False, []] for _ in word[shared:]]
                path[-1][0], last = True, word
        self.start = self._settle(path[0], known)

    def _settle(self, node: list, known: dict[tuple, int]) -> int:
        """The number of the state that reads the same words as ``node``."""
        final, letters = node
        state = known.setdefault((final, *letters), len(self.edges))
        if state == len(self.edges):
            before, edges = int(final), {}
            for letter, target in letters:
                edges[letter] = (target, before)
                before += self.sizes[target]
            self.edges.append(edges)
            self.final.append(final)
            self.sizes.append(before)
        return state

    def one_edit_apart(self) -> Iterator[tuple[int, int]]:
        """Places of all pairs of words between which one letter is replaced, or inserted in the first."""
        agreed = [(self.start, 0)]
        while agreed:
            state, at = agreed.pop()
            onward = [(letter, target, at + before) for letter, (target, before) in self.edges[state].items()]
            for i, (letter, target, place) in enumerate(onward):
                agreed.append((target, place))
                for _, other, elsewhere in onward[:i]:
                    yield from self._same_rest(other, elsewhere, target, place)
                # Inside a row of equal letters only the last place counts, so that each pair comes once.
                yield from self._same_rest(state, at, target, place, letter)

    def _same_rest(self, one: int, place: int, other: int, elsewhere: int, barred: str = "") -> Iterator[tuple[int, int]]:
        open_pairs = [(one, place, other, elsewhere, barred)]
        while open_pairs:
            one, place, other, elsewhere, barred = open_pairs.pop()
            if self.final[one] and self.final[other]:
                yield place, elsewhere
            theirs = self.edges[other]
            for letter, (target, before) in self.edges[one].items():
                if letter in theirs and letter != barred:
                    target2, before2 = theirs[letter]
                    open_pairs.append((target, place + before, target2, elsewhere + before2, ""))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near and best (-n and word of the most frequent one) for words one edit away from others.

    ``vocabulary`` has word, of two letters or more, and n.
    """
    size = F.col("size")
    read = lambda backwards, letters: F.struct(F.lit(backwards).alias("backwards"), letters.alias("letters"))
    sizes = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("size")
    sides = F.explode(F.array(read(False, F.col("word")), read(True, F.reverse("word")))).alias("side")
    halves = vocabulary.select("word", "n", sizes).where(size > 1).select("size", "n", sides).select("size", "n", "side.*")
    start = F.concat_ws(" ", size, "backwards", F.substring("letters", F.lit(1), F.floor(size / 2).cast("int")))
    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = halves.select(start.alias("start"), "size", "backwards", "letters", "n").repartition(parts, "start").sortWithinPartitions("start", "letters")

    def compose(batches):
        start, group, out = None, [], {}
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if row[0] != start:
                    pairs_of(group, out)
                    start, group = row[0], []
                group.append(row[1:])
            if len(out) > HELD_WORDS:
                yield packed(out)
                out = {}
        pairs_of(group, out)
        yield packed(out)

    def pairs_of(group, out):
        """Add the pairs of words that share ``start``, unless a longer start or the first halves have them."""
        if len(group) < 2:
            return
        size, backwards = group[0][:2]
        half, words = size // 2, [g[2] for g in group]
        for i, j in Acceptor([w[half:] for w in words]).one_edit_apart():
            one, other = words[i], words[j]
            if min(len(one), len(other)) > size:
                continue
            if backwards:
                one, other = one[::-1], other[::-1]
                if one[:half] == other[:half]:
                    continue
            for word, near, n in ((one, other, group[j][3]), (other, one, group[i][3])):
                known, best = out.get(word, (0, (0, "")))
                out[word] = known + 1, min(best, (-n, near))

    def packed(out):
        columns = [list(out), [k for k, _ in out.values()], [b[0] for _, b in out.values()], [b[1] for _, b in out.values()]]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["word", "n_near", "less", "near"])

    found = dealt.mapInArrow(compose, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root, the last word that ``forms`` (word, form) lead to; each step at least doubles the frequency."""
    chains = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpointed(chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        chains = longer.select("word", "root")
        if longer.where("next is not null").isEmpty():
            return chains


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the texts with enough letters and occurrences."""
    vocabulary = checkpointed(word_counts(docs, min_chars, min_count))
    known = vocabulary.join(near_words(vocabulary), "word", "left").withColumn("near_n", -F.col("best.less"))
    common = F.col("near_n") >= ratio * F.col("n")
    described = checkpointed(
        known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"))
    )
    out = described.join(roots(described.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
