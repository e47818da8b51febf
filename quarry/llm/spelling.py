"""Spelling variants: rare words that are one letter away from a much more frequent one.

Words one letter apart agree on everything before and after that letter, so
they agree on the first or on the last half.  Words meet by the half they have
in common.  Those that met lie in a sorted list, which is searched for all
words at once: edit-distance rows belong to a stretch of the list whose words
begin alike, are worked out once for it, and are carried on where neighbours
have more letters in common.  A stretch that is already two edits away is left
out with all its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Latin letters, those of Western Europe with accents included.
LETTERS = r"A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
FLUSH_WORDS = 200_000
#: Words that start a search together.
SEARCH_TOGETHER = 4096


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words of the corpus and how often each occurs (``word``, ``n``).

    A word is a run of letters of at least ``least_length`` characters; A-Z
    count as a-z.  Words with fewer than ``least_count`` occurrences are left
    out.  Null and empty texts have no words, repeated rows count each time,
    and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(f"[{LETTERS}]{{{least_length},}}").findall, Counter()
        counted = lambda: pa.record_batch({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})
        for batch in batches:
            for text in pc.ascii_lower(batch.column(0).cast(pa.large_string())).drop_null():
                seen.update(find(text.as_py()))
                if len(seen) > FLUSH_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select(text_col).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def one_edit_apart(codes: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ordered pairs of words that are exactly one inserted, deleted or replaced letter apart.

    Word i is ``codes[starts[i]:starts[i + 1]]``.  Words are compared within
    their group; groups follow one another, each sorted and without repeats.
    Returns both words of each pair and how many letters they begin with alike.
    """
    lengths = np.diff(starts)
    padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
    letter = lambda word, place: np.where((place >= 0) & (place < lengths[word]), padded[np.minimum(starts[word] + np.maximum(place, 0), len(codes))], 0)

    # letters that each word has in common with the one before it; -1 where a group starts
    alike = np.where(np.append(True, groups[1:] != groups[:-1])[: len(groups)], -1, 0)
    going = np.flatnonzero(alike == 0)
    while len(going):
        here = letter(going, alike[going])
        going = going[(here > 0) & (here == letter(going - 1, alike[going]))]
        alike[going] += 1
    first = np.flatnonzero(alike < 0)
    ends = np.append(first[1:], len(groups))[np.searchsorted(first, np.arange(len(groups)), "right") - 1]
    begins = first[np.searchsorted(first, np.arange(len(groups)), "right") - 1]

    found = []
    borders = [np.append(np.flatnonzero(alike <= depth), len(groups)) for depth in range(int(lengths.max(initial=0)) + 1)]
    for some in range(0, len(groups), SEARCH_TOGETHER):
        word = np.arange(some, min(some + SEARCH_TOGETHER, len(groups)))
        low, high = begins[word], ends[word]
        before, level, after = np.full((3, len(word)), [[9], [0], [1]], np.int8)  # edits against one letter less, as many, one more
        parted = np.full(len(word), -1)
        depth = 0
        while len(word):
            # each stretch falls into shorter ones by its next letter
            border = borders[depth]
            child = np.searchsorted(border, low)
            many = np.searchsorted(border, high) - child
            row = np.repeat(np.arange(len(word)), many)
            child = np.repeat(child - np.cumsum(many) + many, many) + np.arange(len(row))
            word, low, high, parted = word[row], border[child], border[child + 1], parted[row]
            before, level, after = before[row], level[row], after[row]
            next_ = letter(low, depth)
            over = next_ == 0  # the stretch is one word, and it ends here
            more = lengths[word] - depth
            edits = np.select([more == -1, more == 0, more == 1], [before, level, after], 9)
            hit = over & (edits == 1)
            found.append((word[hit], low[hit], np.where(parted[hit] < 0, depth, parted[hit])))

            differs = letter(word, depth) != next_
            new_before = np.minimum(before + (letter(word, depth - 1) != next_), level + 1)
            new_level = np.minimum(np.minimum(level + differs, after + 1), new_before + 1)
            after = np.minimum(after + (letter(word, depth + 1) != next_), new_level + 1)
            parted = np.where((parted < 0) & differs, depth, parted)
            near = ~over & (np.minimum(np.minimum(new_before, new_level), after) <= 1)
            word, low, high, parted = word[near], low[near], high[near], parted[near]
            before, level, after = new_before[near], new_level[near], after[near]
            depth += 1
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(map(np.concatenate, zip(*found)))


def _search(table: pa.Table) -> pa.Table:
    """Near words of each word, among those that agree outside the same stretch of letters."""
    table = table.sort_by([(c, "ascending") for c in ("key", "shorter", "low", "high", "word")]).combine_chunks()
    shorter, low, high, key, n = (table.column(c).to_numpy() for c in ("shorter", "low", "high", "key", "n"))
    words = table.column("word").to_pylist()
    starts = np.cumsum([0, *map(len, words)])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    new = np.zeros(len(words), bool)
    for values in (key, shorter, low, high):
        new[1:] |= values[1:] != values[:-1]
    a, b, place = one_edit_apart(codes, starts, np.cumsum(new))
    # a pair may meet in several groups, but counts in one: by its shorter word and where the words part
    lengths = np.diff(starts)
    place = np.minimum(place, shorter[a] - 1)
    own = (np.minimum(lengths[a], lengths[b]) == shorter[a]) & (low[a] <= place) & (place < high[a])
    a, b = a[own], b[own]
    order = np.lexsort((b, -n[b], a))  # words of a group are in code-point order
    a, b = a[order], b[order]
    heads = np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)])
    take = table.column("word").take
    return pa.table({"word": take(pa.array(a[heads])), "near": np.diff(np.append(heads, len(a))), "form_n": n[b[heads]], "form": take(pa.array(b[heads]))})


def _meetings(words: DataFrame, crowd: int) -> DataFrame:
    """Each word under the keys by which its near words meet it.

    A key is all of a word but the letters from ``low`` to ``high``, for pairs
    whose shorter word has ``shorter`` letters.  Those letters are one half of
    the word at first, and are halved again as long as more than ``crowd``
    words share a key.
    """
    size = F.char_length("word")
    halves = lambda: F.explode(F.array(F.struct("low", F.col("middle").alias("high")), F.struct(F.col("middle").alias("low"), "high"))).alias("part")
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int").alias("middle")

    def keyed(rows: DataFrame) -> DataFrame:
        split = rows.select("word", "n", "shorter", "low", "high", middle).select("word", "n", "shorter", halves()).select("word", "n", "shorter", "part.*")
        rest = F.substring("word", F.lit(1), F.col("low")), F.substring("word", size - F.col("shorter") + F.col("high") + 1, F.col("shorter"))
        return split.withColumn("key", F.xxhash64("shorter", "low", "high", *rest))

    split = keyed(words.select("word", "n", F.explode(F.array(size - 1, size)).alias("shorter")).withColumns({"low": F.lit(0), "high": F.col("shorter")}))
    done = None
    while True:
        split = cut_lineage(split)
        crowded = cut_lineage(split.where("high - low > 1").groupBy("key").count().where(F.col("count") > crowd).select("key"))
        if crowded.isEmpty():
            return done.unionByName(split) if done else split
        quiet = split.join(crowded, "key", "left_anti")
        done = done.unionByName(quiet) if done else quiet
        split = keyed(split.join(crowded, "key", "left_semi"))


def group_variants(words: DataFrame, ratio: int = 5, crowd: int = 20_000) -> DataFrame:
    """Find the usual form of each word.

    ``words`` has distinct words and their number of occurrences ``n``.  Two
    words are near if they differ by one inserted, deleted or replaced letter.
    A word's ``form`` is its most frequent near word (the first in code-point
    order of several), if that occurs at least ``ratio`` times as often, else
    null.  Returns ``word``, ``form``, ``root`` (the end of the way from form
    to form, the word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    Null words are left out; other columns are ignored.
    """
    words = cut_lineage(words.select("word", F.col("n").cast("long").alias("n")).dropna())
    meetings = _meetings(words, crowd)
    tasks = max(1, meetings.count() // crowd)
    searched = meetings.withColumn("task", F.pmod("key", F.lit(tasks))).groupBy("task").applyInArrow(_search, "word string, near long, form_n long, form string")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")).alias("best")
    near = searched.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    usual = F.col("best.form_n") >= ratio * F.col("n")
    forms = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form_n")).alias("form_n")
    ))

    # every step is to a more frequent word, so ways are short; each turn doubles the step
    roots = cut_lineage(forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return forms.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
