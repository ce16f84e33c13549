"""Words that are probably misspelt forms of a much more frequent word.

All words are spelled into a trie that is kept as a table: one row for each edge
from a node over a letter to the next node. A word looks for its neighbours, the
words one edit away, by a frontier of states (word, node, letters left to read).
The first step makes the one edit and reads the letter after it; every further
step joins the states with the edges and reads one more letter. A state that has
read the end of its word has arrived at a neighbour.

The trie is kept for the words read forwards and backwards. Either the first half
of a word or its second half is free of the edit, so states start in the middle,
where a node has few edges, and not at the root.

Tables that grow with the words are joined by sorting (`merge`). Spark takes a
table for as small as it was before its words were spelled out, and would send
gigabytes of places to the driver and every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm.textbytes import LOWER, buffers, row_blocks, words
from usersnap.workspace import stored

MIN_LETTERS = 6
MIN_COUNT = 5
#: How much more frequent than a word its form is at least.
FACTOR = 5
#: Words of more letters are compared by halves: their trie would have a level for each letter.
LONG = 40
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 400_000

_END = "$"
_ASCII = np.zeros(256, bool)
_ASCII[[*range(65, 91), *range(97, 123)]] = True
#: First byte of the letters from U+00C0 to U+00FF in UTF-8.
_WIDE = 0xC3


def letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with a space for each byte outside A-Z, a-z and U+00C0 to U+00FF."""
    wide = data == _WIDE
    inside = _ASCII[data] | wide
    inside[1:] |= wide[:-1]
    return np.where(inside, data, np.uint8(32))


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(end - start)])
    taken = data[np.repeat(start - ends[:-1], end - start) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(taken)])


def _merged(held: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        for a, b in row_blocks(offsets):
            begin = offsets[a]
            part = LOWER[letters_only(data[begin : offsets[b]])]
            found = words(part, offsets[a : b + 1] - begin, lower=False)
            wide = np.concatenate([[0], np.cumsum(part == _WIDE)])
            use = found.end - found.start - (wide[found.end] - wide[found.start]) >= MIN_LETTERS
            _, example, count = np.unique(found.hash[use], return_index=True, return_counts=True)
            held.append(pa.table({"word": _strings(part, found.start[use][example], found.end[use][example]), "n": count}))
        if sum(t.num_rows for t in held) > HELD_WORDS:
            held = [_merged(held)]
            if held[0].num_rows > HELD_WORDS // 2:
                yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from _merged(held).combine_chunks().to_batches()


def word_counts(documents: DataFrame) -> DataFrame:
    """Words of all texts and how often each occurs (columns word and n).

    A word is a run of A-Z, a-z and U+00C0 to U+00FF as long as can be, with A-Z
    in lower case. Words below `MIN_LETTERS` letters or `MIN_COUNT` occurrences are
    left out. A NULL text has no words.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _node(letters) -> F.Column:
    return F.xxhash64("side", letters)


def _letter(place) -> F.Column:
    """The letter at a place (from 0) of the word with its end sign."""
    return F.substr("spelled", place + 1, F.lit(1))


def _spelled(listed: DataFrame) -> DataFrame:
    """Each word forwards and backwards, at every place from its middle on."""
    sides = listed.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    spelled = sides.withColumn("letters", F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word")))
    size = F.length("word")
    return spelled.select("word", "side", F.concat("letters", F.lit(_END)).alias("spelled"), size.alias("size"), F.explode(F.sequence(F.floor((size - 1) / 2).cast("int"), size)).alias("at"))


def _edges(places: DataFrame) -> DataFrame:
    """Edges of the trie (node, label, skipped, child).

    An edge has its letter as label. One marked by a star skips any one letter
    first, as a replaced or added letter does.
    """
    node = _node(F.substr("spelled", F.lit(1), F.col("at")))
    plain = F.struct(_letter(F.col("at")).alias("label"), F.lit("").alias("skipped"), _node(F.substr("spelled", F.lit(1), F.col("at") + 1)).alias("child"))
    over = F.struct(F.concat(F.lit("*"), _letter(F.col("at") + 1)).alias("label"), _letter(F.col("at")).alias("skipped"), _node(F.substr("spelled", F.lit(1), F.col("at") + 2)).alias("child"))
    both = F.when(F.col("at") < F.col("size"), F.array(plain, over)).otherwise(F.array(plain))
    return places.select(node.alias("node"), F.explode(both).alias("edge")).select("node", "edge.*").distinct()


def _edits(places: DataFrame) -> DataFrame:
    """What each word asks of the trie when it makes its edit (word, node, label, avoid, rest).

    Of equal letters in a row the last one is added or left out, so that a
    neighbour is not reached several times.
    """
    at, here, following = F.col("at"), _letter(F.col("at")), _letter(F.col("at") + 1)
    # The first half forwards and the second half backwards cover all places of a word once.
    started = places.where(F.when(F.col("side") == 0, at >= F.floor(F.col("size") / 2)).otherwise(at >= F.ceil(F.col("size") / 2)))
    rest = F.substr("spelled", at + 3)
    replace = F.struct(F.concat(F.lit("*"), following).alias("label"), rest.alias("rest"))
    add = F.struct(F.concat(F.lit("*"), here).alias("label"), F.substr("spelled", at + 2).alias("rest"))
    leave_out = F.struct(following.alias("label"), rest.alias("rest"))
    inside = at < F.col("size")
    edits = F.when(inside & (here != following), F.array(replace, add, leave_out)).when(inside, F.array(replace, add)).otherwise(F.array(add))
    return started.select("word", _node(F.substr("spelled", F.lit(1), at)).alias("node"), here.alias("avoid"), F.explode(edits).alias("edit")).select("word", "node", "avoid", "edit.*")


def _alike_in_half(listed: DataFrame) -> DataFrame:
    """Neighbours among long words: one edit leaves one half of the shorter word as it is."""
    size = F.length("word")
    lengths = listed.select("word", F.explode(F.array(size - 1, size)).alias("shorter"))
    head = F.floor(F.col("shorter") / 2).cast("int")
    halves = F.array(F.xxhash64(F.lit(0), F.substr("word", F.lit(1), head)), F.xxhash64(F.lit(1), F.expr("right(word, shorter - cast(floor(shorter / 2) as int))")))
    keyed = stored(lengths.select("word", "shorter", F.explode(halves).alias("half")), "spelling")
    pairs = keyed.join(keyed.withColumnRenamed("word", "near").hint("merge"), ["shorter", "half"]).where("word != near")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()


def near_words(listed: DataFrame) -> DataFrame:
    """All pairs of words (word, near) that differ by one letter added, left out or replaced.

    `listed` has the column word with distinct words of at least two letters. Both
    directions of a pair are returned.
    """
    places = _spelled(listed.where(F.length("word") <= LONG))
    edges = stored(_edges(places), "spelling")
    plain = edges.where("skipped = ''").select("node", "label", "child")
    asked = _edits(places).join(edges.hint("merge"), ["node", "label"]).where("skipped != avoid")
    frontier = stored(asked.select("word", "rest", F.col("child").alias("node")), "spelling")
    arrived = frontier.where("rest = ''")
    while not (left := frontier.where("rest != ''")).isEmpty():
        step = left.select("word", "node", F.substr("rest", F.lit(1), F.lit(1)).alias("label"), F.substr("rest", F.lit(2)).alias("rest"))
        frontier = stored(step.join(plain.hint("merge"), ["node", "label"]).select("word", "rest", F.col("child").alias("node")), "spelling")
        arrived = arrived.unionByName(frontier.where("rest = ''"))
    ends = places.where("at = size").select(_node("spelled").alias("node"), F.col("word").alias("near"))
    # Nodes are told apart by a hash of their letters; the distance itself settles each pair.
    found = arrived.join(ends.hint("merge"), "node").where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    long = listed.where(F.length("word") >= LONG)
    if not long.isEmpty():
        found = found.unionByName(_alike_in_half(long))
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Forms grow `FACTOR`-fold, so the ways are short."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ways.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        ways = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ways


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Each word with the more frequent word that it is probably a misspelling of.

    `counts` has the columns word (distinct) and n. A word's form is its most
    frequent neighbour (ties: the first in code-point order) if that occurs at least
    `FACTOR` times as often. Returns one row per word: word, form, root (the last word
    when forms are followed; the word itself without a form), n, n_near (number of
    neighbours) and form_n. An empty table gives no rows.
    """
    counts = stored(counts.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "spelling")
    pairs = near_words(counts.select("word"))
    sized = pairs.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    nearest = sized.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counts.join(nearest.hint("merge"), "word", "left")
    is_form = -F.col("best.n") >= FACTOR * F.col("n")
    known = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling")
    roots = _roots(known.where("form is not null"))
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_counts(spark.read.parquet(f"{tables}/documents.parquet")))
