"""Spelling variants of a corpus: words that are one edit apart, and the form each one stands for.

Words are looked up in a trie that is a table of edges. A state says how far a word has been
read, at which node it stands and whether it has used its one edit; every level joins all
states with the edges of their nodes. Where a branch holds a single word, the state is settled
by comparing the two words, so long endings need no levels.

Three things keep the states few. Two words one edit apart share the first or the last half of
the longer one, so words enter the trie at half their length, once as they are and once turned
around. There is one trie for each word length, so a state knows whether its edit will be a
replaced or a deleted letter. And an edge knows which letters may follow, so most wrong edits
end where they begin. Each pair is found from its longer or its lower word and then mirrored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.staging import stage

#: Words are maximal runs of these; only A to Z are lower-cased.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Depths of nodes: after every letter at first, then at double the depth each time, so that even
#: a run of a million letters passes few nodes.
DEPTHS = [*range(1, 33), *(1 << i for i in range(6, 31))]


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n``, over whole texts; NULL texts have no words."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{min_length},}}+"), 0)
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _depths(wanted) -> Column:
    return F.filter(F.array(*map(F.lit, DEPTHS)), wanted)


def _letter_bit(text: str, at: Column) -> Column:
    """A bit for the letter behind the first ``at`` letters; 0 behind the last one."""
    letter = F.substring(text, at + 1, F.lit(1))
    return F.when(letter == "", F.lit(0).cast("long")).otherwise(F.pow(F.lit(2.0), F.ascii(letter) % 62).cast("long"))


def _one_edit(text: Column, other: Column, deleted: Column) -> Column:
    """Whether ``text`` becomes ``other`` by one deleted letter or, if not ``deleted``, one replaced letter."""
    longest = F.char_length(other)

    def equal_letters(at: Column, step: Column) -> Column:
        further = at + step
        return F.when((further <= longest) & (F.left(text, further) == F.left(other, further)), further).otherwise(at)

    # Halving steps find the first difference; Levenshtein distances of long texts take quadratic time.
    equal = F.aggregate(F.array(*[F.lit(1 << i) for i in reversed(range(30))]), F.lit(0), equal_letters)
    rest = F.substring(other, equal + F.when(deleted, 1).otherwise(2), longest)
    far = (text != other) & (F.char_length(text) == longest + deleted.cast("int")) & (F.substring(text, equal + 2, longest + 1) == rest)
    return F.when(longest < 64, F.levenshtein(text, other, 1) == 1).otherwise(far)


def _edges(words: DataFrame) -> DataFrame:
    """The tries as a table: for each node and each label below it, how many words go there.

    ``only`` is one of those words, ``ahead`` has the bits of the letters that may follow the
    label. Nodes above half a word are left out: no search for that word starts there.
    """
    depths = _depths(lambda d: (d >= F.col("entry")) & (d < F.col("length")))
    nodes = words.select("turned", "length", "spelled", "n", F.explode(depths).alias("depth"))
    below = F.when(F.col("depth") < 32, F.col("depth") + 1).otherwise(F.col("depth") * 2)
    return nodes.select(
        "*", F.left("spelled", F.col("depth")).alias("node"),
        F.substring("spelled", F.col("depth") + 1, below - F.col("depth")).alias("label"), _letter_bit("spelled", below).alias("next"),
    ).groupBy("depth", "turned", "length", "node", "label").agg(
        F.count("*").alias("words"), F.min("spelled").alias("only"), F.min("n").alias("only_n"), F.bit_or("next").alias("ahead"),
    )


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every state along all edges that it can take with at most one edit.

    Returns the new states. Those that reached a branch with a single word have ended: they carry
    that word as ``near`` if it is one edit away and are dropped otherwise.
    """
    met = states.join(edges.drop("depth"), ["turned", "length", "node"])
    size = F.char_length("label")
    read = lambda more: F.substring("spelled", F.col("place") + 1, size + more)
    same, shorter = F.col("label") == read(0), F.col("length") < F.char_length("spelled")
    passes = lambda text: _one_edit(text, F.col("label"), shorter)
    # Of two words with a replaced letter only the lower one goes on.
    edit = ~same & ~F.col("edited") & F.when(shorter, passes(read(1))).otherwise((F.col("label") > read(0)) & passes(read(0)))
    place = F.col("place") + size + F.when(edit & shorter, 1).otherwise(0)
    moved = met.where(same | edit).withColumns({"place": place, "edited": F.col("edited") | edit, "node": F.concat("node", "label")})
    follows = _letter_bit("spelled", F.col("place"))
    possible = ~F.col("edited") | (follows == 0) | (F.col("ahead").bitwiseAND(follows) != 0)
    alone = F.col("words") == 1
    return moved.where(possible & (~alone | _one_edit(F.col("spelled"), F.col("only"), shorter))).select(
        "turned", "length", "node", "spelled", "n", "place", "edited",
        F.when(alone, F.col("only")).alias("near"), F.when(alone, F.col("only_n")).alias("near_n"),
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced code point.

    :param words: distinct ``word`` of at least four code points, with a number ``n``
    :returns: ``word``, ``near`` and ``near_n``; every pair in both directions
    """
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")
    length = F.char_length("word")
    words = stage(
        words.select("word", "n", length.alias("length"), F.array_max(_depths(lambda d: d <= length / 2)).alias("entry"), both)
        .withColumn("spelled", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word"))).drop("word"),
        partition_by=("entry",),
    )
    edges = stage(_edges(words), partition_by=("depth",))
    lengths = F.explode(F.array(F.col("length"), F.col("length") - 1)).alias("length")
    start = words.select(
        "entry", "turned", "spelled", "n", lengths, F.left("spelled", F.col("entry")).alias("node"),
        F.col("entry").alias("place"), F.lit(False).alias("edited"),
    )
    entries = {r.entry for r in words.select("entry").distinct().collect()}
    levels, last = [], None
    for depth in sorted(r.depth for r in edges.select("depth").distinct().collect()):
        states = start.where(F.col("entry") == depth).drop("entry")
        if last is not None:
            going = last.where("near IS NULL").drop("near", "near_n")
            if depth > max(entries) and going.isEmpty():
                break
            states = states.unionByName(going)
        last = stage(_advance(states, edges.where(F.col("depth") == depth)))
        levels.append(last.where("near IS NOT NULL"))
    if not levels:
        return words.select(*[F.col("spelled").alias(c) for c in ("word", "near")], F.col("n").alias("near_n")).limit(0)
    upright = lambda c: F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    found = reduce(DataFrame.unionByName, levels).select(upright("spelled"), "n", upright("near"), "near_n")
    ends = F.array(F.struct(F.col("spelled").alias("word"), "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("spelled").alias("near"), F.col("n").alias("near_n")))
    return found.distinct().select(F.inline(ends))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one, at double the distance in every round."""
    roots = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stage(roots.join(further, "root", "left"))
        if step.where("further IS NOT NULL").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of a corpus by the spelling they most likely stand for.

    A word's ``form`` is its most frequent near word (ties: the first in code-point order), if that
    is at least ``times`` as frequent as the word itself. Words are maximal runs of Latin letters
    with A to Z in lower case; NULL and empty texts have none, other columns don't matter.

    :param min_length: code points of the shortest words that are grouped, at least 4
    :param min_count: fewest occurrences of a word that is grouped
    :param times: must be more than 1, so that forms never lead back to a word
    :returns: ``word``, ``form`` (or NULL), ``root`` (the last form, the word itself if it has none),
        ``n`` (occurrences), ``n_near`` (number of near words), ``form_n`` (occurrences of the form)
    """
    words = stage(count_words(docs, text, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.minus") >= F.col("n") * times
    grouped = stage(words.join(near, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(strong, -F.col("best.minus")).alias("form_n"),
    ))
    roots = _roots(grouped.where("form IS NOT NULL"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
