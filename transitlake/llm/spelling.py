"""Spelling variants: words one edit apart, and the usual form of a rare word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grams of more words than this are lengthened, so that the words of a list can be compared pair by pair.
LIST = 16


def lower_words(documents: DataFrame, shortest: int) -> DataFrame:
    """``doc_id`` and ``word`` of each run of at least ``shortest`` Latin letters, A-Z lower-cased."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"[a-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))).alias("word"))


def outer_grams() -> Column:
    """Hash of the grams left and right of a word's gap.

    A gap is counted in the shorter word of a pair; the longer one has a letter
    more there, so the right gram is counted from the end.
    """
    right = F.col("length") - F.col("end")
    left = F.substring("word", F.lit(1), F.col("start"))
    return F.xxhash64("length", "start", "end", left, F.substring("word", F.char_length("word") - right + 1, right))


def gram_lists(words: DataFrame) -> DataFrame:
    """Lists of words that share all their grams but one.

    A word is cut into grams. One edit changes one gram only, so two words one
    edit apart share all the others: those on both sides of the changed gram,
    which is the gap of their list. A word starts with two grams. Where the
    grams beside a gap are frequent among all words, the gap is halved, and the
    grams beside it grow, until the list is short or the gap is one letter.
    Returns ``word``, ``longer`` and ``key``; ``longer`` marks words that have a
    letter more than the list's ``length``.
    """
    roles = F.array(*[F.struct((F.char_length("word") - k).alias("length"), F.lit(bool(k)).alias("longer")) for k in (0, 1)])
    open_gaps = words.select("word", F.inline(roles)).withColumns({"start": F.lit(0), "end": F.col("length")})
    lists = []
    while True:
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        halves = F.array(F.struct(F.col("start").alias("start"), middle.alias("end")), F.struct(middle.alias("start"), F.col("end").alias("end")))
        cut = open_gaps.select("word", "length", "longer", F.inline(halves)).where("start < end").withColumn("key", outer_grams())
        dictionary = cut.groupBy("key").agg(F.count("*").alias("n"), F.count_if(~F.col("longer")).alias("shorter"))
        found = cut.join(dictionary.where("n > 1 and shorter > 0").select("key", "n"), "key").checkpoint()
        short = (F.col("n") <= LIST) | (F.col("end") - F.col("start") <= 1)
        lists.append(found.where(short).select("word", "longer", "key"))
        open_gaps = found.where(~short)
        if open_gaps.isEmpty():
            return reduce(DataFrame.unionByName, lists)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``), in both orders, of different words one inserted, deleted or replaced letter apart."""
    lists = gram_lists(words)
    pair = (F.col("l.key") == F.col("r.key")) & (F.col("r.longer") | (F.col("l.word") < F.col("r.word")))
    found = lists.where("not longer").alias("l").join(lists.alias("r"), pair & (F.levenshtein("l.word", "r.word", 1) == 1))
    found = found.select(F.col("l.word").alias("a"), F.col("r.word").alias("b")).distinct()
    return found.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def spelling_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """The usual form of every ``word`` with ``shortest`` letters and ``least`` occurrences or more.

    ``occurrences`` has a row for each occurrence; null words and other columns
    are ignored. Returns for each word its occurrences ``n``, the number
    ``n_near`` of words one edit away, the most frequent of them as ``form`` if
    it is ``factor`` times as frequent (ties: the first in code-point order),
    with its occurrences ``form_n``, and ``root``, the last word that forms of
    forms lead to, or the word itself.
    """
    counted = occurrences.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    words = counted.where(F.col("n") >= least).checkpoint()
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("b"), "n"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best"))
    usual = -F.col("best.less") >= F.col("n") * factor
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.b")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    ).checkpoint()

    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken; a form is always more frequent, so chains end
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(onward, "root", "left").checkpoint()
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            break
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
