"""Licence notices in documents, found by an exact set-similarity join in Spark SQL functions.

A notice is a set of words.  A run of words in a text is similar to it when it is about as long as the notice and
holds at least the threshold share of its words.  Words are ordered from the rarest in the corpus to the
commonest.  A similar run lacks few of the notice's words, so the rarest one that it holds is among the notice's
first in that order: only the surroundings of these words are compared (prefix filter), and they must hold enough
words from that one on (positional filter).  Only what passes is counted in full.

Every similar place is returned.  Some words of a notice tell it from other notices; a similar run that holds them
all names the licence.  Where a notice's words are all part of a longer notice found at the same place, the longer
one counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import stored

CONTAINMENT = 0.8
#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual wordings of licence notices.  Words in capitals tell a notice from others: a text that names the licence holds them all.
NOTICES = {
    "apache": ["licensed under the APACHE license version 2 0"],
    "bsd": ["REDISTRIBUTION and use in source and BINARY forms with or without MODIFICATION are permitted provided that the following conditions are met"],
    "cc-by": ["licensed under CC BY 4 0", "licensed under a CREATIVE COMMONS ATTRIBUTION 4 0 international license"],
    "cc-by-nc": ["licensed under CC BY NC 4 0", "licensed under a CREATIVE COMMONS ATTRIBUTION NONCOMMERCIAL 4 0 international license"],
    "gpl": ["this work is licensed under the GNU general PUBLIC LICENSE version 3", "this program is free software you can redistribute it and or modify it under the terms of the GNU general PUBLIC LICENSE"],
    "mit": ["released under the MIT LICENSE", "PERMISSION is hereby GRANTED free of CHARGE to any person obtaining a copy of this SOFTWARE and associated documentation files"],
    "mpl": ["this source code form is subject to the terms of the MOZILLA PUBLIC license v 2 0"],
}
#: Everything that parts words once A-Z are lower case.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A run of words in a text, compared with a notice.
RUN = "struct<first:struct<at:int,line:int>,last:struct<at:int,line:int>,overlap:int,told:boolean>"


def lower_ascii(text: Column) -> Column:
    """Lower case that turns no character beyond ASCII into an ASCII one; null counts as empty.

    The Kelvin sign and the dotted capital I are the only characters whose lower case is, or starts with, one.
    """
    kept = F.translate(text, "Kİ", "ĸı")
    return F.lower(F.coalesce(F.when(text.rlike("[Kİ]"), kept).otherwise(text), F.lit("")))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, NOT_WORD), "")


def _phrase_starts(words: Column) -> Column:
    """Place and label of every phrase whose words stand consecutively."""

    def at(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("struct<at:int,label:string>")
        for phrase, label in PHRASES.items():
            *first, last = phrase.split()
            here = word == last
            for k, w in enumerate(reversed(first), 1):
                here = here & (F.get(words, i - k) == w)
            found = F.when(here, F.struct((i - len(first)).alias("at"), F.lit(label).alias("label"))).otherwise(found)
        return found

    return F.array_compact(F.transform(words, at))


def _places(runs: Column) -> Column:
    """The best of the runs that overlap, in order: places are apart, and every run overlaps one of them.

    ``runs`` are ordered by their first word.  A place is chosen among the runs that start before the first of them
    ends, so it overlaps all of those.
    """

    def better(r: Column, best: Column) -> Column:
        rank = lambda x: F.struct(x["overlap"], x["first"]["line"] - x["last"]["line"], x["first"]["at"] - x["last"]["at"], -x["first"]["at"])
        return rank(r) > rank(best)

    def add(found: Column, r: Column) -> Column:
        done, best, end = found["done"], found["best"], found["end"]
        first, last = r["first"]["at"], r["last"]["at"]
        rival, apart = first <= end, best.isNull() | (first > best["last"]["at"])
        return F.struct(
            F.when(apart, F.concat(done, F.array(best))).otherwise(done).alias("done"),
            F.when(apart | (rival & better(r, best)), r).otherwise(best).alias("best"),
            F.when(apart, last).when(rival, F.least(end, last)).otherwise(end).alias("end"),
        )

    none = F.struct(F.array().cast(f"array<{RUN}>").alias("done"), F.lit(None).cast(RUN).alias("best"), F.lit(-1).alias("end"))
    return F.aggregate(runs, none, add, lambda found: F.array_compact(F.concat(found["done"], F.array(found["best"]))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = CONTAINMENT, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns per row ``doc_id``, ``n_words``, ``places`` (start word and label of each phrase, in order),
    ``matches`` (for every notice that names its licence: label, share of its words, first and last line, first
    and last word, counted from 0) and ``similar`` (the same for every place that holds the threshold share of a
    notice's words, whether or not it names the licence).  A null text counts as empty.  Ids may repeat or be
    null; other columns are ignored; an empty table gives an empty result.
    """
    sets = []
    for label, texts in notices.items():
        for text in texts:
            words = sorted(set(text.lower().split()))
            telling = sorted({w.lower() for w in text.split() if w.isupper() and w.isalpha()})
            sets.append((label, words, telling, len(text.split()), math.ceil(round(containment * len(words), 9))))
    vocabulary = sorted({w for _, words, *_ in sets for w in words})
    longest = max(length for *_, length, _ in sets)
    reach = longest + longest // 4

    lowered = docs.select(F.col(id_col).cast("long").alias("doc_id"), lower_ascii(F.col(text_col).cast("string")).alias("text"))
    lines = lowered.withColumn("lines", F.transform(F.split("text", "\n"), words_of))
    # A similar text holds one of any len(words) - need + 1 words of the notice; long words are seldom part of others.
    scarce = [sorted(words, key=len)[need - 1 :] for _, words, _, _, need in sets]
    enough = [reduce(Column.__add__, [F.col("text").contains(w).cast("int") for w in words]) >= need for _, words, _, _, need in sets]
    possible = reduce(Column.__or__, [reduce(Column.__or__, [F.col("text").contains(w) for w in few]) & held for few, held in zip(scarce, enough, strict=True)])
    placed = F.flatten(F.transform("lines", lambda ws, i: F.transform(ws, lambda w: F.struct(i.alias("line"), w.alias("word")))))
    every = F.transform(placed, lambda x, i: F.struct(i.alias("at"), x["line"].alias("line"), x["word"].alias("word")))
    counted = lines.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.aggregate("lines", F.lit(0).cast("long"), lambda n, ws: n + F.size(ws)).alias("n_words"),
        F.when(F.col("text").contains(" license") | F.col("text").rlike("[^a-z]license"), F.flatten("lines")).alias("words"),
        F.when(possible, F.filter(every, lambda x: x["word"].isin(vocabulary))).alias("known"),
    )
    places = F.coalesce(_phrase_starts(F.col("words")), F.array().cast("array<struct<at:int,label:string>>"))
    texts = stored(counted.select("row", "doc_id", "n_words", places.alias("places"), "known"), "license-words")

    words = texts.select(F.explode(F.col("known")["word"]).alias("word"))
    seen = {r["word"]: r["n"] for r in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (seen.get(w, 0), w)))}
    rows = []
    for k, (label, ws, telling, length, need) in enumerate(sets):
        longer = [j for j, (other, more, *_) in enumerate(sets) if other != label and set(ws) < set(more)]
        ordered = sorted(ws, key=order.get)
        rows.extend((ordered[i], k, label, ws, ordered[i:], telling, length + length // 4, need, longer) for i in range(len(ws) - need + 1))
    schema = "rarest string, notice int, label string, words array<string>, rest array<string>, telling array<string>, length int, need int, longer array<int>"
    notice = docs.sparkSession.createDataFrame(rows, schema)

    rarest = sorted({r[0] for r in rows})
    around = F.transform("known", lambda x, i: F.when(x["word"].isin(rarest), F.struct(x["word"].alias("rarest"), x["at"].alias("place"), F.slice("known", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("block"))))
    blocks = texts.where("known is not null").select("row", F.inline(F.array_compact(around)))
    near = F.filter("block", lambda x: (F.abs(x["at"] - F.col("place")) < F.col("length")) & F.array_contains("words", x["word"]))
    pairs = blocks.join(F.broadcast(notice), "rarest").withColumn("near", near)
    pairs = pairs.where(F.size(F.array_intersect(F.col("near")["word"], "rest")) >= F.col("need"))

    # Every run of words that starts here or up to a notice's length before, up to the last word it adds.
    runs = F.transform(F.filter("near", lambda x: x["at"] <= F.col("place")), lambda s: F.filter("near", lambda x: x["at"].between(s["at"], s["at"] + F.col("length") - 1)))

    def measured(run: Column) -> Column:
        held = F.array_distinct(run["word"])
        last = F.array_max(F.transform(held, lambda w: F.element_at(run, F.array_position(run["word"], w).cast("int"))))
        place = lambda x: F.struct(x["at"].alias("at"), x["line"].alias("line"))
        return F.struct(place(run[0]).alias("first"), place(last).alias("last"), F.size(held).alias("overlap"), (F.size(F.array_except("telling", held)) == 0).alias("told"))

    pairs = pairs.select("row", "notice", "label", "longer", "need", F.size("words").alias("size"), F.explode(F.transform(runs, measured)).alias("run")).where("run.overlap >= need")
    found = pairs.groupBy("row", "notice", "label", "longer", "size").agg(F.array_sort(F.collect_set("run")).alias("runs"))

    def blocks_of(runs: Column) -> Column:
        return F.transform(_places(runs), lambda r: F.struct(
            F.col("label"), (r["overlap"] / F.col("size")).alias("share"), r["first"]["line"].alias("first_line"), r["last"]["line"].alias("last_line"),
            r["first"]["at"].alias("first_word"), r["last"]["at"].alias("last_word"), F.col("notice"), F.col("longer"),
        ))

    found = found.select("row", blocks_of(F.col("runs")).alias("similar"), blocks_of(F.filter("runs", lambda r: r["told"])).alias("told"))
    whole = found.groupBy("row").agg(*[F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("similar", "told")])

    def outdone(x: Column) -> Column:
        same_place = lambda y: (y["first_line"] <= x["last_line"]) & (y["last_line"] >= x["first_line"])
        return F.exists("told", lambda y: F.array_contains(x["longer"], y["notice"]) & same_place(y))

    fields = ("label", "share", "first_line", "last_line", "first_word", "last_word")
    shown = lambda blocks: F.transform(blocks, lambda x: F.struct(*(x[c].alias(c) for c in fields)))
    matches = whole.select("row", shown(F.filter("told", lambda x: ~outdone(x))).alias("matches"), shown(F.col("similar")).alias("similar"))
    empty = F.array().cast("array<struct<label:string,share:double,first_line:int,last_line:int,first_word:int,last_word:int>>")
    return texts.join(matches, "row", "left").select("doc_id", "n_words", "places", *[F.coalesce(c, empty).alias(c) for c in ("matches", "similar")])
