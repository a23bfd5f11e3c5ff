"""Licence notices in documents, found by a positional index of their rare words.

The index holds, for every notice known, its rarest words with their places in
it; how rare a word is, is counted over the whole corpus.  A document's words
are looked up there.  Each hit says where in the document the notice would have
to begin, and hits of one notice that agree on this place support each other.
A place counts once several hits agree and the notice's key phrases stand where
they should, word by word.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.sources.tables import read_table

# Characters between words: all of ASCII but digits and small letters, once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 4
LEAST_AGREEING = 2


@dataclass(frozen=True)
class Notice:
    """A licence's usual notice, and the phrases of it without which it does not count."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


NAMED_LICENCES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

NOTICES = (
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ("permission is hereby granted free of charge", "any person obtaining a copy"),
    ),
    Notice("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", ("general public license",)),
    Notice(
        "gpl",
        "redistribute it and or modify it under the terms of the gnu general public license",
        ("general public license",),
    ),
    Notice("lgpl", "under the terms of the gnu lesser general public license", ("lesser general public license",)),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ("source and binary forms", "with or without modification"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        ("distribute this software for any purpose", "with or without fee"),
    ),
    Notice("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by", "under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
)


def text_words(text: str) -> Column:
    """The words of a text in order, with A-Z lower-cased; a null text has none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def word_frequencies(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many rows of ``words`` (one array column) each word of ``vocabulary`` occurs."""
    known = F.array(*map(F.lit, vocabulary))
    found = words.select(F.explode(F.array_intersect(known, words.columns[0])).alias("word"))
    return {r.word: r.n for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def rare_word_index(notices: Sequence[Notice], frequencies: Mapping[str, int]) -> dict[str, list[tuple[int, int]]]:
    """The rarest words of each notice, with (number of the notice, place in it) for each."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        places = list(enumerate(notice.text.split()))
        rarest = sorted(places, key=lambda x: (frequencies.get(x[1], 0), x[1], x[0]))[:INDEXED_WORDS]
        for place, word in rarest:
            index.setdefault(word, []).append((number, place))
    return index


def _stands_at(words: Column, start: Column, phrase: str) -> Column:
    """Whether the words of ``phrase`` stand in ``words`` from ``start``, counted from 0."""
    parts = phrase.split()
    same = [F.get(words, start + k) == part for k, part in enumerate(parts)]
    every = same[0]
    for one in same[1:]:
        every = every & one
    return F.coalesce(every, F.lit(False))


def _named_places(words: Column, phrase: str, label: str) -> Column:
    """Every place where ``phrase`` stands, with its licence, among the places looked up."""
    starts = F.filter("places", lambda i: _stands_at(words, i, phrase))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))


def _is_verified(words: Column, hit: Column, notices: Sequence[Notice]) -> Column:
    """Whether all key phrases of a hit's notice stand at their places."""
    found = F.lit(False)
    for number, notice in enumerate(notices):
        fits = hit["notice"] == number
        for phrase in notice.key_phrases:
            before = f" {notice.text} ".split(f" {phrase} ", 1)[0]
            fits = fits & _stands_at(words, hit["start"] + len(before.split()), phrase)
        found = found | fits
    return found


def find_licences(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, named: Mapping[str, str] = NAMED_LICENCES
) -> DataFrame:
    """Licences of every whole text, by name and by notice.

    Returns one row per row of ``docs``: doc_id; n_words; n_base, the places
    where a phrase of ``named`` stands; first_word and last_word, the first and
    last of these (null if none); base_labels, their licences; labels, those
    and the licences of the notices found; and score, 1 for a named licence,
    else the largest share of a notice's indexed words found in place.  Labels
    are sorted and joined by commas.  Null texts count as empty.  Repeated rows
    and ids, null ones too, keep a row each; further columns are ignored.
    """
    split = docs.select("doc_id", text_words("text").alias("words"))
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    index = rare_word_index(notices, word_frequencies(split.select("words"), vocabulary))
    postings = F.create_map(
        *(
            part
            for word, places in sorted(index.items())
            for part in (
                F.lit(word),
                F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(p).alias("place")) for n, p in places)),
            )
        )
    )
    looked_up = {*index, *(phrase.split()[0] for phrase in named)}
    words = F.col("words")
    marked = split.withColumn(
        "places", F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*sorted(looked_up)), i)))
    )

    def starts_of(place: Column) -> Column:
        found = F.coalesce(postings[F.get(words, place)], F.array().cast("array<struct<notice:int,place:int>>"))
        return F.transform(found, lambda x: F.struct(x["notice"].alias("notice"), (place - x["place"]).alias("start")))

    looked = marked.select(
        "doc_id",
        "words",
        F.concat(*(_named_places(words, phrase, label) for phrase, label in named.items())).alias("base"),
        F.array_sort(F.flatten(F.transform("places", starts_of))).alias("starts"),
    )
    # Equal starts are neighbours now: one that also stands k places on has k more hits that agree.
    agreeing = F.transform(
        "starts",
        lambda x, i: F.struct(
            x["notice"].alias("notice"),
            x["start"].alias("start"),
            sum(
                (F.coalesce(F.get("starts", i + k) == x, F.lit(False)).cast("int") for k in range(1, INDEXED_WORDS)),
                F.lit(1),
            ).alias("hits"),
        ),
    )
    supported = looked.withColumn("found", F.filter(agreeing, lambda x: x["hits"] >= LEAST_AGREEING))
    verified = supported.withColumn("found", F.filter("found", lambda x: _is_verified(words, x, notices)))
    names = F.array(*(F.lit(notice.label) for notice in notices))
    base_labels = F.array_distinct(F.col("base.label"))
    found_labels = F.transform("found", lambda x: F.get(names, x["notice"]))
    share = F.coalesce(F.array_max("found.hits"), F.lit(0)) / F.lit(float(INDEXED_WORDS))
    return verified.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, found_labels)), ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(share).alias("score"),
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named or noticed in every document."""
    return find_licences(read_table(spark, tables_dir, "documents"))
