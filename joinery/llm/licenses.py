"""License notices in documents, found by an exact join of text blocks with notice templates.

A template matches a block that holds enough of its distinct words. Words are
ordered by how many documents hold them, rarest first, so a block can only match
if it shares one of the few rarest words of a template; positions in that order
and sizes rule out most of the rest before anything is compared in full.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words: ASCII other than lower-case letters and digits.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
SEPARATOR_CHARS = "".join(chr(c) for c in range(128) if not re.match("[0-9a-z]", chr(c)))

# Phrases that name a license wherever their words stand in a row: (label, phrase).
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]

# License notices as they are published: (label, family, text). Of a family, only the fullest match in a block counts.
NOTICES = [
    ("mit", "mit", "Released under the MIT License."),
    ("mit", "mit", "Licensed under the MIT License."),
    ("mit", "mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                   "associated documentation files, to deal in the Software without restriction, including without "
                   "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
                   "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                   "following conditions: The above copyright notice and this permission notice shall be included in all "
                   "copies or substantial portions of the Software."),
    ("isc", "isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                   "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("apache-2", "apache", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                           "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                   "that the following conditions are met: Redistributions of source code must retain the above copyright "
                   "notice, this list of conditions and the following disclaimer."),
    ("gpl-2", "gnu", "Licensed under the GNU General Public License, version 2."),
    ("gpl-3", "gnu", "Licensed under the GNU General Public License, version 3."),
    ("lgpl-2.1", "gnu", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl-3", "gnu", "Licensed under the GNU Lesser General Public License, version 3."),
    ("agpl-3", "gnu", "Licensed under the GNU Affero General Public License, version 3."),
    ("gpl-2", "gnu", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                     "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("gpl-3", "gnu", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                     "by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."),
    ("lgpl-3", "gnu", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                      "published by the Free Software Foundation; either version 3 of the License, or (at your option) any "
                      "later version."),
    ("lgpl-2.1", "gnu", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
                        "later version."),
    ("agpl-3", "gnu", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                      "published by the Free Software Foundation; either version 3 of the License, or (at your option) any "
                      "later version."),
    ("mpl-2", "mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                     "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("cc-by", "cc", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "cc", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nd", "cc", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nc", "cc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-sa", "cc", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "cc", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by", "cc", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "cc", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "cc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc-sa", "cc", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("unlicense", "unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "reserved", "All rights reserved."),
]


def words_of(text: str | Column) -> Column:
    """The words of a text, A-Z lower-cased; none for a null or empty one.

    Only ASCII words can match a template, so the two other letters whose lower
    case is ASCII are replaced by ones that have none.
    """
    text = F.coalesce(text, F.lit(""))
    for letter, other in (("\u212a", "\u0138"), ("\u0130", "\u0131")):  # Kelvin sign and dotted I
        text = F.replace(text, F.lit(letter), F.lit(other))
    return F.array_remove(F.split(F.btrim(F.lower(text), F.lit(SEPARATOR_CHARS)), f"[{SEPARATORS}]+"), "")


def template_words(text: str) -> list[str]:
    return sorted(set(re.findall(f"[^{SEPARATORS}]+", text.lower())))


def mark_phrases(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """``docs``, which hold ``words``, with n_words, n_base, first_word, last_word and the array base."""
    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    docs = docs.withColumn("joined", joined)

    def places_of(parts: list[str]) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                        lambda i: reduce(and_, (F.get("words", i + k) == word for k, word in enumerate(parts))))

    # Only texts that hold a phrase are gone through word by word.
    held = [F.contains("joined", F.lit(f" {phrase} ")) for _, phrase in phrases]
    places = [F.when(found, places_of(phrase.split())).otherwise(F.array().cast("array<int>")) for found, (_, phrase) in zip(held, phrases)]
    names = [F.when(found, F.lit(label)) for found, (label, _) in zip(held, phrases)]
    docs = docs.select("*", F.flatten(F.array(*places)).alias("places"), F.array_distinct(F.array_compact(F.array(*names))).alias("base"))
    return (docs.select("*", F.size("words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"))
            .drop("words", "joined", "places"))


def template_index(docs: DataFrame, notices: list[tuple[str, str, str]], percent: int) -> tuple[list[str], list[tuple]]:
    """(all template words, rarest first; inverted index of the templates' rarest words).

    An index row holds: word, its place in the template, the template's words
    in global order, how many of them a block needs, the length of its blocks, label and family.
    Only counts of template words leave the executors.
    """
    vocabulary = sorted({word for *_, text in notices for word in template_words(text)})
    held = docs.select(F.explode_outer(F.array_intersect(F.lit(vocabulary), "words")).alias("word"))
    counts = dict(held.filter("word is not null").groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    rank, rows = {word: i for i, word in enumerate(order)}, []
    for label, family, text in notices:
        own = sorted(template_words(text), key=rank.get)
        need = -(-len(own) * percent // 100)
        length = len(re.findall(f"[^{SEPARATORS}]+", text.lower()))
        span = 2 << max(length - 1, 3).bit_length()
        rows += [(word, i, own, need, span, label, family) for i, word in enumerate(own[:len(own) - need + 1])]
    return order, rows


def match_notices(docs: DataFrame, keys: list[str], notices: list[tuple[str, str, str]] = NOTICES, percent: int = 90) -> DataFrame:
    """(``keys``, found, score): labels of the templates that a block of each document holds, and the best containment.

    A block is a run of ``span`` words, ``span`` being twice the template's length
    rounded up to a power of two; blocks begin every half span, so a passage as long as
    the template always lies whole in one. It matches if it holds ``percent`` of the
    template's distinct words. ``docs`` hold the array ``words``; those without a match give no row.
    """
    order, rows = template_index(docs, notices, percent)
    index = docs.sparkSession.createDataFrame(
        rows, "word string, place int, template array<string>, need int, span int, label string, family string")
    half = F.col("span") / 2
    block = F.floor(F.col("pos") / half).cast("int")
    # An outer explode is not preceded by a filter that would split the text once more.
    near = (docs.select(*keys, "words", F.posexplode_outer("words").alias("pos", "word"))
            .join(F.broadcast(index), "word")
            .select("*", F.explode(F.array(block - 1, block)).alias("block")).filter("block >= 0"))
    # An intersection keeps the order of its first list, so these are the block's template words, rarest first.
    held = F.array_intersect(F.lit(order), F.slice("words", (F.col("block") * half).cast("int") + 1, F.col("span")))
    near = near.withColumn("held", held).drop("words")
    place = F.array_position("held", F.col("word")) - 1
    # Words before a shared one are not shared, if it is the first; so no more than the shorter rest can be.
    possible = F.least(F.size("template") - F.col("place"), F.size("held") - place)
    near = (near.filter((F.size("held") >= F.col("need")) & (possible >= F.col("need")))
            .withColumn("common", F.size(F.array_intersect("template", "held"))).filter("common >= need"))
    best = F.max(F.struct("common", (F.col("common") / F.size("template")).alias("score"), "label")).alias("best")
    return (near.groupBy(*keys, "family", "span", "block").agg(best)
            .groupBy(*keys).agg(F.collect_set("best.label").alias("found"), F.max("best.score").alias("score")))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, percent: int = 90) -> DataFrame:
    """The licenses that each document names or quotes.

    Returns doc_id, n_words, the places of ``PHRASES`` (n_base, first_word and
    last_word, words counted from 0, the last two null without any), base_labels from
    these phrases, labels with those of matching templates too (both sorted and joined by
    commas), and score: 1 with a phrase, else the best containment of a template, or 0.

    A null text counts as empty. Every row gives one row, also if it repeats another
    or has no doc_id. Texts of any length are read whole; other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), words_of("text").alias("words"))
    base = mark_phrases(docs)
    matches = match_notices(docs, ["doc_id", "text_key"], notices, percent).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    both = base.join(matches, base["doc_id"].eqNullSafe(matches["id"]) & (base["text_key"] == matches["key"]), "left")
    found = F.coalesce("found", F.array().cast("array<string>"))
    return both.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                       F.array_join(F.array_sort("base"), ",").alias("base_labels"),
                       F.array_join(F.array_sort(F.array_union("base", found)), ",").alias("labels"),
                       F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
