"""Find license notices in texts, also where words were added, lost or changed.

Every pair of neighbouring words of a text is joined with the pairs of known
notices. Pairs that stand at the same distance in text and notice lie on one
diagonal, and a copy of a notice puts nearly all its pairs on one. An inserted
or missing word moves the rest to the next diagonal, so neighbouring ones are
merged. A merged group is a find when it holds enough of the notice and is not
much longer. In short notices one word is a large part, so there one added or
changed word is allowed, as long as the words that name the license are whole.

All steps are Spark expressions and joins with the small table of notices.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



class Notice(NamedTuple):
    """Known wording and its label. A ``phrase`` only counts word for word.

    ``name`` is the part of the text that tells the license from others.
    """

    label: str
    text: str
    phrase: bool = False
    name: str = ""


PHRASES = [
    Notice("mit", "mit license", True),
    Notice("apache", "apache license", True),
    Notice("gpl", "general public license", True),
]

# Opening words of common licenses and the short notices that name them.
NOTICES = [
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
    ),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", name="Apache License, Version 2"),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    Notice(
        "gpl-3.0", "licensed under the GNU General Public License, version 3", name="General Public License, version 3"
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Notice("cc-by", "Licensed under CC BY 4.0", name="CC BY"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", name="CC BY-SA"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", name="CC BY-NC"),
    # Without these, their texts would pass for one of the above with a word added.
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", name="CC BY-ND"),
    Notice("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", name="CC BY-NC-SA"),
    Notice("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", name="CC BY-NC-ND"),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks the one extra row that every text keeps, found or not.
_ROW = 0
# Word pairs that one changed word takes away.
_ONE_WORD = 2
# Finds before and after one that can stand at the same place.
_NEAR = 64


def _words(text: Column) -> Column:
    """Runs of letters and digits, A-Z lowered and other letters as they are or lowered."""
    # These two are the only other characters whose lower case is an ASCII letter.
    odd = text.rlike(r"[\u0130\u212A]")
    lowered = F.when(odd, F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), _SEPARATORS), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """Hash of each word with the next."""
    return F.transform(
        F.when(F.size(words) > 1, F.sequence(F.lit(0), F.size(words) - 2)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)),
    )


def _notice_pairs(spark, notices: list[Notice]) -> DataFrame:
    """One row per pair of words of each notice, ``named`` if in its name, and one for ``_ROW``."""
    rows = [
        F.struct(F.lit(i).alias("notice"), F.lit(n.text).alias("text"), F.lit(n.name).alias("name")) for i, n in enumerate(notices)
    ]
    words = spark.range(1).select(F.inline(F.array(*rows))).select(
        "notice", _words(F.col("text")).alias("words"), _pairs(_words(F.col("name"))).alias("name")
    )
    pairs = words.select("notice", "name", F.posexplode(_pairs(F.col("words"))).alias("at", "pair")).select(
        "notice", "at", "pair", F.array_contains("name", F.col("pair")).alias("named")
    )
    marker = spark.range(1).select(
        F.lit(-1).alias("notice"), F.lit(-1).alias("at"), F.lit(_ROW).cast("long").alias("pair"), F.lit(False).alias("named")
    )
    return pairs.union(marker)


def find_licenses(
    documents: DataFrame,
    notices: list[Notice] | None = None,
    *,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
    least_share: float = 0.85,
    shift: int = 2,
) -> DataFrame:
    """One row per document: the ``keep`` columns, ``n_words`` and ``finds``.

    ``finds`` lists the notices found, by first word: ``label``, ``phrase``,
    ``first_word`` and ``last_word`` (counted from 0) and ``share``, the part
    of the notice's word pairs that is there. Diagonals up to ``shift`` words
    apart are merged; a find needs ``least_share`` of the notice and at most
    twice its length. Phrases have to be there word for word. A notice in which
    one word is more than the rest of that share may still have one word added
    or changed outside its name, unless a notice with a larger share stands at
    the same place.

    NULL and empty texts have no words and no finds. Repeated documents each
    get their own row. ``keep`` may name any columns, except the added ones.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    spark = documents.sparkSession
    known = _notice_pairs(spark, notices)
    sizes = known.groupBy("notice").agg(
        F.count(F.lit(1)).alias("pairs"), F.collect_set(F.when(F.col("named"), F.col("at"))).alias("name")
    )
    about = F.array(*(F.struct(F.lit(n.label).alias("label"), F.lit(n.phrase).alias("phrase")) for n in notices))

    narrow = documents.select(
        F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), _words(F.col(text)).alias("words")
    )
    pairs = narrow.select(
        "row",
        "kept",
        F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(_ROW).cast("long")), _pairs(F.col("words")))).alias("place", "pair"),
    )
    # The table of notices has a fixed size: the word pairs of the texts above.
    votes = (
        pairs.join(F.broadcast(known.drop("named")), "pair")
        .withColumn("word", F.col("place").cast("long") - 1)
        .groupBy("row", "kept", "n_words", "notice", (F.col("word") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("ats"), F.min("word").alias("first"), F.max("word").alias("last"))
    )

    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    phrase = F.coalesce(F.get(about, F.col("notice"))["phrase"], F.lit(True))
    apart = F.when(phrase, F.lit(1)).otherwise(
        (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(along) > shift).cast("int")
    )
    merged = (
        votes.withColumn("apart", apart)
        .withColumn("group", F.sum("apart").over(along))
        .groupBy("row", "kept", "n_words", "notice", "group")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
            F.min("first").alias("first_word"),
            (F.max("last") + 1).alias("last_word"),
        )
        .join(F.broadcast(sizes), "notice")
    )
    share = F.size("ats") / F.col("pairs")
    one_word = ~phrase & (F.size("ats") >= F.col("pairs") - _ONE_WORD) & (F.size(F.array_except("name", "ats")) == 0)
    good = (
        (F.col("notice") >= 0)
        & ((share >= F.when(phrase, 1.0).otherwise(least_share)) | one_word)
        & (F.col("last_word") - F.col("first_word") <= 2 * F.col("pairs"))
    )
    label = F.get(about, F.col("notice"))
    find = F.struct(
        "first_word", "last_word", label["label"].alias("label"), label["phrase"].alias("phrase"), share.alias("share")
    )

    def beaten(x: Column, i: Column) -> Column:
        near = F.slice("finds", F.greatest(i + 1 - _NEAR, F.lit(1)), F.lit(2 * _NEAR + 1))
        return F.exists(
            near,
            lambda y: ~y["phrase"]
            & (y["share"] > x["share"])
            & (y["first_word"] <= x["last_word"])
            & (y["last_word"] >= x["first_word"]),
        )

    return (
        merged.groupBy("row", "kept", "n_words")
        .agg(F.sort_array(F.collect_list(F.when(good, find))).alias("finds"))
        .withColumn("finds", F.filter("finds", lambda x, i: (x["share"] >= least_share) | ~beaten(x, i)))
        .select("kept.*", "n_words", "finds")
    )
