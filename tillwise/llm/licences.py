"""Finding licences and licence notices in texts.

Two searches, both made of built-in functions only:

* Phrases such as "apache license" are counted wherever their words stand
  consecutively.
* Notices are recognised by their rarest words.  How rare a word is follows from
  the documents that hold it, counted over the whole corpus.  The rarest words of
  each notice are kept with their places in it; each occurrence of one in a text
  votes for the place where the notice would have to begin.  A notice counts where
  enough votes agree, give or take a few words, and where its key phrases stand in
  their places too.  So a notice may have changed words, but not another version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.url_rules import LOWER, UPPER
from tillwise.session import ensure_checkpoint_dir

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Licence notices: label, text and the phrases that must be there; in lower case without
#: punctuation.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at", ["apache license", "version 2"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license", "version 2"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["redistribution and use"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa 4"]),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", ["gnu general public license version 2"]),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", ["permission to use copy"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ["permission is hereby granted"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
]
GNU_LICENCES = [
    ("gpl-2.0", "general", "2"), ("gpl-3.0", "general", "3"), ("lgpl-2.0", "library general", "2"), ("lgpl-2.0", "lesser general", "2"),
    ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3.0", "lesser general", "3"), ("agpl-3.0", "affero general", "3"),
]
#: How the headers of source files name licence and version.
GNU_HEADERS = [
    ("gnu {} public license as published by the free software foundation either version {} of the license", "version {} of"),
    ("gnu {} public license as published by the free software foundation version {} of the license", "version {} of"),
    ("gnu {} public license version {} as published by the free software foundation", "version {} as"),
]
CREATIVE_COMMONS = {
    "by": ["attribution"], "by-sa": ["attribution sharealike"], "by-nc": ["attribution noncommercial"],
    "by-nd": ["attribution noderivatives", "attribution noderivs"], "by-nc-sa": ["attribution noncommercial sharealike"],
    "by-nc-nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs"],
}
NOTICES += [
    (label, header.format(name, version), [f"gnu {name} public license", key.format(version)])
    for label, name, version in GNU_LICENCES for header, key in GNU_HEADERS
]
NOTICES += [
    (f"cc-{code}-{version}", f"creative commons {name} {number}", ["creative commons", f"{name} {number}"])
    for code, names in CREATIVE_COMMONS.items() for name in names for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    for number in [version.replace(".", " ")]
]
#: Texts without any of these hold no notice.
OPENINGS = sorted({keys[0] for _, _, keys in NOTICES})
#: Rarest words of a notice that are looked up, the share of them that must agree on a
#: place, and how many words further on or back they may stand.
RARE_WORDS = 5
LEAST_SHARE = 0.6
SLACK = 4


def word_line(text: Column) -> Column:
    """The words of a text (A-Z lower-cased; digits, letters and non-ASCII
    characters) with one space before, between and after them."""
    line = F.regexp_replace(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(F.coalesce(line, F.lit(""))), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def _has(line: Column, phrase: str) -> Column:
    return F.contains(line, F.lit(f" {phrase} "))


def _places(line: Column, phrase: str) -> Column:
    """Number of places of a phrase, and the word numbers of the first and last."""
    parts = F.split(line, f" (?={phrase} )")
    return F.when(_has(line, phrase), F.struct(
        (F.size(parts) - 1).cast("bigint").alias("n"),
        _spaces(F.get(parts, F.lit(0))).alias("first"),
        (_spaces(line) - 1 - _spaces(F.element_at(parts, -1))).alias("last"),
    ))


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``n_base`` (places of
    all phrases), ``first_word`` and ``last_word`` (where the first and last of
    them start), ``base_labels``, ``labels`` (with those of notices) and
    ``score``, the share of a notice's rare words found in place, or 1 where
    only a phrase was found, or 0.

    A null or empty text has no words.  Rows may share a ``key`` or have none; each is
    judged by its own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = docs.select(F.col(key).alias("key"), word_line(F.col(text)).alias("line"))
    base = {label: _places(F.col("line"), phrase) for phrase, label in PHRASES.items()}
    at = [F.col(f"at_{label}") for label in base]
    may_have = reduce(Column.__or__, [_has(F.col("line"), phrase) for phrase in OPENINGS])
    vocabulary = F.array(*[F.lit(word) for word in sorted({word for _, notice, _ in NOTICES for word in notice.split()})])
    # Stored once, so that no later step has to read the texts again and rows keep their number.
    scanned = lines.select(
        "key", "line", may_have.alias("may_have"), F.array_intersect(F.split("line", " "), vocabulary).alias("own"),
        *[places.alias(f"at_{label}") for label, places in base.items()],
    ).select(
        F.monotonically_increasing_id().alias("row"), "key", "own",
        F.when(F.col("line") == "  ", F.lit(0)).otherwise(_spaces(F.col("line")) - 1).cast("bigint").alias("n_words"),
        reduce(Column.__add__, [F.coalesce(a["n"], F.lit(0)) for a in at]).cast("bigint").alias("n_base"),
        F.least(*[a["first"] for a in at]).alias("first_word"),
        F.greatest(*[a["last"] for a in at]).alias("last_word"),
        F.array_compact(F.array(*[F.when(a.isNotNull(), F.lit(label)) for label, a in zip(base, at)])).alias("base"),
        F.when(F.col("may_have"), F.col("line")).alias("line"),
    ).checkpoint()
    counts = {row["word"]: row["count"] for row in scanned.select(F.explode("own").alias("word")).groupBy("word").count().collect()}
    notices = _notices(scanned.where(F.col("line").isNotNull()), counts)
    labels = F.array_sort(F.array_union("base", F.coalesce("notices", F.array().cast("array<string>"))))
    return scanned.join(notices, "row", "left").select(
        F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.coalesce("share", F.when(F.col("n_base") > 0, F.lit(1.0)), F.lit(0.0)).alias("score"),
    )


def postings(counts: dict[str, int]) -> list[tuple[int, str, int, bool]]:
    """Number of the notice, word or pair of neighbouring words, place, and whether it
    belongs to a key phrase, for all that is looked up.  ``counts`` tells in how many
    texts a word occurs."""
    found = []
    for number, (_, notice, keys) in enumerate(NOTICES):
        words = notice.split()
        # A word that no text has can't tell where a notice is.
        rare = sorted({*words}, key=lambda word: (word not in counts, counts.get(word), words.index(word)))[:RARE_WORDS]
        found += [(number, word, words.index(word), False) for word in rare]
        for phrase in map(str.split, keys):
            start = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
            found += [(number, f"{a} {b}", start + i, True) for i, (a, b) in enumerate(zip(phrase, phrase[1:]))]
    return found


def _notices(lines: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Labels and best share of each text (``row`` and ``line``) that holds a notice."""
    spark = lines.sparkSession
    index = postings(counts)
    sizes = [(n, label, *[sum(p[0] == n and p[3] == key for p in index) for key in (False, True)]) for n, (label, _, _) in enumerate(NOTICES)]
    known = spark.createDataFrame(index, "notice int, token string, place int, in_key boolean")
    sizes = spark.createDataFrame(sizes, "notice int, label string, n_rare int, n_keys int")
    words = lines.select("row", F.split(F.trim("line"), " ").alias("words"))
    # Each word, alone and with the next one.
    words = words.select("row", F.posexplode(F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))).alias("at", "word"))
    tokens = F.explode(F.array("word.words", F.concat("word.words", F.lit(" "), F.coalesce("word.next", F.lit("")))))
    votes = words.select("row", "at", tokens.alias("token")).join(F.broadcast(known), "token")
    # Two rows of stretches, shifted by half, so that near votes share one of them.
    shift = F.explode(F.array(F.lit(0), F.lit(SLACK))).alias("shift")
    votes = votes.select("row", "notice", "place", "in_key", (F.col("at") - F.col("place")).alias("start"), shift)
    stretch = F.floor((F.col("start") + F.col("shift")) / (2 * SLACK)).alias("stretch")
    agreed = votes.groupBy("row", "notice", "shift", stretch).agg(*[
        F.count_distinct(F.when(F.col("in_key") == key, F.col("place"))).alias(name) for key, name in ((False, "rare"), (True, "keys"))
    ]).join(F.broadcast(sizes), "notice").withColumn("share", F.col("rare") / F.col("n_rare"))
    return agreed.where((F.col("share") >= LEAST_SHARE) & (F.col("keys") == F.col("n_keys"))).groupBy("row").agg(
        F.collect_set("label").alias("notices"), F.max("share").alias("share")
    )
