"""Licence notices in text by diagonal voting.

Every pair of neighbouring words is joined to the places where licence
templates have the same pair.  A hit votes for a diagonal, the offset between
text and template: a verbatim copy puts all its votes on one, and a word put
in or left out moves the rest to a neighbouring one.  Neighbouring diagonals
are merged, and a template is found if enough of its pairs are there, close
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Short phrases that name a licence wherever they stand verbatim.
PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}
#: Names and notices, found also with small changes.  Words in stars tell a notice from those of other licences and can't be missing.
NOTICES = {
    "agpl": ["affero general public license", "agpl 3 0", "agpl v3", "under the agpl"],
    "apache-2.0": [
        "licensed under the *apache* license version *2* 0",
        "apache license 2 0", "apache license version 2", "apache license v2", "apache org licenses license 2 0",
        "apache 2 0 license", "apache 2 0 licensed", "under apache 2 0", "license apache 2 0", "identifier apache 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    ],
    "artistic-2.0": ["artistic license 2 0", "artistic 2 0"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties",
        "bsd license", "bsd licensed", "bsd style license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd",
    ],
    "bsl-1.0": ["boost software license", "bsl 1 0"],
    "cc-by-nc": [
        "licensed under cc by *nc* 4 0",
        "cc by nc", "attribution noncommercial", "attribution non commercial", "licenses by nc",
    ],
    "cc-by-nd": ["cc by nd", "cc by nc nd", "attribution noderivatives", "attribution no derivatives", "licenses by nd", "licenses by nc nd"],
    "cc-by-sa": ["cc by sa", "cc by nc sa", "attribution sharealike", "attribution share alike", "noncommercial sharealike", "licenses by sa", "licenses by nc sa"],
    "cc0": ["cc0 1 0", "cc0 license", "under cc0", "cc0 public domain", "publicdomain zero"],
    "epl": ["eclipse public license", "epl 2 0", "epl 1 0"],
    "gpl": [
        "free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "gnu gpl", "gpl version 2", "gpl version 3", "gpl v2", "gpl v3", "gpl 2 0", "gpl 3 0", "under the gpl",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "isc license", "license identifier isc",
    ],
    "lgpl": ["lesser general public license", "library general public license", "lgpl 2 1", "lgpl 3 0", "lgpl v3", "under the lgpl"],
    "mit": [
        "released under the *mit* license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise",
        "mit license", "mit licence", "mit licensed", "license mit", "license identifier mit",
    ],
    "mpl": [
        "this source code form is subject to the terms of the *mozilla* public license v 2 0",
        "mozilla public license", "mpl 2 0", "mpl 1 1",
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain", "the unlicense", "license identifier unlicense"],
    "zlib": [
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software",
        "zlib license", "zlib libpng license", "license identifier zlib",
    ],
}

#: ASCII other than digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KELVIN, _OTHER_LETTER = "K", "å"


def template_pairs(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """A row for each word pair of each template, and one (template -1) that stands for the end of any text."""
    rows = [(-1, None, True, 1, 0, "", None, 0, 0)]
    templates = [(label, text, exact) for kind, exact in ((phrases, True), (notices, False)) for label in sorted(kind) for text in kind[label]]
    for number, (label, text, exact) in enumerate(templates):
        starred = [at for at, word in enumerate(text.split()) if word.startswith("*")]
        words = text.replace("*", "").split()
        bits = [1 << starred.index(at) if at in starred else 0 for at in range(len(words))]
        rows += [(number, label, exact, len(words) - 1, at, *pair, bits[at] | bits[at + 1], sum(bits)) for at, pair in enumerate(zip(words, words[1:]))]
    pairs = spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, at int, first string, second string, named int, names int")
    return pairs.withColumn("pair", F.xxhash64("first", "second"))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, list[str]] = PHRASES,
    notices: dict[str, list[str]] = NOTICES,
    coverage: float = 0.75,
    slack: int = 3,
) -> DataFrame:
    """Find licence phrases and notices in every document.

    Templates have two words or more, in lower case (in ``notices``, stars mark
    a word that has to be there).  Returns one row per row of
    ``docs``: the id, ``n_words``, ``n_base`` (places where a phrase stands
    verbatim), ``first_word`` and ``last_word`` (the first and last such place,
    in words from 0; null without one), ``base_labels`` and ``labels`` (phrases
    only, and with notices; distinct, sorted, joined by commas) and ``score``,
    the largest share of a template's word pairs found together.  A notice
    counts from a share of ``coverage``, or, with starred words or ten words and
    more, if at most one word is changed, missing or put in; ``slack`` is how far neighbouring
    diagonals may lie apart.  A null or empty text has no words and a score of
    0.  Repeated rows are scanned each on its own; other columns are ignored.
    """
    # of all non-ASCII letters only the Kelvin sign turns into an ASCII letter in lower case
    lower = F.lower(F.translate(F.coalesce(text_col, F.lit("")), _KELVIN, _OTHER_LETTER))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.concat(F.array_remove(F.split(lower, _SEPARATORS), ""), F.array(F.lit(""))).alias("words"),
    ).withColumn("n_words", F.size("words") - 1)
    pairs = rows.select("row", "id", "n_words", "words", F.posexplode("words").alias("pos", "word")).withColumn(
        "next", F.get("words", F.col("pos") + 1)
    )
    # a few hundred template pairs at most, whatever the size of the corpus
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    hits = pairs.join(templates, F.xxhash64("word", "next") == F.col("pair")).where(
        (F.col("word") == F.col("first")) & F.col("next").eqNullSafe(F.col("second"))
    )

    document, template = ["row", "id", "n_words"], ["template", "label", "exact", "pairs", "names"]
    diagonals = hits.groupBy(*document, *template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("pos").alias("start"), F.max("pos").alias("end"), F.bit_or("named").alias("named")
    )
    ordered = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > slack, F.lit(True))
    verbatim = F.when(F.col("exact") & F.col("label").isNotNull() & (F.col("votes") == F.col("pairs")), F.col("diagonal"))
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(ordered))
        .groupBy(*document, *template, "span")
        .agg(
            F.sum("votes").alias("votes"), (F.max("end") - F.min("start") + 1).alias("length"),
            F.count(verbatim).alias("n_base"), F.min(verbatim).alias("first_word"), F.max(verbatim).alias("last_word"),
            F.max(F.col("votes") == F.col("pairs")).alias("whole"), F.bit_or("named").alias("named"),
        )
        .withColumn("share", F.when(F.col("label").isNull(), 0.0).otherwise(F.least(F.lit(1.0), F.col("votes") / F.greatest("pairs", "length"))))
    )
    base = F.when(F.col("n_base") > 0, F.col("label"))
    # a changed word is missing from two pairs
    nearly = (F.greatest("pairs", "length") - F.col("votes") <= 2) & ((F.col("names") > 0) | (F.col("pairs") >= 9))
    named = F.col("named") == F.col("names")
    notice = F.when(~F.col("exact") & named & (F.col("whole") | (F.col("share") >= coverage) | nearly), F.col("label"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return spans.groupBy(*document).agg(
        F.sum("n_base").alias("n_base"), F.min("first_word").cast("long").alias("first_word"), F.max("last_word").cast("long").alias("last_word"),
        joined(F.collect_set(base)).alias("base_labels"), joined(F.collect_set(F.coalesce(base, notice))).alias("labels"),
        F.max("share").alias("score"),
    ).select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
