"""Recognising licence notices by their sentences.

Each sentence is reduced to its lower-case words and looked up among known
licence sentences. A document thereby becomes a sequence of sentence
identifiers, in which ordered rules, from the most to the least specific, find
whole notices. Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FREE = "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software foundation"
_LATER = "either version {} of the license or at your option any later version"

#: Known sentences of notices and licence texts by identifier, as lower-case words.
SENTENCES = {
    "apache": "licensed under the apache license version 2 0",
    "apache-head": "licensed under the apache license version 2 0 the license",
    "apache-asf": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "mit": "released under the mit license",
    "mit-under": "licensed under the mit license",
    "mit-head": "mit license",
    "mit-the": "the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl3": "this work is licensed under the gnu general public license version 3",
    "gpl-free": f"this program is free software {_FREE.format('general')} {_LATER.format('3')}",
    "lgpl-free": f"this library is free software {_FREE.format('lesser general')} {_LATER.format('3')}",
    "lgpl-program": f"this program is free software {_FREE.format('lesser general')} {_LATER.format('3')}",
    "agpl-free": f"this program is free software {_FREE.format('affero general')} {_LATER.format('3')}",
    "gpl-terms": _FREE.format("general"),
    "lgpl-terms": _FREE.format("lesser general"),
    "later-2": _LATER.format("2"),
    "later-2.1": _LATER.format("2 1"),
    "later-3": _LATER.format("3"),
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "bsd-terms": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mpl2": "this source code form is subject to the terms of the mozilla public license v",
    "epl2": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0",
    "boost": "distributed under the boost software license version 1 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "reserved": "all rights reserved",
}

#: (licence, sentence identifiers in order); an earlier rule takes its sentences before later ones.
#: An empty identifier stands for any other sentences, such as a copyright line.
RULES = [
    *(("Apache-2.0", [head, *rest]) for rest in (["apache-use", "apache-copy"], ["apache-use"], []) for head in ("apache", "apache-head", "apache-asf")),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0", ["gpl3"]),
    ("LGPL-3.0-or-later", ["lgpl-free"]),
    ("LGPL-3.0-or-later", ["lgpl-program"]),
    ("AGPL-3.0-or-later", ["agpl-free"]),
    ("GPL-2.0-or-later", ["gpl-terms", "later-2"]),
    ("GPL-3.0-or-later", ["gpl-terms", "later-3"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "later-2.1"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "later-3"]),
    ("BSD-3-Clause", ["bsd-terms", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-terms", "bsd-source", "bsd-binary"]),
    ("BSD", ["bsd-terms", "bsd-source"]),
    ("BSD", ["bsd-terms"]),
    *(("MIT", [head, *gap, "mit-grant", "mit-notice"]) for head in ("mit-head", "mit-the") for gap in ([""], [])),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-head", "mit-notice"]),
    *(("MIT", [name]) for name in ("mit-grant", "mit-notice", "mit", "mit-under", "mit-head", "mit-the")),
    ("ISC", ["isc"]),
    ("0BSD", ["0bsd"]),
    ("MPL-2.0", ["mpl2"]),
    ("EPL-2.0", ["epl2"]),
    ("BSL-1.0", ["boost"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-work"]),
    ("all rights reserved", ["reserved"]),
]

#: Comment marks and list numbers at the beginning of a line.
LINE_MARKS = r"(?m)^[ \t]*(?:(?://+|/\*+|\*+/?|#+|;+|--+|<!--|%+|[0-9]{1,2}[.)])[ \t]*)+"
#: A line that names a copyright holder is a sentence, with or without a full stop.
HOLDER_LINE = r"(?m)^([ \t]*(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|[0-9]{4})[^\r\n]*)$"
SENTENCE_END = r"[.!?;]+(?=\s|$)|:[ \t]*(?=[\r\n])|(?:\r\n?+|\n)[ \t]*(?:\r\n?+|\n)"


def _identifiers(text):
    """The text as sentence identifiers, each "<name>"; runs of other sentences are one "<>"."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), LINE_MARKS, ""), HOLDER_LINE, "$1\x01")
    marked = F.regexp_replace(F.regexp_replace(plain, SENTENCE_END, "\x01"), r"[\r\n]+", "\x02")
    words = F.regexp_replace(marked, r"[^\p{L}\p{M}\p{N}\x01\x02]+", " ")
    known = F.create_map(*(F.lit(part) for name, words in SENTENCES.items() for part in (words, f"<{name}>")))
    other = lambda words: F.when(F.trim(words) != "", "<>").otherwise("")

    def named(sentence):
        whole = known[F.trim(F.regexp_replace(sentence, r" *\x02 *", " "))]
        lines = F.transform(F.split(sentence, "\x02"), lambda line: F.coalesce(known[F.trim(line)], other(line)))
        return F.coalesce(whole, F.when(sentence.contains("\x02"), F.array_join(lines, "")), other(sentence))

    return F.regexp_replace(F.array_join(F.transform(F.split(words, "\x01"), named), ""), "(?:<>)+", "<>")


def license_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, notices): how often each licence is stated in a document.

    Sentences end at . ! ? or ; before white space, at blank lines and after a
    line that names a copyright holder. They may be wrapped over lines and stand
    in comments; a line that is a known sentence by itself counts without a full
    stop too. Case, punctuation and spacing don't matter. A notice is a rule's
    sentences one after the other, and each sentence counts for one notice only.

    Documents without a notice, with a null text among them, give no rows.
    Repeated rows are counted as documents of their own, other columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select("doc_id", _identifiers(F.col("text")).alias("names")).filter(F.col("names").rlike("<[^>]"))

    def take(state, rule):
        split = F.split(state["left"], rule["names"])
        return F.struct(
            F.array_join(split, "<>").alias("left"),
            F.concat(state["found"], F.array(F.struct(rule["licence"].alias("licence"), (F.size(split) - 1).alias("notices")))).alias("found"),
        )

    rules = F.array(*(
        F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{n}>" for n in names)).alias("names")) for licence, names in RULES
    ))
    start = F.struct(F.col("names").alias("left"), F.array().cast("array<struct<licence:string,notices:int>>").alias("found"))
    found = F.aggregate(rules, start, take, lambda state: F.filter(state["found"], lambda f: f["notices"] > 0))
    per_licence = lambda name: F.aggregate(
        F.filter("found", lambda f: f["licence"] == name), F.lit(0), lambda n, f: n + f["notices"]
    )
    return rows.select("doc_id", found.alias("found")).select(
        "doc_id", F.explode(F.array_distinct(F.transform("found", lambda f: f["licence"]))).alias("licence"), "found"
    ).select("doc_id", "licence", per_licence(F.col("licence")).cast("long").alias("notices"))
