"""Find licences in texts by the sentences they are made of.

Every sentence is normalised to lower-case words and looked up among the known licence
sentences.  The identifiers found in a text, in order, are then matched against rules:
each rule is an ordered sequence of identifiers that states one licence.  So a licence is
recognised from its wording whatever its line breaks and punctuation, and a stray common
sentence alone proves nothing unless a rule says so.  Known sentences are cut into pieces
in the same way as the texts, since some hold a colon or semicolon.

All of it is column expressions on one row at a time, without a shuffle.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import text_of

# Sentences of well-known licences and licence notices, by identifier.
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "mit-notice-next": (
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in "
        "all copies or substantial portions of the Software."
    ),
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-advertising": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement:"
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted."
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "boost-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
        "permit third-parties to whom the Software is furnished to do so, all subject to the following:"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "lgpl-title": "GNU LESSER GENERAL PUBLIC LICENSE",
    "gnu3-date": "Version 3, 29 June 2007",
    "cc0-dedicated": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide."
    ),
    "cc0-title": "CC0 1.0 Universal",
    "cc0-purpose": "Statement of Purpose",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0.",
    "cc-by-name": "Licensed under CC BY 4.0.",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0.",
    "reserved": "All rights reserved.",
}

# Ordered sentence identifiers that state a licence (SPDX identifiers, or PROPRIETARY).
PROPRIETARY = "proprietary"
RULES = [
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice-next")),
    ("Apache-2.0", ("apache-name",)),
    ("Apache-2.0", ("apache-grant", "apache-use")),
    ("BSD-2-Clause", ("bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-4-Clause", ("bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense",)),
    ("MPL-2.0", ("mpl-form",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("LGPL-3.0-only", ("lgpl-title", "gnu3-date")),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("CC0-1.0", ("cc0-title", "cc0-purpose")),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)),
    ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)),
    (PROPRIETARY, ("reserved",)),
]

# The GNU notices differ in name and version.  They begin with "<program> is free software",
# which is left out because every program puts its own name there.
_FREE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
for _spdx, _name, _version in (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
):
    for _form, _ending, _extent in (
        ("free", ", either version {} of the License, or (at your option) any later version.", "or-later"),
        ("free-cut", "; either version {} of the License, or (at your option) any later version.", "or-later"),
        ("only", ", version {} of the License.", "only"),
        ("only-cut", "; version {} of the License.", "only"),
        ("only-short", ", version {}.", "only"),
    ):
        _id = f"{_spdx.lower()}-{_form}"
        SENTENCES[_id] = _FREE.format(_name) + _ending.format(_version)
        RULES.append((f"{_spdx}-{_extent}", (_id,)))
    _id = f"{_spdx.lower()}-only-inside"
    SENTENCES[_id] = _FREE.format(f"{_name} version {_version}") + "."
    RULES.append((f"{_spdx}-only", (_id,)))

# Short notices that name the licence.
for _spdx, _name in (
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("GPL-2.0-only", "the GNU General Public License, version 2"),
    ("LGPL-2.1-only", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
):
    for _form in ("Licensed", "Released", "This work is licensed"):
        _id = f"{_spdx.lower()}-{_form.split()[0].lower()}"
        SENTENCES[_id] = f"{_form} under {_name}."
        RULES.append((_spdx, (_id,)))

#: Every rule has a sentence with one of these, so texts without them state no known licence.
HINT = r"(?i)licen[cs]|permission|redistributions|reserved|unencumbered|neighboring|CC0"
_AFTER_MARK = r"(?<=[.;:!?])\s+"
# Whose name may not endorse products differs from text to text.
_WHOSE_NAME = "^.* (?=to endorse or promote products derived from this software)"


def _pieces(sentence: str) -> list[str]:
    """The normalised pieces that :func:`sentences_of` cuts a known sentence into."""
    words = (" ".join(re.findall("[a-z0-9]+", piece.lower())) for piece in re.split(_AFTER_MARK, sentence))
    return [re.sub(_WHOSE_NAME, "", piece) for piece in words]


def _inner_breaks() -> str:
    """A pattern for line breaks before a capital letter that fall inside a known sentence."""
    following: dict[str, set[str]] = {}
    for sentence in SENTENCES.values():
        words = re.findall("[A-Za-z0-9]+", sentence)
        for word, after in zip(words, words[1:]):
            if after[0].isupper():
                following.setdefault(word, set()).add(after)
    gap = r"[^\p{L}\p{N}\n]"
    return "|".join(
        rf"(?<=\b{word}{gap}{{0,4}})\n{gap}*(?:{'|'.join(sorted(after))})\b" for word, after in sorted(following.items())
    )


_CUT = rf"{_AFTER_MARK}|(?=\n)(?!{_inner_breaks()})\n\s*(?=\p{{Lu}}|\n)"


_COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--+)(?=\s|$)[ \t]*"


def _normal(sentence: Column) -> Column:
    """Lower-case words of letters and digits, one space apart."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, _WHOSE_NAME, "")


def without_comment_marks(text: Column) -> Column:
    """``text`` without what marks its lines as comments in source code, so that a bare mark leaves an empty line."""
    return F.regexp_replace(text, _COMMENT_MARK, "")


def sentences_of(text: Column) -> Column:
    """The sentences of a text: cut after closing marks and at empty lines or full lines.

    A single line break inside a sentence does not end it: a line ends one only after a
    closing mark or before a capital letter, unless the words around the break stand side
    by side in a known sentence.
    """
    return F.split(text, _CUT)


def license_matches(docs: DataFrame) -> DataFrame:
    """``doc_id, license, sentence_ids, first_sentence`` for each licence that a text states.

    ``sentence_ids`` is the rule's sequence, and ``first_sentence`` counts the text's sentences
    from 0 to where the first match begins.  A rule matches when its sentences follow each
    other among the text's licence sentences and no longer rule goes on from there.  A text is
    proprietary only when it states no other licence, since many licences come with "All rights
    reserved."  Null, empty and licence-free texts have no rows, and each repeated row is
    reported.  Only ``doc_id`` and ``text`` are read.
    """
    pieces = {i: _pieces(s) for i, s in SENTENCES.items()}
    numbers = {piece: n for n, piece in enumerate(sorted(set(chain.from_iterable(pieces.values()))))}
    known = F.create_map(*map(F.lit, chain.from_iterable(numbers.items())))
    named = F.transform(
        sentences_of(without_comment_marks(text_of("text"))), lambda s, k: F.struct(F.try_element_at(known, _normal(s)).alias("id"), k.alias("at"))
    )
    hinted = docs.filter(F.col("text").rlike(HINT))
    found = hinted.select("doc_id", F.filter(named, lambda x: x["id"].isNotNull()).alias("found"))
    found = found.filter(F.size("found") > 0)

    sequences = [[numbers[piece] for i in ids for piece in pieces[i]] for _, ids in RULES]

    def rule(name: str, ids: tuple[str, ...], sequence: list[int]) -> Column:
        n = len(sequence)
        longer = [s[n] for s in sequences if len(s) > n and s[:n] == sequence]
        return F.struct(
            F.lit(name).alias("license"),
            F.array(*map(F.lit, ids)).alias("sentence_ids"),
            F.array(*map(F.lit, sequence)).alias("sequence"),
            F.array(*map(F.lit, longer)).cast("array<int>").alias("longer"),
        )

    def first_match(r: Column) -> Column:
        n = F.size(r["sequence"])
        here = F.filter(
            "found",
            lambda x, k: (F.transform(F.slice("found", k + 1, n), lambda y: y["id"]) == r["sequence"])
            & ~F.coalesce(F.array_contains(r["longer"], F.get("found", k + n)["id"]), F.lit(False)),
        )
        return F.get(here, F.lit(0))["at"]

    rules = F.array(*(rule(*one, sequence) for one, sequence in zip(RULES, sequences, strict=True)))
    matches = F.transform(
        rules, lambda r: F.struct(r["license"].alias("license"), r["sentence_ids"].alias("sentence_ids"), first_match(r).alias("first_sentence"))
    )
    stated = found.select("doc_id", F.filter(matches, lambda m: m["first_sentence"].isNotNull()).alias("stated"))
    others = F.filter("stated", lambda m: m["license"] != PROPRIETARY)
    return stated.select("doc_id", F.explode(F.when(F.size(others) > 0, others).otherwise(F.col("stated"))).alias("match")).select(
        "doc_id", "match.*"
    )
