"""Find licence notices by word bigrams in common with known notices.

Each line, paragraph and sentence of a text is compared with every template of
about its length. So is each run of as many words as a template has that starts
at one of its bigrams, which finds notices in the middle of other words. The Dice coefficient of two bigram sets is twice the shared
bigrams over the sum of both sizes. It cannot reach the threshold if one set
is much larger than the other, so the sizes alone rule out most pairs.

A match also holds a fixed share of its template's bigrams. It can't miss all
of a large enough choice of them, so texts without any of these are passed over.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import let, whole_rows


def _gnu(work: str, name: str, version: str, mark: str = ";") -> str:
    """The header that the GNU licences ask for at the top of each file."""
    return (
        f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
    )


#: Names of licences, and notices that commonly stand for them. Full texts are known by their titles.
TEMPLATES: dict[str, Sequence[str]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "BSD": (
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu("program", "General Public License", "2"),
        "GNU General Public License Version 2, June 1991",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu("program", "General Public License", "3", ":"),
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _gnu("library", "Lesser General Public License", "2.1"),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _gnu("program", "Lesser General Public License", "3", ":"),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _gnu("program", "Affero General Public License", "3", ":"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
        "Eclipse Public License - v 1.0",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "proprietary": ("All rights reserved.",),
}


def _bigrams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _needed(bigrams: Sequence[str], min_dice: float) -> list[str]:
    """Bigrams of a template of which every match holds one; long ones, as they are rare."""
    shared = math.ceil(min_dice / (2 - min_dice) * len(bigrams) - 1e-9)
    return sorted(bigrams, key=lambda b: (-len(b), b))[: len(bigrams) - shared + 1]


def _template_column(templates: Mapping[str, Sequence[str]], min_dice: float) -> Column:
    def one(name: str, notice: str) -> Column:
        bigrams = _bigrams(notice)
        return F.struct(
            F.lit(name).alias("licence"),
            F.array(*map(F.lit, bigrams)).alias("bigrams"),
            F.array(*map(F.lit, _needed(bigrams, min_dice))).alias("needed"),
            F.lit(len(re.sub(r"[\W_]+", " ", notice).split())).alias("words"),
        )

    return F.array(*[one(name, notice) for name, notices in templates.items() for notice in notices])


_MATCHES = "array<struct<unit:string,place:int,notice:string,first:int,last:int,best:struct<dice:double,licence:string>>>"


def find_licences(
    docs: DataFrame,
    text: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """One row per piece of text that matches a template, with the best match.

    Returns the input row as ``doc``, ``unit`` (``line``, ``paragraph``,
    ``sentence`` or ``words``), ``place`` (its number from 0; for ``words``, that
    of the first word), ``notice`` (its words in lower case), ``licence`` and
    ``dice``. Equal scores go to the name that sorts last. Paragraphs stand
    between blank lines; one of a single line counts as a line only. Sentences
    and words inside a larger match of the same licence are left out, and runs of
    words never overlap. Null texts and units of fewer than two words match nothing.
    """
    known = [_bigrams(n) for notices in templates.values() for n in notices]
    # Dice >= d needs sizes within a factor of (2 - d) / d.
    ratio = (2 - min_dice) / min_dice
    fewest, most = min(map(len, known)) / ratio, max(map(len, known)) * ratio
    needed = sorted({b for bigrams in known for b in _needed(bigrams, min_dice)})
    table = _template_column(templates, min_dice)

    def dice(bigrams: Column, t: Column) -> Column:
        return 2 * F.size(F.array_intersect(bigrams, t["bigrams"])) / (F.size(bigrams) + F.size(t["bigrams"]))

    def best_match(bigrams: Column) -> Column:
        n = F.size(bigrams)
        likely = F.filter(table, lambda t: F.size(t["bigrams"]).between(n / ratio, n * ratio))
        scored = F.transform(likely, lambda t: F.struct(dice(bigrams, t).alias("dice"), t["licence"].alias("licence")))
        return F.when(n.between(fewest, most), F.array_max(scored))

    def pairs(words: Column) -> Column:
        rest = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest), lambda a, b: F.concat_ws(" ", a, b))

    def matched(unit: str, pieces: Column, tested: Callable[[Column], Column] = lambda u: u) -> Column:
        """Matches among consecutive pieces of the text, with the numbers of their first and last words."""

        def in_pieces(pieces: Column) -> Column:
            def one(piece: Column, place: Column) -> Column:
                def scored(notice: Column) -> Column:
                    # A unit has at least as many letters as its words, and no more bigrams than letters.
                    bigrams = F.array_distinct(let(F.split(notice, " "), pairs))
                    score = F.when(F.length(notice) > fewest, let(bigrams, best_match))
                    return F.struct(F.lit(unit).alias("unit"), place.alias("place"), notice.alias("notice"), score.alias("best"))

                return let(tested(piece), scored)

            def located(sizes: Column) -> Column:
                def with_words(m: Column) -> Column:
                    first = F.aggregate(F.slice(sizes, F.lit(1), m["place"]), F.lit(0), lambda total, n: total + n)
                    last = first + F.get(sizes, m["place"]) - 1
                    return F.struct(m["unit"], m["place"], m["notice"], first.alias("first"), last.alias("last"), m["best"])

                return F.transform(F.filter(F.transform(pieces, one), lambda m: m["best"]["dice"] >= min_dice), with_words)

            return let(F.transform(pieces, lambda u: F.size(F.regexp_extract_all(u, F.lit(r"[^ \n]+"), F.lit(0)))), located)

        return let(pieces, in_pieces).cast(_MATCHES)

    def runs(words: Column, bigrams: Column) -> Column:
        """Runs of a template's number of words that match it, the best of those that overlap."""

        def of_template(t: Column, places: Column) -> Column:
            sure = F.filter(places, lambda i: F.array_contains(t["needed"], F.get(bigrams, i)))

            def near(sure: Column) -> Column:
                starts = F.filter(
                    places,
                    lambda i: F.exists(sure, lambda p: p.between(i, i + t["words"] - 2)) & F.array_contains(t["bigrams"], F.get(bigrams, i)),
                )
                return F.transform(
                    starts,
                    lambda i: F.struct(
                        dice(F.array_distinct(F.slice(bigrams, i + 1, t["words"] - 1)), t).alias("dice"),
                        t["words"].alias("words"),
                        (-i).alias("before"),
                        t["licence"].alias("licence"),
                    ),
                )

            return F.filter(let(sure, near), lambda m: m["dice"] >= min_dice)

        def row(m: Column) -> Column:
            first, last = -m["before"], F.least(m["words"] - m["before"], F.size(words)) - 1
            notice = F.array_join(F.slice(words, first + 1, m["words"]), " ")
            return F.struct(F.lit("words"), first, notice, first, last, F.struct(m["dice"], m["licence"]))

        def apart(kept: Column, m: Column) -> Column:
            clash = F.exists(kept, lambda k: (k["first"] <= m["last"]) & (m["first"] <= k["last"]))
            return F.when(clash, kept).otherwise(F.array_append(kept, m))

        every = sorted({b for bigrams in known for b in bigrams})
        places = F.filter(F.sequence(F.lit(0), F.size(bigrams) - 1), lambda i: F.get(bigrams, i).isin(every))
        found = let(places, lambda places: F.flatten(F.transform(table, lambda t: of_template(t, places))))
        ranked = F.transform(F.sort_array(found, asc=False), row).cast(_MATCHES)
        return F.aggregate(ranked, F.array().cast(_MATCHES), apart)

    def with_smaller(larger: Column, smaller: Column) -> Column:
        def fresh(larger: Column) -> Column:
            def inside(m: Column, k: Column) -> Column:
                return (k["first"] <= m["first"]) & (m["last"] <= k["last"]) & (k["best"]["licence"] == m["best"]["licence"])

            return F.concat(larger, F.filter(smaller, lambda m: ~F.exists(larger, lambda k: inside(m, k))))

        return let(larger, fresh)

    def plain(value: Column) -> Column:
        return F.regexp_replace(value, r"[^\p{L}\p{N}\n]+", " ")

    def all_matches(low: Column, clean: Column, words: Column, bigrams: Column) -> Column:
        def joined(u: Column) -> Column:
            return F.trim(F.regexp_replace(u, r"\s+", " "))

        lines = F.transform(F.split(clean, "\n"), lambda u: F.trim(u))
        blocks = F.split(clean, r"\n\s*\n")
        sentences = F.transform(F.split(low, r"[.!?]+\s+|\n\s*\n"), lambda u: joined(plain(u)))
        of_lines = F.concat(
            matched("line", lines),
            matched("paragraph", blocks, lambda u: F.when(F.contains(F.trim(u, F.lit(" \n")), F.lit("\n")), joined(u)).otherwise("")),
        )
        return with_smaller(with_smaller(of_lines, matched("sentence", sentences)), runs(words, bigrams))

    def in_text(low: Column) -> Column:
        def in_clean(clean: Column) -> Column:
            def in_words(words: Column) -> Column:
                def in_bigrams(bigrams: Column) -> Column:
                    likely = F.exists(bigrams, lambda b: b.isin(needed))
                    return F.when(likely, all_matches(low, clean, words, bigrams))

                return let(pairs(words), in_bigrams)

            return let(F.split(F.trim(clean, F.lit(" \n")), r"[ \n]+"), in_words)

        return let(plain(low), in_clean)

    found = whole_rows(docs, carry, found=let(F.lower(F.coalesce(docs[text], F.lit(""))), in_text)).select("doc", F.inline_outer("found"))
    return found.filter(F.col("best").isNotNull()).select("doc", "unit", "place", "notice", "best.licence", "best.dice")
