"""Licences of files, found by text and inherited along directories.

Windows of about a template's length slide over the words of a file, across its lines,
wherever a word speaks of licensing.  They, and a licence file as a whole, are compared
with licence templates by the cosine of sparse TF-IDF vectors; the best template from
``MIN_COSINE`` on is the file's own licence.  Words that name a licence must be there,
and no other version or variant, as notices of different licences are else alike.  A file without one inherits from the
nearest directory above it that holds a licence file.  Directories, not files, are
joined to their ancestors, so a folder with many files costs one row.

Defined results: a file that neither has nor inherits a licence gets null; a null or
empty text has no licence of its own; with several licence files in a directory the
first by name counts; a null path inherits nothing; repeated rows stay.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowform.llm.staging import staged

MIN_COSINE = 0.6
#: Licences and how notices name them.
LICENSES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]
#: Opening sentences of licences, and short names in common use.
SENTENCES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3."),
    ("GPL-2.0", "Licensed under the GPL, version 2."),
    ("GPL-3.0", "Licensed under the GPL, version 3."),
    ("GPL-2.0", "Released under the GNU GPL v2."),
    ("GPL-3.0", "Released under the GNU GPL v3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    *[(name, f"Licensed under {name.replace('-', ' ', 1).replace('-4', ' 4')}.") for name, _ in LICENSES if name.startswith("CC-")],
]
TEMPLATES = SENTENCES + [
    (name, form.format(name=name, title=title)) for name, title in LICENSES
    for form in ("Licensed under the {title}.", "Released under the {title}.", "This work is licensed under the {title}.",
                 "SPDX-License-Identifier: {name}")
]
_WORD = re.compile(r"[a-z0-9]+")
_TELLING = re.compile(r"licen[sc]|permi|redistribut|copyright|spdx|l?a?gpl")
_NAMES = {"mit", "isc", "apache", "gpl", "gnu", "mozilla", "mpl", "bsd", "cc", "cc0", "creative"}
#: Words that tell the licences of one family apart, and other words for them.
_VARIANTS = {"cc": {"nc", "sa", "nd", "cc0"}, "gnu": {"lesser", "affero"}}
_SAME = {"noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd", "lgpl": "lesser", "agpl": "affero"}
_VERSION = re.compile(r"v?([1-9])")
#: Words at the start of a licence file that say which licence it is.
_OPENING = 60
_LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"


def words_of(text: str) -> list[str]:
    return [_SAME.get(w, w) for w in _WORD.findall(text.lower())]


class TemplateIndex:
    """TF-IDF vectors of the templates, and the best match of a text."""

    def __init__(self, templates: Sequence[tuple[str, str]], titles: Sequence[tuple[str, str]] = LICENSES):
        """``titles`` count as notices in licence files only."""
        self.notices = range(len(templates))
        templates = [*templates, *titles]
        counts = [Counter(words_of(text)) for _, text in templates]
        spread = Counter(w for c in counts for w in c)
        self.names = [name for name, _ in templates]
        self.weight = {w: math.log(1 + len(templates) / n) for w, n in spread.items()}
        self.named = [c.keys() & _NAMES for c in counts]
        self.kinds = [_VARIANTS["cc" if c.keys() & {"cc", "cc0", "creative"} or name.startswith("CC") else "gnu"] for (name, _), c in zip(templates, counts)]
        self.variants = [c.keys() & kind for c, kind in zip(counts, self.kinds)]
        self.versions = [_versions(c) for c in counts]
        self.lengths: dict[int, list[int]] = {}
        for k, c in enumerate(counts):
            for length in {c.total(), c.total() * 5 // 4}:
                self.lengths.setdefault(length, []).append(k)
        self.unknown = math.log(1 + len(templates))
        self.postings: dict[str, list[tuple[int, float]]] = {}
        for k, c in enumerate(counts):
            norm = math.sqrt(sum((n * self.weight[w]) ** 2 for w, n in c.items())) or 1.0
            for w, n in c.items():
                self.postings.setdefault(w, []).append((k, n * self.weight[w] / norm))

    def best(self, words: list[str], among: list[int]) -> tuple[float, str | None]:
        """The highest cosine of ``words`` to one of the templates ``among``, and its licence."""
        counts = Counter(words)
        dots = {k: 0.0 for k in among if self.named[k] <= counts.keys()}
        if not dots:
            return 0.0, None
        for w in counts.keys() & self.postings.keys():
            for k, value in self.postings[w]:
                if k in dots:
                    dots[k] += counts[w] * self.weight[w] * value
        norm = math.sqrt(sum((n * self.weight.get(w, self.unknown)) ** 2 for w, n in counts.items())) or 1.0
        k = max(dots, key=lambda k: (dots[k], -k))
        return dots[k] / norm, self.names[k]

    def _fits(self, k: int, near: list[str]) -> bool:
        """Whether ``near`` speaks of the variant of template ``k``, and of no other version."""
        found = _versions(near) if self.versions[k] else set()
        return self.kinds[k].intersection(near) == self.variants[k] and (not found or bool(found & self.versions[k]))

    def scan(self, text: str | None, whole: bool) -> str | None:
        """Licence of the best window; in a licence file, of one that fits the file's opening."""
        lower = (text or "").lower()
        if not whole and not _TELLING.search(lower):
            return None
        words = words_of(lower)
        telling = [k for k, w in enumerate(words) if _TELLING.match(w)]
        if whole:
            telling = telling[:_OPENING]
        possible = {k for k in range(len(self.names)) if self._fits(k, words[:_OPENING])} if whole else self.notices
        found = [self.best(words, sorted(possible))] if whole and possible else []
        for length, among in self.lengths.items():
            among = [k for k in among if k in possible]
            last, step = max(0, len(words) - length), max(1, length // 8)
            for start in sorted({min(k, last) for t in telling for k in range(max(0, t - length + 1), t + 1, step)}) if among else ():
                # a version may follow right after the window
                near = words[start:start + length + 3]
                found.append(self.best(words[start:start + length], [k for k in among if self._fits(k, near)]))
        score, name = max(found, default=(0.0, None), key=lambda s: s[0])
        if name == "BSD-3-Clause" and "disclaimer" in words and "endorse" not in words:
            name = "BSD-2-Clause"  # the same text without the third clause
        return name if score >= MIN_COSINE else None


def _versions(words: Iterable[str]) -> set[str]:
    return {m[1] for w in words if (m := _VERSION.fullmatch(w))}


def _parent(path: Column | str) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", id_col: str = "doc_id",
                  templates: Sequence[tuple[str, str]] = TEMPLATES, titles: Sequence[tuple[str, str]] = LICENSES) -> DataFrame:
    """Return ``id_col``, ``path_col``, ``license`` and ``found_in`` (the file itself or the licence file it inherits from).

    ``templates`` are pairs of a licence and a notice of it, ``titles`` of a licence and its
    name, such as the rows of a table of one's own; add them to those here to know more licences.
    """
    index = TemplateIndex(templates, titles)

    @F.pandas_udf("string")
    def own_license(text: pd.Series, whole: pd.Series) -> pd.Series:
        return pd.Series([index.scan(t, w) for t, w in zip(text, whole)], dtype=object)

    is_license = F.coalesce(F.col(path_col).rlike(_LICENSE_FILE), F.lit(False))
    scanned = staged(files.select(
        F.col(id_col).alias("id"), F.col(path_col).alias("path"), _parent(path_col).alias("folder"),
        is_license.alias("is_license"), own_license(F.col(text_col), is_license).alias("own")), "licenses")
    given = scanned.where("is_license and own is not null").groupBy("folder").agg(F.min(F.struct("path", "own")).alias("given"))
    steps = F.split("folder", "/")
    above = (
        scanned.where("own is null and folder is not null").select("folder").distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
        .select(F.col("folder").alias("below"), "depth", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/").alias("folder"))
    )
    nearest = staged(
        above.join(given, "folder").groupBy("below").agg(F.max_by("given", "depth").alias("given"))
        .select(F.col("below").alias("folder"), "given"), "inherited")
    return scanned.join(nearest, "folder", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), F.coalesce("own", "given.own").alias("license"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("found_in"))
