"""Licences of files: notices compared with templates, then inherited along the folder tree.

Around each word that speaks of licences, the passage that fits a template best is compared with
it by the cosine of their TF-IDF weights. Words beside the passage don't count, and the weights
come from the templates, so a notice gets the same licence in a small and in a large table. A
file without a notice of its own takes the licence of the nearest folder above it that holds a
licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymlytics.llm.storage import stored, with_results

# Names by which licences are called in notices, headers and the titles of their texts.
NAMES = {
    "AFL": ("academic free license",),
    "AGPL": ("gnu affero general public license", "affero general public license", "agpl license", "gnu agpl license"),
    "Apache": ("apache license", "asl license"),
    "Artistic": ("artistic license",),
    "BSD": ("bsd license",),
    "BSD-2-Clause": ("bsd 2 clause license", "bsd two clause license", "simplified bsd license", "freebsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "bsd three clause license", "new bsd license", "modified bsd license", "revised bsd license"),
    "BSL": ("boost license", "bsl license"),
    "CC0": ("cc0", "creative commons zero license"),
    "EPL": ("eclipse public license", "epl license"),
    "EUPL": ("european union public license", "eupl license"),
    "GFDL": ("gnu free documentation license", "gfdl license"),
    "GPL": ("gnu general public license", "general public license", "gpl license", "gnu gpl license"),
    "ISC": ("isc license",),
    "LGPL": ("gnu lesser general public license", "gnu library general public license", "lesser general public license",
             "lgpl license", "gnu lgpl license"),
    "MIT": ("mit license", "expat license"),
    "MPL": ("mozilla public license", "mpl license"),
    "Unlicense": ("unlicense license",),
    "Zlib": ("zlib license",),
} | {f"CC-{short.upper().replace(' ', '-')}": (f"cc {short} license", f"creative commons {long} license", f"creative commons {short} license")
     for short, long in (("by", "attribution"), ("by sa", "attribution sharealike"), ("by nd", "attribution noderivatives"),
                         ("by nc", "attribution noncommercial"), ("by nc sa", "attribution noncommercial sharealike"),
                         ("by nc nd", "attribution noncommercial noderivatives"))}
# Passages of licence texts that often stand without a title.
PASSAGES = {
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it",
}
# Versions that exist of the licences whose name needs one.
VERSIONS = {
    "AFL": ("1.1", "1.2", "2.0", "2.1", "3.0"), "AGPL": ("1.0", "3.0"), "Apache": ("1.0", "1.1", "2.0"), "Artistic": ("1.0", "2.0"),
    "BSL": ("1.0",), "CC0": ("1.0",), "EPL": ("1.0", "2.0"), "EUPL": ("1.0", "1.1", "1.2"), "GFDL": ("1.1", "1.2", "1.3"),
    "GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "MPL": ("1.0", "1.1", "2.0"),
} | {name: ("1.0", "2.0", "2.5", "3.0", "4.0") for name in NAMES if name.startswith("CC-")}

NOTICE = r"(?i)licen[cs]e|public\s+domain|redistribution|permission|cc0"
ANCHORS = frozenset(("license", "domain", "redistribution", "permission", "cc0"))
FILLERS = frozenset(("the", "a", "an", "of", "under", "terms", "version", "v", "identifier", "software", "international", "unported",
                     "spdx", "and", "or", "only", "later"))
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
VERSION_WITHIN = 10  # words between a licence's name and its version, as in the usual GPL header


def terms(text: str) -> list[str]:
    """Words and numbers in order, without fillers; GPLv3 and GPL-3.0 both give gpl and 3."""
    text = re.sub(r"\bmit\b(?!\W+licen)", "with", text)  # the German word, not the institute
    text = re.sub(r"\bshare[- ]alike", "sharealike", re.sub(r"\bnon-?\s?commercial", "noncommercial", text.lower()))
    text = re.sub(r"\bno-?\s?deriv\w*", "noderivatives", re.sub(r"\blicen[cs]e[sd]?\b", "license", text))
    words = re.findall(r"cc0|\d+(?:\.\d+)*|[^\W\d_]+?(?=v?\d)|[^\W\d_]+", text)
    return [re.sub(r"(?<=\d)\.0$", "", w) for w in words if w not in FILLERS]


TEMPLATES = [(name, tuple(terms(text))) for name, texts in NAMES.items() for text in texts]
TEMPLATES += [(name, tuple(terms(text))) for name, text in PASSAGES.items()]
FOUND_IN = Counter(w for _, words in TEMPLATES for w in set(words))
REACH = max(len(words) for _, words in TEMPLATES)


def mass(words: set[str] | frozenset[str]) -> float:
    """Sum of squared weights; a word of no template weighs as much as the rarest ones."""
    return math.fsum((math.log((1 + len(TEMPLATES)) / max(2, 1 + FOUND_IN[w])) + 1) ** 2 for w in words)


TEMPLATE_SETS = [(name, len(words), frozenset(words), mass(set(words))) for name, words in TEMPLATES]


@lru_cache(100_000)
def fits(before: tuple[str, ...], after: tuple[str, ...], least: float) -> list[tuple[float, float, str, int, int]]:
    """(cosine, mass, name, start, end) of the best passage per template that holds the first word of `after`."""
    words, at = before + after, len(before)
    near, out = set(words), []
    for name, length, template, size in TEMPLATE_SETS:
        if mass(near & template) < least**2 * size:  # no passage can reach the cosine
            continue
        best = (0.0, 0)
        for start in range(max(0, at - length + 1), at + 1):
            passage = set(words[start:start + length])
            best = max(best, (round(mass(passage & template) / math.sqrt(mass(passage) * size), 6), -start))
        if best[0] >= least:
            out.append((best[0], size, name, -best[1] - at, -best[1] - at + length))
    return out


def closest_licence(text: str, least: float) -> tuple[str | None, float | None]:
    """(licence, cosine) of the passage most like a template; the first of equals, then the longest."""
    words = terms(text)
    found = []
    for at, word in enumerate(words):
        if word in ANCHORS:
            for cosine, size, name, start, end in fits(tuple(words[max(0, at - REACH):at]), tuple(words[at:at + REACH]), least):
                found.append((cosine, -at, size, name, max(0, at + start), at + end))
    if not found:
        return None, None
    cosine, _, _, name, start, end = max(found)
    if name == "BSD-2-Clause" and any(f[3] == "BSD-3-Clause" for f in found):  # the longer text holds the shorter one
        name = "BSD-3-Clause"
    numbers = {v.removesuffix(".0"): v for v in VERSIONS.get(name, ())}
    places = [*range(start, end), *range(start - 1, max(-1, start - 2), -1), *range(end, min(len(words), end + VERSION_WITHIN))]
    version = next((numbers[words[i]] for i in places if i < len(words) and words[i] in numbers), None)
    return (f"{name}-{version}" if version else name), cosine


def file_licences(files: DataFrame, id_col: str = "file_id", path_col: str = "path", text_col: str = "text",
                  least: float = 0.6) -> DataFrame:
    """file_id, path, licence, similarity, inherited_from: the licence of each file.

    `least` is the cosine from which a notice counts. inherited_from is the folder whose licence
    file decides, null for an own notice; a file with neither has a null licence. Of several
    notices the most similar counts, then the first. A licence named without its version is given
    without one. Null texts have no notice; files without a path inherit nothing. Repeated rows
    stay; other columns are ignored.
    """
    notices = files.select(F.col(id_col).alias("file_id"), F.col(path_col).alias("path"),
                           F.when(F.col(text_col).rlike(NOTICE), F.col(text_col)).alias("notice"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index("notice")).to_pylist()
        best = [closest_licence(text, least) if text else (None, None) for text in texts]
        return [pa.array([n for n, _ in best], pa.string()), pa.array([s for _, s in best], pa.float64())]

    own = stored(with_results(notices, "licence string, similarity double", compute).drop("notice")
                 .withColumn("folder", F.regexp_replace("path", r"/?[^/]*$", "")), "own-licences")
    by_folder = (own.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("folder")
                 .agg(F.max(F.struct("similarity", "licence")).alias("of")))
    # Every folder and those above it; folders are far fewer than files.
    parts = F.split("folder", "/")
    above = (own.select("folder").where("folder is not null").distinct()
             .select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
             .withColumn("ancestor", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")))
    nearest = (above.join(by_folder.withColumnRenamed("folder", "ancestor"), "ancestor").groupBy("folder")
               .agg(F.max(F.struct("depth", "ancestor", "of")).alias("near")))
    inherits = F.col("licence").isNull()
    return own.join(nearest, "folder", "left").select(
        "file_id", "path", F.coalesce("licence", "near.of.licence").alias("licence"),
        F.coalesce("similarity", "near.of.similarity").alias("similarity"),
        F.when(inherits, F.col("near.ancestor")).alias("inherited_from"))
