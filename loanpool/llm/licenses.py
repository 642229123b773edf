"""Recognise software and content licences in texts by their sentences.

Known licence sentences are looked up, in a normalised form, one by one; the
sequence of sentences found is then matched against licence rules in order. Rules
for full texts come before those for single sentences, and sentences that a rule
has used are not used again. Sentences that put something under a licence by name,
and SPDX lines, state every licence they name.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Sentence identifier and the normalised sentence (a pattern: lower case, words divided by one blank).
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": r"the software is provided as is without warranty of any kind .*",
    "mit-liability": r"in no event shall the authors or copyright holders be liable for any claim .*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-endorse": r"(3 )?neither the name of .* may be used to endorse or promote products .*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted .*",
    "apache-2-comply": r"you may not use this file except in compliance with the license",
    "mpl-2-text": r"this source code form is subject to the terms of the mozilla public license v(ersion)? ?2 0",
    "cc0-title": r".*cc0 1 0 universal.*",
    "public-domain": r".*dedicated to the public domain.*",
    "reserved": r"all rights reserved",
}

# Licence and the sentences that state it, in their order in the text; the first rule that fits wins.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl-2-text",)),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-grant",)),
    ("BSD", ("bsd-grant",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("public-domain",)),
    ("All-rights-reserved", ("reserved",)),
)

# Sentences that name licences are identified by this and the licence.
NAMES = "names "

# What puts something under a licence, in normalised text; one of the verbs, or the word licence, is always there.
VERBS = ("licensed", "licenced", "released", "distributed", "available", "published", "provided", "offered", "modify", "redistribute")
PUT_UNDER = re.compile(rf"(?<!not )\b(?:(?:{'|'.join(VERBS)})(?: it| them)? under|(?P<state>is|are) under) ")
# Words before a licence's name and between two names.
BETWEEN = (r"(?P<between>(?:(?:the|an?|of|terms|conditions|and|or|either|both|as|well|following|licen[cs]es?|version|v?\d+|"
           r"international|unported|universal|public) )*)")
VERSION = r"(?: (?:version |v ?)?(?P<{0}>\d(?: \d)?)\b)?"
NAMED = re.compile(BETWEEN + "(?:" + "|".join((
    r"(?P<gnu>(?:gnu )?(?:(?:affero |lesser |library )?general public licen[cs]e(?: [al]?gpl)?|[al]?gpl(?=v?\d?\b)(?: licen[cs]e)?))"
    r"(?: as published by the free software foundation)?(?: either)?(?: ?(?:version |v ?)?(?P<gnu_version>\d(?: \d)?)\b)?"
    r"(?: of the (?:gnu [a-z ]*?)?licen[cs]e)?(?P<later> or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)?",
    r"(?P<apache>apache)(?: software)?(?: licen[cs]e)?(?: version| v)? ?v?2(?: 0)?\b",
    r"(?P<old_apache>apache)(?: software)? licen[cs]e",
    r"(?P<mit>mit|expat)\b",
    r"(?P<bsd>(?:(?:new|modified|revised|simplified|original|(?:2|3|two|three) clause) )*bsd(?: (?:2|3|two|three) clause)?)\b",
    r"(?P<isc>isc)\b",
    r"(?P<mpl>mozilla public licen[cs]e|mpl)" + VERSION.format("mpl_version"),
    r"(?P<cc0>cc0|cc zero|creative commons zero)\b",
    r"(?:cc|creative commons) (?:by|attribution)\b(?P<cc>(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv[a-z]*(?: works)?)\b)*)",
)) + r")(?: |$)")

SPDX = re.compile(r"SPDX[\s-]+License[\s-]+Identifier\s*:?[ \t]*(?P<licenses>[( \t]*[\w.+:-]+[) \t]*(?:\b(?:AND|OR|WITH)\b[( \t]*[\w.+:-]+[) \t]*)*)", re.I)

# A piece of a text ends at an end mark or a line end. SPDX lines and "v. 2" are not divided.
PIECE = re.compile(r"[^\n]*?(?:SPDX-License-Identifier[^\n]*(?P<spdx>\n|$)|(?P<end>(?:(?<!\Wv)\.|[!?:;])(?=\s|$))|\n|$)", re.I)
# What goes on with the sentence before it after a colon or semicolon, as in the usual GNU notice.
GOES_ON = re.compile(r"[\s#*/;-]*(?:either\s+version|you\s+(?:can|may)\s+redistribute)", re.I)
NOT_MARKS = re.compile(r"[^\s#*/;:-]")
NOT_WORD = re.compile(r"[\W_]+")
OR_LATER = re.compile(r"(?<=\d)\+")
JOINED_LINES = 12

FOUND = "struct<licenses:array<string>,sentences:array<struct<sentence:string,start:int,end:int>>>"


@lru_cache(maxsize=1)
def _sentence_pattern() -> re.Pattern:
    return re.compile("|".join(f"(?P<s{i}>{pattern})" for i, pattern in enumerate(SENTENCES.values())))


@lru_cache(maxsize=1)
def hints() -> tuple[str, ...]:
    """Words of which every known sentence holds one; most texts hold none and are done at once."""
    needed = set()
    for pattern in SENTENCES.values():
        always = re.sub(r"\([^()]*\)\??", " ", pattern)
        needed.add(max(re.findall("[a-z]+", always), key=len))
    return tuple(sorted(needed | {*VERBS, "license", "licence", "spdx"}))


def may_hold_license(text: str) -> bool:
    lower = text.lower()
    return any(word in lower for word in hints())


def normalised(text: str) -> str:
    """Lower-case words divided by one blank; a plus sign after a version means "or later"."""
    return NOT_WORD.sub(" ", OR_LATER.sub(" or later ", text.lower())).strip()


def identify(sentence: str) -> str | None:
    """The identifier of a known sentence, whatever its case, punctuation and spacing."""
    match = _sentence_pattern().fullmatch(normalised(sentence))
    return list(SENTENCES)[int(match.lastgroup[1:])] if match else None


def _license(name: re.Match) -> str:
    """The licence that a match of ``NAMED`` names, with its version where it is told."""
    if gnu := name["gnu"]:
        family = "AGPL" if gnu.startswith(("agpl", "gnu agpl")) or "affero" in gnu else (
            "LGPL" if gnu.startswith(("lgpl", "gnu lgpl")) or "lesser" in gnu or "library" in gnu else "GPL")
        before = re.search(r"version (\d(?: \d)?) (or (?:any )?later (?:version )?)?of the $", name["between"])
        version = name["gnu_version"] or before and before[1]
        later = name["later"] or before and before[2]
        return family + (f"-{version.replace(' ', '.') if ' ' in version else version + '.0'}" + "-or-later" * bool(later) if version else "")
    if bsd := name["bsd"]:
        return "BSD" + ("-3-Clause" if re.search("3|three|new|modified|revised", bsd) else "-2-Clause" if re.search("2|two|simplified", bsd) else "")
    if name["mpl"]:
        return "MPL" + (f"-{name['mpl_version'][0]}.{name['mpl_version'][2:] or 0}" if name["mpl_version"] else "")
    if name["cc"] is not None:
        return "CC-BY" + "".join(f"-{short}" for short, long in (("NC", "nc|non"), ("SA", "sa|share"), ("ND", "nd|no ?d"))
                                 if re.search(rf" (?:{long})", name["cc"]))
    return next(license_name for group, license_name in (("apache", "Apache-2.0"), ("old_apache", "Apache"), ("mit", "MIT"), ("isc", "ISC"),
                                                         ("cc0", "CC0-1.0")) if name[group])


def licenses_named(words: str, before: int) -> list[str]:
    """Licences that normalised ``words`` put something under, where the verb starts in the first ``before`` characters."""
    named, last_mention = [], max(words.rfind(" license"), words.rfind(" licence"))
    for verb in PUT_UNDER.finditer(words):
        if verb.start() >= before:
            break
        if verb["state"] and verb.end() > last_mention + 1:
            continue
        at = verb.end()
        while name := NAMED.match(words, at):
            named.append(_license(name))
            at = name.end()
    return list(dict.fromkeys(named))


def spdx_licenses(line: str) -> list[str]:
    """The licences of an SPDX line; an exception stays with its licence."""
    found = SPDX.search(line)
    names = re.split(r"\s+(?:AND|OR)\s+", re.sub(r"[()]", " ", found["licenses"]), flags=re.I) if found else []
    names = [" ".join(name.split()).rstrip(".:-") for name in names]
    return [name for name in dict.fromkeys(names) if name and name.upper() not in ("NONE", "NOASSERTION")]


def sentences_of(text: str) -> list[tuple[str, int, int]]:
    """Known licence sentences with their place in the text.

    A sentence ends at a full stop or similar, or at a line end; lines without an
    end mark may go on, so up to a dozen of them are also tried together. A sentence
    that names several licences comes once for each.
    """
    pieces = [(*m.span(), m["end"] is not None, m["spdx"] is not None) for m in PIECE.finditer(text) if NOT_MARKS.search(m[0])]
    for i, (start, end, ended, spdx) in enumerate(pieces[:-1]):
        if ended and text[end - 1] in ":;" and GOES_ON.match(text, *pieces[i + 1][:2]):
            pieces[i] = (start, end, False, spdx)
    found, i = [], 0
    while i < len(pieces):
        start, first_end, _, spdx = pieces[i]
        best, named, named_end = None, spdx_licenses(text[start:first_end]) if spdx else [], first_end
        first = len(normalised(text[start:first_end]))
        for j in range(i, i if spdx else min(i + JOINED_LINES, len(pieces))):
            _, end, ended, other = pieces[j]
            if other:
                break
            if name := identify(text[start:end]):
                best = (name, j, end)
            names = licenses_named(normalised(text[start:end]), first)
            if names != named:
                named, named_end = names, end
            if ended:
                break
        place = start + len(text[start:first_end]) - len(text[start:first_end].lstrip())
        if best:
            found.append((best[0], place, best[2]))
        else:
            found += [(NAMES + name, place, named_end) for name in named]
        i = best[1] + 1 if best else i + 1
    return found


def match_rules(names: list[str]) -> list[str]:
    """Licences stated by a sequence of sentence identifiers, in order of their first sentence."""
    free = [(i, name) for i, name in enumerate(names) if not name.startswith(NAMES)]
    licenses = [(i, name.removeprefix(NAMES)) for i, name in enumerate(names) if name.startswith(NAMES)]
    for license_name, wanted in RULES:
        while True:
            used, rest = [], iter(free)
            for name in wanted:
                at = next((x for x in rest if x[1] == name), None)
                if at is None:
                    break
                used.append(at)
            if len(used) < len(wanted):
                break
            licenses.append((used[0][0], license_name))
            free = [x for x in free if x not in used]
    return list(dict.fromkeys(name for _, name in sorted(licenses)))


def with_licenses(docs: DataFrame, into: str = "found") -> DataFrame:
    """``docs`` with a struct ``into``: the distinct ``licenses`` and the known ``sentences`` with their places.

    Both are empty for null and empty texts and for texts without a licence. Places
    count code points of the original text. Repeated rows are each scanned.
    """
    arrow = to_arrow_type(T.DataType.fromDDL(FOUND))

    def scan(text: str | None) -> dict:
        found = sentences_of(text) if text and may_hold_license(text) else []
        return {"licenses": match_rules([name for name, _, _ in found]),
                "sentences": [{"sentence": name, "start": a, "end": b} for name, a, b in found]}

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py()) for t in texts], type=arrow)

    return docs.withColumn(into, find(F.col("text")))
