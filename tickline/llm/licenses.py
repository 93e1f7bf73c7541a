"""Find licence notices in texts by their sentences.

Texts are compared word by word, in lower case. Known licence sentences have identifiers; a
licence is recognised where the identifiers of one of its rules follow each other, whatever
stands between them. A sentence may begin with any line and end with any line, so notices are
found wrapped, in comments and under headings. It never runs on over a blank line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

#: Licence sentences by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "mit-notice": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software.",
    "mit-0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                   'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                   "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                   "copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl2-only-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
                       "as published by the Free Software Foundation.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl11-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");",
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "unlicense-notice": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
}

#: GNU licences: name, title and version in "you can redistribute it and/or modify it under ...".
GNU = (
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
)
GNU_GRANT = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
             "Foundation, either version {} of the License")

#: Creative Commons licences, and their versions with what follows the number.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}

#: Licences with the identifiers that must follow each other.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-header", "apache-compliance")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT-0", ("mit-0-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("GPL-2.0", ("gpl2-only-grant",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-1.1", ("mpl11-notice",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("BSL-1.0", ("boost-notice",)),
    ("Unlicense", ("unlicense-notice",)),
    ("Zlib", ("zlib-grant",)),
    ("BSD", ("bsd-grant", "bsd-source")),
)


def _versioned() -> Iterator[tuple[str, str, str]]:
    """Licence, identifier and text of the sentences that differ in title and version alone."""
    for licence, title, version in GNU:
        grant = GNU_GRANT.format(title, version)
        yield f"{licence}-or-later", f"{licence.lower()}-later-grant", f"{grant}, or (at your option) any later version."
        yield licence, f"{licence.lower()}-grant", f"{grant.replace('either version', 'version')}."
    for kind, title in COMMONS.items():
        for version, scope in COMMONS_VERSIONS.items():
            name = f"{title} {version} {scope} License"
            for i, terms in enumerate((f"CC {kind} {version}", f"a Creative Commons {name}", f"the Creative Commons {name}")):
                for start in ("Licensed", "This work is licensed"):
                    yield f"CC-{kind}-{version}", f"cc-{kind.lower()}-{version}-{start.split()[0].lower()}-{i}", f"{start} under {terms}."


def normalise(sentence: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


_listed = set(map(normalise, SENTENCES.values()))
for _licence, _name, _text in _versioned():
    if normalise(_text) not in _listed:
        SENTENCES[_name] = _text
        RULES = (*RULES, (_licence, (_name,)))

#: What a sentence ends with, unless its line or the text ends there.
SENTENCE_END = re.compile(r"[.;:!?][\"')]*\s")

#: What may stand between two words of a sentence: anything but words and blank lines.
GAP = r"(?=[\W_])(?:[^\w\n]|_)*(?:\n(?:[^\w\n]|_)*)?"


class SentenceRules:
    def __init__(self, sentences: Mapping[str, str] = SENTENCES, rules: Sequence = RULES):
        self.rules = rules
        self.hints, self.known = [], {}
        for name, text in sentences.items():
            words = normalise(text).split()
            # a text without any of these words has no known sentence
            if not set(words) & set(self.hints):
                self.hints.append(max(words, key=len))
            pattern = re.compile(GAP.join(map(re.escape, words)) + r"(?![^\W_])")
            self.known.setdefault(" ".join(words[:2]), []).append((name, pattern))
        openers = "|".join(GAP.join(map(re.escape, opener.split())) for opener in self.known)
        self.opener = re.compile(rf"(?<![^\W_])(?=({openers})(?![^\W_]))")

    def identify(self, text: str) -> list[str]:
        """Identifiers of the known sentences of a text, in order; the longest where several begin."""
        text = text.lower()
        if not any(word in text for word in self.hints):
            return []
        found = []
        for at in self.opener.finditer(text):
            if self._breaks(text, at.start(), -1):
                ends = [(match.end(), name) for name, pattern in self.known[normalise(at[1])]
                        if (match := pattern.match(text, at.start())) and self._breaks(text, match.end(), 1)]
                if ends:
                    found.append(max(ends)[1])
        return found

    @staticmethod
    def _breaks(text: str, at: int, step: int) -> bool:
        """Whether a line or sentence ends between the words before and after a place."""
        other = at
        while 0 <= (i := other - (step < 0)) < len(text) and not text[i].isalnum():
            if text[i] == "\n":
                return True
            other += step
        return other in (0, len(text)) or bool(SENTENCE_END.search(text, min(at, other), max(at, other)))

    def licences(self, identifiers: Sequence[str]) -> list[str]:
        """Licences of which a rule's identifiers occur in its order."""
        matched = []
        for licence, rule in self.rules:
            rest = iter(identifiers)
            if licence not in matched and all(name in rest for name in rule):
                matched.append(licence)
        return sorted(matched)


def licensed_documents(docs: DataFrame, rules: SentenceRules | None = None) -> DataFrame:
    """Documents with licence sentences: ``doc_id``, ``sentences`` (identifiers in order) and
    ``licences`` (names; empty if no rule is complete).

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Null and empty
    texts have no sentences. Repeated rows are each returned. An empty table gives an empty table.
    """
    rules = rules or SentenceRules()

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(doc_id, names) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     if text and (names := rules.identify(text))]
            names = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in found], pa.int64()), pa.array([n for _, n in found], names),
                pa.array([rules.licences(n) for _, n in found], names)], ["doc_id", "sentences", "licences"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, sentences array<string>, licences array<string>")
