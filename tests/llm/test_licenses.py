"""Licence notices in made-up texts, and as published."""

import textwrap

import pytest

from tickline.llm.licenses import SENTENCES, SentenceRules, licensed_documents

MIT = SENTENCES["mit-grant"] + "\n\n" + SENTENCES["mit-condition"]
WRAPPED = MIT.replace("software and", "software\nand").replace("included in", "included\n  in")
CASES = [
    ("some words\nLicensed under the Apache License, Version 2.0.\nmore", ["Apache-2.0"], 1),
    ("Before. this work is LICENSED under the GNU general public license,  version 3.  After.", ["GPL-3.0"], 1),
    (MIT, ["MIT"], 2), (WRAPPED, ["MIT"], 2), (SENTENCES["mit-condition"] + "\n" + SENTENCES["mit-grant"], [], 2),
    ("Released under the MIT License.\nx.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", ["CC-BY-NC-4.0", "MIT"], 3),
    ("Not released under the MIT License.", None, 0), ("The Apache license", None, 0), ("", None, 0), (None, None, 0),
    ("word " * 100000 + ".\nReleased under the MIT License.", ["MIT"], 1),
]


def test_licences_are_recognised_by_their_sentences(spark):
    schema = "doc_id long, text string, sentences string"
    docs = spark.createDataFrame([(i, t, None) for i, (t, *_) in enumerate(CASES)], schema)
    got = {r.doc_id: (r.licences, len(r.sentences)) for r in licensed_documents(docs).collect()}
    assert got == {i: (names, n) for i, (_, names, n) in enumerate(CASES) if n}
    assert licensed_documents(docs.limit(0)).count() == 0


GNU = ("{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
       "Software Foundation{} either version {} of the License, or (at your option) any later version.\n\n"
       "It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.")
CC = "This work is licensed under {} Creative Commons {} License. To view a copy of this license, visit the address below."
PUBLISHED = [
    ("MIT", "MIT License\n\nCopyright (c) 2024 Name\n\n" + MIT),
    ("MIT", "MIT License\nCopyright (c) 2024 Name\n" + MIT),
    ("ISC", "ISC License\n\nCopyright (c) 2024, Name\n\nPermission to use, copy, modify, and/or distribute this software for any "
            "purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies."),
    ("0BSD", "Copyright (C) 2024 by Name\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or "
             "without fee is hereby granted."),
    ("BSD", "Copyright (c) 2024, Name\n\nRedistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright "
            "notice, this list of conditions and the following disclaimer."),
    ("Apache-2.0", 'Copyright 2024 Name\n\nLicensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0-or-later", GNU.format("This program", ":", "General Public License", ",", "3")),
    ("GPL-2.0-or-later", GNU.format("This program", ";", "General Public License", ";", "2")),
    ("LGPL-2.1-or-later", GNU.format("This library", ";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-3.0-or-later", GNU.format("Foo", ":", "Lesser General Public License", ",", "3")),
    ("AGPL-3.0-or-later", GNU.format("This program", ":", "Affero General Public License", ",", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-SA-4.0", CC.format("a", "Attribution-ShareAlike 4.0 International")),
    ("CC-BY-NC-ND-3.0", CC.format("the", "Attribution-NonCommercial-NoDerivatives 3.0 Unported")),
    ("CC-BY-4.0", CC.format("a", "Attribution 4.0 International")),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions:\n\n1. The origin must not be misrepresented;"),
]


@pytest.mark.parametrize("licence, text", PUBLISHED)
def test_published_notices_are_found_wrapped_and_in_comments(licence, text):
    rules = SentenceRules()
    wrapped = "\n".join(textwrap.fill(line, 70) for line in text.split("\n"))
    for form in (text, wrapped, textwrap.indent(wrapped, " * ", lambda line: True)):
        assert rules.licences(rules.identify(form)) == [licence]


def test_a_blank_line_ends_a_sentence():
    assert SentenceRules().identify("Released under\n\nthe MIT License.") == []
