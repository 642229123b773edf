import time

from loanpool.llm import licenses

MIT = '''Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights to use it.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'''


def found(text: str) -> list[str]:
    return licenses.match_rules([name for name, _, _ in licenses.sentences_of(text)])


def test_full_text_and_references():
    assert found(MIT) == ["MIT"]
    assert found("Prose.\nLicensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert found("This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.") == ["GPL-3.0", "CC-BY-NC"]
    assert found("no end mark\nReleased under the MIT License.") == ["MIT"]
    assert found("I lost my driving license under the bridge.") == []


# A text for every known sentence, as licences word it.
EXAMPLES = {
    "mit-grant": MIT.split("\n\n")[0], "mit-notice": MIT.split("\n\n")[1], "mit-as-is": MIT.split("\n\n")[2],
    "mit-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
    "bsd-source": "1. Redistributions of source code must retain the above copyright\n   notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions.",
    "bsd-endorse": "3. Neither the name of the copyright holder nor the names of its contributors\n   may be used to endorse or promote products derived from it.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the notice stays.",
    "apache-2-comply": "you may not use this file except in compliance with the License.",
    "mpl-2-text": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
    "cc0-title": "CC0 1.0 Universal", "public-domain": "This work is dedicated to the\npublic domain.", "reserved": "All rights\nreserved.",
    "names MIT": "SPDX-License-Identifier: MIT", "names CC-BY": "Released under CC BY 4.0.",
}


def test_every_sentence_is_found_in_a_table(spark):
    assert set(licenses.SENTENCES) <= set(EXAMPLES)
    docs = spark.createDataFrame([(name, f"Some prose.\n{text}\n") for name, text in EXAMPLES.items()], "name string, text string")
    for row in licenses.with_licenses(docs).collect():
        assert [s["sentence"] for s in row["found"]["sentences"]] == [row["name"]]


def test_spdx_lines_state_the_licences_they_name():
    assert found("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;") == ["MIT", "Apache-2.0"]
    assert found("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */") == ["GPL-2.0-only WITH Linux-syscall-note"]
    assert found("SPDX-License-Identifier: NONE") == found("SPDX-License-Identifier:") == []


GNU_NOTICE = """    This {what} is free software{mark} you can redistribute it and/or modify
    it under the terms of the GNU {family}General Public License as published by
    the Free Software Foundation{next} either version {version} of the License, or
    (at your option) any later version."""


def test_gnu_notices_name_their_licence():
    notice = lambda what, mark, family, after, version: found(GNU_NOTICE.format(what=what, mark=mark, family=family, next=after, version=version))
    assert notice("program", ":", "Affero ", ",", "3") == ["AGPL-3.0-or-later"]
    assert notice("program", ":", "", ",", "3") == ["GPL-3.0-or-later"]
    assert notice("program", ";", "", ";", "2") == ["GPL-2.0-or-later"]
    assert notice("library", ";", "Lesser ", ";", "2.1") == ["LGPL-2.1-or-later"]


def test_common_references():
    assert found("This project is licensed under the MIT License - see the LICENSE file for details.") == ["MIT"]
    assert found("This project is licensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert found("Licensed under CC BY-NC-SA 4.0.") == ["CC-BY-NC-SA"]
    assert found("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0\nInternational License.") == ["CC-BY-NC-SA"]
    assert found("Licensed under either of Apache License, Version 2.0 or MIT license at your option.") == ["Apache-2.0", "MIT"]
    assert found("Released under GPLv3+.") == ["GPL-3.0-or-later"]
    assert found("Released under the 3-clause BSD license.") == ["BSD-3-Clause"]
    assert found("This is not licensed under the MIT License.") == []


def test_places_point_into_the_text():
    text = "Prose.  Released under the MIT License. More."
    [(name, start, end)] = licenses.sentences_of(text)
    assert text[start:end] == "Released under the MIT License."


def test_odd_rows(odd_docs, no_docs):
    rows = licenses.with_licenses(odd_docs.drop("found")).collect()
    assert len(rows) == odd_docs.count() and all(r["found"]["licenses"] == [] for r in rows)
    assert licenses.with_licenses(no_docs.drop("found")).count() == 0


def test_time_grows_with_the_length_of_the_text():
    for part in ("; ", "is under ", "a: ", " /;*", "the "):
        started = time.process_time()
        licenses.sentences_of("license released under " + part * (1_000_000 // len(part)))
        assert time.process_time() - started < 40, part
