import pytest

from tessera.llm import licenses

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that:\n"
       "1. Redistributions of source code must retain the above copyright notice and this list.\n"
       "2. Redistributions in binary form must reproduce the above copyright notice.\n")
ENDORSE = "3. Neither the name of the holder may be used to endorse or promote products.\n"

# The usual notices, wrapped as they stand in source files; the holders are made up for the test.
MIT_WRAPPED = """Copyright (c) 2020 Ann Lee

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS
IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD_WRAPPED = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above
   copyright notice in the documentation.
"""
ENDORSE_WRAPPED = """3. Neither the name of Lee Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_WRAPPED = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version.
"""
APACHE_WRAPPED = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""


def commented(text: str, mark: str, end: str = "\n") -> str:
    return end.join(f"{mark} {line}".rstrip() for line in text.splitlines())


@pytest.mark.parametrize("mark", ["", "#", " *", "//"])
@pytest.mark.parametrize("text, want", [
    (MIT_WRAPPED, ["MIT"]), (BSD_WRAPPED, ["BSD-2-Clause"]), (BSD_WRAPPED + ENDORSE_WRAPPED, ["BSD-3-Clause"]),
    (GPL_WRAPPED.format(2), ["GPL-2.0"]), (GPL_WRAPPED.format(3), ["GPL-3.0"]), (APACHE_WRAPPED, ["Apache-2.0"]),
])
def test_wrapped_notices(spark, text, want, mark):
    docs = spark.createDataFrame([(1, commented(text, mark)), (2, commented(text, mark, "\r\n"))], "doc_id long, text string")
    assert [r["licences"] for r in licenses.scan_licences(docs).collect()] == [want, want]


@pytest.mark.parametrize("text, want", [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is not licensed under the MIT License.", []),
    (" ".join(APACHE_WRAPPED.split()), ["Apache-2.0"]),
    ("Released under the MIT License\nLicensed under CC BY 4.0\nAll rights reserved", ["MIT", "CC-BY"]),
    ("It is under the GNU General Public License, version\n2. See the file.", ["GPL-2.0"]),
    ("Neither the name of Lee\n\nmay be used to endorse or promote products.", []),
    ("Redistribution and use in source and binary forms\n- are permitted.", []),
])
def test_words_around_and_line_ends(spark, text, want):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_licences(docs).first()["licences"] == want


@pytest.mark.parametrize("text, want", [
    ("Some prose. Released under the MIT License. More.", ["MIT"]),
    ("Licensed### under### the### Apache### License,### Version### 2.0.###", ["Apache-2.0"]),
    ("THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.", ["GPL-3.0"]),
    (BSD, ["BSD-2-Clause"]), (BSD + ENDORSE, ["BSD-3-Clause"]), (ENDORSE + "Other words.\n", []),
    ("Licensed under CC BY-NC 4.0.\nAll rights reserved.", ["CC-BY-NC"]),
    ("My driving license expired.", []), ("", []), (None, []),
])
def test_licences(spark, text, want):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_licences(docs).first()["licences"] == want


def test_odd_documents(odd_docs, no_docs):
    assert licenses.scan_licences(odd_docs).count() == odd_docs.count()
    assert licenses.scan_licences(no_docs).count() == 0


@pytest.mark.parametrize("text, want", [
    ("// SPDX-License-Identifier: MIT", ["MIT"]), ("Name: x\nLicense: Apache-2.0\nAuthor: Ann", ["Apache-2.0"]),
    ("# SPDX-License-Identifier: CC-BY-NC-SA-4.0", ["CC-BY-NC-SA"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
     "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.", ["ISC"]),
    ("it under the terms of the GNU Affero General Public License as\npublished by the Free Software Foundation", ["AGPL-3.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA"]),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", ["CC-BY-NC-ND"]),
    ("Copyright 2020 Ann Lee. All rights reserved.\n\n" + BSD_WRAPPED, ["BSD-2-Clause"]),
    ("Copyright 2020 Ann Lee. All rights reserved.", ["All-Rights-Reserved"]),
    (BSD_WRAPPED + "\n" + BSD_WRAPPED + ENDORSE_WRAPPED, ["BSD-3-Clause", "BSD-2-Clause"]),
    (BSD_WRAPPED + ENDORSE_WRAPPED + "\n" + BSD_WRAPPED, ["BSD-3-Clause", "BSD-2-Clause"]),
    ("She lost her driving license. Mit freundlichen Worten.", []),
])
def test_further_notices(spark, text, want):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_licences(docs).first()["licences"] == want
