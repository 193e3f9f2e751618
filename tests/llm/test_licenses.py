from ordlake.llm.licenses import _MIT, license_texts

TEXTS = [
    (1, f"Copyright (c) 2020 A. N. Author\n\n{_MIT}"),
    (2, _MIT.replace("\n", " ").replace("merge,", "merge").upper()),
    (3, "Some prose.\nReleased under the MIT Licence.\nMore prose"),
    (4, "this work is licensed under the GNU General Public License, version 3"),
    (5, "Released under no licence."),
    (6, None), (7, ""), (8, "\n\n"), (None, "Licensed under CC BY-NC 4.0."), (9, _MIT + " But not for you."),
    (3, "Some prose.\nReleased under the MIT Licence.\nMore prose"), (10, "x " * 100_000 + "\nSPDX-License-Identifier: ISC"),
]


def test_known_texts_are_found_in_any_spelling(docs):
    found = sorted(license_texts(docs(TEXTS)).collect(), key=str)
    assert sorted((tuple(r) for r in found), key=str) == sorted(
        [(1, "MIT", None), (2, "MIT", None), (3, "MIT", 1), (3, "MIT", 1), (4, "GPL-3.0", None), (None, "CC-BY-NC-4.0", None), (10, "ISC", 1)], key=str
    )


def test_own_licenses(docs, spark):
    known = spark.createDataFrame([("House-1", "Use it\nkindly."), ("Empty", "")], "license string, text string")
    assert [tuple(r) for r in license_texts(docs([(1, "USE IT, KINDLY"), (2, "")]), known).collect()] == [(1, "House-1", None)]
    assert license_texts(docs([]), known).collect() == []
