"""Alignment against the plain recurrence; benchmark passages and license notices in made-up texts."""

import random

import numpy as np

from spanlens.llm.alignment import local_alignment
from spanlens.llm.decontamination import find_benchmark_passages
from spanlens.llm.license_texts import NOTICES
from spanlens.llm.licenses import MIN_COVERAGE, LicenseIndex, scan_licenses
from spanlens.llm.word_windows import plain_words, word_hashes


def best_score(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a[i - 1] == b[j - 1] else -1),
                              table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_plain_recurrence():
    rng = random.Random(8)
    for _ in range(200):
        a, b = (rng.choices(range(5), k=rng.randint(0, 15)) for _ in range(2))
        got = local_alignment(np.array(a, np.uint64), np.array(b, np.uint64))
        assert got.score == best_score(a, b) == best_score(a, b[got.start:got.end])
    text = np.arange(200, dtype=np.uint64)
    assert local_alignment(text[50:80], text, 50, 8) == local_alignment(text[50:80], text)
    assert local_alignment(text[50:80], text, 90, 8).score == 0


def test_exact_and_edited_copies_of_items_are_found(spark):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(2000)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 12, 40, 60)]

    def around(middle):
        return " ".join(rng.choices(vocabulary, k=70)) + " " + middle + " " + " ".join(rng.choices(vocabulary, k=70))

    def edited(text):
        words = text.split()
        for i in range(5, len(words), 8):
            words[i] = "changed"
        return " ".join(words).upper() + "!"

    rows = [(10 * k + i, around(edit(item))) for i, item in enumerate(items) if i
            for k, edit in enumerate((str, edited, lambda t: t.replace(" ", ", ")))]
    rows += [(100 + i, around("")) for i in range(50)] + [(1, rows[0][1])] + [(200, None), (201, ""), (202, items[0])]
    rows += [(None, items[2]), (300, " ".join(items[1:]))] + [(1000 + i, items[3]) for i in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    got = find_benchmark_passages(docs, benchmark).collect()
    expected = {(10 * k + i, i) for k in range(3) for i in (1, 2, 3)} | {(None, 2), (202, 0), (300, 1), (300, 2), (300, 3)}
    assert {(r.doc_id, r.item_id) for r in got} == expected | {(1000 + i, 3) for i in range(60)}
    assert len(got) == len(expected) + 60
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_edited_copies_are_found_however_many_there_are(spark):
    item = [f"item{i}" for i in range(40)]
    copies = [[f"changed{k}" if i % 8 == 5 else word for i, word in enumerate(item)] for k in range(3000)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate([item, *copies])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert find_benchmark_passages(docs, benchmark).count() == 3001


def test_copies_without_four_equal_words_in_a_row_are_found(spark):
    item = [f"item{i}" for i in range(40)]
    spread = " ".join(word + " extra" * (i % 3 == 2) for i, word in enumerate(item))
    docs = spark.createDataFrame([(1, "before it " + spread + " after it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).first()
    assert (found.item_id, found.similarity, found.start_word, found.end_word) == (7, 27 / 40, 2, 53)


def test_every_text_over_the_limit_is_found(spark):
    rng = random.Random(3)
    items = [rng.choices(range(5), k=rng.randint(1, 30)) for _ in range(40)]
    texts = [rng.choices(range(5), k=rng.randint(0, 60)) for _ in range(150)] + [[1, 2], [3], [0, 1, 2], items[0]]
    items += [[1, 2], [0, 1, 2], []]
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if best_score(item, text) >= max(4, len(item) / 2) or 0 < len(item) < 4 and item == text}

    def table(lists, columns):
        return spark.createDataFrame([(i, " ".join(map(str, words))) for i, words in enumerate(lists)], columns)

    got = find_benchmark_passages(table(texts, "doc_id long, text string"), table(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and len(expected) > 100


def test_license_notices(spark):
    filler = "some made up words stand here " * 30
    texts = {1: filler + "Released under the MIT License.\n" + filler + "licensed under cc by-nc 4.0", 2: filler, 3: None,
             4: "", 5: "THIS WORK is licensed under the GNU General Public License (version 3)", 6: "the MIT License",
             7: "x " * 3000 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files (the Software), to deal in the Software without any restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                "subject to these conditions: The above copyright notice and this permission notice shall be included in "
                "all copies or substantial portions of the Software."}
    docs = spark.createDataFrame([(*r, "x") for r in texts.items()], "doc_id long, text string, license string")
    got = scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "cc-by-nc-4.0"), (1, "mit"), (5, "gpl-3.0"), (7, "mit")]
    spans = {(r.doc_id, r.license): (r.start_word, r.end_word, r.coverage) for r in got}
    assert spans[1, "mit"] == (180, 185, 1.0) and 0.8 < spans[7, "mit"][2] < 1 and spans[7, "mit"][0] == 3000
    assert scan_licenses(docs.limit(0)).count() == 0


def test_licenses_are_told_from_their_neighbours():
    index = LicenseIndex(NOTICES)

    def found(text):
        return [name for name, *_ in index.find(text, MIN_COVERAGE)]

    for name, wordings in NOTICES.items():
        for wording in wordings:
            assert found(f"before it {wording} after it") == [name], wording
    gpl = ("Frob is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
           "any later version. Frob is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
           "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public "
           "License for more details.")
    assert [found(gpl.format(version)) for version in (2, 3)] == [["gpl-2.0"], ["gpl-3.0"]]
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
           "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
           "other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE AUTHOR ''AS IS'' AND ANY "
           "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
           "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
    names = ("3. Neither the name of Frob nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
    assert [found(bsd.format(clause)) for clause in ("", names)] == [["bsd-2-clause"], ["bsd-3-clause"]]


def test_a_license_that_only_names_another_is_not_taken_for_it():
    text = ("\"Secondary License\" means either the GNU General Public License, Version 2.0, the GNU Lesser General "
            "Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions")
    assert LicenseIndex(NOTICES).find(text, MIN_COVERAGE) == []


def test_scan_equals_aligning_every_wording():
    index = LicenseIndex(NOTICES)
    for wordings in NOTICES.values():
        # An edited copy, made up for the test: every 14th word is missing.
        kept = [word for i, word in enumerate(plain_words(wordings[-1])) if i % 14 != 9]
        text = b" ".join([b"before"] * 30 + kept + [b"after"] * 30).decode()
        words = word_hashes(plain_words(text))
        best = []
        for name, wording in index.wordings:
            match = local_alignment(wording, words, 0, len(words) + len(wording))
            if match.score >= MIN_COVERAGE * len(wording):
                best.append((-match.score, -match.score / len(wording), match.start, name, match.end))
        expected = [(name, -share, start, end) for _, share, start, name, end in sorted(best)[:1]]
        assert index.find(text, MIN_COVERAGE) == expected, wordings[-1]
