"""Spans against plain regular expressions; every name and number here is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from spanlens.llm.personal_data import BASE_KINDS, find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def made_up_texts():
    rng = random.Random(9)
    parts = ["a.b%c@mail-1.example.com", "x@y", "@z.com", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.0.0.001", "é😀",
             "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "+1 (212) 555-0100", "+49 30 123",
             "a@b.co_x@y.zz", "..@a.b-c.d.", " ", "\n", "word", "12", "-", "+", "99999999999.1.1.1", "5500000000000004"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [" , ".join(rng.choices(parts, k=n)) for n in (700, 3000)] + ["7, " * 256, "7, " * 257, "7, " * 1025]
    return [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "a." * 30_000 + "@", "x@y.z " * 300, *texts]


def test_base_kinds_equal_plain_regular_expressions(spark):
    rows = [(i, t, "kept") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = {r.doc_id: [(s.start, s.rank, s.end, s.kind) for s in r.personal_data if s.kind in BASE_KINDS]
           for r in find_personal_data(docs).collect()}
    assert got == {i: expected(t) for i, t, _ in rows}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_checksums_and_context_add_spans(spark):
    cases = {"IBAN DE89 3704 0044 0532 0130 00 ok": ["iban"], "DE88370400440532013000": [],
             "GB82WEST12345698765432": ["iban"], "ssn: 123-45-6789": ["ssn"], "part 123-45-6789": [],
             "call (212) 555-0100 now": ["local_phone"], "item 212-555-0100": []}
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: [s.kind for s in r.personal_data] for r in find_personal_data(docs).collect()} == cases


def test_account_numbers_end_at_their_country_length(spark):
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "NO93 8601 1117 947",
               "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466"]
    texts = [f"IBAN {number} {after}" for number in numbers for after in ("BIC ABCDEFGH", "2024 ok", "")]
    texts += [f"ES82 {numbers[0]} BIC", f"{numbers[1]} {numbers[2]} EUR"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [r.text[s.start:s.end] for s in r.personal_data if s.kind == "iban"]
           for r in find_personal_data(docs).collect()}
    assert got == {**{i: [numbers[i // 3]] for i in range(18)}, 18: [numbers[0]], 19: numbers[1:3]}


def test_redaction(spark):
    docs = spark.createDataFrame([("😀 mail a@b.cd or call +1 212 555 0100!",), ("none",), (None,)], "text string")
    got = find_personal_data(docs).select(redact(F.col("text"), F.col("personal_data")).alias("t")).collect()
    assert [r.t for r in got] == ["😀 mail [email] or call [phone]!", "none", None]
