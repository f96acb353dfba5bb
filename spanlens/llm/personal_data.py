"""Personal data in texts: patterns propose spans, checksums and nearby words decide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.llm.columns import let

# Each pattern starts where the last match ended or where its run of characters starts; other
# places can't begin a match.  That keeps the search linear in long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Characters of an account number by country, without spaces.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Two letters and two digits, then groups of four up to the country's length.

    Numbers of other countries reach as far as groups follow.
    """
    parts = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        parts.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    parts.append(f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(parts)})\b"


ACCOUNT = _account_pattern()
ACCOUNT_START = f"(?={ACCOUNT})[A-Z]{{2}}[0-9]{{2}}"
ACCOUNT_CHARACTERS = 50
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+(-])(?<![0-9][ -])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])"

# Words that make a span of a kind likelier when they stand near it.
CONTEXT = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|address|host|server",
    "card": "card|visa|mastercard|credit|debit",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank",
    "ssn": "ssn|social security",
    "local_phone": "phone|tel|call|mobile|fax",
}
CONTEXT_CHARACTERS = 40
# Matches whose positions are worked out in one go.
BLOCK = 256
CONTEXT_BONUS = 0.3
THRESHOLD = 0.5

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
BASE_KINDS = KINDS[:4]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Luhn's check: from the right, every second digit doubled, the digits' sum ends in 0."""
    def value(place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, value), F.lit(0), lambda total, v: total + v) % 10 == 0


def _passes_mod_97(account: Column) -> Column:
    """The check of account numbers: the first four characters last, letters as 10 to 35."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    characters = F.filter(F.split(moved, ""), lambda c: c != "")
    return F.aggregate(characters, F.lit(0), step) == 1


def _byte(part: Column) -> Column:
    """Whether a run of digits, however long, is at most 255."""
    short = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.when(F.length(short) > 3, F.lit(False)).otherwise(short.cast("int") <= 255)


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, found); code points, end exclusive."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def walk(pairs: Column, begin: Column) -> Column:
        def add(spans: Column, pair: Column) -> Column:
            start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], begin) + F.length(pair["gap"])
            return F.concat(spans, F.array(F.struct(
                start.alias("start"), (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))))

        return F.aggregate(pairs, none, add)

    def length(pairs: Column) -> Column:
        return F.aggregate(pairs, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["found"]))

    def in_blocks(pairs: Column) -> Column:
        """Adding to an array copies it, so long lists are walked in blocks that are joined once."""
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)),
                             lambda first: F.slice(pairs, first, F.lit(BLOCK)))
        begins = F.array(F.lit(0))
        return let(blocks, lambda found: let(
            F.aggregate(found, begins, lambda at, b: F.concat(at, F.array(F.element_at(at, F.lit(-1)) + length(b)))),
            lambda at: F.flatten(F.transform(found, lambda b, i: walk(b, F.get(at, i))))))

    def placed(pairs: Column) -> Column:
        return F.when(F.size(pairs) <= BLOCK, walk(pairs, F.lit(0))).otherwise(in_blocks(pairs))

    return F.when(F.size(found) == 0, none).otherwise(
        let(F.filter(F.arrays_zip(between.alias("gap"), found.alias("found")), lambda p: p["found"].isNotNull()),
            placed))


def _accounts(text: Column) -> Column:
    """Account numbers whose check holds.  One that fails doesn't hide another that starts in it."""
    def whole(start: Column) -> Column:
        ahead = F.substr(text, start["start"] + 1, F.lit(ACCOUNT_CHARACTERS))
        return let(F.regexp_extract(ahead, ACCOUNT, 0), lambda found: F.struct(
            start["start"].alias("start"), (start["start"] + F.length(found)).alias("end"), found.alias("found")))

    def add(spans: Column, span: Column) -> Column:
        free = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) <= span["start"]
        return F.when(free, F.concat(spans, F.array(span))).otherwise(spans)

    valid = F.filter(F.transform(_matches(text, ACCOUNT_START), whole),
                     lambda s: _passes_mod_97(F.replace(s["found"], F.lit(" "), F.lit(""))))
    return F.aggregate(valid, F.array().cast("array<struct<start:int,end:int,found:string>>"), add)


def _candidates(text: Column) -> dict[str, Column]:
    """Per kind the checked matches; a pattern only runs over texts that hold its signs."""
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def run(pattern: str, needs: Column, check) -> Column:
        return F.when(needs, F.filter(_matches(text, pattern), lambda s: check(s["found"]))).otherwise(none)

    digits = text.rlike("[0-9]")
    long_number = text.rlike("[0-9][ -]?[0-9]")
    return {
        "email": run(EMAIL, F.contains(text, F.lit("@")), lambda s: F.lit(True)),
        "ip": run(ADDRESS, digits, lambda s: F.forall(F.split(s, r"\."), _byte)),
        "card": run(CARD, long_number, lambda s: let(_digits(s), lambda d: F.when(
            F.length(d).between(14, 19), _passes_luhn(d)).otherwise(F.lit(False)))),
        "phone": run(PHONE, F.contains(text, F.lit("+")), lambda s: F.length(_digits(s)).between(10, 15)),
        "iban": F.when(text.rlike("[A-Z]{2}[0-9]{2}"), _accounts(text)).otherwise(none),
        "ssn": run(SOCIAL, long_number, lambda s: ~s.rlike("^(000|666|9)|-00-|0000$")),
        "local_phone": run(LOCAL_PHONE, long_number, lambda s: F.lit(True)),
    }


# What a span scores without context.  Base kinds pass by pattern and checksum; the last two
# need a word near them.
SCORES = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.3, "local_phone": 0.3}


def personal_data_in(text: Column) -> Column:
    """Spans of personal data in a text: (start, rank, end, kind, score) in text order.

    Positions are code points from 0, the end exclusive.  Emails, IPv4 addresses, card numbers
    (Luhn) and international phone numbers are reported wherever pattern and check agree, and
    account numbers if their mod-97 check holds.  Social security and local phone numbers have
    no checksum and need a context word within 40 characters.  A word there raises any score.
    Spans of different kinds may overlap.  A null or empty text gives an empty array.
    """
    def with_score(text: Column, kind: str, spans: Column) -> Column:
        rank = KINDS.index(kind)
        words = rf"(?i)\b({CONTEXT[kind]})\b"

        def scored(span: Column) -> Column:
            start = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
            near = F.concat_ws(" ", F.substr(text, start + 1, span["start"] - start),
                               F.substr(text, span["end"] + 1, F.lit(CONTEXT_CHARACTERS)))
            return F.struct(
                span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                F.lit(kind).alias("kind"), F.when(near.rlike(words), SCORES[kind] + CONTEXT_BONUS)
                .otherwise(SCORES[kind]).alias("score"))

        return F.filter(F.transform(spans, scored), lambda s: s["score"] >= THRESHOLD)

    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[with_score(text, kind, spans) for kind, spans in _candidates(text).items()]))


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the spans of its text column as ``personal_data``.

    All rows and other columns stay; a column of that name is replaced.
    """
    return docs.withColumn("personal_data", personal_data_in(F.col(text_column)))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping ones by the first."""
    def step(state: Column, span: Column) -> Column:
        begun = F.struct(
            F.concat(state["text"], F.substr(text, state["at"] + 1, span["start"] - state["at"]),
                     F.lit("["), span["kind"], F.lit("]")).alias("text"), span["end"].alias("at"))
        joined = F.struct(state["text"].alias("text"), F.greatest(state["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= state["at"], begun).otherwise(joined)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda s: F.concat(s["text"], F.substr(text, s["at"] + 1))))


def personal_data_spans(spark, root: str) -> DataFrame:
    """Counts, digest and list of the personal data found in every text of ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", "personal_data").select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
