"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything is a native column expression. Spark has no function that lists
match positions, so a text is split at a pattern's matches: the lengths of the
gaps and of the matches, summed from the left, are the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern starts a run of its characters only once and never gives back
# what it took, so that a long run costs time in proportion to its length.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])(?=(?:[0-9][\x20-]?){12})[0-9]++(?:[\x20-][0-9]++)*+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Length of an IBAN -> the countries that use it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """An IBAN ends where its country's length says, whatever words or numbers follow.

    With a country that is not listed, it takes all that can belong to it, up to the next IBAN of a listed one.
    """
    by_length = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()]
    listed = rf"(?:{'|'.join(by_length)})(?![A-Za-z0-9])"
    known = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:(?!\x20{listed})\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9])"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{listed}|{other})"


_IBAN = _iban_pattern()

# Characters before a span in which context words count.
CONTEXT_CHARS = 40
# So many matches are always longer than that, as none has fewer than 4 characters.
CONTEXT_MATCHES = 10
# A span of the kinds below is reported from this score on.
MIN_SCORE = 0.6
# Words that speak for each kind when they stand shortly before the span.
CONTEXT_WORDS = {
    "email": "mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|address|host|server|adresse",
    "card": "card|credit|visa|payment|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon",
    "iban": "iban|bank|account|konto|compte|cuenta",
    "national_id": "ssn|social|security|id",
}


def _pieces(text: Column, values: Column, pattern: str) -> Column:
    """The text cut at a pattern's matches: each match with the gap before it, as lengths and ends of strings."""
    pairs = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value")), 1, F.size(values))

    def piece(pair: Column) -> Column:
        before = F.right(pair["gap"], F.lit(CONTEXT_CHARS))
        return F.struct(
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["value"]).alias("length"),
            pair["value"].alias("value"),
            before.alias("before"),
            F.right(F.concat(before, pair["value"]), F.lit(CONTEXT_CHARS)).alias("tail"),
        )

    # Most texts hold no match of most kinds.
    empty = F.array().cast("array<struct<gap:int,length:int,value:string,before:string,tail:string>>")
    return F.when(F.size(values) > 0, F.transform(pairs, piece)).otherwise(empty)


def _located(pieces: Column) -> Column:
    """The matches in order as structs (start, end, value, nr); positions in code points, end exclusive.

    Adding to an array copies it. So positions are summed up in blocks of about
    the square root of their number, and the blocks are joined at the end.
    """
    size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
    spans = "array<struct<start:int,end:int,value:string,nr:int>>"

    def add(acc: Column, piece: Column) -> Column:
        start = acc["at"] + piece["gap"]
        end = start + piece["length"]
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), acc["nr"].alias("nr"))
        return F.struct(end.alias("at"), (acc["nr"] + 1).alias("nr"), F.array_append(acc["spans"], span).alias("spans"))

    def add_block(acc: Column, first: Column) -> Column:
        block = F.slice(pieces, first + 1, size)
        length = F.aggregate(block, F.lit(0), lambda total, piece: total + piece["gap"] + piece["length"])
        begin = F.struct(acc["at"].alias("at"), first.alias("nr"), F.array().cast(spans).alias("spans"))
        located = F.aggregate(block, begin, add, lambda inner: inner["spans"])
        return F.struct((acc["at"] + length).alias("at"), F.array_append(acc["blocks"], located).alias("blocks"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("blocks"))
    walked = F.aggregate(F.sequence(F.lit(0), F.size(pieces) - 1, size), begin, add_block, lambda acc: F.flatten(acc["blocks"]))
    return F.when(F.size(pieces) > 0, walked).otherwise(F.array().cast(spans))


def _context(pieces: Column, nr: Column) -> Column:
    """The last ``CONTEXT_CHARS`` characters before match ``nr``, which may reach back over earlier matches."""
    earlier = F.slice(pieces, F.greatest(nr - CONTEXT_MATCHES, F.lit(0)) + 1, F.least(nr, F.lit(CONTEXT_MATCHES)))
    tails = F.array_join(F.transform(earlier, lambda piece: piece["tail"]), "")
    return F.right(F.concat(tails, F.get(pieces, nr)["before"]), F.lit(CONTEXT_CHARS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""

    def step(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2
        folded = F.when(doubled > 9, doubled - 9).otherwise(doubled)
        return total + F.when(i % 2 == 0, folded).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number in IBAN form leaves remainder 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _between(value: Column, low: int, high: int) -> Column:
    return F.length(_digits(value)).between(low, high)


# kind -> (pattern, confirmation, score without context). The first four kinds are always reported.
_RULES = {
    "email": (_EMAIL, lambda v: F.lit(True), 0.8),
    "ip": (
        _IP,
        lambda v: F.forall(F.split(v, r"\."), lambda part: part.rlike("^0*[0-9]{1,3}$") & (F.right(part, F.lit(3)).cast("int") <= 255)),
        0.7,
    ),
    "card": (_CARD, lambda v: _between(v, 12, 19) & luhn_valid(_digits(v)), 0.8),
    "phone": (_PHONE, lambda v: _between(v, 9, 15), 0.7),
    "iban": (_IBAN, mod97_valid, 0.7),
    "national_id": (_NATIONAL_ID, lambda v: ~F.substring(v, 1, 3).isin("000", "666"), 0.4),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def _confirmed_spans(rank: int, kind: str) -> Column:
    """Spans of one kind that pass its confirmation, with their scores."""
    _, confirm, score = _RULES[kind]
    pieces = F.col(f"_{kind}")

    def scored(m: Column) -> Column:
        near = F.lower(_context(pieces, m["nr"]))
        bonus = F.when(near.rlike(rf"\b(?:{CONTEXT_WORDS[kind]})"), 0.2).otherwise(0.0)
        return F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            m["end"].alias("end"),
            (F.lit(score) + bonus).alias("score"),
        )

    spans = F.transform(F.filter(_located(pieces), lambda m: confirm(m["value"])), scored)
    return spans if kind in BASE_KINDS else F.filter(spans, lambda s: s["score"] >= MIN_SCORE)


def _count(kind: str) -> Column:
    return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``_spans``: an array of (start, rank, kind, end, score), by start and then by kind in rule order.

    A null text has no spans. Email, ip, card and phone spans follow from
    pattern and checksum alone; other kinds need ``MIN_SCORE``, which context
    words raise by 0.2.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The matches are a projection of their own, so that each pattern reads the text once.
    matched = docs.select(
        "doc_id",
        text.alias("_text"),
        *[F.regexp_extract_all(text, F.lit(rule[0]), F.lit(0)).alias(f"_{kind}") for kind, rule in _RULES.items()],
    )
    cut = matched.select("doc_id", *[_pieces(F.col("_text"), F.col(f"_{kind}"), rule[0]).alias(f"_{kind}") for kind, rule in _RULES.items()])
    found = [_confirmed_spans(rank, kind) for rank, kind in enumerate(_RULES)]
    return cut.select("doc_id", F.array_sort(F.concat(*found)).alias("_spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: spans of personal data in the whole text, with counts and a digest of the base kinds.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans
    (``kind:start:end``, comma-joined) and scores (one per span). Other columns
    of ``docs`` are left out; repeated rows are reported each time; a null
    text gives zeros and an empty list.
    """
    spans = personal_data_spans(docs)
    base = F.filter("_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return spans.select(
        "doc_id",
        *[_count(kind) for kind in BASE_KINDS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("_spans")).alias("spans"),
        F.transform("_spans", lambda s: s["score"]).alias("scores"),
    )
