"""Find personal data in texts with SQL expressions only.

Regular expressions propose spans, validators confirm them (octets, the Luhn
checksum, the mod-97 checksum, digit counts), and context words just before a
span raise its score. E-mail addresses, IP addresses, payment cards and
international phone numbers count as soon as they are valid. Bank accounts and
US social security numbers are added if their score reaches ``MIN_SCORE``.

Spans are found from left to right without overlap within a kind, and given in
code points, end exclusive.

Results by case: a NULL or empty text has no spans; repeated rows give equal
rows; an empty table gives an empty result; only ``doc_id`` and ``text`` are
read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.matches import pattern_matches
from shelfline.llm.tables import documents

MIN_SCORE = 0.5
CONTEXT_SCORE = 0.35


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what it looks like, and the score it has by itself."""

    name: str
    pattern: str
    score: float
    context: str


# How many characters the account numbers of each country have.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """Account numbers of exactly their country's length, in one piece or in groups of four.

    What follows a number is thus never taken for a part of it. Countries
    without a known length may have any.
    """

    def body(size: int) -> str:
        groups, rest = divmod(size - 4, 4)
        return f"(?:[A-Z0-9]{{{size - 4}}}|(?: [A-Z0-9]{{4}}){{{groups}}}" + (f" [A-Z0-9]{{{rest}}})" if rest else ")")

    known = [f"(?:{names.replace(' ', '|')})[0-9]{{2}}{body(size)}" for size, names in IBAN_LENGTHS.items()]
    others = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}"
    others += "(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, others])})(?![A-Za-z0-9])"


# Possessive quantifiers, and starts only where a run of characters starts or
# the last match ended, keep long runs of one character from being searched
# again from each of their positions; the matches are the same.
KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    Kind(
        "iban",
        iban_pattern(),
        0.5,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, "ssn|social security"),
]
BASE = ["email", "ip", "card", "phone"]
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def mod_97(account: Column) -> Column:
    """The remainder of an account number whose first four characters moved to its end, letters from A = 10."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    codes = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.ascii(F.substr(moved, i, F.lit(1))))
    return F.aggregate(
        codes,
        F.lit(0),
        lambda rest, code: F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97),
    )


def confirmed(kind: Column, value: Column) -> Column:
    """Whether the validator of a kind accepts a span."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "iban", mod_97(F.regexp_replace(value, " ", "")) == 1)
        .otherwise(~value.rlike("^(?:000|666|9)|-00-|-0000$"))
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, kind, start, end, score)`` of every span; a row of ``docs`` without any has one with NULL kind."""
    found = pattern_matches(docs.select("doc_id", "text"), [kind.pattern for kind in KINDS])
    name, score, words = (
        F.element_at(F.array(*(F.lit(getattr(k, field)) for k in KINDS)), F.col("pattern") + 1)
        for field in ("name", "score", "context")
    )
    near = F.when(F.regexp_like("context", words), CONTEXT_SCORE).otherwise(0.0)
    placed = found.withColumns({"score": score + near, "name": name})
    valid = confirmed(F.col("name"), F.col("value")) & (F.col("name").isin(BASE) | (F.col("score") >= MIN_SCORE))
    return placed.select("row", "doc_id", F.when(valid, F.col("pattern")).alias("kind"), "start", "end", "score")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each base kind, a digest of the base spans, and all spans as ``kind:start:end``."""
    spans = F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("kind", "start", "end"))))
    names = F.array(*(F.lit(k.name) for k in KINDS))

    def listed(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
        return F.array_join(texts, ",")

    counts = [F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{k.name}") for i, k in enumerate(KINDS)]
    grouped = personal_spans(docs).groupBy("row", "doc_id").agg(*counts, spans.alias("all"))
    base = F.filter("all", lambda s: s["kind"] < len(BASE))
    return grouped.select(
        "doc_id",
        *(f"n_{name}" for name in BASE),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("all")).alias("spans"),
        *(f"n_{k.name}" for k in KINDS[len(BASE) :]),
    )


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document, to be masked before training."""
    return personal_data_report(documents(spark, source_dir))
