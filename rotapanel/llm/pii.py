"""Find personal data in texts with DataFrame expressions only.

Patterns propose spans, checks confirm them: number ranges for IP addresses, the Luhn
sum for payment cards, mod 97 for bank accounts (IBAN). Every confirmed span gets a
score, which rises when a telling word such as "phone" or "card" stands shortly before
the span. Positions count code points from 0, the end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import count_of, read_table, span_text

#: Characters before a span that are searched for telling words.
CONTEXT = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes a span, what a text must have at all, words near it, score without them.

    With ``ahead`` the pattern looks ahead and its own first group is the span. The search
    then goes on inside the span, so a false start hides no later one.
    """

    name: str
    pattern: str
    hint: str
    words: str
    score: float
    ahead: bool = False


# Quantifiers are possessive and spans start where a run of their characters starts. That
# finds the same spans as plain greedy patterns, in time linear in the text's length.
LOCAL = r"A-Za-z0-9._%+-"

#: Characters of a bank account number by country code, spaces left out.
IBAN_LENGTHS = {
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
IBAN = "|".join(
    rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()
)
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "mail|contact|write to|correo|kontakt",
        0.9,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        r"\bip\b|address|host|server|login",
        0.6,
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
        r"[0-9][\x20-]?[0-9][\x20-]?[0-9]",
        "card|visa|master|credit|pay|karte|carte|tarjeta",
        0.7,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        r"phone|\btel|call|mobile|fax|whatsapp",
        0.7,
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=((?:{IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}",
        r"[A-Z]{2}[0-9]{2}",
        r"iban|account|bank|konto|compte|cuenta",
        0.8,
        ahead=True,
    ),
)


def digits(text: Column) -> Column:
    """The digits of a text."""
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    reverse = F.reverse(number)

    def counted(at: Column) -> Column:
        digit = F.substring(reverse, at, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(at % 2 == 1, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda sum_, at: sum_ + counted(at))
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 modulo 97, its first four characters last and letters as 10-35."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def follow(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(follow(rest, c))) == 1


def confirmed(kind: str, found: Column) -> Column:
    """Whether a proposed span passes the checks of its kind."""
    if kind == "ip":
        # Up to three digits behind leading zeros, so that the parts always fit an integer.
        return F.forall(
            F.split(found, r"\."), lambda part: part.rlike("^0*[0-9]{1,3}$") & (F.substring(part, -3, 3).cast("int") <= 255)
        )
    if kind == "card":
        return passes_luhn(digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def spans_of(text: Column, kind: Kind) -> Column:
    """Array of structs (start, kind, end, score) of one kind's confirmed spans in a non-null text."""
    # Each match takes the text since the last one along, which gives the positions.
    pattern = F.lit(rf"(?s)\G(.*?)({kind.pattern})")
    gaps, read = F.regexp_extract_all(text, pattern, F.lit(1)), F.regexp_extract_all(text, pattern, F.lit(2))
    found = F.regexp_extract_all(text, pattern, F.lit(3)) if kind.ahead else read

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        near = F.lower(F.substring(match["gap"], -CONTEXT, CONTEXT)).rlike(kind.words)
        span = F.struct(
            start.alias("start"),
            F.lit(kind.name).alias("kind"),
            end.alias("end"),
            match["found"].alias("found"),
            F.when(near, kind.score + (1 - kind.score) / 2).otherwise(kind.score).alias("score"),
        )
        at = start + F.length(match["read"])
        return F.struct(at.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans_type = "array<struct<start:int,kind:string,end:int,found:string,score:double>>"
    none = F.array().cast(spans_type)
    spans = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), read.alias("read"), found.alias("found")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        add,
        lambda done: done["spans"],
    )
    return F.when(text.rlike(kind.hint), F.filter(spans, lambda span: confirmed(kind.name, span["found"]))).otherwise(none)


def find_personal_data(documents: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add column ``into``: all confirmed spans of a text by start, then kind, with their text and score.

    Null and empty texts have none. Spans of different kinds may overlap.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    order = {kind.name: i for i, kind in enumerate(KINDS)}
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    found = F.concat(*[spans_of(whole, kind) for kind in KINDS])
    by_start = F.array_sort(
        F.transform(found, lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s.alias("span")))
    )
    return documents.withColumn(into, F.transform(by_start, lambda s: s["span"]))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document; IBANs come on top of the four counted kinds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("personal_data")
    counted = [kind.name for kind in KINDS if kind.name != "iban"]
    return find_personal_data(documents).select(
        "doc_id",
        *[count_of(spans, k).alias(f"n_{k}") for k in counted],
        F.sha2(span_text(F.filter(spans, lambda s: s["kind"].isin(counted))).cast("binary"), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"),
    )
