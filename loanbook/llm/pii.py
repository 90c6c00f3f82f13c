"""Personal data in texts: patterns propose spans, checksums and context decide.

Everything is a Spark expression over one document's text, so no row moves.
Each kind has a pattern, an optional validator (Luhn for cards, mod 97 for bank
accounts, the number of digits for phones) and a score, which words just before
the span can raise. A span counts from a score of 0.5. Positions are code
points, the end exclusive.

Texts that are null count as empty and have no spans. Time is linear in a
text's length: the patterns never scan a run of characters twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
BLOCK = 1000
#: Every match has at least two characters, so that this many matches and the gaps between them fill the context.
CONTEXT_MATCHES = CONTEXT_CHARS // 2

#: Countries by the length of their bank account numbers.
ACCOUNT_COUNTRIES = {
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


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digits_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(only_digits(value)).between(least, most)


def is_card(value: Column) -> Column:
    return digits_between(12, 19)(value) & F.call_function("luhn_check", only_digits(value))


def is_address(value: Column) -> Column:
    """Four parts of at most 255; a part may have leading zeros."""
    return ~value.rlike(r"(^|\.)0*([3-9][0-9]{2}|2[6-9][0-9]|25[6-9]|[1-9][0-9]{3,})(\.|$)")


def is_bank_account(value: Column) -> Column:
    """Country and check digits go to the end, letters count from A = 10, and the number mod 97 is 1."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(moved, F.lit(0), add) == 1)


def account_pattern() -> str:
    """Groups of four as far as the country's length, so that a following word isn't taken for a group; other countries have any length."""
    known = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        + (f"\\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in ACCOUNT_COUNTRIES.items()
    )
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(known)}|{other})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data, sought in texts that match `needs`; `context` raises the score by `raised` when it ends shortly before the span."""

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    score: float = 0.7
    context: str = ""
    raised: float = 0.3


# Possessive quantifiers and look-behinds keep the leftmost matches of the plain
# patterns (such as [0-9]([ -]?[0-9])+) without retrying inside a run.
KINDS = (
    Kind(
        "email",
        r"@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        context="mail|write|contact",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address, context="address|host|server|ip"),
    Kind("card", r"[0-9]{2}|[0-9][ -][0-9]", r"[0-9](?:[\x20-]?[0-9])++", is_card, context="card|visa|master|amex"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", digits_between(9, 15), context="phone|tel|call|fax|mobile"),
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        account_pattern(),
        is_bank_account,
        context="iban|account|konto|compte|cuenta",
    ),
    Kind(
        "national_id",
        r"[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        context="ssn|social security|tax id",
    ),
    Kind(
        "access_key",
        r"A(KIA|SIA)[A-Z0-9]",
        r"(?<![A-Za-z0-9])A(?:KIA|SIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
        context="key",
    ),
    Kind(
        "secret",
        r"[=:]",
        r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+",
        score=0.2,
        context=r"(password|passwd|secret|token|api.?key)\s?[=:]\s?[\"']?$",
        raised=0.6,
    ),
)


def running_total(lengths: Column) -> Column:
    """Sums of the first 1, 2, ... entries, in blocks so that long arrays aren't copied for each entry."""

    def sums(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array().cast("array<long>"),
            lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)),
        )

    count = F.floor((F.size(lengths) + BLOCK - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: sums(F.slice(lengths, (i - 1) * BLOCK + 1, BLOCK)))
    total = F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0)))
    return F.flatten(F.zip_with(blocks, sums(total), lambda b, upto: F.transform(b, lambda x: x + upto - F.element_at(b, -1))))


def accepted(kind: Kind, value: Column, before: Column) -> tuple[Column, Column]:
    """Whether a proposed span is valid, and its score given the text before it."""
    score = F.lit(kind.score)
    if kind.context:
        near = F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = score + F.when(near, kind.raised).otherwise(0.0)
    return (kind.valid(value) if kind.valid else F.lit(True)), score


def with_proposals(documents: DataFrame, kind: Kind, text: str) -> DataFrame:
    """Adds what the pattern matches in the text (_value), the text between matches (_gap) and the context of each match (_before)."""
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = documents.withColumn("_value", F.when(F.col(text).rlike(kind.needs), values).otherwise(F.array()))
    found = found.withColumn("_gap", F.when(F.size("_value") > 0, F.split(text, kind.pattern, -1)).otherwise(F.array()))
    ends = F.zip_with("_gap", "_value", lambda g, v: F.right(F.concat(g, F.coalesce(v, F.lit(""))), F.lit(CONTEXT_CHARS)))

    def before(gap: Column, i: Column) -> Column:
        last = F.slice("_piece", F.greatest(i - CONTEXT_MATCHES + 1, F.lit(1)), F.least(i, F.lit(CONTEXT_MATCHES)))
        return F.when(F.length(gap) >= CONTEXT_CHARS, gap).otherwise(F.concat(F.array_join(last, ""), gap))

    several = F.size("_piece") > 2  # the last gap has no match behind it
    return found.withColumn("_piece", ends).withColumn("_before", F.when(several, F.transform("_gap", before)).otherwise(F.col("_gap"))).drop("_piece")


def span_of(kind: Kind, rank: int) -> Callable[[Column], Column]:
    """From a match (_value, _before, _end) to its span; the score is 0 where the validator fails."""

    def span(x: Column) -> Column:
        valid, score = accepted(kind, x["_value"], x["_before"])
        return F.struct(
            (x["_end"] - F.length(x["_value"])).alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            x["_end"].alias("end"),
            x["_value"].alias("value"),
            F.when(valid, score).otherwise(0.0).alias("score"),
        )

    return span


def masked_piece(kind: Kind) -> Callable[[Column], Column]:
    """From a match (_value, _gap, _before) to its masked text and the gap before it."""

    def piece(x: Column) -> Column:
        valid, score = accepted(kind, x["_value"], x["_before"])
        shown = F.when(valid & (score >= LEAST_SCORE), f"[{kind.name}]").otherwise(x["_value"])
        return F.concat(x["_gap"], F.when(x["_value"].isNotNull(), shown).otherwise(""))  # nothing follows the last gap

    return piece


def find_personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Adds `personal_data`: spans (kind, start, end, value, score) by start, then by the order of kinds.

    Within a kind spans don't overlap; spans of two kinds may.
    """
    columns = documents.columns
    out = documents.withColumn("_text", F.coalesce("text", F.lit("")))
    for k, kind in enumerate(kinds):
        out = with_proposals(out, kind, "_text")
        lengths = F.zip_with("_gap", "_value", lambda g, v: (F.length(g) + F.coalesce(F.length(v), F.lit(0))).cast("long"))
        ends = F.when(F.size("_length") > 0, running_total(F.col("_length"))).otherwise(F.array())
        out = out.withColumn("_length", lengths).withColumn("_end", ends)
        matches = F.filter(F.arrays_zip("_value", "_before", "_end"), lambda x: x["_value"].isNotNull())
        kept = F.filter(F.transform(matches, span_of(kind, k)), lambda s: s["score"] >= LEAST_SCORE)
        out = out.withColumn(f"_spans{k}", F.when(F.size("_value") > 0, kept).otherwise(F.array()))
        out = out.drop("_value", "_gap", "_before", "_length", "_end")
    every = F.sort_array(F.concat(*(f"_spans{k}" for k in range(len(kinds)))))
    shown = F.transform(every, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "value", "score"))))
    return out.select(*(F.col(f"`{c}`") for c in columns), shown.alias("personal_data"))


def mask_personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replaces each span by its kind in brackets, such as [email]; a null text stays null.

    Kinds are masked one after another, so of overlapping spans the first kind listed wins.
    """
    columns = documents.columns
    out = documents
    for kind in kinds:
        out = with_proposals(out, kind, "text")
        masked = F.array_join(F.transform(F.arrays_zip("_value", "_gap", "_before"), masked_piece(kind)), "")
        out = out.withColumn("text", F.when(F.size("_value") > 0, masked).otherwise(F.col("text"))).drop("_value", "_gap", "_before")
    return out.select(*(F.col(f"`{c}`") for c in columns))
