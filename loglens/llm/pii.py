"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything runs as DataFrame functions. Patterns use possessive quantifiers, so their cost stays
linear on long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(low, high)


def luhn(text: Column) -> Column:
    """Whether the digits in a text pass the Luhn check."""
    digits = F.split(F.reverse(_digits(text)), "")
    value = lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))
    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(text: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    plain = F.upper(F.regexp_replace(text, "[^A-Za-z0-9]", ""))
    moved = F.split(F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: F.when(value(c) > 9, (rest * 100 + value(c)) % 97).otherwise((rest * 10 + value(c)) % 97)
    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), step) == 1


def ip_parts(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda x: (F.length(F.ltrim(x, F.lit("0"))) <= 3) & (F.lpad(F.ltrim(x, F.lit("0")), 3, "0") <= "255"))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a short text without which a document cannot hold the kind. A span counts when
    ``check`` holds and its score, ``score`` plus ``boost`` when one of the ``context`` words is
    near, reaches the threshold.

    With ``whole``, ``pattern`` only finds where a span may start, and ``whole`` is matched from
    there. A start that leads to nothing then never hides a span behind it.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    needs: str | None = None
    score: float = 1.0
    boost: float = 0.0
    context: tuple[str, ...] = ()
    whole: str | None = None


#: Length of an international bank account number by the country it starts with.
ACCOUNT_LENGTHS = {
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


def _account_pattern() -> str:
    """Accounts in groups of four; those of countries without a known length take all groups that follow."""
    kinds = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}")
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    kinds.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"^(?:{'|'.join(kinds)})\b"


#: In order of output. The first four always count when their check holds.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: F.lit(True),
        needs="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ip_parts, needs="."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda text: _digit_count(13, 19)(text) & luhn(text)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(9, 15), needs="+"),
    Kind("iban", r"\b[A-Z]{2}(?=[0-9]{2}(?:\x20?[A-Z0-9]{4}){2})", mod_97, score=0.9, whole=_account_pattern()),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda text: F.lit(True),
        needs="-",
        score=0.3,
        boost=0.5,
        context=("ssn", "social security"),
    ),
    # Digests look the same; what stands around a key tells it from one. Access keys are known by their first letters.
    Kind(
        "key",
        r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}+|AKIA[A-Z0-9]{16}+)(?![A-Za-z0-9])",
        lambda text: F.lit(True),
        score=0.4,
        boost=0.5,
        context=("token", "secret", "passw", "key", "credential", "akia"),
    ),
)
THRESHOLD = 0.5
#: No span of a kind with ``whole`` is longer.
MOST_WHOLE_CHARS = 50


def _completed(kind: Kind, text: Column, starts: Column) -> Column:
    """Spans that begin at the given ones and reach as far as ``whole`` does; empty where it doesn't match."""
    found = lambda x: F.regexp_extract(F.substr(text, x["start"] + 1, F.lit(MOST_WHOLE_CHARS)), kind.whole, 0)
    texts = F.transform(starts, lambda x: F.struct(x["start"].alias("start"), found(x).alias("text")))
    return F.transform(texts, lambda x: F.struct(x["start"].alias("start"), (x["start"] + F.length(x["text"])).alias("end"), x["text"].alias("text")))


def _without_overlaps(spans: Column) -> Column:
    """Spans in order, without those that begin inside one that is kept."""
    none = F.filter(spans, lambda x: F.lit(False))
    reached = lambda kept: F.coalesce(F.array_max(F.transform(kept, lambda x: x["end"])), F.lit(0))
    return F.aggregate(spans, none, lambda kept, x: F.when(x["start"] < reached(kept), kept).otherwise(F.concat(kept, F.array(x))))


def _spans(kind: Kind) -> Column:
    """Confirmed spans of one kind as structs of start, end (code points, end exclusive) and kind."""
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern), F.length)
    sizes = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), found.alias("text"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("spans"))
    step = lambda state, x: F.struct(
        (state["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
        F.when(x["size"].isNull(), state["spans"])
        .otherwise(
            F.concat(
                state["spans"],
                F.array(F.struct((state["at"] + x["gap"]).alias("start"), (state["at"] + x["gap"] + x["size"]).alias("end"), x["text"].alias("text"))),
            )
        )
        .alias("spans"),
    )
    placed = F.aggregate(sizes, start, step, lambda state: state["spans"])
    if kind.whole:
        placed = _completed(kind, text, placed)
    confirmed = F.filter(placed, lambda x: kind.check(x["text"]) & (_score(kind, text, x) >= THRESHOLD))
    if kind.whole:
        confirmed = _without_overlaps(confirmed)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    named = F.transform(confirmed, lambda x: F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    may_match = text.contains(kind.needs) if kind.needs else F.lit(True)
    return F.when(may_match & text.rlike(kind.pattern), named).otherwise(none)


def _score(kind: Kind, text: Column, span: Column) -> Column:
    if not kind.context:
        return F.lit(kind.score)
    low = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    near = F.lower(F.substr(text, low + 1, span["end"] - low + CONTEXT_CHARS))
    return F.lit(kind.score) + F.when(near.rlike("|".join(kind.context)), kind.boost).otherwise(0.0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one more column, ``pii_<kind>``, for each kind: its spans in order.

    Matches of a kind never overlap and are taken from left to right; spans of different kinds may
    overlap. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("text", text).withColumns({f"pii_{kind.name}": _spans(kind) for kind in KINDS})


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of emails, addresses, cards and phone numbers, and all spans.

    ``spans`` lists ``kind:start:end`` in the order of ``KINDS``, then by start; ``base_sha256`` is
    the digest of the same list with the first four kinds only. Repeated rows and null ids are kept.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    found = find_personal_data(docs.select("doc_id", "text"))
    write = lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    listed = lambda kinds: F.array_join(F.transform(F.concat(*[F.col(f"pii_{x.name}") for x in kinds]), write), ",")
    return found.select(
        "doc_id",
        *[F.size(f"pii_{x.name}").cast("long").alias(f"n_{x.name}") for x in KINDS[:4]],
        F.sha2(listed(KINDS[:4]).cast("binary"), 256).alias("base_sha256"),
        listed(KINDS).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Of overlapping spans the one that starts first gives the name, and what the others add is
    removed too. A column ``n_chars``, if there is one, is set to the new length. Other columns and clean
    texts stay as they are, whatever their names.
    """
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    spans = F.sort_array(F.transform(F.concat(*[F.col(f"pii_{x.name}") for x in KINDS]), lambda x: F.struct(x["start"], x["end"], x["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda state, x: F.struct(
        F.greatest(state["at"], x["end"]).alias("at"),
        F.when(x["start"] < state["at"], state["parts"])
        .otherwise(F.concat(state["parts"], F.array(F.substr("text", state["at"] + 1, x["start"] - state["at"]), F.concat(F.lit("<"), x["kind"], F.lit(">")))))
        .alias("parts"),
    )
    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substr("text", state["at"] + 1, F.length("text")))
    found = found.withColumn("spans", spans)
    masked = found.withColumn("masked", F.when(F.size("spans") > 0, F.aggregate("spans", start, step, end)))
    row = F.col("row")
    new = {"text": F.coalesce("masked", row["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("masked").cast("long"), row["n_chars"])
    return masked.select(*(new.get(x, row[x]).alias(x) for x in docs.columns))
