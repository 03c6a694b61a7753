"""Find personal data: patterns propose spans, checksums confirm them, context words adjust their score.

All of it is Spark expressions over one row, so texts are scanned where they
are read.  Patterns use possessive repetition and look-behind where plain
repetition would try every start within a long run again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import matches, text_of, with_new
from sentinela.plans.extract import read_table

CONTEXT = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5
#: What a digit adds to a Luhn sum when it is doubled.
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
#: How long the account numbers of each country are.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them; other countries' may have any length.

    The length keeps a match from running on into capitals that follow.
    """
    rest = lambda n: rf"(?:\x20?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = [rf"(?:{names})[0-9]{{2}}{rest(length - 4)}" for length, names in IBAN_COUNTRIES.items()]
    other = rf"(?!{'|'.join(IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check of payment cards."""
    backwards = F.reverse(digits(value))
    digit = lambda i: F.substr(backwards, i, F.lit(1)).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), lambda total, i: total + F.when(
        i % 2 == 1, digit(i)).otherwise(F.get(F.array(*map(F.lit, DOUBLED)), digit(i)))) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod 97-10 check (A counts as 10, Z as 35)."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    worth = lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substr(turned, i, F.lit(1))) - 1
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda left, i: (
        left * F.when(worth(i) > 9, 100).otherwise(10) + worth(i)) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; spans that fail ``confirmed`` are dropped, ``context`` raises ``score``."""
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda value: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.5, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda value: F.when(F.length(digits(value)).between(16, 19), passes_luhn(value)).otherwise(False),
         0.7, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda value: F.length(digits(value)).between(8, 15), 0.5, r"phone|\btel|call|fax|mobil"),
    Kind("iban", iban_pattern(), passes_mod97, 0.7, "iban|bank|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security"),
)


def find_spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind as structs (kind, start, end, value, score), in order of start."""
    near = lambda m: F.lower(F.concat_ws(" ", m["before"], m["after"])).rlike(kind.context)
    confirmed = F.filter(matches(text, kind.pattern, CONTEXT), lambda m: kind.confirmed(m["value"]))
    return F.transform(confirmed, lambda m: F.struct(
        F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        (F.lit(kind.score) + F.when(near(m), CONTEXT_BONUS).otherwise(0.0)).alias("score")))


def find_personal_data(df: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS,
                       least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``personal_data``: spans that score enough, by kind as listed and then by start.

    NULL and empty texts give an empty array.  Spans of different kinds may
    overlap.  A column that already has this name is replaced.
    """
    whole = text_of(df[text])
    found = F.concat(*[find_spans(whole, kind) for kind in kinds])
    return with_new(df, personal_data=F.filter(found, lambda span: span["score"] >= least_score))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the personal data found: counts, all spans, and a digest of the spans of the four main kinds."""
    main = ("email", "ip", "card", "phone")
    found = find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    count = lambda name: F.size(F.filter("personal_data", lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in main],
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(*main))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"))
