"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule bounds a ratio of simple measures (lengths, symbols, stop words,
lines, repetition).  Measures and rules are Spark expressions, so a document
is judged where it is read, without user functions or a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import blank_words, let, text_of, with_new
from sentinela.plans.extract import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on was with as be by at this are from an or not have "
    "der die das und zu den von ist im mit ein eine auf nicht sich des dem "
    "le la les des et un une est que dans pour pas sur par au avec il du "
    "el los las del y se una por con su para no es al lo como en de a").split()
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Keep a document whose ``part`` per ``whole`` lies within the bounds; both name measures.

    ``slack`` is how far ``part`` may lie outside, so that chance does not
    reject very short texts.
    """
    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None
    slack: int = 0


#: Documents outside any of these are rejected whatever the other rules say.
BASE_RULES = (
    Rule("length", "n_words", "one", least=10),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.2),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=20),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.4),
    Rule("stuttering", "n_stutters", "n_words", most=0.3, slack=2),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05, slack=2),
)


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows that occur twice or more in the text.

    Windows are compared by hash: sorted by (hash, start), equal ones are
    neighbours.  Texts without a repeated hash skip the sort.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        def starts(rows: Column) -> Column:
            near = lambda i, step: F.coalesce(F.get(rows, i + step)["hash"] == F.get(rows, i)["hash"], F.lit(False))
            again = F.filter(F.transform(rows, lambda r, i: F.when((near(i, -1)) | (near(i, 1)), r["at"])),
                             lambda at: at.isNotNull())
            return F.array_sort(again)
        first = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(let(ordered, starts), first, lambda a, at: F.struct(
            (a["n"] + F.least(F.lit(window), at - a["last"])).alias("n"), at.alias("last")))["n"]

    def count(all_words: Column) -> Column:
        last = F.size(all_words) - window
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *[F.get(all_words, i + k) for k in range(window)]))
        return F.when(last < 1, F.lit(0)).otherwise(let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))
    return let(words, count).cast("long")


def measures(text: Column) -> Column:
    """A struct of the measures that rules refer to.  An empty text has no words and no lines."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda items: F.size(items).cast("long")
    return let(F.struct(blank_words(text).alias("words"), lines.alias("lines")), lambda parts: let(
        parts["words"], lambda words: F.struct(
            F.lit(1).alias("one"), count(words).alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            count(parts["lines"]).alias("n_lines"),
            (count(parts["lines"]) - count(F.array_distinct(parts["lines"]))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            count(F.filter(words, lambda w, i: w == F.get(words, i - 1))).alias("n_stutters"),
            count(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"))))


def breaks(rule: Rule, measured: Column) -> Column:
    """Whether a document breaks the rule, in whole numbers: exact at the bounds, and safe for empty texts."""
    part, whole = measured[rule.part], measured[rule.whole]
    low = high = F.lit(False)
    if rule.least is not None:
        bound = Fraction(str(rule.least))
        low = (part + rule.slack) * bound.denominator < whole * bound.numerator
    if rule.most is not None:
        bound = Fraction(str(rule.most))
        high = (part - rule.slack) * bound.denominator > whole * bound.numerator
    return low | high


def judge_quality(df: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``quality``: the measures, and the names of the ``base`` and other rules that the document breaks.

    Everything is one expression, which a filter on the outcome can take over
    as it is.  A NULL or empty text has no words and so fails the length rule.
    A column that already has this name is replaced.
    """
    broken = lambda which, m: F.array_compact(F.array(*[F.when(breaks(r, m), F.lit(r.name)) for r in which]))
    return with_new(df, quality=let(measures(text_of(df[text])), lambda m: F.struct(
        m.alias("measures"), broken(base, m).alias("base"), broken(rules, m).alias("others"),
        (F.size(broken((*base, *rules), m)) == 0).alias("kept"))))


def quality_rules_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its measures, the rules it breaks and whether it is kept."""
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"quality.measures.{name}" for name in shown], (F.size("quality.base") > 0).alias("base_failed"),
        "quality.kept", F.concat("quality.base", "quality.others").alias("broken_rules"))
