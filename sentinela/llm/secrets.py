"""Find credentials in text: known forms by pattern, unknown ones by how random they look.

Two character Markov models, one of random strings and one of ordinary
identifiers, are fitted on labelled samples.  A token whose characters the
first explains far better than the second is reported.  The models are a
table of one log-likelihood ratio per pair of characters, so scoring is a sum
of look-ups inside a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import LOWER, UPPER, let, matches, text_of, with_new
from sentinela.plans.extract import read_table

ALPHABET = LOWER + UPPER + "0123456789+/_=-"
TOKEN = "A-Za-z0-9+/_=-"
SHORTEST = 16
LEAST_RATIO = 10.0
#: How many sightings the general frequency of a character weighs.
BACKOFF = 10
RANDOM_SAMPLES = 20_000
TEXT_SAMPLES = 2_000

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms in order of rank; a run of hexadecimal digits too short to count is never matched at all.
FORMS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"(?<![0-9a-f])[0-9a-f]{16,}"}


def random_strings(spark: SparkSession, count: int = RANDOM_SAMPLES) -> DataFrame:
    """Reproducible random strings in the forms that keys take: base 64 and hexadecimal."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    value = F.when(F.col("id") % 4 == 0, digest).otherwise(F.base64(F.unhex(digest)))
    return spark.range(count).select(value.alias("value"), F.lit(True).alias("random"))


def ordinary_strings(df: DataFrame, text: str = "text", texts: int = TEXT_SAMPLES) -> DataFrame:
    """Words and identifiers from ``texts`` different texts, the ones with the smallest hashes.

    The hashes alone are sorted; only the chosen texts are then exchanged.  Only strings too short to be reported later are taken, so that keys in the
    sample do not pass for ordinary.
    """
    hashed = df.select(text_of(df[text]).alias("text"), F.xxhash64(text_of(df[text])).alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(texts).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text"))
    words = sample.select(F.explode(F.split("text", f"[^{TOKEN}]+")).alias("value"))
    return words.where(F.length("value").between(4, SHORTEST - 1)).withColumn("random", F.lit(False))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random over ordinary) for each pair of characters of the alphabet, row by row.

    ``samples`` has a string ``value`` and a boolean ``random``.  Only the
    counts of character pairs reach the driver.  A character that seldom or
    never follows another is judged by how common it is anywhere, and a model
    without samples is uniform.
    """
    letters = F.split("value", "")
    pairs = samples.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(letters) - 1, F.lit(1))),
        lambda i: F.concat(F.get(letters, i - 1), F.get(letters, i)))).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.where(
        F.col("pair").rlike(f"^[{TOKEN}]{{2}}$")).groupBy("random", "pair").count().collect()}
    chance = {}
    for kind in (True, False):
        seen = {a: sum(counts.get((kind, a + b), 0) for b in ALPHABET) for a in ALPHABET}
        common = {b: sum(counts.get((kind, a + b), 0) for a in ALPHABET) + 1 for b in ALPHABET}
        for a in ALPHABET:
            for b in ALPHABET:
                anywhere = common[b] / sum(common.values())
                chance[kind, a, b] = (counts.get((kind, a + b), 0) + BACKOFF * anywhere) / (seen[a] + BACKOFF)
    return [math.log(chance[True, a, b] / chance[False, a, b]) for a in ALPHABET for b in ALPHABET]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a token made of characters of the alphabet."""
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return let(codes, lambda code: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(code) - 1, F.lit(1))), F.lit(0.0), lambda total, i: total + F.coalesce(
            F.get(table, F.get(code, i - 1) * len(ALPHABET) + F.get(code, i)), F.lit(0.0))))


def find_secrets(df: DataFrame, ratios: list[float], text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add ``secrets``: structs (start, rank, end, kind, value) in order of start.

    NULL and empty texts give an empty array.  Spans of different kinds may
    overlap.  A column that already has this name is replaced.
    """
    whole = text_of(df[text])

    def spans(kind: str, rank: int, pattern: str, confirmed) -> Column:
        return F.transform(F.filter(matches(whole, pattern), confirmed), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
            m["value"].alias("value")))

    long_value = lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 12
    found = [spans(kind, rank, pattern, long_value if kind == "assign" else lambda m: F.lit(True))
             for rank, (kind, pattern) in enumerate(FORMS.items())]
    mixed = lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]")
    looks_random = lambda m: F.when(mixed(m), log_ratio(m["value"], ratios) >= least_ratio).otherwise(False)
    found.append(spans("random", len(FORMS), f"(?<![{TOKEN}])[{TOKEN}]{{{SHORTEST},}}+", looks_random))
    return with_new(df, secrets=F.array_sort(F.concat(*found)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the secrets found: counts by known form, all spans, and a digest of the known forms."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_ratios(random_strings(spark).union(ordinary_strings(documents))))
    count = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in FORMS],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
