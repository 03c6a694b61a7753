"""How likely a new report is to close as severe, learned from followed-up reports.

A logistic regression over the report's vaccine, event, patient and care
fields, trained with Spark ML.  Each notification becomes a set of
``field=value`` tokens, hashed into a vector of fixed length, so no list of
distinct values reaches the driver.  The model learns from notifications
dated before a cut-off whose outcome is known, and scores those dated from then
on.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.dates import parse_dmy
from sentinela.functions.labels import is_severe
from sentinela.functions.numbers import age_years
from sentinela.operators.cleaning import clean_strings
from sentinela.plans.extract import filtered_extract, read_table
from sentinela.plans.surveillance import age_band
from sentinela.session import scratch_dir

KEY = model.KEY
CATEGORICAL = ["co_imuno", "ds_dose_imuno", "ds_estrategia_imuno", "ds_evento_adverso", "ds_sexo", "ds_gestante",
               "ds_tipo_atendimento", "ds_atendimento_medico", "ds_profissional_saude"]
FIRST_SCORED = "2024-01-01"
VECTOR_LENGTH = 1 << 14
AGE_STEP = 5


def report_features(extract: DataFrame) -> DataFrame:
    """Per notification: its earliest date and its ``field=value`` tokens.

    One aggregation gathers the distinct values of each field before the
    shuffle, so a notification with very many rows stays small.
    """
    age = age_years("nu_idade")
    fields = {c: F.lower(F.trim(c)) for c in CATEGORICAL}
    fields |= {"idade": F.floor(age / AGE_STEP).cast("string"), "faixa": age_band(age)}
    rows = extract.where(F.col(KEY).isNotNull()).select(
        KEY, parse_dmy("dt_notificacao").alias("data"), *[value.alias(name) for name, value in fields.items()])
    found = rows.groupBy(KEY).agg(F.min("data").alias("data"), *[F.collect_set(name).alias(name) for name in fields])

    def tokens(name: str) -> Column:
        return F.transform(name, lambda value: F.concat(F.lit(f"{name}="), value))
    every = F.concat(F.array(F.lit("relato")), *map(tokens, fields))
    return found.select(KEY, "data", F.array_sort(every).alias("tokens"))


def confirmed_outcomes(forms: DataFrame) -> DataFrame:
    """Per notification, whether its latest follow-up form confirms it as severe; NULL while open."""
    latest = forms.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max_by("ds_encerramento_confirmado", "acompanhamento_id").alias("desfecho"))
    return latest.select(KEY, F.when(F.col("desfecho").isNotNull(), is_severe("desfecho")).alias("grave_confirmado"))


def fit_risk_model(known: DataFrame) -> LogisticRegressionModel:
    """Fit on ``vetor`` and ``grave_confirmado``."""
    return LogisticRegression(featuresCol="vetor", labelCol="rotulo", regParam=0.001, maxIter=50).fit(
        known.select("vetor", F.col("grave_confirmado").cast("double").alias("rotulo")))


def severity_risk(extract: DataFrame, forms: DataFrame, first_scored: str = FIRST_SCORED) -> DataFrame:
    """The risk of each notification dated ``first_scored`` or later, with its outcome if known.

    Only earlier notifications are learned from.  Without any known outcome
    among them the risk is NULL.  The features are stored once, for learning
    and for scoring.
    """
    reports = report_features(extract).join(confirmed_outcomes(forms), KEY, "left")
    vectors = HashingTF(inputCol="tokens", outputCol="vetor", numFeatures=VECTOR_LENGTH, binary=True).transform(reports)
    folder = scratch_dir(extract.sparkSession, "risk-features")
    vectors.select(KEY, "data", "vetor", "grave_confirmado").write.parquet(folder)
    vectors = extract.sparkSession.read.parquet(folder)
    cut = F.lit(first_scored).cast("date")
    known = vectors.where((F.col("data") < cut) & F.col("grave_confirmado").isNotNull())
    scored = vectors.where(F.col("data") >= cut)
    if known.isEmpty():
        return scored.select(KEY, F.lit(None).cast("double").alias("risco"), "grave_confirmado")
    return fit_risk_model(known).transform(scored).select(
        KEY, vector_to_array("probability")[1].alias("risco"), "grave_confirmado")


def severity_risk_model_query(spark: SparkSession, source_dir: str) -> DataFrame:
    forms = clean_strings(read_table(spark, source_dir, "esavi_acompanhamentos"))
    return severity_risk(filtered_extract(spark, source_dir), forms)
