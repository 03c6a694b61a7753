"""Delivery files sent after the extract, stored one row per physical line.

A file is its lines in line-number order, each decoded as Latin-1 with one
trailing carriage return removed, glued by line feeds.  Line 1 is the header;
later files reorder columns and add ``st_notificacao_retificada``, so every
file is read by its own header.  Records whose field count differs from the
header's are set aside with a reason, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela import model
from sentinela.sources.delimited import assemble_records, header_fields, map_by_header, split_fields

LATIN1 = "ISO-8859-1"
CORRECTION_FLAG = "st_notificacao_retificada"
DELIVERY_COLUMNS = [*model.EXTRACT_COLUMNS, CORRECTION_FLAG]
TOO_FEW, TOO_MANY, NO_HEADER = "poucos campos", "campos demais", "sem cabecalho"


def delivery_files(remessas: DataFrame) -> DataFrame:
    """One row per file: id, arrival time and name."""
    return remessas.groupBy("remessa_id").agg(F.min("recebido_em").alias("recebido_em"),
                                              F.min("arquivo").alias("arquivo"))


def parse_deliveries(remessas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of every delivery file.

    records: remessa_id, nu_linha (first physical line), recebido_em, the
    extract's columns and the correction flag, text kept as sent.
    quarantine: remessa_id, nu_linha, motivo, campos, conteudo.
    """
    lines = remessas.select("remessa_id", "nu_linha", "recebido_em",
                            F.decode("conteudo", LATIN1).alias("texto"))
    records = assemble_records(lines, "remessa_id", "nu_linha", "texto", strip_cr="each",
                               carry=["recebido_em"])
    records = records.withColumn("_fields", split_fields(F.col("texto")))
    headers = header_fields(lines, "remessa_id", "nu_linha", "texto")
    rows, rejects = map_by_header(records, headers, "remessa_id", "nu_linha", DELIVERY_COLUMNS)
    rows = rows.select(
        "remessa_id", F.col("nu_linha").cast("int").alias("nu_linha"), "recebido_em", *DELIVERY_COLUMNS)
    quarantine = rejects.select(
        "remessa_id", F.col("nu_linha").cast("int").alias("nu_linha"),
        F.when(F.col("_largura").isNull(), NO_HEADER).when(F.col("campos") < F.col("_largura"), TOO_FEW)
        .otherwise(TOO_MANY).alias("motivo"),
        "campos", F.col("texto").alias("conteudo"))
    return rows, quarantine
