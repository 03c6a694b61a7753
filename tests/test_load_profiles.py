"""Stored summaries of loads against exact figures of their rows."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sentinela import model
from sentinela.plans import load_profiles
from sentinela.plans.extract import clean_extract, drop_junk, filtered_extract, read_table
from sentinela.sources.deliveries import parse_deliveries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_lie_within_the_stated_error(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    extract, remessas = filtered_extract(spark, folder), read_table(spark, folder, "esavi_remessas")
    values = defaultdict(list)
    records = drop_junk(clean_extract(parse_deliveries(remessas)[0]))
    for r in extract.select(F.lit("extrato").alias("carga"), *model.EXTRACT_COLUMNS).union(
            records.select(F.col("remessa_id").cast("string"), *model.EXTRACT_COLUMNS)).collect():
        for column in model.EXTRACT_COLUMNS:
            if r[column] is not None:
                values[r.carga, column].append(r[column])
                values["total", column].append(r[column])

    spark.sql("DROP DATABASE IF EXISTS perfis_teste CASCADE")
    spark.sql("CREATE DATABASE perfis_teste")
    table = "perfis_teste.resumos"
    ids = sorted(r[0] for r in remessas.select("remessa_id").distinct().collect())
    load_profiles.profile_loads(spark, extract, remessas.where(F.col("remessa_id") <= ids[len(ids) // 2]), table)
    early = {(r.carga, r.coluna): bytes(r.distintos or b"") for r in spark.table(table).collect()}
    got = load_profiles.profile_loads(spark, extract.limit(0), remessas, table).collect()
    later = {(r.carga, r.coluna): bytes(r.distintos or b"") for r in spark.table(table).collect()}
    assert early.items() <= later.items()

    assert {(r.carga, r.coluna) for r in got} == {
        (load, c) for load in ["extrato", "total", *map(str, ids)] for c in model.EXTRACT_COLUMNS}
    assert len(got) == (len(ids) + 2) * len(model.EXTRACT_COLUMNS)
    far = 0
    for r in got:
        found = values[r.carga, r.coluna]
        exact = len(set(found))
        assert r.contagem == len(found) and abs(r.distintos_aprox - exact) <= max(1, 0.15 * exact)
        far += abs(r.distintos_aprox - exact) > max(1, 0.05 * exact)
        numbers = sorted(float(v) for v in found if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", v)) \
            if r.coluna in model.INTEGER_COLUMNS else []
        for p, q in zip((0.25, 0.5, 0.75), (r.q25, r.q50, r.q75)):
            if not numbers:
                assert q is None
                continue
            low, high = sum(v < q for v in numbers), sum(v <= q for v in numbers)
            slack = max(1, 0.01 * len(numbers))
            assert q in numbers and low - slack <= p * len(numbers) <= high + slack
    assert far <= 0.05 * len(got)
