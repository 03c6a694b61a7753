"""Merge spellings of one category, place or lot that differ only in case or white space.

The spelling with the most rows stands for the others.  Words are never
translated, so ``F`` and ``Feminino`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.text import WHITESPACE, strip_whitespace
from sentinela.plans.extract import DROP_JUNK_KEYS_SQL, filtered_extract
from sentinela.plans.jobs import run_namespace
from sentinela.session import materialize, scratch_dir
from sentinela.sources import catalog

#: Free text and numbers, which have no categories.
NOT_CATEGORIES = {"ds_reacao_ea", "ds_observacao", "ds_dia_duracao_ea"}
CATEGORY_COLUMNS = [c for c in model.EXTRACT_COLUMNS if c.startswith(("ds_", "no_")) and c not in NOT_CATEGORIES]
#: So many spellings take about 100 MB in each executor.
MOST_SPELLINGS_SENT = 1 << 19


def same_category(value: str | Column) -> Column:
    """Text that is equal for all spellings of a category."""
    return F.lower(F.regexp_replace(strip_whitespace(value), f"[{WHITESPACE}]+", " "))


def category_spellings(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(coluna, valor, linhas, valor_padrao) for every distinct value of the columns.

    All columns are counted in one aggregation.  Among spellings with equally
    many rows the smallest in code-point order stands for the category.
    """
    cells = df.select(*columns).unpivot([], columns, "coluna", "valor").where(F.col("valor").isNotNull())
    counts = cells.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("linhas"))
    category = Window.partitionBy("coluna", same_category("valor")).orderBy(F.desc("linhas"), "valor")
    return counts.withColumn("valor_padrao", F.first("valor").over(category))


def harmonise(df: DataFrame, spellings: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace every value by its category's spelling; rows, NULLs and other columns stay as they are.

    The spellings to change are sent to every task, so the rows stay where they
    are.  Columns that have too many of them are left to ``harmonise_by_cell``.
    """
    changes = spellings.where("valor != valor_padrao").select("coluna", "valor", "valor_padrao")
    order, sent, crowded = df.columns, 0, []
    for coluna, number in changes.where(F.col("coluna").isin(columns)).groupBy("coluna").count().orderBy("count").collect():
        sent += number
        if sent > MOST_SPELLINGS_SENT:
            crowded.append(coluna)
            continue
        own = changes.where(F.col("coluna") == coluna).select(F.col("valor").alias("_valor"), F.col("valor_padrao").alias("_novo"))
        df = df.join(F.broadcast(own), F.col(coluna) == F.col("_valor"), "left").select(
            *[F.coalesce("_novo", c).alias(c) if c == coluna else c for c in order])
    return harmonise_by_cell(df, changes, crowded) if crowded else df


def harmonise_by_cell(df: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """``harmonise`` for any number of spellings.

    One join finds the cells to change in all columns at once, and only those
    cells are gathered by row.
    """
    rows = materialize(df.withColumn("_linha", F.monotonically_increasing_id()), "rows to harmonise")
    cells = rows.select("_linha", *columns).unpivot("_linha", columns, "coluna", "valor").where(F.col("valor").isNotNull())
    changed = cells.join(changes, ["coluna", "valor"]).groupBy("_linha").agg(
        F.map_from_entries(F.collect_list(F.struct("coluna", "valor_padrao"))).alias("_novos"))
    new = lambda c: F.coalesce(F.col("_novos")[c], F.col(c)).alias(c) if c in columns else F.col(c)
    return rows.join(changed, "_linha", "left").select(*map(new, df.columns))


def harmonise_categories_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """All spellings with the one that stands for them; the rewritten extract is stored in ``extrato_harmonizado``."""
    namespace = run_namespace(spark, "esavi_categorias", namespace)
    folder = scratch_dir(spark, "cleaned-extract")
    filtered_extract(spark, source_dir).write.parquet(folder)
    extract = spark.read.parquet(folder)
    catalog.overwrite_table(category_spellings(extract), f"`{namespace}`.`grafias`")
    spellings = spark.table(f"`{namespace}`.`grafias`")
    catalog.overwrite_table(harmonise(extract, spellings), f"`{namespace}`.`extrato_harmonizado`")
    return spellings


# ---- DuckDB statement of the same result, used by the tests ------------------------

_BLANKS = r"[ \t\n\x0b\x0c\r\x1c-\x1f]+"
_CELLS = " UNION ALL ".join(f"SELECT '{c}' AS coluna, {c} AS valor FROM limpo" for c in CATEGORY_COLUMNS)
HARMONISE_CATEGORIES_SQL = rf"""
WITH limpo AS ({DROP_JUNK_KEYS_SQL}),
contagens AS (SELECT coluna, valor, count(*) AS linhas FROM ({_CELLS}) WHERE valor IS NOT NULL GROUP BY ALL),
chaves AS (SELECT *, lower(regexp_replace(regexp_replace(valor, '^{_BLANKS}|{_BLANKS}$', '', 'g'),
                                          '{_BLANKS}', ' ', 'g')) AS chave FROM contagens),
padroes AS (SELECT coluna, chave, arg_min(valor, (-linhas, encode(valor))) AS valor_padrao FROM chaves GROUP BY ALL)
SELECT coluna, valor, linhas, valor_padrao FROM chaves JOIN padroes USING (coluna, chave)"""
