import pytest

COLUMNS = "doc_id long, text string, source string"
#: Columns that carry the names of what operators add or use inside.
CLASHES = ("n_words", "kept", "quality", "spans", "size", "copies", "target", "shard", "slot", "notices", "secrets",
           "personal_data", "_digest", "_key0", "_number", "row", "text_key")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that every operator must cope with."""
    return [None, "", " \t\r\n\v\f ", "x", "é ü ñ", "a\n\na\n b", "word " * 30_000, "a" * 50_000, "1 2 3 4 5 6 7 " * 3_000]


@pytest.fixture(scope="session")
def table(spark):
    """Build documents from (doc_id, text) or (doc_id, text, source) rows, with clashing extra columns if asked."""
    def build(rows, clashes=False):
        df = spark.createDataFrame([(*row, "s")[:3] for row in rows], COLUMNS).repartition(3)
        return df.selectExpr("*", *[f"'old' AS `{name}`" for name in CLASHES]) if clashes else df
    return build
