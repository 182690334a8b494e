"""Path-based CSV reading and writing, and loading a landing folder from disk."""

import os

from marketstar.schemas import RAW_CATEGORY_TRANSLATION
from marketstar.sources import csv_files


def test_documents_round_trip(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    target = str(tmp_path / "documents_csv")
    csv_files.write_csv(docs, target)
    back = csv_files.read_csv(spark, target, docs.schema)
    assert back.count() == docs.count()
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_inferred_types_are_widened(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b,c\n1,2.5,x\n2,,y\n")
    df = csv_files.read_csv(spark, str(path), multi_line=False)
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "string"}


def test_positional_read(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("whatever,names\nlivros,books\n\"a,\"\"b\"\"\",c\n")
    df = csv_files.read_csv_positional(spark, str(path), RAW_CATEGORY_TRANSLATION.names)
    assert sorted(tuple(r) for r in df.collect()) == [('a,"b"', "c"), ("livros", "books")]
