"""Shared steps of the corpus jobs: reading, materialising and keeping whole rows.

``written`` cuts a plan with a Parquet table in the session's shared folder, so
a lost executor recomputes one step and not the whole job. ``packed`` puts a
row's own columns into one struct, where they cannot clash with the columns
that an operator works with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.sources.locations import run_dir

ROW = "_row"
TEXT = "_text"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh shared folder, read back."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *columns: Column) -> DataFrame:
    """The whole row as one struct column, beside the ``columns`` to work with."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(ROW), *columns)


def packed_with_text(df: DataFrame, text_col: str, keep: list[str] | None = None) -> tuple[DataFrame, str | None]:
    """The columns ``keep`` (default: all) as one struct, for Arrow functions that read the row's text.

    Returns the rows and the name of the struct's field that holds the text.
    If it has none, the name is null and the text is the column ``_text``, so
    a text travels only once.
    """
    own = df.columns if keep is None else keep
    inside = text_col if text_col in own and df.schema[text_col].dataType == T.StringType() else None
    text = F.lit(None).cast("string") if inside else df[text_col].cast("string")
    return df.select(F.struct(*[df[f"`{c}`"] for c in own]).alias(ROW), text.alias(TEXT)), inside


def text_column(inside: str | None) -> Column:
    """The text of rows from ``packed_with_text``."""
    return F.col(ROW).getField(inside) if inside else F.col(TEXT)


def unpacked(df: DataFrame, *columns: Column) -> DataFrame:
    """The row's own columns again, followed by ``columns``; those replace own columns of the same name."""
    new = df.select(*columns).columns
    own = [f.name for f in df.schema[ROW].dataType.fields if f.name not in new]
    return df.select(*[F.col(ROW).getField(c).alias(c) for c in own], *columns)


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased. Texts of ASCII alone take the faster built-in."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
