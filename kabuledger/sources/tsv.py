"""Spreadsheet-friendly tab-separated text: export and scan.

Exports are UTF-8 with a byte-order mark, so spreadsheet programs detect
the encoding; missing values print as ``N/A`` and empty text as nothing.
Fields holding a tab, a quote or a line break are quoted, quotes doubled.
White space around a value is kept. Every part file starts with the header
line, so each file stands alone.

Scans read with a declared schema (never inference), treat ``N/A`` as
missing and tolerate a byte-order mark and CRLF line ends. Empty text comes
back as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.config import MISSING

BOM = "﻿"


def tsv_export(df: DataFrame, folder: str, headers: Sequence[str] | None = None, *,
               order_by: Sequence[str] | None = None, single_file: bool = False,
               partition_by: Sequence[str] | None = None, columns: Sequence[str] | None = None) -> None:
    """Write ``df`` as TSV into ``folder``, which must not exist yet.

    ``columns`` picks the written columns (default: all but ``partition_by``)
    and ``headers`` renames them for the header line. ``order_by`` orders the
    rows (part files of a folder follow each other in that order) and may use
    columns that are not written; ``single_file`` writes one file (for a
    report a person opens). ``partition_by`` writes one sub-folder per value,
    for example one folder per watch list, with one file in it.
    """
    out = df
    data_cols = list(columns) if columns else [c for c in df.columns if not partition_by or c not in partition_by]
    names = list(headers) if headers else data_cols
    if len(names) != len(data_cols):
        raise ValueError("headers must name every exported column")
    if partition_by:
        # All rows of a value meet in one task, which writes them as one file.
        out = out.repartition(*partition_by).sortWithinPartitions(*partition_by, *(order_by or []))
    elif order_by:
        if single_file:
            out = out.coalesce(1).sortWithinPartitions(*order_by)
        else:
            # Range partitioning keeps the rows in order across the part files
            # (part-00000, part-00001, …) while several tasks write them.
            out = out.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    elif single_file:
        out = out.coalesce(1)
    renamed = [F.col(c).alias((BOM + n) if i == 0 else n) for i, (c, n) in enumerate(zip(data_cols, names))]
    out = out.select(*renamed, *[F.col(c) for c in (partition_by or [])])
    writer = (
        out.write.mode("errorifexists")
        .option("sep", "\t").option("header", True).option("encoding", "UTF-8")
        .option("nullValue", MISSING).option("emptyValue", "")
        .option("quote", '"').option("escape", '"').option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(folder)


def tsv_scan(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True, missing: str = MISSING) -> DataFrame:
    """Read TSV files with ``schema`` (by position), the text ``missing`` as missing, BOM and CRLF tolerated.

    Values may hold quoted line breaks, so each file is read by one task. Large files known to
    have none are split among tasks with ``line_breaks=False``.
    """
    df = (
        spark.read.schema(schema)
        .option("sep", "\t").option("header", True).option("enforceSchema", True)
        .option("encoding", "UTF-8").option("nullValue", missing).option("emptyValue", "")
        .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
        .option("recursiveFileLookup", True).option("multiLine", line_breaks)
        .csv(path)
    )
    first = schema.fields[0]
    if isinstance(first.dataType, T.StringType):
        df = df.withColumn(first.name, F.regexp_replace(first.name, "^" + BOM, ""))
    return df


SPLIT_REPORT_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("history", T.StringType()), T.StructField("close", T.StringType()),
])
