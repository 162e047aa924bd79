"""CSV files whose columns come in different orders, as one table aligned by column name."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 4096
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def split_records(content: str) -> Iterator[tuple[int, list[str]]]:
    """Each record with the number of the text line on which it starts, the header being
    line 1. Lines end in LF or CRLF; line breaks in quotes are part of a field and count as
    lines. A backslash is an ordinary character. Blank lines between records are no records."""
    csv.field_size_limit(1 << 31)
    # A lone CR is part of a field, which the reader would refuse outside quotes.
    spare = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in content)
    reader, line = csv.reader(io.StringIO(re.sub(r"\r(?!\n)", spare, content), newline="\n")), 1
    for fields in reader:
        if fields:
            yield line, [f.replace(spare, "\r") for f in fields]
        line = reader.line_num + 1


def merge_csv(files: DataFrame, schema: T.StructType, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Every record of every file: ``<name_col>, line_number`` and the columns of ``schema``.

    ``files`` has one row per file with its whole text. Fields are found by header name and
    kept as written. An empty field, a column that the file lacks and, for a numeric column,
    text that is no number give null; header names outside the schema are ignored. A file
    that is null, empty or only a header gives no rows. Files are parsed side by side, each
    as a stream, so a task holds one file's text and a few thousand records.
    """
    names = schema.fieldNames()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([("file", pa.string()), ("line_number", pa.int64()), *[(f"c{i}", pa.string()) for i in range(len(names))]])
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                records = split_records((content.as_py() or "").removeprefix("\ufeff"))
                header = next(records, (0, []))[1]
                places = [header.index(n) if n in header else len(header) for n in names]
                rows: list[tuple] = []
                for line, fields in records:
                    padded = [f or None for f in fields] + [None] * (len(header) + 1 - len(fields))
                    rows.append((file.as_py(), line, *[padded[p] for p in places]))
                    if len(rows) == BATCH_ROWS:
                        yield pa.record_batch(list(zip(*rows, strict=True)), schema=out)
                        rows = []
                if rows:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=out)

    dealt = files.select(name_col, content_col).repartition(name_col)
    raw = dealt.mapInArrow(parsed, "file string, line_number bigint, " + ", ".join(f"c{i} string" for i in range(len(names))))
    typed = [F.col(f"c{i}") if isinstance(f.dataType, T.StringType) else
             F.when(F.col(f"c{i}").rlike(NUMBER), F.trim(f"c{i}").try_cast(f.dataType)) for i, f in enumerate(schema.fields)]
    return raw.select(F.col("file").alias(name_col), "line_number", *[c.alias(n) for c, n in zip(typed, names, strict=True)])


def read_csv_exports(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The CSV files under ``paths`` merged by :func:`merge_csv`, with each file's own name."""
    texts = spark.read.text(paths, wholetext=True)
    named = texts.select(F.url_decode(F.substring_index(F.input_file_name(), "/", -1)).alias("file_name"), F.col("value").alias("content"))
    return merge_csv(named, schema)
