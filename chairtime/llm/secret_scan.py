"""Secrets in texts, scanned once per content and rule version.

A text is addressed by the SHA-256 of its content. The ledger holds what each
content gave under each version of the rules, so a run scans only contents that are
new to it, once each however many rows share them, and joins the findings back to
all rows.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.session import attempt_name

SPANS = "array<struct<kind:string,start:int,end:int>>"

# kind: (pattern, group that must be long enough, least length). Order is that of equal starts.
RULES = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----", 0, 50),
    "git_token": (r"gh[pousr]_[A-Za-z0-9]{36}", 0, 40),
    "chat_token": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    "web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+", 0, 30),
}
# Only texts with one of these, in any case, can match the first rule.
ASSIGNED = ("passw", "secret", "token", "apikey", "api_key")
BASE_KINDS = ("assign", "access", "hex")
VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:12]  # changes with the rules


def scan_text(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start, then kind."""
    found, folded = [], text.lower()
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        if kind == "assign" and not any(word in folded for word in ASSIGNED):
            continue
        # runs too short for the plain hex rule need not be visited one by one
        pattern = pattern.removesuffix("+") + "{%d,}" % least if kind == "hex" else pattern
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scanned(text: Column) -> Column:
    @F.arrow_udf(SPANS)
    def scan(column: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in scan_text(t.as_py() or "")] for t in column]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """``blob, spans`` of every content known under the present rules. Attempts that
    failed left no success marker in ``folder`` and are not read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/rules={VERSION}/attempt=*/_SUCCESS")
    marks = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    runs = [str(m.getPath().getParent()) for m in marks]
    schema = f"blob string, spans {SPANS}"
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def scan_secrets(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``blob`` and ``secrets`` (kind, start, end; an empty list if none),
    which replace columns of these names.

    ``ledger`` is a shared folder that runs add to. A null text counts as empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("blob", "secrets").withColumn("blob", F.sha2(F.coalesce(text_col, F.lit("")), 256))
    known = read_ledger(spark, ledger).select("blob")
    # Copies meet within each task first, so one content never fills a task.
    new = docs.groupBy("blob").agg(F.first(text_col).alias("text")).join(known, "blob", "left_anti")
    new.select("blob", scanned(F.col("text")).alias("spans")).write.parquet(f"{ledger}/rules={VERSION}/{attempt_name()}")
    # Two runs at a time may both have scanned a content; it still counts once.
    found = read_ledger(spark, ledger).filter(F.size("spans") > 0).dropDuplicates(["blob"]).withColumnRenamed("spans", "secrets")
    return docs.join(found.checkpoint(), "blob", "left").withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS)))


def redact(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by ``[secret]``; overlapping ones count as one."""
    merged = F.aggregate(secrets, F.array().cast("array<struct<start:int,end:int>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (s.start <= F.element_at(done, -1).end),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, s.end).alias("end")))))
        .otherwise(F.concat(done, F.array(F.struct(s.start.alias("start"), s.end.alias("end"))))))
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cut = F.aggregate(merged, state, lambda acc, s: F.struct(
        F.concat(acc.out, F.substring(text, acc.at + 1, s.start - acc.at), F.lit("[secret]")).alias("out"), s.end.alias("at")))
    rest = lambda c: F.concat(c.out, F.substring(text, c.at + 1, F.length(text)))
    return F.when(F.size(secrets) == 0, text).otherwise(F.transform(F.array(cut), rest)[0])
