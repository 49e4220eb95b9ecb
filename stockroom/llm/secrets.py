"""Secret scanning over content-addressed texts with a ledger of finished work.

Every text is a blob named by its SHA-256. The ledger records which blob has
been scanned with which version of the rules, and what was found. A scan reads
the ledger, takes one copy of each blob that is missing there, scans it, adds
it, and joins the findings back to every document that holds the blob. Running
again over old and new versions of a corpus scans only the new texts, and a
changed rule set gets a version of its own.

Defined cases: a null text counts as empty. Documents without findings have
counts of zero and empty ``spans``. Repeated rows each keep their row.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.bloom import cell_bitmaps, filter_bits, key_cells, maybe_in
from stockroom.llm.workers import free_worker, prepare_workers
from stockroom.session import run_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, the group that holds the value, and its least length."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False


#: Assignments of passwords and tokens, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: What stands between the lines of a key: line breaks, also escaped ones, indents, quotes and marks of comments.
KEY_GAP = r"""(?:[\s"',>|#*+/]|\\+[nrt])++"""
#: The rest of a key up to its end mark, with no other mark before it.
ENDED_KEY = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
#: The rest of a key without an end mark: encryption headers, long base64 runs, and a shorter one that ends its line or is padded.
CUT_KEY = (
    rf"(?:{KEY_GAP}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{KEY_GAP}[A-Za-z0-9+/]{{20,}}+=*+)*+"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/]++(?:=++|(?=[\s\"',]*(?:[\r\n]|\\+[nr]|\Z))))?"
)
#: Key files and signed web tokens, which carry their own marks.
MORE_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{ENDED_KEY}|{CUT_KEY})", 27),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 30),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Name of a rule set: equal for equal rules in the same order."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def compiled(rules: tuple[Rule, ...]) -> list[tuple[int, re.Pattern, Rule]]:
    """Patterns in rule order. A run of one character class is searched at its least length at once."""
    found = []
    for order, rule in enumerate(rules):
        pattern = rule.pattern
        if re.fullmatch(r"\[[^\]]+\]\+", pattern):
            pattern = f"{pattern[:-1]}{{{rule.least},}}"
        found.append((order, re.compile(pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0)), rule))
    return found


def find_spans(text: str, patterns: list[tuple[int, re.Pattern, Rule]]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all findings by start, then in rule order; leftmost and without overlaps per kind."""
    spans = [
        (match.start(), order, match.end(), rule.kind)
        for order, pattern, rule in patterns
        for match in pattern.finditer(text)
        if match.end(rule.group) - match.start(rule.group) >= rule.least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


#: Stands for a removed secret.
HIDDEN = "[secret removed]"
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())]))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings of each (``blob``, ``text``) row, also of those without any."""
    prepare_workers(blobs.sparkSession)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        patterns = compiled(rules)
        for batch in batches:
            found = [
                [{"start": a, "end": b, "kind": k} for a, b, k in find_spans(text.as_py(), patterns)]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, span)], ["blob", "spans"])

    return blobs.select("blob", "text").mapInArrow(scan, T.StructType([T.StructField("blob", T.BinaryType()), T.StructField("spans", SPANS)]))


class BlobLedger:
    """Scanned blobs and their findings: Parquet files, one folder per version of the rules."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, version: str) -> DataFrame:
        """Findings so far under a version of the rules: (``blob``, ``spans``)."""
        schema = T.StructType([T.StructField("blob", T.BinaryType()), T.StructField("spans", SPANS)])
        folder = f"{self.path}/rules={version}"
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def add(self, version: str, findings: DataFrame) -> None:
        findings.write.mode("append").parquet(f"{self.path}/rules={version}")


def scan_documents(
    documents: DataFrame, ledger: BlobLedger, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Findings of every document: (``doc_id``, ``blob``, ``spans``).

    ``spans`` is null where a text holds no secret. Only blobs that the ledger
    lacks under these rules are scanned; they are in the ledger afterwards.
    """
    version = rules_version(rules)
    content = F.coalesce(documents[text], F.lit(""))
    paths = documents.select(documents[doc_id].alias("doc_id"), F.unhex(F.sha2(content, 256)).alias("blob"))
    versions = documents.select(F.unhex(F.sha2(content, 256)).alias("blob"), content.alias("text"))
    unseen = versions.join(ledger.read(version).select("blob"), "blob", "left_anti")
    ledger.add(version, scan_blobs(unseen.groupBy("blob").agg(F.first("text").alias("text")), rules))
    return paths.join(ledger.read(version).where(F.size("spans") > 0), "blob", "left").select("doc_id", "blob", "spans")


def hide_spans(text: str | None, spans: list | None) -> str | None:
    """The text with every found span replaced by a mark; spans that overlap share one."""
    if text is None or spans is None:
        return text
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= done:
            parts += [text[done : span["start"]], HIDDEN]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def hide_secrets(documents: DataFrame, ledger: BlobLedger, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text: str = "text") -> DataFrame:
    """All documents with their columns, secrets in the text replaced by a mark.

    A Bloom filter of the blobs with findings lets most other documents pass
    without a shuffle and without Python.
    """
    names = documents.columns
    content = F.coalesce(documents[text], F.lit(""))
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"), F.unhex(F.sha2(content, 256)).alias("blob"))
    version = rules_version(rules)
    scan_documents(documents.select(documents[text].alias("text")), ledger, rules, doc_id="text")
    found = ledger.read(version).where(F.size("spans") > 0)
    bits = filter_bits(found.count())
    cells = found.select(F.explode(F.array(*key_cells(F.col("blob"), bits))).alias("cell")).distinct()
    tested = maybe_in(packed, "blob", cell_bitmaps(cells), bits, "maybe_found")

    @F.pandas_udf("string")
    def hidden(texts, spans):
        import pandas as pd

        return pd.Series([hide_spans(t, s) for t, s in zip(texts, spans)], dtype=object)

    joined = tested.where("maybe_found").join(found, "blob", "left")
    cleaned = hidden(F.col("document")[text], F.coalesce("spans", F.array().cast(SPANS)))
    cleaned = joined.select(*[cleaned.alias(c) if c == text else F.col("document")[c].alias(c) for c in names])
    return tested.where(~F.col("maybe_found")).select("document.*").union(cleaned)


def _joined(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_counts(found: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base findings, and all findings as text."""
    spans = F.coalesce("spans", F.array().cast(SPANS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"].isin(*[r.kind for r in BASE_RULES]))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document of the folder, scanned into a new ledger."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    return secret_counts(scan_documents(documents, BlobLedger(spark, run_folder(spark, "secret-ledger"))))
