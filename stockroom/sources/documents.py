"""Document collections stored as JSON.

A collection is a folder of JSON-lines files (one document per line), the
shape a document-store export or change stream lands in. Staging files may
hold one JSON array of documents or a single document object.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

log = logging.getLogger(__name__)

#: Bytes within which a file must show a line end to be read line by line.
LONGEST_LINE = 1 << 20


def read_json_file(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON file holding an array of documents (a row per element)
    or one document (one row). Malformed JSON fails the read.

    An array whose lines hold whole documents is read by many tasks, any other
    file by one. A folder of text files is one file cut into parts, in the
    order of their names.
    """
    if _begins_as_lines(spark, path):
        lines = _array_lines(spark, path)
        if _is_array_of_lines(lines, schema):
            return lines.where("documents != ''").select(F.inline(_parsed(schema, "FAILFAST")))
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


def _begins_as_lines(spark: SparkSession, path: str) -> bool:
    """Whether a file begins with ``[`` and has line ends; without them a line would be the whole file."""
    jvm = spark.sparkContext._jvm
    start = jvm.org.apache.hadoop.fs.Path(path)
    fs = start.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(start).isDirectory():
        parts = [s.getPath() for s in fs.listStatus(start) if s.getLen() and s.getPath().getName()[0] not in "._"]
        if not parts:
            return False
        start = min(parts, key=lambda part: part.getName())
    reader, line = jvm.org.apache.hadoop.util.LineReader(fs.open(start)), jvm.org.apache.hadoop.io.Text()
    try:
        reader.readLine(line, LONGEST_LINE, LONGEST_LINE)
        first = line.toString()
        return first.lstrip().startswith("[") and all(
            reader.readLine(line, LONGEST_LINE, LONGEST_LINE) < LONGEST_LINE for _ in range(2)
        ) and len(first) < LONGEST_LINE
    finally:
        reader.close()


def _array_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a JSON array: their ``place``, whether they open or close it, their ``documents`` and whether a comma follows."""
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    lines = spark.read.text(path).select(place.alias("place"), F.trim("value").alias("line")).where("line != ''")
    lines = lines.withColumns({"opens": F.col("line").startswith("["), "closes": F.col("line").endswith("]")})
    inner = F.expr("substring(line, 1 + int(opens), length(line) - int(opens) - int(closes))")
    lines = lines.withColumn("inner", F.trim(inner)).withColumn("comma", F.col("inner").endswith(","))
    return lines.select("place", "opens", "closes", "comma", F.expr("left(inner, length(inner) - int(comma))").alias("documents"))


def _parsed(schema: StructType | str, mode: str) -> Column:
    row = schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    return F.from_json(F.concat(F.lit("["), "documents", F.lit("]")), f"array<{row}>", {"mode": mode})


def _is_array_of_lines(lines: DataFrame, schema: StructType | str) -> bool:
    """Whether the lines are one array, with whole documents on each and commas between them."""
    place, filled = F.col("place"), F.col("documents") != ""
    whole = F.col("documents").startswith("{") & F.col("documents").endswith("}") & _parsed(schema, "PERMISSIVE").isNotNull()
    found = lines.agg(
        (F.count_if("opens") == 1) & (F.min(F.when(F.col("opens"), place)) == F.min(place)),
        (F.count_if("closes") == 1) & (F.max(F.when(F.col("closes"), place)) == F.max(place)),
        # Only the last document has no comma after it.
        (F.count_if(filled & ~F.col("comma")) == 1) & (F.max(F.when(filled & ~F.col("comma"), place)) == F.max(F.when(filled, place))),
        F.bool_and(F.when(filled, whole).otherwise(~F.col("comma"))),
    ).first()
    return all(found)


def field_equals(docs: DataFrame, field: str, value: object) -> Column:
    """Whether documents have exactly ``value`` in ``field``.

    Text never equals a number or a truth value. ``None`` stands for documents
    without the field, so it is all that a field which no document has can match.
    """
    if field not in docs.columns:
        return F.lit(value is None)
    if value is None:
        return F.col(field).isNull()
    kind = docs.schema[field].dataType
    comparable = {str: StringType, bool: BooleanType, int: NumericType, float: NumericType}
    if not isinstance(kind, comparable.get(type(value), type(kind))):
        return F.lit(False)
    return F.col(field) == F.lit(value)


def read_documents(
    spark: SparkSession, collection_path: str, schema: StructType | str, query: Column | Mapping[str, object] | None = None
) -> DataFrame:
    """Scan a collection, or only the documents matching ``query``.

    ``query`` is a Column or a field-to-value mapping (all must match; see
    ``field_equals``). The condition is a plain filter, which Spark pushes into
    the JSON scan.
    """
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(collection_path)
    if query is None:
        return df
    if isinstance(query, Column):
        return df.where(query)
    cond = F.lit(True)
    for field, value in query.items():
        cond = cond & field_equals(df, field, value)
    return df.where(cond)


def load_collections(
    spark: SparkSession, files: Mapping[str, str], root: str, schema: StructType | str, mode: str = "append"
) -> DataFrame:
    """Stage JSON files into collections under ``root``.

    ``files`` maps a collection name to a file. Each file is read and
    appended (or, with ``mode="overwrite"``, replaces the collection). A file
    that cannot be read is logged and skipped; the other collections still
    load. Returns (collection, file, status, documents) per collection.
    """
    results = []
    for collection, path in files.items():
        try:
            docs = read_json_file(spark, path, schema)
            written = docs.count()
            docs.write.mode(mode).json(f"{root.rstrip('/')}/{collection}")
            results.append((collection, path, "loaded", written))
        except Exception as exc:  # one bad file must not stop the others
            log.warning("staging %s into %s failed: %s", path, collection, exc)
            results.append((collection, path, "failed", 0))
    return spark.createDataFrame(results, "collection string, file string, status string, documents bigint")
