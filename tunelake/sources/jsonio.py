"""JSON readers and writers for the landing and bronze zones.

Two ways in:

* ``json_scan`` / ``json_scan_multiline`` / ``json_scan_inferred`` use Spark's
  JSON data source directly, with a declared schema (PERMISSIVE by default)
  or with inference.
* ``parse_json_lines`` / ``parse_json_documents`` read files as text and parse
  each line (or each whole file) with ``from_json``. That keeps the file's
  path next to every record and gives exact per-line semantics: a blank line
  gives no row, a line that is not a JSON object gives a row of nulls, and a
  value of the wrong JSON type nulls only that field.

Paths in results are relative to the root that was scanned, as stored in
the landing zone: decoded, with spaces kept.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_scan(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
              mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON Lines with a declared schema; extra fields are dropped,
    missing ones are null, and ``mode`` is Spark's parse mode."""
    return spark.read.schema(schema).option("mode", mode).json(paths)


def json_scan_multiline(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                        mode: str = "PERMISSIVE") -> DataFrame:
    """Read files that each hold one JSON document (or an array of them).

    Only for whole-document files: on JSON Lines, Spark's multiLine reader
    returns just the first record of each file.
    """
    return spark.read.schema(schema).option("mode", mode).option("multiLine", True).json(paths)


def json_scan_inferred(spark: SparkSession, paths: str | Sequence[str], multiline: bool = False) -> DataFrame:
    """Read JSON and infer the schema from the values.

    Inference widens ints to bigint, orders columns by name and types a field
    that is null everywhere as string; a ``_corrupt_record`` column appears
    when some record cannot be parsed.
    """
    return spark.read.option("multiLine", multiline).json(paths)


def json_sink(df: DataFrame, path: str) -> None:
    """Replace the directory at ``path`` with JSON Lines files (null fields omitted)."""
    df.write.mode("overwrite").json(path)


def relative_path(file_uri: Column, root: str, encoded: bool = True) -> Column:
    """A scanned file's path relative to ``root``.

    ``_metadata.file_path`` is URL-encoded (``encoded=True``) and is decoded
    here; binaryFile's ``path`` is not.
    """
    decoded = F.url_decode(F.regexp_replace(file_uri, r"\+", "%2B")) if encoded else file_uri
    # Compare path parts only: file:/x, file:///x and /x name the same folder,
    # and scheme://host/x keeps its host outside the match.
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    return F.regexp_extract(decoded, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?)?/*" + _regex_quote(root_path.lstrip("/")) + "/(.*)$", 1)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def glob_parts(glob: str) -> tuple[str, str, str]:
    """Split a relative file glob into (fixed base directory, file-name glob,
    regex for the whole relative path).

    ``*`` and ``?`` stay within one path segment, as in Hadoop globs.
    """
    segments = glob.strip("/").split("/")
    fixed = []
    for seg in segments[:-1]:
        if any(ch in seg for ch in "*?[{"):
            break
        fixed.append(seg)
    regex = ""
    for ch in glob.strip("/"):
        regex += "[^/]*" if ch == "*" else "[^/]" if ch == "?" else _regex_quote(ch)
    return "/".join(fixed), segments[-1], f"^{regex}$"


def matching_files(spark: SparkSession, root: str, glob: str, fmt: str = "binaryFile", **options) -> DataFrame:
    """Files under ``root`` matching ``glob``, read with the given source.

    The fixed leading directories of the glob are listed recursively with a
    file-name filter, and the remaining pattern is applied to each file's
    relative path. Listing one tree this way avoids expanding a glob into one
    root path per file, which makes Spark schedule a listing task per file.
    Adds ``path``, the file's path relative to ``root``.
    """
    base_dir, name_glob, regex = glob_parts(glob)
    base = root.rstrip("/")
    start = f"{base}/{base_dir}" if base_dir else base
    reader = spark.read.format(fmt).option("recursiveFileLookup", True).option("pathGlobFilter", name_glob)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(start)
    encoded = fmt != "binaryFile"
    source = F.col("_metadata.file_path") if encoded else F.col("path")
    rel = relative_path(source, base, encoded=encoded)
    cols = [c for c in df.columns if c != "path"]
    return df.select(rel.alias("path"), *cols).where(F.col("path").rlike(regex))


def _text_files(spark: SparkSession, root: str, glob: str, whole_file: bool) -> DataFrame:
    # Only line feeds end a line; a carriage return inside one is white space.
    df = matching_files(spark, root, glob, fmt="text", wholetext=whole_file, lineSep="\n")
    return df.select("path", "value")


def json_object(text: Column) -> Column:
    """The VARIANT of a text that is exactly one valid JSON object, else null.

    Spark's parsers stop at the end of the first value, so the text must also
    parse inside a list and inside an object: text after the object, or a
    second object, then makes it invalid. Repeated keys are invalid too.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    first = F.try_variant_get(listed, "$[0]", "variant")
    return F.when(named.isNotNull() & F.schema_of_variant(first).startswith("OBJECT"), first)


def _fits(doc: Column, field: T.StructField) -> Column:
    """Whether a JSON object's value for a field has the declared type, is null or is absent."""
    kind = F.schema_of_variant(F.try_variant_get(doc, f"$.{field.name}", "variant"))
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
        ok = kind.isin("BIGINT", "VOID")
    elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        ok = kind.isin("BIGINT", "DOUBLE", "FLOAT", "VOID") | kind.startswith("DECIMAL")
    else:
        ok = kind.isin("STRING", "VOID")
    return F.coalesce(ok, F.lit(True))


def parse_json_lines(spark: SparkSession, root: str, glob: str, schema: T.StructType) -> DataFrame:
    """Parse every non-blank line of the files matching ``root/glob``.

    One row per non-blank line, with ``path`` first and the declared fields
    after it. Each file is read once, as text, in parallel.
    """
    lines = _text_files(spark, root, glob, whole_file=False)
    lines = lines.where(~F.col("value").rlike(r"^\s*$"))
    return parse_json_column(lines, "value", schema, keep=["path"])


def parse_json_documents(spark: SparkSession, root: str, glob: str, schema: T.StructType) -> DataFrame:
    """Parse files matching ``root/glob`` that each hold one JSON document,
    possibly over several lines. Files with an empty or blank body give no row."""
    files = _text_files(spark, root, glob, whole_file=True)
    files = files.where(~F.col("value").rlike(r"^\s*$"))
    return parse_json_column(files, "value", schema, keep=["path"])


def parse_json_column(
    df: DataFrame, text: str, schema: T.StructType, keep: Sequence[str] = (), state: str | None = None
) -> DataFrame:
    """Parse a text column holding one JSON object per row with a declared
    schema: invalid text gives nulls, a mistyped value nulls that field.

    ``state`` names a further column: 'broken' for invalid text, 'mistyped' when
    some declared field was, else 'sound'.
    """
    parsed = F.struct(json_object(F.col(text)).alias("doc"), F.from_json(F.col(text), schema).alias("row"))
    rows = parsed_once(df.select(*dict.fromkeys([*keep, text])), parsed, "_parsed")
    valid = F.col("_parsed.doc").isNotNull()
    fields = [
        F.when(valid & _fits(F.col("_parsed.doc"), f), F.col("_parsed.row").getField(f.name)).alias(f.name) for f in schema.fields
    ]
    if state is not None:
        is_object, mistyped = json_validation(F.col("_parsed.doc"), schema)
        fields.append(F.when(~is_object, "broken").when(mistyped, "mistyped").otherwise("sound").alias(state))
    return rows.select(*keep, *fields)


def parsed_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """``df`` with a costly expression as column ``name``, computed once per row.

    Spark copies plain expressions into every filter and projection that uses
    them, but does not move them through a generator.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def json_type_name(value: Column) -> Column:
    """The JSON type of a parsed variant value: 'string', 'integer', 'number',
    'boolean', 'object', 'array', 'null', or SQL null when absent."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isNull(), F.lit(None).cast("string"))
        .when(kind == "STRING", "string")
        .when(kind == "BIGINT", "integer")
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), "number")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(kind))
    )


def json_validation(doc: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(is_object, has_type_mismatch) for a parsed JSON document against a
    declared schema.

    ``doc`` is the VARIANT from ``json_object`` (null for invalid JSON);
    ``schema_of_variant`` gives each field's JSON type. A field is mistyped
    when it holds text where a number is declared, a non-integer where an
    integer is declared, or a non-text value where text is declared. Null
    values and missing or extra keys are fine.
    """
    is_object = doc.isNotNull()
    checks = [~_fits(doc, field) for field in schema.fields]
    bad = F.greatest(*checks) if len(checks) > 1 else checks[0]
    return is_object, is_object & bad


def inferred_fields(spark: SparkSession, paths: str | Sequence[str], multiline: bool = False) -> DataFrame:
    """The schema Spark infers for JSON files, as a table of (field, data_type).

    ``data_type`` is Spark's simple type name: 'bigint' when every non-null
    value is an integer, 'double' when some are fractional, 'string' when any
    value is text or every value is null; ``_corrupt_record`` is listed when a
    non-empty record is not valid JSON. Only the schema reaches the driver.
    """
    schema = json_scan_inferred(spark, paths, multiline=multiline).schema
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "field string, data_type string")


def infer_fields_from_text(docs: DataFrame, text: str) -> DataFrame:
    """Infer (field, data_type) for the top-level keys of JSON documents in
    a text column, in one distributed pass.

    Each document is parsed to a VARIANT and its top-level fields exploded
    with their JSON types; per key, any text makes it 'string', numbers make
    it 'bigint' when all are integers and 'double' otherwise, booleans alone
    'boolean', and a key that is null everywhere 'string'. Key names are
    case-sensitive. ``_corrupt_record`` ('string') is listed when a
    non-blank document is not a valid JSON object.
    """
    spark = docs.sparkSession
    parsed = docs.where(~F.coalesce(F.col(text).rlike(r"^\s*$"), F.lit(True))).select(
        F.try_parse_json(F.col(text)).alias("v")
    )
    is_object = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    flagged = parsed.select("v", is_object.alias("obj"))
    fields = flagged.where("obj").lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
    kinds = fields.select("key", F.schema_of_variant("value").alias("t"))
    integer = (F.col("t") == "BIGINT") | F.col("t").rlike(r"^DECIMAL\(\d+,0\)$")
    fraction = (F.col("t") == "DOUBLE") | (F.col("t").startswith("DECIMAL") & ~integer)
    per_key = kinds.groupBy("key").agg(
        F.max(F.col("t") == "STRING").alias("text"),
        F.max(integer).alias("int"),
        F.max(fraction).alias("frac"),
        F.max(F.col("t") == "BOOLEAN").alias("bool"),
        F.max(~F.col("t").isin("VOID", "STRING", "BOOLEAN") & ~integer & ~fraction).alias("other"),
    )
    data_type = (
        F.when(F.col("text") | F.col("other"), "string")
        .when((F.col("int") | F.col("frac")) & F.col("bool"), "string")
        .when(F.col("frac"), "double")
        .when(F.col("int"), "bigint")
        .when(F.col("bool"), "boolean")
        .otherwise("string")
    )
    typed = per_key.select(F.col("key").alias("field"), data_type.alias("data_type"))
    corrupt = flagged.where(~F.col("obj")).limit(1).select(
        F.lit("_corrupt_record").alias("field"), F.lit("string").alias("data_type")
    )
    return typed.unionByName(corrupt)
