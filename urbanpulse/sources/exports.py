"""Raw semicolon-separated export files, one row per physical line.

Files come in several header layouts that name the same fields differently.
Each file is read under its own header: the header line is split, its names
are cleaned and mapped to the standard request columns by an alias table,
and every data line is split the same way and bound to the names by
position. Lines are joined to their file's header on ``file_name`` (a small
per-file table), so lines of one file are never gathered into one task.

Splitting follows the usual CSV rules for ``;``: a field wrapped in double
quotes may contain ``;`` and writes a quote as ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.text import MISSING_TOKENS

# One field after its separator: a quoted field that ends at the next
# separator or the line end, else any run of non-separator characters. The
# line is read with a ';' put in front, so every field has a separator before it.
# The quoted part never gives characters back, so long fields need no deep stack.
FIELD_PATTERN = r';("(?:[^"]++|"")*+"(?=;|\z)|[^;]*)'

# A decimal number as text; a cast alone would also read suffixes such as 49.28d.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Standard request columns and the header names (cleaned) that mean them,
# in the order that decides which header wins when two name one column.
ALIASES = {
    "service_type": ["service request type", "service_name"],
    "neighbourhood": ["neighbourhood", "neighborhood", "local area"],
    "opened_date": ["opened", "service request open timestamp", "requested_datetime"],
    "closed_date": ["closed", "service request close timestamp"],
    "address": ["address"],
    "latitude": ["latitude"],
    "longitude": ["longitude"],
}

STANDARD_COLUMNS = list(ALIASES)
TEXT_COLUMNS = ["service_type", "neighbourhood", "opened_date", "closed_date", "address"]


def split_fields(line: Column) -> Column:
    """The fields of one line, unquoted, in order (an empty line has one empty field)."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, 2, F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def clean_name(name: Column) -> Column:
    """Header name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))


def standard_name(clean: Column) -> Column:
    expr = None
    for std, names in ALIASES.items():
        cond = clean.isin(names)
        expr = F.when(cond, F.lit(std)) if expr is None else expr.when(cond, F.lit(std))
    return expr.otherwise(clean)


def _headers(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name", split_fields(F.col("line")).alias("header")))


def audit_export_headers(lines: DataFrame) -> DataFrame:
    """Header columns, their count and the line count of every file."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    headers = _headers(lines)
    return (counts.join(headers, "file_name", "left")
            .select("file_name", F.col("header").alias("columns"),
                    F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("n_columns"),
                    "n_lines"))


def resolve_header_aliases(lines: DataFrame) -> DataFrame:
    """One row per file and header position with its cleaned and standard name."""
    exploded = _headers(lines).select("file_name", F.posexplode("header").alias("position", "raw_name"))
    clean = clean_name(F.col("raw_name"))
    all_aliases = [a for names in ALIASES.values() for a in names]
    return exploded.select(
        "file_name", F.col("position").cast("int").alias("position"), "raw_name",
        clean.alias("clean_name"), standard_name(clean).alias("standard_name"),
        clean.isin(all_aliases).alias("is_standard"))


def _header_layout(lines: DataFrame) -> DataFrame:
    """Per file: header width, the 1-based position of each standard column
    (first alias in alias order) and the extra (non-standard) columns."""
    headers = _headers(lines).withColumn("clean", F.transform("header", clean_name))
    all_aliases = F.array(*[F.lit(a) for names in ALIASES.values() for a in names])
    cols = {"file_name": F.col("file_name"), "n_header": F.size("header")}
    for std, names in ALIASES.items():
        found = [F.nullif(F.array_position("clean", F.lit(a)), F.lit(0)) for a in names]
        cols[f"pos_{std}"] = (F.coalesce(*found) if len(found) > 1 else found[0]).cast("int")
    entries = F.transform(F.sequence(F.lit(1), F.greatest(F.size("clean"), F.lit(1))),
                          lambda i: F.struct(F.element_at("clean", i).alias("name"), i.alias("idx")))
    cols["extra_cols"] = F.filter(
        entries,
        lambda e: (F.size("clean") > 0) & ~F.array_contains(all_aliases, e["name"])
        & (F.array_position("clean", e["name"]) == e["idx"]))
    return headers.select(*[c.alias(n) for n, c in cols.items()])


def _missing_to_null(value: Column) -> Column:
    return F.when(value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def scan_export_files(lines: DataFrame) -> DataFrame:
    """Every kept data line bound to the standard columns by its file's header.

    Empty lines and lines with more fields than the header are skipped; short
    lines get null trailing fields. Missing-value tokens become null.
    """
    layout = _header_layout(lines)
    data = (lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_name", "line_no", split_fields(F.col("line")).alias("fields")))
    joined = data.join(layout, "file_name").filter(F.size("fields") <= F.col("n_header"))

    def field(pos: Column) -> Column:
        return _missing_to_null(F.try_element_at("fields", pos))

    out = {"file_name": F.col("file_name"), "line_no": F.col("line_no")}
    for std in STANDARD_COLUMNS:
        v = F.when(F.col(f"pos_{std}").isNotNull(), field(F.col(f"pos_{std}")))
        if std in ("latitude", "longitude"):
            v = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
        out[std] = v
    out["extra"] = F.map_from_entries(F.transform(
        "extra_cols", lambda e: F.struct(e["name"], field(e["idx"]))))
    return joined.select(*[c.alias(n) for n, c in out.items()])
