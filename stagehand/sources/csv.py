"""Typed CSV under a stored schema, with the date and time patterns of the extracts.

The extracts write dates as ``MM/dd/yyyy`` and timestamps as
``MM/dd/yyyy HH:mm:ss`` in UTC. Fields map to the schema by position; a field
that does not parse (letters in a number, an ISO or impossible date, a
timestamp without seconds or with fractions) becomes NULL, and so does an
empty or missing field; extra fields are ignored. Patterns are strict: no
lenient fall-back parser is used, so only exact matches survive. Integers are
plain digits: a sign makes them bad. A field may be double-quoted; a quote inside
is doubled, and a backslash is a character like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from stagehand.sources.files import read_files

DATE_FORMAT = "MM/dd/yyyy"
TIMESTAMP_FORMAT = "MM/dd/yyyy HH:mm:ss"


def extract_options(header: bool = True, **overrides: str) -> dict[str, str]:
    """Reader options for the extract files."""
    options = {
        "header": str(header).lower(),
        "dateFormat": DATE_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        # Columns declared without time zone use the same wall-clock pattern.
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "mode": "PERMISSIVE",
        "escape": '"',
        "enableDateTimeParsingFallback": "false",
    }
    options.update(overrides)
    return options


def read_extract(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: StructType,
    header: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the CSV extract files of ``folder`` matching ``pattern`` under ``schema``.

    With ``header`` the first line of each file is skipped; blank lines are
    always skipped and a carriage return before the newline is not data.
    """
    options = extract_options(header, **dict(options or {}))
    return plain_integers(read_files(spark, folder, pattern, "csv", as_read(schema), options), schema)


def as_read(schema: StructType) -> StructType:
    """``schema`` with its integers as text, for :func:`plain_integers`."""
    return StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, IntegralType) else f.dataType) for f in schema.fields]
    )


def plain_integers(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rows read under ``as_read(schema)`` typed by ``schema``; integers that are not plain digits become NULL."""
    typed = {
        f.name: F.when(is_digits(F.col(f"`{f.name}`")), F.col(f"`{f.name}`").try_cast(f.dataType))
        for f in schema.fields
        if isinstance(f.dataType, IntegralType)
    }
    return rows.withColumns(typed) if typed else rows


def is_digits(text: Column) -> Column:
    return text.rlike(r"\A[0-9]+\z")


def strip_line_end(line: Column | str) -> Column:
    """A raw line without one trailing carriage return."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, r"\r\z", "")


# A field and the comma after it, right behind the field before. Only a quote that
# opens a field makes its commas data; one that is never closed takes the rest of
# the line. Possessive, so that its length takes no stack.
FIELD = r'\G(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),'


def parse_line(text: Column, schema: StructType) -> Column:
    """One CSV line parsed under ``schema`` with the extract patterns (a struct column).

    Uses the same parser and options as the file reader, so a line gives the
    same values here as in a staged file.
    """
    return F.from_csv(text, schema.simpleString(), extract_options(header=False))


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def _is_bad(field: StructField, raw: Column, typed: Column) -> Column:
    bad = typed.isNull() | ~is_digits(raw) if isinstance(field.dataType, IntegralType) else typed.isNull()
    return raw.isNotNull() & bad


def with_field_rejects(df: DataFrame, text: str, schema: StructType) -> DataFrame:
    """Add ``bad_fields`` and ``n_fields`` for the CSV line in column ``text``.

    ``bad_fields`` lists, in schema order, the schema names of non-empty fields
    that the typed parse turns into NULL; ``n_fields`` counts the fields of the
    line after quote handling.
    """
    return with_field_rejects_by(df, text, F.lit(""), {"": schema})


def with_field_rejects_by(df: DataFrame, text: str, kind: Column, schemas: Mapping[str, StructType]) -> DataFrame:
    """Like :func:`with_field_rejects`, each line parsed under the schema of its
    ``kind``; lines of a kind without a schema get NULL ``bad_fields``.

    Every line is parsed twice (typed, and as plain text) under its own
    kind's schema only, in a projection of its own, so the parses are not
    repeated per field. Also adds ``n_expected``, the field count of the schema.
    """
    parses = []
    for i, (name, schema) in enumerate(schemas.items()):
        mine = kind == F.lit(name)
        parses += [
            F.when(mine, parse_line(F.col(text), schema)).alias(f"__typed{i}"),
            F.when(mine, parse_line(F.col(text), _as_text(schema))).alias(f"__raw{i}"),
        ]
    parsed = df.select(
        "*",
        kind.alias("__kind"),
        *parses,
        (F.regexp_count(F.col(text), F.lit(FIELD)) + 1).cast("int").alias("n_fields"),
    )
    bad_by_kind, expected_by_kind = [], []
    for i, (name, schema) in enumerate(schemas.items()):
        mine = F.col("__kind") == F.lit(name)
        bad = F.array_compact(
            F.array(
                *[
                    F.when(_is_bad(f, F.col(f"__raw{i}.`{f.name}`"), F.col(f"__typed{i}.`{f.name}`")), F.lit(f.name))
                    for f in schema.fields
                ]
            )
        )
        bad_by_kind.append(F.when(mine, bad))
        expected_by_kind.append(F.when(mine, F.lit(len(schema.fields))))
    drop = ["__kind"] + [f"__{p}{i}" for i in range(len(schemas)) for p in ("typed", "raw")]
    return parsed.withColumns(
        {"bad_fields": F.coalesce(*bad_by_kind), "n_expected": F.coalesce(*expected_by_kind)}
    ).drop(*drop)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, without a Filter node.

    Each row becomes an array of itself (or an empty array) that is exploded.
    The optimizer pushes a Filter below the projections it reads, re-inlining
    their expressions; for a condition over an expensive parse (such as
    ``from_csv`` results read field by field) that repeats the parse per
    field. A generator is not pushed, so the parse runs once per row.
    """
    kept = F.filter(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns])), lambda _: condition)
    return df.select(F.explode(kept).alias("__row")).select("__row.*")


def parsed_lines(lines: DataFrame, text: str, schema: StructType) -> DataFrame:
    """``lines`` with the CSV line in column ``text`` replaced by its fields, typed by
    ``schema``: the values that staging the file would give."""
    keep = [F.col(f"`{c}`") for c in lines.columns if c != text]
    row = F.from_csv(F.col(text), as_read(schema).simpleString(), extract_options(header=False)).alias("__row")
    return plain_integers(lines.select(*keep, row).select(*keep, "__row.*"), schema)
