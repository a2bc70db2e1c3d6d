"""Dated CSV drops for other systems, in the format that staging reads."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stagehand.loads.staging import drop_folder
from stagehand.runtime import filesystem, list_names, move, remove_own
from stagehand.sources.csv import extract_options


def export_drop(rows: DataFrame, schema: StructType, root: str, day: date, kind: str) -> list[str]:
    """Write the columns of ``schema`` as ``<root>/<day>/<kind>_<yyyymmdd>_<nnnn>.csv``.

    Each file starts with a header line. NULL and empty texts are empty fields, and a
    line break inside a text becomes a blank, so that a row is one line; everything
    else is read back as it was, timestamps to the second. Returns the file names.

    A folder that already holds files is an error, raised before anything is
    written. The files appear there when all of them are complete.
    """
    spark, folder = rows.sparkSession, drop_folder(root, day)
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} already holds files")
    columns = [
        (F.regexp_replace(F.col(f"`{f.name}`"), "[\r\n]", " ") if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in schema.fields
    ]
    # The writer trims texts unless it is told not to.
    options = extract_options(nullValue="", emptyValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    written = f"{root.rstrip('/')}/_{kind}-{uuid.uuid4().hex[:12]}"
    try:
        rows.select(*columns).write.options(**options).csv(written)
        fs, target = filesystem(spark, folder)
        fs.mkdirs(target)
        names = []
        for n, part in enumerate(list_names(spark, written, "part-*")):
            names.append(f"{kind}_{day:%Y%m%d}_{n:04d}.csv")
            move(spark, f"{written}/{part}", f"{folder}/{names[-1]}")
        return names
    finally:
        remove_own(spark, written)
