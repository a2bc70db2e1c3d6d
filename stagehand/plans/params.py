"""``$#NAME#`` placeholders in job text and SQL templates.

Arguments come as ``NAME=VALUE`` strings: the first '=' splits name from
value, a later repeat of a name wins, names are case-sensitive and unused
arguments are ignored. Every placeholder is replaced by its value verbatim,
in one pass: inserted text is not scanned again, and nothing else in the
text (``'$.k'``, ``$NAME``, ``#word#``) is touched. A placeholder without a
value is an error for a run, and is reported by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = re.compile(r"\$#([A-Za-z0-9_]+)#")
PLACEHOLDER_SQL = r"\$#([A-Za-z0-9_]+)#"


class MissingParameterError(KeyError):
    def __init__(self, names: Iterable[str]):
        self.names = sorted(set(names))
        super().__init__(f"no value for parameter(s) {', '.join(self.names)}")


def parse_args(args: Iterable[str]) -> dict[str, str]:
    """``NAME=VALUE`` strings to a mapping; the last repeat of a name wins."""
    params: dict[str, str] = {}
    for arg in args:
        if "=" not in arg:
            raise ValueError(f"argument {arg!r} is not NAME=VALUE")
        name, value = arg.split("=", 1)
        params[name] = value
    return params


def placeholders(text: str) -> list[str]:
    return PLACEHOLDER.findall(text)


def substitute(text: str, params: Mapping[str, str]) -> str:
    """Replace every ``$#NAME#`` of ``text``; raises :class:`MissingParameterError`."""
    missing = [n for n in placeholders(text) if n not in params]
    if missing:
        raise MissingParameterError(missing)
    return PLACEHOLDER.sub(lambda m: params[m.group(1)], text)


def substitute_all(obj, params: Mapping[str, str]):
    """Substitute inside every string of a parsed JSON value (dicts, lists, strings)."""
    if isinstance(obj, str):
        return substitute(obj, params)
    if isinstance(obj, list):
        return [substitute_all(x, params) for x in obj]
    if isinstance(obj, dict):
        return {k: substitute_all(v, params) for k, v in obj.items()}
    return obj


def args_map(args: Column) -> Column:
    """An ``array<string>`` of ``NAME=VALUE`` arguments as a map; later repeats win.

    An argument without '=' fails the query.
    """
    checked = F.transform(
        args,
        lambda a: F.when(F.instr(a, "=") > 0, a).otherwise(
            F.raise_error(F.concat(F.lit("argument is not NAME=VALUE: "), a))
        ),
    )
    pairs = F.transform(
        checked,
        lambda a: F.struct(
            F.substring_index(a, "=", 1).alias("k"),
            F.substring(a, F.instr(a, "=") + 1, F.lit(1 << 30)).alias("v"),
        ),
    )
    # Keep only the last occurrence of each name, then build the map.
    last = F.filter(
        pairs,
        lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.lit(1 << 30)), lambda q: q["k"] == p["k"]),
    )
    return F.map_from_entries(last)


def resolve_templates(templates: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: ``run_no``, ``resolved_sql`` (NULL if a value is missing)
    and ``missing`` (sorted distinct names without a value).

    The template text is split at its placeholders; the pieces and values are
    interleaved, so inserted values are never re-scanned. Templates are joined
    to runs on ``template_id``.
    """
    joined = runs.join(templates, "template_id")
    params = args_map(F.col("args"))
    names = F.regexp_extract_all("sql_text", F.lit(PLACEHOLDER_SQL), 1)
    pieces = F.split("sql_text", PLACEHOLDER_SQL, -1)
    missing = F.array_sort(F.array_distinct(F.filter(names, lambda n: ~F.map_contains_key(params, n))))
    values = F.transform(names, lambda n: F.element_at(params, n))
    body = F.array_join(
        F.zip_with(F.slice(pieces, 2, F.lit(1 << 30)), values, lambda p, v: F.concat(v, p)), ""
    )
    resolved = F.concat(F.element_at(pieces, 1), body)
    return joined.select(
        "run_no",
        # The size is asked for so that arguments are checked even if no placeholder needs them.
        F.when((F.size(missing) == 0) & (F.size(params) >= -1), resolved).alias("resolved_sql"),
        missing.alias("missing"),
    )
