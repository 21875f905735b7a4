"""Strict JSON tests and decoding as Spark column expressions.

Spark's JSON reader stops after the first value and ignores whatever follows,
so ``{"a":1} junk`` would parse.  Here the text is the first element of an array
whose second one is a mark made from the text.  Trailing text, a second value,
truncation or a leading byte-order mark either make the array unreadable or
close it before the mark.  Only standard JSON passes: no single quotes, no NaN.

The reader also writes numbers anew, so ``1.50`` becomes ``1.5``.  Where a value
that was read looks like that, the text is read a second time.

The expressions are put together as SQL text, which Spark parses in one go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Numbers that the reader writes anew: with a fraction or an exponent, and minus zero.
_REWRITTEN = r"[:\[,]\s*-?(?:[0-9]+[.eE]|(?<=-)0)"
# A value that was read and may be, or hold, such a number.
_SUSPECT = r"^(?:-?[0-9]+[.eE]|0$|[\[{].*(?:[0-9][.eE]|[^0-9.]0))"
# The next bare number after anything else; strings are passed over whole.
_NEXT_NUMBER = (
    r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9.eE+\-]|\s*:)"
)
# The next string after anything else, unless it is a key.
_NEXT_STRING = r'\G((?:[^"]++|"(?:[^"\\]++|\\.)*+"\s*+:)*+)"((?:[^"\\]++|\\.)*+")'


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` for a value that is computed once, however often ``body`` uses it."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _mark(value: str) -> str:
    return f"cast(xxhash64({value}) as string)"


def _parse(text: str, value: str, kind: str, opening: str = '{"_end":"', closing: str = '"}') -> str:
    return f"from_json(concat('[', {text}, ',{opening}', {_mark(value)}, '{closing}]'), 'array<{kind}>', {_STRICT})"


def _whole(parsed: str, value: str) -> str:
    """True if the parsed text was exactly one object."""
    return f"size({parsed}) = 2 and get({parsed}, 1)._end = {_mark(value)}"


def _suspect(column: str, kind: DataType) -> str:
    """True where some text in ``column`` may be a number that the reader wrote anew."""
    if isinstance(kind, StructType):
        return " or ".join(_suspect(f"{column}.`{f.name}`", f.dataType) for f in kind.fields)
    if isinstance(kind, ArrayType):
        return f"coalesce(exists({column}, x -> {_suspect('x', kind.elementType)}), false)"
    if isinstance(kind, MapType):
        return f"coalesce(exists(map_values({column}), y -> {_suspect('y', kind.valueType)}), false)"
    return f"coalesce({column} rlike r'{_SUSPECT}', false)"


def _copy(column: str, kind: DataType, pattern: str | None = None) -> str:
    """The fields of ``kind``; in every text, ``pattern`` gives way to the number in it."""
    if isinstance(kind, StructType):
        fields = ", ".join(f"'{f.name}', {_copy(f'{column}.`{f.name}`', f.dataType, pattern)}" for f in kind.fields)
        return f"if({column} is null, null, named_struct({fields}))"
    if pattern is None:
        return column
    if isinstance(kind, ArrayType):
        return f"transform({column}, x -> {_copy('x', kind.elementType, pattern)})"
    if isinstance(kind, MapType):
        return f"transform_values({column}, (k, y) -> {_copy('y', kind.valueType, pattern)})"
    return f"regexp_replace({column}, {pattern}, '$1')"


def _as_written(found: str, value: str, fields: str) -> str:
    """``found``, the object in ``value``, with its numbers as the text has them.

    Only texts with a number that the reader writes anew are read again.  Their
    numbers become marked strings for that, so that none is lost in a nested value.
    """
    kind = DataType.fromDDL(f"struct<{fields}>")
    text = f"""regexp_replace({value}, r'{_NEXT_NUMBER}', concat('$1"', {_mark(value)}, ':$2"'))"""
    pattern = f"""concat('"?', {_mark(value)}, r':([-+0-9.eE]+)"?')"""
    mended = _let("again", _parse(text, value, f"struct<{fields},_end:string>"), _copy("get(again, 0)", kind, pattern))
    return f"if({found} is not null and ({_suspect(found, kind)}) and {value} rlike r'{_REWRITTEN}', {mended}, {found})"


def object_sql(value: str, fields: str) -> str:
    """SQL text that parses ``value``, SQL text as well, as exactly one JSON object into ``struct<fields>``.

    ``fields`` is a field list in ``name:type`` form such as ``"database:string"``.
    The result is null unless the text, white space around it aside, is one
    JSON object; fields missing from the object or holding JSON null are null,
    and a string field given a number or nested value holds its JSON text.
    """
    kind = DataType.fromDDL(f"struct<{fields}>")
    first = f"if({_whole('parsed', value)}, {_copy('get(parsed, 0)', kind)}, null)"
    return _let("found", _let("parsed", _parse(value, value, f"struct<{fields},_end:string>"), first), _as_written("found", value, fields))


def elements_sql(value: str, field: str) -> str:
    """SQL text for the elements of the array ``field`` of the object ``value``, as text; strings give null.

    For arrays that the reader gives up as one of their elements has another type.
    """
    marked = rf"""regexp_replace({value}, r'{_NEXT_STRING}', r'$1"\\"$2')"""
    plain, kinds = (f"{object_sql(text, f'{field}:array<string>')}.{field}" for text in (value, marked))
    strings = _let("kinds", kinds, """transform(plain, (e, i) -> if(startswith(get(kinds, i), '"'), null, e))""")
    return _let("plain", plain, strings)


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator, so that Catalyst can't copy them into each of their uses."""
    return df.select("*", F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items())))))


def last_values(fields: Column) -> Column:
    """A map of a JSON object with the last value only of each repeated key."""
    keys = F.map_keys(fields)
    last = F.filter(F.map_entries(fields), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(fields)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(fields)


def json_fields(df: DataFrame, fields: str, value_col: str = "value", name: str = "env") -> DataFrame:
    """Add struct column ``name`` with what :func:`object_sql` reads, at the price of a single parse for most rows."""
    kind = DataType.fromDDL(f"struct<{fields}>")
    parsed = once(df, _parsed=F.expr(_parse(value_col, value_col, f"struct<{fields},_end:string>")))
    found = f"if({_whole('_parsed', value_col)}, {_copy('get(_parsed, 0)', kind)}, null)"
    parsed = parsed.withColumn("_parsed", F.expr(found))
    return once(parsed, **{name: F.expr(_as_written("_parsed", value_col, fields))}).drop("_parsed")


def json_arrays(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose text, white space around it aside, is exactly one JSON array."""
    rows = once(df, _parsed=F.expr(_parse(value_col, value_col, "array<string>", '["', '"]')))
    whole = f"size(_parsed) = 2 and get(get(_parsed, 1), 0) = {_mark(value_col)} and get(_parsed, 0) is not null"
    return rows.where(whole).drop("_parsed")


def json_objects(df: DataFrame, value_col: str = "value", name: str = "fields", mark_strings: bool = False) -> DataFrame:
    """Rows whose text is exactly one JSON object, with a map ``name`` from its keys to their values as text.

    A repeated key stands there repeatedly, in order.  With ``mark_strings``,
    values that are JSON strings begin with a quotation mark, which no other value does.
    """
    text = rf"""regexp_replace({value_col}, r'{_NEXT_STRING}', r'$1"\\"$2')""" if mark_strings else value_col
    rows = once(df, _parsed=F.expr(_parse(text, value_col, "map<string,string>")))
    return rows.where(_whole("_parsed", value_col)).withColumn(name, F.get("_parsed", F.lit(0))).drop("_parsed")
