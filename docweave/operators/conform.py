"""Conforming records to a spec: one `select` generated from the field specs.

For every declared field the spec picks a Spark expression by field type:
keywords become exact text, numbers, flags and dates are coerced strictly,
text fields become a struct of analyzed sub-fields, objects and lists of
objects apply their sub-specs. Each coercion that can fail also yields a
failure flag, so bad rows can be listed with their reasons while the rest
load. Everything is a projection, so columns that a query does not use are never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import analysis, scalars
from docweave.functions.keys import doc_key
from docweave.operators.pinyin import Readings
from docweave.spec import Analyzer, DocSpec, FieldSpec, FieldType, SpecError



def _scalar(ftype: FieldType, c: Column, dt: T.DataType) -> tuple[Column, Column | None]:
    """Conformed value and failure flag (None when it cannot fail)."""
    is_text = isinstance(dt, T.StringType)
    if ftype == FieldType.KEYWORD:
        if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
            raise SpecError("a KEYWORD field must hold a scalar value")
        return (c if is_text else c.cast("string")), None
    if ftype == FieldType.BOOLEAN:
        if isinstance(dt, T.BooleanType):
            return c, None
        v = scalars.boolean_or_null(c)
        return v, c.isNotNull() & v.isNull()
    if ftype in (FieldType.INTEGER, FieldType.FLOAT, FieldType.DOUBLE):
        target = {FieldType.INTEGER: "int", FieldType.FLOAT: "float", FieldType.DOUBLE: "double"}[ftype]
        if isinstance(dt, T.NumericType) and not is_text:
            if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)) or target == "double":
                return c.cast(target), None
            v = c.try_cast(target)
            return v, c.isNotNull() & v.isNull()
        fn = {
            FieldType.INTEGER: scalars.integer_or_null,
            FieldType.FLOAT: scalars.float_or_null,
            FieldType.DOUBLE: scalars.double_or_null,
        }[ftype]
        v = fn(c)
        return v, c.isNotNull() & v.isNull()
    if ftype == FieldType.DATE:
        if isinstance(dt, T.TimestampType):
            return c, None
        if isinstance(dt, (T.TimestampNTZType, T.DateType)):
            return c.cast("timestamp"), None
        if isinstance(dt, T.IntegralType):
            v = F.when(c.between(0, 253402300799999), F.timestamp_millis(c.cast("long")))
            return v, c.isNotNull() & v.isNull()
        v = scalars.date_or_null(c)
        return v, c.isNotNull() & v.isNull()
    raise SpecError(f"not a scalar type: {ftype}")


def _text(f: FieldSpec, c: Column, readings: Readings | None) -> Column:
    raw = c.cast("string")
    toks = analysis.tokens(raw)
    a = f.text_analyzer
    if a in (Analyzer.DEFAULT, Analyzer.STANDARD):
        parts = [toks.alias("tokens"), raw.alias("raw")]
    elif a == Analyzer.RAW_LOWER:
        parts = [toks.alias("tokens"), analysis.lower_text(raw).alias("text"), raw.alias("raw")]
    else:
        if readings is None:
            raise SpecError(f"{f.name}: pinyin analysis needs a reading dictionary")
        pinyin = readings.romanized(toks)
        joined = F.array_join(pinyin, "")
        if a == Analyzer.PINYIN:
            parts = [
                toks.alias("tokens"),
                pinyin.alias("pinyin"),
                raw.alias("raw"),
                joined.alias("pinyin_raw"),
                analysis.lower_text(raw).alias("raw_lower"),
            ]
        else:
            parts = [toks.alias("tokens"), joined.alias("text"), raw.alias("raw")]
    return F.when(raw.isNotNull(), F.struct(*parts))


def _child_type(dt: T.DataType, name: str) -> T.DataType:
    if not isinstance(dt, T.StructType) or name not in dt.fieldNames():
        raise SpecError(f"declared sub-field {name} is missing from {dt.simpleString()}")
    return dt[name].dataType


def field_value(f: FieldSpec, c: Column, dt: T.DataType, path: str, readings: Readings | None = None) -> Column:
    """The conformed value of one declared field; pinyin analysis needs `readings`."""
    if f.type == FieldType.TEXT:
        return _text(f, c, readings)
    if f.type == FieldType.OBJECT:
        subs = [
            field_value(s, c.getField(s.name), _child_type(dt, s.name), f"{path}.{s.name}", readings).alias(s.name)
            for s in f.fields
        ]
        return F.when(c.isNotNull(), F.struct(*subs))
    if f.type == FieldType.LIST:
        if not isinstance(dt, T.ArrayType):
            raise SpecError(f"{path}: a LIST field must hold an array")
        et = dt.elementType
        if f.element is not None:
            return F.array_compact(F.transform(c, lambda x: _scalar(f.element, x, et)[0]))
        obj = FieldSpec(f.name, FieldType.OBJECT, fields=f.fields)
        return F.transform(c, lambda x: field_value(obj, x, et, path, readings))
    return _scalar(f.type, c, dt)[0]


def field_failure_flags(f: FieldSpec, c: Column, dt: T.DataType, path: str) -> list[tuple[str, Column]]:
    """(path, flag) for the values of one field that can fail, building nothing else."""
    if f.type in (FieldType.TEXT, FieldType.KEYWORD):
        return []
    if f.type == FieldType.OBJECT:
        out = []
        for s in f.fields:
            for p, fl in field_failure_flags(s, c.getField(s.name), _child_type(dt, s.name), f"{path}.{s.name}"):
                out.append((p, c.isNotNull() & fl))
        return out
    if f.type == FieldType.LIST:
        et = dt.elementType if isinstance(dt, T.ArrayType) else None
        if et is None:
            raise SpecError(f"{path}: a LIST field must hold an array")
        if f.element is not None:
            if _scalar(f.element, F.lit(None).cast(et), et)[1] is None:
                return []
            return [(path, F.coalesce(F.exists(c, lambda x: _scalar(f.element, x, et)[1]), F.lit(False)))]
        obj = FieldSpec(f.name, FieldType.OBJECT, fields=f.fields)
        paths = [p for p, _ in field_failure_flags(obj, F.lit(None).cast(et), et, path)]

        def failed_at(i: int):
            return lambda x: field_failure_flags(obj, x, et, path)[i][1]

        return [(p, F.coalesce(F.exists(c, failed_at(i)), F.lit(False))) for i, p in enumerate(paths)]
    failed = _scalar(f.type, c, dt)[1]
    return [] if failed is None else [(path, failed)]


# Built columns are plain expressions over column names, so one build serves
# every DataFrame with the same spec and input schema.
_CACHE: dict[tuple, object] = {}


def _cached(kind: str, df: DataFrame, spec: DocSpec, extra: tuple, build):
    key = (kind, spec, df.schema.json(), extra, id(df.sparkSession.sparkContext._jvm))
    if key not in _CACHE:
        if len(_CACHE) > 256:
            _CACHE.clear()
        _CACHE[key] = build()
    return _CACHE[key]


def field_failures(df: DataFrame, spec: DocSpec) -> list[tuple[str, Column]]:
    """(path, flag) for every declared value that fails its coercion, in field order."""

    def build() -> list[tuple[str, Column]]:
        schema = df.schema
        out: list[tuple[str, Column]] = []
        for f in spec.fields:
            out.extend(field_failure_flags(f, F.col(f.name), schema[f.name].dataType, f.name))
        return out

    return _cached("failures", df, spec, (), build)


def reasons_column(df: DataFrame, spec: DocSpec) -> Column:
    """Why a row cannot be loaded: the key field when null, then failing fields."""

    def build() -> Column:
        flags = [(spec.key, F.col(spec.key).isNull())] + field_failures(df, spec)
        return F.array_compact(F.array(*[F.when(fl, F.lit(p)) for p, fl in flags]))

    return _cached("reasons", df, spec, (), build)


def failures_column(df: DataFrame, spec: DocSpec, only: tuple[str, ...] | None = None) -> Column:
    flags = [(p, fl) for p, fl in field_failures(df, spec) if only is None or p in only]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(fl, F.lit(p)) for p, fl in flags]))


def conformed_columns(df: DataFrame, spec: DocSpec, readings: Readings | None) -> list[Column]:
    """Typed and analyzed columns in field order, copy targets after their last source."""
    return _cached(
        "conformed", df, spec, (readings,), lambda: _conformed_columns(df, spec, readings)
    )


def _conformed_columns(df: DataFrame, spec: DocSpec, readings: Readings | None) -> list[Column]:
    schema = df.schema
    built = [(f, field_value(f, F.col(f.name), schema[f.name].dataType, f.name, readings)) for f in spec.fields]
    last_source: dict[str, str] = {}
    for f in spec.fields:
        if f.copy_to:
            last_source[f.copy_to] = f.name
    cols: list[Column] = []
    for f, value in built:
        cols.append(value.alias(f.name))
        for target, last in last_source.items():
            if last == f.name:
                sources = [analysis.tokens(F.col(s.name)) for s in spec.fields if s.copy_to == target]
                cols.append(analysis.concat_tokens(*sources).alias(target))
    return cols


def conform(
    df: DataFrame,
    spec: DocSpec,
    readings: Readings | None,
    keep: tuple[str, ...] = (),
    extra: tuple[Column, ...] = (),
    id_col: Column | None = None,
) -> DataFrame:
    """`keep` columns, `_id`, then the conformed fields of every row.

    Rows are not filtered or deduplicated here; use `reasons_column` to set
    rejects aside first.
    """
    return df.select(
        *[F.col(k) for k in keep],
        (doc_key(F.col(spec.key)) if id_col is None else id_col).alias("_id"),
        *extra,
        *conformed_columns(df, spec, readings),
    )


def source_json(spec: DocSpec) -> Column:
    """The stored body: JSON of the stored columns, null values left out."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.to_json(F.struct(*[F.col(c) for c in spec.stored]), exact)
