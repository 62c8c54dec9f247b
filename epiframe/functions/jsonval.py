"""Typed access to parsed JSON (Spark VARIANT) values.

Feed payloads are parsed once with ``try_parse_json`` and then read field by
field. Each field read comes in two forms:

* a *lenient* value, NULL when the field is absent, JSON null or of the wrong
  JSON type (what the flattening queries need), and
* an *ok* flag, true when the field is absent, JSON null or of the expected
  JSON type (what the ingest rules need to reject a record).

The JSON type is read with ``schema_of_variant``: an integer literal reports
``BIGINT`` (``DECIMAL(p,0)`` beyond the long range), a number with a fraction
or exponent ``DECIMAL``/``DOUBLE``, a string ``STRING`` and a JSON null
``VOID``. An absent field is SQL NULL. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected JSON kinds of feed fields and the Spark type each one becomes.
INTEGER = "integer"   # JSON integer, stored as BIGINT (or INT)
NUMBER = "number"     # any JSON number, stored as DOUBLE
STRING = "string"     # JSON string

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def get(v: Column, path: str) -> Column:
    """The value at ``path`` (``$.a.b``) as a variant; SQL NULL when absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name of a variant: BIGINT, STRING, VOID, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object. A cast to a one-field struct succeeds only for
    objects and looks up a single key, so it does not walk the whole value
    the way ``schema_of_variant`` would."""
    return F.try_variant_get(v, "$", "struct<_probe: boolean>").isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def _is_kind(v: Column, expected: str, spark_type: str) -> Column:
    k = kind(v)
    if expected == STRING:
        ok = k == "STRING"
    elif expected == INTEGER:
        ok = k == "BIGINT"
        if spark_type == "int":
            ok = ok & F.variant_get(v, "$", "bigint").between(INT_MIN, INT_MAX)
    elif expected == NUMBER:
        ok = (k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")
    else:
        raise ValueError(f"unknown JSON kind {expected!r}")
    return F.coalesce(ok, F.lit(False))


def typed(v: Column, expected: str, spark_type: str) -> Column:
    """Lenient read: the value when it has the expected JSON type, else NULL."""
    return F.when(_is_kind(v, expected, spark_type), F.variant_get(v, "$", spark_type))


def type_ok(v: Column, expected: str, spark_type: str) -> Column:
    """Absent, JSON null, or of the expected JSON type."""
    return v.isNull() | is_json_null(v) | _is_kind(v, expected, spark_type)
