"""JSON column expressions over CRM records.

Records are parsed once into Spark's ``VARIANT`` type. A variant keeps the
JSON type of every value (so ``0`` and ``"0"`` stay different), keeps exact
decimals, and with ``from_json`` a repeated key resolves to its last value.
All helpers here are plain ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_doc(text: Column | str) -> Column:
    """Parse JSON text into a struct ``(v variant, _bad string)``.

    ``v`` is the parsed document; ``_bad`` is set when the text is not JSON.
    NULL text gives a NULL struct.

    The document is parsed as the first of two array elements. Text that closes
    the array early, adds elements or leaves something open cannot end in the
    second one, a mark derived from the text itself.
    """
    t = _col(text)
    return _parsed(t, lambda whole, v: F.struct(F.when(whole, v).alias("v"), F.when(~whole, t).alias("_bad")))


def parse_variant(text: Column | str) -> Column:
    """JSON text to a variant; NULL for NULL or unparseable text."""
    return _parsed(_col(text), lambda whole, v: F.when(whole, v))


def _parsed(t: Column, result: Callable[[Column, Column], Column]) -> Column:
    """``result`` of whether ``t`` is one JSON document, and of that document; NULL for NULL text.

    Spark evaluates an expression again wherever it is used, so the parsed text
    is bound to a lambda's variable.
    """
    mark = F.concat(F.lit("#"), F.xxhash64(t).cast("string"))
    parts = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')), "array<variant>", {"allowSingleQuotes": "false"})

    def checked(p: Column) -> Column:
        whole = F.coalesce((F.size(p) == 2) & (F.try_variant_get(F.get(p, F.lit(1)), "$", "string") == mark), F.lit(False))
        return result(whole, F.get(p, F.lit(0)))

    return F.when(t.isNotNull(), F.get(F.transform(F.array(parts), checked), F.lit(0)))


def field(v: Column | str, name: str) -> Column:
    """Top-level field of a variant object; NULL when absent or not an object."""
    return F.try_variant_get(_col(v), f"$['{name}']", "variant")


def nested(v: Column | str, parent: str, child: str = "id") -> Column:
    """``parent.child`` of a variant object; NULL when the parent is absent,
    null or not an object."""
    return F.try_variant_get(_col(v), f"$['{parent}']['{child}']", "variant")


def is_json_null(v: Column | str) -> Column:
    """True for a JSON null (which is not the same as a missing value)."""
    return F.is_variant_null(_col(v))


def as_text(v: Column | str) -> Column:
    """A variant value as text, the way ``->>`` renders it.

    Strings give their value unchanged, numbers their decimal digits,
    booleans ``true``/``false``, objects and arrays their JSON text.
    Missing and JSON null give NULL.
    """
    return F.try_variant_get(_col(v), "$", "string")


def field_text(v: Column | str, *path: str) -> Column:
    """``as_text`` of a field, or of a field of a nested object, without a variant of its own for it."""
    return F.try_variant_get(_col(v), "$" + "".join(f"['{name}']" for name in path), "string")


def is_string(v: Column | str) -> Column:
    """True when the value is a JSON string."""
    return F.startswith(F.to_json(_col(v)), F.lit('"'))


def truthy(v: Column | str) -> Column:
    """Python truthiness of a JSON value.

    Missing, null, ``false``, any zero number, ``""``, ``[]`` and ``{}`` are
    falsy; everything else is truthy.
    """
    x = _col(v)
    j = F.to_json(x)
    zero_number = (~F.startswith(j, F.lit('"'))) & (F.try_variant_get(x, "$", "double") == 0)
    falsy = j.isin("null", "false", '""', "[]", "{}") | F.coalesce(zero_number, F.lit(False))
    return x.isNotNull() & ~falsy


def first_truthy(*operands: Column) -> Column:
    """Text of the first truthy operand, else the last operand as it is."""
    *head, last = operands
    branches = [F.when(truthy(op), as_text(op)) for op in head]
    return F.coalesce(*branches, F.when(truthy(last), as_text(last)).otherwise(as_text(last)))


def first_non_null(*texts: Column) -> Column:
    """First operand that is not NULL; an empty string stops the search."""
    return F.coalesce(*texts)


def empty_to_null(text: Column) -> Column:
    """Exactly '' becomes NULL; no trimming."""
    return F.nullif(text, F.lit(""))


def text_array(v: Column | str) -> Column:
    """A JSON array as ``array<string>`` (elements rendered by ``as_text``);
    an empty array when the value is not an array."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "array<string>"), F.array().cast("array<string>"))


def variant_array(v: Column | str, name: str | None = None) -> Column:
    """A JSON array, or the field ``name`` of an object, as ``array<variant>``; NULL when it is not an array."""
    return F.try_variant_get(_col(v), f"$['{name}']" if name else "$", "array<variant>")


def n_fields(v: Column | str) -> Column:
    """Number of top-level fields of a JSON object (null-valued ones included)."""
    obj = F.try_variant_get(_col(v), "$", "map<string, variant>")
    return F.size(obj)


def record_text(v: Column | str) -> Column:
    """A variant as JSON text; a JSON null gives NULL."""
    x = _col(v)
    return F.when(x.isNotNull() & ~F.is_variant_null(x), F.to_json(x))
