"""Live message values (JSON text) to behaviour records, and back.

Parsing goes through Spark's VARIANT type, which keeps each JSON value's type, so
that a number id, a text flag or a non-object message can be told apart without
any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_FIELDS = ("user_id", "item_id", "category_id")
FLAG_FIELDS = ("pv_val", "fav_val", "cart_val", "buy_val")

# Variant type names of JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _field_type(v: Column, name: str) -> Column:
    """Variant type of one field: STRING, BIGINT, BOOLEAN, VOID (JSON null), ... or
    SQL null when the field is absent."""
    return F.schema_of_variant(_field(v, name))


# An innermost JSON object, whatever braces its texts hold.
_NESTED = r'\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}'


def _number_as_written(value: Column, v: Column, name: str) -> Column:
    """The digits of a number field as they stand in the message. Objects inside the message,
    up to three deep, are taken out first, since they may hold a field of the same name."""
    body = F.regexp_replace(value, r"^\s*\{", "")
    for _ in range(3):
        body = F.regexp_replace(body, _NESTED, "0")
    token = F.regexp_extract(body, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = token.try_cast("double") == F.try_variant_get(v, f"$.{name}", "double")
    return F.when(F.coalesce(same, F.lit(False)), token).otherwise(F.try_variant_get(v, f"$.{name}", "string"))


def parse_message(value: Column | str) -> Column:
    """A struct of the seven record fields plus ``ok``.

    ``ok`` holds when the value is a JSON object whose ids are non-empty strings
    or numbers and whose flags are true, false, null or absent. Ids keep their
    unescaped text, a number its decimal text; absent or null flags are false.
    Other fields are ignored. For anything else ``ok`` is false.
    """
    value = F.col(value) if isinstance(value, str) else value
    v = F.try_parse_json(value)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    # The parser stops after the first object; text that goes on breaks one of these.
    for whole in (F.concat(F.lit("["), value, F.lit("]")), F.concat(F.lit('{"v":'), value, F.lit("}"))):
        is_object = is_object & F.try_parse_json(whole).isNotNull()
    ids = {}
    conditions = [is_object]
    for name in ID_FIELDS:
        kind = _field_type(v, name)
        text = F.try_variant_get(v, f"$.{name}", "string")
        good = (kind == "STRING") & (F.length(text) > 0) | kind.rlike(_NUMBER_TYPE)
        conditions.append(F.coalesce(good, F.lit(False)))
        ids[name] = F.when(kind == "STRING", text).otherwise(_number_as_written(value, v, name))
    flags = {}
    for name in FLAG_FIELDS:
        kind = _field_type(v, name)
        conditions.append(kind.isNull() | kind.isin("BOOLEAN", "VOID"))
        flags[name] = F.coalesce(F.try_variant_get(v, f"$.{name}", "boolean"), F.lit(False))
    ok = conditions[0]
    for c in conditions[1:]:
        ok = ok & c
    fields = [F.when(ok, ids[n]).alias(n) for n in ID_FIELDS]
    fields += [F.when(ok, flags[n]).alias(n) for n in FLAG_FIELDS]
    return F.struct(*fields, ok.alias("ok"))


def encode_message(*, user_id="user_id", item_id="item_id", category_id="category_id",
                   pv_val="pv_val", fav_val="fav_val", cart_val="cart_val",
                   buy_val="buy_val") -> Column:
    """Compact JSON text with the seven fields in record order; null ids are omitted."""
    cols = {"user_id": user_id, "item_id": item_id, "category_id": category_id,
            "pv_val": pv_val, "fav_val": fav_val, "cart_val": cart_val, "buy_val": buy_val}
    return F.to_json(F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(n)
                                for n, c in cols.items()]))
