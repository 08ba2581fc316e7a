"""JSON payload parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _only_object(text: Column, fields: str) -> Column:
    """The text's one JSON object with the given fields, as an array of one item; NULL for any other text."""
    strict = {"allowSingleQuotes": "false"}
    # As the only item of a list, an object with anything after it is malformed or one of several ...
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", strict)
    # ... unless a closing bracket comes next. As a field's value, such a text is malformed.
    alone = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "x variant", strict)["x"].isNotNull()
    return F.when((F.size(items) == 1) & (~text.rlike(r"\}\s*\]") | alone), F.filter(items, lambda item: item.isNotNull()))


def parse_json(c: Column | str, schema: StructType | str) -> Column:
    """Bytes or text holding one JSON object, as a struct of the schema's fields.

    Field names match exactly; a value of the wrong type, such as a number for a text field,
    nulls that field only; a body that is not one JSON object gives NULL in every field.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    text = {f.name for f in fields if isinstance(f.dataType, StringType)}
    loose = ", ".join(f"`{f.name}`: {'variant' if f.name in text else f.dataType.simpleString()}" for f in fields)

    def typed(item: Column) -> Column:
        return F.struct(*[(F.when(F.schema_of_variant(item[f.name]) == "STRING", item[f.name].cast("string")) if f.name in text else item[f.name])
                          .alias(f.name) for f in fields])

    return F.get(F.transform(_only_object(_text(c), loose), typed), F.lit(0))


def unreadable_fields(c: Column | str, schema: StructType | str) -> Column:
    """The fields that :func:`parse_json` nulls although the object has a value for them, by name; NULL if the body isn't one JSON object."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    given = F.get(_only_object(_text(c), ", ".join(f"`{f.name}`: variant" for f in fields)), F.lit(0))
    read = parse_json(c, schema)
    wrong = [F.when((F.schema_of_variant(given[name]) != "VOID") & read[name].isNull(), F.lit(name)) for name in sorted(f.name for f in fields)]
    return F.when(given.isNotNull(), F.array_compact(F.array(*wrong)))


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")
