"""Small frames with a table's full declared schema, for worked examples."""

import datetime as dt
from decimal import Decimal

from consigna.sources.schemas import SCHEMAS


def _coerce(value, dtype):
    if value is None:
        return None
    name = dtype.typeName()
    if name == "decimal":
        return Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if name == "timestamp_ntz" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
