"""Declared schemas of the inputs, intermediate tables and outputs.

Every input is read through :func:`conform`, which selects the declared
columns by name and casts them to the declared types, so that the rest of
the library can rely on one typed shape whatever the source stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.functions.dates import event_date, utc_instant

# The day by which stored event tables are partitioned: the UTC date of ``time``.
PARTITION = "event_date"

# The six activity metrics, in output order.
FEED_METRICS = ("likes", "views")
MESSAGE_METRICS = ("messages_sent", "users_sent", "messages_received", "users_received")
METRICS = FEED_METRICS + MESSAGE_METRICS

# The profile dimensions, in the order of the long summary's blocks.
DIMS = ("gender", "os", "age")

PROFILE = ("gender", "os", "age")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEED_ACTIONS = _struct(
    ("user_id", T.LongType()),
    ("post_id", T.LongType()),
    ("action", T.StringType()),
    ("time", T.TimestampType()),
    ("gender", T.IntegerType()),
    ("age", T.IntegerType()),
    ("os", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

MESSAGE_ACTIONS = _struct(
    ("user_id", T.LongType()),
    ("reciever_id", T.LongType()),
    ("time", T.TimestampType()),
    ("gender", T.IntegerType()),
    ("age", T.IntegerType()),
    ("os", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

ACTIVE_DAYS = _struct(
    ("event_date", T.DateType()),
    ("user_id", T.LongType()),
    ("gender", T.IntegerType()),
    ("age", T.IntegerType()),
    ("os", T.StringType()),
)

LANDED_EVENTS = _struct(
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("received_at", T.TimestampType()),
    ("payload", T.StringType()),
)

RUN_REQUESTS = _struct(
    ("run_id", T.LongType()),
    ("as_of", T.DateType()),
    ("requested_at", T.TimestampType()),
    ("trigger", T.StringType()),
    ("mode", T.StringType()),
)

_RAW_PROFILE = (("gender", T.IntegerType()), ("os", T.StringType()), ("age", T.IntegerType()))
_LABELLED_PROFILE = (("gender", T.StringType()), ("os", T.StringType()), ("age", T.StringType()))
_LONG = T.LongType()

FEED_USER_DAILY = _struct(
    ("event_date", T.DateType()), ("user_id", _LONG), *_RAW_PROFILE,
    *((m, _LONG) for m in FEED_METRICS),
)

MESSAGE_USER_DAILY = _struct(
    ("event_date", T.DateType()), ("user_id", _LONG), *_RAW_PROFILE,
    *((m, _LONG) for m in MESSAGE_METRICS),
)

USER_ACTIVITY_DAILY = _struct(
    ("event_date", T.DateType()), *_LABELLED_PROFILE, *((m, _LONG) for m in METRICS),
)

# Output 1, the wide summary: one row per day and gender x os x age band.
SEGMENT_DAILY = T.StructType(
    [T.StructField(f.name, f.dataType, False) for f in USER_ACTIVITY_DAILY.fields]
)

# Output 2, the long summary: one row per day, dimension and value.
DIMENSION_DAILY = T.StructType(
    [T.StructField("event_date", T.DateType(), False),
     T.StructField("metric", T.StringType(), False),
     T.StructField("metric_value", T.StringType(), False)]
    + [T.StructField(m, _LONG, False) for m in METRICS]
)

SEGMENT_KEY = ("event_date", "gender", "os", "age")
DIMENSION_KEY = ("event_date", "metric", "metric_value")


class SchemaError(ValueError):
    """Raised when an input lacks a declared column or has an incompatible type."""


# Stored types that may be read as the declared type without losing values.
_WIDENINGS = {
    T.LongType(): (T.IntegerType, T.ShortType, T.ByteType, T.DecimalType),
    T.IntegerType(): (T.ShortType, T.ByteType),
    T.TimestampType(): (T.TimestampNTZType, T.DateType),
    T.DateType(): (T.TimestampType, T.TimestampNTZType),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.DecimalType) and declared == T.LongType():
        return stored.scale == 0 and stored.precision <= 20
    allowed = _WIDENINGS.get(declared, ())
    return isinstance(stored, allowed)


def _converted(col: Column, have: T.DataType, want: T.DataType) -> Column:
    """``col`` as the declared type. Times without a zone and dates are taken as UTC,
    whatever the session's zone."""
    if want == T.TimestampType():
        return utc_instant(col, have)
    if want == T.DateType() and have == T.TimestampType():
        return event_date(col)
    return col.cast(want)


def conform(df: DataFrame, schema: T.StructType, name: str = "input",
            partitioned: bool = False) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to the declared types.

    Extra columns are dropped, except the date column :data:`PARTITION` if the table may be
    ``partitioned`` by it: filters on it then spare files. A missing column, or a stored
    type that cannot be widened to the declared one, raises :class:`SchemaError`.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaError(f"{name} lacks declared column(s) {missing}")
    cols: list[Column] = []
    for field in schema.fields:
        have = stored[field.name]
        if not _compatible(have, field.dataType):
            raise SchemaError(
                f"{name}.{field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        same = have == field.dataType
        cols.append(col if same else _converted(col, have, field.dataType).alias(field.name))
    if partitioned and PARTITION not in schema.fieldNames() and stored.get(PARTITION) == T.DateType():
        cols.append(F.col(PARTITION))
    return df.select(*cols)
