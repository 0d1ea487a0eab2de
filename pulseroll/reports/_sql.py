"""Reference SQL (DuckDB dialect) kept beside the reports it describes.

Each ``<name>.sql`` file states, independently of Spark, what the report of the
same name returns at its default parameters. ``${...}`` placeholders are filled
from the parameters; ``${user_activity}`` expands to the per-user table of
``user_activity_daily.sql`` rendered with the same parameters, and
``${segment_base}`` to the segment base over it.
"""

from __future__ import annotations

from importlib import resources
from string import Template

# Rule settings of the per-user table as SQL fragments; the defaults are the
# default rules.
ACTIVITY_DEFAULTS = {
    "zone": "UTC",
    "feed_source": "feed_actions",
    "message_source": "message_actions",
    "message_join": "JOIN",
    "gender_rule": "CASE WHEN g = 1 THEN 'male' ELSE 'female' END",
    "age_rule": ("CASE WHEN a < 18 THEN '0-17' WHEN a < 25 THEN '18-24' WHEN a < 31 THEN '25-30' "
                 "WHEN a < 46 THEN '31-45' WHEN a < 61 THEN '46-60' ELSE '60+' END"),
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str, **params: object) -> str:
    values = {**ACTIVITY_DEFAULTS, **{k: str(v) for k, v in params.items()}}
    if "day" in values:
        values.setdefault("first", values["day"])
        values.setdefault("last", values["day"])
    if "first" in values:
        values["user_activity"] = Template(_text("user_activity_daily")).substitute(values)
        values["segment_base"] = Template(_text("segment_base")).substitute(values)
    return Template(_text(name)).substitute(values)
