"""A plain-Python statement of landing-line validity, used to check the Spark parser.

It reads each payload with the standard library's JSON decoder and applies the
rules one line at a time; it is only ever run on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

PLAIN = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\Z")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\Z")
INT32 = (-2**31, 2**31 - 1)
INT64 = (-2**63, 2**63 - 1)


def _is_int(v, bounds=INT64):
    return isinstance(v, int) and not isinstance(v, bool) and bounds[0] <= v <= bounds[1]


def _time(v):
    if not isinstance(v, str):
        return None
    if PLAIN.match(v):
        text = v
    elif ISO.match(v):
        text = v[:10] + " " + v[11:19]
    else:
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def classify(payload: str):
    """(reason, event) for one payload; event is a dict when the line is valid."""
    text = payload.strip(" \t\r\n")
    if text == "":
        return "empty", None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    service = obj.get("service")
    if service not in ("feed", "message"):
        return "bad_service", None
    if not _is_int(obj.get("user_id")):
        return "bad_user_id", None
    when = _time(obj.get("time"))
    if when is None:
        return "bad_time", None
    spec = {"gender": INT32, "age": INT32, "os": str}
    spec.update({"post_id": INT64, "action": str} if service == "feed" else {"reciever_id": INT64})
    for name, kind in spec.items():
        v = obj.get(name)
        if v is None:
            continue
        if kind is str and not isinstance(v, str):
            return "bad_field", None
        if kind is not str and not _is_int(v, kind):
            return "bad_field", None
    event = {"service": service, "user_id": obj["user_id"], "time": when,
             "post_id": obj.get("post_id") if service == "feed" else None,
             "action": obj.get("action") if service == "feed" else None,
             "reciever_id": obj.get("reciever_id") if service == "message" else None,
             "gender": obj.get("gender"), "age": obj.get("age"), "os": obj.get("os")}
    return None, event
