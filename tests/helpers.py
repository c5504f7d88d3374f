"""Builders of small raw log rows for hand-computed tests.

Every id, device, message and amount below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from adpulse.sources.decode import decode_ad_events, decode_app_events
from adpulse.sources.tables import AD_EVENTS, APP_EVENTS


def ad_row(name, when, payload=None, raw_payload=None, **envelope):
    env = dict(envelope)
    if raw_payload is not None:
        env["event_value"] = raw_payload
    elif payload is not None:
        env["event_value"] = json.dumps(payload, separators=(",", ":"))
    return (name, when, json.dumps(env, separators=(",", ":"), ensure_ascii=False))


def ads(spark, rows):
    return decode_ad_events(spark.createDataFrame(rows, AD_EVENTS))


def app_row(name, when, install=None, create=None, user=None, version="1.0", payload=None, **envelope):
    env = dict(envelope)
    if payload is not None:
        env["event_value"] = json.dumps(payload, separators=(",", ":"))
    return (name, when, install, create or when, user, version, json.dumps(env, separators=(",", ":")))


def apps(spark, rows):
    return decode_app_events(spark.createDataFrame(rows, APP_EVENTS))


def t(day: int, hour: int = 12, month: int = 7, minute: int = 0):
    return dt.datetime(2026, month, day, hour, minute)
