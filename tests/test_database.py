"""Database result tables on an in-memory Derby database private to the test JVM."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

DAILY = "day date, year int, month int, district string, category string, total long, domestic long, arrested long, fbi long"
STORED = "year int, month int, district string, category string, total int, domestic int, arrested int, fbi int"


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_publish_options_are_checked():
    from blotter.sinks.topic import check_publish_options

    with pytest.raises(ValueError):
        check_publish_options({"topic": "reports"})
    with pytest.raises(ValueError):
        check_publish_options({"kafka.bootstrap.servers": "b:9092"})
    assert check_publish_options({"kafka.bootstrap.servers": "b:9092", "topic": "reports"})["topic"] == "reports"
