"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

from choicelab.sources.tables import RESPONSES_SCHEMA


def response_rows(spark, rows: list[dict]):
    """A responses frame from partial rows; missing columns are NULL."""
    base = dt.datetime(2017, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    full = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in RESPONSES_SCHEMA.fields}
        rec.update({"ResponseID": f"r{i:04d}", "LeftHand": "1", "ExtendedSessionID": "s1", "UserID": "u1",
                    "submitted_at": base + dt.timedelta(seconds=i)})
        rec.update(r)
        full.append(tuple(rec[f.name] for f in RESPONSES_SCHEMA.fields))
    return spark.createDataFrame(full, RESPONSES_SCHEMA)


def norm(v, places=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def as_bag(rows, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in rows), key=repr)
