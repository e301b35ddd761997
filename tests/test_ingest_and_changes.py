"""Export-line parsing and change-feed merging on small made-up inputs with odd rows."""

from __future__ import annotations

import datetime as dt

from marketlens.plans.records import dedupe_records, duplicate_ids
from marketlens.sources.tables import ATTRIBUTES, CAMPAIGN_RAW_SCHEMA

HEADER = "\t".join(ATTRIBUTES)
GOOD = "5\t1980\tMaster\tSingle\t51234.5\t0\t1\t01-02-2020\t10\t100\t50\t5\t6\t7\t8\t0"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _raw(spark, rows):
    full = [(rid, cid, 1980, "Master", "Single", inc, 0, 0, "01-01-2020", 1, 2, 3, 4, 5, 6, 7, 0)
            for rid, cid, inc in rows]
    return spark.createDataFrame(full, CAMPAIGN_RAW_SCHEMA)


def _change(change_id, cid, op, changed_day, inc):
    t = dt.datetime(2025, 1, changed_day, tzinfo=dt.timezone.utc)
    deleted = op.strip().lower() == "delete"
    attrs = [None] * 15 if deleted else [
        1980, "Master", "Single", inc, 0, 0, "01-01-2020", 1, 2, 3, 4, 5, 6, 7, 0]
    return (change_id, cid, op, t, t + dt.timedelta(days=1), *attrs)


def test_dedupe_and_duplicate_report_treat_nulls_as_equal(spark):
    raw = _raw(spark, [(1, 7, None), (2, 7, None), (3, 7, 5.0), (4, 8, 1.0)])
    kept = sorted(r.record_id for r in dedupe_records(raw, "record_id", ATTRIBUTES).collect())
    assert kept == [1, 3, 4]
    rep = {r.ID: (r.n_records, r.n_versions) for r in duplicate_ids(raw, "ID", ATTRIBUTES).collect()}
    assert rep == {7: (3, 2)}
