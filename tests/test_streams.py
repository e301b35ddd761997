"""Continuous jobs keep what they gave out, and a batch touches only what belongs to its changes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from marketlens.sources.tables import LABEL_COLUMNS, UPDATES_SCHEMA
from marketlens.streaming import jobs


def change(number, customer, day, education="Master", op="upsert", income=1.0):
    time = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    return (number, customer, op, time, time, 1980, education, "Single", income, 0, 0, "01-01-2020",
            1, 2, 3, 4, 5, 6, 7, 0)


@pytest.fixture
def land(spark, tmp_path):
    """Runs a job on changes that have just landed, as after a restart."""
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "progress"))

    def run(start, changes):
        landing = str(tmp_path / "landing")
        spark.createDataFrame(changes, UPDATES_SCHEMA).write.mode("append").parquet(landing)
        start(jobs.file_stream(spark, landing, UPDATES_SCHEMA, None), paths).awaitTermination()
        return paths
    return run


def test_labels_keep_their_index_across_restarts(spark, land, tmp_path):
    known = spark.createDataFrame([("Education", "Master", 0), ("Education", "PhD", 1)],
                                  "column_name string, label string, label_index int")

    def start(stream, paths):
        return jobs.category_dictionary_stream(known, stream, LABEL_COLUMNS, paths)

    def education(paths):
        rows = jobs.read_labels(spark, paths).where("column_name = 'Education'").collect()
        return {r.label: (r.label_index, r.first_seen and r.first_seen.day) for r in rows}

    # Made-up changes: deletes and nulls bring no label, other case is another label.
    paths = land(start, [change(3, 1, 2, "master"), change(2, 1, 2, "Basic"), change(2, 1, 2, "Basic"),
                         change(4, 1, 1, "Gone", "delete"), change(5, 1, 1, None)])
    first = {"Master": (0, None), "PhD": (1, None), "Basic": (2, 2), "master": (3, 2)}
    assert education(paths) == first
    assert education(land(start, [change(6, 1, 3, "Basic"), change(7, 1, 4, "Art", " UPSERT ")])) == first | {"Art": (4, 4)}
    # A column without any label so far starts at 0.
    single = jobs.read_labels(spark, paths).where("column_name = 'Marital_Status'").collect()
    assert [(r.label, r.label_index) for r in single] == [("Single", 0)]
    # The last batch was cut off before Spark noted its end: it runs again and gives the same indices.
    (tmp_path / "progress/commits/1").unlink()
    (tmp_path / "progress/commits/.1.crc").unlink(missing_ok=True)
    assert education(land(start, [change(8, 1, 5, "New")])) == first | {"Art": (4, 4), "New": (5, 5)}
