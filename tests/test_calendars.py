"""Calendar versions against Python's csv module, and known answers."""

import csv
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from lotcast.plans import calendars
from lotcast.sources import schemas
from lotcast.sources.csv_text import records
from lotcast.sources.tables import read_table

T = dt.datetime(2026, 1, 1)


def plain_records(text):
    rows = csv.reader(io.StringIO((text or "").removeprefix("﻿").replace("\r\n", "\n"), newline=""))
    return [r for r in rows if r and (len(r) > 1 or r[0].strip())]


def test_records_equal_the_csv_module(spark):
    texts = ['a,b\n1,"x, ""y""\nz"\n\n,\n"",""\n', "﻿a\r\n\r\n 1 \r\n", "", None, "a", "a,b,\n,,", '"a ""b"""\n"x\n"', "é,漢\n1,2,3\n   \n4"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", records(F.col("text"))).collect()
    assert {i: got for i, got in rows} == {i: plain_records(t) for i, t in enumerate(texts)}


def plain_history(files):
    """(site, name, record, first file) -> date, valid from, valid to, one version at a time."""
    def valid(text):
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text)) and dt.date.fromisoformat(text)
        except ValueError:
            return None

    out, open_runs, broken = {}, {}, 0
    for f in sorted(files, key=lambda f: (f.landed_at, f.file_id)):
        lines = plain_records(f.text)
        if not lines:
            continue
        head, now = lines[0], {}
        for line in lines[1:]:
            day = len(line) == len(head) and "date" in head and valid(line[head.index("date")])
            if day:
                now[tuple(x for _, x in sorted(zip(head, line)))] = day
            else:
                broken += 1
        runs = open_runs.setdefault((f.site, f.name), {})
        for record in [r for r in runs if r not in now]:
            out[runs.pop(record)][2] = f.landed_at
        for record in now.keys() - runs.keys():
            runs[record] = (f.site, f.name, record, f.file_id)
            out[runs[record]] = [now[record], f.landed_at, None]
    return {k: tuple(v) for k, v in out.items()}, broken


def compare(files):
    want, broken = plain_history(files.collect())
    rows = calendars.calendar_records(files)
    got = calendars.record_history(rows).collect()
    assert {(r.site, r.name, tuple(r.record), r.first_file): (r.date, r.valid_from, r.valid_to) for r in got} == want
    assert len(got) == len(want) and rows.where("reason IS NOT NULL").count() == broken
    return want


def test_records_come_go_and_return(spark):
    day = dt.timedelta(days=1)
    texts = ["date,event\n2026-01-01,New year\n2026-01-02,a\n2026-01-02,a", 'event,date\r\n"New year","2026-01-01"\r\n', "", "date,event", "date,event\n2026-01-01,New year\n2026-13-01,x\n2026-01-01\n"]
    files = spark.createDataFrame([(i, "s", "c.csv", T + i // 2 * day, t) for i, t in enumerate(texts)], schemas.CALENDAR_FILES)
    found = compare(files)
    new_year = ("2026-01-01", "New year")
    assert found[("s", "c.csv", new_year, 0)] == (dt.date(2026, 1, 1), T, T + day) and found[("s", "c.csv", new_year, 4)][2] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_files_equal_a_plain_replay(spark, data_dir, folder, tmp_dir):
    base = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(base, "calendar_files.parquet")):
        pytest.skip(f"no calendar files in {folder}")
    assert compare(read_table(spark, base, "calendar_files"))
    kept = os.path.join(tmp_dir, "broken")
    calendars.calendar_history(spark, base, kept)
    assert set(spark.read.parquet(kept).select("reason").distinct().toPandas()["reason"]) <= {"number of fields", "date"}
