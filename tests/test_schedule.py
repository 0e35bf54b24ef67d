"""Schedule page parsing and the append-only ingest."""

import datetime as dt

import pytest

from lotcast.operators import schedule as sch
from lotcast.plans import schedule_ingest as ingest
from lotcast.sources import schemas

# A made-up calendar page: banners, an event before any header, CRLF line ends, noise,
# a misspelt month, a location on its own line and a repeated section.
PAGE_1 = "\r\n".join([
    "Riverton Athletics",
    "Softball vs Early Bird 1:00 PM Riverton, Ore.",
    "Saturday, April 4, 2026",
    "  Softball vs #12 Harbor State, 4:00 pm Riverton, Ore.  ",
    "W 4-1",
    "(8 Inn.)",
    "Baseball at Bramble",
    "Brisa, Calif.",
    "L 2–12",
    "MEN'S SOCCER at Iron Lake, 7:00 PM Lakemont, Ohio",
    "Men's Golf Final Round Westmarch, Tex.",
    "3rd of 12",
    "- Oak Hollow Invitational",
    "Sunday, Aprill 5, 2026",
    "Women's Tennis vs. Willow Creek",
    "Riverton Heights, Wash.",
    "",
    "Men's Basketball vs Summit Ridge TBD",
    "Women's Lacrosse vs Northgate 2:30 PM Cedar Point, Va.",
])
PAGE_2 = "\n".join([
    "Saturday, April 4, 2026",
    "Softball vs #12 Harbor State, 4:00 PM Riverton, Ore.",
    "Softball vs Harbor State 6:00 PM Riverton, Ore.",
])


@pytest.fixture
def pages(spark):
    rows = [(1, "https://example.invalid/a", dt.datetime(2026, 4, 1), PAGE_1), (2, "https://example.invalid/b", dt.datetime(2026, 4, 2), PAGE_2)]
    return spark.createDataFrame(rows, schemas.SCHEDULE_PAGES)


def test_classification(pages):
    kinds = {(r.doc_id, r.line): (r.kind, r.header_date) for r in sch.classify_lines(pages).collect()}
    assert kinds[(1, "Riverton Athletics")][0] == "noise"
    assert kinds[(1, "W 4-1")][0] == "noise" and kinds[(1, "L 2–12")][0] == "noise"
    assert kinds[(1, "(8 Inn.)")][0] == "noise" and kinds[(1, "3rd of 12")][0] == "noise"
    assert kinds[(1, "- Oak Hollow Invitational")][0] == "noise"
    assert kinds[(1, "Saturday, April 4, 2026")] == ("header", dt.date(2026, 4, 4))
    assert kinds[(1, "Sunday, Aprill 5, 2026")] == ("header", None)
    assert kinds[(1, "MEN'S SOCCER at Iron Lake, 7:00 PM Lakemont, Ohio")][0] == "event"
    assert kinds[(1, "Men's Golf Final Round Westmarch, Tex.")][0] == "other"


def test_line_numbers_count_blank_lines(pages):
    nums = {r.line: r.line_no for r in sch.classify_lines(pages).where("doc_id = 1").collect()}
    assert nums["Riverton Athletics"] == 1
    assert nums["Men's Basketball vs Summit Ridge TBD"] == 18


def test_fields(pages):
    f = {r.line_no: r for r in sch.event_fields(sch.classify_lines(pages)).where("doc_id = 1").collect()}
    r = f[4]
    assert (r.sport, r.marker, r.opponent, r.time, r.location) == ("Softball", "vs", "Harbor State", "4:00 PM", "Riverton, Ore.")
    r = f[7]
    assert (r.marker, r.opponent, r.time, r.location) == ("at", "Bramble", "", "")
    assert f[15].marker == "vs" and f[18].time == "TBD"


def test_assembly_and_venue(pages):
    ev = {r.line_no: r for r in sch.venue_impact(sch.assemble(sch.classify_lines(pages))).where("doc_id = 1").collect()}
    assert ev[2].date is None and ev[2].day_of_week is None  # before any header
    assert ev[7].location == "Brisa, Calif." and ev[7].home_away == "away"
    assert ev[4].home_away == "home" and ev[4].parking_impact == "medium"
    assert ev[15].date is None and ev[15].day_of_week == "Sunday"  # misspelt month
    assert ev[15].location == "Riverton Heights, Wash." and ev[15].home_away == "home"
    assert ev[18].home_away == "home" and ev[18].parking_impact == "high"  # empty location is home
    assert ev[19].home_away == "away" and ev[19].parking_impact == "none"
    assert ev[10].home_away == "away" and ev[10].parking_impact == "none"


def test_dedupe_keeps_first(pages):
    rows = sch.dedupe(sch.venue_impact(sch.assemble(sch.classify_lines(pages)))).collect()
    harbor = [r for r in rows if r.opponent == "Harbor State"]
    assert len(harbor) == 1 and harbor[0].time == "4:00 PM"
    assert [c for c in rows[0].asDict()] == sch.OUTPUT_COLUMNS


def test_ingest_is_idempotent(spark, pages, tmp_dir):
    stored = spark.createDataFrame(
        [("2026-04-04", "Saturday", "Softball", "home", "Harbor State", "4:00 PM", "Riverton, Ore.", "medium")],
        schemas.SPORTS_SCHEDULE,
    )
    path = f"{tmp_dir}/schedule"
    first = ingest.ingest(spark, pages, path, seed=stored)
    assert first["already_known"] == 1 and first["new_events"] == first["unique_events"] - 1
    assert first["new_home"] + first["new_away"] == first["new_events"]
    n = ingest.read_schedule(spark, path).count()
    assert n == 1 + first["new_events"]
    second = ingest.ingest(spark, pages, path, seed=stored)
    assert second["new_events"] == 0
    assert ingest.read_schedule(spark, path).count() == n


def test_stored_games_stay_as_they_are(spark, tmp_dir):
    import os

    from lotcast.plans import schedule_ingest
    from lotcast.sources import schemas

    rows = [("2026-04-04", "Saturday", "softball", "home", "", " 4:00 PM ", None, "low"), (None, "", 'a "b", c', "away", "#", "\\", "x\\", "none")]
    pages = spark.createDataFrame([], schemas.TABLES["schedule_pages"])
    path = os.path.join(tmp_dir, "schedule")
    schedule_ingest.ingest(spark, pages, path, seed=spark.createDataFrame(rows, schemas.SPORTS_SCHEDULE))
    assert sorted(map(tuple, schedule_ingest.read_schedule(spark, path).collect()), key=str) == sorted(rows, key=str)
