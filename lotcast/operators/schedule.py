"""Parse scraped athletics calendar pages into games.

Pages are split into numbered lines with posexplode (the line number is the row order
that the last-header and next-line rules need), classified with regular expressions,
and stitched together with running windows per page. Everything stays in JVM
expressions; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sports an event line can start with (ASCII apostrophe), longest names first so the
# alternation matches the full name.
SPORTS = [
    "Women's Basketball",
    "Women's Lacrosse",
    "Men's Basketball",
    "Women's Soccer",
    "Women's Tennis",
    "Track & Field",
    "Men's Soccer",
    "Men's Tennis",
    "Women's Golf",
    "Men's Golf",
    "Baseball",
    "Softball",
]

# Line prefixes that are venue or banner noise.
NOISE_NAMES = ["Kestrel Stadium", "Marlow Field", "Riverton Soccer Field", "Riverton Athletics", "Composite Calendar"]

# City whose name in a location makes a "vs" game a home game.
HOME_CITY = "riverton"

# Parking impact of home games by sport (exact, case-sensitive); others are "none".
HOME_IMPACT = {
    "Men's Basketball": "high",
    "Women's Basketball": "high",
    "Baseball": "medium",
    "Softball": "medium",
    "Women's Lacrosse": "medium",
    "Men's Soccer": "low",
    "Women's Soccer": "low",
    "Men's Tennis": "low",
    "Women's Tennis": "low",
}

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def _alt(words) -> str:
    import re

    return "|".join(re.escape(w) for w in words)


RESULT_RE = r"(?i)^[wl]\s+\d+[-–]\d+"
INNINGS_RE = r"^\(\d"
STANDING_RE = r"(?i)^\d+(st|nd|rd|th)\s+of\s+\d+"
NOTE_RE = r"^[-–]\s"
HEADER_RE = r"(?i)^(" + _alt(WEEKDAYS) + r"),\s*(\w+)\s+(\d{1,2}),\s*(\d{4})$"
EVENT_RE = r"(?i)^(" + _alt(SPORTS) + r")\s+(vs\.?|at)\s+(.*)$"
TIME_RE = r"(?i)^(.*?)\b(\d{1,2}:\d{2}\s?(?:am|pm)|tbd|tba)\b(.*)$"


def _noise_re(names) -> str:
    return r"(?i)^(" + _alt(names) + r")"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def lines(pages: DataFrame) -> DataFrame:
    """doc_id, line_no (1-based over all lines), trimmed non-blank line."""
    exploded = pages.select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("pos", "raw"))
    return exploded.select("doc_id", (F.col("pos") + 1).alias("line_no"), _trim(F.col("raw")).alias("line")).where(
        F.length("line") > 0
    )


def classify_lines(pages: DataFrame, noise_names=NOISE_NAMES) -> DataFrame:
    """kind = noise, header, event or other (tested in that order), with header_date and
    header_weekday for headers."""
    ln = lines(pages)
    line = F.col("line")
    noise = (
        line.rlike(RESULT_RE)
        | line.rlike(INNINGS_RE)
        | line.rlike(STANDING_RE)
        | line.rlike(NOTE_RE)
        | line.rlike(_noise_re(noise_names))
    )
    header = line.rlike(HEADER_RE)
    event = line.rlike(EVENT_RE)
    kind = F.when(noise, "noise").when(header, "header").when(event, "event").otherwise("other")
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(line, HEADER_RE, 2)))
    text_date = F.concat_ws(
        "-", F.regexp_extract(line, HEADER_RE, 4), month_no.cast("string"), F.regexp_extract(line, HEADER_RE, 3)
    )
    hdate = F.when(month_no > 0, F.try_to_date(text_date, "yyyy-M-d"))
    is_header = kind == "header"
    return ln.select(
        "doc_id",
        "line_no",
        "line",
        kind.alias("kind"),
        F.when(is_header, hdate).alias("header_date"),
        F.when(is_header, F.regexp_extract(line, HEADER_RE, 1)).alias("header_weekday"),
    )


def event_fields(classified: DataFrame) -> DataFrame:
    """sport, marker, opponent, time and inline location of each event line."""
    ev = classified.where(F.col("kind") == "event")
    line = F.col("line")
    rest = _trim(F.regexp_extract(line, EVENT_RE, 3))
    has_time = rest.rlike(TIME_RE)
    before = F.regexp_extract(rest, TIME_RE, 1)
    found = F.upper(F.regexp_extract(rest, TIME_RE, 2))
    after = F.regexp_extract(rest, TIME_RE, 3)
    opp_timed = _trim(F.regexp_replace(_trim(before), r",+$", ""))
    opponent = F.when(has_time, opp_timed).otherwise(rest)
    opponent = F.regexp_replace(opponent, r"^#\d+\s*", "")
    marker = F.regexp_replace(F.lower(F.regexp_extract(line, EVENT_RE, 2)), r"\.$", "")
    return ev.select(
        "doc_id",
        "line_no",
        F.regexp_extract(line, EVENT_RE, 1).alias("sport"),
        marker.alias("marker"),
        opponent.alias("opponent"),
        F.when(has_time, found).otherwise(F.lit("")).alias("time"),
        F.when(has_time, _trim(after)).otherwise(F.lit("")).alias("location"),
    )


def assemble(classified: DataFrame) -> DataFrame:
    """Events with the date and weekday of the latest header before them, and a missing
    location filled from the first 'other' line before the next event or header."""
    c = classified.where(F.col("kind") != "noise")
    page = Window.partitionBy("doc_id").orderBy("line_no")
    upto = page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hdr = F.when(F.col("kind") == "header", F.struct(F.col("header_date").alias("d"), F.col("header_weekday").alias("w")))
    boundary = F.col("kind").isin("event", "header").cast("int")
    c = c.withColumn("_hdr", F.last(hdr, ignorenulls=True).over(upto)).withColumn("_seg", F.sum(boundary).over(upto))
    seg = Window.partitionBy("doc_id", "_seg")
    first_other = F.min(F.when(F.col("kind") == "other", F.struct("line_no", "line"))).over(seg)
    c = c.withColumn("_next_other", first_other["line"]).where(F.col("kind") == "event")
    fields = event_fields(classified)
    joined = c.select("doc_id", "line_no", "_hdr", "_next_other").join(fields, ["doc_id", "line_no"])
    location = F.when(F.col("location") != "", F.col("location")).otherwise(F.coalesce(F.col("_next_other"), F.lit("")))
    return joined.select(
        "doc_id",
        "line_no",
        F.col("_hdr.d").alias("date"),
        F.col("_hdr.w").alias("day_of_week"),
        "sport",
        "marker",
        "opponent",
        "time",
        location.alias("location"),
    )


def venue_impact(events: DataFrame, home_city: str = HOME_CITY, impacts=HOME_IMPACT) -> DataFrame:
    """home_away and parking_impact of assembled events."""
    home = (F.col("marker") != "at") & (
        (F.col("location") == "") | F.lower(F.col("location")).contains(home_city.lower())
    )
    items = []
    for k, v in impacts.items():
        items += [F.lit(k), F.lit(v)]
    impact = F.coalesce(F.try_element_at(F.create_map(*items), F.col("sport")), F.lit("none"))
    return events.withColumn("home_away", F.when(home, "home").otherwise("away")).withColumn(
        "parking_impact", F.when(home, impact).otherwise(F.lit("none"))
    )


OUTPUT_COLUMNS = ["date", "day_of_week", "sport", "home_away", "opponent", "time", "location", "parking_impact"]


def dedupe(events: DataFrame) -> DataFrame:
    """First occurrence (smallest doc_id, then line_no) per (date, sport, opponent); null
    dates group together. Output in the stored schedule's column order, date as text."""
    cols = ["day_of_week", "home_away", "time", "location", "parking_impact"]
    first = events.groupBy("date", "sport", "opponent").agg(
        F.min_by(F.struct(*cols), F.struct("doc_id", "line_no")).alias("r")
    )
    return first.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "r.day_of_week",
        "sport",
        "r.home_away",
        "opponent",
        "r.time",
        "r.location",
        "r.parking_impact",
    )


def new_events(unique: DataFrame, stored: DataFrame) -> DataFrame:
    """Unique scraped games whose (date, sport, opponent) is not stored (nulls equal)."""
    keys = stored.select(
        F.col("date").alias("_d"), F.col("sport").alias("_s"), F.col("opponent").alias("_o")
    ).distinct()
    cond = (
        unique["date"].eqNullSafe(keys["_d"])
        & unique["sport"].eqNullSafe(keys["_s"])
        & unique["opponent"].eqNullSafe(keys["_o"])
    )
    return unique.join(keys, cond, "left_anti")


def summary(unique: DataFrame, new: DataFrame) -> DataFrame:
    """unique_events, already_known, new_events, new_home, new_away (one row)."""
    u = unique.agg(F.count(F.lit(1)).alias("unique_events"))
    n = new.agg(
        F.count(F.lit(1)).alias("new_events"),
        F.count_if(F.col("home_away") == "home").alias("new_home"),
        F.count_if(F.col("home_away") == "away").alias("new_away"),
    )
    return u.crossJoin(n).select(
        F.col("unique_events").cast("long"),
        (F.col("unique_events") - F.col("new_events")).cast("long").alias("already_known"),
        F.col("new_events").cast("long"),
        F.col("new_home").cast("long"),
        F.col("new_away").cast("long"),
    )
