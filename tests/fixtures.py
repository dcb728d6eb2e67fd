"""Small hand-written inputs in the decoded-input schemas.

Every row is made up for the tests: names, IDs and times only exercise the
matching, typing and de-duplication rules.
"""

from __future__ import annotations

LOG_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId int, song string, status int, ts bigint, userAgent string, userId string, source_file string"
)
CATALOG_SCHEMA = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
    "artist_name string, song_id string, title string, duration double, year int"
)


def log_row(page, artist, song, user, level, session, ts, **extra):
    row = dict(artist=artist, auth="Logged In", firstName=None, gender=None, itemInSession=0, lastName=None,
               length=None, level=level, location=None, method="PUT", page=page, registration=None,
               sessionId=session, song=song, status=200, ts=ts, userAgent=None, userId=user,
               source_file="log_data/2018/11/2018-11-04-events-s000.json")
    row.update(extra)
    return row


GOLDEN_CATALOG = [
    (1, "AR1", None, None, "Oslo", "Nova", "SO1", "Alpha", 218.93, 2001),
    (1, "AR1", None, None, "Oslo", "Nova", "SO1", "Alpha", 218.93, 2001),
    (1, "AR1", None, None, "Bergen", "Nova", "SO2", "Beta", 100.5, 0),
    (1, "AR1", None, None, "Oslo", "Nova", "SO3", "Beta", 99.99, 2005),
    (1, "AR2", None, None, None, "Echo", None, "Gamma", 60.0, 1999),
    (1, None, None, None, "", "Solo", "SO4", "Omega", 30.2, 2010),
]

GOLDEN_LOG = [
    log_row("NextSong", "Nova", "Alpha", "1", "free", 10, 1541289600100),
    log_row("NextSong", "Nova", "Alpha", "1", "free", 10, 1541289600900),
    log_row("NextSong", "Nova", "Beta", "1", "paid", 11, 1541462399999),
    log_row("NextSong", "Echo", "Gamma", "2", "free", 20, 1546257600000),
    log_row("NextSong", "Solo", "Omega", "", "free", 30, 1609489800000),
    log_row("NextSong", "nova", "Alpha", "2", "free", 20, 1546257601000),
    log_row("Home", "Nova", "Alpha", "3", "free", 40, 1546257602000),
    log_row("NextSong", None, None, "2", "free", 20, 1546257603000),
]


def log_frame(spark, rows):
    cols = [c.split(" ")[0] for c in LOG_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], LOG_SCHEMA)


def catalog_frame(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
