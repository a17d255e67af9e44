"""A synthetic export with one row per cleaning rule, and its hand-computed expected result."""

from tests.builders import trip

EDGE_CASES = [
    trip("t01", "2016-01-01 00:00:00", 100),
    *[trip("t02", "2016-03-31 23:59:59", 200, dropoff_datetime="2016-04-01 00:03:19")]
    * 2,
    trip("t03", "2016-02-29", 300),
    trip("t04", "2016-02-10T08:00:00", 1000, vendor_id="x", passenger_count=0),
    trip("t05", "2016-03-31T23:30:00-05:00", 400),
    trip("t06", "2016-04-01 00:00:00", 0),
    trip("t06", "2016-04-01 00:00:00", 500),
    trip("t07", "2016-06-30 12:00:00", 3_000_000),
    trip("t08", "2016-07-01 09:00:00", -5),
    trip("t09", "2016-07-02 09:00:00", " 60"),
    trip("t10", "2016-07-03 09:00:00", 12.5),
    trip("t11", "2016-02-30 09:00:00", 60),
    trip("t12", "03/14/2016 17:24", 60),
    trip("t13", None, 60),
    trip(None, "2016-12-31 23:59:59", 600),
    trip(None, "2016-10-01 00:00:00", 600),
    trip("t14", "2017-01-01 00:00:00", 1),
    trip("t15", "2017-01-02 00:00:00", None),
    trip("t16", "2017-01-03 00:00:00", "4,surplus"),
]
EDGE_CASE_RESULT = [
    (2016, 1, 4, 400.0, 200),
    (2016, 2, 3, 1000300.0, 500),
    (2016, 4, 1, 600.0, 600),
    (2017, 1, 2, 2.5, 1),
]
ONE_TRIP_RESULT = [(2024, 1, 1, 600.0, 600)]
