"""A synthetic trip CSV covering each cleaning rule, with hand-computed expected rankings."""

CSV_LINES = [
    "key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,"
    "dropoff_latitude,passenger_count",
    # Two points in the same grid cell; 02:59:59 is still within the night window.
    "r02,10.5,2013-01-15 21:00:00 UTC,-73.987001,40.756001,-73.990001,40.745001,1",
    "r03,12.0,2013-01-16 02:59:59 UTC,-73.987004,40.756004,-73.990004,40.745004,2",
    # Seven fields and a fare at the cap; nine fields and a fare above it.
    "r04,2000,2013-07-04 03:00:00 UTC,-73.987,40.756,-73.99,40.745",
    "r05,2000.01,2013-07-05 20:00:00 UTC,-73.987,40.756,-73.99,40.745,1,extra",
    # Identical pickup and dropoff, with a zero fare and an unparseable fare.
    ",0,2013-12-31 19:59:59 UTC,-73.949,40.745,-73.949,40.745,1",
    "r07,abc,2013-12-31 23:59:59 UTC,-73.949,40.745,-73.949,40.745,1",
    # Outside the target year.
    "r08,9.0,2012-12-31 23:59:59 UTC,-73.987,40.756,-73.99,40.745,1",
    # An invalid pickup still counts for nightlife; an invalid dropoff is excluded everywhere.
    "r09,9.0,2013-03-01 00:00:00 UTC,0,0,-73.99,40.745,1",
    "r10,9.0,2013-03-01 22:00:00 UTC,x,,-73.99,40.745,1",
    "r11,9.0,2013-03-01 22:00:00 UTC,-73.987,40.756,-0.0,40.745,1",
    # Outside the bounding box, and exactly on its edges.
    "r12,52.0,2013-03-02 22:00:00 UTC,40.756,-73.987,40.745,-73.99,1",
    "r13,52.0,2013-03-03 01:00:00 UTC,-75.0,39.0,-72.0,42.0,1",
    # Trailing empty fields, and a header in the middle of the file.
    "r14,9.0,2013-03-04 22:00:00 UTC,-73.987,40.756,,,",
    "KEY,9.0,2013-03-05 22:00:00 UTC,-73.987,40.756,-73.99,40.745,1",
    # A timestamp truncated after the month.
    "r16,7.0,2013-05,-73.987,40.756,-73.99,40.745,1",
    # Rounding ties, and a latitude sensitive to double rounding.
    "r17,8.0,2013-06-01 22:00:00 UTC,-73.987005,40.756046,-73.99005,40.74505,1",
]

RANKING_LINES = {
    "routes": [
        "-73.98700,40.75600,-73.99000,40.74500\t5",
        "-73.94900,40.74500,-73.94900,40.74500\t2",
        "-73.98701,40.75605,-73.99005,40.74505\t1",
        "-75.00000,39.00000,-72.00000,42.00000\t1",
        "40.75600,-73.98700,40.74500,-73.99000\t1",
    ],
    "fares": [
        "-73.98700,40.75600,-73.99000,40.74500\t2000.0",
        "-75.00000,39.00000,-72.00000,42.00000\t52.0",
        "40.75600,-73.98700,40.74500,-73.99000\t52.0",
        "-73.98701,40.75605,-73.99005,40.74505\t8.0",
    ],
    "locations": [
        "DROPOFF: -73.9900,40.7450\t5",
        "DROPOFF: -73.9490,40.7450\t2",
        "DROPOFF: -72.0000,42.0000\t1",
        "DROPOFF: -73.9901,40.7451\t1",
        "PICKUP: -73.9870,40.7560\t6",
        "PICKUP: -73.9490,40.7450\t2",
        "PICKUP: -75.0000,39.0000\t1",
    ],
    "nightlife": [
        "-73.9900,40.7450\t5",
        "-72.0000,42.0000\t1",
        "-73.9490,40.7450\t1",
        "-73.9901,40.7451\t1",
    ],
}
