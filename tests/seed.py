"""A five-customer seed and its next day, with load times that differ from the
``updated_at`` values so that using the wrong clock shows.  The rows are made
up for the tests."""

from __future__ import annotations

from datetime import datetime

from dimkeeper.sources.schemas import DIM_CURRENT, DIM_HISTORY, DIM_SCD2, DIM_SCD3

T0, T1, T2 = datetime(2024, 1, 1, 12), datetime(2024, 1, 2, 12), datetime(2024, 1, 3, 12)
U0, U1 = datetime(2024, 1, 1, 9), datetime(2024, 1, 2, 9)
SRC = "customer_id long, email string, city string, plan_tier string, account_status string, updated_at timestamp_ntz"

DAY0 = [
    (1, "alice@example.com", "Mumbai", "professional", "active", U0),
    (2, "bob@example.com", "Delhi", "starter", "active", U0),
    (3, "carol@example.com", "Bengaluru", "enterprise", "active", U0),
    (4, "dave@example.com", "Chennai", "free", "active", U0),
    (5, "eve@example.com", "Hyderabad", "starter", "active", U0),
]
DAY1 = [
    (1, "alice@example.com", "Mumbai", "enterprise", "active", U1),
    (2, "bob@example.com", "Pune", "starter", "active", U1),
    DAY0[2],
    (4, "dave@example.com", "Chennai", "free", "suspended", U1),
    DAY0[4],
    (6, "frank@example.com", "Kolkata", "free", "active", U1),
]
# Digests of the seed rows, computed independently with hashlib.
DIGESTS = {
    "day0": ["69e40b3d80d1741c6085e75162274b39", "f90c8be8b46a3714c40d11fb712ee17a",
             "414c30bad6cf441e506527b5cd79a099", "56cd36f32cd83512de57b55c8eeaf0a1",
             "19afce94e68fbdcdb9d64aed9c547622"],
    "day1_changed": {1: "c1b5bc27910c52c1145a2071871f95c6", 2: "2f6d174b0d92d9f389c9bd1e6026d48e",
                     4: "dbd77ba78dcd6c46f5f5a3c963709f0b", 6: "53261a13cd353749fb3d4500fee0bb83"},
}


def src(spark, rows):
    return spark.createDataFrame(rows, SRC)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


__all__ = ["T0", "T1", "T2", "U0", "U1", "DAY0", "DAY1", "DIGESTS", "src", "empty",
           "DIM_CURRENT", "DIM_SCD2", "DIM_SCD3", "DIM_HISTORY"]
