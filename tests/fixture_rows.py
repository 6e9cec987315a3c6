"""A 16-row order fixture with one planted edge case per row (made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from thali.schemas import ORDER_SCHEMA

K, M = "Karnataka", "Maharashtra"
ROWS = [
    (K, "Bengaluru", "2025-01-01", "Cafe Uno", "Central", "Tiffin", "Dosa", "99.99", "4.5", 10),
    (K, "Bengaluru", "2025-01-01", "Cafe Uno", "Central", "Tiffin", "Dosa", "99.99", "4.5", 10),
    (K, " Bengaluru ", "2025-01-01", "Cafe Uno", "Central", "Tiffin", "Dosa", "99.99", "4.5", 10),
    (K, "Bengaluru", "2025-01-01", "café uno", "Central", "Tiffin", "Dosa", "99.99", "4.5", 10),
    (K, "Bengaluru", "2025-01-04", "Cafe Uno", "Central", "Tiffin", "Idli", "100.00", "4.0", 10),
    (K, "Bengaluru", "2025-01-05", "Cafe Uno", "Central", "Tiffin", "Dosa", "199.00", "4.5", 10),
    (K, "Bengaluru", "2025-01-05", "Cafe Uno", "Central", "Tiffin", "dosa", "199.50", "3.0", 10),
    (M, "Mumbai", "2024-12-31", "Spice Hub", "West", "Rice", "Biryani", "200.00", None, None),
    (M, "Mumbai", "2024-12-31", "Spice Hub", "West", "Rice", "Biryani", "200.00", "0.0", 0),
    (M, "Mumbai", "2025-04-01", "Spice Hub", "West", "Rice", "Biryani", "299.50", "4.1", 7),
    (M, "Mumbai", "2025-04-01", "Spice Hub", "West", "Rice", "Biryani", "499.00", None, 7),
    (M, "Aurangabad", "2025-04-01", "Spice Hub", "West", "Rice", "Biryani", "500.00", "4.1", 7),
    ("Bihar", "Aurangabad", "2025-04-01", "Spice Hub", "West", "Rice", "Biryani", None, "4.1", 7),
    (M, "Mumbai", None, "Spice Hub", "West", "Rice", "Biryani", "200.00", "4.1", 7),
    (M, None, "2025-04-01", "Spice Hub", "West", "Rice", "Biryani", "200.00", "4.1", 7),
    (M, "Mumbai", "2025-04-01", "Spice Hub", "West", "  ", "Biryani", "300.00", "4.1", 7),
]


def typed_rows():
    out = []
    for r in ROWS:
        out.append((r[0], r[1], dt.date.fromisoformat(r[2]) if r[2] else None, r[3], r[4], r[5], r[6],
                    D(r[7]) if r[7] else None, D(r[8]) if r[8] else None, r[9]))
    return out


def fixture_df(spark):
    return spark.createDataFrame(typed_rows(), ORDER_SCHEMA)
