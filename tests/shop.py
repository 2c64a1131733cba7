"""Retail test data small enough to verify by hand. All customers are fictional."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

MASTER = [
    (101, "Drone", "$100.00", 1, "DJI", 1, "Tech Haven"),
    (101, "Drone", "$120.00", 1, "DJI", 2, "Outlet"),
    (102, "Gimbal", "50.50$", 1, "DJI", 2, "Outlet"),
    (103, "Laptop", "$1,299.00", 2, "Acme", 1, "Tech Haven"),
    (104, "Cable", "$5.00", 2, "Acme", 2, "Outlet"),
]
LATE_PRODUCT = (999, "Tripod", "$20.00", 3, "Legs", 3, "Corner")

VALID_TRANSACTIONS = [
    (1, "2019-01-05", 101, 1, "Customer A", "Male", 1),
    (1, "2019-01-05", 101, 1, "Customer A", "Male", 1),
    (2, "04/07/2019", 101, 2, "Customer B", "Female", 7),
    (3, "2019-07-01", 102, 1, "CUSTOMER A", "M", 1),
    (4, "2020-07-01", 102, 2, "Customer B", "Female", 3),
    (5, "2019-12-31", 103, 1, "Customer A", "Male", 2),
]
PENDING_TRANSACTION = (6, "2019-03-01", 999, 3, "Customer C", "Female", 2)
REJECTED_TRANSACTIONS = {
    "bad_date": (7, "junk", 101, 4, "Customer D", "Male", None),
    "no_product": (8, "junk", None, 4, "Customer D", "Male", 1),
    "overflow": (9, "2019-03-01", 101, 4, "Customer D", "Male", 1_000_000),
}
TRANSACTIONS = [
    *VALID_TRANSACTIONS,
    PENDING_TRANSACTION,
    *REJECTED_TRANSACTIONS.values(),
]
SALES = [Decimal(text) for text in ("0", "50.50", "100", "100", "151.50", "700")]


def at(minutes: float) -> dt.datetime:
    """Return the timestamp ``minutes`` minutes after 2020-01-01 00:00."""
    return dt.datetime(2020, 1, 1) + dt.timedelta(minutes=minutes)


def make_message(
    message_id: int, minutes: float, product_id: int | None = 101, order: int = 1
) -> tuple:
    """Return a message with quantity 1 and identical order and arrival timestamps."""
    return (
        message_id,
        at(minutes),
        at(minutes),
        order,
        product_id,
        1,
        "Customer A",
        "Male",
        1,
    )
