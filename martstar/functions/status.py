"""Line status rules: cancellation, return and success flags, revenue and state.

A line counts as cancelled when its status mentions a cancellation or a return
on its way back to the seller, so returns are part of the cancellation rate.
Only the two shipped states count as successful. Statuses are compared by the
match rule (case and accents ignored, spaces kept); a NULL status sets no flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martstar.functions.text import contains_any, equals_any, starts_with

# words whose presence in a status marks the line cancelled
CANCELLED_WORDS = ("cancelled", "returned", "returning")
# words whose presence in a status marks the line returned
RETURNED_WORDS = ("returned", "returning")
# statuses of a line that reached the buyer
SUCCESSFUL_STATUSES = ("Shipped", "Shipped - Delivered to Buyer")
# status that is a plain cancellation for the order state
CANCELLED_STATUS = "Cancelled"
# prefix of waiting statuses for the order state
PENDING_PREFIX = "pending"

ORDER_STATES = ("Delivered", "Cancelled", "Returned", "Pending", "Other")


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def is_cancelled(status: Column | str) -> Column:
    return _flag(contains_any(status, CANCELLED_WORDS))


def is_returned(status: Column | str) -> Column:
    return _flag(contains_any(status, RETURNED_WORDS))


def is_successful(status: Column | str) -> Column:
    return _flag(equals_any(status, SUCCESSFUL_STATUSES))


def line_revenue(cancelled_flag: Column, amount: Column) -> Column:
    """Net value of a line: nothing for cancelled lines, else the amount (not times quantity)."""
    return F.when(cancelled_flag == 1, F.lit(0).cast("decimal(12,2)")).otherwise(amount).cast("decimal(12,2)")


def order_state(status: Column | str, successful: Column, returned: Column) -> Column:
    """The first state that holds: Delivered, Cancelled, Returned, Pending, else Other."""
    return (
        F.when(successful == 1, F.lit("Delivered"))
        .when(equals_any(status, [CANCELLED_STATUS]), F.lit("Cancelled"))
        .when(returned == 1, F.lit("Returned"))
        .when(starts_with(status, PENDING_PREFIX), F.lit("Pending"))
        .otherwise(F.lit("Other"))
    )
