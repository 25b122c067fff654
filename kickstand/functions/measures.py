"""Business definitions, as expressions over booking columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.schema import MONEY_TYPE

VAT_RATE = Decimal("0.21")
LOST_STATUSES = ("cancelled", "no_show")
ON_HIRE_STATUSES = ("active", "completed")
NO_PROMO = "NO_PROMO"

# Inclusive upper bounds in days for short and medium rentals, and output labels for the three bands.
SHORT_RENTAL_DAYS = 2
MEDIUM_RENTAL_DAYS = 7
BAND_NAMES = ("Corta", "Media", "Larga")
BAND_NAMES_WITH_DAYS = ("Corta (1-2 dias)", "Media (3-7 dias)", "Larga (+7 dias)")


def is_completed() -> Column:
    return F.col("status") == "completed"


def is_lost() -> Column:
    """Return true if the booking was cancelled or a no-show."""
    return F.col("status").isin(*LOST_STATUSES)


def has_incident() -> Column:
    """Return true if a damage fee or fine was charged. Both together count as one incident."""
    return (F.col("damage_fee") > 0) | (F.col("traffic_fines") > 0)


def net_before_tax() -> Column:
    """Return the discounted subtotal, regardless of booking status."""
    return F.col("subtotal") - F.col("discount_amount")


def net_revenue() -> Column:
    """Return the booking's pre-tax revenue, which is zero for cancellations and no-shows."""
    return F.when(is_lost(), 0).otherwise(net_before_tax()).cast(MONEY_TYPE)


def expected_tax(rate: Decimal | float = VAT_RATE) -> Column:
    """Return the unrounded tax on the discounted subtotal.

    A float rate is converted via ``str`` to avoid binary floating-point error.
    """
    return net_before_tax() * F.lit(Decimal(str(rate)))


def duration_band() -> Column:
    """Bucket the billed rental days into 0 (short), 1 (medium) or 2 (long)."""
    days = F.col("rental_days")
    return (
        F.when(days <= SHORT_RENTAL_DAYS, 0)
        .when(days <= MEDIUM_RENTAL_DAYS, 1)
        .otherwise(2)
    )
