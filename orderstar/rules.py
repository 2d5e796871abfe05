"""Business constants of the loader, gathered in one frozen dataclass.

Every operator takes a ``Rules`` argument (default ``DEFAULT_RULES``) so a caller
can change a definition without touching code. Timestamps are UTC strings, turned
into Spark literals by :func:`orderstar.functions.dates.ts`.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    # Orders created before this instant are never loaded.
    history_floor: str = "2020-01-01 00:00:00"
    # The calendar covers every day between orders dated within these days.
    calendar_span: tuple[str, str] = ("1900-01-01", "2199-12-31")
    # Checkpoint of a restaurant that has loaded nothing yet.
    sentinel_order_id: int = 0
    sentinel_order_date: str = "1900-01-01 00:00:00"
    # Clock used wherever the loader would read "now".
    as_of: str = "2025-01-03 00:00:00"
    # Landing time that splits earlier loads from the latest batch.
    cut: str = "2024-12-01 00:00:00"
    # Start date when seeking checkpoints forward.
    seek_start: str = "2024-01-01 00:00:00"
    # The two metric facts tracked by the processed ledger.
    metric_fact_types: tuple[str, ...] = ("customer_metrics", "restaurant_metrics")

    # Calendar day parts, half-open [start, end) hours.
    day_parts: tuple[tuple[str, int, int], ...] = (
        ("breakfast", 6, 11),
        ("lunch", 12, 16),
        ("dinner", 17, 23),
    )
    off_hours_label: str = "off_hours"
    # Calendar peak hours, half-open [start, end) ranges.
    calendar_peak_hours: tuple[tuple[int, int], ...] = ((7, 17), (18, 20), (21, 22))
    # Calendar business hours, half-open.
    business_hours: tuple[int, int] = (6, 23)
    # ISO weekdays counted as weekend (Friday, Saturday, Sunday).
    weekend_days: tuple[int, ...] = (5, 6, 7)

    # Daily restaurant metrics: day parts by creation hour, half-open.
    before_peak_hours: tuple[int, int] = (6, 18)
    peak_hours: tuple[int, int] = (18, 21)
    after_peak_hours: tuple[int, int] = (21, 24)
    # delivery_type codes in the daily metrics.
    delivery_type_delivery: int = 1
    delivery_type_pickup: int = 2
    # OrderMethod code of a delivery order (it carries an address).
    order_method_delivery: int = 1
    # PaymentMethodType codes counted by the daily payment mix.
    cash_payment_type: int = 2
    card_payment_type: int = 4
    reward_points_payment_type: int = 1
    # PaymentMethodType flags of the payment-method dimension.
    digital_payment_types: tuple[int, ...] = (1, 2)
    card_flag_types: tuple[int, ...] = (3,)
    cash_flag_types: tuple[int, ...] = (2,)

    # Customer segments: (label, minimum orders, minimum average), first match wins.
    segments: tuple[tuple[str, int, float], ...] = (
        ("VIP", 24, 50.0),
        ("Regular", 12, 0.0),
        ("Occasional", 3, 0.0),
    )
    default_segment: str = "New"
    # Age bands on whole years (elapsed days div 365): (label, upper bound exclusive).
    age_bands: tuple[tuple[str, int], ...] = (
        ("Under 18", 18),
        ("18-24", 25),
        ("25-34", 35),
        ("35-44", 45),
        ("45-54", 55),
    )
    oldest_age_band: str = "55+"
    unknown_age_band: str = "Unknown"

    # Loader run window: ISO weekdays and inclusive HH:MM bounds.
    window_days: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    window_start: str = "01:00"
    window_end: str = "22:00"

    # Declared text limits, in characters: (table, column, limit, reported column).
    text_limits: tuple[tuple[str, str, int, str], ...] = field(
        default_factory=lambda: (
            ("restaurants", "name", 255, "name"),
            ("customers", "full_name", 255, "full_name"),
            ("customers", "email", 255, "email"),
            ("customers", "mobile", 20, "mobile"),
            ("customer_addresses", "postal_code", 20, "postal_code"),
            ("customer_addresses", "phone", 20, "phone"),
            ("promotions", "name", 255, "name"),
            ("promotions", "description", 255, "description"),
            ("orders", "phone", 15, "phone"),
            ("orders", "review_message", 4000, "review_message"),
            ("orders", "review_message", 1000, "review_message_fact"),
        )
    )
    # Review text kept in the order fact, in characters.
    fact_review_chars: int = 1000

    # Bounds of numeric document fields, inclusive.
    numeric_min: float = 0.0
    numeric_max: float = 100000.0

    # Fields that a document should carry, checked in this order.
    required_fields: tuple[str, ...] = (
        "ID",
        "CreationDate",
        "Phone",
        "OrderDate",
        "Customer.BirthDate",
        "Customer.Email",
        "ReviewRating",
    )


DEFAULT_RULES = Rules()
