"""Venue configuration used by the business rules, such as time zone and in-house sales channels."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Venue:
    """Operator-specific settings.

    The channel lists overlap intentionally. `house_channels` may include reseller sales made
    through a private shop; `retail_channels` are the in-person sales channels.

    The change feed stores '' for an order's missing email or payment status. The fact table treats
    the empty string as a valid value unless `blank_is_missing` is set.
    """

    time_zone: str = "America/New_York"
    web_channel: str = "sch-web"
    booking_channel: str = "sch-internal-booking"
    house_channels: tuple[str, ...] = (
        "sch-web",
        "sch-pos",
        "sch-kiosk",
        "sch-internal-booking",
    )
    retail_channels: tuple[str, ...] = (
        "sch-pos",
        "sch-kiosk",
        "sch_lobby1",
        "sch_lobby2",
    )
    price_tolerance: float = 0.01
    blank_is_missing: bool = False


DEFAULT_VENUE = Venue()
