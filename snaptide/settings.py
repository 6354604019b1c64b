"""Configurable business rules for jobs, with their default values."""

import calendar
import json
from dataclasses import dataclass
from datetime import time
from typing import Self

LOCAL_ZONE = "Asia/Kolkata"


@dataclass(frozen=True)
class GuestRule:
    """For titles starting with ``prefix``, the guest name is the second field after splitting on ``separator``."""

    prefix: str
    separator: str


@dataclass(frozen=True)
class FlagRule:
    """A title matches if it starts with one of ``prefixes`` or contains one of ``fragments``."""

    prefixes: tuple[str, ...] = ()
    fragments: tuple[str, ...] = ()
    ignore_case: bool = False


@dataclass(frozen=True)
class TitleRules:
    """Rules for parsing the guest name and episode type from a video title."""

    guests: tuple[GuestRule, ...] = (
        GuestRule("Studio Talk", "-"),
        GuestRule("Cage Show", "with"),
    )
    no_guest: str = "-"
    main_episode: FlagRule = FlagRule(
        ("Studio Talk #", "Studio Talks #"), ("#857",), ignore_case=True
    )
    mma_episode: FlagRule = FlagRule(("Cage Show",), ("Watch Party",))
    toon_episode: FlagRule = FlagRule((), ("Studio Toon",))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse rules from a JSON object with any subset of this class's fields. Each rule is a nested object."""

        def parse_field(name: str, value: object) -> object:
            if name == "guests":
                return tuple(GuestRule(**rule) for rule in value)
            if name == "no_guest":
                return value
            return FlagRule(
                **{
                    key: tuple(val) if isinstance(val, list) else val
                    for key, val in value.items()
                }
            )

        return cls(
            **{
                name: parse_field(name, value)
                for name, value in json.loads(text).items()
            }
        )


@dataclass(frozen=True)
class CaptureWindow:
    """Time window [``opens``, ``closes``) in which a capture must start, so that daily counters are comparable."""

    zone: str = LOCAL_ZONE
    opens: time = time(23, 0)
    closes: time = time(23, 6)


@dataclass(frozen=True)
class Market:
    """Trading session hours and data collection schedule. All bounds are inclusive."""

    zone: str = LOCAL_ZONE
    opens: time = time(9, 15)
    closes: time = time(15, 30)
    poll_hours: tuple[int, int] = (9, 15)
    download_hours: tuple[int, int] = (9, 16)
    expiry_weekday: int = calendar.THURSDAY
    expiries_ahead: int = 3

    @property
    def first_minute(self) -> int:
        """The session's opening time, in minutes since midnight."""
        return self.opens.hour * 60 + self.opens.minute

    @property
    def last_minute(self) -> int:
        """The session's closing time, in minutes since midnight."""
        return self.closes.hour * 60 + self.closes.minute

    @property
    def session_minutes(self) -> int:
        """The number of minutes in a session, including both the opening and closing minute."""
        return self.last_minute - self.first_minute + 1


@dataclass(frozen=True)
class PageLayout:
    """Quote page CSS classes: the full class attribute of the price ``div`` and one class of the time ``div``."""

    price_class: str = "YMlKec fxKbKc"
    time_class: str = "ygUjEc"
