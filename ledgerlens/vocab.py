"""Closed vocabularies and fixed business settings.

These are the defaults of the farm's entry forms.  Every job that uses one
takes it as a parameter, so a different farm can pass its own lists.
"""

from __future__ import annotations

import datetime as _dt

# Cost categories offered by the cost entry form.
COST_CATEGORIES = (
    "Farm Labour",
    "Seed Stock",
    "Irrigation & Water",
    "Crop Protection",
    "Soil & Compost",
    "Packaging",
    "Fuel & Power",
    "Vehicle Upkeep",
    "Greenhouse Repair",
    "Phone & Internet",
    "Land Lease",
    "Staff Welfare",
    "Small Tools",
    "Sundry",
)

# Produce sizes and units offered by the sales entry form.
SIZES = ("big", "small")
UNITS = ("kg",)

# Greenhouses: "Block A" to "Block H".
GREENHOUSES = tuple(f"Block {letter}" for letter in "ABCDEFGH")

# Sources a cost may be paid from.
FUNDING_SOURCES = ("Bank", "Sales", "Personal")

# Entry forms refuse business dates before this day.
DATE_FLOOR = _dt.date(2022, 8, 1)

# Entry stamps are written in this zone, with this suffix.
LOCAL_TIME_ZONE = "Africa/Nairobi"
STAMP_SUFFIX = "EAT"

# Growing lines per greenhouse in the line-harvest export.
HARVEST_LINES = 9

# English month names, January first, and their three-letter abbreviations.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH_ABBREVIATIONS = tuple(name[:3].lower() for name in MONTH_NAMES)

# Characters that Python's str.strip() removes: the Unicode white space set,
# no-break space included.  Cells are trimmed of exactly these.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def today_local() -> _dt.date:
    """Today's date in the farm's time zone."""
    from zoneinfo import ZoneInfo

    return _dt.datetime.now(ZoneInfo(LOCAL_TIME_ZONE)).date()
