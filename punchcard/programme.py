"""Business rules of the loyalty programme, used as default keyword arguments for jobs."""

from datetime import date

# Cutoff date of the database snapshot. Jobs do not use the current date, so runs are reproducible.
AS_OF = date(2026, 4, 1)
PROGRAMME_START = date(2023, 1, 1)

# Membership tiers, lowest first.
TIERS = ("Bronze", "Silver", "Gold", "Platinum")

# Target percentage of members in each tier.
TIER_TARGET_PCT = {"Bronze": 60.0, "Silver": 25.0, "Gold": 10.0, "Platinum": 5.0}

# Twelve-month spend required to qualify for each tier above the lowest.
TIER_THRESHOLDS = {"Silver": 500.0, "Gold": 1500.0, "Platinum": 3000.0}

# Points per unit of spend. Unlisted tiers default to 1.
TIER_MULTIPLIERS = {"Gold": 1.5, "Platinum": 2.0}

# Effective-dated multipliers: (start date, end date, multipliers from Bronze to Platinum).
# Dates are inclusive, and None means unbounded.
DATED_MULTIPLIERS = (
    (None, date(2024, 12, 31), (1.0, 1.0, 1.5, 2.0)),
    (date(2025, 1, 1), None, (1.0, 1.5, 2.0, 3.0)),
)

# Inclusive start and end dates of each double-points promotion.
DOUBLE_POINTS_WINDOWS = (
    (date(2023, 11, 20), date(2023, 12, 5)),
    (date(2024, 3, 10), date(2024, 3, 24)),
    (date(2024, 6, 15), date(2024, 6, 30)),
    (date(2024, 11, 20), date(2024, 12, 5)),
    (date(2025, 3, 10), date(2025, 3, 24)),
    (date(2025, 6, 15), date(2025, 6, 30)),
    (date(2025, 11, 20), date(2025, 12, 5)),
)

# Inclusive start and end (month, day) of each annual campaign.
CAMPAIGN_SEASONS = {
    "january": ((1, 1), (1, 31)),
    "spring": ((3, 1), (4, 30)),
    "summer": ((6, 1), (7, 31)),
    "late_summer": ((8, 1), (9, 15)),
    "year_end": ((11, 15), (12, 31)),
    "all_year": ((1, 1), (12, 31)),
}

# Monetary liability per outstanding point.
POINT_VALUE = 0.01

# Number of days that new points stay pending before they can be redeemed.
POINTS_HOLD_DAYS = 30

# Members inactive for more than this many days are at risk of churning.
CHURN_DAYS = 180

# Sentinel value of days since last purchase for members who have never purchased.
NEVER_PURCHASED_DAYS = 999_999
