"""Default period, locations and thresholds for the reports."""

from datetime import date
from decimal import Decimal

# The six-month reporting period.
YEAR = 2024
FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2024, 6, 1)
CONTINUOUS_MONTHS = 6

# The target city, its state and the state capital.
CITY_ID = 5403
CITY = "UBERLANDIA"
STATE = "MG"
CAPITAL = "BELO HORIZONTE"

# The states compared with the rest of the country.
FOCUS_STATES = ("BA", "PI", "MA", "PA", "SE")

# The federal district is a single municipality, so its median is not meaningful.
STATES_WITHOUT_MEDIAN = ("DF",)

HIGH_PAYMENT_THRESHOLD = Decimal(700)
HIGH_SPEND_THRESHOLD = Decimal(50_000_000)
OUTLIER_FACTOR = Decimal(2)
RANKING_SIZE = 10
