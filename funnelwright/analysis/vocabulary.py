"""Domain constants for the hiring data. String values are matched exactly."""

from datetime import date

from funnelwright.functions.text import LabelRule

# Stage event outcomes.
PASS = "pass"
FAIL = "fail"
WITHDRAWN = "withdrawn"
LOSS_OUTCOMES = (FAIL, WITHDRAWN)

# Maps each report column to the outcome it counts.
OUTCOME_COUNTS = {"passed": PASS, "failed": FAIL, "withdrawn": WITHDRAWN}

# Passing the final stage results in an offer. The technical stage is subject to an SLA.
FINAL_STAGE = "Offer Extended"
TECHNICAL_STAGE = "Technical Assessment"

# Fill values for nulls, applied during cleaning.
NO_REASON = "Not Provided"
UNKNOWN_CHANNEL = "Unknown"

# The largest source channel, and the rules that normalize its free-text variants.
LINKEDIN = "LinkedIn"
CHANNEL_RULES = (
    LabelRule(LINKEDIN, contains=("linkedin",), equals=("li", "linked in")),
)

# Default end of the reporting period. The age of open cases is measured up to this date.
AS_OF = date(2024, 6, 30)

# Default seed for all random operations.
SEED = 42
