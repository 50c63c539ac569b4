"""Default parameter values shared across jobs."""

from datetime import datetime

# Jobs that depend on the current time take it as the as_of parameter, so that runs are reproducible.
# A scheduled run passes its own timestamp.
DEFAULT_AS_OF = datetime(2026, 6, 29, 12)
