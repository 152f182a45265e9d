"""Default reporting dates and output directory for named queries.

The dates are fixed rather than read from the system clock, so query results are reproducible.
"""

from datetime import date, datetime

from pyspark.sql import SparkSession

from offertrail.scale.workspace import new_shared_path
from offertrail.sources.store import Store

# The end of the reporting quarter, and a second freshness check one month later.
AS_OF = datetime(2026, 4, 1)
FRESHNESS_MOMENTS = (AS_OF, datetime(2026, 5, 1))

# Run times for the monthly ledger and daily reminders, and the new tag for seal rotation.
LEDGER_RUNS = (datetime(2026, 3, 1), AS_OF)
REMINDER_RUNS = (AS_OF, datetime(2026, 4, 2), datetime(2026, 4, 3))
NEXT_SEAL_TAG = "OFFER_V2"

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
TRAINING_END = datetime(2026, 3, 1)
FORECAST_START = date(2026, 3, 18)


def get_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Return a store for ``output_dir``, or for a new shared directory if none is given."""
    return Store(spark, output_dir or new_shared_path(spark))
