"""Machine learning models for customers and deliveries.

Models are trained with Spark MLlib on aggregate features over the full dataset. Fitted parameters
are inlined into the query plan as a column expression, so scoring needs no join or UDF.
"""

from datetime import datetime

# Default training cutoff: forecasts are trained only on data known before this time.
DEFAULT_CUT_OFF = datetime(2018, 7, 1)
