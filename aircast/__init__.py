"""Air-quality and weather forecasting on Spark.

The library turns daily monitor readings into monthly feature tables, fits one
small model per region and series in a single distributed job, converts the
forecast concentrations into an Air Quality Index and compares forecasts with
past observations.  Every operator is a plain ``DataFrame -> DataFrame``
function; jobs in :mod:`aircast.plans` wire them to stored tables.
"""

__version__ = "0.1.0"
