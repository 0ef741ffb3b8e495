"""hourcast: forecast many hourly demand series at once, on Spark.

The library counts events per key and hour, fills gaps, splits by time, cuts
sliding windows, encodes calendar features, scales each series, profiles the
result, trains one recurrent forecaster for all series and measures forecast
error. Every step is a DataFrame-to-DataFrame function, so Catalyst plans the
whole chain and the work is spread over the cluster.
"""

__version__ = "0.1.0"
