"""DataFrame operators of the forecasting jobs; each takes and returns DataFrames."""
