"""DataFrame -> DataFrame operators of the forecasting jobs."""
