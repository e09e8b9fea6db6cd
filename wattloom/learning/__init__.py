"""Machine learning jobs on demand data: tolerance bands, day shape clustering, forecasting and imputation."""
