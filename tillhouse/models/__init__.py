"""Forecasting, prediction and recommendation models. Each is trained only on rows up to a cut-off date."""
