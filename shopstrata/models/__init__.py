"""Prediction, forecasting and recommendation models, trained and scored on Spark. Duplicate rows count once."""
