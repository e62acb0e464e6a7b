"""Training, persistence and scoring of the forecasting models."""
