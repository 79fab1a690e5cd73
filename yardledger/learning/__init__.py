"""Machine learning models for forecasting, scoring and clustering.

Models with a ``cutoff`` train only on earlier rows and return predictions for later rows alongside
the actual values, so every result also serves as a backtest.
"""
