"""Machine learning models trained on the order history and the question log.

The order prediction jobs hold out the most recent days and return predictions alongside actuals. With
``backtest=False`` they train on the full history instead and predict future dates.
"""
