"""Generic DataFrame operators the weather models are composed of.

Each takes key and column names as arguments and knows nothing of weather.
"""
