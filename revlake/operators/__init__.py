"""Report operators: functions that transform input DataFrames into a result DataFrame."""
