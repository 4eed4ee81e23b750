"""Jobs composed from the operators: clinical cohorts and panels, weather
series, forecasting and classification.

Each job is a function of input DataFrames that returns a DataFrame; the
``run_*`` functions read the inputs from a folder of Parquet tables, perform
the job's writes and return its result.
"""
