"""gridcast: PySpark operators for preparing, forecasting and scoring many daily
energy time series at once (demand and price per grid, driven by weather and
commodity markets).

Every operator is a plain function from DataFrame to DataFrame. Series are
identified by key columns (usually ``grid_id`` or a station ``area``) and an
explicit time column, so one call handles every grid of a table in parallel.
"""

__version__ = "0.1.0"
