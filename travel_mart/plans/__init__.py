"""The batch jobs.

A job takes a session and a location, which is the base folder of a warehouse or an export of its
tables (see :meth:`travel_mart.Warehouse.at`), and returns its result as a DataFrame. Modules named
``*_sql`` state the same results in DuckDB SQL, as an independent check for the tests.
"""
